"""Fast approximate statistics for planning a mapping run and evaluating its hits."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.functions.dna import decode_kmer
from strandline.kernels.kmers import find_kmers
from strandline.kernels.sketches import FrequentItems, compute_bottom_k_hashes
from strandline.operators.seeds import (
    ScanResults,
    extract_kmer_hashes,
    extract_minimizers,
    scan_sequences,
    repartition_sequences,
)
from strandline.runtime import broadcast_if_small, materialize
from strandline.settings import DEFAULT_SCHEME, SeedScheme

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

# Cap the Bloom filter that drops irrelevant k-mers before the shuffle at 2^23 words (64 MB).
MAX_BLOOM_LOG_WORDS = 23


def estimate_distinct_kmers(targets: DataFrame, k: int = DEFAULT_SCHEME.k) -> DataFrame:
    """Count k-mer occurrences and estimate distinct k-mers, per shard and overall (`scope` = 'all').

    Only one fixed-size sketch per task and shard is shuffled. The overall estimate merges the per-shard sketches.
    """
    sketches = (
        extract_kmer_hashes(
            repartition_sequences(targets, "target_id"), ["shard_id"], k
        )
        .groupBy("shard_id")
        .agg(
            F.expr("count(*) AS n"),
            F.hll_sketch_agg("hash", HLL_LOG_REGISTERS).alias("sketch"),
        )
    )
    shards = materialize(
        targets.select("shard_id").distinct().join(sketches, "shard_id", "left")
    )
    agg_exprs = (
        F.expr("nvl(sum(n), 0) AS n_kmers"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS n_distinct"),
    )
    per_shard = (
        shards.groupBy("shard_id").agg(*agg_exprs).selectExpr("'shard' AS scope", "*")
    )
    return per_shard.union(shards.agg(*agg_exprs).selectExpr("'all'", "NULL", "*"))


def find_frequent_kmers(
    targets: DataFrame,
    k: int = DEFAULT_SCHEME.k,
    min_count: int = 100,
    inverse_support: int = 100_000,
) -> DataFrame:
    """Return the most frequent k-mers as `kmer` and `estimate`, using a bounded-size sketch per task.

    Let t = max(`min_count`, total occurrences / `inverse_support`). Every k-mer that occurs more than
    t times is reported, and none that occurs fewer than t / 2 times is. Estimates never overcount,
    and undercount by less than t / 2.
    """

    def sketch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = FrequentItems(capacity=2 * inverse_support)
        for batch in batches:
            for kmers in find_kmers(batch["seq"], k):
                sketch.add(kmers.code)
        yield pa.record_batch(
            {"total": [sketch.total], "code": [sketch.items], "n": [sketch.counts]}
        )

    schema = "total bigint, code array<bigint>, n array<bigint>"
    sketches = materialize(
        repartition_sequences(targets, "target_id")
        .select("seq")
        .mapInArrow(sketch_partition, schema)
    )
    [total] = sketches.selectExpr("nvl(sum(total), 0)").first()
    return (
        sketches.selectExpr("inline(arrays_zip(code, n))")
        .groupBy("code")
        .agg(F.expr("sum(n) AS estimate"))
        .filter(f"2 * estimate >= {max(min_count, total / inverse_support)}")
        .select(decode_kmer("code", k).alias("kmer"), "estimate")
    )


def route_to_shards(
    reads: DataFrame, targets: DataFrame, guaranteed_match_length: int = 40, k: int = 21
) -> DataFrame:
    """Return the candidate (`read_id`, `shard_id`) pairs to map.

    Seeds are chosen so that any exact match of `guaranteed_match_length` bases shares one, even in a repeat.
    A pair with such a match is always returned, and a pair without an exact match of `k` bases never is.
    Hashes are deduplicated per shard, so repeats do not cause join fan-out.
    """
    scheme = SeedScheme(k, guaranteed_match_length - k + 1)
    shard_seeds = (
        extract_minimizers(targets, ["target_id", "shard_id"], scheme)
        .select("hash", "shard_id")
        .distinct()
    )
    read_seeds = extract_minimizers(reads, ["read_id"], scheme)
    return (
        read_seeds.join(shard_seeds.hint("merge"), "hash")
        .select("read_id", "shard_id")
        .distinct()
    )


def estimate_target_containment(
    reads: DataFrame, targets: DataFrame, k: int = 21, sample_size: int = 256
) -> DataFrame:
    """Estimate each target's `containment`: the fraction of its distinct k-mers found in any read.

    Targets without k-mers are omitted. Each target is represented by `sample_size` k-mers, so the standard
    error is at most 0.5 / sqrt(sample_size), and results are exact for targets with fewer k-mers. A Bloom
    filter of the sample drops nearly all other k-mers while the reads are scanned; a join then removes
    the false positives.
    """

    def sample_hashes(batch: pa.Array) -> ScanResults:
        row, hashes = compute_bottom_k_hashes(batch, k, sample_size)
        yield row, {"hash": hashes}

    sampled_hashes = materialize(
        scan_sequences(
            repartition_sequences(targets, "target_id"),
            ["target_id"],
            sample_hashes,
            "hash bigint",
        )
    )
    bloom_filter = reads.sparkSession.sparkContext.broadcast(
        _build_bitmap(sampled_hashes)
    )

    def prefilter_kmers(batch: pa.Array) -> ScanResults:
        words = bloom_filter.value
        for kmers in find_kmers(batch, k):
            passed = np.flatnonzero(
                words[kmers.hash & (len(words) - 1)] >> (kmers.hash // len(words) & 63)
                & 1
            )
            yield kmers.row[passed], {"hash": kmers.hash[passed]}

    read_hashes = scan_sequences(
        repartition_sequences(reads, "read_id"), [], prefilter_kmers, "hash bigint"
    ).distinct()
    return (
        sampled_hashes.join(
            broadcast_if_small(read_hashes.withColumn("found", F.lit(1))),
            "hash",
            "left",
        )
        .groupBy("target_id")
        .agg(F.expr("count(found) / count(*) AS containment"))
    )


def compute_identity_quantiles(hits: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute `n_hits` and the `p10`, `p50` and `p90` of matchlen / maplen per target, within `rank_error`."""
    quantiles_sql = f"percentile_approx(matchlen / maplen, array(0.1, 0.5, 0.9), {round(1 / rank_error)})"
    return (
        hits.groupBy("target_id")
        .agg(F.expr("count(*) AS n_hits"), F.expr(f"{quantiles_sql} AS q"))
        .selectExpr("target_id", "n_hits", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90")
    )


def _build_bitmap(hashes: DataFrame) -> np.ndarray:
    """Build a bitmap of 64-bit words with one bit set per `hash`: its low bits select the word, the next six the bit."""
    n_words = 1 << min((hashes.count() // 4).bit_length(), MAX_BLOOM_LOG_WORDS)
    nonzero_words = (
        hashes.groupBy(F.expr(f"int(hash & {n_words - 1}) AS word"))
        .agg(F.expr(f"bit_or(shiftleft(1L, int(hash div {n_words} & 63))) AS bits"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words
