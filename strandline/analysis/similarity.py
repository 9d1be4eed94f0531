"""Find near-duplicate targets with MinHash and locality-sensitive hashing (LSH), without mapping them."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.kernels.sketches import (
    EMPTY_BIN,
    compute_minhash_signatures,
    compress_signatures,
    estimate_jaccard,
)
from strandline.operators.seeds import (
    ScanResults,
    scan_sequences,
    repartition_sequences,
)
from strandline.runtime import broadcast_if_small, filter_by_keys, materialize
from strandline.settings import DEFAULT_SCHEME

# A pair is compared if any band matches in full. The probability is 99.8% at similarity 0.5 and 0.06% at 0.05.
BANDS = 96
BINS_PER_BAND = 4

# A bucket or bin value is skewed if more than this many targets share it.
LARGE_BUCKET_THRESHOLD = 16

# A target's fraction of skewed bins is quantized to this many levels.
SKEW_LEVELS = 16

_LOOKBACK_BANDS = 4
_BINS = BANDS * BINS_PER_BAND
_BAND_BYTES = BINS_PER_BAND * EMPTY_BIN.nbytes


def find_similar_targets(
    targets: DataFrame, min_similarity: float = 0.35, k: int = DEFAULT_SCHEME.k
) -> DataFrame:
    """Return pairs `target_a` < `target_b` whose estimated k-mer Jaccard `similarity` is at least `min_similarity`.

    Estimates have a standard error of at most 0.026, so the default reliably separates pairs above
    0.5 from pairs below 0.2. Targets are deduplicated by signature before the search, so exact
    duplicates add no cost until their pairs are expanded in the output.
    """

    def compute_signatures(batch: pa.Array) -> ScanResults:
        signatures = compute_minhash_signatures(batch, k, _BINS)
        row = np.flatnonzero((signatures != EMPTY_BIN).any(axis=1))
        yield row, {
            "signature": _matrix_to_binary(signatures[row]),
            "brief": _matrix_to_binary(compress_signatures(signatures[row])),
        }

    @F.arrow_udf("double")
    def jaccard_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            estimate_jaccard(_binary_to_matrix(left), _binary_to_matrix(right))
        )

    schema = "signature binary, brief binary"
    target_signatures = scan_sequences(
        repartition_sequences(targets, "target_id"),
        ["target_id", "shard_id"],
        compute_signatures,
        schema,
    )
    target_signatures = materialize(
        target_signatures.withColumn("family", F.expr("unhex(md5(signature))"))
    )
    families = materialize(
        target_signatures.groupBy("family", "signature", "brief").agg(
            F.expr("min(target_id) AS head")
        )
    )
    compressed_signatures = broadcast_if_small(
        families.select("head", "family", "brief")
    )
    scored_pairs = materialize(
        candidate_pairs(families, min_similarity)
        .join(
            compressed_signatures.toDF("left_head", "left", "left_brief"), "left_head"
        )
        .join(
            compressed_signatures.toDF("right_head", "right", "right_brief"),
            "right_head",
        )
        .select(
            "left",
            "right",
            jaccard_udf("left_brief", "right_brief").alias("similarity"),
        )
    )
    members = target_signatures.select("family", "target_id", "shard_id")
    return (
        scored_pairs.filter(f"similarity >= {min_similarity}")
        .union(families.selectExpr("family", "family", "1D"))
        .join(members.toDF("left", "a", "shard_a"), "left")
        .transform(repartition_sequences, "a")
        .join(broadcast_if_small(members.toDF("right", "b", "shard_b")), "right")
        .filter("left != right OR a < b")
        .selectExpr(
            "least(a, b) AS target_a",
            "greatest(a, b) AS target_b",
            "shard_a = shard_b AS same_shard",
            "similarity",
        )
    )


def candidate_pairs(families: DataFrame, min_similarity: float) -> DataFrame:
    """Return the distinct pairs `left_head` < `right_head` whose signatures match in a non-empty band.

    In a skewed bucket, targets are paired only if their skewed k-mers alone could reach `min_similarity`: with
    skewed fractions a and b, the upper bound is 1 / (1/a + 1/b - 1). This avoids a cross join of targets that only
    share a repeat, however much of them it covers. Any other similar pair must also share rare k-mers, and at
    similarity 0.5 a band containing one matches with probability 99%.

    Near duplicates match in most bands. A band skips a pair that one of the immediately preceding bands also
    emits, which removes most duplicate rows without losing any pair.
    """

    def can_reach_threshold_sql(a: str, b: str) -> str:
        return (
            f"{a} * {b} >= {min_similarity} * ({SKEW_LEVELS} * ({a} + {b}) - {a} * {b})"
        )

    # The lowest bit of a bucket ID flags the bucket as skewed.
    flagged_buckets_sql = f"transform({_band_buckets_sql()}, (bucket, i) -> bucket & -2 | int(nvl(array_contains(crowded, i), false)))"
    lags = range(1, _LOOKBACK_BANDS + 1)
    buckets = (
        families.join(
            broadcast_if_small(_compute_bucket_skew(families)), "head", "left"
        )
        .selectExpr("head", "level", f"{flagged_buckets_sql} AS buckets")
        .selectExpr("*", "posexplode(buckets) AS (band_no, bucket)")
        .selectExpr(
            "head",
            "level",
            "bucket",
            *(f"get(buckets, band_no - {lag}) AS before{lag}" for lag in lags),
        )
    )
    compatible_levels_sql = f"filter(sequence(1, {SKEW_LEVELS}), other -> {can_reach_threshold_sql('level', 'other')})"
    left = buckets.withColumn(
        "wanted",
        F.expr(f"explode(if(bucket & 1 = 1, {compatible_levels_sql}, array(0)))"),
    )
    right = buckets.withColumn("wanted", F.expr("if(bucket & 1 = 1, level, 0)"))
    skew_condition = can_reach_threshold_sql("l.level", "r.level")
    already_matched = " OR ".join(
        f"l.before{n} = r.before{n} AND (l.before{n} & 1 = 0 OR {skew_condition})"
        for n in lags
    )
    return (
        left.alias("l")
        .join(right.alias("r").hint("merge"), ["bucket", "wanted"])
        .filter(f"l.head < r.head AND ({already_matched}) IS NOT TRUE")
        .selectExpr("l.head AS left_head", "r.head AS right_head")
        .distinct()
    )


def _band_buckets_sql() -> str:
    """Return a SQL expression for a signature's bucket in each band, with null for empty bands."""
    band_sql = f"substr(signature, n * {_BAND_BYTES} + 1, {_BAND_BYTES})"
    empty_band_hex = EMPTY_BIN.tobytes().hex() * BINS_PER_BAND
    return f"transform(sequence(0, {BANDS - 1}), n -> if({band_sql} = X'{empty_band_hex}', NULL, xxhash64(n, {band_sql})))"


def _compute_bucket_skew(families: DataFrame) -> DataFrame:
    """For each `head` in a skewed bucket, return the affected bands (`crowded`) and its `level` of skewed bins."""

    def filter_to_skewed_keys(df: DataFrame) -> DataFrame:
        return filter_by_keys(
            df,
            df.groupBy("key")
            .count()
            .filter(F.col("count") > LARGE_BUCKET_THRESHOLD)
            .select("key"),
            "semi",
        )

    buckets = families.selectExpr(
        "head", f"posexplode({_band_buckets_sql()}) AS (band_no, key)"
    ).filter("key IS NOT NULL")
    skewed_bands = materialize(
        filter_to_skewed_keys(buckets)
        .groupBy("head")
        .agg(F.collect_list("band_no").alias("crowded"))
    )
    bins = (
        families.join(skewed_bands, "head", "semi")
        .selectExpr("head", "signature", f"explode(sequence(0, {_BINS - 1})) AS bin")
        .withColumn(
            "value",
            F.expr(
                f"substr(signature, bin * {EMPTY_BIN.nbytes} + 1, {EMPTY_BIN.nbytes})"
            ),
        )
        .filter(F.col("value") != F.lit(EMPTY_BIN.tobytes()))
        .selectExpr("head", "xxhash64(bin, value) AS key")
    )
    counts = (
        bins.groupBy("head")
        .agg(F.count("*").alias("n_bins"))
        .join(filter_to_skewed_keys(bins).groupBy("head").count(), "head")
    )
    levels = counts.selectExpr(
        "head", f"greatest(int(round({SKEW_LEVELS} * count / n_bins)), 1) AS level"
    )
    return skewed_bands.join(levels, "head")


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _binary_to_matrix(compressed_signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(compressed_signatures.to_pylist()), np.uint8).reshape(
        -1, _BINS
    )
