"""Map a set of sequences to itself to find read overlaps and redundant targets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandline.operators.chaining import chains_to_hits, summarize_chains
from strandline.operators.components import label_components
from strandline.operators.index import count_globally, build_target_catalog
from strandline.operators.intervals import query_coverage
from strandline.operators.ranking import best_hits
from strandline.operators.seeds import measure_lengths, extract_read_seeds
from strandline.plans.mapping import match_seeds
from strandline.runtime import filter_by_keys, materialize
from strandline.settings import (
    DEFAULT_OPTIONS,
    DEFAULT_SCHEME,
    MappingOptions,
    SeedScheme,
)


def find_read_overlaps(
    reads: DataFrame,
    scheme: SeedScheme = DEFAULT_SCHEME,
    options: MappingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return the best hit for each pair of overlapping reads. The query `read_a` has the smaller id."""
    hits = _find_self_hits(reads, "read_id < target_id", scheme, options)
    top_hits = best_hits(
        hits,
        1,
        ["read_id", "target_id"],
        ("strand", "tstart", "qstart", "tend", "qend"),
    )
    span_columns = ("strand", "qstart", "qend", "tstart", "tend")
    score_columns = ("matchlen", "maplen", "cm", "s1")
    return top_hits.selectExpr(
        "read_id AS read_a", "target_id AS read_b", *span_columns, *score_columns
    )


def cluster_reads_by_overlap(reads: DataFrame, min_score: int = 200) -> DataFrame:
    """Cluster reads into connected components, using overlaps that score at least `min_score` as edges.

    Returns one row per read with `cluster_id` (the smallest `read_id` in the cluster), `cluster_size`
    and `n_links` (the number of reads it overlaps directly).
    """
    edges = materialize(
        find_read_overlaps(reads, options=MappingOptions(min_score=min_score)).select(
            "read_a", "read_b"
        )
    )
    degrees = (
        edges.selectExpr("explode(array(read_a, read_b)) AS read_id")
        .groupBy("read_id")
        .count()
    )
    return (
        label_components(reads.select("read_id"), edges, "cluster_id", "cluster_size")
        .join(degrees, "read_id", "left")
        .selectExpr("read_id", "cluster_id", "cluster_size", "nvl(count, 0) AS n_links")
    )


def find_redundant_targets(
    targets: DataFrame,
    min_percent: int = 95,
    scheme: SeedScheme = DEFAULT_SCHEME,
    options: MappingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Find targets at least `min_percent` covered by one longer target, or by an equal-length one with a smaller id.

    `covered_by` is the target with the highest coverage, `covered_bases` is how many of the `n_bases`
    it covers, and `same_shard` is whether both targets are in the same shard.
    """
    pair_condition = "tlen > seq_len OR (tlen = seq_len AND target_id < read_id)"
    hits = _find_self_hits(
        targets.withColumnRenamed("target_id", "read_id"),
        pair_condition,
        scheme,
        options,
    )
    spans = materialize(hits.select("read_id", "qlen", "target_id", "qstart", "qend"))
    coverage_window = Window.partitionBy("read_id").orderBy(
        F.desc("covered"), "target_id"
    )
    target_shards = build_target_catalog(targets).select("target_id", "shard_id")
    return (
        query_coverage(spans, ["read_id", "qlen", "target_id"])
        .filter(f"100 * covered >= {min_percent} * qlen")
        .withColumn("place", F.row_number().over(coverage_window))
        .filter("place = 1")
        .join(target_shards, "target_id")
        .join(target_shards.toDF("read_id", "own_shard"), "read_id")
        .selectExpr(
            "read_id AS target_id",
            "qlen AS n_bases",
            "target_id AS covered_by",
            "covered AS covered_bases",
            "shard_id = own_shard AS same_shard",
        )
    )


def _find_self_hits(
    reads: DataFrame, pair_condition: str, scheme: SeedScheme, options: MappingOptions
) -> DataFrame:
    """Return unranked hits between `reads`. Seeds are extracted once and used for both sides of the self-join.

    The repeat limit applies to both sides here, so no seed has more than `max_occ` matches.
    """
    _, max_read_length = measure_lengths(reads)
    seeds = materialize(extract_read_seeds(reads, scheme, max_read_length))
    repetitive_hashes = (
        count_globally(seeds).filter(f"occ_global > {options.max_occ}").select("hash")
    )
    usable_seeds = filter_by_keys(seeds, repetitive_hashes, "anti")
    target_seeds = usable_seeds.selectExpr(
        "read_id AS target_id", "seq_len AS tlen", "pos", "hash", "rev"
    )
    anchors = match_seeds(
        usable_seeds, target_seeds, pair_condition, max_read_length, scheme, options
    )
    return chains_to_hits(summarize_chains(anchors, scheme.k, options), reads)
