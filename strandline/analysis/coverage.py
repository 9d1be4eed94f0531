"""Compute target coverage, read support and repeat regions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.functions.dna import count_bases
from strandline.operators.index import SeedIndex
from strandline.operators.intervals import cluster_positions, depth_intervals
from strandline.runtime import broadcast_if_small, materialize
from strandline.settings import DEFAULT_OPTIONS


def compute_target_coverage(hits: DataFrame, targets: DataFrame) -> DataFrame:
    """Return `n_bases`, `n_hits`, `covered_bases`, `max_depth` and `mean_depth` for every target, even without hits.

    Hits on unknown targets are dropped. Hits from an older, longer version of a target are clipped
    to its current length.
    """
    target_lengths = targets.select("target_id", count_bases("seq").alias("n_bases"))
    clipped_spans = materialize(
        hits.join(target_lengths, "target_id").selectExpr(
            "target_id",
            "least(tstart, n_bases) AS tstart",
            "least(tend, n_bases) AS tend",
        )
    )
    hit_stats = clipped_spans.groupBy("target_id").agg(
        F.expr("count(*) AS n_hits"), F.expr("sum(tend - tstart) AS hit_bases")
    )
    depth_stats = (
        depth_intervals(clipped_spans)
        .groupBy("target_id")
        .agg(
            F.expr("sum(tend - tstart) AS covered_bases"),
            F.expr("max(depth) AS max_depth"),
        )
    )
    return (
        target_lengths.join(hit_stats, "target_id", "left")
        .join(depth_stats, "target_id", "left")
        .selectExpr(
            "target_id",
            "n_bases",
            *(
                f"nvl({name}, 0) AS {name}"
                for name in ("n_hits", "covered_bases", "max_depth")
            ),
            "try_divide(nvl(hit_bases, 0), n_bases) AS mean_depth",
        )
    )


def compute_read_support(hits: DataFrame, targets: DataFrame) -> DataFrame:
    """Add `n_bases` to each target, along with `n_hits`, `n_reads` and `mean_depth` from its primary hits."""
    support = (
        hits.filter("tp = 'P'")
        .groupBy("target_id")
        .agg(
            F.expr("count(*) AS n_hits"),
            F.expr("count(DISTINCT read_id) AS n_reads"),
            F.expr("sum(tend - tstart) AS hit_bases"),
        )
    )
    return (
        targets.withColumn("n_bases", count_bases("seq"))
        .join(support, "target_id", "left")
        .fillna(0, ["n_hits", "n_reads", "hit_bases"])
        .withColumn("mean_depth", F.try_divide("hit_bases", "n_bases"))
        .drop("hit_bases")
    )


def find_repeat_regions(
    index: SeedIndex, max_occ: int = DEFAULT_OPTIONS.max_occ
) -> DataFrame:
    """Return intervals (`tstart`, `tend`) covered by seeds above the repeat limit, with `n_seeds` and `max_occ`."""
    k = index.scheme.k
    repetitive_seeds = index.seeds.join(
        broadcast_if_small(index.global_counts.filter(f"occ_global > {max_occ}")),
        "hash",
    )
    positions = materialize(repetitive_seeds.select("target_id", "pos", "occ_global"))
    return (
        cluster_positions(positions, ["target_id"], "pos", k, "tstart")
        .groupBy("target_id", "tstart")
        .agg(
            F.expr(f"max(pos) + {k} AS tend"),
            F.expr("count(*) AS n_seeds"),
            F.expr("max(occ_global) AS max_occ"),
        )
    )
