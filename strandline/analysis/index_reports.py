"""Summary statistics for a seed index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.operators.index import SeedIndex
from strandline.runtime import broadcast_if_small
from strandline.settings import DEFAULT_OPTIONS


def describe_shards(index: SeedIndex, shards: DataFrame) -> DataFrame:
    """Summarize each `shard_id` in `shards`: targets, bases, seeds, distinct hashes, max seed occurrences, k and w."""
    target_stats = index.targets.groupBy("shard_id").agg(
        F.expr("count(*) AS n_targets"), F.expr("sum(tlen) AS n_bases")
    )
    seed_stats = (
        index.entries()
        .groupBy("shard_id", "hash", "occ_global")
        .count()
        .groupBy("shard_id")
        .agg(
            F.expr("sum(count) AS n_seeds"),
            F.expr("count(*) AS n_hashes"),
            F.expr("max(occ_global) AS max_occ_global"),
        )
    )
    metric_cols = [*target_stats.columns[1:], *seed_stats.columns[1:]]
    return (
        shards.join(target_stats, "shard_id", "left")
        .join(seed_stats, "shard_id", "left")
        .selectExpr(
            "shard_id",
            *(f"nvl({name}, 0) AS {name}" for name in metric_cols),
            f"{index.scheme.k} AS k",
            f"{index.scheme.w} AS w",
        )
    )


def describe_targets(
    index: SeedIndex, max_occ: int = DEFAULT_OPTIONS.max_occ
) -> DataFrame:
    """Return the index's targets with `n_seeds` and `n_repetitive` (seeds above the repeat limit in their shard)."""
    repetitive_hashes = index.repetitive_hashes(max_occ, per_shard=True).withColumn(
        "is_repetitive", F.lit(True)
    )
    seed_counts = (
        index.seeds.join(
            broadcast_if_small(repetitive_hashes), ["hash", "shard_id"], "left"
        )
        .groupBy("target_id")
        .agg(
            F.expr("count(*) AS n_seeds"),
            F.expr("count(is_repetitive) AS n_repetitive"),
        )
    )
    return index.targets.join(seed_counts, "target_id", "left").fillna(
        0, ["n_seeds", "n_repetitive"]
    )


def classify_seed_count_changes(
    deltas: DataFrame, max_occ: int = DEFAULT_OPTIONS.max_occ
) -> DataFrame:
    """Classify an update's `last_deltas` by effect on mapping. Returns `hash`, `occ_before`, `occ_after` and `effect`.

    A seed is 'new' or 'gone', 'masked' if it rose above the repeat limit, 'unmasked' if it fell to or below it, and
    otherwise 'recounted'. Masked and unmasked seeds explain why an update can change hits on unmodified targets.
    """
    effect = f"""CASE WHEN occ_after = 0 THEN 'gone'
                      WHEN occ_before <= {max_occ} AND occ_after > {max_occ} THEN 'masked'
                      WHEN occ_before > {max_occ} AND occ_after <= {max_occ} THEN 'unmasked'
                      WHEN occ_before = 0 THEN 'new'
                      ELSE 'recounted' END AS effect"""
    return deltas.selectExpr(
        "hash", "occ_global - delta AS occ_before", "occ_global AS occ_after", effect
    )


def compute_seed_spectrum(index: SeedIndex) -> DataFrame:
    """Report seed retention and cost by repeat limit, with one row per power-of-two `max_occ` that adds seeds.

    `n_hashes` and `n_seeds` count those first included at that limit, and `seed_share` is the cumulative
    fraction of usable seeds. `anchors_per_seed` is the expected number of anchors per seed for a read
    drawn from this database, which drives mapping time.
    """
    cumulative_window = "OVER (ORDER BY max_occ)"
    global_window = "OVER ()"
    return (
        index.seeds.groupBy("hash")
        .agg(F.expr("count(*) AS occ"))
        .groupBy(
            F.expr("if(occ = 1, 1, shiftleft(1L, length(bin(occ - 1)))) AS max_occ")
        )
        .agg(
            F.expr("count(*) AS n_hashes"),
            F.expr("sum(occ) AS n_seeds"),
            F.expr("sum(pow(occ, 2)) AS n_pairs"),
        )
        .selectExpr(
            "max_occ",
            "n_hashes",
            "n_seeds",
            f"sum(n_seeds) {cumulative_window} / sum(n_seeds) {global_window} AS seed_share",
            f"sum(n_pairs) {cumulative_window} / sum(n_seeds) {global_window} AS anchors_per_seed",
        )
    )
