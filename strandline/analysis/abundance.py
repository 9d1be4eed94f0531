"""Estimate sample composition from query hits. A null `sample` is treated as its own group."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.runtime import (
    broadcast_if_small,
    filter_by_keys,
    materialize,
    write_out,
)
from strandline.settings import require_at_least

# A target is a candidate for a query if it reaches at least this percentage of the query's best score.
CANDIDATE_PERCENT = 80

# Samples with up to this many (class, target) rows run EM in a single task; larger ones use distributed joins.
MAX_ROWS_IN_TASK = 1_000_000


def taxon_profile(hits: DataFrame, targets: DataFrame) -> DataFrame:
    """Count each sample's queries by the `taxon` of their best-scoring targets, and compute each group's `share`.

    A query's `status` is 'assigned' if those targets have exactly one taxon, 'ambiguous' if they have
    several, and 'unlabelled' if they have none. Duplicate hits do not affect the result.
    """
    # The min and max taxon among the top hits are equal if and only if there is one distinct taxon.
    taxon_bounds = (
        hits.join(targets.select("target_id", "taxon"), "target_id", "left")
        .groupBy("sample", "query_id")
        .agg(
            F.expr("min(struct(-s1, taxon IS NULL, taxon)).taxon AS lowest"),
            F.expr("max(struct(s1, taxon)).taxon AS highest"),
        )
    )
    status = "CASE WHEN lowest = highest THEN 'assigned' WHEN lowest < highest THEN 'ambiguous' ELSE 'unlabelled' END"
    return (
        taxon_bounds.groupBy(
            "sample",
            F.expr(f"{status} AS status"),
            F.expr("if(lowest = highest, lowest, NULL) AS taxon"),
        )
        .agg(F.expr("count(*) AS n_queries"))
        .selectExpr(
            "*", "n_queries / sum(n_queries) OVER (PARTITION BY sample) AS share"
        )
    )


def select_candidate_targets(
    hits: DataFrame, query_cols: Sequence[str], min_percent: int = CANDIDATE_PERCENT
) -> DataFrame:
    """Return distinct (`query_cols`, `target_id`) pairs that reach `min_percent` of the query's best score."""
    best_scores = hits.groupBy(*query_cols).agg(F.expr("max(s1) AS best"))
    candidate_hits = hits.join(
        broadcast_if_small(best_scores), list(query_cols)
    ).filter(f"100L * s1 >= {min_percent}L * best")
    return candidate_hits.select(*query_cols, "target_id").distinct()


def estimate_abundance(
    hits: DataFrame, iterations: int = 20, max_rows_in_task: int = MAX_ROWS_IN_TASK
) -> DataFrame:
    """Estimate target abundance in each sample by expectation maximization (EM).

    Weights are initialized uniformly. Each iteration allocates every query to its candidates in proportion to
    their weights, then sets each target's weight to its total allocation. Returns `sample`, `target_id`,
    `n_queries` (queries with this target as a candidate), `expected` (the final weight) and `share` of the sample.
    """
    require_at_least(1, iterations=iterations)
    classes = materialize(
        _build_equivalence_classes(hits.withColumn("batch", F.struct("sample")))
    )
    large_samples = (
        classes.groupBy("batch")
        .count()
        .filter(f"count > {max_rows_in_task}")
        .drop("count")
    )
    if large_samples.isEmpty():
        weights = _run_em_in_tasks(classes, iterations)
    else:
        small_sample_classes, large_sample_classes = (
            filter_by_keys(classes, large_samples, how) for how in ("anti", "semi")
        )
        weights = _run_em_in_tasks(small_sample_classes, iterations).unionByName(
            _run_em_with_joins(large_sample_classes, iterations)
        )
    weights = materialize(weights)
    sample_sizes = weights.groupBy("batch").agg(
        F.expr("round(sum(expected)) AS sample_size")
    )
    return weights.join(broadcast_if_small(sample_sizes), "batch").selectExpr(
        "batch.sample",
        "target_id",
        "n_queries",
        "expected",
        "expected / sample_size AS share",
    )


def _build_equivalence_classes(hits: DataFrame) -> DataFrame:
    """Group queries with the same candidate set into classes. Returns `batch`, `class_id`, `size` and `target_id`.

    Queries in a class get identical EM updates, so iteration cost scales with the number of classes rather
    than queries. Each candidate set is identified by a 128-bit digest, so it never has to be collected.
    """
    candidates = materialize(select_candidate_targets(hits, ["batch", "query_id"]))
    classes = (
        candidates.groupBy("batch", "query_id")
        .agg(
            F.expr(
                "struct(bit_xor(xxhash64(1, target_id)), bit_xor(xxhash64(2, target_id))) AS digest"
            )
        )
        .groupBy("batch", "digest")
        .agg(F.expr("min(query_id) AS query_id"), F.expr("count(*) AS size"))
    )
    return candidates.join(classes, ["batch", "query_id"]).selectExpr(
        "batch", "query_id AS class_id", "size", "target_id"
    )


def _run_em_in_tasks(classes: DataFrame, iterations: int) -> DataFrame:
    def run_em(table: pa.Table) -> pa.Table:
        _, first_row_idx, target_idx = np.unique(
            table["target_id"].to_numpy(), return_index=True, return_inverse=True
        )
        _, class_idx = np.unique(table["class_id"].to_numpy(), return_inverse=True)
        class_size = table["size"].to_numpy()
        expected = np.ones(len(first_row_idx))
        for _ in range(iterations):
            weight = expected[target_idx]
            expected = np.bincount(
                target_idx,
                class_size * weight / np.bincount(class_idx, weight)[class_idx],
            )
        return (
            table.select(["batch", "target_id"])
            .take(first_row_idx)
            .append_column(
                "n_queries", [np.bincount(target_idx, class_size).astype(np.int64)]
            )
            .append_column("expected", [expected])
        )

    schema = "batch struct<sample: string>, target_id bigint, n_queries bigint, expected double"
    return classes.groupBy("batch").applyInArrow(run_em, schema)


def _run_em_with_joins(classes: DataFrame, iterations: int) -> DataFrame:
    weighted_classes = classes.withColumn("expected", F.lit(1.0))
    for _ in range(iterations):
        class_totals = weighted_classes.groupBy("batch", "class_id").agg(
            F.expr("sum(expected) AS total")
        )
        weights = write_out(
            weighted_classes.join(
                broadcast_if_small(class_totals), ["batch", "class_id"]
            )
            .groupBy("batch", "target_id")
            .agg(
                F.expr("sum(size) AS n_queries"),
                F.expr("sum(size * expected / total) AS expected"),
            )
        )
        weighted_classes = classes.join(weights, ["batch", "target_id"])
    return weights
