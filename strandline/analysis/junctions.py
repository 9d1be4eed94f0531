"""Find split-alignment junctions, which indicate rearrangements or misassemblies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.operators.intervals import cluster_positions
from strandline.runtime import materialize

# Minimum size of a structural variant, in bases.
MIN_EVENT_BASES = 50


def find_split_junctions(
    primary_hits: DataFrame, min_event_bases: int = MIN_EVENT_BASES
) -> DataFrame:
    """Return one row per pair of adjacent primary hits of a query, with the `kind` of junction between them.

    `left_pos` and `right_pos` are the breakpoint positions on the first and second target.
    The kind is 'translocation' if the target changes, or 'inversion' if the strand does. Otherwise `target_gap` and
    `query_gap` determine whether it is a 'deletion', 'duplication', 'insertion' or, if they agree, 'colinear'.
    No two primary hits start at the same base, so each window partition is bounded by the query length.
    """
    right_hit_struct = "struct(hit_id, target_id, strand, qstart, if(strand = '+', tstart, tend) AS pos)"
    same_target_and_strand = "target_id = next.target_id AND strand = next.strand"
    return (
        primary_hits.selectExpr(
            "*",
            "if(strand = '+', tend, tstart) AS left_pos",
            f"lead({right_hit_struct}) OVER (PARTITION BY query_id ORDER BY qstart, qend) AS next",
        )
        .filter("next IS NOT NULL")
        .selectExpr(
            "*",
            "next.qstart - qend AS query_gap",
            f"if({same_target_and_strand}, (next.pos - left_pos) * if(strand = '+', 1, -1), NULL) AS target_gap",
        )
        .selectExpr(
            "query_id",
            "hit_id AS left_hit_id",
            "next.hit_id AS right_hit_id",
            f"""CASE WHEN target_id != next.target_id THEN 'translocation'
                     WHEN strand != next.strand THEN 'inversion'
                     WHEN target_gap - query_gap >= {min_event_bases} THEN 'deletion'
                     WHEN target_gap - query_gap > -{min_event_bases} THEN 'colinear'
                     WHEN target_gap <= -{min_event_bases} THEN 'duplication'
                     ELSE 'insertion' END AS kind""",
            "target_id AS left_target_id",
            "left_pos",
            "next.target_id AS right_target_id",
            "next.pos AS right_pos",
            "query_gap",
            "target_gap",
        )
    )


def find_recurrent_breakpoints(
    junctions: DataFrame, max_gap: int = 50, min_queries: int = 3
) -> DataFrame:
    """Cluster nearby junctions of the same kind, and keep clusters supported by at least `min_queries` queries.

    Each junction's endpoints are sorted so that both strands give the same key. Junctions are split into clusters
    where consecutive first endpoints differ by more than `max_gap`, then split the same way on the second endpoint.
    """
    endpoints = "struct(left_target_id AS target, left_pos AS pos), struct(right_target_id AS target, right_pos AS pos)"
    breakpoints = (
        junctions.filter("kind != 'colinear'")
        .selectExpr(
            "query_id",
            "kind",
            f"least({endpoints}) AS a",
            f"greatest({endpoints}) AS b",
        )
        .selectExpr(
            "query_id",
            "kind",
            "a.target AS target_a",
            "b.target AS target_b",
            "a.pos AS a",
            "b.pos AS b",
        )
    )
    group_cols = ["kind", "target_a", "target_b"]
    clustered_by_a = materialize(
        cluster_positions(materialize(breakpoints), group_cols, "a", max_gap, "piece")
    )
    bound_aggs = [
        F.expr(f"{agg_fn}({endpoint}) AS {agg_fn}_{endpoint}")
        for endpoint in "ab"
        for agg_fn in ("min", "max")
    ]
    return (
        cluster_positions(
            clustered_by_a, [*group_cols, "piece"], "b", max_gap, "cluster"
        )
        .groupBy(*group_cols, "piece", "cluster")
        .agg(*bound_aggs, F.expr("count(DISTINCT query_id) AS n_queries"))
        .filter(f"n_queries >= {min_queries}")
        .drop("piece", "cluster")
    )
