"""Group targets that are candidates for the same queries, so they can be reported or sharded together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.analysis.abundance import select_candidate_targets
from strandline.operators.components import connected_components, label_components
from strandline.runtime import broadcast_if_small, materialize


def group_targets(hits: DataFrame) -> DataFrame:
    """Return each hit target with its `group_id` (the smallest ID in its group) and `group_size`.

    Two targets share an edge if at least two queries have both as candidates, and groups are the
    connected components. Enumerating all pairs of a query's candidates would be quadratic in a repeat
    family, so most edges are found by pairing each candidate with only the query's first one. An exact
    search then finds the remaining edges among candidates that are still in different components.
    """
    candidates = materialize(select_candidate_targets(hits, ["query_id"]))
    query_stats = candidates.groupBy("query_id").agg(
        F.expr("min(target_id) AS first"), F.expr("count(*) AS n")
    )
    ambiguous_candidates = materialize(
        candidates.join(broadcast_if_small(query_stats.filter("n > 1")), "query_id")
    )
    initial_edges = (
        ambiguous_candidates.groupBy("first", "target_id")
        .count()
        .filter("count > 1")
        .drop("count")
    )
    components = materialize(connected_components(initial_edges))
    remaining_edges = _find_four_cycle_edges(
        _find_unresolved_candidates(ambiguous_candidates, components)
    )
    return label_components(
        hits.select("target_id").distinct(),
        components.union(remaining_edges),
        "group_id",
        "group_size",
    )


def _find_unresolved_candidates(
    candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the candidates of queries that span several components; `in_largest` flags the query's largest one."""
    labeled_candidates = candidates.join(
        components.withColumnRenamed("node", "target_id"), "target_id", "left"
    ).withColumn("component", F.expr("nvl(component, target_id)"))
    multi_component_queries = (
        labeled_candidates.groupBy("query_id", "component")
        .count()
        .groupBy("query_id")
        .agg(
            F.expr("max_by(component, count) AS largest"),
            F.expr("count(*) AS n_components"),
        )
        .filter("n_components > 1")
    )
    return materialize(
        labeled_candidates.join(
            broadcast_if_small(multi_component_queries), "query_id"
        ).selectExpr("query_id", "target_id", "n", "component = largest AS in_largest")
    )


def _find_four_cycle_edges(candidates: DataFrame) -> DataFrame:
    """Return edges that connect all targets sharing two queries, i.e. the 4-cycles of the query-target graph.

    Each cycle is found from its highest-degree vertex as two paths corner - middle - opposite (Chiba and
    Nishizeki 1985). A high-degree query or target is then rarely the middle vertex, whose neighbours are paired.
    Two targets in a query's largest component are already connected, so they are never paired.
    """
    query_vertex = "struct(n AS degree, false AS is_target, query_id AS id)"
    target_vertex = "struct(popularity AS degree, true AS is_target, target_id AS id)"
    target_degrees = (
        candidates.groupBy("target_id")
        .agg(F.expr("count(*) AS popularity"))
        .filter("popularity > 1")
    )
    edges = candidates.join(broadcast_if_small(target_degrees), "target_id").selectExpr(
        f"stack(2, {query_vertex}, {target_vertex}, in_largest, {target_vertex}, {query_vertex}, false) AS (middle, neighbour, settled)"
    )

    def find_two_hop_paths(
        corner_edges: DataFrame, opposite_edges: DataFrame
    ) -> DataFrame:
        return (
            corner_edges.filter("neighbour > middle")
            .selectExpr("middle", "neighbour AS corner")
            .join(
                opposite_edges.selectExpr("middle", "neighbour AS opposite"), "middle"
            )
            .filter("corner > opposite")
            .selectExpr(
                "corner.is_target",
                "corner.id AS corner",
                "opposite.id AS opposite",
                "middle.id AS middle",
            )
        )

    resolved_edges = edges.filter("settled")
    unresolved_edges = edges.filter("NOT settled")
    paths = materialize(
        find_two_hop_paths(unresolved_edges, edges).union(
            find_two_hop_paths(resolved_edges, unresolved_edges)
        )
    )
    endpoint_keys = ["is_target", "corner", "opposite"]
    path_counts = paths.groupBy(*endpoint_keys).agg(
        F.expr("min(middle) AS hub"), F.expr("count(*) AS n_paths")
    )
    cycles = materialize(path_counts.filter("n_paths > 1"))
    endpoint_edges = cycles.filter("is_target").select("corner", "opposite")
    middle_edges = (
        paths.filter("NOT is_target")
        .join(cycles, endpoint_keys)
        .select("hub", "middle")
    )
    return endpoint_edges.union(middle_edges)
