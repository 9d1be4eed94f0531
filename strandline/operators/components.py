"""Computes the connected components of a graph with numeric node ids."""

from collections.abc import Iterator
from functools import partial
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.kernels.batches import rebatch_by_rows
from strandline.runtime import broadcast_if_small, materialize

# Edges that a task contracts at a time. A batch of this size needs a few tens of megabytes.
EDGES_PER_BATCH = 250_000


def connected_components(
    edges: DataFrame, links_per_piece: int = EDGES_PER_BATCH
) -> DataFrame:
    """Label each `node` that has an edge to another node with a `component`, the id of some node in its component.

    `edges` has two id columns. Each task contracts its edges, `links_per_piece` at a time, to one root per component.
    A node gets at most one root per batch. Edges between its roots feed the next iteration, until no edges remain.
    Roots are chosen at random in each iteration, which shrinks both long paths and hubs by a constant factor.
    """
    edges = edges.toDF("a", "b").selectExpr("bigint(a)", "bigint(b)").filter("a != b")
    labels_by_iteration, n_partitions = [], None
    for seed in count():
        contract = partial(
            _contract_edge_batches, links_per_piece=links_per_piece, seed=seed
        )
        # Sort so that a retried task forms the same batches and therefore picks the same roots.
        local_roots = edges.sortWithinPartitions("a", "b").mapInArrow(
            contract, "node bigint, root bigint"
        )
        roots = materialize(
            local_roots.groupBy("node").agg(
                F.sort_array(F.collect_set("root")).alias("roots")
            )
        )
        labels_by_iteration.append(roots.selectExpr("node", "roots[0] AS component"))
        edges = roots.selectExpr(
            "roots[0] AS a", "explode(slice(roots, 2, array_size(roots))) AS b"
        )
        if n_partitions == 1 or not (
            n_partitions := ceil(edges.count() / links_per_piece)
        ):
            break
        edges = (
            edges.repartitionByRange(n_partitions, "a", "b")
            if n_partitions > 1
            else edges.coalesce(1)
        )

    components = labels_by_iteration.pop()
    for labels in reversed(labels_by_iteration):
        merged = labels.join(components.toDF("component", "whole"), "component", "left")
        components = merged.selectExpr("node", "nvl(whole, component) AS component")
    return components


def label_components(
    nodes: DataFrame, edges: DataFrame, id_col: str, size_col: str
) -> DataFrame:
    """Label each id in the single column of `nodes` with the minimum id and the size of its connected component."""
    [node_col] = nodes.columns
    components = connected_components(edges).withColumnRenamed("node", node_col)
    members = materialize(
        nodes.join(components, node_col, "left").selectExpr(
            node_col, f"nvl(component, {node_col}) AS component"
        )
    )
    component_stats = members.groupBy("component").agg(
        F.min(node_col).alias(id_col), F.count("*").alias(size_col)
    )
    return members.join(broadcast_if_small(component_stats), "component").drop(
        "component"
    )


def contract_edges(src: np.ndarray, dst: np.ndarray, seed: int = 0) -> pa.RecordBatch:
    """Map each `node` of an in-memory edge list to the `root` of its component, a randomly chosen member.

    Alternates between hooking each root under its lowest-ranked neighboring root and compressing paths, until no
    edge connects two trees.
    """
    nodes, endpoints = np.unique([src, dst], return_inverse=True)
    order = np.random.default_rng([seed, int(nodes.view(np.uint64).sum())]).permutation(
        len(nodes)
    )
    nodes = nodes[order]
    endpoints = np.argsort(order)[endpoints]
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})


def _contract_edge_batches(
    batches: Iterator[pa.RecordBatch], links_per_piece: int, seed: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_rows(batches, links_per_piece):
        yield contract_edges(batch["a"].to_numpy(), batch["b"].to_numpy(), seed)
