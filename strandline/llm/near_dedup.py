"""Cluster near-duplicate documents with a MinHash LSH forest (Bawa, Condie and Ganesan, WWW 2005).

Identical shingle sets collapse into one node. Each tree sorts the nodes by its own band of the signature, and nodes
that share the first `ROOT_DEPTH` symbols form a region (an LSH bucket). Dense regions are split on further symbols
until their leaves are small. A node's candidates are its leaf neighbors and the center of its dense region.
Candidates are verified against the full shingle sets. Edges still missing within a connected group of dense regions
(a `crowd`) are found exactly by the `crowds` module.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.kernels.batches import find_group_starts, rebatch_by_group
from strandline.llm.corpus import (
    DOC_KEY,
    DOC_KEY_TYPE,
    deduplicate_by_key,
    filter_by_keys,
)
from strandline.llm.crowds import find_remaining_edges
from strandline.llm.words import (
    TokenizedTexts,
    to_list_array,
    mix64,
    flag_duplicates,
    rebatch_by_bytes,
)
from strandline.operators.components import connected_components
from strandline.runtime import broadcast_if_small, materialize, run_concurrently

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75

# Maximum probability that two sets exactly at the similarity threshold share no region. Determines the tree count.
MAX_MISS_PROBABILITY = 1e-5

# A symbol is 16 bits of a MinHash value. Four symbols (one long) identify a region, and four more can split it.
ROOT_DEPTH = 4
LEAF_SIZE = 8

# Regions with more nodes than this are salted across several tasks to limit skew.
REGION_PART = 4096

_SKETCH_SCHEMA = f"doc {DOC_KEY_TYPE}, n_shingles bigint, high bigint, low bigint, signature array<bigint>"


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Assign each row of `docs` (`doc_id`, `text`) to a near-duplicate cluster.

    Each text is represented by its distinct shingles of `shingle_words` words, with A-Z lowercased. A shorter text is
    a single shingle. Sets with Jaccard similarity of at least `min_percent` are joined by an edge, and clusters are
    the connected components. There are no false positives, and the probability of missing an edge is below
    `MAX_MISS_PROBABILITY`.

    Returns `doc_id`, `n_shingles`, `component_id` (the cluster's smallest ID), `kept` (whether `doc_id` equals
    `component_id`) and the key `doc`.

    Null or empty text has no shingles and forms a singleton cluster. Texts are never truncated. Each input row
    produces one output row, and duplicate rows get identical results. A null ID is used as `component_id` only if the
    cluster has no other ID. Empty input produces empty output. Other columns are ignored.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must lie in 1..100")
    spark = docs.sparkSession
    texts = docs.selectExpr(f"{DOC_KEY} AS doc", "text")
    compute_sketches = partial(
        _compute_signatures,
        shingle_words=shingle_words,
        n_trees=compute_tree_count(min_percent),
    )
    sketches = materialize(texts.mapInArrow(compute_sketches, _SKETCH_SCHEMA))
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("high", "low")
        .agg(
            F.min("doc").alias("doc"),
            F.min("doc.doc_id").alias("first_id"),
            F.first("signature").alias("signature"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    candidates = materialize(_find_candidate_pairs(nodes))

    candidate_nodes = nodes.join(
        candidates.selectExpr("explode(array(a, b)) AS node").distinct(), "node", "semi"
    )
    shingle_sets = materialize(
        texts.join(broadcast_if_small(candidate_nodes.select("doc", "node")), "doc")
        .select("node", "text")
        .mapInArrow(
            partial(_build_shingle_batches, shingle_words=shingle_words),
            "node bigint, shingles array<bigint>",
        )
        .dropDuplicates(["node"])
    )
    is_similar_sql = f"{100 + min_percent}L * size(array_intersect(x, y)) >= {min_percent}L * (size(x) + size(y))"
    verified_pairs = (
        candidates.join(shingle_sets.toDF("a", "x"), "a")
        .join(shingle_sets.toDF("b", "y"), "b")
        .filter(is_similar_sql)
    )
    components, dense_groups = run_concurrently(
        spark,
        lambda: materialize(connected_components(verified_pairs.select("a", "b"))),
        lambda: materialize(
            connected_components(candidates.filter("in_crowd").select("a", "b"))
        ),
    )
    remaining_edges = materialize(
        find_remaining_edges(
            shingle_sets, dense_groups.toDF("node", "crowd"), components, min_percent
        )
    )
    if not remaining_edges.isEmpty():
        components = connected_components(components.union(remaining_edges))
    return _assign_cluster_ids(sketches, nodes, components)


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Return the rows of `docs` that `find_near_duplicates` keeps, with all columns and repeated rows deduplicated."""
    clusters = find_near_duplicates(docs, **options)
    return filter_by_keys(
        deduplicate_by_key(docs, DOC_KEY),
        clusters.filter("NOT kept").select("doc"),
        "anti",
    )


def compute_tree_count(min_percent: int) -> int:
    """Return the number of trees needed to keep the probability of missing an edge below `MAX_MISS_PROBABILITY`."""
    tree_miss_probability = max(
        1 - (min_percent / 100) ** ROOT_DEPTH, MAX_MISS_PROBABILITY
    )
    return ceil(log(MAX_MISS_PROBABILITY) / log(tree_miss_probability))


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each text's shingle set and the concatenated shingle hashes of all sets."""
    words = TokenizedTexts(texts, lower=True)
    starts, hashes = words.shingles(shingle_words)
    is_duplicate, _ = flag_duplicates(hashes, words.owner[starts])
    return words.per_text(starts[~is_duplicate]), hashes[~is_duplicate]


def _build_shingle_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        sizes, shingles = _build_shingle_sets(batch["text"], shingle_words)
        yield pa.record_batch(
            {
                "node": batch["node"],
                "shingles": to_list_array(sizes, shingles.view(np.int64)),
            }
        )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], shingle_words: int, n_trees: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shingle set's size, 128-bit fingerprint (`high`, `low`) and MinHash signature (two longs per tree)."""
    multipliers = mix64(np.arange(2 * ROOT_DEPTH * n_trees) + 1).astype(np.uint32) | 1
    for batch in rebatch_by_bytes(batches):
        sizes, shingles = _build_shingle_sets(batch["text"], shingle_words)
        non_empty = np.flatnonzero(sizes)
        offsets = (np.cumsum(sizes) - sizes)[non_empty]
        fingerprints = np.zeros((2, len(batch)), np.uint64)
        fingerprints[:, non_empty] = np.add.reduceat(
            shingles, offsets
        ), np.add.reduceat(mix64(shingles), offsets)
        shingles_u32 = shingles.astype(np.uint32)
        symbols = np.zeros((len(batch), len(multipliers)), np.uint16)
        symbols[non_empty] = np.transpose(
            [
                np.minimum.reduceat(shingles_u32 * factor, offsets)
                for factor in multipliers
            ]
        )
        signatures = to_list_array(
            np.full(len(batch), 2 * n_trees), symbols.view(np.int64).ravel()
        )
        columns = [batch["doc"], sizes, *fingerprints.view(np.int64), signatures]
        yield pa.record_batch(
            columns, ["doc", "n_shingles", "high", "low", "signature"]
        )


def _find_candidate_pairs(nodes: DataFrame) -> DataFrame:
    """Return distinct pairs (`a`, `b`) of leaf neighbors, plus each dense region's node-to-center pairs (`in_crowd`).

    The center is the node with the greatest total depth across all trees. Among edited copies, this is the original.
    """
    entries = nodes.selectExpr(
        "node", "signature", "explode(sequence(0, size(signature) - 2, 2)) AS at"
    ).selectExpr(
        "xxhash64(at, signature[at]) AS region", "signature[at + 1] AS branch", "node"
    )
    large_regions = (
        entries.groupBy("region").count().filter(F.col("count") > REGION_PART)
    )
    split_results = materialize(
        entries.join(broadcast_if_small(large_regions), "region", "left")
        .selectExpr(
            "region",
            f"int(nvl(pmod(hash(node), count div {REGION_PART // 2}), 0)) AS part",
            "branch",
            "node",
        )
        .repartition("region", "part")
        .sortWithinPartitions("region", "part", "branch", "node")
        .mapInArrow(
            _split_regions, "node bigint, neighbour bigint, region bigint, depth bigint"
        )
    )
    dense_nodes = split_results.filter("neighbour IS NULL")
    depths = dense_nodes.groupBy("node").agg(F.sum("depth").alias("total"))
    centers = (
        dense_nodes.join(depths, "node")
        .groupBy("region")
        .agg(F.expr("max_by(node, (total, node)) AS centre"))
    )
    center_pairs = dense_nodes.join(broadcast_if_small(centers), "region").selectExpr(
        "node", "centre", "true"
    )
    return (
        split_results.filter("neighbour IS NOT NULL")
        .selectExpr("node", "neighbour", "false AS in_crowd")
        .union(center_pairs)
        .filter("node != neighbour")
        .groupBy(
            F.least("node", "neighbour").alias("a"),
            F.greatest("node", "neighbour").alias("b"),
        )
        .agg(F.max("in_crowd").alias("in_crowd"))
    )


def _split_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each sorted region on successive symbols until its leaves have at most `LEAF_SIZE` nodes.

    Yields the node pairs within each leaf, plus a row with a null `neighbour` for each node in a dense region.
    If a leaf is still oversized after the last symbol, only adjacent nodes are paired.
    """
    column_names = ["node", "neighbour", "region", "depth"]
    for batch in rebatch_by_group(batches, ["region", "part"], min_rows=100_000):
        region, branch, node = (
            batch[name].to_numpy() for name in ("region", "branch", "node")
        )
        is_leaf_start = np.zeros(len(batch), bool)
        is_leaf_start[find_group_starts(batch, ["region", "part"])] = True
        depth = np.zeros(len(batch), np.int64)
        for shift_bits in (48, 32, 16, 0, None):
            leaf_ids = np.cumsum(is_leaf_start)
            is_oversized = np.bincount(leaf_ids)[leaf_ids] > LEAF_SIZE
            depth += is_oversized
            if shift_bits is not None:
                prefix = branch >> shift_bits
                is_leaf_start[1:] |= is_oversized[1:] & (prefix[1:] != prefix[:-1])

        for step in range(1, LEAF_SIZE):
            indices = np.flatnonzero(
                (leaf_ids[:-step] == leaf_ids[step:])
                & (~is_oversized[step:] | (step == 1))
            )
            nulls = pa.nulls(len(indices), pa.int64())
            yield pa.record_batch(
                [node[indices], node[indices + step], nulls, nulls], column_names
            )
        indices = np.flatnonzero(depth)
        yield pa.record_batch(
            [
                node[indices],
                pa.nulls(len(indices), pa.int64()),
                region[indices],
                depth[indices],
            ],
            column_names,
        )


def _assign_cluster_ids(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Label each component with its smallest document ID and join that label back to the rows by fingerprint."""
    members = nodes.join(components, "node", "left").withColumn(
        "component", F.nvl("component", "node")
    )
    # Materialize first so the join reads directly from a shuffle, letting Spark split a huge component's skewed partition.
    cluster_ids = materialize(
        members.groupBy("component").agg(F.min("first_id").alias("name"))
    )
    labeled_nodes = members.join(cluster_ids, "component").select("high", "low", "name")
    return sketches.join(labeled_nodes, ["high", "low"], "left").selectExpr(
        "doc.doc_id",
        "n_shingles",
        "nvl(name, doc.doc_id) AS component_id",
        "doc.doc_id <=> nvl(name, doc.doc_id) AS kept",
        "doc",
    )
