"""Exact search for similarity edges that an LSH forest may miss in its oversized buckets (the `crowd` column).

Most such buckets hold either one already connected group of duplicates, or different texts that share a passage.
The latter are pruned by counting the shingles that each set shares with other components. Only sets that pass both
filters are compared, in tiles of bounded size. Two sets in a bucket's largest component are never compared.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.operators.components import contract_edges
from strandline.runtime import broadcast_if_small, materialize

# Target shingle count per tile side. Each set counts as at least a thousandth of this, to bound the matrix size.
TILE_SHINGLES = 400_000
MAX_MATRIX_COLUMNS = 2048


def find_remaining_edges(
    shingle_sets: DataFrame,
    buckets: DataFrame,
    components: DataFrame,
    min_percent: int,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return edges that connect all components with similar sets in the same bucket.

    Takes `shingle_sets` (`node`, `shingles`), `buckets` (`node`, `crowd`) and known `components` (`node`, `component`).
    """
    members = buckets.join(components, "node", "left").withColumn(
        "component", F.nvl("component", "node")
    )
    multi_component_buckets = (
        members.groupBy("crowd", "component")
        .count()
        .groupBy("crowd")
        .agg(
            F.expr("max_by(component, (count, component)) AS largest"),
            F.expr("count(*) AS n_components"),
        )
        .filter("n_components > 1")
    )
    members = materialize(
        members.join(broadcast_if_small(multi_component_buckets), "crowd")
        .join(shingle_sets, "node")
        .selectExpr(
            "crowd",
            "component",
            "component = largest AS inside",
            "node",
            "shingles",
            "size(shingles) AS n",
        )
    )
    grid_sides = materialize(
        _assign_grid_sides(_keep_shared_shingles(members), min_percent)
    )

    def block_count_sql(predicate: str) -> str:
        return f"ceil(sum(greatest(size(shared), {tile_shingles // 1000})) FILTER (WHERE {predicate}) / {tile_shingles})"

    grid_shapes = (
        grid_sides.groupBy("crowd", "grid")
        .agg(
            F.expr(f"{block_count_sql('is_row')} AS n_rows"),
            F.expr(f"{block_count_sql('NOT is_row')} AS n_columns"),
        )
        .filter("n_rows > 0 AND n_columns > 0")
    )
    return (
        grid_sides.join(broadcast_if_small(grid_shapes), ["crowd", "grid"])
        .withColumn("own", F.expr("pmod(hash(node), if(is_row, n_rows, n_columns))"))
        .withColumn(
            "other", F.expr("explode(sequence(0L, if(is_row, n_columns, n_rows) - 1))")
        )
        .withColumn(
            "tile",
            F.expr("if(is_row, own * n_columns + other, other * n_columns + own)"),
        )
        .select("crowd", "grid", "tile", "is_row", "component", "n", "shared")
        .groupBy("crowd", "grid", "tile")
        .applyInArrow(
            lambda tile: _compare_tile(tile, min_percent), "node bigint, root bigint"
        )
    )


def _keep_shared_shingles(members: DataFrame) -> DataFrame:
    """Filter each set to the shingles shared with another component in its bucket. Only these can add an edge."""
    tokens = members.selectExpr(
        "node",
        "component",
        "explode(transform(shingles, s -> xxhash64(crowd, s))) AS token",
    )
    shared_tokens = (
        tokens.groupBy("token")
        .agg(F.expr("min(component) < max(component) AS shared"))
        .filter("shared")
    )
    filtered_tokens = tokens.join(
        broadcast_if_small(shared_tokens.select("token")), "token", "semi"
    )
    return (
        filtered_tokens.groupBy("node")
        .agg(F.collect_list("token").alias("shared"))
        .join(members.drop("shingles"), "node")
    )


def _assign_grid_sides(members: DataFrame, min_percent: int) -> DataFrame:
    """Assign the sets that can still form an edge to the rows and columns of two grids covering all candidate pairs.

    The smaller set of an edge shares enough shingles to also meet the threshold against a set of its own size; such
    sets are flagged `close`. Grid 0 compares the close sets outside the largest component with all sets. Grid 1
    compares the close sets inside it with the remaining sets outside it.
    """
    assignments_sql = """
        stack(4, 0, true, close AND NOT inside, 0, false, true,
                 1, true, close AND inside, 1, false, NOT close AND NOT inside) AS (grid, is_row, belongs)"""
    return (
        members.filter(f"100L * size(shared) >= {min_percent}L * n")
        .withColumn(
            "close",
            F.expr(f"{100 + min_percent}L * size(shared) >= {2 * min_percent}L * n"),
        )
        .selectExpr("crowd", "component", "node", "n", "shared", assignments_sql)
        .filter("belongs")
    )


def _compare_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    """Intersect a tile's row and column sets by matrix multiplication, and reduce the edges to a spanning forest."""
    is_row = tile["is_row"].to_numpy()
    component = tile["component"].to_numpy()
    sizes = tile["n"].to_numpy().astype(np.int64)
    shared = tile["shared"].combine_chunks()
    tokens = shared.flatten().to_numpy()
    set_index = pc.list_parent_indices(shared).to_numpy()
    vocabulary = np.intersect1d(tokens[is_row[set_index]], tokens[~is_row[set_index]])
    in_vocabulary = np.isin(tokens, vocabulary)
    set_index = set_index[in_vocabulary]
    token_index = np.searchsorted(vocabulary, tokens[in_vocabulary])

    overlaps = np.zeros((is_row.sum(), (~is_row).sum()), np.int64)
    for block_start in range(0, len(vocabulary), MAX_MATRIX_COLUMNS):
        in_block = (token_index >= block_start) & (
            token_index < block_start + MAX_MATRIX_COLUMNS
        )
        matrix = np.zeros(
            (len(tile), min(MAX_MATRIX_COLUMNS, len(vocabulary) - block_start)),
            np.float32,
        )
        matrix[set_index[in_block], token_index[in_block] - block_start] = 1
        overlaps += (matrix[is_row] @ matrix[~is_row].T).astype(np.int64)
    rows, columns = np.nonzero(
        (100 + min_percent) * overlaps
        >= min_percent * (sizes[is_row, None] + sizes[~is_row])
    )
    return pa.table(
        contract_edges(component[is_row][rows], component[~is_row][columns])
    ).filter(pc.field("node") != pc.field("root"))
