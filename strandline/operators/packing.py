"""Co-locates rows by key with a compressed shuffle, for very large tables of integer and boolean columns.

Spark shuffles eight bytes per field, and sorts and spills row by row. This module hash-partitions the keys instead, and
each task sends its rows for a partition as one compressed block of byte planes (the same byte of all rows is adjacent).
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from strandline.kernels.batches import (
    find_group_starts,
    rebatch_by_rows,
    find_run_starts,
    rebatch_by_group,
)
from strandline.runtime import get_parallelism

# Rows packed or unpacked at a time. Higher values produce larger blocks, which compress better.
STEP_ROWS = 1 << 20

PARTITIONS_PER_TASK = 16

_BLOCK_SCHEMA = "part bigint, n_rows bigint, block binary"

Batches = Iterator[pa.RecordBatch]


def map_packed(
    df: DataFrame,
    key: str,
    n_parts: int,
    func: Callable[[Batches], Batches],
    schema: str,
    *,
    alike: Sequence[str] = (),
    combine: Callable[[Batches], Batches] = iter,
) -> DataFrame:
    """Apply `func` to unsorted batches of `df`, where all rows with the same `key` are in the same batch.

    Choose `n_parts` for about `STEP_ROWS` rows per partition. A larger partition stays compressed and is unpacked one
    sub-partition at a time. `alike` lists secondary sort columns: rows of a key that match on them are stored together,
    which improves compression if those rows are similar.
    `combine` is an optional map-side combiner that reduces the rows before packing. It must preserve the columns.
    """
    arrow_schema = to_arrow_schema(df.schema)
    return (
        df.mapInArrow(
            lambda batches: _pack_batches(combine(batches), key, n_parts, alike),
            _BLOCK_SCHEMA,
        )
        .repartition(
            max(get_parallelism(df.sparkSession), n_parts // PARTITIONS_PER_TASK),
            "part",
        )
        .sortWithinPartitions("part")
        .mapInArrow(
            lambda blocks: func(_unpack_batches(blocks, key, n_parts, arrow_schema)),
            schema,
        )
    )


def _pack_batches(
    batches: Iterable[pa.RecordBatch], key: str, n_parts: int, alike: Sequence[str] = ()
) -> Batches:
    # Unlike a loop, `map` releases each batch before the next one is built.
    return map(
        lambda batch: _encode_blocks(batch, key, n_parts, alike),
        rebatch_by_rows(batches, STEP_ROWS),
    )


def _encode_blocks(
    batch: pa.RecordBatch, key: str, n_parts: int, alike: Sequence[str]
) -> pa.RecordBatch:
    partition_ids = (_hash_keys(batch[key]) % n_parts).astype(
        np.min_scalar_type(n_parts)
    )
    order = np.lexsort(
        (*(_to_zero_filled_numpy(batch[name]) for name in (*alike, key)), partition_ids)
    )
    block_starts, (_, plane_ends) = find_run_starts(
        partition_ids[order]
    ), _get_byte_plane_layout(batch.schema)
    planes = np.empty((plane_ends[-1], len(batch)), np.uint8)
    for name, column, column_planes in zip(
        batch.column_names,
        batch.columns,
        np.split(planes, plane_ends[:-1]),
        strict=True,
    ):
        values = _to_zero_filled_numpy(column)[order]
        if name == key:
            first_keys = values[block_starts]
            values[1:] = np.diff(values)
            values[block_starts] = first_keys
        column_planes[:-1], column_planes[-1] = (
            values.view(np.uint8).reshape(len(batch), -1).T,
            _to_zero_filled_numpy(column.is_null())[order],
        )
    codec = pa.Codec("zstd")
    offsets = np.append(block_starts, len(batch))
    blocks = [
        codec.compress(planes[:, start:end].tobytes(), asbytes=True)
        for start, end in pairwise(offsets)
    ]
    return pa.record_batch(
        {
            "part": partition_ids[order[block_starts]].astype(np.int64),
            "n_rows": np.diff(offsets),
            "block": blocks,
        }
    )


def _unpack_batches(
    batches: Iterable[pa.RecordBatch], key: str, n_parts: int, arrow_schema: pa.Schema
) -> Batches:
    for batch in rebatch_by_group(batches, ["part"], min_rows=1):
        for partition in _split_batch(batch, find_group_starts(batch, ["part"])):
            row_ends = np.cumsum(partition["n_rows"].to_numpy())
            n_subpartitions, block_groups = ceil(
                row_ends[-1] / STEP_ROWS
            ), _split_batch(partition, find_run_starts(row_ends // STEP_ROWS))
            for subpartition_id in range(n_subpartitions):
                decoded = (
                    _decode_blocks(blocks, key, arrow_schema) for blocks in block_groups
                )
                filtered = [
                    rows.filter(
                        _hash_keys(rows[key]) // n_parts % n_subpartitions
                        == subpartition_id
                    )
                    for rows in decoded
                ]
                if any(map(len, filtered)):
                    yield (
                        filtered[0]
                        if len(filtered) == 1
                        else pa.concat_batches(filtered)
                    )


def _decode_blocks(
    blocks: pa.RecordBatch, key: str, arrow_schema: pa.Schema
) -> pa.RecordBatch:
    codec = pa.Codec("zstd")
    row_counts = blocks["n_rows"].to_numpy()
    dtypes, plane_ends = _get_byte_plane_layout(arrow_schema)
    decompressed = map(
        codec.decompress,
        blocks["block"].to_pylist(),
        (plane_ends[-1] * row_counts).tolist(),
    )
    planes = np.hstack(
        [
            np.frombuffer(block, np.uint8).reshape(plane_ends[-1], -1)
            for block in decompressed
        ]
    )
    columns = {}
    for name, dtype, column_planes in zip(
        arrow_schema.names, dtypes, np.split(planes, plane_ends[:-1]), strict=True
    ):
        values = column_planes[:-1].T.flatten().view(dtype)
        if name == key:
            prefix_sums = np.cumsum(values, dtype=dtype)
            values = prefix_sums - np.repeat(
                (prefix_sums - values)[np.cumsum(row_counts) - row_counts], row_counts
            )
        columns[name] = pa.array(
            values,
            mask=column_planes[-1].view(bool) if column_planes[-1].any() else None,
        )
    return pa.record_batch(columns)


def _get_byte_plane_layout(
    arrow_schema: pa.Schema,
) -> tuple[list[np.dtype], np.ndarray]:
    """Return each field's dtype and the end offset of its planes: one plane per byte, plus one for the null mask."""
    dtypes = [
        _to_zero_filled_numpy(pa.array([], field.type)).dtype for field in arrow_schema
    ]
    return dtypes, np.cumsum([dtype.itemsize + 1 for dtype in dtypes])


def _split_batch(batch: pa.RecordBatch, starts: np.ndarray) -> list[pa.RecordBatch]:
    return [batch[start:end] for start, end in pairwise([*starts.tolist(), len(batch)])]


def _to_zero_filled_numpy(column: pa.Array) -> np.ndarray:
    """Convert the column to a NumPy array, replacing nulls with 0."""
    filled = (
        column.fill_null(pa.scalar(0).cast(column.type))
        if column.null_count
        else column
    )
    return filled.to_numpy(zero_copy_only=False)


def _hash_keys(keys: pa.Array) -> np.ndarray:
    """Return a 32-bit hash of each key, so that even regularly spaced ids are distributed uniformly."""
    multiplier = np.uint64(0x9E3779B97F4A7C15)
    mixed = _to_zero_filled_numpy(keys).astype(np.uint64) * multiplier
    return ((mixed ^ mixed >> 32) * multiplier >> 32).view(np.int64)
