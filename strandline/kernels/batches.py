"""Helpers for Arrow batches whose rows are sorted by group key."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def rank_in_runs(starts: np.ndarray, n_rows: int) -> np.ndarray:
    """Return each row's zero-based position within its run."""
    return np.arange(n_rows) - np.repeat(starts, np.diff(starts, append=n_rows))


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the row indices in `batch` at which a new group of `keys` starts."""
    return find_run_starts(*(batch[key].to_numpy(zero_copy_only=False) for key in keys))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input into batches of about `min_rows` rows, splitting only at group boundaries."""
    buffer: list[pa.RecordBatch] = []
    n_buffered = 0
    for batch in batches:
        n_buffered += len(batch)
        split_index = (
            find_group_starts(batch, keys).max(initial=0)
            if n_buffered >= min_rows
            else 0
        )
        if split_index:
            buffer.append(batch[:split_index])
            yield _concat_and_clear(buffer)
            n_buffered = len(batch) - split_index
        buffer.append(batch[split_index:])
    if n_buffered:
        yield _concat_and_clear(buffer)


def rebatch_by_rows(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch the input into batches of `n_rows` rows. The last batch may be smaller."""
    buffer: list[pa.RecordBatch] = []
    rows_needed = n_rows
    for batch in batches:
        while len(batch) >= rows_needed:
            buffer.append(batch[:rows_needed])
            yield _concat_and_clear(buffer)
            batch, rows_needed = batch[rows_needed:], n_rows
        buffer.append(batch)
        rows_needed -= len(batch)
    if rows_needed < n_rows:
        yield _concat_and_clear(buffer)


def slice_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield zero-copy slices that each hold under `n_bytes` of the string `column`, excluding their first row."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, stop in pairwise(
            [*find_run_starts(end_offsets // n_bytes).tolist(), len(batch)]
        ):
            yield batch[start:stop]


def _concat_and_clear(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the batches and clear `buffer`, so rows are not held in memory twice while the result is in use."""
    combined = pa.concat_batches(buffer)
    buffer.clear()
    return combined
