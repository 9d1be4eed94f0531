"""Exact edit distance for batches of sequence pairs, using the diagonal-transition algorithm.

For each cost, a wavefront holds the furthest reachable query offset on every diagonal
(Ukkonen 1985). Running time grows with the length plus the square of the distance, rather than with the
product of the lengths. Comparison is case-insensitive, and letters other than ACGT never match.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from strandline.kernels.affine import encode

# Maximum number of bases compared per step when extending a match.
MAX_STRIDE = 256

UNREACHED = -(1 << 30)


def compute_edit_distances(
    queries: pa.Array, targets: pa.Array, upper_bounds: np.ndarray | None = None
) -> np.ndarray:
    """Return the minimum number of substitutions, insertions and deletions that turn each target into its query.

    `upper_bounds` holds the edit counts of any known alignments. Diagonals that cannot reach the final diagonal
    within those bounds are pruned, which does not affect the result.
    """
    query, target = encode(queries, targets)
    query_symbols, target_symbols = (
        np.pad(side.symbols, (0, MAX_STRIDE), "edge") for side in (query, target)
    )
    upper_bounds = (
        np.maximum(query.lengths, target.lengths)
        if upper_bounds is None
        else upper_bounds
    )
    distances = np.zeros(len(queries), np.int64)
    active_pairs = np.arange(len(queries))
    min_diagonal = 0
    wavefront = np.zeros((len(active_pairs), 1), np.int32)
    for cost in count():
        distances[active_pairs] = cost
        n = query.lengths[active_pairs]
        m = target.lengths[active_pairs]
        diagonals = min_diagonal + np.arange(wavefront.shape[1])
        query_pos = (
            np.minimum(wavefront, n[:, None]) + query.starts[active_pairs, None]
        ).ravel()
        target_pos = (
            np.minimum(wavefront + diagonals, m[:, None])
            + target.starts[active_pairs, None]
        ).ravel()
        wavefront += _compute_match_lengths(
            query_symbols, target_symbols, query_pos, target_pos
        ).reshape(wavefront.shape)

        final_index = m - n - min_diagonal
        final_offset = wavefront[
            np.arange(len(active_pairs)), np.clip(final_index, 0, len(diagonals) - 1)
        ]
        unfinished = (
            (final_index < 0) | (final_index >= len(diagonals)) | (final_offset < n)
        )
        if not unfinished.any():
            return distances
        active_pairs = active_pairs[unfinished]
        final_index = final_index[unfinished] + 1
        padded = np.full((len(active_pairs), len(diagonals) + 4), UNREACHED, np.int32)
        padded[:, 2:-2] = wavefront[unfinished]
        wavefront = np.maximum(
            np.maximum(padded[:, 1:-1], padded[:, 2:]) + 1, padded[:, :-2]
        )
        edit_budget = upper_bounds[active_pairs] - cost - 1
        band_start = max((final_index - edit_budget).min(), 0)
        wavefront = wavefront[:, band_start : (final_index + edit_budget).max() + 1]
        min_diagonal = min_diagonal - 1 + band_start


def _compute_match_lengths(
    left: np.ndarray, right: np.ndarray, left_pos: np.ndarray, right_pos: np.ndarray
) -> np.ndarray:
    """Return the common prefix length at each pair of positions.

    Most matches end within one 64-bit word. Longer ones are extended in strides.
    """
    diff_bits = _as_uint64_view(left)[left_pos] ^ _as_uint64_view(right)[right_pos]
    lengths = (np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3).astype(np.int32)
    active = np.flatnonzero(diff_bits == 0)
    stride = 64
    while len(active):
        n_matched = lengths[active]
        mismatches = (
            sliding_window_view(left, stride)[left_pos[active] + n_matched]
            != sliding_window_view(right, stride)[right_pos[active] + n_matched]
        )
        first_mismatch = mismatches.argmax(axis=1)
        all_match = (first_mismatch == 0) & ~mismatches[:, 0]
        lengths[active] = n_matched + np.where(all_match, stride, first_mismatch)
        active = active[all_match]
        stride = min(4 * stride, MAX_STRIDE)
    return lengths


def _as_uint64_view(symbols: np.ndarray) -> np.ndarray:
    """Return a view that reads the eight symbols starting at each position as one little-endian uint64."""
    return np.ndarray(len(symbols) - 7, "<u8", symbols, strides=(1,))
