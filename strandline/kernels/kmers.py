"""Find the k-mers and minimizers in an Arrow batch of sequences."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of bases processed at a time. This keeps the working arrays in cache regardless of sequence length.
BASES_PER_CHUNK = 1 << 17

INVALID_BASE = 4
BYTE_TO_BASE_CODE = np.full(256, INVALID_BASE, np.uint8)
BYTE_TO_BASE_CODE[list(b"ACGTacgt")] = [0, 1, 2, 3, 0, 1, 2, 3]


class Kmers(NamedTuple):
    """Parallel arrays with one entry per k-mer occurrence, sorted by `row` and `pos`."""

    row: np.ndarray
    pos: np.ndarray
    code: np.ndarray
    hash: np.ndarray
    rev: np.ndarray


def find_kmers(
    sequences: pa.Array,
    k: int,
    w: int = 1,
    palindromes: bool = False,
    chunk_size: int = BASES_PER_CHUNK,
) -> Iterator[Kmers]:
    """Yield minimizers chunk by chunk: the k-mers with the smallest hash in a window of `w` consecutive valid k-mers.

    With `w=1`, every valid k-mer is yielded. `code` is the canonical (smaller) base-4 code of the two
    strands, and `rev` is true if it comes from the reverse strand. A k-mer that is its own reverse
    complement has no defined strand and is included only if `palindromes` is set.
    """
    seq_bytes, starts = concatenate_sequences(sequences)
    for chunk_start in range(0, len(seq_bytes), chunk_size):
        overlap = min(chunk_start, w - 1)
        base_codes = BYTE_TO_BASE_CODE[
            seq_bytes[chunk_start - overlap : chunk_start + chunk_size + k + w - 2]
        ]
        if len(base_codes) < k + w - 1:
            continue
        code, rev, valid = _compute_canonical_codes(base_codes, k, palindromes)
        hashes = hash_kmer_codes(code, k)
        selected = overlap + np.flatnonzero(
            _is_minimizer(hashes, valid, w)[overlap : overlap + chunk_size]
        )
        if len(selected):
            offset = selected + (chunk_start - overlap)
            row = np.searchsorted(starts, offset, side="right") - 1
            yield Kmers(
                row,
                offset - starts[row],
                code[selected].astype(np.int64),
                hashes[selected].astype(np.int64),
                rev[selected],
            )


def hash_kmer_codes(code: np.ndarray, k: int) -> np.ndarray:
    """Apply an invertible hash to unsigned k-mer codes; the NumPy equivalent of `functions.dna.hash_kmer_code`."""
    mask = code.dtype.type(4**k - 1)
    x = (~code + (code << 21)) & mask
    x = ((x ^ (x >> 24)) * 265) & mask
    x = ((x ^ (x >> 14)) * 21) & mask
    x ^= x >> 28
    return (x + (x << 31)) & mask


def concatenate_sequences(sequences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all sequences as one array (one byte per character, an N after each sequence) and their start offsets."""
    empty, separator = (pa.scalar(text, pa.large_string()) for text in ("", "N"))
    text = pc.binary_join_element_wise(
        sequences.cast(pa.large_string()).fill_null(empty), empty, separator
    )
    _, offsets, data = text.buffers()
    starts = np.frombuffer(offsets, np.int64, len(text) + 1)
    seq_bytes = np.frombuffer(data, np.uint8, starts[-1])
    if seq_bytes.max(initial=0) < 0x80:
        return seq_bytes, starts
    continuation_bytes = np.flatnonzero((seq_bytes & 0xC0) == 0x80)
    return np.delete(seq_bytes, continuation_bytes), starts - np.searchsorted(
        continuation_bytes, starts
    )


def _compute_canonical_codes(
    base_codes: np.ndarray, k: int, palindromes: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the canonical code, strand and validity of the k-mer at each position."""
    bases = (base_codes & 3).astype(np.uint32 if k < 16 else np.uint64)
    forward = _pack_kmers(bases, k)
    reverse = _pack_kmers(3 - bases[::-1], k)[::-1]
    valid = (_sliding_window_reduce(np.maximum, base_codes, k) < INVALID_BASE) & (
        (forward != reverse) | palindromes
    )
    return np.minimum(forward, reverse), reverse < forward, valid


def _pack_kmers(bases: np.ndarray, k: int) -> np.ndarray:
    """Pack the k bases starting at each position into a base-4 integer, using recursive doubling."""
    if k == 1:
        return bases
    half = k // 2
    half_codes = _pack_kmers(bases, half)
    even_length_codes = (half_codes[:-half] << (2 * half)) | half_codes[half:]
    return (
        (even_length_codes[:-1] << 2) | bases[k - 1 :] if k % 2 else even_length_codes
    )


def _sliding_window_reduce(
    reduce_op: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    """Return the minimum or maximum of every window of `width` consecutive values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reduce_op(values[:-step], values[step:])
        current_width += step
    return values


def _is_minimizer(hashes: np.ndarray, valid: np.ndarray, w: int) -> np.ndarray:
    # Invalid k-mers are masked to 0, so no valid k-mer can equal the minimum of a window that contains one.
    masked_hashes = (hashes + 1) * valid
    window_minimum = np.pad(_sliding_window_reduce(np.minimum, masked_hashes, w), w - 1)
    return valid & (
        masked_hashes == _sliding_window_reduce(np.maximum, window_minimum, w)
    )
