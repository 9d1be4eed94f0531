"""K-mer sketches computed over one Arrow batch of sequences."""

import numpy as np
import pyarrow as pa

from strandline.kernels.batches import rank_in_runs, find_run_starts
from strandline.kernels.kmers import find_kmers

EMPTY_BIN = np.uint32(0xFFFFFFFF)


def compute_minhash_signatures(sequences: pa.Array, k: int, n_bins: int) -> np.ndarray:
    """Return each sequence's minimum 32-bit hash in each of `n_bins` bins, or `EMPTY_BIN` if the bin is empty.

    Each k-mer is hashed once for all bins (one-permutation hashing; Li, Owen and Zhang 2012).
    """
    signatures = np.full(len(sequences) * n_bins, EMPTY_BIN)
    for kmers in find_kmers(sequences, k):
        hashes = _splitmix64(kmers.code)
        flat_index = kmers.row * n_bins + ((hashes >> 32) * n_bins >> 32).astype(
            np.int64
        )
        np.minimum.at(signatures, flat_index, hashes.astype(np.uint32) >> 1)
    return signatures.reshape(-1, n_bins)


def compress_signatures(signatures: np.ndarray) -> np.ndarray:
    """Compress signatures to one byte per bin, with 0 for empty bins. Collisions add at most 1/255 to a similarity."""
    return np.where(signatures == EMPTY_BIN, 0, 1 + signatures % 255).astype(np.uint8)


def estimate_jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from compressed signatures: matching bins over bins non-empty on either side."""
    non_empty = (left | right) != 0
    return np.count_nonzero(non_empty & (left == right), axis=1) / np.count_nonzero(
        non_empty, axis=1
    )


def compute_bottom_k_hashes(
    sequences: pa.Array, k: int, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (rows, hashes) for each sequence's `n` smallest distinct k-mer hashes, a uniform sample of its k-mers."""

    def select_bottom_k(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        pairs = np.stack([row, hashes])[:, np.lexsort((hashes, row))]
        pairs = pairs[:, find_run_starts(*pairs)]
        return pairs[:, rank_in_runs(find_run_starts(pairs[0]), pairs.shape[1]) < n]

    partial_sketches = [
        select_bottom_k(kmers.row, kmers.hash) for kmers in find_kmers(sequences, k)
    ]
    row, hashes = select_bottom_k(
        *np.concatenate([np.empty((2, 0), np.int64), *partial_sketches], axis=1)
    )
    return row, hashes


def count_canonical_kmers(sequences: pa.Array, k: int) -> np.ndarray:
    """Count the k-mers of each sequence. A k-mer and its reverse complement share one column."""
    place_values = 4 ** np.arange(k)
    codes = np.arange(4**k)
    is_canonical = (
        codes <= (3 - codes[:, None] // place_values % 4) @ place_values[::-1]
    )
    column_by_code = np.cumsum(is_canonical) - 1
    n_columns = np.count_nonzero(is_canonical)
    counts = np.zeros(len(sequences) * n_columns, np.int64)
    for kmers in find_kmers(sequences, k, palindromes=True):
        np.add.at(counts, kmers.row * n_columns + column_by_code[kmers.code], 1)
    return counts.reshape(-1, n_columns)


class FrequentItems:
    """Misra-Gries heavy-hitters summary.

    Counts are underestimated by at most `total / (capacity + 1)`. The bound also holds when summaries are summed.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.total = 0
        self.items = np.empty(0, np.int64)
        self.counts = np.empty(0, np.int64)

    def add(self, items: np.ndarray) -> None:
        self.total += len(items)
        merged, inverse = np.unique(
            np.concatenate([self.items, items]), return_inverse=True
        )
        counts = np.bincount(inverse[len(self.items) :], minlength=len(merged))
        counts[inverse[: len(self.items)]] += self.counts
        if len(merged) > self.capacity:
            counts -= np.partition(counts, -self.capacity - 1)[-self.capacity - 1]
        self.items, self.counts = merged[counts > 0], counts[counts > 0]


def _splitmix64(codes: np.ndarray) -> np.ndarray:
    """Hash codes to 64 bits with the SplitMix64 finalizer."""
    x = codes.astype(np.uint64) + 0x9E3779B97F4A7C15
    x = (x ^ (x >> 30)) * 0xBF58476D1CE4E5B9
    x = (x ^ (x >> 27)) * 0x94D049BB133111EB
    return x ^ (x >> 31)
