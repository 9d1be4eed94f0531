"""Vectorized tokenization of texts into 64-bit word and n-gram hashes, computed directly on Arrow buffers."""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Two definitions of a word: a whitespace-delimited token, or a run of digits, lowercase letters and non-ASCII characters.
SPACED_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
PLAIN_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Process texts in batches of about this size so that the intermediate arrays fit in the CPU cache.
TARGET_BATCH_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST, _SECOND = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)

_LOW_BYTE_MASKS = np.uint64([(1 << 8 * n) - 1 for n in range(9)])


def build_byte_classes(*patterns: str) -> bytes:
    """Build a lookup table from each byte to the 1-based index of the first matching pattern, or 0 if none matches."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.fullmatch(pattern, chr(byte))
            ),
            0,
        )
        for byte in range(256)
    )


SPACED_WORD_CLASSES = build_byte_classes(SPACED_WORD_PATTERN)
PLAIN_WORD_CLASSES = build_byte_classes(PLAIN_WORD_PATTERN)


class TokenizedTexts:
    """A batch of texts tokenized into flat arrays. A word is a run of bytes of one nonzero class; null texts have no words.

    Attributes:
        raw: The concatenated UTF-8 bytes of the texts, ASCII-lowercased if `lower` is set.
        offsets, bounds: The index of each text's first byte and first word, followed by the totals.
        counts: The word count of each text.
        starts, ends, hashes: Each word's byte span in `raw`, and its hash.
        owner, position: The index of each word's text, and the word's 0-based position in that text.
    """

    def __init__(
        self, texts: pa.Array, classes: bytes = SPACED_WORD_CLASSES, lower: bool = False
    ):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        raw = data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
        self.raw = raw.lower() if lower else raw
        self.offsets = offsets - offsets[0]

        class_ids = self.classify(classes)
        is_boundary = np.ones(len(class_ids) + 1, bool)
        np.not_equal(class_ids[1:], class_ids[:-1], out=is_boundary[1:-1])
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(class_ids[boundaries[:-1]] != 0)
        self.starts = boundaries[word_runs]
        self.ends = boundaries[word_runs + 1]
        self.hashes = _hash_spans(self.raw, self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)
        self.owner, self.position = expand_counts(self.counts)

    def classify(self, classes: bytes) -> np.ndarray:
        """Return the class of each byte."""
        return np.frombuffer(self.raw.translate(classes), np.uint8)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and hash of every n-gram that does not cross a text boundary."""
        hashes = hash_windows(self.hashes, n)
        starts = np.flatnonzero(self.owner[: len(hashes)] == self.owner[n - 1 :])
        return starts, hashes[starts]

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the same as `ngrams`, plus one shingle for each text with at least one but fewer than `n` words."""
        starts, hashes = self.ngrams(n)
        short_texts = np.flatnonzero((self.counts > 0) & (self.counts < n))
        if not len(short_texts):
            return starts, hashes
        short_starts = self.bounds[short_texts]
        sizes = self.counts[short_texts]
        short_hashes = np.empty(len(short_texts), np.uint64)
        for size in np.unique(sizes):
            short_hashes[sizes == size] = hash_windows(self.hashes, size)[
                short_starts[sizes == size]
            ]
        insert_indices = np.searchsorted(starts, short_starts)
        return np.insert(starts, insert_indices, short_starts), np.insert(
            hashes, insert_indices, short_hashes
        )

    def per_text(
        self, words: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the selected words in each text, or sum their `weights` if given."""
        return np.bincount(self.owner[words], weights, len(self.counts))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `TARGET_BATCH_BYTES` of `column`. Larger values are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff(np.cumsum(sizes) // TARGET_BATCH_BYTES, prepend=-1)
        )
        for start, length in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, length)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit values."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def hash_windows(values: np.ndarray, n: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of `n` values."""
    n_windows = max(len(values) - n + 1, 0)
    hashes = values[:n_windows].astype(np.uint64)
    for offset in range(1, n):
        hashes *= _STEP
        hashes += values[offset : offset + n_windows]
    return mix64(hashes)


def flag_duplicates(
    hashes: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each hash occurs earlier in its group, and whether it occurs anywhere else in its group."""
    keys = hashes + groups.astype(np.uint64) * _STEP
    order = np.argsort(keys)
    keys = keys[order]
    is_run_start = np.ones(len(keys) + 1, bool)
    np.not_equal(keys[1:], keys[:-1], out=is_run_start[1:-1])
    duplicate_idx = np.flatnonzero(~(is_run_start[:-1] & is_run_start[1:]))
    has_duplicate = np.zeros(len(keys), bool)
    has_duplicate[order[duplicate_idx]] = True
    seen_before = has_duplicate.copy()
    seen_before[
        np.minimum.reduceat(
            order[duplicate_idx], np.flatnonzero(is_run_start[duplicate_idx])
        )
    ] = False
    return seen_before, has_duplicate


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the sizes of consecutive groups into each element's group index and its position within the group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def to_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split `values` into consecutive lists with the lengths given by `counts`."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), values
    )


def _hash_spans(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte spans by summing the hashes of their 8-byte chunks, each salted with its position."""
    chunks = np.ndarray(len(raw) + 1, "<u8", raw + bytes(8), strides=1)
    lengths = ends - starts
    hashes = mix64(
        (chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * _STEP
    )
    long_spans = np.flatnonzero(lengths > 8)
    span_idx, chunk_idx = expand_counts((lengths[long_spans] - 1) // 8)
    offsets = starts[long_spans][span_idx] + 8 * (chunk_idx + 1)
    chunk_hashes = mix64(
        (
            chunks[offsets]
            & _LOW_BYTE_MASKS[np.minimum(ends[long_spans][span_idx] - offsets, 8)]
        )
        ^ mix64(chunk_idx + 1)
    )
    hashes[long_spans] += np.add.reduceat(chunk_hashes, np.flatnonzero(chunk_idx == 0))
    return hashes
