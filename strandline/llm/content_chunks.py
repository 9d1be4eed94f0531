"""Content-defined chunking of texts, with a cache of the unit end offsets in each chunk.

A chunk boundary depends only on the bytes just before it, so a passage splits into the same chunks in every text
that contains it, regardless of position (the Gear hash of Xia et al., "FastCDC", USENIX ATC 2016).
"""

import re
from array import array
from bisect import bisect_left
from collections import OrderedDict
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from strandline.llm.words import mix64

# The rolling hash covers 16 bytes, and one position in 2**CHUNK_BITS hashes low enough to be a boundary.
WINDOW_BYTES = 16
CHUNK_BITS = 9
MIN_CHUNK_BYTES = 64

# Per-task memory budget for the chunk cache, and the estimated Python overhead per entry.
MAX_CACHE_BYTES = 32 << 20
ENTRY_OVERHEAD_BYTES = 300

_GEAR_TABLE = mix64(np.arange(1, 257)).astype(np.uint16)


class ChunkSummary(NamedTuple):
    """A chunk's length and the exclusive end offset of each unit that ends in it, both in code points."""

    n_chars: int
    unit_ends: Sequence[int]


class ChunkCache:
    """An LRU cache of chunk summaries, limited to `max_bytes` in total.

    Chunks are looked up by hash and then compared byte for byte, so hash collisions and cache state never affect
    results. `unit_end_pattern` is a regular expression matching the single character that ends a unit.
    """

    def __init__(self, unit_end_pattern: str, max_bytes: int = MAX_CACHE_BYTES):
        self.unit_end = re.compile(unit_end_pattern)
        self.free_bytes = max_bytes
        self.summaries: OrderedDict[bytes, ChunkSummary] = OrderedDict()
        self.n_reused = 0

    def summary(self, chunk: bytes) -> ChunkSummary:
        """Return the summary of a UTF-8 chunk, decoding and scanning it only on a cache miss."""
        if cached := self.summaries.get(chunk):
            self.summaries.move_to_end(chunk)
            self.n_reused += 1
            return cached
        text = chunk.decode()
        summary = ChunkSummary(
            len(text),
            array("I", (match.end() for match in self.unit_end.finditer(text))),
        )
        self.summaries[chunk] = summary
        self.free_bytes -= _estimate_entry_bytes(chunk, summary)
        while self.free_bytes < 0:
            self.free_bytes += _estimate_entry_bytes(
                *self.summaries.popitem(last=False)
            )
        return summary


class UnitLayout:
    """The unit offsets of one text, derived from prefix sums over its chunks. Unterminated trailing text is a unit."""

    def __init__(self, chunks: Sequence[ChunkSummary]):
        self.chunks = chunks
        self.chars_before = list(
            accumulate((chunk.n_chars for chunk in chunks), initial=0)
        )
        self.ends_before = list(
            accumulate((len(chunk.unit_ends) for chunk in chunks), initial=0)
        )
        n_terminated = self.ends_before[-1]
        self.n_units = n_terminated + (
            self.offset_after(n_terminated) < self.chars_before[-1]
        )

    def offset_after(self, n_units: int) -> int:
        """Return the number of code points in the first `n_units` units."""
        if n_units == 0:
            return 0
        if n_units > self.ends_before[-1]:
            return self.chars_before[-1]
        index = bisect_left(self.ends_before, n_units) - 1
        return (
            self.chars_before[index]
            + self.chunks[index].unit_ends[n_units - self.ends_before[index] - 1]
        )


def chunk_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield each text as a list of UTF-8 chunks split on character boundaries. Empty and null texts have no chunks."""
    encoded_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    buffer = b"".join(encoded_texts)
    offsets = np.cumsum([0, *map(len, encoded_texts)])
    boundaries = np.union1d(
        _find_chunk_boundaries(np.frombuffer(buffer, np.uint8)), offsets
    )
    chunks = [buffer[start:end] for start, end in pairwise(boundaries.tolist())]
    for first, end in pairwise(np.searchsorted(boundaries, offsets).tolist()):
        yield chunks[first:end]


def _find_chunk_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the positions where the rolling hash `h = 2 * h + gear[byte]` is low, vectorized by window doubling."""
    hashes, width = _GEAR_TABLE[data], 1
    while width < WINDOW_BYTES:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    boundaries = np.flatnonzero(hashes >> (WINDOW_BYTES - CHUNK_BITS) == 0)
    boundaries = boundaries[data[boundaries] & 0xC0 != 0x80]
    return boundaries[np.diff(boundaries, prepend=-MIN_CHUNK_BYTES) >= MIN_CHUNK_BYTES]


def _estimate_entry_bytes(chunk: bytes, summary: ChunkSummary) -> int:
    return ENTRY_OVERHEAD_BYTES + len(chunk) + 4 * len(summary.unit_ends)
