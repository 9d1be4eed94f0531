"""Collinear chaining of the matches between two texts, and word-level alignment of each chain.

A run (x, y, length) aligns `length` words starting at position x of a text with those starting at y of its source.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from math import inf

Run = Sequence[int]

# Chain penalty per skipped word on either side. A matched word scores 1.
GAP_COST = 0.1

# A chain is split where either side skips more words than this, and the parts are aligned separately.
MAX_GAP_WORDS = 200

# An alignment is split at a gap whose edit distance exceeds both this and a third of its word count.
MAX_GAP_EDITS = 12

# Extension beyond the outermost seeds skips an edit of up to three words if this many matching words follow.
RESYNC_WORDS = 4
_SKIP_OFFSETS = sorted(((i, j) for i in range(4) for j in range(4) if i or j), key=max)


class MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries in logarithmic time. The queried index itself is excluded."""

    def __init__(self, size: int, min_value: tuple):
        self.least = min_value
        self.tree = [min_value] * (size + 1)

    def store(self, index: int, value: tuple) -> None:
        index += 1
        while index < len(self.tree):
            self.tree[index] = max(self.tree[index], value)
            index += index & -index

    def before(self, index: int) -> tuple:
        prefix_max = self.least
        while index:
            prefix_max = max(prefix_max, self.tree[index])
            index -= index & -index
        return prefix_max


def score_runs(runs: Sequence[Run], seed_words: int) -> tuple[list[float], list[int]]:
    """Return the best score of a chain ending at each run, and the run's predecessor in that chain (-1 if none).

    `runs` must be in text order. A run can follow any run whose last seed is earlier in the source. The gap cost
    separates into one term per run, so the best predecessor is a prefix maximum over source positions.
    """
    last_seed_positions = sorted({y + length - seed_words for _, y, length in runs})
    tree = MaxFenwickTree(len(last_seed_positions), (-inf, -1))
    scores, predecessors = [], []
    for index, (x, y, length) in enumerate(runs):
        best_score, predecessor = tree.before(bisect_left(last_seed_positions, y))
        gain = best_score - GAP_COST * (x + y)
        scores.append(length + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else -1)
        seed_offset = length - seed_words
        tree.store(
            bisect_left(last_seed_positions, y + seed_offset),
            (scores[-1] + GAP_COST * (x + y + 2 * seed_offset), index),
        )
    return scores, predecessors


def chain_runs(runs: Sequence[Run], seed_words: int) -> Iterator[list[Run]]:
    """Partition runs into collinear chains, highest score first. Each run belongs to exactly one chain."""
    scores, predecessors = score_runs(runs, seed_words)
    unused = set(range(len(runs)))
    for current in sorted(unused, key=lambda index: -scores[index]):
        chain: list[Run] = []
        while current in unused:
            x, y, length = runs[current]
            if (
                chain
                and max(chain[-1][0] - x, chain[-1][1] - y) - length > MAX_GAP_WORDS
            ):
                break
            unused.remove(current)
            chain.append(runs[current])
            current = predecessors[current]
        if chain:
            yield chain[::-1]


def align_chain(
    text: list[int], source: list[int], chain: Sequence[Run]
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield the well-aligned segments of a chain as (start, end, source start, source end, edits)."""
    segments: list[list[int]] = []
    end = source_end = 0
    for x, y, length in chain:
        overlap = max(end - x, source_end - y, 0)
        if overlap >= length:
            continue
        x = x + overlap
        y = y + overlap
        length = length - overlap
        gap_edits = (
            edit_distance(text[end:x], source[source_end:y]) if segments else inf
        )
        if gap_edits > max(MAX_GAP_EDITS, (x - end) / 3):
            segments.append([x, x, y, y, 0])
            gap_edits = 0
        end, source_end = x + length, y + length
        text_words = text[x:end]
        source_words = source[y:source_end]
        run_edits = (
            0
            if text_words == source_words
            else sum(map(int.__ne__, text_words, source_words))
        )
        start, _, source_start, _, edits = segments[-1]
        segments[-1] = [
            start,
            end,
            source_start,
            source_end,
            edits + gap_edits + run_edits,
        ]

    for start, end, source_start, source_end, edits in segments:
        left, source_left, left_edits = extend(
            text[:start][::-1], source[:source_start][::-1]
        )
        right, source_right, right_edits = extend(text[end:], source[source_end:])
        edits += left_edits + right_edits
        yield start - left, end + right, source_start - source_left, source_end + source_right, edits


def extend(text: list[int], source: list[int]) -> tuple[int, int, int]:
    """Align the prefixes of both inputs, allowing small edits, and return (text words, source words, edits)."""
    x = y = edits = 0
    while True:
        while x < len(text) and y < len(source) and text[x] == source[y]:
            x, y = x + 1, y + 1
        for i, j in _SKIP_OFFSETS:
            lookahead = text[x + i : x + i + RESYNC_WORDS]
            if (
                len(lookahead) == RESYNC_WORDS
                and lookahead == source[y + j : y + j + RESYNC_WORDS]
            ):
                x, y, edits = x + i, y + j, edits + max(i, j)
                break
        else:
            return x, y, edits


def edit_distance(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the Levenshtein distance, storing one DP column as two bit vectors (bit-parallel; Myers 1999)."""
    match_masks: dict[int, int] = {}
    for position, word in enumerate(left):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(left)) - 1
    vert_pos, vert_neg = full_mask, 0
    for word in right:
        matches = match_masks.get(word, 0)
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return len(right) + vert_pos.bit_count() - vert_neg.bit_count()
