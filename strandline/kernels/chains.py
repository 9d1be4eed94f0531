"""Score anchors and split them into chains for many (read, target, strand) groups at once.

Groups are stored contiguously in the arrays, each sorted by x and then y. Scores are integers in
hundredths of a base, so results are reproducible across machines.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from strandline.kernels.batches import find_run_starts

SCORE_SCALE = 100
NO_PREDECESSOR = -1

# Number of anchors whose transitions are scored at a time. This keeps the transition matrices in cache.
ANCHORS_PER_BLOCK = 1024

# One speculative pass over a block costs about as much as this many wavefronts.
WAVES_PER_SPECULATION = 64

UNREACHABLE = np.int64(-(1 << 60))


class Chains(NamedTuple):
    """Chain c consists of the anchors `members[starts[c] : starts[c] + sizes[c]]`, in ascending order."""

    members: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    s1: np.ndarray

    @property
    def first(self) -> np.ndarray:
        return self.members[self.starts]

    @property
    def last(self) -> np.ndarray:
        return self.members[self.starts + self.sizes - 1]


class _AnchorBlock(NamedTuple):
    """A subset of a batch's anchors, with each one's score gain from every candidate predecessor (nearest last).

    `score` covers the whole batch, and row i of `earlier_scores` is a view of the scores before anchor i.
    `alone` is the base score of an anchor with no predecessor.
    """

    anchors: np.ndarray
    gain: np.ndarray
    score: np.ndarray
    earlier_scores: np.ndarray
    alone: int

    def solve_in_waves(self, wave_starts: np.ndarray) -> np.ndarray:
        """Score one wavefront of independent anchors at a time, and return the predecessors."""
        candidate_scores = self.gain.copy()
        for start, stop in pairwise([*wave_starts.tolist(), len(self.anchors)]):
            wave = self.anchors[start:stop]
            candidate_scores[start:stop] += self.earlier_scores[wave]
            self.score[wave] = candidate_scores[start:stop].max(
                axis=1, initial=self.alone
            )
        return self._best_of(candidate_scores)

    def solve_by_guessing(self, attempts: int) -> np.ndarray | None:
        """Find the predecessors by speculative fixed-point iteration, or return None if it does not converge.

        Each attempt scores the anchors along the current predecessors and then updates them. A fixed point
        is the exact answer. A true match converges in two or three attempts, regardless of the number of wavefronts.
        """
        pred = (
            self._best_of(np.where(self.gain > UNREACHABLE, self.alone + 1, 0))
            if attempts
            else None
        )
        for _ in range(attempts):
            self.score[self.anchors] = self._scores_along(pred)
            updated_pred = self._best_of(self.gain + self.earlier_scores[self.anchors])
            if np.array_equal(updated_pred, pred):
                return pred
            pred = updated_pred
        return None

    def _best_of(self, candidate_scores: np.ndarray) -> np.ndarray:
        """Select each anchor's highest-scoring predecessor (nearest on ties), if it beats the base score."""
        distance = 1 + candidate_scores[:, ::-1].argmax(axis=1)
        return np.where(
            candidate_scores[np.arange(len(candidate_scores)), -distance] > self.alone,
            self.anchors - distance,
            NO_PREDECESSOR,
        )

    def _scores_along(self, pred: np.ndarray) -> np.ndarray:
        """Sum the gains along the given predecessors by pointer doubling."""
        n, has_pred = len(pred), pred != NO_PREDECESSOR
        sort_order = np.argsort(self.anchors)
        parent = sort_order[np.searchsorted(self.anchors, pred, sorter=sort_order)]
        pred_in_block = self.anchors[parent] == pred
        step = self.gain[np.arange(n), (pred - self.anchors) * has_pred] + np.where(
            pred_in_block, 0, self.score[pred]
        )
        total = np.append(np.where(has_pred, step, self.alone), 0)
        parent = np.append(np.where(pred_in_block, parent, n), n)
        for _ in range(n.bit_length()):
            total = total + total[parent]
            parent = parent[parent]
        return total[:n]


def compute_chain_scores(
    x: np.ndarray,
    y: np.ndarray,
    rank: np.ndarray,
    k: int,
    max_gap: int,
    lookback: int,
    given: Sequence[int] = (),
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best score of a chain ending at each anchor, and the index of each anchor's predecessor.

    `rank` is an anchor's position within its group. An anchor depends only on lower ranks, so the anchors
    of one rank across all groups form a wavefront that can be scored at once.

    A single group can resume from earlier results: its first anchors then take the scores in `given` and have
    no predecessor.
    """
    base_score = SCORE_SCALE * k
    if max(x.max(initial=0), y.max(initial=0)) <= np.iinfo(np.int32).max:
        x, y = x.astype(np.int32), y.astype(np.int32)
    padded_score = np.full(lookback + len(x), base_score, np.int64)
    score = padded_score[lookback:]
    earlier_scores = sliding_window_view(padded_score, lookback)
    earlier_x, earlier_y = (
        sliding_window_view(np.pad(axis, (lookback, 0)), lookback) for axis in (x, y)
    )
    pred = np.full(len(x), NO_PREDECESSOR)
    gap_cost = _compute_gap_costs(k, max_gap)

    score[: len(given)] = given
    by_rank = np.argsort(rank, kind="stable")[
        max(np.count_nonzero(rank == 0), len(given)) :
    ]
    for block_start in range(0, len(by_rank), ANCHORS_PER_BLOCK):
        anchors = by_rank[block_start : block_start + ANCHORS_PER_BLOCK]
        width = min(lookback, rank[anchors[-1]])
        dx = x[anchors, None] - earlier_x[anchors, -width:]
        dy = y[anchors, None] - earlier_y[anchors, -width:]
        min_delta = np.minimum(dx, dy)
        max_delta = np.maximum(dx, dy)
        eligible = (
            (min_delta > 0)
            & (max_delta <= max_gap)
            & (np.arange(width, 0, -1) <= rank[anchors, None])
        )
        gain = SCORE_SCALE * np.minimum(min_delta, k) - gap_cost.take(
            max_delta - min_delta, mode="clip"
        )

        block = _AnchorBlock(
            anchors,
            np.where(eligible, gain, UNREACHABLE),
            score,
            earlier_scores[:, -width:],
            base_score,
        )
        wave_starts = find_run_starts(rank[anchors])
        speculative_pred = block.solve_by_guessing(
            attempts=len(wave_starts) // WAVES_PER_SPECULATION
        )
        pred[anchors] = (
            block.solve_in_waves(wave_starts)
            if speculative_pred is None
            else speculative_pred
        )
    return score, pred


def split_chains(
    score: np.ndarray, pred: np.ndarray, min_anchors: int, min_score: int
) -> Chains:
    """Split the predecessor forest into disjoint chains, best end anchor first, and filter by size and score.

    A chain that reaches an anchor of a better chain stops there and keeps only its incremental score.
    """
    chain_end = find_best_descendants(score, pred)
    members = np.argsort(chain_end, kind="stable")
    starts = find_run_starts(chain_end[members])
    sizes = np.diff(starts, append=len(members))
    branch_point = pred[members[starts]]
    chain_scores = score[chain_end[members[starts]]] - np.where(
        branch_point == NO_PREDECESSOR, 0, score[branch_point]
    )
    keep = (sizes >= min_anchors) & (chain_scores >= SCORE_SCALE * min_score)
    members = members[np.repeat(keep, sizes)]
    sizes = sizes[keep]
    return Chains(
        members, np.cumsum(sizes) - sizes, sizes, chain_scores[keep] // SCORE_SCALE
    )


def compute_chain_lengths(
    chains: Chains, x: np.ndarray, y: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chain's number of matching bases and its length including gaps."""
    dx, dy = (np.diff(axis[chains.members], prepend=0) for axis in (x, y))
    dx[chains.starts] = dy[chains.starts] = k
    matched = np.minimum(np.minimum(dx, dy), k)
    spanned = np.maximum(dx, dy)
    return np.add.reduceat(matched, chains.starts), np.add.reduceat(
        spanned, chains.starts
    )


def find_best_descendants(score: np.ndarray, pred: np.ndarray) -> np.ndarray:
    """Return each anchor's best descendant (by score, then index) in the predecessor forest, including itself.

    Backtracking from that descendant reaches the anchor first. Pointer doubling finds it in log(longest chain) passes.
    """
    by_score = np.argsort(score, kind="stable")
    best_rank = np.empty_like(by_score)
    best_rank[by_score] = np.arange(len(score))
    ancestor = pred.copy()
    active = np.flatnonzero(ancestor != NO_PREDECESSOR)
    while len(active):
        active_ancestors = ancestor[active]
        np.maximum.at(best_rank, active_ancestors, best_rank[active])
        ancestor[active] = ancestor[active_ancestors]
        active = active[ancestor[active] != NO_PREDECESSOR]
    return by_score[best_rank]


def _compute_gap_costs(k: int, max_gap: int) -> np.ndarray:
    """Return the cost of each diagonal shift d from 0 to `max_gap` bases: k * d + 50 * floor(log2(d))."""
    gap_lengths = np.arange(max_gap + 1, dtype=np.int32)
    return k * gap_lengths + SCORE_SCALE // 2 * np.maximum(
        np.frexp(gap_lengths)[1] - 1, 0
    )
