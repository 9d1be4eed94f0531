"""Summarize the blocks of a long run of anchors and propagate chaining state across block boundaries.

Each block is scored together with the last anchors of the previous block, its incoming anchors. Scores propagate
forwards. Best descendants propagate backwards: an anchor belongs to the chain of its best descendant, which may be
many blocks ahead.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from strandline.kernels.chains import NO_PREDECESSOR, find_best_descendants

NO_DESCENDANT = -1


class BestDescendants(NamedTuple):
    """Per anchor, the score `f` and global index `i` of its best descendant in later blocks, or `NO_DESCENDANT`."""

    f: np.ndarray
    i: np.ndarray


class BlockSummary(NamedTuple):
    """The boundary state of a block, scored with the `assumed` scores of its incoming anchors.

    Each of its last anchors scores `gain` more than the incoming anchor `root`, or just `gain` if its chain starts
    inside the block and `root` is `NO_PREDECESSOR`. `top_f` and `top_i` are the score and global index of each
    incoming anchor's best descendant in the block.
    """

    assumed: np.ndarray
    root: np.ndarray
    gain: np.ndarray
    top_f: np.ndarray
    top_i: np.ndarray


def summarize_block(
    score: np.ndarray,
    pred: np.ndarray,
    start_index: int,
    n_incoming: int,
    lookback: int,
) -> BlockSummary:
    """Summarize a scored block whose arrays start at global index `start_index` with `n_incoming` incoming anchors."""
    root = np.where(pred == NO_PREDECESSOR, np.arange(len(pred)), pred)
    for _ in range(len(pred).bit_length()):
        root = root[root]
    root = root[-lookback:]
    has_incoming_root = root < n_incoming
    best_descendant = find_best_descendants(score, pred)[:n_incoming]
    return BlockSummary(
        assumed=score[:n_incoming],
        root=np.where(has_incoming_root, root, NO_PREDECESSOR),
        gain=score[-lookback:] - np.where(has_incoming_root, score[root], 0),
        top_f=np.where(
            best_descendant < n_incoming, NO_DESCENDANT, score[best_descendant]
        ),
        top_i=np.where(
            best_descendant < n_incoming, NO_DESCENDANT, start_index + best_descendant
        ),
    )


def propagate_scores(blocks: Sequence[BlockSummary]) -> Iterator[np.ndarray]:
    """Yield each block's incoming scores with predecessors fixed. Real chains attain them, so they are lower bounds."""
    incoming_scores = np.empty(0, np.int64)
    for block in blocks:
        yield incoming_scores
        incoming_scores = block.gain + np.append(incoming_scores, 0)[block.root]


def propagate_best_descendants(blocks: Sequence[BlockSummary]) -> list[BestDescendants]:
    """Return the best descendants, across all later blocks, of each block's last anchors."""
    descendants_by_block = [[(NO_DESCENDANT, NO_DESCENDANT)] * len(blocks[-1].root)]
    for block in blocks[:0:-1]:
        best = list(zip(block.top_f.tolist(), block.top_i.tolist(), strict=True))
        for root, descendant in zip(
            block.root.tolist(), descendants_by_block[-1], strict=True
        ):
            if root != NO_PREDECESSOR:
                best[root] = max(best[root], descendant)
        descendants_by_block.append(best)
    return [
        BestDescendants(*np.array(descendants, np.int64).T)
        for descendants in reversed(descendants_by_block)
    ]


def find_chain_ends(
    score: np.ndarray, pred: np.ndarray, start_index: int, descendants: BestDescendants
) -> np.ndarray:
    """For each anchor of a scored block, return the global index of the anchor at which its chain ends."""
    with_descendant = np.flatnonzero(descendants.i != NO_DESCENDANT)
    with_descendant = with_descendant[np.argsort(descendants.i[with_descendant])]
    # Append each descendant from a later block as a virtual anchor whose predecessor is its ancestor in this block.
    ends = find_best_descendants(
        np.append(score, descendants.f[with_descendant]),
        np.append(pred, len(pred) - len(descendants.i) + with_descendant),
    )
    return np.append(
        start_index + np.arange(len(score)), descendants.i[with_descendant]
    )[ends[: len(score)]]
