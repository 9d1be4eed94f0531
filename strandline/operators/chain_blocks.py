"""Chains a long contiguous run of anchors across many tasks, e.g. when a contig is mapped to its own chromosome.

An anchor's score depends on the preceding `lookback` anchors, so a block needs only that many scores from the previous
block. All blocks are scored in parallel from estimated incoming scores. Each block then summarizes its trailing scores
as gains over the incoming ones, and propagating these small summaries improves the estimates for the whole run. Blocks
whose estimates changed are rescored. At convergence, every block has started from the previous block's exact scores, so
the result equals that of one sequential pass. A true match takes about three passes, regardless of its block count.
"""

import logging
from collections.abc import Iterable, Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.kernels.chains import NO_PREDECESSOR, SCORE_SCALE, compute_chain_scores
from strandline.kernels.handover import (
    BestDescendants,
    BlockSummary,
    find_chain_ends,
    summarize_block,
    propagate_best_descendants,
    propagate_scores,
)
from strandline.operators.running import with_running_aggregates
from strandline.runtime import (
    broadcast_if_small,
    materialize,
    get_parallelism,
    write_out,
)
from strandline.settings import MappingOptions

log = logging.getLogger(__name__)

BLOCK_ANCHORS = 1 << 16

_RUN_KEYS = ["read_id", "target_id", "rev", "offset"]
_BLOCK_KEYS = [*_RUN_KEYS, "block_no"]
_BLOCK_SCHEMA = (
    "read_id bigint, target_id bigint, rev boolean, offset bigint, block_no bigint"
)
_INT64_LIST_TYPE = pa.list_(pa.int64())


def link_anchors(anchors: DataFrame, k: int, options: MappingOptions) -> DataFrame:
    """Score runs of anchors (`read_id`, `target_id`, `rev`, `offset`, `x`, `y`) in blocks and split them into chains.

    Each anchor keeps its other columns and gets `i`, `f` and `pred` as in `score_anchors`, and `chain_id` as in
    `extract_chains`, except that weak chains are not dropped. `dx`, `dy` and `gain` are the differences in x, y and
    score from its predecessor, or 0, 0 and its own score if it has none. A chain's score is thus the sum of its gains.
    """
    anchor_values = anchors.drop(*_RUN_KEYS)
    blocks = _split_into_blocks(anchors, anchor_values.columns, options.lookback)
    columns = anchor_values.columns

    def link_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, score, pred in _score_blocks(batches, k, options):
            yield _build_link_batch(block, columns, score, pred)

    link_schema = (
        "i int, f bigint, pred int, chain_id int, dx bigint, dy bigint, gain bigint"
    )
    schema = ", ".join(
        [_BLOCK_SCHEMA, *map(" ".join, anchor_values.dtypes), link_schema]
    )
    boundaries = broadcast_if_small(_resolve_block_boundaries(blocks, k, options))
    return (
        blocks.join(boundaries, _BLOCK_KEYS)
        .mapInArrow(link_blocks, schema)
        .drop("offset", "block_no")
    )


def _split_into_blocks(
    anchors: DataFrame, columns: Sequence[str], lookback: int
) -> DataFrame:
    """Return one row per block, with an array per column and the index of the `first` anchor in those arrays.

    Each array starts with the anchors that overlap the previous block.
    """
    block_size = max(BLOCK_ANCHORS, lookback)
    block_range_expr = f"sequence(place div {block_size}, least(place + {lookback}, n_anchors - 1) div {block_size})"
    return materialize(
        with_running_aggregates(
            anchors,
            _RUN_KEYS,
            ["x", "y"],
            sums={"place": "1"},
            totals={"n_anchors": "1"},
        )
        .withColumn("block_no", F.expr(f"explode({block_range_expr})"))
        .repartition(get_parallelism(anchors.sparkSession), *_BLOCK_KEYS)
        .groupBy(*_BLOCK_KEYS)
        .agg(F.sort_array(F.collect_list(F.struct("place", *columns))).alias("anchors"))
        .selectExpr(
            *_BLOCK_KEYS,
            "offset + anchors[0].place AS first",
            *(f"anchors.{name}" for name in columns),
        )
    )


def _resolve_block_boundaries(
    blocks: DataFrame, k: int, options: MappingOptions
) -> DataFrame:
    """Iterate until the boundary state of every block converges.

    Returns each block's exact incoming scores (`entering`) and the best descendants (`claim_f`, `claim_i`) of its
    trailing anchors.
    """

    def summarize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, score, pred in _score_blocks(batches, k, options):
            n_incoming = len(block["entering"][0])
            summary = summarize_block(
                score, pred, block["first"][0].as_py(), n_incoming, options.lookback
            )
            arrays = [pa.array([values], _INT64_LIST_TYPE) for values in summary]
            yield pa.record_batch(
                [*block.select(_BLOCK_KEYS).columns, *arrays],
                [*_BLOCK_KEYS, *BlockSummary._fields],
            )

    def build_schema(*extra_fields: str) -> str:
        return ", ".join(
            [
                _BLOCK_SCHEMA,
                *(
                    f"{name} array<bigint>"
                    for name in (*BlockSummary._fields, *extra_fields)
                ),
            ]
        )

    initial_scores_expr = (
        f"array_repeat({SCORE_SCALE * k}L, if(block_no = 0, 0, {options.lookback}))"
    )
    summaries = blocks.withColumn("entering", F.expr(initial_scores_expr)).mapInArrow(
        summarize_blocks, build_schema()
    )
    for pass_no in count(1):
        propagated = write_out(
            summaries.groupBy(*_RUN_KEYS).applyInArrow(
                _propagate_boundary_state,
                build_schema("entering", "claim_f", "claim_i"),
            )
        )
        changed = propagated.filter("entering != assumed").select(
            *_BLOCK_KEYS, "entering"
        )
        if changed.isEmpty():
            log.info("The blocks of anchors settled in %d passes", pass_no)
            return propagated.drop(*BlockSummary._fields)
        rescored = blocks.join(broadcast_if_small(changed), _BLOCK_KEYS).mapInArrow(
            summarize_blocks, build_schema()
        )
        summaries = (
            propagated.filter("entering = assumed")
            .select(*rescored.columns)
            .union(rescored)
        )


def _score_blocks(
    batches: Iterable[pa.RecordBatch], k: int, options: MappingOptions
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each block as a single-row batch, along with its anchors' scores and predecessors."""
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        x, y, incoming_scores = (
            _flatten_to_numpy(block, name) for name in ("x", "y", "entering")
        )
        yield block, *compute_chain_scores(
            x,
            y,
            np.arange(len(x)),
            k,
            options.max_gap,
            options.lookback,
            given=incoming_scores,
        )


def _propagate_boundary_state(run: pa.Table) -> pa.Table:
    """Propagate scores and best descendants across the blocks of one run. Needs only a few hundred values per block."""
    run = run.sort_by("block_no")
    fields = (run[name].to_numpy() for name in BlockSummary._fields)
    summaries = [BlockSummary(*values) for values in zip(*fields, strict=True)]
    descendant_scores, descendant_indices = zip(
        *propagate_best_descendants(summaries), strict=True
    )
    for name, values in (
        ("entering", propagate_scores(summaries)),
        ("claim_f", descendant_scores),
        ("claim_i", descendant_indices),
    ):
        run = run.append_column(name, pa.array(list(values), _INT64_LIST_TYPE))
    return run


def _build_link_batch(
    block: pa.RecordBatch, columns: Sequence[str], score: np.ndarray, pred: np.ndarray
) -> pa.RecordBatch:
    first_index = block["first"][0].as_py()
    has_no_pred = pred == NO_PREDECESSOR
    x, y, *descendants = (
        _flatten_to_numpy(block, name) for name in ("x", "y", "claim_f", "claim_i")
    )
    output_columns = {
        **{name: pa.repeat(block[name][0], len(x)) for name in _BLOCK_KEYS},
        **{name: block[name].flatten() for name in columns},
        "i": pa.array(first_index + np.arange(len(x)), pa.int32()),
        "f": score,
        "pred": pa.array(first_index + pred, pa.int32(), mask=has_no_pred),
        "chain_id": pa.array(
            find_chain_ends(score, pred, first_index, BestDescendants(*descendants)),
            pa.int32(),
        ),
        "dx": np.where(has_no_pred, 0, x - x[pred]),
        "dy": np.where(has_no_pred, 0, y - y[pred]),
        "gain": np.where(has_no_pred, score, score - score[pred]),
    }
    return pa.record_batch(output_columns).slice(len(block["entering"][0]))


def _flatten_to_numpy(block: pa.RecordBatch, name: str) -> np.ndarray:
    return block[name].flatten().to_numpy()
