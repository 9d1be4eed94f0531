"""Chains seed matches into candidate hits.

An anchor is a seed shared by a read and a target, and a chain is a sequence of anchors whose positions
increase on both. Spark joins the seeds and groups the anchors by read, target and strand; NumPy then
scores many groups per batch. Group size depends on the length of one read and on the repeat limit,
never on table size, so frequently matched targets do not cause skew. The groups of a long read can be
split further by `split_at_gaps`, and any run that is still too large for one task is chained in
blocks (see `chain_blocks`).
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.kernels.batches import find_group_starts, rank_in_runs, rebatch_by_group
from strandline.kernels.chains import (
    NO_PREDECESSOR,
    SCORE_SCALE,
    Chains,
    compute_chain_scores,
    compute_chain_lengths,
    split_chains,
)
from strandline.operators.chain_blocks import link_anchors
from strandline.operators.packing import map_packed
from strandline.operators.seeds import unpack_seed_positions
from strandline.operators.tiles import to_sequence_metadata
from strandline.runtime import (
    broadcast_if_small,
    materialize,
    get_parallelism,
    get_worker_name,
)
from strandline.settings import DEFAULT_OPTIONS, MappingOptions

GROUP_KEYS = ["read_id", "target_id", "rev"]

# Anchors scored per batch. More groups per batch mean fewer, larger vectorized NumPy calls.
BATCH_ANCHORS = 500_000

# Longer contiguous runs are chained in blocks, which costs about four times the work but is spread over many tasks.
MAX_RUN_ANCHORS = 1 << 20

_SUMMARY_SCHEMA = (
    "ystart bigint, yend bigint, tstart bigint, tend bigint, matchlen bigint, maplen bigint, "
    "cm int, s1 int, n_seeds bigint"
)
_PIECES_SCHEMA = (
    "pieces array<struct<x: bigint, x_end: bigint, y: bigint, y_end: bigint>>"
)
_TALLY_SCHEMA = "tally struct<n_anchors: bigint, worker: string>"


class _ScoredAnchors(NamedTuple):
    """Scored anchors of complete groups or runs. `pred` is an index into the batch and `rank` an index in the group."""

    batch: pa.RecordBatch
    rank: np.ndarray
    score: np.ndarray
    pred: np.ndarray

    def chains(self, options: MappingOptions) -> Chains:
        return split_chains(
            self.score, self.pred, options.min_anchors, options.min_score
        )

    def rows(
        self, anchors: np.ndarray, **columns: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        """Build a batch with the group keys of the given anchors, followed by `columns`."""
        return pa.record_batch(
            {**{key: self.batch[key].take(anchors) for key in GROUP_KEYS}, **columns}
        )


def find_anchors(
    query_seeds: DataFrame, target_seeds: DataFrame, k: int, where: str = "true"
) -> DataFrame:
    """Join query and target seeds on hash, matching both strands.

    Returns `read_id`, `target_id`, `rev`, `x`, `y`, `seed_no`, and `shard_id` if the target seeds have it.
    `x` is the position of the seed's last base on the target and `y` its position on the read, measured
    on the reverse complement if `rev`, so both increase along a true match. `where` is a SQL predicate
    on the other columns of both seeds, used to filter out unwanted pairs before chaining.
    `query_seeds` may be the output of `pack_seed_positions`.
    """
    # Force a sort-merge join: Spark estimates the seeds' size from the much smaller source sequences
    # and would otherwise broadcast them.
    targets = target_seeds.withColumnsRenamed({"pos": "tpos", "rev": "trev"}).hint(
        "merge"
    )
    return (
        unpack_seed_positions(query_seeds.join(targets, "hash"))
        .filter(where)
        .selectExpr(
            "read_id",
            "target_id",
            "rev != trev AS rev",
            f"tpos + {k - 1} AS x",
            f"if(rev = trev, pos + {k - 1}, seq_len - 1 - pos) AS y",
            "seed_no",
            *{"shard_id"}.intersection(targets.columns),
        )
    )


def split_at_gaps(anchors: DataFrame, max_gap: int) -> DataFrame:
    """Split groups into runs wherever `x` jumps by more than `max_gap`, since no chain can cross such a gap.

    Adds `offset`, the number of anchors in the group that precede the run. The scoring functions then distribute the
    runs across tasks, with the same result as long as their own `max_gap` is no larger. Runs with more than
    `MAX_RUN_ANCHORS` anchors are flagged `in_blocks` for block-wise chaining.
    """
    binned = materialize(anchors).withColumn("bin", F.expr(f"x div {max_gap}"))
    bin_keys = [*GROUP_KEYS, "bin"]
    group_window = f"OVER (PARTITION BY {', '.join(GROUP_KEYS)} ORDER BY bin)"
    run_window = f"OVER (PARTITION BY {', '.join(GROUP_KEYS)}, offset)"
    is_after_gap = f"low - lag(high) {group_window} > {max_gap}"
    offsets = (
        binned.groupBy(*bin_keys)
        .agg(F.min("x").alias("low"), F.max("x").alias("high"), F.count("*").alias("n"))
        .selectExpr(
            *bin_keys,
            "n",
            f"if({is_after_gap}, sum(n) {group_window} - n, 0) AS offset",
        )
        .selectExpr(*bin_keys, "n", f"max(offset) {group_window} AS offset")
        .selectExpr(
            *bin_keys, "offset", f"sum(n) {run_window} > {MAX_RUN_ANCHORS} AS in_blocks"
        )
        .filter("offset > 0 OR in_blocks")
    )
    return (
        binned.join(broadcast_if_small(offsets), bin_keys, "left")
        .drop("bin")
        .fillna({"offset": 0, "in_blocks": False})
    )


def union_long_read_anchors(
    anchors: DataFrame, long_read_anchors: DataFrame, max_gap: int
) -> DataFrame:
    """Apply `split_at_gaps` to `long_read_anchors` and union the result with the unsplit short-read `anchors`."""
    short_read_anchors = anchors.selectExpr("*", "0L AS offset", "false AS in_blocks")
    return split_at_gaps(long_read_anchors, max_gap).unionByName(short_read_anchors)


def score_anchors(
    anchors: DataFrame, k: int, options: MappingOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute the score of the best chain ending at each anchor.

    `i` is the anchor's index in its group, ordered by x and y, `f` is the score in hundredths of a
    base, and `pred` is the `i` of its predecessor in that chain. Each step adds the number of newly
    matched bases and subtracts a gap penalty for changing diagonal.
    """

    def build_output(scored: _ScoredAnchors) -> pa.RecordBatch:
        i = scored.rank.astype(np.int32)
        pred = pa.array(i[scored.pred], mask=scored.pred == NO_PREDECESSOR)
        return scored.rows(
            np.arange(len(i)),
            i=i,
            x=scored.batch["x"],
            y=scored.batch["y"],
            f=scored.score,
            pred=pred,
        )

    schema = "i int, x bigint, y bigint, f bigint, pred int"
    return _score_groups(
        anchors,
        ["x", "y"],
        k,
        options,
        schema,
        build_output,
        of_links=lambda links: links,
    )


def extract_chains(
    anchors: DataFrame, k: int, options: MappingOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Score anchors and split them into disjoint chains, dropping those below the score or anchor-count threshold.

    Returns one row per anchor of a retained chain, with `i`, `x`, `y`, the chain's score `s1`, and
    `chain_id`, which is the `i` of the chain's last anchor.
    """

    def build_output(scored: _ScoredAnchors) -> pa.RecordBatch:
        chains = scored.chains(options)
        i = scored.rank.astype(np.int32)
        return scored.rows(
            chains.members,
            i=i[chains.members],
            x=scored.batch["x"].take(chains.members),
            y=scored.batch["y"].take(chains.members),
            chain_id=np.repeat(i[chains.last], chains.sizes),
            s1=np.repeat(chains.s1.astype(np.int32), chains.sizes),
        )

    def transform_links(links: DataFrame) -> DataFrame:
        links = materialize(links)
        return links.join(
            broadcast_if_small(_filter_strong_chains(links, options)),
            [*GROUP_KEYS, "chain_id"],
        )

    schema = "i int, x bigint, y bigint, chain_id int, s1 int"
    return _score_groups(
        anchors, ["x", "y"], k, options, schema, build_output, transform_links
    )


def summarize_chains(
    anchors: DataFrame,
    k: int,
    options: MappingOptions = DEFAULT_OPTIONS,
    with_pieces: bool = False,
    with_tallies: bool = False,
    n_parts: int | None = None,
) -> DataFrame:
    """Return one summary row per chain of `extract_chains`, so that the chained anchors never leave the task.

    `ystart` and `yend` are the query span on the matching strand, `cm` is the anchor count and
    `n_seeds` the count of all read seeds in that span. `with_pieces` adds `pieces`, the unmatched
    segments between the chain's anchors, as half-open intervals of x and y.

    `with_tallies` adds metric rows whose `tally` holds the `n_anchors` that one `worker` chained in the shard of the
    row's target. Unlike Spark's own metrics, these rows stay exact when a stage is retried.

    If `n_parts` is set, the anchors are shuffled with `map_packed`, which greatly reduces shuffle size. All anchors of
    a read then go to one task, so use it only for short reads, which do not need `split_at_gaps`.
    """

    def build_output(scored: _ScoredAnchors) -> pa.RecordBatch:
        chains = scored.chains(options)
        first, last = chains.first, chains.last
        x, y, seed_no = (
            scored.batch[name].to_numpy() for name in ("x", "y", "seed_no")
        )
        matchlen, maplen = compute_chain_lengths(chains, x, y, k)
        summary = scored.rows(
            first,
            ystart=y[first] - (k - 1),
            yend=y[last] + 1,
            tstart=x[first] - (k - 1),
            tend=x[last] + 1,
            matchlen=matchlen,
            maplen=maplen,
            cm=chains.sizes.astype(np.int32),
            s1=chains.s1.astype(np.int32),
            n_seeds=np.abs(seed_no[last] - seed_no[first]).astype(np.int64) + 1,
        )
        if with_pieces:
            summary = summary.append_column(
                "pieces", _find_unmatched_segments(chains, x, y, k)
            )
        return _append_anchor_counts(summary, scored) if with_tallies else summary

    def transform_links(links: DataFrame) -> DataFrame:
        summaries = _summarize_links(links, k, options)
        if not with_tallies:
            return summaries
        count_expr = F.expr(
            "struct(count(*) AS n_anchors, string(NULL) AS worker) AS tally"
        )
        return summaries.unionByName(
            anchors.filter("in_blocks").groupBy(*GROUP_KEYS).agg(count_expr),
            allowMissingColumns=True,
        )

    columns = ["x", "y", "seed_no", *["shard_id"] * with_tallies]
    schema = ", ".join(
        [
            _SUMMARY_SCHEMA,
            *[_PIECES_SCHEMA] * with_pieces,
            *[_TALLY_SCHEMA] * with_tallies,
        ]
    )
    return _score_groups(
        anchors, columns, k, options, schema, build_output, transform_links, n_parts
    )


def count_anchors(anchors: DataFrame, n_parts: int | None = None) -> DataFrame:
    """Compute `n_anchors` and `n_targets` per `read_id` and `shard_id`. See `summarize_chains` for `n_parts`."""
    group_keys = ["read_id", "shard_id"]
    if n_parts is None:
        agg_exprs = ("count(*) AS n_anchors", "count(DISTINCT target_id) AS n_targets")
        return anchors.groupBy(*group_keys).agg(*map(F.expr, agg_exprs))

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(group_keys, use_threads=False)
            counts = groups.aggregate(
                [([], "count_all"), ("target_id", "count_distinct")]
            )
            counts = counts.select(
                [*group_keys, "count_all", "target_id_count_distinct"]
            )
            yield from counts.rename_columns(
                [*group_keys, "n_anchors", "n_targets"]
            ).to_batches()

    schema = ", ".join(
        [
            *map(" ".join, anchors.select(*group_keys).dtypes),
            "n_anchors bigint, n_targets bigint",
        ]
    )
    return map_packed(
        anchors.select(*group_keys, "target_id"),
        "read_id",
        n_parts,
        count_batches,
        schema,
    )


def chains_to_hits(
    chains: DataFrame,
    reads: DataFrame,
    catalog: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert chain summaries to hits with a `strand`, a forward-strand query span and sequence metadata.

    Each hit gets its read's `qname`, `qlen` and `keep` columns, and its target's `catalog` row if a catalog is given.
    """
    queries = to_sequence_metadata(reads).selectExpr(
        "read_id", *keep, "name AS qname", "seq_len AS qlen"
    )
    enriched_chains = chains if catalog is None else chains.join(catalog, "target_id")
    return enriched_chains.join(queries, "read_id").selectExpr(
        "* EXCEPT (rev, ystart, yend)",
        "if(rev, '-', '+') AS strand",
        "if(rev, qlen - yend, ystart) AS qstart",
        "if(rev, qlen - ystart, yend) AS qend",
    )


def estimate_divergence(hits: DataFrame, k: int) -> DataFrame:
    """Add `dv`, the per-base divergence estimated from the fraction of seeds in a chain's span that matched."""
    return hits.withColumn("dv", F.expr(f"round(ln(n_seeds / cm) / {k}, 4)"))


def _score_groups(
    anchors: DataFrame,
    columns: Sequence[str],
    k: int,
    options: MappingOptions,
    schema: str,
    build_output: Callable[[_ScoredAnchors], pa.RecordBatch],
    of_links: Callable[[DataFrame], DataFrame],
    n_parts: int | None = None,
) -> DataFrame:
    """Score anchors, applying `build_output` to complete groups or runs and `of_links` to runs chained in blocks."""
    is_split = "offset" in anchors.columns
    partition_keys = [*GROUP_KEYS, "offset"] if is_split else GROUP_KEYS
    # Spark radix-sorts a single numeric key several times faster, but a batch must then hold all of a read's groups.
    batch_keys = partition_keys if is_split else ["read_id"]

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unsorted in batches:
            batch = unsorted.sort_by(
                [(column, "ascending") for column in (*partition_keys, "x", "y")]
            )
            x, y = (batch[axis].to_numpy() for axis in ("x", "y"))
            rank = rank_in_runs(find_group_starts(batch, partition_keys), len(batch))
            score, pred = compute_chain_scores(
                x, y, rank, k, options.max_gap, options.lookback
            )
            yield build_output(
                _ScoredAnchors(
                    batch,
                    rank + batch["offset"].to_numpy() if is_split else rank,
                    score,
                    pred,
                )
            )

    short_runs = anchors.filter("NOT in_blocks" if is_split else "true").select(
        *partition_keys, *columns
    )
    schema = f"read_id bigint, target_id bigint, rev boolean, {schema}"
    if n_parts:
        result = map_packed(
            short_runs, "read_id", n_parts, score_batches, schema, alike=["rev"]
        )
    else:
        result = (
            short_runs.repartition(
                get_parallelism(anchors.sparkSession), *partition_keys
            )
            .sortWithinPartitions(*batch_keys)
            .mapInArrow(
                lambda batches: score_batches(
                    rebatch_by_group(batches, batch_keys, BATCH_ANCHORS)
                ),
                schema,
            )
        )
    if (
        not is_split
        or (
            long_runs := anchors.filter("in_blocks").select(*partition_keys, *columns)
        ).isEmpty()
    ):
        return result
    return result.union(
        of_links(link_anchors(long_runs, k, options)).select(*result.columns)
    )


def _filter_strong_chains(
    links: DataFrame, options: MappingOptions, *agg_exprs: str
) -> DataFrame:
    """Aggregate `link_anchors` rows per chain into `cm`, `s1` and `agg_exprs`, dropping chains below the thresholds."""
    base_agg_exprs = ("int(count(*)) AS cm", f"int(sum(gain) div {SCORE_SCALE}) AS s1")
    chains = links.groupBy(*GROUP_KEYS, "chain_id").agg(
        *map(F.expr, (*base_agg_exprs, *agg_exprs))
    )
    return chains.filter(f"cm >= {options.min_anchors} AND s1 >= {options.min_score}")


def _summarize_links(links: DataFrame, k: int, options: MappingOptions) -> DataFrame:
    """Compute the `summarize_chains` output as a Spark aggregation.

    The step into a chain's first anchor is excluded, since that anchor's predecessor, if any, is in another chain.
    """
    segment_expr = "struct(x - dx + 1 AS x, x - matched + 1 AS x_end, y - dy + 1 AS y, y - matched + 1 AS y_end)"
    chains = _filter_strong_chains(
        links.selectExpr(
            "*", f"least(dx, dy, {k}) AS matched", "greatest(dx, dy) AS spanned"
        ),
        options,
        f"min(y) - {k - 1} AS ystart",
        "max(y) + 1 AS yend",
        f"min(x) - {k - 1} AS tstart",
        "max(x) + 1 AS tend",
        f"{k} + sum(matched) - min_by(matched, i) AS matchlen",
        f"{k} + sum(spanned) - min_by(spanned, i) AS maplen",
        "max(seed_no) - min(seed_no) + 1L AS n_seeds",
        f"sort_array(collect_list({segment_expr}) FILTER (WHERE spanned > matched)) AS pieces",
    )
    return chains.withColumn(
        "pieces", F.expr(f"filter(pieces, piece -> piece.x >= tstart + {k})")
    )


def _append_anchor_counts(
    summary: pa.RecordBatch, scored: _ScoredAnchors
) -> pa.RecordBatch:
    """Append one anchor-count row per shard.

    Each row uses the read and target of one of the shard's anchors, so downstream joins keep it exactly once.
    """
    _, first_indices, counts = np.unique(
        scored.batch["shard_id"].to_numpy(), return_index=True, return_counts=True
    )
    anchor_counts = pa.StructArray.from_arrays(
        [counts, pa.repeat(get_worker_name(), len(counts))], ["n_anchors", "worker"]
    )
    tables = map(pa.table, (summary, scored.rows(first_indices, tally=anchor_counts)))
    return pa.concat_batches(
        pa.concat_tables(tables, promote_options="default").to_batches()
    )


def _find_unmatched_segments(
    chains: Chains, x: np.ndarray, y: np.ndarray, k: int
) -> pa.Array:
    x = x[chains.members] + 1
    y = y[chains.members] + 1
    dx = np.diff(x, prepend=0)
    dy = np.diff(y, prepend=0)
    matched = np.minimum(np.minimum(dx, dy), k)
    has_gap = np.maximum(dx, dy) > matched
    has_gap[chains.starts] = False
    gap_indices = np.flatnonzero(has_gap)
    spans = [
        x[gap_indices - 1],
        (x - matched)[gap_indices],
        y[gap_indices - 1],
        (y - matched)[gap_indices],
    ]
    offsets = np.append(np.searchsorted(gap_indices, chains.starts), len(gap_indices))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(spans, ["x", "x_end", "y", "y_end"])
    )
