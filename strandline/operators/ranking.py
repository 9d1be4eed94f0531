"""Ranks each query's hits, classifies them as primary or secondary and computes mapping quality.

Hits are ordered by `s1` descending, then by the tie-break columns ascending. In that order, a hit is
secondary to the first primary that overlaps it on the query by at least half of the shorter span,
and primary if there is none.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandline.operators.running import (
    fixed_block_sql,
    number_rows,
    with_running_aggregates,
)
from strandline.runtime import (
    broadcast_if_small,
    filter_by_keys,
    materialize,
    get_parallelism,
    get_parallelism_for_size,
    union_all,
    write_out,
)
from strandline.settings import DEFAULT_OPTIONS, MappingOptions

POSITION_ORDER = ("tname", "strand", "tstart", "qstart", "tend", "qend")
TIE_BREAK = (*POSITION_ORDER, "target_id")

# Maximum hits per query to classify in a single task. Larger queries are processed in multiple passes.
MAX_HITS_IN_TASK = 5_000

# Target number of hits sorted per task, across all its queries. Each hit takes about 500 bytes of memory.
HITS_PER_TASK = 1 << 19

# Spans classified per cell in each pass. Spark applies a per-group top-N before the shuffle for N up to 1,000.
SPANS_PER_PASS = 200

_BEST_COMPETING_SCORE_SQL = "max(if(rank = _parent.rank, 0, s1))"


def best_hits(
    hits: DataFrame, n: int, by: Sequence[str], tie_breakers: Sequence[str] = TIE_BREAK
) -> DataFrame:
    """Return the top `n` hits per query with a 1-based `rank`, regardless of overlap."""
    rank_window = Window.partitionBy(*by).orderBy(F.desc("s1"), *tie_breakers)
    return hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        f"rank <= {n}"
    )


def mark_primary(
    hits: DataFrame,
    by: Sequence[str],
    tie_breakers: Sequence[str] = TIE_BREAK,
    max_hits_per_query: int = MAX_HITS_IN_TASK,
) -> DataFrame:
    """Deduplicate, rank and classify the hits of each query, identified by the `by` columns.

    Adds a 1-based `rank`; `tp`, which is 'P' or 'S'; `parent` and `parent_s1`, the rank and score of
    the hit's primary; and for primaries `s2`, the score of their best secondary or 0.

    `hits` is read twice: once to detect skewed queries with more than `max_hits_per_query` hits, and once
    for the result. Skewed queries produce the same result without being collected into a single task.
    """
    hit_counts = hits.groupBy(*by).count()
    n_hits, max_hit_count = hit_counts.selectExpr(
        "nvl(sum(count), 0)", "nvl(max(count), 0)"
    ).first()
    n_tasks = get_parallelism_for_size(hits.sparkSession, n_hits, HITS_PER_TASK)
    if max_hit_count <= max_hits_per_query:
        return _mark_in_one_pass(hits, by, tie_breakers, n_tasks)
    skewed_keys = hit_counts.filter(f"count > {max_hits_per_query}").drop("count")
    regular_hits, skewed_hits = (
        filter_by_keys(hits, skewed_keys, how) for how in ("anti", "semi")
    )
    return _mark_in_one_pass(regular_hits, by, tie_breakers, n_tasks).unionByName(
        _mark_in_passes(
            skewed_hits, by, tie_breakers, min(max_hits_per_query, SPANS_PER_PASS)
        )
    )


def add_mapping_quality(marked_hits: DataFrame) -> DataFrame:
    """Add `mapq`, from 0 to 60. It is high for a primary with many anchors and no similarly scored secondary."""
    raw_mapq_sql = "floor(40 * (1 - s2 / s1) * least(1, cm / 10) * ln(s1))"
    return marked_hits.withColumn(
        "mapq", F.expr(f"if(tp = 'P', int(least(greatest({raw_mapq_sql}, 0), 60)), 0)")
    )


def limit_secondaries(
    marked_hits: DataFrame, by: Sequence[str], options: MappingOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Keep all primaries and, per query, the top secondaries among those that score close to their primary."""
    # Each primary gets its own window partition, so one top-N filter handles both hit types and runs before any shuffle.
    rank_window = Window.partitionBy(*by, F.expr("if(tp = 'P', rank, 0)")).orderBy(
        "rank"
    )
    is_eligible_sql = f"100L * s1 >= {options.min_secondary_percent}L * parent_s1 AND {options.max_secondaries} > 0"
    return (
        marked_hits.filter(f"tp = 'P' OR ({is_eligible_sql})")
        .withColumn("_place", F.row_number().over(rank_window))
        .filter(f"_place <= {max(options.max_secondaries, 1)}")
        .drop("_place")
    )


def rank_hits(
    hits: DataFrame,
    by: Sequence[str],
    tie_breakers: Sequence[str] = TIE_BREAK,
    options: MappingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Select the candidate hits to report: mark primaries, add mapping quality and limit secondaries."""
    return limit_secondaries(
        add_mapping_quality(mark_primary(hits, by, tie_breakers)), by, options
    )


def merge_shard_hits(
    hits: DataFrame,
    by: Sequence[str] = ("qname",),
    options: MappingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Merge parsed PAF hits from separate shards and re-rank them per query.

    Shards rank a query independently, so it can appear uniquely mapped in several of them. The per-shard
    `tp`, `s2` and `mapq` are recomputed. Unscored hits and duplicates are dropped.
    """
    tie_breakers = (*POSITION_ORDER, "cm", "matchlen", "maplen", "qlen", "tlen")
    candidates = materialize(
        hits.filter("cm > 0 AND s1 > 0").select(*by, "s1", *tie_breakers)
    )
    return rank_hits(candidates, by, tie_breakers, options)


def _overlap_sql(a: str, b: str) -> str:
    """Return a SQL predicate: the query spans of structs `a` and `b` overlap by at least half of the shorter one."""
    overlap_length_sql = f"least({a}.qend, {b}.qend) - greatest({a}.qstart, {b}.qstart)"
    return f"2 * ({overlap_length_sql}) >= least({a}.qend - {a}.qstart, {b}.qend - {b}.qstart)"


def _primaries(spans: str) -> str:
    """Return SQL that selects the primaries from a non-empty array of (rank, qstart, qend, s1) sorted by rank."""
    return f"""aggregate({spans}, slice({spans}, 1, 1), (kept, span) ->
        if(exists(kept, earlier -> {_overlap_sql("earlier", "span")}), kept, concat(kept, array(span))))"""


def _parent(span: str) -> str:
    """Return SQL for the first element of the `_primaries` column that overlaps the struct `span`, or null."""
    return f"get(filter(_primaries, candidate -> {_overlap_sql('candidate', span)}), 0)"


def _primary_marker_exprs(s2_sql: str) -> list[str]:
    """Return expressions for the columns that `mark_primary` adds, derived from `rank` and `_parent`."""
    return [
        "rank",
        "_parent.rank AS parent",
        "_parent.s1 AS parent_s1",
        "if(rank = _parent.rank, 'P', 'S') AS tp",
        f"if(rank = _parent.rank, {s2_sql}, NULL) AS s2",
    ]


def _mark_in_one_pass(
    hits: DataFrame, by: Sequence[str], tie_breakers: Sequence[str], n_tasks: int
) -> DataFrame:
    """Mark primaries by collecting each query's hits into a sorted array and reducing it, with a single shuffle."""
    fields = [
        *tie_breakers,
        *(column for column in hits.columns if column not in {*by, *tie_breakers}),
    ]
    spans_sql = "transform(_hits, (hit, i) -> struct(i + 1 AS rank, hit.qstart, hit.qend, hit.s1))"
    return (
        hits.repartition(n_tasks, *by)
        .groupBy(*by)
        .agg(
            F.expr(
                f"sort_array(collect_set(struct(-s1 AS _demerit, {', '.join(fields)}))) AS _hits"
            )
        )
        .selectExpr(*by, "_hits", f"{spans_sql} AS _spans")
        .selectExpr(*by, "_hits", f"{_primaries('_spans')} AS _primaries")
        .selectExpr(*by, "_primaries", "posexplode(_hits) AS (_index, _hit)")
        .selectExpr(
            *by, "_hit.*", "_index + 1 AS rank", f"{_parent('_hit')} AS _parent"
        )
        .selectExpr(
            *hits.columns,
            *_primary_marker_exprs(
                f"{_BEST_COMPETING_SCORE_SQL} OVER (PARTITION BY {', '.join(by)}, _parent.rank)"
            ),
        )
    )


def _mark_in_passes(
    hits: DataFrame, by: Sequence[str], tie_breakers: Sequence[str], spans_per_pass: int
) -> DataFrame:
    """Mark primaries iteratively for queries of any size, collecting at most `spans_per_pass` rows per group.

    Hits with the same query span have the same parent, so only distinct spans are classified, partitioned
    into independent cells. Each pass finds the primaries among each cell's top-ranked unresolved spans,
    which resolves every span they overlap. No remaining span contains a primary's midpoint, so these
    midpoints split the cells further for the next pass.
    """
    distinct_hits = hits.distinct().selectExpr("*", "-s1 AS _demerit")
    numbered_hits = number_rows(
        distinct_hits, by, ["_demerit", *tie_breakers], "_index"
    )
    ranked_hits = materialize(
        numbered_hits.selectExpr(*hits.columns, "int(_index + 1) AS rank")
    )
    span_key = [*by, "qstart", "qend"]
    cell_key = [*by, "_cell"]
    unresolved_spans = _with_cells(
        ranked_hits.groupBy(*span_key).agg(
            F.expr("min(rank) AS rank"), F.expr("max(s1) AS s1")
        ),
        by,
    )
    preceding_midpoint_sql = """aggregate(_primaries, _cell, (cut, found) ->
        if(found.qstart + found.qend < qstart + qend, greatest(cut, found.qstart + found.qend), cut))"""
    resolved_dfs = []
    while not unresolved_spans.isEmpty():
        primaries = (
            unresolved_spans.withColumn(
                "_place",
                F.row_number().over(Window.partitionBy(*cell_key).orderBy("rank")),
            )
            .filter(f"_place <= {spans_per_pass}")
            .groupBy(*cell_key)
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(rank, qstart, qend, s1))) AS _spans"
                )
            )
            .selectExpr(*cell_key, f"{_primaries('_spans')} AS _primaries")
        )
        pass_result = write_out(
            unresolved_spans.repartition(get_parallelism(hits.sparkSession), *span_key)
            .join(broadcast_if_small(primaries), cell_key)
            .withColumn("_parent", F.expr(_parent("struct(qstart, qend)")))
            .withColumn(
                "_cell", F.expr(f"if(_parent IS NULL, {preceding_midpoint_sql}, NULL)")
            )
            .drop("_primaries")
        )
        resolved_dfs.append(
            pass_result.filter("_parent IS NOT NULL").select(*span_key, "_parent")
        )
        unresolved_spans = pass_result.filter("_parent IS NULL").drop("_parent")

    hits_with_parent = materialize(ranked_hits.join(union_all(resolved_dfs), span_key))
    s2_scores = hits_with_parent.groupBy(*by, F.expr("_parent.rank AS rank")).agg(
        F.expr(f"{_BEST_COMPETING_SCORE_SQL} AS _rival")
    )
    return hits_with_parent.join(s2_scores, [*by, "rank"], "left").selectExpr(
        *hits.columns, *_primary_marker_exprs("_rival")
    )


def _with_cells(spans: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a `_cell` partition key such that spans in different cells never overlap by half of the shorter one.

    Two spans overlap that much if and only if the longer contains the other's midpoint. In midpoint order,
    a new cell therefore starts at each boundary where no span reaches a midpoint on the other side. Positions
    are doubled so that midpoints are integers, and each cell is identified by its first midpoint.
    """
    spans = materialize(spans.withColumn("_mid", F.expr("qstart + qend")))
    forward_args, backward_args = (
        (by, [sort_key], fixed_block_sql(sort_key)) for sort_key in ("_mid", "-_mid")
    )
    midpoints = spans.groupBy(*by, "_mid").agg(
        F.expr("max(2 * qend) AS _end"), F.expr("min(2 * qstart) AS _start")
    )
    midpoints = materialize(
        with_running_aggregates(
            midpoints,
            *forward_args,
            maxima={"_previous": "_mid", "_earlier_end": "_end"},
        )
    )
    midpoints = materialize(
        with_running_aggregates(
            midpoints, *backward_args, maxima={"_minus_later_start": "-_start"}
        )
    )
    cell_start_sql = "if(_earlier_end < _mid AND least(_start, -_minus_later_start) > _previous, _mid, 0)"
    cells = with_running_aggregates(
        midpoints, *forward_args, maxima={"_opened": cell_start_sql}
    ).selectExpr(*by, "_mid", f"greatest(_opened, {cell_start_sql}) AS _cell")
    return write_out(spans.join(cells, [*by, "_mid"]).drop("_mid"))
