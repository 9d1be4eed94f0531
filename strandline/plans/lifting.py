"""Lifts over stored hits to an updated database without the query sequences, which may no longer be available.

Each revised target's old sequence is chained to its new one, and each hit is remapped using the anchors in its span.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.operators.chaining import extract_chains
from strandline.operators.index import build_target_catalog
from strandline.operators.seeds import (
    measure_lengths,
    extract_minimizers,
    extract_read_seeds,
)
from strandline.plans.database import latest_changes
from strandline.plans.mapping import match_seeds
from strandline.runtime import filter_by_keys, materialize, run_concurrently, write_out
from strandline.settings import (
    DEFAULT_OPTIONS,
    DEFAULT_SCHEME,
    MappingOptions,
    SeedScheme,
)

# Bin width for the range join of spans and anchors. Binning spreads a hot target over many tasks.
BIN_BASES = 512

_SPAN_COLUMNS = ["target_id", "tstart", "tend"]


def lift_hits(
    hits: DataFrame,
    targets: DataFrame,
    changes: DataFrame,
    scheme: SeedScheme = DEFAULT_SCHEME,
    options: MappingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Compute each hit's coordinates after applying the change feed `changes`. `hits` must be valid for `targets`.

    Adds a `status`: 'withdrawn' if the target was deleted, 'unchanged' if its sequence is the same, 'lifted', or 'lost'
    if too little of the hit's span remains. Also adds `new_tname`, `new_tlen`, `new_shard_id`, `new_strand`,
    `new_tstart` and `new_tend`, which are null for withdrawn and lost hits. `hits` is read twice.
    """
    latest_updates = latest_changes(changes).selectExpr(
        "target_id", "op", "name", "shard_id", "seq AS new_seq"
    )
    change_type_sql = "CASE WHEN op = 'delete' THEN 'withdrawn' WHEN seq = new_seq THEN 'unchanged' ELSE 'revised' END"
    changed_targets = write_out(
        targets.select("target_id", "seq")
        .join(latest_updates, "target_id")
        .withColumn("fate", F.expr(change_type_sql))
    )
    revised_targets = changed_targets.filter("fate = 'revised'")
    spans = (
        hits.join(revised_targets, "target_id", "semi")
        .select(*_SPAN_COLUMNS, "tlen")
        .distinct()
    )
    lifted_spans = _lift_spans(
        spans,
        build_revision_chains(revised_targets, scheme, options),
        scheme.k,
        options.min_anchors,
    )

    target_statuses = (
        build_target_catalog(targets)
        .join(changed_targets, "target_id", "anti")
        .withColumn("fate", F.lit("unchanged"))
        .union(
            changed_targets.selectExpr(
                "target_id", "name", "bigint(length(new_seq))", "shard_id", "fate"
            )
        )
        .toDF("target_id", "new_tname", "new_tlen", "new_shard_id", "_fate")
    )
    new_position_exprs = {
        **{name: name for name in ("new_tname", "new_tlen", "new_shard_id")},
        "new_strand": "if(_move.rev, translate(strand, '+-', '-+'), strand)",
        "new_tstart": "greatest(nvl(_move.start, tstart), 0)",
        "new_tend": "least(nvl(_move.end, tend), new_tlen)",
    }
    return (
        hits.join(write_out(target_statuses), "target_id")
        .join(write_out(lifted_spans), _SPAN_COLUMNS, "left")
        .withColumn(
            "status",
            F.expr("if(_fate = 'revised', if(_move IS NULL, 'lost', 'lifted'), _fate)"),
        )
        .selectExpr(
            *hits.columns,
            "status",
            *(
                f"if(status IN ('unchanged', 'lifted'), {expr}, NULL) AS {name}"
                for name, expr in new_position_exprs.items()
            ),
        )
    )


def build_revision_chains(
    revised_targets: DataFrame,
    scheme: SeedScheme = DEFAULT_SCHEME,
    options: MappingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Run `extract_chains` with each target's old `seq` as the read and only its own `new_seq` as the reference."""
    old_sequences = revised_targets.selectExpr("target_id AS read_id", "seq")
    new_seeds, (_, max_length) = run_concurrently(
        revised_targets.sparkSession,
        lambda: materialize(
            extract_minimizers(
                revised_targets.selectExpr("target_id", "new_seq AS seq"),
                ["target_id"],
                scheme,
            )
        ),
        lambda: measure_lengths(old_sequences),
    )
    repetitive_hashes = (
        new_seeds.groupBy("target_id", "hash")
        .count()
        .filter(f"count > {options.max_occ}")
        .drop("count")
    )
    filtered_seeds = filter_by_keys(new_seeds, repetitive_hashes, "anti")
    anchors = match_seeds(
        extract_read_seeds(old_sequences, scheme, max_length),
        filtered_seeds,
        "read_id = target_id",
        max_length,
        scheme,
        options,
    )
    return extract_chains(anchors, scheme.k, options).drop("read_id")


def _lift_spans(
    spans: DataFrame, chains: DataFrame, k: int, min_anchors: int
) -> DataFrame:
    """Compute each span's `_move` (`rev`, `start`, `end`) from the best chain with at least `min_anchors` anchors in it."""
    join_keys = ["target_id", "rev", "bin"]
    binned_anchors = chains.groupBy(
        "target_id", "rev", "chain_id", "s1", F.expr(f"y div {BIN_BASES} AS bin")
    ).agg(F.expr("collect_list(struct(y, x - y AS shift)) AS anchors"))
    return (
        spans.filter(f"tend - tstart >= {k}")
        .selectExpr(
            *_SPAN_COLUMNS,
            "stack(2, false, tstart, tend, true, tlen - tend, tlen - tstart) AS (rev, low, high)",
        )
        .withColumn(
            "bin",
            F.expr(
                f"explode(sequence((low + {k - 1}) div {BIN_BASES}, (high - 1) div {BIN_BASES}))"
            ),
        )
        .join(write_out(binned_anchors), join_keys)
        .withColumn(
            "inside",
            F.expr(
                f"filter(anchors, anchor -> anchor.y >= low + {k - 1} AND anchor.y < high)"
            ),
        )
        .groupBy(*_SPAN_COLUMNS, "rev", "low", "high", "chain_id", "s1")
        .agg(
            F.expr("sum(array_size(inside)) AS n_inside"),
            F.expr("low + min(array_min(inside)).shift AS start"),
            F.expr("high + max(array_max(inside)).shift AS end"),
        )
        .filter(f"n_inside >= {min_anchors}")
        .groupBy(*_SPAN_COLUMNS)
        .agg(
            F.expr(
                "min_by(struct(rev, start, end), struct(-s1, rev, chain_id)) AS _move"
            )
        )
    )
