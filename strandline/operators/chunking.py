"""Splits queries into chunks and a database into shards, and cross joins the two into tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from strandline.functions.dna import count_bases
from strandline.operators.running import number_rows, with_running_aggregates
from strandline.runtime import materialize
from strandline.settings import require_at_least

MAX_LISTED_SHARDS = 10_000


def assign_chunks(
    records: DataFrame,
    n_chunks: int,
    order: Sequence[str],
    by: Sequence[str] = (),
    size: str = "n_bytes",
    block: str | None = None,
) -> DataFrame:
    """Split each group of records into at most `n_chunks` consecutive chunks of roughly equal size.

    Adds `bytes_before` and `chunk_no`. A record starts chunk c + 1 once the preceding records reach
    (c + 1) / `n_chunks` of the total size. `chunk_no` increases by at most one per record, so a very long
    record leaves no chunk empty. See `with_running_aggregates` for `by`, `order` and `block`.
    """
    require_at_least(1, n_chunks=n_chunks)
    ideal_chunk_expr = (
        f"CAST(bytes_before AS decimal(27)) * {n_chunks} div nullif(_total, 0)"
    )
    chunk_key_expr = f"struct(struct({', '.join(by)}) AS owner, least({ideal_chunk_expr}, {n_chunks - 1}) AS due)"
    ranked_records = materialize(
        with_running_aggregates(
            records,
            by,
            order,
            block,
            sums={"bytes_before": size, "_rank": "1"},
            totals={"_total": size},
        ).withColumn("_share", F.expr(chunk_key_expr))
    )
    # `chunk_no` grows by at most one per record, so every earlier record sets an upper bound, and the last record
    # of each earlier ideal chunk sets the tightest one. The window has at most n_chunks rows per group.
    preceding_window = (
        Window.partitionBy("_share.owner")
        .orderBy("_share.due")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    upper_bounds = (
        ranked_records.groupBy("_share")
        .agg(F.expr("min(_share.due - _rank) AS _slack"))
        .withColumn("_slack", F.min("_slack").over(preceding_window))
    )
    return ranked_records.join(upper_bounds, "_share").selectExpr(
        *records.columns,
        "bytes_before",
        "int(least(_share.due, _rank, _rank + _slack)) AS chunk_no",
    )


def shard_targets(targets: DataFrame, n_shards: int) -> DataFrame:
    """Assign whole targets, in id order, to shards with roughly equal base counts.

    Returns `target_id`, `n_bases` and `new_shard`.
    """
    sizes = targets.select("target_id", count_bases("seq").alias("n_bases"))
    return assign_chunks(
        sizes, n_shards, order=["target_id"], size="n_bases"
    ).selectExpr("target_id", "n_bases", "chunk_no AS new_shard")


def cross_join_chunks_with_shards(
    chunks: DataFrame, shards: DataFrame, max_inline_shards: int = MAX_LISTED_SHARDS
) -> DataFrame:
    """Return the tasks of a run: one row per (chunk, shard) pair, with the columns of both.

    Up to `max_inline_shards` shards are inlined as an array literal and exploded per chunk, which avoids a shuffle.
    With more shards, each chunk is exploded over the shard numbers and joined to the shards on that number.
    """
    shard_json_rows = [
        row[0]
        for row in shards.select(F.to_json(F.struct("*"))).take(max_inline_shards + 1)
    ]
    if len(shard_json_rows) <= max_inline_shards:
        return chunks.select(
            "*",
            F.inline(
                F.from_json(
                    F.lit(f"[{','.join(shard_json_rows)}]"), ArrayType(shards.schema)
                )
            ),
        )
    exploded_chunks = chunks.withColumn(
        "_shard_no", F.expr(f"explode(sequence(0L, {shards.count() - 1}L))")
    )
    return exploded_chunks.join(
        number_rows(shards, [], ["shard_id"], "_shard_no"), "_shard_no"
    ).drop("_shard_no")
