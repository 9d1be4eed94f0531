"""Running sums, maxima and row numbers over groups of any size.

A window function sorts each group in one task, and a single file, target or sample can be a large part
of a table. To avoid that skew, each group is split into consecutive blocks. One window runs within each
block and a second over the per-block aggregates, so a window partition is one block, or one row per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.runtime import materialize, get_parallelism

BLOCK_WIDTH = 16_384

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def fixed_block_sql(column: str) -> str:
    """Return SQL that buckets line numbers or positions, unique within their group, into fixed-width blocks."""
    return f"{column} div {BLOCK_WIDTH}"


def with_range_blocks(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Range-partition by `order_by` into similarly sized blocks and add the block ID as column `name`."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn(name, F.spark_partition_id())
    )


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    block: str | None = None,
    *,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
    totals: Mapping[str, str] | None = None,
    min_tasks: int = 0,
) -> DataFrame:
    """Add aggregates over the preceding rows of each row's group. `df` is read twice.

    Args:
        by: The grouping columns. Null is treated as a regular key value.
        order_by: The columns that order each group, ascending and without ties.
        block: A SQL expression that is non-decreasing along `order_by`, such as `fixed_block_sql(...)`.
            If omitted, blocks are derived from the data at the cost of a range shuffle.
        sums: Maps output column names to SQL expressions summed over preceding rows; 0 in the first row.
        maxima: Like `sums`, but for the running maximum; null in the first row.
        totals: Like `sums`, but summed over the whole group.
        min_tasks: The minimum number of sort tasks, for inputs too large for the session's default parallelism.
    """
    sums, maxima, totals = sums or {}, maxima or {}, totals or {}
    input_columns = df.columns
    if block is None:
        block = "_range"
        df = with_range_blocks(df, [*by, *order_by], block)
    # Structs compare equal even when their fields are null, so a struct join key makes the join below null-safe.
    df = df.withColumn(
        "_block", F.expr(f"struct(struct({', '.join(by)}) AS owner, {block} AS number)")
    )

    partition_clause = "PARTITION BY _block.owner"
    preceding_blocks_window = (
        f"OVER ({partition_clause} ORDER BY _block.number {_PRECEDING_ROWS_FRAME})"
    )
    block_aggregates = (
        df.groupBy("_block")
        .agg(
            *(
                F.expr(f"sum({expr}) AS {name}")
                for name, expr in {**sums, **totals}.items()
            ),
            *(F.expr(f"max({expr}) AS {name}") for name, expr in maxima.items()),
        )
        .selectExpr(
            "_block",
            *(f"sum({name}) {preceding_blocks_window} AS {name}" for name in sums),
            *(f"max({name}) {preceding_blocks_window} AS {name}" for name in maxima),
            *(f"sum({name}) OVER ({partition_clause}) AS {name}" for name in totals),
        )
    )
    in_block_window = f"OVER (PARTITION BY _block ORDER BY {', '.join(order_by)} {_PRECEDING_ROWS_FRAME})"
    if min_tasks > get_parallelism(df.sparkSession):
        df = df.repartition(min_tasks, "_block")
    return df.join(block_aggregates, "_block").selectExpr(
        *input_columns,
        *(
            f"nvl({name}, 0) + nvl(sum({expr}) {in_block_window}, 0) AS {name}"
            for name, expr in sums.items()
        ),
        *(
            f"greatest({name}, max({expr}) {in_block_window}) AS {name}"
            for name, expr in maxima.items()
        ),
        *totals,
    )


def number_rows(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    name: str,
    block: str | None = None,
    min_tasks: int = 0,
) -> DataFrame:
    """Add a column `name` that numbers each group's rows consecutively from 0."""
    return with_running_aggregates(
        df, by, order_by, block, sums={name: "1"}, min_tasks=min_tasks
    )
