"""Streaming aggregations over hits and task attempts.

Results can arrive arbitrarily late and more than once, so these jobs use no watermark and keep one ID per
distinct row in state. Because that state is unbounded, they run in a separate session with the RocksDB state
store, unless the caller's session configures another provider. Each batch writes only the rows that changed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strandline.functions.hits import is_valid_hit
from strandline.operators.hits import STORED_TIE_BREAK
from strandline.runtime import with_default_conf
from strandline.sources.parts import PartTable
from strandline.streaming.feeds import start_foreach_batch

# Part number for a table's initial rows, written before the first micro-batch (batch ID 0).
INITIAL_PART = -1

# Keep state off-heap and checkpoint only each batch's changelog.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def track_best_hits(
    hits: DataFrame, table: PartTable, interval: str | None = None
) -> StreamingQuery:
    """Maintain the best valid hit per `query_id`, with `n_hits` and the number of shards with a hit (`n_shards`)."""
    summary = (
        _deduplicate_valid_hits(hits, "query_id", "s1", "shard_id", *STORED_TIE_BREAK)
        .groupBy("query_id")
        .agg(
            F.expr(
                f"min(struct(-s1 AS demerit, {', '.join(STORED_TIE_BREAK)})) AS best"
            ),
            F.expr("count(*) AS n_hits"),
            F.expr("collect_set(shard_id) AS shards"),
        )
        .selectExpr(
            "query_id",
            *(
                f"best.{name}"
                for name in ("hit_id", "target_id", "strand", "tstart", "tend")
            ),
            "-best.demerit AS s1",
            "n_hits",
            "bigint(array_size(shards)) AS n_shards",
        )
    )
    return _upsert_changes(summary, ["query_id"], table, interval)


def track_target_counts(
    hits: DataFrame, table: PartTable, interval: str | None = None
) -> StreamingQuery:
    """Maintain `n_hits`, `matched_bases` and `best_s1` over valid hits, per `report_day` and `target_id`."""
    dated_hits = hits.filter("reported_at IS NOT NULL").withColumn(
        "report_day", F.to_date("reported_at")
    )
    summary = (
        _deduplicate_valid_hits(
            dated_hits, "hit_id", "report_day", "target_id", "matchlen", "s1"
        )
        .groupBy("report_day", "target_id")
        .agg(
            F.expr("count(*) AS n_hits"),
            F.expr("sum(matchlen) AS matched_bases"),
            F.expr("max(s1) AS best_s1"),
        )
    )
    return _upsert_changes(summary, ["report_day", "target_id"], table, interval)


def track_run_progress(
    attempts: DataFrame,
    chunks: DataFrame,
    shards: DataFrame,
    table: PartTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `n_tasks`, `n_done`, `n_failed` and `complete` for every `run_id` in the static `chunks` table.

    Attempts that reference an unknown chunk or shard are ignored.
    """
    task_totals = chunks.groupBy("run_id").agg(
        F.expr(f"count(*) * {shards.count()} AS n_tasks")
    )

    def with_task_totals(counts: DataFrame) -> DataFrame:
        return counts.join(task_totals, "run_id").selectExpr(
            "run_id", "n_tasks", "n_done", "n_failed", "n_done = n_tasks AS complete"
        )

    # A task's successes share one key while each failure has its own, so one deduplication serves both counts.
    counts = (
        attempts.selectExpr(
            "chunk_id", "shard_id", "if(exit_code = 0, NULL, attempt_id) AS failure"
        )
        .join(shards.select("shard_id"), "shard_id")
        .join(chunks.select("chunk_id", "run_id"), "chunk_id")
        .dropDuplicates(["chunk_id", "shard_id", "failure"])
        .groupBy("run_id")
        .agg(
            F.expr("count_if(failure IS NULL) AS n_done"),
            F.expr("count(failure) AS n_failed"),
        )
    )
    initial_progress = task_totals.selectExpr(
        "run_id", "n_tasks", "0L AS n_done", "0L AS n_failed", "n_tasks = 0 AS complete"
    )
    table.create(initial_progress.schema, ["run_id"])
    table.add(INITIAL_PART, initial_progress)
    return _upsert_changes(counts, ["run_id"], table, interval, with_task_totals)


def _deduplicate_valid_hits(hits: DataFrame, *columns: str) -> DataFrame:
    return hits.filter(is_valid_hit()).select(*columns).dropDuplicates(["hit_id"])


def _upsert_changes(
    summary: DataFrame,
    key_columns: Sequence[str],
    table: PartTable,
    interval: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # This batch was already written before a restart. It must still execute so that Spark commits its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_id, transform(batch_df))

    table.create(transform(summary).schema, key_columns)
    return start_foreach_batch(
        with_default_conf(summary, STATE_STORE_CONF),
        table.path,
        upsert_batch,
        interval,
        "update",
    )
