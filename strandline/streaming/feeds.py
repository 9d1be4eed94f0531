"""Streaming sources and the `foreachBatch` sink shared by all streaming jobs."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strandline.runtime import get_parallelism
from strandline.settings import require_at_least
from strandline.sources.filesystem import list_child_names, atomic_write_if_absent


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in `path`, at most `files_per_batch` per micro-batch."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def replay_as_stream(df: DataFrame, path: str, n_batches: int) -> DataFrame:
    """Replay a static table as about `n_batches` micro-batches, from a copy that is written once to `path`.

    Use this to backfill a streaming job from historical data. Rows are partitioned round-robin, so
    they arrive out of event-time order and duplicates tend to land in different batches.
    """
    require_at_least(1, n_batches=n_batches)
    spark = df.sparkSession
    atomic_write_if_absent(
        spark,
        path,
        df.repartition(
            n_batches * math.ceil(get_parallelism(spark) / n_batches)
        ).write.parquet,
    )
    return read_parquet_stream(
        spark,
        path,
        df.schema,
        math.ceil(len(list_child_names(spark, path)) / n_batches),
    )


def start_foreach_batch(
    stream: DataFrame,
    path: str,
    handle_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes every micro-batch to `handle_batch` and checkpoints to `<path>/progress`.

    With a trigger `interval` such as '1 minute', the query runs until stopped; otherwise it processes the
    available data and exits. Restarting with the same `path` resumes from the checkpoint. The in-flight
    batch is then replayed with the same batch ID, so `handle_batch` must be idempotent per batch ID.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle_batch)
        .option("checkpointLocation", f"{path}/progress")
        .trigger(**trigger)
        .start()
    )
