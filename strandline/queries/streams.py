"""Streaming jobs that run over a replay of a full table.

Each job returns its result table after processing all available input. Pass the `work_dir` of a stopped job to resume.
"""

from pyspark.sql import DataFrame, SparkSession

from strandline.queries.inputs import Workspace
from strandline.runtime import (
    create_isolated_session,
    run_concurrently,
    new_scratch_path,
    get_parallelism,
)
from strandline.sources.parts import PartTable
from strandline.streaming.ingest import FileIngestStore
from strandline.streaming.mapping import map_read_stream
from strandline.streaming.summaries import (
    track_best_hits,
    track_run_progress,
    track_target_counts,
)


def stream_map_reads(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Map reads in micro-batches against a single stored index."""
    workspace = Workspace(spark, data_dir, work_dir)
    sink_table = PartTable(spark, workspace.path("hits"))
    reads_stream, index = run_concurrently(
        spark, lambda: workspace.stream("query_reads"), workspace.stored_index
    )
    map_read_stream(reads_stream, index, sink_table, keep=["sample"]).awaitTermination()
    position_cols = ("target_id", "strand", "qstart", "qend", "tstart", "tend")
    return sink_table.read().select(
        "read_id", "sample", *position_cols, "matchlen", "maplen", "mapq", "tp", "s1"
    )


def stream_ingest_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest uploaded files in micro-batches, and summarize the stored data for each path."""
    workspace = Workspace(spark, data_dir, work_dir)
    ingest_store = FileIngestStore(spark, workspace.path("inbox"))
    ingest_store.ingest(workspace.stream("seq_files")).awaitTermination()
    return ingest_store.summary()


def stream_best_hit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update each query's best hit as shard results arrive."""
    workspace = Workspace(
        _create_stateful_session(spark),
        data_dir,
        work_dir or new_scratch_path(spark, "job"),
    )
    sink_table = PartTable(workspace.spark, workspace.path("best_hits"))
    track_best_hits(workspace.stream("chain_hits"), sink_table).awaitTermination()
    return PartTable(spark, sink_table.path).read()


def stream_target_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily counts of hits and matching bases per target."""
    workspace = Workspace(
        _create_stateful_session(spark),
        data_dir,
        work_dir or new_scratch_path(spark, "job"),
    )
    sink_table = PartTable(workspace.spark, workspace.path("target_counts"))
    track_target_counts(workspace.stream("chain_hits"), sink_table).awaitTermination()
    return PartTable(spark, sink_table.path).read()


def stream_run_progress(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update each run's progress as task results arrive."""
    workspace = Workspace(
        _create_stateful_session(spark),
        data_dir,
        work_dir or new_scratch_path(spark, "job"),
    )
    sink_table = PartTable(workspace.spark, workspace.path("run_progress"))
    chunks_df = workspace.table("run_chunks")
    shards_df = workspace.table("index_shards")
    track_run_progress(
        workspace.stream("task_attempts"), chunks_df, shards_df, sink_table
    ).awaitTermination()
    return PartTable(spark, sink_table.path).read()


def _create_stateful_session(spark: SparkSession) -> SparkSession:
    """Create an isolated session with the config of `spark`, so its state store settings do not affect other jobs.

    Unless configured otherwise, it uses one state store per core instead of Spark's default of 200, because every
    store is committed in every micro-batch and adaptive query execution does not coalesce them.
    """
    return create_isolated_session(
        spark, {"spark.sql.shuffle.partitions": get_parallelism(spark)}
    )
