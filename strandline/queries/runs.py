"""Queries over run history: tasks, logs, timings and output."""

from pyspark.sql import DataFrame, SparkSession

from strandline.analysis import runs
from strandline.operators import chunking
from strandline.queries.inputs import Workspace
from strandline.runtime import materialize
from strandline.sources.paf import write_lines
from strandline.sources.tables import load_table


def pair_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's tasks by cross joining its query chunks with the database shards."""
    tasks_df = chunking.cross_join_chunks_with_shards(
        *_load_tables(spark, data_dir, "run_chunks", "index_shards")
    )
    return tasks_df.select(
        "run_id", "chunk_id", "shard_id", "chunk_path", "shard_path", "n_bytes"
    )


def pending_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tasks that a stopped or failed run has not completed."""
    return runs.pending_tasks(
        *_load_tables(spark, data_dir, "run_chunks", "index_shards", "task_attempts")
    )


def task_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stderr lines of all attempts to a Parquet table, and return that table."""
    workspace = Workspace(spark, data_dir)
    logs_df = runs.task_logs(
        *_load_tables(spark, data_dir, "task_attempts", "run_chunks", "index_shards")
    )
    logs_df.write.parquet(workspace.path("logs"))
    return spark.read.schema(logs_df.schema).parquet(workspace.path("logs"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's tasks, failures, output lines and duration, per shard and in total."""
    return runs.run_summary(
        *_load_tables(spark, data_dir, "task_attempts", "paf_lines")
    )


def worker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize attempts and duration per worker in each run to reveal load imbalance."""
    return runs.worker_summary(load_table(spark, data_dir, "task_attempts"))


def collect_run_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the output of each run's successful tasks, and write it as text partitioned by run."""
    workspace = Workspace(spark, data_dir)
    output_df = materialize(
        runs.collect_run_output(
            workspace.table("task_attempts"), workspace.table("paf_lines")
        )
    )
    write_lines(output_df, workspace.path("output"), partition_by=["run_id"])
    return output_df


def slow_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return straggler attempts that ran much longer than expected for their chunk size and shard."""
    return runs.slow_attempts(
        *_load_tables(spark, data_dir, "task_attempts", "run_chunks")
    )


def audit_run_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each successful task's recorded output for gaps, a truncated last line and inconsistent retries."""
    return runs.audit_output(
        *_load_tables(spark, data_dir, "task_attempts", "paf_lines")
    )


def _load_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [load_table(spark, data_dir, name) for name in table_names]
