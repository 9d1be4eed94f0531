"""Runtime utilities used by all jobs: the shared directory, checkpoints and size-checked broadcasts."""

import os
import socket
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from math import ceil
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

MAX_BROADCAST_BYTES = 32 << 20

Result = TypeVar("Result")


def is_local(sc: SparkContext) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return sc.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory accessible to all executors, as configured by `spark.checkpoint.dir`.

    If it is unset, a local session falls back to a temporary directory. On a cluster this raises an error,
    because a node-local directory is not visible to other nodes and is lost with its node.
    """
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if not is_local(spark.sparkContext):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    shared_dir = tempfile.mkdtemp(prefix="strandline-")
    spark.sparkContext.setCheckpointDir(shared_dir)
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory without creating it."""
    return f"{get_shared_dir(spark).rstrip('/')}/strandline/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, so it is computed once and survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return df.checkpoint()


def write_out(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet in the shared directory and read it back. Use this for state carried across iterations.

    A checkpoint retains Spark's size estimate, which every join multiplies. After a few dozen joins the estimate
    has millions of digits and query planning stalls. A Parquet table's estimate comes from its file sizes.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_isolated_session(
    spark: SparkSession, defaults: Mapping[str, str | int]
) -> SparkSession:
    """Create a session with the config of `spark`, using `defaults` for unset keys. Other sessions are unaffected."""
    session = spark.newSession()
    for key, value in {**defaults, **spark.conf.getAll}.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def with_default_conf(df: DataFrame, defaults: Mapping[str, str | int]) -> DataFrame:
    """Rebind `df` to an isolated session, so that `defaults` apply only to queries derived from the result."""
    spark = df.sparkSession
    view_name = f"strandline_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return create_isolated_session(spark, defaults).table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks for a compute-bound stage, whose cost is not driven by its input size."""
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    return max(
        spark.sparkContext.defaultParallelism,
        *(int(spark.conf.get(key, None) or 1) for key in conf_keys),
    )


def get_parallelism_for_size(
    spark: SparkSession, total_size: int, max_per_task: int
) -> int:
    """Return `get_parallelism`, increased if needed to keep each task's share of `total_size` within `max_per_task`."""
    return max(get_parallelism(spark), ceil(total_size / max_per_task))


def get_worker_name() -> str:
    """Return the hostname and PID of the calling process."""
    return f"{socket.gethostname()}:{os.getpid()}"


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize one side of a join, and hint a broadcast join if it fits in `max_bytes`, else a sort-merge join.

    Use this to join an aggregate back to its source rows. Spark splits a skewed partition only when the join
    reads both sides directly from a shuffle, and an aggregate in the same stage prevents that.
    """
    df = materialize(df)
    return df.hint("broadcast" if _compute_size_bytes(df) <= max_bytes else "merge")


def filter_by_keys(
    df: DataFrame, keys: DataFrame, how: str, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Keep (`how="semi"`) or remove (`how="anti"`) the rows of `df` that match a row of `keys`.

    The keys are materialized and measured first. If they fit in `max_bytes`, they are broadcast to avoid shuffling
    `df`. Otherwise a sort-merge join runs in its own stage, where Spark can split skewed partitions.
    """
    keys = materialize(keys)
    if _compute_size_bytes(keys) <= max_bytes:
        return df.join(F.broadcast(keys), keys.columns, how)
    return materialize(df.join(keys.hint("merge"), keys.columns, how))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result], max_workers: int = 4
) -> list[Result]:
    """Run independent Spark actions concurrently, so that one action's stragglers do not leave cores idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _compute_size_bytes(df: DataFrame) -> int:
    """Estimate the size of `df` in Spark's row format: 8 bytes per field, plus any variable-length data."""
    var_length_exprs = [
        (
            f"nvl(octet_length(to_json(`{name}`)), 0)"
            if "<" in data_type
            else f"nvl(octet_length(`{name}`), 0)"
        )
        for name, data_type in df.dtypes
        if data_type in ("string", "binary") or "<" in data_type
    ]
    row_size_expr = " + ".join([f"{8 * (len(df.columns) + 1)}L", *var_length_exprs])
    return df.selectExpr(f"nvl(sum({row_size_expr}), 0)").first()[0]
