"""Parquet tables bucketed by `hash`, so that joins and aggregations on that column avoid a shuffle.

Spark tracks bucketing only in its catalog. The reader and writer each register a uniquely named external table in the
current database and drop it immediately afterwards, which leaves the data files intact.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def write_buckets(
    df: DataFrame,
    path: str,
    n_buckets: int,
    sort_by: str = "hash",
    partition_by: Sequence[str] = (),
) -> None:
    """Write `df` to a new `path`, with one sorted file per bucket in each `partition_by` partition."""
    writer = (
        df.repartition(n_buckets, "hash")
        .write.bucketBy(n_buckets, "hash")
        .sortBy(sort_by)
    )
    # Hashes are nearly unique, so Parquet would build a dictionary only to discard it.
    writer.option("parquet.enable.dictionary#hash", False)
    # Parquet v2 delta-encodes the sorted hashes, and the deltas are much smaller than the raw values.
    writer.option("parquet.writer.version", "v2").option("compression", "zstd")
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, "parquet", partitionBy=list(partition_by) or None, path=path
        )


def read_buckets(
    spark: SparkSession, path: str, schema: str, n_buckets: int
) -> DataFrame:
    """Read `write_buckets` output at or under the qualified `path`. `schema` must include any partition columns."""
    bucketing_clause = f"USING parquet CLUSTERED BY (hash) INTO {n_buckets} BUCKETS"
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) {bucketing_clause} LOCATION :path",
            {"path": path},
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"strandline_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
