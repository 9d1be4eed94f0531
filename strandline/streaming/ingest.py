"""Ingest uploaded query files as they arrive, treating the latest version of each path as current."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strandline.functions.dna import count_bases
from strandline.functions.paths import (
    is_gzip,
    detect_sequence_format,
    detect_decompressed_format,
)
from strandline.runtime import materialize, run_concurrently
from strandline.sources.archive import restore_files
from strandline.sources.compressed import stage_compressed
from strandline.sources.files import FILE_NAME_ID_PATTERN, open_text_files
from strandline.sources.filesystem import temp_sibling_path
from strandline.sources.framing import parse_sequence_files
from strandline.sources.parts import MERGE_EVERY, PartTable
from strandline.streaming.feeds import start_foreach_batch

_VERSIONS_SCHEMA = "file_id bigint, path string, modified_at timestamp_ntz, format string, status string"
_RECORDS_SCHEMA = (
    "file_id bigint, record_no bigint, name string, description string, seq string, qual string, n_bytes bigint, "
    "status string, format string"
)


class FileIngestStore:
    """Store under `path` for records parsed from uploaded files (`file_id`, `path`, `content`, `modified_at`).

    Each batch appends one row per file version, plus that version's records. Versions are resolved on read, so
    a newer one immediately supersedes an older one regardless of arrival order, and the cost of an append does
    not grow with the table. Every `merge_every` batches, compaction removes the superseded records.
    """

    def __init__(self, spark: SparkSession, path: str, merge_every: int = MERGE_EVERY):
        self.path = path
        self.merge_every = merge_every
        self._versions = PartTable(spark, f"{path}/versions")
        self._records = PartTable(spark, f"{path}/records")

    def ingest(self, files: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start ingesting a stream of files."""
        self._records.create(StructType.fromDDL(_RECORDS_SCHEMA))
        self._versions.create(StructType.fromDDL(_VERSIONS_SCHEMA))
        return start_foreach_batch(files, self.path, self._store_batch, interval)

    def current_versions(self) -> DataFrame:
        """Return each `path` with its latest `file_id`, that version's `status`, and `n_versions`.

        The latest version is returned even if its status is 'unknown_format' or 'unreadable' rather than 'ok'.
        """
        return _get_latest_versions(self._versions.read())

    def records(self) -> DataFrame:
        """Return the valid records of the current versions."""
        return self._good_records().join(self.current_versions(), "file_id", "semi")

    def bad_records(self) -> DataFrame:
        """Return the rejected records with their `status`."""
        return self._records.read().filter("status != 'ok'")

    def unreadable_files(self) -> DataFrame:
        """Return the rejected file versions with their `status`."""
        return self._versions.read().filter("status != 'ok'")

    def summary(self) -> DataFrame:
        """Return `current_versions` with `n_records` and `n_bases` counted over each version's valid records."""
        file_stats = (
            self._good_records()
            .groupBy("file_id")
            .agg(
                F.expr("count(*) AS n_records"),
                F.sum(count_bases("seq")).alias("n_bases"),
            )
        )
        versions = self.current_versions()
        return versions.join(file_stats, "file_id", "left").selectExpr(
            *versions.columns,
            "nvl(n_records, 0) AS n_records",
            "nvl(n_bases, 0) AS n_bases",
        )

    def _store_batch(self, files: DataFrame, batch_id: int) -> None:
        with temp_sibling_path(
            files.sparkSession, f"{self.path}/unpacked"
        ) as staging_dir:
            versions, records = _read_uploads(files, staging_dir)
        should_compact = (batch_id + 1) % self.merge_every == 0
        if should_compact:
            versions = versions.unionByName(self._versions.read())
            records = records.unionByName(self._records.read()).join(
                _get_latest_versions(versions), "file_id", "semi"
            )
        # Write records first, so that a version never becomes current before its records are readable.
        self._records.add(batch_id, records, replaces_earlier=should_compact)
        self._versions.add(batch_id, versions, replaces_earlier=should_compact)

    def _good_records(self) -> DataFrame:
        return self._records.read().filter("status = 'ok'").drop("status")


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return (
        versions.groupBy("path")
        .agg(
            F.expr("max(struct(modified_at, file_id, status)) AS newest"),
            F.expr("count(*) AS n_versions"),
        )
        .select("path", "newest.file_id", "n_versions", "newest.status")
    )


def _read_uploads(files: DataFrame, staging_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the file versions with their status, and their records. Files are extracted to `staging_dir` and read in splits."""
    spark = files.sparkSession
    files = files.withColumn("format", detect_sequence_format("path"))
    readable_files = files.filter("format IS NOT NULL AND content IS NOT NULL")
    _, staged_files = run_concurrently(
        spark,
        lambda: restore_files(
            readable_files.filter(~is_gzip("path")), f"{staging_dir}/plain"
        ),
        lambda: stage_compressed(
            readable_files.filter(is_gzip("path")), f"{staging_dir}/gzip"
        ),
    )
    status_sql = """CASE WHEN format IS NULL THEN 'unknown_format'
                     WHEN is_missing OR status = 'damaged' THEN 'unreadable'
                     ELSE 'ok' END AS status"""
    versions = materialize(
        files.selectExpr(
            "file_id", "path", "modified_at", "format", "content IS NULL AS is_missing"
        )
        .join(staged_files.select("file_id", "status"), "file_id", "left")
        .selectExpr(
            "file_id",
            "path",
            "CAST(modified_at AS timestamp_ntz)",
            "format",
            status_sql,
        )
    )
    return versions, parse_sequence_files(
        open_text_files(
            spark, staging_dir, detect_decompressed_format, FILE_NAME_ID_PATTERN
        )
    ).drop("read_id")
