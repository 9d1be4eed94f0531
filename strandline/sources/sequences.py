"""Read FASTA and FASTQ files as one row per record.

Records are keyed by `file_id` and `record_no`, because names are not guaranteed to be unique. Each also
gets an arbitrary unique `read_id`, so that it can be mapped directly. Files are read eagerly and
materialized as a table in the shared directory. See `sources.files` for `id_pattern`.

`on_bad` controls how malformed records are handled: 'fail' raises a ValueError, 'drop' filters them
out, and 'keep' returns them with their `status`. If `rejects_path` is set, malformed records are also
written to `<rejects_path>/records`.

Gzipped files are first decompressed into the shared directory. A corrupt gzip file or an unknown extension raises
an error if `on_bad` is 'fail'. Otherwise the file yields no records and is listed in `<rejects_path>/files`.

With `tiled`, records are split into tiles (see `operators.tiles`), so that no row holds an entire long contig.
"""

from collections.abc import Callable
from functools import partial
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.functions.paths import (
    is_gzip,
    detect_sequence_format,
    detect_decompressed_format,
)
from strandline.operators.records import number_records
from strandline.operators.tiles import to_sequence_metadata
from strandline.runtime import broadcast_if_small, run_concurrently, new_scratch_path
from strandline.sources.compressed import stage_compressed
from strandline.sources.files import FILE_NAME_ID_PATTERN, open_text_files
from strandline.sources.filesystem import (
    temp_sibling_path,
    exists,
    mounted_path,
    qualify_path,
    rename,
)
from strandline.sources.framing import parse_sequence_files
from strandline.sources.splits import read_binary_files

BadRecordMode = Literal["fail", "drop", "keep"]

# Gzip files that are not on a mounted file system are fetched by Spark up to this size. Larger files are streamed.
MAX_FETCHED_BYTES = 256 << 20


def read_fasta(
    spark: SparkSession,
    path: str,
    on_bad: BadRecordMode = "fail",
    rejects_path: str | None = None,
    id_pattern: str | None = None,
    tiled: bool = False,
) -> DataFrame:
    """Read all files under `path` as single- or multi-line FASTA, with the columns of `parse_sequence_files`."""
    return _read_sequence_files(
        spark,
        path,
        id_pattern,
        "fasta",
        on_bad,
        rejects_path,
        lone_cr=False,
        tiled=tiled,
    )


def read_fastq(
    spark: SparkSession,
    path: str,
    on_bad: BadRecordMode = "fail",
    rejects_path: str | None = None,
    id_pattern: str | None = None,
    with_qualities: bool = True,
) -> DataFrame:
    """Read all files under `path` as four-line FASTQ, with the columns of `parse_sequence_files`."""
    return _read_sequence_files(
        spark,
        path,
        id_pattern,
        "fastq",
        on_bad,
        rejects_path,
        lone_cr=False,
        with_qualities=with_qualities,
    )


def read_records(
    spark: SparkSession,
    path: str,
    on_bad: BadRecordMode = "fail",
    rejects_path: str | None = None,
    id_pattern: str | None = None,
    with_qualities: bool = True,
    tiled: bool = False,
) -> DataFrame:
    """Read FASTA, FASTQ and gzipped files, detecting each format by extension. A lone CR also terminates a line."""
    return _read_sequence_files(
        spark,
        path,
        id_pattern,
        None,
        on_bad,
        rejects_path,
        with_qualities=with_qualities,
        tiled=tiled,
    )


def read_sequences(
    spark: SparkSession,
    path: str,
    on_bad: BadRecordMode = "fail",
    rejects_path: str | None = None,
    id_pattern: str | None = None,
    tiled: bool = False,
) -> DataFrame:
    """Like `read_records`, but add a zero-based `seq_id` that numbers all records in file order."""
    records = read_records(spark, path, on_bad, rejects_path, id_pattern, tiled=tiled)
    if not tiled:
        return number_records(records, "seq_id")
    seq_ids = number_records(to_sequence_metadata(records), "seq_id").select(
        "read_id", "seq_id"
    )
    return records.join(broadcast_if_small(seq_ids), "read_id")


def read_valid_sequences(
    spark: SparkSession,
    path: str,
    rejects_path: str,
    id_pattern: str | None = None,
    tiled: bool = False,
) -> DataFrame:
    """Like `read_sequences`, but safe for restartable jobs: rejects are written atomically and only once."""
    with temp_sibling_path(spark, rejects_path) as temp_path:
        records = read_sequences(spark, path, "drop", temp_path, id_pattern, tiled)
        if not exists(spark, rejects_path):
            rename(spark, temp_path, rejects_path)
    return records


def _read_sequence_files(
    spark: SparkSession,
    path: str,
    id_pattern: str | None,
    file_format: str | None,
    on_bad: BadRecordMode,
    rejects_path: str | None,
    **parse_options: bool,
) -> DataFrame:
    """Read all files as `file_format`, or detect each file's format from its extension if none is given."""
    if on_bad not in get_args(BadRecordMode):
        raise ValueError(
            f"on_bad must be one of {get_args(BadRecordMode)}, not {on_bad!r}"
        )

    def resolve_format(
        path_col: str, detect_format: Callable[[str], Column] = detect_sequence_format
    ) -> Column:
        return F.lit(file_format) if file_format else detect_format(path_col)

    files = open_text_files(
        spark,
        path,
        lambda path_col: F.when(~is_gzip(path_col), resolve_format(path_col)),
        id_pattern,
    )
    gzip_files = files.listed.filter(is_gzip("path"))
    unknown_files = files.listed.filter(resolve_format("path").isNull())
    unreadable_files = unknown_files.selectExpr(
        "file_id", "path", "'unknown_format' AS reason"
    )
    if not gzip_files.isEmpty():
        staging_dir = new_scratch_path(spark, "unpacked")
        corrupt_files = _decompress_files(
            gzip_files, qualify_path(spark, path), staging_dir
        ).filter("status != 'ok'")
        unreadable_files = unreadable_files.union(
            corrupt_files.selectExpr("file_id", "path", "'damaged_gzip'")
        )
        files = files.union(
            open_text_files(
                spark,
                staging_dir,
                partial(resolve_format, detect_format=detect_decompressed_format),
                FILE_NAME_ID_PATTERN,
            )
        )
    records, _ = run_concurrently(
        spark,
        lambda: parse_sequence_files(files, **parse_options),
        lambda: _handle_unreadable_files(unreadable_files, on_bad, rejects_path),
    )
    return _handle_bad_records(records, on_bad, rejects_path)


def _decompress_files(gzip_files: DataFrame, path: str, staging_dir: str) -> DataFrame:
    """Run `stage_compressed` on files under `path`. Files fetched by Spark can be on any Hadoop-compatible file system."""
    if mounted_path(path):
        return stage_compressed(gzip_files, staging_dir)
    binary_files = read_binary_files(gzip_files.sparkSession, path).filter(
        is_gzip("_metadata.file_name")
    )
    is_small = F.col("_metadata.file_size") <= MAX_FETCHED_BYTES
    streamed = gzip_files.filter("uri IS NULL").union(
        gzip_files.join(binary_files.filter(~is_small), "path", "semi").to(
            gzip_files.schema
        )
    )
    fetched = gzip_files.join(streamed, "path", "anti").join(
        binary_files.filter(is_small).hint("merge"), "path", "left"
    )
    return stage_compressed(fetched, f"{staging_dir}/fetched").union(
        stage_compressed(streamed, f"{staging_dir}/streamed")
    )


def _handle_bad_records(
    records: DataFrame, on_bad: BadRecordMode, rejects_path: str | None
) -> DataFrame:
    bad_records = records.filter("status != 'ok'")
    if rejects_path:
        bad_records.write.parquet(f"{rejects_path}/records")
    if on_bad == "fail" and (
        example := bad_records.select("file_id", "record_no", "status").first()
    ):
        raise ValueError(
            f"Record {example.record_no} of file {example.file_id} is {example.status}"
        )
    return (
        records if on_bad == "keep" else records.filter("status = 'ok'").drop("status")
    )


def _handle_unreadable_files(
    unreadable_files: DataFrame, on_bad: BadRecordMode, rejects_path: str | None
) -> None:
    if rejects_path:
        unreadable_files.write.parquet(f"{rejects_path}/files")
    if on_bad == "fail" and (example := unreadable_files.first()):
        raise ValueError(f"Cannot read {example.path}: {example.reason}")
