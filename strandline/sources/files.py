"""List text files and read them as numbered lines.

Each file is identified by a `file_id`, which defaults to its index in path order. With an
`id_pattern`, the ID is the number that this regular expression captures from the path, and files
that share an ID are treated as parts of one file, ordered by name.
"""

import re
import shutil
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.functions.paths import file_name, sanitize_file_name
from strandline.runtime import new_scratch_path, get_parallelism
from strandline.sources.filesystem import (
    create_folder,
    atomic_create_in_task,
    open_in_task,
    list_unknown_files,
    qualify_path,
)
from strandline.sources.splits import (
    UTF8_BOM_SQL,
    TextFiles,
    scan_lines,
    materialize_parsed_blocks,
    read_binary_files,
    with_block_offsets,
)

# Captures the ID in a name generated by `file_name_with_id`.
FILE_NAME_ID_PATTERN = r"/(-?\d+)_[^/]*$"

# Non-data files written by Spark, Hadoop and this library: success markers, checksums and incomplete writes.
_METADATA_FILE_PATTERN = re.compile(
    r"/(_SUCCESS|\.[^/]*\.crc|_temporary|\.draft-[0-9a-f]{32})$"
)


def partition_id_pattern(column: str) -> str:
    """Return the `id_pattern` for Spark output partitioned by `column`, and optionally also by `part`."""
    return rf"/{column}=(-?\d+)/(?:part=-?\d+/)?[^/]*$"


def file_name_with_id(path: Column | str) -> Column:
    """Build a unique, portable file name from `file_id` and the sanitized suffix of the file name in `path`."""
    return F.concat_ws("_", "file_id", sanitize_file_name(file_name(path)))


def list_files(
    spark: SparkSession, path: str, id_pattern: str | None = None
) -> DataFrame:
    """Return `file_id`, `part_no`, `path` and `uri` for every file under `path`, including empty and hidden files.

    `uri` is the name Spark uses when scanning the file. It is null for hidden files, whose file or directory
    name starts with `_` or `.`, because Spark skips them.
    """
    root_path = qualify_path(spark, path)
    return _listing_to_df(
        spark,
        _build_file_listing(root_path, read_binary_files(spark, root_path), id_pattern),
    )


def open_text_files(
    spark: SparkSession,
    path: str,
    detect_format: Callable[[str], Column],
    id_pattern: str | None = None,
) -> TextFiles:
    """Open the files under `path`. `detect_format` maps a file name column to a format, or to null to skip the file.

    Hidden files are copied to the shared directory and read from there.
    """
    root_path = qualify_path(spark, path)
    visible_files_df = read_binary_files(spark, root_path)
    listing = _build_file_listing(root_path, visible_files_df, id_pattern)
    lines_df = scan_lines(root_path, visible_files_df).withColumn(
        "format", detect_format("file_name")
    )
    text_files = TextFiles(
        _listing_to_df(spark, listing), lines_df.filter("format IS NOT NULL")
    )
    if all(file_info["uri"] for file_info in listing):
        return text_files
    hidden_files_df = text_files.listed.filter("uri IS NULL").filter(
        detect_format("path").isNotNull()
    )
    return text_files.union(
        open_text_files(
            spark,
            _copy_hidden_files(hidden_files_df),
            detect_format,
            FILE_NAME_ID_PATTERN,
        )
    )


def read_numbered_lines(
    spark: SparkSession, path: str, id_pattern: str | None = None
) -> DataFrame:
    """Read the text files under `path` as `file_id`, zero-based `line_no`, and `line` without its terminator.

    Lines end with LF, CRLF or CR. Lines are never shuffled, and large files are numbered with full read parallelism.
    """

    def number_lines(lines: pa.Array, *_: object) -> tuple[dict, int]:
        return {"place": np.arange(len(lines)), "line": lines}, len(lines)

    text_files = open_text_files(
        spark, path, lambda name_col: F.lit("text"), id_pattern
    )
    return with_block_offsets(
        materialize_parsed_blocks(
            text_files, number_lines, "place bigint, line string", lone_cr=True
        )
    ).selectExpr(
        "file_id",
        "before + place AS line_no",
        f"if(lost_mark AND place = 0, {UTF8_BOM_SQL} || line, line) AS line",
    )


def _build_file_listing(
    root_path: str, visible_files_df: DataFrame, id_pattern: str | None
) -> list[dict]:
    """List the input files of `visible_files_df`, plus the hidden files under `root_path` that Spark skips."""
    # Spark lists some `_`-prefixed files as metadata but does not read them.
    scanned_uris = (
        uri.replace(":///", ":/", 1)
        for uri in visible_files_df.inputFiles()
        if not re.search(r"/_[^/=]*\Z", uri)
    )
    uri_by_path = {unquote(uri): uri for uri in scanned_uris}
    hidden_paths = list_unknown_files(
        visible_files_df.sparkSession,
        root_path,
        lambda path: path in uri_by_path or bool(_METADATA_FILE_PATTERN.search(path)),
    )
    paths = sorted([*uri_by_path, *hidden_paths])
    part_counts = Counter()
    listing = []
    for i, path in enumerate(sorted(paths, key=len) if id_pattern else paths):
        file_id = int(re.search(id_pattern, path)[1]) if id_pattern else i
        listing.append(
            {
                "file_id": file_id,
                "part_no": part_counts[file_id],
                "path": path,
                "uri": uri_by_path.get(path),
            }
        )
        part_counts[file_id] += 1
    return listing


def _listing_to_df(spark: SparkSession, listing: list[dict]) -> DataFrame:
    schema = pa.schema(
        {
            "file_id": pa.int64(),
            "part_no": pa.int64(),
            "path": pa.string(),
            "uri": pa.string(),
        }
    )
    return spark.createDataFrame(pa.Table.from_pylist(listing, schema))


def _copy_hidden_files(files_df: DataFrame) -> str:
    spark = files_df.sparkSession
    staging_dir = create_folder(spark, new_scratch_path(spark, "visible"))

    def copy_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_info in batch.to_pylist():
                with open_in_task(file_info["path"]) as source, atomic_create_in_task(
                    f"{staging_dir}/{file_info['name']}"
                ) as destination:
                    shutil.copyfileobj(source, destination)
            yield batch

    named_files_df = files_df.select(
        "path", file_name_with_id("path").alias("name")
    ).repartition(get_parallelism(spark))
    named_files_df.mapInArrow(copy_batches, named_files_df.schema).write.format(
        "noop"
    ).mode("append").save()
    return staging_dir
