"""Decompress gzip files. Gzip is not splittable, but a decompressed copy can be read in parallel."""

import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.functions.paths import to_plain_text_path, file_name
from strandline.runtime import materialize, get_parallelism
from strandline.sources.files import file_name_with_id
from strandline.sources.filesystem import (
    create_folder,
    atomic_create_in_task,
    open_in_task,
)

BLOCK_BYTES = 1 << 20
GZIP_WINDOW_BITS = 16 + zlib.MAX_WBITS


class CorruptGzipError(Exception):
    """Raised when the input does not consist of one or more complete gzip members with valid checksums."""


def decompress_gzip(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the decompressed bytes of all members of a gzip stream, in blocks of bounded size."""
    decompressor = zlib.decompressobj(GZIP_WINDOW_BITS)
    pending = b""
    while compressed := pending or stream.read(BLOCK_BYTES):
        if decompressor.eof:
            decompressor = zlib.decompressobj(GZIP_WINDOW_BITS)
        try:
            yield decompressor.decompress(compressed, BLOCK_BYTES)
        except zlib.error as error:
            raise CorruptGzipError(str(error)) from error
        pending = (
            decompressor.unused_data
            if decompressor.eof
            else decompressor.unconsumed_tail
        )
    if not decompressor.eof:
        raise CorruptGzipError("the stream is empty or cut short")


def stage_compressed(files: DataFrame, staging_dir: str) -> DataFrame:
    """Write a decompressed copy of each valid gzip file to the new directory `staging_dir`.

    `files` must have `file_id` and `path`. Data is read from the `content` column if present, and is
    otherwise streamed from `path`, so file size is not limited by memory. Corrupt files produce
    no copy. Copies are named with `file_name_with_id` to avoid name collisions.

    Returns one row per file: `file_id`, `path`, `staged_name`, `status` ('ok' or 'damaged'), and the
    copy's `n_bytes` and SHA-256 `digest`.
    """
    spark = files.sparkSession
    qualified_dir = create_folder(spark, staging_dir)
    has_content = "content" in files.columns

    def stage_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                [file_info] = row.to_pylist()
                with (
                    io.BytesIO(file_info["content"])
                    if has_content
                    else open_in_task(file_info["path"])
                ) as source:
                    n_bytes, digest = _decompress_to_file(
                        source, f"{qualified_dir}/{file_info['copy_name']}"
                    )
                yield (
                    row.select(["file_id", "path", "staged_name"])
                    .append_column("n_bytes", pa.array([n_bytes], pa.int64()))
                    .append_column("digest", pa.array([digest], pa.string()))
                )

    staged_df = (
        files.select("file_id", "path", *(["content"] if has_content else []))
        .withColumn("staged_name", F.regexp_replace(file_name("path"), r"\.gz\z", ""))
        .withColumn("copy_name", file_name_with_id(to_plain_text_path("staged_name")))
        .repartition(get_parallelism(spark), "file_id")
        .mapInArrow(
            stage_batches,
            "file_id bigint, path string, staged_name string, n_bytes bigint, digest string",
        )
    )
    return materialize(staged_df).selectExpr(
        "file_id",
        "path",
        "staged_name",
        "if(digest IS NULL, 'damaged', 'ok') AS status",
        "n_bytes",
        "digest",
    )


def _decompress_to_file(
    source: BinaryIO, path: str
) -> tuple[int, str] | tuple[None, None]:
    n_bytes, digest = 0, hashlib.sha256()
    try:
        with atomic_create_in_task(path) as output_file:
            for block in decompress_gzip(source):
                output_file.write(block)
                digest.update(block)
                n_bytes += len(block)
    except CorruptGzipError:
        return None, None
    return n_bytes, digest.hexdigest()
