"""Read text files in a single Spark scan, parse them block by block, then compute each block's offset.

A task knows which split it reads, but not how many lines or records precede it. It therefore numbers its output from
0 and emits metadata for each block. That metadata is then used to compute every block's offset within its file.
"""

import codecs
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.kernels.batches import find_group_starts
from strandline.runtime import broadcast_if_small, write_out

# A task holds one block in memory at a time, so larger splits are parsed as multiple blocks.
BLOCK_BYTES = 32 << 20

# The columns that uniquely identify a block.
BLOCK_KEY_COLUMNS = ["file_key", "split_start", "block_no"]

# SQL expression for the UTF-8 byte order mark (BOM).
UTF8_BOM_SQL = "string(X'EFBBBF')"

# Takes a block's lines, their format and whether the block is the first in its file. Returns the parsed columns (at
# least one row, including a zero-based `place`) and the number of units, such as lines or headers, in the block.
BlockParser = Callable[
    [pa.Array, str, bool], tuple[dict[str, pa.Array | np.ndarray], int]
]

_SPLIT_COLUMNS = ("format", "file_key", "file_size", "split_start")
_BLOCK_METADATA_SCHEMA = (
    "format string, file_key bigint, file_size bigint, split_start bigint, "
    "block_no bigint, block_bytes bigint, n_units bigint, opens_block boolean"
)

# File extensions that Spark automatically decompresses on read.
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|lzo|snappy|zst|zstd)\z"


class TextFiles(NamedTuple):
    """A file listing from `list_files` and its lines from `scan_lines`, each tagged with its file's `format`."""

    listed: DataFrame
    lines: DataFrame

    def union(self, other: Self) -> Self:
        return TextFiles(self.listed.union(other.listed), self.lines.union(other.lines))


def read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at or under `path` with Spark's `binaryFile` source."""
    return spark.read.load(_escape_glob(path), "binaryFile", recursiveFileLookup=True)


def scan_lines(path: str, binary_files: DataFrame) -> DataFrame:
    """Read each LF-delimited `line` under `path` as bytes, with its `file_name` and split metadata.

    `binary_files` comes from `read_binary_files`. Filters on `file_name` are pushed down to the file listing,
    so excluded files are never opened.
    """
    lines = binary_files.sparkSession.read.text(
        _escape_glob(path), lineSep="\n", recursiveFileLookup=True
    )
    # Spark returns no lines for a file that contains only a BOM.
    bom_only_files = binary_files.filter("_metadata.file_size = 3").filter(
        F.col("content") == codecs.BOM_UTF8
    )
    metadata_exprs = (
        "_metadata.file_name",
        "xxhash64(_metadata.file_path) AS file_key",
        "_metadata.file_size",
        "_metadata.file_block_start AS split_start",
    )
    return lines.selectExpr(*metadata_exprs, "binary(value) AS line").union(
        bom_only_files.selectExpr(*metadata_exprs, "binary('')")
    )


def materialize_parsed_blocks(
    files: TextFiles, parser: BlockParser, schema: str, lone_cr: bool
) -> DataFrame:
    """Parse each block and materialize the rows in the shared directory, with `file_id`, `format` and block metadata.

    Each row also gets a unique `row_id`, which is consecutive within a block.
    Lines end at LF, and with `lone_cr` also at CRLF and CR. Invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, texts in groupby(_iter_split_texts(batches), key=itemgetter(0)):
            for block_no, text in enumerate(_iter_blocks(text for _, text in texts)):
                is_first_block = split["split_start"] == block_no == 0
                columns, n_units = parser(
                    _decode_lines(text, lone_cr), split["format"], is_first_block
                )
                block_metadata = {
                    **split,
                    "block_no": block_no,
                    "block_bytes": len(text),
                    "n_units": n_units,
                }
                metadata_columns = {
                    name: pa.repeat(value, len(columns["place"]))
                    for name, value in block_metadata.items()
                }
                yield pa.record_batch(
                    {
                        **columns,
                        **metadata_columns,
                        "opens_block": np.arange(len(columns["place"])) == 0,
                    }
                )

    parsed = files.lines.select(*_SPLIT_COLUMNS, "line").mapInArrow(
        parse_partition, f"{schema}, {_BLOCK_METADATA_SCHEMA}"
    )
    is_compressed_sql = f"uri RLIKE r'{_COMPRESSED_SUFFIX_PATTERN}' AS packed"
    file_ids = files.listed.selectExpr(
        "xxhash64(uri) AS file_key", "file_id", "part_no", is_compressed_sql
    )
    rows = parsed.withColumn("row_id", F.monotonically_increasing_id()).join(
        file_ids, "file_key", "left"
    )
    validated_file_id = F.coalesce(
        "file_id",
        F.raise_error("A file appeared in the folder while it was being opened"),
    )
    return write_out(rows.withColumn("file_id", validated_file_id))


def all_blocks_are_whole_files(rows: DataFrame) -> bool:
    """Return whether every block from `materialize_parsed_blocks` spans its whole file, so no offsets are needed."""
    return (
        rows.filter(
            "opens_block AND (block_bytes < file_size OR block_no > 0 OR part_no > 0)"
        ).count()
        == 0
    )


def with_block_offsets(rows: DataFrame, miscounted: str = "false") -> DataFrame:
    """Add each block's position within its file to the rows from `materialize_parsed_blocks`.

    Adds `before` (the number of preceding units), the zero-based `block_rank`, `closes_file` (last block of the file)
    and `lost_mark` (a BOM was stripped from the first line). Spark strips BOMs, which is detected by comparing the
    total bytes of a file's lines with its size. `miscounted` is a SQL predicate on a block's first row that is true
    if the block would contain one fewer unit with the BOM restored.
    """
    window_sql = (
        "OVER (PARTITION BY file_id ORDER BY part_no, file_key, split_start, block_no)"
    )
    missing_bytes_sql = (
        "file_size - sum(block_bytes) OVER (PARTITION BY file_id, file_key)"
    )
    # The BOM is three bytes, but only two appear missing if the file has no trailing LF.
    is_bom_stripped = F.expr(
        f"split_start = 0 AND block_no = 0 AND {missing_bytes_sql} IN (2, 3) AND NOT packed"
    )
    block_offsets = (
        rows.filter("opens_block")
        .repartition("file_id")
        .withColumn("lost_mark", is_bom_stripped)
        .selectExpr(
            *BLOCK_KEY_COLUMNS,
            f"sum(n_units - int({miscounted})) {window_sql} - n_units AS before",
            f"row_number() {window_sql} - 1 AS block_rank",
            f"lead(block_no) {window_sql} IS NULL AS closes_file",
            "lost_mark",
        )
    )
    return rows.join(broadcast_if_small(block_offsets), BLOCK_KEY_COLUMNS)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _iter_split_texts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict[str, int], bytes]]:
    """Yield the split metadata and LF-terminated text for each run of consecutive lines from the same split."""
    for batch in batches:
        boundaries = np.append(
            find_group_starts(batch, ["file_key", "split_start"]), len(batch)
        )
        texts = pc.binary_join(
            pa.ListArray.from_arrays(boundaries, batch["line"]), b"\n"
        )
        for split, text in zip(
            batch.select(_SPLIT_COLUMNS).take(boundaries[:-1]).to_pylist(),
            texts,
            strict=True,
        ):
            yield split, text.as_py() + b"\n"


def _iter_blocks(texts: Iterable[bytes]) -> Iterator[bytearray]:
    block = bytearray()
    for text in texts:
        if len(block) >= BLOCK_BYTES:
            yield block
            block = bytearray()
        block += text
    yield block


def _decode_lines(text: bytearray, lone_cr: bool) -> pa.Array:
    if lone_cr:
        text = text.replace(b"\r\n", b"\n").replace(b"\r", b"\n")
    return pc.split_pattern(
        pa.array([text[:-1].decode(errors="replace")]), "\n"
    ).flatten()
