"""Parses FASTA and FASTQ records block by block. Only records that span a block boundary are shuffled.

A FASTQ record is any group of four lines, counted from the start of the file. Blocks after the first do not know their
starting line number, so they infer the first record boundary from their content, and this is validated afterwards.
If the inferred boundary is wrong, which only happens in a malformed file, the block's lines are regrouped by line number.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.kernels.batches import rank_in_runs, find_run_starts
from strandline.operators.records import (
    FASTA_STATUS_SQL,
    FASTQ_LINES_PER_RECORD,
    FASTQ_STATUS_SQL,
    parse_headers,
)
from strandline.operators.tiles import STORED_TILE_BASES
from strandline.runtime import broadcast_if_small
from strandline.sources.splits import (
    BLOCK_KEY_COLUMNS,
    UTF8_BOM_SQL,
    TextFiles,
    all_blocks_are_whole_files,
    materialize_parsed_blocks,
    with_block_offsets,
)

_FASTQ_LINE_FIELDS = ("header", "seq", "separator", "qual")
_FRAGMENT_SCHEMA = (
    "place bigint, header string, seq string, separator string, qual string, n_bytes bigint, "
    "in_first boolean, in_last boolean, tile_no bigint, tile_start bigint, n_bases bigint, seq_len bigint"
)
_AT_BLOCK_BOUNDARY = "(in_first AND block_rank > 0) OR (in_last AND NOT closes_file)"


def parse_sequence_files(
    files: TextFiles,
    lone_cr: bool = True,
    with_qualities: bool = True,
    tiled: bool = False,
) -> DataFrame:
    """Parse uncompressed 'fasta' or 'fastq' `files` into records, materialized once in the shared directory.

    The result has the columns of `parse_fasta`, `format`, and an arbitrary unique `read_id`. Lines end at LF or CRLF,
    and also at CR if `lone_cr` is set. If `with_qualities` is false, `qual` is neither stored nor returned.

    If `tiled` is set, each row is a tile and has neither `qual` nor `n_bytes`. Records are then never reassembled,
    however many blocks they span, and a tile exceeds `STORED_TILE_BASES` by at most its last line.
    """
    tile_bases = STORED_TILE_BASES if tiled else None

    def parse_block(
        lines: pa.Array, file_format: str, is_first_block: bool
    ) -> tuple[dict, int]:
        if file_format == "fasta":
            return _parse_fasta_block(_strip_trailing_cr(lines), tile_bases)
        return _parse_fastq_block(
            _strip_trailing_cr(lines), is_first_block, with_qualities and not tiled
        )

    pieces = materialize_parsed_blocks(
        files, parse_block, _FRAGMENT_SCHEMA, lone_cr
    ).withColumnRenamed("row_id", "read_id")
    if all_blocks_are_whole_files(pieces):
        id_exprs = {
            "record_no": f"if(format = 'fasta', place, place div {FASTQ_LINES_PER_RECORD})",
            "read_id": "read_id - tile_no",
        }
        records = _with_sql_columns(
            pieces.filter("n_bases > 0 OR seq_len = 0"), id_exprs
        )
    else:
        with_offsets = with_block_offsets(
            pieces, miscounted="format = 'fasta' AND lost_mark AND header IS NOT NULL"
        )
        fasta = (_assemble_fasta_tiles if tiled else _assemble_fasta_records)(
            _number_fasta_records(with_offsets.filter("format = 'fasta'"))
        )
        records = fasta.unionByName(
            _assemble_fastq_records(with_offsets.filter("format = 'fastq'")),
            allowMissingColumns=True,
        )
    with_status = records.withColumn(
        "status",
        F.expr(f"if(format = 'fasta', {FASTA_STATUS_SQL}, {FASTQ_STATUS_SQL})"),
    )
    if tiled:
        tiles = parse_headers(with_status, "format", "read_id", "seq_len", "tile_start")
        return tiles.withColumnRenamed("seq", "bases").drop("qual", "n_bytes")
    parsed = parse_headers(with_status, "format", "read_id")
    return parsed if with_qualities else parsed.drop("qual")


def _assemble_fasta_records(pieces: DataFrame) -> DataFrame:
    reassembled = (
        pieces.filter(_AT_BLOCK_BOUNDARY)
        .groupBy("file_id", "format", "record_no")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(block_rank, seq))).seq, '') AS seq"
            ),
            *(F.max(name).alias(name) for name in ("header", "read_id")),
            F.sum("n_bytes").alias("n_bytes"),
        )
    )
    return (
        pieces.filter(f"NOT ({_AT_BLOCK_BOUNDARY})")
        .select(*reassembled.columns)
        .union(reassembled)
    )


def _assemble_fasta_tiles(pieces: DataFrame) -> DataFrame:
    record_window = "PARTITION BY file_id, record_no"
    record_metadata = pieces.filter(
        f"tile_no = 0 AND ({_AT_BLOCK_BOUNDARY})"
    ).selectExpr(
        *BLOCK_KEY_COLUMNS,
        "place",
        f"sum(seq_len) OVER ({record_window} ORDER BY block_rank) - seq_len AS earlier_bases",
        f"sum(seq_len) OVER ({record_window}) AS whole_len",
        f"max(header) OVER ({record_window}) AS whole_header",
        f"max(read_id) OVER ({record_window}) AS whole_id",
        f"min(block_rank) OVER ({record_window}) AS first_block",
    )
    record_level_exprs = {
        "tile_start": "tile_start + nvl(earlier_bases, 0)",
        "seq_len": "nvl(whole_len, seq_len)",
        "header": "nvl(whole_header, header)",
        "read_id": "nvl(whole_id, read_id - tile_no)",
    }
    tiles = _with_sql_columns(
        pieces.join(
            broadcast_if_small(record_metadata), [*BLOCK_KEY_COLUMNS, "place"], "left"
        ),
        record_level_exprs,
    )
    return tiles.filter(
        "n_bases > 0 OR (seq_len = 0 AND block_rank = nvl(first_block, block_rank))"
    )


def _number_fasta_records(pieces: DataFrame) -> DataFrame:
    """Add `record_no`. A line starting with a byte order mark (BOM) is not a header, so restore it as sequence data."""
    bom_stripped = "lost_mark AND in_first"
    restored_prefix = f"{UTF8_BOM_SQL} || nvl(header, '')"
    corrections = {
        "record_no": "before + place",
        "header": f"if({bom_stripped}, NULL, header)",
        "seq": f"if({bom_stripped} AND tile_no = 0, {restored_prefix} || seq, seq)",
        "n_bytes": f"n_bytes + if({bom_stripped}, octet_length({UTF8_BOM_SQL}), 0)",
        "n_bases": f"n_bases + if({bom_stripped} AND tile_no = 0, length({restored_prefix}), 0)",
        "tile_start": f"tile_start + if({bom_stripped} AND tile_no > 0, length({restored_prefix}), 0)",
        "seq_len": f"seq_len + if({bom_stripped}, length({restored_prefix}), 0)",
    }
    return _with_sql_columns(pieces, corrections)


def _assemble_fastq_records(pieces: DataFrame) -> DataFrame:
    is_complete = (
        "header IS NOT NULL AND qual IS NOT NULL AND NOT (lost_mark AND place = 0)"
    )
    is_record = f"{is_complete} AND (before + place) % {FASTQ_LINES_PER_RECORD} = 0"
    # Quality strings may have been dropped, so derive the fourth line's size by subtracting the others from the total.
    qual_line_size = " - ".join(
        [
            "n_bytes",
            *(
                f"nvl(octet_length({field}) + 1, 0)"
                for field in _FASTQ_LINE_FIELDS[:-1]
            ),
        ]
    )
    ungrouped_lines = (
        pieces.filter(f"NOT ({is_record})")
        .selectExpr(
            "*", f"posexplode(array({', '.join(_FASTQ_LINE_FIELDS)})) AS (slot, text)"
        )
        .filter("text IS NOT NULL")
        .selectExpr(
            "*",
            "before + place + slot AS line_no",
            f"if(lost_mark AND place + slot = 0, {UTF8_BOM_SQL}, '') AS mark",
        )
        .selectExpr(
            "*",
            f"octet_length(mark) + if(slot = 3, {qual_line_size}, octet_length(text) + 1) AS size",
        )
    )

    def value_at_line(line_offset: int, value_expr: str = "mark || text") -> Column:
        return F.expr(
            f"max({value_expr}) FILTER (WHERE line_no % {FASTQ_LINES_PER_RECORD} = {line_offset})"
        )

    regrouped = ungrouped_lines.groupBy(
        "file_id",
        "format",
        F.expr(f"line_no div {FASTQ_LINES_PER_RECORD} AS record_no"),
    ).agg(
        *(
            value_at_line(_FASTQ_LINE_FIELDS.index(name)).alias(name)
            for name in ("header", "seq", "qual")
        ),
        value_at_line(0, "read_id").alias("read_id"),
        F.sum("size").alias("n_bytes"),
    )
    complete_records = pieces.filter(is_record).withColumn(
        "record_no", F.expr(f"(before + place) div {FASTQ_LINES_PER_RECORD}")
    )
    records = complete_records.select(*regrouped.columns).union(regrouped)
    return _with_sql_columns(
        records, {"tile_start": "0L", "seq_len": "bigint(nvl(length(seq), 0))"}
    )


def _with_sql_columns(df: DataFrame, column_exprs: dict[str, str]) -> DataFrame:
    return df.withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})


def _parse_fasta_block(lines: pa.Array, tile_bases: int | None) -> tuple[dict, int]:
    """Return one row per record fragment in the block (or per tile, given `tile_bases`) and the header count."""
    is_header = _starts_with(lines, ">")
    lengths = np.where(is_header, 0, pc.utf8_length(lines).to_numpy()).astype(np.int64)
    base_offsets = np.cumsum(lengths) - lengths
    record_starts = np.union1d(0, np.flatnonzero(is_header))
    piece_starts = (
        np.union1d(record_starts, find_run_starts(base_offsets // tile_bases))
        if tile_bases
        else record_starts
    )
    record_idx = np.searchsorted(record_starts, piece_starts, side="right") - 1
    first_line_idx = record_starts[record_idx]
    seq_lines = pa.ListArray.from_arrays(
        np.append(piece_starts, len(lines)), pc.if_else(is_header, "", lines)
    )
    pieces = {
        "place": record_idx - int(not is_header[0]),
        "header": lines.take(pa.array(first_line_idx, mask=~is_header[first_line_idx])),
        "seq": pc.binary_join(seq_lines, ""),
        **dict.fromkeys(
            ("separator", "qual"), pa.nulls(len(piece_starts), pa.string())
        ),
        "n_bytes": _segment_byte_sizes(lines, piece_starts),
        "in_first": record_idx == 0,
        "in_last": record_idx == record_idx[-1],
        "tile_no": rank_in_runs(find_run_starts(record_idx), len(record_idx)),
        "tile_start": base_offsets[piece_starts] - base_offsets[first_line_idx],
        "n_bases": np.add.reduceat(lengths, piece_starts),
        "seq_len": np.add.reduceat(lengths, record_starts)[record_idx],
    }
    return pieces, int(is_header.sum())


def _parse_fastq_block(
    lines: pa.Array, is_first_block: bool, with_qualities: bool
) -> tuple[dict, int]:
    """Return one row per inferred four-line record, with its first line's offset as `place`, and the line count."""
    is_header_candidate = _starts_with(lines, "@")
    candidate_starts = (
        []
        if is_first_block
        else np.flatnonzero(is_header_candidate[:-2] & _starts_with(lines, "+")[2:])
    )
    record_starts = np.arange(
        (
            -(-candidate_starts[0] % FASTQ_LINES_PER_RECORD)
            if len(candidate_starts)
            else 0
        ),
        len(lines),
        FASTQ_LINES_PER_RECORD,
    )
    line_indices = record_starts + np.arange(FASTQ_LINES_PER_RECORD)[:, None]
    header, seq, separator, qual = (
        lines.take(pa.array(idx, mask=(idx < 0) | (idx >= len(lines))))
        for idx in line_indices
    )
    if not with_qualities:
        # Keep a quality line only if regrouping could make it the header or sequence of a valid record.
        qual = pc.binary_repeat(
            qual,
            is_header_candidate.take(line_indices[2:], mode="clip")
            .any(axis=0)
            .astype(np.int64),
        )
    pieces = {
        "place": record_starts,
        **dict(zip(_FASTQ_LINE_FIELDS, (header, seq, separator, qual), strict=True)),
        "n_bytes": _segment_byte_sizes(lines, np.maximum(record_starts, 0)),
        "in_first": record_starts == record_starts[0],
        "in_last": record_starts == record_starts[-1],
        **dict.fromkeys(("tile_no", "tile_start"), np.zeros_like(record_starts)),
        **dict.fromkeys(
            ("n_bases", "seq_len"), pc.utf8_length(seq).fill_null(0).cast(pa.int64())
        ),
    }
    return pieces, len(lines)


def _strip_trailing_cr(lines: pa.Array) -> pa.Array:
    has_cr = pc.ends_with(lines, "\r")
    return (
        pc.if_else(has_cr, pc.utf8_slice_codeunits(lines, 0, -1), lines)
        if has_cr.true_count
        else lines
    )


def _starts_with(lines: pa.Array, prefix: str) -> np.ndarray:
    return pc.starts_with(lines, prefix).to_numpy(zero_copy_only=False)


def _segment_byte_sizes(lines: pa.Array, segment_starts: np.ndarray) -> np.ndarray:
    """Return the byte size of each segment of lines beginning at `segment_starts`, counting one byte per line ending."""
    return np.add.reduceat(
        pc.binary_length(lines).to_numpy().astype(np.int64) + 1, segment_starts
    )
