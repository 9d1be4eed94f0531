"""Parses numbered lines (`file_id`, `line_no`, `line`) into FASTA and FASTQ records.

No step collects a whole file into one task. The largest group is a single record, which becomes one row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.functions.text import seq_description, seq_name, strip_trailing_cr
from strandline.operators.running import (
    fixed_block_sql,
    number_rows,
    with_running_aggregates,
)
from strandline.runtime import broadcast_if_small
from strandline.settings import require_at_least

FASTQ_LINES_PER_RECORD = 4

# SQL expressions that derive a record's status from its `header` and `qual`.
FASTA_STATUS_SQL = "if(header IS NULL, 'bad_header', 'ok')"
FASTQ_STATUS_SQL = "CASE WHEN qual IS NULL THEN 'incomplete' WHEN startswith(header, '@') THEN 'ok' ELSE 'bad_header' END"

_IS_FASTA_HEADER = "startswith(line, '>')"

# Target number of bases sorted per task when numbering whole records.
NUMBERING_TASK_BASES = 1 << 25


def renumber_lines(lines: DataFrame) -> DataFrame:
    """Renumber `line_no` consecutively from 0 within each file."""
    numbered_lines = number_rows(
        lines, ["file_id"], ["line_no"], "_line_no", fixed_block_sql("line_no")
    )
    return numbered_lines.withColumn("line_no", F.col("_line_no")).drop("_line_no")


def group_lines(lines: DataFrame, n: int) -> DataFrame:
    """Pivot every `n` line numbers into one row of `file_id`, `record_no` and `line0` onwards. Missing lines are null."""
    require_at_least(1, n=n)
    return (
        _with_fixed_record_no(lines, n)
        .groupBy("file_id", "record_no")
        .agg(
            *(
                F.expr(
                    f"max(if(pmod(line_no, {n}) = {offset}, line, NULL)) AS line{offset}"
                )
                for offset in range(n)
            )
        )
    )


def assign_fastq_record_numbers(lines: DataFrame) -> DataFrame:
    """Add `record_no` based on line position only, since a quality line can start with '@' just like a header."""
    return _with_fixed_record_no(lines, FASTQ_LINES_PER_RECORD)


def assign_fasta_record_numbers(lines: DataFrame) -> DataFrame:
    """Add `record_no`, the 0-based index of the latest header in the file, or -1 before the first header."""
    with_header_counts = with_running_aggregates(
        lines,
        ["file_id"],
        ["line_no"],
        fixed_block_sql("line_no"),
        sums={"_headers": f"int({_IS_FASTA_HEADER})"},
    )
    return with_header_counts.selectExpr(
        *lines.columns, f"_headers + int({_IS_FASTA_HEADER}) - 1 AS record_no"
    )


def parse_fasta(lines: DataFrame) -> DataFrame:
    """Return one row per record: `file_id`, `record_no`, `name`, `description`, `seq`, `qual`, `n_bytes`, `status`.

    Only line endings are stripped from the bases, and `qual` is null. `n_bytes` counts one byte per line ending.
    Text before a file's first header becomes one record with status 'bad_header'; all others are 'ok'.
    """
    sequence_lines_sql = (
        f"collect_list(struct(line_no, line)) FILTER (WHERE NOT {_IS_FASTA_HEADER})"
    )
    records = (
        assign_fasta_record_numbers(_strip_carriage_returns(lines))
        .groupBy("file_id", "record_no")
        .agg(
            F.expr(f"max(line) FILTER (WHERE {_IS_FASTA_HEADER}) AS header"),
            F.expr(f"array_join(sort_array({sequence_lines_sql}).line, '') AS seq"),
            F.expr("sum(octet_length(line) + 1) AS n_bytes"),
        )
    )
    return parse_headers(
        records.selectExpr("*", "string(NULL) AS qual", f"{FASTA_STATUS_SQL} AS status")
    )


def parse_fastq(lines: DataFrame) -> DataFrame:
    """Return one row per four lines, with the same schema as `parse_fasta`. `line_no` must have no gaps.

    The status is 'incomplete' for fewer than four lines, 'bad_header' without a leading '@', and 'ok' otherwise.
    """
    n_bytes_sql = " + ".join(
        f"nvl(octet_length(line{offset}) + 1L, 0)"
        for offset in range(FASTQ_LINES_PER_RECORD)
    )
    records = group_lines(
        _strip_carriage_returns(lines), FASTQ_LINES_PER_RECORD
    ).selectExpr(
        "file_id",
        "record_no",
        "line0 AS header",
        "line1 AS seq",
        "line3 AS qual",
        f"{n_bytes_sql} AS n_bytes",
    )
    return parse_headers(records.withColumn("status", F.expr(FASTQ_STATUS_SQL)))


def parse_headers(records: DataFrame, *keep: str) -> DataFrame:
    """Split `header` into `name` and `description`, returning the `parse_fasta` columns followed by `keep`."""
    header_columns = [
        seq_name("header").alias("name"),
        seq_description("header").alias("description"),
    ]
    return records.select(
        "file_id",
        "record_no",
        *header_columns,
        "seq",
        "qual",
        "n_bytes",
        "status",
        *keep,
    )


def validate_records(lines: DataFrame) -> DataFrame:
    """Validate record structure from lines tagged with `format` and `record_no`, without assembling sequences.

    Returns one row per `format`, `file_id` and `record_no`, with `first_line`, `n_lines` and a `status` of
    'ok', 'incomplete' or 'bad_header'. A FASTA header with no lines after it is incomplete.
    """
    offset_sql = f"pmod(line_no, {FASTQ_LINES_PER_RECORD})"
    return lines.groupBy("format", "file_id", "record_no").agg(
        F.expr("min(line_no) AS first_line"),
        F.expr("count(*) AS n_lines"),
        F.expr(f"""CASE format
                  WHEN 'fastq' THEN CASE WHEN count_if({offset_sql} != 2) < 3 THEN 'incomplete'
                                         WHEN NOT any({offset_sql} = 0 AND startswith(line, '@')) THEN 'bad_header'
                                         ELSE 'ok' END
                  WHEN 'fasta' THEN CASE WHEN record_no < 0 THEN 'bad_header'
                                         WHEN count(*) = 1 THEN 'incomplete'
                                         ELSE 'ok' END
                END AS status"""),
    )


def flatten_records(records: DataFrame) -> DataFrame:
    """Add `record`, a single-line representation: '@name bases qualities', or '>name bases' if `qual` is null."""
    return records.withColumn(
        "record",
        F.expr("concat_ws(' ', if(qual IS NULL, '>', '@') || name, seq, qual)"),
    )


def extract_header_names(lines: DataFrame) -> DataFrame:
    """Return each FASTA header's `marked_name`, `name` and `n_same`, the count of that name within its file."""
    headers = _strip_carriage_returns(lines.filter(_IS_FASTA_HEADER)).select(
        "file_id",
        "line_no",
        seq_name("line", keep_marker=True).alias("marked_name"),
        seq_name("line").alias("name"),
    )
    duplicate_counts = (
        headers.groupBy("file_id", "name")
        .agg(F.expr("count(*) AS n_same"))
        .filter("n_same > 1")
    )
    headers_with_counts = headers.join(
        broadcast_if_small(duplicate_counts), ["file_id", "name"], "left"
    )
    return headers_with_counts.selectExpr(*headers.columns, "nvl(n_same, 1) AS n_same")


def number_records(records: DataFrame, name: str) -> DataFrame:
    """Add a global 0-based row number in column `name`, ordered by `file_id` and `record_no`."""
    block_sql = f"struct(file_id, {fixed_block_sql('record_no')})"
    n_bases = (
        records.selectExpr("nvl(sum(octet_length(seq)), 0)").first()[0]
        if "seq" in records.columns
        else 0
    )
    return number_rows(
        records,
        [],
        ["file_id", "record_no"],
        name,
        block_sql,
        n_bases // NUMBERING_TASK_BASES,
    )


def _with_fixed_record_no(lines: DataFrame, n: int) -> DataFrame:
    return lines.withColumn(
        "record_no", F.expr(f"(line_no - pmod(line_no, {n})) div {n}")
    )


def _strip_carriage_returns(lines: DataFrame) -> DataFrame:
    return lines.select(
        "file_id", "line_no", strip_trailing_cr(F.col("line")).alias("line")
    )
