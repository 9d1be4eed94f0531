"""Reads and writes PAF, the tab-separated pairwise mapping format: twelve mandatory fields followed by optional tags."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.functions.text import strip_trailing_cr
from strandline.sources.filesystem import require_path_absent
from strandline.sources.single_file import write_single_file

# The twelve mandatory fields of a PAF line, in order, with their types.
PAF_FIELDS = {
    "qname": "string",
    "qlen": "bigint",
    "qstart": "bigint",
    "qend": "bigint",
    "strand": "string",
    "tname": "string",
    "tlen": "bigint",
    "tstart": "bigint",
    "tend": "bigint",
    "matchlen": "bigint",
    "maplen": "bigint",
    "mapq": "int",
}

# Tags parsed into their own columns, in output order: (prefix, column type, regex for a valid value).
PAF_TAGS = {
    "tp": ("tp:A:", "string", "(?s:.)"),
    "cm": ("cm:i:", "int", "[0-9]{1,9}"),
    "s1": ("s1:i:", "int", "[0-9]{1,9}"),
    "s2": ("s2:i:", "int", "[0-9]{1,9}"),
    "dv": ("dv:f:", "double", "[0-9]+(?:[.][0-9]+)?"),
}

UNKNOWN_MAPQ = 255

_NAME, _NUMBER = r"[^\t]*", r"\t[0-9]{1,18}"
_PAF_LINE_PATTERN = (
    rf"\A{_NAME}(?:{_NUMBER}){{3}}\t[+-]\t{_NAME}(?:{_NUMBER}){{6}}(?:\t|\z)"
)


def parse_paf(lines: DataFrame) -> DataFrame:
    """Parse rows whose `line` is a valid PAF hit into typed columns, preserving their other columns.

    Missing or malformed tags are null, and the first occurrence of a duplicate tag is used. Tags
    without a dedicated column are collected in `other_tags`.
    """
    known_tag_pattern = "|".join(prefix for prefix, _, _ in PAF_TAGS.values())
    return (
        _with_paf_fields(lines)
        .filter("_is_hit")
        .selectExpr(
            *(column for column in lines.columns if column != "line"),
            *PAF_FIELDS,
            *(_tag_value_expr(name) for name in PAF_TAGS),
            rf"substr(regexp_replace(_tags, '\t(?:{known_tag_pattern})[^\t]*', ''), 2) AS other_tags",
        )
    )


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank rows that `parse_paf` rejects."""
    return (
        _with_paf_fields(lines)
        .filter("NOT _is_hit AND _text != ''")
        .select(*lines.columns)
    )


def is_truncated(line_column: str) -> str:
    """Return a SQL predicate that is true if `line_column` is neither blank nor twelve fields plus complete tags."""
    return rf"{line_column} NOT RLIKE r'\A(?:(?:[^\t]*\t){{11}}[0-9]+(?:\t[^\t:]+:[^\t:]:[^\t]+)*+)?\r?\z'"


def read_paf(spark: SparkSession, path: str) -> DataFrame:
    """Read the hits from the PAF files under `path`."""
    return parse_paf(read_lines(spark, path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text under `path` into a `line` column plus any partition columns. Row order is not guaranteed."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


def format_paf(hits: DataFrame, passthrough_columns: Sequence[str] = ()) -> DataFrame:
    """Return `passthrough_columns` followed by each hit formatted as a PAF `line`. Missing or null tags are omitted."""
    field_exprs = {name: f"string({name})" for name in PAF_FIELDS}
    field_exprs |= {
        name: rf"regexp_extract({name}, r'\A[^\t\r\n]*', 0)"
        for name in ("qname", "tname")
    }
    field_exprs["mapq"] = (
        f"string(nvl({'mapq' if 'mapq' in hits.columns else 'NULL'}, {UNKNOWN_MAPQ}))"
    )
    tag_exprs = [
        f"'{prefix}' || "
        + (f"CAST({name} AS decimal(38, 4))" if data_type == "double" else name)
        for name, (prefix, data_type, _) in PAF_TAGS.items()
        if name in hits.columns
    ]
    return hits.selectExpr(
        *passthrough_columns,
        rf"concat_ws('\t', {', '.join([*field_exprs.values(), *tag_exprs])}) AS line",
    )


def write_paf(
    hits: DataFrame,
    path: str,
    single_file: bool = False,
    partition_by: Sequence[str] = (),
) -> None:
    """Write one PAF line per hit to `path`, which must not exist. See `write_lines` for the output layout."""
    write_lines(format_paf(hits, partition_by), path, single_file, partition_by)


def write_lines(
    lines: DataFrame,
    path: str,
    single_file: bool = False,
    partition_by: Sequence[str] = (),
) -> None:
    """Write the `line` column to `path`, which must not exist. Row order is not guaranteed.

    By default `path` is a directory of part files, with a subdirectory for each value of
    `partition_by`. If `single_file` is set, it is one file written by `write_single_file`.
    """
    if single_file and partition_by:
        raise ValueError("A single file cannot be partitioned")
    spark = lines.sparkSession
    output_df = lines.select(*partition_by, "line")
    if partition_by:
        output_df.hint("rebalance", *partition_by).write.partitionBy(
            *partition_by
        ).text(path)
    elif single_file:
        require_path_absent(spark, path)
        write_single_file(output_df, path)
    else:
        output_df.write.text(path)


def _with_paf_fields(lines: DataFrame) -> DataFrame:
    field_exprs = [
        f"try_cast(get(_fields, {position}) AS {data_type}) AS {name}"
        for position, (name, data_type) in enumerate(PAF_FIELDS.items())
    ]
    is_in_range = f"qstart < qend AND qend <= qlen AND tstart < tend AND tend <= tlen AND mapq <= {UNKNOWN_MAPQ}"
    tags_expr = (
        rf"substr(_text, length(substring_index(_text, '\t', {len(PAF_FIELDS)})) + 1)"
    )
    # Use explode so that each line is split only once; a plain projection would be inlined into every filter predicate.
    return (
        lines.withColumn("_text", strip_trailing_cr(F.col("line")))
        .selectExpr("*", r"explode(array(split(_text, '\t'))) AS _fields")
        .selectExpr("*", *field_exprs, f"{tags_expr} AS _tags")
        .selectExpr(
            "*",
            f"(_text RLIKE r'{_PAF_LINE_PATTERN}' AND {is_in_range}) IS TRUE AS _is_hit",
        )
    )


def _tag_value_expr(name: str) -> str:
    prefix, data_type, pattern = PAF_TAGS[name]
    first_value = rf"substring_index(split_part(_tags, '\t{prefix}', 2), '\t', 1)"
    return rf"CAST(if({first_value} RLIKE r'\A{pattern}\z', {first_value}, NULL) AS {data_type}) AS {name}"
