"""Reads and writes base-level alignments as SAM text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline import __version__
from strandline.functions.dna import reverse_complement
from strandline.functions.text import tsv_field
from strandline.runtime import broadcast_if_small
from strandline.sources.paf import read_lines

# SAM flag bits used for single-end reads.
UNMAPPED = 4
REVERSE = 16
SECONDARY = 256
SUPPLEMENTARY = 2048

HD_HEADER_LINE = "@HD\tVN:1.6\tSO:unsorted"
PG_HEADER_LINE = f"@PG\tID:strandline\tPN:strandline\tVN:{__version__}"

# The eleven mandatory fields of an alignment line, in order, with their types.
SAM_FIELDS = {
    "qname": "string",
    "flag": "int",
    "rname": "string",
    "pos": "bigint",
    "mapq": "int",
    "cigar": "string",
    "rnext": "string",
    "pnext": "bigint",
    "tlen": "bigint",
    "seq": "string",
    "qual": "string",
}

# SAM specification restrictions on read names (QNAME) and target names (RNAME).
_INVALID_QNAME_PATTERN = "[^!-?A-~]"
_INVALID_RNAME_PATTERN = r"[^0-9A-Za-z!#$%&*+./:;=?@^_|~-]|\A[*=]|\A\z"
_MAX_QNAME_LENGTH = 254


def write_sam(
    alignments: DataFrame, reads: DataFrame, catalog: DataFrame, path: str
) -> None:
    """Write a new directory of part files that form one SAM file when concatenated in filename order.

    `alignments` are ranked hits with `cigar` and `n_edits`. A read's best hit is soft-clipped and includes
    the full sequence. Its other primary hits are supplementary and hard-clipped, and secondary hits omit the
    sequence. Reads without hits are written as unmapped. Since names may not be unique, the `zi` tag holds the
    `read_id`, and duplicate target names get a `|<target_id>` suffix.
    """
    named_targets = _with_unique_names(catalog.filter("tlen > 0"))
    header_lines = reads.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit([HD_HEADER_LINE, PG_HEADER_LINE]))
    )
    sq_lines = named_targets.selectExpr(r"concat('@SQ\tSN:', rname, '\tLN:', tlen)")
    named_alignments = alignments.join(
        named_targets.select("target_id", "rname"), "target_id"
    )
    header_lines.union(sq_lines).union(
        _format_alignment_lines(named_alignments, reads)
    ).write.text(path)


def read_sam(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` of the SAM files under `path`, with `is_header` and, for alignment lines, the `SAM_FIELDS`."""
    is_header = F.col("line").startswith("@")
    fields = [
        F.when(~is_header, tsv_field("line", position).try_cast(data_type)).alias(name)
        for position, (name, data_type) in enumerate(SAM_FIELDS.items())
    ]
    return read_lines(spark, path).select(is_header.alias("is_header"), *fields, "line")


def _with_unique_names(catalog: DataFrame) -> DataFrame:
    sanitized_catalog = catalog.withColumn(
        "rname", F.regexp_replace("tname", _INVALID_RNAME_PATTERN, "_")
    )
    duplicate_names = sanitized_catalog.groupBy("rname").count().filter("count > 1")
    return sanitized_catalog.join(
        broadcast_if_small(duplicate_names), "rname", "left"
    ).selectExpr(
        "target_id",
        "tlen",
        "if(count IS NULL, rname, rname || '|' || target_id) AS rname",
    )


def _format_alignment_lines(alignments: DataFrame, reads: DataFrame) -> DataFrame:
    sanitized_reads = reads.select(
        "read_id",
        F.left(
            F.regexp_replace("name", _INVALID_QNAME_PATTERN, "_"),
            F.lit(_MAX_QNAME_LENGTH),
        ).alias("name"),
        F.regexp_replace("seq", "[^A-Za-z]", "N").alias("seq"),
        F.expr(
            "if(length(qual) = length(seq) AND qual NOT RLIKE '[^!-~]', qual, NULL) AS qual"
        ),
    )

    def orient_by_strand(column: str, reversed_value: Column) -> Column:
        return F.when(F.expr("strand = '-'"), reversed_value).otherwise(F.col(column))

    def apply_clipping(column: str) -> Column:
        aligned_segment = f"substr({column}, qstart + 1, qend - qstart)"
        return F.expr(
            f"CASE WHEN nvl(rank, 1) = 1 THEN {column} WHEN tp = 'P' THEN {aligned_segment} END"
        )

    def cigar_clip_expr(length: str) -> str:
        return f"if({length} > 0, ({length}) || if(rank = 1, 'S', 'H'), '')"

    type_flag = f"CASE WHEN tp IS NULL THEN {UNMAPPED} WHEN tp = 'S' THEN {SECONDARY} WHEN rank > 1 THEN {SUPPLEMENTARY} END"
    left_clip = "if(strand = '+', qstart, qlen - qend)"
    right_clip = "if(strand = '+', qlen - qend, qstart)"
    fields = [
        "name",
        f"nvl({type_flag}, 0) + if(strand = '-', {REVERSE}, 0)",
        "rname",
        "nvl(tstart + 1, 0)",
        "nvl(mapq, 0)",
        f"{cigar_clip_expr(left_clip)} || cigar || {cigar_clip_expr(right_clip)}",
        "NULL",
        "0",
        "0",
        "upper(seq)",
        "qual",
    ]
    value_exprs = {
        "NM:i": "n_edits",
        "tp:A": "tp",
        "cm:i": "cm",
        "s1:i": "s1",
        "s2:i": "s2",
        "zi:Z": "read_id",
    }
    tag_exprs = [f"'{tag}:' || {column}" for tag, column in value_exprs.items()]
    value_exprs = [f"nvl(nullif(string({field}), ''), '*')" for field in fields]
    return (
        sanitized_reads.join(alignments, "read_id", "left")
        .withColumns({"seq": apply_clipping("seq"), "qual": apply_clipping("qual")})
        .withColumns(
            {
                "seq": orient_by_strand("seq", reverse_complement("seq")),
                "qual": orient_by_strand("qual", F.reverse("qual")),
            }
        )
        .selectExpr(rf"concat_ws('\t', {', '.join([*value_exprs, *tag_exprs])})")
    )
