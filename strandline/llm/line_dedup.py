"""Remove boilerplate lines that appear on many distinct sites, using built-in Spark functions only.

Distinct sites per line are estimated with a HyperLogLog sketch. Sketches are partially aggregated in each task and
then merged, so very common lines do not cause skew. Lines whose estimate is within the error margin of the
threshold are recounted exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.llm.corpus import DOC_KEY, join_annotations, unwrap_with_text
from strandline.runtime import broadcast_if_small, materialize, write_out

MIN_SITES = 10
HLL_PRECISION = 10

# Estimates within six standard errors of the threshold need an exact count.
HLL_ERROR_MARGIN = 6 * 1.04 / 2 ** (HLL_PRECISION / 2)

_WHITE_SPACE = " \t\x0b\x0c\r"


def dedup_lines(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines that appear on at least `min_sites` sites from `docs` (`doc_id`, `text`, `site_col`).

    Text is split on line feeds, and lines are compared after trimming whitespace. Blank lines are always kept.
    With `keep_first`, the smallest `doc_id` containing a line retains it, so one copy of widely mirrored text remains.

    Returns `doc_id`, the cleaned `text`, the original `n_lines`, `n_removed` and `removed_lines` (zero-based indices).

    Null text stays null and has zero lines. Text with every line removed becomes empty. Texts are never truncated.
    Null sites are not counted, but their rows are still cleaned. Each input row produces one output row, including
    duplicates and rows with a null ID. Empty input produces empty output. Other columns are ignored.
    """
    return join_annotations(
        docs, _find_lines_to_remove(docs, site_col, min_sites, keep_first)
    ).select(
        "row.doc_id",
        _rebuild_text().alias("text"),
        F.expr(r"bigint(nvl(array_size(split(row.text, '\n')), 0)) AS n_lines"),
        F.expr("bigint(nvl(array_size(removed), 0)) AS n_removed"),
        F.expr("nvl(removed, array()) AS removed_lines"),
    )


def strip_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
    keep_mirrored: bool = False,
) -> DataFrame:
    """Clean `text` as in `dedup_lines`, preserving all columns and dropping rows that lose every non-blank line.

    With `keep_mirrored`, a document retains the lines it is the first to contain if they make up over half its text,
    since that indicates mirrored content rather than a footer. Its exact duplicates retain them too, so identical
    texts stay identical and downstream deduplication still matches them.
    """
    annotated = join_annotations(
        docs,
        _find_lines_to_remove(docs, site_col, min_sites, keep_first, keep_mirrored),
    )
    return unwrap_with_text(
        annotated.filter("removed IS NULL OR size(removed) < n_filled"), _rebuild_text()
    )


def find_boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Return each `line` in `lines` (`doc`, `site`, `line`) found on at least `min_sites` sites, with its `first` doc."""
    low = min_sites * (1 - HLL_ERROR_MARGIN) - 1
    high = min_sites * (1 + HLL_ERROR_MARGIN) + 1
    estimates = materialize(
        lines.groupBy("line")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", HLL_PRECISION)).alias(
                "n_sites"
            ),
            F.expr("min(doc) FILTER (WHERE doc.doc_id IS NOT NULL) AS first"),
        )
        .filter(F.col("n_sites") >= low)
    )
    borderline = broadcast_if_small(
        estimates.filter(F.col("n_sites") <= high).drop("n_sites")
    )
    exact_counts = (
        lines.join(borderline, "line")
        .groupBy("line", "first")
        .agg(F.count_distinct("site").alias("n_sites"))
    )
    return estimates.filter(F.col("n_sites") > high).unionByName(
        exact_counts.filter(F.col("n_sites") >= min_sites)
    )


def _hash_lines(docs: DataFrame, site_col: str) -> DataFrame:
    """Return one narrow row per non-blank line, keyed by two hashes (96 bits, enough for a trillion distinct lines)."""
    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_WHITE_SPACE))
    )
    text_size = F.octet_length("text").alias("text_size")
    site_hash = F.when(F.col(site_col).isNotNull(), F.xxhash64(site_col))
    return (
        docs.select(
            F.expr(DOC_KEY).alias("doc"),
            site_hash.alias("site"),
            trimmed.alias("lines"),
            text_size,
        )
        .selectExpr("*", "size(array_remove(lines, '')) AS n_filled")
        .selectExpr(
            "doc",
            "site",
            "n_filled",
            "text_size",
            "posexplode_outer(lines) AS (line_no, line)",
        )
        .filter("line != ''")
        .withColumn("size", F.octet_length("line") + 1)
        .withColumn(
            "line", F.expr("named_struct('high', xxhash64(line), 'low', hash(line))")
        )
    )


def _find_lines_to_remove(
    docs: DataFrame,
    site_col: str,
    min_sites: int,
    keep_first: bool,
    keep_mirrored: bool = False,
) -> DataFrame:
    """Return the indices of the lines to remove (`removed`) for each `doc` that contains boilerplate."""
    lines = write_out(_hash_lines(docs, site_col))
    matches = lines.join(
        broadcast_if_small(find_boilerplate_lines(lines, min_sites)), "line"
    )
    if keep_first:
        matches = matches.filter("NOT doc.doc_id <=> first.doc_id")
    removed_sql = "collect_set(line_no)"
    if keep_mirrored:
        first_seen_sql = "collect_set(struct(line_no, size)) FILTER (WHERE doc.digest = nvl(first.digest, doc.digest))"
        is_mirrored_sql = f"2 * aggregate({first_seen_sql}, 0L, (sum, line) -> sum + line.size) > max(text_size)"
        removed_sql = f"if({is_mirrored_sql}, array_except({removed_sql}, ({first_seen_sql}).line_no), {removed_sql})"
    return matches.groupBy("doc", "n_filled").agg(
        F.expr(f"sort_array({removed_sql}) AS removed")
    )


def _rebuild_text() -> Column:
    # The outer `transform` only binds the split lines to a variable, so the text is split once.
    kept_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), removed), line_no -> lines[line_no])"
    rebuilt_sql = rf"transform(array(split(row.text, '\n')), lines -> array_join({kept_lines_sql}, '\n'))[0]"
    return F.expr(f"if(removed IS NULL, row.text, {rebuilt_sql})")
