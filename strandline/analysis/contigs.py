"""Compute assembly statistics, and assign and order contigs on targets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandline.functions.dna import count_letters
from strandline.functions.text import strip_trailing_cr
from strandline.operators.intervals import query_coverage
from strandline.operators.records import assign_fasta_record_numbers
from strandline.operators.running import with_running_aggregates, with_range_blocks
from strandline.runtime import materialize


def compute_contig_stats(lines: DataFrame) -> DataFrame:
    """Summarize FASTA lines per `file_id`: records, bases, longest record, N50, L50, non-ACGT count and GC content.

    Lines are reduced to counts before any shuffle, and full sequences are never built. The window stays small:
    it has one row per distinct length, and n bases allow at most about sqrt(2n) lengths.
    """
    line = F.col("line")
    bases = F.when(line.startswith(">"), "").otherwise(strip_trailing_cr(line))
    line_stats = lines.withColumn("bases", bases).select(
        "file_id",
        "line_no",
        F.expr("left(line, 1) AS line"),
        F.length("bases").alias("length"),
        count_letters("bases", "ACGT").alias("acgt"),
        count_letters("bases", "GC").alias("gc"),
    )
    base_count_aggs = [F.expr("sum(acgt) AS acgt"), F.expr("sum(gc) AS gc")]
    length_desc_window = "OVER (PARTITION BY file_id ORDER BY length DESC)"
    n50_filter = "FILTER (WHERE length > 0 AND surplus >= 0)"
    return (
        assign_fasta_record_numbers(line_stats)
        .filter("record_no >= 0")
        .groupBy("file_id", "record_no")
        .agg(F.expr("sum(length) AS length"), *base_count_aggs)
        .groupBy("file_id", "length")
        .agg(F.expr("count(*) AS n"), *base_count_aggs)
        .selectExpr(
            "*",
            f"sum(n) {length_desc_window} AS n_so_far",
            f"2 * sum(n * length) {length_desc_window} - sum(n * length) OVER (PARTITION BY file_id) AS surplus",
        )
        .groupBy("file_id")
        .agg(
            F.expr("sum(n) AS n_records"),
            F.expr("sum(n * length) AS n_bases"),
            F.expr("max(length) AS longest"),
            F.expr(f"max(length) {n50_filter} AS n50"),
            F.expr(
                f"max_by(n_so_far - surplus div nullif(2 * length, 0), length) {n50_filter} AS l50"
            ),
            F.expr("sum(n * length - acgt) AS n_other"),
            F.expr("try_divide(sum(gc), sum(acgt)) AS gc_share"),
        )
    )


def assign_contigs(hits: DataFrame) -> DataFrame:
    """Return the target with the highest query coverage for each `query_id`, along with the runner-up.

    Ties are broken by higher total score, then smaller id. `covered_share` is `covered` divided by the
    query length, and `match_share` is the fraction of matching bases in the hits on that target.
    """
    hits = materialize(hits)
    coverage_by_target = query_coverage(
        hits,
        ["query_id", "target_id"],
        {"score": "s1", "matched": "matchlen", "spanned": "maplen"},
    )
    rank_window = Window.partitionBy("query_id").orderBy(
        F.desc("covered"), F.desc("score"), "target_id"
    )
    query_lengths = hits.groupBy("query_id").agg(F.expr("max(qlen) AS qlen"))
    return (
        coverage_by_target.withColumn("place", F.row_number().over(rank_window))
        .filter("place <= 2")
        .withColumn(
            "runner_up", F.lead(F.struct("target_id", "covered")).over(rank_window)
        )
        .filter("place = 1")
        .join(query_lengths, "query_id")
        .selectExpr(
            "query_id",
            "target_id",
            "covered",
            "covered / qlen AS covered_share",
            "matched / spanned AS match_share",
            "runner_up.target_id AS next_target_id",
            "runner_up.covered AS next_covered",
        )
    )


def order_contigs(placements: DataFrame) -> DataFrame:
    """Order contigs along their target within each `sample`, given one placement per `query_id`.

    Adds `place`, the 1-based rank; `gap`, the distance from the maximum preceding end, negative for an overlap;
    `contained`, true if the contig does not extend past that end; and `block_no`, incremented at each positive gap.
    """
    group_cols = ["sample", "target_id"]
    order_cols = ["tstart", "tend", "query_id"]
    range_partitioned = with_range_blocks(
        placements, [*group_cols, *order_cols], "_range"
    )
    with_max_end = with_running_aggregates(
        range_partitioned,
        group_cols,
        order_cols,
        "_range",
        sums={"n_before": "1"},
        maxima={"reach": "tend"},
    )
    with_gaps = materialize(
        with_max_end.selectExpr(
            "*", "tstart - reach AS gap", "if(tstart > reach, 1, 0) AS opens"
        )
    )
    return with_running_aggregates(
        with_gaps, group_cols, order_cols, "_range", sums={"opened": "opens"}
    ).selectExpr(
        *placements.columns,
        "n_before + 1 AS place",
        "gap",
        "(tend <= reach) IS TRUE AS contained",
        "1 + opened + opens AS block_no",
    )
