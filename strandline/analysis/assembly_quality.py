"""Evaluate draft assemblies from the mappings of their contigs to a reference database."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.analysis.junctions import find_split_junctions
from strandline.functions.dna import count_bases
from strandline.operators.intervals import query_coverage


def evaluate_assemblies(contigs: DataFrame, primary_hits: DataFrame) -> DataFrame:
    """Compute metrics per assembly from `contigs` (`file_id`, `read_id`, `seq`) and `primary_hits` with `file_id`.

    n_contigs, n_bases, n_unaligned: Assembly size, and the number of contigs without a hit.
    aligned_bases, covered_bases: Number of contig positions and target positions covered by any hit.
    recovered_share: Covered fraction of the targets that have a hit.
    duplication: Ratio of aligned to covered bases; above 1, some regions were assembled more than once.
    n_misassemblies: Number of non-colinear breakpoints in the contig mappings.
    na50: Largest length such that hits at least that long contain half of all bases.
    """
    assembly_sizes = contigs.groupBy("file_id").agg(
        F.count("*").alias("n_contigs"), F.sum(count_bases("seq")).alias("n_bases")
    )
    alignment_stats = (
        query_coverage(primary_hits, ["file_id", "read_id"])
        .groupBy("file_id")
        .agg(F.count("*").alias("n_aligned"), F.sum("covered").alias("aligned_bases"))
    )
    target_intervals = primary_hits.selectExpr(
        "file_id", "target_id", "tlen", "tstart AS qstart", "tend AS qend"
    )
    coverage_stats = (
        query_coverage(target_intervals, ["file_id", "target_id", "tlen"])
        .groupBy("file_id")
        .agg(
            F.sum("covered").alias("covered_bases"), F.sum("tlen").alias("target_bases")
        )
    )
    keyed_hits = primary_hits.selectExpr(
        "*", "struct(file_id, read_id) AS query_id", "qstart AS hit_id"
    )
    breakpoint_counts = (
        find_split_junctions(keyed_hits)
        .groupBy("query_id.file_id")
        .agg(F.expr("count_if(kind != 'colinear') AS n_breaks"))
    )
    # The window stays small: it has one row per distinct length, and n bases allow at most about sqrt(2n) lengths.
    na50_stats = (
        primary_hits.groupBy("file_id", F.expr("qend - qstart AS length"))
        .count()
        .withColumn(
            "so_far",
            F.expr(
                "sum(count * length) OVER (PARTITION BY file_id ORDER BY length DESC)"
            ),
        )
        .join(assembly_sizes, "file_id")
        .groupBy("file_id")
        .agg(F.expr("max(length) FILTER (WHERE 2 * so_far >= n_bases) AS na50"))
    )
    report = assembly_sizes
    for metrics in (alignment_stats, coverage_stats, breakpoint_counts, na50_stats):
        report = report.join(metrics, "file_id", "left")
    return report.selectExpr(
        "file_id",
        "n_contigs",
        "n_bases",
        "n_contigs - nvl(n_aligned, 0) AS n_unaligned",
        "nvl(aligned_bases, 0) AS aligned_bases",
        "nvl(covered_bases, 0) AS covered_bases",
        "covered_bases / target_bases AS recovered_share",
        "aligned_bases / covered_bases AS duplication",
        "nvl(n_breaks, 0) AS n_misassemblies",
        "na50",
    )
