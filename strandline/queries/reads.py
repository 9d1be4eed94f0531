"""Read-level queries: mapping reports, overlaps, base-level alignments, variants and consensus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.analysis import assembly, assembly_quality
from strandline.analysis.coverage import compute_read_support
from strandline.functions.dna import count_bases
from strandline.operators.alignment import ALIGNED_SPANS, HIT_KEY, measure_edit_distance
from strandline.operators.index import build_index
from strandline.operators.tiles import to_sequence_metadata
from strandline.plans import base_level, mapping_reports, polishing, self_mapping
from strandline.plans.database import apply_changes, records_as_targets
from strandline.plans.mapping import Mapper, map_sequences
from strandline.queries.inputs import Workspace
from strandline.runtime import materialize, run_concurrently
from strandline.sources.chunk_files import write_fasta
from strandline.sources.sam import read_sam
from strandline.sources.tables import load_table


def unmapped_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmapped reads with the reason, and write the non-empty ones as FASTA for a follow-up search."""
    workspace = Workspace(spark, data_dir)
    unmapped_df = mapping_reports.unmapped_reads(
        workspace.table("query_reads").drop("qual"),
        build_index(workspace.table("ref_targets")),
    )
    write_fasta(unmapped_df.filter("seq != ''"), workspace.path("unmapped"))
    return unmapped_df.select(
        "read_id", "sample", "name", count_bases("seq").alias("qlen"), "reason"
    )


def sample_mapping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many reads and bases map per sample, and how many map with high confidence."""
    reads_df, targets_df = _load_reads_and_targets(spark, data_dir)
    return mapping_reports.sample_mapping_report(
        reads_df, map_sequences(reads_df, build_index(targets_df))
    )


def sharding_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-shard mapping with whole-database mapping for each read."""
    reads_df, targets_df = _load_reads_and_targets(spark, data_dir)
    return mapping_reports.sharding_effect(reads_df, build_index(targets_df))


def remap_after_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reads whose best target changes after the change feed is applied to the database."""
    reads_df, targets_df = _load_reads_and_targets(spark, data_dir)
    updated_targets_df = apply_changes(
        targets_df, load_table(spark, data_dir, "target_changes")
    )
    old_index, new_index = run_concurrently(
        spark, lambda: build_index(targets_df), lambda: build_index(updated_targets_df)
    )
    return mapping_reports.changed_best_targets(reads_df, old_index, new_index)


def contig_read_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the reads back to the assembled contigs, and report each contig's read support."""
    workspace = Workspace(spark, data_dir)
    contigs_df = records_as_targets(materialize(workspace.contigs()))
    hits_df = map_sequences(workspace.table("query_reads"), build_index(contigs_df))
    return compute_read_support(hits_df, contigs_df).select(
        "file_id", "record_no", "n_bases", "n_hits", "n_reads", "mean_depth"
    )


def read_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best overlap for each pair of overlapping reads."""
    return self_mapping.find_read_overlaps(load_table(spark, data_dir, "query_reads"))


def overlap_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reads that overlap directly or transitively."""
    return self_mapping.cluster_reads_by_overlap(
        load_table(spark, data_dir, "query_reads")
    )


def assemble_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble reads into draft contigs using reciprocal best overlaps, and write the contigs as FASTA."""
    workspace = Workspace(spark, data_dir)
    reads_df = workspace.table("query_reads")
    contigs_df = materialize(
        assembly.assemble_reads(reads_df, self_mapping.find_read_overlaps(reads_df))
    )
    header_exprs = (
        "contig_id AS read_id",
        "'contig_' || contig_id AS name",
        "'reads=' || n_reads AS description",
    )
    write_fasta(contigs_df.selectExpr(*header_exprs, "seq"), workspace.path("contigs"))
    return contigs_df


def evaluate_assemblies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each FASTA file as an assembly: alignment, reference coverage, duplication, misassemblies and NA50."""
    workspace = Workspace(spark, data_dir)
    contigs_df, index = run_concurrently(
        spark,
        lambda: materialize(
            workspace.contigs().withColumn("read_id", F.monotonically_increasing_id())
        ),
        lambda: build_index(workspace.table("ref_targets")),
    )
    primary_hits_df = materialize(
        Mapper(index).hits(contigs_df, keep=["file_id"]).filter("tp = 'P'")
    )
    return assembly_quality.evaluate_assemblies(contigs_df, primary_hits_df)


def extend_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend each hit beyond its outermost seeds, and return it with its CIGAR and edit count."""
    reads_df, targets_df = _load_reads_and_targets(spark, data_dir)
    alignments_df = base_level.align_reads(
        reads_df, targets_df, build_index(targets_df)
    )
    return alignments_df.select(
        *HIT_KEY, "tp", "mapq", *ALIGNED_SPANS, "cigar", "n_edits"
    )


def align_contigs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the FASTA contigs to the stored database at base level. Both sides remain tiled throughout."""
    workspace = Workspace(spark, data_dir)
    contigs_df, index = run_concurrently(
        spark,
        lambda: workspace.fasta_files(tiled=True),
        lambda: workspace.stored_index(keep_bases=True),
    )
    contig_metadata_df = to_sequence_metadata(contigs_df).select(
        "read_id", "file_id", "record_no"
    )
    alignments_df = base_level.align_reads(contigs_df, index.tiles(), index).join(
        contig_metadata_df, "read_id"
    )
    return alignments_df.select(
        "file_id",
        "record_no",
        *HIT_KEY[1:],
        "tp",
        "mapq",
        *ALIGNED_SPANS,
        "cigar",
        "n_edits"
    )


def mark_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark duplicate reads of the same molecule within each sample, keeping the one with the best base qualities."""
    reads_df, targets_df = _load_reads_and_targets(spark, data_dir)
    return base_level.find_duplicates(reads_df, targets_df, build_index(targets_df))


def align_hit_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact edit distance and identity of each primary hit."""
    reads_df, targets_df = _load_reads_and_targets(spark, data_dir)
    primary_hits_df = (
        map_sequences(reads_df, build_index(targets_df))
        .filter("tp = 'P'")
        .select(*HIT_KEY, "matchlen", "maplen")
    )
    return measure_edit_distance(materialize(primary_hits_df), reads_df, targets_df)


def write_sam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map and align the reads, write SAM, and return its header and alignment lines with their fields."""
    workspace = Workspace(spark, data_dir)
    reads_df, targets_df = _load_reads_and_targets(spark, data_dir)
    base_level.map_to_sam(
        reads_df, targets_df, build_index(targets_df), workspace.path("sam")
    )
    return read_sam(spark, workspace.path("sam"))


def call_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call substitutions and small indels supported by multiple confidently mapped reads."""
    reads_df, targets_df = _load_reads_and_targets(spark, data_dir)
    return base_level.find_variants(reads_df, targets_df, build_index(targets_df))


def polish_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polish the targets with the consensus of their mapped reads, iterating until convergence."""
    return polishing.polish_targets(*_load_reads_and_targets(spark, data_dir))


def _load_reads_and_targets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "query_reads"), load_table(
        spark, data_dir, "ref_targets"
    )
