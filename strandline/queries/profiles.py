"""Jobs that profile targets, contigs and samples from the stored hits."""

from pyspark.sql import DataFrame, SparkSession

from strandline.analysis import abundance, contigs, coverage, junctions
from strandline.analysis import target_groups as grouping
from strandline.functions.hits import is_valid_hit
from strandline.operators import intervals
from strandline.operators.hits import STORED_TIE_BREAK, mark_stored_hits, sound_hits
from strandline.operators.ranking import best_hits
from strandline.sources.tables import load_table


def target_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the breadth and depth of coverage of each target from the primary hits."""
    return coverage.compute_target_coverage(
        _load_primary_hits(spark, data_dir), load_table(spark, data_dir, "ref_targets")
    )


def depth_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a depth track for each target from all candidate hits, to show coverage gaps and pileups."""
    return intervals.depth_intervals(
        sound_hits(_load_stored_hits(spark, data_dir), "target_id", "tstart", "tend")
    )


def assign_contigs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each contig to the target that covers the most of it, and report the second-best target."""
    columns = (
        "query_id",
        "target_id",
        "qlen",
        "qstart",
        "qend",
        "matchlen",
        "maplen",
        "s1",
    )
    return contigs.assign_contigs(
        sound_hits(_load_stored_hits(spark, data_dir), *columns)
    )


def order_contigs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order and orient each sample's contigs along their best targets, and report the gaps between them."""
    top_hits = best_hits(
        _load_stored_hits(spark, data_dir).filter(is_valid_hit()),
        1,
        ["query_id"],
        STORED_TIE_BREAK,
    )
    ordered_contigs = contigs.order_contigs(
        top_hits.select("query_id", "sample", "target_id", "strand", "tstart", "tend")
    )
    return ordered_contigs.select(
        "query_id",
        "sample",
        "target_id",
        "place",
        "strand",
        "tstart",
        "tend",
        "gap",
        "contained",
        "block_no",
    )


def split_junctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the junctions in split mappings and classify each by its likely rearrangement type."""
    return junctions.find_split_junctions(_load_primary_hits(spark, data_dir))


def recurrent_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rearrangements supported by at least three queries."""
    return junctions.find_recurrent_breakpoints(split_junctions(spark, data_dir))


def taxon_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's taxonomic profile from the best targets of its queries."""
    targets = load_table(spark, data_dir, "ref_targets")
    return abundance.taxon_profile(
        _load_stored_hits(spark, data_dir).filter(is_valid_hit()), targets
    )


def estimate_abundance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate target abundance per sample, distributing multi-mapped queries across their targets."""
    return abundance.estimate_abundance(
        _load_stored_hits(spark, data_dir).filter(is_valid_hit())
    )


def target_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group targets that share multi-mapped queries."""
    return grouping.group_targets(
        _load_stored_hits(spark, data_dir).filter(is_valid_hit())
    )


def _load_stored_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "chain_hits")


def _load_primary_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return mark_stored_hits(_load_stored_hits(spark, data_dir)).filter("tp = 'P'")
