"""Jobs for sharding, indexing, updating and inspecting the database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.analysis import coverage, index_reports
from strandline.operators import chunking, index
from strandline.plans import database, self_mapping
from strandline.queries.inputs import Workspace
from strandline.runtime import broadcast_if_small
from strandline.sources import index_store
from strandline.sources.tables import load_table


def shard_targets(spark: SparkSession, data_dir: str, n_shards: int = 16) -> DataFrame:
    """Reshard the database into shards with roughly equal base counts."""
    return chunking.shard_targets(load_table(spark, data_dir, "ref_targets"), n_shards)


def build_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the sharded seed index, and return the stored rows."""
    return Workspace(spark, data_dir).stored_index().entries()


def read_index(spark: SparkSession, data_dir: str, n_shards: int = 3) -> DataFrame:
    """Write the index, load only its first `n_shards` shards, and summarize each one."""
    workspace = Workspace(spark, data_dir)
    selected_shards = (
        workspace.table("index_shards")
        .select("shard_id")
        .orderBy("shard_id")
        .limit(n_shards)
    )
    stored_index = index_store.read_index(
        spark,
        workspace.store_index(),
        [row.shard_id for row in selected_shards.collect()],
    )
    return index_reports.describe_shards(stored_index, selected_shards)


def index_fasta_files(
    spark: SparkSession, data_dir: str, n_shards: int = 4
) -> DataFrame:
    """Build and write a new database from the FASTA files, and return each record's shard and seed counts."""
    workspace = Workspace(spark, data_dir)
    source_records = database.index_records(
        workspace.fasta_files(tiled=True), workspace.path("index"), n_shards
    )
    target_stats = index_reports.describe_targets(
        index_store.read_index(spark, workspace.path("index"))
    )
    return source_records.join(target_stats, "target_id").selectExpr(
        "file_id",
        "record_no",
        "tname AS name",
        "tlen AS n_bases",
        "int(shard_id) AS new_shard",
        "n_seeds",
        "n_repetitive",
    )


def update_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the index, apply the target change feed, and return the updated index rows."""
    workspace = Workspace(spark, data_dir)
    index_path = workspace.store_index()
    database.update_index(
        workspace.table("target_changes"), index_path, workspace.path("rejects")
    )
    return index_store.read_index(spark, index_path).entries()


def seed_count_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the stored index, and return seed count changes and their effect on repeat filtering."""
    workspace = Workspace(spark, data_dir)
    index_path = workspace.store_index()
    database.update_index(workspace.table("target_changes"), index_path)
    return index_reports.classify_seed_count_changes(
        index_store.read_index(spark, index_path).last_deltas()
    )


def filter_repetitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seeds within the repeat limit in their shard, flagging whether they are also within it globally."""
    seed_index = index.build_index(load_table(spark, data_dir, "ref_targets"))
    repetitive_hashes = seed_index.repetitive_hashes().withColumn(
        "kept_globally", F.lit(False)
    )
    return (
        index.filter_repetitive(seed_index, per_shard=True)
        .join(broadcast_if_small(repetitive_hashes), "hash", "left")
        .selectExpr(*index.SEED_COLUMNS, "nvl(kept_globally, true) AS kept_globally")
    )


def seed_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the seeds retained and anchors produced at each repeat limit, to help tune the limit."""
    return index_reports.compute_seed_spectrum(
        index.build_index(load_table(spark, data_dir, "ref_targets"))
    )


def repeat_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the database regions whose seeds are too frequent to use for mapping."""
    return coverage.find_repeat_regions(
        index.build_index(load_table(spark, data_dir, "ref_targets"))
    )


def redundant_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find targets that are almost entirely contained in another target."""
    return self_mapping.find_redundant_targets(
        load_table(spark, data_dir, "ref_targets")
    )
