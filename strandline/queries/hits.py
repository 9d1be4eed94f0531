"""Jobs for reading, writing, validating and ranking hits from previous runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.analysis import confidence
from strandline.functions import text
from strandline.operators import hits, ranking
from strandline.plans import lifting
from strandline.queries.inputs import Workspace
from strandline.runtime import materialize, run_concurrently, write_out
from strandline.sources import paf
from strandline.sources.tables import load_table


def read_paf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the aligner's raw PAF lines into typed columns, and quarantine malformed lines."""
    workspace = Workspace(spark, data_dir)
    _quarantine_malformed_lines(workspace)
    lines = workspace.table("paf_lines").select(
        "attempt_id", "line_no", "run_id", "shard_id", "line"
    )
    return paf.parse_paf(lines.distinct())


def write_paf(
    spark: SparkSession, data_dir: str, single_file: bool = False
) -> DataFrame:
    """Write the stored hits as PAF text, and return the written lines."""
    workspace = Workspace(spark, data_dir)
    paf.write_paf(
        workspace.table("chain_hits").distinct(), workspace.path("paf"), single_file
    )
    return paf.read_lines(spark, workspace.path("paf"))


def write_paf_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored hits to a single PAF file using parallel tasks, and return the written lines."""
    return write_paf(spark, data_dir, single_file=True)


def field_offset(
    spark: SparkSession, data_dir: str, fields: tuple[int, ...] = (0, 5, 14)
) -> DataFrame:
    """Extract the given fields and their offsets from raw PAF lines. Defaults to query, target and score."""
    field_structs = [
        F.struct(
            F.lit(n).alias("n"),
            text.field_offset("line", n).alias("start_offset"),
            text.tsv_field("line", n).alias("field_value"),
        )
        for n in fields
    ]
    lines = (
        load_table(spark, data_dir, "paf_lines")
        .select("attempt_id", "line_no", "line")
        .distinct()
    )
    return lines.select("attempt_id", "line_no", F.inline(F.array(*field_structs)))


def to_hit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the stored hits to compact eight-field records with 32-bit numeric fields."""
    fields = ("qname", "qlen", "qstart", "qend", "tname", "matchlen", "maplen", "s1")
    return hits.to_hit_records(
        load_table(spark, data_dir, "chain_hits").select("hit_id", *fields).distinct()
    )


def validate_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored hits against the current database, and quarantine the invalid ones."""
    workspace = Workspace(spark, data_dir)
    validated_hits = materialize(
        hits.validate_hits(
            workspace.table("chain_hits"), workspace.table("ref_targets")
        )
    )
    validated_hits.filter("status != 'ok'").write.parquet(workspace.path("quarantine"))
    return validated_hits.select("hit_id", "n_copies", "status")


def lift_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift over valid stored hits to the updated database, and return each hit's new coordinates or failure reason.

    Lifted hits are written with the `chain_hits` schema. All other hits are written to `rejects` with a reason.
    """
    workspace = Workspace(spark, data_dir)
    stored_hits = workspace.table("chain_hits")
    targets = workspace.table("ref_targets")
    validated_hits = write_out(
        hits.validate_hits(stored_hits, targets).select(*stored_hits.columns, "status")
    )
    valid_hits = validated_hits.filter("status = 'ok'").drop("status")
    liftover_results = write_out(
        lifting.lift_hits(valid_hits, targets, workspace.table("target_changes"))
    )
    new_columns = [name for name in liftover_results.columns if name.startswith("new_")]
    column_updates = {name.removeprefix("new_"): F.col(name) for name in new_columns}
    lifted_hits = liftover_results.filter("new_tlen IS NOT NULL").withColumns(
        column_updates
    )
    rejected_hits = validated_hits.filter("status != 'ok'").union(
        liftover_results.filter("new_tlen IS NULL").select(*validated_hits.columns)
    )
    run_concurrently(
        spark,
        lambda: lifted_hits.select(*stored_hits.columns).write.parquet(
            workspace.path("chain_hits.parquet")
        ),
        lambda: rejected_hits.withColumnRenamed("status", "reason").write.parquet(
            workspace.path("rejects")
        ),
    )
    return liftover_results.select("hit_id", "target_id", "status", *new_columns)


def mark_primary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each hit as primary, or as secondary if a higher-ranked primary covers the same query region."""
    return _load_marked_hits(spark, data_dir).select(
        "hit_id", "query_id", "rank", "parent", "tp"
    )


def mapping_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hit's mapping quality from the score gap between a primary hit and its best secondary."""
    scored_hits = ranking.add_mapping_quality(_load_marked_hits(spark, data_dir, "cm"))
    return scored_hits.select("hit_id", "query_id", "tp", "s1", "s2", "mapq")


def mapq_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed error rate and fraction of hits retained at each MAPQ threshold for the control queries."""
    scored_hits = ranking.add_mapping_quality(_load_marked_hits(spark, data_dir, "cm"))
    return confidence.compute_mapq_calibration(
        scored_hits, load_table(spark, data_dir, "hit_labels")
    )


def limit_secondaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all primary hits and a limited number of near-best secondary hits per query."""
    retained_hits = ranking.limit_secondaries(
        _load_marked_hits(spark, data_dir), ["query_id"]
    )
    return retained_hits.select("hit_id", "query_id", "rank", "parent", "tp", "s1")


def best_hits(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the top `n` hits per query across all shards."""
    output_columns = (
        "qname",
        "tname",
        "target_id",
        "strand",
        "qstart",
        "qend",
        "tstart",
        "tend",
        "s1",
    )
    well_formed_hits = hits.sound_hits(
        load_table(spark, data_dir, "chain_hits"), "query_id", *output_columns
    )
    return ranking.best_hits(
        well_formed_hits, n, ["query_id"], hits.STORED_TIE_BREAK
    ).select("query_id", "rank", "hit_id", *output_columns)


def merge_shard_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each run's per-shard output into one ranking per query, and write it as PAF text partitioned by run."""
    workspace = Workspace(spark, data_dir)
    columns = (
        "run_id",
        "qname",
        "rank",
        *list(paf.PAF_FIELDS)[1:],
        "tp",
        "cm",
        "s1",
        "s2",
    )

    def merge_hits() -> DataFrame:
        ranked_hits = ranking.merge_shard_hits(
            paf.parse_paf(workspace.table("paf_lines")), by=["run_id", "qname"]
        )
        return materialize(ranked_hits.select(*columns))

    merged_hits, _ = run_concurrently(
        spark, merge_hits, lambda: _quarantine_malformed_lines(workspace)
    )
    paf.write_paf(merged_hits, workspace.path("paf"), partition_by=["run_id"])
    return merged_hits


def _load_marked_hits(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return hits.mark_stored_hits(load_table(spark, data_dir, "chain_hits"), *columns)


def _quarantine_malformed_lines(workspace: Workspace) -> None:
    paf.get_malformed_lines(workspace.table("paf_lines")).distinct().write.parquet(
        workspace.path("rejects")
    )
