"""Jobs based on sketches and ML models. Results are approximate; each underlying function documents its error."""

from pyspark.sql import DataFrame, SparkSession

from strandline.analysis import composition, confidence, screening, similarity
from strandline.operators.hits import sound_hits
from strandline.queries.inputs import Workspace
from strandline.runtime import materialize
from strandline.sources.tables import load_table


def approx_distinct_kmers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct k-mer counts per shard and overall, to size the index and assess redundancy."""
    return screening.estimate_distinct_kmers(load_table(spark, data_dir, "ref_targets"))


def approx_frequent_kmers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent k-mers in the database, for use as a mask list."""
    return screening.find_frequent_kmers(load_table(spark, data_dir, "ref_targets"))


def approx_similar_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate targets across all shards."""
    return similarity.find_similar_targets(load_table(spark, data_dir, "ref_targets"))


def approx_shard_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate shards to search for each read."""
    reads, targets = (
        load_table(spark, data_dir, name) for name in ("query_reads", "ref_targets")
    )
    return screening.route_to_shards(reads, targets)


def approx_target_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which targets are present in the reads from the fraction of their k-mers observed."""
    reads, targets = (
        load_table(spark, data_dir, name) for name in ("query_reads", "ref_targets")
    )
    return screening.estimate_target_containment(reads, targets)


def approx_identity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hit identity quantiles per target, to distinguish true presence from a distant relative."""
    hits = sound_hits(
        load_table(spark, data_dir, "chain_hits"), "target_id", "matchlen", "maplen"
    )
    return screening.compute_identity_quantiles(hits)


def learn_hit_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the control queries and predict the probability that each hit is at its query's true origin."""
    columns = ("query_id", "qlen", "qstart", "qend", "matchlen", "maplen", "cm", "s1")
    workspace = Workspace(spark, data_dir)
    scored_hits = confidence.learn_hit_confidence(
        sound_hits(workspace.table("chain_hits"), *columns),
        workspace.table("hit_labels"),
    )
    workspace.report(
        "held_out_quality", confidence.compute_held_out_metrics(scored_hits)._asdict()
    )
    return scored_hits.selectExpr(
        "hit_id", "query_id", "correct IS NOT NULL AS labelled", "probability"
    )


def learn_taxon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict taxa from base composition, to fill in missing target labels and check existing ones."""
    workspace = Workspace(spark, data_dir)
    predictions = materialize(composition.predict_taxa(workspace.table("ref_targets")))
    workspace.report(
        "held_out_quality",
        {"accuracy": composition.compute_held_out_accuracy(predictions)},
    )
    return predictions


def learn_composition_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin contigs by base composition to group those from the same organism."""
    return composition.bin_contigs_by_composition(
        Workspace(spark, data_dir).contigs(), ["file_id", "record_no"]
    )
