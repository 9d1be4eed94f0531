"""Predefined corpus jobs over a data directory. Each applies one operator to a full table and returns per-row results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.llm.collocations import find_collocations, get_top_collocations
from strandline.llm.corpus import load_table, filter_by_keys, join_annotations
from strandline.llm.decontamination import find_contamination
from strandline.llm.fill_in_middle import fill_in_middle, restore_text
from strandline.llm.html_extraction import extract_main_text
from strandline.llm.license_scan import scan_licenses
from strandline.llm.line_dedup import dedup_lines
from strandline.llm.mixing import assign_cyclic_weights, plan_mix
from strandline.llm.near_dedup import find_near_duplicates
from strandline.llm.pii import find_pii, fit_pii_model
from strandline.llm.pii_candidates import PII_KINDS
from strandline.llm.pii_examples import generate_synthetic_examples
from strandline.llm.quality_classifier import fit_quality_model, score_quality
from strandline.llm.quality_rules import apply_quality_rules
from strandline.llm.secret_scan import find_secrets
from strandline.llm.substring_dedup import dedup_substrings

# Hold out 20% of the documents. Their labels are never used for training, so they can evaluate the classifier.
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 5 = 0"


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the holdout set."""
    return load_table(spark, data_dir, "labels").filter(f"NOT ({HOLDOUT_PREDICATE})")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a digest of the matching item IDs."""
    contamination = find_contamination(
        load_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license family that each document declares, or `unknown`."""
    return scan_licenses(load_table(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and list those source documents."""
    return dedup_substrings(load_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and verdict, using documents labeled high quality as the reference."""
    docs = load_table(spark, data_dir, "documents")
    high_quality_ids = (
        load_training_labels(spark, data_dir).filter("quality = 1").select("doc_id")
    )
    return apply_quality_rules(
        docs, filter_by_keys(docs, high_quality_ids, "semi", key="doc_id")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, treating sources as owners and documents as repositories."""
    docs = load_table(spark, data_dir, "documents")

    def build_span_list_sql(condition: str) -> str:
        span = "named_struct('start', start, 'detector', detector, 'label', concat_ws(':', kind, start, end))"
        return f"array_join(sort_array(collect_list({span}) FILTER (WHERE {condition})).label, ',')"

    count_conditions = {
        **{f"n_{kind}": f"kind = '{kind}'" for kind in ("assign", "access", "hex")},
        **{f"n_{verdict}": f"verdict = '{verdict}'" for verdict in ("live", "example")},
    }
    summaries = (
        find_secrets(docs)
        .groupBy("doc")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            ),
            F.expr(f"{build_span_list_sql('base')} AS base_spans"),
            F.expr(f"{build_span_list_sql('reported')} AS spans"),
        )
    )
    return (
        join_annotations(docs, summaries)
        .fillna({**dict.fromkeys(count_conditions, 0), "base_spans": "", "spans": ""})
        .withColumn("base_sha256", F.sha2("base_spans", 256))
        .select(
            "row.doc_id",
            "n_assign",
            "n_access",
            "n_hex",
            "base_sha256",
            "spans",
            "n_live",
            "n_example",
        )
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is retained."""
    return find_near_duplicates(load_table(spark, data_dir, "documents")).drop("doc")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the holdout labels."""
    docs = load_table(spark, data_dir, "documents")
    scores = score_quality(
        docs, fit_quality_model(docs, load_training_labels(spark, data_dir))
    )
    return scores.selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "score", "predicted"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in many sources from each document's text."""
    return dedup_lines(load_table(spark, data_dir, "documents")).drop("removed_lines")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(load_table(spark, data_dir, "pages"))
    return texts.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a mix whose source weights cycle through 1, 2 and 3."""
    docs = load_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs)).documents.select(
        "doc.doc_id", "size", "source_size", "target", "taken"
    )


def pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII as `kind:start:end`, using a model trained on synthetic examples injected into the corpus."""
    docs = load_table(spark, data_dir, "documents")

    def build_span_list_sql(condition: str) -> str:
        span = f"struct(start, array_position(array{PII_KINDS}, kind), concat_ws(':', kind, start, end) AS label)"
        return f"array_join(sort_array(collect_list({span}) FILTER (WHERE {condition})).label, ',')"

    count_conditions = {
        f"n_{kind}": f"base AND kind = '{kind}'"
        for kind in ("email", "ip", "card", "phone")
    }
    summaries = (
        find_pii(docs, fit_pii_model(generate_synthetic_examples(docs)))
        .groupBy("doc")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            ),
            F.expr("count_if(NOT base) AS n_added"),
            F.expr(f"{build_span_list_sql('base')} AS base_spans"),
            F.expr(f"{build_span_list_sql('true')} AS spans"),
        )
    )
    return (
        join_annotations(docs, summaries)
        .fillna(
            {
                **dict.fromkeys([*count_conditions, "n_added"], 0),
                "base_spans": "",
                "spans": "",
            }
        )
        .select(
            "row.doc_id",
            *count_conditions,
            F.sha2("base_spans", 256).alias("base_sha256"),
            "spans",
            "n_added",
        )
    )


def collocations(spark: SparkSession, data_dir: str, n: int = 2000) -> DataFrame:
    """Return the top collocations per language, with counts of the phrase (`a`), its parts (`l`, `r`) and all words (`n`)."""
    top_collocations = get_top_collocations(
        find_collocations(load_table(spark, data_dir, "documents")), n
    )
    count_exprs = (
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "total_words AS n",
    )
    return top_collocations.selectExpr("lang", "rank", "phrase", *count_exprs, "score")


def infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split points, with digests of the output and the restored text."""
    return fill_in_middle(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )
