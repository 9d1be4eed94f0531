"""Corpus table schemas, and helpers for joining annotations back to their documents."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.runtime import broadcast_if_small

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Join key for annotations: the document id and a hash of its text. Struct equality is null-safe per field, so rows
# with a null id, and different texts sharing an id, each get their own annotations; duplicate rows get the same ones.
DOC_KEY = "named_struct('doc_id', bigint(doc_id), 'digest', xxhash64(text))"
DOC_KEY_TYPE = "struct<doc_id: bigint, digest: bigint>"

# Arrow batches of text sent to Python are copied several times outside the executor heap. Spark's default is 64 MB.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def wrap_rows_with_key(docs: DataFrame, key: str) -> DataFrame:
    """Wrap each row in a `row` struct and add its `key` as `doc`, avoiding collisions with the caller's columns."""
    return docs.select(F.struct("*").alias("row"), F.expr(key).alias("doc"))


def join_annotations(
    docs: DataFrame, annotations: DataFrame, key: str = DOC_KEY
) -> DataFrame:
    """Left join `annotations` onto `wrap_rows_with_key(docs, key)`. Unmatched rows get null annotation columns.

    The texts are shuffled only if the annotations are too large to broadcast.
    """
    return wrap_rows_with_key(docs, key).join(
        broadcast_if_small(annotations), "doc", "left"
    )


def filter_by_keys(
    docs: DataFrame, keys: DataFrame, how: str, key: str = DOC_KEY
) -> DataFrame:
    """Keep (`how="semi"`) or remove (`how="anti"`) the rows whose `key` is in the single-column DataFrame `keys`."""
    return (
        wrap_rows_with_key(docs, key)
        .join(broadcast_if_small(keys.toDF("doc")), "doc", how)
        .select("row.*")
    )


def deduplicate_by_key(docs: DataFrame, key: str) -> DataFrame:
    """Keep one row per non-null `key`, chosen by content hash. Full rows are grouped only for duplicate keys."""
    counts = docs.groupBy(F.expr(key).alias("doc")).count()
    duplicate_keys = broadcast_if_small(
        counts.filter("count > 1 AND doc IS NOT NULL").select("doc")
    )
    if duplicate_keys.isEmpty():
        return docs
    rows = wrap_rows_with_key(docs, key)
    deduped = (
        rows.join(duplicate_keys, "doc", "semi")
        .groupBy("doc")
        .agg(F.expr("min_by(row, md5(to_json(row))) AS row"))
    )
    return rows.join(duplicate_keys, "doc", "anti").unionByName(deduped).select("row.*")


def unwrap_with_text(wrapped_df: DataFrame, text: Column) -> DataFrame:
    """Unwrap the `row` struct and replace its text, updating `n_chars` (if present) where the text changed."""
    updated_row = F.col("row").withField("text", F.col("new_text"))
    if "n_chars" in wrapped_df.schema["row"].dataType.names:
        updated_row = updated_row.withField(
            "n_chars", F.length("new_text").cast("bigint")
        )
    output_row = F.when(
        F.col("new_text").eqNullSafe(F.col("row.text")), F.col("row")
    ).otherwise(updated_row)
    return (
        wrapped_df.select("row", text.alias("new_text"))
        .select(output_row.alias("row"))
        .select("row.*")
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's half-open spans (`doc`, `start`, `end`) and return its sorted `spans` and `n_covered`."""
    window_prefix = (
        "PARTITION BY doc ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    return (
        spans.groupBy("doc", "start")
        .agg(F.max("end").alias("end"))
        .withColumn(
            "begins",
            F.expr(f"start > nvl(max(end) OVER ({window_prefix} 1 PRECEDING), -1)"),
        )
        .withColumn(
            "start",
            F.expr(f"max(if(begins, start, NULL)) OVER ({window_prefix} CURRENT ROW)"),
        )
        .groupBy("doc", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("doc")
        .agg(
            F.expr("sort_array(collect_list(struct(start, end))) AS spans"),
            F.expr("sum(end - start) AS n_covered"),
        )
    )


def rows_to_array_literal(rows: Sequence[Mapping], schema: str) -> Column:
    """Embed a few rows in the query plan as a constant array of structs, so executors need no Python worker."""
    return F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
