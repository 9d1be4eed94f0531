"""Five-stage pipeline that turns raw documents into a training mix.

Each stage consumes the full output of the previous one and is written as Parquet to shared storage before the
next stage reads it, so losing an executor only affects the stage in progress. All stages except the last
preserve the input schema.

Edge cases have defined behavior. Null and empty texts are scored normally by the classifier, pass through the
three middle stages unchanged and are never sampled into the mix. Texts are never truncated. Null ids and sources
are treated as ordinary values, and duplicate rows are collapsed during near-duplicate removal. Empty input
produces empty output. Extra columns are passed through; any that collide with the columns added by the mix
(`epoch`, `shard` or `taken`) are prefixed with `input_`.
"""

from pyspark.sql import DataFrame, SparkSession

from strandline.llm.corpus import SMALL_BATCH_CONF, load_table
from strandline.llm.decontamination import decontaminate
from strandline.llm.line_dedup import strip_boilerplate
from strandline.llm.mixing import assign_cyclic_weights, apply_mix, plan_mix
from strandline.llm.near_dedup import drop_near_duplicates
from strandline.llm.quality_classifier import fit_quality_model, filter_by_quality
from strandline.llm.queries import load_training_labels
from strandline.runtime import with_default_conf, write_out


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and drop the documents it rejects."""
    docs = with_default_conf(docs, SMALL_BATCH_CONF)
    return filter_by_quality(
        docs, fit_quality_model(docs, load_training_labels(spark, sf_dir))
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in many sources. Mirrored documents are left for near-duplicate removal."""
    return strip_boilerplate(docs, keep_mirrored=True)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(with_default_conf(docs, SMALL_BATCH_CONF))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text."""
    docs = with_default_conf(docs, SMALL_BATCH_CONF)
    return decontaminate(docs, load_table(docs.sparkSession, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to cyclic weights of 1, 2 and 3. Adds `epoch`, `shard` and `taken`."""
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs)))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_out(stage(spark, docs, sf_dir))
    return docs
