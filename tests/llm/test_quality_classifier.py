from math import exp, tanh
from operator import mul
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strandline.llm import attention, queries
from strandline.llm.quality_classifier import (
    encode_passages,
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from tests.llm.samples import create_docs_df, bag, random_text, read_table_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_text_with_junk(seed, junk_index):
    """Build an eight-passage text with synthetic spam in the passage at `junk_index`, if any."""
    return " ".join(
        "BUY!! " * 63 + "NOW!!" if n == junk_index else random_text(64, (seed, n))
        for n in range(8)
    )


@pytest.fixture(scope="module")
def model(spark, odd_rows):
    docs = [
        (n, make_text_with_junk(n, n % 8 if n % 3 == 0 else None), "a")
        for n in range(90)
    ]
    labels = [(n, int(n % 3 != 0)) for n in range(90)]
    labels += [(1, 1), (2, None), (None, 0), (777, 0), (9001, 0), (9008, 1), (9009, 1)]
    return fit_quality_model(
        create_docs_df(spark, [*docs, *odd_rows]),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, layer.shape)
        for name, layer in attention.initialize_weights(5, rng).items()
    }
    features = rng.normal(size=(9, 5))
    sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])

    def compute_loss(weight_overrides):
        probability = attention.ForwardPass(
            weights | weight_overrides, features, sizes
        ).probability
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    for name, gradient in (
        attention.ForwardPass(weights, features, sizes).gradients(labels).items()
    ):
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)


def test_scores_match_reference_forward_pass(spark, model):
    def dot(left, right):
        return sum(map(mul, left, right))

    def compute_reference_score(text):
        layers = model.weights
        passage_logits = []
        attention_weights = []
        for features in (
            encode_passages(pa.array([text]))[0] - model.centre
        ) / model.scale:
            encoders = zip(layers["encoder"].T, layers["encoder_bias"], strict=True)
            hidden = [tanh(dot(features, unit) + bias) for unit, bias in encoders]
            units = zip(layers["content"].T, layers["gate"].T, strict=True)
            gated = [
                tanh(dot(hidden, content)) / (1 + exp(-dot(hidden, gate)))
                for content, gate in units
            ]
            passage_logits.append(dot(hidden, layers["output"]))
            attention_weights.append(exp(dot(gated, layers["attention"])))
        return 1 / (
            1
            + exp(
                -dot(attention_weights, passage_logits) / sum(attention_weights)
                - layers["output_bias"][0]
            )
        )

    texts = [
        make_text_with_junk("plain", 3),
        make_text_with_junk("plain", None),
        random_text(70, "short"),
        "",
    ]
    scored = sorted(
        score_quality(
            create_docs_df(spark, [(n, text, "a") for n, text in enumerate(texts)]),
            model,
        ).collect()
    )
    assert [row.score for row in scored] == pytest.approx(
        list(map(compute_reference_score, texts)), rel=1e-5
    )


def test_attention_locates_low_quality_passage_from_document_labels(spark, model):
    docs = create_docs_df(
        spark,
        [
            (junk_index, make_text_with_junk(("new", junk_index), junk_index), "a")
            for junk_index in range(9)
        ],
    )
    rows = sorted(score_quality(docs, model).collect())
    assert [row.predicted for row in rows] == [0] * 8 + [1]
    assert [int(np.argmax(row.attention)) for row in rows[:8]] == list(range(8))
    assert bag(filter_by_quality(docs, model)) == bag(docs.filter("doc_id = 8"))


def test_scores_edge_case_rows_without_truncation(odd_docs, odd_rows, model):
    rows = score_quality(odd_docs, model).collect()
    assert len(rows) == len(odd_rows)
    assert all(
        0 <= row.score <= 1 and sum(row.attention) == pytest.approx(1) for row in rows
    )
    by_id = {row.doc_id: row for row in rows}
    assert by_id[9001].score == pytest.approx(by_id[9002].score)
    assert len(by_id[9005].attention) == 120_000 // 64


def test_held_out_accuracy_without_label_leakage(spark, corpus_dir, tmp_path):
    scores = queries.quality_classifier(spark, corpus_dir).collect()
    quality = dict(read_table_rows(corpus_dir, "labels", "doc_id", "quality"))
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in scores
    )
    for label in (0, 1):
        held_out = [
            row for row in scores if row.held_out and quality.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) > 0.9

    docs, labels = (
        spark.read.parquet(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "quality", F.expr(f"if({queries.HOLDOUT_PREDICATE}, 1 - quality, quality)")
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs.drop("lang", "source").repartition(5).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rerun_scores = {
        row.doc_id: row.score
        for row in queries.quality_classifier(spark, str(tmp_path)).collect()
    }
    assert rerun_scores == pytest.approx({row.doc_id: row.score for row in scores})


def test_untrained_model_returns_neutral_score(spark, no_docs):
    untrained = fit_quality_model(no_docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert bag(
        score_quality(create_docs_df(spark, [(1, "text", "a")]), untrained),
        "score",
        "predicted",
    ) == {(0.5, 1): 1}
    assert score_quality(no_docs, untrained).isEmpty()
