"""Score document quality with attention-based multiple-instance learning.

Each document is a bag of passages, and labels exist only at the document level. Passages are encoded, pooled
with gated attention learned from those labels, and the pooled representation is scored.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.llm import attention
from strandline.llm.words import (
    TokenizedTexts,
    build_byte_classes,
    expand_counts,
    to_list_array,
    flag_duplicates,
    rebatch_by_bytes,
)
from strandline.runtime import materialize

PASSAGE_WORDS = 64
MIN_SCORE = 0.3

# Limits on the training sample, which keep its feature matrix to about 60 MB at most.
MAX_TRAINING_DOCS = 10_000
MAX_TRAINING_PASSAGES = 150_000

_CHARACTER_PATTERNS = (
    "[aeiou]",
    "[a-z]",
    "[A-Z]",
    "[0-9]",
    " ",
    r"\n",
    r"[\t\r]",
    r"[\xC0-\xFF]",
    r"[\x80-\xBF]",
    r"\.",
    "[,;:]",
    "[!?]",
    "[\"'`]",
    r"[()\[\]]",
    "[{}<>]",
    "[#*$%&]",
    r"\|",
    r"[-_=+~^]",
    r"[/\\@]",
)
_CHARACTER_CLASSES = build_byte_classes(*_CHARACTER_PATTERNS)
_N_WORD_LENGTH_BINS = 12
_N_WORD_BUCKETS = 64
_N_SHAPE_FEATURES = len(_CHARACTER_PATTERNS) + 1 + _N_WORD_LENGTH_BINS + 6
_N_FEATURES = _N_SHAPE_FEATURES + _N_WORD_BUCKETS


@dataclass(frozen=True)
class QualityModel:
    """A trained, fixed-size network with the centre and scale used to standardize its input features."""

    weights: attention.Weights
    centre: np.ndarray
    scale: np.ndarray

    def assess(self, text: Column) -> Column:
        """Return a struct column with the text's `score` and its per-passage `attention` weights."""

        @F.arrow_udf("score double, attention array<double>")
        def score_texts(texts: pa.Array) -> pa.Array:
            chunks = []
            for batch in rebatch_by_bytes([pa.record_batch({"text": texts})]):
                features, bag_sizes = encode_passages(batch["text"])
                forward = attention.ForwardPass(
                    self.weights, (features - self.centre) / self.scale, bag_sizes
                )
                columns = [
                    forward.probability,
                    to_list_array(bag_sizes, forward.attention),
                ]
                chunks.append(
                    pa.StructArray.from_arrays(columns, ["score", "attention"])
                )
            return pa.concat_arrays(chunks)

        return score_texts(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    max_passages: int = MAX_TRAINING_PASSAGES,
    seed: int = 0,
) -> QualityModel:
    """Train a model on the rows of `docs` (`doc_id`, `text`) that have a `quality` of 0 or 1 in `labels`.

    The sample takes the first `max_docs` labelled documents in seeded hash order, skipping any that would push the
    total over `max_passages`. Documents are never truncated. The sample and model are independent of partitioning.

    Null labels and labels with no matching document are ignored, and multiple labels for one id are averaged.
    Duplicate rows count once. With no labels, the model scores every text 0.5.
    """
    valid_labels = (
        labels.select("doc_id", "quality")
        .filter("quality IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
        .orderBy("draw")
        .limit(max_docs)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    bags = materialize(
        labelled_docs.selectExpr(
            "xxhash64(draw, text) AS draw", "label", "text"
        ).mapInArrow(
            _encode_bags,
            "draw bigint, label double, size bigint, features array<float>",
        )
    )
    selected_keys = []
    remaining_passages = max_passages
    for sample_key, bag_size in (
        bags.select("draw", "size").distinct().orderBy("draw").limit(max_docs).collect()
    ):
        if bag_size <= remaining_passages:
            selected_keys.append(sample_key)
            remaining_passages -= bag_size
    training_keys = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_keys, pa.int64())})
    )
    features, bag_sizes, targets = _collect_sample(
        bags.join(F.broadcast(training_keys), "draw").dropDuplicates(["draw"])
    )
    # Arrow's memory pool would otherwise hold the transfer buffers for the lifetime of the application.
    pa.default_memory_pool().release_unused()

    centre = np.zeros(_N_FEATURES, np.float32)
    scale = np.ones(_N_FEATURES, np.float32)
    if len(features):
        centre = features.mean(axis=0)
        # Leave word bucket features unscaled, so weight decay suppresses them unless many labels agree.
        scale[:_N_SHAPE_FEATURES] = features[:, :_N_SHAPE_FEATURES].std(axis=0) + 0.05
    features -= centre
    features /= scale
    return QualityModel(
        attention.fit(features, bag_sizes, targets, seed), centre, scale
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1), `predicted` (1 if at least `min_score`) and passage `attention` per row.

    The score depends only on the text, which is never truncated. A null or empty text is treated as one empty
    passage. Each input row produces one output row, including duplicates and rows with null ids; empty input
    returns no rows. Other columns are ignored.
    """
    scored = docs.select("doc_id", model.assess(F.col("text")).alias("assessment"))
    predicted = (F.col("assessment.score") >= min_score).cast("int").alias("predicted")
    return scored.select(
        "doc_id", "assessment.score", predicted, "assessment.attention"
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter `docs` to the rows for which `score_quality` predicts 1. Preserves all columns and needs no shuffle."""
    return docs.filter(model.assess(F.col("text"))["score"] >= min_score)


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts evenly into passages of up to `PASSAGE_WORDS`; return passage features and passage counts per text.

    The features are the relative frequencies of character classes, word lengths, repetitions and hashed words,
    plus the lengths of the passage and of its text.
    """
    words = TokenizedTexts(texts)
    bag_sizes = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    text_idx, position = expand_counts(bag_sizes)
    word_offsets = (
        words.bounds[text_idx]
        + position * words.counts[text_idx] // bag_sizes[text_idx]
    )
    byte_offsets = np.where(
        position == 0, words.offsets[text_idx], np.append(words.starts, 0)[word_offsets]
    )
    n_words = np.diff(word_offsets, append=len(words.hashes))
    n_bytes = np.diff(byte_offsets, append=len(words.raw))
    passage_idx = np.repeat(np.arange(len(text_idx)), n_words)

    def sqrt_frequencies(
        values: np.ndarray, n_bins: int, totals: np.ndarray
    ) -> np.ndarray:
        flat_indices = np.repeat(np.arange(len(totals)) * n_bins, totals) + values
        counts = np.bincount(flat_indices, minlength=len(totals) * n_bins).reshape(
            -1, n_bins
        )
        return np.sqrt(counts / np.maximum(totals, 1)[:, None])

    def word_fraction(selector: np.ndarray) -> np.ndarray:
        return np.bincount(passage_idx[selector], minlength=len(text_idx)) / np.maximum(
            n_words, 1
        )

    trigram_starts, trigrams = words.ngrams(3)
    columns = [
        sqrt_frequencies(
            words.classify(_CHARACTER_CLASSES), len(_CHARACTER_PATTERNS) + 1, n_bytes
        ),
        sqrt_frequencies(
            np.minimum((words.ends - words.starts) // 2, _N_WORD_LENGTH_BINS - 1),
            _N_WORD_LENGTH_BINS,
            n_words,
        ),
        word_fraction(
            (words.hashes == np.roll(words.hashes, 1)) & (words.position > 0)
        ),
        word_fraction(flag_duplicates(words.hashes, passage_idx)[0]),
        *(
            word_fraction(trigram_starts[is_duplicate])
            for is_duplicate in flag_duplicates(trigrams, words.owner[trigram_starts])
        ),
        np.log1p(n_words),
        np.log1p(words.counts[text_idx]),
        sqrt_frequencies(
            (words.hashes % _N_WORD_BUCKETS).view(np.int64), _N_WORD_BUCKETS, n_words
        ),
    ]
    return np.column_stack(columns).astype(np.float32), bag_sizes


def _collect_sample(bags: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the features, bag sizes and labels of a bounded sample, sorted by `draw`. Features are copied once."""
    sample = bags.toArrow()
    order = np.argsort(sample["draw"].to_numpy())
    chunks = (
        sample["features"][row_index].values.to_numpy() for row_index in order.tolist()
    )
    features = np.concatenate([np.empty(0, np.float32), *chunks]).reshape(
        -1, _N_FEATURES
    )
    return features, sample["size"].to_numpy()[order], sample["label"].to_numpy()[order]


def _encode_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        features, bag_sizes = encode_passages(batch["text"])
        flat_features = to_list_array(bag_sizes * _N_FEATURES, features.ravel())
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "label": batch["label"],
                "size": bag_sizes,
                "features": flat_features,
            }
        )
