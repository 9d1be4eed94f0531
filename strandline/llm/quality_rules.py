"""Select documents that are more similar to trusted text than to the raw corpus.

Token unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets is
estimated from the trusted texts and one from the whole corpus; a document's score is its mean log-likelihood ratio.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.llm.words import (
    SPACED_WORD_PATTERN,
    TokenizedTexts,
    build_byte_classes,
    flag_duplicates,
    rebatch_by_bytes,
)
from strandline.runtime import run_concurrently

BUCKET_BITS = 13
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Trusted text scores slightly above 0. The margin allows for clean texts with n-grams missing from the trusted set.
MIN_LOG_RATIO = -0.25

# Smoothing pseudo-counts per bucket, distributed as in the raw corpus. They shrink sparse buckets towards a ratio of 1.
PRIOR_COUNT = 1.0

# Tokenization preserves case and treats punctuation runs as tokens, since both help identify low-quality text.
_TOKENS = build_byte_classes(r"[0-9A-Za-z\x80-\xFF]", SPACED_WORD_PATTERN)
_LINES = build_byte_classes(r"[^\n]")
_SYMBOLS = build_byte_classes(r"[#*$%&|<>]")
_WORD_CHAR_LEAD_BYTES = build_byte_classes(r"[^\x20\x09-\x0D\x80-\xBF]")

_METRICS_SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "log_ratio double"
)


def apply_quality_rules(
    docs: DataFrame,
    trusted: DataFrame,
    min_log_ratio: float = MIN_LOG_RATIO,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Compute quality metrics and flags for `docs` (`doc_id`, `text`), using the `text` of `trusted` as a reference.

    Returns `doc_id` and
        n_words, word_chars: Number of whitespace-delimited words, and of code points in them.
        n_symbols: Number of characters from `#*$%&|<>`.
        n_dup_lines: Number of non-blank lines that duplicate an earlier line.
        n_repeat_words: Number of words covered by a trigram that occurs more than once in the text.
        base_failed: True if there are fewer than `min_words` words, or over `max_repeat_percent` of them repeat.
        kept: True if `base_failed` is false and `log_ratio` is at least `min_log_ratio`.
        log_ratio: Mean of ln(trusted probability / raw probability) over the text's n-grams.

    A null or empty text has zero counts and a ratio of 0, and fails the length check. Texts are never truncated.
    Each input row is counted and produces one output row, including duplicates and rows with null ids.
    With no trusted text all ratios are 0, so only the base rules apply. Empty `docs` returns no rows.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    raw_counts, target_counts = run_concurrently(
        spark, partial(count_ngram_buckets, docs), partial(count_ngram_buckets, trusted)
    )
    ratios = spark.sparkContext.broadcast(compute_log_ratios(target_counts, raw_counts))
    metrics = docs.selectExpr("bigint(doc_id)", "text").mapInArrow(
        partial(_compute_metrics, ratios=ratios), _METRICS_SCHEMA
    )
    base_failed = F.expr(
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    passed = ~base_failed & (F.col("log_ratio") >= min_log_ratio)
    return metrics.select(
        *metrics.columns[:-1],
        base_failed.alias("base_failed"),
        passed.alias("kept"),
        "log_ratio",
    )


def count_ngram_buckets(docs: DataFrame) -> np.ndarray:
    """Count n-grams per hash bucket across all texts, pre-aggregating within each partition before the shuffle."""
    partial_counts = docs.select("text").mapInArrow(
        _count_buckets, "bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def compute_log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the smoothed ln(target probability / raw probability) for each bucket."""
    raw_probs = np.maximum(raw_counts, 1) / np.maximum(raw_counts, 1).sum()
    prior = PRIOR_COUNT * len(raw_counts)
    return np.log((target_counts / raw_probs + prior) / (target_counts.sum() + prior))


def _hash_ngrams_to_buckets(tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the start token index and hash bucket of every unigram and bigram."""
    bigram_starts, bigrams = tokens.ngrams(2)
    buckets = np.concatenate([tokens.hashes, bigrams]) >> (64 - BUCKET_BITS)
    return np.concatenate([np.arange(len(tokens.hashes)), bigram_starts]), buckets.view(
        np.int64
    )


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for batch in rebatch_by_bytes(batches):
        counts += np.bincount(
            _hash_ngrams_to_buckets(TokenizedTexts(batch["text"], _TOKENS))[1],
            minlength=len(counts),
        )
    nonzero_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})


def _compute_metrics(
    batches: Iterator[pa.RecordBatch], ratios: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        words = TokenizedTexts(batch["text"])
        tokens = TokenizedTexts(batch["text"], _TOKENS)
        ngram_starts, buckets = _hash_ngrams_to_buckets(tokens)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "word_chars": _count_bytes(words, _WORD_CHAR_LEAD_BYTES),
                "n_symbols": _count_bytes(words, _SYMBOLS),
                "n_dup_lines": _count_repeated_lines(
                    words, TokenizedTexts(batch["text"], _LINES)
                ),
                "n_repeat_words": _count_repeated_words(words),
                "log_ratio": tokens.per_text(ngram_starts, ratios.value[buckets])
                / np.maximum(2 * tokens.counts - 1, 1),
            }
        )


def _count_bytes(words: TokenizedTexts, byte_classes: bytes) -> np.ndarray:
    return np.diff(
        np.searchsorted(
            np.flatnonzero(words.classify(byte_classes) != 0), words.offsets
        )
    )


def _count_repeated_lines(words: TokenizedTexts, lines: TokenizedTexts) -> np.ndarray:
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    seen_before, _ = flag_duplicates(lines.hashes, lines.owner)
    return lines.per_text(seen_before & has_word)


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    trigram_starts, trigrams = words.ngrams(3)
    _, has_duplicate = flag_duplicates(trigrams, words.owner[trigram_starts])
    covered = np.zeros(len(words.hashes), bool)
    covered[trigram_starts[has_duplicate, None] + np.arange(3)] = True
    return words.per_text(covered)
