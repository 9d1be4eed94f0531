import re
from collections import Counter
from itertools import pairwise
from math import log

import numpy as np
import pytest

from strandline.llm import quality_rules, queries
from strandline.llm.quality_rules import (
    count_ngram_buckets,
    apply_quality_rules,
    compute_log_ratios,
)
from strandline.llm.words import SPACED_WORD_PATTERN
from tests.llm.samples import create_docs_df, bag, random_text, read_table_rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(doc_id, text):
    text = text or ""
    words = re.findall(SPACED_WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(SPACED_WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeat = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(words) < 50 or 2 * n_repeat > len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat,
        failed,
    )


def test_base_statistics_match_brute_force_on_edge_case_rows(spark, odd_rows, no_docs):
    docs = [
        (1, "a b\n \na b\n \na b \nA b\na b\r\na b", "a"),
        (2, "x x x x <#> y x x x", "a"),
        *odd_rows,
    ]
    results = apply_quality_rules(create_docs_df(spark, docs), trusted=no_docs)
    assert bag(results, *BASE_COLUMNS) == Counter(
        brute_force(doc_id, text) for doc_id, text, _ in docs
    )
    assert set(bag(results, "base_failed", "kept", "log_ratio")) == {
        (True, False, 0.0),
        (False, True, 0.0),
    }


def test_query_keeps_high_quality_and_drops_low_quality_documents(spark, corpus_dir):
    results = queries.quality_rules(spark, corpus_dir)
    assert bag(results, *BASE_COLUMNS) == Counter(
        brute_force(*row)
        for row in read_table_rows(corpus_dir, "documents", "doc_id", "text")
    )
    quality = dict(read_table_rows(corpus_dir, "labels", "doc_id", "quality"))
    confusion_matrix = Counter(
        (quality[row.doc_id], row.kept)
        for row in results.filter("NOT base_failed").collect()
        if row.doc_id in quality
    )
    assert (
        confusion_matrix[0, False] > 10 * confusion_matrix[0, True]
        and confusion_matrix[1, True] > 100 * confusion_matrix[1, False]
    )


def test_score_is_mean_log_ratio_of_all_ngrams(spark):
    rows = [(n, random_text(30 * 10**n, n) + " $$$" * n, "a") for n in range(3)]
    docs = create_docs_df(spark, rows)
    trusted = create_docs_df(spark, rows[:2])
    ratios = compute_log_ratios(count_ngram_buckets(trusted), count_ngram_buckets(docs))
    for row in apply_quality_rules(docs, trusted).collect():
        bucket_counts = count_ngram_buckets(docs.filter(docs.doc_id == row.doc_id))
        assert bucket_counts.sum() == 2 * row.n_words - 1
        assert row.log_ratio == pytest.approx(np.average(ratios, weights=bucket_counts))


def test_log_ratios_match_exact_counts_without_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "BUCKET_BITS", 20)
    texts = [
        "the cat sat, and the dog sat. " * 9000,
        "The dog sat, the end." * 700,
        "BUY!! the NOW $$$ " * 20_000,
        "",
    ]

    def count_ngrams(*input_texts):
        tokenized_texts = (
            re.findall(r"[A-Za-z]+|[^A-Za-z ]+", text) for text in input_texts
        )
        return Counter(
            ngram
            for tokens in tokenized_texts
            for ngram in (*tokens, *pairwise(tokens))
        )

    raw_counts = count_ngrams(*texts)
    target_counts = count_ngrams(*texts[:2])
    n_buckets = 1 << 20
    raw_probs = {
        ngram: n / (raw_counts.total() + n_buckets - len(raw_counts))
        for ngram, n in raw_counts.items()
    }
    target_probs = {
        ngram: (target_counts[ngram] + n_buckets * raw_probs[ngram])
        / (target_counts.total() + n_buckets)
        for ngram in raw_counts
    }
    expected = [
        np.mean(
            [
                log(target_probs[ngram] / raw_probs[ngram])
                for ngram in count_ngrams(text).elements()
            ]
            or 0
        )
        for text in texts
    ]
    rows = [(n, text, "a") for n, text in enumerate(texts)]
    results = sorted(
        apply_quality_rules(
            create_docs_df(spark, rows), create_docs_df(spark, rows[:2])
        ).collect()
    )
    assert [row.log_ratio for row in results] == pytest.approx(expected)


def test_empty_table(no_docs):
    assert apply_quality_rules(no_docs, no_docs).isEmpty()
