import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strandline.llm import frequent_ngrams, queries, sieve
from strandline.llm.collocations import (
    find_collocations,
    score_phrases,
    get_top_collocations,
)
from strandline.llm.frequent_ngrams import (
    MisraGriesSummary,
    count_frequent_ngrams,
    merge_summaries,
)
from tests.llm.samples import create_docs_df, bag, read_table_rows

COLUMNS = (
    "lang",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "total_words",
    "score",
)


def count_ngrams(docs, max_words=5):
    counts = defaultdict(Counter)
    for text, lang in docs:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for n in range(max_words + 1):
                ngrams = (
                    tuple(words[i : i + n]) for i in range(len(words) - max(n - 1, 0))
                )
                counts["und" if lang is None else lang].update(ngrams)
    return counts


def brute_force(docs, min_count, top_k, fragment_percent=100):
    rows = Counter()
    for lang, counts in count_ngrams(docs).items():
        candidates = [
            phrase
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= min_count
        ]
        fragments = {
            subphrase
            for candidate in candidates
            for n in range(2, len(candidate))
            for subphrase in (
                candidate[i : i + n] for i in range(len(candidate) - n + 1)
            )
            if 100 * counts[candidate] >= fragment_percent * counts[subphrase]
        }
        scored = []
        for phrase in set(candidates) - fragments:
            splits = (
                (k, counts[phrase[:k]], counts[phrase[k:]])
                for k in range(1, len(phrase))
            )
            score, _, left, right = min(
                (1000 * counts[phrase] * counts[()] // (a * b), k, a, b)
                for k, a, b in splits
            )
            scored.append(
                (" ".join(phrase), counts[phrase], left, right, counts[()], score)
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        rows.update((lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1))
    return rows


@pytest.fixture(scope="module")
def docs(odd_rows):
    rng = random.Random(12)
    parts = [
        "a ",
        "A\t",
        "b ",
        "É ",
        "é ",
        "😀 ",
        "￮ ",
        "New York ",
        "one two three four five six ",
        "x\x00y ",
    ]
    parts += [" ", ".", "\r\n", "\x0b", "? "]
    rows = [
        (n, "".join(rng.choices(parts, k=n)), rng.choice(["en", "en", "und", None, ""]))
        for n in range(200)
    ]
    return [
        *rows,
        (300, "la " * 40, "la"),
        *[(301, "same old row", "la")] * 9,
        *odd_rows,
    ]


@pytest.fixture
def frame(spark, docs):
    conflicting_columns = dict.fromkeys(
        ("phrase", "salt", "part", "mass", "rank"), F.lit("theirs")
    )
    return (
        create_docs_df(spark, docs)
        .withColumnRenamed("source", "lang")
        .withColumns(conflicting_columns)
    )


@pytest.mark.parametrize("fragment_percent", [100, 30])
def test_ranks_match_brute_force_on_edge_cases(
    frame, docs, like_a_cluster, fragment_percent
):
    expected = brute_force([row[1:] for row in docs], 5, 150, fragment_percent)
    assert max(row[1] for row in expected) == 150 and any(
        row[2] == "same old row" for row in expected
    )
    collocations_df = find_collocations(
        frame, min_count=5, fragment_percent=fragment_percent
    )
    assert bag(get_top_collocations(collocations_df, 150), *COLUMNS) == expected


@pytest.mark.parametrize(
    ("spare", "cells"),
    [(1, sieve.MAX_CELLS), (4, 1)],
    ids=["fewest counters", "full sieve"],
)
def test_counts_are_exact_with_minimal_memory(monkeypatch, frame, docs, spare, cells):
    for name, value in (
        ("SPARE_CAPACITY", spare),
        ("BLOCK_NGRAMS", 1),
        ("BLOCK_WORDS", 1),
        ("BLOCK_COUNTS", 1),
    ):
        monkeypatch.setattr(frequent_ngrams, name, value)
    monkeypatch.setattr(sieve, "MAX_CELLS", cells)
    assert bag(count_frequent_ngrams(frame, 9, 3)) == Counter(
        (lang, " ".join(phrase), len(phrase), count)
        for lang, counts in count_ngrams([row[1:] for row in docs], 3).items()
        for phrase, count in counts.items()
        if count >= 9 or not phrase
    )


def test_query_matches_brute_force(spark, corpus_dir):
    expected = brute_force(
        read_table_rows(corpus_dir, "documents", "text", "lang"), 100, 2000
    )
    assert expected and bag(queries.collocations(spark, corpus_dir)) == expected


@given(
    st.lists(st.lists(st.integers(0, 30), min_size=1), min_size=1),
    st.integers(1, 8),
    st.randoms(),
)
def test_summary_error_bound_holds_for_any_merge_order(blocks, capacity, rng):
    exact_counts = Counter(key for block in blocks for key in block)
    summaries = [
        merge_summaries(
            [MisraGriesSummary(np.array(block), np.ones_like(block))], capacity
        )
        for block in blocks
    ]
    while len(summaries) > 1:
        rng.shuffle(summaries)
        summaries[:2] = [merge_summaries(summaries[:2], capacity)]
    [(keys, counts, error)] = summaries
    estimates = Counter(dict(zip(keys, counts, strict=True)))
    assert len(estimates) <= capacity and error * (capacity + 1) <= exact_counts.total()
    assert all(
        estimates[key] <= count <= estimates[key] + error
        for key, count in exact_counts.items()
    )


def test_scores_are_exact_beyond_64_bits(spark):
    total = 9 * 10**14 + 1
    left = 3 * 10**13 + 7
    right = 10**13 + 1
    joint = 10**13 - 1
    rows = [
        ("en", "", 0, total),
        ("en", "a", 1, left),
        ("en", "b", 1, right),
        ("en", "a b", 2, joint),
    ]
    counts_df = spark.createDataFrame(
        rows, "lang string, phrase string, n_words int, count bigint"
    )
    [scored] = score_phrases(counts_df).collect()
    assert scored.score == 1000 * joint * total // (left * right) == 29_999


def test_empty_input_returns_no_phrases(no_docs):
    assert (
        get_top_collocations(
            find_collocations(no_docs.withColumnRenamed("source", "lang")), 5
        ).collect()
        == []
    )
