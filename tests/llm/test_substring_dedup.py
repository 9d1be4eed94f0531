import random
import re
from collections import Counter
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from strandline.llm import fuzzy_search, queries, substring_dedup
from strandline.llm.collinear import GAP_COST, chain_runs, edit_distance, score_runs
from strandline.llm.substring_dedup import (
    SEED_WINDOW,
    dedup_substrings,
    find_repeated_passages,
)
from strandline.llm.words import SPACED_WORD_PATTERN
from tests.llm.samples import (
    create_docs_df,
    mutate_text,
    random_text,
    read_table_rows,
    words,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=80)


def split(text):
    return re.findall(SPACED_WORD_PATTERN, (text or "").encode().lower().decode())


def find_repeated_positions(docs, n):
    """Return each document's word positions covered by an `n`-gram that also occurs in an earlier document."""
    first_doc_ids, repeated = {}, {}
    for doc_id, text in sorted(docs):
        tokens, repeated[doc_id] = split(text), set()
        for start in range(len(tokens) - n + 1):
            if (
                first_doc_ids.setdefault(hash(tuple(tokens[start : start + n])), doc_id)
                < doc_id
            ):
                repeated[doc_id].update(range(start, start + n))
    return repeated


def spans_to_positions(spans):
    return {position for start, end in spans for position in range(start, end)}


@given(SEQUENCES, SEQUENCES)
def test_edit_distance_matches_full_dp_table(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    assert edit_distance(left, right) == row[-1]


@given(
    st.lists(
        st.tuples(st.integers(1, 300), st.integers(0, 400), st.integers(6, 30)),
        max_size=25,
    )
)
def test_fenwick_chaining_matches_brute_force(steps):
    runs, last_seed, expected = [], 0, []
    for step, y, length in steps:
        x = last_seed + step
        gains = [
            score - GAP_COST * (x - (a + n - 6) + y - (b + n - 6))
            for (a, b, n), score in zip(runs, expected, strict=True)
            if b + n - 6 < y
        ]
        runs.append((x, y, length))
        expected.append(length + max([0, *gains]))
        last_seed = x + length - 6
    assert score_runs(runs, 6)[0] == pytest.approx(expected)
    assert sorted(run for chain in chain_runs(runs, 6) for run in chain) == runs


def test_dedup_removes_only_duplicate_passages(spark, odd_rows, like_a_cluster):
    passage = random_text(50, "passage")
    other = random_text(90, "other")
    short = random_text(49, "short")
    split_passage = words(70, "split")
    docs = [
        (
            1,
            f"{random_text(30, 1)} {passage} {random_text(300, 2)} {other} {random_text(9, 3)} {short}",
            "a",
        ),
        (2, f"Héad\n{passage.encode().upper().decode()}\n\ntail  end", "a"),
        (3, f"{other} between {passage} and {passage}", "a"),
        (4, f"{random_text(20, 4)} {short} {random_text(20, 5)}", "a"),
        (5, f"{random_text(60, 'own')} {random_text(60, 'own')}", "a"),
        (6, " ".join(split_passage[:45]), "a"),
        (7, " ".join(split_passage[25:]), "a"),
        (8, " ".join(split_passage), "a"),
        (9, " ".join(["before", *split_passage]), "a"),
        (10, "ha " * 80, "a"),
        (11, "oh " + "ha " * 300, "a"),
        *[(12, f"{passage} twice", "a")] * 2,
        (9100, f"{random_text(120_000, 'long')} more", "a"),
        *((100 + n, f"w{n} {passage}", "a") for n in range(200)),
        *odd_rows,
    ]
    expected_texts = {
        2: "Héad\ntail  end",
        3: "between and ",
        9: "before ",
        11: "oh ",
        12: "twice",
        9100: "more",
    }
    expected_texts |= {100 + n: f"w{n} " for n in range(200)}

    rows = dedup_substrings(create_docs_df(spark, docs)).collect()
    assert Counter((row.doc_id, row.n_words, row.text) for row in rows) == Counter(
        (doc_id, len(split(text)), expected_texts.get(doc_id, text))
        for doc_id, text, _ in docs
    )
    assert all(row.n_removed == row.n_words - len(split(row.text)) for row in rows)
    assert {
        row.doc_id: row.source_ids for row in rows if row.doc_id in (3, 9, 299)
    } == {3: [1], 9: [8], 299: [1]}


def test_finds_fuzzy_duplicates_with_edit_counts(spark):
    passages = [random_text(300, n) for n in range(30)]
    docs = {
        n: f"{random_text(150, (n, 'a'))} {passage}"
        for n, passage in enumerate(passages)
    }
    docs |= {
        100 + n: f"{random_text(40, (n, 'b'))} {mutate_text(passage, 0.05, n)} end"
        for n, passage in enumerate(passages)
    }
    matches = find_repeated_passages(
        create_docs_df(spark, [(*doc, "a") for doc in docs.items()])
    ).collect()
    assert {(row.doc_id, row.source_id) for row in matches} == {
        (100 + n, n) for n in range(30)
    }
    assert sum(row.end - row.start for row in matches) > 0.95 * 300 * 30
    for row in matches:
        duplicate = docs[row.doc_id].split()
        source = docs[row.source_id].split()
        min_edits = edit_distance(
            duplicate[row.start : row.end], source[row.source_start : row.source_end]
        )
        assert row.start >= 40 and min_edits <= row.edits <= min_edits + 3


def test_finds_fuzzy_duplicate_when_seeds_first_occur_in_other_documents(spark):
    # The substituted word in the duplicate is synthetic.
    passage = words(70, "split")
    fragments = [
        [*words(9, n), *fragment]
        for n, fragment in enumerate([passage[:45], passage[25:]] * 20)
    ]
    texts = [*fragments, passage, [*passage[:35], "changed", *passage[36:]]]
    matches_df = find_repeated_passages(
        create_docs_df(
            spark, [(n, " ".join(text), "a") for n, text in enumerate(texts)]
        )
    )
    assert [tuple(row) for row in matches_df.collect()] == [(41, 40, 0, 70, 0, 70, 1)]


@pytest.mark.parametrize("way", ["by chains alone", "as if all seeds were frequent"])
def test_finds_short_passages_up_to_edit_limit(spark, monkeypatch, way):
    if way == "by chains alone":
        original_search = substring_dedup.passages_at_frequent_seeds
        monkeypatch.setattr(
            substring_dedup,
            "passages_at_frequent_seeds",
            lambda *args: original_search(*args).limit(0),
        )
    else:
        monkeypatch.setattr(fuzzy_search, "MAX_RARE", 1)
    # Synthetic word substitutions, insertions and deletions. Edits are evenly spaced in trial 0 and random otherwise.
    docs, sizes = [], {}
    for n, (size, percent, trial) in enumerate(
        product((50, 60, 100), (10, 15, 20), range(40))
    ):
        rng, duplicate, n_edits = (
            random.Random(n),
            words(size, n),
            size * percent // 100,
        )
        spaced_positions = [
            size * (edit + 1) // (n_edits + 1) for edit in range(n_edits)
        ]
        source = list(duplicate)
        for pos in (
            rng.sample(range(1, size - 1), n_edits) if trial else spaced_positions
        ):
            source[pos] = (
                rng.choice(["other", f"other {duplicate[pos]}", ""])
                if trial % 2
                else "other"
            )
        docs.append(
            (n, " ".join([*words(70, (n, "a")), *source, *words(trial, (n, "b"))]), "a")
        )
        docs.append(
            (
                1000 + n,
                " ".join([*words(30, (n, "c")), *duplicate, *words(30, (n, "d"))]),
                "a",
            )
        )
        sizes[1000 + n] = size
    removed = {
        row.doc_id: spans_to_positions(row.spans)
        for row in dedup_substrings(create_docs_df(spark, docs)).collect()
    }
    assert {
        doc_id for doc_id, positions in removed.items() if positions
    } == sizes.keys()
    assert all(
        removed[doc_id] <= set(range(30, 30 + size)) for doc_id, size in sizes.items()
    )
    assert sum(map(len, removed.values())) > 0.98 * sum(sizes.values())


def test_matches_overlap_every_passage_found_by_all_pairs_alignment(spark, monkeypatch):
    monkeypatch.setattr(fuzzy_search, "BLOCK_ROWS", 8)
    # Mutate texts built from shared phrases so rare and frequent seeds mix and many pairs narrowly miss the threshold.
    rng, n, max_edits = random.Random(3), 20, 4
    phrases = [random_text(rng.randint(6, 26), ("phrase", i)) for i in range(16)]
    sampled_texts = (
        " ".join(rng.choices(phrases, [6, 6, *[1] * 14], k=3)) for _ in range(36)
    )
    docs = [mutate_text(text, 0.12, i).split() for i, text in enumerate(sampled_texts)]

    def has_fuzzy_match(window, source):
        starts, ends = (
            [pos for pos, word in enumerate(source) if word == boundary]
            for boundary in (window[0], window[-1])
        )
        interiors = (
            source[start + 1 : end]
            for start, end in product(starts, ends)
            if start < end
        )
        return any(
            edit_distance(window[1:-1], interior) <= max_edits for interior in interiors
        )

    passages = [
        (doc_id, set(range(start, start + n)))
        for doc_id, doc in enumerate(docs)
        for start in range(len(doc) - n + 1)
        if any(
            has_fuzzy_match(doc[start : start + n], source) for source in docs[:doc_id]
        )
    ]
    docs_df = create_docs_df(
        spark, [(doc_id, " ".join(doc), "a") for doc_id, doc in enumerate(docs)]
    )
    matches = find_repeated_passages(docs_df, min_words=n).collect()
    assert 10 < len({doc_id for doc_id, _ in passages}) < 30
    for doc_id, window in passages:
        assert window & spans_to_positions(
            (row.start, row.end) for row in matches if row.doc_id == doc_id
        )
    for row in matches:
        duplicate, source = (
            docs[row.doc_id][row.start : row.end],
            docs[row.source_id][row.source_start : row.source_end],
        )
        assert row.source_id < row.doc_id and len(duplicate) >= n
        assert edit_distance(duplicate, source) <= row.edits <= len(duplicate) / 5


def test_query_removes_exact_duplicates_and_preserves_unique_documents(
    spark, corpus_dir
):
    docs = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    long_repeats = find_repeated_positions(docs, 50)
    short_repeats = find_repeated_positions(docs, 6)
    removed = {
        row.doc_id: spans_to_positions(row.spans)
        for row in queries.substring_dedup(spark, corpus_dir).collect()
    }
    assert removed.keys() == long_repeats.keys() and any(long_repeats.values())
    for doc_id, positions in removed.items():
        assert all(
            any(abs(missed - pos) < SEED_WINDOW for pos in positions)
            for missed in long_repeats[doc_id] - positions
        )
        assert not positions or len(short_repeats[doc_id]) >= 25


def test_empty_table(no_docs):
    assert dedup_substrings(no_docs).isEmpty()


def test_shuffles_larger_than_input_run_in_multiple_passes_with_same_results(
    spark, monkeypatch
):
    monkeypatch.setattr(fuzzy_search, "BLOCK_ROWS", 8)
    # Synthetic texts: twelve mutated copies of one passage, each followed by unique words.
    passage = random_text(70, "shared")
    limits = fuzzy_search.PassageLimits(50, 20)
    docs = [
        (n, f"{mutate_text(passage, 0.05, n)} {random_text(900, ('own', n))}")
        for n in range(12)
    ]
    texts_df = spark.createDataFrame(docs, "doc_id bigint, text string")
    spans_type = "array<struct<start: bigint, end: bigint>>"
    covered_df = spark.createDataFrame(
        [], f"doc_id bigint, spans {spans_type}, exact {spans_type}"
    )

    def run_search():
        shared_seeds_df = fuzzy_search.find_shared_seeds(texts_df, covered_df, limits)
        return shared_seeds_df, fuzzy_search.passages_at_frequent_seeds(
            texts_df, shared_seeds_df, limits
        )

    def collect_row_counts(df):
        return Counter(df.drop("sources").collect())

    single_pass_results = run_search()
    monkeypatch.setattr(fuzzy_search, "MIN_PASS_BYTES", 1)
    for expected_df, actual_df in zip(single_pass_results, run_search(), strict=True):
        assert len({file.rpartition("/")[0] for file in actual_df.inputFiles()}) > 1
        assert (
            collect_row_counts(actual_df)
            == collect_row_counts(expected_df)
            != Counter()
        )
