"""All names, addresses and numbers in this module are synthetic test data."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from strandline.llm import queries
from strandline.llm.boosting import calibrate, fit_boosted_trees
from strandline.llm.corpus import load_table
from strandline.llm.pii import (
    find_pii,
    fit_pii_model,
    pseudonymize_pii,
    redact_pii,
    score_candidates,
)
from strandline.llm.pii_examples import generate_synthetic_examples
from tests.llm.samples import create_docs_df, bag, random_text, read_table_rows


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    doubled = [2 * digit - 9 * (digit > 4) for digit in extract_digits(value)[-2::-2]]
    return (sum(extract_digits(value)[::-2]) + sum(doubled)) % 10 == 0


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def corpus(spark, corpus_dir):
    return load_table(spark, corpus_dir, "documents")


@pytest.fixture(scope="module")
def model(corpus):
    return fit_pii_model(generate_synthetic_examples(corpus))


def test_base_spans_match_reference_patterns(spark, model):
    rng = random.Random(11)
    fragments = [
        *"@@...--  ++()_a0é😀\n",
        "b.c",
        "x@y.z",
        "255",
        "256",
        "0007",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+1 202",
    ]
    docs = [(n, "".join(rng.choices(fragments, k=n % 60)), "a") for n in range(2000)]
    expected = Counter(
        (doc_id, *span) for doc_id, text, _ in docs for span in find_base_spans(text)
    )
    assert (
        min(Counter(span[1] for span in expected)[kind] for kind in BASE_DETECTORS) > 20
    )
    assert (
        bag(
            find_pii(create_docs_df(spark, docs), model).filter("base"),
            "doc.doc_id",
            "kind",
            "start",
            "end",
        )
        == expected
    )


def test_redacts_based_on_format_and_context(spark, model):
    texts = [
        "Please call me on «0171 234567» after six.",
        "Reach us: «(202) 555-0143» or «jo.doe [at] example [dot] org» today",
        "They paid with «4539 1488 0343 6460» and left.",
        "Your tracking number: 4539148803436460 is on its way.",
        "The patient was born «14.03.1981» and lives at «221 Baker Street» now.",
        "The report appeared on 14.03.2021 and has 12 345 678 views.",
        "Send it to IBAN «DE89 3704 0044 0532 0130 00», says Dr. «Ada Quill», thanks.",
        "SSN «219-09-9999» was used for a login from «2001:db8::8a2e:370:7334» at 10:42:07 sharp.",
        "commit 908038b7daaf91e730d2f64001c52934d43d9336 sets pi to 3.1415926535897932 now",
        "see «+1 (826) 555-4081» «190.137.223.204» here",
        "it ran at «83.185.173.124» and wrote at «lee.25@mail4.example.com» once",
    ]
    docs = create_docs_df(
        spark, [(n, re.sub("[«»]", "", text), "a") for n, text in enumerate(texts)]
    )
    redacted = redact_pii(docs, find_pii(docs, model))
    assert redacted.columns == docs.columns
    assert bag(redacted, "text") == Counter(
        (re.sub("«.*?»", "[PII]", text),) for text in texts
    )


def test_pseudonyms_are_consistent_within_each_document(
    spark, model, odd_rows, no_docs
):
    expected_by_text = {
        "😀 a@b.cc told c@d.ee from 10.0.0.1, and c@d.ee": "😀 [EMAIL_1] told [EMAIL_2] from [IP_1], and [EMAIL_2]",
        "c@d.ee and root@10.0.0.1 again": "[EMAIL_1] and [EMAIL_2] again",
    }
    rows = [*((None, text, "a") for text in expected_by_text), *odd_rows]
    docs = create_docs_df(spark, rows)
    pseudonymized = pseudonymize_pii(docs, find_pii(docs, model))
    assert (
        pseudonymized.columns == docs.columns
        and pseudonymize_pii(no_docs, find_pii(no_docs, model)).isEmpty()
    )
    assert bag(pseudonymized, "doc_id", "text") == Counter(
        (doc_id, expected_by_text.get(text, text)) for doc_id, text, _ in rows
    )


def test_held_out_recall_precision_and_calibration(corpus, model):
    held_out = generate_synthetic_examples(corpus, max_docs=300, seed=1)
    true_spans = set(bag(held_out.selectExpr("doc_id", "inline(spans)")))
    predicted_spans = set(
        bag(find_pii(held_out, model), "doc.doc_id", "kind", "start", "end")
    )
    assert len(true_spans & predicted_spans) > 0.95 * len(true_spans) and len(
        true_spans & predicted_spans
    ) > 0.95 * len(predicted_spans)
    scored = bag(
        score_candidates(held_out, model),
        "doc.doc_id",
        "kind",
        "start",
        "end",
        "probability",
    )
    assert len(scored) > 2 * len(true_spans)
    for low, high in ((0, 0.1), (0.1, 0.9), (0.9, 1)):
        bin_samples = [
            (row[-1], row[:-1] in true_spans)
            for row in scored
            if low <= row[-1] <= high
        ]
        mean_probability, positive_rate = np.mean(bin_samples, axis=0)
        assert positive_rate == pytest.approx(mean_probability, abs=0.08)


def test_boosted_trees_learn_interaction_and_match_reference_traversal():
    rows = np.random.default_rng(1).integers(0, 20, (2000, 3))
    labels = (rows[:, 0] > 5) ^ (rows[:, 2] > 12)
    ensemble = fit_boosted_trees(
        rows[:1500], labels[:1500], np.ones(1500), n_trees=10, depth=3
    )

    def traverse_tree(row, features, thresholds, leaves, node=0):
        if node >= len(features):
            return leaves[node - len(features)]
        return traverse_tree(
            row,
            features,
            thresholds,
            leaves,
            2 * node + (2 if row[features[node]] > thresholds[node] else 1),
        )

    margins = [
        sum(traverse_tree(row, *tree) for tree in zip(*ensemble, strict=True))
        for row in rows[1500:]
    ]
    assert ensemble.margins(rows[1500:]) == pytest.approx(margins)
    assert np.array_equal(np.array(margins) > 0, labels[1500:])


def test_isotonic_calibration_pools_adjacent_violators():
    calibration = calibrate(
        np.array([1.0, 2, 3, 3, 4]),
        np.array([0, 1, 0, 0, 1]),
        np.array([1, 1, 2, 1, 5]),
    )
    assert calibration.probability(np.array([0, 1, 2, 3.5, 9])).tolist() == [
        0,
        0,
        0.25,
        0.25,
        1,
    ]


def test_finds_spans_per_document_in_edge_case_rows(spark, model, odd_rows):
    long_text = random_text(100_000, "long") + " 😀 a@b.cc"
    regex_backtracking_inputs = [
        "9" * 300_000,
        "x" * 300_000 + "@",
        "@a" * 100_000,
        "+1" + " " * 300_000,
    ]
    docs = [
        (1, long_text, None),
        *[(2, "c@d.ee", "a")] * 2,
        (2, "x 10.0.0.1", "a"),
        (None, "e@f.gg", "a"),
        *odd_rows,
    ]
    docs += [(3, text, "a") for text in regex_backtracking_inputs]
    assert bag(
        find_pii(create_docs_df(spark, docs), model),
        "doc.doc_id",
        "kind",
        "start",
        "end",
    ) == Counter(
        [
            (1, "email", len(long_text) - 6, len(long_text)),
            (2, "email", 0, 6),
            (2, "ip", 2, 10),
            (None, "email", 0, 6),
        ]
    )


def test_untrained_model_returns_only_base_spans(spark, no_docs):
    untrained = fit_pii_model(generate_synthetic_examples(no_docs))
    assert find_pii(no_docs, untrained).collect() == []
    assert bag(
        find_pii(create_docs_df(spark, [(1, "a@b.cc (202) 555-0143", "a")]), untrained),
        "kind",
    ) == {("email",): 1}


def test_query_preserves_base_spans_and_adds_none_to_clean_documents(spark, corpus_dir):
    texts = dict(read_table_rows(corpus_dir, "documents", "doc_id", "text"))
    rows = queries.pii_scan(spark, corpus_dir).collect()
    assert len(rows) == len(texts) and sum(row.n_added for row in rows) > 0
    for row in rows:
        spans = find_base_spans(texts[row.doc_id])
        labels = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in BASE_DETECTORS
        )
        assert row.base_sha256 == hashlib.sha256(",".join(labels).encode()).hexdigest()
        assert [label for label in row.spans.split(",") if label in labels] == labels
        assert not row.n_added or re.search(r"\b[0-9]{16}\b|\+1 ", texts[row.doc_id])
