import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from strandline.llm import sieve
from strandline.llm.words import (
    PLAIN_WORD_CLASSES,
    PLAIN_WORD_PATTERN,
    TARGET_BATCH_BYTES,
    SPACED_WORD_CLASSES,
    SPACED_WORD_PATTERN,
    TokenizedTexts,
    mix64,
    flag_duplicates,
    rebatch_by_bytes,
)

TEXTS = st.lists(st.none() | st.text("aaaaAbé😀.\x00 \n", max_size=40), max_size=6)


def assert_one_to_one(hashes, values):
    assert (
        len(set(hashes.tolist()))
        == len(set(values))
        == len(set(zip(hashes.tolist(), values, strict=True)))
    )


@given(
    TEXTS,
    st.sampled_from(
        [
            (SPACED_WORD_CLASSES, SPACED_WORD_PATTERN),
            (PLAIN_WORD_CLASSES, PLAIN_WORD_PATTERN),
        ]
    ),
)
def test_tokens_match_regex_and_hash_consistently(texts, tokenizer_config):
    classes, pattern = tokenizer_config
    tokenized = TokenizedTexts(
        pa.array(["skipped", *texts], pa.string())[1:], classes, lower=True
    )
    expected = [re.findall(pattern, (text or "").lower()) for text in texts]
    assert tokenized.counts.tolist() == [len(words) for words in expected]
    assert_one_to_one(tokenized.hashes, [word for words in expected for word in words])


@given(TEXTS, st.integers(1, 4))
def test_shingles_respect_text_boundaries_and_short_text_yields_one_shingle(texts, n):
    words_per_text = [re.findall(SPACED_WORD_PATTERN, text or "") for text in texts]
    expected = [
        tuple(words[i : i + n])
        for words in words_per_text
        if words
        for i in range(max(len(words) - n + 1, 1))
    ]
    assert_one_to_one(
        TokenizedTexts(pa.array(texts, pa.string())).shingles(n)[1], expected
    )


@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 2))))
def test_flags_duplicates_within_groups(pairs):
    values, groups = np.array(pairs, np.int64).reshape(-1, 2).T
    seen_before, has_duplicate = flag_duplicates(mix64(values), groups)
    assert seen_before.tolist() == [pair in pairs[:i] for i, pair in enumerate(pairs)]
    assert has_duplicate.tolist() == [pairs.count(pair) > 1 for pair in pairs]


def test_rebatching_preserves_rows_and_order():
    texts = [
        "a" * (TARGET_BATCH_BYTES // 3),
        None,
        "b" * (3 * TARGET_BATCH_BYTES),
        "",
        *["c" * 1000] * 1500,
    ]
    batches = list(rebatch_by_bytes([pa.record_batch({"text": texts})]))
    assert len(batches) > 3
    assert pa.concat_batches(batches)["text"].to_pylist() == texts


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, monkeypatch):
    members = mix64(np.arange(5000))
    non_members = mix64(np.arange(5000, 105_000))
    hashes_df = spark.createDataFrame(pa.table({"hash": members.view(np.int64)}))
    bloom_filter = sieve.build_bloom_filter(hashes_df)
    assert len(sieve.probe_bloom_filter(bloom_filter, members)) == len(members)
    assert len(sieve.probe_bloom_filter(bloom_filter, non_members)) < 100
    monkeypatch.setattr(sieve, "MAX_CELLS", 4)
    assert len(
        sieve.probe_bloom_filter(sieve.build_bloom_filter(hashes_df), members)
    ) == len(members)
