import re
from collections import Counter

import pytest

from strandline.llm import queries
from strandline.llm.mixing import (
    BLOCK_WORDS,
    assign_cyclic_weights,
    apply_mix,
    plan_mix,
)
from strandline.llm.words import SPACED_WORD_PATTERN
from tests.llm.samples import create_docs_df, bag, random_text, read_table_rows


def count_words(text):
    return len(re.findall(SPACED_WORD_PATTERN, text or ""))


def expected_targets(docs):
    sizes = Counter()
    for _, text, source in set(docs):
        sizes[source] += count_words(text)
    weights = {
        source: n % 3 + 1
        for n, source in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped = {}
    while True:
        words_per_weight = (sizes.total() - sum(capped.values())) / sum(
            weights[name] for name in weights if name not in capped
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in weights.keys() - capped
            if words_per_weight * weights[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return {
                name: words_per_weight * weight for name, weight in weights.items()
            } | capped
        capped |= newly_capped


def assert_meets_targets(rows, docs):
    """Assert that the (source, size, target, taken) tuples in `rows` meet each source's word target."""
    assert {source: target for source, _, target, _ in rows} == pytest.approx(
        expected_targets(docs)
    )
    for source, target in expected_targets(docs).items():
        allocations = [
            (size, sampled_words)
            for name, size, _, sampled_words in rows
            if name == source
        ]
        assert (
            abs(sum(sampled_words for _, sampled_words in allocations) - target)
            <= 1.5 * BLOCK_WORDS
        )
        assert all(
            0 <= sampled_words <= 3 * size for size, sampled_words in allocations
        )
        epoch_counts = [
            sampled_words / size for size, sampled_words in allocations if size
        ] or [0]
        assert (
            max(epoch_counts) - min(epoch_counts) <= 1
            and sum(epochs % 1 != 0 for epochs in epoch_counts) <= 1
        )


def test_respects_epoch_cap_and_handles_edge_case_rows(spark, odd_rows, like_a_cluster):
    rows = [
        (n, random_text(20 + 7 * n, n), ["hot", "hot", "Z", "é"][n % 4])
        for n in range(120)
    ]
    rows += [(200, "", "wordless"), *odd_rows]
    docs = create_docs_df(spark, rows)
    mix = plan_mix(docs, assign_cyclic_weights(docs))
    planned = mix.documents.select("doc.source", "size", "target", "taken").collect()
    assert len(planned) == len(set(rows))
    assert_meets_targets(planned, rows)

    mixed = apply_mix(docs, mix)
    assert mixed.columns == [
        *docs.columns[:-1],
        "input_epoch",
        "epoch",
        "shard",
        "taken",
    ]
    mixed_rows = mixed.collect()
    assert all(
        row.taken == count_words(row.text) and row.size == "theirs"
        for row in mixed_rows
    )
    assert sum(row.taken for row in mixed_rows) == sum(row.taken for row in planned)
    assert all(
        any(
            row.doc_id == n and (text or "").startswith(row.text) for n, text, _ in rows
        )
        for row in mixed_rows
    )


def test_shard_quotas_match_sequential_sainte_lague_apportionment(spark):
    weights = {"a": 5.0, "b": 5.0, "c": 2.0, "d": 3.0}
    docs = create_docs_df(
        spark, [(n, random_text(30, n), "abcde"[n % 5]) for n in range(100)]
    )
    weights_df = spark.createDataFrame(
        [*weights.items(), ("absent", 9.0)], "source string, weight double"
    )
    mix = plan_mix(docs, weights_df, block_words=10, shard_blocks=16)

    block_counts, expected = Counter(), Counter()
    for block_index in range(300):
        next_source = max(
            weights, key=lambda source: weights[source] / (2 * block_counts[source] + 1)
        )
        block_counts[next_source] += 1
        expected[block_index // 16, next_source] += 1
    assert {
        (row.shard, row.source): row.n_blocks for row in mix.quotas.collect()
    } == expected

    segments = bag(mix.pieces, "shard", "slot", "start", "end", "doc.doc_id")
    words_per_slot = Counter()
    for shard, slot, start, end, _ in segments.elements():
        words_per_slot[shard, slot] += end - start
    assert words_per_slot == {divmod(block_index, 16): 10 for block_index in range(300)}
    repartitioned_mix = plan_mix(
        docs.repartition(7), weights_df, block_words=10, shard_blocks=16
    )
    assert (
        bag(repartitioned_mix.pieces, "shard", "slot", "start", "end", "doc.doc_id")
        == segments
    )


def test_query_meets_source_targets(spark, corpus_dir):
    docs = read_table_rows(corpus_dir, "documents", "doc_id", "text", "source")
    by_id = {row.doc_id: row for row in queries.source_mix(spark, corpus_dir).collect()}
    assert {doc_id: row.size for doc_id, row in by_id.items()} == {
        doc_id: count_words(text) for doc_id, text, _ in docs
    }
    assert_meets_targets(
        [
            (source, by_id[n].size, by_id[n].target, by_id[n].taken)
            for n, _, source in docs
        ],
        docs,
    )


def test_empty_table(no_docs):
    mix = plan_mix(no_docs, assign_cyclic_weights(no_docs))
    assert mix.documents.isEmpty() and apply_mix(no_docs, mix).isEmpty()
