import hashlib
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strandline.llm import queries
from strandline.llm.content_chunks import ChunkCache, UnitLayout, chunk_texts
from strandline.llm.fill_in_middle import (
    CHARACTER_PATTERN,
    LINE_END_PATTERN,
    InfillingConfig,
    fill_in_middle,
    restore_text,
)
from tests.llm.samples import create_docs_df, bag, random_text, read_table_rows


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force(
    doc_id,
    text,
    unit_pattern=r"[^\n]*\n|[^\n]+",
    percent=100,
    markers=("<P>", "<S>", "<M>"),
    seed=7,
):
    text = text or ""
    units = re.findall(unit_pattern, text)
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}")
    first_draw, second_draw, apply_draw, order_draw = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if (
        not text
        or any(marker in text for marker in markers)
        or apply_draw % 100 >= percent
    ):
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in (first_draw, second_draw))
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    p, s, m = markers
    form, context = (
        ("spm", s + suffix + p + prefix)
        if order_draw % 100 < 50
        else ("psm", p + prefix + s + suffix)
    )
    return doc_id, len(units), form, len(prefix), len(middle), context + m + middle


def lines(n, seed):
    return "".join(f"{random_text(line % 12, (seed, line))}😀\r\n" for line in range(n))


@pytest.fixture(scope="module")
def docs(odd_rows):
    texts = [
        "\n",
        "\n\n\n",
        "a\n",
        "a\nb",
        "<P",
        "x <M> y\n",
        "a<\nS>",
        "\n" * 5000,
        lines(9000, "long"),
    ]
    texts += [lines(n, n) + lines(60, "shared") + "tail" * (n % 2) for n in range(30)]
    return [*((n, text, "a") for n, text in enumerate(texts * 3)), *odd_rows]


def test_edge_case_texts_split_on_line_boundaries_and_round_trip(spark, docs):
    fim_df = fill_in_middle(create_docs_df(spark, docs))
    expected = Counter(brute_force(doc_id, text) for doc_id, text, _ in docs)
    assert bag(fim_df) == expected and {row[2] for row in expected} == {
        "plain",
        "psm",
        "spm",
    }
    restored_df = fim_df.select(
        "doc_id", restore_text(F.col("output"), F.col("form")).alias("text")
    )
    assert bag(restored_df) == Counter((doc_id, text or "") for doc_id, text, _ in docs)


def test_unit_percent_markers_and_seed_are_configurable(spark, docs):
    config = InfillingConfig(
        CHARACTER_PATTERN, percent=60, markers=("[|pre|]", "(suf.)", "«mid é»"), seed=3
    )
    fim_df = fill_in_middle(create_docs_df(spark, docs), config)
    assert bag(fim_df) == Counter(
        brute_force(*doc[:2], "(?s).", 60, config.markers, 3) for doc in docs
    )
    restored_df = fim_df.select(
        restore_text(F.col("output"), F.col("form"), config).alias("text")
    )
    assert bag(restored_df) == Counter((text or "",) for _, text, _ in docs)


def test_query_matches_brute_force(spark, corpus_dir):
    expected = Counter()
    for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text"):
        *metadata, output = brute_force(doc_id, text)
        expected[*metadata, sha256(output), sha256(text or "")] += 1
    assert bag(queries.infilling(spark, corpus_dir)) == expected


def test_shared_passage_reuses_cached_chunks_regardless_of_offset():
    passage = lines(2000, "passage")
    cache = ChunkCache(LINE_END_PATTERN)
    first_chunks, second_chunks = chunk_texts(
        pa.array(["é" + passage, lines(7, "other") + passage + "end"])
    )
    assert b"".join(first_chunks).decode() == "é" + passage and len(first_chunks) > 50
    for chunk in first_chunks + second_chunks:
        cache.summary(chunk)
    assert cache.n_reused >= len(first_chunks) - 3


@pytest.mark.parametrize("max_bytes", [0, 5000])
def test_cache_respects_size_limit_without_changing_split_offsets(max_bytes):
    text = lines(300, "memo") * 2
    cache = ChunkCache(LINE_END_PATTERN, max_bytes)
    [chunks] = chunk_texts(pa.array([text]))
    layout = UnitLayout([cache.summary(chunk) for chunk in chunks])
    assert sum(map(len, cache.summaries)) <= max_bytes and layout.n_units == 600
    assert [layout.offset_after(n) for n in range(1, 601)] == [
        match.end() for match in re.finditer("\n", text)
    ]


@pytest.mark.parametrize(
    "flaw",
    [
        {"percent": 101},
        *({"markers": markers.split(",")} for markers in ("a,a,b", "ab,bc,d", ",a,b")),
    ],
)
def test_rejects_invalid_config(flaw):
    with pytest.raises(ValueError):
        InfillingConfig(**flaw)


def test_empty_input_returns_no_rows(no_docs):
    assert fill_in_middle(no_docs).collect() == []
