from collections import Counter

import corpus_pipeline
from strandline.llm.corpus import SCHEMAS
from strandline.runtime import write_out
from tests.llm.samples import create_docs_df, random_text


def test_each_stage_drops_expected_documents_and_handles_edge_case_rows(
    spark, odd_rows, tmp_path
):
    question = random_text(20, "question")
    clean_rows = [
        (n, f"{random_text(80, n)}\nShare this page", f"site{n % 12}")
        for n in range(60)
    ]
    # Synthetic low-quality documents.
    low_quality_rows = [
        (100 + n, random_text(80, -n).upper().replace(" ", "!! "), "site0")
        for n in range(20)
    ]
    injected_rows = [
        (200, random_text(79, 7), "site1"),
        (201, f"{random_text(60, 'leak')} {question}", "site2"),
    ]
    labels = [
        (doc_id, int(doc_id not in range(100, 120)), 0)
        for doc_id, _, _ in [*clean_rows, *low_quality_rows[:15], *odd_rows]
    ]
    spark.createDataFrame(labels, SCHEMAS["labels"]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    spark.createDataFrame([(1, question)], SCHEMAS["benchmark"]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    docs = input_docs = create_docs_df(
        spark, [*clean_rows, *low_quality_rows, *injected_rows, *odd_rows]
    )
    dropped_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        ids_before, docs = Counter(row.doc_id for row in docs.collect()), write_out(
            stage(spark, docs, str(tmp_path))
        )
        assert docs.dtypes == input_docs.dtypes
        dropped_ids_by_stage[name] = set(
            ids_before - Counter(row.doc_id for row in docs.collect())
        )
    assert dropped_ids_by_stage == {
        "quality_classifier": set(range(100, 120)),
        "line_dedup": set(),
        "near_dedup": {200, 9008},
        "decontamination": {201},
    }
    assert docs.filter("text LIKE '%Share this page'").isEmpty()

    mixed = corpus_pipeline.mix_sources(spark, docs, str(tmp_path))
    assert {(row.epoch, row.input_epoch) for row in mixed.collect()} == {
        (epoch, "theirs") for epoch in range(3)
    }


def test_small_corpus_produces_expected_mix(spark, tmp_path):
    # Each retained document is one 128-word block. Sources have 1, 2 or 3 of them, matching their weights.
    sources = [f"site{n:02}" for n in range(12) for _ in range(n % 3 + 1)]
    texts = [random_text(128, n) for n in range(len(sources))]
    footer = random_text(60, "footer")
    question = random_text(20, "question")
    docs = [
        (n, texts[n] + f"\n{footer}" * (n != 1), source)
        for n, source in enumerate(sources)
    ]
    docs += [
        (100, docs[0][1], "site05"),
        (101, f"{random_text(127, 0)}\n{footer}", "site06"),
    ]
    docs += [(110 + n, texts[1], f"site{n:02}") for n in range(12)]
    docs += [(130, f"{random_text(60, 'leak')} {question}", "site02")]
    # Synthetic low-quality documents.
    docs += [
        (200 + n, random_text(80, -n - 1).upper().replace(" ", "!! "), "site00")
        for n in range(20)
    ]
    tables = {
        "documents": [
            (doc_id, text, "en", source, len(text)) for doc_id, text, source in docs
        ],
        "labels": [(doc_id, int(doc_id < 200), 0) for doc_id, _, _ in docs],
        "benchmark": [(1, question)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()) == [
        (n, texts[n], "en", source, len(texts[n]), 0, 0, 128)
        for n, source in enumerate(sources)
    ]


def test_empty_tables_produce_empty_mix_and_preserve_session_config(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert not corpus_pipeline.SMALL_BATCH_CONF.keys() & spark.conf.getAll.keys()
    assert mixed.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "epoch",
        "shard",
        "taken",
    ]
    assert mixed.isEmpty()
