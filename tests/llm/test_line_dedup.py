from collections import Counter, defaultdict

from pyspark.sql import functions as F

from strandline.llm import queries
from strandline.llm.line_dedup import (
    MIN_SITES,
    dedup_lines,
    strip_boilerplate,
    find_boilerplate_lines,
)
from tests.llm.samples import create_docs_df, bag, read_table_rows

COLUMNS = ("doc_id", "text", "n_lines", "n_removed")


def brute_force(docs, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, site in docs:
        for line in (text or "").split("\n"):
            sites_by_line[line.encode().strip()] |= {site} - {None}
    rows = Counter()
    for doc_id, text, _ in docs:
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            line
            for line in lines
            if not (key := line.encode().strip()) or len(sites_by_line[key]) < min_sites
        ]
        rows[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return rows


def test_removes_only_lines_meeting_site_threshold(spark, odd_rows, like_a_cluster):
    docs = [
        *(
            (n, f"Home\n\nown {n}\n  Légal \r\nlocal {n % 3}\nHome", f"site{n % 3}")
            for n in range(30)
        ),
        (40, "two sites\nHome", None),
        (41, "two sites", "site0"),
        (None, "two sites\nLégal", "site1"),
        *[(42, "Home", "site1")] * 2,
        (43, "Home\nbody\n" * 20_000, "site1"),
        *odd_rows,
    ]
    expected = brute_force(docs, 3)
    assert (0, "\nown 0\nlocal 0", 6, 3) in expected and (
        40,
        "two sites",
        2,
        1,
    ) in expected
    assert (
        bag(dedup_lines(create_docs_df(spark, docs), min_sites=3), *COLUMNS) == expected
    )


def test_query_matches_brute_force(spark, corpus_dir):
    expected = brute_force(
        read_table_rows(corpus_dir, "documents", "doc_id", "text", "source"), MIN_SITES
    )
    assert any(row[-1] for row in expected)
    assert bag(queries.line_dedup(spark, corpus_dir)) == expected


def test_uses_exact_counts_when_sketch_estimates_are_near_threshold(spark):
    site_counts = [100, *range(2990, 3010), 9000]
    lines = spark.createDataFrame(
        [(n,) for n in site_counts], "line bigint"
    ).selectExpr(
        "struct(1L AS doc_id) AS doc",
        "line",
        "explode(sequence(line * 10000 + 1, line * 10000 + line)) AS site",
    )
    assert sorted(
        row.line for row in find_boilerplate_lines(lines, 3000).collect()
    ) == [n for n in site_counts if n >= 3000]


def test_keep_first_preserves_first_document_and_drops_emptied_documents(spark):
    rows = [
        (1, "menu\nfirst", "a"),
        (2, "menu\nsecond", "b"),
        (3, "menu\n \nmenu", "c"),
        (4, None, "d"),
        (5, "", "d"),
    ]
    docs = create_docs_df(spark, rows).withColumn("n_chars", F.lit(99).cast("bigint"))
    cleaned = strip_boilerplate(docs, min_sites=3, keep_first=True)
    assert cleaned.dtypes == docs.dtypes
    assert set(bag(cleaned, "doc_id", "text", "n_chars")) == {
        (1, "menu\nfirst", 99),
        (2, "second", 6),
        (4, None, 99),
        (5, "", 99),
    }


def test_empty_table(no_docs):
    assert dedup_lines(no_docs).isEmpty()
