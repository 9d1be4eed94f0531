import re
from collections import Counter, defaultdict
from hashlib import sha256

from strandline.llm import queries
from strandline.llm.decontamination import decontaminate, find_contamination
from tests.llm.samples import create_docs_df, bag, random_text, read_table_rows, words

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force(docs, items):
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    ngram_index = defaultdict(set)
    for item_id, text in items:
        item_tokens = tokenize(text)
        for start in range(max(len(item_tokens) - 12, 1) if item_tokens else 0):
            ngram_index[tuple(item_tokens[start : start + 13])].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text, *_ in docs:
        tokens = tokenize(text)
        hits = set()
        matched_ids = set()
        for n in ngram_sizes:
            for start in range(len(tokens) - n + 1):
                if item_ids := ngram_index.get(tuple(tokens[start : start + n])):
                    hits.update(range(start, start + n))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(tokens), len(hits), tuple(sorted(matched_ids)), bool(
            hits
        ) and 20 * len(hits) >= len(tokens)


def test_hits_match_brute_force_on_edge_cases(spark, odd_rows, like_a_cluster):
    question = random_text(30, "question")
    items = [
        (1, question),
        (1, question),
        (20, question + " and more"),
        (3, "Two, words"),
        (4, "ONE"),
        (5, None),
        (6, " ?! "),
        (None, random_text(13, "anonymous")),
        (7, "la " * 20),
        (8, random_text(7, "seven")),
        (9, "K İ"),
    ]
    docs = [
        (1, f"{random_text(50, 1)} {question}", "a"),
        (2, question.replace("a", "A").replace(" ", " -\n"), "a"),
        (3, " ".join(question.split()[5:17]), "a"),
        (4, f"{random_text(247, 4)} {random_text(13, 'anonymous')}", "a"),
        (5, f"{random_text(248, 5)} {random_text(13, 'anonymous')}", "a"),
        (6, "two words; two. words two", "a"),
        (7, "la " * 12 + "di " + "la " * 40, "a"),
        (8, f"{random_text(7, 'seven')} {random_text(6, 'seven')}", "a"),
        (9, "k i", "a"),
        *odd_rows,
    ]
    rows = find_contamination(
        create_docs_df(spark, docs), spark.createDataFrame(items, ITEMS_SCHEMA)
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in rows
    )
    assert actual == Counter(brute_force(docs, items))
    assert {row.doc_id: row.spans for row in rows}[1] == [(50, 80)]


def test_handles_skew_from_shared_preamble(spark, like_a_cluster):
    preamble = random_text(200, "preamble")
    hint = random_text(20, "hint")
    items = [
        (n, f"{preamble} {hint * (n % 2)} {random_text(15, ('item', n))}")
        for n in range(300)
    ]
    leaks = [preamble, preamble, hint, "", "", random_text(15, ("item", 8))]
    docs = [(n, f"{random_text(30, n)} {leaks[n % 6]}", "a") for n in range(120)]
    rows = find_contamination(
        create_docs_df(spark, docs), spark.createDataFrame(items, ITEMS_SCHEMA)
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in rows
    )
    assert actual == Counter(brute_force(docs, items))
    assert {len(row.item_ids) for row in rows} == {0, 1, 150, 300}


def test_query_matches_brute_force(spark, corpus_dir):
    expected = Counter(
        (
            doc_id,
            n_words,
            n_hit,
            len(items),
            sha256(",".join(sorted(map(str, items))).encode()).hexdigest(),
            flagged,
        )
        for doc_id, n_words, n_hit, items, flagged in brute_force(
            read_table_rows(corpus_dir, "documents", "doc_id", "text"),
            read_table_rows(corpus_dir, "benchmark", "item_id", "text"),
        )
    )
    assert any(row[-1] for row in expected)
    assert bag(queries.decontamination(spark, corpus_dir)) == expected


def test_lower_containment_threshold_removes_docs_with_any_single_word_substituted(
    spark,
):
    item = words(13, "item")
    docs_df = create_docs_df(
        spark,
        [(n, " ".join([*item[:n], "other", *item[n + 1 :]]), "a") for n in range(13)]
        + [(13, random_text(13, 0), "a")],
    )
    clean_df = decontaminate(
        docs_df,
        spark.createDataFrame([(1, " ".join(item))], ITEMS_SCHEMA),
        containment_percent=40,
    )
    assert bag(clean_df) == bag(docs_df.filter("doc_id = 13"))


def test_empty_tables(spark, no_docs):
    docs_df = create_docs_df(spark, [(1, "some words", "a")])
    assert bag(decontaminate(docs_df, spark.createDataFrame([], ITEMS_SCHEMA))) == bag(
        docs_df
    )
    assert find_contamination(
        no_docs, spark.createDataFrame([(1, "some words")], ITEMS_SCHEMA)
    ).isEmpty()
