import random
import textwrap
from itertools import pairwise
from math import exp

import numpy as np
import pytest

from strandline.llm import queries
from strandline.llm.license_model import TEMPLATES, Vocabulary, fit_license_model
from strandline.llm.license_scan import (
    classify_paragraphs,
    extract_paragraph_features,
    scan_licenses,
)
from tests.llm.samples import create_docs_df, bag, random_text, read_table_rows

# Held-out examples whose wording does not appear in the templates.
HELD_OUT = [
    ("Our code is released under the MIT license (see the file).", "MIT"),
    ('# Licensed under the Apache License, Version 2.0 (the "License");', "Apache"),
    (
        "You can modify it under the terms of the GNU General Public License, as published by the FSF.",
        "GPL",
    ),
    (
        "This library is licensed under the GNU Lesser General Public License v2.1",
        "LGPL",
    ),
    ("The server is licensed under the GNU Affero General Public License", "AGPL"),
    ("Photo licensed under CC BY-SA 3.0", "CC-BY-SA"),
    ("Slides licensed under CC BY-NC-SA 2.5", "CC-BY-NC"),
    ("Data licensed under CC BY 4.0, thanks", "CC-BY"),
    ("(c) 2020 SOMEONE. ALL!! RIGHTS!! RESERVED.!!", "proprietary"),
    ("Er kam mit dem Zug.", "unknown"),
    ("The general asked whether the public needs a license.", "unknown"),
    ("Licensed under the Frobnicate Community License.", "unknown"),
    ("Reserved tables and human rights for all", "unknown"),
]


def test_classifies_held_out_notices_and_edge_case_rows(spark, odd_rows):
    docs = [
        (n, f"{random_text(40, n)}\n\n{notice}\n{random_text(9, -n)}", "a")
        for n, (notice, _) in enumerate(HELD_OUT)
    ]
    two_notice_text = f"{random_text(30_000, 'both')} All rights reserved.\nReleased under the MIT License."
    results = scan_licenses(
        create_docs_df(
            spark,
            [
                *docs,
                (None, two_notice_text, "a"),
                (None, two_notice_text, "b"),
                *odd_rows,
            ],
        )
    ).collect()

    by_id = {row.doc_id: row for row in results}
    assert [by_id[n].license for n in range(len(docs))] == [
        family for _, family in HELD_OUT
    ]
    assert by_id[0].paragraph == 1
    assert [(row.families, row.n_notices) for row in results if row.n_notices > 1] == [
        ("MIT,proprietary", 2)
    ] * 2
    assert len(results) == len(docs) + 2 + len(odd_rows)
    assert by_id[9001].asDict() | {"doc_id": 9002} == by_id[9002].asDict()
    assert (by_id[9001].license, by_id[9001].probability, by_id[9001].families) == (
        "unknown",
        None,
        "",
    )


def test_handles_full_headers_wrapped_lines_dual_licenses_and_negation(spark):
    def format_comment(*paragraphs):
        return "\n#\n".join(
            textwrap.indent(textwrap.fill(paragraph, 50), "# ")
            for paragraph in paragraphs
        )

    def make_gnu_header(name):
        return format_comment(
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} "
            "as published by the Free Software Foundation, either version 3 of the License, or any later version.",
            f"This program is distributed in the hope that it will be useful. See the {name} for more details.",
        )

    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    mit = "Released under the MIT License."
    cases = [
        (
            format_comment("Copyright (c) 2020 Someone. All rights reserved.", bsd),
            "BSD",
            "BSD,proprietary",
        ),
        (f"All rights reserved. {bsd}", "BSD", "BSD,proprietary"),
        (make_gnu_header("GNU General Public License"), "GPL", "GPL"),
        (make_gnu_header("GNU Lesser General Public License"), "LGPL", "LGPL"),
        ("// SPDX-License-Identifier: ISC", "ISC", "ISC"),
        (f"{mit} Licensed under the Apache License, Version 2.0.", None, "Apache,MIT"),
        (
            "Dual licensed under the MIT License or the Apache License, Version 2.0",
            None,
            "Apache,MIT",
        ),
        (
            "This work is not licensed under the GNU General Public License.",
            "unknown",
            "",
        ),
        (
            "It isn't licensed under the GNU General\nPublic License but released under the MIT License.",
            "MIT",
            "MIT",
        ),
        (f"Intro\n\n{mit}\n\n{mit}", "MIT", "MIT"),
    ]
    results = sorted(
        scan_licenses(
            create_docs_df(spark, [(n, case[0], "a") for n, case in enumerate(cases)])
        ).collect()
    )
    assert [row.families for row in results] == [families for *_, families in cases]
    assert all(
        primary_license in (None, row.license)
        for row, (_, primary_license, _) in zip(results, cases, strict=True)
    )
    assert (results[-1].paragraph, results[-1].n_notices) == (1, 2)


def test_scores_match_reference(spark):
    vocabulary = Vocabulary(TEMPLATES)
    rng = random.Random(2)
    model = fit_license_model(vocabulary, [])
    expected = {}
    docs = []
    for n in range(200):
        words = [
            word
            for _, template_words in rng.choices(vocabulary.templates, k=2)
            for word in template_words
            if rng.random() < 0.8
        ]
        docs.append((n, ",\n".join(words).title(), "a"))
        ngrams = {
            *words,
            *(f"{left} {right}" for left, right in pairwise(words)),
        } & vocabulary.features.keys()
        for family, weights, bias in list(
            zip(model.families, model.weights, model.biases, strict=True)
        )[1:]:
            expected[n, family] = 1 / (
                1
                + exp(
                    -bias - sum(weights[vocabulary.features[ngram]] for ngram in ngrams)
                )
            )
    scored = classify_paragraphs(
        extract_paragraph_features(create_docs_df(spark, docs), vocabulary), model
    ).collect()
    assert {
        (row.doc.doc_id, row.family): row.probability for row in scored
    } == pytest.approx(expected, abs=0.003)


def test_query_matches_corpus_license_notices(spark, corpus_dir):
    family_by_keyword = {
        "mit license": "MIT",
        "apache": "Apache",
        "gnu": "GPL",
        "by-nc": "CC-BY-NC",
        "reserved": "proprietary",
    }
    expected = {
        (
            doc_id,
            ",".join(
                sorted(
                    family
                    for keyword, family in family_by_keyword.items()
                    if keyword in text.lower()
                )
            ),
        )
        for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text")
    }
    assert (
        set(bag(queries.license_scan(spark, corpus_dir), "doc_id", "families"))
        == expected
    )


def test_model_is_sparse_and_classifies_isolated_words_as_unknown():
    vocabulary = Vocabulary(TEMPLATES)
    model = fit_license_model(vocabulary, [])
    assert np.mean(model.weights == 0) > 0.7
    rng = random.Random(1)
    negative_samples = [
        vocabulary.encode(
            [rng.choice(vocabulary.words), "", rng.choice(vocabulary.words)]
        )
        for _ in range(300)
    ]
    assert (
        np.mean(
            [
                np.argmax(model.weights[:, features].sum(axis=1) + model.biases) == 0
                for features in negative_samples
            ]
        )
        > 0.95
    )


def test_empty_table(no_docs):
    assert scan_licenses(no_docs).isEmpty()
