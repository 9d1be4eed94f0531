"""License classifier: one-vs-rest sparse logistic regression over the n-grams of license notice templates."""

import random
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np

from strandline.kernels.batches import find_run_starts

UNKNOWN_LICENSE = "unknown"
PROPRIETARY_LICENSE = "proprietary"

# Common license notices and the opening lines of short licenses, keyed by license family.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Distributed under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Use of this source code is governed by a BSD-style license.",
        "Licensed under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        "Licensed under the ISC License.",
        "SPDX-License-Identifier: ISC",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License.",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL",
    ),
    "LGPL": (
        "This work is licensed under the GNU Lesser General Public License.",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL",
    ),
    "AGPL": (
        "This work is licensed under the GNU Affero General Public License.",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        "Licensed under the Mozilla Public License.",
        "SPDX-License-Identifier: MPL",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain under CC0 1.0.",
    ),
    PROPRIETARY_LICENSE: (
        "All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
}

# Sentences that share vocabulary with a notice but grant no license, or that name an unrecognized license.
HARD_NEGATIVES = (
    "She studied at MIT and later lost her driving license.",
    "The Apache server is now at version 2.0.",
    "Admission is free of charge to the general public.",
    "All seats are reserved, and all visitors have equal rights.",
    "The prisoner was released under the terms of the treaty.",
    "The restaurant is licensed under the terms of the local act.",
    "This work is licensed under the Example License, Version 2.0.",
    "Released under the Example Public License.",
    "SPDX-License-Identifier: Example",
    "Creative Commons and the Free Software Foundation published a report.",
)

# Words that carry no license signal, either as unigrams or paired with each other. Numbers are treated the same way.
STOP_WORDS = frozenset(
    "a all and any are as by for in into is of or the this to with".split()
)

VARIANTS_PER_TEMPLATE = 60
TRAINING_STEPS = 600
L1_PENALTY = 2e-4


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated log-odds model with one row of per-feature `weights` and one bias for each of `families`.

    Families are scored independently, so a paragraph can match several. The first is the unknown class (no match).
    """

    families: list[str]
    weights: np.ndarray
    biases: np.ndarray


class Vocabulary:
    """Maps template unigrams and bigrams to feature indices. The model ignores all other n-grams."""

    def __init__(self, templates: Mapping[str, Sequence[str]]):
        self.templates = [
            (family, split_words(text))
            for family, texts in templates.items()
            for text in texts
        ]
        self.words = sorted(
            {
                word
                for _, words in self.templates
                for word in words
                if _is_informative(word)
            }
        )
        bigrams = {
            pair
            for _, words in self.templates
            for pair in pairwise(words)
            if any(map(_is_informative, pair))
        }
        self.features = {
            ngram: index
            for index, ngram in enumerate(
                [*self.words, *sorted(map(" ".join, bigrams))]
            )
        }

    def encode(self, words: Sequence[str]) -> list[int]:
        ngrams = {*words, *map(" ".join, pairwise(words))}
        return sorted(
            self.features[ngram] for ngram in ngrams if ngram in self.features
        )

    def encode_pairs(self, words: Sequence[str]) -> list[int]:
        return [feature for feature in self.encode(words) if feature >= len(self.words)]


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def fit_license_model(
    vocabulary: Vocabulary, background: Iterable[Sequence[int]], seed: int = 0
) -> LicenseModel:
    """Train on augmented templates, with hard negatives and `background` (features of ordinary paragraphs) as unknown.

    A quarter of the examples is held out to calibrate the temperature and the bias of the unknown class.
    """
    rng = random.Random(seed)
    families = [
        UNKNOWN_LICENSE,
        *dict.fromkeys(family for family, _ in vocabulary.templates),
    ]
    examples = [
        *_generate_augmented_examples(vocabulary, rng),
        *(({UNKNOWN_LICENSE}, features) for features in background),
    ]
    rng.shuffle(examples)
    inputs = np.zeros((len(examples), len(vocabulary.features)), bool)
    for row, (_, features) in enumerate(examples):
        inputs[row, features] = True
    labels = np.array(
        [[family in label_set for family in families] for label_set, _ in examples],
        np.float32,
    )

    n_holdout = len(examples) // 4
    weights, biases = _fit_logistic_regression(inputs[n_holdout:], labels[n_holdout:])
    logits = inputs[:n_holdout] @ weights + biases
    unknown_mask = np.eye(len(families))[0]

    def log_loss(params: tuple[float, float]) -> float:
        scale, bias_shift = params
        return np.logaddexp(
            0,
            (1 - 2 * labels[:n_holdout]) * (scale * logits + bias_shift * unknown_mask),
        ).mean()

    scale, bias_shift = min(
        product(np.geomspace(0.5, 2, 13), np.linspace(-2, 2, 17)), key=log_loss
    )
    return LicenseModel(
        families, scale * weights.T, scale * biases + bias_shift * unknown_mask
    )


def _is_informative(word: str) -> bool:
    return word not in STOP_WORDS and not word.isdigit()


def _generate_augmented_examples(
    vocabulary: Vocabulary, rng: random.Random
) -> Iterator[tuple[set[str], list[int]]]:
    """Yield (labels, features) training examples augmented with word dropout and random noise words.

    Positives are single or concatenated templates. Hard negatives and template fragments are labeled unknown.
    """

    def encode_with_noise(words: Sequence[str]) -> list[int]:
        noise_words = rng.choices(vocabulary.words, k=rng.choice((0, 1, 2, 8)))
        return vocabulary.encode(
            [*noise_words, "", *(word if rng.random() > 0.06 else "" for word in words)]
        )

    for _ in range(VARIANTS_PER_TEMPLATE):
        for family, words in vocabulary.templates:
            other_family, other_words = (
                rng.choice(vocabulary.templates) if rng.random() < 0.4 else (family, [])
            )
            yield {family, other_family}, encode_with_noise([*words, "", *other_words])
            if rng.random() < 0.3:
                yield {UNKNOWN_LICENSE}, encode_with_noise(
                    rng.sample(words, min(len(words) - 1, 3))
                )
        for text in HARD_NEGATIVES:
            yield {UNKNOWN_LICENSE}, encode_with_noise(split_words(text))


def _fit_logistic_regression(
    inputs: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize L1-regularized log loss with accelerated proximal gradient descent, which yields sparse weights."""
    design_matrix = np.column_stack([inputs, np.ones(len(inputs), bool)])
    # Order the nonzero entries both by example and by feature, so both matrix products become segmented sums.
    example_ids, feature_ids = np.nonzero(design_matrix)
    feature_order = np.argsort(feature_ids, kind="stable")
    active_ids, feature_starts = np.unique(
        feature_ids[feature_order], return_index=True
    )
    example_starts = find_run_starts(example_ids)
    example_ids = example_ids[feature_order]
    weights = lookahead = np.zeros(
        (targets.shape[1], design_matrix.shape[1]), np.float32
    )
    for step in range(TRAINING_STEPS):
        errors = (
            _sigmoid(
                np.add.reduceat(
                    lookahead.take(feature_ids, axis=1), example_starts, axis=1
                ).T
            )
            - targets
        )
        updated = lookahead.copy()
        updated[:, active_ids] -= np.add.reduceat(
            errors.T.take(example_ids, axis=1), feature_starts, axis=1
        ) / len(inputs)
        updated[:, :-1] -= np.clip(updated[:, :-1], -L1_PENALTY, L1_PENALTY)
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return weights[:, :-1].T, weights[:, -1]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
