"""Tests for run, hit and index reports, using small cases with hand-computed results."""

from datetime import timedelta

import pytest

from strandline.analysis.confidence import compute_mapq_calibration
from strandline.analysis.index_reports import compute_seed_spectrum
from strandline.operators.index import build_index_from_seeds
from tests.helpers import TARGETS_SCHEMA
from tests.odd_rows import NOON

PAF_LINE = "q\t100\t0\t61\t+\tt\t1000\t100\t165\t55\t65\t60\ttp:A:P\ts1:i:53"


def make_attempt(attempt_id, chunk_id, seconds=1, exit_code=0, shard_id=0):
    return (
        attempt_id,
        1,
        chunk_id,
        shard_id,
        "worker",
        NOON,
        NOON + timedelta(seconds=seconds),
        exit_code,
        "",
    )


def test_mapq_calibration_counts_labelled_primary_hits_at_or_above_each_cutoff(spark):
    rows = [
        (60, "P", 1),
        (60, "P", 1),
        (15, "P", 0),
        (10, "P", 1),
        (0, "P", 0),
        (0, "S", 0),
        (60, "P", None),
    ]
    schema = "hit_id bigint, mapq int, tp string, correct int"
    hits = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], schema)
    bands = compute_mapq_calibration(
        hits.drop("correct"), hits.select("hit_id", "correct"), band_width=10
    )
    assert sorted(bands.collect()) == [
        (0, 1, 1, 1.0, 0.4),
        (10, 2, 1, 0.8, 0.25),
        (60, 2, 0, 0.4, 0.0),
    ]


def test_seed_spectrum_reports_retention_and_cost_per_occurrence_threshold(spark):
    hashes = [1, 2, 3, 3, 4, 4, 4, 5, 5, 5]
    seeds = spark.createDataFrame(
        [(value, 0) for value in hashes], "hash bigint, shard_id bigint"
    )
    spectrum = sorted(
        compute_seed_spectrum(
            build_index_from_seeds(seeds, spark.createDataFrame([], TARGETS_SCHEMA))
        ).collect()
    )
    assert spectrum == [
        pytest.approx(row)
        for row in [(1, 2, 2, 0.2, 0.2), (2, 1, 2, 0.4, 0.6), (4, 2, 6, 1.0, 2.4)]
    ]
