"""Tests for streaming jobs with mid-batch interruptions, late and duplicate rows, and restarts."""

import gzip
from datetime import timedelta

import pytest

from strandline.operators.index import build_index
from strandline.queries.streams import stream_target_counts
from strandline.streaming.feeds import replay_as_stream, start_foreach_batch
from tests.helpers import collect_rows
from tests.odd_rows import NOON

BASE_HIT = {
    "query_id": 1,
    "qname": "q",
    "qlen": 99,
    "qstart": 0,
    "qend": 90,
    "strand": "+",
    "target_id": 1,
    "tname": "t",
}
BASE_HIT |= {
    "tlen": 99,
    "tstart": 0,
    "tend": 90,
    "matchlen": 80,
    "maplen": 90,
    "cm": 9,
    "shard_id": 0,
}
FIRST_HIT = {**BASE_HIT, "hit_id": 1, "s1": 50, "reported_at": NOON}
LATE_HIT = {
    **BASE_HIT,
    "hit_id": 2,
    "s1": 70,
    "shard_id": 1,
    "reported_at": NOON - timedelta(days=400),
}


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_replay_emits_each_row_exactly_once_across_micro_batches(
    spark, tmp_path, n_partitions
):
    batches = []
    stream = replay_as_stream(
        spark.range(100, numPartitions=n_partitions).filter("id < 20"),
        str(tmp_path / "feed"),
        3,
    )
    start_foreach_batch(
        stream, str(tmp_path), lambda batch, _: batches.append(batch.collect()), None
    ).awaitTermination()
    assert len(batches) == 3
    assert sorted(row.id for batch in batches for row in batch) == list(range(20))


def test_stream_target_counts_is_idempotent_on_restart(spark, tmp_path, test_data):
    def run_job():
        return collect_rows(
            stream_target_counts(
                spark, str(test_data / "sf0.001"), str(tmp_path)
            ).orderBy("report_day", "target_id")
        )

    initial_rows = run_job()
    initial_files = set(tmp_path.rglob("*.parquet"))
    assert initial_rows and run_job() == initial_rows
    assert set(tmp_path.rglob("*.parquet")) == initial_files
