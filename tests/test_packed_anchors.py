"""Tests for large read sets: anchors are shuffled as packed blocks, and seed join partitions are bounded in size."""

import re
from collections import Counter

import pyarrow as pa
import pytest

from strandline.operators import packing
from strandline.operators.index import build_index
from strandline.operators.skew import HotKeys
from strandline.plans import mapping
from strandline.plans.mapping import Mapper, map_sharded
from tests import brute_force
from tests.helpers import (
    READS_SCHEMA,
    TARGETS_SCHEMA,
    assert_same_rows,
    mutate_sequence,
    random_dna,
)

GENOME = random_dna(3000, "genome")
DATABASE = [
    {
        "target_id": n,
        "name": "t",
        "shard_id": n % 2,
        "seq": mutate_sequence(GENOME, 0.02, n),
    }
    for n in range(3)
]
QUERIES = [
    {"read_id": -5, "name": "r", "seq": GENOME[:400]},
    {
        "read_id": 1 << 62,
        "name": "r",
        "seq": brute_force.reverse_complement(GENOME[900:1300]),
    },
    {"read_id": 7, "name": "long", "seq": GENOME[1000:]},
    {"read_id": 8, "name": "none", "seq": None},
]


@pytest.fixture(scope="module")
def index(spark):
    return build_index(spark.createDataFrame(DATABASE, TARGETS_SCHEMA))


@pytest.fixture(scope="module")
def reads(spark):
    return spark.createDataFrame(QUERIES, READS_SCHEMA)


def test_packing_round_trips_in_bounded_batches_without_splitting_keys(monkeypatch):
    monkeypatch.setattr(packing, "STEP_ROWS", 500)
    keys = [None, -(1 << 63), (1 << 63) - 1, *range(97)]
    rows = [
        {"key": keys[n % 100], "flag": n % 3 == 0, "value": n if n % 7 else None}
        for n in range(5000)
    ]
    batch = pa.RecordBatch.from_pylist(rows)
    blocks = pa.Table.from_batches(packing._pack_batches([batch], "key", 2)).sort_by(
        "part"
    )
    chunks = [
        chunk.to_pylist()
        for chunk in packing._unpack_batches(
            blocks.to_batches(3), "key", 2, batch.schema
        )
    ]
    assert Counter(str(row) for chunk in chunks for row in chunk) == Counter(
        map(str, rows)
    )
    assert sum(len({row["key"] for row in chunk}) for chunk in chunks) == len(keys)
    assert max(map(len, chunks)) <= 1000 and blocks.nbytes < batch.nbytes / 3


@pytest.mark.parametrize(
    "long_read_bases", [1000, 5000], ids=["beside a long read", "alone"]
)
def test_packed_anchor_hits_match_brute_force(
    capsys, monkeypatch, index, reads, long_read_bases
):
    monkeypatch.setattr(mapping, "MIN_PACKED_BASES", 1)
    monkeypatch.setattr(mapping, "LONG_READ_BASES", long_read_bases)
    Mapper(index).chains(reads).explain()
    assert "Exchange hashpartitioning(part" in capsys.readouterr().out
    assert_same_rows(
        map_sharded(reads, index), brute_force.map_reads_per_shard(QUERIES, DATABASE)
    )


@pytest.mark.parametrize(
    "hot", [HotKeys(), HotKeys(min_rows=2, share=1.0)], ids=["no hot seed", "hot seeds"]
)
def test_seed_join_partitions_scale_with_base_count(
    capsys, monkeypatch, index, reads, hot
):
    expected = Mapper(index).anchors(reads)
    monkeypatch.setattr(mapping, "JOIN_TASK_BASES", 100)
    monkeypatch.setattr(mapping, "HOT_SEEDS", hot)
    anchors = Mapper(index).anchors(reads)
    anchors.explain()
    n_partitions = sum(len(row["seq"] or "") for row in DATABASE + QUERIES) // 100
    assert (
        len(
            re.findall(
                rf"hashpartitioning\(hash#\w+, {n_partitions}\)",
                capsys.readouterr().out,
            )
        )
        == 2
    )
    assert_same_rows(anchors, expected)


def test_anchors_are_counted_from_packed_blocks(capsys, monkeypatch, index, reads):
    monkeypatch.setattr(mapping, "MIN_PACKED_BASES", 1)
    monkeypatch.setattr(mapping, "LONG_READ_BASES", 1000)
    mapper = Mapper(index, per_shard=True)
    target_ids_by_key = {}
    for row in mapper.anchors(reads).collect():
        target_ids_by_key.setdefault((row.read_id, row.shard_id), []).append(
            row.target_id
        )
    counts = mapper.anchor_counts(reads)
    counts.explain()
    assert "Exchange hashpartitioning(part" in capsys.readouterr().out
    assert sorted(counts.collect()) == sorted(
        (*key, len(ids), len(set(ids))) for key, ids in target_ids_by_key.items()
    )
