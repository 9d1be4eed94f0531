"""Tests for the stored index: shuffle-free bucketed lookups, hot seeds, and incremental count updates."""

import re

import pytest

from strandline.analysis.index_reports import describe_shards
from strandline.operators.index import build_index, compute_count_deltas
from strandline.operators.skew import HotKeys
from strandline.plans import mapping
from strandline.plans.mapping import Mapper, map_sequences
from strandline.sources import index_store
from strandline.sources.index_store import read_index, write_index
from strandline.sources.tables import SCHEMAS
from tests import brute_force
from tests.helpers import (
    READS_SCHEMA,
    TARGETS_SCHEMA,
    assert_same_rows,
    mutate_sequence,
    random_dna,
)
from tests.odd_rows import NOON

REPEAT = random_dna(60, "repeat")
DATABASE = [
    {
        "target_id": 1,
        "name": "one",
        "shard_id": 0,
        "seq": random_dna(30_000, 1) + REPEAT * 60,
    },
    {
        "target_id": 2,
        "name": "two",
        "shard_id": 1,
        "seq": REPEAT * 50 + random_dna(900, 2),
    },
    {
        "target_id": 3,
        "name": "run",
        "shard_id": 2,
        "seq": random_dna(20_000, 3) + "A" * 1000,
    },
]
QUERIES = [
    {
        "read_id": 1,
        "name": "noisy",
        "seq": mutate_sequence(DATABASE[0]["seq"][:6000], 0.03, 1),
    },
    {"read_id": 2, "name": "repeat", "seq": REPEAT * 2 + DATABASE[1]["seq"][-900:]},
    {"read_id": 3, "name": "run", "seq": DATABASE[2]["seq"][-1400:-900]},
]


def make_change_df(spark, change_id, target_id, shard_id=None, seq=None):
    change = (
        change_id,
        target_id,
        "upsert" if seq else "delete",
        "new",
        shard_id,
        seq,
        NOON,
    )
    return spark.createDataFrame([change], SCHEMAS["target_changes"])


def find_shuffled_tables(plan):
    """Return the tables scanned below a hash-partitioning exchange in the physical plan."""
    tables, exchange_depths = [], []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        exchange_depths = [d for d in exchange_depths if d < depth] + [depth] * (
            "Exchange hashpartitioning" in line
        )
        if exchange_depths:
            tables += re.findall(r"FileScan parquet (\S*)\[", line)
    return tables


@pytest.fixture(scope="module")
def reads(spark):
    return spark.createDataFrame(QUERIES, READS_SCHEMA)


@pytest.fixture
def path(spark, tmp_path):
    write_index(
        spark.createDataFrame(DATABASE, TARGETS_SCHEMA),
        str(tmp_path / "an index"),
        n_buckets=3,
    )
    return str(tmp_path / "an index")


def test_large_read_set_shuffles_index_for_full_parallelism(
    spark, capsys, monkeypatch, reads, path
):
    monkeypatch.setattr(mapping, "MAX_READS_PER_DATABASE", 0.1)
    Mapper(read_index(spark, path)).anchors(reads).explain()
    assert find_shuffled_tables(capsys.readouterr().out)
    assert_same_rows(
        map_sequences(reads, read_index(spark, path)),
        brute_force.map_reads(QUERIES, DATABASE),
    )


def test_hot_read_seed_uses_separate_skew_join(
    spark, capsys, configure, monkeypatch, tmp_path
):
    monkeypatch.setattr(mapping, "HOT_SEEDS", HotKeys(min_rows=5000, share=0.25))
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    targets = [
        DATABASE[0],
        {"target_id": 2, "name": "short run", "shard_id": 0, "seq": "A" * 24},
    ]
    queries = [
        QUERIES[0],
        *({"read_id": n, "name": "r", "seq": "A" * 114} for n in range(10, 210)),
    ]
    write_index(
        spark.createDataFrame(targets, TARGETS_SCHEMA), str(tmp_path), n_buckets=3
    )
    anchors = Mapper(read_index(spark, str(tmp_path))).anchors(
        spark.createDataFrame(queries, READS_SCHEMA)
    )
    assert anchors.toArrow().num_rows == sum(
        map(len, brute_force.group_anchors(queries, targets).values())
    )
    anchors.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin(skew=true)" in plan and not any(
        "strandline" in table for table in find_shuffled_tables(plan)
    )


@pytest.mark.parametrize("n_bases", [10**8, 2 * 10**9, 10**11])
def test_buckets_are_small_enough_to_aggregate_in_memory(spark, n_bases):
    n_seeds = n_bases * 2 / 11
    assert n_seeds / index_store._choose_bucket_count(spark, n_bases) < 4_000_000


@pytest.mark.usefixtures("like_a_cluster")
def test_seeds_are_joined_to_counts_without_shuffle(spark, capsys, path):
    entries = read_index(spark, path).entries()
    entries.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_same_rows(
        entries, build_index(spark.createDataFrame(DATABASE, TARGETS_SCHEMA)).entries()
    )


def test_count_deltas_are_aggregated_per_bucket(spark, capsys):
    added, removed = (
        spark.range(*bounds).selectExpr("id AS hash") for bounds in ((0, 4), (2, 5))
    )
    deltas = compute_count_deltas(added, removed, n_buckets=31)
    deltas.explain()
    _, pre_shuffle_plan = re.split(
        r"Exchange hashpartitioning\(hash#\w+, 31\)", capsys.readouterr().out
    )
    assert "Aggregate" not in pre_shuffle_plan and dict(deltas.collect()) == {
        0: 1,
        1: 1,
        4: -1,
    }


@pytest.mark.usefixtures("like_a_cluster")
def test_describe_shards_does_not_shuffle_by_seed_hash(spark, capsys, path):
    shard_stats = describe_shards(
        read_index(spark, path, [1]), spark.createDataFrame([(1,)], "shard_id bigint")
    )
    shard_stats.explain()
    assert not re.search(
        r"Exchange hashpartitioning\([^)]*hash#", capsys.readouterr().out
    )
    hashes = [seed_hash for _, seed_hash, _ in brute_force.seeds(DATABASE[1]["seq"])]
    assert shard_stats.select("n_seeds", "n_hashes").collect() == [
        (len(hashes), len(set(hashes)))
    ]
