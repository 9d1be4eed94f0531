"""Tests for Spark physical plans: shuffles, column pruning, and skew handling for hot seeds."""

import re
from types import SimpleNamespace

import pytest

from strandline.operators import seeds
from strandline.operators.index import build_index
from strandline.operators.ranking import best_hits
from strandline.plans import mapping
from strandline.plans.mapping import Mapper
from strandline.runtime import CHECKPOINT_DIR_KEY, get_shared_dir, with_default_conf
from strandline.sources.tables import load_table
from tests import brute_force
from tests.helpers import (
    READS_SCHEMA,
    TARGETS_SCHEMA,
    assert_same_rows,
    mutate_sequence,
    random_dna,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def index(spark):
    return build_index(
        spark.createDataFrame(
            [(1, "t", 0, random_dna(500, 1)), (2, "run", 0, "A" * 24)], TARGETS_SCHEMA
        )
    )


def test_chaining_shuffles_only_bases_seeds_and_anchors(
    spark, data_dir, index, plan_of
):
    plan = plan_of(Mapper(index).chains(load_table(spark, data_dir, "query_reads")))
    assert sorted(re.findall(r"Exchange hashpartitioning\((\w+)", plan)) == [
        "hash",
        "hash",
        "read_id",
        "read_id",
    ]
    assert "ReadSchema: struct<read_id:bigint,seq:string>" in plan


def test_long_contig_is_seeded_in_parallel_with_same_result(spark, monkeypatch):
    monkeypatch.setattr(seeds, "SEEDING_TILE_BASES", 100)
    genome = random_dna(2000, 1) + "é" + "A" * 90 + random_dna(1905, 2)
    targets = [{"target_id": 1, "name": "t", "shard_id": 0, "seq": genome}]
    read_seqs = [mutate_sequence(genome, 0.02, 1), genome[:99], ""]
    reads = [{"read_id": n, "name": "r", "seq": seq} for n, seq in enumerate(read_seqs)]
    targets_df = spark.createDataFrame(targets, TARGETS_SCHEMA)
    minimizers = (
        seeds.extract_minimizers(targets_df, ["target_id"])
        .selectExpr("pos", "hash", "rev", "spark_partition_id()")
        .collect()
    )
    assert sorted(row[:3] for row in minimizers) == sorted(brute_force.seeds(genome))
    assert len({row[3] for row in minimizers}) > 4
    hits = mapping.map_sequences(
        spark.createDataFrame(reads, READS_SCHEMA), build_index(targets_df)
    )
    assert_same_rows(hits, brute_force.map_reads(reads, targets))


@pytest.mark.parametrize("n_reads", [1, 3], ids=["alone", "beside short ones"])
def test_long_read_is_chained_in_segments_with_same_hits(spark, monkeypatch, n_reads):
    monkeypatch.setattr(mapping, "LONG_READ_BASES", 500)
    genome = random_dna(20_000, "genome")
    targets = [{"target_id": 1, "name": "t", "shard_id": 0, "seq": genome}]
    read_seqs = [
        genome[:400] + genome[4000:4400] + genome[12_000:12_400] + genome[-400:],
        genome[700:1200],
        None,
    ]
    reads = [
        {"read_id": n, "name": "r", "seq": seq}
        for n, seq in enumerate(read_seqs[:n_reads])
    ]
    reads_df = spark.createDataFrame(reads, READS_SCHEMA)
    index = build_index(spark.createDataFrame(targets, TARGETS_SCHEMA))
    assert (
        Mapper(index)
        .anchors(reads_df)
        .filter("NOT rev")
        .select("offset")
        .distinct()
        .count()
        == 3
    )
    assert_same_rows(
        mapping.map_sequences(reads_df, index), brute_force.map_reads(reads, targets)
    )


def test_default_conf_is_scoped_to_derived_dataframes_and_respects_session_conf(spark):
    unset_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    configured_key = "spark.sql.shuffle.partitions"
    original_conf = spark.conf.getAll
    df = with_default_conf(
        spark.range(10, numPartitions=1), {unset_key: 4, configured_key: 99}
    )
    first_rows_df = df.mapInArrow(
        lambda batches: (batch[:1] for batch in batches), df.schema
    )
    assert [row.id for row in first_rows_df.collect()] == [0, 4, 8]
    assert df.sparkSession.conf.get(configured_key) == original_conf[configured_key]
    assert spark.conf.getAll == original_conf and not spark.catalog.listTables(
        "global_temp", "strandline_*"
    )


def test_skew_join_splits_hot_seed_partition(spark, configure, index, plan_of):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    anchors = Mapper(index).anchors(
        spark.range(200).selectExpr("id AS read_id", "repeat('A', 114) AS seq")
    )
    assert anchors.toArrow().num_rows == 200 * 100 * 10
    assert "SortMergeJoin(skew=true)" in plan_of(anchors)


def test_best_hits_are_limited_before_the_shuffle(spark, data_dir, plan_of):
    plan = plan_of(
        best_hits(load_table(spark, data_dir, "chain_hits"), 3, ["query_id"])
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_shared_dir_must_be_configured_on_cluster():
    def make_fake_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        get_shared_dir(make_fake_session({CHECKPOINT_DIR_KEY: "hdfs:///scratch"}))
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(make_fake_session({}))
