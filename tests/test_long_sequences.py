"""Tests for sequences too long for one row or task: tiling from input file to CIGAR, and block-wise chaining."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from strandline.operators import chain_blocks, chaining, seeds
from strandline.operators.chaining import (
    split_at_gaps,
    extract_chains,
    score_anchors,
    summarize_chains,
)
from strandline.operators.index import build_index
from strandline.operators.tiles import cut_tiles, concat_bases_sql, to_sequence_metadata
from strandline.plans import mapping
from strandline.plans.self_mapping import find_read_overlaps
from strandline.settings import MappingOptions
from strandline.sources.index_store import read_index
from strandline.sources.sequences import read_fasta
from tests import brute_force
from tests.brute_force import reverse_complement
from tests.helpers import (
    READS_SCHEMA,
    TARGETS_SCHEMA,
    assert_same_rows,
    mutate_sequence,
    random_dna,
    collect_rows,
)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(mapping, "LONG_READ_BASES", 500)
    monkeypatch.setattr(chaining, "MAX_RUN_ANCHORS", 150)
    monkeypatch.setattr(chain_blocks, "BLOCK_ANCHORS", 64)


def format_wrapped_fasta(name, seq):
    return f">{name}\n" + "".join(
        f"{seq[start : start + 70]}\n" for start in range(0, len(seq), 70)
    )


def test_variable_length_tiles_yield_same_seeds_as_full_sequence(spark, monkeypatch):
    monkeypatch.setattr(seeds, "SEEDING_TILE_BASES", 100)
    sequences = [
        random_dna(1000, 1) + "é" + "A" * 90 + random_dna(309, 2),
        random_dna(24, 3),
        "",
        None,
    ]
    tiles = cut_tiles(
        cut_tiles(
            spark.createDataFrame(
                [(n, "r", seq) for n, seq in enumerate(sequences)], READS_SCHEMA
            ),
            250,
        ),
        7,
    )
    assert sorted(
        to_sequence_metadata(tiles).select("read_id", "seq_len").collect()
    ) == [(0, 1400), (1, 24), (2, 0), (3, 0)]
    concatenated = tiles.groupBy("read_id").agg(F.expr(concat_bases_sql()))
    assert sorted(concatenated.collect()) == [
        (n, seq or "") for n, seq in enumerate(sequences)
    ]
    expected = [
        (n, *seed) for n, seq in enumerate(sequences) for seed in brute_force.seeds(seq)
    ]
    assert sorted(seeds.extract_minimizers(tiles, ["read_id"]).collect()) == expected


@pytest.mark.usefixtures("small_blocks", "like_a_cluster")
@pytest.mark.parametrize("lookback", [50, 3])
def test_contiguous_anchor_run_is_chained_in_parallel_with_same_result(spark, lookback):
    rng = random.Random(lookback)
    options = MappingOptions(max_gap=100, lookback=lookback)
    # Chains on competing diagonals cross, merge and end, so multiple scores and chain assignments propagate between blocks.
    steps = [
        *rng.choices([0, 1, 7, 20], [6, 6, 20, 6], k=1500),
        999,
        *[9] * 200,
        999,
        *[9] * 20,
    ]
    positions = {
        (x, x + rng.choice([0, 0, 0, 1, 30, 300, 300, x // 900 * 700]))
        for x in accumulate(steps)
    }
    anchors = spark.createDataFrame(
        [
            (1, 2, rev, x + rev * 2**32, y, y)
            for x, y in positions
            for rev in (False, True)
            if not rev or x % 3
        ],
        "read_id bigint, target_id bigint, rev boolean, x bigint, y bigint, seed_no int",
    )
    split_anchors = split_at_gaps(anchors, options.max_gap)
    runs = sorted(
        split_anchors.filter("NOT rev")
        .select("offset", "in_blocks")
        .distinct()
        .collect()
    )
    assert [run.in_blocks for run in runs] == [True, True, False]

    scored = collect_rows(
        score_anchors(split_anchors, 15, options)
        .withColumn("task", F.spark_partition_id())
        .orderBy("rev", "i")
    )
    forward = [row for row in scored if not row["rev"]]
    scores, predecessors = brute_force.scores(
        tuple(sorted(positions)), 15, options.max_gap, lookback
    )
    assert [(row["f"], row["pred"]) for row in forward] == list(
        zip(scores, predecessors, strict=True)
    )
    assert len({row["task"] for row in forward[:1000]}) > 4
    assert_same_rows(
        extract_chains(split_anchors, 15, options), extract_chains(anchors, 15, options)
    )
    summaries = (
        summarize_chains(df, 15, options, with_pieces=True)
        for df in (split_anchors, anchors)
    )
    assert_same_rows(
        *(df.withColumn("pieces", F.to_json("pieces")) for df in summaries)
    )


@pytest.mark.usefixtures("small_blocks")
def test_true_match_converges_in_few_passes_and_preserves_metrics(spark, caplog):
    genome = random_dna(20_000, "genome")
    targets = [{"target_id": 1, "name": "t", "shard_id": 4, "seq": genome}]
    reads = [
        {"read_id": n, "name": "r", "seq": seq}
        for n, seq in enumerate([mutate_sequence(genome, 0.02, 1), genome[:300]])
    ]
    mapper = mapping.Mapper(build_index(spark.createDataFrame(targets, TARGETS_SCHEMA)))
    with caplog.at_level("INFO", chain_blocks.log.name):
        candidates, metrics = mapper.candidates_with_figures(
            spark.createDataFrame(reads, READS_SCHEMA)
        )
    [(n_passes,)] = [
        record.args for record in caplog.records if record.name == chain_blocks.log.name
    ]
    n_anchors = sum(map(len, brute_force.group_anchors(reads, targets).values()))
    assert n_passes <= 4 < n_anchors / chain_blocks.BLOCK_ANCHORS / 8
    assert_same_rows(
        mapper.ranked(candidates).select(*mapping.HIT_COLUMNS),
        brute_force.map_reads(reads, targets),
    )
    assert metrics.drop("worker").collect() == [(4, n_anchors, 2)]


@pytest.mark.usefixtures("small_blocks")
def test_self_mapping_chains_long_overlaps_in_blocks(spark, caplog):
    genome = random_dna(4000, "genome")
    reads = [
        {"read_id": n, "name": "r", "seq": seq}
        for n, seq in enumerate([genome[:3000], mutate_sequence(genome, 0.01, 1)])
    ]
    with caplog.at_level("INFO", chain_blocks.log.name):
        overlaps = find_read_overlaps(spark.createDataFrame(reads, READS_SCHEMA))
    assert "settled" in caplog.text
    expected = brute_force.candidates(reads[:1], [{**reads[1], "target_id": 1}])
    assert_same_rows(overlaps.drop("read_a", "read_b"), expected)
