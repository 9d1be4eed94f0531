"""Tests for large inputs: low shuffle and storage cost per seed, and bounded work per task."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from strandline.kernels.batches import slice_by_bytes
from strandline.operators import index, packing, ranking, records, seeds
from strandline.operators.index import build_index
from strandline.plans import mapping
from strandline.plans.mapping import Mapper
from strandline.sources import archive, index_store
from strandline.sources.index_store import read_index, write_index
from tests import brute_force
from tests.helpers import (
    READS_SCHEMA,
    TARGETS_SCHEMA,
    assert_same_rows,
    mutate_sequence,
    random_dna,
    substitute_base,
    read_part_files,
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
    {"read_id": n, "name": "r", "seq": GENOME[500 * n : 500 * n + 400]}
    for n in range(5)
]

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture(scope="module")
def targets(spark):
    return spark.createDataFrame(pa.Table.from_pylist(DATABASE), TARGETS_SCHEMA)


@pytest.fixture(scope="module")
def reads(spark):
    return spark.createDataFrame(pa.Table.from_pylist(QUERIES), READS_SCHEMA)


@pytest.fixture
def shuffles(capsys):
    """Return a function that lists the first partition key and partition count of each shuffle in a DataFrame's plan."""

    def get_shuffles(df):
        df.explain()
        matches = re.findall(
            r"Exchange hashpartitioning\((\w+)#.*?, (\d+)\)", capsys.readouterr().out
        )
        return [(key, int(n_partitions)) for key, n_partitions in matches]

    return get_shuffles


def test_seed_position_packing_round_trips_at_max_read_length(spark):
    n = seeds.MAX_PACKED_READ_BASES
    rows = [
        (-1, n, pos, 7, rev, seed_no)
        for pos in (0, n - 1)
        for rev in (False, True)
        for seed_no in (0, n - 1)
    ]
    df = spark.createDataFrame(
        rows, "read_id long, seq_len int, pos long, hash long, rev boolean, seed_no int"
    )
    assert_same_rows(seeds.unpack_seed_positions(seeds.pack_seed_positions(df)), df)


def test_target_name_join_does_not_shuffle_chains(
    monkeypatch, shuffles, targets, reads
):
    monkeypatch.setattr(mapping, "MIN_PACKED_BASES", 1)
    shuffle_keys = dict(shuffles(Mapper(build_index(targets)).candidates(reads)))
    assert "part" in shuffle_keys and "target_id" not in shuffle_keys


def test_hash_column_compresses_to_under_three_bytes_per_row(spark, tmp_path):
    write_index(
        spark.createDataFrame([(1, "t", 0, random_dna(100_000, 1))], TARGETS_SCHEMA),
        str(tmp_path),
        n_buckets=1,
    )
    [file] = tmp_path.glob("seeds/*/*/*.parquet")
    metadata = pq.read_metadata(file)
    hash_column = metadata.row_group(0).column(metadata.schema.names.index("hash"))
    assert hash_column.total_compressed_size < 3 * metadata.num_rows


def test_large_database_hashes_are_counted_from_packed_blocks(
    spark, monkeypatch, shuffles, targets
):
    with_homopolymer = targets.union(
        spark.createDataFrame([(9, "run", None, "A" * 30_000)], TARGETS_SCHEMA)
    )
    expected = build_index(with_homopolymer)
    monkeypatch.setattr(index, "MIN_PACKED_COUNT_BASES", 1)
    packed = build_index(with_homopolymer)
    assert dict(shuffles(packed.global_counts)).keys() == {"part"}
    assert_same_rows(packed.global_counts, expected.global_counts)
    assert_same_rows(packed.shard_counts, expected.shard_counts)


@pytest.fixture(scope="module")
def one_substitution(spark):
    """Return DataFrames for an extended hit with one segment to align, its read and its target."""
    spans = "0L AS {0}qstart, 400L AS {0}qend, 0L AS {0}tstart, 400L AS {0}tend"
    hits = spark.sql(
        f"""SELECT 1L AS read_id, 1L AS target_id, '+' AS strand, 400L AS qlen,
        {spans.format("")}, {spans.format("aln_")},
        array(struct(50L AS x, 350L AS x_end, 50L AS y, 350L AS y_end)) AS pieces"""
    )
    read = spark.createDataFrame(
        [(1, "r", substitute_base(GENOME[:400], 200))], READS_SCHEMA
    )
    return hits, read, spark.createDataFrame([(1, "t", 0, GENOME)], TARGETS_SCHEMA)


def test_file_restore_partitions_scale_with_line_count(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(archive, "LINES_PER_PART", 2)
    lines = spark.range(130).selectExpr(
        "id div 2 AS file_id", "id % 2 AS line_no", "string(id) AS line"
    )
    archive.restore_lines(lines, str(tmp_path / "files"))
    assert len({file.name.split("-")[1] for file in tmp_path.rglob("part-*")}) > 32
    assert all(
        read_part_files(tmp_path / f"files/file_id={n}") == f"{2 * n}\n{2 * n + 1}\n"
        for n in range(65)
    )


def test_ranking_partitions_scale_with_hit_count(spark, monkeypatch, shuffles):
    monkeypatch.setattr(ranking, "HITS_PER_TASK", 2)
    hits = spark.range(130).selectExpr(
        "id div 2 AS read_id", "0L AS qstart", "90L AS qend", "int(50 + id % 2) AS s1"
    )
    marked = ranking.mark_primary(hits, ["read_id"], ["qstart", "qend"])
    assert shuffles(marked) == [("read_id", 65)]
    assert (
        sorted(marked.select("s1", "tp").collect())
        == [(50, "S")] * 65 + [(51, "P")] * 65
    )


@pytest.mark.parametrize("keep_bases", [False, True], ids=["whole", "tiled"])
def test_target_seeding_partitions_scale_with_base_count(
    spark, monkeypatch, shuffles, tmp_path, keep_bases
):
    captured_dfs = []
    store_seeds = index_store._store_seeds

    def store_seeds_spy(tables, version, rows, sample):
        captured_dfs.append(rows)
        return store_seeds(tables, version, rows, sample)

    monkeypatch.setattr(index_store, "_store_seeds", store_seeds_spy)
    monkeypatch.setattr(seeds, "SEEDING_TASK_BASES", 75)
    write_index(
        spark.createDataFrame([(1, "t", 0, GENOME)], TARGETS_SCHEMA),
        str(tmp_path),
        keep_bases=keep_bases,
    )
    assert shuffles(*captured_dfs) == [("target_id", 40)]
    stored_seeds = read_index(spark, str(tmp_path)).seeds.select("pos", "hash", "rev")
    assert sorted(stored_seeds.collect()) == sorted(brute_force.seeds(GENOME))


def test_record_numbering_partitions_scale_with_base_count(
    spark, monkeypatch, shuffles
):
    monkeypatch.setattr(records, "NUMBERING_TASK_BASES", 8)
    df = spark.range(130).selectExpr(
        "id", "id div 2 AS file_id", "id % 2 AS record_no", "'ACGT' AS seq"
    )
    numbered = records.number_records(df, "seq_id")
    assert ("_block", 65) in shuffles(numbered)
    assert sorted(numbered.select("id", "seq_id").collect()) == [
        (n, n) for n in range(130)
    ]


def test_read_seeding_partitions_scale_with_bases_per_batch(
    monkeypatch, shuffles, targets, reads
):
    mapper = Mapper(build_index(targets))
    expected = mapper.anchors(reads)
    monkeypatch.setattr(seeds, "SEEDING_TASK_BASES", 40)
    assert ("read_id", 40) in shuffles(mapper.anchors(reads.filter("read_id > 0")))
    assert ("read_id", 50) in shuffles(mapper.anchors(reads))
    assert_same_rows(mapper.anchors(reads), expected)


def test_packing_peak_memory_is_under_twice_input_size():
    numbers = np.arange(200_000)
    batch = pa.record_batch(
        {name: numbers // 50 for name in ("key", "a", "b", "c", "d")}
    )
    tracemalloc.start()
    try:
        [blocks] = packing._pack_batches([batch], "key", 64)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        sum(blocks["n_rows"].to_pylist()) == len(batch)
        and peak_bytes < 2 * batch.nbytes
    )


def test_slice_by_bytes_bounds_bases_per_slice():
    sequences = ["ACGT" * 10, None, "", "A" * 500, *["ACGT" * 5] * 30]
    batch = pa.record_batch({"seq": sequences})
    slices = [
        part["seq"].to_pylist()
        for part in slice_by_bytes([batch, batch[:0]], "seq", 100)
    ]
    assert [seq for part in slices for seq in part] == sequences
    assert all(sum(len(seq or "") for seq in part[1:]) < 100 for part in slices)
