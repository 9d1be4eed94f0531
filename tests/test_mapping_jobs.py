"""Tests for mapping reads of known origin and for the related jobs: resuming, updating and the CLI."""

import json
import shlex
from itertools import count

import pytest

from strandline.operators.index import build_index
from strandline.operators.ranking import merge_shard_hits
from strandline.plans.mapping import Mapper, map_sequences, map_sharded
from strandline.settings import MappingOptions
from strandline.sources.index_store import read_index, write_index
from tests import brute_force
from tests.brute_force import group_rows, reverse_complement
from tests.helpers import (
    READS_SCHEMA,
    TARGETS_SCHEMA,
    assert_same_rows,
    mutate_sequence,
    random_dna,
    collect_rows,
)

UNIQUE = random_dna(4000, "unique")
SHARED = random_dna(800, "shared")
DATABASE = [
    {"target_id": 1, "name": "one", "shard_id": 0, "seq": UNIQUE},
    {"target_id": 2, "name": "two", "shard_id": 1, "seq": random_dna(300, 2) + SHARED},
    {
        "target_id": 3,
        "name": "three",
        "shard_id": 2,
        "seq": SHARED + random_dna(300, 3),
    },
    {"target_id": 4, "name": "empty", "shard_id": 3, "seq": None},
]
QUERIES = [
    {"read_id": 1, "name": "exact", "seq": UNIQUE[1000:1600]},
    {
        "read_id": 2,
        "name": "noisy",
        "seq": reverse_complement(mutate_sequence(UNIQUE[2000:3500], 0.05, 1)),
    },
    {
        "read_id": 3,
        "name": "inverted",
        "seq": UNIQUE[:400] + reverse_complement(UNIQUE[400:700]),
    },
    {"read_id": 4, "name": "ambiguous", "seq": SHARED[100:600]},
    {"read_id": 5, "name": "foreign", "seq": random_dna(600, 5)},
    {"read_id": 6, "name": "nothing", "seq": None},
]


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def stop(*_):
    raise SimulatedCrash


@pytest.fixture(scope="module")
def reads(spark):
    return spark.createDataFrame(QUERIES, READS_SCHEMA)


@pytest.fixture(scope="module")
def index_path(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index"))
    write_index(spark.createDataFrame(DATABASE, TARGETS_SCHEMA), path)
    return path


@pytest.fixture
def query_file(tmp_path):
    path = tmp_path / "queries.fa"
    path.write_text(
        "".join(f">{query['name']}\n{query['seq'] or ''}\n" for query in QUERIES)
    )
    return str(path)


def test_reads_map_to_their_source_positions(spark, reads, index_path):
    hits = group_rows(
        collect_rows(
            map_sequences(reads, read_index(spark, index_path)).orderBy("qstart", "tp")
        ),
        "qname",
    )
    assert set(hits) == {"exact", "noisy", "inverted", "ambiguous"}
    [exact], [noisy] = hits["exact"], hits["noisy"]
    assert (
        exact["tname"],
        exact["tstart"] - exact["qstart"],
        exact["mapq"],
        exact["dv"],
    ) == ("one", 1000, 60, 0)
    assert exact["qstart"] < 10 and exact["qend"] > 590
    assert (noisy["strand"], noisy["dv"]) == ("-", pytest.approx(0.045, abs=0.02))
    assert (noisy["tstart"], noisy["tend"]) == pytest.approx((2000, 3500), abs=80)
    assert [(hit["strand"], hit["tp"]) for hit in hits["inverted"]] == [
        ("+", "P"),
        ("-", "P"),
    ]
    assert [(hit["tp"], hit["mapq"]) for hit in hits["ambiguous"]] == [
        ("P", 0),
        ("S", 0),
    ]


def test_merging_shard_hits_corrects_inflated_mapq(spark, reads, index_path):
    sharded = map_sharded(reads, read_index(spark, index_path))
    assert [
        (hit.tp, hit.mapq) for hit in sharded.filter("qname = 'ambiguous'").collect()
    ] == [("P", 60)] * 2
    assert_same_rows(
        merge_shard_hits(sharded), brute_force.map_reads(QUERIES, DATABASE)
    )


def test_secondary_hits_can_be_disabled(spark, reads, index_path):
    hits = map_sequences(
        reads, read_index(spark, index_path), MappingOptions(max_secondaries=0)
    )
    assert_same_rows(
        hits,
        [hit for hit in brute_force.map_reads(QUERIES, DATABASE) if hit["tp"] == "P"],
    )


def test_read_index_prunes_unselected_shards(spark, index_path):
    seeds = read_index(spark, index_path, shards=[1, 3, 99]).seeds
    input_files = {
        row[0] for row in seeds.selectExpr("input_file_name()").distinct().collect()
    }
    assert input_files and all("shard_id=1/" in path for path in input_files)
    assert read_index(spark, index_path, shards=[]).entries().isEmpty()
    with pytest.raises(FileExistsError):
        write_index(spark.createDataFrame([], TARGETS_SCHEMA), index_path)


@pytest.fixture
def mapped_chunks(monkeypatch):
    """Record the read IDs of each mapped chunk, raising SimulatedCrash on the third and fourth attempts."""
    attempts = count()
    chunk_read_ids = []
    original_method = Mapper.candidates_with_figures

    def record_or_crash(mapper, reads, keep):
        if next(attempts) in (2, 3):
            raise SimulatedCrash
        chunk_read_ids.append([row.read_id for row in reads.collect()])
        return original_method(mapper, reads, keep)

    monkeypatch.setattr(Mapper, "candidates_with_figures", record_or_crash)
    return chunk_read_ids
