"""Tests for column expressions using small literal inputs."""

import pytest
from pyspark.sql import functions as F

from strandline.functions import dna, paths, text
from strandline.settings import MAX_K, MappingOptions, SeedScheme
from tests import brute_force
from tests.helpers import random_dna


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, *values):
        df = spark.createDataFrame([(value,) for value in values], "value string")
        return [row[0] for row in df.select(expression(F.col("value"))).collect()]

    return evaluate_expression


def test_kmer_and_reverse_complement_have_same_hash(evaluate):
    kmers = (
        "A" * 15,
        "t" * 15,
        "ACGTACGTACGTACG",
        "GATTACAGATTACAG",
        "GATTACANATTACAG",
        "ACG",
        None,
    )
    hashes = evaluate(lambda kmer: dna.canonical_kmer_hash(kmer, 15), *kmers)
    assert hashes == [1072721685, 1072721685, 917594491, 867086685, None, None, None]


@pytest.mark.parametrize("k", [16, MAX_K])
def test_long_kmers_hash_without_overflow(evaluate, k):
    kmers = [random_dna(k, seed) for seed in range(50)]
    expected = [
        brute_force.hash_kmer(min(kmer, brute_force.reverse_complement(kmer)))
        for kmer in kmers
    ]
    assert evaluate(lambda kmer: dna.canonical_kmer_hash(kmer, k), *kmers) == expected


def test_palindromic_kmer_hash_is_null(evaluate):
    assert evaluate(lambda kmer: dna.canonical_kmer_hash(kmer, 4), "ACGT") == [None]


def test_reverse_complement_preserves_case_and_handles_ambiguity_codes(evaluate):
    assert evaluate(dna.reverse_complement, "AAcgNR-", "", None) == [
        "-YNcgTT",
        "",
        None,
    ]


def test_tsv_field_and_offset_are_null_past_end_of_line(evaluate):
    lines = ("é🧬\t\tc", "a\tb\t", "a\tb", "")
    assert evaluate(lambda line: text.field_offset(line, 2), *lines) == [
        4,
        4,
        None,
        None,
    ]
    assert evaluate(lambda line: text.tsv_field(line, 2), *lines) == [
        "c",
        "",
        None,
        None,
    ]


def test_sequence_name_is_delimited_only_by_space(evaluate):
    headers = (">a\tb c  d", ">", "@x ")
    assert evaluate(text.seq_name, *headers) == ["a\tb", "", "x"]
    assert evaluate(text.seq_description, *headers) == ["c  d", None, ""]


def test_splits_lines_on_lf_crlf_or_cr(evaluate):
    assert evaluate(text.split_lines, "a\r\nb\r\rc\n", "\n", "", None) == [
        ["a", "b", "", "c"],
        [""],
        [],
        None,
    ]


def test_detects_format_from_file_extension(evaluate):
    formats = {
        "a.fna": "fasta",
        "a.fa.gz": "fasta",
        "a.fq": "fastq",
        "a.gz": "fastq",
        "a.FA": None,
        "a.fa.tmp": None,
    }
    assert evaluate(paths.detect_sequence_format, *formats) == list(formats.values())


@pytest.mark.parametrize(
    "settings",
    [
        lambda: SeedScheme(k=MAX_K + 1),
        lambda: SeedScheme(w=0),
        lambda: MappingOptions(max_occ=0),
    ],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match="must be"):
        settings()
