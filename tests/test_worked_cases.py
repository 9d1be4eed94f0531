"""Tests for contig, target and sample reports and record utilities, using hand-computed results."""

import pytest

from strandline.analysis.abundance import taxon_profile
from strandline.analysis.contigs import (
    assign_contigs,
    compute_contig_stats,
    order_contigs,
)
from strandline.analysis.coverage import find_repeat_regions, compute_target_coverage
from strandline.analysis.duplicates import mark_duplicates, compute_unclipped_spans
from strandline.analysis.index_reports import classify_seed_count_changes
from strandline.analysis.junctions import (
    find_recurrent_breakpoints,
    find_split_junctions,
)
from strandline.operators.chunking import shard_targets
from strandline.operators.hits import to_hit_records
from strandline.operators.index import build_index_from_seeds
from strandline.operators.records import (
    flatten_records,
    group_lines,
    parse_fasta,
    parse_fastq,
)
from strandline.plans.lifting import lift_hits
from strandline.sources.tables import SCHEMAS
from tests.brute_force import reverse_complement
from tests.helpers import TARGETS_SCHEMA, random_dna
from tests.odd_rows import NOON


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from space-separated column names and rows."""
    return lambda columns, *rows: spark.createDataFrame(rows, columns.split())


@pytest.fixture
def file_lines(frame):
    return lambda text: frame(
        "file_id line_no line", *((1, *line) for line in enumerate(text.split("|")))
    )


def test_n50_is_contig_length_at_half_of_total_bases(file_lines):
    # Contig lengths 6, 4, 4, 2 and 0 sum to 16 bases; the two longest account for 10.
    lines = file_lines("stray|>a|GGC|CAT|>b|ATNN|>c|at\r|at|>d|GC|>e")
    assert compute_contig_stats(lines).collect() == [(1, 5, 16, 6, 4, 2, 2, 6 / 14)]


def test_groups_lines_by_position_and_flattens_records(file_lines):
    fastq = file_lines("@r one|AC|+|@I|@cut|G")
    fasta = file_lines(">c two|AC|GT")
    groups = sorted(group_lines(fastq, 4).collect())
    assert groups == [
        (1, 0, "@r one", "AC", "+", "@I"),
        (1, 1, "@cut", "G", None, None),
    ]
    records = parse_fastq(fastq).union(parse_fasta(fasta)).filter("status = 'ok'")
    assert sorted(row.record for row in flatten_records(records).collect()) == [
        ">c ACGT",
        "@r AC @I",
    ]


def test_skewed_target_lengths_produce_no_empty_shards(frame):
    targets = frame(
        "target_id seq",
        *((n, "A" * length) for n, length in enumerate([5, 70, 10, 10, 5]))
    )
    assert [row.new_shard for row in sorted(shard_targets(targets, 4).collect())] == [
        0,
        0,
        1,
        2,
        3,
    ]


def test_merges_adjacent_or_overlapping_repetitive_seeds_into_one_region(spark, frame):
    occurrences = [
        (0, 7),
        (15, 8),
        (31, 7),
        (100, 7),
        (110, 9),
        (300, 8),
        (305, 8),
        (310, 8),
    ]
    seeds = frame(
        "target_id pos hash shard_id",
        *((1, *occurrence, 0) for occurrence in occurrences)
    )
    regions = find_repeat_regions(
        build_index_from_seeds(seeds, spark.createDataFrame([], TARGETS_SCHEMA)),
        max_occ=2,
    )
    assert sorted(regions.collect()) == [
        (1, 0, 30, 2, 4),
        (1, 31, 46, 1, 3),
        (1, 100, 115, 1, 3),
        (1, 300, 325, 3, 4),
    ]


def test_coverage_is_clipped_to_target_length(frame):
    hits = frame(
        "target_id tstart tend", (1, 0, 40), (1, 30, 50), (1, 90, 130), (9, 0, 10)
    )
    coverage = compute_target_coverage(
        hits, frame("target_id seq", (1, "A" * 100), (2, "AC"), (3, ""))
    )
    assert sorted(coverage.collect()) == [
        (1, 100, 3, 60, 2, 0.7),
        (2, 2, 0, 0, 0, 0),
        (3, 0, 0, 0, 0, None),
    ]


def test_assigns_contig_to_target_by_coverage_not_hit_score(frame):
    hits = [
        (1, 0, 60, 50, 60, 50),
        (1, 40, 100, 40, 60, 40),
        (2, 100, 190, 90, 90, 500),
        (3, 0, 10, 10, 10, 10),
    ]
    columns = "query_id qlen target_id qstart qend matchlen maplen s1"
    assigned = assign_contigs(frame(columns, *((7, 200, *hit) for hit in hits)))
    assert assigned.collect() == [(7, 1, 100, 0.5, 0.75, 2, 90)]


def test_orders_contigs_and_reports_gaps_and_overlaps(frame):
    spans = [(300, 400), (0, 100), (20, 60), (90, 200), (200, 250)]
    placements = frame(
        "query_id sample target_id tstart tend",
        *((n, "s", 1, *span) for n, span in enumerate(spans))
    )
    ordered = (
        order_contigs(placements)
        .orderBy("place")
        .select("query_id", "gap", "contained", "block_no")
    )
    assert ordered.collect() == [
        (1, None, 0, 1),
        (2, -80, 1, 1),
        (3, -10, 0, 1),
        (4, 0, 0, 1),
        (0, 50, 0, 2),
    ]


def test_classifies_split_junctions_by_query_and_target_gaps(frame):
    # Each segment is 100 bases. They are contiguous on the query, except for a 70-base gap before the fourth.
    starts = [
        (0, 1, "+", 0),
        (100, 1, "+", 149),
        (200, 1, "+", 299),
        (370, 1, "+", 399),
        (470, 1, "+", 449),
    ]
    starts += [(570, 1, "-", 900), (670, 1, "-", 700), (770, 2, "-", 0)]
    segments = [
        (n, 1, q, q + 100, target, strand, t, t + 100)
        for n, (q, target, strand, t) in enumerate(starts)
    ]
    junctions = find_split_junctions(
        frame("hit_id query_id qstart qend target_id strand tstart tend", *segments)
    )
    assert junctions.orderBy("left_hit_id").select(
        "kind", "left_pos", "right_pos", "target_gap"
    ).collect() == [
        ("colinear", 100, 149, 49),
        ("deletion", 249, 299, 50),
        ("insertion", 399, 399, 0),
        ("duplication", 499, 449, -50),
        ("inversion", 549, 1000, None),
        ("deletion", 900, 800, 100),
        ("translocation", 700, 100, None),
    ]


def test_recurrent_breakpoint_requires_three_queries_in_either_orientation(frame):
    breakpoints = [
        (1, 100, 900),
        (2, 940, 150),
        (3, 200, 910),
        (3, 200, 911),
        (4, 251, 900),
        (5, 120, 2000),
    ]
    columns = "query_id left_pos right_pos left_target_id right_target_id kind"
    junctions = frame(columns, *((*row, 1, 1, "deletion") for row in breakpoints))
    assert find_recurrent_breakpoints(junctions).collect() == [
        ("deletion", 1, 1, 100, 200, 900, 940, 3)
    ]


def test_assigns_taxon_only_when_top_scoring_targets_agree(frame):
    targets = frame("target_id taxon", (1, "oak"), (2, "elm"), (3, None))
    hits = [
        (1, 1, 90),
        (1, 2, 80),
        (2, 1, 50),
        (2, 3, 50),
        (3, 1, 70),
        (3, 2, 70),
        (4, 3, 60),
        (4, 2, 59),
    ]
    profile = taxon_profile(
        frame("query_id target_id s1 sample", *((*hit, "s") for hit in hits)), targets
    )
    assert sorted(profile.drop("sample").collect()) == [
        ("ambiguous", None, 1, 0.25),
        ("assigned", "oak", 2, 0.5),
        ("unlabelled", None, 1, 0.25),
    ]


def test_hit_record_field_is_null_on_int32_overflow(frame):
    hits = frame(
        "qname qlen qstart qend tname matchlen maplen s1",
        ("q", 2**31, 5, 2**31 - 1, "t", 8, 9, 7),
    )
    assert to_hit_records(hits).collect() == [("q", None, 5, 2**31 - 1, "t", 8, 9, 7)]


def test_classifies_seed_count_changes_by_masking_effect(frame):
    deltas = frame(
        "hash occ_global delta",
        (1, 101, 1),
        (2, 100, -5),
        (3, 0, -200),
        (4, 2, 2),
        (5, 300, 9),
    )
    assert [row.effect for row in classify_seed_count_changes(deltas).collect()] == [
        "masked",
        "unmasked",
        "gone",
        "new",
        "recounted",
    ]


def test_groups_duplicate_reads_regardless_of_clipping(frame):
    alignments = [
        (1, "+", 0, 4, 10, 14),
        (2, "+", 1, 3, 11, 13),
        (3, "-", 1, 4, 10, 13),
        (4, "-", 0, 4, 10, 14),
    ]
    alignments += [(5, "+", 0, 4, 10, 14)]
    columns = "read_id strand aln_qstart aln_qend aln_tstart aln_tend target_id qlen"
    unclipped_spans = compute_unclipped_spans(
        frame(columns, *((*hit, 9, 4) for hit in alignments))
    )
    reads = [
        (1, None, "III"),
        (2, None, '!!!"'),
        (3, None, "#!!!"),
        (4, None, "!!!#"),
        (5, "b", "é!!!"),
    ]
    reads += [(6, None, None), (7, None, None)]
    marked = mark_duplicates(
        frame("read_id sample qual seq", *((*read, "ACGT") for read in reads)),
        unclipped_spans,
    )
    assert marked.orderBy("read_id").select(
        "qual_sum", "kept_read_id", "duplicate", "set_size"
    ).collect() == [
        (0, 2, 1, 2),
        (1, 2, 0, 2),
        (2, 3, 0, 2),
        (2, 3, 1, 2),
        (200, 5, 0, 1),
        (0, 6, 0, 1),
        (0, 7, 0, 1),
    ]


def test_liftover_updates_hit_coordinates_strand_and_status_after_target_changes(
    spark, frame
):
    old_seq = random_dna(2000, "old")
    new_seqs = {
        1: "A" * 30 + old_seq[:1000] + old_seq[1400:],
        2: reverse_complement(old_seq),
        3: old_seq,
        4: None,
    }
    changes = [
        (n, n, "upsert" if seq else "delete", "new", 8, seq, NOON)
        for n, seq in new_seqs.items()
    ]
    spans = [
        (1, 100, 300),
        (1, 1050, 1350),
        (1, 900, 1500),
        *((n, 100, 300) for n in range(2, 6)),
    ]
    lifted = lift_hits(
        frame(
            "hit_id target_id tstart tend tlen strand",
            *((n, *span, 2000, "+") for n, span in enumerate(spans))
        ),
        spark.createDataFrame(
            [(n, "old", 0, old_seq) for n in range(1, 6)], TARGETS_SCHEMA
        ),
        spark.createDataFrame(changes, SCHEMAS["target_changes"]),
    )
    assert [row[6:] for row in sorted(lifted.collect())] == [
        ("lifted", "new", 1630, 8, "+", 130, 330),
        ("lost", *[None] * 6),
        ("lifted", "new", 1630, 8, "+", 930, 1130),
        ("lifted", "new", 2000, 8, "-", 1700, 1900),
        ("unchanged", "new", 2000, 8, "+", 100, 300),
        ("withdrawn", *[None] * 6),
        ("unchanged", "old", 2000, 0, "+", 100, 300),
    ]
