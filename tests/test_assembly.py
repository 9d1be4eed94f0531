"""Tests for assembling reads simulated from known sequences."""

import random

from strandline.analysis.assembly import assemble_reads
from strandline.plans.self_mapping import find_read_overlaps
from tests import brute_force
from tests.brute_force import reverse_complement
from tests.helpers import READS_SCHEMA, assert_same_rows, random_dna, collect_rows


def test_assembles_linear_and_circular_sequences_from_shuffled_reads_of_both_strands(
    spark,
):
    linear_seq = random_dna(20_000, "line")
    circular_seq = random_dna(5000, "ring")
    rng = random.Random(7)
    fragments = [linear_seq[start : start + 1000] for start in range(0, 19_001, 500)]
    fragments += [
        (circular_seq + circular_seq)[start : start + 1000]
        for start in range(0, 5000, 500)
    ]
    fragments += [
        linear_seq[700:1300],
        linear_seq[:1000].lower(),
        random_dna(800, "alone"),
        "",
    ]
    rng.shuffle(fragments)
    reads = [
        {
            "read_id": n,
            "name": "r",
            "seq": reverse_complement(seq.upper()) if rng.random() < 0.5 else seq,
        }
        for n, seq in enumerate(fragments)
    ]
    reads_df = spark.createDataFrame(reads, READS_SCHEMA)
    overlaps_df = find_read_overlaps(reads_df)
    contigs_df = assemble_reads(reads_df, overlaps_df)

    assert_same_rows(
        contigs_df, brute_force.assemble_contigs(reads, collect_rows(overlaps_df))
    )
    circular, linear = contigs_df.orderBy("n_reads").collect()
    assert linear.n_reads == 39 and linear.seq in (
        linear_seq,
        reverse_complement(linear_seq),
    )
    assert (circular.n_reads, len(circular.seq)) == (10, 5500)
    assert (
        circular.seq in circular_seq * 3
        or reverse_complement(circular.seq) in circular_seq * 3
    )
