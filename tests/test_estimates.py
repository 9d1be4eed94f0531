"""Tests that compare sketches with exact results and evaluate model accuracy on held-out rows."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from strandline.analysis import similarity
from strandline.analysis.composition import (
    bin_contigs_by_composition,
    compute_held_out_accuracy,
    predict_taxa,
)
from strandline.analysis.confidence import (
    compute_held_out_metrics,
    learn_hit_confidence,
)
from strandline.analysis.similarity import find_similar_targets
from strandline.queries import estimates
from strandline.queries.inputs import Workspace
from strandline.sources.tables import load_table
from tests.brute_force import canonical_kmers, group_rows, reverse_complement
from tests.helpers import (
    TARGETS_SCHEMA,
    assert_same_rows,
    mutate_sequence,
    random_dna,
    collect_rows,
)


def group_kmers(rows, key, k):
    return {
        value: [kmer for row in group for kmer in canonical_kmers(row["seq"], k)]
        for value, group in group_rows(rows, key).items()
    }


def group_kmer_sets(rows, key, k):
    return {value: set(kmers) for value, kmers in group_kmers(rows, key, k).items()}


def test_distinct_kmers(spark, data_dir, table):
    kmers_by_shard = group_kmers(table("ref_targets"), "shard_id", 15)
    kmers_by_shard[None] = [kmer for kmers in kmers_by_shard.values() for kmer in kmers]
    rows = estimates.approx_distinct_kmers(spark, data_dir).collect()
    assert Counter((row.scope, row.shard_id) for row in rows) == {
        ("all" if shard_id is None else "shard", shard_id): 1
        for shard_id in kmers_by_shard
    }
    for row in rows:
        assert row.n_kmers == len(kmers_by_shard[row.shard_id])
        assert row.n_distinct == pytest.approx(
            len(set(kmers_by_shard[row.shard_id])), rel=0.05, abs=2
        )


def test_frequent_kmers(spark, data_dir, table):
    counts = Counter(
        kmer
        for target in table("ref_targets")
        for kmer in canonical_kmers(target["seq"], 15)
    )
    threshold = max(100, counts.total() / 100_000)
    estimated = dict(estimates.approx_frequent_kmers(spark, data_dir).collect())
    assert {kmer for kmer, n in counts.items() if n > threshold} <= set(estimated)
    assert all(
        counts[kmer] >= threshold / 2 > abs(counts[kmer] - n)
        for kmer, n in estimated.items()
    )


def test_similar_targets(spark, data_dir, table):
    kmer_sets = {
        target: kmers
        for target, kmers in group_kmer_sets(
            table("ref_targets"), "target_id", 15
        ).items()
        if kmers
    }
    intersection_sizes = {
        (a, b): len(kmer_sets[a] & kmer_sets[b])
        for a, b in combinations(sorted(kmer_sets), 2)
    }
    exact = {
        (a, b): n / (len(kmer_sets[a]) + len(kmer_sets[b]) - n)
        for (a, b), n in intersection_sizes.items()
    }
    rows = estimates.approx_similar_targets(spark, data_dir).collect()
    estimated = {(row.target_a, row.target_b): row.similarity for row in rows}
    assert len(estimated) == len(rows)
    assert {pair for pair, jaccard in exact.items() if jaccard >= 0.5} <= set(estimated)
    assert all(
        exact[pair] >= 0.2 and abs(exact[pair] - estimate) <= 0.1
        for pair, estimate in estimated.items()
    )


def test_pairs_all_duplicate_targets_even_when_short(spark):
    kmer = random_dna(15, 1)
    rows = [
        (1, "a", 0, kmer),
        (2, "b", 0, kmer.lower() + "N"),
        (3, "c", 1, reverse_complement(kmer)),
        (4, "d", 0, ""),
        (5, "e", 0, ""),
    ]
    pairs = find_similar_targets(spark.createDataFrame(rows, TARGETS_SCHEMA)).collect()
    assert sorted(map(tuple, pairs)) == [
        (1, 2, True, 1),
        (1, 3, False, 1),
        (2, 3, False, 1),
    ]


def test_shard_routing(spark, data_dir, table):
    def find_pairs_sharing_kmer(k):
        shards = group_kmer_sets(table("ref_targets"), "shard_id", k)
        reads = group_kmer_sets(table("query_reads"), "read_id", k)
        return {
            (read, shard)
            for read in reads
            for shard in shards
            if not reads[read].isdisjoint(shards[shard])
        }

    assert (
        find_pairs_sharing_kmer(40)
        <= set(map(tuple, estimates.approx_shard_routing(spark, data_dir).collect()))
        <= find_pairs_sharing_kmer(21)
    )


def test_target_containment(spark, data_dir, table):
    read_kmers = {
        kmer
        for read in table("query_reads")
        for kmer in canonical_kmers(read["seq"], 21)
    }
    kmers_by_target = group_kmer_sets(table("ref_targets"), "target_id", 21)
    exact = {
        target: len(kmers & read_kmers) / len(kmers)
        for target, kmers in kmers_by_target.items()
        if kmers
    }
    estimated = dict(estimates.approx_target_containment(spark, data_dir).collect())
    assert estimated == pytest.approx(exact, abs=0.25)
    assert (
        np.mean(
            [
                abs(estimated[target] - containment) <= 0.1
                for target, containment in exact.items()
            ]
        )
        >= 0.95
    )


def test_identity_quantiles(spark, data_dir, sql_rows):
    hits_by_target = group_rows(sql_rows("sound_hits"), "target_id")
    rows = estimates.approx_identity_quantiles(spark, data_dir).collect()
    assert {row.target_id: row.n_hits for row in rows} == {
        target: len(hits) for target, hits in hits_by_target.items()
    }
    for row in rows:
        identities = np.array(
            [hit["matchlen"] / hit["maplen"] for hit in hits_by_target[row.target_id]]
        )
        for p, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert value in identities
            assert (
                np.mean(identities < value) <= p + 0.01
                and np.mean(identities <= value) >= p - 0.01
            )


def test_hit_confidence_separates_correct_and_incorrect_hits(spark, data_dir, sql_rows):
    scored_df = estimates.learn_hit_confidence(spark, data_dir).join(
        load_table(spark, data_dir, "hit_labels"), "hit_id", "left"
    )
    hits = scored_df.toPandas()
    assert sorted(hits.hit_id) == sorted(
        hit["hit_id"] for hit in sql_rows("sound_hits")
    )
    assert (
        hits.probability.between(0, 1).all()
        and (hits.labelled == hits.correct.isin([0, 1])).all()
    )

    labelled_hits = hits[hits.labelled]
    is_correct = labelled_hits.correct == 1
    auc = (
        labelled_hits.probability.rank()[is_correct].mean() - (is_correct.sum() + 1) / 2
    ) / (~is_correct).sum()
    brier_score = ((labelled_hits.probability - labelled_hits.correct) ** 2).mean()
    assert auc >= 0.93 and brier_score <= labelled_hits.correct.var(ddof=0) / 2
    assert compute_held_out_metrics(scored_df.where("labelled")) == pytest.approx(
        (len(labelled_hits), auc, brier_score), abs=0.002
    )


def test_hit_confidence_has_no_label_leakage_within_query(spark):
    hits_df = spark.range(300).selectExpr(
        "id AS hit_id",
        "id div 2 AS query_id",
        "99 AS qlen",
        "0 AS qstart",
        "90 AS qend",
        "90 AS maplen",
    )
    hits_df = hits_df.selectExpr(
        "*", "50 + hit_id % 7 AS matchlen", "9 AS cm", "40 + hit_id % 11 AS s1"
    )

    def predict_probabilities(label_expr):
        labels_df = hits_df.selectExpr("hit_id", f"int({label_expr}) AS correct")
        return [
            row.probability
            for row in learn_hit_confidence(hits_df, labels_df)
            .orderBy("hit_id")
            .collect()
        ]

    baseline = predict_probabilities("s1 > 45")
    flipped = predict_probabilities("(s1 > 45) != (query_id = 0)")
    assert baseline[:2] == pytest.approx(flipped[:2]) and baseline[2:] != pytest.approx(
        flipped[2:]
    )
    assert predict_probabilities("NULL") == [0.5] * 300


def test_predicts_taxa_from_composition(spark, test_data):
    predictions_df = estimates.learn_taxon(spark, str(test_data / "sf0.1"))
    targets = pd.read_parquet(test_data / "sf0.1" / "ref_targets.parquet")
    predictions = predictions_df.toPandas()
    assert sorted(predictions.target_id) == sorted(
        targets.target_id[targets.seq.str.count("[ACGTacgt]") >= 500]
    )
    assert set(predictions.predicted) <= set(predictions.taxon.dropna())
    accuracy = (predictions.predicted == predictions.taxon)[
        predictions.taxon.notna()
    ].mean()
    assert accuracy >= 0.85 and compute_held_out_accuracy(
        predictions_df
    ) == pytest.approx(accuracy)


def test_taxon_prediction_has_no_label_leakage(spark):
    def generate_biased_dna(weights, seed):
        return "".join(random.Random(seed).choices("ACGT", weights, k=2000))

    rows = [
        (1, "at", generate_biased_dna([4, 1, 1, 4], 1)),
        (2, "only one", generate_biased_dna([1, 4, 4, 1], 2)),
        (3, None, generate_biased_dna([1, 4, 4, 1], 3)),
    ]
    targets_df = spark.createDataFrame(
        [*rows, (4, "short", "ACGT")], "target_id bigint, taxon string, seq string"
    )
    predictions = predict_taxa(targets_df).orderBy("target_id").collect()
    assert [row.predicted for row in predictions] == ["only one", "at", "only one"]
    assert [
        row.predicted
        for row in predict_taxa(targets_df.where("target_id = 1")).collect()
    ] == [None]


def test_composition_binning_cost_is_close_to_best_kmeans_restart(spark, test_data):
    dataset_dir = str(test_data / "sf0.1")
    binned_df = estimates.learn_composition_bins(spark, dataset_dir)
    contigs = collect_rows(
        Workspace(spark, dataset_dir)
        .contigs()
        .join(binned_df, ["file_id", "record_no"], "left")
    )
    counts = (
        pd.DataFrame([Counter(canonical_kmers(contig["seq"], 4)) for contig in contigs])
        .fillna(0)
        .to_numpy()
    )
    totals = counts.sum(axis=1)
    assert [contig["n_kmers"] for contig in contigs] == [
        n if n >= 1000 else None for n in totals
    ]
    profiles = counts[totals >= 1000] / totals[totals >= 1000, None]
    bins = np.array([contig["bin"] for contig in contigs if contig["bin"] is not None])

    def compute_squared_distances(labels):
        centroids = np.array(
            [profiles[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((profiles[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_cost(seed):
        labels = np.random.default_rng(seed).integers(8, size=len(profiles))
        for _ in range(50):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    assert set(bins) == set(range(8))
    assert np.mean(compute_squared_distances(bins).argmin(axis=1) == bins) >= 0.95
    assert compute_squared_distances(bins)[
        np.arange(len(bins)), bins
    ].sum() <= 1.3 * min(map(compute_kmeans_cost, range(10)))


def test_fewer_contigs_than_bins(spark):
    contigs_df = spark.createDataFrame(
        [(1, "A" * 1003), (2, "t" * 2000), (3, "A" * 1002), (4, None)],
        "id bigint, seq string",
    )
    assert sorted(
        map(tuple, bin_contigs_by_composition(contigs_df, ["id"]).collect())
    ) == [(1, 1000, 0), (2, 1997, 0)]


@pytest.mark.parametrize("repeat_bases", [300, 480])
def test_candidate_pairs_scale_linearly_when_targets_share_only_a_repeat(
    spark, monkeypatch, repeat_bases
):
    repeat = random_dna(repeat_bases, "repeat")
    find_pairs = similarity.candidate_pairs
    candidate_counts = []

    def candidate_pairs_spy(*args):
        candidate_counts.append((pairs_df := find_pairs(*args)).count())
        return pairs_df

    monkeypatch.setattr(similarity, "candidate_pairs", candidate_pairs_spy)
    for n_targets in (1000, 4000):
        rows = [
            (n, "t", 0, repeat + random_dna(1200 - repeat_bases, n))
            for n in range(n_targets)
        ]
        rows += [
            (-n, "relative", 0, rows[n][3][:840] + random_dna(360, -n))
            for n in range(1, 201)
        ]
        similar_pairs = {
            row[:2]
            for row in find_similar_targets(
                spark.createDataFrame(rows, TARGETS_SCHEMA)
            ).collect()
        }
        assert (
            similar_pairs <= {(-n, n) for n in range(1, 201)}
            and len(similar_pairs) >= 0.97 * 200
        )
    assert candidate_counts[1] <= 4 * candidate_counts[0]


def test_pair_recall_stays_high_for_large_cluster_of_similar_targets(spark):
    rows = [
        (n, "t", 0, mutate_sequence(random_dna(3000, "ancestor"), 0.01, n))
        for n in range(100)
    ]
    assert (
        find_similar_targets(spark.createDataFrame(rows, TARGETS_SCHEMA)).count()
        >= 0.99 * 100 * 99 / 2
    )


def test_taxon_predictions_do_not_depend_on_model_block_size(spark, data_dir):
    targets_df = load_table(spark, data_dir, "ref_targets")
    assert_same_rows(
        predict_taxa(targets_df, taxa_per_block=3), predict_taxa(targets_df)
    )
