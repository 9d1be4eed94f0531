"""Cluster and classify sequences by tetranucleotide (4-mer) frequencies, which differ between organisms."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.functions.dna import count_letters
from strandline.kernels.batches import rebatch_by_rows
from strandline.kernels.sketches import count_canonical_kmers
from strandline.operators.seeds import (
    ScanResults,
    scan_sequences,
    repartition_sequences,
)
from strandline.runtime import materialize, run_concurrently

KMER_LENGTH = 4

# Number of distinct 4-mers when each is merged with its reverse complement.
N_CANONICAL_KMERS = 136

# Approximate number of taxa per broadcast model block (about 20 MB), and targets scored per matrix multiplication.
TAXA_PER_BLOCK = 16_384
TARGETS_PER_MATMUL = 256


def compute_kmer_profiles(sequences: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return `keep_cols`, each sequence's `counts` of the `N_CANONICAL_KMERS` k-mers, and their total `n_kmers`."""

    def count_kmers(batch: pa.Array) -> ScanResults:
        counts = count_canonical_kmers(batch, KMER_LENGTH)
        count_lists = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * N_CANONICAL_KMERS, counts.ravel()
        )
        yield np.arange(len(batch)), {
            "counts": count_lists,
            "n_kmers": counts.sum(axis=1),
        }

    return scan_sequences(
        sequences, keep_cols, count_kmers, "counts array<bigint>, n_kmers bigint"
    )


def bin_contigs_by_composition(
    contigs: DataFrame,
    key_cols: Sequence[str],
    n_bins: int = 8,
    min_words: int = 1000,
    restarts: int = 4,
) -> DataFrame:
    """Cluster contigs with at least `min_words` k-mers by k-mer frequency. Returns `key_cols`, `n_kmers` and `bin`.

    K-means can converge to a poor local optimum, so it is run `restarts` times and the lowest-cost model is used.
    """
    profiles = compute_kmer_profiles(contigs, key_cols).filter(
        f"n_kmers >= {min_words}"
    )
    features = array_to_vector(F.expr("transform(counts, n -> n / n_kmers)")).alias(
        "features"
    )
    points = materialize(
        profiles.select(*key_cols, "n_kmers", features)
        .hint("rebalance", *key_cols)
        .sortWithinPartitions(*key_cols)
    )
    # Spark's k-means fails with fewer than two distinct points.
    if points.select("features").distinct().limit(2).count() < 2:
        return points.select(*key_cols, "n_kmers", F.lit(0).alias("bin"))
    estimators = [
        KMeans(k=n_bins, seed=seed, maxIter=50, tol=1e-6, predictionCol="bin")
        for seed in range(restarts)
    ]
    models = run_concurrently(
        contigs.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )


def predict_taxa(
    targets: DataFrame, min_bases: int = 500, taxa_per_block: int = TAXA_PER_BLOCK
) -> DataFrame:
    """Predict the taxon of each target with at least `min_bases` ACGT bases. Returns `target_id`, `taxon`, `predicted`.

    The model is multinomial naive Bayes over k-mers, with add-one smoothing. Its counts are additive, so
    subtracting a labelled target's own counts gives an exact leave-one-out prediction. A prediction that
    disagrees with a label therefore flags that label for review. Profiles are scored by matrix
    multiplication, in one pass per model block. Ties go to the taxon name that sorts last.
    """
    eligible_targets = repartition_sequences(
        targets.filter(count_letters("seq", "ACGT") >= min_bases), "target_id"
    )
    profiles = materialize(
        compute_kmer_profiles(eligible_targets, ["target_id", "taxon"])
    )
    model = materialize(
        profiles.filter("taxon IS NOT NULL")
        .selectExpr("taxon", "posexplode(counts) AS (word, n)")
        .groupBy("taxon", "word")
        .agg(F.sum("n").alias("n"), F.count("*").alias("examples"))
        .groupBy("taxon", "examples")
        .agg(F.expr("sort_array(collect_list(struct(word, n))).n AS counts"))
    )
    n_blocks = model.count() // taxa_per_block + 1
    default_prediction = ("string(NULL) AS predicted", "double('-inf') AS likelihood")
    predictions = profiles.selectExpr(
        "target_id", "taxon", "counts", *default_prediction
    )
    for block_id in range(n_blocks):
        block = (
            model.filter(f"pmod(hash(taxon), {n_blocks}) = {block_id}")
            .toArrow()
            .sort_by([("taxon", "descending")])
        )
        if len(block):
            update_fn = partial(
                _update_predictions,
                block=targets.sparkSession.sparkContext.broadcast(block),
            )
            predictions = materialize(
                predictions.mapInArrow(update_fn, predictions.schema)
            )
    return predictions.select("target_id", "taxon", "predicted")


def compute_held_out_accuracy(predictions: DataFrame) -> float | None:
    """Return the accuracy of `predict_taxa` on labelled targets, or None if there are none."""
    return predictions.selectExpr("avg(int(predicted = taxon))").first()[0]


def _update_predictions(
    batches: Iterator[pa.RecordBatch], block: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Update each target's prediction if a taxon in `block` has a higher likelihood."""
    taxa = block.value["taxon"].combine_chunks()
    n_examples = block.value["examples"].to_numpy()
    taxon_counts = (
        block.value["counts"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_CANONICAL_KMERS)
    )
    log_frequencies = _log_frequencies(taxon_counts)
    for batch in rebatch_by_rows(batches, TARGETS_PER_MATMUL):
        counts = batch["counts"].flatten().to_numpy().reshape(-1, N_CANONICAL_KMERS)
        scores = counts @ log_frequencies.T
        label_idx = pc.index_in(batch["taxon"], taxa).fill_null(-1).to_numpy()
        row_idx = np.flatnonzero(label_idx >= 0)
        label_idx = label_idx[label_idx >= 0]
        leave_one_out_scores = (
            counts[row_idx]
            * _log_frequencies(taxon_counts[label_idx] - counts[row_idx])
        ).sum(axis=1)
        scores[row_idx, label_idx] = np.where(
            n_examples[label_idx] > 1, leave_one_out_scores, -np.inf
        )

        block_best = scores.max(axis=1)
        previous_best = batch["likelihood"].to_numpy()
        candidate = taxa.take(scores.argmax(axis=1))
        wins_tie = (
            pc.greater(candidate, batch["predicted"])
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        predicted = pc.if_else(
            (block_best > previous_best) | (block_best == previous_best) & wins_tie,
            candidate,
            batch["predicted"],
        )
        yield pa.record_batch(
            [*batch.columns[:3], predicted, np.maximum(block_best, previous_best)],
            schema=batch.schema,
        )


def _log_frequencies(counts: np.ndarray) -> np.ndarray:
    return np.log(
        (counts + 1) / (counts.sum(axis=1, keepdims=True) + N_CANONICAL_KMERS)
    )
