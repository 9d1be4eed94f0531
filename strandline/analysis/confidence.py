"""Estimate the probability that a hit is correct, using control queries of known origin as training data."""

from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.runtime import broadcast_if_small, materialize, run_concurrently
from strandline.settings import require_at_least

# Fraction of a hit's query span that overlaps the query's best hit.
_QUERY_OVERLAP_SQL = "greatest(least(qend, best.qend) - greatest(qstart, best.qstart), 0) / (qend - qstart)"

# Features of a hit, both on its own and relative to its query's other hits. Ids and names are not used.
FEATURES = {
    "log_score": "ln(s1)",
    "identity": "matchlen / maplen",
    "seed_density": "cm / maplen",
    "score_per_match": "s1 / matchlen",
    "query_share": "(qend - qstart) / qlen",
    "log_rivals": "ln(n_hits)",
    "is_best": "double(s1 = best.s1)",
    "score_to_best": "s1 / best.s1",
    "score_to_all": "s1 / total_s1",
    "identity_to_best": "matchlen / maplen / best_identity",
    "contested": _QUERY_OVERLAP_SQL,
    "beaten": f"{_QUERY_OVERLAP_SQL} * (1 - s1 / best.s1)",
}

# Number of histogram bins used to compute AUC. Probabilities in the same bin count as ties.
AUC_BINS = 1000


class HeldOutMetrics(NamedTuple):
    """Evaluation metrics for the predicted probabilities. A metric is None if it is undefined for the labels."""

    n_labelled: int
    auc: float | None
    mean_squared_error: float | None


def learn_hit_confidence(
    hits: DataFrame, labels: DataFrame, n_folds: int = 3
) -> DataFrame:
    """Predict the `probability` that each distinct, valid hit is correct.

    Returns `hit_id`, `query_id`, `probability` and the label `correct`, which is 0, 1 or null.
    Queries are hashed into `n_folds` folds, and each fold is scored by a logistic regression trained
    on the others. This prevents label leakage between hits of the same query, so
    `compute_held_out_metrics` gives an out-of-sample estimate for new queries.
    """
    require_at_least(2, n_folds=n_folds)
    hits = materialize(hits)
    query_stats = hits.groupBy("query_id").agg(
        F.expr("count(*) AS n_hits"),
        F.expr("sum(s1) AS total_s1"),
        F.expr("max(struct(s1, qstart, qend)) AS best"),
        F.expr("max(matchlen / maplen) AS best_identity"),
    )
    examples = materialize(
        hits.join(broadcast_if_small(query_stats), "query_id")
        .join(labels.filter("correct IN (0, 1)"), "hit_id", "left")
        .selectExpr(
            "hit_id",
            "query_id",
            "correct",
            f"pmod(xxhash64(query_id), {n_folds}) AS fold",
            *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
        )
    )
    labelled = materialize(
        examples.filter("correct IS NOT NULL").hint("rebalance", "hit_id")
    )
    models = run_concurrently(
        hits.sparkSession,
        *(
            partial(_fit_model_sql, labelled.filter(f"fold != {fold}"))
            for fold in range(n_folds)
        ),
    )
    when_clauses = " ".join(
        f"WHEN {fold} THEN {model}" for fold, model in enumerate(models)
    )
    return examples.selectExpr(
        "hit_id", "query_id", "correct", f"CASE fold {when_clauses} END AS probability"
    )


def compute_held_out_metrics(scored_hits: DataFrame) -> HeldOutMetrics:
    """Evaluate `probability` against the `correct` label, using a histogram with `AUC_BINS` bins."""
    labelled = scored_hits.filter("correct IS NOT NULL")
    histogram = labelled.groupBy(F.expr(f"int(probability * {AUC_BINS}) AS step")).agg(
        F.expr("double(count_if(correct = 1)) AS right"),
        F.expr("double(count_if(correct = 0)) AS wrong"),
        F.expr("sum(pow(probability - correct, 2)) AS error"),
    )
    metrics = histogram.selectExpr(
        "*", "sum(wrong) OVER (ORDER BY step) - wrong / 2 AS outscored"
    ).selectExpr(
        "bigint(nvl(sum(right + wrong), 0))",
        "try_divide(sum(right * outscored), sum(right) * sum(wrong))",
        "try_divide(sum(error), sum(right + wrong))",
    )
    return HeldOutMetrics(*metrics.first())


def compute_mapq_calibration(
    hits: DataFrame, labels: DataFrame, band_width: int = 10
) -> DataFrame:
    """Compute error rates of labelled primary hits by `mapq` band, to help choose a cutoff.

    Each band starts at `min_mapq` and reports `n_hits` and `n_wrong`. `kept_share` and `error_rate` describe
    the hits that remain if `min_mapq` is the cutoff.
    """
    cumulative_window = "OVER (ORDER BY min_mapq DESC)"
    return (
        hits.filter("tp = 'P'")
        .join(labels.filter("correct IN (0, 1)"), "hit_id")
        .groupBy(F.expr(f"int(mapq div {band_width} * {band_width}) AS min_mapq"))
        .agg(F.expr("count(*) AS n_hits"), F.expr("count_if(correct = 0) AS n_wrong"))
        .selectExpr(
            "*",
            f"sum(n_hits) {cumulative_window} / sum(n_hits) OVER () AS kept_share",
            f"sum(n_wrong) {cumulative_window} / sum(n_hits) {cumulative_window} AS error_rate",
        )
    )


def _fit_model_sql(train_df: DataFrame) -> str:
    """Fit a model on the training folds and return it as a SQL expression over the features."""
    n_positive, n_negative = train_df.selectExpr(
        "count_if(correct = 1)", "count_if(correct = 0)"
    ).first()
    if not (n_positive and n_negative):
        return f"double({(n_positive + 1) / (n_positive + n_negative + 2)})"
    points = train_df.select(
        array_to_vector(F.array(*FEATURES)).alias("features"),
        F.col("correct").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4).fit(points)
    terms = [
        f"{weight:.17e} * {name}"
        for name, weight in zip(FEATURES, model.coefficients.toArray(), strict=True)
    ]
    return f"1 / (1 + exp(-({model.intercept:.17e} + {' + '.join(terms)})))"
