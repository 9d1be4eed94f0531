"""Detect and redact personally identifiable information (PII).

Generators produce overlapping candidate spans, boosted trees score each on its format and context, and a threshold on
the calibrated probability selects those to redact. Only the offsets of selected spans are shuffled, never PII values.
"""

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.llm.boosting import (
    Calibration,
    TreeEnsemble,
    calibrate,
    fit_boosted_trees,
)
from strandline.llm.corpus import (
    DOC_KEY,
    merge_spans,
    join_annotations,
    unwrap_with_text,
)
from strandline.llm.pii_candidates import PII_KINDS, generate_candidates
from strandline.llm.secret_scan import redact

# Cost of a false negative relative to a false positive, per PII kind. With calibrated probabilities,
# redacting minimizes the expected cost at probabilities of 1 / (1 + cost) and above.
FALSE_NEGATIVE_COSTS = {
    **dict.fromkeys(PII_KINDS, 1.0),
    "card": 2.0,
    "iban": 2.0,
    "ssn": 2.0,
}

# One in every N annotated texts is held out from training and used for calibration.
CALIBRATION_INTERVAL = 4


class PiiModel(NamedTuple):
    """Boosted trees over candidate features, with a calibration that maps their margins to probabilities."""

    forest: TreeEnsemble
    calibration: Calibration

    def probability(self, features: pa.Array) -> np.ndarray:
        """Return, for each feature vector, the probability that its span exactly matches one PII entity."""
        return self.calibration.probability(
            self.forest.margins(_to_feature_matrix(features))
        )


def fit_pii_model(
    annotated_docs: DataFrame,
    max_rows: int = 40_000,
    n_trees: int = 50,
    max_depth: int = 6,
) -> PiiModel:
    """Train a model on texts (`doc_id`, `text`) whose PII is annotated in `spans` (`kind`, `start`, `end`).

    A candidate is positive if it exactly matches an annotated span; null `spans` means no PII. Candidates with
    identical features are aggregated into weighted rows, of which at most `max_rows` are sampled by hash. With no
    training rows, the model selects nothing. For an unlabelled corpus, use `pii_examples.generate_synthetic_examples`.
    """
    ground_truth = annotated_docs.selectExpr(
        f"{DOC_KEY} AS doc", "inline(spans)", "true AS label"
    ).distinct()
    sample = (
        generate_candidates(annotated_docs)
        .join(ground_truth, ["doc", "kind", "start", "end"], "left")
        .selectExpr(
            "features",
            "nvl(label, false) AS label",
            f"xxhash64(doc) % {CALIBRATION_INTERVAL} = 0 AS held_out",
        )
        .groupBy("features", "label", "held_out")
        .count()
        .orderBy(F.xxhash64("features", "label", "held_out"))
        .limit(max_rows)
        .toArrow()
    )
    features = _to_feature_matrix(sample["features"].combine_chunks())
    labels, held_out, weights = (
        sample[name].to_numpy() for name in ("label", "held_out", "count")
    )
    forest = fit_boosted_trees(
        features[~held_out], labels[~held_out], weights[~held_out], n_trees, max_depth
    )
    return PiiModel(
        forest,
        calibrate(
            forest.margins(features[held_out]), labels[held_out], weights[held_out]
        ),
    )


def score_candidates(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return every row of `generate_candidates` with its `probability`, for cost tuning or manual review."""

    @F.arrow_udf("double")
    def predict_probability(features: pa.Array) -> pa.Array:
        return pa.array(model.probability(features))

    # Mark the UDF nondeterministic, or Spark would evaluate it twice: once for a filter and again for the projection.
    return generate_candidates(docs).withColumn(
        "probability", predict_probability.asNondeterministic()("features")
    )


def find_pii(
    docs: DataFrame,
    model: PiiModel,
    fn_costs: Mapping[str, float] = FALSE_NEGATIVE_COSTS,
) -> DataFrame:
    """Return one row per span to redact in `docs` (`doc_id`, `text`): the key `doc`, `kind`, `start` and `end` (code
    points, half-open), its `probability`, and whether it is a `base` span.

    Base spans are well-formed email and IP addresses, card numbers and international phone numbers; they are always
    returned. The model adds spans of the kinds in `fn_costs` (false negative costs), unless another redacted span
    contains them. Among added spans with the same offsets, the most probable is kept, with ties broken alphabetically
    by kind.

    Null and empty texts have no spans, and texts are never truncated. Spans from duplicate rows are deduplicated,
    and a null id is treated as a regular id. Empty input returns no rows, and other columns are ignored.
    """
    thresholds = (
        f"kind = '{kind}' AND probability >= {1 / (1 + cost)}"
        for kind, cost in fn_costs.items()
    )
    window_spec = (
        "PARTITION BY doc ORDER BY start, end DESC, base DESC, probability DESC, kind"
    )
    return (
        score_candidates(docs, model)
        .filter(" OR ".join(["base", *thresholds]))
        .groupBy("doc", "kind", "start", "end")
        .agg(F.max("probability").alias("probability"), F.max("base").alias("base"))
        .withColumn(
            "reach",
            F.expr(
                f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
            ),
        )
        .filter("base OR end > nvl(reach, 0)")
        .drop("reach")
    )


def redact_pii(docs: DataFrame, spans: DataFrame, mask: str = "[PII]") -> DataFrame:
    """Replace the spans from `find_pii` with `mask`, preserving all rows and columns of `docs`."""
    return redact(docs, spans.withColumn("reported", F.lit(True)), mask)


def pseudonymize_pii(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return `docs` with each span from `find_pii` replaced by a placeholder such as `[EMAIL_2]`.

    Values are numbered per document and kind in order of first occurrence, so equal values share a placeholder but
    cannot be linked across documents. Overlapping or adjacent spans are merged and take the kind of the first span.
    """
    kinds = spans.groupBy("doc", "start").agg(
        F.expr("min_by(kind, struct(-end, kind)) AS kind")
    )
    merged = (
        merge_spans(spans)
        .selectExpr("doc", "inline(spans)")
        .join(kinds, ["doc", "start"])
    )
    spans_by_doc = merged.groupBy("doc").agg(
        F.expr("sort_array(collect_list(struct(start, end, kind))) AS spans")
    )

    @F.arrow_udf("string")
    def replace_spans(texts: pa.Array, doc_spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_replace_with_placeholders, texts.to_pylist(), doc_spans.to_pylist()),
            pa.string(),
        )

    text_with_pii = F.when(F.col("spans").isNotNull(), F.col("row.text"))
    return unwrap_with_text(
        join_annotations(docs, spans_by_doc),
        F.coalesce(replace_spans(text_with_pii, "spans"), "row.text"),
    )


def _replace_with_placeholders(
    text: str | None, spans: list[dict] | None
) -> str | None:
    if text is None:
        return None
    parts = []
    position = 0
    ids_by_kind = defaultdict(dict)
    for span in spans:
        ids_by_value = ids_by_kind[span["kind"]]
        placeholder_id = ids_by_value.setdefault(
            text[span["start"] : span["end"]], len(ids_by_value) + 1
        )
        parts += (
            text[position : span["start"]],
            f"[{span['kind'].upper()}_{placeholder_id}]",
        )
        position = span["end"]
    return "".join(parts) + text[position:]


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    values = features.flatten().to_numpy()
    return values.reshape(len(features), -1 if len(features) else 1)
