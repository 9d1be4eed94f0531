"""Detect license notices with a trained paragraph classifier. The corpus is processed with built-in Spark functions only.

A paragraph's features are the vocabulary n-grams it contains. The classifier predicts its license families or labels
it unknown. A prediction is confirmed only if the paragraph also contains most bigrams of one of that family's templates.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.llm.corpus import DOC_KEY, rows_to_array_literal, join_annotations
from strandline.llm.license_model import (
    PROPRIETARY_LICENSE,
    TEMPLATES,
    UNKNOWN_LICENSE,
    LicenseModel,
    Vocabulary,
    fit_license_model,
)
from strandline.runtime import materialize

MIN_PROBABILITY = 0.5
MIN_TEMPLATE_SHARE = 0.6

# Limits on the sample size and template overlap of the corpus paragraphs used to train the unknown class.
MAX_BACKGROUND_PARAGRAPHS = 2000
MAX_BACKGROUND_SHARE = 0.25

# Matches a line that is blank or contains only comment markers. A single newline is treated as line wrapping.
PARAGRAPH_BREAK_PATTERN = r"\n[ \t\r#*/;-]*+\n"

# Matches a negated license clause up to the next period, semicolon, comma or "but". It is excluded from the features.
NEGATION_PATTERN = (
    r"(?:\bnot|n't|\bnever|\bno longer|\bneither)\W{1,9}(?:be(?:en)?\W{1,9})?"
    r"(?:licensed|released|distributed|available|covered|subject|governed|dedicated|under)\b"
    r"(?s:.{0,200}?)(?=[.;,]\s|\sbut\s|$)"
)


def find_notices(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    paragraph_break: str = PARAGRAPH_BREAK_PATTERN,
    max_background: int = MAX_BACKGROUND_PARAGRAPHS,
) -> DataFrame:
    """Return one row per paragraph of `docs` (`doc_id`, `text`) and predicted license family from `templates`.

    The columns are the key `doc`, `paragraph` (zero-based), `family`, its calibrated `probability`, `template_share`
    (the highest bigram overlap with any of the family's templates) and `confirmed`. A family's probability must be
    at least `MIN_PROBABILITY` and exceed that of the unknown class. `paragraph_break` is a regular expression.
    """
    vocabulary = Vocabulary(templates)
    paragraphs = materialize(
        extract_paragraph_features(docs, vocabulary, paragraph_break)
    )
    background = (
        paragraphs.filter(_max_template_overlap(vocabulary) <= MAX_BACKGROUND_SHARE)
        .orderBy(F.xxhash64("doc", "paragraph"))
        .limit(max_background)
    )
    model = fit_license_model(
        vocabulary, (row.features for row in background.select("features").collect())
    )
    return (
        classify_paragraphs(paragraphs, model)
        .filter(
            f"probability >= {MIN_PROBABILITY} AND probability > unknown_probability"
        )
        .withColumn(
            "template_share", _max_template_overlap(vocabulary, F.col("family"))
        )
        .withColumn("confirmed", F.col("template_share") >= MIN_TEMPLATE_SHARE)
        .drop("features", "unknown_probability")
    )


def scan_licenses(docs: DataFrame, **options: object) -> DataFrame:
    """Summarize the confirmed license notices for each row of `docs`.

    Returns `doc_id`, the top-ranked `license` with that notice's `paragraph`, `probability` and `template_share`,
    all confirmed `families` (sorted, comma-separated) and `n_notices`. License grants rank above proprietary notices,
    then higher probability ranks first. Ties are broken by paragraph position and then by family name.

    If no notice is confirmed, as for null or empty text, the license is `unknown` and the notice columns are null.
    Texts are never truncated. Each input row produces one output row, including duplicates and rows with a null ID.
    Empty input produces empty output. Other columns are ignored.
    """
    sort_key = f"(family = '{PROPRIETARY_LICENSE}', -probability, paragraph, family)"
    summaries = (
        find_notices(docs, **options)
        .filter("confirmed")
        .groupBy("doc")
        .agg(
            F.expr(
                f"min_by(struct(family, paragraph, probability, template_share), {sort_key}) AS best"
            ),
            F.expr("array_join(sort_array(collect_set(family)), ',') AS families"),
            F.count("*").alias("n_notices"),
        )
    )
    return join_annotations(docs, summaries).selectExpr(
        "row.doc_id",
        f"nvl(best.family, '{UNKNOWN_LICENSE}') AS license",
        "best.paragraph",
        "best.probability",
        "best.template_share",
        "nvl(families, '') AS families",
        "nvl(n_notices, 0) AS n_notices",
    )


def extract_paragraph_features(
    docs: DataFrame,
    vocabulary: Vocabulary,
    paragraph_break: str = PARAGRAPH_BREAK_PATTERN,
) -> DataFrame:
    """Return each paragraph's sorted `features`. Paragraphs with none cannot match a template and are omitted."""
    entries = [
        {"gram": ngram, "feature": feature}
        for ngram, feature in vocabulary.features.items()
    ]
    feature_lookup = docs.sparkSession.range(1, numPartitions=1).select(
        F.inline(rows_to_array_literal(entries, "gram: string, feature: int"))
    )
    text_without_negations = F.regexp_replace(F.lower("text"), NEGATION_PATTERN, "not")
    return (
        docs.select(
            F.expr(DOC_KEY).alias("doc"),
            F.split("text", paragraph_break).alias("paragraphs"),
        )
        .selectExpr("doc", "posexplode_outer(paragraphs) AS (paragraph, text)")
        .select(
            "doc",
            "paragraph",
            F.split(text_without_negations, r"[^\p{L}\p{N}]+").alias("words"),
        )
        .selectExpr("*", "posexplode_outer(words) AS (position, word)")
        .withColumn("next", F.get("words", F.col("position") + 1))
        .filter(
            F.col("word").isin(vocabulary.words) | F.col("next").isin(vocabulary.words)
        )
        .selectExpr(
            "doc", "paragraph", "explode(array(word, concat(word, ' ', next))) AS gram"
        )
        .join(F.broadcast(feature_lookup), "gram")
        .groupBy("doc", "paragraph")
        .agg(F.sort_array(F.collect_set("feature")).alias("features"))
    )


def classify_paragraphs(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    """Score the output of `extract_paragraph_features`.

    Returns one row per paragraph and `family`, with its `probability` and the `unknown_probability`.
    """
    entries = [
        {"family": family, "bias": bias, "weights": weights}
        for family, bias, weights in zip(
            model.families, model.biases, model.weights.round(3).tolist(), strict=True
        )
    ]

    def score_family(entry: Column) -> Column:
        logit = F.aggregate(
            "features", entry.bias, lambda acc, feature: acc + entry.weights[feature]
        )
        return F.struct(
            entry.family.alias("family"), (1 / (1 + F.exp(-logit))).alias("probability")
        )

    class_params = rows_to_array_literal(
        entries, "family: string, bias: double, weights: array<double>"
    )
    family_scores_sql = f"inline(slice(scores, 2, {len(entries) - 1}))"
    # Exploding a single-element array stops the optimizer from inlining the model into every downstream filter.
    return paragraphs.withColumn(
        "scores", F.explode(F.array(F.transform(class_params, score_family)))
    ).selectExpr(
        *paragraphs.columns,
        family_scores_sql,
        "scores[0].probability AS unknown_probability",
    )


def _max_template_overlap(
    vocabulary: Vocabulary, family: Column | None = None
) -> Column:
    """Return the highest fraction of any template's bigrams found in `features`, optionally within one `family`."""
    entries = [
        {"family": name, "pairs": vocabulary.encode_pairs(words)}
        for name, words in vocabulary.templates
    ]
    templates = rows_to_array_literal(entries, "family: string, pairs: array<int>")
    if family is not None:
        templates = F.filter(templates, lambda template: template.family == family)

    def compute_overlap(template: Column) -> Column:
        return F.try_divide(
            F.size(F.array_intersect("features", template.pairs)),
            F.size(template.pairs),
        )

    return F.array_max(F.transform(templates, compute_overlap))
