"""Find collocations: phrases whose words co-occur far more often than by chance, such as names and fixed terms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandline.llm.frequent_ngrams import count_frequent_ngrams
from strandline.operators.running import number_rows
from strandline.runtime import broadcast_if_small, materialize, get_parallelism

MIN_COUNT = 100
MAX_WORDS = 5

# A phrase is a fragment if a single longer phrase accounts for at least this percentage of its occurrences.
FRAGMENT_PERCENT = 100

# Scores are integer thousandths, so ranking is deterministic across machines.
SCORE_SCALE = 1000


def find_collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    fragment_percent: int = FRAGMENT_PERCENT,
) -> DataFrame:
    """Score phrases of 2 to `max_words` words that occur at least `min_count` times per language in `docs`.

    Reads `text` and `lang`. Returns `lang`, `phrase`, `n_words`, `count`, and the phrase's lowest-scoring split: `cut`
    (the number of words before it), the `left_count` and `right_count` of the two parts, the language's `total_words`,
    and `score`, which is floor(1000 * count * total_words / (left_count * right_count)). Ties go to the first split.
    Fragments of a longer frequent phrase are excluded.

    Null and empty texts contribute no words, texts are never truncated, and a null language is treated as 'und'.
    Duplicate rows are each counted. Empty input returns no rows, and other columns are ignored.
    """
    return score_phrases(
        count_frequent_ngrams(docs, min_count, max_words), fragment_percent
    )


def score_phrases(
    counts: DataFrame, fragment_percent: int = FRAGMENT_PERCENT
) -> DataFrame:
    """Compute the `find_collocations` result from the output of `count_frequent_ngrams`."""
    phrases = counts.filter("n_words > 1")
    # A phrase is never more frequent than its subphrases, so only extensions by one word need to be checked.
    subphrases_sql = "array(substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words))"
    extension_counts = (
        phrases.filter("n_words > 2")
        .selectExpr("lang", f"explode({subphrases_sql}) AS phrase", "count")
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("longer_count"))
    )
    splits = (
        phrases.join(extension_counts, ["lang", "phrase"], "left")
        .filter(
            f"longer_count IS NULL OR 100 * longer_count < {fragment_percent} * count"
        )
        .withColumn("cut", F.expr("explode(sequence(1, n_words - 1))"))
    )
    for side, n_words in (("left", "cut"), ("right", "cut - n_words")):
        part_counts = counts.selectExpr(
            "lang", "phrase AS part", f"count AS {side}_count"
        ).hint("merge")
        splits = splits.withColumn(
            "part", F.expr(f"substring_index(phrase, ' ', {n_words})")
        ).join(part_counts, ["lang", "part"])

    # Use decimals because the products overflow 64 bits for a language with billions of words.
    observed = (
        f"CAST({SCORE_SCALE} * count AS decimal(19)) * CAST(total_words AS decimal(18))"
    )
    expected = "CAST(left_count AS decimal(18)) * CAST(right_count AS decimal(18))"
    totals = counts.filter("n_words = 0").selectExpr("lang", "count AS total_words")
    return (
        splits.join(broadcast_if_small(totals), "lang")
        .withColumn("score", F.expr(f"({observed}) div ({expected})"))
        .groupBy("lang", "phrase", "n_words", "count", "total_words")
        .agg(F.expr("min(struct(score, cut, left_count, right_count)) AS weakest"))
        .selectExpr("* EXCEPT (weakest)", "weakest.*")
    )


def get_top_collocations(collocations: DataFrame, n: int) -> DataFrame:
    """Return the top `n` per language by descending score, descending count and ascending phrase, with 1-based `rank`.

    Each language is salted into one bucket per task and reduced to the top `n` per bucket. The remaining candidates
    are ranked by range partition, so no single task sorts all phrases of a language.
    """
    with_sort_key = collocations.withColumn(
        "order", F.expr("struct(-score, -count, phrase)")
    )
    salt = F.expr(
        f"pmod(xxhash64(phrase), {get_parallelism(collocations.sparkSession)})"
    )
    bucket_rank = F.row_number().over(Window.partitionBy("lang", salt).orderBy("order"))
    candidates = materialize(
        with_sort_key.withColumn("rank", bucket_rank)
        .filter(f"rank <= {n}")
        .drop("rank")
    )
    ranked = number_rows(candidates, ["lang"], ["order"], "rank").withColumn(
        "rank", F.expr("rank + 1")
    )
    return ranked.filter(f"rank <= {n}").drop("order")
