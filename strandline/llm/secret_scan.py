"""Detect credentials and distinguish copied examples from likely live secrets, using only built-in Spark functions.

Regex patterns generate candidates. Each value is hashed with SHA-256 before any shuffle, then classified by corpus
frequency: a value shared by many owners is a documentation example, while a rare, random-looking one is a leak.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.llm.corpus import (
    DOC_KEY,
    merge_spans,
    join_annotations,
    unwrap_with_text,
)
from strandline.runtime import broadcast_if_small, materialize


class Detector(NamedTuple):
    """A detection rule: a regex pattern, the capture group that holds the value, and the value's minimum length.

    Matches of a `base` detector are always reported. Other matches are reported only if classified as live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    base: bool = False


# Published formats of common credentials. The last detector matches any long token with digits and mixed-case letters.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
        base=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}", base=True),
    Detector("hex", r"[0-9a-f]{24,}", base=True),
    Detector(
        "vendor",
        r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{16,}",
    ),
    Detector("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    Detector("url", r"://[^\s:/@]++:([^\s/@]{6,}+)@", group=1),
    Detector(
        "key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]++)-----END [A-Z ]*PRIVATE KEY-----",
        group=1,
    ),
    Detector(
        "random",
        r"(?<![A-Za-z0-9])(?=[A-Za-z0-9]{24})(?=[A-Za-z]*+[0-9])(?=[A-Z0-9]*+[a-z])(?=[a-z0-9]*+[A-Z])[A-Za-z0-9]+",
    ),
)

# A value is a copied example if it appears under this many owners, or in this many repositories across multiple owners.
EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 20

# To be classified as live, a value needs at least this many distinct characters and no common placeholder words.
MIN_DISTINCT_CHARS = 6
PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|password|redacted|xxxx|123456"


def find_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = EXAMPLE_OWNERS,
    example_repositories: int = EXAMPLE_REPOSITORIES,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Return one row per candidate secret in `docs` (`doc_id`, `text`, and the columns named by `owner` and `repository`).

    Each detector's matches are leftmost and non-overlapping; matches of different detectors may overlap. Returns
    the key `doc`, `detector` (its index), `kind`, `base`, `start` and `end` (code points, half-open),
    `value_sha256`, the value's corpus-wide `n_owners` and `n_repositories`, `verdict` (`example`, otherwise
    `live` or `weak`) and `reported` (base or live).

    Null and empty texts have no candidates, and long texts are never truncated. Null owners and repositories are
    not counted. Duplicate rows yield each candidate once, and a null ID is treated like any other ID. Empty input
    returns no rows, and extra columns are ignored.
    """
    candidates = materialize(_find_candidates(docs, owner, repository, detectors))
    value_counts = candidates.groupBy("value_sha256").agg(
        F.count_distinct("owner").alias("n_owners"),
        F.count_distinct(
            F.expr("if(repository IS NULL, NULL, struct(owner, repository))")
        ).alias("n_repositories"),
    )
    is_example = f"n_owners >= {example_owners} OR (n_owners > 1 AND n_repositories >= {example_repositories})"
    return (
        candidates.drop("owner", "repository")
        .distinct()
        .join(broadcast_if_small(value_counts), "value_sha256")
        .withColumn(
            "verdict",
            F.expr(
                f"CASE WHEN {is_example} THEN 'example' WHEN plausible THEN 'live' ELSE 'weak' END"
            ),
        )
        .withColumn("reported", F.expr("base OR verdict = 'live'"))
        .drop("plausible")
    )


def redact(docs: DataFrame, secrets: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace the reported spans of `secrets` with `mask`, preserving all rows and columns of `docs`."""
    annotated_docs = join_annotations(
        docs, merge_spans(secrets.filter("reported").select("doc", "start", "end"))
    )
    unmasked_segments = F.zip_with(
        F.array_prepend("spans.end", 0),
        F.array_append("spans.start", F.length("row.text")),
        lambda start, end: F.substring("row.text", start + 1, end - start),
    )
    return unwrap_with_text(
        annotated_docs, F.coalesce(F.array_join(unmasked_segments, mask), "row.text")
    )


def _extract_matches(detector: Detector) -> Column:
    """Extract each match's value, along with the match width and preceding gap length used to compute offsets."""
    pattern = F.lit(detector.pattern)
    matches = F.arrays_zip(
        F.transform(F.split("text", detector.pattern), lambda gap: F.length(gap)).alias(
            "gap"
        ),
        F.transform(
            F.regexp_extract_all("text", pattern, 0), lambda match: F.length(match)
        ).alias("width"),
        F.regexp_extract_all("text", pattern, detector.group).alias("value"),
    )
    return F.when(F.col("text").rlike(detector.pattern), matches)


def _find_candidates(
    docs: DataFrame, owner: str, repository: str, detectors: Sequence[Detector]
) -> DataFrame:
    def get_detector_field(name: str) -> Column:
        return F.lit([getattr(detector, name) for detector in detectors])[
            F.col("detector")
        ]

    value = F.col("value")
    has_enough_distinct_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= MIN_DISTINCT_CHARS
    )
    key_cols = ["doc", "owner", "repository", "detector"]
    return (
        docs.select(
            F.expr(DOC_KEY).alias("doc"),
            F.col(owner).alias("owner"),
            F.col(repository).alias("repository"),
            F.array(*map(_extract_matches, detectors)).alias("found"),
        )
        .selectExpr(
            "doc",
            "owner",
            "repository",
            "posexplode_outer(found) AS (detector, matches)",
        )
        .selectExpr(*key_cols, "posexplode(matches) AS (number, match)")
        .select(*key_cols, "number", "match.*")
        .filter("width IS NOT NULL")
        .select(
            *key_cols,
            "number",
            "gap",
            "width",
            F.sha2(value, 256).alias("value_sha256"),
            (F.length(value) >= get_detector_field("min_chars")).alias("long_enough"),
            (has_enough_distinct_chars & ~value.rlike(PLACEHOLDER_PATTERN)).alias(
                "plausible"
            ),
        )
        .distinct()
        .withColumn(
            "end",
            F.expr(
                f"int(sum(gap + width) OVER (PARTITION BY {', '.join(key_cols)} ORDER BY number))"
            ),
        )
        .filter("long_enough")
        .select(
            *key_cols,
            get_detector_field("kind").alias("kind"),
            get_detector_field("base").alias("base"),
            F.expr("end - width AS start"),
            "end",
            "value_sha256",
            "plausible",
        )
    )
