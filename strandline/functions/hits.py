"""Row-level validation for hits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each failure reason to the SQL predicate that a valid hit must satisfy.
VALIDITY_CHECKS = {
    "bad_query_span": "0 <= qstart AND qstart < qend AND qend <= qlen",
    "bad_target_span": "0 <= tstart AND tstart < tend AND tend <= tlen",
    "bad_strand": "strand IN ('+', '-')",
    "bad_lengths": "0 < matchlen AND matchlen <= maplen",
    "no_score": "cm > 0 AND s1 > 0",
}


def is_valid_hit() -> Column:
    """Return whether a hit's spans, strand, lengths and scores are valid."""
    return F.expr(" AND ".join(VALIDITY_CHECKS.values()))


def first_failed_check() -> Column:
    """Return the name of the first validity check that a hit fails, or null if it passes all of them."""
    cases = " ".join(
        f"WHEN ({predicate}) IS NOT TRUE THEN '{reason}'"
        for reason, predicate in VALIDITY_CHECKS.items()
    )
    return F.expr(f"CASE {cases} END")
