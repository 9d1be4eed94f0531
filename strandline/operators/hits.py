"""Cleans, validates and exports tables of stored candidate hits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.functions.dna import count_bases
from strandline.functions.hits import first_failed_check, is_valid_hit
from strandline.operators.ranking import TIE_BREAK, mark_primary

STORED_TIE_BREAK = (*TIE_BREAK, "hit_id")


def sound_hits(hits: DataFrame, *columns: str) -> DataFrame:
    """Select `hit_id` and `columns` from the valid hits and deduplicate the rows."""
    return hits.filter(is_valid_hit()).select("hit_id", *columns).distinct()


def mark_stored_hits(hits: DataFrame, *columns: str) -> DataFrame:
    """Apply `mark_primary` to the valid hits of each `query_id`, keeping the ranking columns and `columns`."""
    valid_hits = hits.filter(is_valid_hit()).select(
        "query_id", "s1", *STORED_TIE_BREAK, *columns
    )
    return mark_primary(valid_hits, ["query_id"], STORED_TIE_BREAK)


def validate_hits(hits: DataFrame, targets: DataFrame) -> DataFrame:
    """Deduplicate hits and add `n_copies` and a validation `status`.

    In order of precedence, the status is the hit's first failed check, 'unknown_target' if its target is
    missing from `targets`, 'stale_target' if the target's name or length has changed, or 'ok'.
    """
    current_targets = targets.select(
        "target_id", F.expr("name AS _name"), count_bases("seq").alias("_length")
    )
    target_status = F.expr("""CASE WHEN _length IS NULL THEN 'unknown_target'
                WHEN tname != _name OR tlen != _length THEN 'stale_target'
                ELSE 'ok' END""")
    return (
        hits.groupBy(*hits.columns)
        .agg(F.expr("count(*) AS n_copies"))
        .join(current_targets, "target_id", "left")
        .select(
            *hits.columns,
            "n_copies",
            F.coalesce(first_failed_check(), target_status).alias("status"),
        )
    )


def to_hit_records(hits: DataFrame) -> DataFrame:
    """Convert hits to the compact eight-field record. Values that overflow 32 bits become null instead of wrapping."""
    return hits.selectExpr(
        "qname AS ctgname",
        *(f"try_cast({name} AS int) AS {name}" for name in ("qlen", "qstart", "qend")),
        "tname AS refname",
        *(f"try_cast({name} AS int) AS {name}" for name in ("matchlen", "maplen")),
        "try_cast(s1 AS int) AS s1score",
    )
