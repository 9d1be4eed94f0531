"""Mark PCR duplicates so that each source molecule is counted once."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.runtime import broadcast_if_small, materialize

# Phred+33 encoding: a quality character's code point is its score plus this offset.
QUALITY_OFFSET = 33


def compute_unclipped_spans(extended_hits: DataFrame) -> DataFrame:
    """Compute each read's unclipped start and end on the target from the output of `extend_hits`.

    Errors near a read's ends shorten its alignment but not its unclipped span, which may extend beyond the target.
    """
    leading_clip = "aln_qstart"
    trailing_clip = "qlen - aln_qend"
    return extended_hits.selectExpr(
        "read_id",
        "target_id",
        "strand",
        f"aln_tstart - if(strand = '+', {leading_clip}, {trailing_clip}) AS outer_start",
        f"aln_tend + if(strand = '+', {trailing_clip}, {leading_clip}) AS outer_end",
    )


def mark_duplicates(reads: DataFrame, spans: DataFrame) -> DataFrame:
    """Group `reads` into duplicate sets by `sample` and span (from `compute_unclipped_spans`), and flag duplicates.

    Returns one row per read, with its sample, span and `set_size`. `qual_sum` is the sum of its quality scores, or 0
    unless there is one per base. The read with the highest sum, then the smallest id, is the set's `kept_read_id`; the
    rest are marked `duplicate`. A null sample is treated as its own group, and each unmapped read is a singleton set.
    """
    valid_qualities = F.expr("if(length(qual) = length(seq), qual, '')")
    scored_reads = reads.select(
        "read_id",
        "sample",
        F.arrow_udf(_sum_quality_scores, "bigint")(valid_qualities).alias("qual_sum"),
    )
    key_cols = ["sample", *spans.drop("read_id").columns]
    # Include the read id in the key of unmapped reads, so they neither form one duplicate set nor create a hot key.
    dedup_key = F.struct(
        *key_cols, F.expr("if(target_id IS NULL, read_id, NULL) AS unplaced")
    )
    keyed_reads = materialize(scored_reads.join(spans, "read_id", "left")).withColumn(
        "molecule", dedup_key
    )
    duplicate_sets = (
        keyed_reads.groupBy("molecule")
        .agg(
            F.expr("min(struct(-qual_sum, read_id)).read_id AS best"),
            F.expr("count(*) AS n"),
        )
        .filter("n > 1")
    )
    return keyed_reads.join(
        broadcast_if_small(duplicate_sets), "molecule", "left"
    ).selectExpr(
        "read_id",
        *key_cols,
        "qual_sum",
        "nvl(best, read_id) AS kept_read_id",
        "nvl(best != read_id, false) AS duplicate",
        "nvl(n, 1) AS set_size",
    )


def _sum_quality_scores(qualities: pa.Array) -> pa.Array:
    lengths = pc.utf8_length(qualities).to_numpy().astype(np.int64)
    code_points = np.frombuffer(
        "".join(qualities.to_pylist()).encode("utf-32-le"), "<u4"
    )
    sums = np.add.reduceat(
        np.append(code_points, np.uint32(0)),
        np.cumsum(lengths) - lengths,
        dtype=np.int64,
    )
    return pa.array(np.where(lengths > 0, sums - QUALITY_OFFSET * lengths, 0))
