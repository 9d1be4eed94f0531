"""Detect benchmark contamination in documents using a set-similarity join with prefix filtering.

Each sliding window of a benchmark item is a set of positional shingles. Any document span that contains enough
of them must contain one of the window's rarest shingles (its prefix). The join therefore uses only prefix shingles,
prunes candidate pairs with length and position filters, and verifies the rest word by word.

Windows that belong to the same set of items share a join key, `owners`. A document is joined to those items once,
however many of the windows it matches, so a long preamble shared by a whole benchmark costs no more than one window.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.llm.corpus import DOC_KEY, DOC_KEY_TYPE, merge_spans, filter_by_keys
from strandline.llm.sieve import build_bloom_filter, probe_bloom_filter
from strandline.llm.words import (
    PLAIN_WORD_CLASSES,
    PLAIN_WORD_PATTERN,
    TokenizedTexts,
    to_list_array,
    rebatch_by_bytes,
)
from strandline.runtime import broadcast_if_small, materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
MIN_HIT_PERCENT = 5

# 128-bit hash of a set of item IDs, aggregated with XOR to avoid collecting the set.
_ITEM_SET_HASH_SQL = "struct(bit_xor(xxhash64(1, item_id)) AS high, bit_xor(xxhash64(2, item_id)) AS low) AS owners"

_PROBE_SCHEMA = f"doc {DOC_KEY_TYPE}, n_words bigint, position bigint, shingle bigint, lead bigint, context binary"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    containment_percent: int = 100,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Compute the word overlap of each row of `docs` (`doc_id`, `text`) with `benchmark` (`item_id`, `text`).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is `window_words`
    consecutive words of an item, or the whole item if it is shorter. It matches any document span of the same
    length that has at least `containment_percent` of its shingles at the same offsets; 100 requires an exact match.

    Returns `doc_id`, `n_words`, `n_hit` (words covered by any match), the matched `spans` (half-open ranges of
    word positions), the sorted `item_ids`, `contaminated` (true if there is a match and at least
    `min_hit_percent` of the words are covered), and the document key `doc`.

    Null or empty texts have no words in either table, and long texts are never truncated. Each input row
    produces one output row, including duplicates and rows with a null ID. Duplicate items count once. Items with
    a null ID still match but are omitted from `item_ids`. An empty benchmark matches nothing, and an empty `docs`
    returns no rows. Other columns are ignored.
    """
    if not 0 < containment_percent <= 100:
        raise ValueError("containment_percent must lie in 1..100")
    texts = docs.selectExpr(f"{DOC_KEY} AS doc", "text")
    item_windows = materialize(_build_item_windows(benchmark, window_words))
    windows = materialize(
        item_windows.groupBy("words", "size", "shingles").agg(
            F.expr(_ITEM_SET_HASH_SQL)
        )
    )
    sizes = [row.size for row in windows.select("size").distinct().collect()]
    prefixes = broadcast_if_small(
        _select_prefix_shingles(windows, texts, sizes, containment_percent)
    )

    probe_fn = partial(
        _generate_probes,
        sieve=build_bloom_filter(prefixes.select("shingle")),
        sizes=sizes,
        reach=window_words - 1,
    )
    probes = materialize(texts.mapInArrow(probe_fn, _PROBE_SCHEMA))
    matches = materialize(_verify_candidates(probes.join(prefixes, "shingle")))
    # Force a sort-merge join: Spark estimates the windows' size from the much smaller items and would broadcast them.
    item_owners = item_windows.select("words", "item_id").join(
        windows.select("words", "owners").hint("merge"), "words"
    )
    matched_items = (
        matches.select("doc", "owners")
        .distinct()
        .join(
            materialize(item_owners.select("owners", "item_id").distinct()).hint(
                "merge"
            ),
            "owners",
        )
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return (
        probes.filter("shingle IS NULL")
        .join(merge_spans(matches).join(matched_items, "doc"), "doc", "left")
        .selectExpr(
            "doc.doc_id",
            "n_words",
            "nvl(n_covered, 0) AS n_hit",
            "nvl(spans, array()) AS spans",
            "nvl(item_ids, array()) AS item_ids",
            f"nvl(100 * n_covered >= {min_hit_percent} * n_words, false) AS contaminated",
            "doc",
        )
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` flags as contaminated, preserving all columns."""
    contamination = find_contamination(docs, benchmark, **options)
    return filter_by_keys(
        docs, contamination.filter("contaminated").select("doc"), "anti"
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(
        F.translate(text, ascii_uppercase, ascii_lowercase),
        F.lit(PLAIN_WORD_PATTERN),
        0,
    )


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct windows, with their `words` and ordered `shingles` of `size` words each."""
    shingle_words = min(SHINGLE_WORDS, window_words)

    @F.arrow_udf("array<bigint>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, PLAIN_WORD_CLASSES, lower=True)
        start_indices, hashes = words.shingles(shingle_words)
        return to_list_array(words.per_text(start_indices), hashes.view(np.int64))

    return (
        benchmark.select(
            "item_id",
            _tokenize(F.col("text")).alias("words"),
            hash_shingles("text").alias("shingles"),
        )
        .filter("size(words) > 0")
        .selectExpr(
            "*",
            f"least(size(words), {window_words}) AS width",
            f"least(size(words), {shingle_words}) AS size",
        )
        .withColumn("first", F.expr("explode(sequence(1, size(words) - width + 1))"))
        .selectExpr(
            "item_id",
            "size",
            "slice(words, first, width) AS words",
            "slice(shingles, first, width - size + 1) AS shingles",
        )
        .distinct()
    )


def _select_prefix_shingles(
    windows: DataFrame, texts: DataFrame, sizes: Sequence[int], containment_percent: int
) -> DataFrame:
    """Select each distinct window's rarest shingles by corpus frequency, enough that any match must contain one."""
    shingles = windows.selectExpr(
        "words",
        "owners",
        "size",
        "size(shingles) AS n_shingles",
        f"(size(shingles) * {containment_percent} + 99) div 100 AS needed",
        "posexplode(shingles) AS (offset, shingle)",
    )
    count_fn = partial(
        _count_shingles,
        sieve=build_bloom_filter(shingles.select("shingle").distinct()),
        sizes=sizes,
    )
    partial_counts = texts.select("text").mapInArrow(
        count_fn, "shingle bigint, frequency bigint"
    )
    frequencies = partial_counts.groupBy("shingle").agg(
        F.sum("frequency").alias("frequency")
    )
    return (
        shingles.join(frequencies, "shingle", "left")
        .withColumn(
            "rank",
            F.expr(
                "row_number() OVER (PARTITION BY words ORDER BY frequency, shingle, offset)"
            ),
        )
        .filter("rank <= n_shingles - needed + 1 AND frequency IS NOT NULL")
        .select("shingle", "offset", "words", "owners", "size", "n_shingles", "needed")
    )


def _bloom_filter_shingles(
    words: TokenizedTexts, sieve: Broadcast, sizes: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for size in sizes:
        start_indices, hashes = words.ngrams(size)
        is_candidate = probe_bloom_filter(sieve, hashes)
        yield start_indices[is_candidate], hashes[is_candidate].view(np.int64)


def _count_shingles(
    batches: Iterator[pa.RecordBatch], sieve: Broadcast, sizes: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        for _, hashes in _bloom_filter_shingles(
            TokenizedTexts(batch["text"], PLAIN_WORD_CLASSES, lower=True), sieve, sizes
        ):
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["shingle", "frequency"]
            )


def _generate_probes(
    batches: Iterator[pa.RecordBatch],
    sieve: Broadcast,
    sizes: Sequence[int],
    reach: int,
) -> Iterator[pa.RecordBatch]:
    """Emit one null-shingle row per text, plus one row per candidate prefix shingle with its surrounding words."""
    column_names = ["doc", "n_words", "position", "shingle", "lead", "context"]
    for batch in rebatch_by_bytes(batches):
        words = TokenizedTexts(batch["text"], PLAIN_WORD_CLASSES, lower=True)
        null_columns = [
            pa.nulls(len(batch), dtype)
            for dtype in (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        ]
        yield pa.record_batch([batch["doc"], words.counts, *null_columns], column_names)
        for start_indices, hashes in _bloom_filter_shingles(words, sieve, sizes):
            doc_indices = words.owner[start_indices]
            positions = words.position[start_indices]
            n_preceding = np.minimum(positions, reach)
            last_indices = np.minimum(
                start_indices + reach, words.bounds[doc_indices + 1] - 1
            )
            byte_ranges = zip(
                words.starts[start_indices - n_preceding].tolist(),
                words.ends[last_indices].tolist(),
                strict=True,
            )
            context = pa.array(
                [words.raw[start:end] for start, end in byte_ranges], pa.binary()
            )
            doc_keys = batch["doc"].take(doc_indices)
            yield pa.record_batch(
                [
                    doc_keys,
                    words.counts[doc_indices],
                    positions,
                    hashes,
                    n_preceding,
                    context,
                ],
                column_names,
            )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose window, aligned on the shingle, is within the document and meets the containment threshold."""
    overlap_sql = "size(filter(sequence(1, n_shingles), i -> slice(stretch, i, size) = slice(words, i, size)))"
    context_words = _tokenize(F.col("context").cast("string"))
    return (
        candidates.selectExpr(
            "*", "position - offset AS start", "position - offset + size(words) AS end"
        )
        .filter("size(words) <= n_words AND start >= 0 AND end <= n_words")
        .withColumn(
            "stretch",
            F.slice(context_words, F.expr("int(lead - offset + 1)"), F.size("words")),
        )
        .filter(f"stretch = words OR (needed < n_shingles AND {overlap_sql} >= needed)")
        .select("doc", "start", "end", "owners")
    )
