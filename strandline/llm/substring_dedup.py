"""Remove exact and near-duplicate passages that appear in an earlier document, using collinear chaining.

The first pass uses the minimizers of each text's word k-mers as seeds. Each seed is joined to its first occurrence
in the corpus, so the number of matches is linear rather than quadratic in the number of copies. Matches are chained
per document pair, and each chain is aligned using only the tiles (fixed-size blocks of words) that it overlaps. An
exact search handles regions whose shared seeds produced no passage, for example when several earlier documents each
contain a part. This pass finds most duplicates cheaply.

The second pass covers the remaining words. Every shorter k-mer is a seed and is joined to all its earlier
occurrences, and the matches are chained and aligned in the same way. Only seeds that are too frequent for this join
fall back to an exact step (`fuzzy_search`).
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.kernels.batches import find_run_starts, rebatch_by_group
from strandline.llm.collinear import align_chain, chain_runs
from strandline.llm.corpus import (
    SMALL_BATCH_CONF,
    merge_spans,
    filter_by_keys,
    join_annotations,
)
from strandline.llm.fuzzy_search import (
    PassageLimits,
    find_best_extensions,
    passages_at_frequent_seeds,
    find_passages_through_seeds,
    find_shared_seeds,
)
from strandline.llm.sieve import build_bloom_filter, probe_bloom_filter
from strandline.llm.words import (
    TokenizedTexts,
    expand_counts,
    to_list_array,
    mix64,
    flag_duplicates,
    rebatch_by_bytes,
    hash_windows,
)
from strandline.runtime import (
    broadcast_if_small,
    materialize,
    get_parallelism,
    with_default_conf,
)

MIN_PASSAGE_WORDS = 50
MAX_EDIT_PERCENT = 20

# Each window of `SEED_WINDOW` consecutive k-mers selects one seed, so any exact 17-word match shares a seed.
SEED_WORDS = 6
SEED_WINDOW = 12

TILE_WORDS = 128

# Each step is materialized, so Spark can delete its shuffle files immediately instead of keeping them all until the end.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_PASSAGE_COLUMNS = [
    "doc_id",
    "source_id",
    "start",
    "end",
    "source_start",
    "source_end",
    "edits",
]
_OCCURRENCE_SCHEMA = "hash bigint, doc_id bigint, position int, is_first boolean"
_CHAIN_SCHEMA = "doc_id bigint, source_id bigint, start bigint, end bigint, runs array<array<bigint>>"


def find_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_PASSAGE_WORDS,
    max_edit_percent: int = MAX_EDIT_PERCENT,
) -> DataFrame:
    """Find passages in `docs` (`doc_id`, `text`) that also appear in a document with a smaller ID.

    Words are split on whitespace and compared after ASCII lowercasing. A passage has at least `min_words` words
    and differs from its source in at most `max_edit_percent` percent of them. Every exact duplicate is found,
    though up to `SEED_WINDOW` - 1 words may be missed at either end. A fuzzy match starts and ends with matching
    words. A fuzzy match of `min_words` words is always at least partly covered, wherever its edits are; a longer
    one can be missed if none of its `min_words`-word windows qualifies.

    Returns `doc_id`, `source_id`, `start`, `end`, `source_start`, `source_end` (word positions, half-open) and
    `edits`. A document's passages may overlap. Repeats within a single document are not reported. If several
    documents contain a passage verbatim, the one with the smallest ID is the source.

    Null and empty texts have no passages, and long texts are never truncated. Duplicate rows count once. Rows
    whose ID is null or maps to different texts are excluded both as duplicates and as sources. Empty input
    returns no rows, and extra columns are ignored.
    """
    if min_words < SEED_WORDS + SEED_WINDOW - 1:
        raise ValueError(f"min_words must be at least {SEED_WORDS + SEED_WINDOW - 1}")
    limits = PassageLimits(min_words, max_edit_percent)
    texts = _get_unambiguous_texts(
        with_default_conf(
            docs.select("doc_id", "text"), SHUFFLE_CLEANUP_CONF | SMALL_BATCH_CONF
        )
    )
    chains = _chain_anchors(
        _find_anchors(texts), partial(_chain_minimizers, min_words=min_words)
    )
    aligned = materialize(
        _align_chains(chains.filter("source_id IS NOT NULL"), texts, limits).distinct()
    )
    uncovered_ranges = _find_uncovered_ranges(
        chains.filter("source_id IS NULL"), aligned, min_words
    )
    passages = aligned.unionByName(
        materialize(_find_exact_passages(uncovered_ranges, texts, min_words))
    )

    exact_spans = (
        passages.filter("edits = 0")
        .groupBy("doc_id")
        .agg(F.expr("collect_list(struct(start, end)) AS exact"))
    )
    covered_spans = merge_spans(
        passages.selectExpr("doc_id AS doc", "start", "end")
    ).selectExpr("doc AS doc_id", "spans")
    shared_seeds = find_shared_seeds(
        texts, covered_spans.join(exact_spans, "doc_id", "left"), limits
    )
    chains = _chain_anchors(
        shared_seeds.selectExpr("doc_id", "position", "inline(sources)"),
        partial(_chain_seeds, limits=limits),
    )
    fuzzy = materialize(_align_chains(chains, texts, limits, thorough=True))
    return passages.unionByName(
        _drop_nested_passages(
            fuzzy.unionByName(passages_at_frequent_seeds(texts, shared_seeds, limits))
        )
    )


def dedup_substrings(docs: DataFrame, **options: int) -> DataFrame:
    """Remove the passages found by `find_repeated_passages` from each row of `docs`, keeping first occurrences.

    Returns `doc_id`, `n_words`, `n_removed`, the removed `spans` (word positions), the sorted `source_ids`,
    and the remaining `text`, which is otherwise unchanged. Each input row produces one output row, null texts
    stay null, and empty input returns no rows.
    """
    passages = materialize(
        find_repeated_passages(docs, **options).withColumnRenamed("doc_id", "doc")
    )
    sources = passages.groupBy("doc").agg(
        F.sort_array(F.collect_set("source_id")).alias("source_ids")
    )
    annotated_docs = join_annotations(
        docs, merge_spans(passages).join(sources, "doc"), key="doc_id"
    ).selectExpr(
        "bigint(doc) AS doc_id",
        "nvl(n_covered, 0) AS n_removed",
        "nvl(spans, array()) AS spans",
        "nvl(source_ids, array()) AS source_ids",
        "row.text",
    )
    remove_spans_udf = F.arrow_udf(_remove_spans, "n_words bigint, text string")
    return annotated_docs.withColumn("cut", remove_spans_udf("text", "spans")).select(
        "doc_id", "cut.n_words", "n_removed", "spans", "source_ids", "cut.text"
    )


def _get_unambiguous_texts(docs: DataFrame) -> DataFrame:
    """Return one row per ID that maps to a single text. Texts are aggregated only for duplicate IDs."""
    texts = docs.selectExpr("bigint(doc_id)", "text").filter("doc_id IS NOT NULL")
    duplicate_ids = materialize(
        texts.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return texts
    deduplicated = (
        filter_by_keys(texts, duplicate_ids, "semi", key="doc_id")
        .groupBy("doc_id")
        .agg(
            F.first("text").alias("text"),
            F.expr("min(xxhash64(text)) = max(xxhash64(text)) AS alike"),
        )
    )
    return filter_by_keys(texts, duplicate_ids, "anti", key="doc_id").union(
        deduplicated.filter("alike").drop("alike")
    )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages that are fully contained in another passage of the same document."""
    window_spec = "PARTITION BY doc_id ORDER BY start, end DESC, edits, source_id, source_start, source_end"
    max_previous_end = F.expr(
        f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        passages.withColumn("reached", max_previous_end)
        .filter("end > nvl(reached, 0)")
        .drop("reached")
    )


def _build_occurrence_batch(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    indices: np.ndarray,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    doc_id = batch["doc_id"].take(words.owner[indices])
    position = words.position[indices].astype(np.int32)
    is_first = ~flag_duplicates(hashes, words.owner[indices])[0]
    columns = [hashes.view(np.int64), doc_id, position, is_first]
    return pa.record_batch(columns, ["hash", "doc_id", "position", "is_first"])


def _get_first_occurrences(occurrences: DataFrame) -> DataFrame:
    """Materialize the first occurrence of each hash that appears in multiple documents."""
    # With one occurrence per hash and document, the aggregates are plain numbers, so Spark avoids a sort-based aggregation.
    agg_exprs = (
        "min(doc_id) AS source_id",
        "min_by(position, doc_id) AS source_position",
        "max(doc_id) AS last_id",
    )
    first_occurrences = (
        occurrences.filter("is_first").groupBy("hash").agg(*map(F.expr, agg_exprs))
    )
    return materialize(first_occurrences.filter("source_id < last_id").drop("last_id"))


def _join_first_occurrence(
    occurrences: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Join each occurrence to its hash's row from `_get_first_occurrences`, if that is in an earlier document."""
    # Both join sides come directly from a shuffle, so Spark can split the skewed partition of a hot hash.
    return (
        occurrences.join(first_occurrences.hint("merge"), "hash")
        .filter("source_id < doc_id")
        .drop("hash", "is_first")
    )


def _find_anchors(texts: DataFrame) -> DataFrame:
    first_occurrences = _get_first_occurrences(
        texts.mapInArrow(_extract_seeds, _OCCURRENCE_SCHEMA)
    )
    candidates = texts.mapInArrow(
        partial(
            _extract_seeds, sieve=build_bloom_filter(first_occurrences.select("hash"))
        ),
        _OCCURRENCE_SCHEMA,
    )
    return _join_first_occurrence(candidates, first_occurrences)


def _extract_seeds(
    batches: Iterator[pa.RecordBatch], sieve: Broadcast | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield the minimizer of each k-mer window. Its index is packed into the low bits of the value being minimized."""
    for batch in rebatch_by_bytes(batches):
        words = TokenizedTexts(batch["text"], lower=True)
        kmers = hash_windows(words.hashes, SEED_WORDS)
        ranks = kmers << 32 | np.arange(len(kmers), dtype=np.uint64)
        n_windows = max(len(kmers) - SEED_WINDOW + 1, 0)
        min_ranks = ranks[:n_windows].copy()
        for offset in range(1, SEED_WINDOW):
            np.minimum(min_ranks, ranks[offset : offset + n_windows], out=min_ranks)
        in_one_text = (
            words.owner[:n_windows] == words.owner[SEED_WORDS + SEED_WINDOW - 2 :]
        )
        indices = (min_ranks[in_one_text] & 0xFFFFFFFF).view(np.int64)
        indices = indices[find_run_starts(indices)]
        indices = (
            indices
            if sieve is None
            else indices[probe_bloom_filter(sieve, kmers[indices])]
        )
        yield _build_occurrence_batch(batch, words, indices, kmers[indices])


def _chain_anchors(
    anchors: DataFrame,
    chain_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> DataFrame:
    """Chain anchors per document. Anchors per seed are bounded, so each group's size is bounded by the document's length."""
    by_document = anchors.repartition(get_parallelism(anchors.sparkSession), "doc_id")
    return materialize(
        by_document.sortWithinPartitions("doc_id", "position").mapInArrow(
            chain_fn, _CHAIN_SCHEMA
        )
    )


def _iter_anchor_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    columns = ("doc_id", "source_id", "position", "source_position")
    for batch in rebatch_by_group(batches, ["doc_id"], min_rows=50_000):
        yield np.array([batch[name].to_numpy() for name in columns], np.int64)


def _chain_minimizers(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's chains, plus rows with a null source for regions in which every seed is shared."""
    for anchors in _iter_anchor_arrays(batches):
        doc, source, x, y = anchors
        shared_regions = [
            (doc[first], None, x[first], x[last] + SEED_WORDS, None)
            for first, last in zip(*_find_dense_runs(x, SEED_WINDOW, doc), strict=True)
            if x[last] + SEED_WORDS - x[first] + 2 * (SEED_WINDOW - 1) >= min_words
        ]
        order = np.lexsort((x, source, doc))
        # A run of one repeated word has a seed at every position, all with the same source position. Keep only the first.
        order = order[find_run_starts(doc[order], source[order], y[order])]
        yield _build_chain_batch(
            [
                *shared_regions,
                *_build_chains(anchors[:, order], SEED_WORDS, SEED_WINDOW),
            ]
        )


def _chain_seeds(
    batches: Iterator[pa.RecordBatch], limits: PassageLimits
) -> Iterator[pa.RecordBatch]:
    """Yield the chains of each document pair, using only matches that are dense enough to belong to a passage."""
    for anchors in _iter_anchor_arrays(batches):
        doc, source, x, _ = anchors = anchors[:, np.lexsort(anchors[::-1])]
        pair_idx, _ = expand_counts(
            np.diff(find_run_starts(doc, source), append=len(x))
        )
        doc, source, x, y = anchors = anchors[:, limits.among_enough_seeds(pair_idx, x)]
        if len(x):
            yield _build_chain_batch(
                _build_chains(
                    anchors[:, np.lexsort((x, x - y, source, doc))],
                    limits.seed_words,
                    1,
                )
            )


def _build_chains(
    anchors: np.ndarray, seed_words: int, max_step: int
) -> Iterator[tuple]:
    """Yield chains of two or more seeds. Neighboring anchors on the same diagonal are first merged into runs."""
    doc, source, x, y = anchors
    first_rows, last_rows = _find_dense_runs(x, max_step, doc, source, x - y)
    order = np.lexsort(anchors[::-1, first_rows])
    first_rows = first_rows[order]
    last_rows = last_rows[order]
    runs = np.column_stack(
        [x[first_rows], y[first_rows], x[last_rows] + seed_words - x[first_rows]]
    ).tolist()
    doc, source = doc[first_rows], source[first_rows]
    for first, end in pairwise([*find_run_starts(doc, source).tolist(), len(runs)]):
        for chain in chain_runs(runs[first:end], seed_words):
            if len(chain) > 1 or chain[0][2] > seed_words:
                yield doc[first], source[first], chain[0][0], max(
                    start + n for start, _, n in chain
                ), chain


def _build_chain_batch(rows: Iterable[tuple]) -> pa.RecordBatch:
    int_fields = dict.fromkeys(("doc_id", "source_id", "start", "end"), pa.int64())
    struct_type = pa.struct({**int_fields, "runs": pa.list_(pa.list_(pa.int64()))})
    return pa.RecordBatch.from_struct_array(pa.array(list(rows), struct_type))


def _find_dense_runs(
    positions: np.ndarray, max_step: int, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last row index of each run of equal keys whose seeds are at most `max_step` apart."""
    segment_ids = np.cumsum(np.diff(positions, prepend=0) > max_step)
    first_rows = find_run_starts(segment_ids, *keys)
    return first_rows, np.append(first_rows[1:], len(positions)) - 1


def _align_chains(
    chains: DataFrame, texts: DataFrame, limits: PassageLimits, thorough: bool = False
) -> DataFrame:
    """Align `chains` into passages. If `thorough`, a segment that fails as a whole is retried from each of its runs."""
    schema = ", ".join(f"{name} bigint" for name in _PASSAGE_COLUMNS)
    align_fn = partial(_align_batches, limits=limits, thorough=thorough)
    return _with_excerpts(chains, texts, flank=limits.reach).mapInArrow(
        align_fn, schema
    )


def _with_excerpts(chains: DataFrame, texts: DataFrame, flank: int) -> DataFrame:
    """Add the word hashes around each chain in both the document and its source, with each excerpt's start offset.

    A match that extends beyond the flank has seeds there, so other chains or the exact search will cover it.
    """
    key_cols = ["doc_id", "source_id", "start", "source_start"]
    chains = chains.withColumn("source_start", F.expr("runs[0][1]"))
    source_end_sql = "array_max(transform(runs, run -> run[1] + run[2]))"
    sides_sql = f"stack(2, false, doc_id, start, end, true, source_id, source_start, {source_end_sql})"
    tiles_sql = f"sequence(greatest(low - {flank}, 0) div {TILE_WORDS}, (high + {flank} - 1) div {TILE_WORDS})"
    chain_tiles = chains.selectExpr(
        *key_cols, f"{sides_sql} AS (in_source, owner, low, high)"
    ).selectExpr(*key_cols, "in_source", "owner", f"explode({tiles_sql}) AS tile")
    tiles_by_doc = (
        chain_tiles.select("owner", "tile")
        .distinct()
        .groupBy("owner")
        .agg(F.collect_list("tile").alias("tiles"))
    )
    texts_with_tiles = texts.toDF("owner", "text").join(
        broadcast_if_small(tiles_by_doc), "owner"
    )

    def build_excerpt_aggs(name: str, condition: str) -> list:
        return [
            F.expr(
                f"flatten(sort_array(collect_list((tile, words)) FILTER (WHERE {condition})).words) AS {name}"
            ),
            F.expr(
                f"{TILE_WORDS} * min(tile) FILTER (WHERE {condition}) AS {name}_offset"
            ),
        ]

    tile_words = texts_with_tiles.mapInArrow(
        _extract_tiles, "owner bigint, tile bigint, words array<int>"
    )
    return (
        chain_tiles.join(tile_words.hint("merge"), ["owner", "tile"])
        .groupBy(*key_cols)
        .agg(
            *build_excerpt_aggs("text", "NOT in_source"),
            *build_excerpt_aggs("source", "in_source"),
        )
        .join(chains.drop("end"), key_cols)
    )


def _extract_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        words = TokenizedTexts(batch["text"], lower=True)
        text_idx, _ = expand_counts(batch["tiles"].value_lengths().to_numpy())
        tiles = batch["tiles"].flatten().to_numpy()
        sizes = np.clip(words.counts[text_idx] - TILE_WORDS * tiles, 0, TILE_WORDS)
        tile_idx, offsets = expand_counts(sizes)
        hashes = words.hashes[
            (words.bounds[text_idx] + TILE_WORDS * tiles)[tile_idx] + offsets
        ].astype(np.int32)
        yield pa.record_batch(
            {
                "owner": batch["owner"].take(text_idx),
                "tile": tiles,
                "words": to_list_array(sizes, hashes),
            }
        )


def _align_batches(
    batches: Iterator[pa.RecordBatch], limits: PassageLimits, thorough: bool
) -> Iterator[pa.RecordBatch]:
    min_words = limits.min_words
    max_edit_percent = limits.max_edit_percent
    for batch in batches:
        passages, flanks, seeds, contexts = [], [], [], []
        chain_columns = (
            batch.select(
                ["doc_id", "source_id", "text_offset", "source_offset", "runs"]
            )
            .to_pydict()
            .values()
        )
        for text, source, doc_id, source_id, x0, y0, runs in zip(
            batch["text"], batch["source"], *chain_columns, strict=True
        ):
            excerpts = (
                text.values.to_numpy().tolist(),
                source.values.to_numpy().tolist(),
            )
            uncovered_runs = chain = [(x - x0, y - y0, n) for x, y, n in runs]
            for x, x_end, y, y_end, edits in align_chain(*excerpts, chain):
                if x_end - x >= min_words and 100 * edits <= max_edit_percent * (
                    x_end - x
                ):
                    passages.append(
                        (
                            doc_id,
                            source_id,
                            x0 + x,
                            x0 + x_end,
                            y0 + y,
                            y0 + y_end,
                            edits,
                        )
                    )
                    flanks += [
                        _extract_flanks(text, x, x_end, min_words),
                        _extract_flanks(source, y, y_end, min_words),
                    ]
                    uncovered_runs = [
                        run for run in uncovered_runs if not x <= run[0] < x_end
                    ]
            for x, y, _ in uncovered_runs if thorough else ():
                seeds.append((doc_id, source_id, x0 + x, y0 + y))
                contexts += [
                    _extract_seed_context(text, x, limits),
                    _extract_seed_context(source, y, limits),
                ]
        if seeds:
            doc, source, x, y = np.array(seeds).T
            pair_idx, *bounds, edits = find_passages_through_seeds(
                np.array(contexts[::2]), np.array(contexts[1::2]), limits
            )
            spans = (
                origin[pair_idx] + bound
                for origin, bound in zip((x, x, y, y), bounds, strict=True)
            )
            yield pa.record_batch(
                [doc[pair_idx], source[pair_idx], *spans, edits], _PASSAGE_COLUMNS
            )

        columns = np.array(passages, np.int64).reshape(-1, 7).T
        _, _, start, end, source_start, source_end, edits = columns
        flanks = np.array(flanks, np.int32).reshape(-1, 2, 2, min_words)
        # Chain alignment stops where edits are dense. Extend the passage as long as matching words outweigh the edits.
        for side, (sign, bound, source_bound) in enumerate(
            [(-1, start, source_start), (1, end, source_end)]
        ):
            edit_budget = (
                max_edit_percent
                * (end - start + np.arange(min_words + 1)[:, None])
                // 100
                - edits
            )
            n, n_source, extra_edits = find_best_extensions(
                flanks[:, 0, side], flanks[:, 1, side], limits.max_edits, edit_budget
            )
            bound += sign * n
            source_bound += sign * n_source
            edits += extra_edits
        yield pa.record_batch(list(columns), _PASSAGE_COLUMNS)


def _extract_flanks(excerpt: pa.ListScalar, start: int, end: int, n: int) -> np.ndarray:
    """Return the `n` words before a span (reversed) and the `n` words after it, zero-padded."""
    words = excerpt.values.to_numpy()
    flanks = np.zeros((2, n), np.int32)
    for flank, segment in zip(
        flanks, (words[:start][::-1][:n], words[end : end + n]), strict=True
    ):
        flank[: len(segment)] = segment
    return flanks


def _extract_seed_context(
    excerpt: pa.ListScalar, seed: int, limits: PassageLimits
) -> np.ndarray:
    """Return the zero-padded words around a seed, as an input row for `find_passages_through_seeds`."""
    words = excerpt.values.to_numpy()
    context = np.zeros(2 * limits.reach + limits.seed_words, np.int32)
    segment = words[max(seed - limits.reach, 0) : seed - limits.reach + len(context)]
    context[max(limits.reach - seed, 0) :][: len(segment)] = segment
    return context


def _find_uncovered_ranges(
    shared_regions: DataFrame, passages: DataFrame, min_words: int
) -> DataFrame:
    """Return each document's `ranges` of possible start positions for exact duplicates not covered by `passages`."""
    covered_spans = merge_spans(
        passages.selectExpr("doc_id AS doc", "start", "end")
    ).selectExpr("doc AS doc_id", "spans")
    gaps_sql = (
        "arrays_zip(array_prepend(spans.end, start), array_append(spans.start, end))"
    )
    margin = SEED_WINDOW - 1
    return (
        shared_regions.join(covered_spans, "doc_id", "left")
        .withColumn(
            "spans",
            F.expr(
                "filter(nvl(spans, array()), span -> span.start < end AND span.end > start)"
            ),
        )
        .selectExpr("doc_id", "start", "end", f"inline({gaps_sql}) AS (low, high)")
        .filter("low < high")
        .selectExpr(
            "doc_id",
            f"greatest(low - {min_words - 1}, start - {margin}, 0) AS first",
            f"least(high - 1, end + {margin - min_words}) AS last",
        )
        .filter("first <= last")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    )


def _find_exact_passages(
    uncovered_ranges: DataFrame, texts: DataFrame, min_words: int
) -> DataFrame:
    """Search the whole corpus for every n-gram of `min_words` words that starts in `uncovered_ranges`."""
    query_texts = texts.join(broadcast_if_small(uncovered_ranges), "doc_id")
    query_ngrams = materialize(
        query_texts.mapInArrow(
            partial(_extract_ngrams_in_ranges, n=min_words), _OCCURRENCE_SCHEMA
        )
    )
    search_fn = partial(
        _extract_ngrams_in_filter,
        n=min_words,
        sieve=build_bloom_filter(query_ngrams.select("hash")),
    )
    matches = _join_first_occurrence(
        query_ngrams,
        _get_first_occurrences(texts.mapInArrow(search_fn, _OCCURRENCE_SCHEMA)),
    ).selectExpr(
        "struct(doc_id, source_id, bigint(source_position - position) AS shift) AS doc",
        "bigint(position) AS start",
        f"position + {min_words}L AS end",
    )
    return (
        merge_spans(matches)
        .selectExpr("doc.*", "inline(spans)")
        .selectExpr(
            "*",
            "start + shift AS source_start",
            "end + shift AS source_end",
            "0L AS edits",
        )
        .drop("shift")
    )


def _extract_ngrams_in_ranges(
    batches: Iterator[pa.RecordBatch], n: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        words = TokenizedTexts(batch["text"], lower=True)
        text_idx, _ = expand_counts(batch["ranges"].value_lengths().to_numpy())
        first, last = (
            batch["ranges"].flatten().field(name).to_numpy()
            for name in ("first", "last")
        )
        range_idx, offsets = expand_counts(
            np.maximum(np.minimum(last, words.counts[text_idx] - n) - first + 1, 0)
        )
        indices = (words.bounds[text_idx] + first)[range_idx] + offsets
        yield _build_occurrence_batch(
            batch, words, indices, _hash_ngrams(words, n)[indices]
        )


def _extract_ngrams_in_filter(
    batches: Iterator[pa.RecordBatch], n: int, sieve: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        words = TokenizedTexts(batch["text"], lower=True)
        hashes = _hash_ngrams(words, n)
        indices = probe_bloom_filter(sieve, hashes)
        indices = indices[words.owner[indices] == words.owner[indices + n - 1]]
        yield _build_occurrence_batch(batch, words, indices, hashes[indices])


def _hash_ngrams(words: TokenizedTexts, n: int) -> np.ndarray:
    """Hash every window of `n` consecutive words by combining the hashes of the k-mers that cover it."""
    kmers = hash_windows(words.hashes, SEED_WORDS)
    n_windows = max(len(words.hashes) - n + 1, 0)
    offsets = np.append(np.arange(0, n - SEED_WORDS, SEED_WORDS), n - SEED_WORDS)
    return mix64(
        sum(
            kmers[i : i + n_windows] * weight
            for i, weight in zip(offsets, mix64(offsets) | 1, strict=True)
        )
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text's original word count, and the text with its spans and their trailing whitespace removed."""
    chunks = []
    for batch in rebatch_by_bytes([pa.record_batch({"text": texts, "spans": spans})]):
        words = TokenizedTexts(batch["text"])
        has_spans = pc.greater(batch["spans"].value_lengths(), 0)
        cleaned = []
        for text_idx, text_spans in zip(
            np.flatnonzero(has_spans),
            batch["spans"].filter(has_spans).to_pylist(),
            strict=True,
        ):
            start, end = words.offsets[text_idx : text_idx + 2]
            word_bounds = [
                words.bounds[text_idx] + span[field]
                for span in text_spans
                for field in ("start", "end")
            ]
            byte_bounds = [
                start,
                *(
                    words.starts[i] if i < words.bounds[text_idx + 1] else end
                    for i in word_bounds
                ),
                end,
            ]
            cleaned.append(
                b"".join(
                    words.raw[low:high]
                    for low, high in zip(
                        byte_bounds[::2], byte_bounds[1::2], strict=True
                    )
                )
            )
        new_texts = pc.replace_with_mask(
            batch["text"], has_spans, pa.array(cleaned, pa.binary()).view(pa.string())
        )
        chunks.append(
            pa.StructArray.from_arrays([words.counts, new_texts], ["n_words", "text"])
        )
    return pa.concat_arrays(chunks)
