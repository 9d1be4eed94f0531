"""Join each seed in the uncovered text to all of its earlier occurrences.

Every k-mer is a seed here. A rare seed yields one position-only match per earlier occurrence, to be chained later.
That would be quadratic for a frequent seed, so its occurrences are shuffled together with their context words. Most
of these pairs need no alignment, which keeps common lines cheap: e edits break at most e disjoint bigrams, so a
source must contain one of the e + 1 bigrams of a window that are rarest among the seed's occurrences.

The share of frequent seeds grows with the corpus, and their contexts can be many times the size of the texts. Both
shuffles therefore run in passes. Each pass materializes its result so its shuffle files can be freed before the next.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.kernels.batches import find_run_starts, rebatch_by_group
from strandline.llm.words import (
    TokenizedTexts,
    expand_counts,
    to_list_array,
    mix64,
    rebatch_by_bytes,
)
from strandline.runtime import broadcast_if_small, get_parallelism, union_all, write_out

# Seeds are hash-partitioned into one bucket per this many bytes of text.
BUCKET_BYTES = 8 << 20

# Uncompressed sizes: the threshold up to which a shuffle always runs in one pass, and the target sort size per task.
MIN_PASS_BYTES = 1 << 30
TASK_BYTES = 128 << 20

# Size estimates: bytes of seed data per byte of prose, and bytes per context row excluding its words.
_SEED_BYTES_PER_BYTE, _PLACE_BYTES = 3, 48

# A seed with more occurrences than this is frequent. This affects how its passages are found, not the result.
MAX_RARE = 8

# A hot seed's occurrences are split into blocks of about this many rows. Each pair of blocks is compared in one tile.
BLOCK_ROWS = 1 << 15

# Approximate chunk sizes for enumerating candidate pairs and for processing context rows.
_LISTED_PAIRS, _STEP_ROWS = 1 << 18, 6000

# Up to this many sources, aligning them all is cheaper than filtering them first.
_SOURCE_COUNT_THRESHOLD = 32

# Seed roles. A seed overlapping a covered word is only a source. The rest are queries; the first of each run is marked.
_COVERED, _SOUGHT, _FIRST_SOUGHT = range(3)

_PASSAGE_COLUMNS = [
    "doc_id",
    "source_id",
    "start",
    "end",
    "source_start",
    "source_end",
    "edits",
]
_SEED_TYPES = {
    "hash": np.int32,
    "doc_id": np.int64,
    "position": np.int32,
    "role": np.int8,
}
_UNREACHABLE_COST = 10_000


@dataclass(frozen=True)
class PassageLimits:
    """Match thresholds: a passage has at least `min_words` words, with edits in at most `max_edit_percent` of them."""

    min_words: int
    max_edit_percent: int

    @property
    def max_edits(self) -> int:
        """The maximum number of edits in a minimum-length passage."""
        return self.min_words * self.max_edit_percent // 100

    @property
    def reach(self) -> int:
        """The maximum number of words a minimum-length passage spans in either document."""
        return self.min_words + self.max_edits

    @cached_property
    def seed_words(self) -> int:
        """The number of consecutive words every passage shares with its source: e edits leave at most e + 1 runs."""
        lengths = range(self.min_words, self.min_words + 100)
        return max(min(n // (n * self.max_edit_percent // 100 + 1) for n in lengths), 1)

    def among_enough_seeds(self, owner: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return a mask of the seeds with enough nearby seeds to be part of a minimum-length passage.

        Seeds must be sorted by owner and position. An edit breaks at most `seed_words` of a passage's seeds
        (Jokinen and Ukkonen 1991).
        """
        n = max(self.min_words + 1 - self.seed_words * (self.max_edits + 1), 1)
        starts = np.arange(max(len(owner) - n + 1, 0))
        starts = starts[
            (owner[starts] == owner[n - 1 :])
            & (position[n - 1 :] - position[starts] <= self.reach)
        ]
        deltas = np.bincount(starts, minlength=len(owner) + 1) - np.bincount(
            starts + n, minlength=len(owner) + 1
        )
        return np.cumsum(deltas)[:-1] > 0


def find_shared_seeds(
    texts: DataFrame, covered: DataFrame, limits: PassageLimits
) -> DataFrame:
    """Find and materialize the uncovered seeds that occur in an earlier document, plus those earlier occurrences.

    For each `doc_id`, `covered` holds the `spans` that need no search and the subset that are `exact` copies. A rare
    seed is returned with its `sources` (`source_id`, `source_position`), and a frequent seed with `n_blocks` > 0.
    """
    spark = texts.sparkSession
    text_bytes = _sum_text_bytes(texts)
    n_buckets = max(4 * get_parallelism(spark), text_bytes // BUCKET_BYTES)
    texts_with_spans = texts.join(broadcast_if_small(covered), "doc_id", "left")
    sources_ddl = "sources array<struct<source_id: bigint, source_position: int>>"
    return union_all(
        write_out(
            texts_with_spans.mapInArrow(
                partial(
                    _bucket_seeds, limits=limits, n_buckets=n_buckets, turn=shuffle_pass
                ),
                ", ".join(
                    ["bucket bigint", *(f"{name} binary" for name in _SEED_TYPES)]
                ),
            )
            .repartition(shuffle_pass.n_tasks, "bucket")
            .groupBy("bucket")
            .applyInArrow(
                _find_shared_seeds_in_bucket,
                f"doc_id bigint, position int, role tinyint, n_blocks int, {sources_ddl}",
            )
        )
        for shuffle_pass in _plan_shuffle_passes(
            spark, _SEED_BYTES_PER_BYTE * text_bytes, text_bytes
        )
    )


def passages_at_frequent_seeds(
    texts: DataFrame, shared: DataFrame, limits: PassageLimits
) -> DataFrame:
    """Find and materialize the passages around the frequent seeds in `shared`, the output of `find_shared_seeds`."""
    # A seed packed into one bigint takes a fifth of the space of a struct.
    packed = F.expr(
        "sort_array(collect_list(shiftleft(bigint(position), 32) + 4 * n_blocks + role)) AS seeds"
    )
    seeds = (
        shared.groupBy("doc_id")
        .agg(packed, F.max("n_blocks").alias("most"))
        .filter("most > 0")
        .drop("most")
    )
    encoded = texts.mapInArrow(
        _encode_words_uint16, "doc_id bigint, codes binary"
    ).join(seeds.hint("merge"), "doc_id")

    n_rows = (
        shared.filter("n_blocks > 0")
        .selectExpr("nvl(sum(greatest(n_blocks - 1, 1)), 0)")
        .first()[0]
    )
    row_bytes = _PLACE_BYTES + 2 * (limits.seed_words + 2 * limits.reach)
    passes = _plan_shuffle_passes(
        texts.sparkSession, n_rows * row_bytes, _sum_text_bytes(texts)
    )
    encoded = write_out(encoded) if len(passes) > 1 else encoded
    return union_all(
        write_out(
            encoded.mapInArrow(
                partial(_extract_seed_contexts, limits=limits, turn=shuffle_pass),
                "tile bigint, doc_id bigint, position int, role tinyint, words binary",
            )
            .repartition(shuffle_pass.n_tasks, "tile")
            .sortWithinPartitions("tile", "doc_id", "position")
            .mapInArrow(
                partial(_match_seed_contexts, limits=limits),
                ", ".join(f"{name} bigint" for name in _PASSAGE_COLUMNS),
            )
        )
        for shuffle_pass in passes
    )


@dataclass(frozen=True)
class _ShufflePass:
    """One of `n_passes` shuffles into `n_tasks` partitions. Each key belongs to exactly one pass."""

    number: int
    n_passes: int
    n_tasks: int

    def takes(self, keys: np.ndarray) -> np.ndarray:
        return keys % self.n_passes == self.number


def _plan_shuffle_passes(
    spark: SparkSession, n_bytes: int, text_bytes: int
) -> list[_ShufflePass]:
    """Split a shuffle of `n_bytes` into passes of at most `max(text_bytes, MIN_PASS_BYTES)` bytes each."""
    n_passes = max(ceil(n_bytes / max(text_bytes, MIN_PASS_BYTES)), 1)
    n_tasks = max(get_parallelism(spark), ceil(n_bytes / n_passes / TASK_BYTES))
    return [_ShufflePass(number, n_passes, n_tasks) for number in range(n_passes)]


def _sum_text_bytes(texts: DataFrame) -> int:
    return texts.selectExpr("nvl(sum(octet_length(text)), 0)").first()[0]


def _bucket_seeds(
    batches: Iterator[pa.RecordBatch],
    limits: PassageLimits,
    n_buckets: int,
    turn: _ShufflePass,
) -> Iterator[pa.RecordBatch]:
    """Pack seeds into one row per bucket and batch, as a row or array element per seed costs far more to shuffle.

    A seed whose entire context is an exact copy is skipped, since the earlier occurrence is an equally good source.
    """
    k, reach = limits.seed_words, limits.reach
    for batch in rebatch_by_bytes(batches):
        words = TokenizedTexts(batch["text"], lower=True)
        offsets, hashes = words.ngrams(k)
        text_idx, start, end = _flatten_spans(batch["exact"])
        interior = np.where(start > 0, start + reach, 0), np.where(
            end < words.counts[text_idx], end - reach - k + 1, end
        )
        is_original = ~_mask_words_in_spans(words, text_idx, *interior)[offsets]
        text_idx, start, end = _flatten_spans(batch["spans"])
        is_covered = _mask_words_in_spans(
            words, text_idx, np.maximum(start - k + 1, 0), end
        )

        buckets = (hashes >> 32) * n_buckets >> 32
        selected = np.flatnonzero(is_original & turn.takes(buckets))
        offsets = offsets[selected]
        hashes = hashes[selected]
        sort_keys = np.sort(
            buckets[selected] << 32 | np.arange(len(offsets), dtype=np.uint64)
        ).view(np.int64)
        buckets = sort_keys >> 32
        order = sort_keys & 0xFFFFFFFF
        offsets = offsets[order]
        bucket_starts = find_run_starts(buckets)
        columns = {
            "hash": hashes[order],
            "doc_id": batch["doc_id"].to_numpy()[words.owner[offsets]],
            "position": words.position[offsets],
            "role": np.where(is_covered[offsets], _COVERED, _SOUGHT),
        }
        bounds = np.append(bucket_starts, len(offsets))
        packed = {
            name: _to_binary_slices(columns[name].astype(dtype), bounds)
            for name, dtype in _SEED_TYPES.items()
        }
        yield pa.record_batch({"bucket": buckets[bucket_starts], **packed})


def _to_binary_slices(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a binary array holding the bytes of `values` between each pair of consecutive `bounds`."""
    buffers = map(pa.py_buffer, (values.itemsize * bounds, values))
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, *buffers]
    ).cast(pa.binary())


def _flatten_spans(spans: pa.Array) -> tuple[np.ndarray, ...]:
    text_idx, _ = expand_counts(spans.value_lengths().fill_null(0).to_numpy())
    return text_idx, *(
        spans.flatten().field(name).to_numpy() for name in ("start", "end")
    )


def _mask_words_in_spans(
    words: TokenizedTexts, text: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    span_idx, offset = expand_counts(np.maximum(end - start, 0))
    mask = np.zeros(len(words.hashes), bool)
    mask[(words.bounds[text] + start)[span_idx] + offset] = True
    return mask


def _find_shared_seeds_in_bucket(bucket: pa.Table) -> pa.Table:
    hashes, doc, position, role = (
        np.frombuffer(b"".join(bucket[name].to_pylist()), dtype)
        for name, dtype in _SEED_TYPES.items()
    )
    order = np.sort(hashes.astype(np.int64) << 32 | np.arange(len(hashes)))
    is_duplicate = np.diff(order >> 32) == 0
    order = (
        order[np.append(is_duplicate, False) | np.append(False, is_duplicate)]
        & 0xFFFFFFFF
    )
    doc = doc[order]
    role = role[order]
    seed_starts = find_run_starts(hashes[order])
    seed, _ = expand_counts(np.diff(seed_starts, append=len(order)))
    first_doc = np.minimum.reduceat(doc, seed_starts)[seed]
    is_query = (role != _COVERED) & (doc > first_doc)
    keep = is_query | (
        doc < np.maximum.reduceat(np.where(is_query, doc, first_doc), seed_starts)[seed]
    )
    doc = doc[keep]
    position = position[order[keep]]
    role = role[keep]
    seed = seed[keep]
    is_query = is_query[keep]

    counts = np.bincount(seed)[seed]
    query, offset = expand_counts(np.where(is_query & (counts <= MAX_RARE), counts, 0))
    source = np.searchsorted(seed, seed)[query] + offset
    is_earlier = doc[source] < doc[query]
    query = query[is_earlier]
    source = source[is_earlier]
    sources = pa.StructArray.from_arrays(
        [doc[source], position[source]], ["source_id", "source_position"]
    )
    n_blocks = np.where(counts > MAX_RARE, counts // BLOCK_ROWS + 1, 0).astype(np.int32)
    columns = [
        doc,
        position,
        role,
        n_blocks,
        to_list_array(np.bincount(query, minlength=len(doc)), sources),
    ]
    return pa.table(columns, ["doc_id", "position", "role", "n_blocks", "sources"])


def _encode_words_uint16(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each word as a nonzero 16-bit hash, which shrinks the shuffle to a third of the raw text."""
    for batch in rebatch_by_bytes(batches):
        words = TokenizedTexts(batch["text"], lower=True)
        codes = (words.hashes % 0xFFFF + 1).astype(np.uint16)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "codes": _to_binary_slices(codes, words.bounds)}
        )


def _extract_seed_contexts(
    batches: Iterator[pa.RecordBatch], limits: PassageLimits, turn: _ShufflePass
) -> Iterator[pa.RecordBatch]:
    """Emit each frequent seed that could be part of a passage, with its zero-padded context, once per tile."""
    k, reach = limits.seed_words, limits.reach
    for batch in rebatch_by_bytes(batches, "codes"):
        text_idx, _ = expand_counts(batch["seeds"].value_lengths().to_numpy())
        seeds = batch["seeds"].flatten().to_numpy()
        is_candidate = limits.among_enough_seeds(text_idx, seeds >> 32) & (
            seeds & 0xFFFFFFFF >= 4
        )
        text_idx = text_idx[is_candidate]
        seeds = seeds[is_candidate]
        position = (seeds >> 32).astype(np.int32)
        role = (seeds & 3).astype(np.int8)
        n_blocks = (seeds & 0xFFFFFFFF) >> 2

        codes = batch["codes"].to_pylist()
        padded = np.frombuffer(bytes(2 * reach).join([b"", *codes, b""]), np.uint16)
        doc = batch["doc_id"].to_numpy()[text_idx]
        offsets = (
            np.cumsum([0, *map(len, codes)])[text_idx] // 2
            + reach * text_idx
            + position
        )
        role[
            (role == _SOUGHT)
            & ~((np.diff(offsets, prepend=-2) == 1) & (np.roll(role, 1) == _SOUGHT))
        ] = _FIRST_SOUGHT
        # A tile compares all of its rows, so pairing a block with another also compares it with itself.
        seed, replica = expand_counts(np.maximum(n_blocks - 1, 1))
        block = (mix64(mix64(doc).view(np.int64) + position).view(np.int64) % n_blocks)[
            seed
        ]
        other_block = (block + replica + 1) % n_blocks[seed]
        windows = sliding_window_view(padded, k + 2 * reach)
        tile = _hash_rows(windows[offsets, reach:-reach])[seed] + mix64(
            np.minimum(block, other_block) << 32 | block + other_block
        )
        in_pass = turn.takes(tile)
        tile, seed = tile[in_pass], seed[in_pass]
        contexts = windows[offsets[seed]]
        packed = pa.Array.from_buffers(
            pa.binary(2 * contexts.shape[1]), len(seed), [None, pa.py_buffer(contexts)]
        )
        columns = [
            tile.view(np.int64),
            doc[seed],
            position[seed],
            role[seed],
            packed.cast(pa.binary()),
        ]
        yield pa.record_batch(columns, ["tile", "doc_id", "position", "role", "words"])


def _match_seed_contexts(
    batches: Iterator[pa.RecordBatch], limits: PassageLimits
) -> Iterator[pa.RecordBatch]:
    """Align each query seed against growing batches of sources until a passage covers it or none are left."""
    k = limits.seed_words
    for batch in rebatch_by_group(batches, ["tile"], min_rows=5000):
        tile, doc, position, role = (
            batch[name].to_numpy() for name in ("tile", "doc_id", "position", "role")
        )
        words = np.frombuffer(
            b"".join(batch["words"].to_numpy(zero_copy_only=False)), np.uint16
        )
        words = words.reshape(len(batch), -1)
        candidates = _CandidatePairs(
            tile, doc, role, words, k, limits.min_words, limits.max_edits
        )
        position_keys = (
            expand_counts(np.diff(find_run_starts(tile, doc), append=len(batch)))[0]
            << 32
            | position
        )
        is_pending, n_tried = role != _COVERED, 0
        while candidates.remain(is_pending, n_tried):
            matches = [np.empty((7, 0), np.int64)]
            pairs = candidates.pairs(
                is_pending, n_tried, n_tried := 4 * n_tried + _SOURCE_COUNT_THRESHOLD
            )
            for query, source in _prune_by_lower_bound(pairs, words, limits):
                pair_idx, *alignment = find_passages_through_seeds(
                    words[query], words[source], limits
                )
                matches.append(
                    np.array([query[pair_idx], source[pair_idx], *alignment], np.int64)
                )
            query, source, start, end, source_start, source_end, edits = np.hstack(
                matches
            )
            best = np.lexsort((source, 2 * edits + start - end, query))[
                find_run_starts(query)
            ]
            pos = position[query]
            source_pos = position[source]
            columns = [
                doc[query],
                doc[source],
                pos + start,
                pos + end,
                source_pos + source_start,
                source_pos + source_end,
                edits,
            ]
            if len(best):
                yield pa.record_batch(
                    [column[best] for column in columns], _PASSAGE_COLUMNS
                )
            low, high = (
                np.searchsorted(position_keys, (position_keys[query] + bound)[best])
                for bound in (start, end - k + 1)
            )
            passage_idx, offset = expand_counts(high - low)
            is_pending[low[passage_idx] + offset] = False


def _prune_by_lower_bound(
    pairs: Iterable[tuple], words: np.ndarray, limits: PassageLimits
) -> Iterator[np.ndarray]:
    """Drop the row pairs ruled out by a cheap lower bound on edit distance, and rebatch the rest into full chunks.

    One byte per word is enough for the bound, since hash collisions can only lower it.
    """
    offsets = np.arange(limits.reach)
    buffered = np.empty((2, 0), np.int64)
    sides = [
        words.take(columns, axis=1).astype(np.uint8)
        for columns in (offsets[::-1], offsets - limits.reach)
    ]
    for query, source in pairs:
        keep = _has_passage(
            *(
                _compute_edit_lower_bounds(side[query], side[source], limits.max_edits)
                for side in sides
            ),
            limits,
        )
        buffered = np.hstack([buffered, [query[keep], source[keep]]])
        if buffered.shape[1] >= _STEP_ROWS:
            yield buffered
            buffered = buffered[:, :0]
    if buffered.size:
        yield buffered


class _CandidatePairs:
    """Generates the row pairs that may be within `max_edits` over some window of `min_words` around their seed.

    Sources with identical contexts are deduplicated, keeping the first. Rows that also share the word before the
    seed are skipped, as they were already compared at the previous seed.

    Attributes:
        index: The sorted bigrams of the sources, each packed with its row's position in `in_order` and its column.
        row, column, first, size: The bigram probes of the query rows, and the index range that each one matches.
    """

    def __init__(
        self,
        tile: np.ndarray,
        doc: np.ndarray,
        role: np.ndarray,
        words: np.ndarray,
        k: int,
        min_words: int,
        max_edits: int,
    ):
        n_rows, width = words.shape
        reach = (width - k) // 2
        self.doc = doc
        self.max_edits = max_edits
        self.column_bits = width.bit_length()
        self.anywhere = (1 << self.column_bits) - 1

        # Rank rows by tile and preceding word, so that the sources to skip form one contiguous range of the index.
        self.in_order = np.lexsort((words[:, reach - 1], tile))
        ranks = np.argsort(self.in_order)
        tile_bounds = np.append(find_run_starts(tile), n_rows)
        prefix_bounds = np.append(
            find_run_starts(tile, words[self.in_order, reach - 1]), n_rows
        )
        tile_idx, prefix_idx = (
            np.searchsorted(starts, ranks, "right")
            for starts in (tile_bounds, prefix_bounds)
        )
        skip_to = prefix_bounds[prefix_idx - (role == _FIRST_SOUGHT)]
        ranges = np.array(
            [
                tile_bounds[tile_idx - 1],
                prefix_bounds[prefix_idx - 1],
                skip_to,
                tile_bounds[tile_idx],
            ]
        )
        n_sources = (ranges[1::2] - ranges[::2]).sum(axis=0) * (
            (role != _COVERED) & (doc > doc[ranges[0]])
        )
        bigrams_per_window = (min_words - 1) // 2
        use_index = (n_sources > _SOURCE_COUNT_THRESHOLD) & (
            bigrams_per_window > max_edits
        )
        scan_rows = np.flatnonzero((n_sources > 0) & ~use_index)
        lookup_rows = np.flatnonzero(use_index)

        sources = np.flatnonzero(np.isin(tile_idx, tile_idx[lookup_rows]))
        digests = _hash_rows(words[sources]) + tile[sources].view(np.uint64)
        sources = sources[np.unique(digests, return_index=True)[1]]
        chunks = np.array_split(sources, len(sources) // _STEP_ROWS + 1)
        # Append one entry per row after the bigrams, for seeds with so few sources that all of them are aligned.
        row_entries = np.arange(n_rows) << self.column_bits | self.anywhere
        self.index = np.concatenate(
            [*(self._entries(words[rows], ranks[rows]) for rows in chunks), row_entries]
        )
        bigram_index = self.index[:-n_rows]
        bigram_index.sort()

        probes = [
            np.vstack(
                [
                    scan_rows,
                    np.full(len(scan_rows), self.anywhere),
                    ranges[:, scan_rows] + len(bigram_index),
                ]
            )
        ]
        columns = np.arange(reach + k - min_words, reach + min_words - 1, 2)
        for rows in np.array_split(lookup_rows, len(lookup_rows) // _STEP_ROWS + 1):
            keys = _encode_bigrams(words[rows])[:, columns]
            bounds = (keys | ranges[:, rows, None] << self.column_bits).reshape(4, -1)
            order = np.argsort(bounds[0])
            for bound in bounds:
                bound[order] = np.searchsorted(bigram_index, bound[order])
            bounds = bounds.reshape(4, *keys.shape)
            counts = (bounds[1::2] - bounds[::2]).sum(axis=0)
            n_padded = _sliding_window_sums(
                (words[rows][:, columns] == 0) | (words[rows][:, columns + 1] == 0),
                bigrams_per_window,
            )
            row, window = np.nonzero(
                (_sliding_window_sums(counts == 0, bigrams_per_window) <= max_edits)
                & (n_padded == 0)
            )
            sort_keys = sliding_window_view(
                counts * len(columns) + np.arange(len(columns)),
                bigrams_per_window,
                axis=1,
            )
            is_selected = np.zeros(counts.shape, bool)
            is_selected[
                row[:, None],
                np.sort(sort_keys[row, window])[:, : max_edits + 1] % len(columns),
            ] = True
            row, bigram = np.nonzero(is_selected & (counts > 0))
            _, unique_idx, n_occurrences = np.unique(
                keys[row, bigram] | row, return_index=True, return_counts=True
            )
            row, bigram = row[unique_idx], bigram[unique_idx]
            column = np.where(n_occurrences > 1, self.anywhere, columns[bigram])
            probes.append(np.vstack([rows[row], column, bounds[:, row, bigram]]))
        probes = np.hstack(probes)
        probes = np.hstack([probes[:4], probes[[0, 1, 4, 5]]])
        self.row, self.column, self.first, end = probes[:, np.argsort(probes[0])]
        self.size = end - self.first

    def _entries(self, words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Build index entries. A bigram that recurs in a row, as with a repeated word, gets one wildcard entry."""
        entries = np.sort(
            _encode_bigrams(words)
            | ranks[:, None] << self.column_bits
            | np.arange(words.shape[1] - 1)
        )
        starts = find_run_starts(entries.ravel() >> self.column_bits)
        return (
            entries.ravel()[starts]
            | (np.diff(starts, append=entries.size) > 1) * self.anywhere
        )

    def remain(self, is_pending: np.ndarray, n_tried: int) -> bool:
        """Return whether any probe of a pending row has more than `n_tried` hits."""
        return (is_pending[self.row] & (self.size > n_tried)).any()

    def pairs(
        self, is_pending: np.ndarray, low: int, high: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted (query, source) row indices from hits `low` to `high` of each probe of the pending rows."""
        probes = np.flatnonzero(is_pending[self.row] & (self.size > low))
        sizes = np.minimum(self.size[probes], high) - low
        for start, end in pairwise(
            [*find_run_starts(np.cumsum(sizes) // _LISTED_PAIRS), len(probes)]
        ):
            probe, offset = expand_counts(sizes[start:end])
            probe = probes[start + probe]
            hits = self.index[self.first[probe] + low + offset] & 0xFFFFFFFF
            query = self.row[probe]
            source = self.in_order[hits >> self.column_bits]
            query_col = self.column[probe]
            source_col = hits & self.anywhere
            in_band = (np.abs(query_col - source_col) <= self.max_edits) | (
                np.maximum(query_col, source_col) == self.anywhere
            )
            pairs = np.sort(
                (query << 32 | source)[in_band & (self.doc[source] < self.doc[query])]
            )
            pairs = pairs[find_run_starts(pairs)]
            for chunk_start in range(0, len(pairs), _STEP_ROWS):
                yield np.divmod(pairs[chunk_start : chunk_start + _STEP_ROWS], 1 << 32)


def _hash_rows(words: np.ndarray) -> np.ndarray:
    return mix64(np.einsum("ij,j", words, mix64(np.arange(1, words.shape[1] + 1))))


def _encode_bigrams(words: np.ndarray) -> np.ndarray:
    widened = words.astype(np.uint32)
    return (widened[:, :-1] << 16 | widened[:, 1:]).astype(np.int64) << 32


def _sliding_window_sums(flags: np.ndarray, n: int) -> np.ndarray:
    prefix_sums = np.pad(flags, ((0, 0), (1, 0))).cumsum(axis=1, dtype=np.int32)
    return prefix_sums[:, n:] - prefix_sums[:, :-n]


def find_passages_through_seeds(
    text: np.ndarray, source: np.ndarray, limits: PassageLimits
) -> tuple[np.ndarray, ...]:
    """Return the row pairs with a passage through their seed, its four seed-relative bounds, and its edit count.

    Each row is a seed with `reach` words on either side, zero-padded. The selected passage maximizes matching words
    minus edits, so it does not extend into text that only happens to fit the edit budget.
    """
    k = limits.seed_words
    reach = limits.reach
    band = limits.max_edits
    min_words = limits.min_words
    percent = limits.max_edit_percent
    sides = [
        (text[:, side], source[:, side])
        for side in (np.s_[reach - 1 :: -1], np.s_[reach + k :])
    ]
    lengths = np.arange(reach + 1, dtype=np.int32)
    left, right = (
        _compute_min_edits(text_side, source_side, band)
        for text_side, source_side in sides
    )
    pair_idx = np.flatnonzero(_has_passage(left, right, limits))
    if not len(pair_idx):
        return (pair_idx,) * 6

    left, right = left.T[pair_idx], right.T[pair_idx]
    n_left, n_right, edits, best_score = np.full((4, len(pair_idx)), -_UNREACHABLE_COST)
    for n in lengths:
        rows = np.flatnonzero(left[:, n] < _UNREACHABLE_COST)
        size = n + k + lengths
        total_edits = left[rows, n, None] + right[rows]
        scores = np.where(
            (size >= min_words) & (total_edits <= percent * size // 100),
            size - 2 * total_edits,
            -_UNREACHABLE_COST,
        )
        is_best = scores.max(axis=1) >= best_score[rows]
        rows, scores = rows[is_best], scores[is_best]
        n_left[rows], n_right[rows], best_score[rows] = (
            n,
            reach - scores[:, ::-1].argmax(axis=1),
            scores.max(axis=1),
        )
        edits[rows] = left[rows, n] + right[rows, n_right[rows]]
    source_left, source_right = (
        _count_aligned_source_words(text_side[pair_idx], source_side[pair_idx], band, n)
        for n, (text_side, source_side) in zip((n_left, n_right), sides, strict=True)
    )
    return pair_idx, -n_left, k + n_right, -source_left, k + source_right, edits


def find_best_extensions(
    text: np.ndarray, source: np.ndarray, band: int, edit_budget: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the `text` length, `source` length and edit count of the best prefix alignment of each zero-padded row.

    `edit_budget` holds the maximum number of edits for each prefix length and row.
    """
    edits = _compute_min_edits(text, source, band)
    scores = np.where(
        edits <= edit_budget,
        np.arange(len(edits))[:, None] - 2 * edits,
        -_UNREACHABLE_COST,
    )
    n = len(edits) - 1 - scores[::-1].argmax(axis=0)
    return (
        n,
        _count_aligned_source_words(text, source, band, n),
        edits[n, np.arange(len(n))],
    )


def _has_passage(
    left: np.ndarray, right: np.ndarray, limits: PassageLimits
) -> np.ndarray:
    """Return whether each row has a passage through its seed, given the edits per extension length on each side."""
    percent = limits.max_edit_percent
    lengths = np.arange(len(left), dtype=left.dtype)
    slack = percent * lengths[:, None] - 100 * right
    for n in reversed(range(len(slack) - 1)):
        np.maximum(slack[n], slack[n + 1], out=slack[n])
    slack = slack[np.maximum(limits.min_words - limits.seed_words - lengths, 0)]
    slack += percent * (lengths[:, None] + limits.seed_words)
    return (slack >= 100 * left).any(axis=0)


def _compute_edit_lower_bounds(
    text: np.ndarray, source: np.ndarray, band: int
) -> np.ndarray:
    """Compute a lower bound on `_compute_min_edits`.

    A word with no match in the source within the band costs one edit and cannot end a passage.
    """
    text, source, n = text.T.copy(), source.T.copy(), text.shape[1]
    unmatched = np.ones(text.shape, bool)
    for shift in range(-band, band + 1):
        start, end = max(-shift, 0), min(n - shift, n)
        unmatched[start:end] &= source[start + shift : end + shift] != text[start:end]
    # Use the narrowest dtype that holds 100 times the largest count.
    unmatched = unmatched.astype(np.min_scalar_type(-400 * n))
    counts = np.zeros((n + 1, text.shape[1]), unmatched.dtype)
    for i, flags in enumerate(unmatched):
        np.add(counts[i], flags, out=counts[i + 1])
    counts[1:] += 3 * n * unmatched
    return counts


def _compute_min_edits(text: np.ndarray, source: np.ndarray, band: int) -> np.ndarray:
    """Return the minimum edits of an alignment ending in a match, for each prefix length of `text` and each row."""
    edits = np.array(
        [costs.min(axis=0) for costs in _extend_banded_alignment(text, source, band)]
    )
    return np.where(
        edits == np.iinfo(edits.dtype).max, _UNREACHABLE_COST, edits.astype(np.int32)
    )


def _count_aligned_source_words(
    text: np.ndarray, source: np.ndarray, band: int, n: np.ndarray
) -> np.ndarray:
    """Return the number of `source` words aligned to the first `n` words of `text`."""
    shifts = np.zeros(len(n), np.int64)
    for length, costs in enumerate(_extend_banded_alignment(text, source, band)):
        shifts[n == length] = costs[:, n == length].argmin(axis=0) - band
    return n + shifts


def _extend_banded_alignment(
    text: np.ndarray, source: np.ndarray, band: int
) -> Iterator[np.ndarray]:
    """For each prefix length of `text` from 0, yield the edits of alignments ending in a match, by diagonal and row.

    Costs use the narrowest dtype that fits. Its maximum value is the sentinel for a mismatch on the last word.
    """
    text = text.T.copy()
    source = np.pad(source.T.copy(), ((band, band), (0, 0)))
    dtype = np.min_scalar_type(len(text) + 3 * band + 2)
    costs = np.repeat(
        np.abs(np.arange(-band, band + 1)).astype(dtype)[:, None], text.shape[1], axis=1
    )
    yield np.where(costs == 0, costs, np.iinfo(dtype).max)
    for i, word in enumerate(text):
        mismatch = ((source[i : i + 2 * band + 1] != word) | (word == 0)).astype(dtype)
        prev_costs, costs = costs, costs + mismatch
        yield costs | -mismatch
        np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
        for gap in (1 << power for power in range((2 * band).bit_length())):
            np.minimum(costs[gap:], costs[:-gap] + gap, out=costs[gap:])
