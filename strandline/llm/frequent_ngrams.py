"""Compute exact counts of all frequent word n-grams (heavy hitters) without aggregating rare ones by their text.

The first pass hash-partitions 4-byte fingerprints of all n-grams, and each partition merges them into one
Misra-Gries summary (Agarwal et al., "Mergeable summaries", PODS 2012). A summary with more counters than its total
count (`mass`) divided by the threshold undercounts by less than the threshold, so every frequent n-gram remains a
candidate. Fingerprint collisions can only increase a count. The second pass counts the candidates exactly by their
text and sums the partial counts using the same hash partitioning.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.kernels.batches import find_run_starts
from strandline.llm.corpus import SMALL_BATCH_CONF
from strandline.llm.sieve import build_bloom_filter, probe_bloom_filter
from strandline.llm.words import (
    TokenizedTexts,
    build_byte_classes,
    to_list_array,
    mix64,
    rebatch_by_bytes,
)
from strandline.runtime import materialize, get_parallelism, with_default_conf
from strandline.settings import require_at_least

# N-grams never span these punctuation marks or a line break. Spaces and tabs separate words.
SEGMENT_END_PATTERN = r"[.,;:!?\x0A-\x0D]"
WORD_CHAR_PATTERN = r"[^.,;:!?\x09-\x0D\x20]"

# Bytes of input text per hash partition, which yield about 100 MB of fingerprints.
TEXT_BYTES_PER_PARTITION = 1 << 26

# Buffer sizes: n-grams pre-aggregated before emitting their fingerprints, and words per block of exact counting.
BLOCK_NGRAMS = 1 << 21
BLOCK_WORDS = 1 << 19

# Number of partial phrase counts a task buffers before summing them by phrase.
BLOCK_COUNTS = 1 << 19

# Multiplier on the minimum summary capacity. Extra counters tighten the error bound, so fewer rare n-grams become candidates.
SPARE_CAPACITY = 4

_PIECE_ENDS = build_byte_classes(SEGMENT_END_PATTERN)
_WORDS = build_byte_classes(WORD_CHAR_PATTERN)
_SUMMARY_BLOCK_SCHEMA = "part int, mass bigint, singles binary, repeats binary"
_COUNT_SCHEMA = "lang string, phrase string, n_words int, count bigint"
_COUNT_BLOCK_SCHEMA = f"part int, counts array<struct<key bigint, {_COUNT_SCHEMA}>>"


class MisraGriesSummary(NamedTuple):
    """Approximate counts for distinct `keys`. Each count (0 if absent) underestimates the true one by at most `error`."""

    keys: np.ndarray
    counts: np.ndarray
    error: int = 0


def merge_summaries(
    summaries: Iterable[MisraGriesSummary], capacity: int
) -> MisraGriesSummary:
    """Merge summaries and decrement all counters until at most `capacity` remain.

    The error is bounded by the total count divided by (capacity + 1).
    """
    keys, counts, errors = zip(*summaries, strict=True)
    keys = np.concatenate(keys)
    counts = np.concatenate(counts)
    order = np.argsort(keys)
    run_starts = find_run_starts(keys[order])
    keys = keys[order[run_starts]]
    counts = np.add.reduceat(counts[order], run_starts)
    decrement = (
        int(np.partition(counts, -capacity - 1)[-capacity - 1])
        if len(keys) > capacity
        else 0
    )
    return MisraGriesSummary(
        keys[counts > decrement],
        counts[counts > decrement] - decrement,
        sum(errors) + decrement,
    )


def count_frequent_ngrams(docs: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """Count the n-grams of 1 to `max_words` words that occur at least `min_count` times in a language.

    Returns `lang`, `phrase`, `n_words` and `count`. Each language with any words also gets a row with `n_words` 0
    that holds its total word count. A-Z are lowercased, and overlapping occurrences are all counted. Null texts
    have no words, and a null language defaults to 'und'.
    """
    require_at_least(1, min_count=min_count, max_words=max_words)
    texts = docs.selectExpr("nvl(lang, 'und') AS lang", "text").selectExpr(
        "*", "xxhash64(lang) AS salt"
    )
    texts = with_default_conf(texts, SMALL_BATCH_CONF)
    n_bytes = texts.selectExpr("nvl(sum(octet_length(text)), 0)").first()[0]
    n_parts = max(
        get_parallelism(docs.sparkSession), n_bytes // TEXT_BYTES_PER_PARTITION
    )

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _select_candidate_keys(batches, min_count)

    candidates = materialize(
        texts.select("salt", "text")
        .mapInArrow(
            partial(_build_fingerprint_blocks, n_parts=n_parts, max_words=max_words),
            _SUMMARY_BLOCK_SCHEMA,
        )
        .repartitionById(n_parts, "part")
        .withColumn("mass", F.expr("sum(mass) OVER (PARTITION BY part)"))
        .groupBy("part")
        .applyInArrow(select_candidates, "part int, key bigint, mixed bigint")
    )
    count_fn = partial(
        _count_candidate_ngrams,
        sieve=build_bloom_filter(candidates.select("mixed")),
        n_parts=n_parts,
        max_words=max_words,
    )
    return materialize(
        texts.mapInArrow(count_fn, _COUNT_BLOCK_SCHEMA)
        .unionByName(candidates.drop("mixed"), allowMissingColumns=True)
        .repartitionById(n_parts, "part")
        .sortWithinPartitions(F.isnull("key"))
        .mapInArrow(
            partial(_merge_partition_counts, min_count=min_count), _COUNT_SCHEMA
        )
    )


def _make_partitioned_keys(hashes: np.ndarray, n_parts: int) -> np.ndarray:
    """Pack each n-gram's partition ID into the high 32 bits and its fingerprint into the low 32 bits."""
    return ((hashes >> 32) * np.uint64(n_parts) >> 32 << 32) | (hashes & 0xFFFFFFFF)


def _iter_ngram_keys(
    batch: pa.RecordBatch, words: TokenizedTexts, n_parts: int, max_words: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the start word indices and keys of all n-grams, for each n from 1 to `max_words`."""
    is_segment_start = np.zeros(len(words.starts) + 1, bool)
    is_segment_start[
        np.searchsorted(words.starts, np.flatnonzero(words.classify(_PIECE_ENDS)))
    ] = True
    is_segment_start[words.bounds] = True
    start_indices = np.arange(len(words.starts))
    hashes = batch["salt"].to_numpy().view(np.uint64)[words.owner]
    for n in range(1, max_words + 1):
        hashes = mix64(hashes + words.hashes[start_indices + n - 1])
        yield start_indices, _make_partitioned_keys(hashes, n_parts)
        can_extend = ~is_segment_start[start_indices + n]
        start_indices = start_indices[can_extend]
        hashes = hashes[can_extend]


def _build_fingerprint_blocks(
    batches: Iterable[pa.RecordBatch], n_parts: int, max_words: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[np.ndarray] = []
    for batch in rebatch_by_bytes(batches):
        words = TokenizedTexts(batch["text"], _WORDS, lower=True)
        buffer += [
            keys for _, keys in _iter_ngram_keys(batch, words, n_parts, max_words)
        ]
        if sum(map(len, buffer)) >= BLOCK_NGRAMS:
            yield _summarize_by_partition(np.concatenate(buffer))
            buffer = []
    if any(map(len, buffer)):
        yield _summarize_by_partition(np.concatenate(buffer))


def _summarize_by_partition(keys: np.ndarray) -> pa.RecordBatch:
    """Build one exact summary per partition. Most fingerprints occur only once, so those are stored without a count."""
    keys.sort()
    run_starts = find_run_starts(keys)
    keys, counts = keys[run_starts], np.diff(run_starts, append=len(keys)).astype(
        np.uint32
    )
    partition_ids = (keys >> 32).astype(np.int32)
    fingerprints = keys.astype(np.uint32)
    partition_starts = find_run_starts(partition_ids)

    def pack_fields(mask: np.ndarray, *fields: np.ndarray) -> pa.Array:
        indices = np.flatnonzero(mask)
        offsets = (
            4
            * len(fields)
            * np.searchsorted(indices, np.append(partition_starts, len(keys)))
        )
        values = np.column_stack([field[indices] for field in fields])
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(partition_starts),
            [None, *map(pa.py_buffer, (offsets, values))],
        )

    return pa.record_batch(
        {
            "part": partition_ids[partition_starts],
            "mass": np.add.reduceat(counts, partition_starts, dtype=np.int64),
            "singles": pack_fields(counts == 1, fingerprints).cast(pa.binary()),
            "repeats": pack_fields(counts > 1, fingerprints, counts).cast(pa.binary()),
        }
    )


def _select_candidate_keys(
    batches: Iterable[pa.RecordBatch], min_count: int
) -> pa.RecordBatch:
    """Merge one partition's summary blocks and return the keys that may be frequent.

    Every block must carry the total count of the whole partition in `mass`.
    """
    summaries: list[MisraGriesSummary] = []
    n_counters = 0
    for block in (row for batch in batches for row in batch.to_struct_array()):
        capacity = SPARE_CAPACITY * block["mass"].as_py() // min_count + 1
        singles, repeats = (
            np.frombuffer(block[name].as_py(), np.uint32)
            for name in ("singles", "repeats")
        )
        summaries.append(MisraGriesSummary(singles, np.ones(len(singles), np.int8)))
        summaries.append(
            MisraGriesSummary(repeats[::2], repeats[1::2].astype(np.int64))
        )
        n_counters += len(singles) + len(repeats) // 2
        if n_counters > 3 * capacity:
            summaries = [merge_summaries(summaries, capacity)]
            n_counters = len(summaries[0].keys)
    summary = merge_summaries(summaries, capacity)
    fingerprints = summary.keys[summary.counts + summary.error >= min_count].astype(
        np.uint64
    )
    keys = (fingerprints | np.uint64(block["part"].as_py() << 32)).view(np.int64)
    partition_ids = pa.repeat(block["part"], len(keys))
    return pa.record_batch(
        {"part": partition_ids, "key": keys, "mixed": mix64(keys).view(np.int64)}
    )


def _count_candidate_ngrams(
    batches: Iterable[pa.RecordBatch], sieve: Broadcast, n_parts: int, max_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield exact partial counts of the n-grams that pass the Bloom filter, grouped into one list per partition."""
    word_blocks = _buffer_batches(
        (
            _compute_candidate_lengths(batch, sieve, n_parts, max_words)
            for batch in rebatch_by_bytes(batches)
        ),
        BLOCK_WORDS,
    )
    partial_counts = (
        counts
        for block in word_blocks
        for counts in _count_ngrams_exactly(block, n_parts, max_words)
    )
    for block in _buffer_batches(partial_counts, BLOCK_COUNTS):
        block = _sum_phrase_counts(block).sort_by("key")
        partition_ids = (block["key"].to_numpy() >> 32).astype(np.int32)
        partition_starts = find_run_starts(partition_ids)
        partition_sizes = np.diff(partition_starts, append=len(block))
        yield pa.record_batch(
            {
                "part": partition_ids[partition_starts],
                "counts": to_list_array(
                    partition_sizes, block.to_struct_array().combine_chunks()
                ),
            }
        )


def _merge_partition_counts(
    batches: Iterable[pa.RecordBatch], min_count: int
) -> Iterator[pa.RecordBatch]:
    """Sum the partial counts of a partition's candidates and yield the frequent n-grams and word totals.

    Candidate keys must arrive before the counts. Other n-grams are dropped, so the summary's capacity bounds memory.
    """
    candidate_keys = np.empty(0, np.int64)
    buffer = []
    n_compacted = 0
    for batch in batches:
        candidate_keys = np.append(candidate_keys, batch["key"].drop_null().to_numpy())
        counts = pa.RecordBatch.from_struct_array(batch["counts"].flatten())
        is_total = pc.equal(counts["n_words"], 0)
        buffer.append(
            pa.table(
                counts.filter(
                    pc.or_(pc.is_in(counts["key"], pa.array(candidate_keys)), is_total)
                )
            )
        )
        if sum(map(len, buffer)) > 2 * n_compacted + BLOCK_COUNTS:
            buffer = [_sum_phrase_counts(pa.concat_tables(buffer))]
            n_compacted = len(buffer[0])
    if buffer:
        is_frequent = (pc.field("count") >= min_count) | (pc.field("n_words") == 0)
        yield from _sum_phrase_counts(pa.concat_tables(buffer)).filter(
            is_frequent
        ).drop_columns("key").to_batches()


def _buffer_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _sum_phrase_counts(counts: pa.Table) -> pa.Table:
    group_cols = ["key", "lang", "phrase", "n_words"]
    sums = counts.group_by(group_cols, use_threads=False).aggregate([("count", "sum")])
    return sums.select([*group_cols, "count_sum"]).rename_columns(
        [*group_cols, "count"]
    )


def _compute_candidate_lengths(
    batch: pa.RecordBatch, sieve: Broadcast, n_parts: int, max_words: int
) -> pa.RecordBatch:
    """Return each `word`, its `lang`, their hashes, and `reach`, the length of the longest candidate starting there.

    Every sub-n-gram of a frequent n-gram is also frequent (the Apriori property). Requiring all of them to pass
    keeps false positives low even when the Bloom filter is heavily loaded.
    """
    words = TokenizedTexts(batch["text"], _WORDS, lower=True)
    max_lengths = np.zeros(len(words.starts) + 1, np.int32)
    for n, (start_indices, keys) in enumerate(
        _iter_ngram_keys(batch, words, n_parts, max_words), 1
    ):
        eligible = np.flatnonzero(
            np.minimum(max_lengths[start_indices], max_lengths[start_indices + 1])
            == n - 1
        )
        max_lengths[
            start_indices[eligible[probe_bloom_filter(sieve, mix64(keys[eligible]))]]
        ] = n
    offsets = np.append(np.column_stack([words.starts, words.ends]), len(words.raw))
    words_and_separators = pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets, words.raw))],
    )
    return pa.record_batch(
        {
            "lang": batch["lang"].dictionary_encode().take(words.owner),
            "word": words_and_separators.take(
                np.arange(0, len(words_and_separators), 2)
            ).cast(pa.string()),
            "salt": batch["salt"].to_numpy().view(np.uint64)[words.owner],
            "hash": words.hashes,
            "reach": max_lengths[:-1],
        }
    )


def _count_ngrams_exactly(
    word_table: pa.Table, n_parts: int, max_words: int
) -> Iterator[pa.RecordBatch]:
    """Count n-grams using dictionary encoding, so hash collisions cannot affect the result.

    Each n-gram's ID is derived from the ID of its first n - 1 words and the ID of its last word.
    """
    [block] = word_table.combine_chunks().to_batches()
    words = block["word"].dictionary_encode()
    langs = block["lang"]
    max_lengths = block["reach"].to_numpy()
    word_ids = words.indices.to_numpy()
    start_indices = np.arange(len(block))
    codes = langs.indices.to_numpy().astype(np.int64)
    for n in range(max_words + 1):
        encoded = pa.array(codes).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy()
        example_starts = np.empty(len(encoded.dictionary), np.int64)
        example_starts[ngram_ids] = start_indices
        phrase_words = [
            block["word"].take(example_starts + offset) for offset in range(n)
        ] or [pa.repeat("", len(example_starts))]
        hashes = block["salt"].to_numpy()[example_starts]
        for offset in range(n):
            hashes = mix64(hashes + block["hash"].to_numpy()[example_starts + offset])
        yield pa.record_batch(
            {
                "key": _make_partitioned_keys(hashes, n_parts).view(np.int64),
                "lang": langs.take(example_starts).cast(pa.string()),
                "phrase": pc.binary_join_element_wise(*phrase_words, " "),
                "n_words": np.full(len(example_starts), n, np.int32),
                "count": np.bincount(ngram_ids, minlength=len(example_starts)),
            }
        )
        can_extend = max_lengths[start_indices] > n
        start_indices = start_indices[can_extend]
        codes = (
            ngram_ids[can_extend].astype(np.int64) * len(words.dictionary)
            + word_ids[start_indices + n]
        )
