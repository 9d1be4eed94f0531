"""Extracts minimizer seeds and k-mers from sequences."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.functions.dna import hash_kmer_code, decode_kmer, split_into_tiles
from strandline.kernels.batches import slice_by_bytes, rank_in_runs, find_run_starts
from strandline.kernels.kmers import find_kmers
from strandline.operators.tiles import (
    get_base_columns,
    cut_tiles,
    is_tiled,
    concat_bases_sql,
    length_upper_bound,
    tile_slice_sql,
)
from strandline.runtime import broadcast_if_small, get_parallelism_for_size
from strandline.settings import DEFAULT_SCHEME, SeedScheme

SEEDING_TILE_BASES = 1 << 18

# Target bases per seeding task. A task buffers all its seeds in memory when shuffling to more than 200 partitions.
SEEDING_TASK_BASES = 1 << 25

# Seeding copies its input, so Arrow batches are processed in slices of this many bases.
SLICE_BASES = 1 << 21

# Maximum read length supported by `pack_seed_positions`.
MAX_PACKED_READ_BASES = 1 << 18

# Pairs of (index of the source sequence for each output row, new columns by name).
ScanResults = Iterator[tuple[np.ndarray, Mapping[str, np.ndarray | pa.Array]]]


def repartition_sequences(
    sequences: DataFrame, *key: str, n_bases: int = 0
) -> DataFrame:
    """Repartition evenly, scaling partitions with `n_bases`. Bases are cheaper to shuffle than the rows they produce."""
    return sequences.repartition(
        get_parallelism_for_size(sequences.sparkSession, n_bases, SEEDING_TASK_BASES),
        *key,
    )


def scan_sequences(
    sequences: DataFrame,
    keep: Sequence[str],
    scan_fn: Callable[[pa.Array], ScanResults],
    schema: str,
) -> DataFrame:
    """Apply `scan_fn` to Arrow batches of `seq`, returning the `keep` columns followed by its output columns."""
    keep = list(keep)

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices, new_columns in scan_fn(batch["seq"]):
                yield pa.record_batch(
                    {
                        **{name: batch[name].take(row_indices) for name in keep},
                        **new_columns,
                    }
                )

    projected = sequences.select(*keep, "seq")
    passthrough_fields = [
        f"{name} {data_type}" for name, data_type in projected.dtypes[:-1]
    ]
    return projected.mapInArrow(scan_batches, ", ".join([*passthrough_fields, schema]))


def measure_lengths(sequences: DataFrame) -> tuple[int, int]:
    """Return the sum and maximum of `length_upper_bound` over all sequences."""
    first_rows = (
        sequences.filter("tile_start = 0") if is_tiled(sequences) else sequences
    )
    lengths = first_rows.select(length_upper_bound(sequences).alias("n"))
    return tuple(lengths.selectExpr("nvl(sum(n), 0)", "nvl(max(n), 0)").first())


def extract_minimizers(
    sequences: DataFrame,
    keep: Sequence[str],
    scheme: SeedScheme = DEFAULT_SCHEME,
    n_bases: int = 0,
) -> DataFrame:
    """Return one row per seed of whole or tiled sequences: the key columns `keep`, then `pos`, `hash` and `rev`.

    A seed is a k-mer whose hash is the smallest, ties included, among `w` consecutive valid k-mers.
    Both strands give the same hashes. Long sequences are split into tiles and seeded in parallel.
    Pass the total `n_bases`, if known, to limit the number of seeds per task.
    """
    return extract_tile_minimizers(
        build_seeding_tiles(sequences, keep, scheme, n_bases), keep, scheme
    )


def sample_seeds(
    sequences: DataFrame, keep: Sequence[str], scheme: SeedScheme, share: float
) -> DataFrame:
    """Sample a fraction `share` of the tiles and seed only those, returning the `keep` columns and each seed's `hash`."""
    sampled_tiles = cut_tiles(
        sequences.select(*keep, *get_base_columns(sequences))
    ).sample(share)
    seeding_tiles = repartition_sequences(
        sampled_tiles.selectExpr(*keep, "0 AS tile_no", "bases AS seq")
    )
    return extract_tile_minimizers(seeding_tiles, keep, scheme).select(*keep, "hash")


def extract_read_seeds(
    reads: DataFrame,
    scheme: SeedScheme,
    max_length: int | None = None,
    n_bases: int = 0,
) -> DataFrame:
    """Return the minimizers of `reads` keyed by `read_id`, with the read's `seq_len` and a 0-based `seed_no`.

    Pass the longest read's length as `max_length` if known. If it fits in one tile, the offset join is skipped.
    See `extract_minimizers` for `n_bases`.
    """
    reads_with_length = (
        reads if is_tiled(reads) else reads.withColumn("seq_len", F.length("seq"))
    )
    tiles = build_seeding_tiles(
        reads_with_length, ["read_id", "seq_len"], scheme, n_bases
    )
    if (
        measure_lengths(reads)[1] if max_length is None else max_length
    ) <= SEEDING_TILE_BASES:
        return extract_tile_minimizers(
            tiles, ["read_id", "seq_len"], scheme, numbered=True
        )
    tile_key = ["read_id", "tile_no"]
    offsets = (
        extract_tile_minimizers(
            tiles.filter(F.col("seq_len") > SEEDING_TILE_BASES), tile_key, scheme
        )
        .groupBy(*tile_key)
        .count()
        .selectExpr(
            *tile_key,
            "int(sum(count) OVER (PARTITION BY read_id ORDER BY tile_no) - count) AS earlier",
        )
    )
    return (
        extract_tile_minimizers(tiles, [*tile_key, "seq_len"], scheme, numbered=True)
        .join(broadcast_if_small(offsets), tile_key, "left")
        .selectExpr(
            "read_id",
            "seq_len",
            "pos",
            "hash",
            "rev",
            "seed_no + nvl(earlier, 0) AS seed_no",
        )
    )


def pack_seed_positions(seeds: DataFrame) -> DataFrame:
    """Bit-pack the `extract_read_seeds` output for short reads into `read_id`, `place` and `hash` to cut shuffle size.

    `place` has 19 bits each for `seq_len`, `pos` and `seed_no`, and one for `rev`. Fields that vary between seeds
    occupy the high bits, adjacent to the hash, so that the rest of the row compresses as one repeated byte sequence.
    """
    packed_sql = "seq_len | shiftleft(bigint(rev), 25) | shiftleft(pos, 26) | shiftleft(bigint(seed_no), 45)"
    return seeds.selectExpr("read_id", f"{packed_sql} AS place", "hash")


def unpack_seed_positions(df: DataFrame) -> DataFrame:
    """Invert `pack_seed_positions`. A DataFrame without a `place` column is returned unchanged."""
    if "place" not in df.columns:
        return df
    mask = (1 << 19) - 1
    return df.selectExpr(
        "* EXCEPT (place)",
        f"place & {mask} AS seq_len",
        "getbit(place, 25) = 1 AS rev",
        f"shiftright(place, 26) & {mask} AS pos",
        f"int(shiftright(place, 45) & {mask}) AS seed_no",
    )


def build_seeding_tiles(
    sequences: DataFrame, keep: Sequence[str], scheme: SeedScheme, n_bases: int = 0
) -> DataFrame:
    """Return the `keep` columns, `tile_no` and each tile's `seq`, with margins so its seeds match the whole sequence's.

    A single shuffle distributes the tiles evenly and, for tiled input, also brings in margins from adjacent tiles.
    """
    before = scheme.w - 1
    after = scheme.k + scheme.w - 2
    projected = sequences.select(*dict.fromkeys([*keep, *get_base_columns(sequences)]))
    return (_retile_with_margins if is_tiled(sequences) else _split_with_margins)(
        projected, keep, before, after, n_bases
    )


def extract_tile_minimizers(
    tiles: DataFrame, keep: Sequence[str], scheme: SeedScheme, numbered: bool = False
) -> DataFrame:
    """Extract minimizers from `build_seeding_tiles` output without a shuffle. `numbered` adds a 0-based `seed_no` per tile."""
    keep, width = list(keep), SEEDING_TILE_BASES

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_bytes(batches, "seq", SLICE_BASES):
            tile_no = batch["_tile_no"].to_numpy()
            left_margin = np.where(tile_no > 0, scheme.w - 1, 0)
            seed_counts = np.zeros(len(batch), np.int64)
            for seeds in find_kmers(batch["seq"], scheme.k, scheme.w):
                tile_pos = seeds.pos - left_margin[seeds.row]
                is_in_tile = (tile_pos >= 0) & (tile_pos < width)
                row_indices = seeds.row[is_in_tile]
                new_columns = {
                    "pos": tile_no[row_indices] * width + tile_pos[is_in_tile],
                    "hash": seeds.hash[is_in_tile],
                    "rev": seeds.rev[is_in_tile],
                }
                if numbered:
                    new_columns["seed_no"] = (
                        seed_counts[row_indices]
                        + rank_in_runs(find_run_starts(row_indices), len(row_indices))
                    ).astype(np.int32)
                    seed_counts += np.bincount(row_indices, minlength=len(batch))
                yield pa.record_batch(
                    {
                        **{name: batch[name].take(row_indices) for name in keep},
                        **new_columns,
                    }
                )

    projected = tiles.selectExpr(*keep, "bigint(tile_no) AS _tile_no", "seq")
    output_fields = [
        *map(" ".join, projected.dtypes[:-2]),
        "pos bigint, hash bigint, rev boolean",
        *["seed_no int"] * numbered,
    ]
    return projected.mapInArrow(scan_batches, ", ".join(output_fields))


def extract_kmer_hashes(sequences: DataFrame, keep: Sequence[str], k: int) -> DataFrame:
    """Return one row per occurrence of a valid k-mer: the `keep` columns, then its `hash`."""

    def scan_hashes(batch: pa.Array) -> ScanResults:
        for kmers in find_kmers(batch, k):
            yield kmers.row, {"hash": kmers.hash}

    return scan_sequences(sequences, keep, scan_hashes, "hash bigint")


def count_kmers(sequences: DataFrame, k: int = DEFAULT_SCHEME.k) -> DataFrame:
    """Count canonical k-mers, combining each k-mer with its reverse complement.

    Returns `kmer` (the form with the smaller code), `hash`, `n`, and `n_rev`, the number of occurrences
    as the reverse complement. Only integer codes are shuffled; they are decoded to strings at the end.
    """

    def scan_codes(batch: pa.Array) -> ScanResults:
        for kmers in find_kmers(batch, k):
            yield kmers.row, {"code": kmers.code, "rev": kmers.rev}

    counts = (
        scan_sequences(sequences, [], scan_codes, "code bigint, rev boolean")
        .groupBy("code")
        .agg(F.expr("count(*) AS n"), F.expr("count_if(rev) AS n_rev"))
    )
    return counts.select(
        decode_kmer("code", k).alias("kmer"),
        hash_kmer_code(F.col("code"), k).alias("hash"),
        "n",
        "n_rev",
    )


def _split_with_margins(
    sequences: DataFrame, keep: Sequence[str], before: int, after: int, n_bases: int
) -> DataFrame:
    length = F.octet_length("seq")
    parts = F.when(length <= SEEDING_TILE_BASES, F.array("seq")).otherwise(
        split_into_tiles("seq", SEEDING_TILE_BASES)
    )
    left_margin_sql = f"right(get(_parts, tile_no - 1), {before})"
    right_margin_sql = f"left(get(_parts, tile_no + 1), {after})"
    tiles = (
        sequences.withColumn("_parts", parts)
        .selectExpr(*keep, "_parts", "posexplode_outer(_parts) AS (tile_no, _part)")
        .filter("tile_no IS NOT NULL")
        .selectExpr(
            *keep,
            "tile_no",
            f"concat_ws('', {left_margin_sql}, _part, {right_margin_sql}) AS seq",
        )
    )
    return repartition_sequences(tiles, *keep, "tile_no", n_bases=n_bases)


def _retile_with_margins(
    tiles: DataFrame, keep: Sequence[str], before: int, after: int, n_bases: int
) -> DataFrame:
    width = SEEDING_TILE_BASES
    first_pos_sql = f"greatest(tile_start - {after}, 0)"
    last_pos_sql = f"least(tile_start + length(bases) + {before}, seq_len) - 1"
    slice_sql = tile_slice_sql(
        f"tile_no * {width} - {before}", f"(tile_no + 1) * {width} + {after}"
    )
    tile_slices = (
        cut_tiles(tiles.filter("seq_len > 0"), width)
        .withColumn(
            "tile_no",
            F.expr(
                f"explode(sequence({first_pos_sql} div {width}, ({last_pos_sql}) div {width}))"
            ),
        )
        .selectExpr(*keep, "tile_no", "tile_start", f"{slice_sql} AS bases")
    )
    repartitioned = repartition_sequences(
        tile_slices, *keep, "tile_no", n_bases=n_bases
    )
    return repartitioned.groupBy(*keep, "tile_no").agg(
        F.expr(f"{concat_bases_sql()} AS seq")
    )
