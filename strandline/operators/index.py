"""The seed index of a database: where each seed occurs, and how often."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.operators.packing import Batches, map_packed
from strandline.operators.seeds import measure_lengths, extract_minimizers
from strandline.operators.tiles import to_sequence_metadata
from strandline.runtime import filter_by_keys, materialize, get_parallelism, union_all
from strandline.settings import DEFAULT_OPTIONS, DEFAULT_SCHEME, SeedScheme

SEED_COLUMNS = ("target_id", "pos", "hash", "rev", "shard_id")
ENTRY_COLUMNS = (
    *SEED_COLUMNS,
    "nvl(occ_shard, 1) AS occ_shard",
    "nvl(occ_global, 1) AS occ_global",
)

MAX_FILTER_CELLS = 1 << 21

# From so many bases of targets on, their hashes are packed to be counted, with one part for so many bases.
MIN_PACKED_COUNT_BASES = 1 << 23
BASES_PER_COUNT_PARTITION = 1 << 21


@dataclass(frozen=True)
class SeedIndex:
    """The tables of an index.

    Counts are kept apart from the seeds, so that a change in one shard leaves the other shards' rows alone.
    They list only the hashes that occur more than once.

    Attributes:
        seeds: `target_id`, `pos`, `hash`, `rev`, `shard_id`.
        targets: `target_id`, `tname`, `tlen`, `shard_id`, including targets without seeds.
        shard_counts: `hash`, `shard_id`, `occ_shard`.
        global_counts: `hash`, `occ_global`.
        scheme: The seed scheme that reads must be looked up with.
    """

    seeds: DataFrame
    targets: DataFrame
    shard_counts: DataFrame
    global_counts: DataFrame
    scheme: SeedScheme

    def entries(self) -> DataFrame:
        """Every seed with `occ_shard` and `occ_global`, the occurrences of its hash."""
        return (
            self.seeds.join(self.shard_counts, ["hash", "shard_id"], "left")
            .join(self.global_counts, "hash", "left")
            .selectExpr(*ENTRY_COLUMNS)
        )

    def repetitive_hashes(
        self, max_occ: int = DEFAULT_OPTIONS.max_occ, per_shard: bool = False
    ) -> DataFrame:
        """Each `hash` with over `max_occ` seeds in the database, or with its `shard_id` in one shard."""
        if per_shard:
            return self.shard_counts.filter(f"occ_shard > {max_occ}").select(
                "hash", "shard_id"
            )
        return self.global_counts.filter(f"occ_global > {max_occ}").select("hash")

    def n_bases(self) -> int:
        """The length of all targets together."""
        return self.targets.selectExpr("nvl(sum(tlen), 0)").first()[0]

    def shard_ids(self) -> list[int]:
        """The shards that hold targets, in rising order."""
        return sorted(
            row.shard_id for row in self.targets.select("shard_id").distinct().collect()
        )

    def rare_seeds_in_buckets(self, max_occ: int, per_shard: bool) -> DataFrame | None:
        """`filter_repetitive` as rows that a join by hash need not shuffle, or None if they are not stored so."""
        return None


def build_index(targets: DataFrame, scheme: SeedScheme = DEFAULT_SCHEME) -> SeedIndex:
    """Index whole or tiled `targets` (`target_id`, `name`, `shard_id`) for use within this application.

    To keep an index for later runs, use `sources.index_store.write_index`.
    """
    n_bases, _ = measure_lengths(targets)
    n_parts = max(
        n_bases // BASES_PER_COUNT_PARTITION, 8 * get_parallelism(targets.sparkSession)
    )
    seeds = materialize(build_target_seeds(targets, scheme, n_bases))
    return build_index_from_seeds(
        seeds, targets, scheme, n_parts if n_bases >= MIN_PACKED_COUNT_BASES else None
    )


def build_index_from_seeds(
    seeds: DataFrame,
    targets: DataFrame,
    scheme: SeedScheme = DEFAULT_SCHEME,
    n_parts: int | None = None,
) -> SeedIndex:
    """The index of `targets` whose `target_seeds` are at hand. With `n_parts`, they are counted by `map_packed`."""
    counts = count_per_shard(seeds, n_parts), count_globally(seeds, n_parts)
    return SeedIndex(seeds, build_target_catalog(targets), *counts, scheme)


def filter_repetitive(
    index: SeedIndex, max_occ: int = DEFAULT_OPTIONS.max_occ, per_shard: bool = False
) -> DataFrame:
    """The seeds that are rare enough to say where a read belongs, in the database or in their shard."""
    return filter_by_keys(
        index.seeds, index.repetitive_hashes(max_occ, per_shard), "anti"
    )


def prefilter_by_hashes(seeds: DataFrame, wanted: DataFrame, n_bases: int) -> DataFrame:
    """Drop, without a shuffle, most `seeds` whose hash is not among the `wanted` seeds of `n_bases` bases.

    A Bloom filter is broadcast as a table of at most `MAX_FILTER_CELLS` longs. It never drops a wanted hash.
    """
    n_cells = min(1 << (n_bases // 16).bit_length(), MAX_FILTER_CELLS)
    cell = F.expr(f"pmod(xxhash64(hash), {n_cells}) AS _cell")
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64(hash), {field}) & 63))"
        for field in (46, 52, 58)
    )
    cells = wanted.groupBy(cell).agg(F.expr(f"bit_or({bits}) AS _bits"))
    looked_up = seeds.select("*", cell).join(F.broadcast(cells), "_cell")
    return looked_up.filter(f"_bits | {bits} = _bits").select(*seeds.columns)


def build_target_seeds(
    targets: DataFrame, scheme: SeedScheme = DEFAULT_SCHEME, n_bases: int = 0
) -> DataFrame:
    """The `seeds` table of an index. Long targets are seeded in tiles, by many tasks; see `minimizers`."""
    return extract_minimizers(
        targets, ["target_id", "shard_id"], scheme, n_bases
    ).select(*SEED_COLUMNS)


def build_target_catalog(targets: DataFrame) -> DataFrame:
    """The `targets` table of an index."""
    return to_sequence_metadata(targets).selectExpr(
        "target_id", "name AS tname", "seq_len AS tlen", "shard_id"
    )


def count_per_shard(seeds: DataFrame, n_parts: int | None = None) -> DataFrame:
    """The `shard_counts` table of an index."""
    return _count_repeats(seeds, ["hash", "shard_id"], "occ_shard", n_parts)


def count_globally(seeds: DataFrame, n_parts: int | None = None) -> DataFrame:
    """The `global_counts` table of an index."""
    return _count_repeats(seeds, ["hash"], "occ_global", n_parts)


def compute_count_deltas(
    added: DataFrame, removed: DataFrame | None = None, n_buckets: int | None = None
) -> DataFrame:
    """Each `hash` whose count moves when these seeds are added and removed, and the signed `delta`.

    With `n_buckets` the seeds are dealt by hash first, so a task counts one bucket. No hash should then be crowded.
    """
    signed = added.selectExpr("hash", "1 AS sign")
    if removed is not None:
        signed = signed.union(removed.selectExpr("hash", "-1 AS sign"))
    if n_buckets:
        signed = signed.repartition(n_buckets, "hash")
    return signed.groupBy("hash").agg(F.sum("sign").alias("delta")).filter("delta != 0")


def merge_deltas(parts: Sequence[DataFrame], n_buckets: int) -> DataFrame:
    """The sum of one or more `count_deltas`. A task adds up one bucket."""
    if len(parts) == 1:
        return parts[0]
    dealt = union_all(parts).repartition(n_buckets, "hash")
    return dealt.groupBy("hash").agg(F.sum("delta").alias("delta")).filter("delta != 0")


def apply_deltas(counts: DataFrame, deltas: DataFrame) -> DataFrame:
    """Move `occ_global` by `count_deltas`, and add the `delta` or 0. `counts` must list single hashes too."""
    moved = {
        "occ_global": F.expr("nvl(occ_global, 0) + nvl(delta, 0)"),
        "delta": F.expr("nvl(delta, 0)"),
    }
    return counts.join(deltas, "hash", "full").withColumns(moved)


def _count_repeats(
    seeds: DataFrame, keys: Sequence[str], name: str, n_parts: int | None
) -> DataFrame:
    # Both ways combine the rows of a hot hash before the shuffle; a window would not.
    if n_parts is None:
        return (
            seeds.groupBy(*keys)
            .agg(F.expr(f"count(*) AS {name}"))
            .filter(f"{name} > 1")
        )

    def add_up(batches: Batches, above: int = 0) -> Batches:
        for batch in batches:
            sums = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate([(name, "sum")])
            )
            sums = sums.select([*keys, f"{name}_sum"]).rename_columns([*keys, name])
            yield from sums.filter(pc.greater(sums[name], above)).to_batches()

    ones = seeds.selectExpr(*keys, f"1L AS {name}")
    schema = ", ".join(map(" ".join, ones.dtypes))
    return map_packed(
        ones, "hash", n_parts, partial(add_up, above=1), schema, combine=add_up
    )
