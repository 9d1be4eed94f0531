"""Persists a seed index as Parquet tables, so that it is built once and each shard can be read independently.

    <path>/seeds/batch=<id>/shard_id=<n>/    bucketed by hash, sorted within each bucket
    <path>/shard_counts/batch=<id>/          same bucketing; hashes that occur more than once within a shard
    <path>/global_counts/batch=<id>/         same bucketing; all hashes, or only those whose count has changed
    <path>/crowded_seeds/batch=<id>/         seeds of hot hashes, which would otherwise skew their bucket
    <path>/targets/batch=<id>/
    <path>/tiles/batch=<id>/                 target bases, if stored
    <path>/applied_changes/batch=<id>/
    <path>/versions/<number>.json

Lookups partition the read seeds to match the buckets, which avoids shuffling the index.

A version file records k and w and maps each shard to its batch. It is written last and nothing
is ever overwritten, so an interrupted build or update leaves the previous version usable.
"""

import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import chain
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.operators.index import (
    ENTRY_COLUMNS,
    SEED_COLUMNS,
    SeedIndex,
    merge_deltas,
    apply_deltas,
    compute_count_deltas,
    count_per_shard,
    build_target_catalog,
    build_target_seeds,
)
from strandline.operators.seeds import sample_seeds
from strandline.operators.skew import HotKeys
from strandline.operators.tiles import TILE_SCHEMA, get_base_columns, cut_tiles
from strandline.runtime import (
    filter_by_keys,
    run_concurrently,
    get_parallelism,
    union_all,
)
from strandline.settings import DEFAULT_SCHEME, SeedScheme, require_at_least
from strandline.sources.buckets import read_buckets, write_buckets
from strandline.sources.filesystem import (
    list_child_names,
    exists,
    qualify_path,
    read_json,
    write_json,
)

# A single task sorts, counts or joins a whole bucket, using about 200 bytes of memory per seed, so each bucket covers
# at most MAX_BUCKET_BASES bases (about 3 million seeds). A small database is split further to match the session's
# parallelism, down to about MIN_BUCKET_BASES bases per bucket.
MAX_BUCKET_BASES = 1 << 24
MIN_BUCKET_BASES = 1 << 19

# Updates store only the counts that differ from the last full snapshot, until this fraction of the bases has changed.
RECOUNT_FRACTION = 0.25

HOT_HASHES = HotKeys()

_SEEDS_SCHEMA = (
    "target_id bigint, pos bigint, hash bigint, rev boolean, shard_id bigint"
)
_SCHEMAS = {
    "seeds": _SEEDS_SCHEMA,
    "crowded_seeds": _SEEDS_SCHEMA,
    "targets": "target_id bigint, tname string, tlen bigint, shard_id bigint",
    "tiles": f"target_id bigint, name string, shard_id bigint, {TILE_SCHEMA}",
    "shard_counts": "hash bigint, occ_shard bigint, shard_id bigint",
    "global_counts": "hash bigint, occ_global bigint, delta bigint",
    "applied_changes": "target_id bigint, changed_at timestamp_ntz, change_id bigint",
}

# Use BETWEEN because an equality would make the shard a second join key, and Spark would shuffle by both keys.
_IS_SHARD_REPEAT = "hash = repeat AND shard_id BETWEEN own_shard AND own_shard"

ShardsByBatch = dict[str, list[int]]


@dataclass(frozen=True)
class IndexVersion:
    """Metadata for one version of a stored index.

    Attributes:
        number: 0 for the initial build, incremented by each update.
        k, w: The seed scheme parameters.
        n_buckets: The number of buckets in the seed and count tables, constant across versions.
        keeps_bases: Whether the index has a tiles table.
        batch: The id of the batch written by this version.
        shards_by_batch: The current shards in each batch.
        n_bases: The total number of bases in the database.
        counted_batch: The batch holding the last full snapshot of the global counts.
        changed_bases: The number of bases removed and added since that snapshot.
        crowded_batches: Maps each batch with hot hashes to a lower bound on their per-shard occurrence counts.
    """

    number: int
    k: int
    w: int
    n_buckets: int
    keeps_bases: bool
    batch: str
    shards_by_batch: ShardsByBatch
    n_bases: int
    counted_batch: str
    changed_bases: int = 0
    crowded_batches: dict[str, int] = field(default_factory=dict)

    @property
    def shard_ids(self) -> list[int]:
        """The ids of the non-empty shards, in ascending order."""
        return sorted(chain(*self.shards_by_batch.values()))

    @property
    def scheme(self) -> SeedScheme:
        return SeedScheme(self.k, self.w)


@dataclass(frozen=True)
class StoredIndex(SeedIndex):
    """A view of some or all `shards` of one `version` of the index under `path`."""

    path: str
    version: IndexVersion
    shards: ShardsByBatch

    def entries(self) -> DataFrame:
        if not self.version.crowded_batches.keys().isdisjoint(self.shards):
            return super().entries()
        tables = _IndexTables(
            self.seeds.sparkSession, self.path, self.version.n_buckets
        )
        shard_counts = tables.of_shards("shard_counts", self.shards)
        shard_counts = shard_counts.selectExpr(
            "hash AS repeat", "shard_id AS own_shard", "occ_shard"
        )
        global_counts = tables.global_counts(self.version).filter("occ_global > 1")
        return (
            tables.of_shards("seeds", self.shards)
            .join(shard_counts.hint("merge"), F.expr(_IS_SHARD_REPEAT), "left")
            .join(global_counts.hint("merge"), "hash", "left")
            .selectExpr(*ENTRY_COLUMNS)
        )

    def n_bases(self) -> int:
        return (
            self.version.n_bases
            if self.shards == self.version.shards_by_batch
            else super().n_bases()
        )

    def shard_ids(self) -> list[int]:
        return sorted(chain(*self.shards.values()))

    def rare_seeds_in_buckets(self, max_occ: int, per_shard: bool) -> DataFrame | None:
        if any(occ <= max_occ for occ in self.version.crowded_batches.values()):
            return None
        tables = _IndexTables(
            self.seeds.sparkSession, self.path, self.version.n_buckets
        )
        if per_shard:
            counts = tables.of_shards("shard_counts", self.shards).filter(
                f"occ_shard > {max_occ}"
            )
            repeats = counts.selectExpr("hash AS repeat", "shard_id AS own_shard")
            join_condition = _IS_SHARD_REPEAT
        else:
            repeats = (
                tables.global_counts(self.version)
                .filter(f"occ_global > {max_occ}")
                .selectExpr("hash AS repeat")
            )
            join_condition = "hash = repeat"
        # A bucket has at most one repetitive hash per `max_occ` seeds, so the join's build side fits in memory.
        return tables.of_shards("seeds", self.shards).join(
            repeats.hint("shuffle_hash"), F.expr(join_condition), "anti"
        )

    def tiles(self) -> DataFrame:
        """Return the targets (`target_id`, `name`, `shard_id`) as tiles, for base-level alignment."""
        if not self.version.keeps_bases:
            raise ValueError(
                f"The index under {self.path} was written without keep_bases"
            )
        return _IndexTables(self.seeds.sparkSession, self.path).of_shards(
            "tiles", self.shards
        )

    def last_deltas(self) -> DataFrame:
        """Return each `hash` whose count changed in this version's update, with its new `occ_global` and `delta`."""
        counts = _IndexTables(self.seeds.sparkSession, self.path).of_batch(
            "global_counts", self.version.batch
        )
        return counts.filter("delta != 0" if self.version.number else "false")


def write_index(
    targets: DataFrame,
    path: str,
    scheme: SeedScheme = DEFAULT_SCHEME,
    *,
    n_buckets: int | None = None,
    keep_bases: bool = False,
) -> None:
    """Index whole or tiled `targets` (`target_id`, `name`, `shard_id`) and store the result under `path`.

    By default `n_buckets` is derived from the database size; set it higher if updates will grow the database severalfold.
    If `keep_bases` is set, the targets are also stored as tiles, and seeds are extracted from the stored tiles.
    """
    spark = targets.sparkSession
    if has_index(spark, path):
        raise FileExistsError(f"{path} already holds an index")
    if n_buckets is not None:
        require_at_least(1, n_buckets=n_buckets)
    tables = _IndexTables(spark, qualify_path(spark, path))
    batch = uuid.uuid4().hex
    if keep_bases:
        tables.write(_tile_targets(targets), "tiles", batch)
        targets = tables.of_batch("tiles", batch)
    catalog = build_target_catalog(targets)
    bases_by_shard = _count_bases_by_shard(catalog)
    n_bases = sum(bases_by_shard.values())
    n_buckets = n_buckets or _choose_bucket_count(spark, n_bases)
    shards = _filter_shards({batch: list(bases_by_shard)}, bases_by_shard)
    version = IndexVersion(
        0,
        scheme.k,
        scheme.w,
        n_buckets,
        keep_bases,
        batch,
        shards,
        n_bases,
        counted_batch=batch,
    )

    sample = partial(sample_seeds, targets, ["shard_id"], scheme)
    version, _ = run_concurrently(
        spark,
        lambda: _store_seeds(
            tables, version, build_target_seeds(targets, scheme, n_bases), sample
        ),
        lambda: tables.write(catalog, "targets", batch),
    )
    seeds = replace(tables, n_buckets=n_buckets).seed_tables(version, shards)
    deltas = merge_deltas([compute_count_deltas(table) for table in seeds], n_buckets)
    _write_seed_counts(
        tables, version, seeds, deltas.withColumn("occ_global", F.col("delta"))
    )
    _commit_version(tables, version)


def replace_targets(path: str, changes: DataFrame, replacements: DataFrame) -> None:
    """Write a new version that removes the targets in `changes`, inserts `replacements`, and records the changes.

    Seeds are extracted only for the replacements, and only shards that lose or gain a target are read and rewritten.
    Global counts are updated incrementally from the added and removed seeds. Every replacement's id must appear in
    `changes`, which has the columns of `applied_changes`.
    """
    spark = changes.sparkSession
    target_ids = changes.select("target_id")
    old_version = get_latest_version(spark, path)
    tables = _IndexTables(spark, qualify_path(spark, path))
    old_catalog = tables.of_shards("targets", old_version.shards_by_batch)
    new_catalog = build_target_catalog(replacements)
    removed_bases, added_bases = run_concurrently(
        spark,
        lambda: _count_bases_by_shard(
            old_catalog.join(target_ids, "target_id", "semi")
        ),
        lambda: _count_bases_by_shard(new_catalog),
    )
    affected_shards = _filter_shards(
        old_version.shards_by_batch, removed_bases | added_bases
    )
    batch = uuid.uuid4().hex

    def replace_changed_rows(
        existing_rows: DataFrame, new_rows: DataFrame
    ) -> DataFrame:
        return filter_by_keys(existing_rows, target_ids, "anti").unionByName(new_rows)

    tables.write(
        replace_changed_rows(tables.of_shards("targets", affected_shards), new_catalog),
        "targets",
        batch,
    )
    if old_version.keeps_bases:
        tables.write(
            replace_changed_rows(
                tables.of_shards("tiles", affected_shards), _tile_targets(replacements)
            ),
            "tiles",
            batch,
        )
    written_shards = _filter_shards(
        {batch: list(removed_bases | added_bases)},
        _count_bases_by_shard(tables.of_batch("targets", batch)),
    )
    old_seeds = tables.seeds(old_version, affected_shards)
    previous_changes = applied_changes(spark, path)
    merged_changes = replace_changed_rows(
        previous_changes,
        changes.select(*previous_changes.columns).to(previous_changes.schema),
    )
    merged_seeds = replace_changed_rows(
        old_seeds,
        build_target_seeds(replacements, old_version.scheme, sum(added_bases.values())),
    )
    version, _ = run_concurrently(
        spark,
        lambda: _store_seeds(
            tables,
            _build_next_version(
                old_version, batch, written_shards, removed_bases, added_bases
            ),
            merged_seeds,
            merged_seeds.sample,
        ),
        lambda: merged_changes.write.parquet(tables.folder("applied_changes", batch)),
    )

    bucketed_tables = replace(tables, n_buckets=old_version.n_buckets)
    new_seeds = bucketed_tables.seed_tables(version, written_shards)
    filter_to_changed_targets = partial(filter_by_keys, keys=target_ids, how="semi")
    added_seeds, *added_hot_seeds = map(filter_to_changed_targets, new_seeds)
    removed_seeds, *removed_hot_seeds = map(
        filter_to_changed_targets, tables.seed_tables(old_version, affected_shards)
    )
    deltas = [
        compute_count_deltas(added_seeds, removed_seeds, old_version.n_buckets),
        *(compute_count_deltas(seeds) for seeds in added_hot_seeds),
        *(
            compute_count_deltas(seeds).selectExpr("hash", "-delta AS delta")
            for seeds in removed_hot_seeds
        ),
    ]
    counts = apply_deltas(
        bucketed_tables.global_counts(old_version),
        merge_deltas(deltas, old_version.n_buckets),
    )
    carry_forward_condition = (
        "occ_global > 0"
        if version.counted_batch == batch
        else f"batch != '{old_version.counted_batch}'"
    )
    _write_seed_counts(
        tables,
        version,
        new_seeds,
        counts.filter(f"delta != 0 OR {carry_forward_condition}").drop("batch"),
    )
    _commit_version(tables, version)


def applied_changes(spark: SparkSession, path: str) -> DataFrame:
    """Return the `changed_at` and `change_id` of the latest change to each `target_id`, including deletes."""
    version = get_latest_version(spark, path)
    if version.number == 0:
        return spark.createDataFrame([], _SCHEMAS["applied_changes"])
    return _IndexTables(spark, path).of_batch("applied_changes", version.batch)


def has_index(spark: SparkSession, path: str) -> bool:
    """Return whether a complete index is stored under `path`."""
    return bool(list_child_names(spark, f"{path}/versions"))


def get_latest_version(spark: SparkSession, path: str) -> IndexVersion:
    """Return the latest committed version of the index under `path`."""
    version_files = list_child_names(spark, f"{path}/versions")
    if not version_files:
        raise FileNotFoundError(f"{path} holds no index")
    return IndexVersion(**read_json(spark, f"{path}/versions/{version_files[-1]}"))


def write_shard_list(shards: DataFrame, path: str) -> None:
    """Write the list of `shard_id` values that make up the database under `path`, including empty shards."""
    shards.select("shard_id").write.parquet(f"{path}/shard_list")


def get_first_shard_ids(spark: SparkSession, path: str, n: int) -> list[int]:
    """Return the `n` smallest ids in the shard list, falling back to the non-empty shards if there is no list."""
    if not exists(spark, f"{path}/shard_list"):
        return get_latest_version(spark, path).shard_ids[:n]
    shard_list = spark.read.schema("shard_id bigint").parquet(f"{path}/shard_list")
    return [row.shard_id for row in shard_list.orderBy("shard_id").take(n)]


def read_index(
    spark: SparkSession,
    path: str,
    shards: Collection[int] | None = None,
    version: IndexVersion | None = None,
) -> StoredIndex:
    """Open a stored index, optionally restricted to `shards`. Global counts still cover all shards."""
    version = version or get_latest_version(spark, path)
    tables = _IndexTables(spark, qualify_path(spark, path))
    selected_shards = (
        version.shards_by_batch
        if shards is None
        else _filter_shards(version.shards_by_batch, shards)
    )
    return StoredIndex(
        seeds=tables.seeds(version, selected_shards),
        targets=tables.of_shards("targets", selected_shards),
        shard_counts=tables.of_shards("shard_counts", selected_shards),
        global_counts=tables.global_counts(version)
        .filter("occ_global > 1")
        .drop("batch"),
        scheme=version.scheme,
        path=tables.path,
        version=version,
        shards=selected_shards,
    )


@dataclass(frozen=True)
class _IndexTables:
    """Reads and writes the tables under `path`. If `n_buckets` is set, bucketed tables are read one bucket per task."""

    spark: SparkSession
    path: str
    n_buckets: int | None = None

    def folder(self, table: str, batch: str) -> str:
        return f"{self.path}/{table}/batch={batch}"

    def write(self, df: DataFrame, table: str, batch: str) -> None:
        # These tables need no partitioning by shard: sorting lets readers skip other shards using Parquet statistics.
        df.sortWithinPartitions("shard_id").write.parquet(self.folder(table, batch))

    def of_batch(self, table: str, batch: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[table]).parquet(
            self.folder(table, batch)
        )

    def of_shards(self, table: str, shards_by_batch: ShardsByBatch) -> DataFrame:
        predicates = (
            f"batch = '{batch}' AND shard_id IN ({', '.join(map(str, shards))})"
            for batch, shards in shards_by_batch.items()
        )
        return (
            self._all_batches(table)
            .filter(" OR ".join(predicates) or "false")
            .drop("batch")
        )

    def seeds(self, version: IndexVersion, shards_by_batch: ShardsByBatch) -> DataFrame:
        return union_all(self.seed_tables(version, shards_by_batch))

    def seed_tables(
        self, version: IndexVersion, shards_by_batch: ShardsByBatch
    ) -> list[DataFrame]:
        """Return the bucketed seeds, then any hot-hash seeds. Count them separately, as a union loses the bucketing."""
        seeds = self.of_shards("seeds", shards_by_batch).select(*SEED_COLUMNS)
        if version.crowded_batches.keys().isdisjoint(shards_by_batch):
            return [seeds]
        return [seeds, self.of_shards("crowded_seeds", shards_by_batch)]

    def global_counts(self, version: IndexVersion) -> DataFrame:
        """Return every `hash` with its current `occ_global`, which may be 0, and the `batch` that stores it."""
        counts = self._all_batches("global_counts").drop("delta")
        counts = counts.filter(
            F.col("batch").isin(version.counted_batch, version.batch)
        )
        if version.counted_batch == version.batch:
            return counts
        updated_hashes = (
            counts.filter(F.col("batch") == version.batch)
            .selectExpr("hash AS recounted")
            .hint("merge")
        )
        return counts.join(
            updated_hashes,
            F.expr(f"hash = recounted AND batch = '{version.counted_batch}'"),
            "anti",
        )

    def _all_batches(self, table: str) -> DataFrame:
        # Read the batches as partitions of one table, because a union would lose the bucketing.
        path = f"{self.path}/{table}"
        schema = f"{_SCHEMAS[table]}, batch string"
        if self.n_buckets and table in ("seeds", "shard_counts", "global_counts"):
            return read_buckets(self.spark, path, schema, self.n_buckets)
        return self.spark.read.schema(schema).parquet(path)


def _choose_bucket_count(spark: SparkSession, n_bases: int) -> int:
    buckets_for_size = ceil(n_bases / MAX_BUCKET_BASES)
    buckets_for_parallelism = min(
        get_parallelism(spark), ceil(n_bases / MIN_BUCKET_BASES)
    )
    return min(
        max(buckets_for_size, buckets_for_parallelism, 1),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )


def _build_next_version(
    old_version: IndexVersion,
    batch: str,
    written_shards: ShardsByBatch,
    removed_bases: dict[int, int],
    added_bases: dict[int, int],
) -> IndexVersion:
    """Build the next version from an update's rewritten shards and its per-shard counts of removed and added bases."""
    unchanged_shards = _filter_shards(
        old_version.shards_by_batch,
        set(old_version.shard_ids).difference(removed_bases, added_bases),
    )
    n_removed = sum(removed_bases.values())
    n_added = sum(added_bases.values())
    n_bases = old_version.n_bases - n_removed + n_added
    changed_bases = old_version.changed_bases + n_removed + n_added
    needs_full_snapshot = changed_bases > RECOUNT_FRACTION * n_bases
    return replace(
        old_version,
        number=old_version.number + 1,
        batch=batch,
        shards_by_batch=unchanged_shards | written_shards,
        n_bases=n_bases,
        counted_batch=batch if needs_full_snapshot else old_version.counted_batch,
        changed_bases=0 if needs_full_snapshot else changed_bases,
        crowded_batches={
            batch_id: occ
            for batch_id, occ in old_version.crowded_batches.items()
            if batch_id in unchanged_shards
        },
    )


def _store_seeds(
    tables: _IndexTables,
    version: IndexVersion,
    seeds: DataFrame,
    sample: Callable[[float], DataFrame],
) -> IndexVersion:
    """Write the batch's seeds and return `version`, with `crowded_batches` updated if `sample` reveals hot hashes."""
    key_columns = ["hash", "shard_id"]
    hot_keys = HOT_HASHES.find(
        lambda fraction: sample(fraction).select(*key_columns), max_rows=version.n_bases
    )
    if hot_keys is not None:
        seeds.join(hot_keys, key_columns, "semi").write.parquet(
            tables.folder("crowded_seeds", version.batch)
        )
        seeds = seeds.join(hot_keys, key_columns, "anti")
        min_occ_by_batch = {version.batch: HOT_HASHES.certain_rows}
        version = replace(
            version, crowded_batches=version.crowded_batches | min_occ_by_batch
        )
    write_buckets(
        seeds,
        tables.folder("seeds", version.batch),
        version.n_buckets,
        partition_by=["shard_id"],
    )
    return version


def _write_seed_counts(
    tables: _IndexTables,
    version: IndexVersion,
    seeds: list[DataFrame],
    global_counts: DataFrame,
) -> None:
    # Sort by count so that readers can locate the few repetitive hashes using Parquet statistics.
    def write_counts(counts: DataFrame, table: str, count_column: str) -> None:
        write_buckets(
            counts,
            tables.folder(table, version.batch),
            version.n_buckets,
            sort_by=count_column,
        )

    run_concurrently(
        tables.spark,
        lambda: write_counts(
            union_all(map(count_per_shard, seeds)), "shard_counts", "occ_shard"
        ),
        lambda: write_counts(global_counts, "global_counts", "occ_global"),
    )


def _commit_version(tables: _IndexTables, version: IndexVersion) -> None:
    write_json(
        tables.spark,
        f"{tables.path}/versions/{version.number:08d}.json",
        asdict(version),
    )


def _tile_targets(targets: DataFrame) -> DataFrame:
    return cut_tiles(
        targets.select("target_id", "name", "shard_id", *get_base_columns(targets))
    )


def _count_bases_by_shard(catalog: DataFrame) -> dict[int, int]:
    return dict(catalog.groupBy("shard_id").sum("tlen").collect())


def _filter_shards(
    shards_by_batch: ShardsByBatch, shard_ids: Collection[int]
) -> ShardsByBatch:
    shard_ids = set(shard_ids)
    return {
        batch: matching_ids
        for batch, shards in shards_by_batch.items()
        if (matching_ids := sorted(shard_ids.intersection(shards)))
    }
