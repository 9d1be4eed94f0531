"""Map reads to an indexed database: seed, join, chain and rank."""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.operators.chaining import (
    chains_to_hits,
    count_anchors,
    split_at_gaps,
    estimate_divergence,
    find_anchors,
    summarize_chains,
    union_long_read_anchors,
)
from strandline.operators.index import SeedIndex, filter_repetitive, prefilter_by_hashes
from strandline.operators.ranking import rank_hits
from strandline.operators.seeds import (
    MAX_PACKED_READ_BASES,
    pack_seed_positions,
    measure_lengths,
    extract_read_seeds,
    sample_seeds,
)
from strandline.operators.skew import HotKeys
from strandline.operators.tiles import length_upper_bound
from strandline.runtime import (
    broadcast_if_small,
    materialize,
    run_concurrently,
    get_parallelism,
    write_out,
)
from strandline.settings import DEFAULT_OPTIONS, MappingOptions, SeedScheme

HIT_SCHEMA = (
    "qname string, qlen bigint, qstart bigint, qend bigint, strand string, "
    "target_id bigint, tname string, tlen bigint, tstart bigint, tend bigint, "
    "matchlen bigint, maplen bigint, mapq int, tp string, cm int, s1 int, s2 int, dv double, shard_id bigint"
)
HIT_COLUMNS = tuple(field.split()[0] for field in HIT_SCHEMA.split(","))

# Prefiltering the index only helps if the reads are small relative to the database and do not saturate the filter.
MAX_PREFILTER_FRACTION = 0.1
MAX_PREFILTER_BASES = 200_000_000

# Above this read-to-database size ratio, the index is relatively cheap to shuffle and its buckets limit parallelism.
MAX_READS_PER_DATABASE = 8

HOT_SEEDS = HotKeys()

# Longer reads can have enough anchors on a single target to justify an extra pass to split them.
LONG_READ_BASES = 1 << 18

# Minimum total read bases at which packing anchors for the shuffle pays off, and the read bases per partition.
MIN_PACKED_BASES = 1 << 23
BASES_PER_PARTITION = 1 << 20

# Approximate read and target bases whose seeds one task of a non-bucketed join can sort without spilling.
JOIN_TASK_BASES = 1 << 24


class Mapper:
    """Map any number of DataFrames of whole or tiled reads (`read_id`, `name`) to one index.

    With `per_shard`, each shard is searched independently: repeats, primary hits and mapping
    quality are determined within the shard. A single join still covers all shards.

    A stored index uses a bucketed join, so only the read seeds are shuffled. Read lengths are measured first.
    For small inputs, the index is prefiltered by the read seed hashes so that only rows that can match reach the join.

    The query is planned for a database of `planned_bases`, which defaults to the index size. Two mappers with the same
    value partition the seeds of the same reads identically, so a query that uses both shuffles them only once.
    """

    def __init__(
        self,
        index: SeedIndex,
        options: MappingOptions = DEFAULT_OPTIONS,
        per_shard: bool = False,
        planned_bases: int | None = None,
    ):
        self.index = index
        self.options = options
        self.per_shard = per_shard
        self.planned_bases = planned_bases

    @cached_property
    def usable_seeds(self) -> DataFrame:
        """The non-repetitive seeds of the index."""
        return filter_repetitive(self.index, self.options.max_occ, self.per_shard)

    @cached_property
    def bucketed_seeds(self) -> DataFrame | None:
        """The non-repetitive seeds with their bucketing preserved, or None if the index is not stored."""
        return self.index.rare_seeds_in_buckets(self.options.max_occ, self.per_shard)

    @cached_property
    def target_bases(self) -> int:
        """The database size in bases used for query planning."""
        return self.planned_bases or self.index.n_bases()

    @cached_property
    def catalog(self) -> DataFrame:
        """The index's `targets`. For a large database, they are broadcast if they fit, to avoid shuffling all chains."""
        targets = self.index.targets
        return (
            broadcast_if_small(targets)
            if self.target_bases >= MIN_PACKED_BASES
            else targets
        )

    def anchors(self, reads: DataFrame) -> DataFrame:
        """Return all usable seed matches between reads and targets. Long-read anchors are split by `split_at_gaps`."""
        short_anchors, long_anchors, _ = self._short_and_long(reads)
        return (
            short_anchors
            if long_anchors is None
            else union_long_read_anchors(
                short_anchors, long_anchors, self.options.max_gap
            )
        )

    def anchor_counts(self, reads: DataFrame) -> DataFrame:
        """Count the `anchors` per read and shard. See `count_anchors` for the output."""
        short_anchors, long_anchors, num_partitions = self._short_and_long(reads)
        counts = count_anchors(short_anchors, num_partitions)
        return (
            counts
            if long_anchors is None
            else counts.unionByName(count_anchors(long_anchors))
        )

    def chains(self, reads: DataFrame, with_pieces: bool = False) -> DataFrame:
        """Return one row per anchor chain. See `summarize_chains` for the output."""
        return self._summaries(reads, with_pieces=with_pieces)

    def candidates(
        self, reads: DataFrame, keep: Sequence[str] = (), with_pieces: bool = False
    ) -> DataFrame:
        """Return every chain as an unranked hit, with no limit applied, including the read columns in `keep`."""
        return chains_to_hits(
            self.chains(reads, with_pieces), reads, self.catalog, keep
        )

    def hits(
        self, reads: DataFrame, keep: Sequence[str] = (), with_pieces: bool = False
    ) -> DataFrame:
        """Return the reported hits with `read_id`, `keep`, `HIT_COLUMNS` and the intermediate ranking columns."""
        return self.ranked(materialize(self.candidates(reads, keep, with_pieces)))

    def candidates_with_figures(
        self, reads: DataFrame, keep: Sequence[str] = ()
    ) -> tuple[DataFrame, DataFrame]:
        """Return the materialized `candidates` and metrics from the same pass for each `shard_id` with anchors.

        The metrics are `n_anchors`, `n_chains` and the `worker` that chained the shard's largest batch of anchors.
        """
        chains = self._summaries(reads, with_tallies=True)
        hits_and_metrics = materialize(
            chains_to_hits(chains, reads, self.catalog, keep)
        )
        shard_metrics = hits_and_metrics.groupBy("shard_id").agg(
            F.expr("sum(tally.n_anchors) AS n_anchors"),
            F.expr("count_if(tally IS NULL) AS n_chains"),
            F.expr(
                "max_by(tally.worker, tally.n_anchors) FILTER (WHERE tally.worker IS NOT NULL) AS worker"
            ),
        )
        return hits_and_metrics.filter("tally IS NULL").drop("tally"), shard_metrics

    def ranked(self, candidates: DataFrame) -> DataFrame:
        """Rank materialized `candidates` and return the reported `hits`."""
        query_keys = ["read_id", "shard_id"] if self.per_shard else ["read_id"]
        return estimate_divergence(
            rank_hits(candidates, query_keys, options=self.options), self.index.scheme.k
        )

    def _summaries(self, reads: DataFrame, **kwargs: bool) -> DataFrame:
        short_anchors, long_anchors, num_partitions = self._short_and_long(reads)
        summarize = partial(
            summarize_chains, k=self.index.scheme.k, options=self.options, **kwargs
        )
        chains = summarize(short_anchors, n_parts=num_partitions)
        return (
            chains
            if long_anchors is None
            else chains.unionByName(
                summarize(split_at_gaps(long_anchors, self.options.max_gap))
            )
        )

    def _short_and_long(
        self, reads: DataFrame
    ) -> tuple[DataFrame, DataFrame | None, int | None]:
        """Return short-read anchors, long-read anchors (if any) and, for large inputs, a short-read partition count."""
        spark = reads.sparkSession
        (n_bases, max_read_length), *_ = run_concurrently(
            spark,
            lambda: measure_lengths(reads),
            lambda: self.target_bases,
            lambda: self.bucketed_seeds or self.usable_seeds,
        )
        long_anchors = None
        if max_read_length > LONG_READ_BASES:
            is_long = length_upper_bound(reads) > LONG_READ_BASES
            long_reads, reads = reads.filter(is_long), reads.filter(~is_long)
            long_anchors = self._join_seeds(long_reads, *measure_lengths(long_reads))
            n_bases, max_read_length = measure_lengths(reads)
        num_partitions = (
            max(n_bases // BASES_PER_PARTITION, 8 * get_parallelism(spark))
            if n_bases >= MIN_PACKED_BASES
            else None
        )
        return (
            self._join_seeds(reads, n_bases, max_read_length),
            long_anchors,
            num_partitions,
        )

    def _join_seeds(
        self, reads: DataFrame, n_bases: int, max_read_length: int
    ) -> DataFrame:
        scheme = self.index.scheme
        is_prepartitioned = (
            self.bucketed_seeds is not None
            and n_bases <= MAX_READS_PER_DATABASE * self.target_bases
        )
        seeds = extract_read_seeds(reads, scheme, max_read_length, n_bases)
        if max_read_length <= MAX_PACKED_READ_BASES:
            seeds = pack_seed_positions(seeds)
        target_seeds = self.bucketed_seeds if is_prepartitioned else self.usable_seeds
        use_prefilter = n_bases <= min(
            MAX_PREFILTER_BASES, self.target_bases * MAX_PREFILTER_FRACTION
        )
        if use_prefilter:
            seeds = materialize(seeds)
            target_seeds = prefilter_by_hashes(target_seeds, seeds, n_bases)
        num_tasks = (
            n_bases + (n_bases if use_prefilter else self.target_bases)
        ) // JOIN_TASK_BASES
        partitioned_seeds = target_seeds
        if not is_prepartitioned and num_tasks > get_parallelism(reads.sparkSession):
            partitioned_seeds = target_seeds.repartition(num_tasks, "hash")
            is_prepartitioned = True
        hot_keys = (
            HOT_SEEDS.find(partial(sample_seeds, reads, [], scheme), n_bases)
            if is_prepartitioned
            else None
        )
        if hot_keys is None:
            return find_anchors(seeds, partitioned_seeds, scheme.k)
        # Spark cannot split a skewed bucket, so join hot keys to their few target rows in a separate shuffle it can split.
        hot_anchors = find_anchors(
            seeds.join(hot_keys, "hash"),
            write_out(target_seeds.join(hot_keys, "hash")),
            scheme.k,
        )
        return find_anchors(
            seeds.join(hot_keys, "hash", "anti"), partitioned_seeds, scheme.k
        ).union(hot_anchors)


def match_seeds(
    seeds: DataFrame,
    target_seeds: DataFrame,
    condition: str,
    max_read_length: int,
    scheme: SeedScheme,
    options: MappingOptions,
) -> DataFrame:
    """Run `find_anchors` on precomputed `extract_read_seeds` output, splitting long-read anchors across tasks."""
    if max_read_length <= LONG_READ_BASES:
        return find_anchors(seeds, target_seeds, scheme.k, condition)
    is_long = F.col("seq_len") > LONG_READ_BASES
    long_anchors, short_anchors = (
        find_anchors(seeds.filter(predicate), target_seeds, scheme.k, condition)
        for predicate in (is_long, ~is_long)
    )
    return union_long_read_anchors(short_anchors, long_anchors, options.max_gap)


def map_sequences(
    reads: DataFrame, index: SeedIndex, options: MappingOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Map reads to the whole database. The shard layout affects only `shard_id`."""
    return Mapper(index, options).hits(reads).select("read_id", *HIT_COLUMNS)


def map_sharded(
    reads: DataFrame, index: SeedIndex, options: MappingOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Map reads to each shard independently. Hits are not merged, so a read can have primary hits in several shards."""
    return (
        Mapper(index, options, per_shard=True)
        .hits(reads)
        .select("read_id", *HIT_COLUMNS)
    )
