"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded random order, repeated up to the allowed limit, and split into
blocks. A source's blocks get the quotients target / 1, 3, 5, ..., and the blocks with the highest quotients are
selected. Consecutively ranked blocks form a shard, so every shard has integer quotas close to the weights. Neither
the sources nor a source's documents are ever collected to the driver or a single partition.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.llm.corpus import (
    wrap_rows_with_key,
    deduplicate_by_key,
    unwrap_with_text,
)
from strandline.llm.words import SPACED_WORD_PATTERN
from strandline.operators.running import number_rows, with_running_aggregates
from strandline.runtime import broadcast_if_small, materialize

BLOCK_WORDS = 128
SHARD_BLOCKS = 8192
MAX_REPEATS = 3

_DOC_KEY_SQL = (
    "named_struct('doc_id', doc_id, 'source', source, 'digest', xxhash64(text))"
)

# Null is a valid source. Wrapping it in a struct makes the join key null-safe.
_SOURCE_KEY_SQL = "named_struct('source', source) AS pool"


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a data mix.

    Attributes:
        documents: One row per document: the key `doc` and the word counts `size`, `source_size`, `target` and `taken`.
        quotas: One row per `shard` and `source`, with its `n_blocks`.
        pieces: The word range (`start`, `end`) of `doc` assigned to block `slot` of `shard` in each `epoch`.
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_fraction: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `docs` (`doc_id`, `source`, `text`) according to `weights` (`source`, `weight`).

    The budget, `budget_fraction` of the total word count, is split across sources by weight. Each target is capped at
    `max_repeats` times the source's size, and the excess is redistributed. No document is repeated until every
    document in its source has been sampled. Quotas are whole blocks, so a source meets its target to within about
    `block_words` and may get nothing if its target is under half a block.

    Null or empty text has size 0 and is never sampled. Long texts span multiple blocks. Null is a valid source and
    ID, and sources without a positive weight get no quota. Rows are deduplicated by ID, source and text. Ties between
    quotients are broken by source name. Empty input produces an empty plan. Other columns are ignored, and the plan
    does not depend on partitioning.
    """
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(SPACED_WORD_PATTERN)), F.lit(0)
    ).cast("bigint")
    doc_sizes = materialize(
        docs.select(
            F.expr(_DOC_KEY_SQL).alias("doc"),
            F.expr(_SOURCE_KEY_SQL),
            word_count.alias("size"),
        ).distinct()
    )
    targets = materialize(
        _compute_source_targets(doc_sizes, weights, budget_fraction, max_repeats)
    )
    blocks = materialize(
        _apportion_blocks(targets, max_repeats, block_words, shard_blocks)
    )
    allocations = targets.join(
        blocks.groupBy("pool").count(), "pool", "left"
    ).selectExpr(
        "pool",
        "source_size",
        "target",
        f"least(nvl(count, 0) * {block_words}, {max_repeats} * source_size) AS granted",
    )

    with_sort_key = doc_sizes.withColumn("draw", F.xxhash64("doc", F.lit(seed)))
    with_offsets = with_running_aggregates(
        with_sort_key,
        ["pool"],
        ["draw", "doc"],
        "shiftright(draw, 52)",
        sums={"offset": "size"},
    )
    allocated_docs = with_offsets.join(broadcast_if_small(allocations), "pool")
    taken_sql = "if(size = 0, 0, granted div source_size * size + least(greatest(granted % source_size - offset, 0), size))"
    allocated_docs = allocated_docs.withColumn("taken", F.expr(taken_sql))
    return MixPlan(
        documents=allocated_docs.select(
            "doc", "size", "source_size", "target", "taken"
        ),
        quotas=blocks.groupBy("shard", "pool.source").agg(
            F.count("*").alias("n_blocks")
        ),
        pieces=_split_at_block_boundaries(allocated_docs, block_words)
        .join(blocks, ["pool", "block"])
        .drop("pool", "block"),
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return a row of `docs` for each time `plan` samples it, with its `epoch`, first `shard` and `taken` word count.

    Input columns that collide with those names are kept, prefixed with `input_` until the name is unique.
    The document that exhausts a source's quota is truncated at that point.
    """
    samples = plan.pieces.groupBy("doc", "epoch").agg(
        F.min("shard").alias("shard"),
        F.max("end").alias("taken"),
        F.max("size").alias("size"),
    )
    row = F.col("row")
    existing_cols = {name.lower() for name in docs.columns}
    for name in ("epoch", "shard", "taken"):
        unique_name = next(
            candidate
            for n in count(1)
            if (candidate := "input_" * n + name) not in existing_cols
        )
        docs, row = docs.withColumnRenamed(name, unique_name), row.withField(
            name, F.col(name)
        )
    rows = wrap_rows_with_key(
        deduplicate_by_key(docs, _DOC_KEY_SQL), _DOC_KEY_SQL
    ).join(samples, "doc")
    spaced_words = F.regexp_extract_all(
        "row.text", F.lit(rf"\G[\x20\x09-\x0D]*+{SPACED_WORD_PATTERN}"), 0
    )
    truncated = F.array_join(F.slice(spaced_words, 1, F.col("taken").cast("int")), "")
    return unwrap_with_text(
        rows.withColumn("row", row),
        F.when(F.expr("taken < size"), truncated).otherwise(F.col("row.text")),
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign weights from `cycle` round-robin to the sources of `docs`, in code point order with nulls last."""
    sources = materialize(
        docs.selectExpr("source", "source IS NULL AS missing").distinct()
    )
    ranked = number_rows(sources, [], ["missing", "source"], "rank")
    return ranked.select(
        "source",
        F.lit(list(cycle))[(F.col("rank") % len(cycle)).cast("int")].alias("weight"),
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_fraction: float, max_repeats: int
) -> DataFrame:
    """Compute each source's `target` by water-filling: the lesser of its cap and its weight times a common level.

    Sources saturate in order of cap / weight. Each source yields a candidate level by assuming that all earlier
    sources are saturated. No candidate exceeds the true level and one equals it, so the level is their maximum.
    """
    weights = (
        weights.filter("weight > 0")
        .groupBy(F.expr(_SOURCE_KEY_SQL))
        .agg(F.expr("double(max(weight)) AS weight"))
    )
    sources = materialize(
        doc_sizes.groupBy("pool")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "pool", "left")
        .selectExpr(
            "pool",
            "source_size",
            "nvl(weight, 0) AS weight",
            f"{max_repeats} * source_size AS cap",
        )
    )
    total_size, total_weight = sources.selectExpr(
        "nvl(sum(source_size), 0)", "nvl(sum(weight), 0)"
    ).first()
    weighted_sources = sources.filter("weight > 0").withColumn(
        "full_at", F.expr("cap / weight")
    )
    prefix_sums = with_running_aggregates(
        weighted_sources,
        [],
        ["full_at", "pool"],
        sums={"full_size": "cap", "full_weight": "weight"},
    )
    candidate_level = (budget_fraction * total_size - F.col("full_size")) / F.greatest(
        total_weight - F.col("full_weight"), "weight"
    )
    level = prefix_sums.select(F.max(candidate_level)).first()[0] or 0.0
    return sources.select(
        "pool", "source_size", F.least(F.col("weight") * level, "cap").alias("target")
    )


def _apportion_blocks(
    targets: DataFrame, max_repeats: int, block_words: int, shard_blocks: int
) -> DataFrame:
    """Return one row per output block: its source, its `block` index within that source, and its `shard` and `slot`."""
    total_words, n_sources = targets.selectExpr(
        "bigint(round(nvl(sum(target), 0)))", "count(*)"
    ).first()
    n_blocks = (2 * total_words + block_words) // (2 * block_words)
    # Rounding shifts each source by at most half a block, which bounds how many of its quotients can be selected.
    max_blocks_sql = f"ceil(target / {max(total_words, 1)} * {n_blocks + n_sources})"
    available_blocks_sql = f"ceil({max_repeats} * source_size / {block_words})"
    quotients = (
        targets.filter("target > 0")
        .selectExpr(
            "pool",
            "target",
            f"least({max_blocks_sql}, {available_blocks_sql}) - 1 AS last",
        )
        .withColumn("first", F.expr(f"explode(sequence(0L, last, {shard_blocks}))"))
        .repartition("pool", "first")
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(first, least(first + {shard_blocks - 1}, last)))"
            ),
        )
        .selectExpr("pool", "block", "-target / (2 * block + 1) AS falling_quotient")
    )
    return (
        number_rows(quotients, [], ["falling_quotient", "pool"], "seat")
        .filter(F.col("seat") < n_blocks)
        .selectExpr(
            "pool",
            "block",
            f"seat div {shard_blocks} AS shard",
            f"seat % {shard_blocks} AS slot",
        )
    )


def _split_at_block_boundaries(
    allocated_docs: DataFrame, block_words: int
) -> DataFrame:
    """Split each document's sampled word range at its source's block boundaries."""
    return (
        allocated_docs.filter("taken > 0")
        .withColumn("epoch", F.expr("explode(sequence(0L, (taken - 1) div size))"))
        .selectExpr(
            "*",
            "epoch * source_size + offset AS first",
            "least(size, taken - epoch * size) AS length",
        )
        .selectExpr(
            "*",
            f"explode(sequence(first div {block_words}, (first + length - 1) div {block_words})) AS block",
        )
        .selectExpr(
            "pool",
            "block",
            "doc",
            "size",
            "epoch",
            f"greatest(block * {block_words} - first, 0) AS start",
            f"least((block + 1) * {block_words} - first, length) AS end",
        )
    )
