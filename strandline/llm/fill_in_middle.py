"""Fill-in-the-middle (FIM) transform: move each text's middle to the end so a left-to-right model learns infilling.

The formats follow Bavarian et al., "Efficient training of language models to fill in the middle", 2022. All random
choices derive from a hash of the seed and document ID, so reruns and task retries are deterministic. Requires no shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.llm.content_chunks import ChunkCache, UnitLayout, chunk_texts
from strandline.llm.words import rebatch_by_bytes

# Regular expressions matching the single character that ends a unit (line, sentence or character).
LINE_END_PATTERN = r"\n"
SENTENCE_END_PATTERN = r"[.!?\n]"
CHARACTER_PATTERN = r"(?s:.)"

_SPLIT_POINTS_TYPE = pa.struct(
    dict.fromkeys(("n_units", "prefix_chars", "middle_chars"), pa.int64())
)


@dataclass(frozen=True)
class InfillingConfig:
    """Configuration for splitting and reordering texts.

    Attributes:
        unit_end: Regex matching the character that ends a unit. Texts are split only at unit boundaries.
        percent: Percentage of documents to transform; the rest stay `plain`.
        suffix_first_percent: Percentage of transformed documents that use `spm` (suffix, prefix, middle) instead of `psm`.
        markers: Sentinel tokens that precede the prefix, suffix and middle, in that order.
        seed: Random seed. Change it to get different split points, e.g. for each epoch.
    """

    unit_end: str = LINE_END_PATTERN
    percent: int = 100
    suffix_first_percent: int = 50
    markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")
    seed: int = 7

    def __post_init__(self) -> None:
        if not (0 <= self.percent <= 100 and 0 <= self.suffix_first_percent <= 100):
            raise ValueError("Shares must lie between 0 and 100 percent")
        marker_pairs = list(product(self.markers, repeat=2))
        has_nested_markers = sum(inner in outer for inner, outer in marker_pairs) > len(
            self.markers
        )
        if has_nested_markers or any(
            right.startswith(left[i:])
            for left, right in marker_pairs
            for i in range(1, len(left))
        ):
            raise ValueError("Markers that can overlap would make the output ambiguous")


DEFAULT_INFILLING_CONFIG = InfillingConfig()


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = DEFAULT_INFILLING_CONFIG
) -> DataFrame:
    """Apply the FIM transform to each row of `docs` (`doc_id`, `text`).

    Returns one row per input row with `doc_id`, `n_units`, `form`, the `output` text, and the lengths
    `prefix_chars` and `middle_chars` in code points, which are null if `form` is `plain`.

    Two split points are sampled from the n + 1 boundaries of a text's n units; if they coincide, the middle is empty.
    Texts that contain a marker stay plain because they could not be restored. Null texts are treated as empty, and
    empty texts also stay plain. Long texts are never truncated. A null ID is hashed as an empty string, and duplicate
    rows produce identical results. An empty input returns no rows, and other columns are ignored.
    """

    @F.arrow_udf("n_units bigint, prefix_chars bigint, middle_chars bigint")
    def compute_split_points(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cache = ChunkCache(config.unit_end)
        for columns in batches:
            batch = pa.record_batch(list(columns), ["text", "first", "second"])
            yield pa.array(
                [
                    splits
                    for sub_batch in rebatch_by_bytes([batch])
                    for splits in _choose_split_points(sub_batch, cache)
                ],
                _SPLIT_POINTS_TYPE,
            )

    digest = F.sha2(
        F.concat(F.lit(f"{config.seed}:"), F.expr("nvl(string(doc_id), '')")), 256
    )
    first_rand, second_rand, apply_rand, order_rand = (
        F.expr(f"bigint(conv(substr(digest, {8 * n + 1}, 8), 16, 10))")
        for n in range(4)
    )
    has_marker = F.greatest(
        *(F.contains("text", F.lit(marker)) for marker in config.markers)
    )
    form = (
        F.when(
            (F.col("text") == "") | has_marker | (apply_rand % 100 >= config.percent),
            "plain",
        )
        .when(order_rand % 100 < config.suffix_first_percent, "spm")
        .otherwise("psm")
    )
    segment_exprs = (
        "left(text, prefix_chars)",
        "substr(text, prefix_chars + middle_chars + 1)",
        "substr(text, prefix_chars + 1, middle_chars)",
    )
    prefix, suffix, middle = (
        F.concat(F.lit(marker), F.expr(expr))
        for marker, expr in zip(config.markers, segment_exprs, strict=True)
    )
    output = (
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.col("text"))
    )
    return (
        docs.select("doc_id", F.expr("nvl(text, '') AS text"), digest.alias("digest"))
        .select(
            "doc_id",
            "text",
            form.alias("form"),
            compute_split_points("text", first_rand, second_rand).alias("cuts"),
        )
        .select("doc_id", "text", "form", "cuts.*")
        .select(
            "doc_id",
            "n_units",
            "form",
            *(
                F.expr(f"if(form = 'plain', NULL, {name}) AS {name}")
                for name in ("prefix_chars", "middle_chars")
            ),
            output.alias("output"),
        )
    )


def restore_text(
    output: Column, form: Column, config: InfillingConfig = DEFAULT_INFILLING_CONFIG
) -> Column:
    """Reconstruct the original text from the `output` and `form` columns of `fill_in_middle`."""
    segments = F.split(output, "|".join(map(re.escape, config.markers)))
    return (
        F.when(form == "psm", F.concat(segments[1], segments[3], segments[2]))
        .when(form == "spm", F.concat(segments[2], segments[3], segments[1]))
        .otherwise(output)
    )


def _choose_split_points(
    batch: pa.RecordBatch, cache: ChunkCache
) -> Iterator[tuple[int, int, int]]:
    rand_pairs = zip(
        batch["first"].to_pylist(), batch["second"].to_pylist(), strict=True
    )
    for chunks, rand_pair in zip(chunk_texts(batch["text"]), rand_pairs, strict=True):
        layout = UnitLayout([cache.summary(chunk) for chunk in chunks])
        start, end = sorted(
            layout.offset_after(rand % (layout.n_units + 1)) for rand in rand_pair
        )
        yield layout.n_units, start, end - start
