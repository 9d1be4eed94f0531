"""Extract the main text of web pages by two passes of block rules (after Pomikálek 2011).

The first pass labels each block by its length, stop-word density and link density: good (`g`), near-good
(`n`), short (`s`) or bad (`b`). In the second, the undecided `n` and `s` inherit from their nearest decided
neighbours. Markup only moves a label by one step. Both passes are column expressions over all of a page's
blocks, so nothing is shuffled.
"""

import re
from collections.abc import Set

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from strandline.llm.html_blocks import ARTICLE, BURIED, PAGE, Block, split_blocks

SHORT_BLOCK_CHARS = 70
LONG_BLOCK_CHARS = 200
LOW_STOP_WORD_DENSITY = 0.15
HIGH_STOP_WORD_DENSITY = 0.2
MAX_LINK_DENSITY = 0.4

# A short marked article is only a teaser if another part of its page has so many times its text.
TEASER_RATIO = 4

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from has have he in is it not of on or she that the they this to was we with you
    auch auf das dem den der des die ein eine es für im ist mit nicht sich sie und von zu
    au ce dans de des du elle en est et il la le les ne par pas pour que qui sur un une
    al como con del el es las lo los no para por se su una y
    """.split())

# No list knows every language. Words of two letters are function words in most, and those of three in other
# alphabets. Scripts without spaces show running text by their commas and full stops.
_FALLBACK_STOP_WORD_PATTERN = re.compile(
    r"[^\W\d_]{1,2}|[\u0370-\u1fff]{3}|.*[、。，].*"
)

_BLOCK_FIELDS = {
    "text": pa.string(),
    "link_chars": pa.int32(),
    "zone": pa.int32(),
    "doubted": pa.bool_(),
    "prose": pa.bool_(),
    "part_chars": pa.int32(),
    "n_chars": pa.int32(),
    "stop_density": pa.float64(),
}

# A block by its measures alone: mostly `l`inks, `g`ood, a `c`opyright line, `n`ear-good, `s`hort or `k`eywords.
_CONTEXT_FREE_LABEL_SQL = f"""CASE WHEN block.link_chars > {MAX_LINK_DENSITY} * block.n_chars THEN 'l'
                    WHEN block.n_chars >= {LONG_BLOCK_CHARS} AND block.stop_density >= {HIGH_STOP_WORD_DENSITY} THEN 'g'
                    WHEN block.n_chars < {LONG_BLOCK_CHARS} AND contains(block.text, '©') THEN 'c'
                    WHEN block.n_chars < {SHORT_BLOCK_CHARS} THEN 's'
                    WHEN block.stop_density >= {LOW_STOP_WORD_DENSITY} THEN 'n'
                    ELSE 'k' END"""

# Its first label, once a `hint` of -1, 0 or 1 has had its say.
_INITIAL_LABEL_SQL = """CASE block.measure
    WHEN 'g' THEN 'g'
    WHEN 'n' THEN substr('sng', 2 + block.hint, 1)
    WHEN 's' THEN substr(if(block.prose, 'sng', 'ssn'), 2 + block.hint, 1)
    WHEN 'k' THEN if(block.prose AND block.hint >= 0, 'n', 'b')
    WHEN 'l' THEN if(block.prose AND block.hint > 0, 'n', 'b')
    ELSE 'b' END"""


def extract_main_text(pages: DataFrame, stop_words: Set[str] = STOP_WORDS) -> DataFrame:
    """For every row of `pages`: `page_id`, `url`, the main `text` of its `html`, and that text's `blocks`.

    Where a page marks its story, the blocks in there get the benefit of the doubt and the others lose it. A name
    that merely sounds like furniture takes that benefit away, but never costs a good block its place.
    The text is the good blocks in page order, joined by one space.

    Null or empty HTML, or a page of furniture alone, gives an empty text. Pages of any length and depth are
    read whole. Every input row gives one row, also if it repeats or its id or address is null; an empty table
    gives none. Other columns are ignored.
    """
    measured = pages.select(
        "page_id",
        "url",
        _extract_block_features(F.col("html"), stop_words).alias("blocks"),
    )
    return (
        _add_markup_hints(
            _add_block_field(measured, "measure", _CONTEXT_FREE_LABEL_SQL)
        )
        .withColumn(
            "labels",
            F.expr(f"array_join(transform(blocks, block -> {_INITIAL_LABEL_SQL}), '')"),
        )
        .withColumn("labels", _resolve_labels_from_neighbours(F.col("labels")))
        .withColumn(
            "blocks",
            F.expr(
                "filter(arrays_zip(blocks, labels), pair -> pair.labels = 'g').blocks.text"
            ),
        )
        .select("page_id", "url", F.array_join("blocks", " ").alias("text"), "blocks")
    )


def stop_word_density(text: str, stop_words: Set[str] = STOP_WORDS) -> float:
    """The share of a block's words that are function words."""
    words = text.lower().split()
    others = [word for word in words if word not in stop_words]
    unlisted = sum(
        bool(_FALLBACK_STOP_WORD_PATTERN.fullmatch(word))
        for word in others
        if len(word) < 3 or not word.isascii()
    )
    return (len(words) - len(others) + unlisted) / len(words)


def _add_markup_hints(pages: DataFrame) -> DataFrame:
    """Weigh each block's markup against the rest of its page, as its `hint`.

    Teasers, articles inside furniture and doubted scraps are taken out here, so that they sway no neighbour. Markup
    that would cost a page all its content is not heeded.
    """
    is_content = f"block.measure = 'g' OR block.zone != {PAGE} AND (block.prose OR block.measure != 'l')"
    has_content = f"exists(blocks, block -> block.zone >= {PAGE} AND NOT block.doubted AND ({is_content}))"
    unmarked_prose = f"filter(blocks, block -> block.zone = {PAGE} AND block.measure IN ('g', 'n')).n_chars"
    largest = f"""greatest(aggregate({unmarked_prose}, 0L, (sum, n) -> sum + n),
                           array_max(filter(blocks, block -> block.zone > {PAGE}).part_chars))"""
    is_minor = f"block.part_chars < least({LONG_BLOCK_CHARS}, largest / {TEASER_RATIO})"
    in_story = f"block.zone != {PAGE} AND NOT {is_minor}"
    is_aside = f"""block.zone = {BURIED} AND has_content OR block.zone = {ARTICLE} AND {is_minor}
                   OR block.doubted AND heeds_doubt AND block.measure = 's' AND NOT block.prose"""
    by_place = f"if({in_story}, 1, -int(has_story AND block.zone = {PAGE}))"
    # Exploding one element has a figure computed once for the page, and not again for each of its blocks.
    figures = {
        "has_content": has_content,
        "heeds_doubt": "has_content OR NOT array_contains(blocks.measure, 'g')",
        "largest": largest,
        "has_story": f"exists(blocks, block -> block.zone > {PAGE} AND {in_story} AND ({is_content}))",
    }
    for name, figure in figures.items():
        pages = pages.withColumn(name, F.expr(f"explode(array({figure}))"))
    pages = pages.withColumn(
        "blocks", F.expr(f"filter(blocks, block -> NOT ({is_aside}))")
    )
    return _add_block_field(
        pages, "hint", f"greatest({by_place} - int(block.doubted AND heeds_doubt), -1)"
    )


def _extract_block_features(html: Column, stop_words: Set[str]) -> Column:
    kind = pa.list_(pa.struct(_BLOCK_FIELDS))

    def measured(block: Block) -> tuple:
        return *block, len(block.text), stop_word_density(block.text, stop_words)

    @F.arrow_udf(from_arrow_type(kind))
    def measure_blocks(pages: pa.Array) -> pa.Array:
        blocks = (split_blocks(page.as_py() or "") for page in pages)
        return pa.array(([measured(block) for block in own] for own in blocks), kind)

    return measure_blocks(html)


def _add_block_field(pages: DataFrame, name: str, value: str) -> DataFrame:
    """Give each of a page's `blocks` one more field, by SQL on `block`."""
    values = F.expr(f"transform(blocks, block -> {value})")
    return pages.withColumn(
        "blocks",
        F.zip_with("blocks", values, lambda block, own: block.withField(name, own)),
    )


def _resolve_labels_from_neighbours(labels: Column) -> Column:
    """Decide every `n` and `s` in a string of labels, and return them as an array.

    They are good between two good blocks and bad between two bad ones. Between a good and a bad one, the
    near-good block nearest to the bad one is the last that is good. The page's edges are bad. Near-good is
    good enough where a page has nothing better.
    """
    promoted = F.when(labels.contains("g"), labels).otherwise(
        F.translate(labels, "n", "g")
    )

    def decide(stretch: Column) -> Column:
        trailing = F.length(F.ltrim(stretch, F.lit("s")))
        good = F.when(
            stretch.contains("g"), F.length(F.btrim(stretch, F.lit("s")))
        ).otherwise(0)
        runs = (
            ("b", F.length(stretch) - trailing),
            ("g", good),
            ("b", trailing - good),
        )
        return F.concat(*(F.repeat(F.lit(label), count) for label, count in runs))

    decided = F.array_join(F.transform(F.split(promoted, "b"), decide), "b")
    return F.split(decided, "")
