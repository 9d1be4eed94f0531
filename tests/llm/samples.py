"""Synthetic test documents."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc row size count spans start end line site node score removed kept shingle words pool weight owner features "
    "blocks labels zone n_words new_text component epoch"
).split()

Document = tuple[int | None, str | None, str | None]


def words(n: int, seed: object) -> list[str]:
    """Generate `n` random words, varied enough that texts with different seeds share no word sequence."""
    rng = random.Random(str(seed))
    return [
        "".join(
            rng.choices("bdklmnprst", k=1)
            + rng.choices("aeioulmnrsé", k=rng.randint(2, 9))
        )
        for _ in range(n)
    ]


def random_text(n: int, seed: object) -> str:
    return " ".join(words(n, seed))


def mutate_text(text: str, rate: float, seed: object) -> str:
    """Randomly replace, insert and delete words in `text` at a combined per-word rate of about `rate`."""
    rng = random.Random(str(seed))
    pairs = zip(text.split(" "), words(len(text), ("edit", seed)), strict=False)
    mutated = (
        rng.choice([new, f"{word} {new}", ""]) if rng.random() < rate else word
        for word, new in pairs
    )
    return " ".join(filter(None, mutated))


def edge_case_documents() -> list[Document]:
    """Return documents with nulls in each column, empty and huge texts, special characters, and duplicate rows/IDs."""
    return [
        (9001, None, "a"),
        (9002, "", "a"),
        (9003, " \t\r\n\x0b\x0c ", None),
        (9004, "one", "b"),
        (9005, random_text(120_000, "long"), "b"),
        (9006, "x" * 700_000, "c"),
        (9007, "ÀB K İ ß 😀 😀 \x00 a b\x1c", "ü"),
        (9008, random_text(70, "twice"), "c"),
        (9008, random_text(70, "twice"), "c"),
        (9009, random_text(60, "this"), "a"),
        (9009, random_text(60, "that"), "a"),
        (None, random_text(80, "nameless"), None),
        (None, None, None),
        (-(2**63), random_text(55, "least"), ""),
    ]


def create_docs_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal column names."""
    struct_type = pa.struct(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    df = spark.createDataFrame(pa.Table.from_struct_array(pa.array(rows, struct_type)))
    return df.repartition(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs"))
    )


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    values = (
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
        .to_pydict()
        .values()
    )
    return list(zip(*values, strict=True))


def bag(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns of `df` (all by default) as a multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))
