"""Shared test utilities."""

import random
from collections.abc import Iterable, Mapping
from math import isclose
from pathlib import Path

from pyspark.sql import DataFrame

READS_SCHEMA = "read_id bigint, name string, seq string"
TARGETS_SCHEMA = "target_id bigint, name string, shard_id bigint, seq string"


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | Iterable[Mapping]
) -> None:
    """Assert that rows are equal as multisets on the columns of `actual`, with a small tolerance for floats."""
    columns = actual.columns
    expected = collect_rows(expected) if isinstance(expected, DataFrame) else expected

    def sort_rows(rows: Iterable[Mapping]) -> list[tuple]:
        tuples = (tuple(row[column] for column in columns) for row in rows)
        return sorted(
            tuples, key=lambda row: [(value is not None, value) for value in row]
        )

    actual_rows = sort_rows(collect_rows(actual))
    expected_rows = sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert left == right or all(
            map(_is_close, left, right)
        ), f"{columns}: got {left}, expected {right}"
    assert len(actual_rows) == len(expected_rows)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and right is not None:
        return isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def random_dna(length: int, seed: object) -> str:
    return "".join(random.Random(str(seed)).choices("ACGT", k=length))


def mutate_sequence(seq: str, rate: float, seed: object) -> str:
    """Apply random substitutions, insertions and deletions to `seq` at a combined per-base rate of about `rate`."""
    rng = random.Random(str(seed))
    return "".join(
        (
            rng.choice(["", rng.choice("ACGT"), base + rng.choice("ACGT")])
            if rng.random() < rate
            else base
        )
        for base in seq
    )


def substitute_base(seq: str, position: int) -> str:
    """Return `seq` with a different base at `position`."""
    return seq[:position] + "CGTA"["ACGT".index(seq[position])] + seq[position + 1 :]


def read_part_files(output_dir: Path) -> str:
    """Concatenate the Spark part files under `output_dir`, sorted by path."""
    return "".join(
        part.read_bytes().decode() for part in sorted(output_dir.rglob("part-*"))
    )
