"""Detects hot keys that are too frequent for one task, for cases where Spark cannot split skewed partitions itself."""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.runtime import materialize


@dataclass(frozen=True)
class HotKeys:
    """Detects keys with roughly `min_rows` rows or more, estimated by sampling a fraction `share` of the data.

    The sample only determines how rows are routed, so a missed hot key affects performance but not results.
    """

    min_rows: int = 1 << 23
    share: float = 1 / 64

    @property
    def certain_rows(self) -> int:
        """The sample count at which a key is considered hot, and therefore a lower bound on its row count."""
        return ceil(self.min_rows * self.share)

    def find(
        self, sample_fn: Callable[[float], DataFrame], max_rows: int
    ) -> DataFrame | None:
        """Return the hot keys of a table with at most `max_rows` rows, or None if there are none.

        `sample_fn` returns a given fraction of the table's keys. There is at most one hot key per
        `certain_rows` sampled rows, so the result is small enough to broadcast.
        """
        if max_rows < self.min_rows:
            return None
        sampled_keys = sample_fn(self.share)
        hot_keys = materialize(
            sampled_keys.groupBy(*sampled_keys.columns)
            .count()
            .filter(f"count >= {self.certain_rows}")
            .drop("count")
        )
        return None if hot_keys.isEmpty() else F.broadcast(hot_keys)
