"""Seeding and mapping parameters that determine the results of a mapping run."""

from dataclasses import dataclass

# The longest k-mer whose hash can be computed in signed 64-bit arithmetic.
MAX_K = 27


def require_at_least(minimum: int, **values: int) -> None:
    """Raise a ValueError naming the first value that is below `minimum`."""
    for name, value in values.items():
        if value < minimum:
            raise ValueError(f"{name} must be at least {minimum}, not {value}")


@dataclass(frozen=True)
class SeedScheme:
    """Minimizer parameters: in each window of `w` consecutive `k`-mers, the one with the smallest hash is the seed.

    The scheme is a property of the index, and reads are always seeded with the scheme of the index they map against.
    """

    k: int = 15
    w: int = 10

    def __post_init__(self) -> None:
        require_at_least(1, k=self.k, w=self.w)
        if self.k > MAX_K:
            raise ValueError(f"k must be at most {MAX_K}, not {self.k}")


@dataclass(frozen=True)
class MappingOptions:
    """Options for chaining seed matches into hits and filtering the results.

    Attributes:
        max_occ: Seeds with more occurrences than this in the database are ignored.
        max_gap: Maximum distance, in bases, between adjacent anchors in a chain.
        lookback: Number of earlier anchors considered as an anchor's predecessor. Part of the score's definition.
        min_anchors: Minimum number of anchors in a reported chain.
        min_score: Minimum score of a reported chain.
        max_secondaries: Maximum number of secondary hits reported per query.
        min_secondary_percent: Minimum score of a reported secondary hit, as a percentage of its primary's score.
    """

    max_occ: int = 100
    max_gap: int = 5000
    lookback: int = 50
    min_anchors: int = 3
    min_score: int = 40
    max_secondaries: int = 5
    min_secondary_percent: int = 80

    def __post_init__(self) -> None:
        require_at_least(
            1, max_occ=self.max_occ, max_gap=self.max_gap, lookback=self.lookback
        )
        require_at_least(1, min_anchors=self.min_anchors, min_score=self.min_score)
        require_at_least(
            0,
            max_secondaries=self.max_secondaries,
            min_secondary_percent=self.min_secondary_percent,
        )


DEFAULT_SCHEME = SeedScheme()
DEFAULT_OPTIONS = MappingOptions()
