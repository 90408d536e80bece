"""Model parameters. These affect results; the thresholds in ``runtime.limits`` only affect query plans."""

from __future__ import annotations

from dataclasses import dataclass

DEFAULT_MEAN = 1.0
DEFAULT_PROFILE_SIZE = 30


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class NeighbourRule:
    """Criteria for selecting a user's neighbours from the users with positive similarity.

    Attributes:
        k: maximum number of neighbours per user, or ``None`` for no limit.
        min_common: minimum number of movies rated by both users.
        keep_ties: whether to keep users with equal similarity. By default only the highest id is kept,
            which stops the many single-movie overlaps (all exactly 1.0) from filling the top k.
    """

    k: int | None = 10
    min_common: int = 1
    keep_ties: bool = False

    def __post_init__(self) -> None:
        _require(self.k is None or self.k > 0, "k must be positive")
        _require(self.min_common > 0, "min_common must be positive")

    @property
    def tie_winners(self) -> int | None:
        """The maximum number of neighbours with the same similarity, or ``None`` for no limit."""
        return self.k if self.keep_ties else 1

    def covers(self, other: NeighbourRule) -> bool:
        """Return whether the neighbours selected by ``other`` are always a prefix of those selected by this rule."""
        covers_k = self.k is None or (other.k is not None and other.k <= self.k)
        return covers_k and (self.min_common, self.keep_ties) == (
            other.min_common,
            other.keep_ties,
        )


@dataclass(frozen=True)
class Scoring:
    """Parameters for converting genre affinities into a predicted rating.

    Attributes:
        bonus: multiplier for a positive affinity.
        penalty: multiplier for a negative affinity.
        step: scores are rounded to a multiple of this.
        unseen_term: score term for a genre with no affinity; 100 would be neutral.
    """

    bonus: float = 1.0
    penalty: float = 1.5
    step: float = 0.001
    unseen_term: float = 0.0

    def __post_init__(self) -> None:
        _require(self.step >= 1e-9, "step must be at least 1e-9")


@dataclass(frozen=True)
class FactorSettings:
    """Hyperparameters for explicit-feedback alternating least squares (ALS)."""

    n_factors: int = 10
    iterations: int = 10
    regularisation: float = 0.1
    seed: int = 42

    def __post_init__(self) -> None:
        _require(self.n_factors > 0, "n_factors must be positive")
        _require(self.iterations > 0, "iterations must be positive")
        _require(self.regularisation > 0, "regularisation must be positive")


@dataclass(frozen=True)
class HybridSettings:
    """Per-user quotas and parameters for each candidate source.

    Attributes:
        budget: candidates per user; the factor model gets the remainder after the other two quotas.
        profile_size: number of rated movies in the profile. ``None`` uses the full history, which
            then counts against the budget as a profile of the default size.
        neighbour_quota: number of candidates from the neighbours.
        distinct_movies: deduplicate movies across sources, keeping the first source's candidate.
    """

    budget: int = 100
    profile_size: int | None = DEFAULT_PROFILE_SIZE
    neighbour_quota: int = 20
    distinct_movies: bool = False
    neighbours: NeighbourRule = NeighbourRule()
    scoring: Scoring = Scoring()
    factors: FactorSettings = FactorSettings()

    def __post_init__(self) -> None:
        _require(
            self.profile_size is None or self.profile_size > 0,
            "profile_size must be positive",
        )
        _require(self.neighbour_quota >= 0, "neighbour_quota must not be negative")
        _require(
            self.neighbours.k is not None,
            "recommendations need a bounded number of neighbours",
        )
        _require(
            self.factor_quota >= 0,
            f"a budget of {self.budget} is below the profile and neighbour quotas together",
        )

    @property
    def factor_quota(self) -> int:
        return (
            self.budget
            - self.neighbour_quota
            - (self.profile_size or DEFAULT_PROFILE_SIZE)
        )


# The profile and neighbour quotas use up this budget, so no factor model is fitted.
WITHOUT_FACTORS = HybridSettings(budget=50)
