"""The hybrid recommender.

::

    ratings ─┬─ similarities ─ neighbours ─ highest lifts ─┐
             ├─ factor model ─ best predictions ───────────┼─ pool ─┐
             └─ profile ─┬─────────────────────────────────┘        ├─ scores ─┬─ recommendations
                         └─ genre affinities ───────────────────────┘          └─ errors
"""

from __future__ import annotations

from functools import cached_property
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.errors import pool_errors
from reelkin.operators.factors import FactorModel, FactorTrainer
from reelkin.operators.joins import filter_by_users
from reelkin.operators.lift import get_top_lifts
from reelkin.operators.neighbours import find_nearest_neighbours
from reelkin.operators.pool import (
    explain,
    assign_slots,
    union_candidate_lists,
    rank_by_taste,
)
from reelkin.operators.ratings import RATING_KEY, RatingMatrix
from reelkin.operators.taste import (
    genre_affinities,
    pack_tastes,
    score_pairs,
    select_profiles,
)
from reelkin.runtime.concurrency import run_in_parallel
from reelkin.runtime.scratch import materialize
from reelkin.settings import HybridSettings


def _drop_source_metrics(ranked: DataFrame) -> DataFrame:
    """Materialize a candidate list without its source-specific metrics, which the pool does not use."""
    return materialize(ranked.select(*RATING_KEY, "rank"))


class Recommender:
    """A single run of the hybrid recommender. Intermediate results are computed lazily and cached.

    Args:
        users: target users, one row per ``user_id``; defaults to all users. Means, neighbours and the
            factor model always use data from all users, so this filter does not affect a user's results.
        similarities: precomputed user similarities; computed if omitted.
        factor_model: a pretrained factor model; fitted if omitted.
        candidates: a precomputed candidate pool; generated from the three sources if omitted.
    """

    def __init__(
        self,
        matrix: RatingMatrix,
        movies: DataFrame,
        settings: HybridSettings = HybridSettings(),
        *,
        users: DataFrame | None = None,
        similarities: DataFrame | None = None,
        factor_model: FactorModel | None = None,
        candidates: DataFrame | None = None,
    ):
        self.matrix = matrix
        self.movies = movies
        self.settings = settings
        self._users = users
        self._similarities = similarities
        self._factor_model = factor_model
        self._candidates = candidates
        is_pool_bounded = settings.profile_size is not None and candidates is None
        self._pool_size = settings.budget if is_pool_bounded else None

    @cached_property
    def profiles(self) -> DataFrame:
        """The rated movies used to compute each user's genre affinities."""
        return materialize(
            select_profiles(
                self.matrix, self.movies, self.settings.profile_size, self._users
            )
        )

    @cached_property
    def tastes(self) -> DataFrame:
        """Each user's mean rating and genre affinities."""
        means = filter_by_users(self.matrix.means, self._users)
        affinities = genre_affinities(
            self.profiles, self.movies, self.settings.profile_size
        )
        return materialize(pack_tastes(means, affinities))

    @cached_property
    def neighbours(self) -> DataFrame:
        """Each user's nearest neighbours."""
        config = self.settings.neighbours
        return find_nearest_neighbours(
            self.matrix, config, users=self._users, similarities=self._similarities
        )

    @cached_property
    def factor_model(self) -> FactorModel:
        """The matrix factorization model shared by all users."""
        return self._factor_model or FactorTrainer(self.matrix.ratings).fit(
            self.settings.factors
        )

    def _factor_list(self) -> DataFrame:
        return _drop_source_metrics(
            self.factor_model.recommend(self.settings.factor_quota, self._users)
        )

    def _neighbour_list(self) -> DataFrame:
        return _drop_source_metrics(
            get_top_lifts(self.matrix, self.neighbours, self.settings.neighbour_quota)
        )

    @cached_property
    def pool(self) -> DataFrame:
        """All candidates, labelled by source. The sources are independent and are computed concurrently."""
        if self._candidates is not None:
            return filter_by_users(self._candidates.drop("slot"), self._users)
        generators = {}
        if self.settings.factor_quota:
            generators["factor"] = self._factor_list
        if self.settings.neighbour_quota:
            generators["neighbour"] = self._neighbour_list
        *candidate_lists, _ = run_in_parallel(
            self.matrix.spark, *generators.values(), lambda: self.tastes
        )
        pool = union_candidate_lists(
            {"profile": self.profiles, **dict(zip(generators, candidate_lists))},
            self.settings.distinct_movies,
        )
        # Deduplication requires a shuffle; materialize so that each hot-key scan of the pool does not rerun it.
        return materialize(pool) if self.settings.distinct_movies else pool

    def _proposals(self) -> DataFrame:
        return self.pool.filter(F.col("source") != "profile")

    def candidates(self) -> DataFrame:
        """Return the candidate pool with slot numbers assigned per user."""
        return assign_slots(self.pool, self._pool_size)

    def scores(self) -> DataFrame:
        """Score and rank every catalogue movie in the pool by genre affinity."""
        return rank_by_taste(
            self.pool, self.tastes, self.movies, self.settings.scoring, self._pool_size
        )

    def recommendations(
        self, exclude: Literal["profile", "rated"] = "profile", n: int | None = None
    ) -> DataFrame:
        """Return each user's ranked candidates (top ``n``, if given), excluding profile movies or all rated movies."""
        if exclude not in ("profile", "rated"):
            raise ValueError(f"exclude must be 'profile' or 'rated', not {exclude!r}")
        candidates = self._proposals()
        excluded = self.profiles if exclude == "profile" else self.matrix.ratings
        return rank_by_taste(
            candidates,
            self.tastes,
            self.movies,
            self.settings.scoring,
            n or self._pool_size,
            without=excluded,
        )

    def explanations(self, recommendations: DataFrame) -> DataFrame:
        """Return the genre and neighbour that explain each recommendation rated by a neighbour."""
        pairs = materialize(recommendations.select(RATING_KEY))
        return explain(pairs, self.matrix, self.neighbours, self.tastes, self.movies)

    def scored_profiles(self) -> DataFrame:
        """Return the actual ``rating`` and predicted ``score`` for each profile movie."""
        pairs = self.profiles.select(*RATING_KEY, "rating")
        return score_pairs(
            pairs,
            self.tastes,
            self.movies,
            self.settings.scoring,
            skew_of=self.profiles,
        )

    def user_errors(self) -> DataFrame:
        """Compute each user's in-sample error metrics over the pool; see ``pool_errors``."""
        # A deduplicated pool contains each profile movie once, even if other sources also return it.
        possible_duplicates = (
            self.profiles.limit(0)
            if self.settings.distinct_movies
            else self._proposals()
        )
        return pool_errors(self.scored_profiles(), possible_duplicates)
