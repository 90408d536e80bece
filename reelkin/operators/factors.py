"""Explicit-feedback alternating least squares (ALS), supporting 64-bit ids and any number of ratings per user."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.vectors import dot, scale_vector, unit
from reelkin.operators.joins import filter_by_users, repartition_by_key, skew_join
from reelkin.operators.kernels import (
    to_list_array,
    to_matrix,
    build_normal_equations,
    find_run_starts,
)
from reelkin.operators.ranking import get_top_n_per_group
from reelkin.operators.rating_blocks import (
    OPPOSITE_SIDE,
    RatingBlocks,
    build_factor_messages,
    solve_partial_systems,
)
from reelkin.operators.vector_search import (
    find_nearest_by_cosine,
    shortlisted_products,
    top_products,
)
from reelkin.runtime.scratch import materialize, releasing_shuffles
from reelkin.settings import FactorSettings

# Number of half-steps between checkpoints, which limits the recomputation after an executor is lost.
_CHECKPOINT_INTERVAL = 5
# On a warm start, scale down new users' vectors so they barely affect the movie factors until first solved.
_NEW_USER_SCALE = 0.01


@dataclass(frozen=True)
class FactorModel:
    """Fitted user and movie vectors (``side``, ``entity_id``, ``n_ratings`` and ``factors``) and their settings.

    ``n_vectors`` holds the vector count per side, when known, to avoid recounting.
    """

    vectors: DataFrame
    settings: FactorSettings
    n_vectors: Mapping[str, int] = field(default_factory=dict)

    def _side(self, side: str, id_col: str, vector_col: str = "vector") -> DataFrame:
        return self.vectors.filter(F.col("side") == side).select(
            F.col("entity_id").alias(id_col), F.col("factors").alias(vector_col)
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the unclamped ``predicted`` rating, which is null if the user or movie has no vector."""
        users = self._side("user", "user_id", "user_vector")
        movies = self._side("movie", "movie_id", "movie_vector")
        with_vectors = skew_join(
            skew_join(pairs, users, "user_id", "left"),
            movies,
            "movie_id",
            "left",
            skew_of=pairs,
        )
        return with_vectors.select(
            *pairs.columns, dot("user_vector", "movie_vector").alias("predicted")
        )

    def recommend(
        self, n: int = 50, users: DataFrame | None = None, *, exact: bool = True
    ) -> DataFrame:
        """Return each user's top ``n`` movies by predicted rating, including movies they have already rated.

        If ``users`` is given, restrict the result to those of them that the model has a vector for.
        """
        queries = filter_by_users(
            self._side("user", "user_id"), users
        ).withColumnRenamed("user_id", "query_id")
        sizes = {
            "n_queries": None if users else self.n_vectors.get("user"),
            "n_items": self.n_vectors.get("movie"),
        }
        search = partial(top_products, **sizes) if exact else shortlisted_products
        return search(queries, self._side("movie", "item_id"), n).toDF(
            "user_id", "rank", "movie_id", "predicted"
        )

    def similar_movies(self, n: int = 10) -> DataFrame:
        """Return each movie's ``n`` nearest other movies by cosine similarity, which is 0 for a zero vector."""
        unit_vectors = self._side("movie", "item_id").withColumn(
            "vector", unit("vector")
        )
        nearest = find_nearest_by_cosine(unit_vectors, n + 1).withColumnRenamed(
            "rank", "place"
        )
        similar = get_top_n_per_group(
            nearest.filter(F.col("query_id") != F.col("item_id")),
            ["query_id"],
            ["place"],
            n,
        )
        return similar.select(
            F.col("query_id").alias("movie_id"),
            "rank",
            F.col("item_id").alias("other_movie_id"),
            F.greatest(F.least("product", F.lit(1.0)), F.lit(-1.0)).alias("cosine"),
        )

    def fold_in(
        self,
        ratings: DataFrame,
        side: str = "user",
        entity_mapping: DataFrame | None = None,
    ) -> DataFrame:
        """Solve vectors for the users (or movies) in ``ratings``, holding the other side's vectors fixed.

        Each vector minimises the training objective over the ratings that have a vector on the other side;
        ``n_ratings`` counts those. The normal equations are additive, so one user can be split across tasks.

        ``entity_mapping`` optionally maps each id in ``ratings`` (as ``part``) to any number of ``entity_id``
        values. Vectors are then solved for those entities instead.
        """
        id_col = f"{side}_id"
        other_id_col = f"{OPPOSITE_SIDE[side]}_id"

        def build_partial_systems(batches):
            for batch in filter(len, batches):
                starts = find_run_starts(batch[id_col].to_numpy())
                counts = np.diff(starts, append=len(batch))
                systems = to_list_array(
                    build_normal_equations(
                        counts, to_matrix(batch["vector"]), batch["rating"].to_numpy()
                    )
                )
                yield pa.record_batch(
                    {
                        "entity_id": batch[id_col].take(starts),
                        "n_ratings": counts,
                        "system": systems,
                    }
                )

        joined = skew_join(
            ratings, self._side(OPPOSITE_SIDE[side], other_id_col), other_id_col
        )
        partitioned = repartition_by_key(
            joined.select(id_col, other_id_col, "vector", "rating"),
            id_col,
            skew_of=ratings,
        )
        partials = partitioned.mapInArrow(
            build_partial_systems,
            "entity_id long, n_ratings long, system array<double>",
        )
        if entity_mapping is not None:
            partials = partials.withColumnRenamed("entity_id", "part").join(
                entity_mapping, "part"
            )
        return solve_partial_systems(partials, self.settings).select(
            F.lit(side).alias("side"), "*"
        )


class FactorTrainer:
    """ALS trainer that can fit the same ratings under any number of settings.

    User vectors are initialised from a hash of the user id. Each iteration solves the movie vectors
    exactly with the user vectors fixed, and then the reverse. Only vectors are shuffled between these
    half-steps, and they never pass through the driver; see ``rating_blocks``. (MLlib's ALS keeps all
    ratings for an id in one task and only supports 32-bit ids.)

    Args:
        ratings: one valid row per user and movie. Should be cheap to scan repeatedly.
    """

    def __init__(self, ratings: DataFrame):
        self.blocks = RatingBlocks(ratings)

    def starting_vectors(
        self, settings: FactorSettings, initial_model: FactorModel | None = None
    ) -> DataFrame:
        """Initialise user ``factors`` from ``initial_model``, falling back to positive pseudo-random values.

        The result does not depend on partitioning.
        """
        hashes = [
            F.xxhash64("entity_id", F.lit(settings.seed), F.lit(factor))
            for factor in range(settings.n_factors)
        ]
        users = self.blocks.routes("user")
        factors = F.array(*[hash_value / 2.0**64 + 0.5 for hash_value in hashes])
        if initial_model is not None:
            previous = initial_model.vectors.filter(
                (F.col("side") == "user") & (F.size("factors") == settings.n_factors)
            )
            users = users.join(
                previous.select("entity_id", "factors"), "entity_id", "left"
            )
            factors = F.coalesce(
                "factors", scale_vector(factors, F.lit(_NEW_USER_SCALE))
            )
        return users.select(
            F.lit("user").alias("side"),
            "entity_id",
            factors.alias("factors"),
            "readers",
        )

    def fit(
        self,
        settings: FactorSettings = FactorSettings(),
        initial_model: FactorModel | None = None,
    ) -> FactorModel:
        """Fit one model for all users, backed by scratch tables. A warm start needs only a few iterations."""
        messages = build_factor_messages(self.starting_vectors(settings, initial_model))
        vectors = {}
        steps = [*OPPOSITE_SIDE] * settings.iterations
        with releasing_shuffles(messages.sparkSession):
            for step, side in enumerate(steps, 1):
                if step % _CHECKPOINT_INTERVAL == 0 or step >= len(steps) - 1:
                    vectors[side] = materialize(
                        self.blocks.half_step(side, messages, settings)
                    )
                    messages = build_factor_messages(vectors[side])
                else:
                    messages = self.blocks.relay(side, messages, settings)
        users, movies = (
            vectors[side].select(F.lit(side).alias("side"), "*")
            for side in ("user", "movie")
        )
        return FactorModel(
            users.unionByName(movies).drop("readers"), settings, self.blocks.n_vectors
        )
