"""Hybrid movie recommendations on Apache Spark.

Candidates are generated from a factor model, each user's own profile and their nearest
neighbours, then ranked by the user's genre affinities.
"""

from reelkin.operators.ratings import RatingMatrix, current_ratings
from reelkin.plans.recommender import Recommender
from reelkin.settings import FactorSettings, HybridSettings, NeighbourRule, Scoring

__all__ = [
    "FactorSettings",
    "HybridSettings",
    "NeighbourRule",
    "RatingMatrix",
    "Recommender",
    "Scoring",
    "current_ratings",
]
