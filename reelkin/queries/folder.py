"""Read input tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.ratings import RatingMatrix
from reelkin.plans.experiments import Holdout
from reelkin.plans.hybrid import open_recommender
from reelkin.plans.recommender import Recommender
from reelkin.runtime.scratch import new_folder
from reelkin.settings import HybridSettings
from reelkin.sources import schemas
from reelkin.sources.inputs import read_input
from reelkin.sources.store import Store
from reelkin.streaming.runner import read_stream

TABLES = {
    "ratings": schemas.RATINGS,
    "new_ratings": schemas.RATING_FEED,
    "movies": schemas.MOVIES,
    "movie_tags": schemas.TAGS,
    "rec_requests": schemas.REQUESTS,
    "cohorts": schemas.COHORTS,
    "rating_lines": schemas.LINES,
    "movie_lines": schemas.LINES,
}


class DataFolder:
    """A directory containing ``TABLES`` as Parquet, with a new ``output`` location for a single query."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.output = new_folder(spark)
        self.store = Store(spark, self.output)
        self._data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_input(self.spark, self.path(name), TABLES[name])

    def stream(self, name: str) -> DataFrame:
        return read_stream(self.spark, self.path(name), TABLES[name])

    def matrix(self) -> RatingMatrix:
        return RatingMatrix.from_log(self.read("ratings"))

    def holdout(self) -> Holdout:
        return Holdout.from_log(self.read("ratings"))

    def recommender(self, settings: HybridSettings = HybridSettings()) -> Recommender:
        return open_recommender(
            self.spark, self.path("ratings"), self.path("movies"), settings
        )
