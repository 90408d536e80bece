"""Named tables and reports stored under a job's output location."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.factors import FactorModel
from reelkin.settings import FactorSettings
from reelkin.sources.versioned import VersionedOutput, StoredTable


def settings_column(settings) -> Column:
    """Convert a settings dataclass to a literal struct column. Parquet stores it once per page, not per row."""
    return F.struct(
        *[F.lit(value).alias(name) for name, value in asdict(settings).items()]
    )


class Store:
    """A job's output folder, often used as input by downstream jobs."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def table(self, name: str, by_user: bool = False) -> StoredTable:
        """Return a Parquet table in the store. ``ratings``, which many jobs write, is always sorted by user."""
        return StoredTable(
            self.spark, f"{self.path}/{name}", by_user or name == "ratings"
        )

    def files(self, name: str) -> VersionedOutput:
        """Return the versioned output for a report or CSV export in the store."""
        return VersionedOutput(self.spark, f"{self.path}/{name}")

    def save_model(self, model: FactorModel, label: str = "") -> FactorModel:
        """Save vectors and settings in one write, replacing any existing model, and return the reloaded model."""
        model_df = model.vectors.withColumn("settings", settings_column(model.settings))
        self.table("factor_model").replace(model_df, label)
        return self.load_model()

    def load_model(self) -> FactorModel:
        """Load the stored factor model."""
        model_df = self.table("factor_model").read()
        row = model_df.select("settings.*").first()
        return FactorModel(
            model_df.drop("settings"),
            FactorSettings(**row.asDict()) if row else FactorSettings(),
        )

    def add_vectors(
        self, vectors: DataFrame, settings: FactorSettings, label: str = ""
    ) -> FactorModel:
        """Upsert vectors into the stored model and return the reloaded model."""
        updates = vectors.withColumn("settings", settings_column(settings))
        self.table("factor_model").upsert(updates, ["side", "entity_id"], label=label)
        return self.load_model()
