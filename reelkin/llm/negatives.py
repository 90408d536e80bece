"""Hard negative mining for contrastive training: find rows with a different label that score close to a positive.

Vectors are quantised, so scores are exact integers and ranks do not depend on rounding. Anchors are scored
against all rows in tiles of bounded size, where ``kronecker`` scores several rows per multiplication. Rows are
hash-partitioned into blocks by id, so frequent labels or vectors cause no skew. Each tile emits only its top matches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelkin.llm.kronecker import MAX_SCORE, MATCH_SCHEMA, top_matches_per_band
from reelkin.operators.ranking import get_top_n_per_group
from reelkin.runtime.scratch import materialize

_TILE_KEY = ["anchor_block", "row_block"]
_MIN_BLOCK_SIZE = 1_024


@dataclass(frozen=True)
class MiningSettings:
    """Settings for hard negative mining.

    Attributes:
        positives: number of top-scoring rows with the anchor's label to use as positives, excluding the anchor.
        negatives: maximum number of negatives per positive.
        least_percent: minimum score of a negative, as a percentage of the positive's. Lower scores are too easy.
        most_percent: maximum such percentage. A row that scores higher is probably a mislabelled positive.
        scale: quantisation factor; a component ``x`` becomes ``floor(scale * x)``.
        block_numbers: number of vector components a task holds per side of a tile. Does not affect the result.
    """

    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90
    scale: float = 256.0
    block_numbers: int = 1 << 21

    def __post_init__(self):
        if min(self.positives, self.negatives, self.scale, self.block_numbers) <= 0:
            raise ValueError(
                "positives, negatives, scale and block_numbers must be positive"
            )
        if not 0 <= self.least_percent <= self.most_percent <= 100:
            raise ValueError(
                "least_percent and most_percent must ascend within 0 to 100"
            )


def _select_valid_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: float
) -> DataFrame:
    """Drop invalid rows and deduplicate by id, keeping ``label``, ``embedding`` and ``is_anchor``."""
    df = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("string"),
        "embedding",
        is_anchor.alias("is_anchor"),
    )
    is_finite = F.forall(
        "embedding", lambda x: F.abs(x.cast("double") * scale) < math.inf
    )
    return (
        df.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite)
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "embedding", "is_anchor")).alias("first"))
        .select("vec_id", "first.*")
    )


class _Tiling:
    """A blocked cross join that pairs each anchor block with each row block exactly once."""

    def __init__(self, df: DataFrame, settings: MiningSettings):
        n_rows, n_anchors, max_dim = df.agg(
            F.count("*"), F.count_if("is_anchor"), F.max(F.size("embedding"))
        ).first()
        block_size = math.ceil(settings.block_numbers / max(max_dim or 0, 1))
        min_row_blocks = min(
            df.sparkSession.sparkContext.defaultParallelism, n_rows // _MIN_BLOCK_SIZE
        )
        n_blocks = max(1, math.ceil(n_anchors / block_size)), max(
            1, math.ceil(n_rows / block_size), min_row_blocks
        )
        self._rows = df.drop("is_anchor")
        self._scale = settings.scale
        self._blocks = dict(zip(_TILE_KEY, n_blocks))

    def _spread(self, df: DataFrame, hash_col: str, replica_col: str) -> GroupedData:
        # Both sides derive from the same DataFrame, and cogroup needs unambiguous column references.
        bucketed = df.toDF(*df.columns).withColumn(
            hash_col, F.pmod(F.hash("vec_id"), F.lit(self._blocks[hash_col]))
        )
        replicated = bucketed.withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0), F.lit(self._blocks[replica_col] - 1))),
        )
        return replicated.repartition(max(self._blocks.values()), *_TILE_KEY).groupBy(
            _TILE_KEY
        )

    def best(self, anchors: DataFrame, n: int, same_label: bool) -> DataFrame:
        """Return the top ``n`` matches in each of the anchors' ``bands``, as ``MATCH_SCHEMA`` plus ``rank``."""
        scale = self._scale
        tiles = self._spread(anchors, *_TILE_KEY).cogroup(
            self._spread(self._rows, *reversed(_TILE_KEY))
        )
        matches = tiles.applyInArrow(
            lambda left, right: top_matches_per_band(left, right, scale, n, same_label),
            from_arrow_schema(MATCH_SCHEMA),
        )
        return get_top_n_per_group(
            matches, ["anchor_id", "band_id"], [F.desc("score"), "match_id"], n
        )


def _band(band_id: Column, low: Column, high: Column) -> Column:
    return F.struct(
        band_id.alias("band_id"),
        low.cast("long").alias("low"),
        high.cast("long").alias("high"),
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    ``embeddings`` must have ``vec_id``, ``label`` and ``embedding``; the predicate ``is_anchor`` selects the anchors.
    Matches are ranked by descending score, then ascending id. A positive with a score below zero has no negatives.

    Rows are dropped if the id, label or vector is null, or if a scaled component is null or not finite.
    The rest are deduplicated by id, keeping the first by label (as a string) and vector. Shorter vectors are
    zero-padded, and scores are clamped to the 64-bit range. Other columns are ignored, and empty input
    returns no rows.
    """
    valid_df = materialize(
        _select_valid_embeddings(embeddings, is_anchor, settings.scale)
    )
    anchors = valid_df.where("is_anchor")
    tiling = _Tiling(valid_df, settings)
    full_range = F.array(_band(F.col("vec_id"), F.lit(-MAX_SCORE), F.lit(MAX_SCORE)))
    top_matches = tiling.best(
        anchors.withColumn("bands", full_range), settings.positives, same_label=True
    )
    positives = materialize(
        top_matches.selectExpr(
            "anchor_id", "match_id AS positive_id", "score AS positive_score"
        )
    )

    percent = F.col("positive_score").cast("decimal(19,0)") / 100
    band = _band(
        F.col("positive_id"),
        F.ceil(percent * settings.least_percent),
        F.floor(percent * settings.most_percent),
    )
    bands = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(band).alias("bands")
    )
    negatives = tiling.best(
        anchors.join(bands, "vec_id"), settings.negatives, same_label=False
    )
    return (
        negatives.toDF(
            "anchor_id", "positive_id", "negative_id", "negative_score", "rank"
        )
        .join(positives, ["anchor_id", "positive_id"])
        .select(
            "anchor_id",
            "positive_id",
            "rank",
            "negative_id",
            "positive_score",
            "negative_score",
        )
    )
