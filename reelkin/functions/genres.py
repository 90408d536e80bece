"""Column expressions for genre lists, genre scores and tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelkin.functions.rounding import round_to_multiple
from reelkin.settings import Scoring

# The catalogue's placeholder for an empty genre list. It is treated as an ordinary genre.
NO_GENRES = "(no genres listed)"


def genre_list(genres_col: str = "genres") -> Column:
    """Split on pipes and drop empty strings, without trimming or deduplicating. Default to ``[NO_GENRES]`` if empty."""
    genres = F.array_remove(F.split(genres_col, r"\|"), "")
    return F.when(F.size(genres) > 0, genres).otherwise(F.array(F.lit(NO_GENRES)))


def affinity_totals(affinities_col: str) -> dict[str, Column]:
    """Aggregate a user's affinities for a movie's genres into scoring inputs. A null affinity means an unseen genre."""

    def sum_clipped(clip) -> Column:
        return F.aggregate(
            affinities_col,
            F.lit(0.0),
            lambda acc, affinity: acc + clip(affinity, F.lit(0.0)),
        )

    return {
        "n_genres": F.size(affinities_col),
        "n_matched": F.size(F.array_compact(affinities_col)),
        "liking": sum_clipped(F.greatest),
        "disliking": sum_clipped(F.least),
    }


def genre_score(scoring: Scoring) -> Column:
    """Predict a rating as ``mean_rating`` times the average genre term, using the ``affinity_totals`` columns.

    Each term is a percentage: 100 + affinity * bonus, or 100 + affinity * penalty for a negative affinity.
    """
    term_sum = (
        100 * F.col("n_matched")
        + scoring.bonus * F.col("liking")
        + scoring.penalty * F.col("disliking")
        + scoring.unseen_term * (F.col("n_genres") - F.col("n_matched"))
    )
    return round_to_multiple(
        F.col("mean_rating") * term_sum / (100 * F.col("n_genres")), scoring.step
    )


def normalise_tag(tag_col: str = "tag_text") -> Column:
    """Lowercase a tag, trim leading and trailing spaces, and collapse repeated spaces."""
    return F.lower(F.regexp_replace(F.trim(tag_col), " {2,}", " "))
