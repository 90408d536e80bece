from datetime import date

import pytest
from pyspark.sql import functions as F

from reelkin.functions.genres import NO_GENRES, genre_list, normalise_tag
from reelkin.functions.ratings import pct_deviation, pct_error
from reelkin.functions.rounding import round9, round_to_multiple
from reelkin.functions.times import utc_date, utc_year
from reelkin.settings import FactorSettings, HybridSettings, NeighbourRule, Scoring
from tests.helpers import configured


def evaluate(spark, expression, values, column_name="x"):
    df = spark.range(1).select(F.explode(F.lit(values)).alias(column_name))
    return [row[0] for row in df.select(expression).collect()]


def test_round9_rounds_half_away_from_zero_and_avoids_negative_zero(spark):
    rounded = evaluate(
        spark, round9(F.col("x")), [1 / 1024, -1 / 1024, 1 / 3, -1e-12, None]
    )
    assert [repr(value) for value in rounded] == [
        "0.000976563",
        "-0.000976563",
        "0.333333333",
        "0.0",
        "None",
    ]


@pytest.mark.parametrize(
    ("step", "values", "expected"),
    [
        (1, [2.5, 3.5, -2.5, 2.500000001], [2, 3, -3, 3]),
        (0.5, [3.25, -0.25, 0.25, 3.26], [3.0, -0.5, 0.0, 3.5]),
        (
            0.001,
            [3.4375, 3.4375000000004, 3.4375000006, 4e6 + 0.0004],
            [3.437, 3.437, 3.438, 4e6],
        ),
    ],
)
def test_round_to_multiple_rounds_half_down_despite_float_error(
    spark, step, values, expected
):
    assert evaluate(spark, round_to_multiple(F.col("x"), step), values) == expected


def test_genre_list_preserves_values_and_is_never_empty(spark):
    genre_lists = evaluate(
        spark, genre_list(), [None, "", "||", "A|", "a |A||A"], "genres"
    )
    assert genre_lists == [
        [NO_GENRES],
        [NO_GENRES],
        [NO_GENRES],
        ["A"],
        ["a ", "A", "A"],
    ]


def test_normalise_tag_lowercases_unicode_and_removes_only_extra_spaces(spark):
    tags = evaluate(
        spark, normalise_tag(), ["  Slow   BURN ", "ΟΔΟΣ", "İ", "a\tB\t"], "tag_text"
    )
    assert tags == ["slow burn", "ΟΔΟΣ".lower(), "İ".lower(), "a\tb\t"]


def test_division_by_zero_returns_null(spark):
    df = spark.sql("SELECT 0d AS rating, 0d AS mean_rating, 1d AS score")
    assert tuple(df.select(pct_deviation(), pct_error()).first()) == (None, None)


def test_utc_functions_ignore_session_time_zone_and_handle_extreme_timestamps(spark):
    epoch_seconds = [-1, 0, 1_640_995_199, 1_640_995_200, 253_402_300_800, 2**63 - 1]
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert evaluate(spark, utc_year(F.col("x")), epoch_seconds) == [
            1969,
            1970,
            2021,
            2022,
            10_000,
            292_277_026_596,
        ]
        assert evaluate(spark, utc_date(F.col("x")), [1_640_995_199, 2**63 - 1]) == [
            date(2021, 12, 31),
            None,
        ]


def test_factor_quota_is_the_remaining_budget():
    assert HybridSettings().factor_quota == 50
    assert HybridSettings(budget=60, profile_size=5).factor_quota == 35
    assert HybridSettings(profile_size=None).factor_quota == 50


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (HybridSettings, {"budget": 49}),
        (HybridSettings, {"profile_size": 0}),
        (HybridSettings, {"neighbours": NeighbourRule(k=None)}),
        (NeighbourRule, {"k": 0}),
        (Scoring, {"step": 0}),
        (FactorSettings, {"regularisation": 0}),
    ],
)
def test_invalid_settings_are_rejected(kind, values):
    with pytest.raises(ValueError):
        kind(**values)
