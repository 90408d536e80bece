"""Tests for recommending from new ratings using the means and similarities stored by a previous run."""

import pytest
from reelkin.plans.hybrid import recommend_from_stored_run
from reelkin.plans.neighbourhood import list_similar_users, load_matrix, precompute
from reelkin.settings import FactorSettings, HybridSettings
from tests.helpers import collect_sorted_rows


@pytest.fixture
def lone_user(tmp_path):
    """Path to a ratings CSV with one synthetic user who would be a close neighbour of the example data's new user."""
    (tmp_path / "ratings.csv").write_text(
        "userId,movieId,rating,timestamp\n1,10,5.0,1\n1,30,1.0,1\n1,50,4.5,1\n"
    )
    return str(tmp_path / "ratings.csv")


def test_stored_run_without_pairs_yields_no_neighbours_and_is_not_modified(
    spark, lone_user, example_csv, tmp_path
):
    stored_run_dir = tmp_path / "earlier"
    list_similar_users(spark, lone_user, str(stored_run_dir))
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in stored_run_dir.rglob("*")
    }

    inputs = (
        lone_user,
        example_csv["new_ratings"],
        example_csv["movies"],
        str(stored_run_dir),
    )
    settings = HybridSettings(factors=FactorSettings(iterations=1))
    recommendations_df = recommend_from_stored_run(
        spark, *inputs, str(tmp_path / "later"), settings, default_mean=2.0
    )
    assert collect_sorted_rows(
        recommendations_df, "user_id", "movie_id", "source", "mean_rating"
    ) == [
        (1, 20, "factor", 3.5),
        (8, 50, "factor", 2.0),
    ]
    assert {
        path: path.stat().st_mtime_ns for path in stored_run_dir.rglob("*")
    } == mtimes_before


def test_later_similar_users_run_supersedes_precomputed_pairs(
    spark, lone_user, example_csv, tmp_path
):
    stored_run_dir = str(tmp_path / "stored")
    assert not precompute(spark, example_csv["ratings"], stored_run_dir).isEmpty()
    list_similar_users(spark, lone_user, stored_run_dir)
    _, similarities_df = load_matrix(spark, lone_user, stored_run_dir)
    assert similarities_df.isEmpty()
