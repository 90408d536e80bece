"""End-to-end CLI tests on the example dataset, including the exact report text."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from reelkin.cli import main
from reelkin.queries.folder import TABLES
from reelkin.sources.store import Store
from tests.helpers import read_part_file_lines, collect_sorted_rows


@pytest.fixture
def run(spark, example_csv, tmp_path):
    """Return a CLI runner that expands ``{ratings}`` etc. to example file paths and ``{out}`` to the output path."""

    def run_command(command, *literal_args):
        main(
            [
                *command.format(out=tmp_path, **example_csv).split(),
                *literal_args,
                "--output",
                str(tmp_path),
            ],
            spark,
        )
        return Store(spark, str(tmp_path))

    return run_command


def read_report(store, name):
    return read_part_file_lines(store.files(f"{name}_report").current_folder())


def test_similar_users(run):
    store = run("similar-users --ratings {ratings} --users 1 2 -k 2")
    assert read_report(store, "neighbours") == [
        "UserId: 1",
        "5: 1.0",
        "2: 0.971667603",
        "UserId: 2",
        "1: 0.971667603",
    ]


def test_newcomers(run):
    store = run("newcomers --ratings {ratings} --new-ratings {new_ratings}")
    assert read_report(store, "neighbours") == [
        "UserId: 8",
        "5: 1.0",
        "2: 0.998274373",
        "1: 0.960768923",
    ]
    assert (8, 4.0) in collect_sorted_rows(
        store.table("user_means").read(), "user_id", "mean_rating"
    )
    assert collect_sorted_rows(store.table("invalid_new_ratings").read()) == [
        (8, 40, 7.0, 2, "off_scale")
    ]


def test_recommend_and_evaluate_from_precomputed_tables(run):
    run("precompute --ratings {ratings}")
    common_args = (
        "--ratings {ratings} --movies {movies} --precomputed {out} --budget 50"
    )
    assert read_report(
        run(f"recommend {common_args} --users 1 1"), "recommendations"
    ) == [
        "UserId: 1",
        "Recommendations:",
        "Épsilon (1999): 2.25",
        "Zeta (2000): 0.0",
    ]
    store = run(f"evaluate {common_args} --users 5 9")
    assert read_report(store, "user_errors") == [
        "userId: 5, rmseScore = 0.433012702",
        "userId: 5, mapeScore = 16.666666667",
        "userId: 6, rmseScore = 0.0",
        "userId: 6, mapeScore = 0.0",
    ]
    assert read_report(store, "error_summary") == [
        "Mean RMSE: 0.216506351",
        "Mean MAPE: 8.3333333335",
        "Median RMSE: 0.216506351",
        "Median MAPE: 8.3333333335",
    ]


def test_imported_means_and_similarities_are_used_unchanged(run, tmp_path):
    (tmp_path / "means.csv").write_text("1,2.5\n")
    (tmp_path / "matrix.csv").write_text(
        "userId, 1, 7\n1, 99999.0, 0.25\n7, 0.25, 99999.0\n"
    )
    run("import-precomputed --means-csv {out}/means.csv --matrix-csv {out}/matrix.csv")
    store = run("neighbour-lists --ratings {ratings} --precomputed {out}")
    # User 7 has no stored mean, so it defaults to 1 and their rating of 4 gives a 300% lift.
    assert collect_sorted_rows(
        store.table("neighbour_lists").read(), "user_id", "movie_id", "lift"
    ) == [
        (1, 70, 300.0),
        (7, 10, 100.0),
        (7, 20, 60.0),
    ]


def test_default_mean_and_diagonal_are_configurable(run, tmp_path):
    (tmp_path / "means.csv").write_text("1,2.5\n")
    (tmp_path / "matrix.csv").write_text("userId, 1, 7\n1, 1.0, 0.25\n7, 0.25, 1.0\n")
    run("import-precomputed --means-csv {out}/means.csv --matrix-csv {out}/matrix.csv")
    store = run(
        "neighbour-lists --ratings {ratings} --precomputed {out} --users 1 1 --default-mean 2"
    )
    assert collect_sorted_rows(
        store.table("neighbour_lists").read(), "movie_id", "lift"
    ) == [(70, 100.0)]
    run("export-matrices --ratings {ratings} --cohorts {cohorts} --diagonal 7")
    assert read_part_file_lines(
        f"{store.files('similarity_matrices').current_folder()}/cohort_id=2"
    )[1].startswith("4, 7.0, ")


def test_similar_users_output_is_reusable_only_with_compatible_options(run):
    lists_command = "neighbour-lists --ratings {ratings} --users 2 4 -k 2"
    expected = collect_sorted_rows(run(lists_command).table("neighbour_lists").read())
    run("similar-users --ratings {ratings} --users 1 5 -k 3")
    assert (
        collect_sorted_rows(
            run(f"{lists_command} --precomputed {{out}}")
            .table("neighbour_lists")
            .read()
        )
        == expected
        != []
    )
    for incompatible_option in ("-k 4", "--users 2 6", "--keep-ties", "--min-common 2"):
        with pytest.raises(ValueError, match="only serve"):
            run(f"{lists_command} --precomputed {{out}} {incompatible_option}")


def test_recommend_again_without_new_ratings_leaves_recommendations_unchanged(run):
    common_args = "--ratings {ratings} --movies {movies} --budget 50"
    expected = collect_sorted_rows(
        run(f"recommend {common_args}").table("recommendations").read()
    )
    run("similar-users --ratings {ratings}")
    store = run(
        f"recommend-again {common_args} --new-ratings {{ratings}} --precomputed {{out}}"
    )
    assert (
        collect_sorted_rows(store.table("recommendations").read().drop("mean_rating"))
        == expected
        != []
    )


def test_audiences(run):
    # User 8 rates action 25% above their mean of 4 and has no science fiction ratings.
    store = run("audiences --ratings {new_ratings} --movies {movies} --unseen-term 100")
    assert collect_sorted_rows(store.table("audiences").read()) == [
        (50, 1, 8, 4.5, 12.5)
    ]


def test_neighbour_lists_from_refreshed_similarities_match_full_recompute(
    run, example_csv, tmp_path
):
    (tmp_path / "both.csv").mkdir()
    for name in ("ratings", "new_ratings"):
        shutil.copy(example_csv[name], tmp_path / "both.csv")
    lists_command = "neighbour-lists --ratings {out}/both.csv"
    expected = collect_sorted_rows(run(lists_command).table("neighbour_lists").read())
    run("refresh-similarities --ratings {ratings} --new-ratings {new_ratings}")
    assert (
        collect_sorted_rows(
            run(f"{lists_command} --precomputed {{out}}")
            .table("neighbour_lists")
            .read()
        )
        == expected
    )


def test_downstream_jobs_reuse_saved_model_and_candidates(run):
    assert (
        run("train --ratings {ratings} --n-factors 2 --iterations 2")
        .load_model()
        .settings.n_factors
        == 2
    )
    candidate_args = "--ratings {ratings} --movies {movies} --budget 4 --profile-size 1 --neighbour-quota 1"
    store = run(f"candidates {candidate_args} --model {{out}}")
    sources = collect_sorted_rows(
        store.table("candidates").read().filter("user_id = 1"), "slot", "source"
    )
    assert sources == [(1, "factor"), (2, "factor"), (3, "profile"), (4, "neighbour")]

    run("score --ratings {ratings} --movies {movies} --candidates {out}")
    key_cols = "user_id", "movie_id", "source"
    expected_df = store.table("candidates").read().filter("movie_id <> 70")
    assert collect_sorted_rows(
        store.table("scores").read(), *key_cols
    ) == collect_sorted_rows(expected_df, *key_cols)
    assert (
        run("factor-lists --model {out} -n 3 --approximate")
        .table("factor_lists")
        .read()
        .count()
        == 21
    )
    run("fold-in --ratings {ratings} --new-ratings {new_ratings} -n 1")
    assert collect_sorted_rows(
        store.table("newcomer_lists").read(), "user_id", "n_used"
    ) == [(8, 3)]


def test_deviations_from_refreshed_means(run):
    run("refresh-means --ratings {ratings} --new-ratings {new_ratings}")
    deviations_df = (
        run("deviations --new-ratings {new_ratings} --precomputed {out}")
        .table("deviations")
        .read()
    )
    assert collect_sorted_rows(deviations_df, "movie_id", "pct_deviation") == [
        (10, 25.0),
        (20, 25.0),
        (30, -50.0),
    ]


def test_rejects_budget_below_quotas(run):
    with pytest.raises(ValueError, match="budget of 49"):
        run("score --ratings {ratings} --movies {movies} --budget 49")


def test_from_delivery_with_csv_input(run):
    store = run(
        "from-delivery --rating-lines {ratings} --movie-lines {movies} --run-id monday"
    )
    assert collect_sorted_rows(
        store.table("recommendations").read().filter("user_id = 1"), "rank", "movie_id"
    ) == [(1, 50), (2, 60)]


def test_sql_parameters_are_bound_not_interpolated(run):
    query = """SELECT title, count(*) AS n FROM current_ratings JOIN catalogue USING (movie_id)
              JOIN user_means USING (user_id) WHERE mean_rating >= :least OR title = :title GROUP BY title"""
    store = run(
        "sql --ratings {ratings} --movies {movies} --set least=4",
        "--set",
        "title=' OR ''='",
        query,
    )
    assert collect_sorted_rows(store.table("result").read()) == [
        ('Beta, "The" (1996)', 1),
        ("Épsilon (1999)", 1),
    ]


def test_stream_means_with_csv_input(run):
    store = run("stream-means --ratings {new_ratings}")
    assert collect_sorted_rows(
        store.table("user_means").read(), "user_id", "n_ratings", "mean_rating"
    ) == [(8, 3, 4.0)]


# Smoke-test commands, each mapped to an output it must write. Other tests verify their results.
OTHER_JOBS = {
    "ingest-ratings --rating-lines {rating_lines}": "delivered_ratings",
    "ingest-movies --movie-lines {movie_lines}": "delivered_movies",
    "validate --ratings {ratings} --movies {movies}": "validation",
    "reduce --ratings {ratings}": "current_ratings",
    "merge-ratings --ratings {ratings} --new-ratings {new_ratings}": "ratings",
    "merge-movies --movies {movies} --movie-lines {movie_lines}": "movies",
    "refresh-similarities --ratings {ratings} --new-ratings {new_ratings}": "similarities",
    "refresh-lists --ratings {ratings} --new-ratings {new_ratings} -n 3": "neighbour_lists",
    "erase-dormant --ratings {ratings} --tags {movie_tags} --new-ratings {new_ratings} --requests {rec_requests} "
    "--cutoff 2020-01-01": "folders_to_expire",
    "export-means --ratings {ratings}": "user_means_csv",
    "export-matrices --ratings {ratings} --cohorts {cohorts}": "similarity_matrices",
    "evaluate-cohorts --ratings {ratings} --movies {movies} --cohorts {cohorts} --budget 50": "cohort_errors",
    "tune --ratings {ratings}": "factor_settings",
    "holdout --ratings {ratings}": "test",
    "blend --ratings {ratings} --movies {movies}": "blend_weights",
    "segment --ratings {ratings} --movies {movies} --segments 3": "segment_centres",
    "stream-ingest --rating-lines {rating_lines} --files-per-batch 1": "delivered_ratings",
    "stream-ratings --new-ratings {new_ratings} --ratings {ratings}": "invalid_feed_rows",
    "stream-affinities --new-ratings {new_ratings} --ratings {ratings} --movies {movies}": "genre_affinities",
    "stream-scores --requests {rec_requests} --ratings {ratings} --movies {movies}": "score_answers",
    "stream-conversions --requests {rec_requests} --new-ratings {new_ratings}": "conversions",
    "stream-errors --new-ratings {new_ratings} --ratings {ratings} --movies {movies}": "daily_errors",
    "stream-trending --new-ratings {new_ratings}": "trending",
    "stream-lists --requests {rec_requests} --new-ratings {new_ratings} --ratings {ratings} --movies {movies} "
    "--period-seconds 2592000": "list_answers",
}


def test_other_jobs_run_and_write_output(spark, awkward_dir, tmp_path):
    input_paths = {name: f"{awkward_dir}/{name}.parquet" for name in TABLES}

    def run_and_check_output(command):
        output_dir = str(tmp_path / command.split()[0])
        main(
            [*command.format(**input_paths).split(), "--output", output_dir],
            spark.newSession(),
        )
        return Store(spark, output_dir).files(OTHER_JOBS[command]).exists()

    with ThreadPoolExecutor(max_workers=4) as pool:
        assert dict(
            zip(OTHER_JOBS, pool.map(run_and_check_output, OTHER_JOBS))
        ) == dict.fromkeys(OTHER_JOBS, True)
