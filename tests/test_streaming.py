"""Tests for the streaming jobs with out-of-order rows, multiple micro-batches and a mid-batch failure."""

import random
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from reelkin.queries import folder
from reelkin.queries.definitions import IS_TIMELY, IS_VALID
from reelkin.queries.folder import DataFolder
from reelkin.sources import schemas
from reelkin.sources.store import Store
from reelkin.streaming.ingest import get_file_ingest_stats, ingest_rating_lines
from reelkin.streaming.monitors import track_trending_movies
from reelkin.streaming.requests import answer_score_requests
from reelkin.streaming.runner import read_line_stream, read_stream
from tests import awkward
from tests.helpers import collect_sorted_rows, run_duckdb, stopping_at


@pytest.fixture
def store(spark, tmp_path, monkeypatch):
    """Share one output directory across a test's query runs, so each run resumes from the previous one."""
    monkeypatch.setattr(folder, "new_folder", lambda _: str(tmp_path / "out"))
    return Store(spark, str(tmp_path / "out"))


def test_csv_files_are_ingested_incrementally_exactly_once(spark, tmp_path, store):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "userId,movieId,rating,timestamp\n1,2,4.5,7\n1,2,9,7\n"
    )
    ingest_rating_lines(
        read_line_stream(spark, f"csv:{input_dir}"), store
    ).awaitTermination()
    (input_dir / "b.csv").write_bytes(
        b"\xef\xbb\xbfuserId,movieId,rating,timestamp\r\n3,4,1,\r\n\r\n"
    )
    with stopping_at("batch_accounts"), pytest.raises(StreamingQueryException):
        ingest_rating_lines(
            read_line_stream(spark, f"csv:{input_dir}"), store
        ).awaitTermination()
    ingest_rating_lines(
        read_line_stream(spark, f"csv:{input_dir}"), store
    ).awaitTermination()

    assert collect_sorted_rows(get_file_ingest_stats(store)) == [
        ("a.csv", 3, 1, 1, 1, 4.5, 7),
        ("b.csv", 3, 2, 1, 0, 1.0, None),
    ]
    assert collect_sorted_rows(store.table("delivered_ratings").read()) == [
        (1, 2, 4.5, 7),
        (3, 4, 1.0, None),
    ]
    assert collect_sorted_rows(store.table("rejected_ratings").read()) == [
        ("a.csv", "1,2,9,7", "bad_rating")
    ]


def test_expired_requests_are_evicted_from_deduplication_state(
    spark, awkward_dir, tmp_path, store
):
    requests_dir = tmp_path / "calls"
    requests_dir.mkdir()
    rows = [
        (day, 1, 11, awkward.moment(awkward.FEED_START + day * awkward.DAY))
        for day in range(30)
    ]
    awkward.write_rows(requests_dir / "all.parquet", "rec_requests", rows + rows)
    data = DataFolder(spark, awkward_dir)
    inputs = (
        read_stream(spark, str(requests_dir), schemas.REQUESTS),
        data.read("ratings"),
        data.read("movies"),
    )
    query = answer_score_requests(*inputs, store, forget_after="2 days")
    query.awaitTermination()
    assert store.table("score_answers").read().count() == 30
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 5


def test_trending_state_has_one_row_per_user_and_movie(spark, awkward_dir, store):
    query = track_trending_movies(
        DataFolder(spark, awkward_dir).stream("new_ratings"), store
    )
    query.awaitTermination()
    distinct_pairs = run_duckdb(
        awkward_dir,
        f"SELECT DISTINCT user_id, movie_id FROM new_ratings WHERE {IS_VALID} AND {IS_TIMELY}",
    )
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == len(
        distinct_pairs
    )


def generate_traffic(hours):
    """Generate events for each hour: two users rate an existing and a new movie, and three request recommendations."""
    movies_by_hour = {hour: (100 + int(hour) % 9, 500 + int(hour)) for hour in hours}
    rating_keys = [
        (user, movie, hour)
        for hour in hours
        for user in (3, 70)
        for movie in movies_by_hour[hour]
    ]
    rating_events = [
        (user, movie, 1 + (user + movie + int(hour * 2)) % 5, 2**40, hour)
        for user, movie, hour in rating_keys
    ]
    return rating_events, [
        (int(hour * 1_000) + user, user, None, hour)
        for hour in hours
        for user in (3, 4, 70)
    ]
