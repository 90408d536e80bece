"""Tests for input readers, stored tables, scratch storage and CSV formats."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelkin.plans.exports import export_matrices, export_means
from reelkin.runtime.concurrency import run_in_parallel
from reelkin.runtime.scratch import materialize, scratch_scope, get_checkpoint_folder
from reelkin.sources.csv_lines import parse_movie_lines, parse_rating_lines
from reelkin.sources.inputs import read_lines, read_movies, read_ratings
from reelkin.sources.schemas import RATINGS, SchemaError
from reelkin.sources.store import Store
from reelkin.streaming.runner import read_stream
from tests import awkward
from tests.helpers import (
    SimulatedJobFailure,
    configured,
    read_part_file_lines,
    collect_sorted_rows,
    stopping_at,
)


@pytest.fixture
def table(spark, tmp_path):
    return Store(spark, str(tmp_path / "odd [name]")).table("things")


def things(spark, *rows):
    return spark.createDataFrame(rows, "key long, value string")


def parse_lines(spark, parser, lines):
    rows = parser(
        spark.createDataFrame([(line,) for line in lines], "line_text string")
    ).collect()
    return {row[0]: tuple(row[1:]) for row in rows}


def test_parse_rating_lines(spark):
    expected = {
        line: (status, None, None, None, None)
        for line, status in awkward.MALFORMED_RATING_LINES.items()
    } | {
        "1,2,4.0000000000000000001,3": ("bad_rating", None, None, None, None),
        "\ufeffuserId,movieId,rating,timestamp\r": ("skipped", None, None, None, None),
        " 007 , 5000000000 , 4 , \r": ("ok", 7, 5_000_000_000, 4.0, None),
        "0,999999999999999999,00.50,09": ("ok", 0, 999_999_999_999_999_999, 0.5, 9),
    }
    assert parse_lines(spark, parse_rating_lines, expected) == expected


def test_parse_movie_lines_preserves_titles_of_any_length(spark):
    expected = {
        line: (status, None, None, None)
        for line, status in awkward.MALFORMED_MOVIE_LINES.items()
    } | {
        '"7","",': ("ok", 7, None, None),
        '8,"a\\"", b ", 映画|x\r': ("ok", 8, 'a\\", b ', " 映画|x"),
        '9,"' + 'a""' * 100_000 + '",x': ("ok", 9, 'a"' * 100_000, "x"),
    }
    assert parse_lines(spark, parse_movie_lines, expected) == expected


def test_read_lines_numbers_split_files_in_input_order(spark, tmp_path):
    expected = [
        (name, f"line {number}\r")
        for name in ("a.csv", "b.csv")
        for number in range(400)
    ]
    for name in ("b.csv", "a.csv"):
        (tmp_path / name).write_bytes(
            "".join(f"line {number}\r\n" for number in range(400)).encode()
        )
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        lines = sorted(collect_sorted_rows(read_lines(spark, f"csv:{tmp_path}")))
    assert [line[1:] for line in lines] == expected
    assert len({line[0] for line in lines}) == len(expected)


def test_read_ratings_is_consistent_across_source_types(spark, example_csv, tmp_path):
    ratings_df = read_ratings(spark, example_csv["ratings"])
    ratings_df.withColumn("user_id", F.col("user_id").cast("int")).withColumn(
        "extra", F.lit(1)
    ).createOrReplaceTempView("log")
    Store(spark, str(tmp_path)).table("log").replace(ratings_df)
    ratings_df.write.parquet(f"{tmp_path}/plain")
    for location in (
        "table:log",
        f"stored:{tmp_path}/log",
        f"{tmp_path}/plain",
        f"csv:{example_csv['ratings']}",
    ):
        actual_df = read_ratings(spark, location)
        assert actual_df.dtypes == ratings_df.dtypes and collect_sorted_rows(
            actual_df
        ) == collect_sorted_rows(ratings_df)


@pytest.mark.parametrize("columns", ["'4' AS rating, 0L AS ts", "4d AS rating"])
def test_read_ratings_rejects_schema_mismatch(spark, columns):
    spark.sql(
        f"SELECT 1L AS user_id, 2L AS movie_id, {columns}"
    ).createOrReplaceTempView("wrong")
    with pytest.raises(SchemaError):
        read_ratings(spark, "table:wrong")


@pytest.mark.parametrize(
    "header",
    [
        "movieId,userId,rating,timestamp",
        "userId,movieId,rating,timestamp,extra",
        "1,2,3,4",
    ],
)
def test_readers_reject_unexpected_ratings_csv_header(spark, tmp_path, header):
    (tmp_path / "bad.csv").write_text(f"{header}\n1,2,3.0,4\n")
    for read in (read_ratings, lambda *args: read_stream(*args, RATINGS)):
        with pytest.raises(SchemaError):
            read(spark, f"{tmp_path}/bad.csv")
    (tmp_path / "good.csv").write_text(
        "user_id,movie_id,rating,ts\n" + "1,2,3.0,4\n" * 20
    )
    assert read_ratings(spark, f"{tmp_path}/good.csv").count() == 20
    with pytest.raises(Exception, match="bad.csv"):
        read_ratings(spark, f"csv:{tmp_path}")


@pytest.mark.parametrize(
    ("read", "lines", "complaint"),
    [
        (
            read_ratings,
            ["userId,movieId,rating,timestamp", "1,2,3.0,2024-01-01"],
            "MALFORMED",
        ),
        (read_ratings, ["userId,movieId,rating,timestamp", "1,2,3.0"], "MALFORMED"),
        (
            read_movies,
            ["movieId,title,genres", "10,Good, The (1999),Comedy"],
            "MALFORMED",
        ),
        (
            read_movies,
            ["movieId,title,genres", "10,Once,Comedy", "10,Twice,Drama"],
            "movie 10 more than once",
        ),
    ],
)
def test_readers_reject_malformed_csv_lines_and_duplicate_movies(
    spark, tmp_path, read, lines, complaint
):
    (tmp_path / "input.csv").write_text("\n".join(lines))
    with pytest.raises(Exception, match=complaint):
        read(spark, f"{tmp_path}/input.csv")


def test_upsert_replaces_and_deletes_all_rows_for_a_key(spark, table):
    initial_df = table.replace(things(spark, (1, "a"), (1, "b"), (2, "c"), (3, "d")))
    table.upsert(
        things(spark, (1, "e"), (4, "f"), (4, None)),
        ["key"],
        delete=things(spark, (2, ""), (4, "")),
    )
    assert collect_sorted_rows(table.read()) == [
        (1, "e"),
        (3, "d"),
        (4, "f"),
        (4, None),
    ]
    table.upsert(things(spark, (2, "g")), ["key"], delete=things(spark, (4, "")))
    assert collect_sorted_rows(table.read()) == [(1, "e"), (2, "g"), (3, "d")]
    assert initial_df.count() == 4


def test_labelled_upserts_stay_idempotent_after_full_compaction(spark, table):
    for batch_id in range(17):
        table.upsert(
            spark.sql(f"SELECT {batch_id % 3}L AS key, '{batch_id}' AS value"),
            ["key"],
            label=f"batch-{batch_id}",
        )
    table.upsert(things(spark, (0, "replayed")), ["key"], label="batch-0")
    assert collect_sorted_rows(table.read()) == [(0, "15"), (1, "16"), (2, "14")]
    assert len(table.superseded_folders()) == 16


def test_failed_write_preserves_previous_version_and_retry_replaces_it(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(things(spark, (1, "old")))
    with stopping_at("things"), pytest.raises(SimulatedJobFailure):
        table.replace(things(spark, (2, "half")))
    assert collect_sorted_rows(table.read()) == [(1, "old")]
    table.replace(things(spark, (3, "new")))
    assert collect_sorted_rows(table.read()) == [(3, "new")]


def test_scratch_scope_removes_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        run_in_parallel(
            spark,
            lambda: materialize(spark.range(4)),
            lambda: materialize(spark.range(5)),
        )
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert outer_df.count() == 3


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_means_are_exported_in_order_without_a_header(
    spark, example_csv, tmp_path, split_everything
):
    export_means(spark, example_csv["new_ratings"], str(tmp_path))
    export_means(spark, example_csv["ratings"], str(tmp_path))
    folder = Store(spark, str(tmp_path)).files("user_means_csv").current_folder()
    assert read_part_file_lines(folder) == [
        "1,3.5",
        "2,3.75",
        "3,3.0",
        "4,4.0",
        "5,3.0",
        "6,3.0",
        "7,4.0",
    ]


def test_export_matrices_writes_wide_format(spark, example_csv, tmp_path):
    export_matrices(
        spark, example_csv["ratings"], example_csv["cohorts"], str(tmp_path)
    )
    folder = Store(spark, str(tmp_path)).files("similarity_matrices").current_folder()
    lines = read_part_file_lines(f"{folder}/cohort_id=1")
    assert lines[:2] == [
        "userId, 1, 2, 3, 4, 5, 6, 7",
        "1, 99999.0, 0.971667603, -0.980580676, 1.0, 1.0, 0.0, 0.0",
    ]
    assert lines[7:] == ["7, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 99999.0"]
    assert read_part_file_lines(f"{folder}/cohort_id=2") == [
        "userId, 4, 5",
        "4, 99999.0, 1.0",
        "5, 1.0, 99999.0",
    ]


def test_partitioned_export_writes_one_square_csv_with_header_per_cohort(
    spark, awkward_dir, tmp_path, split_everything
):
    export_matrices(
        spark,
        f"{awkward_dir}/ratings.parquet",
        f"{awkward_dir}/cohorts.parquet",
        str(tmp_path),
    )
    cohort_folders = list(
        Path(
            Store(spark, str(tmp_path)).files("similarity_matrices").current_folder()
        ).glob("cohort_id=*")
    )
    assert len(cohort_folders) > 1
    for folder in cohort_folders:
        (file,) = folder.rglob("*.csv")
        header, *lines = (line.split(", ") for line in file.read_text().splitlines())
        assert (
            header
            == ["userId", *(line[0] for line in lines)]
            == ["userId", *sorted(header[1:], key=int)]
        )
        assert {len(line) for line in lines} == {len(header)}


def test_small_upserts_are_compacted_without_rewriting_large_base_table(spark, table):
    table.replace(
        spark.sql("SELECT id AS key, md5(string(id)) AS value FROM range(100000)")
    )
    base_folder = table.current_folder()
    for step in range(18):
        updates_df = spark.sql(f"SELECT bigint({step % 5}) AS key, '{step}' AS value")
        table.upsert(
            updates_df,
            ["key"],
            delete=spark.sql(f"SELECT bigint({10 + step}) AS key"),
            label=f"step-{step}",
        )
    assert (
        base_folder not in table.superseded_folders()
        and len(table.superseded_folders()) == 16
    )
    assert collect_sorted_rows(table.read().filter("key < 5")) == [
        (0, "15"),
        (1, "16"),
        (2, "17"),
        (3, "13"),
        (4, "14"),
    ]
    assert table.read().count() == 100_000 - 18
