from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from reelkin.operators.pivot_tree import PivotTree
from reelkin.runtime import limits
from reelkin.sources.versioned import VersionedOutput

# Allow one unit in the ninth decimal place, since two engines may round near-ties in opposite directions.
FLOAT_TOLERANCE = 1.1e-9

# Ranks each user's hybrid recommendations.
RANK_SQL = "SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id, source)::INT AS rank"

# Thresholds low enough that a few hundred rows exercise every code path meant for large, skewed tables.
FORCE_PARTITIONING_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.session.timeZone": "Pacific/Auckland",
    limits.HOT_KEY_ROWS.setting: 20,
    limits.ROWS_PER_TASK.setting: 1500,
    limits.AUDIENCE_CHUNK_SIZE.setting: 12,
    limits.HUB_PAIRS_PER_RATING.setting: 1,
    limits.LONG_HISTORY_THRESHOLD.setting: 25,
    limits.SEARCH_HEAD_SIZE.setting: 16,
    limits.TREE_LEAF_SIZE.setting: 32,
}


@contextmanager
def configured(spark, settings):
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_duckdb(data_dir, sql):
    """Run ``sql`` in DuckDB over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def as_arrow(df):
    return df if isinstance(df, pa.Table) else df.toArrow()


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame or Arrow table as tuples, sorted so that floating-point noise does not affect the order."""
    table = as_arrow(df)
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))

    def sort_key(row):
        non_float_values = [value for value in row if not isinstance(value, float)]
        return repr(non_float_values), [
            round(value, 5) for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected, tolerance=FLOAT_TOLERANCE):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(x, abs=tolerance) if isinstance(x, float) else x
                for x in expected_row
            )


def assert_matches_sql(df, data_dir, sql):
    actual = as_arrow(df)
    expected = run_duckdb(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def factor_list(recommender, output_dir):
    """Write the factor model's candidates and return a CTE that reads them. The seeded fit makes them reproducible."""
    recommender.factor_model.recommend().write.parquet(f"{output_dir}/list")
    return f"factor_list AS (FROM '{output_dir}/list/*.parquet')"


def read_part_file_lines(directory):
    """Read the lines of a directory's part files, in file name order."""
    return [
        line
        for part_file in sorted(Path(directory).glob("part-*"))
        for line in part_file.read_text("utf-8").splitlines()
    ]


def rmse(predicted, actual):
    return float(np.sqrt(np.mean((np.asarray(predicted) - np.asarray(actual)) ** 2)))


@contextmanager
def leaf_comparisons():
    """Yield a list that records the number of vector pairs compared by each pivot tree search in the block."""
    counts, original_search = [], PivotTree.search

    def search_and_count(tree, visits, *args):
        visited_leaves = visits.select("node").join(
            tree.leaves.groupBy("node").count(), "node"
        )
        counts.append(visited_leaves.agg({"count": "sum"}).first()[0] or 0)
        return original_search(tree, visits, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(PivotTree, "search", search_and_count)
        yield counts


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(output_name, only_kind=None, after_commit=False):
    """Fail the job when it writes ``output_name``, either before the success marker or just after the commit."""
    original_publish = VersionedOutput.publish

    def publish_with_failure(self, writer, kind="full", label=""):
        should_fail = self.path.endswith(f"/{output_name}") and only_kind in (
            None,
            kind,
        )
        if should_fail and not after_commit:
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            writer.mode("append").save(f"{self.path}/999999.{kind}.0123abcd")
        else:
            original_publish(self, writer, kind, label)
        if should_fail:
            raise SimulatedJobFailure(output_name)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedOutput, "publish", publish_with_failure)
        yield
