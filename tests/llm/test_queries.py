"""Test the predefined queries against their reference SQL on the sample tables and edge-case rows."""

import pytest

from reelkin.llm import queries
from tests.helpers import assert_matches_sql
from tests.llm.samples import table
from tests.llm.test_decontamination import BENCHMARK_SCHEMA, BENCHMARK_ITEMS, ROWS

SQL_BY_QUERY = {
    queries.benchmark_contamination: queries.CONTAMINATED_WORDS_SQL,
    queries.quality_verdicts: queries.QUALITY_VERDICTS_SQL,
    queries.archive_round_trip: queries.RESPONSES_AND_REVISITS_SQL,
}


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("odd")
    docs_df = table(spark, [row for row in ROWS if len(row[1] or "") < 10_000])
    docs_df.write.parquet(f"{tmp_dir}/documents.parquet")
    docs_df.selectExpr(
        "doc_id AS page_id", "source AS url", "text AS html"
    ).write.parquet(f"{tmp_dir}/pages.parquet")
    table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA).write.parquet(
        f"{tmp_dir}/benchmark.parquet"
    )
    return str(tmp_dir)


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(request, spark, query, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])
