"""Test each corpus pipeline stage on synthetic data with low-quality, duplicate and contaminated documents."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, run, write_shards
from reelkin.runtime.scratch import materialize
from tests.helpers import SimulatedJobFailure, stopping_at
from tests.llm.samples import (
    to_sorted_tuples,
    documents,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

BENCHMARK_TEXT = generate_text("item", 25)
CLEAN_DOCUMENTS = documents([generate_text(n, 80) for n in range(200)]) + documents(
    [generate_text(n, 80) for n in range(200, 210)], 200, source="rare"
)
ORIGINAL_TEXT = generate_text("original", 2_000)
JUNK = [300, 301]
COPIES = [311, 312]
LEAKED = [320]
INJECTED_DOCUMENTS = [
    *documents([generate_text("junk", 80).replace(" ", "### "), "too short"], JUNK[0]),
    *documents(
        [ORIGINAL_TEXT, ORIGINAL_TEXT, f"{ORIGINAL_TEXT} postscript"], COPIES[0] - 1
    ),
    *documents(
        [
            f"{generate_text('before', 40)} {BENCHMARK_TEXT} {generate_text('after', 40)}"
        ],
        LEAKED[0],
    ),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("corpus")
    table(spark, [(1, BENCHMARK_TEXT)], "item_id long, text string").write.parquet(
        f"{tmp_dir}/benchmark.parquet"
    )
    table(spark, []).write.parquet(f"{tmp_dir}/documents.parquet")
    return str(tmp_dir)


def test_each_stage_removes_only_expected_documents(spark, data_dir):
    docs_df = table(spark, CLEAN_DOCUMENTS + INJECTED_DOCUMENTS)
    outputs = [CLEAN_DOCUMENTS + INJECTED_DOCUMENTS]
    for _, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        outputs.append(docs_df.collect())
    id_counts = [Counter(row[0] for row in rows) for rows in outputs]
    assert [
        sorted((before - after).elements())
        for before, after in zip(id_counts, id_counts[1:4])
    ] == [JUNK, COPIES, LEAKED]

    *_, mixed, sharded = outputs
    assert (
        id_counts[4].keys() < id_counts[3].keys()
        and sum(row.source == "rare" for row in mixed) > 20
    )
    assert to_sorted_tuples(row[:4] for row in sharded) == to_sorted_tuples(mixed)
    assert len({(row.shard, row.slot) for row in sharded}) == len(sharded)


@pytest.mark.parametrize(("name", "stage"), STAGES, ids=[name for name, _ in STAGES])
def test_each_stage_preserves_schema_and_values_of_edge_case_rows(
    spark, data_dir, name, stage
):
    docs_df = with_conflicting_columns(table(spark, make_edge_case_documents()))
    result_df = stage(spark, docs_df, data_dir)
    if name == "sharding":
        docs_df, result_df = (
            df.drop("size", "text_crc32", "shard", "slot")
            for df in (docs_df, result_df)
        )
    input_rows = docs_df.collect()
    output_rows = result_df.collect()
    assert (
        result_df.dtypes == docs_df.dtypes
        and output_rows
        and all(row in input_rows for row in output_rows)
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    table(spark, [(1, BENCHMARK_TEXT)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    table(spark, CLEAN_DOCUMENTS + INJECTED_DOCUMENTS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    args = spark, str(tmp_path), f"{tmp_path}/shards", f"{tmp_path}/stages"
    with stopping_at("source_mixing"), pytest.raises(SimulatedJobFailure):
        write_shards(*args)

    def fail_if_rerun(*_):
        pytest.fail("a finished stage ran again")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, fail_if_rerun) for name, _ in STAGES[:3]] + STAGES[3:],
    )
    *row_counts, n_mixed, n_sharded = write_shards(*args).values()
    assert [before - after for before, after in zip(row_counts, row_counts[1:])] == [
        len(JUNK),
        len(COPIES),
        len(LEAKED),
    ]
    slots_by_shard = [
        pq.read_table(shard_dir)["slot"].to_pylist()
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == n_sharded == n_mixed > 0
    with pytest.raises(FileExistsError):
        write_shards(*args)


def test_pipeline_handles_empty_corpus(spark, data_dir):
    result_df = run(spark, data_dir)
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "size",
        "text_crc32",
        "shard",
        "slot",
    ]
    assert result_df.isEmpty()
