"""Streaming ingestion of rating CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelkin.sources.csv_lines import (
    get_accepted_rows,
    parse_rating_lines,
    get_rejected_lines,
)
from reelkin.sources.store import Store
from reelkin.streaming.runner import create_empty_batch, for_each_batch


def _count_lines_by_file(parsed: DataFrame) -> DataFrame:
    status = F.col("status")
    return parsed.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(status == "skipped").alias("n_skipped"),
        F.count_if(status == "ok").alias("n_ok"),
        F.count_if(~status.isin("skipped", "ok")).alias("n_rejected"),
        F.coalesce(F.sum("rating"), F.lit(0.0)).alias("rating_sum"),
        F.max("ts").alias("max_ts"),
    )


def ingest_rating_lines(
    lines: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append valid rows to ``delivered_ratings``, rejects to ``rejected_ratings``, and counts to ``batch_accounts``."""
    parsed = parse_rating_lines(lines)
    store.table("batch_accounts").start_with(
        lambda: _count_lines_by_file(create_empty_batch(parsed))
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        store.table("delivered_ratings").append(get_accepted_rows(batch), label)
        store.table("rejected_ratings").append(get_rejected_lines(batch), label)
        store.table("batch_accounts").append(_count_lines_by_file(batch), label)

    return for_each_batch(parsed, store, "ingest", write_batch, trigger_interval)


def get_file_ingest_stats(store: Store) -> DataFrame:
    """Return per-file ingestion statistics, aggregated across all micro-batches."""
    batch_stats = store.table("batch_accounts").read()
    totals = [
        F.sum(name).alias(name)
        for name in ("n_lines", "n_skipped", "n_ok", "n_rejected", "rating_sum")
    ]
    return batch_stats.groupBy("file_name").agg(
        *totals, F.max("max_ts").alias("max_ts")
    )
