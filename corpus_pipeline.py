"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage is written to the session's shared checkpoint directory and read back by the next, so losing
an executor never recomputes an earlier stage. With ``--stages``, completed stages persist after the
application exits, and an interrupted run resumes from the last completed stage.

Every stage accepts nulls in any column, duplicate rows and texts of any length; its docstring describes
how they are handled. Empty input produces empty output. Extra columns pass through regardless of their
names, except that the last stage overwrites ``size``, ``text_crc32``, ``shard`` and ``slot``.

    spark-submit --conf spark.checkpoint.dir=... corpus_pipeline.py DATA_DIR OUTPUT [--stages FOLDER]
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm.decontamination import drop_contaminated
from reelkin.llm.mixing import mix
from reelkin.llm.quality import filter_by_quality
from reelkin.llm.queries import read_table
from reelkin.llm.sharding import ShardSettings, shard_documents
from reelkin.llm.simhash import drop_near_duplicates
from reelkin.runtime.files import escape_glob, resolve_hadoop_path
from reelkin.runtime.scratch import new_folder, scratch_scope
from reelkin.runtime.session import build_session
from reelkin.sources.store import Store


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), repetitive or outliers within their group."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove duplicate rows and exact or near-duplicate texts, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``data_dir``. Texts with no words are kept."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, including the null source. Upsampled rows keep their ids."""
    return mix(
        docs.select("doc_id", "text", "source", F.struct("*").alias("document"))
    ).select("document.*")


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a unique slot in one of at least 16 shards of up to 1 GiB each."""
    return shard_documents(docs, ShardSettings(min_shards=16))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``. Return the input columns plus each row's shard and slot."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        stage_dir = new_folder(spark)
        with scratch_scope(spark):
            stage(spark, docs, data_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(escape_glob(stage_dir))
    return docs


def write_shards(
    spark: SparkSession, data_dir: str, output: str, stages: str | None = None
) -> dict[str, int]:
    """Write the pipeline result to the new directory ``output``, partitioned by shard. Return row counts per stage.

    Scratch tables are cleaned up. If ``stages`` is set, every stage but the last is checkpointed in that
    directory and existing checkpoints are reused, so different input documents need a different directory.
    """
    fs, path = resolve_hadoop_path(spark, output)
    if fs.exists(path):
        raise FileExistsError(f"the shards need a new folder, but {output} exists")
    *upstream_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, data_dir, "documents")
    counts = {"documents": docs.count()}
    with scratch_scope(spark):
        store = Store(spark, stages or new_folder(spark))
        for name, stage in upstream_stages:
            with scratch_scope(spark):
                docs = store.table(name).start_with(
                    partial(stage, spark, docs, data_dir)
                )
            counts[name] = docs.count()
        shards = last_stage(spark, docs, data_dir)
        shards.write.partitionBy("shard").parquet(output)
    return {
        **counts,
        last_name: spark.read.schema(shards.schema)
        .parquet(escape_glob(output))
        .count(),
    }


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a folder for the shards, which must not exist yet"
    )
    parser.add_argument(
        "--stages",
        help="a folder that keeps the finished stages, so that a stopped run can resume",
    )
    arguments = parser.parse_args()
    session = build_session("corpus-pipeline")
    for step, n_rows in write_shards(
        session, arguments.data_dir, arguments.output, arguments.stages
    ).items():
        print(f"{step:<28}{n_rows:>16,} rows")
