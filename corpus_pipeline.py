"""From raw documents to training shards.

`run` applies the stages in order.  Each stage takes the documents that the one
before it has kept, and its result is written to the shared folder and read again,
so a lost executor never sets the pipeline back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcast.llm import decontaminate, mixing, near_dedup, quality, sharding
from tripcast.settings import ensure_checkpoint_dir, scratch_path


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules or the isolation forest reject."""
    ensure_checkpoint_dir(spark)
    stats = quality.with_statistics(docs).checkpoint()
    return quality.keep_good(docs, quality.fit_quality_model(stats, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source as often as its weight asks for, in training order; a document can occur twice."""
    return mixing.mix(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard and slot of each document, in the order in which the table is stored."""
    order = max(docs.columns, key=len) + "_order"  # longer than any column there is
    return sharding.shard_documents(sharding.with_stored_order(docs, order), order=order)


STAGES = [
    ("quality rules", keep_quality),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table of `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
