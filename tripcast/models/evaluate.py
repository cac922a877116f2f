"""Holdout metrics of ranked predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(df: DataFrame, label: str, prediction: str) -> float:
    """Share of rows whose prediction equals the label."""
    return df.select(F.avg((F.col(label) == F.col(prediction)).cast("double"))).first()[0]


def ranking_metrics(ranked: DataFrame, truth: DataFrame, id_col: str = "id", label: str = "country") -> DataFrame:
    """One row: n, top-1 accuracy, hit rate in the list and mean NDCG with one relevant label.

    ranked: (id, rank, country); truth: (id, country).  An id whose label is
    not ranked scores 0.
    """
    t = truth.select(id_col, F.col(label).alias("_truth"))
    hits = ranked.join(t, id_col).where(F.col(label) == F.col("_truth")).select(id_col, "rank")
    j = t.join(hits, id_col, "left")
    return j.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(F.when(F.col("rank") == 1, 1.0).otherwise(0.0)).alias("accuracy"),
        F.avg(F.when(F.col("rank").isNotNull(), 1.0).otherwise(0.0)).alias("hit_rate"),
        F.avg(F.coalesce(F.lit(1.0) / F.log2(F.lit(1.0) + F.col("rank")), F.lit(0.0))).alias("ndcg"),
    )
