"""Stacking the two user tables and recovering them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_train_test(train: DataFrame, test: DataFrame, flag: str = "is_train") -> DataFrame:
    """Stack both tables by column name, keeping duplicates, with a train flag.

    Columns only one side has (the label) are NULL on the other.
    """
    return train.withColumn(flag, F.lit(True)).unionByName(
        test.withColumn(flag, F.lit(False)), allowMissingColumns=True
    )


def split_train_test(df: DataFrame, flag: str = "is_train") -> tuple[DataFrame, DataFrame]:
    """The training and test rows of a stacked table."""
    return df.where(F.col(flag)), df.where(~F.col(flag))
