"""Sentinel replacement and filling missing values by type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.settings import FILL_DATE, FILL_FLOAT, FILL_INT, FILL_TEXT, UNKNOWN


def replace_sentinel(df: DataFrame, old: str = UNKNOWN, new: str = FILL_TEXT, cols: list[str] | None = None) -> DataFrame:
    """Replace whole text cells equal to `old` by `new`."""
    targets = set(cols) if cols is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)
    }
    return df.select(
        *[
            F.when(F.col(c) == F.lit(old), F.lit(new)).otherwise(F.col(c)).alias(c) if c in targets else F.col(c)
            for c in df.columns
        ]
    )


def fill_by_type(
    df: DataFrame,
    text: str = FILL_TEXT,
    floating: float = FILL_FLOAT,
    integer: int = FILL_INT,
    date: str = FILL_DATE,
) -> DataFrame:
    """Fill NULLs by column type: text, float, integer and date fill values."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        t = f.dataType
        if isinstance(t, T.StringType):
            out.append(F.coalesce(c, F.lit(text)).alias(f.name))
        elif isinstance(t, (T.DoubleType, T.FloatType)):
            out.append(F.coalesce(F.when(~F.isnan(c), c), F.lit(floating).cast(t)).alias(f.name))
        elif isinstance(t, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            out.append(F.coalesce(c, F.lit(integer).cast(t)).alias(f.name))
        elif isinstance(t, T.DateType):
            out.append(F.coalesce(c, F.lit(date).cast("date")).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)
