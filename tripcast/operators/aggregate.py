"""Grouped aggregates of the session log and table profiles.

Aggregates are returned as lists of `Column`s so that callers can put all of
them into one `agg` and scan the log once.  Every aggregate here is partial
(map-side combined) in Spark, so a key holding a large share of the rows is
reduced inside each task before the shuffle.  The exact median keeps a
value -> count map per group, whose size is bounded by the group's distinct
values, not by its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.operators.order import exact_median
from tripcast.settings import MAX_DRIVER_ROWS, bounded_collect

# Pause rules on gaps between actions (seconds): name, comparison, bound.
PAUSE_RULES = [
    ("day_pauses", ">", 86400),
    ("long_pauses", ">", 300000),
    ("short_pauses", "<", 3600),
]


def unpivot_values(df: DataFrame, key: list[str], cols: list[str], name: str = "source_column",
                   value: str = "value", extra: list[str] = ()) -> DataFrame:
    """Long form: one row per input row and listed column, with the column's name."""
    entries = F.array(
        *[F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value)) for c in cols]
    )
    return df.select(*key, *extra, F.inline(entries))


def group_stats(value: str = "secs_elapsed", ddof: int = 1, prefix: str = "secs_") -> list[Column]:
    """Sum (0 when all NULL), mean, min, max, exact median, std and variance."""
    v = F.col(value)
    if ddof == 1:
        std, var = F.stddev_samp(v), F.var_samp(v)
    else:
        std, var = F.stddev_pop(v), F.var_pop(v)
    return [
        F.coalesce(F.sum(v), F.lit(0.0)).alias(prefix + "sum"),
        F.avg(v).alias(prefix + "mean"),
        F.min(v).alias(prefix + "min"),
        F.max(v).alias(prefix + "max"),
        F.median(v).alias(prefix + "median"),
        std.alias(prefix + "std"),
        var.alias(prefix + "var"),
    ]


def group_threshold_counts(value: str = "secs_elapsed", rules=PAUSE_RULES) -> list[Column]:
    """Counts of values beyond strict bounds; NULLs count in none."""
    v = F.col(value)
    ops = {">": lambda b: v > b, "<": lambda b: v < b, ">=": lambda b: v >= b, "<=": lambda b: v <= b}
    return [F.count_if(ops[op](F.lit(b))).cast("bigint").alias(name) for name, op, b in rules]


def group_count_nonzero(value: str = "secs_elapsed", count_nulls: bool = True, name: str = "session_length") -> Column:
    """Rows whose value is not 0; NULL rows count unless `count_nulls` is False."""
    v = F.col(value)
    cond = ~v.eqNullSafe(F.lit(0)) if count_nulls else (v != F.lit(0))
    return F.count_if(cond).cast("bigint").alias(name)


def group_top_value(col: str, how: str = "max", name: str | None = None) -> Column:
    """One value per group: the greatest in code-point order, or the most frequent.

    For `how="mode"` a tie goes to the smallest value.
    """
    name = name or f"{how}_{col}"
    if how == "max":
        return F.max(col).alias(name)
    if how == "mode":
        return F.mode(F.col(col), True).alias(name)
    raise ValueError(how)


def pivot_count(df: DataFrame, key: str, col: str, values: list[str], prefix: str | None = None) -> DataFrame:
    """Rows per key and value, one column per listed value; an absent pair is NULL."""
    prefix = prefix if prefix is not None else f"{col}="
    aggs = [F.sum(F.when(F.col(col) == F.lit(v), F.lit(1))).cast("bigint").alias(prefix + v) for v in values]
    return df.groupBy(key).agg(*aggs)


def pivot_sum(df: DataFrame, key: str, col: str, value: str, values: list[str], prefix: str | None = None) -> DataFrame:
    """Sum of `value` per key and listed value of `col`.

    An absent pair is NULL; a pair whose values are all NULL is 0.
    """
    prefix = prefix if prefix is not None else f"{col}="
    aggs = [
        F.when(F.count_if(F.col(col) == F.lit(v)) > 0, F.coalesce(F.sum(F.when(F.col(col) == F.lit(v), F.col(value))), F.lit(0.0))).alias(prefix + v)
        for v in values
    ]
    return df.groupBy(key).agg(*aggs)


def describe_numeric(df: DataFrame, col: str) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max as one row."""
    from tripcast.operators.order import exact_quantiles

    spark = df.sparkSession
    base = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    n, mean, std, lo, hi = base.agg(
        F.count(F.lit(1)), F.avg("v"), F.stddev_samp("v"), F.min("v"), F.max("v")
    ).first()
    q = exact_quantiles(base, "v", [0.25, 0.5, 0.75]) if n else [None, None, None]
    schema = "n bigint, mean double, std double, min double, p25 double, p50 double, p75 double, max double"
    return spark.createDataFrame([(int(n), mean, std, lo, q[0], q[1], q[2], hi)], schema)


def profile_table(df: DataFrame, numeric_median: bool = True) -> DataFrame:
    """One row per column: type, missing and distinct counts, numeric and text range.

    Missing and distinct counts come from one grouped pass over the long form
    (column, value); numeric means and ranges from one wide aggregate; exact
    medians from order statistics, never from a single task.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    numeric = [f.name for f in fields if isinstance(f.dataType, (T.LongType, T.IntegerType, T.DoubleType, T.FloatType))]
    text = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    type_names = {f.name: f.dataType.simpleString() for f in fields}

    long = unpivot_values(df, [], [f.name for f in fields], "column_name", "value")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")).groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_missing"),
        F.count("value").cast("bigint").alias("n_distinct"),
    )
    wide_aggs = []
    for c in numeric:
        v = F.col(c).cast("double")
        wide_aggs += [F.avg(v).alias(f"{c}__mean"), F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    for c in text:
        wide_aggs += [F.min(c).alias(f"{c}__tmin"), F.max(c).alias(f"{c}__tmax")]
    wide = df.agg(*wide_aggs).first().asDict() if wide_aggs else {}
    medians = {c: (exact_median(df, c) if numeric_median else None) for c in numeric}
    rows = []
    for f in fields:
        c = f.name
        if c in numeric:
            rows.append((c, type_names[c], wide[f"{c}__mean"], medians[c], wide[f"{c}__min"], wide[f"{c}__max"], None, None))
        elif c in text:
            rows.append((c, type_names[c], None, None, None, None, wide[f"{c}__tmin"], wide[f"{c}__tmax"]))
        else:
            rows.append((c, type_names[c], None, None, None, None, None, None))
    stats = spark.createDataFrame(
        rows,
        "column_name string, data_type string, mean double, median double, num_min double, num_max double, text_min string, text_max string",
    )
    out = stats.join(counts, "column_name", "left")
    return out.select(
        "column_name", "data_type",
        F.coalesce("n_missing", F.lit(0)).cast("bigint").alias("n_missing"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        "mean", "median", "num_min", "num_max", "text_min", "text_max",
    )


def distinct_values(df: DataFrame, cols: list[str], order_col: str, keep_null: bool = False) -> DataFrame:
    """Each column's distinct values with the first `order_col` holding them and their count."""
    long = unpivot_values(df, [], cols, "column_name", "value", extra=[order_col])
    if not keep_null:
        long = long.where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(
        F.min(order_col).alias("first_" + order_col), F.count(F.lit(1)).cast("bigint").alias("n")
    )


def vocabulary(df: DataFrame, col: str, limit: int = MAX_DRIVER_ROWS) -> list:
    """Sorted distinct non-NULL values of a column, collected with a size limit."""
    rows = bounded_collect(df.select(col).where(F.col(col).isNotNull()).distinct(), limit, f"vocabulary of {col}")
    return sorted(r[0] for r in rows)


__all__ = [
    "PAUSE_RULES",
    "describe_numeric",
    "distinct_values",
    "group_count_nonzero",
    "group_stats",
    "group_threshold_counts",
    "group_top_value",
    "pivot_count",
    "pivot_sum",
    "profile_table",
    "unpivot_values",
    "vocabulary",
]
