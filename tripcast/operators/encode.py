"""Encoders: one-hot vocabularies, label indices and first-appearance codes.

Vocabularies are fitted as small DataFrames by one distributed aggregation.
They reach the Spark driver only to name wide columns or to list the labels,
and then only within a size limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.operators.aggregate import unpivot_values
from tripcast.operators.columns import named, unique_names
from tripcast.settings import MAX_DRIVER_ROWS, bounded_collect, broadcast_if_small


def fit_one_hot_vocabulary(df: DataFrame, cols: list[str], numeric_cols=(), sep: str = "_") -> DataFrame:
    """(column_name, value, position, flag_name) for every non-NULL value of `cols`.

    Values sort by code point within a column, numerically for `numeric_cols`;
    positions run over the columns in the given order, then value order.
    """
    long = unpivot_values(df, [], cols, "column_name", "value").where(F.col("value").isNotNull()).distinct()
    col_pos = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    numeric = F.array(*[F.lit(c) for c in numeric_cols]) if numeric_cols else F.array().cast("array<string>")
    num_key = F.when(F.array_contains(numeric, F.col("column_name")), F.col("value").cast("double"))
    w = Window.orderBy(F.element_at(col_pos, F.col("column_name")), num_key.asc_nulls_last(), F.col("value"))
    return long.select(
        "column_name",
        "value",
        (F.row_number().over(w) - 1).cast("bigint").alias("position"),
        F.concat(F.col("column_name"), F.lit(sep), F.col("value")).alias("flag_name"),
    )


def collect_vocabulary(vocab: DataFrame, limit: int = MAX_DRIVER_ROWS) -> list[tuple]:
    """(column_name, value, position, flag_name) tuples ordered by position.

    Flag names that differ in case alone are numbered.
    """
    rows = sorted(bounded_collect(vocab, limit, "one-hot vocabulary"), key=lambda r: r["position"])
    names = unique_names([r["flag_name"] for r in rows])
    return [(r["column_name"], r["value"], r["position"], n) for r, n in zip(rows, names)]


def one_hot(df: DataFrame, vocab_rows: list[tuple], keep: list[str]) -> DataFrame:
    """Replace the vocabulary's columns with one named 0/1 flag per value.

    A NULL cell gives 0 in every flag of its column.  Numeric columns are
    compared by their text form.
    """
    return df.select(*[named(k) for k in keep], *value_flags(vocab_rows))


def value_flags(vocab_rows: list[tuple]) -> list[Column]:
    """One 0/1 column per vocabulary value; its metadata names the source column and the value."""
    return [
        F.when(named(c).cast("string") == F.lit(v), F.lit(1)).otherwise(F.lit(0)).cast("int").alias(name, metadata={"column": c, "value": v})
        for c, v, _, name in vocab_rows
    ]


def one_hot_positions(df: DataFrame, key: list[str], cols: list[str], vocab: DataFrame, out: str = "active") -> DataFrame:
    """Sorted vocabulary positions of each row's (column, value) pairs."""
    long = unpivot_values(df, key, cols, "column_name", "value").where(F.col("value").isNotNull())
    v = broadcast_if_small(vocab.select("column_name", "value", "position"))
    joined = long.join(v, ["column_name", "value"], "left")
    return joined.groupBy(*key).agg(F.array_sort(F.collect_list("position")).alias(out))


def label_index(df: DataFrame, label: str = "country_destination", name: str = "country") -> DataFrame:
    """Each distinct label with its index in code-point order and its row count."""
    counts = df.groupBy(F.col(label).alias(name)).agg(F.count(F.lit(1)).cast("bigint").alias("n_train"))
    w = Window.orderBy(name)
    return counts.select(name, (F.row_number().over(w) - 1).cast("bigint").alias("label_index"), "n_train")


def collect_labels(df: DataFrame, label: str = "country_destination", limit: int = 10_000) -> list[str]:
    """Sorted distinct non-NULL labels (the class dictionary), size-limited."""
    rows = bounded_collect(df.select(label).where(F.col(label).isNotNull()).distinct(), limit, "label set")
    return sorted((r[0] for r in rows), key=lambda s: s.encode("utf-8"))


def label_encode(df: DataFrame, col: str, labels: list[str], out: str = "label") -> DataFrame:
    """Map labels to 0..K-1 in the given order (labels outside the list give NULL)."""
    m = F.create_map(*[x for i, l in enumerate(labels) for x in (F.lit(l), F.lit(float(i)))])
    return df.withColumn(out, F.element_at(m, F.col(col)))


def label_decode(col, labels: list[str]):
    """Column expression mapping a class index back to its label."""
    arr = F.array(*[F.lit(l) for l in labels])
    idx = F.col(col) if isinstance(col, str) else col
    return F.element_at(arr, idx.cast("int") + F.lit(1))


def ordinal_codes(df: DataFrame, cols: list[str], order_col: str) -> DataFrame:
    """(column_name, value, code): codes 1, 2, ... per column by first appearance."""
    long = unpivot_values(df, [], cols, "column_name", "value", extra=[order_col]).where(F.col("value").isNotNull())
    first = long.groupBy("column_name", "value").agg(F.min(order_col).alias("_first"))
    w = Window.partitionBy("column_name").orderBy("_first", "value")
    return first.select("column_name", "value", F.row_number().over(w).cast("bigint").alias("code"))


def shared_codes(first_seen: DataFrame, start: int = 0) -> DataFrame:
    """(value, code) from (column_position, value, first) rows: one dictionary for all columns.

    A value's code follows its first visit: columns in position order, and
    within a column by `first` (any orderable type).  Codes start at start + 1.
    """
    per_value = first_seen.groupBy("value").agg(F.min(F.struct("column_position", "first")).alias("_k"))
    w = Window.orderBy("_k")
    return per_value.select("value", (F.row_number().over(w) + F.lit(start)).cast("bigint").alias("code"))


def replace_by_codes(df: DataFrame, cols: list[str], codes: DataFrame) -> DataFrame:
    """`df` with the values of `cols` replaced by their codes as doubles; values without a code give NULL.

    `codes` has value and code, and column_name where each column has codes of
    its own.  Every column is one hash join with that small table, so the cost
    of a row does not grow with the vocabulary.
    """
    table = broadcast_if_small(codes)
    for c in cols:
        own = table.where(F.col("column_name") == F.lit(c)) if "column_name" in codes.columns else table
        own = own.select(F.col("value").alias("_value"), F.col("code").cast("double").alias("_code"))
        df = df.join(own, F.col(c) == F.col("_value"), "left").withColumn(c, F.col("_code")).drop("_value", "_code")
    return df
