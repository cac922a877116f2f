"""DataFrame -> DataFrame forms of the cleaning, date and encoding steps.

Each function replaces or adds columns and returns the table, so steps chain
with `DataFrame.transform`.  They are thin over the column expressions in
`tripcast.functions`, which stay JVM-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast import functions as X
from tripcast.operators.columns import align_columns
from tripcast.operators.encode import collect_vocabulary, fit_one_hot_vocabulary, one_hot, ordinal_codes, shared_codes
from tripcast.settings import UNKNOWN, broadcast_if_small


def _replace(df: DataFrame, col: str, expr) -> DataFrame:
    return df.withColumn(col, expr)


def repair_birth_year(df: DataFrame, col: str = "age", above: float = 500, year: float = 2015) -> DataFrame:
    """A value over `above` is read as a birth year and becomes `year - value`."""
    return _replace(df, col, X.repair_birth_year(col, above, year))


def null_outside_range(df: DataFrame, col: str = "age", lo: float = 18, hi: float = 100) -> DataFrame:
    """Values outside [lo, hi] become NULL."""
    return _replace(df, col, X.null_outside_range(col, lo, hi))


def strip_substring(df: DataFrame, col: str, token: str = UNKNOWN) -> DataFrame:
    """Delete every occurrence of `token` in `col` ('-unknown-' becomes '')."""
    return _replace(df, col, X.blank_substring(col, token))


def parse_date(df: DataFrame, col: str, fmt: str = "yyyy-MM-dd", lenient: bool = True) -> DataFrame:
    """Date text to DateType.  Lenient mode gives NULL for bad text; strict mode raises."""
    expr = X.parse_iso_date(col, fmt) if lenient else F.to_date(F.col(col), fmt)
    return _replace(df, col, expr)


def parse_numeric_timestamp(df: DataFrame, col: str, mode: str = "compact", out: str | None = None) -> DataFrame:
    """A numeric column as a zoneless timestamp.

    mode "compact" reads the digits yyyyMMddHHmmss; mode "epoch_ns" reads the
    number as nanoseconds since 1970 (cut to microseconds).
    """
    if mode == "compact":
        expr = X.compact_timestamp(col)
    elif mode == "epoch_ns":
        expr = X.first_active_as_nanoseconds(col)
    else:
        raise ValueError(mode)
    return df.withColumn(out or col, expr)


def weekday_index(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Weekday as text, '0' for Sunday to '6'."""
    return df.withColumn(out or f"weekday_{col}", X.weekday_text(col))


def date_parts(df: DataFrame, col: str, suffix: str) -> DataFrame:
    """Add weekday text, day of month, month and year of `col`."""
    return df.select("*", *X.date_parts(col, suffix))


def day_lag(df: DataFrame, end: str, start: str, out: str = "time_lag") -> DataFrame:
    """Whole days in end (a date, at midnight) minus start (a timestamp), rounded down."""
    return df.withColumn(out, X.day_lag(end, start))


def date_to_epoch(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Every (or each listed) date column as Unix seconds at UTC midnight, as double."""
    targets = cols if cols is not None else [f.name for f in df.schema.fields if isinstance(f.dataType, T.DateType)]
    return df.select(*[X.date_epoch_seconds(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def binarize_at_mean(df: DataFrame, cols: list[str], by: str | None = None, fit_rows: str | None = None) -> DataFrame:
    """1 where a value is at least its column mean, else 0 (NULL gives 0).

    Means skip NULLs.  With `fit_rows` (a boolean column) means come from those
    rows only; with `by`, from each group of `by` separately.
    """
    src = df.where(F.col(fit_rows)) if fit_rows else df
    if by is None:
        means = src.agg(*[F.avg(c).alias(c) for c in cols]).first().asDict()
        return df.select(*[X.at_or_above(c, F.lit(means[c]).cast("double")).alias(c) if c in cols else F.col(c) for c in df.columns])
    m = src.groupBy(by).agg(*[F.avg(c).alias(f"_mean_{c}") for c in cols])
    j = df.join(broadcast_if_small(m), by, "left")
    return j.select(*[X.at_or_above(c, F.col(f"_mean_{c}")).alias(c) if c in cols else F.col(c) for c in df.columns])


def binarize_date(df: DataFrame, col: str, fit_rows: str | None = None) -> DataFrame:
    """Date text -> epoch seconds (UTC) -> flag for on or after the mean."""
    x = df.withColumn(col, X.date_epoch_seconds(X.parse_iso_date(col)))
    return binarize_at_mean(x, [col], fit_rows=fit_rows)


def one_hot_strings(train: DataFrame, test: DataFrame, cols: list[str], keep: list[str], numeric: str = "keep") -> tuple[DataFrame, DataFrame]:
    """One-hot encode the listed text columns of each table with its own vocabulary, then align.

    Listed numeric columns are kept as they are (`numeric="keep"`) or dropped
    (`numeric="drop"`); flags missing on one side are added there as 0.
    """
    text = [c for c in cols if isinstance(train.schema[c].dataType, T.StringType)]
    extra = [c for c in cols if c not in text] if numeric == "keep" else []
    own = [{(r[0], r[1]) for r in collect_vocabulary(fit_one_hot_vocabulary(df, text))} for df in (train, test)]
    # Names are given over both tables, so that a value has the same one in each.
    both = collect_vocabulary(fit_one_hot_vocabulary(train.select(*text).unionByName(test.select(*text)), text))
    encoded = [one_hot(df, [r for r in both if (r[0], r[1]) in seen], keep + extra) for df, seen in zip((train, test), own)]
    return align_columns(*encoded, fill=0)


def ordinal_encode(df: DataFrame, cols: list[str], order_col: str) -> DataFrame:
    """Replace each text column by codes 1, 2, ... in order of first appearance (per column)."""
    codes = ordinal_codes(df, cols, order_col)
    out = df
    for c in cols:
        m = codes.where(F.col("column_name") == F.lit(c)).select(F.col("value").alias(c), F.col("code").alias(f"_code_{c}"))
        out = out.join(broadcast_if_small(m), c, "left").withColumn(c, F.col(f"_code_{c}")).drop(f"_code_{c}")
    return out.select(*df.columns)


def ordinal_encode_shared(df: DataFrame, cols: list[str], order_cols: list[str], dictionary: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """One dictionary for all listed text columns, by first visit (columns left to right).

    A `dictionary` (value, code) passed in is extended: known values keep
    their codes, new ones continue after its largest code.
    """
    from tripcast.operators.aggregate import unpivot_values

    pos = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    long = unpivot_values(df, [], cols, "column_name", "value", extra=order_cols).where(F.col("value").isNotNull())
    first = long.groupBy("column_name", "value").agg(F.min(F.struct(*order_cols)).alias("first"))
    seen = first.select(F.element_at(pos, F.col("column_name")).alias("column_position"), "value", "first")
    start = 0
    if dictionary is not None:
        start = dictionary.agg(F.max("code")).first()[0] or 0
        seen = seen.join(dictionary.select("value"), "value", "left_anti")
    codes = shared_codes(seen, start)
    if dictionary is not None:
        codes = dictionary.select("value", "code").unionByName(codes)
    out = df
    for c in cols:
        m = codes.select(F.col("value").alias(c), F.col("code").alias(f"_code_{c}"))
        out = out.join(broadcast_if_small(m), c, "left").withColumn(c, F.col(f"_code_{c}")).drop(f"_code_{c}")
    return out.select(*df.columns), codes


def assemble_features(df: DataFrame, id_col: str, label_col: str | None, feature_cols: list[str], out: str = "features") -> DataFrame:
    """(id, label, features vector) from named numeric columns (NULL raises, as in VectorAssembler)."""
    from pyspark.ml.feature import VectorAssembler

    keep = [id_col] + ([label_col] if label_col else [])
    return VectorAssembler(inputCols=feature_cols, outputCol=out).transform(df).select(*keep, out)


def predict_proba(model, df: DataFrame, keep: list[str], out: str = "probs") -> DataFrame:
    """Class probabilities of a fitted Spark classifier as array<double>, class-index order."""
    from tripcast.models.spark_models import probability_arrays

    return probability_arrays(model, df, keep, out)


def predict_label(model, df: DataFrame, keep: list[str], labels: list[str], out: str = "label") -> DataFrame:
    """The best class of each row as its label text."""
    from tripcast.operators.encode import label_decode

    return model.transform(df).select(*keep, label_decode("prediction", labels).alias(out))


def kmeans_columns(df: DataFrame, cols: list[str], k: int = 3, seed: int = 42) -> dict:
    """k-means of the columns (each column one point) from one distributed distance aggregate."""
    from tripcast.models.kmeans import kmeans_from_distances, pair_distances

    dist = {(r["col_a"], r["col_b"]): r["sq_distance"] for r in pair_distances(df, cols).collect()}
    return kmeans_from_distances(cols, dist, k, seed)


__all__ = [
    "assemble_features", "binarize_at_mean", "binarize_date", "date_parts", "date_to_epoch", "day_lag",
    "kmeans_columns", "null_outside_range", "one_hot_strings", "ordinal_encode", "ordinal_encode_shared",
    "parse_date", "parse_numeric_timestamp", "predict_label", "predict_proba", "repair_birth_year",
    "shared_codes", "strip_substring", "weekday_index",
]
