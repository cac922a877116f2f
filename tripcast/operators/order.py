"""Order-dependent operators without a global sort or an unpartitioned window.

Spark tables have no row order, so every operator here takes an explicit order
column.  Exact positions, order statistics and splits are computed from range
buckets and small per-bucket counts.  Only bucket boundaries, bucket counts and
at most `limit` distinct values ever reach the Spark driver, and no single task
has to hold more than one bucket.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.settings import MAX_DRIVER_ROWS, bounded_collect

ROWS_PER_BUCKET = 1_000_000
QUANTILE_ACCURACY = 10_000


def _value_at(grouped_rows, rel: int):
    """Walk sorted (value, count) pairs to the value holding 0-based position rel."""
    seen = 0
    for v, c in grouped_rows:
        if seen + c > rel:
            return v, seen
        seen += c
    raise ValueError("position beyond the end of the column")


def kth_values(df: DataFrame, col: str, ks, limit: int = MAX_DRIVER_ROWS // 2) -> dict:
    """Exact order statistics of a numeric column, NULLs skipped.

    Returns {k: value at 0-based position k of the ascending column}.  Each k is
    found by narrowing a value range with approximate quantiles and exact
    counts until the range holds at most `limit` distinct values, which are
    then counted exactly.  Ties are fine: equal values collapse in the count.
    """
    out = {}
    pending = sorted(set(int(k) for k in ks))
    if not pending:
        return out
    base = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _kth_search(base, pending, limit, out)
    finally:
        base.unpersist()


def _kth_search(base: DataFrame, pending: list, limit: int, out: dict) -> dict:
    n_all, d_all = base.agg(F.count(F.lit(1)), F.approx_count_distinct("v")).first()
    if pending[-1] >= n_all or pending[0] < 0:
        raise ValueError(f"positions {pending} outside a column of {n_all} values")
    if d_all <= limit:
        rows = bounded_collect(base.groupBy("v").count().orderBy("v"), 2 * limit, "value counts")
        pairs = [(r[0], r[1]) for r in rows]
        for k in pending:
            out[k] = _value_at(pairs, k)[0]
        return out
    for k in pending:
        lo, hi, below, n = None, None, 0, n_all
        pad = 2.0
        while True:
            sub = base
            if lo is not None:
                sub = sub.where((F.col("v") >= F.lit(lo)) & (F.col("v") <= F.lit(hi)))
                n, d = sub.agg(F.count(F.lit(1)), F.approx_count_distinct("v")).first()
                if d <= limit:
                    rows = bounded_collect(sub.groupBy("v").count().orderBy("v"), 2 * limit, "value counts")
                    out[k] = _value_at([(r[0], r[1]) for r in rows], k - below)[0]
                    break
            rel = k - below
            slack = max(pad * n / QUANTILE_ACCURACY, 1.0)
            qs = [max(0.0, (rel - slack) / n), min(1.0, (rel + slack) / n)]
            a, b = sub.agg(F.percentile_approx("v", qs, QUANTILE_ACCURACY)).first()[0]
            c_lt, c_le = sub.agg(
                F.count_if(F.col("v") < F.lit(a)), F.count_if(F.col("v") <= F.lit(b))
            ).first()
            if c_lt <= rel < c_le:
                below += c_lt
                lo, hi = a, b
                pad = 2.0
            else:
                pad *= 4.0
    return out


def exact_quantiles(df: DataFrame, col: str, qs, interpolate: bool = True) -> list:
    """Exact quantiles with linear interpolation at position q * (n - 1)."""
    n = df.where(F.col(col).isNotNull()).count()
    if n == 0:
        return [None for _ in qs]
    wanted = {}
    for q in qs:
        pos = q * (n - 1)
        wanted[q] = (math.floor(pos), math.ceil(pos), pos - math.floor(pos))
    ks = {k for lo, hi, _ in wanted.values() for k in (lo, hi)}
    vals = kth_values(df, col, ks)
    res = []
    for q in qs:
        lo, hi, frac = wanted[q]
        a, b = float(vals[lo]), float(vals[hi])
        res.append(a + (b - a) * frac if interpolate else a)
    return res


def exact_median(df: DataFrame, col: str):
    """Median; the mean of the two middle values for an even count."""
    return exact_quantiles(df, col, [0.5])[0]


def _bucket_bounds(df: DataFrame, key: str, n: int, rows_per_bucket: int) -> list:
    nb = max(1, min(10_000, math.ceil(n / rows_per_bucket)))
    if nb == 1:
        return []
    qs = [i / nb for i in range(1, nb)]
    bounds = df.agg(F.percentile_approx(F.col(key).cast("double"), qs, QUANTILE_ACCURACY)).first()[0]
    return sorted(set(float(b) for b in bounds))


def with_range_bucket(df: DataFrame, key: str, bounds: list, out: str = "_bucket") -> DataFrame:
    """Add a bucket index that grows with `key` (binary search on the bounds)."""
    if not bounds:
        return df.withColumn(out, F.lit(0).cast("int"))
    splits = [-float("inf")] + bounds + [float("inf")]
    tmp = "_bucket_key"
    b = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep")
    res = b.transform(df.withColumn(tmp, F.col(key).cast("double")))
    return res.withColumn(out, F.col(out).cast("int")).drop(tmp)


def with_position(
    df: DataFrame,
    order_cols: list[str],
    position_col: str = "position",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> tuple[DataFrame, int]:
    """Exact 0-based position of each row in `order_cols` order.

    The first order column should be (nearly) unique, as row ids are: rows are
    range-bucketed on it, numbered inside each bucket and shifted by the
    counts of the earlier buckets.  Returns the table and its row count.
    """
    key = order_cols[0]
    n = df.count()
    bounds = _bucket_bounds(df, key, n, rows_per_bucket)
    b = with_range_bucket(df, key, bounds)
    counts = bounded_collect(b.groupBy("_bucket").count(), 20_000, "bucket counts")
    offsets, run = {}, 0
    for r in sorted(counts, key=lambda r: r[0]):
        offsets[r[0]] = run
        run += r[1]
    offset_map = F.create_map(*[x for kv in offsets.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    w = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    res = b.withColumn(
        position_col,
        (F.element_at(offset_map, F.col("_bucket")) + F.row_number().over(w) - F.lit(1)).cast("bigint"),
    ).drop("_bucket")
    return res, n


def split_ordered(df: DataFrame, order_cols: list[str], fraction: float = 0.5, flag: str = "is_train") -> DataFrame:
    """Flag the first floor(fraction * n) rows in `order_cols` order.

    Finds the exact first row of the second part with order statistics on
    the order columns in turn, then flags rows by comparison with it, so a key
    that holds a large share of all rows never lands in one task.  NULLs sort
    first in every order column after the first.
    """
    # The search runs several small jobs; they read a persisted projection of
    # the order columns only (a few longs per row), never the full rows.
    keys = df.select(*order_cols).persist(StorageLevel.MEMORY_AND_DISK)
    n = keys.count()
    m = math.floor(fraction * n)
    if m <= 0:
        keys.unpersist()
        return df.withColumn(flag, F.lit(False))
    if m >= n:
        keys.unpersist()
        return df.withColumn(flag, F.lit(True))
    cond_before = F.lit(False)
    cond_tie = F.lit(True)
    sub = keys
    rel = m
    for i, c in enumerate(order_cols):
        if i > 0:
            n_null = sub.where(F.col(c).isNull()).count()
            if rel < n_null:
                # The boundary lies among NULLs of this column; they cannot be ordered further.
                cond_tie = cond_tie & F.col(c).isNull()
                break
            cond_before = cond_before | (cond_tie & F.col(c).isNull())
            cond_tie = cond_tie & F.col(c).isNotNull()
            rel -= n_null
            sub = sub.where(F.col(c).isNotNull())
        v = kth_values(sub, c, [rel])[rel]
        below = sub.where(F.col(c) < F.lit(v)).count()
        cond_before = cond_before | (cond_tie & (F.col(c) < F.lit(v)))
        cond_tie = cond_tie & (F.col(c) == F.lit(v))
        rel -= below
        sub = sub.where(F.col(c) == F.lit(v))
        if rel == 0:
            break
    keys.unpersist()
    return df.withColumn(flag, F.coalesce(cond_before, F.lit(False)))


def with_previous_row(
    df: DataFrame,
    order_col: str,
    cols: list[str],
    prefix: str = "prev_",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Attach the columns of the row with the next smaller `order_col`.

    `order_col` must be unique.  Rows are range-bucketed; inside a bucket the
    previous row comes from `lag`, and the first row of a bucket gets the last
    row of the nearest earlier non-empty bucket through a join with a table of
    at most one row per bucket.
    """
    n = df.count()
    bounds = _bucket_bounds(df, order_col, n, rows_per_bucket)
    b = with_range_bucket(df, order_col, bounds)
    packed = F.struct(*[F.col(c) for c in cols + [order_col]])
    w = Window.partitionBy("_bucket").orderBy(order_col)
    x = b.withColumn("_prev", F.lag(packed).over(w))
    last = b.groupBy("_bucket").agg(F.max_by(packed, F.col(order_col)).alias("_last"))
    shifted = last.select(
        F.lead("_bucket").over(Window.orderBy("_bucket")).alias("_next_bucket"), "_last"
    ).where(F.col("_next_bucket").isNotNull())
    # One row per bucket, so the join adds no rows and the buckets are sorted once.
    joined = x.join(F.broadcast(shifted), (x["_bucket"] == shifted["_next_bucket"]) & x["_prev"].isNull(), "left")
    allrows = joined.withColumn("_prev", F.coalesce("_prev", "_last"))
    return allrows.select(
        *[F.col(c) for c in df.columns],
        *[F.col("_prev")[c].alias(prefix + c) for c in cols + [order_col]],
    )


def repeats_of_previous_row(df: DataFrame, order_col: str, cols: list[str], rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """`order_col` and previous_`order_col` of the rows equal in `cols` to the row before them; NULLs count as equal.

    Rows are compared by an MD5 digest of all their values, so that only 16 bytes of each are sorted, however long its texts.
    """
    kinds = dict(df.dtypes)
    # Adding 0 makes -0.0 and 0.0 one value, as they are in a comparison.
    values = [(F.col(c) + F.lit(0.0) if kinds[c] in ("double", "float") else F.col(c)).alias(c) for c in cols]
    line = F.unhex(F.md5(F.to_json(F.struct(*values), {"ignoreNullFields": "false"})))
    x = with_previous_row(df.select(order_col, line.alias("_line")), order_col, ["_line"], rows_per_bucket=rows_per_bucket)
    return x.where(F.col("_line") == F.col("prev__line")).select(order_col, F.col(f"prev_{order_col}").alias(f"previous_{order_col}"))
