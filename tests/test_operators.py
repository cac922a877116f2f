"""Order statistics, ordered splits, positions, previous rows and top-k against brute force."""

from __future__ import annotations

import math
import random

from tripcast.operators.order import exact_quantiles, kth_values, repeats_of_previous_row, split_ordered, with_position, with_previous_row


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # One key holds a third of the rows, as a crawler account would.
        key = 5 if i % 3 == 0 else rnd.randint(0, 60)
        sub = None if rnd.random() < 0.05 else rnd.randint(0, 10_000)
        out.append((i * 3 + 1, key, sub, float(rnd.randint(0, 50))))
    return out


def test_kth_values_match_sorted_list(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "rid long, key long, sub long, v double")
    vals = sorted(r[3] for r in rows)
    ks = [0, 1, 57, 199, 200, len(vals) - 1]
    got = kth_values(df, "v", ks, limit=8)
    assert got == {k: vals[k] for k in ks}


def test_exact_quantiles_interpolate(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "rid long, key long, sub long, v double")
    vals = sorted(r[3] for r in rows)
    n = len(vals)
    for q, got in zip([0.25, 0.5, 0.75], exact_quantiles(df, "v", [0.25, 0.5, 0.75])):
        pos = q * (n - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        assert got == vals[lo] + (vals[hi] - vals[lo]) * (pos - lo)


def test_split_ordered_on_composite_key_with_hot_key_and_nulls(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "rid long, key long, sub long, v double")
    order = sorted(rows, key=lambda r: (r[1], -1 if r[2] is None else r[2], r[0]))
    for frac in (0.5, 0.8, 0.1):
        m = math.floor(frac * len(rows))
        want = {r[0]: i < m for i, r in enumerate(order)}
        got = {r["rid"]: r["is_train"] for r in split_ordered(df, ["key", "sub", "rid"], frac).collect()}
        assert got == want


def test_split_ordered_odd_count(spark):
    df = spark.createDataFrame([(i,) for i in range(5)], "rid long")
    got = sorted((r[0], r[1]) for r in split_ordered(df, ["rid"], 0.5).collect())
    assert [f for _, f in got] == [True, True, False, False, False]


def test_with_position_is_exact(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "rid long, key long, sub long, v double")
    pos, n = with_position(df, ["rid"], rows_per_bucket=37)
    got = {r["rid"]: r["position"] for r in pos.collect()}
    assert n == len(rows)
    assert got == {r[0]: i for i, r in enumerate(sorted(rows))}


def test_with_previous_row_crosses_buckets(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "rid long, key long, sub long, v double")
    out = with_previous_row(df, "rid", ["key", "sub"], rows_per_bucket=29)
    got = {r["rid"]: (r["prev_rid"], r["prev_key"], r["prev_sub"]) for r in out.collect()}
    srt = sorted(rows)
    want = {srt[0][0]: (None, None, None)}
    for a, b in zip(srt, srt[1:]):
        want[b[0]] = (a[0], a[1], a[2])
    assert got == want


def test_repeated_rows_are_found_by_sorting_digests_once(spark):
    rows = [(1, "a", None, 0.0), (2, "a", None, -0.0), (3, None, "a", 0.0), (4, None, "a", 0.0), (5, None, "a", None), (6, None, "a", None), (7, "a", "b", 1.0)]
    df = spark.createDataFrame(rows, "row_id long, action string, kind string, secs double")
    for size in (2, 100):
        found = repeats_of_previous_row(df, "row_id", ["action", "kind", "secs"], rows_per_bucket=size)
        assert sorted(map(tuple, found.collect())) == [(2, 1), (4, 3), (6, 5)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [lag") == 1
