"""DataFrame operators on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tripcast.operators.aggregate import describe_numeric, distinct_values, pivot_count, pivot_sum
from tripcast.operators.fill import fill_by_type, replace_sentinel
from tripcast.operators import transforms as X


def test_pivots_keep_absent_pairs_null(spark):
    df = spark.createDataFrame([("u", "a", 1.0), ("u", "a", None), ("v", "b", None)], "k string, c string, s double")
    pc = {r["k"]: r for r in pivot_count(df, "k", "c", ["a", "b"]).collect()}
    assert pc["u"]["c=a"] == 2 and pc["u"]["c=b"] is None and pc["v"]["c=b"] == 1
    ps = {r["k"]: r for r in pivot_sum(df, "k", "c", "s", ["a", "b"]).collect()}
    assert ps["u"]["c=a"] == 1.0 and ps["u"]["c=b"] is None and ps["v"]["c=b"] == 0.0


def test_fill_and_replace(spark):
    df = spark.createDataFrame([("-unknown-", None, None, None)], "s string, x double, n long, d date")
    out = fill_by_type(replace_sentinel(df)).first()
    assert tuple(out) == ("-NONE-", -1.0, -1, dt.date(1970, 1, 1))


def test_distinct_values_and_ordinal_encoders(spark):
    df = spark.createDataFrame([(3, "b", "x"), (1, "a", "b"), (2, "b", None), (4, "c", "a")], "rid long, p string, q string")
    dv = {(r.column_name, r.value): (r.first_rid, r.n) for r in distinct_values(df, ["p", "q"], "rid").collect()}
    assert dv[("p", "b")] == (2, 2) and ("q", None) not in dv
    enc = {r.rid: (r.p, r.q) for r in X.ordinal_encode(df, ["p", "q"], "rid").collect()}
    assert enc == {1: (1, 1), 2: (2, None), 3: (2, 2), 4: (3, 3)}
    shared, codes = X.ordinal_encode_shared(df, ["p", "q"], ["rid"])
    c = {r.value: r.code for r in codes.collect()}
    assert c == {"a": 1, "b": 2, "c": 3, "x": 4}
    again, codes2 = X.ordinal_encode_shared(spark.createDataFrame([(9, "new", "a")], "rid long, p string, q string"), ["p", "q"], ["rid"], codes)
    assert {r.value: r.code for r in codes2.collect()}["new"] == 5


def test_binarize_and_dates(spark):
    df = spark.createDataFrame([(10.0, True), (20.0, True), (30.0, True), (None, True), (100.0, False)], "age double, is_train boolean")
    flags = [r.age for r in X.binarize_at_mean(df, ["age"], fit_rows="is_train").collect()]
    assert flags == [0, 1, 1, 0, 1]
    d = spark.createDataFrame([("2014-01-05", 20140105043255), ("2013-02-30", 20140104000000)], "d string, t long")
    out = X.day_lag(X.parse_numeric_timestamp(X.parse_date(d, "d"), "t"), "d", "t").collect()
    assert out[0].time_lag == -1 and out[1].time_lag is None
    assert X.date_to_epoch(X.parse_date(d, "d")).first().d == 1388880000.0


def test_one_hot_strings_aligns_both_sides(spark):
    train = spark.createDataFrame([("u1", "en", 3), ("u2", "fr", 0)], "id string, lang string, flow long")
    test = spark.createDataFrame([("u3", "de", 1)], "id string, lang string, flow long")
    a, b = X.one_hot_strings(train, test, ["lang", "flow"], ["id"])
    assert a.columns == b.columns and "lang_de" in a.columns and "flow" in a.columns
    assert b.first()["lang_en"] == 0 and b.first()["lang_de"] == 1


def test_describe_numeric(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]], "v double")
    r = describe_numeric(df, "v").first()
    assert (r.n, r.mean, r.min, r.p25, r.p50, r.p75, r.max) == (4, 2.5, 1.0, 1.75, 2.5, 3.25, 4.0)
