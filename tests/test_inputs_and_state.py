"""CSV imports, quarantined rows, the keyed streaming table, and jobs that compare or apply fitted models."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tripcast.operators.encode import  replace_by_codes
from tripcast.plans import classify, users
from tripcast.plans.features import user_features
from tripcast.settings import scratch_path
from tripcast.sources import loaders
from tripcast.sources.tables import SCHEMAS, read_table, read_test_users, read_train_users
from tripcast.streaming.refresh import UserFeatureRefresh


def test_rows_with_bad_dates_are_quarantined(spark, tiny_dir, tmp_path):
    """Three rows are given dates that do not exist, made up for the test."""
    test = read_test_users(spark, tiny_dir)
    bad = [r["row_id"] for r in test.orderBy("row_id").limit(3).collect()]
    broken = test.withColumn("date_account_created", F.when(F.col("row_id").isin(bad), "2014-02-31").otherwise(F.col("date_account_created")))
    broken.write.parquet(str(tmp_path / "test_users.parquet"))
    read_train_users(spark, tiny_dir).write.parquet(str(tmp_path / "train_users.parquet"))
    before, after = str(tmp_path / "before"), str(tmp_path / "after")
    typed_before = {r["row_id"] for r in loaders.load_test_users(spark, tiny_dir, before).select("row_id").collect()}
    typed_after = {r["row_id"] for r in loaders.load_test_users(spark, str(tmp_path), after).select("row_id").collect()}
    assert typed_after == typed_before - set(bad)
    held = {r["row_id"]: r for r in spark.read.parquet(f"{after}/test_users_quarantine").collect()}
    assert len(held) + len(typed_after) == test.count()
    assert all(held[k]["reason"] == "bad_date_account_created" and held[k]["raw_created"] == "2014-02-31" for k in bad)


def test_codes_replace_values_column_by_column(spark):
    rows = spark.createDataFrame([("x", "x"), ("y", None), ("?", "z")], "a string, b string")
    own = spark.createDataFrame([("a", "x", 1), ("a", "y", 2), ("b", "x", 5), ("b", "z", 6)], "column_name string, value string, code bigint")
    assert {tuple(r) for r in replace_by_codes(rows, ["a", "b"], own).collect()} == {(1.0, 5.0), (2.0, None), (None, 6.0)}
    shared = own.where("column_name = 'a'").drop("column_name")
    assert {tuple(r) for r in replace_by_codes(rows, ["a", "b"], shared).collect()} == {(1.0, 1.0), (2.0, None), (None, None)}


def test_logistic_probabilities_sum_to_one(spark, tiny_dir):
    sums = classify.logistic_probabilities(spark, tiny_dir).groupBy("id").agg(F.sum("probability").alias("s"), F.min("probability").alias("low"))
    assert sums.count() == read_test_users(spark, tiny_dir).count()
    assert sums.where("abs(s - 1) > 1e-9 or low <= 0").count() == 0


def test_refresh_keeps_log_lines_and_rebuilds_known_users_from_them(spark, tiny_dir):
    """A batch of lines is stored as it came; the features equal those built at once, whatever arrives first."""
    train, test, log = (read_table(spark, tiny_dir, t) for t in ("train_users", "test_users", "user_sessions"))
    early, late = log.where("row_id % 2 = 0"), log.where("row_id % 2 = 1")
    work = scratch_path(spark, "refresh-test")
    refresh = UserFeatureRefresh(spark, work)
    refresh.apply(0, log=early)
    assert refresh.table() is None
    assert refresh.lines.all_rows(spark).count() == early.where("user_id is not null").count()
    refresh.apply(1, train=train, test=test)
    refresh.apply(2, log=late)
    refresh = UserFeatureRefresh(spark, work)
    refresh.apply(2, log=late)
    columns = ["id", "is_train", "country_destination", "age", "action_counts", "most_used_device", "secs_median", "long_pauses", "session_length"]
    found, wanted = ({r["id"]: r for r in t.select(*columns).collect()} for t in (refresh.table(), user_features(spark, tiny_dir)))
    assert found == wanted
