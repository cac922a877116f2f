"""Differences between training and test users, and action paths, against plain versions."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck
from tripcast.plans import paths
from tripcast.plans.features import user_features


def test_action_paths_match_sql(spark, sf_dir):
    for folder in (sf_dir, os.path.join(os.environ["TEST_DATA_DIR"], "odd")):
        assert_same_rows(paths.pre_booking_action_paths(spark, folder), duck(folder), paths.PRE_BOOKING_ACTION_PATHS_SQL)


def test_runs_cross_stretches_but_not_pauses(spark):
    """Made-up lines around the end of a stretch, one of them logged twice."""
    start = datetime(1970, 1, 2)
    lines = [(-3700, "a"), (-3599, "b"), (-3599, "b"), (0, "c"), (3599, "d"), (7199, "e"), (7200, "f"), (7201, "g")]
    rows = [("u", start + timedelta(seconds=s), a, k) for k, (s, a) in enumerate(lines)]
    log = spark.createDataFrame(rows, "user_id string, event_time timestamp_ntz, action string, row_id bigint")
    got = sorted("".join(tuple(r)[1:]) for r in paths.action_runs(log).collect())
    assert got == ["abc", "bcd", "efg"]
    assert paths.action_runs(log.where(F.lit(False))).count() == 0
