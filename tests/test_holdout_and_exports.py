"""Reports on held-out users, shuffled columns, and tables that go through CSV files."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tripcast.plans import features, population, sessions
from tripcast.settings import scratch_path
from tripcast.sources import exports
from tripcast.sources.tables import read_sessions


def test_values_survive_csv_files(spark):
    """Made-up text with everything that a CSV file could change."""
    texts = [None, "", " ", " a ", "a,b", 'say "hi"', '"', '""', "back\\slash", '\\"', "two\nlines", "\r\n", "\r", "NA", "null", "#x", "é中😀", "\t", "'"]
    rows = [(f"u{k}", t, None, t, "x", k / 3, k) for k, t in enumerate(texts)] + [(None, None, None, None, None, None, 99), ("u", "a", "", "", "", 1e300, 2**62)]
    log = spark.createDataFrame(rows, exports.SCHEMAS["user_sessions"])
    path = scratch_path(spark, "export-test")
    exports.export_csv(log.repartition(3), path)
    assert sorted(map(str, exports.read_export(spark, path, "user_sessions").collect())) == sorted(map(str, log.collect()))


def test_intermediate_exports_are_compressed(spark, monkeypatch, tiny_dir):
    """The CSV files that features are built from are stored compressed and hold every row."""
    written, export = [], exports.export_csv
    monkeypatch.setattr(features, "export_csv", lambda table, path, **more: written.append(path) or export(table, path, **more))
    features.user_features_from_csv(spark, tiny_dir)
    files = {path: spark.read.format("binaryFile").load(path).select("path", "length").collect() for path in written}
    assert len(files) == 3 and all(f["path"].endswith(".csv.gz") for found in files.values() for f in found)
    assert exports.read_export(spark, written[2], "user_sessions").count() == read_sessions(spark, tiny_dir).count()


def test_wide_features_find_their_values_without_expanding_the_log(spark, monkeypatch, tiny_dir):
    seen, table = [], features.one_hot_vocabulary_table
    monkeypatch.setattr(features, "one_hot_vocabulary_table", lambda inputs: seen.append(inputs) or table(inputs))
    made_from = {(f.metadata.get("column"), f.metadata.get("value")) for f in features.one_hot_wide_features(spark, tiny_dir).schema}
    assert {(r["column_name"], r["value"]) for r in features.one_hot_vocabulary(spark, tiny_dir).collect()} <= made_from
    assert "action_counts" not in seen[0].columns


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_features_from_csv_equal_those_from_tables(spark, folder):
    tables = os.path.join(data_root(), folder)
    made, direct = features.user_features_from_csv(spark, tables), features.user_features(spark, tables)
    assert made.dtypes == direct.dtypes
    # Sums of fractions may differ in their last digit, so numbers are compared in short form.
    short = [F.round(c, 6).alias(c) if t == "double" else F.to_json(c).alias(c) if t.startswith("map") else F.col(c) for c, t in direct.dtypes]
    made, direct = made.select(short), direct.select(short)
    assert made.exceptAll(direct).count() == direct.exceptAll(made).count() == 0


def test_ages_are_found_in_written_ranges(spark):
    buckets = [("20-24", "US", "male", 6.0, 2015.0), ("20-24", "FR", "male", 2.0, 2015.0), ("100+", "US", "male", 0.0, 2015.0), ("old", "US", "male", 9.0, 2015.0)]
    people = [(a, g) for a in (19.9, 20.0, 24.9, 25.0, 100.0) for g in ("MALE", "male", "FEMALE")]
    buckets = spark.createDataFrame(buckets, "age_bucket string, country_destination string, gender string, population_in_thousands double, year double")
    found = population.shares_by_country(spark.createDataFrame(people, "age double, gender string"), buckets)
    got = {(r["age"], r["gender"], r["country_destination"]): r["population_share"] for r in found.collect()}
    assert got == {(a, g, c): s for a in (20.0, 24.9) for g in ("MALE", "male") for c, s in (("US", 0.75), ("FR", 0.25))} | {(100.0, g, "US"): None for g in ("MALE", "male")}


def test_device_switches_across_ranges(spark, tiny_dir):
    whole = {tuple(r) for r in sessions.device_switch_rate(spark, tiny_dir).collect()}
    assert read_sessions(spark, tiny_dir).count() > 1000
    assert {tuple(r) for r in sessions.device_switch_rate(spark, tiny_dir, rows_per_range=7).collect()} == whole
