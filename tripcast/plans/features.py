"""Model-ready user features and their encodings.

`user_feature_table` is the main job's table before encoding: every user of
both tables with cleaned age, nine date features and the session features
(NULL for a user without log rows, so that tree models can treat absence as
missing).  The encodings are fitted over train and test users together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions import at_or_above, blank_substring, clean_age
from tripcast.operators.aggregate import unpivot_values
from tripcast.operators.encode import collect_vocabulary, fit_one_hot_vocabulary, one_hot_positions, value_flags
from tripcast.plans.sessions import (
    MAP_COLUMNS,
    STAT_COLUMNS,
    pivot_columns,
    logged,
    session_feature_table,
)
from tripcast.operators.split import union_train_test
from tripcast.plans.users import STACKED_COLUMNS, date_feature_columns, stacked
from tripcast.settings import MAX_DRIVER_ROWS, bounded_collect, broadcast_if_small, scratch_path
from tripcast.sources.exports import export_csv, read_export
from tripcast.sources.tables import SESSION_CATEGORY_COLUMNS, USER_CATEGORY_COLUMNS, read_sessions, read_table

ATTRIBUTE_COLUMNS = [
    "gender", "signup_method", "signup_flow", "language", "affiliate_channel", "affiliate_provider",
    "first_affiliate_tracked", "signup_app", "first_device_type", "first_browser",
]
DATE_COLUMNS = [
    "weekday_account_created", "day_account_created", "month_account_created", "year_account_created",
    "weekday_first_active", "day_first_active", "month_first_active", "year_first_active", "time_lag",
]
USER_FEATURE_COLUMNS = (
    ["id", "is_train", "country_destination", "age"] + ATTRIBUTE_COLUMNS + DATE_COLUMNS
    + MAP_COLUMNS + ["most_used_device"] + STAT_COLUMNS
)
# The 13 columns the main job one-hot encodes, in encoding order.
ONE_HOT_COLUMNS = ATTRIBUTE_COLUMNS + ["most_used_device", "weekday_account_created", "weekday_first_active"]
# Numeric columns the main job keeps as they are.
NUMERIC_FEATURES = ["age"] + [c for c in DATE_COLUMNS if not c.startswith("weekday")] + STAT_COLUMNS


def user_feature_table(users: DataFrame, log: DataFrame) -> DataFrame:
    """Stacked users joined to their session features (NULL when they have none)."""
    base = users.select(
        "id", "is_train", "country_destination", clean_age("age").alias("age"),
        *ATTRIBUTE_COLUMNS, *date_feature_columns(),
    )
    sf = session_feature_table(log)
    j = base.join(sf, base["id"] == sf["user_id"], "left")
    return j.select(*USER_FEATURE_COLUMNS)


def user_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every train and test user with cleaned age, date features and session features."""
    return user_feature_table(stacked(spark, tables_dir), read_sessions(spark, tables_dir))


def user_features_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same table by way of CSV exports of both user tables and the log, which are all that it is built from.

    Each file is read by one task either way, so compressing them costs no parallel work.
    """
    folder = scratch_path(spark, "exports")
    tables = {}
    for name in ("train_users", "test_users", "user_sessions"):
        export_csv(read_table(spark, tables_dir, name), f"{folder}/{name}", compression="gzip")
        tables[name] = read_export(spark, f"{folder}/{name}", name)
    users = union_train_test(tables["train_users"], tables["test_users"]).select(*STACKED_COLUMNS)
    return user_feature_table(users, tables["user_sessions"])


def one_hot_vocabulary_table(features: DataFrame) -> DataFrame:
    return fit_one_hot_vocabulary(features, ONE_HOT_COLUMNS, numeric_cols=["signup_flow"])


def _vocab_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 13 encoded columns of every user (session part reduced to the top device)."""
    users = stacked(spark, tables_dir).select("id", "is_train", *ATTRIBUTE_COLUMNS, *date_feature_columns())
    top = logged(read_sessions(spark, tables_dir)).groupBy("user_id").agg(F.max("device_type").alias("most_used_device"))
    j = users.join(top, users["id"] == top["user_id"], "left")
    return j.select("id", "is_train", *ONE_HOT_COLUMNS)


def one_hot_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value of the 13 encoded columns over train and test users, with its flag position."""
    return one_hot_vocabulary_table(_vocab_inputs(spark, tables_dir))


def one_hot_user_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's set flags as sorted positions in the one-hot vocabulary."""
    inputs = _vocab_inputs(spark, tables_dir)
    vocab = broadcast_if_small(one_hot_vocabulary_table(inputs))
    return one_hot_positions(inputs, ["id", "is_train"], ONE_HOT_COLUMNS, vocab)


def session_vocabulary(log: DataFrame, limit: int = MAX_DRIVER_ROWS) -> dict[str, list[str]]:
    """Sorted distinct values of each session category column (size-limited)."""
    rows = bounded_collect(
        unpivot_values(logged(log), [], SESSION_CATEGORY_COLUMNS).where(F.col("value").isNotNull()).distinct(),
        limit, "session vocabulary",
    )
    return {c: sorted({r["value"] for r in rows if r["source_column"] == c}, key=lambda s: s.encode()) for c in SESSION_CATEGORY_COLUMNS}


def one_hot_wide_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main job's dense matrix: numeric features, session pivots and named 0/1 flags.

    Session pivot cells stay NULL when the user never logged the value, as
    the boosted trees read absence as missing.
    """
    log = read_sessions(spark, tables_dir)
    feats = user_feature_table(stacked(spark, tables_dir), log)
    # The encoded columns need only each user's top device of the log, not all session features.
    vocab_rows = collect_vocabulary(one_hot_vocabulary(spark, tables_dir))
    svocab = session_vocabulary(log)
    return feats.select("id", "is_train", "country_destination", *NUMERIC_FEATURES, *pivot_columns(svocab), *value_flags(vocab_rows))


# The nine text columns the tree and naive Bayes jobs flag, gender blanked first.
TREE_TEXT_COLUMNS = USER_CATEGORY_COLUMNS


def tree_nb_rows(users: DataFrame, fit_flag: str = "is_train") -> DataFrame:
    """Sparse (id, is_train, feature, value) rows of the tree and naive Bayes jobs.

    The age and first-active flags compare with means over the rows where
    `fit_flag` is true.  Zero-valued features have no row.
    """
    means = users.where(F.col(fit_flag)).agg(F.avg("age"), F.avg("timestamp_first_active")).first()
    age_m, fa_m = F.lit(means[0]).cast("double"), F.lit(means[1]).cast("double")
    x = users.select(
        "id", "is_train",
        at_or_above("age", age_m).cast("double").alias("age_flag"),
        at_or_above("timestamp_first_active", fa_m).cast("double").alias("first_active_flag"),
        F.col("signup_flow").cast("double").alias("signup_flow"),
        blank_substring("gender").alias("gender"),
        *[c for c in TREE_TEXT_COLUMNS if c != "gender"],
    )
    entries = [
        F.struct(F.lit("age_flag").alias("feature"), F.col("age_flag").alias("value")),
        F.struct(F.lit("first_active_flag").alias("feature"), F.col("first_active_flag").alias("value")),
        F.struct(F.lit("signup_flow").alias("feature"), F.col("signup_flow").alias("value")),
    ] + [
        F.struct(
            F.concat(F.lit(c + "="), F.col(c)).alias("feature"),
            F.when(F.col(c).isNotNull(), F.lit(1.0)).alias("value"),
        )
        for c in TREE_TEXT_COLUMNS
    ]
    long = x.select("id", "is_train", F.inline(F.array(*entries)))
    return long.where(F.col("value").isNotNull() & (F.col("value") != 0))


def tree_nb_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sparse feature rows of the tree and naive Bayes jobs, in long form."""
    return tree_nb_rows(stacked(spark, tables_dir))


TREE_NB_FEATURE_ROWS_SQL = """
WITH u AS (SELECT id, TRUE AS is_train, age, timestamp_first_active, signup_flow, gender, signup_method, language,
             affiliate_channel, affiliate_provider, first_affiliate_tracked, signup_app, first_device_type, first_browser FROM train_users
           UNION ALL SELECT id, FALSE, age, timestamp_first_active, signup_flow, gender, signup_method, language,
             affiliate_channel, affiliate_provider, first_affiliate_tracked, signup_app, first_device_type, first_browser FROM test_users),
m AS (SELECT avg(age) AS ma, avg(timestamp_first_active) AS mt FROM train_users),
l AS (
  SELECT id, is_train, 'age_flag' AS feature, CASE WHEN age >= ma THEN 1.0 ELSE 0.0 END AS value FROM u, m
  UNION ALL SELECT id, is_train, 'first_active_flag', CASE WHEN timestamp_first_active >= mt THEN 1.0 ELSE 0.0 END FROM u, m
  UNION ALL SELECT id, is_train, 'signup_flow', CAST(signup_flow AS DOUBLE) FROM u
  UNION ALL SELECT id, is_train, 'gender=' || replace(gender, '-unknown-', ''), 1.0 FROM u WHERE gender IS NOT NULL
  UNION ALL SELECT id, is_train, 'signup_method=' || signup_method, 1.0 FROM u WHERE signup_method IS NOT NULL
  UNION ALL SELECT id, is_train, 'language=' || language, 1.0 FROM u WHERE language IS NOT NULL
  UNION ALL SELECT id, is_train, 'affiliate_channel=' || affiliate_channel, 1.0 FROM u WHERE affiliate_channel IS NOT NULL
  UNION ALL SELECT id, is_train, 'affiliate_provider=' || affiliate_provider, 1.0 FROM u WHERE affiliate_provider IS NOT NULL
  UNION ALL SELECT id, is_train, 'first_affiliate_tracked=' || first_affiliate_tracked, 1.0 FROM u WHERE first_affiliate_tracked IS NOT NULL
  UNION ALL SELECT id, is_train, 'signup_app=' || signup_app, 1.0 FROM u WHERE signup_app IS NOT NULL
  UNION ALL SELECT id, is_train, 'first_device_type=' || first_device_type, 1.0 FROM u WHERE first_device_type IS NOT NULL
  UNION ALL SELECT id, is_train, 'first_browser=' || first_browser, 1.0 FROM u WHERE first_browser IS NOT NULL)
SELECT id, is_train, feature, value FROM l WHERE value IS NOT NULL AND value <> 0
"""


ONE_HOT_VOCABULARY_SQL = """
WITH u AS (SELECT id, gender, signup_method, signup_flow, language, affiliate_channel, affiliate_provider, first_affiliate_tracked,
             signup_app, first_device_type, first_browser, date_account_created, timestamp_first_active FROM train_users
           UNION ALL SELECT id, gender, signup_method, signup_flow, language, affiliate_channel, affiliate_provider, first_affiliate_tracked,
             signup_app, first_device_type, first_browser, date_account_created, timestamp_first_active FROM test_users),
d AS (SELECT user_id, max(device_type) AS most_used_device FROM user_sessions WHERE user_id IS NOT NULL GROUP BY 1),
f AS (SELECT u.*, d.most_used_device,
        CAST(dayofweek(CAST(try_strptime(date_account_created, '%Y-%m-%d') AS DATE)) AS VARCHAR) AS weekday_account_created,
        CAST(dayofweek(try_strptime(CAST(timestamp_first_active AS VARCHAR), '%Y%m%d%H%M%S')) AS VARCHAR) AS weekday_first_active
      FROM u LEFT JOIN d ON d.user_id = u.id),
l AS (
  SELECT 0 AS cp, 'gender' AS column_name, gender AS value, NULL::DOUBLE AS num FROM f
  UNION ALL SELECT 1, 'signup_method', signup_method, NULL FROM f
  UNION ALL SELECT 2, 'signup_flow', CAST(signup_flow AS VARCHAR), signup_flow FROM f
  UNION ALL SELECT 3, 'language', language, NULL FROM f
  UNION ALL SELECT 4, 'affiliate_channel', affiliate_channel, NULL FROM f
  UNION ALL SELECT 5, 'affiliate_provider', affiliate_provider, NULL FROM f
  UNION ALL SELECT 6, 'first_affiliate_tracked', first_affiliate_tracked, NULL FROM f
  UNION ALL SELECT 7, 'signup_app', signup_app, NULL FROM f
  UNION ALL SELECT 8, 'first_device_type', first_device_type, NULL FROM f
  UNION ALL SELECT 9, 'first_browser', first_browser, NULL FROM f
  UNION ALL SELECT 10, 'most_used_device', most_used_device, NULL FROM f
  UNION ALL SELECT 11, 'weekday_account_created', weekday_account_created, NULL FROM f
  UNION ALL SELECT 12, 'weekday_first_active', weekday_first_active, NULL FROM f),
v AS (SELECT DISTINCT cp, column_name, value, num FROM l WHERE value IS NOT NULL)
SELECT column_name, value, CAST(row_number() OVER (ORDER BY cp, num NULLS LAST, value) - 1 AS BIGINT) AS position,
       column_name || '_' || value AS flag_name FROM v
"""
