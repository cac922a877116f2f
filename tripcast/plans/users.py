"""Jobs over the two sign-up tables: stacking, cleaning, date features, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.functions import (
    at_or_above,
    blank_substring,
    clean_age,
    compact_timestamp,
    date_epoch_seconds,
    date_parts,
    day_lag,
    fill_sentinel_text,
    first_active_as_nanoseconds,
    parse_iso_date,
    strip_leading_spaces,
)
from tripcast.functions.dates import lag_days_from_micros
from tripcast.operators.aggregate import describe_numeric, profile_table, unpivot_values
from tripcast.operators.encode import label_index as fit_label_index
from tripcast.operators.filters import drop_null_rows, drop_sentinel_rows
from tripcast.operators.split import union_train_test
from tripcast.sources.tables import (
    TRAIN_USERS_SCHEMA,
    USER_CATEGORY_COLUMNS,
    read_test_users,
    read_train_users,
)
from tripcast.settings import FILL_DATE, FILL_FLOAT, FILL_INT

STACKED_COLUMNS = ["id", "is_train"] + [f.name for f in TRAIN_USERS_SCHEMA.fields if f.name != "id"]


def stacked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test users in one table, flagged, columns in a fixed order."""
    df = union_train_test(read_train_users(spark, tables_dir), read_test_users(spark, tables_dir))
    return df.select(*STACKED_COLUMNS)


def stacked_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every train and test user once, with `is_train`, so features are built once."""
    return stacked(spark, tables_dir)


STACKED_USERS_SQL = """
SELECT id, TRUE AS is_train, date_account_created, timestamp_first_active, date_first_booking, gender, age,
       signup_method, signup_flow, language, affiliate_channel, affiliate_provider, first_affiliate_tracked,
       signup_app, first_device_type, first_browser, country_destination, row_id FROM train_users
UNION ALL
SELECT id, FALSE, date_account_created, timestamp_first_active, date_first_booking, gender, age,
       signup_method, signup_flow, language, affiliate_channel, affiliate_provider, first_affiliate_tracked,
       signup_app, first_device_type, first_browser, NULL, row_id FROM test_users
"""


def cleaned_user_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Birth years over 500 become ages, then ages outside 18..100 become NULL."""
    return stacked(spark, tables_dir).select("id", "age", clean_age("age").alias("age_clean"))


CLEANED_USER_AGES_SQL = """
WITH u AS (SELECT id, age FROM train_users UNION ALL SELECT id, age FROM test_users),
r AS (SELECT id, age, CASE WHEN age > 500 THEN 2015 - age ELSE age END AS a FROM u)
SELECT id, age, CASE WHEN a BETWEEN 18 AND 100 THEN a END AS age_clean FROM r
"""


def date_feature_columns(prefix_source: DataFrame = None):
    """The nine date columns of the main job, as expressions over a user row."""
    created = parse_iso_date("date_account_created")
    active = compact_timestamp("timestamp_first_active")
    return [
        *date_parts(created, "account_created"),
        *date_parts(active, "first_active"),
        day_lag(created, active).alias("time_lag"),
    ]


def user_date_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday, day, month and year of sign-up and first activity, and the day lag."""
    return stacked(spark, tables_dir).select("id", *date_feature_columns())


USER_DATE_FEATURES_SQL = """
WITH u AS (SELECT id, date_account_created, timestamp_first_active FROM train_users
           UNION ALL SELECT id, date_account_created, timestamp_first_active FROM test_users),
p AS (SELECT id, CAST(try_strptime(date_account_created, '%Y-%m-%d') AS DATE) AS d,
             try_strptime(CAST(timestamp_first_active AS VARCHAR), '%Y%m%d%H%M%S') AS t FROM u)
SELECT id,
  CAST(dayofweek(d) AS VARCHAR) AS weekday_account_created, CAST(day(d) AS BIGINT) AS day_account_created,
  CAST(month(d) AS BIGINT) AS month_account_created, CAST(year(d) AS BIGINT) AS year_account_created,
  CAST(dayofweek(t) AS VARCHAR) AS weekday_first_active, CAST(day(t) AS BIGINT) AS day_first_active,
  CAST(month(t) AS BIGINT) AS month_first_active, CAST(year(t) AS BIGINT) AS year_first_active,
  CAST(floor(epoch(CAST(d AS TIMESTAMP)) / 86400.0 - epoch(t) / 86400.0) AS BIGINT) AS time_lag
FROM p
"""


def first_active_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first-active number read as nanoseconds since 1970, and the resulting lag."""
    df = stacked(spark, tables_dir)
    micros = (F.col("timestamp_first_active") / F.lit(1000)).cast("bigint")
    return df.select(
        "id",
        first_active_as_nanoseconds("timestamp_first_active").alias("first_active_ns"),
        lag_days_from_micros(parse_iso_date("date_account_created"), micros).alias("time_lag_ns"),
    )


def blanked_unknown_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender with the '-unknown-' substring deleted, as the tree jobs use it."""
    return stacked(spark, tables_dir).select("id", "gender", blank_substring("gender").alias("gender_blanked"))


BLANKED_UNKNOWN_GENDER_SQL = """
SELECT id, gender, replace(gender, '-unknown-', '') AS gender_blanked FROM train_users
UNION ALL SELECT id, gender, replace(gender, '-unknown-', '') FROM test_users
"""


def leading_space_trimmed_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category text with leading spaces removed, as a CSV reader skipping them gives."""
    df = stacked(spark, tables_dir)
    return df.select("id", *[strip_leading_spaces(c).alias(c) for c in USER_CATEGORY_COLUMNS])


def _training_mean(df: DataFrame, col) -> F.Column:
    val = df.where(F.col("is_train")).agg(F.avg(col)).first()[0]
    return F.lit(val).cast("double")


def mean_binarized_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age and first-active flags: 1 when at least the training mean, else 0."""
    df = stacked(spark, tables_dir)
    age_mean = _training_mean(df, "age")
    fa_mean = _training_mean(df, "timestamp_first_active")
    return df.select(
        "id", "is_train",
        at_or_above("age", age_mean).alias("age_flag"),
        at_or_above("timestamp_first_active", fa_mean).alias("first_active_flag"),
    )


MEAN_BINARIZED_FLAGS_SQL = """
WITH u AS (SELECT id, TRUE AS is_train, age, timestamp_first_active FROM train_users
           UNION ALL SELECT id, FALSE, age, timestamp_first_active FROM test_users),
m AS (SELECT avg(age) AS ma, avg(timestamp_first_active) AS mt FROM train_users)
SELECT id, is_train, CAST(CASE WHEN age >= ma THEN 1 ELSE 0 END AS BIGINT) AS age_flag,
       CAST(CASE WHEN timestamp_first_active >= mt THEN 1 ELSE 0 END AS BIGINT) AS first_active_flag
FROM u, m
"""


def account_date_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-up day as epoch seconds and its at-or-above-training-mean flag."""
    df = stacked(spark, tables_dir).select(
        "id", "is_train", date_epoch_seconds(parse_iso_date("date_account_created")).alias("created_epoch")
    )
    mean = _training_mean(df, "created_epoch")
    return df.select("id", "created_epoch", at_or_above("created_epoch", mean).alias("created_flag"))


ACCOUNT_DATE_FLAG_SQL = """
WITH u AS (SELECT id, TRUE AS is_train, date_account_created FROM train_users
           UNION ALL SELECT id, FALSE, date_account_created FROM test_users),
e AS (SELECT id, is_train, CAST(epoch(CAST(try_strptime(date_account_created, '%Y-%m-%d') AS DATE)) AS DOUBLE) AS created_epoch FROM u),
m AS (SELECT avg(created_epoch) AS mc FROM e WHERE is_train)
SELECT id, created_epoch, CAST(CASE WHEN created_epoch >= mc THEN 1 ELSE 0 END AS BIGINT) AS created_flag FROM e, m
"""


def epoch_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both date columns of training users as epoch seconds at UTC midnight."""
    df = read_train_users(spark, tables_dir)
    return df.select(
        "id",
        date_epoch_seconds(parse_iso_date("date_account_created")).alias("created_epoch"),
        date_epoch_seconds(parse_iso_date("date_first_booking")).alias("booking_epoch"),
    )


EPOCH_DATES_SQL = """
SELECT id,
  CAST(epoch(CAST(try_strptime(date_account_created, '%Y-%m-%d') AS DATE)) AS DOUBLE) AS created_epoch,
  CAST(epoch(CAST(try_strptime(date_first_booking, '%Y-%m-%d') AS DATE)) AS DOUBLE) AS booking_epoch
FROM train_users
"""


def sentinel_free_train_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training users with no text cell equal to '-unknown-' (the logistic job's rows)."""
    return drop_sentinel_rows(read_train_users(spark, tables_dir))


SENTINEL_FREE_TRAIN_USERS_SQL = """
SELECT * FROM train_users WHERE
  coalesce(id <> '-unknown-', TRUE) AND coalesce(date_account_created <> '-unknown-', TRUE)
  AND coalesce(date_first_booking <> '-unknown-', TRUE) AND coalesce(gender <> '-unknown-', TRUE)
  AND coalesce(signup_method <> '-unknown-', TRUE) AND coalesce(language <> '-unknown-', TRUE)
  AND coalesce(affiliate_channel <> '-unknown-', TRUE) AND coalesce(affiliate_provider <> '-unknown-', TRUE)
  AND coalesce(first_affiliate_tracked <> '-unknown-', TRUE) AND coalesce(signup_app <> '-unknown-', TRUE)
  AND coalesce(first_device_type <> '-unknown-', TRUE) AND coalesce(first_browser <> '-unknown-', TRUE)
  AND coalesce(country_destination <> '-unknown-', TRUE)
"""


def complete_train_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training users with no missing cell (NaN age counts as missing)."""
    return drop_null_rows(read_train_users(spark, tables_dir))


COMPLETE_TRAIN_USERS_SQL = """
SELECT * FROM train_users WHERE id IS NOT NULL AND date_account_created IS NOT NULL
  AND timestamp_first_active IS NOT NULL AND date_first_booking IS NOT NULL AND gender IS NOT NULL
  AND age IS NOT NULL AND NOT isnan(age) AND signup_method IS NOT NULL AND signup_flow IS NOT NULL
  AND language IS NOT NULL AND affiliate_channel IS NOT NULL AND affiliate_provider IS NOT NULL
  AND first_affiliate_tracked IS NOT NULL AND signup_app IS NOT NULL AND first_device_type IS NOT NULL
  AND first_browser IS NOT NULL AND country_destination IS NOT NULL AND row_id IS NOT NULL
"""


def filled_users(df: DataFrame) -> DataFrame:
    """Sentinel renamed and NULLs filled by type; date texts become dates."""
    out = []
    for f in df.schema.fields:
        c = f.name
        if c in ("date_account_created", "date_first_booking"):
            out.append(F.coalesce(parse_iso_date(c), F.lit(FILL_DATE).cast("date")).alias(c))
        elif f.dataType.simpleString() == "string":
            out.append(fill_sentinel_text(c).alias(c))
        elif f.dataType.simpleString() == "double":
            out.append(F.coalesce(F.col(c), F.lit(FILL_FLOAT)).alias(c))
        elif f.dataType.simpleString() == "bigint":
            out.append(F.coalesce(F.col(c), F.lit(FILL_INT).cast("bigint")).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def filled_train_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training users prepared for the kernel-SVM job: no NULL and no sentinel left."""
    return filled_users(read_train_users(spark, tables_dir))


FILLED_TRAIN_USERS_SQL = """
SELECT coalesce(nullif(id, '-unknown-'), '-NONE-') AS id,
  coalesce(CAST(try_strptime(date_account_created, '%Y-%m-%d') AS DATE), DATE '1970-01-01') AS date_account_created,
  coalesce(timestamp_first_active, -1) AS timestamp_first_active,
  coalesce(CAST(try_strptime(date_first_booking, '%Y-%m-%d') AS DATE), DATE '1970-01-01') AS date_first_booking,
  coalesce(nullif(gender, '-unknown-'), '-NONE-') AS gender,
  coalesce(CASE WHEN isnan(age) THEN NULL ELSE age END, -1.0) AS age,
  coalesce(nullif(signup_method, '-unknown-'), '-NONE-') AS signup_method,
  coalesce(signup_flow, -1) AS signup_flow,
  coalesce(nullif(language, '-unknown-'), '-NONE-') AS language,
  coalesce(nullif(affiliate_channel, '-unknown-'), '-NONE-') AS affiliate_channel,
  coalesce(nullif(affiliate_provider, '-unknown-'), '-NONE-') AS affiliate_provider,
  coalesce(nullif(first_affiliate_tracked, '-unknown-'), '-NONE-') AS first_affiliate_tracked,
  coalesce(nullif(signup_app, '-unknown-'), '-NONE-') AS signup_app,
  coalesce(nullif(first_device_type, '-unknown-'), '-NONE-') AS first_device_type,
  coalesce(nullif(first_browser, '-unknown-'), '-NONE-') AS first_browser,
  coalesce(nullif(country_destination, '-unknown-'), '-NONE-') AS country_destination,
  coalesce(row_id, -1) AS row_id
FROM train_users
"""


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-column profile of the training users: type, missing, distinct, range."""
    return profile_table(read_train_users(spark, tables_dir))


COLUMN_PROFILE_SQL = """
WITH cols AS (
  SELECT 'id' AS column_name, 'string' AS data_type, id AS t, NULL::DOUBLE AS x FROM train_users
  UNION ALL SELECT 'date_account_created', 'string', date_account_created, NULL FROM train_users
  UNION ALL SELECT 'timestamp_first_active', 'bigint', NULL, timestamp_first_active FROM train_users
  UNION ALL SELECT 'date_first_booking', 'string', date_first_booking, NULL FROM train_users
  UNION ALL SELECT 'gender', 'string', gender, NULL FROM train_users
  UNION ALL SELECT 'age', 'double', NULL, CASE WHEN isnan(age) THEN NULL ELSE age END FROM train_users
  UNION ALL SELECT 'signup_method', 'string', signup_method, NULL FROM train_users
  UNION ALL SELECT 'signup_flow', 'bigint', NULL, signup_flow FROM train_users
  UNION ALL SELECT 'language', 'string', language, NULL FROM train_users
  UNION ALL SELECT 'affiliate_channel', 'string', affiliate_channel, NULL FROM train_users
  UNION ALL SELECT 'affiliate_provider', 'string', affiliate_provider, NULL FROM train_users
  UNION ALL SELECT 'first_affiliate_tracked', 'string', first_affiliate_tracked, NULL FROM train_users
  UNION ALL SELECT 'signup_app', 'string', signup_app, NULL FROM train_users
  UNION ALL SELECT 'first_device_type', 'string', first_device_type, NULL FROM train_users
  UNION ALL SELECT 'first_browser', 'string', first_browser, NULL FROM train_users
  UNION ALL SELECT 'country_destination', 'string', country_destination, NULL FROM train_users
  UNION ALL SELECT 'row_id', 'bigint', NULL, row_id FROM train_users
)
SELECT column_name, data_type,
  CAST(count(*) FILTER (WHERE t IS NULL AND x IS NULL) AS BIGINT) AS n_missing,
  CAST(CASE WHEN data_type = 'string' THEN count(DISTINCT t) ELSE count(DISTINCT x) END AS BIGINT) AS n_distinct,
  avg(x) AS mean, median(x) AS median, min(x) AS num_min, max(x) AS num_max, min(t) AS text_min, max(t) AS text_max
FROM cols GROUP BY column_name, data_type
"""


def birth_year_age_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of ages stated as birth years (above 500) over all users."""
    df = stacked(spark, tables_dir).where(F.col("age") > 500)
    return describe_numeric(df, "age")


BIRTH_YEAR_AGE_SUMMARY_SQL = """
WITH v AS (SELECT age FROM train_users WHERE age > 500 UNION ALL SELECT age FROM test_users WHERE age > 500)
SELECT CAST(count(age) AS BIGINT) AS n, avg(age) AS mean, stddev_samp(age) AS std, min(age) AS min,
  quantile_cont(age, 0.25) AS p25, quantile_cont(age, 0.5) AS p50, quantile_cont(age, 0.75) AS p75, max(age) AS max
FROM v
"""


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of each destination among training users, with the majority flag."""
    df = read_train_users(spark, tables_dir)
    counts = df.groupBy(F.col("country_destination").alias("country")).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    w = Window.partitionBy()
    return counts.select(
        "country", "n",
        (F.col("n") / F.sum("n").over(w)).alias("share"),
        (F.col("n") == F.max("n").over(w)).alias("is_majority"),
    )


LABEL_DISTRIBUTION_SQL = """
WITH c AS (SELECT country_destination AS country, count(*) AS n FROM train_users GROUP BY 1)
SELECT country, CAST(n AS BIGINT) AS n, n / sum(n) OVER () AS share, n = max(n) OVER () AS is_majority FROM c
"""


def label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class dictionary: label, index in code-point order, training count."""
    return fit_label_index(read_train_users(spark, tables_dir))


LABEL_INDEX_SQL = """
WITH c AS (SELECT country_destination AS country, count(*) AS n FROM train_users GROUP BY 1)
SELECT country, CAST(row_number() OVER (ORDER BY country) - 1 AS BIGINT) AS label_index, CAST(n AS BIGINT) AS n_train FROM c
"""

UNSEEN_COLUMNS = USER_CATEGORY_COLUMNS + ["signup_flow"]


def unseen_category_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category values found in only one of the two user tables."""
    df = stacked(spark, tables_dir)
    long = unpivot_values(df, ["is_train"], UNSEEN_COLUMNS, "column_name", "value").where(F.col("value").isNotNull())
    g = long.groupBy("column_name", "value").agg(
        F.count_if("is_train").cast("bigint").alias("n_train"),
        F.count_if(~F.col("is_train")).cast("bigint").alias("n_test"),
    )
    return g.where((F.col("n_train") == 0) | (F.col("n_test") == 0)).select(
        "column_name", "value",
        F.when(F.col("n_test") == 0, F.lit("train_only")).otherwise(F.lit("test_only")).alias("side"),
        F.greatest("n_train", "n_test").alias("n"),
    )


def first_seen_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text column's distinct values (NULL included) with first row id and count."""
    df = read_train_users(spark, tables_dir)
    cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name != "id"]
    long = unpivot_values(df, [], cols, "column_name", "value", extra=["row_id"])
    return long.groupBy("column_name", "value").agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).cast("bigint").alias("n")
    )


def destination_by_signup_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destination counts and shares per sign-up year and month."""
    df = read_train_users(spark, tables_dir).select(
        parse_iso_date("date_account_created").alias("d"), F.col("country_destination").alias("country")
    ).where(F.col("d").isNotNull())
    g = df.groupBy(F.year("d").cast("bigint").alias("year"), F.month("d").cast("bigint").alias("month"), "country").agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )
    w = Window.partitionBy("year", "month")
    return g.select("year", "month", "country", "n", (F.col("n") / F.sum("n").over(w)).alias("share"))


DESTINATION_BY_SIGNUP_MONTH_SQL = """
WITH d AS (SELECT CAST(try_strptime(date_account_created, '%Y-%m-%d') AS DATE) AS d, country_destination AS country FROM train_users),
g AS (SELECT CAST(year(d) AS BIGINT) AS year, CAST(month(d) AS BIGINT) AS month, country, count(*) AS n FROM d WHERE d IS NOT NULL GROUP BY 1, 2, 3)
SELECT year, month, country, CAST(n AS BIGINT) AS n, n / sum(n) OVER (PARTITION BY year, month) AS share FROM g
"""


UNSEEN_CATEGORY_VALUES_SQL = """
WITH u AS (SELECT TRUE AS t, gender, signup_method, language, affiliate_channel, affiliate_provider, first_affiliate_tracked,
             signup_app, first_device_type, first_browser, CAST(signup_flow AS VARCHAR) AS signup_flow FROM train_users
           UNION ALL SELECT FALSE, gender, signup_method, language, affiliate_channel, affiliate_provider, first_affiliate_tracked,
             signup_app, first_device_type, first_browser, CAST(signup_flow AS VARCHAR) FROM test_users),
l AS (UNPIVOT u ON gender, signup_method, language, affiliate_channel, affiliate_provider, first_affiliate_tracked,
      signup_app, first_device_type, first_browser, signup_flow INTO NAME column_name VALUE value),
g AS (SELECT column_name, value, count(*) FILTER (WHERE t) AS a, count(*) FILTER (WHERE NOT t) AS b FROM l GROUP BY 1, 2)
SELECT column_name, value, CASE WHEN b = 0 THEN 'train_only' ELSE 'test_only' END AS side, CAST(greatest(a, b) AS BIGINT) AS n
FROM g WHERE a = 0 OR b = 0
"""

FIRST_SEEN_VALUES_SQL = """
WITH l AS (
  SELECT 'date_account_created' AS column_name, date_account_created AS value, row_id FROM train_users
  UNION ALL SELECT 'date_first_booking', date_first_booking, row_id FROM train_users
  UNION ALL SELECT 'gender', gender, row_id FROM train_users
  UNION ALL SELECT 'signup_method', signup_method, row_id FROM train_users
  UNION ALL SELECT 'language', language, row_id FROM train_users
  UNION ALL SELECT 'affiliate_channel', affiliate_channel, row_id FROM train_users
  UNION ALL SELECT 'affiliate_provider', affiliate_provider, row_id FROM train_users
  UNION ALL SELECT 'first_affiliate_tracked', first_affiliate_tracked, row_id FROM train_users
  UNION ALL SELECT 'signup_app', signup_app, row_id FROM train_users
  UNION ALL SELECT 'first_device_type', first_device_type, row_id FROM train_users
  UNION ALL SELECT 'first_browser', first_browser, row_id FROM train_users
  UNION ALL SELECT 'country_destination', country_destination, row_id FROM train_users)
SELECT column_name, value, min(row_id) AS first_row_id, CAST(count(*) AS BIGINT) AS n FROM l GROUP BY 1, 2
"""

LEADING_SPACE_TRIMMED_USERS_SQL = """
WITH u AS (SELECT * EXCLUDE (country_destination) FROM train_users UNION ALL SELECT * FROM test_users)
SELECT id, regexp_replace(gender, '^ +', '') AS gender, regexp_replace(signup_method, '^ +', '') AS signup_method,
  regexp_replace(language, '^ +', '') AS language, regexp_replace(affiliate_channel, '^ +', '') AS affiliate_channel,
  regexp_replace(affiliate_provider, '^ +', '') AS affiliate_provider,
  regexp_replace(first_affiliate_tracked, '^ +', '') AS first_affiliate_tracked, regexp_replace(signup_app, '^ +', '') AS signup_app,
  regexp_replace(first_device_type, '^ +', '') AS first_device_type, regexp_replace(first_browser, '^ +', '') AS first_browser
FROM u
"""

FIRST_ACTIVE_AS_WRITTEN_SQL = """
WITH u AS (SELECT id, date_account_created, timestamp_first_active FROM train_users
           UNION ALL SELECT id, date_account_created, timestamp_first_active FROM test_users)
SELECT id, make_timestamp(CAST(timestamp_first_active // 1000 AS BIGINT)) AS first_active_ns,
  CAST(floor((epoch_us(CAST(CAST(try_strptime(date_account_created, '%Y-%m-%d') AS DATE) AS TIMESTAMP)) - timestamp_first_active // 1000) / 86400000000.0) AS BIGINT) AS time_lag_ns
FROM u
"""
