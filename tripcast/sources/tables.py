"""Declared schemas of the sign-up tables and the session log, and their readers.

Readers take the folder that holds the tables as an argument.  Each table is
one Parquet dataset named after it.  Schemas are declared, never inferred, and
a float NaN is turned into SQL NULL at the scan: in Spark ``NaN > 100`` is true,
so a NaN left in place would leak through every range test downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_USER_FIELDS = [
    ("id", T.StringType()),
    ("date_account_created", T.StringType()),
    ("timestamp_first_active", T.LongType()),
    ("date_first_booking", T.StringType()),
    ("gender", T.StringType()),
    ("age", T.DoubleType()),
    ("signup_method", T.StringType()),
    ("signup_flow", T.LongType()),
    ("language", T.StringType()),
    ("affiliate_channel", T.StringType()),
    ("affiliate_provider", T.StringType()),
    ("first_affiliate_tracked", T.StringType()),
    ("signup_app", T.StringType()),
    ("first_device_type", T.StringType()),
    ("first_browser", T.StringType()),
]

TRAIN_USERS_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in _USER_FIELDS]
    + [
        T.StructField("country_destination", T.StringType(), True),
        T.StructField("row_id", T.LongType(), True),
    ]
)

TEST_USERS_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in _USER_FIELDS]
    + [T.StructField("row_id", T.LongType(), True)]
)

SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), True),
        T.StructField("action", T.StringType(), True),
        T.StructField("action_type", T.StringType(), True),
        T.StructField("action_detail", T.StringType(), True),
        T.StructField("device_type", T.StringType(), True),
        T.StructField("secs_elapsed", T.DoubleType(), True),
        T.StructField("row_id", T.LongType(), True),
    ]
)

TIMED_SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), True),
        T.StructField("event_time", T.TimestampNTZType(), True),
        T.StructField("action", T.StringType(), True),
        T.StructField("action_type", T.StringType(), True),
        T.StructField("device_type", T.StringType(), True),
        T.StructField("row_id", T.LongType(), True),
    ]
)

AGE_GENDER_BUCKETS_SCHEMA = T.StructType(
    [
        T.StructField("age_bucket", T.StringType(), True),
        T.StructField("country_destination", T.StringType(), True),
        T.StructField("gender", T.StringType(), True),
        T.StructField("population_in_thousands", T.DoubleType(), True),
        T.StructField("year", T.DoubleType(), True),
    ]
)

SCHEMAS = {
    "train_users": TRAIN_USERS_SCHEMA,
    "test_users": TEST_USERS_SCHEMA,
    "user_sessions": SESSIONS_SCHEMA,
    "timed_sessions": TIMED_SESSIONS_SCHEMA,
    "age_gender_buckets": AGE_GENDER_BUCKETS_SCHEMA,
}

# Text columns of the user tables, in source order.
USER_TEXT_COLUMNS = [n for n, t in _USER_FIELDS if isinstance(t, T.StringType)]
# Category columns of the user tables (text attributes other than id and dates).
USER_CATEGORY_COLUMNS = [
    "gender",
    "signup_method",
    "language",
    "affiliate_channel",
    "affiliate_provider",
    "first_affiliate_tracked",
    "signup_app",
    "first_device_type",
    "first_browser",
]
# Session columns that hold categories, in source order.
SESSION_CATEGORY_COLUMNS = ["action", "action_type", "action_detail", "device_type"]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace float NaN by NULL in every floating-point column."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, keep_nan: bool = False) -> DataFrame:
    """Read one table with its declared schema; NaN becomes NULL unless `keep_nan`."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(tables_dir, name))
    return df if keep_nan else nan_to_null(df)


def read_train_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "train_users")


def read_test_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "test_users")


def read_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_sessions")


def read_timed_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "timed_sessions")


def read_age_gender_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "age_gender_buckets")
