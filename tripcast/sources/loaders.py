"""Typed loads of the raw exports: declared schema, validation, typed table, quarantine.

Each loader reads raw rows, types the date and stamp texts, writes the valid
rows as a typed table and the rejected rows (with a reason) as a quarantine
table under `out_dir`, writes a one-row validation report, and returns the
typed rows.  Checks that must hold for the whole table raise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions import compact_timestamp, parse_iso_date
from tripcast.sources.tables import read_table


def _typed_users(df: DataFrame, has_label: bool) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = f.name
        if c in ("date_account_created", "date_first_booking"):
            cols.append(parse_iso_date(c).alias(c))
        elif c == "timestamp_first_active":
            cols.append(compact_timestamp(c).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def load_users(spark: SparkSession, tables_dir: str, name: str, out_dir: str, other: str | None = None) -> DataFrame:
    """Typed user rows; rows with a bad sign-up day or first-active stamp are quarantined."""
    raw = read_table(spark, tables_dir, name)
    typed = _typed_users(raw, name == "train_users")
    checked = raw.select(
        *[F.col(c) for c in raw.columns],
        F.col("date_account_created").alias("raw_created"),
        F.col("timestamp_first_active").alias("raw_active"),
        F.col("date_first_booking").alias("raw_booking"),
    )
    checked = _typed_users(checked, True)
    reason = (
        F.when(F.col("date_account_created").isNull(), F.lit("bad_date_account_created"))
        .when(F.col("timestamp_first_active").isNull(), F.lit("bad_timestamp_first_active"))
    )
    flagged = checked.withColumn("reason", reason).persist()
    good = flagged.where(F.col("reason").isNull()).select(*typed.columns)
    bad = flagged.where(F.col("reason").isNotNull()).select("row_id", "id", "raw_created", "raw_active", "reason")
    bad_booking = flagged.where(F.col("raw_booking").isNotNull() & F.col("date_first_booking").isNull()).count()
    good.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    bad.write.mode("overwrite").parquet(f"{out_dir}/{name}_quarantine")
    report = flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("reason").isNull()).alias("typed_rows"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined_rows"),
        (F.count(F.lit(1)) - F.count_distinct("id")).alias("repeated_ids"),
    ).withColumn("bad_booking_dates", F.lit(bad_booking))
    if other is not None:
        ids = read_table(spark, tables_dir, other).select(F.col("id").alias("_other_id"))
        shared = raw.join(ids, raw["id"] == ids["_other_id"], "left_semi").count()
        report = report.withColumn("ids_in_both_tables", F.lit(shared))
    report.write.mode("overwrite").parquet(f"{out_dir}/{name}_report")
    flagged.unpersist()
    return spark.read.parquet(f"{out_dir}/{name}")


def load_user_sessions(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """The log as typed rows (NaN seconds as NULL) plus a validation report."""
    from tripcast.operators.order import repeats_of_previous_row
    from tripcast.plans.sessions import LINE_COLUMNS

    log = read_table(spark, tables_dir, "user_sessions")
    log.write.mode("overwrite").parquet(f"{out_dir}/user_sessions")
    typed = spark.read.parquet(f"{out_dir}/user_sessions")
    ids = read_table(spark, tables_dir, "train_users").select("id").unionByName(read_table(spark, tables_dir, "test_users").select("id"))
    known = typed.where(F.col("user_id").isNotNull()).groupBy("user_id").count()
    unknown_rows = known.join(ids, known["user_id"] == ids["id"], "left_anti").agg(F.sum("count")).first()[0] or 0
    repeated = repeats_of_previous_row(typed, "row_id", LINE_COLUMNS).count()
    report = typed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("user_id").isNull()).alias("null_user_rows"),
        F.count_if(F.col("secs_elapsed") < 0).alias("negative_secs_rows"),
    ).withColumn("unknown_user_rows", F.lit(unknown_rows)).withColumn("repeated_line_rows", F.lit(repeated))
    report.write.mode("overwrite").parquet(f"{out_dir}/user_sessions_report")
    return typed


def load_age_gender_buckets(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Population buckets, validated: unique key, no NULL, no negative population, year 2015."""
    df = read_table(spark, tables_dir, "age_gender_buckets")
    key = ["age_bucket", "country_destination", "gender"]
    bad = df.agg(
        (F.count(F.lit(1)) - F.count_distinct(*key)).alias("repeated_keys"),
        F.count_if(F.greatest(*[F.col(c).isNull() for c in df.columns])).alias("null_rows"),
        F.count_if(F.col("population_in_thousands") < 0).alias("negative_rows"),
        F.count_if(F.col("year") != 2015.0).alias("bad_year_rows"),
    ).first()
    problems = {k: v for k, v in bad.asDict().items() if v}
    if problems:
        raise ValueError(f"age_gender_buckets failed validation: {problems}")
    df.write.mode("overwrite").parquet(f"{out_dir}/age_gender_buckets")
    return spark.read.parquet(f"{out_dir}/age_gender_buckets")


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    from tripcast.settings import scratch_path

    return out_dir or scratch_path(spark, name)


def load_train_users(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed training users; bad sign-up days or stamps go to the quarantine."""
    return load_users(spark, tables_dir, "train_users", _out(spark, out_dir, "load-train-users"), other="test_users")


def load_test_users(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed test users; also reports ids that occur in the training table."""
    return load_users(spark, tables_dir, "test_users", _out(spark, out_dir, "load-test-users"), other="train_users")


def load_sessions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The typed session log and its validation report."""
    return load_user_sessions(spark, tables_dir, _out(spark, out_dir, "load-user-sessions"))


def load_buckets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The validated population-by-bucket table."""
    return load_age_gender_buckets(spark, tables_dir, _out(spark, out_dir, "load-age-gender-buckets"))
