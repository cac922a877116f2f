"""Jobs over the session log: per-user counts, durations, devices, features.

The log is the fact table.  Every job here groups by a key with map-side
combining, so the crawler-like account that holds a large share of the log is
reduced inside each task before anything is shuffled.  Per-user maps are
built from the pre-aggregated (user, column, value) table, whose size per user
is bounded by the vocabularies, not by the user's row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.functions import fill_sentinel_text
from tripcast.operators.aggregate import (
    group_count_nonzero,
    group_stats,
    group_threshold_counts,
    group_top_value,
    unpivot_values,
)
from tripcast.operators.columns import unique_names
from tripcast.operators.order import repeats_of_previous_row
from tripcast.settings import FILL_FLOAT, MAX_DRIVER_ROWS, bounded_collect
from tripcast.sources.tables import SESSION_CATEGORY_COLUMNS, read_sessions, read_test_users, read_train_users

COUNT_COLUMNS = ["action", "action_type", "action_detail"]
STAT_COLUMNS = [
    "secs_sum", "secs_mean", "secs_min", "secs_max", "secs_median", "secs_std", "secs_var",
    "day_pauses", "long_pauses", "short_pauses", "session_length",
]
MAP_COLUMNS = ["action_counts", "action_type_counts", "action_detail_counts", "device_secs"]
SESSION_FEATURE_COLUMNS = ["user_id", *MAP_COLUMNS, "most_used_device", *STAT_COLUMNS]


def logged(df: DataFrame) -> DataFrame:
    """Log rows with a user id."""
    return df.where(F.col("user_id").isNotNull())


def category_entries(log: DataFrame, cols=SESSION_CATEGORY_COLUMNS) -> DataFrame:
    """(user_id, source_column, value, n, secs_sum) for every non-NULL category value."""
    long = unpivot_values(logged(log), ["user_id"], cols, extra=["secs_elapsed"]).where(F.col("value").isNotNull())
    return long.groupBy("user_id", "source_column", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.coalesce(F.sum("secs_elapsed"), F.lit(0.0)).alias("secs_sum"),
    )


def duration_stats(log: DataFrame) -> DataFrame:
    """Per-user gap statistics, pause counts and the non-zero action count."""
    return logged(log).groupBy("user_id").agg(
        *group_stats("secs_elapsed"), *group_threshold_counts("secs_elapsed"), group_count_nonzero("secs_elapsed")
    )


def sorted_map(src: str, value_col: str):
    entries = F.collect_list(F.when(F.col("source_column") == F.lit(src), F.struct(F.col("value"), F.col(value_col))))
    return F.map_from_entries(F.array_sort(entries))


def session_feature_table(log: DataFrame) -> DataFrame:
    """One row per logged user: count maps, seconds per device, top device, statistics."""
    entries = category_entries(log)
    maps = entries.groupBy("user_id").agg(
        sorted_map("action", "n").alias("action_counts"),
        sorted_map("action_type", "n").alias("action_type_counts"),
        sorted_map("action_detail", "n").alias("action_detail_counts"),
        sorted_map("device_type", "secs_sum").alias("device_secs"),
        F.max(F.when(F.col("source_column") == F.lit("device_type"), F.col("value"))).alias("most_used_device"),
    )
    stats = duration_stats(log)
    joined = stats.join(maps, "user_id", "left")
    empty_long = F.create_map().cast("map<string,bigint>")
    empty_double = F.create_map().cast("map<string,double>")
    return joined.select(
        "user_id",
        F.coalesce("action_counts", empty_long).alias("action_counts"),
        F.coalesce("action_type_counts", empty_long).alias("action_type_counts"),
        F.coalesce("action_detail_counts", empty_long).alias("action_detail_counts"),
        F.coalesce("device_secs", empty_double).alias("device_secs"),
        "most_used_device",
        *STAT_COLUMNS,
    )


def session_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, source column and value: the number of log rows, in long form."""
    e = category_entries(read_sessions(spark, tables_dir), COUNT_COLUMNS)
    return e.select("user_id", "source_column", "value", "n")


SESSION_CATEGORY_COUNTS_SQL = """
WITH l AS (
  SELECT user_id, 'action' AS source_column, action AS value FROM user_sessions
  UNION ALL SELECT user_id, 'action_type', action_type FROM user_sessions
  UNION ALL SELECT user_id, 'action_detail', action_detail FROM user_sessions)
SELECT user_id, source_column, value, CAST(count(*) AS BIGINT) AS n FROM l
WHERE user_id IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2, 3
"""


def session_device_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total seconds per user and device type."""
    e = category_entries(read_sessions(spark, tables_dir), ["device_type"])
    return e.select("user_id", F.col("value").alias("device_type"), "secs_sum")


SESSION_DEVICE_SECONDS_SQL = """
SELECT user_id, device_type, coalesce(sum(secs_elapsed), 0.0) AS secs_sum FROM user_sessions
WHERE user_id IS NOT NULL AND device_type IS NOT NULL GROUP BY 1, 2
"""


def session_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user statistics of the gaps between logged actions."""
    return duration_stats(read_sessions(spark, tables_dir)).select("user_id", *STAT_COLUMNS)


SESSION_DURATION_STATS_SQL = """
SELECT user_id, coalesce(sum(secs_elapsed), 0.0) AS secs_sum, avg(secs_elapsed) AS secs_mean,
  min(secs_elapsed) AS secs_min, max(secs_elapsed) AS secs_max, median(secs_elapsed) AS secs_median,
  stddev_samp(secs_elapsed) AS secs_std, var_samp(secs_elapsed) AS secs_var,
  CAST(count(*) FILTER (WHERE secs_elapsed > 86400) AS BIGINT) AS day_pauses,
  CAST(count(*) FILTER (WHERE secs_elapsed > 300000) AS BIGINT) AS long_pauses,
  CAST(count(*) FILTER (WHERE secs_elapsed < 3600) AS BIGINT) AS short_pauses,
  CAST(count(*) FILTER (WHERE secs_elapsed IS DISTINCT FROM 0) AS BIGINT) AS session_length
FROM user_sessions WHERE user_id IS NOT NULL GROUP BY user_id
"""


def user_top_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last device in text order ('most used' as first defined) and the true mode."""
    log = logged(read_sessions(spark, tables_dir))
    return log.groupBy("user_id").agg(
        group_top_value("device_type", "max", "most_used_device"), group_top_value("device_type", "mode", "mode_device")
    )


USER_TOP_DEVICE_SQL = """
WITH c AS (SELECT user_id, device_type, count(*) AS n FROM user_sessions WHERE user_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT user_id, device_type, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, device_type) AS rk
      FROM c WHERE device_type IS NOT NULL)
SELECT u.user_id, (SELECT max(device_type) FROM c c2 WHERE c2.user_id = u.user_id) AS most_used_device,
       r.device_type AS mode_device
FROM (SELECT DISTINCT user_id FROM c) u LEFT JOIN r ON r.user_id = u.user_id AND r.rk = 1
"""


def session_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One feature row per logged user: count maps, device seconds, top device, statistics."""
    return session_feature_table(read_sessions(spark, tables_dir))


def feature_name(source: str, value: str) -> str:
    """Column name of one pivoted session value, prefixed by its source column."""
    return f"{source}={value}"


def pivot_columns(values: dict[str, list[str]]) -> list[Column]:
    """One column per logged value, read from the count maps; its metadata names the source column and the value."""
    map_of = dict(zip(SESSION_CATEGORY_COLUMNS, MAP_COLUMNS))
    pairs = [(src, v) for src in SESSION_CATEGORY_COLUMNS for v in values[src]]
    names = unique_names([feature_name(src, v) for src, v in pairs])
    return [F.element_at(F.col(map_of[src]), F.lit(v)).alias(n, metadata={"column": src, "value": v}) for (src, v), n in zip(pairs, names)]


def session_features_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide session table: one column per action, type, detail and device value.

    Count columns are NULL where the user never logged the value, device
    columns hold seconds; names carry the source column so equal values of two
    columns never collide.  The vocabulary is collected with a size limit.
    """
    log = read_sessions(spark, tables_dir)
    feats = session_feature_table(log)
    vocab = bounded_collect(
        unpivot_values(logged(log), [], SESSION_CATEGORY_COLUMNS).where(F.col("value").isNotNull()).distinct(),
        MAX_DRIVER_ROWS, "session vocabulary",
    )
    by_src = {c: sorted({r["value"] for r in vocab if r["source_column"] == c}) for c in SESSION_CATEGORY_COLUMNS}
    return feats.select("user_id", *pivot_columns(by_src), "most_used_device", *STAT_COLUMNS)


def device_switch_rate(spark: SparkSession, tables_dir: str, rows_per_range: int = 1_000_000) -> DataFrame:
    """How often each user's neighbouring log lines change device; lines without a device are passed over.

    Neighbours are found within ranges of `rows_per_range` row ids, so the lines of a very busy user
    are spread over many tasks.  Each range then hands its last device on to the user's next one.
    """
    log = logged(read_sessions(spark, tables_dir)).select("user_id", "device_type", "row_id", F.floor(F.col("row_id") / rows_per_range).alias("_range"))
    before = F.lag("device_type").over(Window.partitionBy("user_id", "_range").orderBy("row_id"))
    lines = log.where(F.col("device_type").isNotNull()).withColumn("_before", before)
    ranges = lines.groupBy("user_id", "_range").agg(
        F.count("_before").alias("_pairs"), F.count_if(F.col("_before") != F.col("device_type")).alias("_switches"),
        F.min_by("device_type", "row_id").alias("_first"), F.max_by("device_type", "row_id").alias("_last"),
    )
    handed = F.lag("_last").over(Window.partitionBy("user_id").orderBy("_range"))
    ranges = ranges.withColumn("_handed", handed)
    counts = ranges.groupBy("user_id").agg(
        (F.sum("_pairs") + F.count("_handed")).alias("n_pairs"),
        (F.sum("_switches") + F.count_if(F.col("_handed") != F.col("_first"))).alias("n_switches"),
    )
    # Users whose lines all lack a device still get a row.
    counts = log.select("user_id").distinct().join(counts, "user_id", "left").fillna(0, ["n_pairs", "n_switches"])
    return counts.withColumn("switch_rate", F.try_divide(F.col("n_switches").cast("double"), F.col("n_pairs")))


DEVICE_SWITCH_RATE_SQL = """
WITH d AS (SELECT user_id, device_type, lag(device_type) OVER (PARTITION BY user_id ORDER BY row_id) AS before
           FROM user_sessions WHERE user_id IS NOT NULL AND device_type IS NOT NULL),
c AS (SELECT user_id, count(before) AS n_pairs, count(*) FILTER (WHERE before <> device_type) AS n_switches FROM d GROUP BY 1)
SELECT u.user_id, coalesce(n_pairs, 0) AS n_pairs, coalesce(n_switches, 0) AS n_switches,
       CASE WHEN n_pairs > 0 THEN n_switches / n_pairs END AS switch_rate
FROM (SELECT DISTINCT user_id FROM user_sessions WHERE user_id IS NOT NULL) u LEFT JOIN c USING (user_id)
"""


def orphan_session_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session user ids found in neither user table, with row count and first row."""
    log = logged(read_sessions(spark, tables_dir))
    ids = read_train_users(spark, tables_dir).select("id").unionByName(read_test_users(spark, tables_dir).select("id"))
    per_user = log.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.min("row_id").alias("first_row_id")
    )
    return per_user.join(ids, per_user["user_id"] == ids["id"], "left_anti")


ORPHAN_SESSION_USERS_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS n_rows, min(row_id) AS first_row_id FROM user_sessions s
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM train_users UNION SELECT id FROM test_users)
GROUP BY user_id
"""

LINE_COLUMNS = ["user_id", "action", "action_type", "action_detail", "device_type", "secs_elapsed"]


def repeated_session_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows equal (NULL-safe) in every column but row_id to the row just before them."""
    return repeats_of_previous_row(read_sessions(spark, tables_dir), "row_id", LINE_COLUMNS)


REPEATED_SESSION_LINES_SQL = """
WITH o AS (SELECT *, lag(user_id) OVER w AS pu, lag(action) OVER w AS pa, lag(action_type) OVER w AS pt,
  lag(action_detail) OVER w AS pd, lag(device_type) OVER w AS pv, lag(secs_elapsed) OVER w AS ps,
  lag(row_id) OVER w AS pr FROM user_sessions WINDOW w AS (ORDER BY row_id))
SELECT row_id, pr AS previous_row_id FROM o WHERE pr IS NOT NULL
  AND user_id IS NOT DISTINCT FROM pu AND action IS NOT DISTINCT FROM pa AND action_type IS NOT DISTINCT FROM pt
  AND action_detail IS NOT DISTINCT FROM pd AND device_type IS NOT DISTINCT FROM pv AND secs_elapsed IS NOT DISTINCT FROM ps
"""


def pivot_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values that occur in two or more pivoted session columns."""
    log = logged(read_sessions(spark, tables_dir))
    long = unpivot_values(log, [], SESSION_CATEGORY_COLUMNS).where(F.col("value").isNotNull()).distinct()
    pos = F.create_map(*[x for i, c in enumerate(SESSION_CATEGORY_COLUMNS) for x in (F.lit(c), F.lit(i))])
    g = long.groupBy("value").agg(
        F.array_sort(F.collect_list(F.struct(F.element_at(pos, F.col("source_column")).alias("p"), F.col("source_column").alias("c")))).alias("_cols")
    )
    return g.where(F.size("_cols") >= 2).select(
        "value", F.transform("_cols", lambda e: e["c"]).alias("columns"), F.size("_cols").cast("bigint").alias("n_columns")
    )


def filled(log: DataFrame) -> DataFrame:
    """The log with the sentinel renamed and NULLs filled, as the kernel-SVM job uses it."""
    return log.select(
        *[fill_sentinel_text(c).alias(c) for c in ["user_id", *SESSION_CATEGORY_COLUMNS]],
        F.coalesce(F.col("secs_elapsed"), F.lit(FILL_FLOAT)).alias("secs_elapsed"),
        "row_id",
    )


def filled_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row with '-unknown-' and NULL text as '-NONE-' and NULL seconds as -1."""
    return filled(read_sessions(spark, tables_dir))


FILLED_SESSIONS_SQL = """
SELECT coalesce(nullif(user_id, '-unknown-'), '-NONE-') AS user_id, coalesce(nullif(action, '-unknown-'), '-NONE-') AS action,
  coalesce(nullif(action_type, '-unknown-'), '-NONE-') AS action_type, coalesce(nullif(action_detail, '-unknown-'), '-NONE-') AS action_detail,
  coalesce(nullif(device_type, '-unknown-'), '-NONE-') AS device_type,
  coalesce(CASE WHEN isnan(secs_elapsed) THEN NULL ELSE secs_elapsed END, -1.0) AS secs_elapsed, row_id
FROM user_sessions
"""


def session_activity_by_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training label: users, users with log rows, and their mean activity."""
    train = read_train_users(spark, tables_dir).select("id", F.col("country_destination").alias("country"))
    stats = duration_stats(read_sessions(spark, tables_dir)).select("user_id", "session_length", "secs_sum")
    j = train.join(stats, train["id"] == stats["user_id"], "left")
    return j.groupBy("country").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_users"),
        F.count("user_id").cast("bigint").alias("n_with_sessions"),
        F.avg("session_length").alias("mean_session_length"),
        F.avg("secs_sum").alias("mean_secs_sum"),
    )


SESSION_ACTIVITY_BY_DESTINATION_SQL = """
WITH s AS (SELECT user_id, count(*) FILTER (WHERE secs_elapsed IS DISTINCT FROM 0) AS sl, coalesce(sum(secs_elapsed), 0.0) AS ss
           FROM user_sessions WHERE user_id IS NOT NULL GROUP BY 1)
SELECT country_destination AS country, CAST(count(*) AS BIGINT) AS n_users, CAST(count(s.user_id) AS BIGINT) AS n_with_sessions,
       avg(sl) AS mean_session_length, avg(ss) AS mean_secs_sum
FROM train_users t LEFT JOIN s ON s.user_id = t.id GROUP BY 1
"""


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate per-user quartiles and 90th percentile of the gaps (GK sketches).

    Each value is one of the user's own durations within 0.001 n positions of
    the exact one; a user with fewer than a few thousand values is exact.
    """
    log = logged(read_sessions(spark, tables_dir))
    q = F.percentile_approx("secs_elapsed", [0.25, 0.5, 0.75, 0.9], 1000)
    g = log.groupBy("user_id").agg(q.alias("_q"))
    return g.select("user_id", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])])


def approx_distinct_actions_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of each user's distinct actions, capped by its action rows."""
    log = logged(read_sessions(spark, tables_dir))
    g = log.groupBy("user_id").agg(
        F.approx_count_distinct("action", 0.04).alias("_d"), F.count("action").alias("_n")
    )
    return g.select("user_id", F.least("_d", "_n").cast("bigint").alias("n_actions_approx"))


def approx_frequent_actions(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Actions making up at least `support` of all logged actions, with their counts.

    Per-action counts are combined map-side, so the cost is one partial
    aggregation whatever the vocabulary size; the counts are exact, which is
    within any count tolerance.
    """
    log = read_sessions(spark, tables_dir).where(F.col("action").isNotNull())
    counts = log.groupBy("action").agg(F.count(F.lit(1)).cast("bigint").alias("n_approx"))
    total = counts.agg(F.sum("n_approx")).first()[0] or 0
    return counts.where(F.col("n_approx") >= F.lit(support * total))


def approx_users_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the distinct users seen on each device type."""
    log = read_sessions(spark, tables_dir).where(F.col("device_type").isNotNull())
    return log.groupBy("device_type").agg(F.approx_count_distinct("user_id", 0.01).cast("bigint").alias("n_users_approx"))


PIVOT_NAME_COLLISIONS_SQL = """
WITH l AS (
  SELECT DISTINCT 0 AS p, 'action' AS c, action AS value FROM user_sessions WHERE user_id IS NOT NULL AND action IS NOT NULL
  UNION SELECT DISTINCT 1, 'action_type', action_type FROM user_sessions WHERE user_id IS NOT NULL AND action_type IS NOT NULL
  UNION SELECT DISTINCT 2, 'action_detail', action_detail FROM user_sessions WHERE user_id IS NOT NULL AND action_detail IS NOT NULL
  UNION SELECT DISTINCT 3, 'device_type', device_type FROM user_sessions WHERE user_id IS NOT NULL AND device_type IS NOT NULL)
SELECT value, list(c ORDER BY p) AS columns, CAST(count(*) AS BIGINT) AS n_columns FROM l GROUP BY value HAVING count(*) >= 2
"""
