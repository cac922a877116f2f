"""Jobs over the log that stamps each action with its time: visits, active hours, features known before booking.

No job orders a user's raw lines.  Lines are first counted per user and clock slot or
day, inside each task, so a user with a large share of the log becomes as many rows as the
log has slots, whatever the number of its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.functions.dates import clock_seconds, parse_iso_date, weekday_text
from tripcast.operators.aggregate import unpivot_values
from tripcast.plans.sessions import logged, sorted_map
from tripcast.plans.users import stacked
from tripcast.sources.tables import read_timed_sessions

# A pause of so many seconds begins a new visit.
VISIT_GAP = 3600


def split_visits(log: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Visits of each user of `log` (user_id, event_time): a new one begins after a pause of `gap` seconds or more.

    Two actions in one slot of `gap` seconds always belong to one visit, so the lines are reduced to
    the first and last time of each slot before anything is put in order.
    """
    slot = F.floor(clock_seconds("event_time") / gap).alias("_slot")
    slots = logged(log).groupBy("user_id", slot).agg(F.min("event_time").alias("_from"), F.max("event_time").alias("_to"), F.count(F.lit(1)).alias("_n"))
    in_time = Window.partitionBy("user_id").orderBy("_slot")
    pause = clock_seconds("_from") - clock_seconds(F.lag("_to").over(in_time))
    slots = slots.withColumn("_new", F.when(pause < gap, 0).otherwise(1))
    visits = slots.withColumn("visit_no", F.sum("_new").over(in_time)).groupBy("user_id", "visit_no").agg(
        F.min("_from").alias("visit_start"), F.max("_to").alias("visit_end"), F.sum("_n").alias("n_actions")
    )
    return visits.select(
        "*", (clock_seconds("visit_end") - clock_seconds("visit_start")).cast("double").alias("length_secs"),
        F.max("visit_no").over(Window.partitionBy("user_id")).alias("n_visits"),
    )


def session_gap_sessionization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's visits in time order, with their number of actions and length."""
    return split_visits(read_timed_sessions(spark, tables_dir))


SESSION_GAP_SESSIONIZATION_SQL = """
WITH g AS (SELECT user_id, event_time, lag(event_time) OVER w AS before FROM timed_sessions WHERE user_id IS NOT NULL
           WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
v AS (SELECT user_id, event_time, sum(CASE WHEN epoch(event_time) - epoch(before) < 3600 THEN 0 ELSE 1 END)
        OVER (PARTITION BY user_id ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS visit_no FROM g),
s AS (SELECT user_id, CAST(visit_no AS BIGINT) AS visit_no, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS n_actions
      FROM v GROUP BY 1, 2)
SELECT *, epoch(visit_end) - epoch(visit_start) AS length_secs, max(visit_no) OVER (PARTITION BY user_id) AS n_visits FROM s
"""


def time_of_day_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many actions each user has in each hour and on each weekday, and the busiest hour."""
    log = logged(read_timed_sessions(spark, tables_dir))
    hour = F.hour("event_time")
    cells = log.groupBy("user_id", hour.cast("string").alias("hour"), weekday_text("event_time").alias("weekday")).agg(F.count(F.lit(1)).alias("_n"))
    entries = unpivot_values(cells, ["user_id"], ["hour", "weekday"], extra=["_n"])
    entries = entries.groupBy("user_id", "source_column", "value").agg(F.sum("_n").alias("n"))
    is_hour = F.col("source_column") == "hour"
    busiest = F.max(F.when(is_hour, F.struct("n", (-F.col("value").cast("bigint")).alias("h"))))
    return entries.groupBy("user_id").agg(
        F.sum(F.when(is_hour, F.col("n"))).alias("n_actions"), sorted_map("hour", "n").alias("hour_counts"),
        sorted_map("weekday", "n").alias("weekday_counts"), (-busiest["h"]).alias("peak_hour"),
    )


TIME_OF_DAY_FEATURES_SQL = """
WITH t AS (SELECT user_id, hour(event_time) AS h, dayofweek(event_time) AS d FROM timed_sessions WHERE user_id IS NOT NULL),
h AS (SELECT user_id, h, count(*) AS n FROM t GROUP BY 1, 2),
d AS (SELECT user_id, d, count(*) AS n FROM t GROUP BY 1, 2),
hs AS (SELECT user_id, CAST(sum(n) AS BIGINT) AS n_actions, map(list(CAST(h AS VARCHAR) ORDER BY h), list(n ORDER BY h)) AS hour_counts,
              first(h ORDER BY n DESC, h) AS peak_hour FROM h GROUP BY 1),
ds AS (SELECT user_id, map(list(CAST(d AS VARCHAR) ORDER BY d), list(n ORDER BY d)) AS weekday_counts FROM d GROUP BY 1)
SELECT * FROM hs JOIN ds USING (user_id)
"""


def features_before(users: DataFrame, log: DataFrame, until: str) -> DataFrame:
    """`users` (with id) and what `log` holds of each of them before the date in column `until`, or at all where it is NULL.

    As whole days count or don't, the log is counted per day first, and only these counts meet the users.
    """
    days = logged(log).withColumn("_day", F.to_date("event_time")).withColumn("line", F.lit("all"))
    days = unpivot_values(days, ["user_id", "_day"], ["line", "action", "action_type"]).where(F.col("value").isNotNull())
    days = days.groupBy("user_id", "_day", "source_column", "value").agg(F.count(F.lit(1)).alias("_n"))
    known = users.select("id", until).join(days, F.col("id") == F.col("user_id")).where(F.col(until).isNull() | (F.col("_day") < F.col(until)))
    counts = known.groupBy("id", "source_column", "value").agg(F.sum("_n").alias("n"), F.count(F.lit(1)).alias("_days"))
    all_lines = F.col("source_column") == "line"
    found = counts.groupBy("id").agg(
        F.max(F.when(all_lines, F.col("n"))).alias("n_actions"), F.max(F.when(all_lines, F.col("_days"))).alias("n_active_days"),
        sorted_map("action", "n").alias("action_counts"), sorted_map("action_type", "n").alias("action_type_counts"),
    )
    return users.drop(until).join(found, "id", "left")


def pre_booking_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's actions before the day of the first booking, so that models can't learn from what follows it.

    Users whose booking date is not a real day have no known cut-off and are left out.
    """
    users = stacked(spark, tables_dir).withColumn("_booked", parse_iso_date("date_first_booking"))
    users = users.where(F.col("date_first_booking").isNull() | F.col("_booked").isNotNull())
    return features_before(users.select("id", "country_destination", "_booked"), read_timed_sessions(spark, tables_dir), "_booked")


PRE_BOOKING_FEATURES_SQL = """
WITH u AS (SELECT id, country_destination, date_first_booking AS b FROM train_users UNION ALL SELECT id, NULL, date_first_booking FROM test_users),
k AS (SELECT id, country_destination, CAST(try_strptime(b, '%Y-%m-%d') AS TIMESTAMP) AS b FROM u
      WHERE b IS NULL OR try_strptime(b, '%Y-%m-%d') IS NOT NULL),
l AS (SELECT k.id, t.* FROM k JOIN timed_sessions t ON t.user_id = k.id WHERE k.b IS NULL OR t.event_time < k.b),
n AS (SELECT id, count(*) AS n_actions, count(DISTINCT CAST(event_time AS DATE)) AS n_active_days FROM l GROUP BY 1),
a AS (SELECT id, map(list(action), list(n)) AS m FROM (SELECT id, action, count(*) AS n FROM l WHERE action IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
y AS (SELECT id, map(list(action_type), list(n)) AS m FROM (SELECT id, action_type, count(*) AS n FROM l WHERE action_type IS NOT NULL GROUP BY 1, 2) GROUP BY 1)
SELECT k.id, k.country_destination, n_actions, n_active_days,
  CASE WHEN n.id IS NOT NULL THEN coalesce(a.m, MAP {}) END AS action_counts,
  CASE WHEN n.id IS NOT NULL THEN coalesce(y.m, MAP {}) END AS action_type_counts
FROM k LEFT JOIN n USING (id) LEFT JOIN a USING (id) LEFT JOIN y USING (id)
"""
