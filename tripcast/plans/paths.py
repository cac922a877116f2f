"""What users do on the site on their way to a first booking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.functions.dates import clock_seconds, parse_iso_date
from tripcast.plans.sessions import logged
from tripcast.plans.timed import VISIT_GAP
from tripcast.sources.tables import read_timed_sessions, read_train_users

# Stretches of time, in visit gaps, in which a user's lines are put in order.
GAPS_PER_STRETCH = 12


def action_runs(log: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """user_id, action_1, action_2 and action_3 for each run of three consecutive actions within one visit.

    Lines of `log` that are equal in all columns but row_id count once, lines without an action not at
    all.  A visit ends at a pause of `gap` seconds or more.  Each user's lines are put in order within
    stretches of time, so a busy user is spread over many tasks.  A run reaches back less than two
    gaps, so each stretch also gets the lines of the last two gaps before it and misses no run.
    """
    stretch = GAPS_PER_STRETCH * gap
    clock = clock_seconds("event_time")
    own = F.floor(clock / stretch)
    late = clock - own * stretch >= stretch - 2 * gap
    content = [c for c in log.columns if c != "row_id"]
    places = F.when(late, F.array(own, own + 1)).otherwise(F.array(own))
    lines = logged(log).where(F.col("action").isNotNull()).withColumn("_stretch", F.explode(places))
    # Repeated lines share a user and a time, so that they are found without sending the log again.
    lines = lines.repartition("user_id", "_stretch").groupBy("user_id", "_stretch", *[c for c in content if c != "user_id"]).agg(F.min("row_id").alias("row_id"))
    in_time = Window.partitionBy("user_id", "_stretch").orderBy("event_time", "row_id")
    lines = lines.select("user_id", "_stretch", "event_time", "row_id", "action", clock.alias("_at"))
    for back in (1, 2):
        lines = lines.withColumn(f"_action_{back}", F.lag("action", back).over(in_time)).withColumn(f"_at_{back}", F.lag("_at", back).over(in_time))
    together = (F.col("_at") - F.col("_at_1") < gap) & (F.col("_at_1") - F.col("_at_2") < gap)
    runs = lines.where(together & (F.floor(F.col("_at") / stretch) == F.col("_stretch")))
    return runs.select("user_id", F.col("_action_2").alias("action_1"), F.col("_action_1").alias("action_2"), F.col("action").alias("action_3"))


def pre_booking_action_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of three actions before the day of the first booking, and how many of the users with each go on to book.

    Users whose booking date is not a real day have no known cut-off and are left out.
    """
    booked = parse_iso_date("date_first_booking")
    users = read_train_users(spark, tables_dir).where(F.col("date_first_booking").isNull() | booked.isNotNull()).select("id", booked.alias("_booked"))
    log = read_timed_sessions(spark, tables_dir)
    known = log.join(users, F.col("id") == F.col("user_id")).where(F.col("_booked").isNull() | (F.to_date("event_time") < F.col("_booked")))
    path = ["action_1", "action_2", "action_3"]
    runs = action_runs(known.select(*log.columns)).distinct()
    found = runs.join(users, F.col("id") == F.col("user_id")).groupBy(*path).agg(F.count(F.lit(1)).alias("n_users"), F.count("_booked").alias("n_bookers"))
    return found.withColumn("booking_rate", F.col("n_bookers") / F.col("n_users"))


PRE_BOOKING_ACTION_PATHS_SQL = """
WITH u AS (SELECT id, CAST(try_strptime(date_first_booking, '%Y-%m-%d') AS TIMESTAMP) AS b FROM train_users
           WHERE date_first_booking IS NULL OR try_strptime(date_first_booking, '%Y-%m-%d') IS NOT NULL),
l AS (SELECT u.id, u.b, t.* EXCLUDE (row_id), min(t.row_id) AS row_id FROM u JOIN timed_sessions t ON t.user_id = u.id
      WHERE (u.b IS NULL OR t.event_time < u.b) AND t.action IS NOT NULL GROUP BY ALL),
g AS (SELECT id, b, action AS action_3, lag(action) OVER w AS action_2, lag(action, 2) OVER w AS action_1, epoch(event_time) AS t3,
             epoch(lag(event_time) OVER w) AS t2, epoch(lag(event_time, 2) OVER w) AS t1
      FROM l WINDOW w AS (PARTITION BY id ORDER BY event_time, row_id)),
p AS (SELECT DISTINCT id, b, action_1, action_2, action_3 FROM g WHERE t3 - t2 < 3600 AND t2 - t1 < 3600)
SELECT action_1, action_2, action_3, count(*) AS n_users, count(b) AS n_bookers, count(b) / count(*) AS booking_rate FROM p GROUP BY 1, 2, 3
"""
