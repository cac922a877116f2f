"""Incremental refresh of the model-ready user feature table.

New user rows and new log lines arrive in batches, in any interleaving.  The
session side keeps the log lines as they came, which needs no shuffle; the
user side keeps the latest row per id.  Each batch rebuilds the features of
the known users it touched (new users, and users with new log lines) from
their lines and upserts them by id.  A user whose log lines came before its
user row is complete as soon as the row arrives.  Progress is the highest
applied batch id, stored with the tables, so a restart skips what is done and
a replayed batch rewrites the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.plans.features import user_feature_table
from tripcast.plans.sessions import logged
from tripcast.plans.users import STACKED_COLUMNS
from tripcast.streaming.keyed_table import KeyedBatchTable
from tripcast.streaming.sessions import LINE_COLUMNS, lines_of


class UserFeatureRefresh:
    """Stateful incremental builder of `user_features`, stored under `state_dir`."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.users = KeyedBatchTable(f"{state_dir}/users", ["id"])
        self.lines = KeyedBatchTable(f"{state_dir}/lines", ["user_id"], snapshot_every=None)
        self.features = KeyedBatchTable(f"{state_dir}/features", ["id"])
        self.progress = KeyedBatchTable(f"{state_dir}/progress", ["one"])

    def last_applied(self) -> int:
        cur = self.progress.current(self.spark)
        return -1 if cur is None else int(cur.agg(F.max("batch_id")).first()[0])

    def apply(self, batch_id: int, train: DataFrame | None = None, test: DataFrame | None = None, log: DataFrame | None = None) -> None:
        """Apply one arrival batch; batches at or below the last applied id are skipped."""
        if batch_id <= self.last_applied():
            return
        spark = self.spark
        parts = []
        if train is not None:
            parts.append(train.withColumn("is_train", F.lit(True)))
        if test is not None:
            parts.append(test.withColumn("is_train", F.lit(False)))
        if parts:
            new_users = parts[0]
            for p in parts[1:]:
                new_users = new_users.unionByName(p, allowMissingColumns=True)
            self.users.write(new_users.select(*STACKED_COLUMNS), batch_id)
        if log is not None:
            self.lines.write(logged(log).select(*LINE_COLUMNS), batch_id)
        users = self.users.current(spark, before=batch_id + 1)
        if users is not None and (parts or log is not None):
            touched = [self.users.batch(spark, batch_id).select("id")] if parts else []
            if log is not None:
                touched.append(self.lines.batch(spark, batch_id).select(F.col("user_id").alias("id")))
            ids = reduce(DataFrame.union, touched).distinct()
            self.features.write(self._features(users.join(ids, "id", "left_semi")), batch_id)
        self.progress.write(spark.createDataFrame([("p", batch_id)], "one string, batch_id bigint"), batch_id)

    def _features(self, users: DataFrame) -> DataFrame:
        lines = self.lines.all_rows(self.spark)
        if lines is None:
            lines = self.spark.createDataFrame([], "user_id string, action string, action_type string, action_detail string, device_type string, secs_elapsed double")
        return user_feature_table(users, lines_of(lines, users.select(F.col("id").alias("user_id"))))

    def table(self) -> DataFrame | None:
        """The current user feature table: one row per id."""
        return self.features.current(self.spark)
