"""Shared constants and session-level helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Text the user export writes for an unknown category.
UNKNOWN = "-unknown-"
# Fill values of the kernel-SVM job: text, float, integer and date.
FILL_TEXT = "-NONE-"
FILL_FLOAT = -1.0
FILL_INT = -1
FILL_DATE = "1970-01-01"

# Largest vocabulary or lookup that may be collected to the Spark driver.
MAX_DRIVER_ROWS = 200_000
# Largest table that may be broadcast to every executor by an explicit hint.
MAX_BROADCAST_ROWS = 2_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the SparkContext checkpoint dir);
    there is no fallback to a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/tripcast/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make `DataFrame.checkpoint()` write into the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def bounded_collect(df: DataFrame, limit: int = MAX_DRIVER_ROWS, what: str = "table"):
    """Collect a table that must be small, failing loudly when it is not."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; refusing to collect it")
    return rows


def broadcast_if_small(df: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after counting that the table is within `limit` rows.

    Past the limit the table is returned unhinted and Spark plans a shuffle join.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
