"""Clustering jobs over complete, sentinel-free training users.

The matrix: every column except id and row_id (label included), dates as
epoch seconds, other text coded 1, 2, ... per column by first appearance in
row order.  Rows are clustered with Spark ML k-means; columns are clustered
from their pairwise distances; tiles reduce the matrix to a bounded grid of
(row bin, feature) means for plotting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions import date_epoch_seconds, parse_iso_date
from tripcast.models.kmeans import kmeans_from_distances, kmeans_rows, pair_distances
from tripcast.operators.encode import ordinal_codes, replace_by_codes
from tripcast.operators.filters import drop_null_rows, drop_sentinel_rows, keep_valid_dates
from tripcast.operators.order import with_position
from tripcast.plans.classify import materialise
from tripcast.settings import scratch_path
from tripcast.sources.tables import read_train_users

CLUSTER_TEXT_COLUMNS = [
    "gender", "signup_method", "language", "affiliate_channel", "affiliate_provider",
    "first_affiliate_tracked", "signup_app", "first_device_type", "first_browser", "country_destination",
]
CLUSTER_FEATURES = [
    "date_account_created", "timestamp_first_active", "date_first_booking", "gender", "age", "signup_method",
    "signup_flow", "language", "affiliate_channel", "affiliate_provider", "first_affiliate_tracked",
    "signup_app", "first_device_type", "first_browser", "country_destination",
]
DATE_COLS = ["date_account_created", "date_first_booking"]


def cluster_rows(train: DataFrame) -> DataFrame:
    """Training rows with no NULL, no invalid date text and no '-unknown-' cell."""
    return keep_valid_dates(drop_sentinel_rows(drop_null_rows(train)), DATE_COLS)


def cluster_matrix(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """(id, row_id, 15 numeric features) with per-column codes looked up from `codes`."""
    dates = {c: date_epoch_seconds(parse_iso_date(c)) for c in DATE_COLS}
    coded = replace_by_codes(rows.withColumns(dates), CLUSTER_TEXT_COLUMNS, codes)
    return coded.select("id", "row_id", *[F.col(c) if c in DATE_COLS else F.col(c).cast("double").alias(c) for c in CLUSTER_FEATURES])


def _matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = cluster_rows(read_train_users(spark, tables_dir))
    codes = materialise(ordinal_codes(rows, CLUSTER_TEXT_COLUMNS, "row_id"), "cluster-codes")
    return cluster_matrix(rows, codes).cache()


def per_column_value_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-column codes by first appearance over the clustering rows."""
    rows = cluster_rows(read_train_users(spark, tables_dir))
    return ordinal_codes(rows, CLUSTER_TEXT_COLUMNS, "row_id")


PER_COLUMN_VALUE_CODES_SQL = """
WITH r AS (SELECT * FROM train_users WHERE id IS NOT NULL AND date_account_created IS NOT NULL AND timestamp_first_active IS NOT NULL
  AND date_first_booking IS NOT NULL AND gender IS NOT NULL AND age IS NOT NULL AND NOT isnan(age) AND signup_method IS NOT NULL
  AND signup_flow IS NOT NULL AND language IS NOT NULL AND affiliate_channel IS NOT NULL AND affiliate_provider IS NOT NULL
  AND first_affiliate_tracked IS NOT NULL AND signup_app IS NOT NULL AND first_device_type IS NOT NULL AND first_browser IS NOT NULL
  AND country_destination IS NOT NULL AND row_id IS NOT NULL
  AND try_strptime(date_account_created, '%Y-%m-%d') IS NOT NULL AND try_strptime(date_first_booking, '%Y-%m-%d') IS NOT NULL
  AND '-unknown-' NOT IN (id, date_account_created, date_first_booking, gender, signup_method, language, affiliate_channel,
     affiliate_provider, first_affiliate_tracked, signup_app, first_device_type, first_browser, country_destination)),
l AS (SELECT 'gender' AS column_name, gender AS value, row_id FROM r UNION ALL SELECT 'signup_method', signup_method, row_id FROM r
  UNION ALL SELECT 'language', language, row_id FROM r UNION ALL SELECT 'affiliate_channel', affiliate_channel, row_id FROM r
  UNION ALL SELECT 'affiliate_provider', affiliate_provider, row_id FROM r UNION ALL SELECT 'first_affiliate_tracked', first_affiliate_tracked, row_id FROM r
  UNION ALL SELECT 'signup_app', signup_app, row_id FROM r UNION ALL SELECT 'first_device_type', first_device_type, row_id FROM r
  UNION ALL SELECT 'first_browser', first_browser, row_id FROM r UNION ALL SELECT 'country_destination', country_destination, row_id FROM r),
f AS (SELECT column_name, value, min(row_id) AS fr FROM l GROUP BY 1, 2)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY fr) AS BIGINT) AS code FROM f
"""


def heatmap_tile_table(matrix: DataFrame, features: list[str], bins: int = 100) -> DataFrame:
    """(row_bin, feature, mean_value, n_rows) over rows in row_id order."""
    pos, n = with_position(matrix, ["row_id"])
    binned = pos.withColumn("row_bin", F.floor(F.col("position") * F.lit(bins) / F.lit(max(n, 1))).cast("bigint"))
    means = binned.groupBy("row_bin").agg(F.count(F.lit(1)).alias("n_rows"), *[F.avg(c).alias(c) for c in features])
    tiles = means.unpivot(["row_bin", "n_rows"], features, "feature", "mean_value")
    return tiles.select("row_bin", "feature", "mean_value", "n_rows")


def heatmap_tiles(spark: SparkSession, tables_dir: str, bins: int = 100) -> DataFrame:
    """The clustering matrix as a bounded grid of row-bin by feature means."""
    return heatmap_tile_table(_matrix(spark, tables_dir), CLUSTER_FEATURES, bins)


def kmeans_user_clusters(matrix: DataFrame, features: list[str], k: int = 3, seed: int = 42, scale: bool = False) -> DataFrame:
    return kmeans_rows(matrix, features, k=k, seed=seed, scale=scale, keep=["id", "row_id"])


def kmeans_user_heatmap(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = 42, bins: int = 100) -> DataFrame:
    """k-means (k = 3) of the unscaled clustering matrix; writes tiles with their clusters as plot data."""
    matrix = _matrix(spark, tables_dir)
    clusters = kmeans_user_clusters(matrix, CLUSTER_FEATURES, k, seed).cache()
    tiles = heatmap_tile_table(matrix, CLUSTER_FEATURES, bins)
    pos, n = with_position(clusters, ["row_id"])
    binned = pos.withColumn("row_bin", F.floor(F.col("position") * F.lit(bins) / F.lit(max(n, 1))).cast("bigint"))
    mix = binned.groupBy("row_bin", "cluster").count().groupBy("row_bin").agg(
        F.max_by("cluster", F.struct("count", -F.col("cluster"))).alias("main_cluster"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("cluster", "count")))).alias("cluster_counts"),
    )
    plot = tiles.join(mix, "row_bin")
    plot.write.mode("overwrite").parquet(scratch_path(spark, "kmeans-heatmap-plot"))
    return clusters.select("id", "cluster")


def kmeans_scaled_user_clusters(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """k-means on standardised attributes without the label, the evident intent of the clustering."""
    feats = [c for c in CLUSTER_FEATURES if c != "country_destination"]
    return kmeans_user_clusters(_matrix(spark, tables_dir), feats, k, seed, scale=True).select("id", "cluster")


def column_pair_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared distances between feature columns of the clustering matrix."""
    return pair_distances(_matrix(spark, tables_dir), CLUSTER_FEATURES)


def kmeans_feature_clusters(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """k-means of the feature columns, each column taken as one point with a coordinate per row."""
    dist = {(r["col_a"], r["col_b"]): r["sq_distance"] for r in column_pair_distances(spark, tables_dir).collect()}
    assign = kmeans_from_distances(CLUSTER_FEATURES, dist, k, seed)
    return spark.createDataFrame([(f, c) for f, c in assign.items()], "feature string, cluster bigint")
