"""What the population statistics say about each user's age group and gender."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions import clean_age
from tripcast.plans.users import stacked
from tripcast.sources.tables import read_age_gender_buckets


def bucket_bounds(bucket: Column) -> tuple[Column, Column]:
    """First age of a bucket such as '25-29' or '100+', and the first age after it.

    An open bucket ends at infinity.  Both are NULL for any other text.
    """
    low, high, is_open = (F.regexp_extract(bucket, r"^([0-9]+)(?:-([0-9]+)|([+]))$", k) for k in (1, 2, 3))
    known = low != ""
    after = F.when(is_open == "+", F.lit(float("inf"))).otherwise(F.when(high != "", high.cast("double")) + 1)
    return F.when(known, low.cast("double")), F.when(known, after)


def shares_by_country(people: DataFrame, buckets: DataFrame) -> DataFrame:
    """Population of each country in the bucket and gender of each row of `people` (age, gender), and its share of all countries."""
    first, after = bucket_bounds(F.col("age_bucket"))
    ranges = buckets.select(F.lower("gender").alias("_g"), first.alias("_from"), after.alias("_to"), "country_destination", "population_in_thousands")
    met = people.join(ranges, (F.lower("gender") == F.col("_g")) & (F.col("age") >= F.col("_from")) & (F.col("age") < F.col("_to")))
    sums = met.groupBy("age", "gender", "country_destination").agg(F.sum("population_in_thousands").alias("population_in_thousands"))
    totals = sums.groupBy("age", "gender").agg(F.sum("population_in_thousands").alias("_all"))
    share = F.try_divide("population_in_thousands", "_all")
    return sums.join(totals, ["age", "gender"]).select("age", "gender", "country_destination", "population_in_thousands", share.alias("population_share"))


def user_population_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population of each destination in the user's own age group and gender.

    Ranges are looked up once for each pair of age and gender, and the users then join on equal values.
    """
    users = stacked(spark, tables_dir).select("id", clean_age("age").alias("age"), "gender").where("age is not null and gender is not null")
    shares = shares_by_country(users.select("age", "gender").distinct(), read_age_gender_buckets(spark, tables_dir))
    return users.join(shares, ["age", "gender"]).select("id", "country_destination", "population_in_thousands", "population_share")


USER_POPULATION_FEATURES_SQL = """
WITH u AS (SELECT id, age, gender FROM train_users UNION ALL SELECT id, age, gender FROM test_users),
c AS (SELECT id, lower(gender) AS gender, CASE WHEN age > 500 THEN 2015 - age ELSE age END AS age FROM u),
b AS (SELECT *, CAST(regexp_extract(age_bucket, '^([0-9]+)', 1) AS DOUBLE) AS low,
        CASE WHEN age_bucket LIKE '%+' THEN 1e9 ELSE CAST(regexp_extract(age_bucket, '-([0-9]+)$', 1) AS DOUBLE) + 1 END AS high
      FROM age_gender_buckets WHERE regexp_full_match(age_bucket, '[0-9]+([+]|-[0-9]+)')),
s AS (SELECT c.id, b.country_destination, sum(population_in_thousands) AS population_in_thousands
      FROM c JOIN b ON lower(b.gender) = c.gender AND c.age >= b.low AND c.age < b.high WHERE c.age BETWEEN 18 AND 100 GROUP BY 1, 2)
SELECT *, population_in_thousands / nullif(sum(population_in_thousands) OVER (PARTITION BY id), 0) AS population_share FROM s
"""
