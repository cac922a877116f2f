"""A training order that mixes sources by weights which change as training goes on.

Every source has a token target.  Within a source, documents stand in a fixed
hash order, and passes over that order repeat until the target is met.  The
source's weight schedule is integrated into the share of its tokens due by each
moment of training; inverting that curve gives each document its position, and
the whole mix is sorted by position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tripcast.settings import bounded_collect

WEIGHTS = (5.0, 2.0, 1.0)
SHARE_OF_ALL = 1.5
MAX_REPEATS = 2
# Documents of one source that a task orders at once.
ROWS_PER_BUCKET = 100_000


@dataclass(frozen=True)
class Plan:
    """One source: its words, its target, and how its weight runs linearly from `begin` to `end` over training."""

    source: str | None
    total: int
    target: float
    begin: float = 1.0
    end: float = 1.0


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def targets(totals: list[int], weights: list[float], wanted: float, max_repeats: float = MAX_REPEATS) -> list[float]:
    """Share `wanted` by weight; what a source can't take (beyond `max_repeats` of its size) goes to the others."""
    out = [0.0] * len(totals)
    open_ = [k for k, n in enumerate(totals) if n > 0]
    while open_:
        unit = max(0.0, wanted - sum(out)) / sum(weights[k] for k in open_)
        full = [k for k in open_ if unit * weights[k] > max_repeats * totals[k]]
        for k in full or open_:
            out[k] = float(max_repeats * totals[k]) if full else unit * weights[k]
        open_ = [k for k in open_ if k not in full] if full else []
    return out


def plan_sources(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE_OF_ALL,
                 schedules: tuple[tuple[float, float], ...] = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))) -> list[Plan]:
    """Targets of all sources, which take `weights` and `schedules` in turn by code point, null last.

    By default heavy sources lead early training and light ones its end.
    Only one row per source reaches the driver.
    """
    rows = bounded_collect(sized.groupBy("source").agg(F.sum("size").alias("total")), what="the list of sources")
    # UTF-8 keeps code point order.
    rows = sorted(rows, key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    totals = [r["total"] for r in rows]
    each = [weights[k % len(weights)] for k in range(len(rows))]
    found = targets(totals, each, share * sum(totals))
    return [Plan(r["source"], r["total"], t, *schedules[k % len(schedules)]) for k, (r, t) in enumerate(zip(rows, found))]


def _moment(due: Column, begin: Column, end: Column) -> Column:
    """When a source whose weight runs from `begin` to `end` has spent the share `due` of its tokens.

    The share spent by t is (begin t + (end - begin) t^2 / 2) / ((begin + end) / 2).
    """
    slope, area = end - begin, due * (begin + end) / 2
    # The root in this form also holds for a slope of 0.
    return 2 * area / (begin + F.sqrt(F.greatest(begin * begin + 2 * slope * area, F.lit(0.0))))


def schedule(sized: DataFrame, plans: list[Plan]) -> DataFrame:
    """Adds source_size, target, copies (times taken) and moments (when, for each copy, from 0 to 1).

    `sized` has doc_id, source and size.  The running word count of a source is
    built from sums per hash bucket, so no task sees more than a bucket.
    Documents without words are never taken.  Equal rows are told apart only by
    their number.
    """
    spark = sized.sparkSession
    fields = "source string, source_size bigint, target double, begin double, end double"
    table = spark.createDataFrame([(p.source, p.total, p.target, p.begin, p.end) for p in plans], fields)
    keyed = sized.withColumn("_key", F.xxhash64("doc_id", "size"))
    bits = max(0, int(sized.count() // ROWS_PER_BUCKET)).bit_length()
    keyed = keyed.withColumn("_bucket", F.shiftright("_key", 63 - bits))
    sums = keyed.groupBy("source", "_bucket").agg(F.sum("size").alias("_sum"))
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
    starts = starts.join(F.broadcast(table), starts["source"].eqNullSafe(table["source"])).drop(table["source"])
    starts = starts.select(F.col("source").alias("_source"), F.col("_bucket").alias("_start"), "_before",
                           "source_size", "target", "begin", "end")
    within = Window.partitionBy("source", "_bucket").orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = keyed.withColumn("_offset", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(starts, placed["source"].eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_start")))
    offset = F.col("_before") + F.col("_offset")
    whole = F.floor(F.col("target") / F.col("source_size"))
    # The last pass ends at the document whose middle lies beyond the target.
    more = whole * F.col("source_size") + offset + F.col("size") / 2 < F.col("target")
    copies = F.when(F.col("size") > 0, whole + more.cast("int")).otherwise(0).cast("int")
    due = lambda k: F.least((k * F.col("source_size") + offset) / F.col("target"), F.lit(1.0))
    moments = F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1),
                                                      lambda k: _moment(due(k), F.col("begin"), F.col("end"))))
    placed = placed.withColumn("copies", copies)
    placed = placed.withColumn("moments", F.coalesce(moments, F.array().cast(T.ArrayType(T.DoubleType()))))
    return placed.drop("_key", "_bucket", "_offset", "_source", "_start", "_before", "begin", "end")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE_OF_ALL) -> DataFrame:
    """The mix itself: the columns of `docs`, one row per copy taken, in training order across partitions."""
    packed = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), packed)
    plans = plan_sources(sized, weights, share)
    if not plans:
        return docs
    taken = schedule(sized, plans).select("_row", "doc_id", F.explode("moments").alias("_at"))
    return taken.repartitionByRange("_at", "doc_id").sortWithinPartitions("_at", "doc_id").select("_row.*")
