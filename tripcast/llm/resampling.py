"""Importance resampling: draw the documents that read most like a target text collection.

Each text becomes a bag of hashed word n-grams.  How much more often a bucket of
n-grams occurs in the target than in the corpus is its gain, and a document's weight
is the sum of its gains.  Seeded Gumbel noise added to the weights turns "take the
highest scores" into drawing without replacement by weight (Xie et al., 2023).

The scores are stored.  The lowest score drawn is found by narrowing a range of
numbers with exact counts, and only the drawn documents are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.llm.words import Words, crc32_on, text_pieces
from tripcast.settings import ensure_checkpoint_dir

BUCKETS = 10_000
LONGEST = 3
# Thresholds counted in one pass over the scores.
PROBES = 31


def in_plain_word(raw: np.ndarray) -> np.ndarray:
    """True for digits, lower-case letters and every byte beyond ASCII."""
    table = np.zeros(256, dtype=bool)
    table[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
    return table[raw]


def ngram_buckets(words: Words, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, bucket) of all runs of 1 to `LONGEST` words, for each length; a bucket is CRC-32 modulo `buckets`."""
    blank = np.array([0x20], dtype=np.uint8)
    crc = crc32_on(np.zeros(len(words.start), np.uint32), words.raw, words.start, words.end)
    at = np.arange(len(words.start))
    for n in range(1, LONGEST + 1):
        yield words.text[at], crc % np.uint32(buckets)
        if n == LONGEST:
            return
        keep = at + n < len(words.text)
        keep[keep] = words.text[at[keep] + n] == words.text[at[keep]]
        at, crc = at[keep], crc[keep]
        crc = crc32_on(crc, blank, np.zeros(len(at), np.int64), np.ones(len(at), np.int64))
        crc = crc32_on(crc, words.raw, words.start[at + n], words.end[at + n])


def count_buckets(texts: Column, table: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket.  Null texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, _, raw, offsets in text_pieces(batch.column(0)):
                for _, found in ngram_buckets(Words(raw, offsets, lower=True, inside=in_plain_word), buckets):
                    total += np.bincount(found, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(total[some])], ["bucket", "n"])

    counted = np.zeros(buckets, dtype=np.int64)
    found = table.select(texts.alias("text")).mapInArrow(run, "bucket bigint, n bigint")
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        counted[bucket] = n
    return counted


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of both smoothed shares, rounded down, for each bucket."""
    size, s_all, t_all = len(corpus), float(corpus.sum()), float(target.sum())
    ratios = ((t + 1.0) * (s_all + size) / ((s + 1.0) * (t_all + size)) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def _weigh(gains: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, raw, offsets in text_pieces(batch.column(1)):
                words = Words(raw, offsets, lower=True, inside=in_plain_word)
                n, weight = np.zeros((2, end - begin), dtype=np.int64)
                for text, found in ngram_buckets(words, len(gains)):
                    n += np.bincount(text, minlength=end - begin)
                    # Sums of whole numbers below 2**53 are exact in doubles.
                    weight += np.bincount(text, weights=gains[found], minlength=end - begin).astype(np.int64)
                columns = [batch.column(0)[begin:end], *map(pa.array, (words.count.astype(np.int64), n, weight))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    return run


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that only the id and the seed decide, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.log(-F.log(share))).cast("bigint")


def value_at_rank(rows: DataFrame, column: str, rank: int) -> tuple[int, int]:
    """The `rank`-th lowest value (from 1) of a whole-number column without nulls, and how many are lower.

    Each pass counts the rows up to some evenly spaced values and keeps the step that holds the rank.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    below = 0
    while low < high:
        steps = min(PROBES, high - low)
        probes = [low + (high - low) * k // (steps + 1) for k in range(1, steps + 1)]
        counts = list(rows.agg(*[F.count_if(F.col(column) <= p) for p in probes]).first())
        k = next((k for k, n in enumerate(counts) if n >= rank), steps)
        if k:
            below, low = counts[k - 1], probes[k - 1] + 1
        if k < steps:
            high = probes[k]
    return low, below


def _drawn(scores: DataFrame, n_draw: int) -> Column:
    """Holds for the `n_draw` highest scores; on a tie for lower ids, with missing ones last."""
    lowest, higher = value_at_rank(scores.select((-F.col("score")).alias("v")), "v", n_draw)
    tied = scores.filter(F.col("score") == -lowest)
    last, known = n_draw - higher, tied.count() - tied.filter("doc_id is null").count()
    among = F.lit(True) if last > known else F.col("doc_id") <= value_at_rank(tied.filter("doc_id is not null"), "doc_id", last)[0]
    return (F.col("score") > -lowest) | ((F.col("score") == -lowest) & F.coalesce(among, F.lit(False)))


def _ranked(rows: DataFrame, n_draw: int) -> DataFrame:
    """Rows with rank 1, 2, 3... by score and id; ranks beyond `n_draw`, which only repeated ids can get, are null.

    After a range partition, a row's place is its place within its part plus the sizes of the parts before.
    """
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    parts = rows.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    parts = parts.withColumn("_at", F.monotonically_increasing_id())
    part = F.shiftright("_at", 33)
    before, total = [], 0
    sizes = dict(parts.groupBy(part.alias("part")).count().collect())
    for k in range(max(sizes, default=-1) + 1):
        before.append(total)
        total += sizes.get(k, 0)
    starts = F.lit(before).cast("array<bigint>")
    rank = F.get(starts, part.cast("int")) + F.col("_at").bitwiseAND(2**33 - 1) + 1
    return parts.withColumn("rank", F.when(rank <= n_draw, rank)).drop("_at")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, buckets: int = BUCKETS) -> DataFrame:
    """doc_id, n_features, weight, score and rank of each row of `docs` (`doc_id`, `text`).

    `target` has a column `text`.  Of the documents with at least `least_words` words, `percent` in a
    hundred are drawn and get ranks from 1, highest score first; the rank of all others is null.  Null
    and empty texts have no n-grams and weight 0.  Rows that repeat an id count as documents of their
    own.  Rows without id share one noise value and come last among equal scores.  Without any
    documents the result is empty; an empty target draws the documents with the rarest n-grams.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    gains = bucket_gains(count_buckets(F.col("text"), docs, buckets), count_buckets(F.col("text"), target, buckets))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    scores = texts.mapInArrow(_weigh(gains), "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    scores = scores.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).checkpoint()
    fit = F.col("n_words") >= least_words
    n_draw = scores.filter(fit).count() * percent // 100
    rest = scores.withColumn("rank", F.lit(None).cast("bigint"))
    if n_draw:
        drawn = fit & _drawn(scores.filter(fit), n_draw)
        rest = _ranked(scores.filter(drawn), n_draw).unionByName(rest.filter(~drawn))
    return rest.select("doc_id", "n_features", "weight", "score", "rank")
