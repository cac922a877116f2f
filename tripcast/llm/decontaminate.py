"""Benchmark passages in training text, found with DataFrame functions alone.

Texts are compared as words: letters A-Z lower-cased, everything in ASCII that
is no letter or digit a separator.  Each benchmark item gives its windows of 13
words (a shorter item is one window).  Hashes of all windows of the training
text are looked up in that set, and every hit is then verified word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.settings import bounded_collect, broadcast_if_small

WINDOW = 13
# A document is contaminated if at least one word in this many is part of a passage.
ONE_WORD_IN = 20


def normalised_words(text: Column) -> Column:
    """The words of a text in order; null has none."""
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    words = F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def _windows(words: Column, n: int) -> Column:
    """Place and hash of every run of `n` words."""
    last = F.size(words) - n
    places = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda k: F.struct(k.alias("at"), F.xxhash64(F.slice(words, k + 1, n)).alias("hash")))


def benchmark_windows(benchmark: DataFrame, n: int = WINDOW) -> DataFrame:
    """hash, words, size and item_id of each distinct window of the items (`item_id`, `text`)."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), normalised_words(F.col("text")).alias("_w"))
    items = items.filter(F.size("_w") > 0).withColumn("size", F.least(F.size("_w"), F.lit(n)))
    runs = F.transform(F.sequence(F.lit(1), F.size("_w") - F.col("size") + 1), lambda k: F.slice("_w", k, F.col("size")))
    windows = items.select("item_id", "size", F.explode(runs).alias("words")).distinct()
    return windows.select(F.xxhash64("words").alias("hash"), "words", "size", "item_id")


def _covered(hits: Column) -> Column:
    """Words inside any of the hits, each counted once."""
    begin = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))

    def step(state: Column, hit: Column) -> Column:
        end = hit["at"] + hit["size"]
        fresh = F.greatest(end - F.greatest(hit["at"], state["end"]), F.lit(0))
        return F.struct((state["n"] + fresh).alias("n"), F.greatest(state["end"], end).alias("end"))

    return F.aggregate(F.array_sort(hits), begin, step, lambda s: s["n"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW) -> DataFrame:
    """The rows of `docs` as a struct `doc`, with n_words, n_hit, items and contaminated.

    `items` lists, in text order, the item_ids with a window in the document;
    items without an id are left out of the list but their words count as hit.
    Rows that repeat a doc_id are judged each by its own text.
    """
    windows = benchmark_windows(benchmark, n)
    # At most `n` different sizes exist: `n` itself and those of shorter items.
    sizes = sorted(r["size"] for r in bounded_collect(windows.select("size").distinct(), n, "the list of window sizes"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("_id"), F.col("text").alias("_text"), row)
    texts = docs.select(F.xxhash64("doc_id", "text").alias("_id"), normalised_words(F.col("text")).alias("_w"))
    places = [texts.select("_id", F.lit(k).alias("size"), F.inline(_windows(F.col("_w"), k))) for k in sizes]
    hits = None
    for found in places:
        hits = found if hits is None else hits.unionByName(found)
    if hits is None:
        hits = texts.select("_id", F.lit(0).alias("size"), F.lit(0).alias("at"), F.lit(0).cast("bigint").alias("hash")).limit(0)
    hits = hits.join(broadcast_if_small(windows), ["hash", "size"])
    hits = hits.groupBy("_id").agg(F.collect_set(F.struct("at", "size", "words", "item_id")).alias("_hits"))

    joined = keyed.join(hits, "_id", "left").withColumn("_w", normalised_words(F.col("_text")))
    true = F.filter("_hits", lambda h: F.slice("_w", h["at"] + 1, h["size"]) == h["words"])
    joined = joined.withColumn("_hits", F.coalesce(true, F.array().cast("array<struct<at:int,size:int,words:array<string>,item_id:string>>")))
    items = F.array_sort(F.array_distinct(F.filter(F.transform("_hits", lambda h: h["item_id"]), lambda x: x.isNotNull())))
    counted = joined.select("doc", F.size("_w").cast("bigint").alias("n_words"), _covered(F.col("_hits")).cast("bigint").alias("n_hit"), items.alias("items"))
    return counted.withColumn("contaminated", F.expr(f"n_hit > 0 and {ONE_WORD_IN} * n_hit >= n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW) -> DataFrame:
    """The rows of `docs` that are not contaminated, with their columns unchanged."""
    return find_contamination(docs, benchmark, n).filter("not contaminated").select("doc.*")
