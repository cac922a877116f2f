"""Removal of passages that an earlier document already holds.

A passage counts from a given number of words on.  Comparing all windows of that
length would send every word of the corpus over the network, so lengths grow by
doubling.  Short windows come first, and only some of them: from each window of
the next length the one with the smallest hash, which equal windows share.
Those found in one document alone are dropped.  What is left is extended to
about twice the length, and so on up to the full one.  Texts that repeat an
earlier text as a whole are recognised by their hashes and need no windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.llm.words import Words, mix, signed, text_pieces

WINDOW = 13
SHORTEST = 8
# Shorter windows only decide what is looked at again, so 48 bits of their hashes do.
SHORT_HASH = np.uint64((1 << 48) - 1)


def window_lengths(n: int, shortest: int = SHORTEST) -> list[int]:
    """Lengths from at most `shortest` words up to `n`, each about twice the one before."""
    lengths = [n]
    while lengths[0] > shortest:
        lengths.insert(0, lengths[0] // 2)
    return lengths


def _smallest_inside(words: Words, short: int, long: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of `long` words: its first word, and place and hash of its smallest window of `short` words."""
    at, _ = words.windows(long)
    short_hash = np.zeros(len(words.hash), dtype=np.uint64)
    inner, found = words.windows(short)
    short_hash[inner] = found
    best, place = short_hash[at], at.copy()
    for k in range(1, long - short + 1):
        other = short_hash[at + k]
        less = other < best
        best[less], place[less] = other[less], at[less] + k
    return at, place, best & SHORT_HASH


def _survives(words: Words, at: np.ndarray, found: np.ndarray, left: pa.Array | None) -> np.ndarray:
    """Whether each hash found at a word is in the list that belongs to its text."""
    if left is None:
        return np.ones(len(found), dtype=bool)
    lists = left.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    owner = np.repeat(np.arange(len(left)), left.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    known = np.sort(mix(lists + mix(owner.astype(np.uint64))))
    if not len(known):
        return np.zeros(len(found), dtype=bool)
    keys = mix(found + mix(words.text[at].astype(np.uint64)))
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def _level(docs: DataFrame, before: int | None, length: int, after: int | None) -> DataFrame:
    """hash and doc_id of the windows of `length` words that are still in question, once per document.

    `before` is the last length, whose survivors are in the column `left`;
    `after` the next one, for which only the smallest windows are needed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, raw, offsets in text_pieces(batch.column(1)):
                words = Words(raw, offsets)
                if after:
                    _, at, found = _smallest_inside(words, length, after)
                    fresh = np.unique(at, return_index=True)[1]
                    at, found = at[fresh], found[fresh]
                else:
                    at, found = words.windows(length)
                if before:
                    starts, _, inner = _smallest_inside(words, before, length)
                    good = np.zeros(len(words.hash) + 1, dtype=bool)
                    good[starts] = _survives(words, starts, inner, batch.column(2)[begin:end])
                    at, found = at[good[at]], found[good[at]]
                again = pa.array(words.text[at])
                ids = batch.column(0)[begin:end].take(again)
                yield pa.RecordBatch.from_arrays([pa.array(signed(found)), ids], ["hash", "doc_id"])

    return docs.mapInArrow(run, "hash bigint, doc_id bigint")


def _shared(windows: DataFrame, later_only: bool) -> DataFrame:
    """doc_id and `left`: its windows that other documents hold too, or (`later_only`) that an earlier one holds.

    Windows are counted, or their first document found, by partial aggregation, so a passage
    in very many documents costs one row per task.  The join can split such a passage.
    """
    if later_only:
        found = windows.join(windows.groupBy("hash").agg(F.min("doc_id").alias("_first")), "hash").filter("doc_id > _first")
    else:
        found = windows.join(windows.groupBy("hash").count().filter("count > 1").select("hash"), "hash")
    return found.groupBy("doc_id").agg(F.collect_set("hash").alias("left"))


def repeated_texts(texts: DataFrame) -> DataFrame:
    """doc_id and `copied`: hashes of its texts that a document with a smaller doc_id has too.

    Null texts and those that stand in one document alone are left out.
    """
    hashed = texts.filter("text is not null").select("doc_id", _text_hash().alias("hash"), F.xxhash64(F.lit("b"), "text").alias("more"))
    first = hashed.groupBy("hash", "more").agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last")).filter("_first <> _last")
    return hashed.join(first, ["hash", "more"]).filter("doc_id > _first").groupBy("doc_id").agg(F.collect_set("hash").alias("copied"))


def _text_hash() -> Column:
    return F.xxhash64("text")


def _is_copied(copied: str = "copied") -> Column:
    return F.coalesce(F.array_contains(copied, _text_hash()), F.lit(False))


def repeated_passages(docs: DataFrame, copies: DataFrame, n: int = WINDOW) -> DataFrame:
    """doc_id and `left`: hashes of its windows of `n` words that also start in a document with a smaller doc_id.

    Texts listed in `copies` (see `repeated_texts`) are left out: the first of their kind stands for them.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    lengths = window_lengths(n)
    left, before = None, None
    for length, after in zip(lengths, lengths[1:] + [None]):
        source = texts
        if left is not None:
            # Left joins, so that Spark can send the texts once for this and for the final cut.
            source = texts.join(left, "doc_id", "left").join(copies, "doc_id", "left")
            source = source.select("doc_id", F.when(~_is_copied(), F.col("text")).alias("text"), "left")
        left, before = _shared(_level(source, before, length, after), later_only=after is None), length
    return left


def _cut(text: Column, left: Column, copied: Column, n: int) -> Column:
    """Number of words, number removed, and the other words joined by one space; a copied text loses every window."""

    @F.arrow_udf("struct<n_words: bigint, n_removed: bigint, text: string>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists, whole in batches:
            whole = whole.to_numpy(zero_copy_only=False)
            counts, removed, kept = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
            for begin, end, raw, offsets in text_pieces(texts):
                words = Words(raw, offsets)
                gone = np.zeros(len(words.hash), dtype=bool)
                at, found = words.windows(n)
                at = at[_survives(words, at, found, lists[begin:end]) | whole[begin:end][words.text[at]]]
                for k in range(n):
                    gone[at + k] = True
                total = np.concatenate([[0], np.cumsum(gone)])
                counts.append(words.count)
                removed.append(total[words.first[1:]] - total[words.first[:-1]])
                kept += _joined(words, ~gone)
            columns = [pa.array(np.concatenate(counts), pa.int64()), pa.array(np.concatenate(removed), pa.int64()), pa.array(kept, pa.string())]
            yield pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "text"])

    return cut(text, left, copied)


def _joined(words: Words, keep: np.ndarray) -> list[str]:
    """The chosen words of each text, joined by one space."""
    start, end = words.start[keep], words.end[keep]
    # Every chosen word is copied with one byte behind it, which becomes the space.
    size = end - start + 1
    edges = np.concatenate([[0], np.cumsum(size)])
    place = np.repeat(start - edges[:-1], size) + np.arange(edges[-1])
    data = np.append(words.raw, np.uint8(32))[place]
    data[edges[1:] - 1] = 32
    data = data.tobytes()
    owner = np.searchsorted(words.text[keep], np.arange(len(words.count) + 1))
    return [data[a : max(a, b - 1)].decode() for a, b in zip(edges[owner[:-1]].tolist(), edges[owner[1:]].tolist())]


def remove_repeated_passages(docs: DataFrame, n: int = WINDOW) -> DataFrame:
    """The rows of `docs` without passages of `n` words or more that a document with a smaller doc_id holds.

    `text` becomes the kept words joined by one space; n_words (before) and
    n_removed are added.  Passages are judged on the input, not on what is left.
    Null texts have no words and become empty.  Rows without doc_id stay whole
    and count for no other row; rows that repeat a doc_id are one document.
    """
    columns = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    copies = repeated_texts(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"))
    left = repeated_passages(docs, copies, n).select(F.col("doc_id").alias("_of"), F.col("left").alias("_left"))
    copies = copies.select(F.col("doc_id").alias("_copy"), F.col("copied").alias("_copied"))
    number = F.col("doc_id").cast("bigint")
    rows = docs.select(*[F.col(f"`{c}`") for c in columns]).join(left, number == F.col("_of"), "left").join(copies, number == F.col("_copy"), "left")
    cut = rows.withColumn("_cut", _cut(F.col("text"), F.col("_left"), _is_copied("_copied"), n))
    plain = [F.col("_cut.text").alias(c) if c == "text" else F.col(f"`{c}`") for c in columns]
    return cut.select(*plain, "_cut.n_words", "_cut.n_removed")
