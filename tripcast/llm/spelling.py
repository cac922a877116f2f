"""Spelling variants: words of a corpus that are one edit apart, each traced to its most frequent form.

A word becomes the vector of its letter counts.  One inserted, deleted or replaced letter
changes the squared distance between two such vectors by at most two.  Words are put into
blocks by length and by how many letters they have of each of a few letter classes; one edit
leads to the same block or to one of a few neighbours.  The product of two blocks of vectors
gives all squared distances at once, and pairs at most two apart are checked letter by letter.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.words import Words, crc32_on, mix, signed, text_pieces
from tripcast.settings import broadcast_if_small, ensure_checkpoint_dir

# Letters beyond ASCII share the last of these coordinates, which never makes close words look distant.
LETTERS = 32
CLASSES = 6
# Words of one block that a product takes from each side at once.
PRODUCT = 2000
# Blocks with more words are searched in several tasks.
BLOCK = 20_000
ROWS_PER_TASK = 100_000
# What a word does in a block: be found, look for others of its own block, look for others from outside.
HOME, INSIDE, OUTSIDE = range(3)
PIECE_BYTES = 2_000_000


def in_latin_word(raw: np.ndarray) -> np.ndarray:
    """True for the bytes of A-Z, a-z and U+00C0 to U+00FF (0xC3 and the byte after it)."""
    inside = (raw == 0xC3) | ((raw | 0x20) >= 0x61) & ((raw | 0x20) <= 0x7A)
    inside[1:] |= raw[:-1] == 0xC3
    return inside


def count_words(docs: DataFrame, min_length: int, typo_every: int | None) -> DataFrame:
    """word and n: how often each run of Latin letters occurs, for runs of `min_length` letters or more.

    With `typo_every`, one in so many (document, run) pairs loses a letter first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, raw, offsets in text_pieces(batch.column(1), PIECE_BYTES):
                words = Words(raw, offsets, lower=True, inside=in_latin_word)
                start, stop = words.start, words.end
                data, second = words.raw.tobytes(), np.concatenate([[0], np.cumsum(words.raw == 0xC3)])
                length = stop - start - (second[stop] - second[start])
                counts, whole = Counter(), length >= min_length
                if typo_every:
                    ids = [zlib.crc32(f"{'' if i is None else i}:".encode()) for i in batch.column(0)[begin:end].to_pylist()]
                    crc = crc32_on(np.array(ids, dtype=np.uint32)[words.text], words.raw, start, stop)
                    typo = crc % np.uint32(typo_every) == 0
                    whole &= ~typo
                    for k in np.flatnonzero(typo & (length > min_length)):
                        word, at = data[start[k] : stop[k]].decode(), int(crc[k]) % int(length[k])
                        counts[word[:at] + word[at + 1 :]] += 1
                at = np.flatnonzero(whole)
                _, first, n = np.unique(words.hash[at], return_index=True, return_counts=True)
                for a, b, c in zip(start[at[first]].tolist(), stop[at[first]].tolist(), n.tolist()):
                    counts[data[a:b].decode()] += c
                yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    found = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All letters of the words in a row as code points, and where each word's begin."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8), np.concatenate([[0], np.cumsum([len(w) for w in words])])


def letter_counts(words: list[str]) -> np.ndarray:
    letters, edges = _letters(words)
    place = np.where(letters < 0x80, letters.astype(np.int64) - 0x61, 26 + letters % (LETTERS - 26))
    owner = np.repeat(np.arange(len(words)), np.diff(edges))
    return np.bincount(owner * LETTERS + place, minlength=len(words) * LETTERS).reshape(-1, LETTERS)


def _steps() -> np.ndarray:
    """Changes of the class counts by one edit, each unordered pair of blocks met once: none, a letter moved, a letter more."""
    one = np.eye(CLASSES, dtype=np.int64)
    return np.array([one[0] * 0, *(one[a] - one[b] for a, b in combinations(range(CLASSES), 2)), *one])


def blocks_of(counts: np.ndarray) -> np.ndarray:
    """Keys of the blocks in which each word looks for partners; the first is its own."""
    classes = np.stack([counts[:, k::CLASSES].sum(axis=1) for k in range(CLASSES)], axis=1)
    keys = np.zeros((len(counts), len(_steps())), dtype=np.uint64)
    for k in range(CLASSES):
        keys = mix(keys + (classes[:, k, None] + _steps()[:, k] + 2).astype(np.uint64))
    return signed(keys)


def one_edit_apart(words: list[str], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words[a] and words[b] differ by exactly one inserted, deleted or replaced letter, for each pair."""
    letters, edges = _letters(words)
    size, out = np.diff(edges), np.zeros(len(a), dtype=bool)
    a, b = np.where(size[a] <= size[b], a, b), np.where(size[a] <= size[b], b, a)
    close = size[b] - size[a] <= 1
    # Words are compared as rows of letters that are padded to a power of two.
    widths = np.where(close, np.ceil(np.log2(size[b] + 1)).astype(int), -1)
    for width in np.unique(widths[close]):
        pairs = np.flatnonzero(widths == width)
        used, place = np.unique(np.concatenate([a[pairs], b[pairs]]), return_inverse=True)
        rows = np.zeros((len(used), 1 << width), dtype=np.uint8)
        inside = np.arange(1 << width) < size[used, None]
        rows[inside] = letters[np.concatenate([np.arange(edges[k], edges[k + 1]) for k in used])]
        step = max(1, 1 << 22 >> width)
        for at in range(0, len(pairs), step):
            x, y = rows[place[at : min(at + step, len(pairs))]], rows[place[len(pairs) + at :][: step]]
            part = pairs[at : at + step]
            unlike, shifted = x != y, x[:, :-1] != y[:, 1:]
            replaced = (size[a[part]] == size[b[part]]) & (unlike.sum(axis=1) == 1)
            # One letter more: up to some place the letters agree, and after it they agree one place further on.
            first = np.where(unlike.any(axis=1), unlike.argmax(axis=1), 1 << width)
            last = np.where(shifted.any(axis=1), shifted.shape[1] - 1 - shifted[:, ::-1].argmax(axis=1), -1)
            out[part] = replaced | (size[a[part]] < size[b[part]]) & (last < first)
    return out


def close_pairs(counts: np.ndarray, at_home: np.ndarray, visiting: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(home row, visiting row) of all pairs whose letter counts are at most two apart in squared distance."""
    for a in range(0, len(at_home), PRODUCT):
        home = counts[at_home[a : a + PRODUCT]]
        for b in range(0, len(visiting), PRODUCT):
            guests = counts[visiting[b : b + PRODUCT]]
            apart = (home**2).sum(axis=1)[:, None] + (guests**2).sum(axis=1) - 2 * home @ guests.T
            x, y = np.nonzero(apart <= 2)
            yield at_home[a + x], visiting[b + y]


def near_words(words: DataFrame) -> DataFrame:
    """word, near and near_n for each ordered pair of rows of `words` (word, n) that are one edit apart."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            keys = blocks_of(letter_counts(batch.column(0).to_pylist()))
            # Its own block gets a word twice: at home, and looking for others.
            keys = np.concatenate([keys[:, :1], keys], axis=1)
            again = pa.array(np.repeat(np.arange(len(batch)), keys.shape[1]))
            role = pa.array(np.tile(np.minimum(np.arange(keys.shape[1]), OUTSIDE), len(batch)), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), role, *(c.take(again) for c in batch.columns)], ["block", "role", "word", "n"])

    def compare(group: pa.Table) -> pa.Table:
        block, role = group["block"].to_numpy(), group["role"].to_numpy()
        names, n = group["word"].to_pylist(), group["n"].to_numpy()
        counts, order, pairs = letter_counts(names), np.argsort(block, kind="stable"), [np.zeros((2, 0), np.int64)]
        counts = counts.astype(np.float32 if counts.max(initial=0) < 1000 else np.float64)  # holds the products exactly
        for rows in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
            pairs += [np.stack(p) for p in close_pairs(counts, rows[role[rows] == HOME], rows[role[rows] != HOME])]
        a, b = np.concatenate(pairs, axis=1)
        # Two words of one block look for each other; one of them is enough.
        code = pd.factorize(np.array(names, dtype=object))[0]
        once = (role[b] == OUTSIDE) | (code[a] < code[b])
        a, b = a[once], b[once]
        keep = one_edit_apart(names, a, b)
        a, b = np.concatenate([a[keep], b[keep]]), np.concatenate([b[keep], a[keep]])
        return pa.table({"word": group["word"].take(pa.array(a)), "near": group["word"].take(pa.array(b)), "near_n": pa.array(n[b])})

    placed = words.mapInArrow(place, "block bigint, role int, word string, n bigint")
    homes = placed.filter(F.col("role") == HOME).groupBy("block").count().filter(F.col("count") > BLOCK)
    large = broadcast_if_small(homes.select("block", F.ceil(F.col("count") / BLOCK).cast("int").alias("_parts")))
    placed = placed.join(large, "block", "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)))
    # Words at home go to all parts of a large block, visitors to one.
    parts = F.when(F.col("role") == HOME, F.sequence(F.lit(0), F.col("_parts") - 1)).otherwise(F.array(F.pmod(F.xxhash64("word"), "_parts").cast("int")))
    placed = placed.withColumn("_part", F.explode(parts)).select(F.xxhash64("block", "_part").alias("block"), "role", "word", "n")
    tasks = 1 + words.count() * (len(_steps()) + 1) // ROWS_PER_TASK
    return placed.groupBy(F.pmod("block", F.lit(tasks))).applyInArrow(compare, "word string, near string, near_n bigint")


def follow_forms(forms: DataFrame) -> DataFrame:
    """word and root: the end of the chain that starts at each row of `forms` (word, form).

    Each round doubles the steps taken, so chains of a thousand words need ten rounds.  Chains must not be circular.
    """
    ends = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("_open")).checkpoint()
    while not ends.filter("_open").isEmpty():
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        ends = ends.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_open")).checkpoint()
    return ends.select("word", "root")


def group_spellings(docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2, typo_every: int | None = None) -> DataFrame:
    """Each word of `docs` (`doc_id`, `text`) with the form that it is probably a variant of.

    Words are maximal runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case, that have at
    least `min_length` letters and occur `min_count` times.  Columns: word, n (occurrences), n_near
    (words one edit away), form (the most frequent of these, the first in code-point order on a tie,
    if it occurs `ratio` times as often as the word; else null), form_n, and root (where following
    forms ends, the word itself without a form).  `ratio` must exceed 1.  `typo_every` plants typing errors (see
    `count_words`) to measure how well they are found; a missing doc_id counts as empty text there.
    Null and empty texts have no words; repeated rows count again.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = count_words(docs, min_length, typo_every).filter(F.col("n") >= min_count).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("_best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    is_form = -F.col("_best.n") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("_best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, -F.col("_best.n")).alias("form_n")
    )
    found = found.checkpoint()
    roots = follow_forms(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
