"""How probable each text is under a language model trained on the corpus itself.

The model is a maximum-entropy model with hashed features: the previous word,
the previous two, and the word before the previous one (a skip).  Its softmax is
factored: first the class of the next word, then the word within its class.
Classes hold the most frequent words; one more class stands for all others.
These fall into small groups by hash, whose number grows with the vocabulary.
Further layers of 32 branches each lead to the group; only within it are words
told apart by their corpus counts.  Probabilities of all words and one unknown
word in each group add up to 1.

Training passes over all training texts.  Every task runs gradient steps over
its own texts from the current weights; Spark averages the results by token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.llm.words import Words, mix, signed, text_pieces
from tripcast.settings import ensure_checkpoint_dir

CLASSES = 32
CLASS_SIZE = 32
# Least words in a group on average; groups are sent to every task, so they are a million at most.
GROUP_WORDS = 4
MOST_GROUPS = 1 << 20
# Branches of a layer on the way to a group, as a power of two.
BRANCH_BITS = 5
# Least hashed rows of weights for classes and for words within a class; they grow with the training tokens.
CLASS_ROWS = 1 << 13
WORD_ROWS = 1 << 14
TOKENS_PER_ROW = 64
# Rows are sorted as 16-bit numbers.
MOST_ROWS = 1 << 16
# Sums of the tasks' changes are made in two steps beyond so many tasks.
TASKS_ADDED_AT_ONCE = 32
# Few enough for their scores to stay in a core's cache.
STEP_TOKENS = 4096
LEARNING_RATE = 1.0
ROUNDS = 2
# Every task sends all weights, so there is one for each core, and more only if each has this many tokens.
TASK_TOKENS = 1 << 24
TASKS_PER_CORE = 4
# Words with at least this share of all tokens are known to every task: a million at most.
FREQUENT_SHARE = 1e-6
BLOCK_VALUES = 65_536
# Stands for the end of a text among the word hashes.
END = np.uint64(0x5BD1E995)


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of all words with one end token behind each text."""
    ends = words.first[1:]
    return np.insert(words.text, ends, np.arange(len(ends))), np.insert(words.hash, ends, END)


def count_tokens(texts: DataFrame) -> DataFrame:
    """hash and n over all texts; each task adds up its counts before it sends them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, waiting = np.zeros(0, np.uint64), np.zeros(0, np.int64), []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            fresh, times = np.unique(np.concatenate(waiting), return_counts=True) if waiting else (keys[:0], counts[:0])
            both = np.concatenate([keys, fresh])
            order = np.argsort(both, kind="stable")
            both, n = both[order], np.concatenate([counts, times])[order]
            first = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]])[: len(both)])
            return both[first], np.add.reduceat(n, first) if len(first) else n

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(signed(keys)), pa.array(counts, pa.int64())], ["hash", "n"])

        for batch in batches:
            for _, _, raw, offsets in text_pieces(batch.column(0)):
                waiting.append(tokens(Words(raw, offsets, lower=True))[1])
                if sum(map(len, waiting)) > 1_000_000:
                    keys, counts = merged()
                    waiting = []
                    if len(keys) > 2_000_000:
                        yield rows()
                        keys, counts = keys[:0], counts[:0]
        keys, counts = merged()
        yield rows()

    return texts.select("text").mapInArrow(run, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """Corpus totals and the frequent words: hashes in ascending order, their counts and model numbers.

    Numbers below CLASSES * CLASS_SIZE are words of the model, by falling count; the others share the last class.
    `groups` has the smoothed count of each group of these, one unknown word included; without it they are one group.
    """

    total: int
    distinct: int
    hashes: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray
    groups: np.ndarray | None = None

    def find(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(whether frequent, count, model number) of each hash; a group's number is added for words outside the model."""
        other = CLASSES * CLASS_SIZE + (found & np.uint64(len(self.group_counts()) - 1)).astype(np.int64)
        if not len(self.hashes):
            return np.zeros(len(found), bool), np.zeros(len(found), np.int64), other
        at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
        known = self.hashes[at] == found
        return known, np.where(known, self.counts[at], 0), np.where(known & (self.numbers[at] < CLASSES * CLASS_SIZE), self.numbers[at], other)

    def group_counts(self) -> np.ndarray:
        return np.array([self.others()]) if self.groups is None else self.groups

    def others(self) -> float:
        """Smoothed count of all words outside the model, unknown words included."""
        if self.groups is not None:
            return float(self.groups.sum())
        inside = self.numbers < CLASSES * CLASS_SIZE
        return self.total - int(self.counts[inside].sum()) + 0.5 * (self.distinct - int(inside.sum()) + 1)

    def everything(self) -> float:
        return self.total + 0.5 * (self.distinct + 1)


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    total, distinct = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
    total = total or 0
    rows = counts.filter(F.col("n") >= max(1.0, total * FREQUENT_SHARE)).toArrow()
    hashes, n = rows["hash"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    order = np.argsort(hashes)
    hashes, n = hashes[order], n[order]
    numbers = np.empty(len(n), dtype=np.int64)
    numbers[np.lexsort((hashes, -n))] = np.arange(len(n))
    inside = numbers < CLASSES * CLASS_SIZE
    groups = min(MOST_GROUPS, 1 << max(1, (distinct - int(inside.sum())) // GROUP_WORDS).bit_length() - 1)
    sums = counts.groupBy(F.col("hash").bitwiseAND(F.lit(groups - 1).cast("bigint")).alias("at")).agg((F.sum("n") + 0.5 * F.count("n")).alias("sum")).toArrow()
    smoothed = np.full(groups, 0.5)
    smoothed[sums["at"].to_numpy()] += sums["sum"].to_numpy()
    smoothed -= np.bincount((hashes[inside] & np.uint64(groups - 1)).astype(np.int64), n[inside] + 0.5, groups)
    return Vocabulary(total, distinct, hashes, n, np.minimum(numbers, CLASSES * CLASS_SIZE), smoothed)


class MaxEnt:
    """The weights in one array, and the softmax layers over them: class, word within the class, and branches to a group."""

    def __init__(self, vocabulary: Vocabulary, weights: np.ndarray | None = None):
        groups = vocabulary.group_counts()
        self.group_bits = len(groups).bit_length() - 1
        grown = 1 << (vocabulary.total // TOKENS_PER_ROW).bit_length()
        rows = [min(MOST_ROWS, max(least, grown)) for least in (CLASS_ROWS, WORD_ROWS)]
        shapes = [(rows[0], CLASSES + 1), (rows[1], CLASS_SIZE)]
        shapes += [(rows[1], 1 << min(BRANCH_BITS, self.group_bits - k)) for k in range(0, self.group_bits, BRANCH_BITS)]
        ends = np.cumsum([a * b for a, b in shapes])
        self.weights = np.zeros(ends[-1], dtype=np.float32) if weights is None else weights.astype(np.float32)
        self.by_class, self.by_word, *self.by_branch = (x.reshape(shape) for x, shape in zip(np.split(self.weights, ends[:-1]), shapes))
        # Corpus shares are the starting point; places without a word can't be drawn.
        inside = vocabulary.numbers < CLASSES * CLASS_SIZE
        shares = np.zeros(CLASSES * CLASS_SIZE)
        shares[vocabulary.numbers[inside]] = vocabulary.counts[inside]
        shares = shares.reshape(CLASSES, CLASS_SIZE)
        with np.errstate(divide="ignore"):
            self.class_bias = self._bias(np.log(np.append(shares.sum(axis=1), vocabulary.others())))
            self.word_bias = self._bias(np.log(shares))
        self.branch_bias, nodes = [], 1
        for table in self.by_branch:
            branches = table.shape[1]
            self.branch_bias.append(self._bias(np.log(groups.reshape(nodes, branches, -1).sum(axis=2))))
            nodes *= branches

    @staticmethod
    def _bias(shares: np.ndarray) -> np.ndarray:
        """Logarithms of shares, less the largest of each node; a node without words keeps equal ones."""
        top = shares.max(axis=-1, keepdims=True)
        filled = np.isfinite(top)
        return np.where(filled, np.maximum(shares - np.where(filled, top, 0), -1e4), 0).astype(np.float32)

    @staticmethod
    def features(text: np.ndarray, found: np.ndarray) -> list[np.ndarray]:
        """Hashes of the three contexts of every token; before a text's first word stands a blank."""
        one, two = np.zeros_like(found), np.zeros_like(found)
        one[1:] = np.where(text[1:] == text[:-1], found[:-1], 0)
        two[2:] = np.where(text[2:] == text[:-2], found[:-2], 0)
        return [mix(one + np.uint64(1)), mix(mix(one + np.uint64(2)) + two), mix(two + np.uint64(3))]

    @staticmethod
    def _powers(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exponentials of the scores and their sum per token; the largest bias of each node is 0, so they stay in range."""
        np.exp(np.minimum(scores, 80, out=scores), out=scores)
        return scores, np.einsum("ij->i", scores)

    def _layers(self, features: list[np.ndarray], number: np.ndarray):
        """For each layer: the tokens it covers, its weights, their rows per feature, powers with their sums, and the right column."""
        group = np.minimum(number // CLASS_SIZE, CLASSES)
        rows = [(f & np.uint64(len(self.by_class) - 1)).astype(np.int64) for f in features]
        scores = reduce(np.add, (self.by_class.take(r, axis=0) for r in rows)) + self.class_bias
        yield np.arange(len(number)), self.by_class, rows, self._powers(scores), group
        inner = np.flatnonzero(group < CLASSES)
        if len(inner):
            yield self._inner(inner, self.by_word, self.word_bias, features, group[inner], number[inner] % CLASS_SIZE)
        outer = np.flatnonzero(group == CLASSES)
        if len(outer):
            target, left = number[outer] - CLASSES * CLASS_SIZE, self.group_bits
            for table, bias in zip(self.by_branch, self.branch_bias):
                node = target >> left
                left -= table.shape[1].bit_length() - 1
                yield self._inner(outer, table, bias, features, node, (target >> left) % table.shape[1])

    def _inner(self, at: np.ndarray, table: np.ndarray, bias: np.ndarray, features: list[np.ndarray], node: np.ndarray, right: np.ndarray):
        """A layer whose weight rows depend on the class or branch that leads to it."""
        own = node.astype(np.uint64) * np.uint64(0x9E3779B1)
        rows = [((f[at] >> np.uint64(20)) + own & np.uint64(len(table) - 1)).astype(np.int64) for f in features]
        scores = reduce(np.add, (table.take(r, axis=0) for r in rows)) + bias.take(node, axis=0)
        return at, table, rows, self._powers(scores), right

    def log10(self, features: list[np.ndarray], number: np.ndarray) -> np.ndarray:
        """log10 probability of each token's word or, outside the model, of its group."""
        out = np.zeros(len(number))
        for at, _, _, (powers, sums), right in self._layers(features, number):
            out[at] += np.log10(np.maximum(powers[np.arange(len(at)), right] / sums, 1e-30))
        return out

    def step(self, features: list[np.ndarray], number: np.ndarray) -> None:
        """One gradient step; each weight row moves by the mean gradient of the tokens that use it."""
        for at, table, rows, (gradient, sums), right in self._layers(features, number):
            gradient /= -sums[:, None]
            gradient[np.arange(len(at)), right] += 1
            for row in rows:
                order = np.argsort(row.astype(np.uint16), kind="stable")
                used = row[order]
                first = np.flatnonzero(np.concatenate([[True], used[1:] != used[:-1]]))
                times = np.diff(np.append(first, len(used)))
                sums = gradient.take(order[first], axis=0)
                # Most rows are used once; only the others need adding up.
                again = np.flatnonzero(times > 1)
                if len(again):
                    starts = np.cumsum(times[again]) - times[again]
                    sums[again] = np.add.reduceat(gradient.take(order[np.repeat(times > 1, times)], axis=0), starts, axis=0)
                sums *= (LEARNING_RATE / (times + 3)).astype(np.float32)[:, None]
                sums += table.take(used[first], axis=0)
                table[used[first]] = sums


def train(texts: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> np.ndarray:
    """Weights after `rounds` rounds; each text is used in one round, chosen by hash."""
    spark = texts.sparkSession
    weights = MaxEnt(vocabulary).weights
    cores = spark.sparkContext.defaultParallelism
    tasks = min(TASKS_PER_CORE * cores, max(cores, vocabulary.total // rounds // TASK_TOKENS))
    slots = 1 if tasks <= TASKS_ADDED_AT_ONCE else int(tasks**0.5)
    for number in range(rounds):
        # Half precision is enough to send weights and their changes; before the first round there are none.
        sent = spark.sparkContext.broadcast((astuple(vocabulary), weights.astype(np.float16) if number else None))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Vocabulary(*sent.value[0])
            model, seen = MaxEnt(known, sent.value[1]), 0
            start = model.weights.copy()
            for batch in batches:
                for _, _, raw, offsets in text_pieces(batch.column(0)):
                    text, found = tokens(Words(raw, offsets, lower=True))
                    features, numbers = model.features(text, found), known.find(found)[2]
                    for at in range(0, len(found), STEP_TOKENS):
                        part = slice(at, at + STEP_TOKENS)
                        model.step([f[part] for f in features], numbers[part])
                    seen += len(found)
            if seen:
                parts = range(0, len(model.weights), BLOCK_VALUES)
                change = (model.weights - start).astype(np.float16)
                packed = [change[k : k + BLOCK_VALUES].tobytes() for k in parts]
                slot = TaskContext.get().partitionId() % slots
                columns = [pa.array(range(len(parts)), pa.int32()), pa.array([slot] * len(parts), pa.int32()),
                           pa.array([float(seen)] * len(parts)), pa.array(packed, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["block", "slot", "seen", "sums"])

        mine = texts.filter(F.pmod(F.xxhash64("text"), F.lit(rounds)) == number).select("text")
        blocks = mine.coalesce(tasks).mapInArrow(run, "block int, slot int, seen double, sums binary")
        blocks = _added(blocks, "block", "slot", changes=True)
        if slots > 1:
            blocks = _added(blocks.withColumn("slot", F.lit(0)), "block", "slot")
        blocks = blocks.collect()
        if blocks:
            blocks.sort(key=lambda r: r["block"])
            weights = weights + np.concatenate([np.frombuffer(r["sums"], np.float32) / np.float32(r["seen"]) for r in blocks])
        sent.destroy()
    return weights


def _added(blocks: DataFrame, *keys: str, changes: bool = False) -> DataFrame:
    """Sums of weight blocks with equal keys; with `changes`, of a task's changes times the tokens it has seen."""

    def value(sums: pa.Scalar, seen: pa.Scalar) -> np.ndarray:
        if changes:
            return np.frombuffer(sums.as_buffer(), np.float16).astype(np.float32) * np.float32(seen.as_py())
        return np.frombuffer(sums.as_buffer(), np.float32)

    def run(group: pa.Table) -> pa.Table:
        total = reduce(np.add, map(value, group["sums"], group["seen"]))
        first = group.slice(0, 1)
        return pa.table({"block": first["block"], "slot": first["slot"], "seen": [sum(group["seen"].to_pylist())], "sums": [total.tobytes()]})

    return blocks.groupBy(*keys).applyInArrow(run, blocks.schema)


def _score_rows(docs: DataFrame, vocabulary: Vocabulary, weights: np.ndarray) -> DataFrame:
    """One row per text with its sums over frequent words, and one per other word, whose count is still to be found."""
    sent = docs.sparkSession.sparkContext.broadcast((astuple(vocabulary), weights.astype(np.float16)))
    kinds = {"n_tokens": pa.int64(), "n_known": pa.int64(), "base": pa.float64(), "model": pa.float64(), "hash": pa.int64(), "times": pa.int64()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, start = Vocabulary(*sent.value[0]), sent.value[1]
        model = MaxEnt(known, start)
        for batch in batches:
            for begin, end, raw, offsets in text_pieces(batch.column(2)):
                text, found = tokens(Words(raw, offsets, lower=True))
                frequent, count, number = known.find(found)
                features = model.features(text, found)
                steps = [slice(k, k + STEP_TOKENS) for k in range(0, len(found), STEP_TOKENS)]
                chance = np.concatenate([model.log10([f[s] for f in features], number[s]) for s in steps])
                base = np.log10(count + 0.5) - np.log10(known.everything())
                # A word outside the model has its smoothed count as its share of its group.
                other = np.flatnonzero(number >= CLASSES * CLASS_SIZE)
                chance[other] += np.log10(count[other] + 0.5) - np.log10(known.group_counts()[number[other] - CLASSES * CLASS_SIZE])
                rare = np.flatnonzero(~frequent)
                # The part of these sums that the count decides is added later.
                base[rare] -= np.log10(0.5)
                chance[rare] -= np.log10(0.5)
                n = end - begin
                order = rare[np.lexsort((found[rare], text[rare]))]
                fresh = np.ones(len(order), dtype=bool)
                fresh[1:] = (found[order][1:] != found[order][:-1]) | (text[order][1:] != text[order][:-1])
                first = np.flatnonzero(fresh)
                times = np.diff(np.append(first, len(order)))
                sums = [np.bincount(text, w, n) for w in (None, frequent, base, chance)]
                blank = [None] * len(first)
                values = [pa.concat_arrays([pa.array(s).cast(k), pa.array(blank, k)]) for s, k in zip(sums, kinds.values())]
                values.append(pa.concat_arrays([pa.array([None] * n, pa.int64()), pa.array(signed(found[order][first]))]))
                values.append(pa.concat_arrays([pa.array([None] * n, pa.int64()), pa.array(times, pa.int64())]))
                again = pa.array(np.concatenate([np.arange(n), text[order][first]]))
                ids = [batch.column(k)[begin:end].take(again) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays(ids + values, ["doc_id", "text_id", *kinds])

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    fields = "n_tokens bigint, n_known bigint, base double, model double, hash bigint, times bigint"
    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_id bigint, {fields}")


def score_documents(docs: DataFrame, training: Column, rounds: int = ROUNDS) -> DataFrame:
    """Train on the rows of `docs` where `training` holds and score all rows.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (log10 probability by smoothed word
    counts alone) and score (by the model).  Null texts count as empty.  Equal
    rows give one result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.filter(training)
    counts = count_tokens(texts).checkpoint()
    vocabulary = read_vocabulary(counts)
    rows = _score_rows(docs, vocabulary, train(texts, vocabulary, rounds))
    # Frequent words never reach this join, and rows without a word are spread by their text.
    rare = counts.filter(F.col("n") < max(1.0, vocabulary.total * FREQUENT_SHARE))
    rare = rare.withColumnRenamed("hash", "rare")
    joined = rows.join(rare, (F.coalesce("hash", "text_id") == F.col("rare")) & F.col("hash").isNotNull(), "left")
    own = F.when(F.col("hash").isNotNull(), F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5))
    sums = joined.groupBy("doc_id", "text_id").agg(
        F.count("n_tokens").alias("_copies"),
        F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.coalesce(F.sum(F.when(F.col("n") > 0, F.col("times"))), F.lit(0))).alias("n_known"),
        (F.sum("base") + F.coalesce(F.sum(own), F.lit(0.0))).alias("base_score"),
        (F.sum("model") + F.coalesce(F.sum(own), F.lit(0.0))).alias("score"),
    )
    whole = [F.expr(f"{c} div _copies").alias(c) for c in ("n_tokens", "n_known")]
    scores = [(F.col(c) / F.col("_copies")).alias(c) for c in ("base_score", "score")]
    return sums.select("doc_id", *whole, F.lit(vocabulary.total).cast("bigint").alias("train_tokens"), *scores)
