"""Groups of near-identical documents.

Each text becomes a set of word shingles, and each set a SetSketch (Ertl, 2021):
registers that hold exponentially spaced, truncated minima of hash values.
Sketches are far smaller than the sets, and the more alike two sets are, the
more registers are equal.  The steps:

1.  Documents with equal sets are represented by the smallest doc_id.
2.  Registers are grouped into bands; representatives with an equal band share a bucket.
3.  In each bucket every member is paired with one centre.  Pairs whose likeliest
    similarity, given both sketches, is far below the threshold are left out; the
    others are compared by their full sets.
4.  Where members of a bucket still belong to different groups, they are compared
    with each other by their full sets, in blocks.
5.  Links are joined into groups.

Two sets at the threshold of 0.8 share no bucket with a probability of 3 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.llm.components import connected_components
from tripcast.llm.words import Words, mix, shingle_sets, signed, text_pieces
from tripcast.settings import broadcast_if_small, ensure_checkpoint_dir

BANDS = 32
ROWS_PER_BAND = 5
REGISTERS = BANDS * ROWS_PER_BAND
# Register r stands for minima between BASE**-r and BASE**(1 - r); two bytes hold every r in use.
BASE = 1.001
RATE = 20.0
TOP = 65_535
# Standard errors by which an estimate may fall short of the threshold before the full sets are not compared.
ERRORS = 5.0
# Members of one bucket that a task compares with each other at once.
BLOCK = 1000


def _registers(found: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One row of registers per text; texts without shingles get zeros."""
    full = np.flatnonzero(np.diff(edges))
    out = np.zeros((len(edges) - 1, REGISTERS), dtype="<u2")
    if not len(full):
        return out
    seeds = mix(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64)).reshape(2, -1)
    for k in range(REGISTERS):
        least = np.minimum.reduceat(found * (seeds[0, k] | np.uint64(1)) + seeds[1, k], edges[full])
        spaced = -np.log1p(-(least.astype(np.float64) + 1) / 2.0**64 * (1 - 1e-16)) / RATE
        out[full, k] = np.clip(np.floor(1 - np.log(spaced) / np.log(BASE)), 0, TOP)
    return out


def sketch_documents(docs: DataFrame, n: int) -> DataFrame:
    """doc_id, n_shingles, two hashes of the shingle set and its registers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, raw, offsets in text_pieces(batch.column(1)):
                found, edges = shingle_sets(Words(raw, offsets, lower=True), n)
                rows = _registers(found, edges)
                sums = []
                for values in (mix(found), mix(found + np.uint64(1))):
                    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
                    sums.append(pa.array(signed(total[edges[1:]] - total[edges[:-1]])))
                packed = pa.array([r.tobytes() for r in rows], pa.binary())
                columns = [batch.column(0)[begin:end], pa.array(np.diff(edges), pa.int64()), *sums, packed]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "registers"])

    schema = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, registers binary"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def _full_sets(docs: DataFrame, n: int) -> DataFrame:
    """id and all shingle hashes of each distinct text of that id, packed and sorted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, raw, offsets in text_pieces(batch.column(1)):
                found, edges = shingle_sets(Words(raw, offsets, lower=True), n)
                packed = pa.array([found[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0)[begin:end], packed], ["id", "shingles"])

    return docs.mapInArrow(run, "id bigint, shingles binary")


def _band_keys(sets: DataFrame) -> DataFrame:
    """id, copies and key: one row for each band of a sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                rows = _matrix(part.column(2)).astype(np.uint64).reshape(-1, ROWS_PER_BAND)
                band = np.tile(np.arange(BANDS, dtype=np.uint64), len(part))
                keys = mix(band + np.uint64(1))
                for k in range(ROWS_PER_BAND):
                    keys = mix(keys + rows[:, k])
                again = pa.array(np.repeat(np.arange(len(part)), BANDS))
                columns = [part.column(0).take(again), part.column(1).take(again), pa.array(signed(keys))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "copies", "key"])

    return sets.select("id", "copies", "registers").mapInArrow(run, "id bigint, copies bigint, key bigint")


def _matrix(packed: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype="<u2").reshape(len(packed), -1)


def likeliest_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity that makes the comparison of two sketches likeliest, for each row.

    With known set sizes, the chance that a register of `a` is larger, smaller
    or equal depends on the similarity alone.  The likelihood is taken on a grid.
    """
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    share = (size_a / (size_a + size_b))[:, None]
    grid = np.linspace(0, 1, 201)[None, :]
    possible = grid <= np.minimum(share / (1 - share), (1 - share) / share) + 1e-9

    def chance(x: np.ndarray) -> np.ndarray:
        x = np.clip(x, 0, 1)
        return np.clip(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)

    more, less = chance(share - (1 - share) * grid), chance((1 - share) - share * grid)
    same = np.clip(1 - more - less, 1e-12, 1)
    fit = above * np.log(more) + below * np.log(less) + (a.shape[1] - above - below) * np.log(same)
    return grid[0, np.where(possible, fit, -np.inf).argmax(axis=1)]


def _likely_pairs(pairs: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b with sketches and set sizes) whose estimate is not clearly below the threshold."""
    least = percent / 100
    least -= ERRORS * np.sqrt(least * (1 - least) / REGISTERS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                sizes = (batch.column(k).to_numpy().astype(float) for k in (4, 5))
                likely = likeliest_similarity(_matrix(batch.column(2)), _matrix(batch.column(3)), *sizes) >= least
                yield batch.select(["a", "b"]).filter(pa.array(likely))

    return pairs.select("a", "b", "registers_a", "registers_b", "size_a", "size_b").mapInArrow(run, "a bigint, b bigint")


def _similar(common, size_a, size_b, percent: int):
    return 100 * common >= percent * (size_a + size_b - common)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                keep.append(bool(_similar(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y), percent)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs
    for side in "ab":
        both = both.join(sets.select(F.col("id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    return both.select("a", "b", "set_a", "set_b").mapInArrow(run, "a bigint, b bigint")


def _link_block(block: pa.Table, percent: int) -> list[tuple[int, int]]:
    """Links that join the components met in one block of a bucket.

    Members outside the largest component are compared with every member of
    another one.  Once a link joins two components, they are not compared again.
    """
    ids, component = block["id"].to_numpy(), block["component"].to_numpy().copy()
    packed = [np.frombuffer(x.as_buffer(), np.uint64) for x in block["shingles"]]
    sizes = np.array([len(x) for x in packed])
    codes = np.unique(np.concatenate(packed), return_inverse=True)[1].reshape(-1)
    edges = np.concatenate([[0], np.cumsum(sizes)])
    names, counts = np.unique(component, return_counts=True)
    largest = names[counts.argmax()]
    inside = np.zeros(int(codes.max(initial=0)) + 1, dtype=bool)
    links = []
    for k in np.flatnonzero(component != largest):
        if (component == component[k]).all():
            break
        inside[codes[edges[k] : edges[k + 1]]] = True
        common = np.add.reduceat(inside[codes], edges[:-1], dtype=np.int64)
        inside[codes[edges[k] : edges[k + 1]]] = False
        near = np.flatnonzero(_similar(common, sizes, sizes[k], percent) & (component != component[k]))
        for other in near:
            if component[other] != component[k]:
                links.append((int(ids[k]), int(ids[other])))
                component[component == component[other]] = component[k]
    return links


def _links_within_buckets(members: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links between members of a bucket that the comparison with its centre has left in different groups.

    Buckets over `BLOCK` members are cut into blocks, and each pair of blocks is compared in a task of its own.
    """
    known = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    others = known.filter("id <> centre")
    open_ = others.groupBy("key").agg(F.min("component").alias("_low"), F.max("component").alias("_high")).filter("_low <> _high")
    rest = others.join(open_.select("key"), "key", "left_semi")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    rest = rest.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    rest = rest.select("key", F.least("_own", "_other").alias("x"), F.greatest("_own", "_other").alias("y"), "id", "component")

    def run(block: pa.Table) -> pa.Table:
        links = _link_block(block, percent)
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return rest.join(sets, "id").groupBy("key", "x", "y").applyInArrow(run, "a bigint, b bigint")


def find_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row of `docs` (`doc_id`, `text`).

    Texts are lower-cased (A-Z) and cut into shingles of `n` words.  Documents
    are linked if at least `percent` of the shingles in either are in both.
    component_id is the smallest doc_id that links reach, and that document is
    kept.  Texts without words are linked with nothing.  Of rows that repeat a
    doc_id each is placed by its own text.  Rows without doc_id are kept and have
    no component.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sketches = sketch_documents(docs, n).checkpoint()
    same = ["set_a", "set_b", "n_shingles"]
    filled = sketches.filter("n_shingles > 0 and doc_id is not null")
    sets = filled.groupBy(*same).agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("registers").alias("registers"))
    sets = sets.checkpoint()

    keys = _band_keys(sets)
    # The centre is the text with most exact copies, which near copies tend to come from.
    centre = F.max(F.struct("copies", (-F.col("id")).alias("id")))
    buckets = keys.groupBy("key").agg(F.count(F.lit(1)).alias("members"), centre.alias("_c")).filter("members > 1")
    buckets = buckets.select("key", "members", (-F.col("_c.id")).alias("centre"))
    members = keys.select("key", "id").join(buckets, "key").checkpoint()

    pairs = members.filter("id <> centre").select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()
    for side in "ab":
        own = sets.select(F.col("id").alias(side), F.col("registers").alias(f"registers_{side}"), F.col("n_shingles").alias(f"size_{side}"))
        pairs = pairs.join(own, side)
    wanted = broadcast_if_small(members.select("id").distinct())
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text").join(wanted, "id", "left_semi")
    full = _full_sets(texts, n).checkpoint()
    links = _confirmed(_likely_pairs(pairs, percent), full, percent).checkpoint()
    more = _links_within_buckets(members, full, connected_components(links), percent)
    groups = connected_components(links.union(more))

    named = sets.join(groups, "id", "left").select(*[F.col(c).alias(f"_{c}") for c in same], F.coalesce("component", "id").alias("component_id"))
    matched: Column = F.lit(True)
    for c in same:
        matched = matched & (F.col(c) == F.col(f"_{c}"))
    found = sketches.join(named, matched & F.col("doc_id").isNotNull(), "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs` whose doc_id `find_near_duplicates` keeps, with their columns unchanged."""
    dropped = find_near_duplicates(docs, n, percent).filter("not kept").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs["doc_id"].cast("bigint") == dropped["_dropped"], "left_anti")
