"""Join of documents whose sets of word shingles are nearly equal, through trees of count vectors.

The shingles of a set are hashed into groups, and the set becomes the point of its
group counts.  Two sets share at most the sum of the smaller counts, and the same sum
taken with the upper corner of a box bounds what a set shares with any point in it.
So an R-tree over points finds all partners, and only pairs that pass are compared
by their full sets.

Texts of one length have much the same counts, so one tree over all points would visit
most of its leaves.  The points are therefore first dealt into cells.  The hash
range is cut into more parts than two similar sets can have differences, which leaves
at least one part where both hold the same shingles.  Each part of a set names one cell:

1.  Equal sets are handled as one.
2.  Each cell with several members gets a centre, and each member is compared with it:
    first by their points, then by their full sets.
3.  Where members of a cell are still in different groups, a tree over their points
    finds those with possible partners in another group, and only their full sets are
    fetched and compared.  Cells are cut into blocks, and each pair of blocks is
    searched in a task of its own.
4.  Links are joined into groups.

No step estimates anything, so no link is missed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.llm.components import connected_components
from tripcast.llm.words import Words, mix, shingle_sets, signed, text_pieces
from tripcast.settings import broadcast_if_small, ensure_checkpoint_dir

# Children of a tree node.
FANOUT = 8
# Set sizes are handled in classes whose bounds grow by this factor.
CLASS_STEP = 1.5
# What tells sets apart: their size and two hashes.
SET = ["n_shingles", "set_a", "set_b"]
# Most bytes of points or full sets in one block of a cell.
BLOCK_BYTES = 16_000_000


def _at_least(common, size_a, size_b, percent: int):
    """Whether sets of these sizes that share `common` elements are similar enough."""
    return 100 * common >= percent * (size_a + size_b - common)


def point_of(shingles: np.ndarray) -> np.ndarray:
    """How many shingles of a set fall into each group.

    The number of groups is a power of two that puts four to eight shingles into each, so that long
    texts are told apart as well as short ones.
    """
    groups = 1 << max(0, len(shingles).bit_length() - 3)
    at = (mix(shingles + np.uint64(7)) >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)
    return np.bincount(at.astype(np.int64), minlength=groups)


def same_groups(points: list[np.ndarray]) -> np.ndarray:
    """Points as rows of one matrix; neighbouring groups of the finer ones are added up."""
    least = min(len(p) for p in points)
    return np.stack([p.reshape(least, -1).sum(axis=1, dtype=np.int64) for p in points])


class CountTree:
    """An R-tree over points, packed from below; each node keeps the upper corner of its box and its smallest set size."""

    def __init__(self, points: np.ndarray):
        self.order = self._packed(points, np.arange(len(points)))
        self.levels = [(points[self.order], points[self.order].sum(axis=1))]
        while len(self.levels[-1][0]) > FANOUT:
            corners, sizes = self.levels[-1]
            starts = np.arange(0, len(corners), FANOUT)
            self.levels.append((np.maximum.reduceat(corners, starts), np.minimum.reduceat(sizes, starts)))

    def _packed(self, points: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Rows in an order that keeps close points together: halves along the widest coordinate, again and again."""
        if len(rows) <= FANOUT:
            return rows
        widest = np.ptp(points[rows], axis=0).argmax()
        half = -(-len(rows) // (2 * FANOUT)) * FANOUT
        rows = rows[np.argsort(points[rows, widest], kind="stable")]
        return np.concatenate([self._packed(points, rows[:half]), self._packed(points, rows[half:])])

    def search(self, point: np.ndarray, percent: int) -> np.ndarray:
        """Rows whose bound on the overlap with `point` lets them be similar enough."""
        size = point.sum()
        found = np.arange(len(self.levels[-1][0]))
        for k, (corners, sizes) in enumerate(reversed(self.levels)):
            if k:
                found = (found[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                found = found[found < len(corners)]
            most = np.minimum(corners[found], point).sum(axis=1)
            found = found[_at_least(most, size, np.maximum(sizes[found], most), percent)]
        return self.order[found]


def size_classes(percent: int, most: int) -> list[tuple[int, int, int, int]]:
    """(lowest size, highest size, parts, spare parts) of each class of set sizes up to `most`.

    Similar sets, the smaller one of size s, differ in at most s * (100 - percent) / percent
    shingles.  A class has one part more than that and some spare ones, about three times as many
    as are likely to be empty.
    """
    out, low = [], 1
    while low <= most:
        high = max(low, int(low * CLASS_STEP))
        touched = high * (100 - percent) // percent
        spare = 2 + int(3 * touched * math.exp(-percent / (100 - percent) / CLASS_STEP))
        # Without a difference similar means equal, and there is nothing to search for.
        out.append((low, high, touched + 1 + spare if touched else 0, spare))
        low = high + 1
    return out


def cells_of(shingles: np.ndarray, classes: list[tuple[int, int, int, int]], percent: int) -> np.ndarray:
    """Hashes that name the cells of one sorted set.

    Two similar sets, the smaller one in class c, agree in more parts of c than are spare.  If one
    of them has no more empty parts than that, both are filled in some part where they agree, and
    both name its cell.  A set with more empty parts names cells for those too.
    """
    size, out = len(shingles), [np.zeros(0, np.uint64)]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
    for low, high, parts, spare in classes:
        if low > size or high * 100 < size * percent or not parts:
            continue
        edges = np.searchsorted(shingles // np.uint64(2**64 // parts + 1), np.arange(parts + 1, dtype=np.uint64))
        names = mix(np.arange(1, parts + 1, dtype=np.uint64) + np.uint64(low << 32))
        names = mix(names + total[edges[1:]] - total[edges[:-1]])
        empty = edges[1:] == edges[:-1]
        out.append(names[~empty] if empty.sum() <= spare else names)
    return np.concatenate(out)


def _described(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """doc_id, set size, two hashes of the set, its point and its cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, raw, offsets in text_pieces(batch.column(1)):
                found, edges = shingle_sets(Words(raw, offsets, lower=True), n)
                classes = size_classes(percent, int(np.diff(edges).max(initial=0)))
                cells = [cells_of(found[a:b], classes, percent).tobytes() for a, b in zip(edges[:-1], edges[1:])]
                points = [point_of(found[a:b]).astype("<u4").tobytes() for a, b in zip(edges[:-1], edges[1:])]
                columns = [*map(pa.array, (np.diff(edges), *_set_hashes(found, edges))), pa.array(points, pa.binary()), pa.array(cells, pa.binary())]
                yield pa.RecordBatch.from_arrays([batch.column(0)[begin:end], *columns], ["doc_id", *SET, "point", "cells"])

    schema = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, point binary, cells binary"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def _set_hashes(found: np.ndarray, edges: np.ndarray) -> list[np.ndarray]:
    sums = []
    for values in (mix(found), mix(found + np.uint64(1))):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
        sums.append(signed(total[edges[1:]] - total[edges[:-1]]))
    return sums


def _full_sets(docs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """id and all shingle hashes of the wanted sets, taken from a document that has them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, raw, offsets in text_pieces(batch.column(3)):
                found, edges = shingle_sets(Words(raw, offsets, lower=True), n)
                packed = pa.array([found[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())
                # A doc_id can occur with several texts.
                same = np.ones(end - begin, dtype=bool)
                for k, sums in enumerate(_set_hashes(found, edges), 1):
                    same &= batch.column(k)[begin:end].to_numpy() == sums
                yield pa.RecordBatch.from_arrays([batch.column(0)[begin:end], packed], ["id", "shingles"]).filter(pa.array(same))

    texts = docs.select(F.col("doc_id").cast("bigint").alias("first_doc"), "text")
    texts = texts.join(broadcast_if_small(wanted.select("first_doc", "id", "set_a", "set_b")), "first_doc")
    return texts.select("id", "set_a", "set_b", "text").mapInArrow(run, "id bigint, shingles binary")


def _cell_rows(sets: DataFrame) -> DataFrame:
    """key, id and copies: one row for each cell of a set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                cells = [np.frombuffer(x.as_buffer(), np.int64) for x in part.column(2)]
                again = pa.array(np.repeat(np.arange(len(part)), [len(c) for c in cells]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(cells)), *(part.column(k).take(again) for k in (0, 1))], ["key", "id", "copies"])

    return sets.select("id", "copies", "cells").mapInArrow(run, "key bigint, id bigint, copies bigint")


def _without_repeats(members: DataFrame, *more: Column) -> DataFrame:
    """key, and what `more` tells of each cell; of cells with the same members only one is returned."""
    prints = [F.bit_xor(F.xxhash64("id", F.lit(k))).alias(f"_{k}") for k in (1, 2)]
    cells = members.groupBy("key").agg(F.count(F.lit(1)).alias("_n"), *prints, F.struct(F.lit(0), *more).alias("_more"))
    return cells.groupBy("_n", "_1", "_2").agg(F.min(F.struct("key", "_more")).alias("_c")).select("_c.key", "_c._more.*")


def _members(cells: DataFrame) -> DataFrame:
    """key, id and centre of each member of the cells with several members."""
    # Most cells have one member, so the first pass over them carries as little as possible.
    several = cells.groupBy("key").agg(F.min("id").alias("_low"), F.max("id").alias("_high")).filter("_low <> _high").select("key").checkpoint()
    members = cells.join(broadcast_if_small(several), "key").checkpoint()
    # The centre is the text with most exact copies, which near copies tend to come from.
    centre = (-F.max(F.struct("copies", (-F.col("id")).alias("id")))["id"]).alias("centre")
    return members.select("key", "id").join(_without_repeats(members, centre).select("key", "centre"), "key")


def _filter_pairs(pairs: DataFrame, share: Callable, percent: int) -> DataFrame:
    """Pairs (a, b) of which `share`, given the packed columns x and y, tells enough common shingles for their sizes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common = np.array([share(x.as_buffer(), y.as_buffer()) for x, y in zip(batch.column(4), batch.column(5))], dtype=np.int64)
            keep = _at_least(common, batch.column(2).to_numpy(), batch.column(3).to_numpy(), percent)
            yield batch.select(["a", "b", "n_a", "n_b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("a", "b", "n_a", "n_b", "x", "y").mapInArrow(run, "a bigint, b bigint, n_a bigint, n_b bigint")


def _shared_bound(x: pa.Buffer, y: pa.Buffer) -> int:
    return int(same_groups([np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")]).min(axis=0).sum())


def _shared(x: pa.Buffer, y: pa.Buffer) -> int:
    return len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))


def _linked_to_centres(members: DataFrame, sets: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between members and the centres of their cells."""
    pairs = members.filter("id <> centre").select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()
    for side, packed in (("a", "x"), ("b", "y")):
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("point").alias(packed)), side)
    pairs = _filter_pairs(pairs, _shared_bound, percent)
    for side, packed in (("a", "x"), ("b", "y")):
        pairs = pairs.join(full.select(F.col("id").alias(side), F.col("shingles").alias(packed)), side)
    return _filter_pairs(pairs, _shared, percent).select("a", "b")


def link_block(ids: np.ndarray, component: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the components met in one block.

    Members outside the largest component search the tree.  Once a link joins two components, they are not compared again.
    """
    component = component.copy()
    names, counts = np.unique(component, return_counts=True)
    if len(names) < 2:
        return []
    points = same_groups([point_of(s) for s in sets])
    tree, links = CountTree(points), []
    for k in np.flatnonzero(component != names[counts.argmax()]):
        near = tree.search(points[k], percent)
        for other in near[component[near] != component[k]]:
            if component[other] == component[k]:
                continue
            common = len(np.intersect1d(sets[k], sets[other], assume_unique=True))
            if _at_least(common, len(sets[k]), len(sets[other]), percent):
                links.append((int(ids[k]), int(ids[other])))
                component[component == component[other]] = component[k]
    return links


def _in_blocks(members: DataFrame) -> DataFrame:
    """Members dealt so that any two of a cell meet in a group (key, x, y) that holds two blocks at most."""
    blocks = members.groupBy("key").agg(F.ceil(F.sum("n_shingles") * 8 / BLOCK_BYTES).cast("int").alias("_blocks"))
    dealt = members.join(blocks, "key").withColumn("_own", F.pmod(F.xxhash64("id"), "_blocks").cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return dealt.select("key", F.least("_own", "_other").alias("x"), F.greatest("_own", "_other").alias("y"), "id", "component")


def with_partners(ids: np.ndarray, component: np.ndarray, points: np.ndarray, percent: int) -> np.ndarray:
    """Those ids whose points leave room for a link to another component."""
    names, counts = np.unique(component, return_counts=True)
    found = np.zeros(len(ids), dtype=bool)
    if len(names) > 1:
        tree = CountTree(points)
        for k in np.flatnonzero(component != names[counts.argmax()]):
            near = tree.search(points[k], percent)
            near = near[component[near] != component[k]]
            found[near] = True
            found[k] |= len(near) > 0
    return ids[found]


def _linked_in_cells(members: DataFrame, sets: DataFrame, full: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links between members that the comparison with the centre of their cell has left in different groups."""
    known = members.filter("id <> centre").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_ = known.groupBy("key").agg(F.min("component").alias("_low"), F.max("component").alias("_high")).filter("_low <> _high")
    rest = known.join(open_.select("key"), "key", "left_semi").join(sets.select("id", "n_shingles"), "id")
    rest = rest.select("key", "id", "component", "n_shingles")
    rest = rest.join(_without_repeats(rest), "key", "left_semi").checkpoint()

    def narrow(block: pa.Table) -> pa.Table:
        points = same_groups([np.frombuffer(p.as_buffer(), "<u4") for p in block["point"]])
        found = with_partners(block["id"].to_numpy(), block["component"].to_numpy(), points, percent)
        return pa.table({"key": block["key"].slice(0, len(found)), "id": pa.array(found)})

    def link(block: pa.Table) -> pa.Table:
        packed = [np.frombuffer(x.as_buffer(), np.uint64) for x in block["shingles"]]
        links = link_block(block["id"].to_numpy(), block["component"].to_numpy(), packed, percent)
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    points = _in_blocks(rest).join(sets.select("id", "point"), "id")
    near = points.groupBy("key", "x", "y").applyInArrow(narrow, "key bigint, id bigint").distinct()
    rest = rest.join(near, ["key", "id"], "left_semi").checkpoint()
    rest = rest.join(_without_repeats(rest), "key", "left_semi")
    return _in_blocks(rest).join(full, "id").groupBy("key", "x", "y").applyInArrow(link, "a bigint, b bigint")


def join_similar(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of each row of `docs` (`doc_id`, `text`).

    Texts are lower-cased (A-Z) and cut into shingles of `n` words; a shorter text is one shingle.
    Two documents are linked if they share at least `percent` in a hundred of the shingles that
    either has.  component_id is the smallest doc_id that links reach, the own one included.  Texts
    that are null, empty or blank have no shingles and are linked with nothing.  Of rows that repeat
    a doc_id each is placed by its own text.  Rows without doc_id are returned without a component.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    described = _described(docs, n, percent).checkpoint()
    firsts = [F.min("doc_id").alias("first_doc"), F.count(F.lit(1)).alias("copies"), *(F.first(c).alias(c) for c in ("point", "cells"))]
    sets = described.filter("n_shingles > 0 and doc_id is not null").groupBy(*SET).agg(*firsts).checkpoint()
    sets = sets.withColumn("id", F.monotonically_increasing_id())

    members = _members(_cell_rows(sets)).checkpoint()
    wanted = sets.drop("point", "cells").join(members.select("id").distinct(), "id", "left_semi").checkpoint()
    full = _full_sets(docs, wanted, n).checkpoint()
    links = _linked_to_centres(members, sets, full, percent).checkpoint()
    groups = connected_components(links)
    more = _linked_in_cells(members, sets, full, groups, percent)
    groups = connected_components(links.union(more))

    grouped = wanted.join(groups, "id")
    lowest = grouped.groupBy("component").agg(F.min("first_doc").alias("lowest"))
    named = sets.select("id", "first_doc", *SET).join(grouped.select("id", "component").join(lowest, "component"), "id", "left")
    named = named.select(*[F.col(c).alias(f"_{c}") for c in SET], F.coalesce("lowest", "first_doc").alias("component_id"))
    matched: Column = F.col("doc_id").isNotNull()
    for c in SET:
        matched = matched & (F.col(c) == F.col(f"_{c}"))
    found = described.select("doc_id", *SET).join(named, matched, "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
