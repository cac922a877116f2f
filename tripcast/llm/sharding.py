"""Shards of near-equal bytes by histogram sort.

Documents are ordered by a hash key, or by their places in a stored table.  To find where each shard must begin, the
exact bytes below a set of candidate keys are counted across all partitions;
the range that holds a boundary is then probed more finely, until every shard's
start is close enough to its share.  Only then are the rows exchanged, once.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripcast.settings import bounded_collect

# Each round of probing tells 2**PROBE_BITS keys apart within a range.
PROBE_BITS = 10
# Rows of a shard that one task numbers.
ROWS_PER_CELL = 100_000


def order_key() -> Column:
    """The place of a document in the order, from its id and text."""
    return F.xxhash64("doc_id", "text")


def with_stored_order(docs: DataFrame, name: str) -> DataFrame:
    """Adds `name`, the place of each row in the Parquet table that `docs` was read from.

    Files follow one another by the task numbers in their names, as a sorted
    table is written.  Places are spread evenly over the positive longs.
    """
    file = docs.metadataColumn("_metadata")
    counts = docs.select(file["file_path"].alias("path"), file["file_name"].alias("file")).groupBy("path", "file").agg(F.count(F.lit(1)).alias("n"))
    # Numbers are compared as such, since part-100000 stands behind part-99999.
    part = [F.regexp_extract("file", p, 1).try_cast("bigint").alias(c) for c, p in (("task", r"^part-(\d+)"), ("piece", r"-c(\d+)\."))]
    files = sorted(bounded_collect(counts.select("path", "n", *part), what="the list of files"), key=lambda r: (r["task"] or 0, r["piece"] or 0, r["path"]))
    before = [0, *accumulate(r["n"] for r in files)]
    starts = docs.sparkSession.createDataFrame([(r["path"], b) for r, b in zip(files, before)], "_path string, _before bigint")
    place = (F.col("_before") + F.col("_row")) * F.lit(((1 << 63) - 1) // max(1, before[-1]))
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc")
    placed = docs.select(own, file["file_path"].alias("_path"), file["row_index"].alias("_row")).join(F.broadcast(starts), "_path")
    return placed.select("_doc.*", place.alias(name))


def byte_size(text: Column) -> Column:
    """UTF-8 bytes of the text and one for its end; null counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def find_splitters(sized: DataFrame, shards: int, tolerance: float = 0.001) -> list[int]:
    """The keys at which shards 1, 2, ... begin.

    `sized` has `key` (long) and `size`; it is read once per round of probing, seven
    times at most.  Each boundary lies within `tolerance` of a shard's share of the bytes,
    or else between two neighbouring keys.
    """
    total = sized.agg(F.sum("size")).first()[0] or 0
    wanted = {k: total * k / shards for k in range(1, shards)}
    found: dict[int, int] = {}
    # Per open boundary: the first key of the range that holds it, and the bytes below that key.
    ranges = {k: (-(1 << 63), 0) for k in wanted} if total else {}
    left = 64
    while ranges and left:
        step = min(PROBE_BITS, left)
        rows = sized
        if left < 64:
            rows = sized.filter(F.shiftright("key", left).isin([low >> left for low, _ in set(ranges.values())]))
        left -= step
        counted = rows.groupBy(F.shiftright("key", left).alias("probe")).agg(F.sum("size").alias("bytes")).collect()
        sizes = {r["probe"]: r["bytes"] for r in counted}
        for k, (low, below) in list(ranges.items()):
            first = low >> left
            for probe in range(first, first + (1 << step)):
                if below + sizes.get(probe, 0) >= wanted[k]:
                    break
                below += sizes.get(probe, 0)
            after = below + sizes.get(probe, 0)
            near = min((abs(below - wanted[k]), probe << left), (abs(after - wanted[k]), (probe + 1) << left))
            if near[0] <= tolerance * total / shards or not left:
                found[k] = min(near[1], (1 << 63) - 1)
                del ranges[k]
            else:
                ranges[k] = (probe << left, below)
    return sorted(found.values())


def shard_of(key: Column, splitters: list[int]) -> Column:
    return reduce(lambda a, b: a + b, [(key >= F.lit(s)).cast("int") for s in splitters], F.lit(0))


def assign_shards(rows: DataFrame, splitters: list[int]) -> DataFrame:
    """Adds `shard` and `slot`, a gapless number within the shard by `key`.

    `rows` has `key` and `doc_id`.  Slots come from counts per key range and a
    numbering within each range, so a shard is spread over many tasks.
    """
    bits = max(1, int(rows.count() // ROWS_PER_CELL)).bit_length()
    cells = rows.withColumn("shard", shard_of(F.col("key"), splitters)).withColumn("_cell", F.shiftright("key", 63 - bits))
    counts = cells.groupBy("shard", "_cell").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_cell", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("shard", "_cell").orderBy("key", "doc_id")
    numbered = cells.withColumn("_row", F.row_number().over(within)).join(starts, ["shard", "_cell"])
    return numbered.withColumn("slot", F.col("_before") + F.col("_row") - 1).drop("_cell", "_row", "_before")


def shard_documents(docs: DataFrame, shards: int = 8, tolerance: float = 0.001, order: str | None = None) -> DataFrame:
    """The columns of `docs` with `shard` and `slot`; existing columns of these names are replaced.

    Shards and slots follow the longs in the column `order`, which is left out
    of the result, or else a hash order.
    """
    columns = [c for c in docs.columns if c.lower() not in ("shard", "slot") and c != order]
    key = (F.col(order) if order else order_key()).alias("key")
    splitters = find_splitters(docs.select(key, byte_size(F.col("text")).alias("size")), shards, tolerance)
    packed = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_doc")
    placed = assign_shards(docs.select(key, "doc_id", packed), splitters)
    return placed.select("_doc.*", "shard", "slot")
