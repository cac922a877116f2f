"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.settings import ensure_checkpoint_dir


def connected_components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """id and component (smallest id reachable) of every node in `links` (columns a and b).

    Alternates two steps on the links.  First every node sends its larger
    neighbours to its smallest one, then the smaller ones.  Both only count and
    take minima per node, so a node with very many links needs no list of them.
    Each round is written to the checkpoint folder.  When nothing changes, every
    node is linked to the smallest id of its component.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    for _ in range(max_rounds):
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("_m"))
        larger = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("_m").alias("b"))
        larger = larger.filter("a <> b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("_m"))
        smaller = larger.join(lowest, "a").select("a", "b", "_m")
        after = smaller.select(F.col("b").alias("a"), F.col("_m").alias("b")).union(smaller.select("a", F.col("_m").alias("b")))
        after = after.filter("a <> b").distinct().checkpoint()
        if _fingerprint(after) == _fingerprint(links):
            break
        links = after
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = links.select(F.col("b").alias("id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots.select("id", F.col("id").alias("component")))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
