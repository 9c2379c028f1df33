"""Connected components of a link table, computed as a sequence of Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslens.session import materialize


def _is_settled(links: DataFrame) -> bool:
    """True when every node hangs on one root and no root hangs on anything."""
    roles = links.select(F.explode(F.array(
        F.struct(F.col("node").alias("n"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")),
        F.struct(F.col("root").alias("n"), F.lit(0).alias("hangs"), F.lit(1).alias("holds")))).alias("r"))
    seen = roles.groupBy("r.n").agg(F.sum("r.hangs").alias("hangs"), F.max("r.holds").alias("holds"))
    return seen.where((F.col("hangs") > 1) | ((F.col("hangs") == 1) & (F.col("holds") == 1))).isEmpty()


def _on_smallest(pairs: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the smallest b of every a, itself included, as ``least``.

    The smallest values are written first, so the join reads two plain tables
    and Spark can split the rows of a node with very many links.
    """
    least = materialize(pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "smallest")
    return pairs.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node: columns node, root.

    ``links`` has two columns of one orderable type, in any direction and
    possibly repeated. Only nodes other than their root are returned. Each pass
    hangs the larger neighbours of a node on its smallest one, then its smaller
    neighbours, which settles in a few passes even for long chains. Passes are
    written to the shared folder, so no lost executor undoes earlier ones.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    links = materialize(links.distinct(), "links")
    while not _is_settled(links):
        both = links.select(F.explode(F.array(
            F.struct(F.col("node").alias("a"), F.col("root").alias("b")),
            F.struct(F.col("root").alias("a"), F.col("node").alias("b")))).alias("p")).select("p.a", "p.b")
        larger = materialize(_on_smallest(both).where(F.col("b") > F.col("a"))
                             .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "links")
        smaller = _on_smallest(larger).select(F.explode(F.array(
            F.struct(F.col("a").alias("node"), F.col("least").alias("root")),
            F.struct(F.col("b").alias("node"), F.col("least").alias("root")))).alias("p")).select("p.node", "p.root")
        links = materialize(smaller.where(F.col("node") != F.col("root")).distinct(), "links")
    return links


class LocalGroups:
    """Union-find over the members of one block of candidates."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        if i != j:
            self.parent[max(i, j)] = min(i, j)
