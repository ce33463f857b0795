"""Connected components: inside a task over its own links, and across the cluster over all links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class LocalForest:
    """Union-find over the items 0..n-1 of one task; keeps the links as a spanning forest.

    However many pairs are added, ``edges`` returns fewer links than there are items, so a dense
    group of near copies leaves the task as a star and not as all of its pairs.
    """

    def __init__(self, n: int):
        self.root = np.arange(n, dtype=np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link left[i] with right[i]; pairs that are already connected cost one vector comparison."""
        a, b = self.root[left], self.root[right]
        apart = a != b
        if not apart.any():
            return
        pairs = np.unique(np.stack([np.minimum(a[apart], b[apart]), np.maximum(a[apart], b[apart])], 1), axis=0)
        parent: dict[int, int] = {}

        def find(x: int) -> int:
            top = x
            while (up := parent.get(top, top)) != top:
                top = up
            while x != top:
                parent[x], x = top, parent.get(x, x)
            return top

        for x, y in pairs.tolist():
            x, y = find(x), find(y)
            if x != y:
                parent[max(x, y)] = min(x, y)
        if parent:
            moved = np.fromiter(parent, np.int64, len(parent))
            step = np.arange(len(self.root), dtype=np.int64)
            step[moved] = [find(x) for x in moved.tolist()]
            self.root = step[self.root]

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Each item that is not its component's smallest, with that smallest item."""
        items = np.flatnonzero(self.root != np.arange(len(self.root)))
        return items, self.root[items]


def _distinct(links: DataFrame) -> DataFrame:
    return links.where("u <> v").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return _distinct(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _distinct(moved.unionByName(least.select("u", F.col("m").alias("v"))))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(u, v)``; the component is its smallest node.

    Alternates large-star and small-star steps, which shrink every component to a star around its
    smallest node in a logarithmic number of rounds. Each round is one job over the remaining links
    and ends in a reliable checkpoint; only a count and a checksum reach the driver. Links with a null
    end are ignored.
    """
    links = _distinct(links.select("u", "v").where("u is not null and v is not null")).checkpoint()
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        links = _small_star(_large_star(links)).checkpoint()
    centres = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)
