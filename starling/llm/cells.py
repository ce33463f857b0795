"""Cluster vectors around centroids with a vector-approximation file.

Every component is stored beside its vector as a cell of four bits. A table for each pair of components gives
the least and the greatest distance that a cell can have from each centroid. Their sums bound a vector's
distances, and the full vector is compared only with the centroids whose bounds overlap the best one's.
All values are whole numbers, so results are exact and the order of rows changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.plans.workspace import fresh_folder

#: Cells of a component: four bits.
CELLS = 16
#: Components are held within this after scaling, so that distances fit in 64 bits.
LARGEST = 1 << 26


@dataclass
class Cells:
    """Where the cells of every component begin, and the least and greatest value that each can hold."""

    edges: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """The cells of every vector, two components to a byte."""
        codes = np.stack([np.searchsorted(edges, column, side="right") for edges, column in zip(self.edges, vectors.T)], 1).astype(np.uint8)
        if codes.shape[1] % 2:
            codes = np.pad(codes, ((0, 0), (0, 1)))
        return codes[:, ::2] * CELLS + codes[:, 1::2]

    def distances(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest squared distance from each centroid, by pair of components and their byte."""
        below, above = self.low[:, :, None] - centroids.T[:, None], centroids.T[:, None] - self.high[:, :, None]
        least, most = np.maximum(0, np.maximum(below, above)) ** 2, np.maximum(np.abs(below), np.abs(above)) ** 2
        if len(least) % 2:
            nothing = np.zeros_like(least[:1])
            least, most = np.concatenate([least, nothing]), np.concatenate([most, nothing])
        pairs = [(x[::2, :, None] + x[1::2, None]).reshape(-1, CELLS * CELLS, len(centroids)) for x in (least, most)]
        return pairs[0], pairs[1]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.int64)


def nearest(codes: np.ndarray, vectors: pa.Array, centroids: np.ndarray, bounds: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The nearest centroid of every vector, the first of equally near ones; ``codes`` are the vectors' cells."""
    least, most = (sum(table[codes[:, pair]] for pair, table in enumerate(tables)) for tables in bounds)
    possible = least <= most.min(axis=1, keepdims=True)
    best = possible.argmax(axis=1)
    open_rows = np.flatnonzero(possible.sum(axis=1) > 1)
    if len(open_rows):
        full, possible = _matrix(vectors.take(pa.array(open_rows)), centroids.shape[1]), possible[open_rows]
        distance = np.full(len(open_rows), np.iinfo(np.int64).max)
        for number, centroid in enumerate(centroids):
            rows = np.flatnonzero(possible[:, number])
            own = ((full[rows] - centroid) ** 2).sum(axis=1)
            nearer = own < distance[rows]
            distance[rows[nearer]] = own[nearer]
            best[open_rows[rows[nearer]]] = number
    return best


def _learn_cells(vectors: DataFrame, width: int) -> Cells:
    """Cells of equal width over three deviations around the mean; the outer ones reach to the extremes."""

    def totals(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if part.num_rows:
                own = _matrix(part.column(0), width)
                sums = [own.sum(0), (own.astype(float) ** 2).sum(0), own.min(0), own.max(0), np.full(width, len(own))]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.arange(width), *sums)], ["at", "total", "squares", "low", "high", "n"])

    schema = "at long, total long, squares double, low long, high long, n long"
    sums = vectors.select("vector").mapInArrow(totals, schema).groupBy("at")
    found = sums.agg(F.sum("total"), F.sum("squares"), F.min("low"), F.max("high"), F.sum("n")).orderBy("at").collect()
    _, total, squares, low, high, n = np.array(found, float).reshape(-1, 6).T
    mean = total / n
    spread = np.sqrt(np.maximum(1, squares / n - mean**2))
    edges = np.rint(mean[:, None] + spread[:, None] * np.linspace(-3, 3, CELLS - 1)).astype(np.int64)
    low, high = np.minimum(low, edges[:, 0]).astype(np.int64), np.maximum(high, edges[:, -1]).astype(np.int64)
    return Cells(edges, np.column_stack([low, edges]), np.column_stack([edges - 1, high]))


def cluster_vectors(
    vectors: DataFrame, width: int, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1
) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, cluster, distance)`` for the usable rows of ``vectors(vec_id, embedding)``, and the centroids.

    Usable vectors have ``width`` components, none null or not finite; each is multiplied by ``scale`` and rounded
    down, and held within ``LARGEST``. The first centroids are the vectors whose ids, hashed with ``seed``, come first;
    with fewer vectors there are fewer clusters, with none no rows. Each round replaces the centroids by the means of their vectors,
    rounded down; one without vectors stays. ``distance`` is squared. Repeated rows count each time, and a row without
    an id starts no cluster.

    A round reads the stored vectors once and shuffles one sum for each task, cluster and component.
    """
    usable = F.expr(
        f"coalesce(size(embedding) = {width} and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')), false)"
    )
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x.cast("double") * scale))).cast("int"))
    scaled = vectors.where(usable).select("vec_id", whole.alias("vector"))
    kind = vectors.schema["vec_id"].dataType.simpleString()
    first = scaled.where("vec_id is not null").orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "vector")
    centroids = np.array([row.vector for row in first.limit(clusters).collect()], np.int64).reshape(-1, width)
    if not len(centroids):
        empty = scaled.limit(0).select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        return empty, centroids
    cells = _learn_cells(scaled, width)

    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            codes = cells.encode(_matrix(part.column(1), width))
            column = pa.array([row.tobytes() for row in codes], pa.binary())
            yield pa.RecordBatch.from_arrays([*part.columns, column], ["vec_id", "vector", "cells"])

    folder = fresh_folder(vectors.sparkSession, "cells")
    scaled.mapInArrow(encode, f"vec_id {kind}, vector array<int>, cells binary").write.parquet(folder)
    stored = vectors.sparkSession.read.parquet(folder)

    def codes(column: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)

    def sums(centroids: np.ndarray, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds, total, n = cells.distances(centroids), np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for part in parts:
            cluster = nearest(codes(part.column("cells")), part.column("vector"), centroids, bounds)
            np.add.at(total, cluster, _matrix(part.column("vector"), width))
            n += np.bincount(cluster, minlength=len(n))
        cluster, at = np.divmod(np.arange(total.size), width)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (cluster, at, total.ravel(), n[cluster])], ["cluster", "at", "total", "n"])

    for _ in range(rounds):
        partial = stored.select("vector", "cells").mapInArrow(lambda parts, now=centroids: sums(now, parts), "cluster long, at long, total long, n long")
        centroids = centroids.copy()
        for row in partial.groupBy("cluster", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect():
            centroids[row.cluster, row.at] = row.total // row.n

    def assign(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = cells.distances(centroids)
        for part in parts:
            cluster = nearest(codes(part.column("cells")), part.column("vector"), centroids, bounds)
            distance = ((_matrix(part.column("vector"), width) - centroids[cluster]) ** 2).sum(axis=1)
            columns = [part.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return stored.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), centroids
