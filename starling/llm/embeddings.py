"""Near-duplicate embeddings: random-hyperplane hashing in several tables, then exact cosines.

Vectors that fall on the same sides of a table's hyperplanes share a bucket and are compared there in
double precision. The number of tables follows from the number of hyperplanes, so that a pair at the
threshold misses every table with a probability of ``MISSED`` at most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.components import LocalForest, connected_components

COSINE = 0.93
MISSED = 1e-7
#: Vectors that share a bucket on average, and at most in one task; larger buckets are compared block by block.
BUCKET_VECTORS, BLOCK_VECTORS = 256, 2_048
SEED = 17


def table_shape(vectors: int, cosine: float) -> tuple[int, int]:
    """Hyperplanes of a table and number of tables for so many vectors of a label."""
    planes = min(24, max(1, math.ceil(math.log2(max(2, vectors / BUCKET_VECTORS)))))
    same = (1 - math.acos(cosine) / math.pi) ** planes
    return planes, max(1, math.ceil(math.log(MISSED) / math.log1p(-same))) if same < 1 else 1


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def bucket_links(group: pa.Table, cosine: float) -> pa.Table:
    """Links within one bucket, or between two blocks of it: per vector its count and its local component.

    A pair that shares a bucket in an earlier table is left to that table, so that it counts once.
    """
    first, a, b = (group.column(x)[0].as_py() for x in ("table", "a", "b"))
    ids, copies = group.column("node").to_numpy(), group.column("copies").to_numpy()
    block = group.column("block").to_numpy()
    vectors = _matrix(group.column("vector"), group.column("width")[0].as_py()).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
    buckets = _matrix(group.column("buckets"), len(group.column("buckets")[0]))
    left, right = np.flatnonzero(block == a), np.flatnonzero(block == b)
    forest, links = LocalForest(len(ids)), np.zeros(len(ids), np.int64)
    for at in range(0, len(left), 512):
        rows = left[at : at + 512]
        x, y = np.nonzero(vectors[rows] @ vectors[right].T >= cosine)
        x, y = rows[x], right[y]
        new = (x < y) if a == b else np.ones(len(x), bool)
        for table in range(first):
            new &= buckets[x, table] != buckets[y, table]
        x, y = x[new], y[new]
        np.add.at(links, x, copies[y])
        np.add.at(links, y, copies[x])
        forest.add(x, y)
    found = np.flatnonzero(links)
    return pa.table({"node": ids[found], "links": links[found], "root": ids[forest.root[found]]})


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding, label)``.

    Vectors of one label link when their cosine reaches ``cosine``. ``n_links`` counts the other vectors
    linked directly, ``component_id`` is the smallest ``vec_id`` that links reach, and ``kept`` marks that
    vector. A vector links with nothing when it or its label is null, when it is empty or zero, when a
    component is null or not finite, or when no other has its length. Equal vectors are compared once and
    counted each time. Rows that repeat an id are one vector for the components.
    """
    usable = F.expr(
        "coalesce(label is not null and vec_id is not null and exists(embedding, x -> x <> 0) and forall(embedding,"
        " x -> x is not null and not isnan(x) and abs(x) < double('infinity')), false)"
    )
    rows = vectors.select("vec_id", "embedding", "label").where(usable)
    classes = rows.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    classes = classes.withColumn("width", F.size("embedding")).checkpoint()
    largest = classes.groupBy("label", "width").count().agg(F.max("count")).first()[0] or 0
    planes, tables = table_shape(largest, cosine)

    def hashed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            buckets = np.zeros((part.num_rows, tables), np.int32)
            widths = part.column("width").to_numpy()
            for width in np.unique(widths):
                own = np.flatnonzero(widths == width)
                normals = np.random.default_rng([SEED, int(width)]).standard_normal((int(width), tables * planes))
                side = _matrix(part.column("embedding").take(pa.array(own)), int(width)).astype(np.float64) @ normals > 0
                buckets[own] = side.reshape(len(own), tables, planes) @ (1 << np.arange(planes))
            offsets = pa.array(np.arange(0, buckets.size + 1, tables, dtype=np.int32))
            column = pa.ListArray.from_arrays(offsets, pa.array(buckets.ravel()))
            yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, "buckets"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in classes.schema)
    keys = ["label", "width", "table", "bucket"]
    placed = classes.mapInArrow(hashed, f"{kinds}, buckets array<int>").checkpoint()
    spread = placed.select("*", F.posexplode("buckets").alias("table", "bucket")).withColumnRenamed("embedding", "vector")
    large = spread.groupBy(keys).count().where(F.col("count") > BLOCK_VECTORS)
    large = large.select(*keys, F.ceil(F.col("count") / BLOCK_VECTORS).cast("int").alias("blocks"))
    blocked = (
        spread.join(large, keys, "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select(*keys, F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "block", "node", "copies", "vector", "buckets")
    )
    kind = vectors.schema["vec_id"].dataType.simpleString()
    found = blocked.groupBy(*keys, "a", "b").applyInArrow(
        lambda group: bucket_links(group, cosine), f"node {kind}, links long, root {kind}"
    ).checkpoint()
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("node").alias("u"), F.col("root").alias("v")))
    named = classes.join(counts, "node", "left").join(parts, "node", "left").select(
        F.col("label").alias("its_label"), F.col("embedding").alias("its_embedding"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"),
    )
    matched = vectors.select("vec_id", "embedding", "label", usable.alias("usable"))
    same = (F.col("label") == F.col("its_label")) & (F.col("embedding") == F.col("its_embedding")) & F.col("usable")
    return (
        matched.join(named, same, "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
