"""Quality of documents from random-indexing word vectors and a small neural network.

Every word has a sparse random index vector. A word's own vector is the sum of the index vectors of the
words around it, over the whole corpus; a document is the mean of its words' vectors. A two-layer network
tells good documents from bad ones, and a temperature fitted on documents it has not seen makes its
probabilities honest.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words share this many vectors by hash; the last ones stand for repeated and for capital words.
SLOTS, DIMENSIONS = 1 << 14, 32
REPEATED, ECHOED, CAPITALS = SLOTS - 1, SLOTS - 2, SLOTS - 3
WINDOW = 2
#: Labelled documents that the network is fitted on at most.
LABELLED = 20_000
HIDDEN, STEPS, BATCH, RATE, DECAY, SEED = 32, 3_000, 256, 0.01, 1e-4, 5
UNIT = re.compile(r"[^\W_]+|[^\w\s]|_")
WORDS_AT_ONCE = 1 << 18


def word_slots(text: str) -> np.ndarray:
    """The words and marks of a text as vector numbers; repeats of one or two words are told by themselves."""
    units = UNIT.findall(text)
    crc = zlib.crc32
    slots = np.fromiter(
        (CAPITALS if len(u) > 1 and u.isupper() else crc(u.lower().encode("utf-8", "replace")) % CAPITALS for u in units), np.int64, len(units)
    )
    out = slots.copy()
    out[2:][slots[2:] == slots[:-2]] = ECHOED
    out[1:][slots[1:] == slots[:-1]] = REPEATED
    return out


def slot_batches(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Vector numbers of consecutive texts joined together, with the count of each; long texts stay whole."""
    own, total = [], 0
    for text in texts:
        own.append(word_slots(text or ""))
        total += len(own[-1])
        if total >= WORDS_AT_ONCE:
            yield np.concatenate(own), np.fromiter(map(len, own), np.int64, len(own))
            own, total = [], 0
    if own:
        yield np.concatenate(own), np.fromiter(map(len, own), np.int64, len(own))


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Each word's random index vector: the position of its +1 and that of its -1."""
    random = np.random.default_rng(SEED)
    plus = random.integers(0, DIMENSIONS, SLOTS)
    return plus, (plus + random.integers(1, DIMENSIONS, SLOTS)) % DIMENSIONS


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Context vectors of all word slots, summed over every document of ``docs(text)``; rows have length 1."""

    def sums(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plus, minus = index_vectors()
        total = np.zeros(SLOTS * DIMENSIONS)
        for part in parts:
            for slots, sizes in slot_batches(part.column(0).to_pylist()):
                document = np.repeat(np.arange(len(sizes)), sizes)
                for reach in range(1, WINDOW + 1):
                    near = document[reach:] == document[:-reach]
                    a, b = slots[reach:][near], slots[:-reach][near]
                    for word, other in ((a, b), (b, a)):
                        total += np.bincount(word * DIMENSIONS + plus[other], minlength=len(total))
                        total -= np.bincount(word * DIMENSIONS + minus[other], minlength=len(total))
        rows = total.reshape(SLOTS, DIMENSIONS).astype(np.int64)
        used = np.flatnonzero(rows.any(axis=1))
        columns = [pa.array(used)] + [pa.array(rows[used, i]) for i in range(DIMENSIONS)]
        yield pa.RecordBatch.from_arrays(columns, ["slot", *(f"v{i}" for i in range(DIMENSIONS))])

    names = [f"v{i}" for i in range(DIMENSIONS)]
    partial = docs.select("text").mapInArrow(sums, "slot long, " + ", ".join(f"{n} long" for n in names))
    rows = np.array(partial.groupBy("slot").agg(*[F.sum(n) for n in names]).collect(), float).reshape(-1, DIMENSIONS + 1)
    vectors = np.zeros((SLOTS, DIMENSIONS), np.float32)
    vectors[rows[:, 0].astype(int)] = rows[:, 1:] / np.maximum(1e-9, np.linalg.norm(rows[:, 1:], axis=1, keepdims=True))
    return vectors


def pooled(texts: list[str | None], vectors: np.ndarray) -> np.ndarray:
    """Mean word vector of each text, with the shares of repeated, echoed and capital words; zeros without words."""
    out = []
    for slots, sizes in slot_batches(texts):
        mean = np.zeros((len(sizes), DIMENSIONS + 3), np.float32)
        full = np.flatnonzero(sizes)
        if len(full):
            starts = (np.cumsum(sizes) - sizes)[full]
            mean[full, :DIMENSIONS] = np.add.reduceat(vectors[slots], starts, axis=0)
            for i, mark in enumerate((REPEATED, ECHOED, CAPITALS)):
                mean[full, DIMENSIONS + i] = np.add.reduceat((slots == mark).astype(np.float32), starts)
            mean[full] /= sizes[full, None]
        out.append(mean)
    return np.concatenate(out) if out else np.zeros((0, DIMENSIONS + 3), np.float32)


@dataclass
class Network:
    """Two layers over standardised inputs; ``temperature`` divides the output before the logistic function."""

    shift: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w, b, v, c = self.layers
        return np.maximum(0, (x - self.shift) / self.scale @ w + b) @ v + c[0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray) -> Network:
    """Fit on nine tenths of the rows by Adam, then the temperature on the rest. Without both labels: their share."""
    random = np.random.default_rng(SEED)
    width = DIMENSIONS + 3
    layers = [random.normal(0, np.sqrt(2 / width), (width, HIDDEN)), np.zeros(HIDDEN), random.normal(0, 0.1, HIDDEN), np.zeros(1)]
    if len(np.unique(y)) < 2:
        layers[2][:] = 0
        layers[3][:] = np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
        return Network(np.zeros(width), np.ones(width), layers)
    net = Network(x.mean(0), x.std(0) + 1e-6, layers)
    order = random.permutation(len(y))
    train, held = order[len(y) // 10 :], order[: len(y) // 10]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, STEPS + 1):
        rows = random.choice(train, BATCH)
        inputs = (x[rows] - net.shift) / net.scale
        hidden = np.maximum(0, inputs @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3][0], -30, 30))) - y[rows]) / BATCH
        back = np.outer(error, layers[2]) * (hidden > 0)
        slopes = [inputs.T @ back + DECAY * layers[0], back.sum(0), hidden.T @ error + DECAY * layers[2], np.array([error.sum()])]
        for p, g, m, v in zip(layers, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= RATE * (1 - step / STEPS) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(held):
        z = net.logits(x[held])
        loss = lambda t: np.logaddexp(0, np.where(y[held] == 1, -z, z) / t).mean()
        net.temperature = float(min(np.geomspace(0.25, 8, 61), key=loss))
    return net


def fit_quality(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, Network]:
    """Word vectors from all of ``docs(doc_id, text)``, and a network from a bounded sample of ``labels(doc_id, quality)``."""
    vectors = word_vectors(docs)
    known = labels.select("doc_id", "quality").where("doc_id is not null and quality in (0, 1)")
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)

    def pool(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = pooled(part.column(0).to_pylist(), vectors).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float64())), part.column(1)], ["x", "y"])

    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", F.col("quality").cast("int").alias("y"))
    found = rows.mapInArrow(pool, "x array<double>, y int").orderBy("x", "y").collect()
    x = np.array([r.x for r in found], float).reshape(-1, DIMENSIONS + 3)
    return vectors, fit_network(x, np.array([r.y for r in found], float))


def score_quality(docs: DataFrame, vectors: np.ndarray, network: Network) -> DataFrame:
    """``(doc_id, quality)`` for every row of ``docs(doc_id, text)``: the probability that the document is good.

    Whole texts are read. Null, empty and blank texts get the network's answer to a zero vector.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            scores = network.probability(pooled(part.column(1).to_pylist(), vectors).astype(np.float64))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], ["doc_id", "quality"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, quality double")
