"""Language of documents from hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound into one vector: the
product of their vectors, each rotated by its place. A text is the sum of its letter triples, a language
the sum of its texts, and a document gets the language with the largest cosine to its own sum.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS, SEED = 1024, 11
#: Code points share this many letter vectors; alphabets stay apart, large scripts wrap around.
LETTERS = 1 << 12
UNKNOWN = "und"
#: Letters, and triples, that are handled at once: the bound on a task's memory beside its longest text.
LETTERS_AT_ONCE, TRIPLES_AT_ONCE = 1 << 19, 1 << 11


@cache
def letter_vectors() -> np.ndarray:
    """The letters' vectors as they stand at the first, second and last place of a triple."""
    last = np.random.default_rng(SEED).integers(0, 2, (LETTERS, DIMENSIONS), dtype=np.int8) * 2 - 1
    return np.stack([np.roll(last, 2, axis=1), np.roll(last, 1, axis=1), last])


@cache
def letter_slots() -> np.ndarray:
    """The vector number of every code point; 0, which stands for a blank, for all that are no letters."""
    points = np.arange(sys.maxunicode + 1)
    letter = np.fromiter(map(str.isalpha, map(chr, points)), bool, len(points))
    return np.where(letter, 1 + points % (LETTERS - 1), 0)


def triples(text: str | None) -> np.ndarray:
    """Numbers of the letter triples of a text, with one blank around each word; none without a letter."""
    slots = letter_slots()[np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), np.uint32)]
    slots = slots[np.append(True, (slots[1:] > 0) | (slots[:-1] > 0))]
    return (slots[:-2] * LETTERS + slots[1:-1]) * LETTERS + slots[2:]


def bundles(found: list[np.ndarray], owners: np.ndarray, n: int) -> np.ndarray:
    """Sum of triple vectors for each of ``n`` owners; ``owners[i]`` owns the triples ``found[i]``."""
    keys = np.concatenate([x * n + owner for x, owner in zip(found, owners)])
    keys, counts = np.unique(keys, return_counts=True)
    kinds, owner = np.divmod(keys, n)
    kind = np.cumsum(np.append(False, kinds[1:] != kinds[:-1])) if len(kinds) else kinds
    letters, total = letter_vectors(), np.zeros((n, DIMENSIONS))
    starts = np.append(np.flatnonzero(np.diff(kind, prepend=-1)), len(kind))
    for at in range(0, len(starts) - 1, TRIPLES_AT_ONCE):
        own = starts[at : at + TRIPLES_AT_ONCE + 1]
        some, rows = kinds[own[:-1]], slice(own[0], own[-1])
        bound = letters[0].take(some // LETTERS**2, 0) * letters[1].take(some // LETTERS % LETTERS, 0) * letters[2].take(some % LETTERS, 0)
        weights = np.zeros((n, len(some)), np.float32)
        weights[owner[rows], kind[rows] - at] = counts[rows]
        total += weights @ bound.astype(np.float32)
    return total


def _groups(texts: list[str | None]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Consecutive texts as triples, a bounded number of letters at once; with the place of the first."""
    start, found, total = 0, [], 0
    for i, text in enumerate(texts):
        found.append(triples(text))
        total += len(found[-1])
        if total >= LETTERS_AT_ONCE:
            yield start, found
            start, found, total = i + 1, [], 0
    if found:
        yield start, found


def learn_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """One vector of length 1 for each language of ``docs(text, lang)``, summed over all its texts.

    Rows without a language or without a letter teach nothing; repeated rows count each time. Sums are whole
    numbers, so the order of rows changes nothing. One vector for each language reaches the driver.
    """

    def sums(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part in parts:
            names, owners = np.unique(np.array(part.column(1).to_pylist(), object), return_inverse=True)
            for start, found in _groups(part.column(0).to_pylist()):
                own = bundles(found, owners[start : start + len(found)], len(names))
                for name, vector in zip(names, own):
                    totals[name] = totals.get(name, 0) + vector
        for name, vector in totals.items():
            columns = [pa.array([name] * DIMENSIONS), pa.array(np.arange(DIMENSIONS)), pa.array(np.rint(vector).astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "at", "total"])

    partial = docs.select("text", F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    rows = partial.mapInArrow(sums, "lang string, at long, total long").groupBy("lang", "at").agg(F.sum("total").alias("total"))
    profiles: dict[str, np.ndarray] = {}
    for row in rows.collect():
        profiles.setdefault(row.lang, np.zeros(DIMENSIONS))[row.at] = row.total
    return {name: vector / np.linalg.norm(vector) for name, vector in sorted(profiles.items()) if vector.any()}


def predict_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs(doc_id, text)``; the score is the cosine, 0 at least.

    Whole texts are read. Null texts and texts without a letter are ``und`` with score 0, and so is every text
    when there is no profile. Of equal cosines the first language by code point wins.
    """
    names, matrix = [*profiles, UNKNOWN], np.array(list(profiles.values())).reshape(-1, DIMENSIONS)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            best, score = np.full(part.num_rows, len(names) - 1), np.zeros(part.num_rows)
            for start, found in _groups(part.column(1).to_pylist() if len(matrix) else []):
                own = bundles(found, np.arange(len(found)), len(found))
                cosines = own @ matrix.T / np.maximum(1e-9, np.linalg.norm(own, axis=1, keepdims=True))
                rows = np.flatnonzero([len(x) > 0 for x in found])
                best[start + rows] = cosines[rows].argmax(axis=1)
                score[start + rows] = cosines[rows].max(axis=1)
            languages = pa.array(np.array(names, object)[best], pa.string())
            yield pa.RecordBatch.from_arrays([part.column(0), languages, pa.array(np.clip(score, 0, 1))], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, lang_pred string, score double")
