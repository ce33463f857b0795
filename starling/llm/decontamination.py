"""Find benchmark items inside training documents: BM25 over an index of the items, then word overlap.

Each passage of a document is a query against the index. Scores are shares of an item's score for its own
text, so one threshold serves all items. Passages in which no block of items can reach it, by the largest weight of each term in the
block, are skipped; for the others only the blocks that can are scored.
Items that score high enough are verified by the word sequences of question and answer, each for itself: a
question with another answer is no leak.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.row_keys import row_key, unused_name

WORD = re.compile(r"\w+")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
SHINGLE, OVERLAP = 5, 0.8
#: Share of an item's own BM25 score that a passage must reach to be verified.
SCORE = 0.5
K1, B = 1.2, 0.75
#: Items in one block of the index, and in one index; more items are searched by several indexes in turn.
ITEM_BLOCK, INDEX_ITEMS = 4, 50_000
#: Words times blocks of items that bounds are computed for at once.
CELLS_AT_ONCE = 4_000_000


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """Runs of five words; all words as one run if there are fewer."""
    return set(zip(*(words[i:] for i in range(SHINGLE)))) if len(words) > SHINGLE else {tuple(words)} if words else set()


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """Words of an item's last sentence, its answer, and those before it. A single sentence is all answer."""
    sentences = [words for part in SENTENCE_END.split(text.lower()) if (words := WORD.findall(part))]
    return [word for words in sentences[:-1] for word in words], sentences[-1] if sentences else []


def overlap(part: list[str], words: list[str], present: set[tuple[str, ...]]) -> float:
    """Share of a part's runs of five words that a passage has; 1 or 0 for a shorter part, which must occur whole."""
    if len(part) > SHINGLE:
        own = shingles(part)
        return len(own & present) / len(own)
    return float(any(words[i : i + len(part)] == part for i in range(len(words) - len(part) + 1)))


@dataclass
class Statistics:
    """What the weights of words need to know about all items: their number, mean and greatest length in words, and
    in how many of them a word occurs."""

    items: int
    mean: float
    longest: int
    often: dict[str, int]


class ItemIndex:
    """Inverted index with a weight per item and the largest weight per block of items."""

    def __init__(self, items: list[tuple[object, str]], known: Statistics):
        self.items = [(item, words) for item, text in items if (words := WORD.findall((text or "").lower()))]
        self.parts = [question_and_answer(text) for _, text in items if WORD.search(text or "")]
        self.longest, often, mean = known.longest, known.often, known.mean
        postings: dict[str, list] = defaultdict(list)
        for number, (_, words) in enumerate(self.items):
            norm = K1 * (1 - B + B * len(words) / mean)
            idf = lambda word: np.log1p((known.items - often[word] + 0.5) / (often[word] + 0.5))
            weights = {word: idf(word) * n * (K1 + 1) / (n + norm) for word, n in Counter(words).items()}
            for word, weight in weights.items():
                postings[word].append((number, weight / sum(weights.values())))
        self.terms = {word: i for i, word in enumerate(postings)}
        self.postings = [(np.array([n for n, _ in p]), np.array([w for _, w in p])) for p in postings.values()]
        self.blocks = []
        for numbers, weights in self.postings:
            own, starts = np.unique(numbers // ITEM_BLOCK, return_index=True)
            self.blocks.append((own, np.maximum.reduceat(weights, starts)))
        self.block_ends = np.cumsum([len(own) for own, _ in self.blocks], dtype=np.int64)
        self.block_starts = self.block_ends - [len(own) for own, _ in self.blocks]
        self.block_numbers = np.concatenate([np.zeros(0, np.int64), *(own for own, _ in self.blocks)])
        self.block_most = np.concatenate([np.zeros(0), *(most for _, most in self.blocks)])
        self.block_count = max(1, -(-len(self.items) // ITEM_BLOCK))

    def above(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """Items, with their scores, for which the passage's distinct terms reach the threshold."""
        limits = np.bincount(np.concatenate([self.blocks[t][0] for t in terms]), np.concatenate([self.blocks[t][1] for t in terms]))
        if limits.max() < SCORE:
            return []
        numbers, weights = (np.concatenate([self.postings[t][i] for t in terms]) for i in (0, 1))
        open_ = limits[numbers // ITEM_BLOCK] >= SCORE
        scores = np.bincount(numbers[open_], weights[open_])
        return [(int(i), float(scores[i])) for i in np.flatnonzero(scores >= SCORE)]

    def limits(self, terms: np.ndarray, passages: int) -> np.ndarray:
        """The most that any item can score in each passage: the largest sum, over the blocks of items, of the
        passage's distinct terms' maxima in the block. A word lies in two passages at most."""
        at = np.flatnonzero(terms < len(self.postings))
        own = terms[at]
        order = np.argsort(own.astype(np.uint16) if len(self.postings) < 1 << 16 else own, kind="stable")
        before = np.full(len(at), -1)
        again = own[order[1:]] == own[order[:-1]]
        before[order[1:][again]] = at[order[:-1][again]]
        best = np.zeros(passages)
        step = max(1, CELLS_AT_ONCE // (self.block_count * self.longest))
        for low in range(0, passages, step):
            high = min(passages, low + step)
            near = slice(*np.searchsorted(at, [low * self.longest, (high + 1) * self.longest]))
            sums = np.zeros((high - low) * self.block_count)
            for passage in (at[near] // self.longest, at[near] // self.longest - 1):
                first = (passage >= low) & (passage < high) & (before[near] < passage * self.longest)
                term, passage = own[near][first], passage[first] - low
                many = self.block_ends[term] - self.block_starts[term]
                place = np.arange(many.sum()) + np.repeat(self.block_starts[term] - np.cumsum(many) + many, many)
                sums += np.bincount(np.repeat(passage * self.block_count, many) + self.block_numbers[place], self.block_most[place], len(sums))
            best[low:high] = sums.reshape(high - low, -1).max(axis=1, initial=0)
        return best

    def search(self, text: str) -> dict[int, tuple[float, float]]:
        """Items found in a whole text, with their best score and overlap. Passages overlap by the longest item."""
        words = WORD.findall(text.lower())
        get, unknown = self.terms.get, len(self.postings)
        terms = np.fromiter((get(word, unknown) for word in words), np.int64, len(words))
        starts = np.arange(0, max(1, len(words) - self.longest + 1), self.longest)
        found: dict[int, tuple[float, float]] = {}
        for passage in np.flatnonzero(self.limits(terms, len(starts)) >= SCORE - 1e-9).tolist():
            start, end = passage * self.longest, min((passage + 2) * self.longest, len(words))
            own = np.unique(terms[start:end])
            own = own[own < unknown]
            here = None
            for item, score in self.above(own):
                here = here or (words[start:end], shingles(words[start:end]))
                least = min(overlap(part, *here) for part in self.parts[item])
                if least >= OVERLAP:
                    found[item] = max(found.get(item, (0.0, 0.0)), (score, least))
        return found


def _statistics(items: DataFrame, blocks: int) -> list[Statistics]:
    """Statistics of all items, for each block with the words of its own items only."""

    def words(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = [(block, words) for block, text in zip(*(c.to_pylist() for c in part.columns)) if (words := WORD.findall((text or "").lower()))]
            columns = [pa.array([b for b, _ in rows], pa.int32()), pa.array([len(w) for _, w in rows], pa.int64()), pa.array([list(set(w)) for _, w in rows], pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["block", "size", "words"])

    sized = items.select("block", "text").mapInArrow(words, "block int, size long, words array<string>").checkpoint()
    count, mean, longest = sized.agg(F.count("*"), F.avg("size"), F.max("size")).first()
    counts = sized.select("block", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"), F.collect_set("block").alias("blocks"))
    counts = counts.select("word", "n", F.explode("blocks").alias("block")).checkpoint()
    return [
        Statistics(count, mean or 1.0, longest or 1, {r.word: r.n for r in counts.where(F.col("block") == block).collect()}) for block in range(blocks)
    ]


def benchmark_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, item_id, score, overlap)`` for each benchmark item found in a document.

    Reads ``docs(doc_id, text)`` and ``items(item_id, text)``; whole texts are searched, upper and lower case
    and punctuation aside. An item's last sentence counts as its answer; ``overlap`` is the lesser of the shares of
    question and answer found. Word counts cover all items, so dividing them among several indexes changes nothing. Null
    and wordless texts on either side match nothing; repeated documents are each reported, equal rows of
    items once.
    """
    items = items.select("item_id", "text").distinct()
    blocks = max(1, -(-items.count() // INDEX_ITEMS))
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).cast("int"))
    statistics = _statistics(items, blocks)
    doc_kind, item_kind = (df.schema[c].dataType.simpleString() for df, c in ((docs, "doc_id"), (items, "item_id")))

    def leaks(block: int) -> DataFrame:
        own = items.where(F.col("block") == block).orderBy("item_id", "text").collect()
        shared = docs.sparkSession.sparkContext.broadcast(([(r.item_id, r.text) for r in own], statistics[block]))

        def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(*shared.value)
            for part in parts:
                rows = [
                    (doc_id, index.items[item][0], *found)
                    for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist())
                    if text and index.items
                    for item, found in index.search(text).items()
                ]
                kinds = (part.column(0).type, None, pa.float64(), pa.float64())
                columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
                if rows:
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "score", "overlap"])

        return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {doc_kind}, item_id {item_kind}, score double, overlap double")

    return reduce(DataFrame.unionByName, map(leaks, range(blocks)))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; rows that share an id, or have none, are judged one by one."""
    name = unused_name(docs)
    leaks = benchmark_leaks(docs.select(row_key(docs).alias("doc_id"), "text"), items).select(F.col("doc_id").alias(name)).distinct()
    return docs.withColumn(name, row_key(docs)).join(leaks, name, "left_anti").select(docs.columns)
