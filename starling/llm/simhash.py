"""SimHash fingerprints of documents, and groups of documents whose fingerprints nearly agree.

A fingerprint has 64 bits; a bit is set when it is set in over half of the hashes of the document's
word shingles. Fingerprints that differ in a few bits at most are found by walking a binary trie of all
fingerprints against itself: a pair of trie nodes carries the number of bits in which their paths
differ and is dropped once that exceeds the budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.components import LocalForest, connected_components
from starling.llm.row_keys import row_key, unused_name

HASH_SEED = 42
WORDS_PER_SHINGLE = 3
MAX_BITS = 3
#: Fingerprints that one trie subtree handed to a task holds on average.
SUBTREE_FINGERPRINTS = 16_384
#: Below this many fingerprints a trie node is compared item by item instead of being split further.
LEAF_FINGERPRINTS = 12
#: Pairs held in memory at once while the trie is walked.
PAIRS_AT_ONCE = 2_000_000
_EVERY_EIGHTH_BIT = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, size: int) -> list[int]:
    """XXH64 of each run of ``size`` words, lower-cased in A-Z; all words at once if there are fewer."""
    words = text.lower().split()
    if not words:
        return []
    digest = xxhash.xxh64_intdigest
    if len(words) <= size:
        return [digest(b" ".join(words), HASH_SEED)]
    shifted = [words[i:] for i in range(size)]
    return [digest(shingle, HASH_SEED) for shingle in map(b" ".join, zip(*shifted))]


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Fingerprint of each consecutive run of ``sizes[i]`` hashes; zero for an empty run."""
    out = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    sizes = sizes[full]
    # A byte counts to 255, so each run is summed in blocks of at most 255 hashes, eight bits at a time.
    blocks = -(-sizes // 255)
    first = np.cumsum(blocks) - blocks
    within = np.arange(blocks.sum()) - np.repeat(first, blocks)
    starts = np.repeat(np.cumsum(sizes) - sizes, blocks) + 255 * within
    prints = np.zeros(len(sizes), np.uint64)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _EVERY_EIGHTH_BIT, starts)
        counts = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        for byte in range(8):
            prints |= (2 * counts[:, byte] > sizes).astype(np.uint64) << np.uint64(8 * byte + bit)
    out[full] = prints
    return out


def fingerprints(docs: DataFrame, shingle: int = WORDS_PER_SHINGLE) -> DataFrame:
    """``(doc_id, bits)`` for every row of ``docs(doc_id, text)``; ``bits`` holds the fingerprint as a long.

    Null, empty and blank texts have fingerprint zero. Whole texts are hashed, whatever their length.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            prints = []
            for at in range(0, part.num_rows, 256):
                hashes = [shingle_hashes(text or b"", shingle) for text in part.column(1)[at : at + 256].to_pylist()]
                sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
                flat = np.fromiter((h for own in hashes for h in own), np.uint64, sizes.sum())
                prints.append(majority_bits(flat, sizes))
            bits = np.concatenate(prints) if prints else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(batches, f"doc_id {kind}, bits long")


def _split(prints: np.ndarray, low: np.ndarray, high: np.ndarray, bit: int) -> np.ndarray:
    """Where, in each node [low, high) of the sorted fingerprints, those with ``bit`` set begin."""
    path = prints[low] >> np.uint64(bit + 1)
    border = (path << np.uint64(bit + 1)) | np.uint64(1 << bit)
    return np.clip(np.searchsorted(prints, border), low, high)


def trie_pairs(left: np.ndarray, right: np.ndarray, bit: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of two sorted arrays of fingerprints that differ in ``budget`` bits at most.

    Both arrays agree within themselves above ``bit``, the next bit to split on. Node pairs are walked
    depth first in bounded batches, so memory does not grow with the number of pairs.
    """
    above = int(np.bitwise_count((left[0] >> np.uint64(bit + 1)) ^ (right[0] >> np.uint64(bit + 1)))) if bit < 63 else 0
    todo = [(bit, *(np.array([x], np.int64) for x in (0, len(left), 0, len(right), above)))]
    while todo:
        bit, a, b, c, d, differ = todo.pop()
        size = (b - a) * (d - c)
        leaf = (size <= LEAF_FINGERPRINTS**2) if bit >= 0 else np.ones(len(a), bool)
        yield from _compare(left, right, a[leaf], b[leaf], c[leaf], d[leaf], budget)
        a, b, c, d, differ = (x[~leaf] for x in (a, b, c, d, differ))
        if not len(a):
            continue
        m, n = _split(left, a, b, bit), _split(right, c, d, bit)
        children = [
            np.concatenate(x)
            for x in zip(*((a, m, c, n, differ), (m, b, n, d, differ), (a, m, n, d, differ + 1), (m, b, c, n, differ + 1)))
        ]
        alive = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= budget)
        children = [x[alive] for x in children]
        step = PAIRS_AT_ONCE // 8
        todo += [(bit - 1, *(x[at : at + step] for x in children)) for at in range(0, len(children[0]), step)]


def _compare(left, right, a, b, c, d, budget):
    """Compare the fingerprints of the node pairs [a, b) x [c, d) one by one, in bounded batches."""
    width = d - c
    ends = np.cumsum((b - a) * width)
    start = 0
    while start < len(a):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, "right")))
        own = slice(start, stop)
        total = int(ends[stop - 1] - done)
        if stop == start + 1 and total > PAIRS_AT_ONCE:  # equal paths down to the last bit: one large block
            for x in range(int(a[start]), int(b[start])):
                near = np.flatnonzero(np.bitwise_count(right[c[start] : d[start]] ^ left[x]) <= budget)
                yield np.full(len(near), x), near + c[start]
        else:
            node = np.repeat(np.arange(start, stop), ((b - a) * width)[own])
            nth = np.arange(total) - (ends[node] - done - ((b - a) * width)[node])
            x, y = a[node] + nth // width[node], c[node] + nth % width[node]
            near = np.bitwise_count(left[x] ^ right[y]) <= budget
            yield x[near], y[near]
        start = stop


def similar_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(u, v)`` that connect distinct fingerprints ``bits`` differing in ``max_bits`` bits at most.

    The top of the trie is split into subtrees by the first bits; every pair of subtrees whose paths
    differ within the budget is one group of rows. A task returns a spanning forest of the links it
    finds: the components are those of all links.
    """
    count = prints.count()
    depth = min(16, max(4, int(np.ceil(np.log2(max(1, count / SUBTREE_FINGERPRINTS))))))
    flips = [x for x in range(1 << depth) if x.bit_count() <= max_bits]
    own = F.shiftrightunsigned("bits", 64 - depth)
    other = F.explode(F.array(*[own.bitwiseXOR(F.lit(x).cast("long")) for x in flips]))
    routed = prints.select("bits", own.alias("own"), other.alias("other")).select(
        "bits", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")
    )

    def links(group: pa.Table) -> pa.Table:
        bits = np.sort(group.column("bits").to_numpy().view(np.uint64))
        a, b = group.column("a")[0].as_py(), group.column("b")[0].as_py()
        border = int(np.searchsorted(bits >> np.uint64(64 - depth), b)) if a != b else 0
        left, right = (bits[:border], bits[border:]) if a != b else (bits, bits)
        forest = LocalForest(len(bits))
        if len(left) and len(right):
            for x, y in trie_pairs(left, right, 63 - depth, max_bits):
                forest.add(x, y + border)
        u, v = forest.edges()
        return pa.table({"u": bits[u].view(np.int64), "v": bits[v].view(np.int64)})

    return routed.groupBy("a", "b").applyInArrow(links, "u long, v long")


def simhash_groups(docs: DataFrame, shingle: int = WORDS_PER_SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``; other columns are ignored.

    ``fingerprint`` is written as 16 hexadecimal digits. Two fingerprints link when they differ in
    ``max_bits`` bits or fewer; ``component_id`` is the smallest id that links reach, the row's own
    included. Documents without words share fingerprint zero and link like any others. Rows that repeat
    an id are compared by their own texts. Rows without an id take part, and get the group's id.
    """
    rows = fingerprints(docs, shingle).checkpoint()
    distinct = rows.groupBy("bits").agg(F.min("doc_id").alias("least_id")).checkpoint()
    parts = connected_components(similar_fingerprints(distinct.select("bits"), max_bits))
    linked = distinct.join(parts, distinct.bits == parts.node, "left").select(
        "bits", "least_id", F.coalesce("component", "bits").alias("component")
    )
    least = linked.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = linked.join(least, "component").select("bits", "component_id")
    return rows.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, shingle: int = WORDS_PER_SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near copies, that with the smallest id.

    Rows are judged one by one: of rows that repeat an id, each belongs to the group of its own text, and rows
    without an id come last. Only keys are joined to the texts. Of equal rows one stays.
    """
    name = unused_name(docs)
    groups = simhash_groups(docs.select(row_key(docs).alias("doc_id"), "text"), shingle, max_bits)
    kept = groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias(name)).count().checkpoint()
    rows = docs.withColumn(name, row_key(docs))
    once = rows.join(kept.where("count = 1"), name, "left_semi")
    again = rows.join(kept.where("count > 1"), name, "left_semi").dropDuplicates([name])
    return once.unionByName(again).select(docs.columns)
