"""Token ids of a corpus in entropy-coded blocks that can be decoded side by side.

Ids are coded by a static range asymmetric numeral system. One table of frequencies, counted over the
whole corpus, serves all blocks. A block holds whole documents; its ids are dealt over many coder states
that work in step, so each step is one vector operation. A block's first states are its checkpoint: with
them, its count of ids and its checksum, any task can decode and verify it without the others.

A written folder holds the Parquet tables ``frequencies(id, frequency)`` and ``blocks(part, block, doc_ids,
lengths, states, words, checksum)``; ``words`` are the coder's 32-bit words, little-endian.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Frequencies add up to two to this power; states stay between two to the 31st and the 63rd.
SCALE_BITS = 20
LANES = 2_048
BLOCK_IDS = 1 << 18
END_ID = 0
CACHED_PIECES = 600_000
TEXTS_AT_ONCE = 500
_LEAST = np.uint64(1 << 31)
_WORD = np.uint64(32)
_LETTERS, _MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", r"!-&(-/:-@\[-`{-~"
#: Pieces of text that no token of a byte-level vocabulary crosses: a word before a space or mark, a run of
#: marks, one line break, or else all up to the next space that follows a visible character.
PIECE = re.compile(
    rf" ?[{_LETTERS}]+(?=[\s{_MARKS}']|$)| ?[{_MARKS}]+(?=[\sA-Za-z0-9]|$)|\n(?=\S)| *[^ ]+(?:(?<=\s) +[^ ]*)*| +"
)
#: Pieces that start with their only space, so that they stay apart when encoded side by side.
SPACED_WORD = re.compile(f" [{_LETTERS}]+")


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of pieces seen lately, as little-endian bytes.

    Tokens added to the vocabulary, such as end markers, are looked for before anything else, so each is a piece
    of its own. Texts that hold one which also depends on its surroundings are a single piece.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        added = sorted(self.tokenizer.get_added_tokens_decoder().values(), key=lambda token: -len(token.content))
        bound = [token for token in added if token.lstrip or token.rstrip or token.single_word]
        either = lambda tokens: re.compile("(" + "|".join(re.escape(token.content) for token in tokens) + ")") if tokens else None
        self.added, self.bound = either(added), either(bound)
        self.kind = id_type(self.tokenizer.get_vocab_size())
        self.own = {token.content: self._bytes([self.tokenizer.token_to_id(token.content)]) for token in added}
        self.spaced = np.zeros(max(self.tokenizer.get_vocab().values(), default=0) + 1, bool)
        self.spaced[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith("Ġ")]] = True
        self.separator = added[0].content if added and not bound else None
        self.known = dict(self.own)

    def _bytes(self, ids: list[int]) -> bytes:
        return np.array(ids, self.kind).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; pieces new to the encoder are encoded together, once."""
        split = [self.pieces(text or "") for text in texts]
        pieces = set().union(*split)
        new = list(pieces.difference(self.known))
        if len(self.known) + len(new) > CACHED_PIECES:
            self.known = dict(self.own)
            new = list(pieces.difference(self.known))
        words = list(filter(SPACED_WORD.fullmatch, new))
        for some, encode in ((words, self._encode_words), (list(set(new).difference(words)), self._encode_pieces)):
            for at in range(0, len(some), 10_000):
                self.known.update(zip(some[at : at + 10_000], encode(some[at : at + 10_000])))
        return [b"".join(itemgetter(*own)(self.known) if len(own) > 1 else map(self.known.__getitem__, own)) for own in split]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of words that start with a space, encoded as one text; a word's first id is its only one with a space."""
        text = "".join(words)
        if self.added and self.added.search(text):
            return self._encode_pieces(words)
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.kind)
        begins = np.flatnonzero(self.spaced[ids])
        if len(begins) != len(words):
            return self._encode_pieces(words)
        size, flat = ids.itemsize, ids.tobytes()
        begins = (begins * size).tolist()
        return [flat[a:b] for a, b in zip(begins, [*begins[1:], len(flat)])]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece. Encoded as one text with an added token between them, which no piece holds."""
        if self.separator is None:
            return [self._bytes(e.ids) for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        text = self.separator.join([*pieces, ""])
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.kind)
        size, flat = ids.itemsize, ids.tobytes()
        ends = (np.flatnonzero(ids == self.tokenizer.token_to_id(self.separator)) * size).tolist()
        return [flat[a:b] for a, b in zip([0, *(end + size for end in ends)], ends)]

    def pieces(self, text: str) -> list[str]:
        """Parts of the text that can be encoded one by one."""
        if not self.added or not self.added.search(text):
            return PIECE.findall(text)
        if self.bound and self.bound.search(text):
            return [text]
        parts = self.added.split(text)  # every second part is an added token
        return [piece for i, part in enumerate(parts) for piece in ([part] if i % 2 else PIECE.findall(part))]


def id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


@lru_cache(maxsize=1)
def _encoder(definition: str) -> PieceEncoder:
    return PieceEncoder(definition)


class RangeCoder:
    """Codes ids by shared frequencies; ``frequencies[i]`` is 0 for ids that never occur."""

    def __init__(self, frequencies: np.ndarray):
        self.size = frequencies.astype(np.uint64)
        self.first = np.cumsum(self.size, dtype=np.uint64) - self.size
        self.owner = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Checkpoint states and words. Ids are coded backwards, as the last coded comes out first."""
        lanes = min(LANES, len(ids))
        states, words = np.full(lanes, _LEAST), []
        limit = self.size << np.uint64(63 - SCALE_BITS)
        for at in range((len(ids) - 1) // lanes * lanes, -1, -lanes):
            own = ids[at : at + lanes]
            x, size = states[: len(own)], self.size[own]
            full = x >= limit[own]
            words.append(x[full].astype(np.uint32))
            x = np.where(full, x >> _WORD, x)
            times = x // size
            states[: len(own)] = (times << np.uint64(SCALE_BITS)) + (x - times * size) + self.first[own]
        return states, np.concatenate(words[::-1])

    def decode(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        ids, states, at = np.empty(count, np.uint32), states.copy(), 0
        for start in range(0, count, len(states)):
            x = states[: count - start]
            slot = x & np.uint64((1 << SCALE_BITS) - 1)
            own = self.owner[slot]
            ids[start : start + len(x)] = own
            x = self.size[own] * (x >> np.uint64(SCALE_BITS)) + slot - self.first[own]
            low = np.flatnonzero(x < _LEAST)
            x[low] = (x[low] << _WORD) | words[at : at + len(low)]
            at += len(low)
            states[: len(x)] = x
        return ids


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to add up to the coder's total, at least 1 for each id that occurs."""
    seen, total = int((counts > 0).sum()), int(counts.sum())
    room = (1 << SCALE_BITS) - seen
    if room < 0:
        raise ValueError(f"{seen} different ids don't fit into 2^{SCALE_BITS} frequencies")
    scaled = np.where(counts > 0, 1 + np.floor(counts * (room / max(1, total))).astype(np.int64), 0)
    scaled[int(np.argmax(counts))] += (1 << SCALE_BITS) - int(scaled.sum())
    return scaled


def write_token_files(docs: DataFrame, definition: str, folder: str, end_id: int = END_ID) -> None:
    """Encode every whole text of ``docs(doc_id, text)`` in ascending ``doc_id`` order and write it to ``folder``.

    Ids are first written plainly, as the frequencies must be known before any block can be coded, and that
    copy is removed in the end. ``definition`` is the JSON text of a byte-level tokenizer. Each document ends with ``end_id``; null and
    empty texts are that id alone. Rows that repeat an id are each written; rows without one come first.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        end = np.array([end_id], encoder.kind).tobytes()
        rows: list[tuple] = []
        held, block, place = 0, 0, 0

        def packed() -> pa.RecordBatch:
            whole = b"".join(ids for _, ids in rows)
            lengths = [len(ids) // len(end) for _, ids in rows]
            values = [place, block, [doc_id for doc_id, _ in rows], lengths, whole]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)

        for part in parts:
            ids_kind = pa.list_(part.schema.field("doc_id").type)
            columns = [pa.int32(), pa.int32(), ids_kind, pa.list_(pa.int64()), pa.large_binary()]
            schema = pa.schema(list(zip(["part", "block", "doc_ids", "lengths", "ids"], columns)))
            for at in range(0, part.num_rows, TEXTS_AT_ONCE):
                some = part.slice(at, TEXTS_AT_ONCE)
                place = some.column(2)[0].as_py()
                for doc_id, ids in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist())):
                    rows.append((doc_id, ids + end))
                    held += len(rows[-1][1]) // len(end)
                    if held >= BLOCK_IDS:
                        yield packed()
                        rows, held, block = [], 0, block + 1
        if rows:
            yield packed()

    head = f"part int, block int, doc_ids array<{kind}>, lengths array<long>"
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    plain = ordered.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(encode, f"{head}, ids binary")
    plain.write.option("compression", "zstd").parquet(f"{folder}/plain")
    plain = spark.read.parquet(f"{folder}/plain")
    width = id_type(_encoder(definition).tokenizer.get_vocab_size())

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 16, np.int64)
        for part in parts:
            for ids in part.column(0):
                own = np.bincount(np.frombuffer(ids.as_buffer(), width))
                counts = np.pad(counts, (0, max(0, len(own) - len(counts))))
                counts[: len(own)] += own
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])

    found = plain.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max([r.id for r in found], default=end_id) + 1, np.int64)
    for row in found:
        counts[row.id] = row.n
    frequencies = scaled_frequencies(counts)
    rows = [(int(i), int(frequencies[i])) for i in np.flatnonzero(frequencies)]
    spark.createDataFrame(rows, "id long, frequency long").coalesce(1).write.parquet(f"{folder}/frequencies")

    def compress(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RangeCoder(frequencies)
        for part in parts:
            for at in range(part.num_rows):
                row = part.slice(at, 1)
                ids = np.frombuffer(row.column(4)[0].as_buffer(), width)
                states, words = coder.encode(ids)
                coded = [states.astype("<u8").tobytes(), words.astype("<u4").tobytes()]
                columns = [pa.array([c], pa.binary()) for c in coded] + [pa.array([zlib.crc32(ids.astype("<u4").tobytes())])]
                yield pa.RecordBatch.from_arrays([*row.columns[:4], *columns], [*row.schema.names[:4], "states", "words", "checksum"])

    blocks = plain.select("part", "block", "doc_ids", "lengths", "ids").mapInArrow(compress, f"{head}, states binary, words binary, checksum long")
    blocks.write.option("compression", "none").parquet(f"{folder}/blocks")
    made = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/plain")
    made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` for each document of ``folder``, decoded from its blocks.

    ``start`` counts the ids of all documents before it. A block whose checksum fails raises an error.
    """
    frequency = {r.id: r.frequency for r in spark.read.parquet(f"{folder}/frequencies").collect()}
    blocks = spark.read.parquet(f"{folder}/blocks")
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(max(frequency, default=0) + 1, np.int64)
        frequencies[list(frequency)] = list(frequency.values())
        coder = RangeCoder(frequencies)
        for part in parts:
            for row in part.to_pylist():
                ends = np.cumsum(row["lengths"])
                ids = coder.decode(np.frombuffer(row["states"], "<u8"), np.frombuffer(row["words"], "<u4"), int(ends[-1]))
                whole = memoryview(ids.astype("<u4").tobytes())
                if zlib.crc32(whole) != row["checksum"]:
                    raise ValueError(f"damaged block {row['block']} of part {row['part']}")
                starts = ends - row["lengths"]
                sums = [zlib.crc32(whole[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                n = len(sums)
                columns = [pa.array([row["part"]] * n, pa.int32()), pa.array([row["block"]] * n, pa.int32()), pa.array(row["doc_ids"], part.schema.field("doc_ids").type.value_type), pa.array(starts), pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["part", "block", "doc_id", "at", "n_tokens", "ids_crc32"])

    documents = blocks.mapInArrow(decode, f"part int, block int, doc_id {kind}, at long, n_tokens long, ids_crc32 long")
    sizes = blocks.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    before = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    part_starts = parts.select("part", before(Window.orderBy("part")).alias("part_start"))
    starts = sizes.select("part", "block", before(Window.partitionBy("part").orderBy("block")).alias("block_start")).join(part_starts, "part")
    return documents.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("part_start") + F.col("block_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )
