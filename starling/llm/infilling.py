"""Rearrange documents so that a model learns to fill in their middle.

A document is cut at two line ends into prefix, middle and suffix, and written with the middle last. Texts
travel as pieces of bounded size, keyed by document and position in the output. One shuffle deals the pieces
out by document; sorting within the partitions then puts them in any order wanted, so that no task holds a
whole long text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
SEED = 7
#: Bytes of a piece, and of the pieces that a task hands on at once.
PIECE_BYTES, BATCH_BYTES = 1 << 18, 1 << 24
#: Where the parts stand in the text itself.
IN_TEXT = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}


def _chars(utf8: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(utf8, np.uint8) & 0xC0) != 0x80))


def arrange(text: bytes, draws: tuple[int, int, int, int], share: int, spm_share: int) -> tuple[int, str, list[tuple[bytes, bytes]]]:
    """Lines of a text, its form, and its parts in output order, each with its marker."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    if text and not text.endswith(b"\n"):
        ends = np.append(ends, len(text))
    n = len(ends)
    if not text or draws[2] % 100 >= share or any(mark in text for mark in IN_TEXT):
        return n, PLAIN, [(b"", text)]
    low, high = (int(ends[cut - 1]) if cut else 0 for cut in sorted((draws[0] % (n + 1), draws[1] % (n + 1))))
    prefix, middle, suffix = (PREFIX, text[:low]), (MIDDLE, text[low:high]), (SUFFIX, text[high:])
    if draws[3] % 100 < spm_share:
        return n, SPM, [suffix, prefix, middle]
    return n, PSM, [prefix, suffix, middle]


def infilling_pieces(docs: DataFrame, share: int = 100, spm_share: int = 50, seed: int = SEED) -> DataFrame:
    """The rearranged texts of ``docs(doc_id, text)`` as pieces: ``place`` orders the pieces of a document.

    All pieces of a document lie in one partition, in order. ``share`` percent of the documents are rearranged,
    of these ``spm_share`` percent with the suffix first; both are drawn from a hash of ``seed`` and ``doc_id``.
    A text that is null, empty or holds a marker stays plain, as one part. A null id draws like an empty one.
    Rows that repeat both an id and its text repeat its pieces.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("body"), text.cast("binary").alias("utf8"), *draws)

    def cut(doc_id, body: int, text: bytes, *drawn: int) -> Iterator[tuple]:
        n, form, sections = arrange(text, drawn, share, spm_share)
        chars = {mark: _chars(section) for mark, section in sections if mark in (PREFIX, MIDDLE)}
        place = 0
        for mark, section in sections:
            for at in range(0, len(section) or 1, PIECE_BYTES):
                piece = section[at : at + PIECE_BYTES]
                yield doc_id, body, n, form, chars.get(PREFIX), chars.get(MIDDLE), place, piece if at else mark + piece
                place += 1

    document = f"doc_id {_kind(docs)}, body long, n long, form string, prefix_chars long, middle_chars long"
    pieces = _map_rows(rows, lambda rows: (piece for row in rows for piece in cut(*row)), f"{document}, place int, piece binary")
    return pieces.repartition("doc_id", "body").sortWithinPartitions("doc_id", "body", "place")


def _kind(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def _map_rows(df: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Stream the rows of each partition through ``function``; the last column's length bounds the batches."""
    target = to_arrow_schema(StructType.fromDDL(schema))

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), target)], schema=target)

    def stream(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, size = [], 0
        for row in function(row for part in parts for row in zip(*(column.to_pylist() for column in part.columns))):
            own.append(row)
            size += 64 + len(row[-1])
            if size >= BATCH_BYTES:
                yield batch(own)
                own, size = [], 0
        if own:
            yield batch(own)

    return df.mapInArrow(stream, schema)


def _distinct_pieces(pieces: Iterator[tuple]) -> Iterator[tuple[bytes, int]]:
    """Each piece of one document in order, with the number of rows that repeat it."""
    for _, same in groupby(pieces, key=lambda row: row[-2]):
        piece = next(same)[-1]
        yield piece, 1 + sum(1 for _ in same)


def infilling_texts(pieces: DataFrame) -> DataFrame:
    """``(doc_id, form, output)``: the whole rearranged texts, put together from :func:`infilling_pieces`."""

    def join(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (doc_id, _, _, form, *_), own in groupby(rows, key=lambda row: row[:-2]):
            found = list(_distinct_pieces(own))
            text = b"".join(piece for piece, _ in found).decode()
            for _ in range(found[0][1]):
                yield doc_id, form, text

    return _map_rows(pieces, join, f"doc_id {_kind(pieces)}, form string, output string")


def infilling_digests(pieces: DataFrame) -> DataFrame:
    """Checksums of every rearranged text and of the text restored from it, from :func:`infilling_pieces`.

    The first pass follows the output, takes its checksum, and reads off the markers where each piece belongs in
    the text. Sorted by that, the same partitions give the restored text. No text is ever put together whole.
    """
    document = f"doc_id {_kind(pieces)}, body long, n long, form string, prefix_chars long, middle_chars long"

    def follow(rows: Iterator[tuple]) -> Iterator[tuple]:
        for common, own in groupby(rows, key=lambda row: row[:-2]):
            digest, part, place, copies = hashlib.sha256(), 0, 0, 0
            for place, (piece, copies) in enumerate(_distinct_pieces(own)):
                digest.update(piece)
                if common[3] != PLAIN and piece[:3] in IN_TEXT:
                    part, piece = IN_TEXT[piece[:3]], piece[3:]
                yield *common, copies, part, place, piece
            yield *common, copies, -1, 0, digest.hexdigest().encode()

    def restore(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (doc_id, _, n, form, prefix, middle, copies), own in groupby(rows, key=lambda row: row[:-3]):
            output, digest = next(own)[-1].decode(), hashlib.sha256()
            for *_, piece in own:
                digest.update(piece)
            for _ in range(copies):
                yield doc_id, n, form, prefix, middle, output, digest.hexdigest()

    followed = _map_rows(pieces, follow, f"{document}, copies long, part int, place int, piece binary")
    again = followed.sortWithinPartitions("doc_id", "body", "part", "place")
    result = f"doc_id {_kind(pieces)}, n long, form string, prefix_chars long, middle_chars long"
    return _map_rows(again, restore, f"{result}, output_sha256 string, restored_sha256 string")
