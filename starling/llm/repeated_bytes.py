"""Remove byte strings that already occur earlier in the corpus.

A string of ``length`` bytes repeats if it also starts earlier: in a document with a smaller id, or further left
in the same one. Every byte that a repeated string covers goes; overlapping strings count, and all of them are
judged on the texts as given.

Texts are cut so that equal strings meet without sorting the whole corpus at once. Each string is filed under its
anchor, the short core inside it with the smallest hash, and neighbours with the same anchor travel as one piece.
Only pieces whose anchor occurs twice are compared. Copies of a piece, known by two 64-bit hashes, are settled by
the place of the first one; the different pieces of each anchor form a small text whose Burrows-Wheeler transform is
searched backwards, by strings of growing length, until what is still together shares ``length`` bytes. An anchor
inside a frequent phrase has very many pieces; their strings get another anchor by another hash function, most of them
one outside the phrase, and so on until the groups are small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.plans.workspace import fresh_folder

#: Window starts hashed at once; a power of two, since hashes share a word with positions.
SLICE = 1 << 15
#: Symbols in one transform, about 100 bytes of memory each.
TRANSFORM_SYMBOLS = 1 << 18
#: Different pieces that an anchor may have; those of a busier one are filed again under another core.
CROWDED = 1000
#: How often pieces are filed; strings whose anchor is busy even then are grouped by their hashes.
FILINGS = 6

PLACE = ["doc", "body"]
#: A text, or a piece of one that is filed again: it starts at byte ``base`` of its document.
TEXT = [*PLACE, "base"]


def cut_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """What is left of every document: ``doc_id``, ``kept`` (binary) and ``removed``, the runs of bytes taken out.

    ``removed`` lists ``(begin, end)`` in order. A null text counts as empty, and texts shorter than ``length``
    stay whole. A null id comes before all others. Rows alike in id and text are one document, so both keep the
    same bytes; rows with one id and different texts are documents in an arbitrary, fixed order. Columns other
    than ``doc_id`` and ``text`` are not read. ``kept`` can start or end inside a character.
    """
    spans = repeated_spans(docs, length).groupBy(PLACE).agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    rows = _bodies(docs).join(spans, PLACE, "left").select("doc_id", "text", "spans")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, kept binary, removed array<struct<begin:long,end:long>>"
    return rows.mapInArrow(_cut, schema)


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Stretches of repeated bytes, possibly overlapping: ``doc``, ``body`` (a hash of the text), ``begin``, ``end``."""
    return _repeats(_bodies(docs).select(*PLACE, F.lit(0).cast("long").alias("base"), F.lit(0).cast("long").alias("within"), "text"), length, 1)


def _repeats(texts: DataFrame, length: int, filing: int) -> DataFrame:
    """Repeated strings among ``texts``; only strings of texts with one value of ``within`` can be equal."""
    anchors = texts.mapInArrow(
        partial(_anchors, length=length, seed=filing - 1), "doc long, body long, base long, begin long, end long, anchor long, content long"
    )
    repeated = _stored(anchors.groupBy("anchor").count().where("count > 1").select("anchor"))
    pieces = _stored(anchors.join(repeated, "anchor"))
    first = _stored(
        pieces.groupBy("anchor", "content").agg(F.min(F.struct(*PLACE, "begin", "end", "base")).alias("first")).select("anchor", "content", "first.*")
    )
    origin = first.select("anchor", "content", F.struct(*PLACE, "begin").alias("origin"))
    copies = (
        pieces.join(origin, ["anchor", "content"]).where(F.struct(*PLACE, "begin") != F.col("origin")).select(*PLACE, "begin", "end")
    )
    kinds = first.groupBy("anchor").agg((F.count("*") > CROWDED).alias("crowded"), F.count("*").alias("kinds")).where("kinds > 1")
    cuts = first.join(kinds, "anchor").groupBy(TEXT).agg(F.collect_list(F.struct("anchor", "begin", "end", "crowded")).alias("cuts"))
    mixed = _stored(texts.join(cuts, TEXT).mapInArrow(_pieces, "doc long, body long, begin long, anchor long, crowded boolean, piece binary"))
    searched = mixed.where("not crowded").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        partial(_search, length=length), "doc long, body long, begin long, end long"
    )
    found, crowded = copies.unionByName(searched), mixed.where("crowded")
    if crowded.isEmpty():
        return found
    if filing == FILINGS:
        return found.unionByName(_crowded(crowded, length))
    again = crowded.select(*PLACE, F.col("begin").alias("base"), F.col("anchor").alias("within"), F.col("piece").alias("text"))
    return found.unionByName(_repeats(again, length, filing + 1))


def _crowded(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated strings of anchors with very many different pieces, by grouping the strings themselves."""
    shifts = F.sequence(F.lit(0), F.length("piece") - length)
    strings = pieces.select(*PLACE, "begin", "piece", F.explode(shifts).alias("shift")).select(
        F.expr(f"substring(piece, shift + 1, {length})").alias("string"),
        F.struct(*PLACE, (F.col("begin") + F.col("shift")).alias("begin")).alias("place"),
    ).withColumn("string", F.sha2("string", 256))
    earliest = strings.groupBy("string").agg(F.min("place").alias("earliest"), F.count("*").alias("n")).where("n > 1")
    later = strings.join(earliest, "string").where("place != earliest").select("place.*")
    return later.withColumn("end", F.col("begin") + length)


def _bodies(docs: DataFrame) -> DataFrame:
    text: Column = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    return docs.select("doc_id", text.alias("text")).select("doc_id", "text", doc.alias("doc"), F.xxhash64("text").alias("body"))


def _stored(frame: DataFrame) -> DataFrame:
    """Write to the shared folder and read back: later steps use it twice, and lost executors don't repeat it."""
    folder = fresh_folder(frame.sparkSession, "repeats")
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column without nulls, and where each value starts and the last one ends."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def cut_by_anchor(data: np.ndarray, ends: np.ndarray, length: int, seed: int = 0) -> tuple[np.ndarray, ...]:
    """Begin, end, anchor and a hash of the pieces that hold every string of ``length`` bytes, none across ``ends``.

    Every ``seed`` has its own order of cores and so its own anchors.
    """
    core = 1 << (max(length // 2, 1).bit_length() - 1)
    found = []
    for left in range(0, max(len(data) - length + 1, 0), SLICE):
        part = data[left : left + SLICE + length - 1]
        hashes, width, factor = part.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
        while width < core:
            hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
            width, factor = 2 * width, factor * factor % 2**64
        hashes ^= hashes >> np.uint64(31)
        hashes ^= np.uint64(seed * 0x9FB21C651E98DF25 % 2**64)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
        low = np.uint64(2 * SLICE - 1)
        smallest, width, cores = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1, length - core + 1
        while width < cores:
            step = min(width, cores - width)
            smallest, width = np.minimum(smallest[:-step], smallest[step:]), width + step
        position = (smallest & low).astype(np.int64)
        near = ends[(ends > left) & (ends < left + len(part))] - left
        crossing = np.zeros(len(position) + 1, np.int64)
        np.add.at(crossing, np.minimum(np.maximum(near - length + 1, 0), len(position)), 1)
        np.add.at(crossing, np.minimum(near, len(position)), -1)
        position[np.cumsum(crossing[:-1]) > 0] = -1
        starts = np.flatnonzero(np.diff(position, prepend=-2))
        stops = np.append(starts[1:], len(position))
        inside = position[starts] >= 0
        starts, stops = starts[inside], stops[inside]
        last = stops + length - 1 - core
        content = (last - starts).astype(np.uint64)
        for shift in range(0, 2 * length, core):  # the hashes of cores that cover the piece
            content = (content ^ hashes[np.minimum(starts + shift, last)]) * np.uint64(0x9FB21C651E98DF25)
            content ^= content >> np.uint64(29)
        found.append((left + starts, left + stops + length - 1, hashes[position[starts]].view(np.int64), content.view(np.int64)))
    if not found:
        return (np.zeros(0, np.int64),) * 4
    return tuple(np.concatenate(column) for column in zip(*found))


def _anchors(batches: Iterator[pa.RecordBatch], length: int, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = _bytes_of(batch.column("text"))
        begin, end, anchor, content = cut_by_anchor(data, offsets[1:], length, seed)
        which = np.searchsorted(offsets, begin, side="right") - 1
        places = [batch.column(name).take(pa.array(which)) for name in TEXT]
        start = places[2].to_numpy() - offsets[which]
        anchor = anchor ^ batch.column("within").to_numpy()[which] * np.int64(0x1FB21C651E98DF25)
        found = [pa.array(column) for column in (begin + start, end + start, anchor, content)]
        yield pa.RecordBatch.from_arrays([*places, *found], [*TEXT, "begin", "end", "anchor", "content"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, body, base, text, cuts in zip(*(batch.column(name) for name in (*TEXT, "text", "cuts"))):
            text, base, cuts = text.as_py(), base.as_py(), cuts.values
            begin, anchor, crowded = (cuts.field(name) for name in ("begin", "anchor", "crowded"))
            piece = pa.array([text[b - base : e - base] for b, e in zip(begin.to_pylist(), cuts.field("end").to_pylist())], pa.binary())
            same = [pa.array(np.full(len(begin), value.as_py())) for value in (doc, body)]
            yield pa.RecordBatch.from_arrays([*same, begin, anchor, crowded, piece], [*PLACE, "begin", "anchor", "crowded", "piece"])


def _search(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Search the pieces in texts of bounded size that hold all pieces of their anchors."""
    waiting = []
    for batch in batches:
        waiting.append(batch)
        if sum(rows.column("piece").nbytes for rows in waiting) >= TRANSFORM_SYMBOLS:
            table = pa.Table.from_batches(waiting).combine_chunks()
            anchor = table["anchor"].to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on in the next batch
            yield from _search_groups(table.slice(0, whole), length)
            waiting = table.slice(whole).to_batches()
    if waiting:
        yield from _search_groups(pa.Table.from_batches(waiting), length)


def _search_groups(table: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    anchor, sizes = table["anchor"].to_numpy(), np.array([len(piece.as_py()) for piece in table["piece"]], np.int64)
    heads = np.flatnonzero(np.diff(anchor, prepend=anchor[:1] - 1)) if len(anchor) else []
    filled = np.concatenate([[0], np.cumsum(sizes + 1)])
    left = 0
    for head, end in zip(heads, [*heads[1:], len(anchor)]):
        if filled[end] - filled[left] >= TRANSFORM_SYMBOLS or end == len(anchor):
            yield _repeats_in(table.slice(left, end - left), length)
            left = end


def _repeats_in(pieces: pa.Table, length: int) -> pa.RecordBatch:
    """Repeated strings among pieces, as spans of their documents."""
    texts = pieces["piece"].to_pylist()
    sizes = np.array([len(text) for text in texts], np.int64)
    heads = np.concatenate([[0], np.cumsum(sizes + 1)])
    symbols = np.ones(heads[-1] + 1, np.int64)  # 1 parts the pieces, 0 ends the text, bytes follow from 2
    symbols[-1] = 0
    inside = np.ones(heads[-1] + 1, bool)
    inside[heads[1:] - 1] = inside[-1] = False
    symbols[inside] = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64) + 2
    suffixes, apart = strings_sharing(symbols, length)
    group = np.cumsum(apart[:-1])
    which = np.searchsorted(heads, suffixes, side="right") - 1
    shift = suffixes - heads[which]
    fits = (which < len(texts)) & (shift + length <= np.append(sizes, 0)[which])
    group, which, shift = group[fits], which[fits], shift[fits]
    doc, body, begin = (pieces[name].to_numpy() for name in (*PLACE, "begin"))
    order = np.lexsort((begin[which] + shift, body[which], doc[which], group))
    group, which, shift = group[order], which[order], shift[order]
    firsts = np.flatnonzero(np.diff(group, prepend=-1))
    firsts = np.repeat(firsts, np.diff(np.append(firsts, len(group))))
    place = np.stack([doc[which], body[which], begin[which] + shift])
    later = (place != place[:, firsts]).any(axis=0)
    which, shift = which[later], shift[later]
    order = np.lexsort((shift, which))
    which, shift = which[order], shift[order]
    starts = np.flatnonzero((np.diff(which, prepend=-1) != 0) | (np.diff(shift, prepend=-2) != 1))
    stops = np.append(starts[1:], len(which))[: len(starts)] - 1
    owner = which[starts]
    columns = [doc[owner], body[owner], begin[owner] + shift[starts], begin[owner] + shift[stops] + length]
    return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], [*PLACE, "begin", "end"])


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by doubling the compared length where suffixes still tie."""
    n, used = len(symbols), np.bincount(symbols) > 0
    bits = int(used.sum()).bit_length()
    width = 63 // bits  # symbols that fit in one number
    padded = np.concatenate([np.cumsum(used)[symbols], np.zeros(width, np.int64)])
    key = np.zeros(n, np.int64)
    for shift in range(width):
        key = key << bits | padded[shift : shift + n]
    suffixes = np.argsort(key)
    key, tied, rank = key[suffixes], np.arange(n), np.zeros(n, np.int64)
    while True:
        new = np.diff(key, prepend=key[:1] - 1) != 0
        rank[suffixes[tied]] = np.maximum.accumulate(np.where(new, tied, 0))
        tied = tied[~(new & np.append(new[1:], True))]
        if not len(tied):
            return suffixes
        starts = suffixes[tied]
        after = np.where(starts + width < n, rank[np.minimum(starts + width, n - 1)] + 1, 0)
        key = rank[starts] * (n + 1) + after
        order = np.argsort(key)
        suffixes[tied], key, width = starts[order], key[order], 2 * width


def strings_sharing(symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes, and whether each shares fewer than ``length`` symbols with the one before it.

    The last symbol must be smaller than all others. Each round takes the intervals of suffixes that start with
    some string and extends that string by one symbol to the left, through the Burrows-Wheeler transform. The right
    end of a new interval parts suffixes that share exactly as many symbols as there were rounds before; an end
    found earlier shares fewer, and its interval needs no further search.
    """
    suffixes = sort_suffixes(symbols)
    n = len(suffixes)
    before = symbols[suffixes - 1]
    order = np.argsort(before.astype(np.uint16), kind="stable")
    extended = np.empty(n, np.int64)
    extended[order] = np.arange(n)
    same = np.diff(before[order]) == 0
    following, preceding = np.full(n, n), np.full(n, -1)
    following[order[:-1][same]] = order[1:][same]
    preceding[order[1:][same]] = order[:-1][same]
    apart = np.zeros(n + 1, bool)
    apart[[0, n]] = True
    left, right = np.array([0]), np.array([n])
    for _ in range(length):
        sizes = right - left
        at = np.repeat(left - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        lefts = np.sort(extended[at[preceding[at] < np.repeat(left, sizes)]])
        rights = np.sort(extended[at[following[at] >= np.repeat(right, sizes)]]) + 1
        new = ~apart[rights]
        left, right = lefts[new], rights[new]
        if not len(left):
            break
        apart[right] = True
    return suffixes, apart


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs_type = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        kept, removed = [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            text, runs, rest, at = text.as_py(), [], [], 0
            for span in sorted(spans.as_py() or [], key=lambda span: span["begin"]):
                if runs and span["begin"] <= runs[-1]["end"]:
                    runs[-1]["end"] = max(runs[-1]["end"], span["end"])
                else:
                    runs.append(span)
            for run in runs:
                rest.append(text[at : run["begin"]])
                at = run["end"]
            kept.append(b"".join([*rest, text[at:]]))
            removed.append(runs)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(removed, runs_type)], ["doc_id", "kept", "removed"]
        )
