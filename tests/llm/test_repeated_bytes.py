"""Repeated byte strings against a plain search on small made-up texts."""

from __future__ import annotations

import numpy as np
import pytest

from starling.llm import repeated_bytes


def _left(rows, length):
    """What stays of each (id, text), ids ascending and different, by remembering every string seen."""
    seen, left = set(), {}
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            if data[at : at + length] in seen:
                gone[at : at + length] = True
            seen.add(data[at : at + length])
        left[doc_id] = bytes(np.frombuffer(data, np.uint8)[~gone]), int((np.diff(gone.astype(int), prepend=0) == 1).sum())
    return left


def _texts():
    random = np.random.default_rng(5)
    noise = ["".join(random.choice(list("abcdé語 \n"), 300)) for _ in range(12)]
    copies = [noise[i % 5][i : i + 150] + noise[-i % 7][50 : 50 + 9 * i] for i in range(12)]
    return [None, "", "short", *noise, *copies, noise[0], noise[0], "a" * 700, "ab" * 200, "".join(noise) + "a" * 90]


@pytest.mark.parametrize("crowded", [0, 3, 1000])
@pytest.mark.parametrize("length", [12, 100])
def test_removes_what_a_plain_search_removes(spark, monkeypatch, length, crowded):
    monkeypatch.setattr(repeated_bytes, "CROWDED", crowded)
    monkeypatch.setattr(repeated_bytes, "FILINGS", 3)
    rows = list(enumerate(_texts()))
    docs = spark.createDataFrame([(i, text, "clash", 1) for i, text in rows], "doc_id long, text string, piece string, doc int")
    got = {r.doc_id: (bytes(r.kept), len(r.removed)) for r in repeated_bytes.cut_repeats(docs.repartition(5), length).collect()}
    assert got == _left(rows, length)


def test_repeated_rows_and_null_ids(spark):
    text = "".join(np.random.default_rng(1).choice(list("abcdefgh"), 200))
    docs = spark.createDataFrame([(3, text), (3, text), (None, text[:150]), (4, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in repeated_bytes.cut_repeats(docs).collect())
    assert got == [(0, text[:150]), (3, text[150:]), (3, text[150:]), (4, "")]
    assert repeated_bytes.cut_repeats(docs.limit(0)).count() == 0


def test_strings_sharing_a_start_stay_together():
    random = np.random.default_rng(2)
    for size, letters in ((1, 2), (50, 2), (400, 3), (400, 250)):
        symbols = np.append(random.integers(1, 1 + letters, size), 0)
        suffixes, apart = repeated_bytes.strings_sharing(symbols, 6)
        ordered = [symbols[start:].tolist() for start in suffixes]
        assert ordered == sorted(ordered)
        assert apart[1:-1].tolist() == [a[:6] != b[:6] for a, b in zip(ordered, ordered[1:])]
