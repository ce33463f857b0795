"""Rearranged documents against plain string operations on small rows made up for the test."""

from __future__ import annotations

import hashlib
import re

from starling.llm.infilling import PIECE_BYTES, infilling_digests, infilling_pieces, infilling_texts

LONG = "".join(f"line {i} ü 語\n" for i in range(90_000)) + "x" * (3 * PIECE_BYTES)
TEXTS = [None, "", "\n", "\n\n", "one", "one\n", "a\nb", "a\n\nü 語\r\nlast", "has <M> inside\nb", "<P", "ends <\n<S\n", LONG]
SCHEMA = "doc_id long, text string, form string, n string"


def _expected(doc_id, text, share=100, spm_share=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= share:
        return len(lines), "plain", None, None, text
    if h[3] % 100 < spm_share:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _sha(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def test_outputs_and_restored_texts_are_exact(spark):
    rows = [(i, text, "clash", "clash") for i, text in enumerate(TEXTS * 4)]
    rows += rows[4:8] + [rows[7], (7, "another text\nof the same id", "", ""), (None, "no id\nhere", "", "")]
    pieces = infilling_pieces(spark.createDataFrame(rows, SCHEMA).repartition(5))
    found = infilling_digests(pieces).collect()
    expected = [(doc_id, *_expected(doc_id, text)[:4], _sha(_expected(doc_id, text)[4]), _sha(text)) for doc_id, text, *_ in rows]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    texts = infilling_texts(pieces).collect()
    assert sorted(map(tuple, texts), key=str) == sorted(((d, _expected(d, t)[1], _expected(d, t)[4]) for d, t, *_ in rows), key=str)


def test_shares_and_an_empty_table(spark):
    docs = spark.createDataFrame([(i, f"a{i}\nb\nc", "", "") for i in range(300)], SCHEMA)
    found = infilling_texts(infilling_pieces(docs, share=60, spm_share=0)).collect()
    assert {r.doc_id: (r.form, r.output) for r in found} == {i: _expected(i, f"a{i}\nb\nc", 60, 0)[1::3] for i in range(300)}
    assert infilling_digests(infilling_pieces(docs.limit(0))).count() == 0
