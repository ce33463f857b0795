"""Language profiles on texts made up for the test: two invented languages with their own syllables."""

from __future__ import annotations

import numpy as np

from starling.llm.languages import DIMENSIONS, LETTERS, bundles, learn_profiles, letter_slots, letter_vectors, predict_language, triples

SYLLABLES = {"aa": ["ka", "lo", "mi", "ten", "ru"], "bb": ["sch", "eng", "ulf", "ost", "ka"]}
SCHEMA = "doc_id long, text string, lang string, score string"


def _text(lang, words, random):
    return " ".join("".join(random.choice(SYLLABLES[lang], 3)) for _ in range(words))


def test_bundle_is_the_sum_of_its_rotated_products():
    """Against a loop over the letters of the text."""
    text, total = " ab ca ", np.zeros(DIMENSIONS, int)
    last = letter_vectors()[2]
    for a, b, c in zip(text, text[1:], text[2:]):
        x, y, z = (last[letter_slots()[ord(letter)]].astype(int) for letter in (a, b, c))
        total += np.roll(x, 2) * np.roll(y, 1) * z
    found = [triples("12"), triples("Ab--\n7 cA!"), triples(None)]
    assert [len(x) for x in found] == [0, 5, 0]
    assert (bundles(found, np.arange(3), 3) == [np.zeros(DIMENSIONS), total, np.zeros(DIMENSIONS)]).all()


def test_held_out_texts_get_their_language(spark):
    random = np.random.default_rng(1)
    rows = [(i, _text("ab"[i % 2] * 2, 3 + i % 40, random), "ab"[i % 2] * 2, "clash") for i in range(200)]
    rows.append((200, _text("bb", 100_000, random), "bb", None))
    docs = spark.createDataFrame(rows, SCHEMA)
    profiles = learn_profiles(docs.where("doc_id < 100"))
    assert list(profiles) == ["aa", "bb"]
    found = predict_language(docs.where("doc_id >= 100"), profiles).collect()
    assert len(found) == 101 and all(r.lang_pred == rows[r.doc_id][2] and 0 < r.score <= 1 for r in found)


def test_odd_rows(spark):
    rows = [(1, None, "aa", None), (2, "", "aa", None), (3, "12 ² --", "aa", None), (None, "kalo", None, None), (5, "kalo miten", "aa", None)]
    docs = spark.createDataFrame(rows + rows[-1:], SCHEMA)
    found = predict_language(docs, learn_profiles(docs)).collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in found) == [(0, "aa"), (1, "und"), (2, "und"), (3, "und"), (5, "aa"), (5, "aa")]
    assert all(r.score == 0 for r in found if r.lang_pred == "und")
    assert learn_profiles(docs.limit(0)) == {}
    assert {(r.lang_pred, r.score) for r in predict_language(docs, {}).collect()} == {("und", 0.0)}
    assert predict_language(docs.limit(0), {}).count() == 0
    assert letter_slots().max() < LETTERS
