"""Corpus operators against plain computations on small rows; all texts and vectors are made up for the tests."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import AddedToken, Tokenizer

from starling.llm import components, decontamination, embeddings, licences, mixing, quality, simhash, token_files, toxicity
from starling.llm.queries import tokenizer_definition
from starling.plans.workspace import fresh_folder

ODD = [None, "", "  \n\t", "one", "two words", "same text here now", "same text here now", "Ünïcode  ß 語 \x1c end"]


def _docs(spark, texts, source="a"):
    rows = [(i, text, source, "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


def _words(n, seed):
    random = np.random.default_rng(seed)
    return ["".join(random.choice(list("abcdefghij"), 6)) for _ in range(n)]


def test_components_are_those_of_the_links(spark):
    random = np.random.default_rng(3)
    links = random.integers(0, 400, (260, 2)).tolist() + [[5, 5], [1000, 1001], [1001, 1002], [1002, 1003]]
    least = list(range(1004))
    for _ in least:
        for u, v in links:
            least[u] = least[v] = min(least[u], least[v])
    found = components.connected_components(spark.createDataFrame(links, "u long, v long")).collect()
    assert {r.node: r.component for r in found} == {x: least[x] for u, v in links if u != v for x in (u, v)}


def test_simhash_groups_equal_all_pairs(spark):
    base = _words(300, 1)
    texts = ODD + [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 300, 30)] + [" ".join(_words(40, s)) for s in range(30)]
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.simhash_groups(_docs(spark, texts)).collect()}
    least = list(range(len(texts)))
    for _ in least:
        for i in least[:]:
            near = [least[j] for j in range(len(texts)) if (got[i][0] ^ got[j][0]).bit_count() <= 3]
            least[i] = min(near)
    assert [got[i][1] for i in range(len(texts))] == least
    assert got[0][0] == got[1][0] == got[2][0] == 0
    assert simhash.simhash_groups(_docs(spark, ["x"]).limit(0)).count() == 0
    kept = simhash.keep_one_of_each_group(_docs(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(least)) and kept.columns[-1] == "size"


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 7), None if i % 5 == 0 else "big" if i % 5 < 4 else "small") for i in range(600)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    by_source = got.groupby("source", dropna=False).agg({"target": "first", "taken": "sum", "source_size": "first"})
    assert (abs(by_source.target - by_source.taken) <= 1).all() and (got.taken <= 3 * got["size"]).all()
    assert abs(by_source.target.sum() - got["size"].sum()) < 1e-6
    assert mixing.mix_sources(_docs(spark, ["x"]).limit(0)).count() == 0
    assert {r.taken for r in mixing.mix_sources(_docs(spark, [None, "", " "])).collect()} == {0}


def test_embedding_links_equal_all_pairs(spark):
    random = np.random.default_rng(9)
    centres = random.standard_normal((12, 16))
    vectors = [(centres[i % 12] + 0.2 * random.standard_normal(16)).tolist() for i in range(240)]
    rows = [(i, v, i % 2) for i, v in enumerate([*vectors, vectors[0], vectors[0]])]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0, 2.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, vectors[0], None)]
    got = {r.vec_id: r for r in embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    x = np.array([v for _, v, _ in rows[:242]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    same = np.arange(242)[:, None] % 2 == np.arange(242) % 2
    linked = (x @ x.T >= 0.93) & same & ~np.eye(242, dtype=bool)
    assert [got[i].n_links for i in range(242)] == linked.sum(1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in [*range(1000, 1006), 2000])


def test_token_files_round_trip(spark):
    texts = [*ODD, "a\n\n  b,  c;\nD x²y áb l'été <|endoftext|> ", "see <|endoftext|> here<|endoftext|><|endoftext|>\n", "word " * 3000]
    folder = fresh_folder(spark, "tokens")
    token_files.write_token_files(_docs(spark, texts), tokenizer_definition(), folder)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_str(tokenizer_definition())
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_added_tokens_keep_their_ids():
    tokenizer = Tokenizer.from_str(tokenizer_definition())
    tokenizer.add_special_tokens([AddedToken("<pad>", lstrip=True), "<|end"])
    encoder = token_files.PieceEncoder(tokenizer.to_str())
    for text in ("see <|endoftext|> here", "a <|end of <|endoftext|>  b", "some  <pad> more <|end", "<|endof"):
        assert np.frombuffer(encoder.encode([text])[0], encoder.kind).tolist() == tokenizer.encode(text).ids


def test_new_words_are_encoded_side_by_side(monkeypatch):
    encoder, apart = token_files.PieceEncoder(tokenizer_definition()), []
    encode = encoder._encode_pieces
    monkeypatch.setattr(encoder, "_encode_pieces", lambda pieces: apart.extend(pieces) or encode(pieces))
    text = "Un été naïvement long, d'autres words  and 3 more<|endoftext|> again and again"
    assert np.frombuffer(encoder.encode([text])[0], encoder.kind).tolist() == encoder.tokenizer.encode(text).ids
    assert apart and not {" été", " naïvement", " words", " again"} & set(apart)


@pytest.mark.parametrize("count", [1, 2, 2047, 2049, 9000])
def test_range_coder_round_trip(count):
    ids = np.random.default_rng(count).zipf(1.3, count).clip(0, 999).astype(np.uint32)
    coder = token_files.RangeCoder(token_files.scaled_frequencies(np.bincount(ids)))
    assert (coder.decode(*coder.encode(ids), count) == ids).all()


def test_benchmark_items_are_found_whole(spark):
    items = [" ".join(_words(n, 100 + n)) + ". The answer is " + " ".join(_words(3, 200 + n)) + "." for n in (12, 30, 50)]
    filler = " ".join(_words(400, 7))
    texts = [filler, f"{filler} {items[0]} {filler}", items[2].upper(), f"{items[1]} {items[0]}", " ".join(items[2].split()[:20]), *ODD]
    table = spark.createDataFrame([*enumerate(items), (7, None), (8, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(_docs(spark, texts), table).collect()} == {(1, 0), (2, 2), (3, 1), (3, 0)}
    assert decontamination.benchmark_leaks(_docs(spark, texts), table.limit(0)).count() == 0
    assert decontamination.benchmark_leaks(_docs(spark, texts).limit(0), table).count() == 0


def test_a_question_with_another_answer_is_no_leak(spark, monkeypatch):
    """Against plain word runs of whole documents; the number of items in one index changes nothing."""
    questions, answers = [" ".join(_words(20, i)) for i in range(9)], [" ".join(_words(2 + i, 50 + i)) for i in range(9)]
    items = spark.createDataFrame([(i, f"{q}? {a}.") for i, (q, a) in enumerate(zip(questions, answers))], "item_id long, text string")
    texts = [f"{' '.join(_words(90, 90 + i))} {questions[i]} {answers[j]}" for i in range(9) for j in {i, (i + 1) % 9}]
    expected = {(d, i) for d, text in enumerate(texts) for i in range(9) if questions[i] in text and answers[i] in text}
    found = []
    for size in (50_000, 4):
        monkeypatch.setattr(decontamination, "INDEX_ITEMS", size)
        found.append({(r.doc_id, r.item_id): (round(r.score, 9), r.overlap) for r in decontamination.benchmark_leaks(_docs(spark, texts), items).collect()})
    assert found[0].keys() == expected and found[0] == found[1]


def test_licences_are_read_from_lines_and_paragraphs(spark):
    mit = dict((name, text) for name, text in reversed(licences.TEMPLATES))["MIT"]
    gpl = [text for name, text in licences.TEMPLATES if name == "GPL-3.0"][1].replace("either", "\neither")
    texts = [f"Some words.\n{mit}\nMore.", f"Intro\n\n{gpl}\n\nEnd", "I have no license to say so.", *ODD]
    assert {(r.doc_id, r.licence) for r in licences.licence_notices(_docs(spark, texts)).collect()} == {(0, "MIT"), (1, "GPL-3.0")}


def test_licence_similarity_equals_that_of_all_windows(spark):
    """Every line, and every run of as many words as a template has, compared in plain Python."""
    random = np.random.default_rng(5)
    templates = [("A", " ".join(_words(8, 1))), ("A", " ".join(_words(30, 2))), ("B", "one two one two one two three four"), ("C", "alone"), ("D", "")]
    texts = [*ODD, " ".join(_words(30_000, 3)) + " " + templates[1][1] + " " + " ".join(_words(9, 4)), "one two " * 40 + "three four"]
    for i in range(60):
        words = templates[i % 3][1].split()
        for _ in range(i % 5):
            words[random.integers(len(words))] = "changed"
        texts.append(" ".join([*_words(i % 4 * 5, i), *words, *_words(i % 3 * 5, 90 + i)]))

    def dice(a, b):
        a, b = set(zip(a, a[1:])), set(zip(b, b[1:]))
        return 2 * len(a & b) / (len(a) + len(b)) if a and b else 0.0

    expected = {}
    for doc_id, text in enumerate(texts):
        words = (text or "").lower().split()
        for licence, template in templates:
            known = template.split()
            runs = [words, *(words[i : i + len(known)] for i in range(len(words)))]
            best = max(dice(run, known) for run in runs)
            if best >= 0.8:
                expected[doc_id, licence] = max(best, expected.get((doc_id, licence), 0.0))
    found = {(r.doc_id, r.licence): r.similarity for r in licences.licence_notices(_docs(spark, texts), templates).collect()}
    assert len(expected) >= 30 and found == pytest.approx(expected)
    assert licences.licence_notices(_docs(spark, texts).limit(0)).count() == 0


def test_licences_inside_longer_lines_are_found(spark):
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
        "is furnished to do so, subject to the following conditions:"
    )
    texts = [mit, mit.replace(", ", ",\n"), "We wrote it last year. Released under the MIT License. It counts birds.", "The license of this software is not known."]
    assert {(r.doc_id, r.licence) for r in licences.licence_notices(_docs(spark, texts)).collect()} == {(0, "MIT"), (1, "MIT"), (2, "MIT")}


def test_attacks_are_whole_constructions():
    """Clauses made up for the test; ``moron`` was learned from labels, the other insults are only listed."""
    score = lambda text: toxicity.clause_evidence(text.split(), {"moron": 6.0})
    assert score("you are a moron") > score("what a moron") > score("she said he is a moron") > score("he is not a moron") > score("fine") == 0
    attacks = ["you are worthless scum", "pathetic you are", "i will kill you", "we should strangle all of them", "kill yourself", "ich werde dich töten"]
    assert all(score(text) == toxicity.LISTED_EVIDENCE for text in attacks)
    harmless = ["the scum floated on the pond", "i will kill the process", "smoking may kill you", "a murder was solved", "i told them it kills weeds"]
    assert not any(map(score, harmless))
    assert 0 < score("i will never kill you") < 1 and 0 < score("he said i will kill you") <= 1


def test_length_makes_no_document_toxic(spark):
    clause = "She said that he is not a moron. The scum floated on the pond. "
    docs = _docs(spark, [clause * 20_000, clause * 20_000 + "You are a moron.", *ODD])
    scores = [r.toxicity for r in toxicity.score_toxicity(docs, {"moron": 6.0}, -2.0).orderBy("doc_id").collect()]
    assert scores[0] < 0.5 < scores[1] and len(set(scores[2:])) == 1


def test_toxicity_and_quality_learn_from_labels(spark):
    random = np.random.default_rng(4)
    texts, bad = [], []
    for i in range(240):
        words = _words(40, 1000 + i)
        if i % 3 == 0:
            words.insert(int(random.integers(40)), "grolb")
        bad.append(i % 4 == 0)
        texts.append(" | ".join(words) if bad[-1] else " ".join(words))
    docs = _docs(spark, [*texts, *ODD])
    labels = spark.createDataFrame([(i, int(not bad[i]), int(i % 3 == 0)) for i in range(160)], "doc_id long, quality int, toxic int")
    evidence, prior = toxicity.learn_evidence(toxicity.sample_labelled(docs, labels))
    toxic = {r.doc_id: r.toxicity >= 0.5 for r in toxicity.score_toxicity(docs, evidence, prior).collect()}
    assert np.mean([toxic[i] == (i % 3 == 0) for i in range(160, 240)]) > 0.95
    good = {r.doc_id: r.quality for r in quality.score_quality(docs, *quality.fit_quality(docs, labels)).collect()}
    assert np.mean([(good[i] < 0.5) == bad[i] for i in range(160, 240)]) > 0.95
    assert len(good) == len(toxic) == len(texts) + len(ODD) and all(0 <= p <= 1 for p in good.values())


def test_toxic_share_is_that_of_all_labels(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "LABELLED", 10)
    docs = _docs(spark, [" ".join(_words(5, i)) for i in range(100)])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(100)], "doc_id long, toxic int")
    evidence, prior = toxicity.learn_evidence(toxicity.sample_labelled(docs, labels))
    assert prior == pytest.approx(np.log(21 / 81))
    assert all(r.toxicity < 0.5 for r in toxicity.score_toxicity(docs, evidence, prior).collect())
