"""Toxicity of documents from matched clauses, found with weighted finite-state transducers.

A clause's words are read as symbols: insult, threat, target and so on. One transducer accepts insults, one
threats, and rewrites a whole construction as a single attack; two more weaken attacks that are negated or only
reported. Composed into one machine, they score a clause by its strongest attack. A word that labelled
documents show to be an insult is an attack by itself and counts more when aimed at someone; a word that is only
listed here counts when aimed at someone, and a threat when somebody intends it and somebody is its target.

The strongest clause of a document counts in full, the next by half, and so on, so length alone never makes a
document toxic.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSULT, THREAT, TARGET, INTENT, NEGATION, REPORT, SLUR, ATTACK, OTHER = ALPHABET = range(9)
SYMBOLS = {
    INSULT: "idiot moron scum worthless pathetic loser stupid disgusting arschloch abschaum dummkopf connard salaud imbécile "
    "imbécil cabrón gilipollas",
    THREAT: "kill murder strangle umbringen töten tuer égorger matar",
    TARGET: "you your yourself they them him her dich ihr euch toi te vous vos ustedes vosotros",
    INTENT: "i i'll i'm we we'll will gonna should must let's ich wir werde je vais nous allons voy vamos",
    NEGATION: "not never isn't aren't wasn't won't don't nicht kein keine pas jamais nunca",
    REPORT: "said says called quoted alleged reported sagte nannte dixit déclaré dijo llamó",
}
CLAUSE = re.compile(r"[.!?;:\n|]+")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
#: Lengths of word beginnings that can carry evidence, so that inflected and compound forms match.
STEMS = (4, 5, 6, 7, 8)
#: Labelled documents of each class that the evidence is learned from at most, and the contexts a term needs.
LABELLED, CONTEXTS = 20_000, 6
#: Standard deviations by which counts are taken to mislead.
DEVIATIONS = 2.0
#: Evidence (log odds) below which a learned term isn't an insult, and that of listed words.
LEAST_EVIDENCE, LISTED_EVIDENCE = 2.5, 4.0


@dataclass(frozen=True)
class Transducer:
    """``step(state, symbol)`` gives the next state, the symbol passed on, and the factor for its evidence."""

    start: tuple[int, ...]
    step: Callable[[tuple[int, ...], int], tuple[tuple[int, ...], int, float]]


def _insults(state: tuple[int, ...], symbol: int) -> tuple[tuple[int, ...], int, float]:
    """An insult and a target up to four words before it, or two after it, are an attack. So is a slur alone."""
    target, insult = (max(0, left - 1) for left in state)
    if symbol == TARGET:
        return (4, 0), ATTACK if state[1] else TARGET, 1.0
    if symbol == SLUR:
        return (target, 0), ATTACK, 1.3 if state[0] else 1.0
    if symbol == INSULT:
        return ((target, 0), ATTACK, 1.0) if state[0] else ((0, 2), OTHER, 1.0)
    return (target, insult), symbol, 1.0


def _threats(state: tuple[int, ...], symbol: int) -> tuple[tuple[int, ...], int, float]:
    """A violent verb is an attack if intended, and aimed at the word before it or one of three after it.

    It is intended if one of the four words before says so, or if it opens the clause as a command.
    """
    intent, target, verb = (max(0, left - 1) for left in state)
    if symbol == INTENT:
        return (4, target, verb), symbol, 1.0
    if symbol == TARGET:
        return ((intent, 0, 0), ATTACK, 1.0) if state[2] else ((intent, 1, 0), symbol, 1.0)
    if symbol == THREAT and state[0]:
        return ((intent, 0, 0), ATTACK, 1.0) if state[1] else ((intent, 0, 3), OTHER, 1.0)
    return (intent, target, verb), symbol, 1.0


def weakened_after(trigger: int, reach: int, factor: float) -> Transducer:
    """Multiply the evidence of attacks by ``factor`` up to ``reach`` words after ``trigger``."""

    def step(state: tuple[int, ...], symbol: int) -> tuple[tuple[int, ...], int, float]:
        left = reach if symbol == trigger else max(0, state[0] - 1)
        return (left,), symbol, factor if symbol == ATTACK and state[0] else 1.0

    return Transducer((0,), step)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """A machine that feeds what ``first`` passes on to ``second``."""
    size = len(first.start)

    def step(state: tuple[int, ...], symbol: int) -> tuple[tuple[int, ...], int, float]:
        a, passed, x = first.step(state[:size], symbol)
        b, out, y = second.step(state[size:], passed)
        return a + b, out, x * y

    return Transducer(first.start + second.start, step)


def arcs_of(machine: Transducer) -> list[list[tuple[int, int, float]]]:
    """The machine as a table, ``arcs[state][symbol]``; states are numbered as they are reached, the start is 0."""
    number, states, arcs = {machine.start: 0}, [machine.start], []
    for state in states:
        arcs.append([])
        for symbol in ALPHABET:
            following, out, factor = machine.step(state, symbol)
            if following not in number:
                number[following] = len(states)
                states.append(following)
            arcs[-1].append((number[following], out, factor))
    return arcs


#: Threats are read first, as an insult may use up the target that they share.
GRAMMAR = arcs_of(
    compose(
        compose(Transducer((1, 0, 0), _threats), Transducer((0, 0), _insults)),
        compose(weakened_after(NEGATION, 3, 0.2), weakened_after(REPORT, 6, 0.25)),
    )
)
_LISTED = {word: symbol for symbol, words in SYMBOLS.items() for word in words.split()}


def terms(word: str) -> list[str]:
    """The word itself, and its beginnings marked with a star, that evidence can be learned for."""
    return [word, *(f"{word[:n]}*" for n in STEMS if len(word) > n)]


def clause_evidence(words: list[str], evidence: dict[str, float]) -> float:
    """The evidence of the strongest attack that the composed grammar accepts in one clause."""
    most, state = 0.0, 0
    for word in words:
        learned = max((evidence[t] for t in terms(word) if t in evidence), default=0.0)
        state, out, factor = GRAMMAR[state][SLUR if learned else _LISTED.get(word, OTHER)]
        if out == ATTACK:
            most = max(most, factor * (learned or LISTED_EVIDENCE))
    return most


def learn_evidence(labelled: DataFrame) -> tuple[dict[str, float], float]:
    """Log odds of insulting terms, and the prior log odds, from ``labelled(text, toxic, class_size)``.

    The prior comes from ``class_size``, the labelled documents of a row's class, as a bounded sample doesn't
    keep the share of each class.

    A toxic document counts for a term with the first, by alphabet, of the words before it; equal ones count
    once, so copies of one document are no proof. The odds are those at the unfavourable end of what such
    counts may mean. Counting runs on Spark; the terms that are left are bounded by the bounded sample.
    """

    def contexts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = set()
            for text in part.column(0).to_pylist():
                words = WORD.findall((text or "").lower())
                least: dict[str, str] = {}
                for before, word in zip(["", *words], words):
                    for term in terms(word):
                        if before < least.setdefault(term, before):
                            least[term] = before
                found.update(least.items())
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.string()) for i in (0, 1)], ["term", "before"])

    toxic = labelled.where("toxic = 1").select("text")
    often = toxic.mapInArrow(contexts, "term string, before string").groupBy("term").agg(F.count_distinct("before").alias("n"))
    wanted = {r.term: r.n for r in often.where(F.col("n") >= CONTEXTS).collect()}
    one_word: Counter = Counter()  # a beginning that only one word has adds nothing to that word
    for word in [term for term in wanted if term[-1] != "*"]:
        for stem in terms(word)[1:]:
            one_word[stem] = max(one_word[stem], wanted[word])
    wanted = {term: n for term, n in wanted.items() if n >= 1.5 * one_word[term]}
    insults = {word for word, symbol in _LISTED.items() if symbol == INSULT}
    counted_terms = wanted.keys() | insults

    def documents(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        sizes: dict[int, int] = {}
        for part in parts:
            sizes.update(zip(part.column(1).to_pylist(), part.column(2).to_pylist()))
            for text, label in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                words = set(WORD.findall((text or "").lower()))
                counts.update((t, label) for t in {t for word in words for t in terms(word)} & counted_terms)
                counts["", label] += 1
        rows = [(t, label, n, sizes[label]) for (t, label), n in counts.items()]
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.string(), pa.int32(), pa.int64(), pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["term", "toxic", "n", "class_size"])

    counted = labelled.select("text", F.col("toxic").cast("int").alias("toxic"), "class_size")
    counted = counted.mapInArrow(documents, "term string, toxic int, n long, class_size long").groupBy("term", "toxic")
    found = counted.agg(F.sum("n").alias("n"), F.max("class_size").alias("class_size")).collect()
    seen = {(r.term, r.toxic): r.n for r in found}
    sizes = {r.toxic: r.class_size for r in found}
    bad, good = seen.get(("", 1), 0), seen.get(("", 0), 0)

    def odds(term: str) -> float:
        toxic, clean = wanted[term], seen.get((term, 0), 0)
        toxic, clean = toxic - DEVIATIONS * math.sqrt(toxic), clean + DEVIATIONS * math.sqrt(clean)
        return math.log((toxic + 0.5) / (bad + 1)) - math.log((clean + 0.5) / (good + 1))

    evidence = {term: value for term in wanted if (value := odds(term)) >= LEAST_EVIDENCE}
    # Few labels may not suffice to learn a listed insult, but they confirm it.
    evidence |= {word: LISTED_EVIDENCE for word in insults - wanted.keys() if seen.get((word, 1)) and not seen.get((word, 0))}
    return evidence, math.log((sizes.get(1, 0) + 1) / (sizes.get(0, 0) + 1))


def sample_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """At most ``LABELLED`` documents of each class of ``labels(doc_id, toxic)``, chosen by a hash of the id.

    ``class_size`` tells how many labels the whole class has.
    """
    known = labels.select("doc_id", "toxic").where("doc_id is not null and toxic in (0, 1)")
    order = F.xxhash64("doc_id")
    sizes = {int(r.toxic): r["count"] for r in known.groupBy("toxic").count().collect()}
    picked = [
        known.where(F.col("toxic") == label).orderBy(order, "doc_id").limit(LABELLED).withColumn("class_size", F.lit(sizes.get(label, 0)).cast("long"))
        for label in (0, 1)
    ]
    return docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").select("text", "toxic", "class_size")


def score_toxicity(docs: DataFrame, evidence: dict[str, float], prior: float, name: str = "toxicity") -> DataFrame:
    """``docs`` with a last column ``name`` between 0 and 1, from the whole of its column ``text``.

    Texts without a matching clause, null and empty ones included, get the prior probability. A column
    that already has the name is replaced.
    """
    starts = {term.rstrip("*")[: min(STEMS)] for term in [*evidence, *(w for w, s in _LISTED.items() if s in (INSULT, THREAT))]}
    short = min(STEMS)

    def score(text: str | None) -> float:
        found = []
        for clause in CLAUSE.split((text or "").lower()):
            words = WORD.findall(clause)
            if any(word[:short] in starts for word in words):
                found.append(clause_evidence(words, evidence))
        total = prior + sum(value / 2**place for place, value in enumerate(sorted(found, reverse=True)[:50]))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            scores = pa.array([score(text) for text in part.column("text").to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([*part.columns, scores], [*part.schema.names, name])

    rows = docs.drop(name)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(batches, f"{kinds}, `{name}` double")
