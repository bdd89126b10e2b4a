"""Toxicity by a weighted finite-state pattern grammar.

Words are mapped to symbols: insults (a weighted lexicon of words and word beginnings learned from labelled documents),
verbs of harm, speakers, targets, negations and verbs of reported speech; the rest of a clause is plain text.  Small
transducers rewrite a clause's symbols -- a verb of harm is a threat only where a speaker announces it, a negation denies
an insult or threat close behind it, reported speech quotes what follows, a target close to an insult or threat makes it
aimed -- and are composed into one machine.  Each clause with an insult or a
threat is run through that machine, and the weights of its output symbols are summed over the document.  A logistic
regression on these sums gives the score.  Its weights start from prior ones, which hold where no label says otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightbook.llm.word_hashes import mix, running_total, span_hashes, text_steps, word_spans

# Words of the closed classes, in the languages the corpus holds.
HARMS = "kill hurt destroy beat punch burn töten schlagen vernichten tuer frapper détruire matar golpear destruir".split()
HARMS += "töte schlage vernichte".split()
# Forms that name their speaker themselves.
THREATS = "tuerai frapperai détruirai mataré golpearé destruiré".split()
SPEAKERS = "i we ich wir je nous yo nosotros voy vamos".split()
TARGETS = "you your he she they him her them du ihr euch sie tu vous ils elle tú usted ellos vosotros".split()
# Objects that stand before their verb.
OBJECTS = "dich dir te os".split()
NEGATIONS = "not never no nobody nicht kein keine nie pas jamais aucun nunca jamás tampoco".split()
REPORTS = "said says wrote called claims quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó".split()

# Input symbols, and those that the transducers write for an insult or a threat.
PLAIN, INSULT, THREAT, TARGET, NEGATION, REPORT = "plain", "insult", "threat", "target", "negation", "report"
OBJECT, COLON, SPEAKER, HARM = "object", "colon", "speaker", "harm"
DENIED, QUOTED, AIMED = "denied", "quoted", "aimed"
SCORED = (INSULT, AIMED, DENIED, QUOTED, THREAT)

# Prior weights of the regression: extent, shares that are aimed, denied and quoted, bias.
PRIOR = np.array([0.0, 0.5, -2.0, -2.0, 0.0])
# What a threat adds, in the unit of the lexicon's log odds: aimed at somebody, and otherwise, as such words have
# harmless uses.
AIMED_THREAT, OTHER_THREAT = 8.0, 0.25

# Words over which a negation or a target reaches.
REACH = 3
# Words between a speaker and the harm announced ("I am really going to ...").
SPEAKER_REACH = 5

# Documents of each label that train the lexicon and the regression.
SAMPLE_ROWS = 5000
# Least log likelihood ratio (against a word that ignores the label) and log odds ratio of a lexicon entry.
MIN_EVIDENCE, MIN_ODDS = 12.0, 1.7
BEGINNINGS = (4, 5, 6, 7, 8)

# Bytes outside words: everything ASCII but letters.
_OUTSIDE = np.arange(256) < 128
_OUTSIDE[65:91] = _OUTSIDE[97:123] = False
_CLAUSE_END = np.isin(np.arange(256), np.frombuffer(b".!?;\n", np.uint8))


@dataclass
class Transducer:
    """A deterministic machine: (state, symbol) -> (state, output); a missing entry goes to ``start``, copying."""

    start: int
    moves: dict[tuple[int, str], tuple[int, str]]
    states: set[int] = field(default_factory=set)

    def __post_init__(self) -> None:
        self.states = {self.start} | {s for s, _ in self.moves} | {s for s, _ in self.moves.values()}

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.moves.get((state, symbol), (self.start, symbol))


ALPHABET = (PLAIN, INSULT, THREAT, TARGET, NEGATION, REPORT, OBJECT, COLON, SPEAKER, HARM, DENIED, QUOTED,
            AIMED)


def within_reach(opener: str, becomes: dict[str, str], reach: int = REACH) -> Transducer:
    """Rewrite symbols when ``opener`` stands at most ``reach`` words before them and no colon between.

    A rewritten one keeps the reach.
    """
    moves = {(s, opener): (reach, opener) for s in range(reach + 1)}
    for state, other in product(range(1, reach + 1), ALPHABET):
        if other != opener:
            moves[state, other] = (reach, becomes[other]) if other in becomes else (
                0 if other == COLON else state - 1, other)
    return Transducer(0, moves)


def from_here_on(opener: str, becomes: dict[str, str]) -> Transducer:
    """Rewrite symbols behind ``opener`` up to the clause's end, past colons too."""
    moves = {(0, opener): (1, opener)} | {(1, x): (1, becomes.get(x, x)) for x in ALPHABET}
    return Transducer(0, moves)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One machine that feeds each output of ``first`` to ``second``."""
    number = {pair: k for k, pair in enumerate(product(sorted(first.states), sorted(second.states)))}
    moves = {}
    for (a, b), symbol in product(number, ALPHABET):
        to_a, middle = first.step(a, symbol)
        to_b, out = second.step(b, middle)
        moves[number[a, b], symbol] = (number[to_a, to_b], out)
    return Transducer(number[first.start, second.start], moves)


# An insult follows its target; a threat's target follows it (and is then written as aimed) unless it is an object.
GRAMMAR = reduce(compose, [
    within_reach(SPEAKER, {HARM: THREAT}, SPEAKER_REACH),
    from_here_on(REPORT, {INSULT: QUOTED, THREAT: QUOTED}), within_reach(NEGATION, {INSULT: DENIED, THREAT: DENIED}),
    within_reach(OBJECT, {THREAT: AIMED}), within_reach(THREAT, {TARGET: AIMED}), within_reach(TARGET, {INSULT: AIMED})])


def _hashes_of(words: list[str]) -> np.ndarray:
    raw = [w.encode() for w in words]
    ends = np.cumsum([len(w) for w in raw])
    return span_hashes(running_total(np.frombuffer(b"".join(raw), np.uint8)), ends - [len(w) for w in raw], ends)


def _lexicon_keys(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """The keys under which each word may stand in the lexicon: itself and its beginnings."""
    yield span_hashes(total, starts, ends)
    for n in BEGINNINGS:
        yield mix(span_hashes(total, starts, np.minimum(starts + n, ends)) + np.uint64(n))


def _lookup(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys a sorted table holds, and where."""
    at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
    return (table[at] == keys if len(table) else np.zeros(len(keys), bool)), at


@dataclass
class ToxicityModel:
    """Lexicon (sorted keys and their weights) and the regression's weights in the order of PRIOR."""

    keys: np.ndarray
    odds: np.ndarray
    weights: np.ndarray


def clause_sums(texts: pa.Array, keys: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """For each text the summed weights of the grammar's SCORED output symbols."""
    closed = [(_hashes_of(w), s) for w, s in
              ((HARMS, HARM), (THREATS, THREAT), (SPEAKERS, SPEAKER), (TARGETS, TARGET), (OBJECTS, OBJECT),
               (NEGATIONS, NEGATION), (REPORTS, REPORT))]
    table = np.concatenate([h for h, _ in closed])
    order = np.argsort(table)
    symbols = np.repeat([s for _, s in closed], [len(h) for h, _ in closed])[order].tolist()
    table = table[order]
    out = np.zeros((len(texts), len(SCORED)))
    for i, _, data, offsets in text_steps(texts):
        starts, ends = word_spans(data, offsets, _OUTSIDE)
        if not len(starts):
            continue
        total = running_total(data)
        weight, word = np.zeros(len(starts)), None
        for key in _lexicon_keys(total, starts, ends):
            word = key if word is None else word
            found, at = _lookup(keys, key)
            weight[found] = np.maximum(weight[found], odds[at[found]])
        known, at = _lookup(table, word)
        threat = known & np.isin(at, [k for k, s in enumerate(symbols) if s in (HARM, THREAT)])
        row = np.searchsorted(offsets, starts, "right") - 1
        clause = np.cumsum(_CLAUSE_END[data])[starts] + row
        cuts = np.flatnonzero(np.diff(clause, prepend=-1))
        colon = np.diff(np.cumsum(data == ord(":"))[starts], prepend=0) > 0
        of = np.searchsorted(cuts, np.flatnonzero((weight > 0) | threat), "right") - 1
        for c in np.unique(of).tolist():
            state = GRAMMAR.start
            for k in range(cuts[c], cuts[c + 1] if c + 1 < len(cuts) else len(starts)):
                symbol = INSULT if weight[k] > 0 else symbols[at[k]] if known[k] else PLAIN
                if colon[k]:
                    state, _ = GRAMMAR.step(state, COLON)
                state, written = GRAMMAR.step(state, symbol)
                if written in SCORED:
                    out[i + row[k], SCORED.index(written)] += weight[k] or (
                        AIMED_THREAT if written == AIMED else OTHER_THREAT)
    return out


def _features(sums: np.ndarray) -> np.ndarray:
    """How much insult and threat there is, which share of it is aimed, denied or quoted, and a constant."""
    total = sums.sum(axis=1)
    return np.column_stack([np.log1p(total), sums[:, 1:-1] / np.maximum(total, OTHER_THREAT)[:, None],
                            np.ones(len(sums))])


def _count_keys(only: np.ndarray | None):
    """(key, documents of the batch that hold it), of all keys or only of those in a sorted table."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_steps(batch.column("text")):
                starts, ends = word_spans(data, offsets, _OUTSIDE)
                row = np.searchsorted(offsets, starts, "right")
                found = []
                for key in _lexicon_keys(running_total(data), starts, ends) if len(starts) else []:
                    keep = slice(None) if only is None else _lookup(only, key)[0]
                    found.append(np.unique(np.column_stack([key[keep], row[keep].astype(np.uint64)]), axis=0)[:, 0])
                keys, n = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
                yield pa.record_batch([keys.view(np.int64), n], names=["key", "n"])
    return rows


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> ToxicityModel:
    """Learn lexicon and regression from at most SAMPLE_ROWS labelled documents of each label.

    A document labelled twice counts as toxic if one label says so.  Without documents of both labels nothing is
    learned and every score is the share of toxic ones.
    """
    spark = docs.sparkSession
    given = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where(
        "id is not null and toxic is not null").groupBy("id").agg(F.max("toxic").alias("toxic"))
    drawn = [given.where(F.col("toxic") == k).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS) for k in (0, 1)]
    # The broadcast side has at most 2 * SAMPLE_ROWS rows.
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(drawn[0].union(drawn[1])), "id")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    none = np.zeros(0, np.uint64)
    base = np.zeros(len(PRIOR))
    base[-1] = np.log((toxic + 0.5) / (clean + 0.5))
    if not toxic or not clean:
        return ToxicityModel(none, np.zeros(0), base)

    def count(label: int, only: np.ndarray | None, least: float) -> tuple[np.ndarray, np.ndarray]:
        rows = (sample.where(F.col("toxic") == label).select("text").mapInArrow(_count_keys(only), "key bigint, n bigint")
                .groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least).collect())
        keys = np.array([r["key"] for r in rows], np.int64).view(np.uint64)
        order = np.argsort(keys)
        return keys[order], np.array([r["n"] for r in rows], np.float64)[order]

    keys, often = count(1, None, MIN_EVIDENCE / np.log((toxic + clean) / toxic))
    seen, n = count(0, keys, 1)
    rarely = np.zeros(len(keys))
    rarely[np.searchsorted(keys, seen)] = n
    odds = np.log((often + 0.5) / (toxic + 1)) - np.log((rarely + 0.5) / (clean + 1))
    share, all_of = toxic / (toxic + clean), often + rarely
    evidence = often * np.log(often / (all_of * share)) + rarely * np.log(
        np.maximum(rarely, 1) / (all_of * (1 - share)))
    chosen = (odds >= MIN_ODDS) & (evidence >= MIN_EVIDENCE)
    keys, odds = keys[chosen], odds[chosen]
    lexicon = spark.sparkContext.broadcast((keys, odds))
    names = [f"s{k}" for k in range(len(SCORED))]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("toxic"), *clause_sums(batch.column("text"), *lexicon.value).T],
                                  names=["toxic", *names])

    rows = np.array(sample.select("text", "toxic").mapInArrow(
        sums, "toxic int, " + ", ".join(f"{x} double" for x in names)).collect(), np.float64)
    x, y = _features(rows[:, 1:]), rows[:, 0]
    weights = PRIOR.copy()
    for _ in range(30):  # Newton steps of a ridge-penalised logistic regression
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.eye(x.shape[1])
        weights += np.linalg.solve(hessian, x.T @ (y - p) - (weights - PRIOR))
    return ToxicityModel(keys, odds, weights)


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and score (0 to 1, higher: likelier toxic) of every row; a null text is scored as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            x = _features(clause_sums(batch.column("text"), m.keys, m.odds))
            yield pa.record_batch([batch.column("doc_id"), 1 / (1 + np.exp(-x @ m.weights))], names=["doc_id", "score"])

    ids: Column = F.col(id_col).alias("doc_id")
    return docs.select(ids, F.col(text_col).alias("text")).mapInArrow(rows, "doc_id bigint, score double")
