"""Personal data: patterns for e-mail, IP, card and phone, and a skip-chain random field for what they miss.

Patterns find the base spans, which always stay.  Anything else that could be written-out personal data, such as a number
in groups or ``name at host dot com``, is a candidate.  Base spans and candidates are the nodes of a conditional random
field.  A candidate's own features are its digits, their groups and the words before it.  Neighbouring nodes share a
potential, and so do distant ones with equal characters or of like shape; each is tied to the next of its kind, so a number
written a thousand times costs a thousand edges.  Loopy message passing settles all labels together, so one clear mention
decides the unclear ones.  A candidate that gets a label for certain adds a span.

How neighbours and tied nodes go together is counted in all documents, with the patterns' labels as truth.
The features have fixed weights, as no labels exist for what the patterns miss.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Longest runs of digits can't start a match in their middle, so the patterns look behind and stay linear.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Texts without any of these hold neither base spans nor candidates.
_SIGN = r"[0-9@]|[ (\[]dot[ )\]]"
_NUMBER = re.compile(r"(?<![0-9A-Za-z.])[+(]?[0-9](?:[ ().\-/\[\]]{0,3}[0-9])++")
_ADDRESS = re.compile(r"[A-Za-z0-9._%+-]{1,64}(?: at | ?[(\[]at[)\]] ?|@)[A-Za-z0-9-]{1,63}"
                      r"(?:(?: dot | ?[(\[]dot[)\]] ?|\.)[A-Za-z0-9-]{1,63}){0,4}")
_DATE = re.compile(r"[0-9]{4}[-/. ][0-9]{1,2}[-/. ][0-9]{1,2}|[0-9]{1,2}[-/. ][0-9]{1,2}[-/. ][0-9]{4}")
# Words that announce each kind of personal data, and how far before it they may stand.
_CUES = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact|write|reach|courriel|correo|schreib\w*)\b", re.I),
    "ip": re.compile(r"\b(?:ip|host|server|address|adresse|serveur|servidor)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|amex|carte|karte|kreditkarte|tarjeta)\b", re.I),
    "phone": re.compile(r"\b(?:tel|phone|telephone|call|fax|mobile|cell|t.l.phone|telefon\w*|tel.fono|handy|m.vil)\b", re.I)}
CUE_REACH = 30

ROUNDS = 8
# Least probability of a label that adds a span.
CERTAIN = 0.8
# Digits that tie two numbers together when they begin alike.
ALIKE_DIGITS = 5
# Most that being alike, rather than equal, can add to a label's log odds, for and against.
ALIKE_WEIGHT = 1.3


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            yield start, m.end()
            free = m.end()


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every pattern match that passes its check, by kind, then start."""
    out = [(0, a, b) for a, b in _emails(text)]
    out += [(1, m.start(), m.end()) for m in _IP.finditer(text)
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split("."))]
    for kind, pattern, least, most in ((2, _CARD, 13, 19), (3, _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = "".join(c for c in m.group() if c in "0123456789")
            if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                out.append((kind, m.start(), m.end()))
    return out


@dataclass
class Potentials:
    """Log potentials over the labels none, email, ip, card, phone: of neighbours, and of tied nodes."""

    chain: np.ndarray
    skip: np.ndarray


def _number_scores(text: str) -> tuple[float, float, float]:
    """How much a number looks like an IP address, a card and a phone number by itself, as log odds against none."""
    groups = re.findall("[0-9]+", text)
    n, sizes = sum(map(len, groups)), [len(g) for g in groups]
    ip = -1.0 if len(groups) == 4 and all(int(g) <= 255 for g in groups) and "." in text else -9.0
    card = phone = -9.0
    if 13 <= n <= 19:
        card = -4.0 + 4 * _luhn("".join(groups)) + 2 * (len(groups) > 2 and set(sizes[:-1]) == {4})
    if 7 <= n <= 15 and not _DATE.fullmatch(text):
        in_groups = len(groups) > 1 and all(2 <= k <= 4 for k in sizes[1:]) and sizes[0] <= 4
        phone = -4.0 + (9 <= n <= 12) + (1.5 if in_groups else -1.5) + (text[0] in "+(0")
    return ip, card, phone


def _candidates(text: str) -> Iterator[tuple[int, int, np.ndarray]]:
    """(start, end, log odds of each label) of whatever could be personal data by its shape."""
    for m in _NUMBER.finditer(text):
        digits = sum(map(str.isdigit, m[0]))
        if 4 <= digits <= 19 and not text[m.end():m.end() + 1].isalnum():
            scores = np.array([0, -9.0, *_number_scores(m[0])])
            if scores[1:].max() > -9:
                yield m.start(), m.end(), scores
    for m in _ADDRESS.finditer(text):
        if "@" in m[0] or "dot" in m[0] or "(at)" in m[0] or "[at]" in m[0]:
            marked = any(x in m[0] for x in ("(at)", "[at]", "(dot)", "[dot]"))
            yield m.start(), m.end(), np.array([0, 2.0 if marked else -1.5, -9, -9, -9])


def _nodes(text: str, spans: list[tuple[int, int, int]]) -> tuple[list[tuple[int, int]], np.ndarray, np.ndarray, np.ndarray]:
    """Base spans and the candidates beside them in order: where they stand, the label of base spans (0: candidate), the log
    odds of every label, and the ties of distant nodes: both nodes, and 0 if their characters are equal, 1 if alike."""
    found = [(a, b, kind + 1, None) for kind, a, b in spans]
    starts, ends = (np.array(sorted(s[k] for s in spans), np.int64) for k in (1, 2))
    for a, b, scores in _candidates(text):
        # No base span that starts before the candidate's end reaches beyond its start.
        if np.searchsorted(starts, b) == np.searchsorted(ends, a, "right"):
            before = text[max(0, a - CUE_REACH):a]
            scores[1:] += [4.0 * bool(_CUES[kind].search(before)) for kind in KINDS]
            found.append((a, b, 0, scores))
    found.sort(key=lambda node: node[:3])
    label = np.array([node[2] for node in found], np.int64)
    odds = np.array([np.where(np.arange(5) == k, 0.0, -12.0) if scores is None else scores for _, _, k, scores in found])
    last, ties = {}, set()
    for k, (a, b, *_) in enumerate(found):
        core = "".join(filter(str.isalnum, text[a:b])).lower()
        digits = core.isdigit()
        # Equal characters, numbers that begin alike, and numbers in groups of like length.
        keys = [core, core[-10:][:ALIKE_DIGITS] if digits else core.split("@")[-1],
                re.sub("[0-9]", "0", text[a:b])[-8:] if digits and len(core) < b - a else core]
        for key in enumerate(keys):
            if key in last and (last[key], k, 0) not in ties:
                ties.add((last[key], k, int(key[0] > 0)))
            last[key] = k
    return [node[:2] for node in found], label, odds.reshape(-1, 5), np.array(sorted(ties), np.int64).reshape(-1, 3)


def _marginals(odds: np.ndarray, ties: np.ndarray, p: Potentials) -> np.ndarray:
    """Label probabilities of all nodes after loopy sum-product message passing."""
    n = len(odds)
    chain = np.column_stack([np.arange(n - 1), np.arange(1, n)])
    one, two = np.concatenate([chain, ties[:, :2]]).T
    tied = np.stack([p.skip, np.clip(p.skip, -ALIKE_WEIGHT, ALIKE_WEIGHT)])[ties[:, 2]]
    table = np.exp(np.concatenate([np.broadcast_to(p.chain, (n - 1, 5, 5)), tied]))
    source, target = np.concatenate([one, two]), np.concatenate([two, one])
    table = np.concatenate([table, table.transpose(0, 2, 1)])
    back = np.concatenate([np.arange(len(one)) + len(one), np.arange(len(one))])
    messages = np.zeros((len(source), 5))
    for _ in range(ROUNDS if len(source) else 0):
        belief = odds.copy()
        np.add.at(belief, target, messages)
        out = belief[source] - messages[back]
        out = np.log(np.einsum("ei,eij->ej", np.exp(out - out.max(axis=1, keepdims=True)), table) + 1e-30)
        messages = out - out.max(axis=1, keepdims=True)
    belief = odds.copy()
    np.add.at(belief, target, messages)
    belief = np.exp(belief - belief.max(axis=1, keepdims=True))
    return belief / belief.sum(axis=1, keepdims=True)


def all_spans(text: str, potentials: Potentials) -> tuple[list, list]:
    """The base spans, and all spans: these and the ones the random field adds, each by kind, then start."""
    base = base_spans(text)
    places, label, odds, ties = _nodes(text, base)
    if label.all():
        return base, base  # no candidates
    chance = _marginals(odds, ties, potentials)
    best = chance.argmax(axis=1)
    new = np.flatnonzero((label == 0) & (best > 0) & (chance.max(axis=1) >= CERTAIN))
    return base, sorted(base + [(int(best[k]) - 1, *places[k]) for k in new.tolist()])


def _rows_with_signs(texts: pa.Array) -> np.ndarray:
    """Rows that may hold personal data; no other can hold a span."""
    return np.flatnonzero(pc.match_substring_regex(texts, _SIGN).fill_null(False).to_numpy(zero_copy_only=False))


def estimate_potentials(docs: DataFrame, text_col: str = "text") -> Potentials:
    """Count which labels stand side by side and on tied nodes, in all documents."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 5, 5), np.int64)
        for batch in batches:
            for k in _rows_with_signs(batch.column("text")).tolist():
                text = batch.column("text")[k].as_py()
                _, label, _, ties = _nodes(text, base_spans(text))
                np.add.at(counts[0], (label[:-1], label[1:]), 1)
                np.add.at(counts[1], (label[ties[:, 0]], label[ties[:, 1]]), 1)
        yield pa.record_batch([np.arange(50), counts.ravel()], names=["cell", "n"])

    found = np.zeros(50)
    for cell, n in docs.select(F.col(text_col).alias("text")).mapInArrow(rows, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n")).collect():
        found[cell] = n
    chain, skip = found.reshape(2, 5, 5)

    def association(counts: np.ndarray, prior: np.ndarray, most: float) -> np.ndarray:
        # A candidate's label isn't known, so only pairs of base spans count.
        counts = np.where(np.arange(5) * np.arange(5)[:, None] > 0, counts + counts.T, 0) + prior
        joint = counts / counts.sum()
        return np.clip(np.log(joint / np.outer(joint.sum(axis=1), joint.sum(axis=0))), -most, most)

    # Priors in pseudo-counts: neighbours hardly depend on each other; tied nodes mostly agree, and most are nothing.
    return Potentials(association(chain, 20 + 10 * np.eye(5), 0.5),
                      association(skip, 1 + np.diag([800, 50, 50, 50, 50]), 3.0))


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


def find_personal_data(docs: DataFrame, potentials: Potentials, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """doc_id, base_spans and spans of every row, as ``kind:start:end`` joined by commas.

    Offsets count code points, ends are exclusive, spans are in the order of KINDS, then start.  A null or empty text
    has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(potentials)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, full = [""] * batch.num_rows, [""] * batch.num_rows
            for k in _rows_with_signs(batch.column("text")).tolist():
                base[k], full[k] = map(_written, all_spans(batch.column("text")[k].as_py(), shared.value))
            yield pa.record_batch([batch.column("doc_id"), pa.array(base, pa.string()), pa.array(full, pa.string())],
                                  names=["doc_id", "base_spans", "spans"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        rows, "doc_id bigint, base_spans string, spans string")


def redact(docs: DataFrame, potentials: Potentials, text_col: str = "text") -> DataFrame:
    """The same rows and columns with every span of the text replaced by its kind in brackets, such as ``[email]``."""
    shared = docs.sparkSession.sparkContext.broadcast(potentials)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = batch.column(at).to_pylist()
            for k in _rows_with_signs(batch.column(at)).tolist():
                parts, free = [], 0
                for kind, a, b in sorted(all_spans(texts[k], shared.value)[1], key=lambda s: (s[1], -s[2])):
                    if b > free:
                        parts += [texts[k][free:max(a, free)], f"[{KINDS[kind]}]" if a >= free else ""]
                        free = b
                texts[k] = "".join([*parts, texts[k][free:]])
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(rows, docs.schema)
