"""Language identification: multinomial logistic regression on TF-IDF character n-grams.

A text is lower-cased, everything but letters becomes a space, and its runs of one to three characters are hashed into
a fixed number of buckets.  A bucket's value is its share of the text's n-grams times its inverse document frequency.
Document frequencies cover every training document.  The weights are trained on a bounded sample of each language by
follow-the-regularised-leader with elastic-net penalties, and a temperature fitted on sampled documents kept out of
that training calibrates the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightbook.llm.word_hashes import text_steps

BUCKET_BITS = 16
ORDERS = (1, 2, 3)
# Sampled training documents per language; a fifth of them fit the temperature.
SAMPLE_ROWS = 1000
# Follow-the-regularised-leader: learning rate, its offset, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
PASSES = 4
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or a space if it is no letter."""
    out = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            out[code] = ord(char.lower()[0])
    return out


def _codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts, and each text's first character (n + 1 long)."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return _letters()[points], begins[offsets]


def _buckets(codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each order, the bucket of the n-gram that starts at each character."""
    value = np.zeros(len(codes), np.uint32)
    for n in range(1, max(ORDERS) + 1):
        value = value[:len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1:] + np.uint32(n)
        if n in ORDERS:
            spread = (value ^ (value >> np.uint32(15))) * np.uint32(0x9E3779B1)
            yield n, spread >> np.uint32(32 - BUCKET_BITS)


def _counts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text its distinct buckets and how often they occur."""
    codes, first = _codes(data, offsets)
    orders = list(_buckets(codes))
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        found = np.concatenate([h[a:max(a, b - n + 1)] for n, h in orders])
        tally = np.bincount(found, minlength=1 << BUCKET_BITS) if len(found) else np.zeros(1, np.int64)
        at = np.flatnonzero(tally)
        yield at, tally[at]


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, texts = np.zeros(1 << BUCKET_BITS, np.int64), 0
    for batch in batches:
        for i, j, data, offsets in text_steps(batch.column("text")):
            texts += j - i
            for at, _ in _counts(data, offsets):
                total[at] += 1
    at = np.flatnonzero(total)
    yield pa.record_batch([np.append(at, -1), np.append(total[at], texts)], names=["bucket", "n"])


def _sparse_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(at.astype(np.int32).tobytes(), n.astype(np.float32).tobytes())
                for _, _, data, offsets in text_steps(batch.column("text")) for at, n in _counts(data, offsets)]
        yield pa.record_batch([batch.column("id"), batch.column("lang"), pa.array([x[0] for x in rows], pa.binary()),
                               pa.array([x[1] for x in rows], pa.binary())], names=["id", "lang", "at", "n"])


@dataclass
class LanguageModel:
    """Languages, and for each the weight of a bucket (IDF included), a bias and the common temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _follow_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights (last row: bias) after PASSES over sparse rows of (places, values, class)."""
    size = (1 << BUCKET_BITS) + 1
    z, n = np.zeros((size, classes)), np.zeros((size, classes))

    def weights(at):
        return np.where(np.abs(z[at]) > L1, -(z[at] - np.sign(z[at]) * L1) / ((BETA + np.sqrt(n[at])) / ALPHA + L2), 0)

    rng = np.random.default_rng(7)
    for _ in range(PASSES):
        for r in rng.permutation(len(rows)):
            at, x, label = rows[r]
            at, x = np.append(at, size - 1), np.append(x, 1.0)
            w = weights(at)
            error = _softmax(x @ w)
            error[label] -= 1
            g = x[:, None] * error
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
            n[at] += g * g
    w = weights(slice(None))
    return w[:-1], w[-1]


def train(docs: DataFrame, text_col: str = "text", label_col: str = "lang", id_col: str = "doc_id") -> LanguageModel:
    """Fit a model to the labelled documents given; rows with a null text or label are left out."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("lang")).where(
        "text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0))
    frequency = dict(rows.select("text").mapInArrow(_document_frequencies, "bucket bigint, n bigint")
                     .groupBy("bucket").agg(F.sum("n")).collect())
    texts = frequency.pop(-1)
    idf = np.full(1 << BUCKET_BITS, np.log(1 + texts))
    idf[list(frequency)] = np.log((1 + texts) / (1 + np.array(list(frequency.values())))) + 0.1
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, SAMPLE_ROWS / sizes[lang]))])
    drawn = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)
    sample = [(np.frombuffer(r["at"], np.int32), np.frombuffer(r["n"], np.float32), languages.index(r["lang"]))
              for r in rows.where(drawn).mapInArrow(_sparse_rows, "id bigint, lang string, at binary, n binary")
              .collect()]
    sample = [(at, n / max(1.0, n.sum()) * idf[at] * 10, label) for at, n, label in sample]
    checked, fitted = sample[::5], [r for i, r in enumerate(sample) if i % 5] or sample
    weights, bias = _follow_leader(fitted, len(languages))
    scores = np.array([x @ weights[at] + bias for at, x, _ in checked])
    labels = [label for _, _, label in checked]
    loss = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in TEMPERATURES]
    return LanguageModel(languages, (weights * idf[:, None] * 10).astype(np.float32), bias,
                         float(TEMPERATURES[int(np.argmin(loss))]))


TEMPERATURES = np.geomspace(0.05, 20, 121)


def detect(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add lang_pred and score (the calibrated probability of that language) to every row, all columns kept.

    A null text, a text without any letter, and any text when nothing was learned give ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    own = [c for c in docs.columns if c not in ("lang_pred", "score")]
    out = docs.select(*own).withColumn("lang_pred", F.lit("").cast("string")).withColumn("score", F.lit(0.0))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            names, scores = [], []
            for i, j, data, offsets in text_steps(batch.column(text_col)):
                codes, first = _codes(data, offsets)
                letters = np.concatenate([[0], np.cumsum(codes != 32)])[first]
                total, z = np.zeros(j - i), np.zeros((j - i, len(m.languages)))
                for n, h in _buckets(codes):
                    end = np.maximum(first[:-1], first[1:] - n + 1)
                    total += end - first[:-1]
                    for c in range(len(m.languages)):
                        running = np.concatenate([[0.0], np.cumsum(m.weights[h, c], dtype=np.float64)])
                        z[:, c] += running[np.minimum(end, len(h))] - running[np.minimum(first[:-1], len(h))]
                known = (np.diff(letters) > 0) & bool(m.languages)
                if m.languages:
                    p = _softmax((z / np.maximum(total, 1)[:, None] + m.bias) / m.temperature)
                    best = p.argmax(axis=1)
                names += [m.languages[best[k]] if known[k] else UNDETERMINED for k in range(j - i)]
                scores += [float(p[k, best[k]]) if known[k] else 0.0 for k in range(j - i)]
            yield pa.record_batch([*(batch.column(c) for c in own), pa.array(names, pa.string()),
                                   pa.array(scores, pa.float64())], names=[*own, "lang_pred", "score"])

    return out.select(*own).mapInArrow(rows, out.schema)


def held_out(id_col: Column) -> Column:
    """True for the quarter of ids kept out of all training: crc32 of the id as text leaves 2 modulo 4."""
    return F.coalesce(F.crc32(id_col.cast("string")) % 4 == 2, F.lit(False))
