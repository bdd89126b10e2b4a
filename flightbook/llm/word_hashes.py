"""Vectorised word and shingle hashing over Arrow text columns.

A word is a longest run of bytes other than space, tab, newline, vertical tab, form feed and carriage return.
All words of a batch are hashed at once: a running polynomial sum over the column's UTF-8 bytes gives the value of any
byte range as a difference, and a multiplicative finisher spreads it.  There are two such sums, as each has a weakness that
the other lacks: modulo 2**64 some long words of two letters agree under every base, and modulo a prime of 31 bits there
are few values.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Odd base of the byte polynomial and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
# The prime modulus of the second polynomial, its base and the base's inverse.
_PRIME = 2**31 - 1
_SECOND_BASE = 1332534557
_SECOND_INVERSE = pow(_SECOND_BASE, -1, _PRIME)

# Bytes hashed in one vectorised step; a longer single text is still hashed whole, alone in its step.
STEP_BYTES = 2 << 20


def _power_table(base: int, n: int, modulus: int = 2**64) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < n:
        more = out * np.uint64(pow(base, len(out), modulus))
        out = np.concatenate([out, more if modulus == 2**64 else more % np.uint64(modulus)])
    return out[:n]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, ...]:
    return (_power_table(_BASE, n), _power_table(_INVERSE, n), _power_table(_SECOND_BASE, n, _PRIME),
            _power_table(_SECOND_INVERSE, n, _PRIME))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct values stay distinct)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def text_steps(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about STEP_BYTES: (first row, end row, bytes, row offsets).

    A null text counts as empty.
    """
    texts = texts.cast(pa.large_string()) if not pa.types.is_large_string(texts.type) else texts
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + STEP_BYTES, "right")) - 1)
        yield i, j, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        i = j


def word_spans(data: np.ndarray, offsets: np.ndarray, outside: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word: a longest run, inside one row, of bytes that aren't marked in ``outside``."""
    inside = ~outside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def running_total(data: np.ndarray, fold: bool = True) -> np.ndarray:
    """Both running polynomial sums over the bytes (A-Z lower-cased if ``fold``), one longer than the data."""
    total = np.zeros((2, len(data) + 1), np.uint64)
    powers, _, second, _ = _powers(_table_size(len(data)))
    values = (_LOWER[data] if fold else data).astype(np.uint64) + np.uint64(1)
    np.cumsum(values * powers[:len(data)], out=total[0, 1:])
    np.cumsum(values * second[:len(data)] % np.uint64(_PRIME), out=total[1, 1:])
    return total


def span_hashes(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges; equal bytes give equal hashes wherever they stand."""
    _, inverse, _, second = _powers(_table_size(total.shape[1] - 1))
    first = (total[0, ends] - total[0, starts]) * inverse[starts]
    prime = np.uint64(_PRIME)
    return mix(first ^ mix((total[1, ends] - total[1, starts]) % prime * second[starts] % prime))


def _table_size(size: int) -> int:
    return 1 << max((STEP_BYTES - 1).bit_length(), (size - 1).bit_length())


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each row's first word (n + 1 long)."""
    starts, ends = word_spans(data, offsets)
    return span_hashes(running_total(data), starts, ends), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside rows, and each row's first shingle (n + 1 long).

    A row with fewer words, but at least one, has its whole sequence as its only shingle.
    """
    counts = np.diff(first)
    n_out = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_first = np.concatenate([[0], np.cumsum(n_out)])
    if not out_first[-1]:
        return np.zeros(0, np.uint64), out_first
    start = np.repeat(first[:-1] - out_first[:-1], n_out) + np.arange(out_first[-1])
    length = np.repeat(np.minimum(counts, width), n_out)
    value = length.astype(np.uint64)
    for k in range(width):
        word = words[np.minimum(start + k, len(words) - 1)]
        value = np.where(k < length, mix(value * np.uint64(_BASE) + word), value)
    return value, out_first
