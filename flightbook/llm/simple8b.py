"""Simple-8b: whole numbers packed into 64-bit words.

The top four bits of a word select how many numbers it holds and how wide they are; the numbers follow from the lowest
bit.  Selector 15 is the escape: the next word holds one number of more than 60 bits as it is.
"""

from __future__ import annotations

import numpy as np

# Numbers in a word, and the bits of each, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = 15


def pack(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack runs of numbers, each from a fresh word on: the words, and each run's first word (one longer than runs).

    ``first`` holds each run's first number and the end.
    """
    values = values.astype(np.uint64)
    n = len(values)
    # The numbers left in a run, as far as a word can hold them, and the narrowest selector that each number fits.
    left = np.minimum(np.repeat(first[1:], np.diff(first)) - np.arange(n), COUNTS[0]).astype(np.uint8)
    narrowest = np.zeros(n, np.uint8)
    for width in WIDTHS:
        narrowest += values >= np.uint64(1 << int(width))
    selector = np.full(n, ESCAPE, np.uint8)
    widest, held = narrowest, 1  # the largest of the ``held`` numbers from each place on
    for s in range(len(COUNTS) - 1, -1, -1):
        count = int(COUNTS[s])
        if count > n:
            break
        if count > held:  # two windows that overlap or touch
            more = count - held
            widest, held = np.maximum(widest[:-more], widest[more:]), count
        fits = (widest <= s) & (left[:len(widest)] >= count)
        np.copyto(selector[:len(widest)], s, where=fits)
    # Follow the words: each one starts where the one before it ended.
    step = np.append(COUNTS, [1, 1])[selector].tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += step[at]
    starts = np.array(starts, np.int64)
    chosen = selector[starts]
    place = np.arange(len(starts)) + np.cumsum(chosen == ESCAPE) - (chosen == ESCAPE)
    words = np.zeros(len(starts) + int((chosen == ESCAPE).sum()), np.uint64)
    for s in range(len(COUNTS)):
        of = np.flatnonzero(chosen == s)
        word = np.full(len(of), s << 60, np.uint64)
        for k in range(COUNTS[s]):
            word |= values[starts[of] + k] << np.uint64(k * WIDTHS[s])
        words[place[of]] = word
    raw = np.flatnonzero(chosen == ESCAPE)
    words[place[raw]] = np.uint64(ESCAPE) << np.uint64(60)
    words[place[raw] + 1] = values[starts[raw]]
    return words, np.append(place, len(words))[np.searchsorted(starts, first)]


def unpack(words: np.ndarray) -> np.ndarray:
    """All numbers of a run of words."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    # A raw number may look like any selector, so escapes are resolved from the left.
    raw = np.zeros(len(words), bool)
    for at in np.flatnonzero(selector == ESCAPE).tolist():
        if not raw[at]:
            raw[at + 1] = True
    counts = np.where(raw, 1, np.append(COUNTS, [0, 0])[selector])
    start = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    out[start[raw]] = words[raw]
    for s in range(len(COUNTS)):
        of = np.flatnonzero((selector == s) & ~raw)
        for k in range(COUNTS[s]):
            out[start[of] + k] = (words[of] >> np.uint64(k * WIDTHS[s])) & np.uint64((1 << int(WIDTHS[s])) - 1)
    return out
