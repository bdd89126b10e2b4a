"""Token ids of whole texts by a word-level BPE tokenizer file, each distinct word encoded once per Python worker.

The tokenizers this serves ignore case, drop white space and never merge across it, so a text's ids are its words' ids in
order.  Arrow finds the distinct words of a column; only those that the worker hasn't met reach the tokenizers library.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

from flightbook.llm.word_hashes import _LOWER, _SPACE, text_steps, word_spans

# Distinct words remembered by a Python worker before it starts afresh.
MEMORY_WORDS = 1_500_000
# New words handed to the tokenizers library at once; its results take many times the words' own memory.
CALL_WORDS = 2000
LETTERS = "abcdefghijklmnopqrstuvwxyz"
# Marks that are words of their own next to a letter; an apostrophe may belong to the letters after it.
MARKS = '.,;:!?()"-'

_KIND = np.zeros(256, np.uint8)
_KIND[list((LETTERS + LETTERS.upper()).encode())], _KIND[list(MARKS.encode())] = 1, 2


def letters_meet_marks(data: np.ndarray) -> np.ndarray:
    """For each byte but the first: whether it and the one before it are a letter and a mark, in either order."""
    kind = _KIND[data]
    return kind[1:] + kind[:-1] == 3


def take_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the runs values[start:start + length]."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(total)]


class WordMemory:
    """The ids of words, given by ``encode`` for a list of distinct words and remembered until there are ``most`` of them.

    ``encode`` returns all ids in order and how many each word has.  Remembered words are known by Python's 64-bit hash.
    Long words are forgotten sooner, as no more than ten ids a word are kept on average.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], most: int = MEMORY_WORDS):
        self.encode, self.most = encode, most
        self._forget()

    def _forget(self) -> None:
        self.known, self.start, self.length = np.zeros((3, 0), np.int64)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        ids, length = self.encode(words)
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(length) - length])[order]
        self.length = np.concatenate([self.length, length])[order]
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])

    def look_up(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in order, and each word's first id (one more than words).

        The words lie end to end in ``data``; ``bounds`` holds each one's first byte and the end.
        """
        coded = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [
            None, pa.py_buffer(bounds.astype(np.int64, copy=False)), pa.py_buffer(data)]).dictionary_encode()
        which, (_, ends, raw) = coded.indices.to_numpy(), coded.dictionary.buffers()
        ends, raw = np.frombuffer(ends, np.int64)[:len(coded.dictionary) + 1].tolist(), (raw or b"") and raw.to_pybytes()
        words = [raw[a:b] for a, b in pairwise(ends)]
        hashes = np.fromiter(map(hash, words), np.int64, len(words))
        new = np.flatnonzero(~np.isin(hashes, self.known, assume_unique=True)) if len(self.known) else np.arange(len(words))
        if len(new):
            if len(self.known) + len(new) > self.most or len(self.ids) > 10 * self.most:
                self._forget()
                new = np.arange(len(words))
            new = new[np.argsort(hashes[new])]
            self._learn(hashes[new], [words[k] for k in new.tolist()])
        at = np.searchsorted(self.known, hashes)
        lengths = self.length[at][which]
        return take_runs(self.ids, self.start[at][which], lengths), np.concatenate([[0], np.cumsum(lengths)])


class WordTokenizer:
    """Encodes text columns with the tokenizer file at ``path`` (no special tokens are added or recognised)."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.plain = self._keeps_letters_together()
        self.memory = WordMemory(self._encode_words)

    def _keeps_letters_together(self) -> bool:
        """Whether the tokenizer cuts words at marks and hands runs of letters to its merges as they are."""
        before, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if cut is None:
            return False
        parts = [part for mark in MARKS for part in (LETTERS, mark)]
        text = "".join(parts)
        return [part for part, _ in cut.pre_tokenize_str(before.normalize_str(text) if before else text)] == parts

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in order, and how many each word has."""
        merge, ids, length = self.tokenizer.model.tokenize, [np.zeros(0, np.int32)], []
        for k in range(0, len(words), CALL_WORDS):
            texts = [word.decode() for word in words[k:k + CALL_WORDS]]
            # Runs of letters need no more than the merges, which take a fifth of the time of the whole call.
            simple = [self.plain and text.isascii() and text.isalpha() and text.islower() for text in texts]
            others = iter(self.tokenizer.encode_batch_fast(
                [text for text, s in zip(texts, simple, strict=True) if not s], add_special_tokens=False))
            found = [[token.id for token in merge(text)] if s else next(others).ids
                     for text, s in zip(texts, simple, strict=True)]
            length += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), np.int32))
        return np.concatenate(ids), np.array(length, np.int64)

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(first row, end row, ids of all these rows, each row's first id) for runs of rows; null counts as empty."""
        for i, j, data, offsets in text_steps(texts):
            starts, ends = word_spans(data, offsets)
            # From here on the words lie end to end, in lower case.  A letter with a character beyond ASCII behind it keeps
            # its case, as the two may have to be combined first.
            raw, bounds = data[~_SPACE[data]], np.concatenate([[0], np.cumsum(ends - starts)])
            data, kept = _LOWER[raw], np.flatnonzero(raw[1:] > 127)
            data[kept] = raw[kept]
            rows = bounds[np.searchsorted(starts, offsets)]
            if self.plain:
                cut = np.zeros(len(data) + 1, bool)
                cut[bounds] = True
                cut[1:-1] |= letters_meet_marks(data)
                bounds = np.flatnonzero(cut)
            ids, first = self.memory.look_up(data, bounds)
            yield i, j, ids, first[np.searchsorted(bounds, rows)]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a Python worker, kept between its tasks."""
    return WordTokenizer(path)
