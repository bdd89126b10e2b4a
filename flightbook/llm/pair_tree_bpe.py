"""Byte-level BPE by a segment tree over the ranks of adjacent pairs.

Each leaf holds the rank of the pair that starts at one symbol of a word, each inner node the smaller of its two
children, so the root names the leftmost pair of the lowest rank.  Merging it changes three leaves and the nodes above
them.  A word is done when its root holds no pair.

Words of similar length are merged side by side: their trees are the rows of one array, and a step performs one merge in
every row.  Words longer than ``WIDEST`` bytes, which are rare and hold many merges each, have a tree of their own.
Texts are encoded where they lie, without a shuffle.  They are cut into pieces over whole Arrow columns, and a Python worker
merges only pieces that it hasn't met.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightbook.llm.byte_bpe import PATTERN, _cuts
from flightbook.llm.word_hashes import text_steps
from flightbook.llm.word_tokens import WordMemory, letters_meet_marks, take_runs

# Encoded pieces remembered by a Python worker before it starts afresh.
MEMORY_PIECES = 1_000_000
WIDEST = 64
# Rows decoded at once.
DECODE_ROWS = 200

_NONE = np.iinfo(np.int32).max


def byte_characters() -> list[str]:
    """The character that stands for each byte in a vocabulary file: itself if visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


class PairTreeBpe:
    """Encoder and decoder for the byte-level BPE tokenizer file at ``path``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        self.byte_ids = np.array([vocabulary[c] for c in byte_of], np.int64)
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in merges]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.rank_order = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.rank_order]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        longest_first = sorted(map(str.encode, self.specials), key=len, reverse=True)
        self.special_pattern = regex.compile(b"|".join(map(regex.escape, longest_first)) or rb"(?!)")
        self.words = regex.compile(PATTERN)
        # Each id's bytes; the last entry stands for unknown ids.
        tokens = [b""] * (max([*vocabulary.values(), *self.specials.values()]) + 2)
        for token, i in vocabulary.items():
            tokens[i] = bytes(byte_of[c] for c in token) if token not in self.specials else token.encode()
        for token, i in self.specials.items():
            tokens[i] = token.encode()
        self.token_length = np.array(list(map(len, tokens)), np.int64)
        self.token_start = np.cumsum(self.token_length) - self.token_length
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.memory = WordMemory(self._encode_pieces, MEMORY_PIECES)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of symbols, _NONE where they don't merge; a missing symbol is -1."""
        pair = np.where(left >= 0, left << 32, -1) | right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(self.keys[at] == pair, self.rank_order[at], _NONE)

    def _merge_side_by_side(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                            width: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of at most ``width`` bytes (a power of two up to WIDEST), and how many each word has."""
        n, bits, columns = len(starts), width.bit_length() - 1, width + 1
        place = np.arange(width, dtype=np.int32)
        held = place < lengths[:, None]
        # One more column than symbols: the neighbour of a word's first and last symbol.
        symbols = np.full((n, columns), -1, np.int64)
        symbols[:, :width][held] = self.byte_ids[data[(starts[:, None] + place)[held]]]
        after = np.tile(np.arange(1, width + 2, dtype=np.int32), n)
        before = np.tile(np.arange(-1, width, dtype=np.int32), n)
        before[::columns] = width
        tree = np.empty((n, 2 * width), np.int32)
        rank = np.full((n, width), _NONE, np.int32)
        pairs = held[:, 1:].nonzero()
        rank[pairs] = self._ranks(symbols[pairs], symbols[pairs[0], pairs[1] + 1])
        # A leaf holds its place below its rank, so that of equal ranks the leftmost is smallest.
        tree[:, width:] = np.where(rank == _NONE, _NONE, rank << bits | place)
        for k in (width >> i for i in range(1, bits + 1)):
            tree[:, k:2 * k] = np.minimum(tree[:, 2 * k:4 * k:2], tree[:, 2 * k + 1:4 * k:2])
        # From here on all arrays are flat; a word is known by the start of its row.
        symbols, tree, rows = symbols.ravel(), tree.ravel(), np.arange(n)
        while True:
            best = tree[rows * (2 * width) + 1]
            open_ = best != _NONE
            rows, best = rows[open_], best[open_]
            if not len(rows):
                left = symbols.reshape(n, columns) >= 0
                return symbols[left.ravel()], left.sum(axis=1)
            row, root = rows * columns, rows * (2 * width)
            at = best & (width - 1)
            gone = after[row + at]
            following = after[row + gone]
            symbols[row + at], symbols[row + gone] = self.merged[best >> bits], -1
            after[row + at], before[row + following] = following, at
            previous = before[row + at]
            previous = np.where(previous == width, at, previous)
            tree[root + width + gone] = _NONE
            nodes = np.concatenate([at, previous])
            row, root = np.tile(row, 2), np.tile(root, 2)
            rank = self._ranks(symbols[row + nodes], symbols[row + after[row + nodes]])
            tree[root + width + nodes] = np.where(rank == _NONE, _NONE, rank << bits | nodes)
            nodes, root = np.concatenate([nodes, gone]) + width, np.concatenate([root, root[:len(gone)]])
            for _ in range(bits):
                nodes = nodes >> 1
                children = root + 2 * nodes
                tree[root + nodes] = np.minimum(tree[children], tree[children + 1])

    @property
    def _rank_of_pair(self) -> dict[int, int]:
        if not hasattr(self, "_pairs"):
            self._pairs = dict(zip(self.keys.tolist(), self.rank_order.tolist(), strict=True))
        return self._pairs

    def _merge_alone(self, word: bytes) -> list[int]:
        """Ids of one long word."""
        ranks, merged = self._rank_of_pair, self.merged.tolist()
        symbols = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        n = len(symbols)
        width = 1 << (n - 1).bit_length()
        none = (len(merged), 0)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        tree = [none] * (2 * width)

        def leaf(k: int) -> tuple[int, int]:
            rank = ranks.get(symbols[k] << 32 | symbols[after[k]]) if after[k] < n else None
            return none if rank is None else (rank, k)

        tree[width:width + n] = map(leaf, range(n))
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] is not none:
            rank, at = tree[1]
            gone = after[at]
            symbols[at], symbols[gone] = merged[rank], -1
            after[at] = after[gone]
            if after[at] < n:
                before[after[at]] = at
            changed = {gone: none, at: leaf(at)}
            if before[at] >= 0:
                changed[before[at]] = leaf(before[at])
            for k, value in changed.items():
                node = width + k
                tree[node] = value
                while node > 1:
                    node >>= 1
                    smaller = min(tree[2 * node], tree[2 * node + 1])
                    if tree[node] == smaller:
                        break
                    tree[node] = smaller
        return [s for s in symbols if s >= 0]

    def _merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of distinct words, and where each word's ids start and how many there are."""
        raw = [w.encode() for w in words]
        data = np.frombuffer(b"".join(raw), np.uint8)
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        starts = np.cumsum(lengths) - lengths
        found = []
        width = 1
        while width <= WIDEST:
            mine = np.flatnonzero((lengths <= width) & (lengths > width // 2))
            if len(mine):
                found.append((mine, *self._merge_side_by_side(data, starts[mine], lengths[mine], width)))
            width *= 2
        for k in np.flatnonzero(lengths > WIDEST).tolist():
            alone = self._merge_alone(raw[k])
            found.append((np.array([k]), np.array(alone), np.array([len(alone)])))
        number, ids, count = map(np.concatenate, zip(*found, strict=True))
        start, length = np.empty((2, len(words)), np.int64)
        start[number], length[number] = np.cumsum(count) - count, count
        return ids.astype(np.int32), start, length

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in order, and how many each piece has."""
        words, counts, specials = [], [0], []
        for k, piece in enumerate(pieces):
            text = piece.decode()
            if text in self.specials:
                specials.append(k)
            elif piece.removeprefix(b" ").isalpha():  # of bytes: only letters of ASCII
                words.append(text)
            else:
                words += self.words.findall(text)
            counts.append(len(words))
        distinct = {w: k for k, w in enumerate(dict.fromkeys(words))}
        ids, first = np.zeros(0, np.int32), np.zeros(len(pieces) + 1, np.int64)
        if distinct:
            merged, start, length = self._merge(list(distinct))
            number = np.fromiter(map(distinct.__getitem__, words), np.int64, len(words))
            first = np.concatenate([[0], np.cumsum(length[number])])[counts]
            ids = take_runs(merged, start[number], length[number])
        length = np.diff(first)
        length[specials] = 1
        return np.insert(ids, first[specials], [self.specials[pieces[k].decode()] for k in specials]), length

    def _edges(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where rows begin and end, and the strings of special tokens inside them."""
        raw = data.tobytes()
        if not self.special_pattern.search(raw):
            return offsets
        return np.union1d(offsets, [edge for a, b in pairwise(offsets.tolist())
                                    for found in self.special_pattern.finditer(raw, a, b) for edge in found.span()])

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(first row, end row, ids of all these rows, each row's first id) for runs of rows; null counts as empty."""
        for i, j, data, offsets in text_steps(texts):
            cut = np.zeros(len(data) + 1, bool)
            cut[-1] = True
            if len(data):
                cut[_cuts(data, self._edges(data, offsets))] = True
                cut[1:-1] |= letters_meet_marks(data)
            bounds = np.flatnonzero(cut)
            ids, first = self.memory.look_up(data, bounds)
            yield i, j, ids, first[np.searchsorted(bounds, offsets)]

    def decode(self, lists: pa.Array) -> pa.Array:
        """The text of each row of ids.  Unknown ids are skipped and bytes that aren't UTF-8 become U+FFFD."""
        ids = lists.flatten().to_numpy(zero_copy_only=False)
        ids = np.where((ids >= 0) & (ids < len(self.token_length)), ids, len(self.token_length) - 1)
        length = self.token_length[ids]
        raw = take_runs(self.token_bytes, self.token_start[ids], length)
        first = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
        ends = np.concatenate([[0], np.cumsum(length)])[first]
        texts = pa.Array.from_buffers(pa.string(), len(lists), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(raw)])
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            whole = raw.tobytes()
            return pa.array([whole[a:b].decode(errors="replace") for a, b in pairwise(ends.tolist())], pa.string())
        return texts


@lru_cache(maxsize=1)
def pair_tree_bpe(path: str) -> PairTreeBpe:
    """The encoder of a Python worker, kept between its tasks."""
    return PairTreeBpe(path)


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and ids (array<int>) of every row's whole text.

    No special tokens are added; where a text holds the string of one, it gets that token's id.  A null or empty text has
    no ids, repeated rows give repeated results, rows with a null id are encoded like others and an empty table gives an
    empty one.  Other columns are left out.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pair_tree_bpe(tokenizer_file)
        for batch in batches:
            for i, j, ids, first in encoder.encode(batch.column("text")):
                yield pa.record_batch([batch.column("doc_id").slice(i, j - i), pa.ListArray.from_arrays(
                    pa.array(first, pa.int32()), pa.array(ids))], names=["doc_id", "ids"])
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        rows, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, tokenizer_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """doc_id, ids and the text they stand for, special tokens included; null ids count as none."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = pair_tree_bpe(tokenizer_file)
        for batch in batches:
            for k in range(0, batch.num_rows, DECODE_ROWS):
                part = batch.slice(k, DECODE_ROWS)
                yield pa.record_batch([*part.columns, decoder.decode(part.column("ids"))], names=["doc_id", "ids", "text"])
    return encoded.select(F.col(id_col).alias("doc_id"), F.col(ids_col).alias("ids")).mapInArrow(
        rows, "doc_id bigint, ids array<int>, text string")
