"""Alignment of two tokenizers' tokens over the same text, and how often the corpus links each pair of ids.

A byte-level BPE tokenizer (A) and a sentencepiece one (B) cut the same bytes differently.  A group is the shortest run of
bytes at whose end both have a token's end.  Every token points to the token of the other side that overlaps it and
reaches farthest right, if that ends later; the last A token of a group points to itself.  Replacing every pointer by its
target's pointer doubles the reach of all at once, so after a few rounds each token holds its group's last token.

Neither tokenizer joins anything across a single space, so both agree before each of them.  Texts are cut there, and a
Python worker aligns each distinct piece once.  Counting needs three shuffles of the distinct id pairs of text chunks:
pairs are summed up over all chunks and each chunk gets back the counts of its own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightbook.llm.pair_tree_bpe import byte_characters
from flightbook.llm.tables import saved
from flightbook.llm.word_tokens import take_runs

# Characters of text in a chunk; a longer text is a chunk of its own.
CHUNK_CHARS = 8 << 20
# Characters of text aligned at once.
STEP_CHARS = 1 << 20
# Pieces, and characters in them, that a Python worker remembers before it starts afresh.
MEMORY_PIECES, MEMORY_CHARS = 500_000, 32 << 20
# A space that white space or the text's end follows: such a text isn't cut.
WIDE_SPACE = regex.compile(r" (?!\S)")
_BYTE_PIECE = regex.compile(r"<0x([0-9A-F]{2})>")


def token_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group number of every A and every B token, given where each ends in the same run of bytes."""
    n = len(a_ends)
    over_a = np.searchsorted(b_ends, a_ends)  # the B token that holds an A token's last byte
    over_b = np.searchsorted(a_ends, b_ends)
    points_to = np.concatenate([np.where(b_ends[over_a] > a_ends, n + over_a, np.arange(n)), over_b])
    while True:
        farther = points_to[points_to]
        if (farther == points_to).all():
            break
        points_to = farther
    number = np.cumsum(points_to[:n] == np.arange(n)) - 1
    return number[points_to[:n]], number[points_to[n:]]


class Aligner:
    """Aligns pieces of text and remembers the result: ids, groups as text and linked pairs of each piece."""

    def __init__(self, a_file: str, b_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import sentencepiece
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        vocabulary = self.a.get_vocab()
        a_tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            a_tokens[i] = bytes(byte_of[c] for c in token)
        b_tokens = [self._piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.tokens = a_tokens, b_tokens
        self.lengths = [np.array([len(t) for t in tokens], np.int64) for tokens in self.tokens]
        self.forget()

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        byte = _BYTE_PIECE.fullmatch(piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.chars = 0
        self.groups: list[str] = []
        # Per piece: A tokens, B tokens, groups, links, and 1 where the tokens' bytes aren't the text's.
        self.counts = np.zeros((0, 5), np.int64)
        # All pieces' links, as numbers of id pairs (A id in the upper half, B id in the lower).
        self.links, self.first_link = np.zeros(0, np.int32), np.zeros(0, np.int64)
        self.pairs, self.in_order = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _number(self, pairs: np.ndarray) -> np.ndarray:
        """The numbers of id pairs; new ones are numbered on."""
        distinct, which = np.unique(pairs, return_inverse=True)
        at = np.searchsorted(self.pairs, distinct, sorter=self.in_order)
        new = np.ones(len(distinct), bool)
        inside = np.flatnonzero(at < len(self.pairs))
        new[inside] = self.pairs[self.in_order[at[inside]]] != distinct[inside]
        number = np.empty(len(distinct), np.int64)
        number[~new] = self.in_order[at[~new]]
        number[new] = len(self.pairs) + np.arange(new.sum())
        self.in_order = np.insert(self.in_order, at[new], number[new])
        self.pairs = np.concatenate([self.pairs, distinct[new]])
        return number[which].astype(np.int32)

    def _learn(self, pieces: list[str]) -> None:
        """Align pieces that aren't known yet; each starts with a space, which the B tokenizer adds by itself."""
        ids = ([e.ids for e in self.a.encode_batch_fast(pieces, add_special_tokens=False)],
               self.b.encode([p[1:] for p in pieces], num_threads=1))
        wrong = np.array([any(b"".join([tokens[i] for i in found]) != text for tokens, found in (
            (self.tokens[0], a), (self.tokens[1], b))) for text, a, b in zip(map(str.encode, pieces), *ids, strict=True)])
        for side in ids:
            for k in np.flatnonzero(wrong).tolist():
                side[k] = []
        sizes = [np.fromiter(map(len, side), np.int64, len(side)) for side in ids]
        a, b = (np.fromiter((i for found in side for i in found), np.int64, int(n.sum()))
                for side, n in zip(ids, sizes, strict=True))
        a_ends, b_ends = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        a_group, b_group = token_groups(a_ends, b_ends)
        # An A token is linked with all B tokens from the one that holds its first byte to the one that holds its last.
        low = np.searchsorted(b_ends, a_ends - self.lengths[0][a], "right")
        linked = np.searchsorted(b_ends, a_ends) - low + 1
        a_piece = np.repeat(np.arange(len(pieces)), sizes[0])
        n_links = np.bincount(a_piece, linked, len(pieces)).astype(np.int64)
        last = np.diff(a_group, append=-1) != 0
        n_groups = np.bincount(a_piece[last], minlength=len(pieces))
        start = len(self.links) + np.cumsum(n_links) - n_links
        known = len(self.groups)
        self.known.update(zip(pieces, range(known, known + len(pieces)), strict=True))
        self.chars += sum(map(len, pieces))
        self.links = np.concatenate([self.links, self._number(np.repeat(a, linked) << 32 | take_runs(b, low, linked))])
        self.first_link = np.concatenate([self.first_link, start])
        self.counts = np.concatenate([self.counts, np.stack([*sizes, n_groups, n_links, wrong], axis=1)])
        self.groups += self._spell(a, b, a_group, b_group, a_piece[last], len(pieces))

    @staticmethod
    def _spell(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, piece: np.ndarray,
               n_pieces: int) -> list[str]:
        """The groups of each piece as text, each group ended by a semicolon."""
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        side = np.concatenate([2 * a_group, 2 * b_group + 1])[order]
        ends = np.where(np.diff(side, append=-1) == 0, ",", np.where(side % 2 == 0, "|", ";")).tolist()
        words = [f"{i}{end}" for i, end in zip(np.concatenate([a, b])[order].tolist(), ends, strict=True)]
        # A piece ends after its last group's last token.
        tokens = np.bincount(side >> 1, minlength=len(piece))
        stops = np.concatenate([[0], np.cumsum(np.bincount(piece, tokens, n_pieces))]).astype(np.int64).tolist()
        return ["".join(words[i:j]) for i, j in zip(stops, stops[1:])]

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Piece numbers of all texts in order, and each text's first one (one more than texts)."""
        pieces, first = [], [0]
        for text in texts:
            if text:
                pieces += [" " + text] if WIDE_SPACE.search(text) or text[0] == " " else map(" ".__add__, text.split(" "))
            first.append(len(pieces))
        number = np.fromiter(map(self.known.get, pieces, repeat(-1)), np.int64, len(pieces))
        unknown = np.flatnonzero(number < 0)
        if len(unknown):
            new = [pieces[k] for k in unknown.tolist()]
            self._learn(list(dict.fromkeys(new)))
            number[unknown] = np.fromiter(map(self.known.__getitem__, new), np.int64, len(new))
        return number, np.array(first)


@lru_cache(maxsize=1)
def aligner(a_file: str, b_file: str) -> Aligner:
    """The aligner of a Python worker, kept between its tasks."""
    return Aligner(a_file, b_file)


_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_LAYOUT = ("pieces", "piece_links", "links", "pair_docs")
_ALIGNED = pa.schema([("chunk", pa.int64()), ("doc_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS),
                      ("groups", pa.string()), *((c, pa.list_(pa.int32())) for c in _LAYOUT), ("pairs", pa.list_(pa.int64()))])
_ALIGNED_SQL = ", ".join(["chunk bigint, doc_id bigint", *(f"{c} bigint" for c in _COUNTS), "groups string",
                          *(f"{c} array<int>" for c in _LAYOUT), "pairs array<bigint>"])


class _Chunk:
    """What is known of one chunk: its distinct pieces, and how many of its documents link each id pair."""

    def __init__(self, number: int):
        self.number, self.chars, self.pieces = number, 0, []
        # By the worker's numbers: each piece's number in the chunk, and each pair's documents.
        self.place, self.pair_docs = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def add(self, found: Aligner, texts: list[str | None], ids: pa.Array) -> pa.RecordBatch:
        """Rows of the documents."""
        n = len(texts)
        piece, first = found.align(texts)
        doc = np.repeat(np.arange(n), np.diff(first))
        counts = [np.bincount(doc, found.counts[piece, k], n).astype(np.int64) for k in range(5)]
        fine = counts.pop() == 0
        piece, doc = piece[fine[doc]], doc[fine[doc]]
        n_links, n_pairs = found.counts[piece, 3], len(found.pairs)
        linked = np.unique(np.repeat(doc, n_links) * n_pairs + take_runs(found.links, found.first_link[piece], n_links))
        self.pair_docs = np.pad(self.pair_docs, (0, n_pairs - len(self.pair_docs)))
        self.pair_docs += np.bincount(linked % max(n_pairs, 1), minlength=n_pairs)
        self.place = np.pad(self.place, (0, len(found.groups) - len(self.place)), constant_values=-1)
        new = np.unique(piece[self.place[piece] < 0])
        self.place[new] = sum(map(len, self.pieces)) + np.arange(len(new))
        self.pieces.append(new)
        self.chars += sum(len(t or "") for t in texts)
        stops = np.searchsorted(doc, np.arange(n + 1))
        spelt, ends = list(map(found.groups.__getitem__, piece.tolist())), stops.tolist()
        groups = pa.array(["".join(spelt[i:j])[:-1] for i, j in zip(ends, ends[1:])], pa.string())
        pieces = pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(self.place[piece]))
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(n, self.number)), ids, *(pa.array(c * fine) for c in counts), groups, pieces,
            *(pa.nulls(n, f.type) for f in list(_ALIGNED)[-4:])], schema=_ALIGNED)

    def close(self, found: Aligner) -> pa.RecordBatch:
        """The chunk's own row: its pieces' links as places in its list of id pairs."""
        pieces, linked = np.concatenate(self.pieces), self.pair_docs > 0
        n_links = found.counts[pieces, 3]
        place = np.cumsum(linked) - 1
        return pa.RecordBatch.from_pylist([{
            "chunk": self.number, "piece_links": n_links, "pair_docs": self.pair_docs[linked],
            "links": place[take_runs(found.links, found.first_link[pieces], n_links)],
            "pairs": found.pairs[:len(linked)][linked]}], _ALIGNED)


def align(docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align every whole text, with a space before it, under both tokenizers.

    Per document: doc_id, n_a, n_b, n_groups, n_links (pairs of an A and a B token that share bytes) and ``groups``, the
    ids of each group in order as ``a1,a2|b1;a3|b2,b3``.  A null or empty text, or one that a tokenizer doesn't give back
    byte by byte, has no tokens.  Rows are taken one by one, so repeated and null ids keep their rows.

    The other columns, and one more row per chunk of texts, are for ``with_link_counts``; ``documents_of`` leaves them out.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = aligner(a_file, b_file)
        chunk = _Chunk(TaskContext.get().partitionId() << 32)
        for batch in batches:
            ids, texts, first, size = batch.column("doc_id"), [], 0, 0
            for k, text in enumerate(batch.column("text")):
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= STEP_CHARS or k + 1 == batch.num_rows:
                    yield chunk.add(found, texts, ids.slice(first, len(texts)))
                    texts, first, size = [], k + 1, 0
                # What is forgotten is still numbered in the chunk, so a chunk ends first.
                full = len(found.groups) > MEMORY_PIECES or found.chars > MEMORY_CHARS
                if not texts and (full or chunk.chars >= CHUNK_CHARS):
                    yield chunk.close(found)
                    chunk = _Chunk(chunk.number + 1)
                    if full:
                        found.forget()
        if chunk.pieces:
            yield chunk.close(found)
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        rows, _ALIGNED_SQL)


def documents_of(aligned: DataFrame) -> DataFrame:
    """Only the documents of ``align``'s result, and only their own columns."""
    return aligned.where("pieces is not null").drop("chunk", "pairs", *_LAYOUT)


def _score(aligned: pa.Table, counts: pa.Table) -> pa.Table:
    """A chunk's documents with the counts of their links."""
    is_doc = aligned["pieces"].is_valid()
    layout, docs = aligned.filter(pc.invert(is_doc)), aligned.filter(is_doc)
    order = np.argsort(counts["place"].to_numpy())
    links, per_piece = (layout[c].combine_chunks().flatten().to_numpy() for c in ("links", "piece_links"))
    pieces = docs["pieces"].combine_chunks()
    first = np.concatenate([[0], np.cumsum(pieces.value_lengths().to_numpy())])
    for name, column in (("n_best", "best"), ("count_sum", "docs")):
        value = counts[column].to_numpy()[order].astype(np.int64)
        # Sums over the links of each piece, then over the pieces of each document.
        value = np.diff(np.concatenate([[0], np.cumsum(value[links])])[np.concatenate([[0], np.cumsum(per_piece)])])
        value = np.diff(np.concatenate([[0], np.cumsum(value[pieces.flatten().to_numpy()])])[first])
        docs = docs.append_column(name, pa.array(value))
    return docs.drop_columns(["chunk", *_LAYOUT])


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """``documents_of`` the result of ``align``, with how common each document's links are in the corpus.

    A pair's count is the number of documents that link it.  ``count_sum`` adds up the counts of all links of a document;
    ``n_best`` is how many of them have the highest count of their A id, ties included.  ``aligned`` is saved first, so
    columns that aren't needed later are best dropped or replaced before; added ones are kept.
    """
    rows = saved(aligned, "aligned-tokens")
    pairs = (rows.where("pairs is not null")
             .select(F.col("chunk").alias("of_chunk"), F.posexplode(F.arrays_zip("pairs", "pair_docs")).alias("place", "held"))
             .select("of_chunk", "place", F.col("held.pairs").alias("pair"), F.col("held.pair_docs").alias("docs")))
    total = pairs.groupBy("pair").agg(F.sum("docs").alias("docs")).withColumn("a", F.shiftright("pair", 32))
    # An A id has at most as many rows here as there are B ids.
    highest = total.groupBy("a").agg(F.max("docs").alias("highest"))
    total = total.join(highest, "a").select("pair", "docs", (F.col("docs") == F.col("highest")).cast("int").alias("best"))
    counts = pairs.select("of_chunk", "place", "pair").join(total, "pair").drop("pair")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in documents_of(rows).schema)
    return rows.drop("pairs").groupBy("chunk").cogroup(counts.groupBy("of_chunk")).applyInArrow(
        _score, f"{columns}, n_best bigint, count_sum bigint")
