"""Byte-level BPE by a merge tree, and the alignment of two tokenizers, against plain versions."""

import os
import random
import re
import sys
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from flightbook.llm import pair_tree_bpe, token_alignment, word_tokens

ODD = [None, "", " ", "a", " a", "a ", "a  b", "\n\n x\t y", " \n \n", "don't<|endoftext|> </s> 12é", "▁x y", "日本語 😀",
       "\x1c a\x85b", "word " * 3000, "ab" * 3000]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts_with_noise(seed, n):
    """Made-up texts of few characters, so that merges, white space and special strings meet in many ways."""
    rng = random.Random(seed)
    return ["".join(rng.choice("abe \n\t'.1é<|>") for _ in range(rng.randint(1, 150))) for _ in range(n)]


def frame(spark, texts):
    # The extra columns have names that the operators use themselves.
    rows = [(i, t, "x", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, chunk int")


def test_merge_tree_ids_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    library, texts = Tokenizer.from_file(path), ODD + texts_with_noise(1, 500) + ["again", "again"]
    rows = pair_tree_bpe.decode(pair_tree_bpe.encode(frame(spark, texts), path), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert list(row.ids) == library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.text == library.decode(row.ids, skip_special_tokens=False) == (texts[row.doc_id] or "")


def test_merge_tree_on_odd_tables(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    assert pair_tree_bpe.encode(frame(spark, []), path).count() == 0
    docs = spark.createDataFrame([(None, "a"), (7, "a"), (7, "a")], "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in pair_tree_bpe.encode(docs, path).collect()) == ["7", "7", "None"]
    # Ids that stand for half a character, or for nothing.
    ids = spark.createDataFrame([(1, [20543, 999999, 64]), (2, None)], "doc_id long, ids array<int>")
    texts = {r.doc_id: r.text for r in pair_tree_bpe.decode(ids, path).collect()}
    assert texts[1].endswith("a") and texts[2] == ""


@pytest.mark.parametrize("size", [1, 2, 63, 64, 65, 200])
def test_words_merged_together_and_alone_agree(size):
    encoder = pair_tree_bpe.PairTreeBpe(tokenizer_file("byte_bpe_50k.json"))
    rng = random.Random(size)
    words = ["".join(rng.choice("ether ing") for _ in range(size)) for _ in range(20)]
    ids, start, length = encoder._merge(words)
    for word, a, n in zip(words, start, length, strict=True):
        assert ids[a:a + n].tolist() == encoder._merge_alone(word.encode())


def plain_alignment(texts, a_file, b_file):
    """Per text: both token counts, groups, links and the groups as text; and each id pair's documents."""
    import sentencepiece
    from tokenizers import Tokenizer

    a_tokens, b_tokens = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
    a_tokens.encode_special_tokens = True
    byte_of = {c: b for b, c in enumerate(pair_tree_bpe.byte_characters())}
    piece = lambda p: bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()

    def spans(ids, token):
        end, out = 0, []
        for i in ids:
            out.append((i, end, end + len(token(i))))
            end = out[-1][2]
        return out, b"".join(map(token, ids))

    found, documents = [], Counter()
    for text in texts:
        a, a_bytes = spans(a_tokens.encode(" " + (text or ""), add_special_tokens=False).ids,
                           lambda i: bytes(byte_of[c] for c in a_tokens.id_to_token(i)))
        b, b_bytes = spans(b_tokens.encode(text or ""), lambda i: piece(b_tokens.id_to_piece(i)))
        if not text or not a_bytes == b_bytes == (" " + text).encode():
            a, b = [], []
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ["|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b))
                  for low, high in zip([0, *cuts], cuts)]
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        documents.update(set(links))
        found.append((len(a), len(b), len(groups), links, ";".join(groups)))
    return found, documents


def test_alignment_equals_a_plain_version(spark):
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    texts = ODD[:-2] + texts_with_noise(2, 200) + ["the other text", "the other text", "other words in the text"]
    aligned = token_alignment.align(frame(spark, texts).repartition(3), *files)
    assert token_alignment.documents_of(aligned).columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"]
    rows = {r.doc_id: r for r in token_alignment.with_link_counts(aligned).collect()}
    found, documents = plain_alignment(texts, *files)
    for i, (n_a, n_b, n_groups, links, groups) in enumerate(found):
        best = sum(documents[a, b] == max(n for (x, _), n in documents.items() if x == a) for a, b in links)
        assert tuple(rows[i]) == (i, n_a, n_b, n_groups, len(links), groups, best, sum(documents[x] for x in links))
    assert len(rows) == len(texts)


def test_alignment_of_no_documents(spark):
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    assert token_alignment.with_link_counts(token_alignment.align(frame(spark, []), *files)).count() == 0
    docs = spark.createDataFrame([(None, "a b"), (None, None)], "doc_id long, text string")
    rows = token_alignment.with_link_counts(token_alignment.align(docs, *files)).collect()
    assert sorted((r.n_links, r.n_best, r.count_sum) for r in rows) == [(0, 0, 0), (2, 2, 2)]


def test_word_ids_equal_the_library_around_marks():
    from tokenizers import Tokenizer

    path, rng = tokenizer_file("word_bpe_49k.json"), random.Random(3)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    # Made-up texts: marks, apostrophes, digits and combining characters between letters.
    texts = ODD + ["".join(rng.choice("abstveSTRIK''.,;:!?()\"-_é1\u0307\u0338İ \n") for _ in range(rng.randint(1, 80)))
                   for _ in range(3000)]
    (i, j, ids, first), = word_tokens.WordTokenizer(path).encode(pa.array(texts))
    assert (i, j) == (0, len(texts))
    for text, a, b in zip(texts, first[:-1], first[1:], strict=True):
        assert ids[a:b].tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_forgotten_words_are_encoded_again():
    calls = []

    def encode(words):
        calls.append(words)
        return np.array([b for w in words for b in w]), np.array([len(w) for w in words])

    memory = word_tokens.WordMemory(encode, most=3)
    for words in ([b"a", b"bc", b"a"], [b"bc", b"d"], [b"e", b"", b"a"], [b"a", b"b", b"c", b"d", b"e"], []):
        ids, first = memory.look_up(np.frombuffer(b"".join(words), np.uint8), np.cumsum([0, *map(len, words)]))
        assert [bytes(ids[a:b].tolist()) for a, b in zip(first[:-1], first[1:], strict=True)] == words
    assert list(map(sorted, calls)) == [[b"a", b"bc"], [b"d"], [b"", b"a", b"e"], [b"a", b"b", b"c", b"d", b"e"]]


def test_encoding_takes_little_more_memory_than_the_text():
    tokenizer, rng = word_tokens.WordTokenizer(tokenizer_file("word_bpe_49k.json")), random.Random(4)
    words = ["".join(rng.choices("etaoin", k=7)) for _ in range(20_000)]
    texts = pa.array([" ".join(rng.choices(words, k=250)) for _ in range(1000)])
    tracemalloc.start()
    try:
        assert sum(len(ids) for _, _, ids, _ in tokenizer.encode(texts)) > 250_000
        assert tracemalloc.get_traced_memory()[1] < 30 * texts.nbytes
    finally:
        tracemalloc.stop()


def test_merge_tree_cuts_like_the_library_around_special_strings():
    from tokenizers import Tokenizer

    path, rng = tokenizer_file("byte_bpe_50k.json"), random.Random(5)
    library, encoder = Tokenizer.from_file(path), pair_tree_bpe.PairTreeBpe(path)
    parts = ["<|endoftext|>", "<|end", "oftext|>", " ", "  ", "\n", "\xa0", "\x1c", "\u3000", "a", "The", "é", "'s", "'", ".",
             ")", "-", "7"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(5000))]
    (i, j, ids, first), = encoder.encode(pa.array(texts))
    assert (i, j) == (0, len(texts))
    for text, a, b in zip(texts, first[:-1], first[1:], strict=True):
        assert ids[a:b].tolist() == library.encode(text or "", add_special_tokens=False).ids
    assert encoder.decode(pa.ListArray.from_arrays(first.astype(np.int32), ids)).to_pylist() == [t or "" for t in texts]


def test_known_words_and_ids_take_no_python_calls_of_their_own():
    encoder, calls = pair_tree_bpe.PairTreeBpe(tokenizer_file("byte_bpe_50k.json")), []
    texts = pa.array(["These are the words of a text, again and again. " * 200] * 20)
    sys.setprofile(lambda frame, event, arg: calls.append(event))
    try:
        (_, _, ids, first), = encoder.encode(texts)
        decoded = encoder.decode(pa.ListArray.from_arrays(first.astype(np.int32), ids))
    finally:
        sys.setprofile(None)
    assert decoded.equals(texts)
    assert len(calls) < len(ids) / 5
