"""Operators over a whole corpus: copies, neighbours, token ids and packing."""

import itertools
import os

import numpy as np
import pytest

from flightbook.llm import byte_bpe, length_buckets, near_copies, simple8b, token_files, vector_forest

# Thue-Morse words of two letters and their complements: many polynomial hashes can't tell them apart.
ALIKE = ["".join("xy"[(k.bit_count() + side) % 2] for k in range(4096)) for side in (0, 1)]
ODD = [None, "", " \n ", "a", "a b", "two  spaces\n\nand  more ", "don't <|endoftext|> 12 é", "word " * 2000, *ALIKE]


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_near_copy_groups_equal_all_pairs(spark, width, percent):
    rng = np.random.default_rng(width)
    texts = list(ODD) + ["a b", "A b"]
    for _ in range(6):
        base = rng.integers(0, 3000, rng.integers(20, 400)).tolist()
        for _ in range(12):
            copy = list(base)
            for at in rng.integers(0, len(copy), rng.integers(0, max(2, len(copy) // 40))):
                copy[at] = int(rng.integers(0, 3000))
            texts.append(" ".join(f"w{x}" for x in copy))
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    rows = near_copies.near_copy_groups(frame(spark, texts), width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_an_id_with_several_texts_joins_the_groups_of_all(spark):
    one, two = ([f"{c}{i}" for i in range(100)] for c in "xy")
    texts = [(1, one), (1, two), (2, [*one, "more"]), (3, [*two, "more"]), (4, ["other"])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id long, text string")
    rows = near_copies.near_copy_groups(docs, width=3, percent=90).collect()
    assert sorted((r.doc_id, r.component_id) for r in rows) == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 4)]


def test_forest_finds_neighbours_and_leaves_out_odd_vectors(spark):
    x = np.random.default_rng(0).standard_normal((3000, 16))
    x[1] = x[0]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] + [1.0] * 15), (9005, [1.0])]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    found = vector_forest.nearest_vectors(df, df.where("vec_id % 50 = 0"), block_rows=1000).collect()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    hits = 0
    for q in range(0, 3000, 50):
        score = unit @ unit[q]
        score[q] = -2
        hits += len(set(np.argsort(-score)[:5].tolist()) & {r.vec_id for r in found if r.query_id == q})
    assert len(found) == 300 and hits >= 0.9 * 300
    assert next(r.vec_id for r in found if r.query_id == 0 and r.rank == 1) == 1


def test_simple8b_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 700):
        values = rng.integers(0, 2**63, n, dtype=np.uint64) >> rng.integers(0, 64, n).astype(np.uint64)
        values = np.append(values, np.array([2**64 - 1, 15 << 60], np.uint64))
        words, starts = simple8b.pack(values, np.array([0, n // 2, n // 2, len(values)]))
        assert (simple8b.unpack(words) == values).all()
        assert (simple8b.unpack(words[starts[1]:]) == values[n // 2:]).all()


def test_token_files_hold_what_the_tokenizer_says(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(frame(spark, ODD), f"{tmp_path}/ids", path, 2)
    rows = sorted(token_files.read_token_files(spark, f"{tmp_path}/ids").collect())
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    start = 0
    for row, text in zip(rows, ODD, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_byte_bpe_equals_the_library_and_decodes(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode(frame(spark, ODD), path)
    for row in byte_bpe.decode(encoded, path).collect():
        assert list(row.ids) == byte_bpe._encoder(path).encode_ordinary(ODD[row.doc_id] or "")
        assert row.data.decode() == (ODD[row.doc_id] or "")


def test_bucket_boundaries_are_optimal():
    rng = np.random.default_rng(4)
    lengths = rng.integers(1, 129, 60)
    histogram = {}
    for n in lengths.tolist():
        level = -(-n // 16) * 16
        count, total = histogram.get(level, (0, 0))
        histogram[level] = (count + 1, total + n)
    padding = lambda bounds: sum(min((b for b in bounds if b >= n), default=10**6) - n for n in lengths.tolist())
    best = min(padding(c) for c in itertools.combinations(range(16, 129, 16), 3))
    assert padding(length_buckets.bucket_boundaries(histogram, 3, 16)) == best


def test_packing_keeps_every_token(spark):
    lengths = [(1, 0), (2, None), (3, 5000), (4, 4096), *((i, i) for i in range(5, 300))]
    rows = length_buckets.pack_by_length(spark.createDataFrame(lengths, "doc_id long, n_tokens long")).collect()
    held = {}
    for r in rows:
        assert r.length <= r.bucket
        held[r.doc_id] = held.get(r.doc_id, 0) + r.length
    assert held == {d: n or 0 for d, n in lengths}
    batches = {}
    for r in rows:
        batches[r.bucket, r.batch] = batches.get((r.bucket, r.batch), 0) + 1
    assert all(n * bucket <= length_buckets.BATCH_TOKENS for (bucket, _), n in batches.items())
    empty = spark.createDataFrame([], "doc_id long, n_tokens long")
    assert length_buckets.pack_by_length(empty).count() == 0


def test_packed_batches_hold_every_text_s_token_ids(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # Two rows share the id 3 and two have none.
    docs = [*enumerate(ODD), (3, "another text"), (None, "no id"), (None, "no id either")]
    rows = length_buckets.pack_documents(spark.createDataFrame(docs, "doc_id long, text string"), path,
                                         max_length=512).collect()
    assert all(len(r.ids) == r.length <= 512 for r in rows)
    want = []
    for doc_id, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want += [(str(doc_id), k, ids[k:k + 512]) for k in range(0, max(len(ids), 1), 512)]
    assert sorted((str(r.doc_id), r.start, list(r.ids)) for r in rows) == sorted(want)
