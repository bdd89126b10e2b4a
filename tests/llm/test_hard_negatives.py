"""Hard negatives against a plain search, on small vectors with many ties."""

import numpy as np

from flightbook.llm import hard_negatives

COLUMNS = "vec_id long, label int, embedding array<double>, score string"


def test_hard_negatives_equal_a_plain_search(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((6, 12))
    vectors = centres[rng.integers(0, 6, 700)] + 0.4 * rng.standard_normal((700, 12))
    vectors[50:90] = vectors[0]  # equal vectors of several labels
    vectors[90:95] = 0
    labels = np.where(rng.random(700) < 0.5, 0, rng.integers(1, 6, 700))
    ints = np.floor(vectors * 256).astype(int)
    want = set()
    for a in range(0, 700, 10):
        score = ints @ ints[a]
        order = [i for i in np.lexsort((np.arange(700), -score)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            want |= {(a, int(p), k + 1, int(i), int(score[p]), int(score[i])) for k, i in enumerate(near[:5])}
    rows = [(i, int(n), v.tolist(), "x") for i, (n, v) in enumerate(zip(labels, vectors, strict=True))]
    rows.append(rows[3])
    # Each of these would be the nearest row of all, but takes no part.
    big = (centres[0] * 9).tolist()
    rows += [(9001, None, big, ""), (9002, 1, None, ""), (9003, 1, [float("nan"), *big[1:]], ""),
             (9004, 1, [None, *big[1:]], ""), (9005, 1, [], ""), (9006, 1, big[:5], ""), (None, 1, big, "")]
    docs = spark.createDataFrame(rows, COLUMNS)
    found = hard_negatives.mine_hard_negatives(docs, "vec_id % 10 = 0 and vec_id < 9000", block_rows=200, chunk_anchors=30)
    assert {tuple(r) for r in found.collect()} == want
    assert hard_negatives.mine_hard_negatives(docs.limit(0), "true").count() == 0
    assert hard_negatives.mine_hard_negatives(docs, "false").count() == 0


def test_intervals_hold_the_exact_scores():
    rng = np.random.default_rng(5)
    for dims in (1, 3, 64, 100):
        vectors = np.floor(rng.standard_normal((300, dims)) * rng.choice([1, 256, 1e6], (300, 1))).astype(int)
        low, high = hard_negatives.score_intervals(*hard_negatives.encode_vectors(vectors), vectors[:40])
        scores = vectors[:40] @ vectors.T
        assert (low <= scores).all() and (scores <= high).all()
