"""Vector searches against all products."""

import numpy as np

from dimforge.llm.vector_search import top_matches, tree_search

SCHEMA = "vec_id long, embedding array<float>, score string"


def all_products(rows, every, k, change=lambda x: x):
    own = [(i, change(np.array(v, float))) for i, v, _ in rows]
    out = []
    for a, (i, v) in enumerate(own):
        if i % every == 0:
            ranked = sorted((-float(v @ w), j) for b, (j, w) in enumerate(own) if b != a)[:k]
            out += [(i, r + 1, j, -s) for r, (s, j) in enumerate(ranked)]
    return sorted(out)


def test_searches_match_all_products_and_skip_odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=16).astype(np.float32).tolist(), "x") for i in range(700)]
    rows += [(700 + i, rows[i][1], "x") for i in range(30)]
    odd = [(2000, None, None), (2010, [], None), (2020, [1.0, None], None), (2030, [float("nan")] * 16, None), (2040, [float("inf")] * 16, None), (None, rows[0][1], None)]
    df = spark.createDataFrame(rows + odd, SCHEMA)
    exact = sorted(map(tuple, top_matches(df, every=10, k=7, scale=64).collect()))
    assert exact == all_products(rows, 10, 7, lambda v: np.floor(64 * v))
    want = {(q, i) for q, _, i, _ in all_products(rows, 10, 7)}
    for factor, least in ((1.0, 1.0), (2.0, 0.9)):
        found = {(r.query_id, r.vec_id) for r in top_matches(df, every=10, k=7, best=tree_search(factor), skip_zero=True).collect()}
        assert len(found & want) >= least * len(want)
    assert top_matches(df.where("false"), every=10, k=7).count() == 0
