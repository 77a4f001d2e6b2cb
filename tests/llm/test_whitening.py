"""Whitening against a floating-point decomposition, and its exact parts against known polynomials."""

from collections import defaultdict

import numpy as np
import pytest

from dimforge.llm.whitening import ROOT_BITS, characteristic_polynomial, largest_roots, whiten

SCHEMA = "vec_id long, embedding array<float>, component string, u int"


def test_characteristic_polynomial_and_repeated_roots(spark):
    # Its roots are 18 twice, 10 and 0.
    turn = np.array([[1, 1, 0, 0], [-1, 1, 0, 0], [0, 0, 1, 1], [0, 0, -1, 1]], object)
    matrix = turn.T @ np.diag([9, 9, 5, 0]).astype(object) @ turn
    got = characteristic_polynomial(spark.range(1), matrix)
    assert got == [0, -3240, 684, -46, 1]
    assert [r / 2**ROOT_BITS for r in largest_roots(got, 9)] == pytest.approx([18, 18, 10])
    assert largest_roots([0, 0, 1], 3) == []


def test_whitened_vectors_match_a_decomposition_and_odd_vectors_give_no_rows(spark):
    rng = np.random.default_rng(1)
    mixed = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3
    rows = [(i, v.astype(np.float32).tolist(), "x", 1) for i, v in enumerate(mixed)]
    rows += [(1000 + i, rows[0][1], None, None) for i in range(40)] + [rows[1]]
    odd = [(2000, None, "x", 1), (2001, [], "x", 1), (2002, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x", 1), (2003, [float("nan")] * 6, "x", 1), (2004, [float("-inf")] * 6, "x", 1), (2005, [1.0], "x", 1)]
    got = whiten(spark.createDataFrame(rows + odd + [(None, rows[2][1], "x", 1)], SCHEMA), components=4).collect()
    x = np.floor(64 * np.array([r[1] for r in rows[:300]], float)).astype(int)
    x = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    by_row = defaultdict(list)
    for r in got:
        by_row[r.vec_id].append(r)
    assert len(got) == 4 * (len(rows) + 1) and set(by_row) == {r[0] for r in rows} | {None}
    signs = None
    for i, v, *_ in rows:
        u = np.floor(64 * np.array(v, float)).astype(int)
        parts = sorted(by_row[i], key=lambda r: r.component)[::len(by_row[i]) // 4]
        want = (u - x.mean(0)) @ vectors[:, :4] / np.sqrt(values[:4])
        mine = np.array([r.whitened for r in parts])
        signs = np.sign(want * mine) if signs is None else signs
        assert np.allclose(mine * signs, want, atol=1e-9)
        assert {r.deviation for r in parts} == {int(((len(x) * u - x.sum(0)) ** 2).sum())} and parts[0].n == len(x)
    assert [r.explained for r in sorted(by_row[5], key=lambda r: r.component)] == pytest.approx(list(values[:4] / values.sum()))
    assert got[0].identity_error < 1e-9


def test_without_variance_there_are_no_components(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], "x", 1), (2, [1.0, 2.0], "x", 1)], SCHEMA)
    assert whiten(same).count() == 0 and whiten(same.where("false")).count() == 0
    flat = spark.createDataFrame([(1, [1.0, 2.0], "x", 1), (2, [3.0, 2.0], "x", 1), (3, [1e12, 2.0], "x", 1)], SCHEMA)
    assert {r.component for r in whiten(flat).collect()} == {1}
