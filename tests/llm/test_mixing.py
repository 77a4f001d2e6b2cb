"""Mixes against rates solved one source at a time."""

import math
import random

import pytest

from dimforge.llm.mixing import mix_documents, repeat_documents

RANDOM = random.Random(4)
COLUMNS = "doc_id long, text string, source string, copies string"


def solved(sizes, target):
    """The multiplier at which rates exp(multiplier * size), at most 2, add up to the target, by halving."""
    low, high = -50.0, math.log(2)
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if sum(s * min(2.0, math.exp(middle * s)) for s in sizes) < target else (low, middle)
    return middle


def test_documents_follow_their_tilted_rates(spark):
    # Source a holds two thirds of all words, so that it shrinks; b can only double, c takes part of what is left over.
    sizes = {"a": [RANDOM.randrange(1, 90) for _ in range(1200)], "b": [RANDOM.randrange(1, 90) for _ in range(200)], "c": [RANDOM.randrange(1, 300) for _ in range(300)]}
    weights, total = {"a": 1, "b": 5, "c": 2}, {s: sum(x) for s, x in sizes.items()}
    rows = [(i, " w" * n, s, "other") for i, (s, n) in enumerate((s, n) for s, x in sizes.items() for n in x)]
    got = mix_documents(spark.createDataFrame(rows, COLUMNS), weights=(1, 5, 2), total_share=1.0).collect()
    wanted, open_sources, words = {}, dict(weights), float(sum(total.values()))
    while over := [s for s, w in open_sources.items() if words * w / sum(open_sources.values()) > 2 * total[s]]:
        for s in over:
            wanted[s] = 2.0 * total[s]
            words -= wanted[s]
            del open_sources[s]
    wanted |= {s: words * w / sum(open_sources.values()) for s, w in open_sources.items()}
    source = {i: s for i, _, s, _ in rows}
    for name in sizes:
        mine = [r for r in got if source[r.doc_id] == name]
        at = solved(sizes[name], wanted[name])
        assert {round(r.target, 3) for r in mine} == {round(wanted[name], 3)}
        assert sum(r.taken for r in mine) == pytest.approx(wanted[name], abs=90)
        for r in mine:
            rate = min(2.0, math.exp(at * r.size))
            assert math.floor(rate + 1e-4) <= r.copies + 1e-9 <= math.ceil(rate - 1e-4) + 1e-3


def test_odd_rows(spark):
    rows = [(1, None, None, "x"), (2, "", None, None), (None, "a b c", "s", None), (None, "a b c", "s", None), (3, "w " * 50000, "s", None), (4, "  ", "empty", None)]
    df = spark.createDataFrame(rows, COLUMNS)
    got = {(r.doc_id, r.size, r.taken <= 2 * r.size) for r in mix_documents(df).collect()}
    assert got == {(1, 0, True), (2, 0, True), (None, 3, True), (3, 50000, True), (4, 0, True)}
    assert repeat_documents(df).columns == df.columns
    assert mix_documents(df.where("false")).count() == 0 and repeat_documents(df.where("false")).count() == 0
