"""Exact duplicates against plain grouping, and the filters that screen for them."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from dimforge.llm.exact_duplicates import exact_duplicates, known_texts, take_snapshot
from dimforge.llm.fuse_filter import build, may_hold

SCHEMA = "doc_id long, text string, keep_id string, digest int"


@pytest.mark.parametrize("n", [0, 1, 2, 3, 50, 5000, 200000])
def test_a_filter_finds_every_key_and_few_others(n):
    keys = np.random.default_rng(n).integers(0, 2**64, n + 20000, dtype=np.uint64)
    found = build(np.concatenate([keys[:n], keys[:n // 2]]))
    assert may_hold(found, keys[:n]).all()
    assert may_hold(found, keys[n:]).mean() < 0.01
    assert n < 5000 or len(found) < 1.4 * n


def test_groups_over_three_deliveries_equal_plain_grouping(spark):
    texts = ["one text", "One text", "one text ", "", None, "x" * 200_000, "é", "é", "\x00", "only here"]
    rows = [(i, texts[i * i % 9], None, 1) for i in range(90)] + [(200, "only here", "a", 1), (3, texts[0], None, 1), (None, "é", None, 1), (None, "nobody's", None, 1), (None, "nobody's", None, 2)]
    deliveries = [spark.createDataFrame(rows[i::3] + rows[:1], SCHEMA) for i in range(3)]
    everything = [r for i in range(3) for r in rows[i::3] + rows[:1]]
    groups = defaultdict(list)
    for i, text, *_ in everything:
        groups[text or ""].append(i)
    want = []
    for i, text, *_ in everything:
        ids = groups[text or ""]
        keep = max((x for x in ids if x is not None), default=None)
        want.append((i, keep, len(ids), i == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    got = [tuple(r) for r in exact_duplicates([deliveries[0], deliveries[0].where("false"), *deliveries[1:]]).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert exact_duplicates([deliveries[0].where("false")]).count() == 0


def test_equal_digests_of_different_texts_are_not_matched(spark):
    # Digests made up for the test: the texts differ where the digests don't.
    schema = "id long, text string, digest binary"
    old = take_snapshot(spark.createDataFrame([(1, "a", b"1"), (2, "b", b"2")], schema))
    new = take_snapshot(spark.createDataFrame([(3, "a", b"1"), (4, "c", b"2"), (5, "d", b"3")], schema))
    known = known_texts(new, old)
    assert [(bytes(r.digest), r.keep_id, r.group_size) for r in known.collect()] == [(b"1", 3, 1)]
