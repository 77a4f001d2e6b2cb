"""Passages that are edited, or made of phrases that stand in many texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from dimforge.llm.blocks import unpack
from dimforge.llm.repeated_passages import chains, chains_on_diagonal, packed_seeds, repeated_passages

RANDOM = random.Random(9)


def prose(n):
    return [f"w{RANDOM.randrange(5000)}" for _ in range(n)]


@pytest.mark.parametrize("every", [5, 8, 10])
def test_edited_passages_are_found(spark, every):
    docs = []
    for i in range(0, 60, 2):
        passage = prose(64)
        edited = [f"new{i}x{j}" if j % every == every - 1 else w for j, w in enumerate(passage)]
        docs += [(i, " ".join(prose(30) + passage + prose(30))), (i + 1, " ".join(prose(20) + edited + prose(20)))]
    found = repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {min(r.doc_id, r.source_doc_id) for r in found} == set(range(0, 60, 2))


def test_a_passage_of_common_phrases_is_found(spark):
    passage = prose(50)
    phrases = [passage[i:i + 9] for i in range(0, 46, 4)]
    docs = [(i, " ".join(w for p in RANDOM.sample(phrases, len(phrases)) for w in [*p, *prose(9)])) for i in range(60)]
    docs += [(i, " ".join(prose(30) + passage + prose(30))) for i in (100, 101)]
    found = repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {frozenset((r.doc_id, r.source_doc_id)) for r in found} == {frozenset((100, 101))}


def test_every_long_common_run_is_found_again_in_all_texts_but_one(spark):
    shared = [prose(n) for n in (45, 60, 90)]
    texts = []
    for i in range(40):
        parts = [prose(RANDOM.randrange(5, 40)) for _ in range(3)]
        texts.append([w for p in parts for w in [*p, *(RANDOM.choice(shared) if RANDOM.random() < 0.4 else [])]])
    texts += [texts[0], [], ["one"] * 200]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = repeated_passages(df.repartition(5)).collect()
    runs = {}
    for i, text in enumerate(texts[:-1]):
        for at in range(len(text) - 44):
            runs.setdefault(tuple(text[at:at + 45]), {}).setdefault(i, at)
    common = [places for places in runs.values() if len(places) > 1]
    assert common
    for places in common:
        missed = [i for i, at in places.items() if not any(r.doc_id == i and r.first_word <= at and at + 45 <= r.end_word for r in found)]
        assert len(missed) <= 1
    holders = {i for places in common for i in places}
    assert {r.doc_id for r in found} <= holders


def test_repeated_rows_are_one_document(spark):
    text = " ".join(prose(100))
    rows = [(1, text), (1, text), (None, None), (2, "")]
    assert repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).count() == 0
    found = repeated_passages(spark.createDataFrame([*rows, (3, text)], "doc_id long, text string").repartition(3)).collect()
    assert {frozenset((r.doc_id, r.source_doc_id)) for r in found} == {frozenset((1, 3))} and len(found) == 1


def test_matches_on_one_diagonal_chain_as_the_tree_chains_them():
    for _ in range(500):
        x = np.array(sorted(RANDOM.sample(range(RANDOM.choice([60, 300, 3000])), RANDOM.randrange(1, 40))))
        # A cost that no sum of gaps turns into a whole number, so that there are no ties.
        by_tree = sorted(map(tuple, chains(x.tolist(), (x + 7).tolist(), 0.0203)))
        assert by_tree == sorted(tuple(range(*c)) for c in chains_on_diagonal(x, 0.0203))


def test_seeds_travel_in_few_bytes():
    rows = pa.record_batch({"text": [" ".join(prose(1000)) for _ in range(50)]})
    seeds = next(packed_seeds(rows, 0, 1))["seeds"]
    count = len(unpack(seeds, np.uint64))
    assert count > 20_000 and len(seeds) < 3.5 * count
