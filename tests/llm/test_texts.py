"""Corpus operators on small invented texts, against plain Python versions of the same work."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from dimforge.llm import byte_pairs, language_model, toxicity
from dimforge.llm.lengths import totals_by_limit
from dimforge.llm.main_text import extract, main_text
from dimforge.llm.mixing import mix_documents, repeat_documents
from dimforge.llm.near_duplicates import near_duplicates
from dimforge.llm.repeated_passages import align, chains, parts, repeated_passages, without_passages

SCHEMA = "doc_id long, text string, source string, score string, n long"
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefghijklmnop", k=RANDOM.randint(2, 9))) for _ in range(900)]


def prose(n):
    return " ".join(RANDOM.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def rows():
    """Odd rows among plain ones: nulls, empty and blank texts, repeated rows and ids, a very long text, copies."""
    base, passage = prose(120), prose(70)
    near = base.split()
    near[60] = "changed"
    texts = [base, base.upper(), " ".join(near), f"{prose(40)} {passage} {prose(30)}", f"{prose(25)} {passage}", "", None, " \t\n ", "It's 3 o'clock　éß\U0001f600 !!", prose(30000), "two words"]
    out = [(i, t, "ab"[i % 2], "own", i) for i, t in enumerate(texts)]
    return [*out, out[0], (3, prose(60), None, None, None), (None, prose(50), "a", "x", 1), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoding_equals_the_library_and_decodes_to_the_text(documents, nothing, rows):
    model = tiktoken.Encoding("t", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(), special_tokens={})
    got = byte_pairs.decode(byte_pairs.encode(documents)).collect()
    want = [(str(i), model.encode_ordinary(t or ""), (t or "").encode()) for i, t, *_ in rows]
    assert sorted((str(r.doc_id), np.frombuffer(r.token_ids, "<u4").tolist(), bytes(r.decoded)) for r in got) == sorted(want)
    assert byte_pairs.encode(nothing).count() == 0


def test_base_scores_follow_counts(documents, nothing, rows):
    training = [t for i, t, *_ in rows if i is not None and i % 2 == 0]
    counts = Counter(w for t in training for w in [*(t or "").lower().encode().split(), None])
    n, v = sum(counts.values()), len(counts)
    got = language_model.score(documents, F.col("doc_id") % 2 == 0).collect()
    want = sorted(round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in [*(t or "").lower().encode().split(), None]), 4) for _, t, *_ in rows)
    assert sorted(round(r.base_score, 4) for r in got) == pytest.approx(want, abs=1e-3)
    assert {r.train_tokens for r in got} == {n}
    assert language_model.score(nothing, F.lit(True)).count() == 0


def test_probabilities_of_all_short_texts_add_up_to_nearly_one(spark):
    learn = [("a b a c", True), ("a b", True), ("c", True), ("", True)]
    # Known words and one unknown one; what is missing from one are texts of seven words or more.
    ask = [(" ".join(t), False) for n in range(7) for t in itertools.product(["a", "b", "c", "zzz"], repeat=n)]
    df = spark.createDataFrame([(i, *x) for i, x in enumerate(learn + ask)], "doc_id long, text string, learn boolean")
    total = sum(10**r.score for r in language_model.score(df, F.col("learn")).collect() if not r.training)
    assert 0.8 < total < 1


def test_near_duplicates_match_all_pairs(documents, nothing, rows):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets, group = [shingles(t) for _, t, *_ in rows], list(range(len(rows)))
    for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2):
        if a and b and 100 * len(a & b) >= 80 * len(a | b):
            group = [group[i] if g == group[j] else g for g in group]
    first = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = sorted(str((r[0], len(s), first[g])) for r, s, g in zip(rows, sets, group))
    assert sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in near_duplicates(documents).collect()) == want
    assert near_duplicates(nothing).count() == 0


def test_a_crowd_of_near_copies_is_one_component(spark):
    base = prose(200).split()
    crowd = [(i, " ".join([*base[:i % 199], f"own{i}", *base[i % 199 + 1:]])) for i in range(150)]
    alone = [(1000 + i, prose(80)) for i in range(50)]
    got = near_duplicates(spark.createDataFrame(crowd + alone, "doc_id long, text string"), node_size=20).collect()
    assert {r.component_id for r in got if r.doc_id < 1000} == {0}
    assert all(r.kept for r in got if r.doc_id >= 1000)


def test_variants_that_are_only_like_their_original_are_one_component(spark):
    variants = []
    for first in (0, 1000):
        base = prose(400).split()
        variants.append((first, " ".join(base)))
        for i in range(first + 1, first + 150):
            changed = set(RANDOM.sample(range(5, 395), 8))
            variants.append((i, " ".join(f"own{i}x{j}" if j in changed else w for j, w in enumerate(base))))
    got = near_duplicates(spark.createDataFrame(variants, "doc_id long, text string"), levels=2, node_size=10).collect()
    assert {(r.doc_id // 1000 * 1000, r.component_id) for r in got} == {(0, 0), (1000, 1000)}


def test_repeated_passages_are_found_and_cut_once(documents, nothing):
    found = repeated_passages(documents)
    pairs = {frozenset((r.doc_id, r.source_doc_id)) for r in found.collect()}
    assert {3, 4} in pairs
    assert {0, 1, 2} == {i for p in pairs for i in p} - {3, 4} and len(pairs) == 3
    left = without_passages(documents, found)
    assert left.columns == documents.columns
    texts = [r.text for r in left.where("doc_id in (3, 4)").collect()]
    assert sum(len((t or "").split()) for t in texts) == pytest.approx(40 + 70 + 30 + 25 + 60, abs=3)
    assert repeated_passages(nothing).count() == 0


def test_chains_rise_in_both_texts_and_alignment_spans_an_insertion():
    assert chains([0, 10, 20, 30], [100, 110, 5, 130]) == [[0, 1, 3]]
    a = np.arange(60)
    b = np.concatenate([a[:30], [900, 901], a[30:]])
    assert align(a, b, np.array([5, 40]), np.array([5, 42]), 0.8) == (0, 60, 0, 62, 60)


@pytest.mark.parametrize("gap", [10, 60])
def test_passages_on_both_sides_of_unlike_words_are_found_apart(spark, gap):
    first, second = prose(60), prose(60)
    docs = [(i, f"{prose(30)} {first} {prose(gap)} {second} {prose(30)}") for i in range(2)]
    found = repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.first_word, r.end_word, r.equal_words) for r in found) == [(30, 90, 60), (90 + gap, 150 + gap, 60)]


def test_short_parts_around_a_break_are_one_passage():
    a, b = np.arange(70), np.concatenate([np.arange(31), np.arange(900, 908), np.arange(39, 70)])
    assert parts(a, b, np.array([5, 20, 45, 60]), np.array([5, 20, 45, 60]), 0.8, 45) == [(0, 70, 0, 70, 62)]


def test_main_text_leaves_out_what_is_around_an_article(spark):
    page = """<body class="has-sidebar"><header>Site</header><nav><a href=/>Home</a></nav><div id="cookie-notice">We bake</div><div class="page">
    <h1>Bread &amp; salt</h1><p>Flour,   water<br>and <b>time</b>.<p>Bake it.</div><div class="sidebar">More</div><section id="comments"><p>Nice!</p></section><footer>(c)</footer>"""
    assert main_text(page) == "Bread & salt\n\nFlour, water and time.\n\nBake it."
    got = extract(spark.createDataFrame([(1, None, "old"), (2, "", None), (3, "<article>x", "y")], "page_id long, html string, text string")).collect()
    assert [(r.page_id, r.text) for r in got] == [(1, ""), (2, ""), (3, "x")]


def test_mix_meets_targets_without_chance(spark, documents, nothing):
    texts = [(i, prose(20 + i % 50), f"s{i % 4}", None, i) for i in range(800)]
    docs = spark.createDataFrame(texts, SCHEMA)
    got = mix_documents(docs).collect()
    for target in {r.target for r in got}:
        assert sum(r.taken for r in got if r.target == target) == pytest.approx(target, rel=0.01)
    assert all(r.taken <= 2 * r.size for r in got)
    assert sorted(got) == sorted(mix_documents(docs).collect())
    assert repeat_documents(docs).count() == sum(r.copies for r in got)
    assert mix_documents(documents).count() == documents.count()
    assert mix_documents(nothing).count() == 0


def test_toxicity_learns_folded_words(spark):
    # Invented insults: the test's own made-up words stand for real ones.
    docs = [(i, f"{prose(20)} {RANDOM.choice(['grumblix', 'snorfel'])} {prose(10)} grumblix" if i % 4 == 0 else prose(30)) for i in range(200)]
    df = spark.createDataFrame([*docs, (900, "what a GRUMBL1X snorfel grumblix"), (901, ""), (902, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score(df, toxicity.fit(df, labels)).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(200))
    assert scores[900] >= 0.7 and scores[901] < 0.1 and scores[902] < 0.1
    assert {r.score for r in toxicity.score(df, toxicity.fit(df, labels.where("false"))).collect()} == {0.0}


def test_totals_by_limit_match_direct_sums(spark):
    lengths = [0, 0, 3, 5, 5, 1500, 4000]
    for r in totals_by_limit(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect():
        assert r.tokens_truncated == sum(min(n, r.n_tokens) for n in lengths)
        assert r.longer_documents == sum(n > r.n_tokens for n in lengths)
        assert r.tokens_within == sum(n for n in lengths if n <= r.n_tokens)
