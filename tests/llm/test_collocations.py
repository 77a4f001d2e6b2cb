"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

import pytest

from dimforge.llm import collocations as C

SCHEMA = "lang string, text string, phrase string, total int"


def expected(rows, least, best):
    counts, sizes = {}, Counter()
    for lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        own = counts.setdefault(lang, Counter())
        lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            own.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * f >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, f in candidates.items()):
                continue
            score, k = min((2000000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("group_leaves", [C.GROUP_LEAVES, 40])
def test_ranked_phrases_equal_a_plain_count(spark, monkeypatch, group_leaves):
    monkeypatch.setattr(C, "GROUP_LEAVES", group_leaves)
    choose = random.Random(4)
    words = ["the", "The", "of", "new", "York", "city", "é", "É", "a\x01b", "\x02", "x" * 300, "hall", "in", " "]
    marks = [" ", "  ", "\t", " ", " ", " ", ", ", ".", "\n", "\r\n", " - ", "?!"]

    def text(n):
        return "".join(choose.choice(words[:choose.randint(2, len(words))]) + choose.choice(marks) for _ in range(n))

    rows = [(choose.choice(["en", "de", None, "und", ""]), text(choose.randint(0, 60)), "x", 1) for _ in range(150)]
    rows += [("en", None, None, None), ("en", "", "x", 1), (None, " \t ", "x", 1), ("en", text(20000), "x", 1), ("fr", "one two", "x", 1)] + rows[:9]
    got = C.collocations(spark.createDataFrame(rows, SCHEMA), least=5, best=60)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, 5, 60)


def test_an_empty_table_has_no_phrases(spark):
    assert C.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert C.collocations(spark.createDataFrame([(None, None, None, None)], SCHEMA)).count() == 0
