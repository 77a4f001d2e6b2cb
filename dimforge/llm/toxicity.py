"""Toxicity of texts by a weighted lexicon that labelled texts teach.

Texts are folded first: lower case, accents and look-alike letters to plain
letters, digits and signs that stand for letters to those letters, all else to
spaces. The lexicon holds words and word beginnings (languages that compound
and inflect repeat a stem) that occur almost only in toxic texts, with the log
of how much likelier they are there, and phrases around them that are known
from harmless texts. An Aho-Corasick automaton finds all of them in one pass.
The weights found, over the length of the text, give the score.

The lexicon is fitted on at most ``SAMPLE`` labelled texts, those with the least
hashed ids, so that the model and all that the driver holds are bounded.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.storage import stored

SAMPLE = 8000
STEMS = range(4, 9)
LEAST_TOXIC, LEAST_SHARE = 3, 0.8
# Letters of other scripts and signs that look like Latin letters.
LOOK_ALIKES = dict(zip("авекмнорстухіјѕԁһԛԝαβεηικνορτυχ013457@$€", "abekmhopctyxijsdhqwabenikvoptuxoieastase"))


@cache
def _folded() -> np.ndarray:
    """For every code point the one that it folds to: a letter from a to z if it looks like one, another letter in lower case, or a space."""
    out = np.full(0x110000, 32, np.uint32)
    for c in range(0x110000):
        # The marks of scripts that write vowels with them belong to their words.
        if unicodedata.category(chr(c))[0] in "LM" and not 0x300 <= c < 0x370:
            out[c] = ord(chr(c).lower()[0])
    for c in (*range(0x250), *range(0x370, 0x530), *range(0x1E00, 0x1F00), *range(0xFF01, 0xFF5F), 0x20AC):
        letter = unicodedata.normalize("NFKD", chr(c).lower())[:1]
        letter = LOOK_ALIKES.get(letter, letter)
        if "a" <= letter <= "z":
            out[c] = ord(letter)
    return out


def fold(text: str | None) -> str:
    """The text in plain letters and spaces, one for each character, with a space at either end."""
    points = np.frombuffer((text or "").encode("utf-32-le"), np.uint32)
    return f" {_folded()[points].tobytes().decode('utf-32-le')} "


def patterns(text: str) -> set[str]:
    """Of a folded text, every word (" word ") and word beginning (" wor")."""
    words = set(text.split())
    return {f" {w} " for w in words if len(w) > 2} | {f" {w[:n]}" for w in words for n in STEMS if n < len(w)}


@dataclass
class Lexicon:
    weights: dict[str, float] = field(default_factory=dict)
    exceptions: frozenset[str] = frozenset()
    intercept: float = -math.inf
    slope: float = 0.0


class Matcher:
    """Finds a lexicon's entries in folded texts."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.automaton = ahocorasick.Automaton()
        for entry in (*lexicon.weights, *lexicon.exceptions):
            self.automaton.add_word(entry, (len(entry), lexicon.weights.get(entry)))
        if len(self.automaton):
            self.automaton.make_automaton()

    def hits(self, text: str) -> dict[int, float]:
        """Where words of the lexicon start, each with its greatest weight, but for those inside an exception."""
        found: dict[int, float] = {}
        spared = []
        for end, (size, weight) in self.automaton.iter(text) if len(self.automaton) else ():
            at = end - size + 1
            if weight is None:
                spared.append((at, end))
            else:
                found[at] = max(weight, found.get(at, 0.0))
        return {at: w for at, w in found.items() if not any(s <= at < e for s, e in spared)} if spared else found

    def strength(self, text: str) -> float:
        """Weights found, over how long the text is: twice the words need not be twice as harsh."""
        found = self.hits(text)
        return sum(found.values()) / (1 + math.log1p(text.count(" ") / 100)) if found else 0.0

    def score(self, text: str | None) -> float:
        x = self.lexicon.intercept + self.lexicon.slope * self.strength(fold(text))
        return 1 / (1 + math.exp(-max(x, -700))) if x > -math.inf else 0.0


def choose(candidates: list[tuple[str, list[int], int]], toxic: int, clean: int) -> dict[str, float]:
    """Entries with their weights, such that most toxic texts hold two of them.

    Of the candidates (entry, toxic texts that hold it, number of clean ones)
    the one that explains most texts still in want of an entry comes next, the
    longest of equals. What merely occurs beside chosen entries explains none.
    """
    want = dict.fromkeys({d for _, docs, _ in candidates for d in docs}, 2)
    left = {entry: (docs, few) for entry, docs, few in candidates}
    chosen: dict[str, float] = {}
    while left:
        gain = {e: sum(want[d] > 0 for d in docs) for e, (docs, _) in left.items()}
        left = {e: x for e, x in left.items() if gain[e] >= 2}
        if not left:
            break
        entry = max(left, key=lambda e: (gain[e], len(e), e))
        docs, few = left.pop(entry)
        chosen[entry] = math.log((len(docs) + 0.5) / (toxic + 1)) - math.log((few + 0.5) / (clean + 1))
        for d in docs:
            want[d] -= 1
        for other in [e for e in left if e.startswith(entry.rstrip(" ")) or entry.startswith(e)]:
            del left[other]
    return chosen


def calibrate(strengths: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve through (strength, toxic), by Newton steps with a light ridge."""
    x = np.column_stack([np.ones(len(strengths)), strengths])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-3, 1e-2]), x.T @ (toxic - p) - [1e-3, 1e-2] * beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def fit(df: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", sample: int = SAMPLE) -> Lexicon:
    """A lexicon from texts and their labels (``id_column``, ``toxic`` 0 or 1).

    Labels that are null count as none; of several for one id the highest holds.
    Without both toxic and clean texts the lexicon is empty and every score 0.
    """
    bounded = labels.where(F.col(id_column).isNotNull() & F.col("toxic").isNotNull()).groupBy(id_column).agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64(id_column), id_column).limit(sample)
    texts = stored(df.select(id_column, F.col(text_column).cast("string").alias("text")).join(F.broadcast(bounded), id_column).select(
        F.xxhash64(id_column).alias("doc"), "text", (F.col("toxic") == 1).alias("toxic")), "labelled_texts")
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Lexicon()

    def list_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = sorted(patterns(fold(row["text"])))
                yield pa.record_batch({"entry": pa.array(found, pa.string()), "doc": np.full(len(found), row["doc"]), "toxic": np.full(len(found), row["toxic"])})

    entries = texts.mapInArrow(list_patterns, "entry string, doc long, toxic boolean").groupBy("entry").agg(
        F.collect_set(F.when(F.col("toxic"), F.col("doc"))).alias("docs"), F.count_if(~F.col("toxic")).alias("clean"))
    precise = entries.where((F.size("docs") >= LEAST_TOXIC) & (F.size("docs") >= LEAST_SHARE * (F.size("docs") + F.col("clean"))))
    weights = choose([tuple(r) for r in precise.collect()], sizes[True], sizes[False])
    matcher = Matcher(Lexicon(weights))

    def list_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text, found = fold(row["text"]), set()
                for at in matcher.hits(text):
                    before, after = text[:at].rpartition(" ")[2], text[at + 1:at + 200].split(" ")
                    found |= {f" {before} {after[0]} "} if before else set()
                    found |= {f" {after[0]} {after[1]} "} if len(after) > 2 and after[1] else set()
                yield pa.record_batch({"phrase": pa.array(sorted(found), pa.string()), "toxic": np.full(len(found), row["toxic"])})

    phrases = texts.mapInArrow(list_phrases, "phrase string, toxic boolean").groupBy("phrase").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean"))
    lexicon = Lexicon(weights, frozenset(r["phrase"] for r in phrases.where((F.col("clean") >= LEAST_TOXIC) & (F.col("toxic") == 0)).collect()))
    matcher = Matcher(lexicon)

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"strength": pa.array([matcher.strength(fold(x)) for x in batch["text"].to_pylist()], pa.float64()), "toxic": batch["toxic"]})

    seen = texts.mapInArrow(strengths, "strength double, toxic boolean").toPandas().sort_values(["strength", "toxic"])
    lexicon.intercept, lexicon.slope = calibrate(seen["strength"].to_numpy(), seen["toxic"].to_numpy(float))
    return lexicon


def score(df: DataFrame, lexicon: Lexicon, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``df`` with ``score_column``: how likely its text is toxic, from 0 to 1. A null text counts as empty.

    A column of that name is replaced.
    """
    plain = df.drop(score_column)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for batch in batches:
            scores = pa.array([matcher.score(x.as_py()) for x in batch[text_column]], pa.float64())
            yield pa.record_batch([*batch.columns, scores], names=[*batch.schema.names, score_column])

    return plain.mapInArrow(read, plain.withColumn(score_column, F.lit(0.0)).schema)
