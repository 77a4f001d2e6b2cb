"""Phrases whose words occur together more often than apart, from exact phrase counts.

Every word position of a text starts a suffix of at most four words that stops
at punctuation. Equal suffixes are counted together: they are the leaves of a
suffix tree cut at that depth. The tree is partitioned by word prefixes, longer
ones where a first word has too many leaves, so that each group of prefixes
fits in one task's memory; the group's subtree then gives the count of every
phrase in it as the sum of the leaves below.

A first pass counts runs of up to four words in a table of fixed size. Runs
share its cells, so it never reads too low: a run that stays under the least
count there is no frequent phrase, and the suffix stops before it. In a corpus
that fills the table fewer suffixes are cut short; the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.storage import stored
from dimforge.llm.tokens import mix, run_hashes, slices, text_bytes

DEPTH = 4
SLICE_BYTES = 3 << 20
# Cells of the screening table, and the pieces that it is merged in.
CELLS, PIECES = 1 << 25, 64
# Leaves of one group of prefixes.
GROUP_LEAVES = 1 << 19

_ENDS_WORD = np.zeros(256, bool)
_ENDS_WORD[list(b" \t")] = True
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words:
    """The words of some texts in order, with what follows each."""

    def __init__(self, rows: pa.RecordBatch):
        data, at = text_bytes(rows["text"])
        self.data = _LOWER[data]
        self.langs = pc.dictionary_encode(rows["lang"].fill_null("und"))
        breaks = _ENDS_PIECE[data]
        solid = np.concatenate([[False], ~(breaks | _ENDS_WORD[data]), [False]])
        # A word also ends where the next text begins.
        first = solid[1:-1] & ~solid[:-2]
        last = solid[1:-1] & ~solid[2:]
        inner = at[(at > 0) & (at < len(data))]
        first[inner] = solid[1:-1][inner]
        last[inner - 1] = solid[1:-1][inner - 1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        text = np.searchsorted(at, self.starts, "right") - 1
        self.lang = self.langs.indices.to_numpy()[text]
        piece = np.concatenate([[0], np.cumsum(breaks, dtype=np.int32)])[self.starts]
        self.joined = np.zeros(len(self.starts), bool)
        self.joined[:-1] = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
        own, spans = text_bytes(self.langs.dictionary)
        self.keys = run_hashes(self.data, self.starts, self.ends) ^ run_hashes(own, spans[:-1], spans[1:])[self.lang]

    def longer(self, at: np.ndarray, runs: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of ``depth`` words go on in their piece, and the keys of the runs with one word more."""
        more = self.joined[at + depth - 1]
        at = at[more]
        return at, mix(runs[more] * np.uint64(5) + self.keys[at + depth])


def _cell(keys: np.ndarray) -> np.ndarray:
    return (mix(keys) % np.uint64(CELLS)).astype(np.int64)


def screening_table(texts: DataFrame, most: int) -> np.ndarray:
    """Upper bounds of how often runs of words occur, in ``CELLS`` cells that count up to ``most``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.uint8)
        for rows in slices(batches, "text", SLICE_BYTES):
            words = Words(rows)
            at, runs = np.arange(len(words.keys)), words.keys
            for depth in range(1, DEPTH + 1):
                cells, n = np.unique(_cell(runs), return_counts=True)
                total[cells] = np.minimum(total[cells] + n, most)
                at, runs = words.longer(at, runs, depth)
        for i, piece in enumerate(np.split(total, PIECES)):
            if piece.any():
                yield pa.record_batch({"piece": pa.array([i], pa.int32()), "cells": pa.array([pa.compress(piece.tobytes(), "zstd", asbytes=True)], pa.binary())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, cells in zip(batch["piece"].to_pylist(), batch["cells"].to_pylist()):
                more = np.frombuffer(pa.decompress(cells, CELLS // PIECES, "zstd", asbytes=True), np.uint8)
                totals[i] = np.minimum(totals[i].astype(np.uint16) + more, most).astype(np.uint8) if i in totals else more
        for i, cells in totals.items():
            yield pa.record_batch({"piece": pa.array([i], pa.int32()), "cells": pa.array([pa.compress(cells.tobytes(), "zstd", asbytes=True)], pa.binary())})

    schema = "piece int, cells binary"
    table = np.zeros((PIECES, CELLS // PIECES), np.uint8)
    for i, cells in texts.mapInArrow(count, schema).repartition(PIECES, "piece").mapInArrow(merge, schema).collect():
        table[i] = np.frombuffer(pa.decompress(bytes(cells), CELLS // PIECES, "zstd", asbytes=True), np.uint8)
    return table.ravel()


def leaves(texts: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, total``: every suffix with how often it occurs, cut where no frequent phrase goes on.

    The empty phrase stands for all words of its language."""
    enough = min(least, 255)
    table = texts.sparkSession.sparkContext.broadcast(screening_table(texts, enough))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text", SLICE_BYTES):
            words = Words(rows)
            if not len(words.keys):
                continue
            names = words.langs.dictionary
            n = np.bincount(words.lang, minlength=len(names))
            yield pa.record_batch({"lang": names, "phrase": pa.array([""] * len(names)), "total": n})
            length, suffix = np.zeros(len(words.keys), np.int64), words.keys.copy()
            at, runs = np.arange(len(words.keys)), words.keys
            for depth in range(1, DEPTH + 1):
                frequent = table.value[_cell(runs)] >= enough
                at, runs = at[frequent], runs[frequent]
                length[at], suffix[at] = depth, runs
                at, runs = words.longer(at, runs, depth)
            at = np.flatnonzero(length)
            _, first, total = np.unique(suffix[at], return_index=True, return_counts=True)
            yield from _phrases(words, at[first], length[at[first]], total)

    def _phrases(words: Words, at: np.ndarray, length: np.ndarray, total: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The suffixes that start at the given words, as text."""
        size = words.ends - words.starts
        offsets = np.concatenate([[0], np.cumsum(size)])
        solid = np.repeat(words.starts - offsets[:-1], size) + np.arange(offsets[-1])
        texts = pa.Array.from_buffers(pa.string(), len(size), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(words.data[solid])])
        for n in range(1, DEPTH + 1):
            chosen = np.flatnonzero(length == n)
            if len(chosen):
                parts = [texts.take(pa.array(at[chosen] + i)) for i in range(n)]
                yield pa.record_batch({"lang": words.langs.dictionary.take(pa.array(words.lang[at[chosen]])),
                                       "phrase": pc.binary_join_element_wise(*parts, " "), "total": total[chosen]})

    return texts.mapInArrow(collect, "lang string, phrase string, total long").groupBy("lang", "phrase").agg(F.sum("total").alias("total"))


def _first_words(phrase: Column, n: int) -> Column:
    return F.substring_index(phrase, " ", n)


def phrase_counts(texts: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, total`` of all phrases of up to four words that occur ``least`` times or more; the empty phrase counts all words."""
    found = stored(leaves(texts, least), "suffix_leaves")
    first = _first_words(F.col("phrase"), 1)
    # At most one row for each GROUP_LEAVES leaves, so these sizes can go to every task.
    sizes = found.groupBy("lang", first.alias("first")).count().where(F.col("count") > GROUP_LEAVES).select("lang", "first", F.lit(True).alias("large"))
    groups = found.count() // GROUP_LEAVES + 1
    prefix = F.when(F.col("large"), _first_words(F.col("phrase"), DEPTH - 1)).otherwise(F.col("first"))
    placed = found.withColumn("first", first).join(F.broadcast(sizes), ["lang", "first"], "left").select(
        "lang", "phrase", "total", F.coalesce("large", F.lit(False)).alias("large"), F.pmod(F.xxhash64("lang", prefix), F.lit(groups)).alias("subtree"))

    def count(rows: pa.Table) -> pa.Table:
        """The subtree's nodes with the sums of their leaves, but for those that lie in it whole and are too rare."""
        rows = rows.combine_chunks()
        words = pc.split_pattern(rows["phrase"], " ").combine_chunks()
        offsets = words.offsets.to_numpy().astype(np.int64)
        length, flat = np.diff(offsets), words.flatten().dictionary_encode()
        code = np.full((len(length), DEPTH + 1), -1)
        code[:, 0] = rows["lang"].combine_chunks().dictionary_encode().indices.to_numpy()
        code[np.repeat(np.arange(len(length)), length), np.arange(offsets[-1] - offsets[0]) - np.repeat(offsets[:-1] - offsets[0], length) + 1] = flat.indices.to_numpy()
        order = np.lexsort(code.T[::-1])
        code, length, total, large = code[order], length[order], rows["total"].to_numpy()[order], rows["large"].to_numpy()[order]
        changes = np.ones(len(order), bool)
        changes[1:] = code[1:, 0] != code[:-1, 0]
        out = []
        for depth in range(1, DEPTH + 1):
            changes[1:] |= code[1:, depth] != code[:-1, depth]
            nodes = np.flatnonzero(changes)
            sums = np.add.reduceat(total, nodes)
            wanted = (length[nodes] >= depth) & ((sums >= least) | (depth < DEPTH - 1) & large[nodes])
            nodes, sums = nodes[wanted], sums[wanted]
            at = pa.array(order[nodes])
            parts = [flat.dictionary.take(pa.array(code[nodes, i])) for i in range(1, depth + 1)]
            out.append(pa.table({"lang": rows["lang"].take(at), "phrase": pc.binary_join_element_wise(*parts, " "), "total": sums}))
        return pa.concat_tables(out)

    # A large first word's subtrees each hold a part of its upper nodes.
    nodes = placed.groupBy("subtree").applyInArrow(count, "lang string, phrase string, total long")
    return nodes.groupBy("lang", "phrase").agg(F.sum("total").alias("total")).where(F.col("total") >= least)


def collocations(df: DataFrame, lang_column: str = "lang", text_column: str = "text", least: int = 30, best: int = 2000, covered: int = 80) -> DataFrame:
    """The best phrases of two to four words in each language.

    A to Z count as a to z; phrases don't cross line breaks or any of ``.,;:!?``.
    A phrase that occurs ``a`` times is cut after each of its words into parts
    that occur ``l`` and ``r`` times; its score is the least ``2000000 * a / (l + r)``,
    rounded down, at the earliest such cut. Phrases with ``a`` under ``least``
    are left out, as are those inside a longer one of up to four words that
    occurs ``covered`` per cent as often or more. Returns ``lang, rank, phrase,
    a, l, r, n, score``; n counts all words of the language. Ties go to the
    higher a, then to the phrase that sorts first by its bytes.

    A null text is empty, a null language ``und``. Without frequent phrases, as
    in an empty table, the result is empty.
    """
    texts = df.select(F.col(lang_column).cast("string").alias("lang"), F.col(text_column).cast("string").alias("text"))
    counts = stored(phrase_counts(texts, least), "phrase_counts")
    words = F.split("phrase", " ")
    phrases = counts.where(F.instr("phrase", " ") > 0).select("lang", "phrase", F.col("total").alias("a"), words.alias("words"))

    def part(start: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("total").alias(name)), ["lang", side])
    score = F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + cast(r as decimal(19, 0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.where(F.size("words") > 2).select("lang", "a", "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("length"))
    inner = inner.select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("start"))
    longer = inner.groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    apart = F.coalesce(F.col("longer"), F.lit(0)).cast("decimal(19, 0)") * 100 < F.col("a").cast("decimal(19, 0)") * covered
    left = scored.join(longer, ["lang", "phrase"], "left").where(apart)

    # The best of several shares first, so that no task ranks a whole language.
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    few = left.withColumn("place", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(F.col("place") <= best)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    sizes = counts.where("phrase = ''").select("lang", F.col("total").alias("n"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score"))
