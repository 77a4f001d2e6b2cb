"""Log-probabilities of texts under a word-pair model learned from the corpus.

The model is a weighted backoff automaton. Each training word is a state, with
an arc for every word seen after it; for any other word a failure arc leads to
the root, which has an arc for each known word and one for all unknown words.
Reading a text left to right, the state is the last word read, and the weights
of the arcs taken add up.

    root:    p(x)     = (count(x) - d) / N, and d V / N for all unknown words
    state w: p(x | w) = (1 - f) count(w x) / count(w) + f p(x)
    failure: f        = 1 / (1 + (count(w) / half) ** slope)

N counts training words with one end for each text, V the distinct ones; the
discount d comes from how many words occur once and twice. The failure weight f
falls as a state is seen more often, since fewer new words then follow it; at
``half`` occurrences it is one half. All outcomes of a state sum to one. Counts cover the whole corpus: blocks of texts ask for those
of their own words and pairs (see ``blocks``), so no task holds the whole model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.llm.blocks import answers_in_order, blocks, bucket_count, bucket_edges, pack, unpack
from dimforge.llm.tokens import mix, word_hashes
from dimforge.llm.storage import stored

END = np.uint64(0x5BD1E9955BD1E995)
HALF, SLOPE = 1000.0, 0.3
STATISTICS = ["n", "v", "once", "twice"]


def with_ends(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The words of the column ``text``, an end after each text, and the index of every end."""
    words, first = word_hashes(rows.column(rows.schema.get_field_index("text")))
    ends = first[1:] + np.arange(rows.num_rows)
    out = np.full(len(words) + rows.num_rows, END)
    inner = np.ones(len(out), bool)
    inner[ends] = False
    out[inner] = words
    return out, ends


def pair_hashes(words: np.ndarray) -> np.ndarray:
    """For each word, the hash of it and the word before; before a text stands the end of another."""
    before = np.append(END, words[:-1])
    return mix(before * np.uint64(3) + mix(words))


def _counted(keys: np.ndarray, training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, and how often each occurs in training texts."""
    keys, codes = np.unique(keys, return_inverse=True)
    return keys, np.bincount(codes, training, len(keys)).astype(np.uint32)


def _totals(asked: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Corpus-wide counts for each asker, in its order, and for each distinct key."""
    keys, codes = np.unique(np.concatenate(asked), return_inverse=True)
    total = np.bincount(codes, np.concatenate(counts), len(keys)).astype(np.uint64)
    return np.split(total[codes], np.cumsum([len(x) for x in asked])[:-1]), total


def score(df: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text", half: float = HALF, slope: float = SLOPE) -> DataFrame:
    """Log10 probability of every text, learned from the rows where ``training`` holds.

    Returns the id column and, for each input row: ``training``, ``n_tokens``
    (words and one end), ``n_known`` (those seen in training), ``train_tokens``
    (N), ``base_score`` (single words, one added to each count) and ``score``.
    A null text counts as empty: one end. A null ``training`` reads as false.
    Without training words all probability lies on unknown words: both scores are 0.
    """
    buckets = bucket_count(df)
    source = df.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"),
                       F.coalesce(training, F.lit(False)).alias("training"))
    id_type = source.schema["id"].dataType.simpleString()

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in blocks(batches, "text"):
            words, ends = with_ends(rows)
            learn = np.repeat(rows["training"].to_numpy(zero_copy_only=False), np.diff(np.append(-1, ends)))
            cut = [_counted(k, learn) for k in (words, pair_hashes(words))]
            edges = [bucket_edges(k, buckets) for k, _ in cut]
            for b in range(buckets):
                (w, m), (p, n) = ((k[e[b]:e[b + 1]], c[e[b]:e[b + 1]]) for (k, c), e in zip(cut, edges))
                if len(w) or len(p):
                    yield pa.record_batch({"bucket": pa.array([b], pa.int32()), "block": [block], "words": [w.tobytes()],
                                           "word_counts": [pack(m)], "pairs": [p.tobytes()], "pair_counts": [pack(n)]})

    def answer(rows: pa.Table) -> pa.Table:
        found = {}
        for kind in ("word", "pair"):
            found[kind], total = _totals([np.frombuffer(x, np.uint64) for x in rows[f"{kind}s"].to_pylist()],
                                         [unpack(x, np.uint32) for x in rows[f"{kind}_counts"].to_pylist()])
            if kind == "word":
                facts = [int(total.sum()), int((total > 0).sum()), int((total == 1).sum()), int((total == 2).sum())]
        n = rows.num_rows
        return pa.table({"block": rows["block"], "bucket": rows["bucket"], "words": [pack(x) for x in found["word"]], "pairs": [pack(x) for x in found["pair"]]}
                        | {k: pa.array([x] + [0] * (n - 1), pa.int64()) for k, x in zip(STATISTICS, facts)})

    answers = stored(
        source.mapInArrow(ask, "bucket int, block long, words binary, word_counts binary, pairs binary, pair_counts binary")
        .groupBy("bucket").applyInArrow(answer, "block long, bucket int, words binary, pairs binary, n long, v long, once long, twice long"), "word_counts")
    n, v, once, twice = (x or 0 for x in answers.agg(*[F.sum(c) for c in STATISTICS]).first())
    discount = min(max(once / (once + 2 * twice), 0.05), 0.95) if once else 0.5

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in blocks(batches, "text"):
            words, ends = with_ends(rows)
            keys, codes = np.unique(words, return_inverse=True)
            yield pa.record_batch({"block": [block], "keys": [keys.tobytes()], "codes": [pack(codes.astype(np.uint32))], "ends": [pack(ends)],
                                   "owners": pa.array([rows["id"].to_pylist()], pa.list_(rows["id"].type)), "learned": [rows["training"].to_pylist()]})

    def traverse(rows: pa.Table) -> pa.Table:
        answered = rows.filter(pa.compute.is_valid(rows["words"]))
        of_word, of_pair = (answers_in_order(answered, c, np.uint64).astype(float) for c in ("words", "pairs"))
        out = []
        for text in rows.filter(pa.compute.is_valid(rows["codes"])).to_pylist():
            keys, codes, ends = np.frombuffer(text["keys"], np.uint64), unpack(text["codes"], np.uint32), unpack(text["ends"], np.int64)
            pairs, pair_codes = np.unique(pair_hashes(keys[codes]), return_inverse=True)
            if len(keys) != len(of_word) or len(pairs) != len(of_pair):
                raise ValueError("the input gave other rows when read again; store it before scoring")
            known = of_word[codes]
            state = np.append(of_word[np.searchsorted(keys, END)], known[:-1])
            root = np.where(known > 0, known - discount, discount * v) / max(n, 1) if n else np.ones(len(codes))
            failure = 1 / (1 + (state / half) ** slope)
            arcs = np.log10((1 - failure) * of_pair[pair_codes] / np.maximum(state, 1) + failure * root)
            base = np.log10((known + 1) / (n + v + 1))
            first = np.append(0, ends[:-1] + 1)
            out.append(pa.table({
                id_column: pa.array(text["owners"], owner_type), "training": text["learned"], "n_tokens": np.diff(np.append(-1, ends)),
                "n_known": np.add.reduceat(known > 0, first, dtype=np.int64), "train_tokens": np.full(len(ends), n, np.int64),
                "base_score": np.add.reduceat(base, first), "score": np.add.reduceat(arcs, first)}))
        return pa.concat_tables(out) if out else nothing

    owner_type = source.limit(0).toArrow().schema.field("id").type
    nothing = pa.schema([(id_column, owner_type), ("training", pa.bool_()), *((c, pa.int64()) for c in ("n_tokens", "n_known", "train_tokens")),
                       ("base_score", pa.float64()), ("score", pa.float64())]).empty_table()
    questions = source.mapInArrow(texts, f"block long, keys binary, codes binary, ends binary, owners array<{id_type}>, learned array<boolean>")
    return (answers.drop(*STATISTICS).unionByName(questions, allowMissingColumns=True).groupBy("block").applyInArrow(
        traverse, f"`{id_column}` {id_type}, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
