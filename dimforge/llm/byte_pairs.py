"""Byte-pair encoding and decoding of a corpus, each distinct word encoded once.

Texts are cut into words by the vocabulary's split pattern, with their
positions; the distinct words of all blocks meet in a shuffle by word, where
each is encoded a single time; the ids return to their block and are put
together by position. Decoding looks each id up in the table of token bytes.

The vocabulary file of ranks is bounded (about 1 MB); Spark ships it to the tasks.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.blocks import answers_in_order, blocks, bucket_count, bucket_edges, pack, unpack
from dimforge.llm.tokens import run_hashes, text_bytes

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Takes a text as a single word, however long.
ONE_WORD = r"(?s).+"
RANKS_FILE = "byte_bpe_50k.tiktoken"
LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 4
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def read_ranks(folder: str | None = None) -> dict[bytes, int]:
    """Token bytes and their ranks from the vocabulary in ``folder`` (TOKENIZER_DIR unless named)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def _kinds() -> np.ndarray:
    """For each code point: letter, number, white space or other."""
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    out[[ord(c) for c in WHITE_SPACE]] = SPACE
    return out


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start byte and code point of each character of UTF-8 text."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[starts].astype(np.int32)
    points = lead.copy()
    for width, low in ((2, 0xC0), (3, 0xE0), (4, 0xF0)):
        wide = np.flatnonzero((lead >= low) & (lead < low + (0x80 >> width)))
        value = lead[wide] - low
        for j in range(1, width):
            value = value << 6 | data[starts[wide] + j] & 0x3F
        points[wide] = value
    return starts, points


def split_words(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """First byte of each match of the split pattern, texts beginning at ``rows`` kept apart.

    The pattern's rules over all characters at once: a run of one kind is a
    word and takes a single plain space before it; of other white space before
    a word, the last character stands alone and the rest together; an
    apostrophe with nothing before it takes s, t, re, ve, m, ll or d along.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    starts, points = _characters(data)
    n = len(points)
    kind = _kinds()[points]
    opens = np.zeros(n + 1, bool)
    opens[np.searchsorted(starts, rows)] = True
    opens[n] = True
    run = opens[:n].copy()
    run[1:] |= kind[1:] != kind[:-1]
    solid = run & (kind != SPACE) & ~opens[:n]
    after = np.flatnonzero(solid)
    after = after[kind[after - 1] == SPACE]
    run[after - 1] = True
    joined = after[points[after - 1] == 32]
    run[joined] = False
    quote = np.flatnonzero((points == 39) & run)
    tail = np.concatenate([points, np.zeros(3, points.dtype)])
    ends = np.concatenate([opens, np.ones(3, bool)])
    one = np.isin(tail[quote + 1], [ord(c) for c in "stmd"]) & ~ends[quote + 1]
    two = np.zeros(len(quote), bool)
    for a, b in ("re", "ve", "ll"):
        two |= (tail[quote + 1] == ord(a)) & (tail[quote + 2] == ord(b))
    two &= ~ends[quote + 1] & ~ends[quote + 2]
    run = np.append(run, np.ones(4, bool))
    letters = np.append(kind == LETTER, np.zeros(4, bool)) & ~ends[:n + 4]
    for taken, width in ((one, 1), (two, 2)):
        run[quote[taken] + 1] = False
        rest = quote[taken] + 1 + width
        run[rest[letters[rest]]] = True
    return starts[np.flatnonzero(run[:n])]


def distinct_words(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a block: sorted hashes of its distinct words, their bytes end to end and lengths, each word's place among them, words per text."""
    data, at = text_bytes(rows["text"])
    starts = split_words(data, at[:-1][np.diff(at) > 0])
    ends = np.append(starts[1:], len(data))[:len(starts)]
    keys, first, codes = np.unique(run_hashes(data, starts, ends), return_index=True, return_inverse=True)
    lengths = (ends - starts)[first]
    upto = np.cumsum(lengths)
    letters = data[np.repeat(starts[first] - upto + lengths, lengths) + np.arange(upto[-1] if len(upto) else 0)]
    return keys, letters, lengths, codes, np.diff(np.searchsorted(starts, at))


def encode(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", ranks: dict[bytes, int] | None = None) -> DataFrame:
    """Token ids of each row's text.

    Returns the id column and ``token_ids``: the ids as little-endian unsigned
    32-bit integers. One row for each input row; a null text counts as empty
    and has no tokens. Repeated and null ids are kept row by row. ``df`` must
    give the same rows in the same order when read twice, as a stored table does.
    """
    ranks = df.sparkSession.sparkContext.broadcast(ranks or read_ranks())
    buckets = bucket_count(df)
    source = df.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in blocks(batches, "text"):
            keys, letters, lengths, _, _ = distinct_words(rows)
            edges, at = bucket_edges(keys, buckets), np.append(0, np.cumsum(lengths))
            full = np.flatnonzero(np.diff(edges))
            parts = [slice(edges[b], edges[b + 1]) for b in full]
            yield pa.record_batch({
                "bucket": pa.array(full, pa.int32()), "block": np.full(len(full), block), "lengths": pa.array([pack(lengths[p]) for p in parts], pa.binary()),
                "letters": pa.array([pack(letters[at[p.start]:at[p.stop]]) for p in parts], pa.binary())})

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = tiktoken.Encoding("ranks", pat_str=ONE_WORD, mergeable_ranks=ranks.value, special_tokens={})
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                found = []
                letters, ends = unpack(row["letters"], np.uint8).tobytes(), np.cumsum(unpack(row["lengths"], np.int64)).tolist()
                for start, end in zip([0, *ends], ends):
                    word = letters[start:end]
                    ids = known.get(word)
                    if ids is None:
                        ids = known[word] = model.encode_ordinary(word.decode())
                    found.append(ids)
                sizes = np.fromiter(map(len, found), np.uint32, len(found))
                ids = np.fromiter((i for x in found for i in x), np.uint32, int(sizes.sum()))
                yield pa.record_batch({"block": [row["block"]], "bucket": pa.array([row["bucket"]], pa.int32()), "sizes": [pack(sizes)], "ids": [pack(ids)]})

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in blocks(batches, "text"):
            _, _, _, codes, counts = distinct_words(rows)
            owners = pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), rows.column(rows.schema.get_field_index("id")))
            yield pa.record_batch({"block": [block], "codes": [pack(codes.astype(np.uint32))], "counts": [pack(counts)], "owners": owners})

    def reassemble(rows: pa.Table) -> pa.Table:
        answered = rows.filter(pa.compute.is_valid(rows["sizes"]))
        sizes = answers_in_order(answered, "sizes", np.uint32).astype(np.int64)
        ids = answers_in_order(answered, "ids", np.uint32)
        starts = np.cumsum(sizes) - sizes
        out = [pa.table({id_column: pa.array([], owner_type), "token_ids": pa.array([], pa.binary())})]
        for text in rows.filter(pa.compute.is_valid(rows["codes"])).select(["codes", "counts", "owners"]).to_pylist():
            codes, counts = unpack(text["codes"], np.uint32), unpack(text["counts"], np.int64)
            if len(codes) and codes.max() >= len(sizes):
                raise ValueError("the input gave other rows when read again; store it before encoding")
            lengths = sizes[codes]
            ends = np.append(0, np.cumsum(lengths))
            tokens = ids[np.repeat(starts[codes] - ends[:-1], lengths) + np.arange(ends[-1])]
            bounds = ends[np.append(0, np.cumsum(counts))] * 4
            column = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(tokens.astype("<u4"))])
            out.append(pa.table({id_column: pa.array(text["owners"], owner_type), "token_ids": column}))
        return pa.concat_tables(out)

    owner_type = _arrow_type(source)
    asked = source.mapInArrow(ask, "bucket int, block long, lengths binary, letters binary")
    answers = asked.repartition(buckets // 4, "bucket").mapInArrow(answer, "block long, bucket int, sizes binary, ids binary")
    texts = source.mapInArrow(places, f"block long, codes binary, counts binary, owners array<{id_type}>")
    return (answers.unionByName(texts, allowMissingColumns=True).groupBy("block")
            .applyInArrow(reassemble, f"`{id_column}` {id_type}, token_ids binary"))


def _arrow_type(source: DataFrame) -> pa.DataType:
    return source.limit(0).toArrow().schema.field("id").type


def decoder(ranks: dict[bytes, int]) -> Callable[[bytes], bytes]:
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return lambda ids: b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def decode(df: DataFrame, ranks: dict[bytes, int] | None = None) -> DataFrame:
    """``df`` with ``decoded``: the bytes that its ``token_ids`` stand for (null ids give null)."""
    ranks = df.sparkSession.sparkContext.broadcast(ranks or read_ranks())
    plain = df.drop("decoded")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = decoder(ranks.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                texts = [None if ids is None else of(ids) for ids in rows["token_ids"].to_pylist()]
                yield pa.record_batch([*rows.columns, pa.array(texts, pa.binary())], names=[*rows.schema.names, "decoded"])

    return plain.mapInArrow(look_up, plain.withColumn("decoded", F.lit(None).cast("binary")).schema)
