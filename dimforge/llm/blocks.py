"""Blocks of documents that ask hash buckets about their distinct keys.

Corpus-wide lookups (how often does this word occur, what are its token ids)
would need one row per word of text if done row by row. Here each task turns a
few megabytes of text into a block: its distinct keys go out once, split over
hash buckets; a bucket sees all questions about its keys, answers every block
in the order asked, and the block puts the answers back in text order. Hot keys
cost one entry per block, however often they occur.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dimforge.llm.tokens import slices, text_bytes

BLOCK_BYTES = 8 << 20


def pack(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all lowest bytes first, so that small numbers take little room."""
    numbers = np.ascontiguousarray(numbers)
    planes = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T
    return len(numbers).to_bytes(8, "little") + (pa.compress(planes.tobytes(), "zstd", asbytes=True) if len(numbers) else b"")


def unpack(data: bytes, kind: type) -> np.ndarray:
    n, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    if not n:
        return np.zeros(0, kind)
    raw = pa.decompress(data[8:], n * width, "zstd", asbytes=True)
    return np.frombuffer(raw, np.uint8).reshape(width, n).T.copy().view(kind).reshape(n)


def blocks(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows in blocks, each with a key made of its texts.

    A table read twice gives the same blocks under the same keys; blocks of
    equal texts share a key, and with it their answers. If a source returns its
    rows in another order the second time, the keys differ, and the reader of
    the answers finds them missing instead of mixing them up.
    """
    for rows in slices(batches, text, BLOCK_BYTES):
        data, at = text_bytes(rows.column(rows.schema.get_field_index(text)))
        digest = hashlib.blake2b(data, digest_size=8)
        digest.update(at.tobytes())
        yield int.from_bytes(digest.digest(), "little", signed=True), rows


def answers_in_order(rows: pa.Table, column: str, kind: type) -> np.ndarray:
    """One block's answers from all buckets, in the order of its sorted keys."""
    by_bucket = dict(zip(rows["bucket"].to_pylist(), rows[column].to_pylist()))
    return np.concatenate([np.zeros(0, kind), *(unpack(by_bucket[b], kind) for b in sorted(by_bucket))])


def bucket_count(df: DataFrame) -> int:
    """Buckets for questions: a few for each shuffle partition, so that they spread evenly."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bucket_edges(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket starts among sorted 64-bit keys (one more entry than buckets)."""
    tops = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, tops), [len(keys)]]).astype(np.int64)
