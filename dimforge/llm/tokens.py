"""Word splitting and hashing over whole Arrow text columns at once.

A word is a run of bytes other than space and the control characters 9 to 13;
A to Z count as a to z. Every word gets a 64-bit hash, computed for all words
of a column together: a polynomial in an odd multiplier over per-byte codes,
read off a running sum, then mixed. Equal words get equal hashes; different
words share one with a chance of about 2**-60 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
SEGMENT = 1 << 18
_MULTIPLIER = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(31)
    x *= np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & _MASK, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_FOLDED = mix(_LOWER + np.uint64(0x1234567))
_EXACT = mix(np.arange(256, dtype=np.uint64) + np.uint64(0x1234567))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_UP = _powers(_MULTIPLIER, SEGMENT)
_DOWN = _powers(pow(_MULTIPLIER, -1, 1 << 64), SEGMENT)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end, and where each row starts (one more entry than rows); null reads as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def word_bounds(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after its last; no word crosses a row's start."""
    solid = ~_IS_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    inner = rows[(rows > 0) & (rows < len(data))]
    first[inner] = solid[inner]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    last[inner - 1] = solid[inner - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray | None = None) -> np.ndarray:
    """A hash of each byte range; ``codes`` gives every byte value a number (each its own unless stated)."""
    codes = _EXACT if codes is None else codes
    out = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        low = starts[done]
        upto = max(int(np.searchsorted(ends, low + SEGMENT, "right")), done + 1)
        high = ends[upto - 1]
        if high - low <= SEGMENT:
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(codes[data[low:high]] * _UP[:high - low], out=sums[1:])
            s, e = starts[done:upto] - low, ends[done:upto] - low
            out[done:upto] = (sums[e] - sums[s]) * _DOWN[s]
        else:
            out[done] = _long_run(data[low:high], codes)
        done = upto
    lengths = (ends - starts).astype(np.uint64)
    return mix(out + lengths * np.uint64(0xD6E8FEB86659FD93))


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each row's first word (one more entry than rows)."""
    data, rows = text_bytes(column)
    starts, ends = word_bounds(data, rows)
    return run_hashes(data, starts, ends, _FOLDED), np.searchsorted(starts, rows, "left")


def _long_run(data: np.ndarray, codes: np.ndarray) -> int:
    """The same polynomial for a range longer than one segment."""
    total, scale, step = 0, 1, pow(_MULTIPLIER, SEGMENT, 1 << 64)
    for at in range(0, len(data), SEGMENT):
        part = data[at:at + SEGMENT]
        total += scale * int((codes[part] * _UP[:len(part)]).sum(dtype=np.uint64))
        scale = scale * step & _MASK
    return total & _MASK


def shingle_hashes(words: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of k words inside a row, and the index of each row's first run.

    A row with fewer words gives one run, of all of them; a row without words gives none.
    """
    counts = np.diff(first)
    runs = np.where(counts == 0, 0, np.maximum(counts - k + 1, 1))
    at = np.zeros(len(runs) + 1, np.int64)
    np.cumsum(runs, out=at[1:])
    begin = np.repeat(first[:-1] - at[:-1], runs) + np.arange(at[-1])
    out = np.zeros(len(begin), np.uint64)
    stop = np.repeat(first[1:], runs)
    padded = np.append(words, np.zeros(k, np.uint64))
    for j in range(k):
        inside = begin + j < stop
        out = out * np.uint64(_MULTIPLIER) + np.where(inside, padded[begin + j], np.uint64(j + 1))
    return mix(out), at


def slices(batches: Iterator[pa.RecordBatch], text: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in slices of at most so many bytes of text (a longer row stands alone)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, rows = text_bytes(batch.column(batch.schema.get_field_index(text)))
        at = 0
        while at < batch.num_rows:
            upto = max(int(np.searchsorted(rows, rows[at] + most_bytes, "right")) - 1, at + 1)
            yield batch.slice(at, upto - at)
            at = upto
