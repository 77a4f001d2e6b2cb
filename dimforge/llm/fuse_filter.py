"""Static binary fuse filters: sets of 64-bit keys in about nine bits a key, for membership tests.

A key has one cell in each of three successive segments and belongs to the set
if the three cells xor to its fingerprint. Every key that was put in is found;
of other keys, one in 256 is too. A filter never changes once it is built.
"""

from __future__ import annotations

import math

import numpy as np

from dimforge.llm.tokens import mix

HEADER = np.dtype([("seed", "<u8"), ("segment", "<u8"), ("starts", "<u8")])


def _cells(keys: np.ndarray, header: np.void) -> tuple[np.ndarray, np.ndarray]:
    """The three cells of each key, and its fingerprint."""
    spread = mix(keys ^ header["seed"])
    within = header["segment"] - np.uint64(1)
    first = (spread >> np.uint64(32)) * (header["starts"] * header["segment"]) >> np.uint64(32)
    cells = np.stack([first, first + header["segment"] ^ (spread >> np.uint64(18) & within),
                      first + header["segment"] * np.uint64(2) ^ (spread & within)], axis=1)
    return cells.astype(np.int64), (mix(spread) & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """A filter of the given unsigned keys; repeated ones count once."""
    keys = np.unique(keys.astype(np.uint64))
    n = max(len(keys), 2)
    segment = 1 << max(2, min(18, int(math.log(n) / math.log(3.33) + 2.25)))
    starts = max(1, math.ceil(n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n)) / segment) - 2)
    for seed in range(1, 1000):
        header = np.array((seed * 0x9E3779B97F4A7C15 % 2**64, segment, starts), HEADER)[()]
        cells, prints = _cells(keys, header)
        order = _peel(cells, (starts + 2) * segment)
        if sum(len(k) for k, _ in order) == len(keys):
            table = np.zeros((starts + 2) * segment, np.uint8)
            for k, own in reversed(order):
                table[own] = prints[k] ^ np.bitwise_xor.reduce(table[cells[k]], axis=1)
            return header.tobytes() + table.tobytes()
    raise RuntimeError("no seed gives every key a cell of its own")


def _peel(cells: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rounds of keys that are alone in a cell once the keys of earlier rounds are gone, each with that cell."""
    users = np.bincount(cells.ravel(), minlength=size)
    names = np.zeros(size, np.int64)
    np.bitwise_xor.at(names, cells.ravel(), np.repeat(np.arange(len(cells)), 3))
    order, alone = [], np.flatnonzero(users == 1)
    while len(alone):
        k, first = np.unique(names[alone], return_index=True)
        order.append((k, alone[first]))
        left = cells[k].ravel()
        np.subtract.at(users, left, 1)
        np.bitwise_xor.at(names, left, np.repeat(k, 3))
        touched = np.unique(left)
        alone = touched[users[touched] == 1]
    return order


def may_hold(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """For each key, whether the filter's set may hold it; False is certain."""
    header = np.frombuffer(filter_bytes[:HEADER.itemsize], HEADER)[0]
    table = np.frombuffer(filter_bytes, np.uint8, offset=HEADER.itemsize)
    cells, prints = _cells(keys.astype(np.uint64), header)
    return np.bitwise_xor.reduce(table[cells], axis=1) == prints
