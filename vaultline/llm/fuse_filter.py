"""Static binary-fuse filters: about nine bits a key, never missing a key they were built from.

A key has one slot in each of three consecutive segments, and its fingerprint is
the exclusive-or of the three slots.  Building peels off, in rounds, all keys
that have a slot to themselves, and fills the slots in the reverse order.
"""

from __future__ import annotations

import numpy as np

from vaultline.llm.arrow_text import mixed


def _places(keys: np.ndarray, seed: int, segments: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    h = mixed(keys + np.uint64(seed * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
    first = ((h >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
    low = [(h >> np.uint64(k)) & np.uint64(width - 1) for k in (0, 10, 20)]
    slots = np.stack([(first + i) * width + low[i].astype(np.int64) for i in range(3)], 1)
    return slots, (mixed(h) & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of distinct 64-bit keys, as bytes."""
    keys = np.unique(keys.astype(np.uint64))
    width = 1 << max(2, min(10, len(keys).bit_length() // 2 + 1))
    segments = int(len(keys) * (1.13 if len(keys) > 100_000 else 1.35) / width) + 3
    for seed in range(1, 200):
        slots, prints = _places(keys, seed, segments, width)
        rounds = _peel(slots, (segments + 2) * width)
        if rounds is not None:
            table = np.zeros((segments + 2) * width, np.uint8)
            for members, alone in reversed(rounds):
                table[alone] = 0
                table[alone] = prints[members] ^ np.bitwise_xor.reduce(table[slots[members]], axis=1)
            return np.array([seed, segments, width], np.int64).tobytes() + table.tobytes()
        segments += segments // 20 + 1
    raise RuntimeError("no filter found")


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, the slot that each has to itself); None if some keys can't be peeled."""
    degree = np.bincount(slots.ravel(), minlength=size)
    owner = np.zeros(size, np.int64)
    np.bitwise_xor.at(owner, slots.ravel(), np.repeat(np.arange(len(slots)), 3))
    rounds, left = [], len(slots)
    front = np.flatnonzero(degree == 1)
    while len(front):
        members, first = np.unique(owner[front], return_index=True)
        rounds.append((members, front[first]))
        left -= len(members)
        touched = slots[members].ravel()
        np.subtract.at(degree, touched, 1)
        np.bitwise_xor.at(owner, touched, np.repeat(members, 3))
        touched = np.unique(touched)
        front = touched[degree[touched] == 1]
    return rounds if left == 0 else None


def may_contain(data: bytes, keys: np.ndarray) -> np.ndarray:
    """True for every key of the filter, and for about one other key in 256."""
    seed, segments, width = np.frombuffer(data, np.int64, 3).tolist()
    table = np.frombuffer(data, np.uint8, offset=24)
    slots, prints = _places(keys.astype(np.uint64), seed, segments, width)
    return np.bitwise_xor.reduce(table[slots], axis=1) == prints
