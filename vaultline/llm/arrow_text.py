"""Vectorised text work on Arrow string columns: bytes, words and rolling hashes.

A column of texts is seen as one byte array with offsets, so that NumPy handles
many texts at once.  Words are runs of bytes other than the six ASCII space
characters; hashes ignore the case of A-Z.  Hashes have 64 bits, so different
strings share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C17 | 3
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, 9, 10, 11, 12, 13]] = True

_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.empty(max(n, 1), np.uint64)
    out[0], filled = 1, 1
    while filled < n:
        step = np.uint64(pow(base, filled, 1 << 64))
        more = min(filled, n - filled)
        out[filled : filled + more] = out[:more] * step
        filled += more
    return out


_cached = {_BASE: _powers(_BASE, 1), _BASE_INVERSE: _powers(_BASE_INVERSE, 1)}


def powers(base: int, n: int) -> np.ndarray:
    if len(_cached[base]) < n:
        _cached[base] = _powers(base, max(n, 1 << 20))
    return _cached[base][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def byte_view(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its texts; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, in batches of about limit text bytes, to bound memory."""
    for batch in batches:
        i = batch.schema.get_field_index(column)
        _, offsets = byte_view(batch.column(i))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def rolling_sums(data: np.ndarray, fold_case: bool) -> np.ndarray:
    """Prefix sums from which span_hashes reads the hash of any span."""
    values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data]
    values *= powers(_BASE, len(data))
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(values, out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mixed((sums[ends] - sums[starts]) * powers(_BASE_INVERSE, len(sums))[starts])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and how many words lie before each text's end (from 0)."""
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~SPACE[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and the offsets of the texts among the words."""
    starts, ends, at = words(data, offsets)
    return span_hashes(rolling_sums(data, True), starts, ends), at


def hashed_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """word_hashes of any number of texts, a few at a time to bound memory."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for part in pieces(iter([pa.record_batch([texts], ["text"])])):
        own, at = word_hashes(*byte_view(part.column(0)))
        hashes.append(own)
        counts.append(np.diff(at))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))
