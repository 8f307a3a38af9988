"""Word and window hashes of whole Arrow text batches, computed with numpy.

Texts are handled as UTF-8 bytes. A span's hash is the Rabin-Karp polynomial of its bytes modulo
2**64, taken from one running sum per block, then mixed so that all bits are usable. Blocks are
cut between documents, so memory is bounded by the block size or by one long document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 & ~7 | 5  # odd, 5 modulo 8: its powers have the longest period
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, from 0 to ``size``."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size + 1, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n + 1`` powers of the base and its inverse; sizes are rounded up to be reused."""
    return _powers(max(BLOCK_BYTES, 1 << max(0, n - 1).bit_length()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash over all its bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@lru_cache(maxsize=4)
def byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    if fold_case:
        values[65:91] = values[97:123]
    return values


def large_texts(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A string column as one array with 64-bit offsets; nulls become empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = column.cast(pa.large_string())
    return column.fill_null("") if column.null_count else column


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts on end, and where each text starts (one more entry than texts)."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    size = int(bounds[-1] - bounds[0])
    if not size:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8, size, int(bounds[0])), bounds - bounds[0]


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``most`` bytes: first text, end, bytes and text starts."""
    data, bounds = text_bytes(texts)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
        yield first, end, data[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first]
        first = end


class Words:
    """The words of a block of texts: runs of bytes outside ``white``.

    ``start`` and ``end`` are byte positions in the block, ``doc`` numbers the text of each word
    and ``first`` the first word of each text (one more entry than texts).
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, white: np.ndarray = _WHITE):
        self.data, self.bounds = data, bounds
        inside = ~white[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = bounds[:-1][bounds[:-1] < bounds[1:]]
        begins[heads] = inside[heads]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        ends[bounds[1:][bounds[:-1] < bounds[1:]] - 1] = inside[bounds[1:][bounds[:-1] < bounds[1:]] - 1]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, bounds)
        self.doc = np.repeat(np.arange(len(bounds) - 1), np.diff(self.first))

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``fold_case`` reads A-Z as a-z."""
        return span_hashes(self.data, self.start, self.end, fold_case)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte span ``data[start:end]``."""
    if not len(start):
        return np.zeros(0, np.uint64)
    power, inverse = powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_values(fold_case)[data] * power[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


def window_hashes(items: np.ndarray, size: int) -> np.ndarray:
    """The hash of ``size`` consecutive items, for every start that leaves room for them."""
    n = len(items) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    power, inverse = powers(len(items))
    total = np.zeros(len(items) + 1, np.uint64)
    np.cumsum((items | np.uint64(1)) * power[: len(items)], out=total[1:])
    return mix((total[size:] - total[:-size]) * inverse[:n])


def windows_within(first: np.ndarray, size: int) -> np.ndarray:
    """Which window starts stay inside one text, given the first item of each text."""
    items = int(first[-1])
    if items < size:
        return np.zeros(0, bool)
    inside = np.ones(items + 1, bool)
    for back in range(1, size):
        cut = first[1:] - back
        inside[cut[cut >= first[:-1]]] = False
    return inside[: items - size + 1]


def covered(starts: np.ndarray, size: int, items: int) -> np.ndarray:
    """Which of ``items`` places lie in a window of ``size`` places that begins at ``starts``."""
    change = np.zeros(items + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + size, items), -1)
    return np.cumsum(change[:-1]) > 0
