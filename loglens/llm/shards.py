"""Questions and answers between chunks of text and shards of keys.

Some operators need, for every word window of a corpus, a fact about all equal windows. A row for
each window would make the shuffle many times the input. Here texts are dealt to chunks of a few
megabytes; each chunk sends the sorted distinct hashes of its windows, cut by their leading bits,
to key shards, and gets an answer for each in the same order. A key that fills a third of the
corpus is one entry for each chunk. Chunks compute their hashes again when the answers are in, so
only hashes and answers travel, and a lost task can be run again from its inputs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 12 << 20
KINDS = 64  # groups of texts that are alike, by a hash

ASKED = "chunk long, shard long, kind int, keys binary, extra binary"
ANSWERED = "chunk long, shard long, kind int, answer binary"


def in_chunks(docs: DataFrame, text: str, chunk_bytes: int = CHUNK_BYTES, alike: Column | None = None) -> tuple[DataFrame, int]:
    """``docs`` with a ``_chunk`` number by a hash of the row, and the shard bits that suit its size.

    Rows with equal values of ``alike`` (such as the language) share chunks with few others. A chunk
    then has fewer distinct keys, so there is less to ask.
    """
    kind = F.pmod(F.xxhash64(alike), F.lit(KINDS)) if alike is not None else F.lit(0).cast("long")
    held = {r["kind"]: r["size"] for r in docs.groupBy(kind.alias("kind")).agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0)).alias("size")).collect()}
    sizes = [1 + held[k] // chunk_bytes if k in held else 0 for k in range(KINDS)]
    first = [sum(sizes[:k]) for k in range(KINDS)]
    row = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    of_kind = lambda values: F.element_at(F.array(*map(F.lit, values)), kind.cast("int") + 1).cast("long")
    return docs.withColumn("_chunk", of_kind(first) + F.pmod(row, of_kind(sizes))), max(1, sum(sizes).bit_length())


def shard_bounds(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each shard's keys start in a sorted array, and its end."""
    starts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.append(np.searchsorted(keys, starts), len(keys))


def pack(values: np.ndarray) -> bytes:
    """An array as bytes of equal rank together, highest first: sorted keys then compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1)[:, ::-1].T).tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    """The array that ``pack`` was given."""
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(data, np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes[::-1].T).view(kind).ravel()


def squeezed(values: np.ndarray, ascending: bool = False) -> bytes:
    """An array as few bytes, for a shuffle; of ``ascending`` numbers only the steps are kept."""
    data = pack(np.diff(values, prepend=values.dtype.type(0)) if ascending else values)
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def opened(data: bytes, kind: type, ascending: bool = False) -> np.ndarray:
    """The array that ``squeezed`` was given."""
    values = unpack(pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True), kind)
    return np.cumsum(values, dtype=kind) if ascending else values


def questions(chunk: int, bits: int, kind: int, keys: np.ndarray, extra: np.ndarray) -> pa.Table:
    """Rows that ask each shard about its part of sorted distinct ``keys``, with a value for each."""
    bounds = shard_bounds(keys, bits)
    shards = np.flatnonzero(np.diff(bounds))
    parts = [(int(bounds[s]), int(bounds[s + 1])) for s in shards]
    return pa.table({
        "chunk": pa.array(np.full(len(shards), chunk), pa.int64()), "shard": pa.array(shards, pa.int64()),
        "kind": pa.array(np.full(len(shards), kind), pa.int32()), "keys": pa.array([squeezed(keys[a:b], ascending=True) for a, b in parts], pa.binary()),
        "extra": pa.array([squeezed(extra[a:b]) for a, b in parts], pa.binary()),
    })


class Asked:
    """The questions that reached one shard, as one array of keys with the extras beside it."""

    def __init__(self, table: pa.Table, extra: type):
        self.chunks = table["chunk"].to_pylist()
        keys = [opened(k.as_py(), np.uint64, ascending=True) for k in table["keys"]]
        self.ends = np.cumsum([0, *map(len, keys)])
        every = np.concatenate([np.zeros(0, np.uint64), *keys])
        self.extra = np.concatenate([np.zeros(0, extra), *[opened(e.as_py(), extra) for e in table["extra"]]])
        self.keys, self.first, self.back = np.unique(every, return_index=True, return_inverse=True)

    def answers(self, shard: int, kind: int, values: np.ndarray) -> pa.Table:
        """One row for each question; ``values`` stand in the order of all asked keys."""
        parts = [squeezed(values[a:b]) for a, b in zip(self.ends, self.ends[1:])]
        size = len(parts)
        return pa.table({
            "chunk": pa.array(self.chunks, pa.int64()), "shard": pa.array(np.full(size, shard), pa.int64()),
            "kind": pa.array(np.full(size, kind), pa.int32()), "answer": pa.array(parts, pa.binary()),
        })


def answers_for(table: pa.Table, kind: int, value: type) -> np.ndarray:
    """A chunk's answers of one kind, in the order of the sorted keys that it asked about."""
    rows = [(s, a) for s, k, a in zip(table["shard"].to_pylist(), table["kind"].to_pylist(), table["answer"].to_pylist()) if k == kind]
    return np.concatenate([np.zeros(0, value), *[opened(a, value) for _, a in sorted(rows)]])


def found_again(chunks: DataFrame, ask: Callable[[int, pa.Table], pa.Table]) -> DataFrame:
    """Answer which keys occur more than once in the corpus.

    ``ask`` turns a chunk into questions whose extra (uint8) is 1 for a key met twice or more in
    the chunk. The answer is a uint8 for each key: 1 if it occurs again anywhere.
    """
    def answer(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        asked = Asked(table, np.uint8)
        times = np.bincount(asked.back, weights=1 + asked.extra, minlength=len(asked.keys))
        return asked.answers(key[0].as_py(), key[1].as_py(), (times > 1).astype(np.uint8)[asked.back])

    def cut(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return ask(key[0].as_py(), table)

    return chunks.groupBy("_chunk").applyInArrow(cut, ASKED).groupBy("shard", "kind").applyInArrow(answer, ANSWERED)
