"""Removes long byte strings that occur more than once, with arrays of suffixes in growing levels.

A suffix matters here by its first ``length`` bytes, so suffixes are ordered by a fingerprint of
those bytes: equal beginnings stand side by side, as in a suffix array, and arrays of different
batches can be merged without the texts. Not every suffix has to be entered. Each string of
``length`` bytes has an anchor, the place in it whose next half-length bytes hash lowest, which
depends on the string alone. Neighbouring starts with one anchor form a run. Strings whose anchor
never recurs cannot recur either; a run that recurs as a whole is entered once for all its copies.

Each shard of fingerprints keeps a family of sorted arrays. A new batch is scanned against every
level and becomes a level itself; levels of about equal size merge, so there are few of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loglens.llm.columns import free_names, kept_columns
from loglens.llm.shards import ANSWERED, ASKED, answers_for, in_chunks, opened, questions, squeezed
from loglens.llm.textblocks import byte_values, blocks, covered, large_texts, mix, powers

LENGTH = 200
_PLACE = np.uint64((1 << 28) - 1)
_ANCHOR, _RUN, _SUFFIX = 0, 1, 2

_RESULT = "kept_bytes binary, n_bytes long, removed array<struct<start: long, length: long>>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))


class SuffixLevels:
    """Sorted arrays of suffix fingerprints with their counts, merged geometrically."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def times(self, keys: np.ndarray) -> np.ndarray:
        """How often each of the sorted ``keys`` has been entered, over all levels."""
        total = np.zeros(len(keys), np.int64)
        for own, counts in self.levels:
            at = np.minimum(np.searchsorted(own, keys), len(own) - 1)
            total += np.where(own[at] == keys, counts[at], 0)
        return total

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Enter a batch: sorted distinct keys with their counts."""
        while len(keys) and self.levels and len(self.levels[-1][0]) <= 2 * len(keys):
            older, times = self.levels.pop()
            both, counts = np.concatenate([older, keys]), np.concatenate([times, counts])
            order = np.argsort(both, kind="stable")  # merges two sorted runs
            both, counts = both[order], counts[order]
            starts = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]]))
            keys, counts = both[starts], np.add.reduceat(counts, starts)
        if len(keys):
            self.levels.append((keys, counts))


class _Block:
    """The anchors and windows of a block of texts."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, length: int):
        self.data, self.bounds, self.length = data, bounds, length
        power, self.inverse = powers(len(data))
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(byte_values(False)[data] * power[: len(data)], out=self.total[1:])
        room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
        self.starts = np.flatnonzero(room >= length)
        if not len(self.starts):
            self.anchors = self.low = self.high = self.starts
            return
        half = length // 2
        span = length - half + 1
        value = (self.hashes(np.arange(len(data) - half + 1), half) & ~_PLACE) | np.arange(len(data) - half + 1, dtype=np.uint64)
        pad = np.full(-len(value) % span, np.uint64(0xFFFFFFFFFFFFFFFF))
        rows = np.concatenate([value, pad]).reshape(-1, span)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        lowest = np.minimum(behind[self.starts], ahead[self.starts + span - 1])
        anchor = (lowest & _PLACE).astype(np.int64)
        turns = np.flatnonzero(anchor[1:] != anchor[:-1])
        self.low, self.high = self.starts[np.append(0, turns + 1)], self.starts[np.append(turns, len(anchor) - 1)]
        self.anchors = anchor[np.append(0, turns + 1)]

    def hashes(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Fingerprints of the ``length`` bytes from each start."""
        return mix((self.total[starts + length] - self.total[starts]) * self.inverse[starts])

    def anchor_keys(self) -> np.ndarray:
        return self.hashes(self.anchors, self.length // 2)

    def run_keys(self) -> np.ndarray:
        """Fingerprints of all bytes of each run's suffixes, with their number."""
        size = self.high - self.low + self.length
        return mix(self.hashes(self.low, size) ^ size.astype(np.uint64))

    def suffixes(self, runs: np.ndarray) -> np.ndarray:
        """The suffix starts of the chosen runs."""
        low, count = self.low[runs], self.high[runs] - self.low[runs] + 1
        return np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())


def _among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def _distinct(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *parts]), return_counts=True)
    return keys, np.minimum(times - 1, 1).astype(np.uint8)


def _answer(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Enter each chunk's keys as a batch, then tell of each: 0 single, 1 recurs, 2 recurs and is the first."""
    table = table.sort_by("chunk")  # so that the first is the same one whenever this is run
    family = SuffixLevels()
    batches, new = [], []
    for keys, more in zip(table["keys"], table["extra"]):
        keys = opened(keys.as_py(), np.uint64, ascending=True)
        new.append(family.times(keys) == 0)
        family.add(keys, 1 + opened(more.as_py(), np.uint8).astype(np.int64))
        batches.append(keys)
    found = [squeezed(((family.times(keys) > 1) * (1 + first)).astype(np.uint8)) for keys, first in zip(batches, new)]
    return pa.table({"chunk": table["chunk"], "shard": table["shard"], "kind": table["kind"], "answer": pa.array(found, pa.binary())})


def remove_repeated_bytes(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",), length: int = LENGTH) -> DataFrame:
    """Remove every byte in a string of ``length`` bytes that also starts anywhere else.

    Texts are UTF-8 bytes and matches stay inside a text. Returns the ``keep`` columns, kept_bytes
    (a cut may fall inside a character), n_bytes and the removed spans. One row for each input row;
    repeated rows are copies of each other. Null texts are empty; short texts stay whole. A kept column
    named like a result gets ``input_`` before its name.
    """
    names = free_names([c for c in keep if c != text], ("kept_bytes", "n_bytes", "removed", "_chunk", text.lower()))
    kept = list(names.values())
    chunks, bits = in_chunks(docs.select(*kept_columns(names), text), text)

    def read(table: pa.Table) -> Iterator[_Block]:
        """One block at a time: a block's running sums take eight bytes for each byte of text."""
        for _, _, data, bounds in blocks(large_texts(table[text])):
            yield _Block(data, bounds, length)

    def run_keys(table: pa.Table) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """The chunk's distinct anchors and runs."""
        keys = [(b.anchor_keys(), b.run_keys()) for b in read(table)]
        return _distinct([a for a, _ in keys]), _distinct([r for _, r in keys])

    def ask_runs(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        (anchors, runs), chunk = run_keys(table), key[0].as_py()
        return pa.concat_tables([questions(chunk, bits, _ANCHOR, *anchors), questions(chunk, bits, _RUN, *runs)])

    def examine(table: pa.Table, answered: pa.Table) -> tuple[list[tuple[np.ndarray, np.ndarray, np.ndarray]], tuple[np.ndarray, np.ndarray]]:
        """For each block, suffixes in recurring runs, open ones and the keys of these; and the suffix keys to enter."""
        (anchors, _), (runs, _) = run_keys(table)
        anchors = anchors[answers_for(answered, _ANCHOR, np.uint8) > 0]
        recurs = answers_for(answered, _RUN, np.uint8)
        firsts, runs = runs[recurs == 2], runs[recurs > 0]
        found, entered = [], []
        for block in read(table):
            keys = block.run_keys()
            again = _among(keys, runs)
            unsure = block.suffixes(np.flatnonzero(~again & _among(block.anchor_keys(), anchors)))
            found.append((block.suffixes(np.flatnonzero(again)), unsure, block.hashes(unsure, length)))
            once, at = np.unique(keys, return_index=True)
            entered += 2 * [block.hashes(block.suffixes(at[_among(once, firsts)]), length)]  # known to recur: counts twice
            entered.append(found[-1][2])
        return found, _distinct(entered)

    def ask_suffixes(key: tuple[pa.Scalar, ...], table: pa.Table, answered: pa.Table) -> pa.Table:
        return questions(key[0].as_py(), bits, _SUFFIX, *examine(table, answered)[1])

    def remove(table: pa.Table, answered: pa.Table) -> pa.Table:
        found, (keys, _) = examine(table, answered)
        keys = keys[answers_for(answered, _SUFFIX, np.uint8) > 0]
        left, sizes, spans = [], [], []
        for (_, _, data, bounds), (known, unsure, hashes) in zip(blocks(large_texts(table[text])), found):
            inside = covered(np.concatenate([known, unsure[_among(hashes, keys)]]), length, len(data))
            for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
                gone = inside[a:b]
                turns = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]]))).tolist()
                left.append(data[a:b][~gone].tobytes() if turns else data[a:b].tobytes())
                sizes.append(b - a)
                spans.append([{"start": s, "length": e - s} for s, e in zip(turns[::2], turns[1::2])])
        return pa.Table.from_arrays(
            [*[table[c] for c in kept], pa.array(left, pa.binary()), pa.array(sizes, pa.int64()), pa.array(spans, _SPANS)],
            names=[*kept, "kept_bytes", "n_bytes", "removed"],
        )

    by_chunk = chunks.groupBy("_chunk")
    first = by_chunk.applyInArrow(ask_runs, ASKED).groupBy("shard", "kind").applyInArrow(_answer, ANSWERED)
    second = by_chunk.cogroup(first.groupBy("chunk")).applyInArrow(ask_suffixes, ASKED).groupBy("shard", "kind").applyInArrow(_answer, ANSWERED)
    fields = "".join(f"`{new}` {docs.schema[c].dataType.simpleString()}, " for c, new in names.items())
    return by_chunk.cogroup(first.union(second).groupBy("chunk")).applyInArrow(remove, fields + _RESULT)
