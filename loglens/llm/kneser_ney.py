"""Interpolated modified Kneser-Ney model over short runs of text symbols.

Text is read as bytes reduced to 64 symbols: single letters, one symbol each for capitals, digits
and groups of punctuation, and the bytes of non-ASCII letters. A run of four symbols is a 24-bit
code, so a model has at most 2**24 entries however much text it is counted from. That bound is
what allows it to be collected and sent to every task. Counting and the sums of each context run
in Spark; a model is stored as sorted arrays of codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.storage import written
from loglens.llm.textblocks import blocks, large_texts

ORDER = 4
BITS = 6
SYMBOLS = 1 << BITS
_MOST = (1 << 32) - 1  # symbols that 32-bit counts can hold for certain


def _symbols() -> np.ndarray:
    """The symbol of each byte value."""
    table = np.full(256, 61, np.uint32)
    table[[0x20, 0x09, 0x0B, 0x0C, 0x0D]] = 1
    table[0x0A] = 2
    table[48:58] = 3
    table[97:123] = np.arange(4, 30)
    table[65:91] = 30
    for symbol, group in enumerate((".", ",", "!", "?", "'\"", "-_", "()[]{}", "#*$%&|<>", ":;/\\@+=~^`"), 31):
        table[[ord(c) for c in group]] = symbol
    table[128:192] = 42 + np.arange(64) % 16
    table[192:224] = 58
    table[224:240] = 59
    table[240:] = 60
    return table


_SYMBOL = _symbols()


def codes(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each byte the code of the four symbols that end there; texts begin after symbol 0."""
    symbol = _SYMBOL[data]
    code = symbol.copy()
    place = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    for back in range(1, ORDER):
        code[back:] |= np.where(place[back:] >= back, symbol[:-back], 0).astype(np.uint32) << np.uint32(BITS * back)
    return code


def symbol_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each four-symbol code occurs in all texts: code, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, room = np.zeros(1 << (BITS * ORDER), np.uint32), _MOST

        def drained() -> Iterator[pa.RecordBatch]:
            found = np.flatnonzero(total)
            for at in range(0, len(found), 1 << 16):
                part = found[at : at + (1 << 16)]
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(total[part], pa.int64())], ["code", "n"])
            total[:] = 0

        for batch in batches:
            for _, _, data, bounds in blocks(large_texts(batch.column(0))):
                if len(data) > room:
                    yield from drained()
                    room = _MOST
                np.add.at(total, codes(data, bounds), 1)
                room -= len(data)
        yield from drained()

    return docs.select(text).mapInArrow(count, "code int, n long").groupBy("code").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    """For each order from 1: sorted codes with their shares of probability, sorted contexts with their weights."""

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    def log10(self) -> np.ndarray:
        """The log10 probability of each four-symbol code's last symbol after the others."""
        dense = np.full((1, SYMBOLS), 1 / SYMBOLS)
        for order, (seen, share, contexts, weight) in enumerate(self.levels, 1):
            back = np.ones(1 << (BITS * (order - 1)))
            back[contexts] = weight
            context = seen >> BITS
            probability = share + back[context] * dense[context % len(dense), seen % SYMBOLS]
            higher = np.empty((len(back) // len(dense), *dense.shape), np.float64 if order < ORDER else np.float32)
            np.multiply(back.reshape(-1, len(dense), 1), dense, out=higher, casting="same_kind")
            higher.reshape(-1)[seen] = probability
            dense = higher.reshape(-1, SYMBOLS)
        dense = dense.reshape(-1)
        return np.log10(dense, out=dense)


def _discounts(counts: dict[int, int]) -> list[float]:
    """The three discounts of modified Kneser-Ney from the number of codes seen 1 to 4 times."""
    n = [counts.get(i, 0) for i in range(5)]
    if not n[1] or not n[2]:
        return [0.5, 0.75, 0.9]
    y = n[1] / (n[1] + 2 * n[2])
    found = [i - (i + 1) * y * n[i + 1] / n[i] if n[i] else i * 0.5 for i in (1, 2, 3)]
    return [min(max(d, 0.05), i - 0.05) for i, d in enumerate(found, 1)]


def train(counts: DataFrame) -> Model:
    """Estimate a model from ``symbol_counts`` output, a written table or one cheap to read again.

    Lower orders count the distinct symbols before a run instead of its places. An empty table
    gives the uniform model.
    """
    tables = [counts.select("code", "n")]
    for order in range(ORDER - 1, 0, -1):
        mask = (1 << (BITS * order)) - 1
        tables.insert(0, tables[0].groupBy(F.col("code").bitwiseAND(mask).alias("code")).agg(F.count("*").alias("n")))
    runs = written(reduce(DataFrame.union, [t.select(F.lit(order).alias("order"), "code", "n") for order, t in enumerate(tables, 1)]), "model-counts")
    few = {order: {} for order in range(1, ORDER + 1)}
    for r in runs.where("n <= 4").groupBy("order", "n").count().collect():
        few[r["order"]][r["n"]] = r["count"]
    of_order = F.array(*[F.array(*map(F.lit, _discounts(few[order]))) for order in few])
    discount = of_order[F.col("order") - 1][F.least("n", F.lit(3)).cast("int") - 1]
    context = Window.partitionBy("order", F.shiftright("code", BITS))  # at most one row for each symbol
    total = F.sum("n").over(context)
    shares = runs.withColumn("lost", discount).select(
        "order", "code", ((F.col("n") - F.col("lost")) / total).alias("share"), (F.sum("lost").over(context) / total).alias("weight"))
    found = shares.toArrow()
    levels = []
    for order in few:
        level = found.filter(pc.equal(found["order"], order)).sort_by("code")
        codes_ = level["code"].to_numpy()
        contexts, first = np.unique(codes_ >> BITS, return_index=True)
        levels.append((codes_, level["share"].to_numpy(), contexts, level["weight"].to_numpy()[first]))
    return Model(levels)


def mean_log10(table: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The mean log10 probability of a symbol in each text of a block; 0 for an empty text."""
    total = np.concatenate([[0.0], np.cumsum(table[codes(data, bounds)], dtype=np.float64)])
    return (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(1, np.diff(bounds))
