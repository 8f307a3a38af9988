"""Best-fit packing of tokenised documents into training sequences of a fixed length.

The plan is made over a histogram of piece lengths, not over documents: lengths go from long to
short, and all pieces of one length fill the open sequences with the least room left that still
fits them. The histogram has at most ``capacity`` rows and the plan a few thousand, whatever the
number of documents. Pieces are then ranked within their length and take the planned slots in a
join on length and rank. A piece's rank is its number among those of its length that one task made,
noted as it is written, plus how many the earlier tasks made; so token ids need not be sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.columns import free_names, kept_columns
from loglens.llm.storage import written
from loglens.llm.textblocks import Words, blocks, large_texts
from loglens.llm.tokens import tokenizer_path, word_tokenizer

CAPACITY = 2048
END_ID = 0
MOST_BROADCAST = 1_000_000  # rows of the table of counts by length and task; a larger one is joined by shuffling

_PIECE = "piece int, start long, length long, ids_crc32 long"
_RANK = "task int, nth long"
_NAMES = [field.split()[0] for field in f"{_PIECE}, {_RANK}".split(", ")]
# Columns that packing adds later, for results or its own joins.
_INSIDE = ("token_ids", "sequence_id", "offset", "_l", "_t", "_before", "_rank", "_length", "_first", "_end", "_sequence", "_each", "_offset")


def token_pieces(docs: DataFrame, text: str = "text", keep: Iterable[str] = ("doc_id",), capacity: int = CAPACITY,
                 tokenizer: str | None = None, with_ids: bool = True) -> DataFrame:
    """Tokenise texts, close each with id 0 and cut those over ``capacity`` ids into pieces.

    Returns the ``keep`` columns, piece (from 0), start (the document's ids before it), length,
    ids_crc32 (of the ids as little-endian 32-bit numbers), task, nth (how many pieces of this length
    the task made before) and, if asked for, token_ids. Each row is a document of its own, repeated
    ids included; a null or empty text is one piece of length 1. A kept column named like a result gets
    ``input_`` before its name.
    """
    names = free_names([c for c in keep if c != text], (*_NAMES, *_INSIDE, text.lower()))
    kept = list(names.values())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer_path(tokenizer)).block
        task, made = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for first, end, data, bounds in blocks(large_texts(batch.column(text))):
                ids, starts = encode(Words(data, bounds))
                ids = np.insert(ids, starts[1:], END_ID)
                starts = starts + np.arange(len(starts))
                size = np.diff(starts)
                count = -(-size // capacity)
                row = np.repeat(np.arange(end - first), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                begin = piece * capacity
                length = np.minimum(capacity, size[row] - begin)
                at = starts[row] + begin
                raw = memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
                same = np.argsort(length, kind="stable")
                new = np.bincount(length, minlength=capacity + 1)
                nth = np.empty(len(length), np.int64)
                nth[same] = np.arange(len(length)) + np.repeat(made - np.cumsum(new) + new, new)
                made += new
                columns = [batch.column(c).slice(first, end - first).take(pa.array(row)) for c in kept]
                columns += [pa.array(piece, pa.int32()), pa.array(begin), pa.array(length), pa.array(crc, pa.int64()), pa.array(np.full(len(row), task), pa.int32()), pa.array(nth)]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(at, len(ids)), pa.int32()), pa.array(ids, pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, [*kept, *_NAMES, *["token_ids"] * with_ids])

    fields = "".join(f"`{new}` {docs.schema[c].dataType.simpleString()}, " for c, new in names.items())
    return docs.select(*kept_columns(names), text).mapInArrow(cut, f"{fields}{_PIECE}, {_RANK}" + ", token_ids array<int>" * with_ids)


def plan_slots(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts of lengths.

    Each entry (length, first_rank, end_rank, sequence, each, offset) says that the pieces of that
    length ranked first_rank to end_rank - 1 fill the sequences from ``sequence`` on, ``each`` of
    them in every sequence, on end from ``offset``.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # room left: runs of sequences (first number, count)
    sequences, slots = 0, []
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        for free in [*sorted(r for r in room if r >= length), capacity]:
            each = free // length
            while left and (free == capacity or room.get(free)):
                if free == capacity and not room.get(free):
                    need = -(-left // each)
                    room[free] = [(sequences, need)]
                    sequences += need
                first, count = room[free].pop()
                full = min(count, left // each)
                if full:
                    slots.append((length, rank, rank + full * each, first, each, capacity - free))
                    room.setdefault(free - each * length, []).append((first, full))
                    rank, left = rank + full * each, left - full * each
                if left and full < count:
                    slots.append((length, rank, rank + left, first + full, left, capacity - free))
                    room.setdefault(free - left * length, []).append((first + full, 1))
                    full, rank, left = full + 1, rank + left, 0
                if full < count:
                    room[free].append((first + full, count - full))
            if not left:
                break
    return slots


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece a sequence_id and an offset, so that sequences are filled without gaps.

    ``pieces`` comes from :func:`token_pieces` and must be a written table, as it is read several times
    and its ranks are those of one run. Its columns are kept, but for task and nth.
    """
    spark = pieces.sparkSession
    tallies = written(pieces.groupBy("length", "task").count(), "piece-counts")
    counts = {r["length"]: r["n"] for r in tallies.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_slots(counts, capacity),
        "_length long, _first long, _end long, _sequence long, _each long, _offset long",
    )
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = tallies.select(F.col("length").alias("_l"), F.col("task").alias("_t"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    before = F.broadcast(before) if tallies.count() <= MOST_BROADCAST else before
    ranked = pieces.join(before, (F.col("length") == F.col("_l")) & (F.col("task") == F.col("_t"))).withColumn("_rank", F.col("nth") + F.col("_before"))
    slot = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end"))
    placed = F.col("_rank") - F.col("_first")
    return ranked.join(F.broadcast(plan), slot).select(
        *[c for c in pieces.columns if c not in ("task", "nth")],
        (F.col("_sequence") + F.floor(placed / F.col("_each"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + placed % F.col("_each") * F.col("length")).cast("long").alias("offset"),
    )


def pack_documents(docs: DataFrame, text: str = "text", keep: Iterable[str] = ("doc_id",), capacity: int = CAPACITY,
                   tokenizer: str | None = None, with_ids: bool = True) -> DataFrame:
    """Tokenise documents and place every piece in a sequence of at most ``capacity`` ids.

    Returns the ``keep`` columns, piece, start, length, ids_crc32 and token_ids with sequence_id and offset. No id is lost: the pieces
    of a document, in order, hold all its ids. An empty table gives an empty result.
    """
    return pack_pieces(written(token_pieces(docs, text, keep, capacity, tokenizer, with_ids), "token-pieces"), capacity)
