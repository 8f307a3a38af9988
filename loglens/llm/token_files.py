"""Token ids of a corpus in files that give access to any single token.

Ids are stored as directly addressable codes. The first level holds the low eight bits of every id
and one bit that says whether the id goes on; the next level holds the next eight bits of those
that do, and so on. A directory counts the set bits before every 64th place, so the place of an
id's next piece is one lookup and one bit count away. Frequent ids are short, and reading a token
decodes nothing but that token.

A folder holds two tables: ``segments``, each with the ids of some consecutive whole documents, and
``parts``, with the number of ids before each run of segments that one task wrote. Documents follow
the order that was asked for, so every id has a place in one long sequence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.storage import bound_batches
from loglens.llm.textblocks import Words, blocks, large_texts
from loglens.llm.tokens import tokenizer_path, word_tokenizer

CHUNK_BITS = 8
END_ID = 1
STRETCH = 1 << 18  # ids that share one key when positions look for their segment

_LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
_SEGMENT = "part int, before long, n_tokens long, lengths array<long>, levels array<struct<chunks: binary, more: binary, ranks: binary>>"


def encode_ids(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of some ids: chunks, bits that say whether an id goes on, and the rank directory."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest >> np.uint32(CHUNK_BITS)
        goes_on = np.zeros(-(-len(rest) // 64) * 64, bool)
        goes_on[: len(rest)] = more > 0
        set_bits = goes_on.reshape(-1, 64).sum(axis=1)
        ranks = np.cumsum(set_bits) - set_bits
        levels.append({
            "chunks": rest.astype(np.uint8).tobytes(),
            "more": np.packbits(goes_on, bitorder="little").tobytes(),
            "ranks": ranks.astype("<u4").tobytes(),
        })
        rest = more[more > 0]
    return levels


def ids_at(levels: list[dict[str, bytes]], places: np.ndarray) -> np.ndarray:
    """The ids at any places of an encoded sequence."""
    ids = np.zeros(len(places), np.uint32)
    open_ids, at = np.arange(len(places)), places
    for depth, level in enumerate(levels):
        ids[open_ids] |= np.frombuffer(level["chunks"], np.uint8)[at].astype(np.uint32) << np.uint32(CHUNK_BITS * depth)
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        bits = np.frombuffer(level["more"], "<u8")[word]
        on = (bits >> bit & np.uint64(1)).astype(bool)
        below = np.bitwise_count(bits & ((np.uint64(1) << bit) - np.uint64(1)))
        at = (np.frombuffer(level["ranks"], "<u4")[word] + below.astype(np.int64))[on]
        open_ids = open_ids[on]
        if not len(open_ids):
            break
    return ids


def write_token_ids(docs: DataFrame, folder: str, text: str = "text", order: Iterable[str] = ("doc_id",), tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Tokenise texts, close each with ``end_id`` and write all ids to a new folder.

    Documents ascend by the columns ``order`` (nulls first; equal ones keep the order of the table),
    which are stored with them. A null or empty text has its end id only, repeated rows are
    documents of their own, and an empty table gives empty files. Memory is bounded by one text
    block or one long text.
    """
    kept = list(order)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenise = word_tokenizer(tokenizer_path(tokenizer)).block
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, end, data, bounds in blocks(large_texts(batch.column("_text"))):
                ids, starts = tokenise(Words(data, bounds))
                ids = np.insert(ids, starts[1:], end_id)
                keys = pa.StructArray.from_arrays([batch.column(f"k{i}").slice(first, end - first) for i in range(len(kept))], [f"k{i}" for i in range(len(kept))])
                values = [part, before, len(ids), np.diff(starts) + 1, encode_ids(ids)]
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(_LEVEL)]
                columns = [pa.array([v], t) for v, t in zip(values, kinds)]
                yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays([0, end - first], keys)], ["part", "before", "n_tokens", "lengths", "levels", "keys"])
                before += len(ids)

    bound_batches(docs.sparkSession)
    rows = docs.select(*[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(kept)], F.col(f"`{text}`").alias("_text"), F.monotonically_increasing_id().alias("_tie"))
    keys = [*[f"k{i}" for i in range(len(kept))], "_tie"]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    fields = ", ".join(f"k{i}: {rows.schema[f'k{i}'].dataType.simpleString()}" for i in range(len(kept)))
    ordered.mapInArrow(encode, f"{_SEGMENT}, keys array<struct<{fields}>>").write.option("compression", "zstd").parquet(f"{folder}/segments")
    # One row for each task that wrote segments.
    totals = docs.sparkSession.read.parquet(f"{folder}/segments").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start")).coalesce(1).write.parquet(f"{folder}/parts")


def _segments(spark: SparkSession, folder: str) -> DataFrame:
    """The stored segments with ``start``, the number of ids before them. ``parts`` has a row for each writing task."""
    bound_batches(spark)
    parts = F.broadcast(spark.read.parquet(f"{folder}/parts"))
    return spark.read.parquet(f"{folder}/segments").join(parts, "part").withColumn("start", F.col("part_start") + F.col("before"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a token folder: ``key`` (the columns of its order), start (ids of all documents
    before it), n_tokens (with the end id) and ids (binary, little-endian unsigned 32-bit numbers)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                lengths = np.array(batch.column("lengths")[n].as_py(), np.int64)
                starts = np.cumsum(lengths) - lengths
                ids = ids_at(batch.column("levels")[n].as_py(), np.arange(int(lengths.sum())))
                raw = ids.astype("<u4").tobytes()
                texts = pa.array([raw[4 * a : 4 * (a + c)] for a, c in zip(starts.tolist(), lengths.tolist())], pa.binary())
                columns = [batch.column("keys")[n].values, pa.array(starts + batch.column("start")[n].as_py()), pa.array(lengths), texts]
                yield pa.RecordBatch.from_arrays(columns, ["key", "start", "n_tokens", "ids"])

    segments = _segments(spark, folder).select("start", "lengths", "levels", "keys")
    key = segments.schema["keys"].dataType.elementType.simpleString()
    return segments.mapInArrow(decode, f"key {key}, start long, n_tokens long, ids binary")


def tokens_at(spark: SparkSession, folder: str, positions: DataFrame, position: str = "position") -> DataFrame:
    """The token id at each distinct position of the whole sequence: ``position`` and ``token_id``.

    Positions outside the sequence and nulls give no row. Only the asked tokens are decoded.
    """

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                places = np.array(batch.column("places")[n].as_py(), np.int64)
                ids = ids_at(batch.column("levels")[n].as_py(), places)
                yield pa.RecordBatch.from_arrays([pa.array(places + batch.column("start")[n].as_py()), pa.array(ids.astype(np.int64))], ["position", "token_id"])

    segments = _segments(spark, folder)
    stretch = lambda c: F.floor(c / F.lit(STRETCH)).cast("long")
    last = F.col("start") + F.col("n_tokens") - 1
    held = segments.select("part", "before", "start", last.alias("last"), F.explode(F.sequence(stretch(F.col("start")), stretch(last))).alias("_stretch"))
    asked = positions.select(F.col(f"`{position}`").cast("long").alias("_at")).distinct().withColumn("_stretch", stretch(F.col("_at")))
    inside = (asked["_stretch"] == held["_stretch"]) & F.col("_at").between(F.col("start"), F.col("last"))
    # A segment has no more distinct places than ids, which bounds each list.
    places = asked.join(held, inside).groupBy("part", "before").agg(F.collect_list(F.col("_at") - F.col("start")).alias("places"))
    return segments.join(places, ["part", "before"]).select("start", "levels", "places").mapInArrow(look_up, "position long, token_id long")
