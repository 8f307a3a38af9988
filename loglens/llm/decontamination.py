"""Finds benchmark questions in documents, also with other numbers, names or units.

Windows of a document's words, in any case, are joined by hash with those of the benchmark: equal
ones are a match whatever stands around them. To find questions with exchanged values, texts also
become templates: numbers, capitalised words and units are replaced by typed placeholders and other
words are lower-cased. Where windows of templates are equal, what stood in the placeholders must map
one to one from question to document, so that a chance mix of the same words is not found. Such
windows need enough unreplaced words, and names are known by their capital: exchanged values in a
text of another case are found only where no name stands.

Document windows pass a bitmap of fixed size before the join, so only those that may match are
shuffled. A larger benchmark fills the bitmap and costs rows, never matches.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.storage import written
from loglens.llm.textblocks import Words, blocks, large_texts, span_hashes, window_hashes, windows_within

WINDOW = 10  # template words of a window
LEAST_PLAIN = 6  # of them unreplaced where values are exchanged; shorter questions need this share
LEAST_WORDS = 5  # shorter benchmark texts are not searched
BITMAP_BITS = 22

#: Words that measure something and may be exchanged in a question.
UNITS = (
    "mm", "cm", "m", "km", "mg", "g", "kg", "ml", "l", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles",
    "meter", "meters", "metre", "metres", "gram", "grams", "liter", "liters", "litre", "litres", "pound", "pounds", "ounce",
    "ounces", "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months",
    "year", "years", "cent", "cents", "dollar", "dollars", "euro", "euros", "percent", "degree", "degrees",
)

_OUTSIDE = np.array([not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128) for b in range(256)])
_NUMBER, _NAME, _UNIT = np.uint64(11), np.uint64(13), np.uint64(17)
_ROWS = "size int, verbatim boolean, window long, place long, slots array<long>"


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer("".join(UNITS).encode(), np.uint8)
    ends = np.cumsum([len(u) for u in UNITS])
    return np.sort(span_hashes(data, ends - [len(u) for u in UNITS], ends, True))


def template(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template word hashes, the hashes of the original words and which words were replaced."""
    own = words.hashes(fold_case=True)
    lead = words.data[words.start] if len(words.start) else np.zeros(0, np.uint8)
    digit, capital = (lead >= 48) & (lead <= 57), (lead >= 65) & (lead <= 90)
    unit = np.isin(own, _unit_hashes())
    out = np.where(digit, _NUMBER, np.where(unit, _UNIT, np.where(capital, _NAME, own)))
    return out, own, digit | capital | unit


def _windows(texts: DataFrame, key: str, text: str, sizes: Sequence[int], bitmap: np.ndarray | None) -> DataFrame:
    """Windows of each text: key, size, whether of its own words, hash, first word and the words in placeholders.

    Without a bitmap, a text shorter than the largest size gives one window of its own length.
    """
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed = shared.value
        for batch in batches:
            for first, end, data, bounds in blocks(large_texts(batch.column(1))):
                words = Words(data, bounds, _OUTSIDE)
                shape, own, replaced = template(words)
                plain = np.concatenate([[0], np.cumsum(~replaced)])
                length = np.diff(words.first)
                for size, verbatim in itertools.product(sizes, (True, False)):
                    hashes = window_hashes(own if verbatim else shape, size)
                    take = windows_within(words.first, size)
                    if not verbatim:
                        unreplaced = plain[size:][: len(take)] - plain[:-size][: len(take)]
                        take &= (unreplaced >= -(-size * LEAST_PLAIN // WINDOW)) & (unreplaced < size)
                    if allowed is not None:
                        take &= allowed[(hashes & np.uint64(len(allowed) - 1)).astype(np.int64)]
                    at = np.flatnonzero(take)
                    if allowed is None and size < max(sizes):
                        at = at[length[words.doc[at]] == size]
                    if not len(at):
                        continue
                    slots = [[] if verbatim else own[a : a + size][replaced[a : a + size]].view(np.int64) for a in at.tolist()]
                    doc = words.doc[at]
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).slice(first, end - first).take(pa.array(doc)), pa.array(np.full(len(at), size), pa.int32()),
                        pa.array(np.full(len(at), verbatim)), pa.array(hashes[at].view(np.int64)), pa.array(at - words.first[doc]),
                        pa.array(slots, pa.list_(pa.int64())),
                    ], [key, "size", "verbatim", "window", "place", "slots"])

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, text).mapInArrow(cut, f"`{key}` {kind}, {_ROWS}")


def _one_to_one(pairs) -> object:
    """Whether pairs (question word, document word) map each word to one other, both ways."""
    count = F.size(F.array_distinct(pairs))
    return (count == F.size(F.array_distinct(pairs["asked"]))) & (count == F.size(F.array_distinct(pairs["found"])))


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """Documents that hold a benchmark text or a part of it, one row for each pair.

    Returns doc_id, item_id, n_windows (matching windows of ten words), first_place (the
    document's word where they begin) and exact (a passage without exchanged values). Repeated
    rows count once for their id. Null and empty texts match nothing, nor do benchmark texts of
    under five words.
    """
    items = benchmark.select(F.col(item_id).alias("_item"), F.col(item_text).alias("_text"))
    asked = written(_windows(items, "_item", "_text", range(LEAST_WORDS, WINDOW + 1), None), "benchmark-windows")
    bits = asked.select(F.col("window").bitwiseAND((1 << BITMAP_BITS) - 1).alias("bit")).distinct().toArrow()["bit"].to_numpy()
    bitmap = np.zeros(1 << BITMAP_BITS, bool)
    bitmap[bits] = True
    sizes = sorted(r["size"] for r in asked.select("size").distinct().collect()) or [WINDOW]
    found = _windows(docs.select(F.col(doc_id).alias("_doc"), F.col(text).alias("_text")), "_doc", "_text", sizes, bitmap)
    asked = asked.withColumnsRenamed({"place": "_asked_place", "slots": "_asked_slots"})
    pairs = F.transform(F.arrays_zip(F.col("_asked_slots").alias("asked"), F.col("slots").alias("found")), lambda p: p)
    both = found.join(asked, ["size", "verbatim", "window"]).where(F.size("slots") == F.size("_asked_slots")).withColumn("_pairs", pairs)
    exchanged = F.filter("_pairs", lambda p: p["asked"] != p["found"])
    both = both.withColumn("_exchanged", exchanged).where(F.col("verbatim") | (F.size("_exchanged") > 0))
    fits = ~F.col("verbatim") & _one_to_one(F.col("_pairs"))
    # Windows of one passage keep their distance between document and question: judge their exchanged values together.
    passage = both.groupBy("_doc", "_item", (F.col("place") - F.col("_asked_place")).alias("_shift")).agg(
        F.collect_set(F.when(F.col("verbatim"), F.col("place"))).alias("_same_places"),
        F.collect_set(F.when(fits, F.col("place"))).alias("_other_places"),
        F.array_distinct(F.flatten(F.collect_set(F.when(fits, F.col("_exchanged"))))).alias("_exchanged"),
        F.min("verbatim").alias("_exact"),
    )
    places = F.when(_one_to_one(F.col("_exchanged")), F.array_union("_same_places", "_other_places")).otherwise(F.col("_same_places"))
    return passage.withColumn("_places", places).where(F.size("_places") > 0).groupBy(F.col("_doc").alias(doc_id), F.col("_item").alias(item_id)).agg(
        F.sum(F.size("_places")).alias("n_windows"), F.min(F.array_min("_places")).alias("first_place"), F.max("_exact").alias("exact"),
    )
