"""Near-duplicate groups by SuperMinHash signatures, banding and verification on whole sets.

Documents with equal shingle sets form a class with one representative. Representatives that share
a band of their signatures are candidates. Within a band's bucket not all pairs are formed: each
representative is first compared with one other, then with the largest group that has formed in
its buckets, and only groups that are still apart are compared in full, if short sketches of the
signatures leave it open that they are similar. Group members are compared
in blocks, on both sides, so neither a bucket nor a group has to fit into one task. Every link is confirmed on the
full shingle sets.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.components import connected_components
from loglens.llm.membership import split_by_ids
from loglens.llm.shards import pack, unpack
from loglens.llm.storage import written
from loglens.llm.superminhash import SKETCH_BITS, SLOTS, band_keys, most_different, signatures, sketches
from loglens.llm.textblocks import Words, blocks, large_texts, mix, window_hashes

SHINGLE = 5
PERCENT = 80
# With 60 bands and independent slots, a pair at 80 percent is missed less than once in a million times.
# The slots of very small sets depend on each other, so their pairs are missed more often.
BAND_ROWS = 7
BLOCK = 1_000_000  # shingles of group members, and of probes, that one comparison holds on average
SET_BYTES = 5  # of each shingle hash kept for comparisons
SKETCHED = 16  # members of a group in one bucket whose sketches are looked at; larger groups are always compared


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """The distinct shingles of each text: sorted hashes. Shorter texts are one shingle as a whole."""
    words = Words(data, bounds)
    hashes = words.hashes(fold_case=True)
    windows = window_hashes(hashes, size)
    sets = []
    for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
        if 0 < b - a < size:
            sets.append(mix(window_hashes(hashes[a:b], b - a) ^ np.uint64(b - a)))
        else:
            sets.append(np.unique(windows[a : max(a, b - size + 1)]))
    return sets


def _signed(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, the number of shingles, two fingerprints of the set, its band keys and its sketch."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in blocks(large_texts(batch.column(1))):
                sets = shingle_sets(data, bounds, size)
                count = np.array([len(s) for s in sets])
                start = np.concatenate([[0], np.cumsum(count)])
                every = np.concatenate(sets)
                prints = [np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(every ^ np.uint64(salt)))])[start]) for salt in (1, 2)]
                table = signatures(every, start)
                lists = [pa.FixedSizeListArray.from_arrays(pa.array(t.view(np.int64).ravel()), t.shape[1]).cast(pa.list_(pa.int64())) for t in (band_keys(table, BAND_ROWS), sketches(table))]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, end - first), pa.array(count, pa.int64()), *[pa.array(p.view(np.int64)) for p in prints], *lists,
                ], ["id", "n_shingles", "print1", "print2", "bands", "sketch"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"id {kind}, n_shingles long, print1 long, print2 long, bands array<long>, sketch array<long>")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """The packed shingle set of each text and its size: id, n, items."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in blocks(large_texts(batch.column(1))):
                sets = shingle_sets(data, bounds, size)
                items = [pack(s)[: SET_BYTES * len(s)] for s in sets]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array([len(s) for s in sets], pa.int64()), pa.array(items, pa.binary())], ["id", "n", "items"])

    return docs.mapInArrow(cut, f"id {docs.schema['id'].dataType.simpleString()}, n long, items binary")


def _items(packed: bytes) -> np.ndarray:
    size = len(packed) // SET_BYTES
    return unpack(packed + bytes((8 - SET_BYTES) * size), np.uint64)


def _links(probes: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Probes (id, group, n) that are similar enough to a member (id, group, n) of the group: a, b.

    ``n`` is the size of the set. Both sides go through the same joins as one table, which keeps the plan small.
    """
    asked = F.col("asked")
    sides = probes.select("id", "group", "n", F.lit(True).alias("asked")).union(members.select("id", "group", "n", F.lit(False)))
    held = lambda side, name: F.ceil(F.sum(F.when(side, F.col("n"))) / BLOCK).alias(name)
    sizes = sides.groupBy("group").agg(held(asked, "slices"), held(~asked, "parts")).where("slices > 0 and parts > 0")
    own = F.pmod(F.xxhash64("id"), F.when(asked, F.col("slices")).otherwise(F.col("parts")))
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.when(asked, F.col("parts")).otherwise(F.col("slices")) - 1))
    tasks = 16 * int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    task = F.pmod(F.xxhash64("group", "part", "slice"), F.lit(tasks)).alias("task")
    dealt = sides.join(sizes.hint("merge"), "group").select("id", "group", "asked", own.alias("own"), each.alias("each"))
    dealt = dealt.withColumn("part", F.when(asked, F.col("each")).otherwise(F.col("own"))).withColumn("slice", F.when(asked, F.col("own")).otherwise(F.col("each")))
    dealt = dealt.join(sets.hint("merge"), "id").select(task, "group", "part", "slice", "asked", "id", "items")

    def compare(table: pa.Table) -> pa.Table:
        groups, questions = defaultdict(list), defaultdict(list)
        for i, (is_asked, *key) in enumerate(zip(*(table[c].to_pylist() for c in ("asked", "group", "part", "slice")))):
            (questions if is_asked else groups)[tuple(key)].append(i)
        found = []
        for key, rows in questions.items():
            own = groups.get(key, [])
            if not own:
                continue
            parts = [_items(table["items"][i].as_py()) for i in own]
            sizes = np.array([len(p) for p in parts])
            every = np.concatenate(parts)
            order = np.argsort(every, kind="stable")
            every, owner = every[order], np.repeat(np.arange(len(own)), sizes)[order]
            for i in rows:
                probe = _items(table["items"][i].as_py())
                low, high = np.searchsorted(every, probe, "left"), np.searchsorted(every, probe, "right")
                count = high - low
                at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                common = np.bincount(owner[at], minlength=len(own))
                similar = np.flatnonzero(100 * common >= percent * (sizes + len(probe) - common))
                if len(similar):
                    found.append((i, own[similar[0]]))
        return pa.table({c: table["id"].take(pa.array([pair[side] for pair in found], pa.int64())) for side, c in enumerate("ab")})

    kind = sets.schema["id"].dataType.simpleString()
    return dealt.groupBy("task").applyInArrow(compare, f"a {kind}, b {kind}")


def _may_be_similar(one: Column, other: Column, percent: int) -> Column:
    """Whether two sketches differ in no more slots than those of similar sets do."""
    words = -(-SLOTS // 64)
    differs = lambda i: reduce(Column.bitwiseOR, [one[i + words * b].bitwiseXOR(other[i + words * b]) for b in range(SKETCH_BITS)])
    return reduce(Column.__add__, [F.bit_count(differs(i)) for i in range(words)]) <= most_different(percent / 100)


def _grouped(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members (key, id, n) with their group after all links so far, and its size."""
    found = connected_components(links)
    groups = members.groupBy("id").agg(F.max("n").alias("n")).join(found.withColumnRenamed("node", "id").hint("merge"), "id", "left").select("id", "n", F.coalesce("component", "id").alias("group"))
    groups = groups.join(groups.groupBy("group").agg(F.count("*").alias("size")).hint("merge"), "group")
    return written(groups.select("id", "n", "group", "size"), "groups")


def _met(members: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members of buckets with their groups, and the groups of each bucket with their size and how many members it holds."""
    placed = members.select("key", "id").join(groups.hint("merge"), "id")
    return placed, placed.groupBy("key", "group").agg(F.first("size").alias("size"), F.count("*").alias("held"))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Group documents linked by a Jaccard similarity of word shingles of at least ``percent``.

    Words are lower-cased (A-Z). Returns doc_id, n_shingles and component_id, the smallest id that
    links lead to. One row for each input row; rows without words are linked with nothing, rows
    with equal ids stand for one document and a null id stays alone.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    signed = written(_signed(docs, shingle), "signatures")
    first = [F.first(c).alias(name) for c, name in (("n_shingles", "n"), ("bands", "bands"), ("sketch", "sketch"))]
    classes = signed.where("n_shingles > 0 and id is not null").groupBy("print1", "print2").agg(F.min("id").alias("id"), *first)
    classes = written(classes, "classes")
    banded = classes.select("id", "n", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("held"), F.min("id").alias("hub")).where("held > 1")
    members = written(banded.join(shared.hint("merge"), "key").select("key", "id", "n", "hub"), "buckets")
    candidates, _ = split_by_ids(docs, "id", members.select("id"))
    sets = written(_sets(candidates, shingle).dropDuplicates(["id"]), "sets")

    # First each one with the hub that it shares most bands with. A hub is its own group.
    is_hub = F.col("id") == F.col("group")
    best = Window.partitionBy("id", is_hub).orderBy(F.desc("bands"), "group")
    tries = members.groupBy("id", F.col("hub").alias("group")).agg(F.count("*").alias("bands"), F.max("n").alias("n"))
    tries = written(tries.withColumn("_r", F.row_number().over(best)).where("_r = 1").select("id", "group", "n"), "tries")
    links = written(_links(tries.where(~is_hub), tries.where(is_hub), sets, percent), "links")
    groups = _grouped(members, links)

    # Then with the largest group of each bucket that holds several.
    placed, met = _met(members, groups)
    largest = met.groupBy("key").agg(F.count("*").alias("groups"), F.max(F.struct("size", "group")).alias("largest")).where("groups > 1")
    largest = written(largest.select("key", "largest"), "largest")
    probes = placed.join(largest.hint("merge"), "key").where(F.col("group") != F.col("largest.group"))
    probes = written(probes.select("id", F.col("largest.group").alias("group"), "n").distinct(), "probes")
    links = written(links.union(_links(probes, groups, sets, percent)), "links")
    groups = _grouped(members, links)

    # Last with every group that is still apart. All of a bucket have met its largest group of before, unless that has grown since.
    placed, met = _met(members, groups)
    apart = met.groupBy("key").agg(F.count("*").alias("groups")).where("groups > 1").select("key")
    others = met.join(apart.hint("merge"), "key").join(largest.hint("merge"), "key")  # groups only merge, so these buckets had several before
    others = written(others.where(F.struct("size", "group") != F.col("largest")).drop("largest"), "others")
    own = members.select("key", "id").join(others.select("key").hint("merge"), "key", "left_semi")
    own = written(own.join(groups.hint("merge"), "id").join(classes.select("id", "sketch").hint("merge"), "id"), "apart")
    shown = own.join(others.where(F.col("held") <= SKETCHED).select("key", "group").hint("merge"), ["key", "group"], "left_semi")
    shown = shown.groupBy("key", "group").agg(F.collect_list("sketch").alias("sketches"))
    others = others.join(shown.hint("merge"), ["key", "group"], "left").select("key", F.col("group").alias("to"), F.struct("size", "group").alias("rank"), "sketches")
    alike = F.exists("sketches", lambda other: _may_be_similar(F.col("sketch"), other, percent))
    probes = own.join(others.hint("merge"), "key").where((F.struct("size", "group") < F.col("rank")) & (F.col("sketches").isNull() | alike))
    probes = written(probes.select("id", F.col("to").alias("group"), "n").distinct(), "probes")
    links = written(links.union(_links(probes, groups, sets, percent)), "links")
    groups = _grouped(members, links)

    found = classes.join(groups.select("id", "group"), "id", "left").select("print1", "print2", F.coalesce("group", "id").alias("component"))
    return signed.join(found, ["print1", "print2"], "left").select(
        F.col("id").alias(doc_id), "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The documents without all but one of each near-duplicate group, with all their columns.

    The smallest id of a group stays, once if several rows have it. Rows with a null id all stay.
    """
    groups = written(near_duplicate_groups(docs, doc_id, text, shingle, percent).select(F.col(doc_id).alias("_id"), "component_id"), "near-duplicates")
    marks = groups.where("_id is not null").groupBy("_id").agg(F.max(F.col("_id") != F.col("component_id")).alias("_drop"), F.count("*").alias("_rows"))
    marks = written(marks.where("_drop or _rows > 1"), "marks")
    listed, free = split_by_ids(docs, doc_id, marks.select("_id"))
    marked = listed.join(marks, listed[doc_id] == marks["_id"], "left")
    once, several = marked.where(marks["_rows"].isNull()), marked.where(~marks["_drop"])
    own = [listed[c] for c in docs.columns]
    return free.unionByName(once.select(own)).unionByName(several.select(own).dropDuplicates([doc_id]))
