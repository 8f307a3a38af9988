"""A manifest of digests over a dataset, by which any row can be checked against one root.

Rows are the leaves of one tree for each group (such as a language), in a given order. Every eight
neighbours become the digest of their digests, until one is left; the groups' roots are the leaves
of a last tree in the same way.

The trees are stored as blocks of 512 aligned leaves with all nodes above them. A block's nodes lie
in the van Emde Boas order: the tree is cut at half its height, the upper half comes first, then
each lower subtree, and each part is laid out likewise. A path from a leaf to the root thus touches
few memory lines, whatever their size, and a node's address follows from its level and place alone.
The roots of the blocks are the leaves of the next level of blocks, so each task handles one block
at a time and trees of any size take a few rounds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.ranking import in_ranges, with_totals
from loglens.llm.storage import bound_batches

ARITY = 8
HEIGHT = 3  # levels above the leaves of a full block
BLOCK = ARITY**HEIGHT
HEX = 64  # characters of a digest

_STEP = "struct<before: string, after: string>"


def leaf_digest(*columns: str | Column) -> Column:
    """SHA-256 of the values on end, each as its byte count, a colon and its text; ``-`` stands for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


@lru_cache(maxsize=HEIGHT + 1)
def addresses(levels: int) -> tuple[np.ndarray, ...]:
    """Where a full tree of so many levels keeps its nodes: for each level from the root down, in order."""
    if levels == 1:
        return (np.zeros(1, np.int64),)
    top = levels // 2
    upper, lower = addresses(top), addresses(levels - top)
    first, size = sum(len(a) for a in upper), sum(len(a) for a in lower)
    subtree = first + size * np.arange(ARITY**top)[:, None]
    return (*upper, *[(subtree + a).ravel() for a in lower])


def node_counts(leaves: int, block: int) -> list[int]:
    """Nodes on each level of a block, from the leaves up.

    A tree's first block ends as soon as one node is left; if there are others, it is full and that
    is at the full height. The others are always raised to the full height.
    """
    counts = [leaves]
    while counts[-1] > 1 or block and len(counts) <= HEIGHT:
        counts.append(-(-counts[-1] // ARITY))
    return counts


def store_block(leaves: str, block: int) -> tuple[bytes, str]:
    """The stored nodes over some leaves, and their root. Digests are hexadecimal text on end."""
    counts = node_counts(len(leaves) // HEX, block)
    places = addresses(len(counts))
    nodes = np.zeros((sum(len(p) for p in places), 32), np.uint8)
    level = leaves
    for step, (count, place) in enumerate(zip(counts, reversed(places))):
        if step:
            level = "".join(sha256(level[i : i + ARITY * HEX].encode()).hexdigest() for i in range(0, len(level), ARITY * HEX))
        nodes[place[:count]] = np.frombuffer(bytes.fromhex(level), np.uint8).reshape(-1, 32)
    return nodes.tobytes(), level


def stored_levels(nodes: bytes, leaves: int, block: int) -> list[str]:
    """The digests on each level of a stored block, from the leaves up."""
    counts = node_counts(leaves, block)
    stored = np.frombuffer(nodes, np.uint8).reshape(-1, 32)
    return [stored[place[:count]].tobytes().hex() for count, place in zip(counts, reversed(addresses(len(counts))))]


def siblings(levels: list[str], leaf: int) -> list[tuple[str, str]]:
    """The digests before and after the path from a leaf to the block's root, from the leaves up."""
    steps = []
    for level in levels[:-1]:
        first = leaf - leaf % ARITY
        steps.append((level[first * HEX : leaf * HEX], level[(leaf + 1) * HEX : (first + ARITY) * HEX]))
        leaf //= ARITY
    return steps


def fold(leaf: str, steps: list[tuple[str, str]]) -> str:
    """The root that a leaf and its siblings lead to."""
    for before, after in steps:
        leaf = sha256(f"{before}{leaf}{after}".encode()).hexdigest()
    return leaf


def _store_blocks(entries: DataFrame, path: str) -> DataFrame:
    """Write the blocks over entries of tree, place, digest and item; return them."""
    fields = "tree string, block long, leaves int, nodes binary, root string"

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column("block").to_pylist()
            made = [store_block(text, b) for text, b in zip(batch.column("digests").to_pylist(), blocks)]
            counts = [len(text.as_py()) // HEX for text in batch.column("digests")]
            columns = [batch.column("tree"), batch.column("block"), pa.array(counts, pa.int32()), pa.array([n for n, _ in made], pa.binary()),
                       pa.array([r for _, r in made], pa.string()), batch.column("items")]
            yield pa.RecordBatch.from_arrays(columns, ["tree", "block", "leaves", "nodes", "root", "items"])

    block = F.floor(F.col("place") / F.lit(BLOCK)).cast("long").alias("block")
    grouped = entries.groupBy("tree", block).agg(F.array_sort(F.collect_list(F.struct("place", "digest", "item"))).alias("_rows"))
    ready = grouped.select("tree", "block", F.array_join(F.col("_rows")["digest"], "").alias("digests"), F.col("_rows")["item"].alias("items"))
    blocks = ready.mapInArrow(build, f"{fields}, items {ready.schema['items'].dataType.simpleString()}")
    blocks.write.option("compression", "zstd").parquet(path)
    return entries.sparkSession.read.schema(blocks.schema).parquet(path)


def _raise(entries: DataFrame, folder: str, level: int) -> int:
    """Store levels of blocks until every tree has a single root; return the number of the next level."""
    while True:
        blocks = _store_blocks(entries, f"{folder}/blocks-{level}")
        level += 1
        if not blocks.where(F.col("block") > 0).select("block").take(1):
            return level
        entries = blocks.select("tree", F.col("block").alias("place"), F.col("root").alias("digest"), F.struct("tree", "block").alias("item"))


def write_manifest(leaves: DataFrame, folder: str, digest: str = "leaf", tree: str = "lang", order: Iterable[str] = ("doc_id",)) -> None:
    """Store the trees over ``leaves`` in a new folder.

    ``leaves`` has the column ``digest`` (see :func:`leaf_digest`) and is read several times, so it
    should be a written table. There is a tree for each value of ``tree``, null included; its leaves
    follow ``order``, nulls first, and equal ones the digest. Repeated rows are leaves of their own.
    All columns are stored with their leaf, whatever their names. An empty table gives an empty
    manifest.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))  # null sorts before all texts
    rows = leaves.select(key.alias("tree"), F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(order)]).alias("key"),
                         F.col(digest).alias("digest"), F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("item"))
    ranges = in_ranges(rows, ["tree"], ["key", "digest"], "manifest-leaves")
    top = _raise(with_totals(ranges, ["tree"], place=F.lit(1)).select("tree", "place", "digest", "item"), folder, 0)
    roots = leaves.sparkSession.read.parquet(f"{folder}/blocks-{top - 1}")
    roots = roots.select(F.lit("").alias("all"), "tree", F.col("root").alias("digest"), F.struct("tree", "block").alias("item"))
    ranked = with_totals(in_ranges(roots, ["all"], ["tree"], "manifest-roots"), ["all"], place=F.lit(1))
    end = _raise(ranked.select(F.col("all").alias("tree"), "place", "digest", "item"), folder, top)
    levels = leaves.sparkSession.createDataFrame([(top, end)], "group_levels int, levels int")
    levels.coalesce(1).write.parquet(f"{folder}/levels")


def check_leaves(spark: SparkSession, folder: str, digest: str = "leaf", claimed: str | None = None) -> DataFrame:
    """Fold each leaf of a stored manifest with its siblings and compare the outcome with the root.

    Returns a row for each leaf: ``item`` (its stored columns), group_root, root, proof_sha256 (of all
    sibling digests from the leaf up, left to right), folded_root and verified. ``claimed`` names a
    stored column with the digests to be checked; by default these are the manifest's own. A null
    claim is no claim and stands for the manifest's own digest.
    """
    bound_batches(spark)
    top, end = spark.read.parquet(f"{folder}/levels").first()
    read = lambda level: spark.read.parquet(f"{folder}/blocks-{level}")
    groups = read(top - 1).select("tree", F.col("root").alias("group_root"))
    paths = read(end - 1).select("tree", "block", F.array().cast(f"array<{_STEP}>").alias("path"))

    def children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                levels = stored_levels(row["nodes"], row["leaves"], row["block"])
                above = [(s["before"], s["after"]) for s in row["path"]]
                steps = [[{"before": a, "after": b} for a, b in siblings(levels, i) + above] for i in range(row["leaves"])]
                columns = [pa.array([x[k] for x in row["items"]], t) for k, t in (("tree", pa.string()), ("block", pa.int64()))]
                kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
                yield pa.RecordBatch.from_arrays([*columns, pa.array(steps, kind)], ["tree", "block", "path"])

    for level in range(end - 1, 0, -1):
        paths = read(level).join(paths, ["tree", "block"]).mapInArrow(children, f"tree string, block long, path array<{_STEP}>")

    def proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column("items")
            for n, row in enumerate(batch.drop_columns(["items"]).to_pylist()):
                levels = stored_levels(row["nodes"], row["leaves"], row["block"])
                above = [(s["before"], s["after"]) for s in row["path"]]
                proof, folded = [], []
                for i, claim in enumerate(row["claims"]):
                    steps = siblings(levels, i) + above
                    proof.append(sha256("".join([a + b for a, b in steps]).encode()).hexdigest())
                    folded.append(fold(claim, steps))
                names = ["item", "group_root", "proof_sha256", "folded_root"]
                yield pa.RecordBatch.from_arrays([items[n].values, pa.array([row["group_root"]] * len(proof), pa.string()), pa.array(proof, pa.string()), pa.array(folded, pa.string())], names)

    leaves = read(0)
    own = F.col("items")[digest]
    claims = F.transform(F.arrays_zip(F.col("items")[claimed].alias("c"), own.alias("o")), lambda x: F.coalesce(x["c"], x["o"])) if claimed else own
    found = leaves.join(paths, ["tree", "block"]).join(groups, "tree").select("block", "leaves", "nodes", "path", "group_root", claims.alias("claims"), "items")
    item = leaves.schema["items"].dataType.elementType.simpleString()
    checked = found.mapInArrow(proofs, f"item {item}, group_root string, proof_sha256 string, folded_root string")
    root = read(end - 1).select("root").first()
    return checked.withColumn("root", F.lit(root["root"] if root else None).cast("string")).withColumn("verified", F.col("folded_root") == F.col("root"))
