"""The prefix trie of branched conversations, without writing any of them out.

A branch takes the first turns of a base conversation and goes on with its own later turns. Each
prefix of it is known by a fingerprint: the sum of its turns' hashes, each times a power of a base
modulo a prime. Such fingerprints can be joined like the texts that they stand for. With the
products of every stored conversation at hand, the product of the base's head and of the branch's
own suffix, moved to its new place, gives all prefixes of the branch. Only turn references and
numbers are shuffled, never texts.

Prefixes with equal fingerprints form a node. Each member refers to the stored turn that it ends
with, and these turns' SHA-256 digests must agree; as this holds at every depth, whole prefixes agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.llm.ranking import in_ranges, with_totals
from loglens.llm.storage import written

PRIME = 2**31 - 1
BASES = (16807, 48271, 69621, 950706376)  # multipliers of full period modulo the prime
LANES = range(len(BASES))
NODE = ["depth", *[f"f{k}" for k in LANES]]


@F.pandas_udf(T.StructType([T.StructField(f"b{k}", T.LongType()) for k in LANES]))
def _powers(exponent: pd.Series) -> pd.DataFrame:
    """Each base to the given power, which may be negative."""
    left = exponent.to_numpy(np.int64) % (PRIME - 1)
    out = {}
    for k, base in enumerate(BASES):
        value, bits = np.ones(len(left), np.int64), left
        while bits.any():
            value = np.where(bits & 1, value * base % PRIME, value)
            base, bits = base * base % PRIME, bits >> 1
        out[f"b{k}"] = value
    return pd.DataFrame(out)


def stored_turns(conversations: DataFrame) -> DataFrame:
    """Every turn with its place in its conversation (from 0), its length and digest, its own term
    ``t`` of the fingerprint and the sum ``h`` of the terms before it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.left(text, F.lit(64)).alias("opening"),
        F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256).alias("digest"), F.char_length(text).cast("long").alias("chars"),
    )
    ranges = in_ranges(written(turns, "turn-digests"), ["conv_id"], ["turn", "role", "opening", "digest"], "turn-ranges").drop("turn", "role", "opening")
    placed = with_totals(ranges, ["conv_id"], place=F.lit(1)).withColumn("_power", _powers("place"))
    value = lambda k: F.conv(F.substring("digest", 1 + 8 * k, 8), 16, 10).cast("long") % PRIME
    terms = placed.select("conv_id", "_range", "_row", "place", "digest", "chars", *[(value(k) * F.col("_power")[f"b{k}"] % PRIME).alias(f"t{k}") for k in LANES])
    summed = with_totals(written(terms, "turn-terms"), ["conv_id"], **{f"h{k}": F.col(f"t{k}") for k in LANES})
    return written(summed.drop("_range", "_row").withColumns({f"h{k}": F.col(f"h{k}") % PRIME for k in LANES}), "turns")


def _branches(turns: DataFrame, base: Column, head: Column, longest_head: int) -> DataFrame:
    """For each conversation: its base's first turns, and how its own later turns are moved and joined to them."""
    checked = F.when(head <= longest_head, head).otherwise(F.raise_error(F.lit(f"a head has more than {longest_head} turns")))
    near = F.when(F.col("place") <= longest_head, F.struct("place", "chars", *[f"{x}{k}" for x in "ht" for k in LANES]))
    all_ = turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("own"), F.array_sort(F.collect_list(near)).alias("near"))
    bases = all_.select(F.col("conv_id").alias("base"), F.col("near").alias("base_turns"))
    joined = all_.withColumns({"base": base.cast("long"), "head": checked.cast("int")}).join(bases, "base", "left")
    taken = F.slice(F.coalesce("base_turns", F.array().cast(bases.schema["base_turns"].dataType)), F.lit(1), F.col("head"))
    joined = joined.withColumn("taken", taken).withColumn("size", F.size("taken")).withColumn("_power", _powers(F.col("size") - F.col("head")))
    last, after = F.get("taken", F.col("size") - 1), F.get("near", F.col("head"))
    return joined.select(
        "conv_id", "base", "head", "taken", "size", (F.col("size") + F.greatest(F.col("own") - F.col("head"), F.lit(0))).alias("turns"),
        *[F.coalesce((last[f"h{k}"] + last[f"t{k}"]) % PRIME, F.lit(0)).alias(f"g{k}") for k in LANES],
        *[F.coalesce(after[f"h{k}"], F.lit(0)).alias(f"d{k}") for k in LANES], *[F.col("_power")[f"b{k}"].alias(f"b{k}") for k in LANES],
    )


def _members(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """A row for each prefix of each branch: its fingerprint ``f``, its parent's ``p``, and the stored turn that it ends with."""
    columns = ["conv_id", *NODE, *[f"p{k}" for k in LANES], "chars", "ref_conv", "ref_place", "ends"]
    none = F.lit(None).cast("long")
    ends = F.col("depth") == F.col("turns")
    root = branches.withColumns({"depth": F.lit(0).cast("long"), "chars": F.lit(0).cast("long"), "ref_conv": none, "ref_place": none,
                                 **{f"f{k}": F.lit(0).cast("long") for k in LANES}, **{f"p{k}": none for k in LANES}})
    head = branches.select("conv_id", "base", "turns", F.explode("taken").alias("_t")).select(
        "conv_id", "turns", (F.col("_t.place") + 1).alias("depth"), "_t.chars", F.col("base").alias("ref_conv"), F.col("_t.place").alias("ref_place"),
        *[((F.col(f"_t.h{k}") + F.col(f"_t.t{k}")) % PRIME).alias(f"f{k}") for k in LANES], *[F.col(f"_t.h{k}").alias(f"p{k}") for k in LANES],
    )
    later = turns.join(branches.drop("taken", "base"), "conv_id").where(F.col("place") >= F.col("head"))
    moved = lambda k: (F.col(f"g{k}") + F.col(f"b{k}") * F.pmod(F.col(f"h{k}") - F.col(f"d{k}"), F.lit(PRIME))) % PRIME
    own = later.withColumns({f"p{k}": moved(k) for k in LANES}).withColumns({
        **{f"f{k}": (F.col(f"p{k}") + F.col(f"b{k}") * F.col(f"t{k}") % PRIME) % PRIME for k in LANES},
        "depth": F.col("size") + F.col("place") - F.col("head") + 1, "ref_conv": F.col("conv_id"), "ref_place": F.col("place"),
    })
    parts = [part.withColumn("ends", ends).select(*columns) for part in (root, head, own)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _verify(members: DataFrame, turns: DataFrame) -> None:
    """Stop if members of one node end with turns of different digests."""
    refs = members.where(F.col("depth") > 0).select(*NODE, "ref_conv", "ref_place").distinct()
    digests = turns.select(F.col("conv_id").alias("ref_conv"), F.col("place").alias("ref_place"), "digest")
    apart = refs.join(digests, ["ref_conv", "ref_place"]).groupBy(*NODE).agg(F.min("digest").alias("a"), F.max("digest").alias("b"))
    if apart.where(F.col("a") != F.col("b")).take(1):
        raise RuntimeError("two different prefixes have one fingerprint; take other bases")


def _end_digests(members: DataFrame) -> DataFrame:
    """For each node, the SHA-256 of the ids that end there, ascending and comma-joined.

    Ranges of ids are joined side by side; their texts then pass through one hash in order, a batch
    at a time, so a node with very many ids needs no more memory.
    """
    ends = members.where("ends").select(*NODE, "conv_id")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    chunks = in_ranges(ends, NODE, ["conv_id"], "ends").groupBy(*NODE, "_range").agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None

        def done(rows: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array([r[0][i] for r in rows], pa.int64()) for i in range(len(NODE))]
            return pa.RecordBatch.from_arrays([*columns, pa.array([r[1].hexdigest() for r in rows], pa.string())], [*NODE, "ends_sha256"])

        for batch in batches:
            finished = []
            for *key, text in zip(*[batch.column(c).to_pylist() for c in (*NODE, "ids")]):
                if key == node:
                    running.update(b",")
                else:
                    if running:
                        finished.append((node, running))
                    node, running = key, sha256()
                running.update(text.encode())
            yield done(finished)
        if running:
            yield done([(node, running)])

    ordered = chunks.repartition(*NODE).sortWithinPartitions(*NODE, "_range").select(*NODE, "ids")
    return ordered.mapInArrow(digest, ", ".join(f"{c} long" for c in NODE) + ", ends_sha256 string")


def prefix_trie(conversations: DataFrame, base: Column, head: Column, longest_head: int) -> DataFrame:
    """The nodes of the trie over all branches.

    ``conversations`` has conv_id, turn, role and text. Turns ascend by turn, null first; equal ones
    by role, then the text's first 64 characters, then a digest. A null role or text is empty, and
    rows without conv_id belong to no conversation. Branch ``conv_id`` takes the first ``head`` turns
    (at most ``longest_head``) of conversation ``base``, as many as that has, and then its own turns
    after its first ``head``. Both are columns computed from conv_id.

    Each node is a distinct sequence of turns that a branch starts with. A row has conv_id (its
    smallest member), depth (turns in it), parent_conv_id (the parent's conv_id; null at the root),
    n_convs (members), n_children, n_leaves (childless nodes in its subtree, itself included),
    saved_chars (characters that its subtree need not store again) and ends_sha256 (of the ids of the
    branches that end there). An empty table has no nodes.

    Sums over subtrees need no walk along the tree. A conversation is the smallest member of a run of
    nodes on its own path. Below a node lie the whole runs of its other members, and what is left of
    the run that it lies on itself.
    """
    turns = stored_turns(conversations)
    branches = written(_branches(turns, base, head, longest_head), "branches")
    members = written(_members(turns, branches), "members")
    _verify(members, turns)
    size = {"n_convs": F.count(F.lit(1)), "chars": F.max("chars"), "_ends": F.count_if("ends"), **{f"p{k}": F.max(f"p{k}") for k in LANES}}
    nodes = members.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), *[v.alias(n) for n, v in size.items()])
    nodes = nodes.withColumns({"_saved": (F.col("n_convs") - 1) * F.col("chars"), "_leaf": (F.col("_ends") == F.col("n_convs")).cast("long")})
    nodes = in_ranges(written(nodes, "nodes"), ["conv_id"], ["depth"], "node-ranges")

    runs = nodes.groupBy("conv_id").agg(F.sum("_saved").alias("_saved"), F.sum("_leaf").alias("_leaf"))
    below = members.select("conv_id", *NODE).join(runs, "conv_id").groupBy(*NODE).agg(F.sum("_saved").alias("_below"), F.sum("_leaf").alias("n_leaves"))
    parent = [F.col("depth") - 1, *[F.col(f"p{k}") for k in LANES]]
    children = nodes.where(F.col("depth") > 0).groupBy(*[c.alias(n) for n, c in zip(NODE, parent)]).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(*[F.col(c).alias(f"_{c}") for c in NODE], F.col("conv_id").alias("parent_conv_id"))
    is_parent = [c == F.col(f"_{n}") for n, c in zip(NODE, parent)]
    found = with_totals(nodes, ["conv_id"], _above=F.col("_saved")).join(parents, is_parent, "left")
    found = found.join(below, NODE).join(children, NODE, "left").join(_end_digests(members), NODE, "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves",
        (F.col("_below") - F.col("_above")).alias("saved_chars"), F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
