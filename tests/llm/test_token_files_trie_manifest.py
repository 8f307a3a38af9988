"""Token files, conversation tries and dataset manifests against plain Python over the same rows."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglens.llm import jobs, merkle, prefix_trie, token_files
from loglens.llm.storage import new_folder
from tests.llm.conftest import texts_of
from tests.llm.test_against_brute_force import LOWER, compare

H = lambda *parts: sha256("".join(parts).encode()).hexdigest()


# Token files -------------------------------------------------------------------------------------


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=300), st.data())
def test_any_id_is_read_alone(ids, data):
    levels = token_files.encode_ids(np.array(ids, np.uint32))
    assert token_files.ids_at(levels, np.arange(len(ids))).tolist() == ids
    if ids:
        place = data.draw(st.integers(0, len(ids) - 1))
        assert token_files.ids_at(levels, np.array([place])).tolist() == [ids[place]]


def encoded(tables):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [(i, [*tokenizer.encode(t, add_special_tokens=False).ids, 1]) for i, t in texts_of(tables)]


def test_token_files(spark, tables):
    docs = encoded(tables)
    got = [tuple(r) for r in jobs.token_files_job(spark, tables).collect()]
    want = Counter((i, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for i, ids in docs)
    assert Counter((i, n, crc) for i, _, n, crc in got) == want
    at, last = 0, None
    for doc_id, start, n, _ in sorted(got, key=lambda r: r[1]):
        assert start == at and (last is None or doc_id is not None and doc_id >= last)
        at, last = at + n, doc_id


def test_single_tokens(spark, built, tmp_path):
    ids = [x for _, doc in sorted(encoded(built)) for x in doc]
    folder = new_folder(spark, "test-tokens")
    token_files.write_token_ids(spark.read.parquet(f"{built}/documents.parquet"), folder)
    asked = [0, 1, 1, 63, 64, len(ids) // 2, len(ids) - 1, len(ids), -1, None]
    found = token_files.tokens_at(spark, folder, spark.createDataFrame([(p,) for p in asked], "position long"))
    assert sorted(map(tuple, found.collect())) == [(p, ids[p]) for p in sorted({p for p in asked if p is not None and 0 <= p < len(ids)})]


def test_token_files_of_nothing(spark, nothing):
    assert jobs.token_files_job(spark, nothing).collect() == []


# Conversations -----------------------------------------------------------------------------------


def trie_of(rows):
    """Rebuild every branch and count its prefixes one by one."""
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        role, text = role or "", text or ""
        digest = H(str(len(role.encode())), ":", role, text)
        own[conv].append(((turn is not None, turn or 0), role, text[:64], digest, text))
    turns = {c: [(r[1], r[4]) for r in sorted(v)] for c, v in own.items()}
    nodes, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv in sorted(turns):
        head = zlib.crc32(str(conv).encode()) % 6
        branch = tuple(turns.get(conv - conv % 100, [])[:head] + turns[conv][head:])
        for depth in range(len(branch) + 1):
            nodes[branch[:depth]].append(conv)
            if depth:
                children[branch[: depth - 1]].add(branch[:depth])
        ends[branch].append(conv)
    leaves, saved = Counter(), Counter()
    for node, convs in nodes.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return [(convs[0], len(node), nodes[node[:-1]][0] if node else None, len(convs), len(children[node]), leaves[node], saved[node],
             H(",".join(map(str, ends[node])))) for node, convs in nodes.items()]


# Made-up turns: copies of whole conversations, a missing base, short and long ones, and odd values.
TURNS = [
    *[(c, t, "user" if t % 2 == 0 else "assistant", f"turn {t} {'b' * (c % 3 if t > 3 else 0)}é") for c in range(100, 140) for t in range(c % 9 + 1)],
    *[(c, t, "user", f"hi {t}") for c in (205, 206, 207, 299) for t in range(7)], *[(300, t, "user", "same") for t in range(500)],
    *[(c, t, "user", "same") for c in range(301, 320) for t in range(8)], (400, None, None, None), (400, 0, "user", "a"), (400, 0, "user", "a"), (400, 0, "a", ""), (401, 5, "", None),
]


@pytest.fixture
def made_up(tmp_path):
    columns = [pa.array(c, t) for c, t in zip(zip(*TURNS), (pa.int64(), pa.int64(), pa.string(), pa.string()))]
    pq.write_table(pa.table(columns, ["conv_id", "turn", "role", "text"]), tmp_path / "conversations.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("which", ["made_up", "odd", "sf0.01"])
def test_conversation_trie(spark, request, which):
    folder = request.getfixturevalue(which) if which == "made_up" else os.path.join(os.environ["TEST_DATA_DIR"], which)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder}")
    rows = pq.read_table(f"{folder}/conversations.parquet").select(["conv_id", "turn", "role", "text"])
    expected = trie_of(zip(*[c.to_pylist() for c in rows.columns]))
    compare(jobs.conversation_trie_job(spark, folder), expected)


def test_trie_of_nothing_and_clashing_columns(spark):
    schema = "conv_id long, turn long, role string, text string, depth string, place string, own string"
    made = lambda rows: prefix_trie.prefix_trie(spark.createDataFrame(rows, schema), F.col("conv_id"), F.lit(2), 2)
    assert made([]).collect() == []
    found = made([(1, 0, "user", "ab", "x", "y", "z"), (2, 0, "user", "ab", None, None, None), (None, 0, "user", "ab", None, None, None)]).collect()
    assert sorted((r["conv_id"], r["depth"], r["n_convs"], r["saved_chars"]) for r in found) == [(1, 0, 2, 2), (1, 1, 2, 2)]


def test_equal_fingerprints_of_different_turns_are_noticed(spark):
    turns = prefix_trie.stored_turns(spark.createDataFrame([(1, 0, "user", "a"), (2, 0, "user", "b")], "conv_id long, turn long, role string, text string"))
    same = {c: F.lit(1).cast("long") for c in prefix_trie.NODE}
    members = turns.select(F.col("conv_id").alias("ref_conv"), F.col("place").alias("ref_place")).withColumns(same)
    with pytest.raises(RuntimeError, match="fingerprint"):
        prefix_trie._verify(members, turns)


# Manifest ----------------------------------------------------------------------------------------


def tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([H(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def steps(levels, i):
    out = []
    for level in levels[:-1]:
        run = i - i % 8
        out.append((level[run:i], level[i + 1 : run + 8]))
        i //= 8
    return out


def manifest_of(rows):
    encode = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    digest = lambda d: H(*map(encode, d))
    groups = defaultdict(list)
    for d in rows:  # doc_id, source, lang, n_chars, text
        groups[d[2]].append(((d[0] is not None, d[0] or 0), digest(d), d))
    langs = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: tree([leaf for _, leaf, _ in sorted(groups[x], key=lambda r: r[:2])]) for x in langs}
    top = tree([trees[x][-1][0] for x in langs])
    out = []
    for n, lang in enumerate(langs):
        for i, (_, leaf, d) in enumerate(sorted(groups[lang], key=lambda r: r[:2])):
            path = steps(trees[lang], i) + steps(top, n)
            changed = d[0] is not None and zlib.crc32(str(d[0]).encode()) % 3 == 0 and d[4] is not None
            folded = digest((*d[:4], d[4].translate(LOWER))) if changed else leaf
            for before, after in path:
                folded = H(*before, folded, *after)
            root = top[-1][0]
            out.append((d[0], leaf, trees[lang][-1][0], root, H(*[x for a, b in path for x in a + b]), folded, folded == root))
    return out


def test_manifest(spark, tables):
    rows = pq.read_table(f"{tables}/documents.parquet").select(["doc_id", "source", "lang", "n_chars", "text"])
    compare(jobs.dataset_manifest_job(spark, tables), manifest_of(list(zip(*[c.to_pylist() for c in rows.columns]))))


def test_manifest_of_nothing(spark, nothing):
    assert jobs.dataset_manifest_job(spark, nothing).collect() == []


@pytest.mark.parametrize("sizes", [(1,), (1, 1), (513,), (512, 4096), (4097, 9, 1)])
def test_trees_over_several_levels_of_blocks(spark, sizes):
    leaves = [(g, i, H(str(g), str(i)), "clash") for g, n in enumerate(sizes) for i in range(n)]
    folder = new_folder(spark, "test-manifest")
    merkle.write_manifest(spark.createDataFrame(leaves, "lang int, doc_id int, leaf string, tree string"), folder)
    found = merkle.check_leaves(spark, folder).select("item.*", "root", "verified").collect()
    top = tree([tree([x[2] for x in leaves if x[0] == g])[-1][0] for g in range(len(sizes))])
    assert len(found) == len(leaves) and all(r["verified"] and r["root"] == top[-1][0] for r in found)


def test_nodes_have_places_of_their_own_and_subtrees_stay_together():
    for levels in range(1, merkle.HEIGHT + 2):
        places = merkle.addresses(levels)
        assert sorted(np.concatenate(places).tolist()) == list(range(sum(8**d for d in range(levels))))
    lower = [a.reshape(64, -1) for a in merkle.addresses(4)[2:]]  # 64 subtrees of two levels each
    for subtree in np.concatenate(lower, axis=1):
        assert sorted(subtree.tolist()) == list(range(subtree.min(), subtree.min() + 9))
