"""Whole results of the corpus jobs against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from loglens.llm import jobs
from tests.llm.conftest import texts_of

LOWER = {i: i + 32 for i in range(65, 91)}
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def compare(df, expected, n_columns=None):
    rows = [tuple(r)[:n_columns] for r in df.collect()]
    order = lambda r: tuple((x is None, x) for x in r)
    assert len(rows) == len(expected)
    for got, want in zip(sorted(rows, key=order), sorted(expected, key=order)):
        assert got == want


def test_license_notices(spark, tables):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    expected = []
    for doc_id, text in texts_of(tables):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))
        places = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i : i + p.count(" ") + 1] == p.split()]
        starts = [i for i, _ in places]
        expected.append((doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))))
    found = jobs.license_notices_job(spark, tables)
    compare(found, expected, 6)
    for row in found.collect():
        assert 0 <= row["score"] <= 1 and set(row["base_labels"].split(",")) - {""} <= set(row["labels"].split(","))


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def test_personal_data(spark, tables):
    digits = lambda s: re.sub(r"[^0-9]", "", s)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    }
    expected, bases = [], {}
    for doc_id, text in texts_of(tables):
        spans = [(m.start(), k, m.end(), kind) for k, (kind, (p, fits)) in enumerate(kinds.items()) for m in re.finditer(p, text) if fits(m[0])]
        counts = Counter(s[3] for s in spans)
        base = [f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans)]
        expected.append((doc_id, *[counts[k] for k in kinds], hashlib.sha256(",".join(base).encode()).hexdigest()))
        bases.setdefault(doc_id, []).append(set(base))
    found = jobs.personal_data_job(spark, tables)
    compare(found, expected, 6)
    for row in found.collect():
        assert any(b <= set(row["spans"].split(",")) for b in bases[row["doc_id"]])


def test_packing(spark, tables):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = []
    for doc_id, text in texts_of(tables):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        expected += [(doc_id, n, a, len(ids[a : a + 2048]), zlib.crc32(ids[a : a + 2048].tobytes())) for n, a in enumerate(range(0, len(ids), 2048))]
    packed = jobs.pack_documents_job(spark, tables)
    compare(packed, expected, 5)
    sequences = defaultdict(list)
    for row in packed.collect():
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) <= 1 + 1.05 * sum(e[3] for e in expected) / 2048


def test_quality_counts(spark, tables):
    expected = []
    for doc_id, text in texts_of(tables):
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed))
    judged = jobs.quality_rules_job(spark, tables)
    compare(judged, expected, 7)
    assert not judged.where("base_failed and kept or kept is null").count()


def test_near_duplicates(spark, tables):
    rows, sets = texts_of(tables), {}
    for doc_id, text in rows:
        words = WORD.findall(text.translate(LOWER))
        sets[doc_id] = frozenset(zip(words, words[1:])) or frozenset([tuple(words)] * bool(words))
    if len({i for i, _ in rows}) < len(rows):
        pytest.skip("which of several texts with one id is meant is not defined")
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = defaultdict(list)
    for i, s in sets.items():
        common = Counter(j for shingle in s for j in holders[shingle])
        for j, n in common.items():
            if 100 * n >= 80 * (len(s) + len(sets[j]) - n):
                a, b = sorted((top(i), top(j)))
                parent[b] = a
        for shingle in s:
            holders[shingle].append(i)
    compare(jobs.near_duplicates_job(spark, tables), [(i, len(sets[i]), top(i), top(i) == i) for i, _ in rows])


def test_repeated_passages(spark, tables):
    texts = [(i, WORD.findall(t)) for i, t in texts_of(tables)]
    times = Counter(tuple(w[i : i + 35]) for _, w in texts for i in range(len(w) - 34))
    expected = []
    for doc_id, words in texts:
        gone = {i + k for i in range(len(words) - 34) if times[tuple(words[i : i + 35])] > 1 for k in range(35)}
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected.append((doc_id, len(words), len(gone), hashlib.sha256(left.encode()).hexdigest()))
    compare(jobs.repeated_passages_job(spark, tables), expected)


def test_repeated_bytes(spark, tables):
    texts = [(i, t.encode()) for i, t in texts_of(tables)]
    times = Counter(hash(t[i : i + 200]) for _, t in texts for i in range(len(t) - 199))
    expected = []
    for doc_id, text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 199):
            if times[hash(text[i : i + 200])] > 1:
                gone[i : i + 200] = True
        left = bytes(b for b, g in zip(text, gone.tolist()) if not g)
        spans = int((gone[:-1] & ~gone[1:]).sum())
        expected.append((doc_id, len(text), int(gone.sum()), spans, hashlib.sha256(left).hexdigest()))
    compare(jobs.repeated_bytes_job(spark, tables), expected)


def test_language_model(spark, tables):
    texts = [(i, zlib.crc32(str(i).encode() if i is not None else b"") % 5 == 1, WORD.findall(t.translate(LOWER))) for i, t in texts_of(tables)]
    end = object()
    counts = Counter(w for _, held_out, words in texts if not held_out for w in [*words, end])
    total, distinct = sum(counts.values()), len(counts)
    scored = jobs.language_model_job(spark, tables).collect()
    order = lambda r: (r[0] is None, r[0], r[2], round(r[5], 4))
    expected = [(i, held_out, len(words) + 1, sum(counts[w] > 0 for w in [*words, end]), total,
                 sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in [*words, end])) for i, held_out, words in texts]
    for got, want in zip(sorted(scored, key=order), sorted(expected, key=order), strict=True):
        assert tuple(got)[:5] == want[:5]
        assert math.isclose(got["base_score"], want[5], rel_tol=1e-9, abs_tol=1e-9)
        assert got["score"] < 0
    held_out = [r for r in scored if r["held_out"]]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out) or "built" in tables


def test_unchanged_benchmark_passages(spark):
    """Every run of ten words that a benchmark text and a document share is found, and no other is called exact."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        item = words(r["text"])
        size = min(10, len(item))
        if size >= 5:
            for i in range(len(item) - size + 1):
                windows[tuple(item[i : i + size])].add(r["item_id"])
    expected = set()
    for doc_id, text in texts_of(folder):
        own = words(text)
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                expected |= {(doc_id, item) for item in windows.get(tuple(own[i : i + size]), ())}
    found = jobs.benchmark_leaks_job(spark, folder).collect()
    assert expected and expected <= {(r["doc_id"], r["item_id"]) for r in found}
    assert {(r["doc_id"], r["item_id"]) for r in found if r["exact"]} <= expected
