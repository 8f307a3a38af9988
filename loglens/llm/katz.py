"""Katz backoff language model over word pairs, counted and evaluated in key shards.

A pair seen in training has its count discounted by Good-Turing and divided by the count of its
first word. The mass that a word's pairs lose goes to all other followers, in proportion to their
single counts; the backoff weight that makes the probabilities of each context add up to one is
computed exactly, from every pair of the context. Counts, discounts and weights live in shards of
hashed keys; text chunks ask them for what their tokens need, so no table is held whole anywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.columns import free_names, kept_columns
from loglens.llm.shards import ANSWERED, ASKED, Asked, answers_for, in_chunks, questions
from loglens.llm.textblocks import Words, blocks, large_texts, mix

CHUNK_BYTES = 8 << 20
RELIABLE = 5  # larger counts are discounted by a constant only
_END = np.uint64(0x656E64)
_WORD, _PAIR, _CONTEXT = 0, 1, 2
_FIRST = np.uint64(1 << 63)  # marks an answer; no count gets that far

_STATS = [f"c{i}" for i in range(1, RELIABLE + 2)]
_RESULT = "n_tokens long, n_known long, train_tokens long, unigram_score double, score double"


class _Tokens:
    """The tokens of a chunk: all words and one end for each text, with the token before each."""

    def __init__(self, table: pa.Table, text: str):
        held_out = table["_held_out"].to_numpy()
        words, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for first, end, data, bounds in blocks(large_texts(table[text])):
            block = Words(data, bounds)
            words.append(np.insert(block.hashes(fold_case=True), block.first[1:], _END))
            docs.append(np.repeat(np.arange(first, end), np.diff(block.first) + 1))
        self.token, self.doc = np.concatenate(words), np.concatenate(docs)
        self.texts = table.num_rows
        before = np.roll(self.token, 1)  # a text's first token follows the end of another
        before[:1] = _END
        train = ~held_out.astype(bool)[self.doc]
        self.words, self.word = np.unique(self.token, return_inverse=True)
        self.pairs, at, self.pair = np.unique(mix(before * np.uint64(0x9E3779B97F4A7C15) ^ self.token), return_index=True, return_inverse=True)
        ends = int(np.searchsorted(self.words, _END))
        context = np.roll(self.word, 1)
        context[:1] = ends
        self.context, self.pair_context, self.pair_word = context, context[at], self.word[at]
        self.word_counts = np.bincount(self.word, weights=train, minlength=len(self.words)).astype(np.uint32)
        self.pair_counts = np.bincount(self.pair, weights=train, minlength=len(self.pairs)).astype(np.uint32)


def discounts(count_of_counts: Sequence[float]) -> np.ndarray:
    """The factor for each count up to ``RELIABLE``; the last one is what larger counts lose.

    Good-Turing factors that small samples put outside (0, 1) are replaced by a constant loss.
    """
    n = [0.0, *map(float, count_of_counts)]
    loss = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
    factors = np.array([(r - loss) / r for r in range(1, RELIABLE + 1)] + [loss])
    if all(n[1:]):
        beyond = (RELIABLE + 1) * n[RELIABLE + 1] / n[1]
        for r in range(1, RELIABLE + 1):
            factor = ((r + 1) * n[r + 1] / (r * n[r]) - beyond) / (1 - beyond) if beyond < 1 else 0.0
            if 0 < factor < 1:
                factors[r - 1] = factor
    return factors


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Counts after their discount."""
    few = np.minimum(counts, RELIABLE).astype(np.int64)
    return np.where(counts > RELIABLE, counts - factors[-1], counts * np.concatenate([[0.0], factors[:-1]])[few])


def _answer(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Training counts of words and pairs; a pair's first chunk is marked, to enter it only once."""
    asked = Asked(table.sort_by("chunk"), np.uint32)
    total = np.bincount(asked.back, weights=asked.extra, minlength=len(asked.keys)).astype(np.uint64)
    values = total[asked.back]
    values[asked.first] |= _FIRST
    return asked.answers(key[0].as_py(), key[1].as_py(), values)


def _measure(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """A shard's token total, its distinct keys and how many keys have each small count."""
    asked = Asked(table, np.uint32)
    total = np.bincount(asked.back, weights=asked.extra, minlength=len(asked.keys)).astype(np.int64)
    few = np.bincount(np.minimum(total, RELIABLE + 2), minlength=RELIABLE + 3)
    row = {"of": key[1].as_py(), "total": int(total.sum()), "distinct": int((total > 0).sum())}
    return pa.Table.from_pylist([row | {c: int(few[i]) for i, c in enumerate(_STATS, 1)}])


def _weigh(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Each context's backoff weight: the mass its pairs lost over that of the words not in them."""
    asked = Asked(table, np.uint64)
    parts = asked.extra.view(np.float32).reshape(-1, 2).astype(np.float64)
    seen, single = (np.bincount(asked.back, weights=parts[:, i], minlength=len(asked.keys)) for i in (0, 1))
    weight = np.maximum(1 - seen, 1e-9) / np.maximum(1 - single, 1e-9)
    return asked.answers(key[0].as_py(), key[1].as_py(), weight.astype(np.float32)[asked.back])


class _Model:
    """What a chunk was told: counts for its tokens and the corpus totals."""

    def __init__(self, tokens: _Tokens, answered: pa.Table):
        info = answered.filter(pc.is_valid(answered["total"])).slice(0, 1).to_pylist()[0]
        self.total, self.distinct = info["total"], info["distinct"]
        self.factors = discounts([info[c] for c in _STATS])
        self.count = (answers_for(answered, _WORD, np.uint64) & ~_FIRST).astype(np.float64)
        pairs = answers_for(answered, _PAIR, np.uint64)
        self.first, self.pair_count = pairs >= _FIRST, pairs & ~_FIRST
        self.single = (self.count + 0.5) / (self.total + 0.5 * (self.distinct + 1))
        context = np.maximum(self.count[tokens.pair_context], 1)
        self.seen = discounted(self.pair_count, self.factors) / context


def score_texts(docs: DataFrame, held_out: Column, text: str = "text", keep: Sequence[str] = ("doc_id",), alike: Column | None = None) -> DataFrame:
    """The log10 probability of every text under a model counted from those not held out.

    Tokens are lower-cased (A-Z) words and one end for each text. Returns the ``keep`` columns,
    held_out, n_tokens, n_known (tokens that occur in training), train_tokens, unigram_score (from
    single counts plus a half) and score. One row for each input row; a null or empty text is one
    end token. A null ``held_out`` counts as false. Texts with equal values of ``alike`` are handled
    together, which changes no result but shuffles less. A kept column named like a result gets
    ``input_`` before its name.
    """
    names = free_names([c for c in keep if c != text], ("held_out", *(f.split()[0] for f in _RESULT.split(", ")), "_held_out", "_alike", "_chunk", text.lower()))
    kept = list(names.values())
    columns = docs.select(*kept_columns(names), text, F.coalesce(held_out, F.lit(False)).alias("_held_out"), (F.lit(0) if alike is None else F.xxhash64(alike)).alias("_alike"))
    chunks, bits = in_chunks(columns, text, CHUNK_BYTES, F.col("_alike"))

    def ask(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        tokens, chunk = _Tokens(table, text), key[0].as_py()
        return pa.concat_tables([questions(chunk, bits, _WORD, tokens.words, tokens.word_counts), questions(chunk, bits, _PAIR, tokens.pairs, tokens.pair_counts)])

    def ask_contexts(key: tuple[pa.Scalar, ...], table: pa.Table, answered: pa.Table) -> pa.Table:
        tokens = _Tokens(table, text)
        model = _Model(tokens, answered)
        own = np.flatnonzero(model.first & (model.pair_count > 0))
        sums = [np.bincount(tokens.pair_context[own], weights=w[own], minlength=len(tokens.words)) for w in (model.seen, model.single[tokens.pair_word])]
        both = np.stack(sums, axis=1).astype(np.float32).view(np.uint64).ravel()
        return questions(key[0].as_py(), bits, _CONTEXT, tokens.words, both)

    def score(table: pa.Table, answered: pa.Table) -> pa.Table:
        tokens = _Tokens(table, text)
        model = _Model(tokens, answered)
        weight = np.where(model.count > 0, answers_for(answered, _CONTEXT, np.float32), 1.0)
        single = model.single[tokens.word]
        chance = np.where(model.pair_count[tokens.pair] > 0, model.seen[tokens.pair], weight[tokens.context] * single)
        per_text = lambda w: np.bincount(tokens.doc, weights=w, minlength=tokens.texts)
        whole = [per_text(None), per_text(model.count[tokens.word] > 0), np.full(tokens.texts, model.total)]
        return pa.Table.from_arrays(
            [*[table[c] for c in kept], table["_held_out"], *[pa.array(w.astype(np.int64)) for w in whole],
             pa.array(per_text(np.log10(single))), pa.array(per_text(np.log10(chance)))],
            names=[*kept, "held_out", *(f.split()[0] for f in _RESULT.split(", "))],
        )

    by_chunk = chunks.groupBy("_chunk")
    by_shard = by_chunk.applyInArrow(ask, ASKED).groupBy("shard", "kind")
    shards = by_shard.applyInArrow(_measure, "of long, total long, distinct long, " + ", ".join(f"{c} long" for c in _STATS))
    of = lambda kind, c: F.coalesce(F.sum(F.when(F.col("of") == kind, F.col(c))), F.lit(0)).alias(c)
    totals = shards.agg(of(_WORD, "total"), of(_WORD, "distinct"), *[of(_PAIR, c) for c in _STATS])
    counts = by_shard.applyInArrow(_answer, ANSWERED).join(F.broadcast(totals))  # totals are one row
    contexts = by_chunk.cogroup(counts.groupBy("chunk")).applyInArrow(ask_contexts, ASKED).groupBy("shard", "kind").applyInArrow(_weigh, ANSWERED)
    empty = [F.lit(None).cast("long").alias(c) for c in ("total", "distinct", *_STATS)]
    answers = counts.union(contexts.select("*", *empty)).groupBy("chunk")
    fields = "".join(f"`{new}` {docs.schema[c].dataType.simpleString()}, " for c, new in names.items())
    return by_chunk.cogroup(answers).applyInArrow(score, f"{fields}held_out boolean, {_RESULT}")
