"""Interpolated modified Kneser-Ney models over runs of up to three words, one for each language.

Counts of runs live in shards of hashed keys. Texts are dealt to chunks of one language; a chunk asks
the shards for the counts of its runs, first of three words, then of two, then of one, because each
shorter run counts the distinct longer ones that end in it. No table is held whole anywhere.

Every text is scored as if it had not been counted: what it added itself is taken out of all counts
and sums. Otherwise a text that was learned from would look likelier than an equally good new one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.columns import free_names, kept_columns
from loglens.llm.shards import ANSWERED, ASKED, Asked, answers_for, in_chunks, questions
from loglens.llm.textblocks import Words, blocks, large_texts, mix

ORDER = 3
CHUNK_BYTES = 5 << 20
LEAST_WORDS = 1 << 20  # words that a language is taken to have, so that an unknown word is unlikely after little text too
KEY_BITS = 40  # of a run's hash; the rest is zero and takes no room in a shuffle. Of 5 billion runs one in 200 is taken for another
_START, _END = np.uint64(0x7374617274), np.uint64(0x656E64)
_FIRST = np.uint32(1 << 31)  # marks the one answer by which a run is entered in the shorter runs
_FEW = [f"few{i}" for i in range(1, 5)]
_SPREAD = ["language", "level", "total", "once", "twice", "more", *_FEW]  # how a shard's counts are spread
_LEVELS = ", ".join(f"{c} long" for c in _SPREAD)
_ANSWERED = f"{ANSWERED}, spread struct<{','.join(f'{c}:long' for c in _SPREAD)}>"

# What is known of a run: how often it counts, how many runs one word longer that begin with it count
# once, twice and more often, and by how much the last ones exceed three. Small numbers compress well.
FACTS = np.dtype([("count", np.uint32), ("once", np.uint32), ("twice", np.uint32), ("more", np.uint32), ("beyond", np.uint32)])
_CLASSES = ("once", "twice", "more")


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct values, a place of each, and which of them stands at each place.

    Leading bits and place are sorted as one number, which is far quicker than to sort places by value.
    """
    bits = np.uint64(len(values).bit_length())
    order = values >> bits << bits | np.arange(len(values), dtype=np.uint64)
    order.sort()
    order = (order & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int32)
    ordered = values[order]
    if (ordered[1:] < ordered[:-1]).any():  # values that differ in their last bits only
        order = np.argsort(values)
        ordered = values[order]
    new = np.ones(len(values), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    back = np.empty(len(values), np.int32)
    back[order] = np.cumsum(new, dtype=np.int32) - np.int32(1)
    return ordered[new], order[new].astype(np.int32), back


class _Runs:
    """The runs of 1 to ``ORDER`` words that end at each token of a chunk.

    A text is a start, its words and an end. ``keys[n]`` are the distinct runs of n words and
    ``run[n]`` says which of them ends at each token; runs do not reach back beyond the start.
    """

    def __init__(self, table: pa.Table, text: str, shortest: int = 1):
        tokens, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for first, end, data, bounds in blocks(large_texts(table[text])):
            block = Words(data, bounds)
            edges = np.stack([block.first[:-1], block.first[1:]], axis=1).ravel()
            tokens.append(np.insert(block.hashes(), edges, np.tile([_START, _END], end - first)))
            docs.append(np.repeat(np.arange(first, end), np.diff(block.first) + 2))
        token, self.doc = np.concatenate(tokens), np.concatenate(docs)
        self.texts = table.num_rows
        starts = np.flatnonzero(np.diff(self.doc, prepend=-1))
        self.place = np.arange(len(token)) - np.repeat(starts, np.diff(np.append(starts, len(token))))
        self.foretold = self.place > 0
        self.learned = self.foretold & table["_learned"].to_numpy().astype(bool)[self.doc]
        self.keys, self.at, self.run, run = {}, {}, {}, token
        for n in range(1, ORDER + 1):
            if n > 1:
                run = np.where(self.foretold, mix(np.roll(run, 1) * np.uint64(0x9E3779B97F4A7C15) ^ token), token)
            if n >= shortest:
                short = run >> np.uint64(64 - KEY_BITS) << np.uint64(64 - KEY_BITS)
                self.keys[n], self.at[n], self.run[n] = _distinct(short)

    def counts(self) -> np.ndarray:
        """How often each longest run occurs in the texts to learn from."""
        facts = np.zeros(len(self.keys[ORDER]), FACTS)
        facts["count"] = np.bincount(self.run[ORDER], weights=self.learned, minlength=len(facts))
        return facts

    def shorter(self, n: int, answers: np.ndarray) -> np.ndarray:
        """What the runs of ``n`` words that this chunk has to enter add to those of n - 1 words."""
        own = np.flatnonzero(answers["count"] > _FIRST)
        count, at = answers["count"][own] & ~_FIRST, self.at[n][own]
        facts = np.zeros(len(self.keys[n - 1]), FACTS)
        # A run at the start of a text has nothing before it that could differ, so there places count.
        add = np.where(self.place[at] <= n - 2, count, 1)
        ends, begins = self.run[n - 1][at], self.run[n - 1][at - 1]
        facts["count"] = np.bincount(ends, weights=add, minlength=len(facts))
        facts["beyond"] = np.bincount(begins, weights=np.maximum(count, 3) - np.uint32(3), minlength=len(facts))
        for i, c in enumerate(_CLASSES, 1):
            facts[c] = np.bincount(begins, weights=np.minimum(count, 3) == i, minlength=len(facts))
        return facts


def discounts(few: Sequence[int]) -> np.ndarray:
    """What runs that count once, twice and more often lose, from how many runs count 1 to 4; 0 first."""
    n = [0, *few]
    y = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
    found = [i - (i + 1) * y * n[i + 1] / n[i] if n[1] and n[2] and n[i] else i * 0.5 for i in (1, 2, 3)]
    return np.array([0.0, *[min(max(d, 0.05), i - 0.05) for i, d in enumerate(found, 1)]])


def _spread(language: int, level: int, total: np.ndarray) -> dict[str, int]:
    """How the counts of a shard's runs are spread."""
    few = np.bincount(np.minimum(total, 5), minlength=6)
    row = {"language": language, "level": level, "total": int(total.sum()), "once": int(few[1]), "twice": int(few[2]), "more": int(few[3:].sum())}
    return row | {c: int(few[i]) for i, c in enumerate(_FEW, 1)}


def _answer(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """The sums of each run's facts; one chunk that asked for it is marked. The first row also says how the counts are spread."""
    asked = Asked(table.sort_by("chunk"), FACTS)
    shard, level = key[0].as_py(), key[1].as_py()
    spread = _spread(shard >> 32, level, np.bincount(asked.back, weights=asked.extra["count"], minlength=len(asked.keys)).astype(np.int64))
    values = np.zeros(len(asked.back), FACTS)
    for c in FACTS.names:
        if asked.extra[c].any():
            values[c] = np.minimum(np.bincount(asked.back, weights=asked.extra[c], minlength=len(asked.keys)), _FIRST - np.uint32(1))[asked.back]
    values["count"][asked.first] |= _FIRST
    answers = asked.answers(shard, level, values)
    kind = pa.struct([(c, pa.int64()) for c in _SPREAD])
    return answers.append_column("spread", pa.array([spread, *[None] * (len(answers) - 1)], kind))


def _spreads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How the counts of each shard are spread, from its answers."""
    for batch in batches:
        yield pa.RecordBatch.from_struct_array(batch["spread"].drop_null())


def _log10(runs: _Runs, facts: dict[int, np.ndarray], levels: dict[int, dict[str, int]]) -> np.ndarray:
    """The log10 probability of each token after the two before it, by the counts of all other texts."""
    width = {n: len(runs.keys[n]) for n in facts}
    pairs = {n: _distinct((runs.doc * width[n] + runs.run[n]).astype(np.uint64) << np.uint64(64 - (runs.texts * width[n]).bit_length()))[1:] for n in facts}
    at, of = {n: p[0] for n, p in pairs.items()}, {n: p[1] for n, p in pairs.items()}  # distinct runs of each text
    at[0], of[0] = np.flatnonzero(runs.place == 0), runs.doc
    gone = np.bincount(of[ORDER], weights=runs.learned, minlength=len(at[ORDER]))
    shares = []
    for n in range(ORDER, 0, -1):
        count = (facts[n]["count"] & ~_FIRST)[runs.run[n][at[n]]].astype(np.float64)
        left = np.maximum(count - gone, 0)
        loss = discounts([levels[n][c] for c in _FEW])
        told = np.flatnonzero(runs.foretold[at[n]])
        begins = of[n - 1][at[n][told] - 1]
        if n > 1:
            known = facts[n - 1][runs.run[n - 1][at[n - 1]]]
            known = {c: known[c].astype(np.float64) for c in FACTS.names[1:]}
            known["total"] = known["once"] + 2 * known["twice"] + 3 * known["more"] + known["beyond"]
        else:
            known = {c: np.full(len(at[0]), float(levels[1][c])) for c in ("total", *_CLASSES)}
        change = lambda w: np.bincount(begins, weights=w[told], minlength=len(at[n - 1]))
        known["total"] += change(left - count)
        for i, c in enumerate(_CLASSES, 1):
            known[c] += change((np.minimum(left, 3) == i).astype(np.float64) - (np.minimum(count, 3) == i))
        total = np.maximum(known["total"], 1)
        seen = (left - loss[np.minimum(left, 3).astype(np.int64)])[of[n]]
        lost = np.where(known["total"] > 0, sum(d * known[c] for d, c in zip(loss[1:], _CLASSES)) / total, 1.0)
        before = np.roll(of[n - 1], 1)
        shares.append((seen / total[before], lost[before]))
        if n > 1:
            vanished = (count > 0) & (left == 0)
            less = np.where(runs.place[at[n]] <= n - 2, count - left, vanished)
            gone = np.bincount(of[n - 1][at[n][told]], weights=less[told], minlength=len(at[n - 1]))
    chance = 1 / np.maximum(LEAST_WORDS, 1 + sum(known[c] for c in _CLASSES))[runs.doc]  # all words, known or not, are alike here
    for seen, lost in reversed(shares):
        chance = seen + lost * chance
    return np.log10(chance)


def score_texts(docs: DataFrame, learned: Column, text: str = "text", lang: str = "lang", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The log10 perplexity of each text for a word, under its language's model of the other texts.

    Models are counted from all texts for which ``learned`` is true; a null language is one of its
    own. Returns the ``keep`` columns, n_tokens (words and one end) and log_perplexity, one row for
    each input row. A null or empty text is one end. A kept column named like a result gets
    ``input_`` before its name.
    """
    names = free_names([c for c in keep if c != text], ("n_tokens", "log_perplexity", "_learned", "_lang", "_chunk", text.lower()))
    kept = list(names.values())
    code = F.shiftrightunsigned(F.xxhash64(F.col(f"`{lang}`").cast("string"), F.col(f"`{lang}`").isNull()), 33)  # 31 bits
    columns = docs.select(*kept_columns(names), text, F.coalesce(learned, F.lit(False)).alias("_learned"), code.alias("_lang"))
    chunks, bits = in_chunks(columns, text, CHUNK_BYTES, F.col("_lang"))
    chunks = chunks.withColumn("_chunk", F.shiftleft("_lang", 32) + F.col("_chunk"))  # one language in each

    def ask(chunk: int, n: int, runs: _Runs, facts: np.ndarray) -> pa.Table:
        asked = questions(chunk, bits, n, runs.keys[n], facts)
        shard = pc.add(asked["shard"], pa.scalar(chunk >> 32 << 32, pa.int64()))
        return asked.set_column(1, "shard", shard)

    def ask_longest(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        runs = _Runs(table, text, ORDER)
        return ask(key[0].as_py(), ORDER, runs, runs.counts())

    def ask_shorter(n: int):
        def asking(key: tuple[pa.Scalar, ...], table: pa.Table, answered: pa.Table) -> pa.Table:
            runs = _Runs(table, text, n)
            return ask(key[0].as_py(), n, runs, runs.shorter(n + 1, answers_for(answered, n + 1, FACTS)))
        return asking

    def score(table: pa.Table, answered: pa.Table) -> pa.Table:
        runs = _Runs(table, text)
        levels = {r["level"]: r for r in answered["levels"].drop_null().slice(0, 1).to_pylist()[0]}
        chance = _log10(runs, {n: answers_for(answered, n, FACTS) for n in range(1, ORDER + 1)}, levels)
        size = np.bincount(runs.doc, weights=runs.foretold, minlength=runs.texts)
        total = np.bincount(runs.doc, weights=np.where(runs.foretold, chance, 0), minlength=runs.texts)
        return pa.Table.from_arrays([*[table[c] for c in kept], pa.array(size.astype(np.int64)), pa.array(-total / size)], names=[*kept, "n_tokens", "log_perplexity"])

    by_chunk = chunks.groupBy("_chunk")
    asked = [by_chunk.applyInArrow(ask_longest, ASKED)]
    answers = []
    for n in range(ORDER, 0, -1):
        answers.append(asked[-1].groupBy("shard", "kind").applyInArrow(_answer, _ANSWERED).repartition("chunk"))  # one shuffle serves all readers, as each takes whole rows
        if n > 1:
            asked.append(by_chunk.cogroup(answers[-1].groupBy("chunk")).applyInArrow(ask_shorter(n - 1), ASKED))
    spread = [a.mapInArrow(_spreads, _LEVELS) for a in answers]
    sums = [F.sum(c).alias(c) for c in ("total", *_CLASSES, *_FEW)]
    levels = spread[0].union(spread[1]).union(spread[2]).groupBy("language", "level").agg(*sums)
    levels = levels.groupBy("language").agg(F.collect_list(F.struct("level", "total", *_CLASSES, *_FEW)).alias("levels"))
    answered = answers[0].union(answers[1]).union(answers[2])
    answered = answered.join(F.broadcast(levels), F.shiftright("shard", 32) == levels["language"], "left").drop("language")  # one row for each language
    fields = "".join(f"`{new}` {docs.schema[c].dataType.simpleString()}, " for c, new in names.items())
    return by_chunk.cogroup(answered.groupBy("chunk")).applyInArrow(score, f"{fields}n_tokens long, log_perplexity double")
