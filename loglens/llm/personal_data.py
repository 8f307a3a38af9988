"""Personal data in texts: patterns, and a skip-chain conditional random field for the rest.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Other number runs and spelt
out addresses are candidates whose kind depends on context: neighbours in the text are linked, and
so are candidates with the same or nearly the same characters, however far apart. Loopy message
passing over these links gives a number that is repeated without its usual form the kind that it
has elsewhere in the document. What the patterns found is fixed.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.columns import free_names, kept_columns
from loglens.llm.textblocks import large_texts

KINDS = ("email", "ip", "card", "phone")
TRAINING_DOCUMENTS = 2_000  # documents with candidates that the weights are fitted on
MOST_CANDIDATES = 100  # in a document that is fitted on, which bounds the size of what is handed over
NEAR = 60  # characters between neighbours that are linked
ROUNDS = 8  # of message passing: enough to cross the short chains between repeats
LEAST_PROBABILITY = 0.6
SAME_KIND = 4.0  # expected potential of two alike candidates to be of one kind, before any evidence

_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NUMBERS = re.compile(r"(?<![A-Za-z0-9])[+(]?[0-9](?:[ ().:/_-]{0,2}[0-9]){6,18}(?![A-Za-z0-9])")
_SPELT = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+ ?(?:@|\(at\)|\[at\]|\bat\b) ?[A-Za-z0-9-]+(?: ?(?:\(dot\)|\[dot\]|\bdot\b) ?[A-Za-z0-9-]+)+")
_SPELT_OUT = re.compile(r" ?[(\[]?\b(at|dot)\b[)\]]? ?")

SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, text: string, by_pattern: boolean, probability: double>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("text", pa.string()),
                             ("by_pattern", pa.bool_()), ("probability", pa.float64())]))


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = (int(c) * 2 for c in digits[-2::-2])
    return (sum(int(c) for c in digits[-1::-2]) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each address, from left to right.

    The name is read backwards from the ``@``, so long runs without one cost nothing.
    """
    taken = 0
    for m in _DOMAIN.finditer(text):
        if m.start() > taken and text[m.start() - 1] in _LOCAL:
            yield taken + len(text[taken : m.start()].rstrip(_LOCAL)), m.end()
            taken = m.end()


def _is_ip(text: str) -> bool:
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in text.split(".")))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind number and end of what the patterns accept, in text order."""
    found = [(a, 0, b) for a, b in email_spans(text)]
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _is_ip(m[0])]
        for m in _CARD.finditer(text):
            digits = _digits(m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _features(text: str) -> list[float]:
    """The form of a candidate."""
    digits = _digits(text)
    n = len(digits)
    letters = any(c.isalpha() for c in text)
    return [1.0, letters, "@" in text, text[:1] == "+", "(" in text, text.count(".") == 3, not letters and n == len(text),
            n < 10, 10 <= n <= 12, 13 <= n <= 19, not letters and 14 <= n <= 19 and passes_luhn(digits)]


N_FEATURES, N_LABELS = len(_features("")), len(KINDS) + 1


@dataclass
class Candidates:
    """What may be personal data in a text: spans, their forms, known kinds (0: open) and links."""

    spans: list[tuple[int, int]]
    features: np.ndarray
    known: np.ndarray
    near: list[tuple[int, int]]
    alike: list[tuple[int, int]]


def candidates(text: str, found: list[tuple[int, int, int]]) -> Candidates:
    """Pattern spans and open candidates, each linked to its neighbour and to the one alike before it."""
    spans = [(a, b, kind + 1) for a, kind, b in found]
    others = list(_NUMBERS.finditer(text)) if _DIGIT.search(text) else []
    if "dot" in text:
        others += _SPELT.finditer(text)
    starts = np.array([a for a, _, _ in spans], np.int64)
    reach = np.maximum.accumulate([b for _, b, _ in spans]) if spans else starts
    for m in others:
        before = int(np.searchsorted(starts, m.end())) - 1
        if before < 0 or reach[before] <= m.start():
            spans.append((m.start(), m.end(), 0))
    spans.sort()
    near = [(i, i + 1) for i in range(len(spans) - 1) if spans[i + 1][0] - spans[i][1] <= NEAR]
    alike, last = set(), defaultdict(lambda: -1)
    for i, (a, b, _) in enumerate(spans):
        part = text[a:b]
        digits = _digits(part)
        if any(c.isalpha() for c in part):
            keys = [_SPELT_OUT.sub(lambda m: "@" if m[1] == "at" else ".", part.lower())]
        else:
            keys = [digits, digits[-10:]] if len(digits) >= 10 else [digits]
        for key in keys:
            if last[key] >= 0:
                alike.add((last[key], i))
            last[key] = i
    features = np.array([_features(text[a:b]) for a, b, _ in spans], np.float64).reshape(-1, N_FEATURES)
    return Candidates([(a, b) for a, b, _ in spans], features, np.array([k for _, _, k in spans], np.int64), near, sorted(alike))


@dataclass
class Weights:
    """Potentials of the field: form to label, and label to label for both kinds of links."""

    form: np.ndarray
    near: np.ndarray
    alike: np.ndarray


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _around(links: Sequence[tuple[int, int]], known: np.ndarray) -> np.ndarray:
    """For each candidate, how often each label stands at the other end of its links."""
    out = np.zeros((len(known), N_LABELS))
    for i, j in links:
        out[i, known[j]] += 1
        out[j, known[i]] += 1
    return out


def fit(examples: Sequence[tuple[np.ndarray, np.ndarray, Sequence, Sequence]], steps: int = 300) -> Weights:
    """Fit the potentials by pseudo-likelihood: each label given its form and the linked labels.

    Every example is also used with its form hidden, which teaches the links to carry a label. An
    open candidate that is like a known one has no sure label and is left out.
    """
    if not examples:
        return Weights(np.zeros((N_FEATURES, N_LABELS)), np.zeros((N_LABELS, N_LABELS)), SAME_KIND * np.eye(N_LABELS))
    forms, links, labels = [], [], []
    for form, known, near, alike in examples:
        around = _around(alike, known)
        sure = (known > 0) | ~around[:, 1:].any(axis=1)
        near, alike = ([(i, j) for i, j in pairs if sure[i] and sure[j]] for pairs in (near, alike))
        forms.append(form[sure])
        links.append(np.hstack([_around(near, known), _around(alike, known)])[sure])
        labels.append(known[sure])
    form, links, label = np.concatenate(forms), np.concatenate(links), np.eye(N_LABELS)[np.concatenate(labels)]
    hidden = form * (np.arange(N_FEATURES) == 0)
    x = np.vstack([np.hstack([form, links]), np.hstack([hidden, links])])
    y = np.vstack([label, label])
    prior = np.zeros((x.shape[1], N_LABELS))
    prior[-N_LABELS:] = SAME_KIND * np.eye(N_LABELS)
    w = prior.copy()
    for _ in range(steps):
        w += 0.5 * (x.T @ (y - _softmax(x @ w)) / len(x) - 1e-3 * (w - prior))
    near, alike = w[N_FEATURES : N_FEATURES + N_LABELS], w[N_FEATURES + N_LABELS :]
    return Weights(w[:N_FEATURES], (near + near.T) / 2, (alike + alike.T) / 2)


def label_probabilities(c: Candidates, w: Weights, rounds: int = ROUNDS) -> np.ndarray:
    """The probability of each label for each candidate, by loopy message passing."""
    own = c.features @ w.form
    own[c.known > 0] = np.where(np.arange(N_LABELS) == c.known[c.known > 0, None], 0.0, -50.0)
    if not c.near and not c.alike:
        return _softmax(own)
    links = np.array([*c.near, *c.alike])
    weight = np.concatenate([np.repeat(w.near[None], len(c.near), 0), np.repeat(w.alike[None], len(c.alike), 0)])
    source, target = np.concatenate([links[:, 0], links[:, 1]]), np.concatenate([links[:, 1], links[:, 0]])
    weight = np.concatenate([weight, weight])
    back = np.roll(np.arange(len(source)), len(links))
    message = np.zeros((len(source), N_LABELS))
    for _ in range(rounds):
        belief = own.copy()
        np.add.at(belief, target, message)
        leaving = (belief[source] - message[back])[:, :, None] + weight
        top = leaving.max(axis=1)
        new = top + np.log(np.exp(leaving - top[:, None]).sum(axis=1))
        message = 0.5 * message + 0.5 * (new - new.max(axis=1, keepdims=True))
    belief = own.copy()
    np.add.at(belief, target, message)
    return _softmax(belief)


def spans_in(text: str, weights: Weights) -> list[dict]:
    """Pattern spans and what the field adds, by start and kind."""
    found = pattern_spans(text)
    out = [(a, kind, b, True, 1.0) for a, kind, b in found]
    c = candidates(text, found)
    if (c.known == 0).any():
        probability = label_probabilities(c, weights)
        for i in np.flatnonzero((c.known == 0) & (probability[:, 1:].max(axis=1) >= LEAST_PROBABILITY)).tolist():
            kind = int(probability[i, 1:].argmax())
            out.append((c.spans[i][0], kind, c.spans[i][1], False, float(probability[i, kind + 1])))
    return [{"kind": KINDS[k], "start": a, "end": b, "text": text[a:b], "by_pattern": p, "probability": q} for a, k, b, p, q in sorted(out)]


def fit_on(docs: DataFrame, text: str = "text", most: int = TRAINING_DOCUMENTS) -> Weights:
    """Fit the weights on at most ``most`` documents that hold candidates, chosen by a hash of the text.

    Documents with over ``MOST_CANDIDATES`` are searched like all others, but not fitted on. The count of
    documents that may hold candidates sets a limit for the hash, and copies of a text count once, so
    that the tasks together hand over a few times ``most`` rows, however many tasks there are.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, order in zip(large_texts(batch.column(0)), batch.column(1)):
                value = value.as_py()
                c = candidates(value, pattern_spans(value))
                if 0 < len(c.spans) <= MOST_CANDIDATES:
                    rows.append({"order": order.as_py(), "form": c.features.ravel().tolist(), "known": c.known.tolist(),
                                 "near": [i for i, _ in c.near], "alike": [i for link in c.alike for i in link]})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("order", pa.int64()), ("form", pa.list_(pa.float64())), *((n, pa.list_(pa.int64())) for n in ("known", "near", "alike"))]))

    likely = docs.where(F.col(text).rlike("[0-9@]")).select(text, F.xxhash64(text).alias("order"))
    share = min(1.0, 4 * most / max(1, likely.count()))
    rows = likely.where(F.col("order") <= int(-(2**63) + share * (2**64 - 2**12))).dropDuplicates(["order"]).mapInArrow(
        sample, "order long, form array<double>, known array<long>, near array<long>, alike array<long>")
    chosen = rows.orderBy("order").limit(most).collect()
    return fit([(np.array(r["form"]).reshape(-1, N_FEATURES), np.array(r["known"]), [(i, i + 1) for i in r["near"]],
                 list(zip(r["alike"][::2], r["alike"][1::2]))) for r in chosen])


def find_personal_data(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",), weights: Weights | None = None) -> DataFrame:
    """Personal data in each text, with its kind and place in code points.

    Returns the ``keep`` columns and spans (by start, then kind), one row for each input row. Null
    and empty texts have none; texts of any length are searched whole, and repeated rows alike. ``weights``
    are fitted on the documents unless given.
    A kept column named like a result gets ``input_`` before its name.
    """
    names = free_names(keep, ("spans", "_searched"))
    kept = list(names.values())
    shared = docs.sparkSession.sparkContext.broadcast(weights or fit_on(docs, text))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [spans_in(value.as_py(), shared.value) for value in large_texts(batch.column(0))]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, _SPANS)], [*kept, "spans"])

    fields = "".join(f"`{new}` {docs.schema[c].dataType.simpleString()}, " for c, new in names.items())
    return docs.select(F.col(text).alias("_searched"), *kept_columns(names)).mapInArrow(search, fields + SPANS_SCHEMA)


def mask_personal_data(docs: DataFrame, text: str = "text", weights: Weights | None = None) -> DataFrame:
    """The documents with each span of personal data replaced by its kind in angle brackets."""
    shared = docs.sparkSession.sparkContext.broadcast(weights or fit_on(docs, text))
    position = docs.columns.index(text)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value in batch.column(position):
                value = value.as_py()
                parts, at = [], 0
                for s in spans_in(value, shared.value) if value else []:
                    if s["start"] >= at:
                        parts += [value[at : s["start"]], f"<{s['kind']}>"]
                    at = max(at, s["end"])
                out.append("".join([*parts, value[at:]]) if value else value)
            yield batch.set_column(position, batch.schema.field(position), pa.array(out, batch.schema.field(position).type))

    return docs.mapInArrow(mask, docs.schema)
