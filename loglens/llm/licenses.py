"""Fuzzy search for short license notices.

Texts are reduced to words (lower-case ASCII letters, digits and all non-ASCII characters) joined
by single blanks. A notice with at most ``errors`` edits still holds at least one of any
``errors + 1`` pieces of it unchanged, so the notice is cut into that many pieces, which are looked
for with plain substring search. Only around such a seed does the ``regex`` library match the
whole notice with its edits bounded.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from loglens.llm.columns import free_names, kept_columns
from loglens.llm.textblocks import large_texts

# Bytes that end a word become blanks; A-Z become a-z; bytes of non-ASCII characters stay.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


@dataclass(frozen=True)
class Notice:
    """A notice as folded words, its label, the edits allowed and the words that must be exact."""

    phrase: str
    label: str
    errors: int = 0
    exact: tuple[str, ...] = ()


#: Short notices of common licenses. The words that tell one license from another are exact.
NOTICES = (
    Notice("under the mit license", "mit", 2, ("mit",)),
    Notice("apache license version 2", "apache-2", 3, ("2",)),
    Notice("cc by nc", "cc-by-nc"),
    Notice("gnu general public license", "gpl", 3, ("gnu",)),
    Notice("mozilla public license", "mpl", 2, ("mozilla",)),
    Notice("under the bsd license", "bsd", 2, ("bsd",)),
)

FOUND_SCHEMA = (
    "n_words long, notices array<struct<label: string, first_word: long, n_words: long, errors: int, "
    "similarity: double, text: string>>"
)
_FOUND = pa.list_(
    pa.struct(
        [("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("errors", pa.int32()),
         ("similarity", pa.float64()), ("text", pa.string())]
    )
)


def seeds(phrase: str, errors: int) -> list[str]:
    """The phrase cut into ``errors + 1`` pieces of about equal length."""
    cuts = [len(phrase) * i // (errors + 1) for i in range(errors + 2)]
    return [phrase[a:b] for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=256)
def _fuzzy(notice: Notice) -> regex.Pattern:
    """The notice between word ends, with at most ``errors`` edits, nearest form first."""
    return regex.compile(rf"(?b)(?<= )(?:{regex.escape(notice.phrase, literal_spaces=True)}){{e<={notice.errors}}}(?= )")


def exact_places(joined: str, phrase: str) -> list[int]:
    """Where the phrase's words stand consecutively in blank-joined words; overlaps count."""
    places, at = [], joined.find(f" {phrase} ")
    while at >= 0:
        places.append(at + 1)
        at = joined.find(f" {phrase} ", at + 1)
    return places


def fuzzy_places(joined: str, notice: Notice) -> list[tuple[int, int, int]]:
    """Start, end and edits of the notice's altered forms, found from the exact seeds."""
    reach = len(notice.phrase) + notice.errors + 1
    regions: list[list[int]] = []
    for seed in seeds(notice.phrase, notice.errors):
        at = joined.find(seed)
        while at >= 0:
            regions.append([max(0, at - reach), min(len(joined), at + len(seed) + reach)])
            at = joined.find(seed, at + 1)
    regions.sort()
    merged: list[list[int]] = []
    for region in regions:
        if merged and region[0] <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], region[1])
        else:
            merged.append(region)
    found = []
    for begin, end in merged:
        for m in _fuzzy(notice).finditer(joined, begin, end):
            if set(notice.exact) <= set(m[0].split(" ")):
                found.append((m.start(), m.end(), sum(m.fuzzy_counts)))
    return found


def notices_in(words: bytes, notices: Sequence[Notice]) -> list[dict]:
    """All notices in blank-joined words, by first word and label; exact places are never lost."""
    found: list[tuple[int, int, int, Notice]] = []
    joined = ""
    for notice in notices:
        keys = [w.encode() for w in notice.exact] or [notice.phrase.encode()]
        if not all(b" " + k + b" " in words for k in keys):
            continue
        joined = joined or words.decode("utf-8")
        places = [(at, at + len(notice.phrase), 0) for at in exact_places(joined, notice.phrase)]
        if notice.errors:
            taken = {at for at, _, _ in places}
            near = fuzzy_places(joined, notice)
            places += [p for p in near if p[2] and not any(p[0] < a + len(notice.phrase) and a < p[1] for a in taken)]
        found += [(*place, notice) for place in places]
    out, at, word = [], 0, -1
    for begin, end, errors, notice in sorted(found, key=lambda f: (f[0], f[3].label)):
        word, at = word + joined.count(" ", at, begin), begin
        text = joined[begin:end]
        out.append({"label": notice.label, "first_word": word, "n_words": text.count(" ") + 1, "errors": errors,
                    "similarity": 1.0 - errors / len(notice.phrase), "text": text})
    return out


def find_license_notices(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",),
                         notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """License notices in each text, exact or with a few edits.

    Returns the ``keep`` columns, n_words and ``notices``: label, first word (from 0), words,
    edits, similarity (1 without edits) and the matched words. One row for each input row; a null
    or empty text has no words and no notices. Texts of any length are searched whole; repeated rows are
    searched alike.
    A kept column named like a result gets ``input_`` before its name.
    """
    names = free_names([c for c in keep if c != text], ("n_words", "notices", text.lower()))
    kept = list(names.values())
    notices = tuple(notices)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], []
            for value in large_texts(batch.column(text)).cast(pa.large_binary()):
                words = value.as_py().translate(_FOLD).split()
                counts.append(len(words))
                found.append(notices_in(b" " + b" ".join(words) + b" ", notices) if words else [])
            columns = [batch.column(c) for c in kept]
            columns += [pa.array(counts, pa.int64()), pa.array(found, _FOUND)]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "n_words", "notices"])

    fields = "".join(f"`{new}` {docs.schema[c].dataType.simpleString()}, " for c, new in names.items())
    return docs.select(*kept_columns(names), text).mapInArrow(search, fields + FOUND_SCHEMA)
