"""Rule-based quality filter with a perplexity band for each language.

Plain counts (words, symbols, repeated lines and phrases) are taken from each whole text, and rules
on them come first. A Kneser-Ney model of word runs is then counted for each language from all texts
that keep the rules, so that rejected text teaches it nothing. A document is also rejected when its
perplexity lies far outside the middle of its language, on either side: garbled text is above the
band, machine-made repetition below. Short texts have more room, as their mean strays further.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm import word_model
from loglens.llm.columns import free_names, kept_columns
from loglens.llm.storage import written
from loglens.llm.textblocks import Words, blocks, large_texts, mix, span_hashes, window_hashes, windows_within

LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of words in repeated three-word windows
MOST_SYMBOLS = 10  # for each hundred words
WIDTH = 4.0  # half-widths of the middle half of a language's documents that the band reaches out
LOW_TAIL = 0.41  # a normal spread's lower quartile is this far from its median, in distances of the 5th percentile
ALLOWANCE = 1.5  # added on both sides for a text of one word; falls with the root of the length

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_bytes")


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeats(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once in their text, and which of them are not its first place."""
    if not len(keys):
        return np.zeros(0, bool), np.zeros(0, bool)
    own = mix(keys ^ mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    later, several = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    several[order] = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    return several, later


def text_counts(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text in a block."""
    words = Words(data, bounds)
    texts = len(bounds) - 1
    in_words = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = np.concatenate([[0], np.cumsum(in_words[words.end] - in_words[words.start])])
    hashes = words.hashes()
    windows = window_hashes(hashes, 3)
    inside = np.flatnonzero(windows_within(words.first, 3))
    several, _ = _repeats(windows[inside], words.doc[inside])
    repeated = np.zeros(len(hashes), bool)
    for shift in range(3):
        repeated[inside[several] + shift] = True
    breaks = data == 0x0A
    start = np.unique(np.concatenate([bounds[:-1][bounds[:-1] < bounds[1:]], np.flatnonzero(breaks) + 1]))
    start = start[start < len(data)]
    end = np.append(start[1:], len(data))
    end -= breaks[end - 1] if len(end) else 0
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    line_text = np.searchsorted(bounds, start, "right") - 1
    _, later = _repeats(span_hashes(data, start, end), line_text)
    return [
        np.diff(words.first), chars[words.first[1:]] - chars[words.first[:-1]], _per_text(_SYMBOLS[data], bounds),
        np.bincount(line_text[later], minlength=texts), _per_text(repeated, words.first),
    ]


def _counted(texts: pa.Array) -> pa.Array:
    """The counts of each text as one struct; ``n_bytes`` is its length in UTF-8."""
    parts = [np.stack([*text_counts(data, bounds), np.diff(bounds)]) for _, _, data, bounds in blocks(large_texts(texts))]
    counts = np.concatenate([np.zeros((len(_COUNTS), 0), np.int64), *parts], axis=1)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in counts], names=list(_COUNTS))


def apply_quality_rules(docs: DataFrame, text: str = "text", lang: str = "lang", keep: Sequence[str] = ("doc_id",),
                        width: float = WIDTH) -> DataFrame:
    """Judge each document by its counts and by its language's perplexity band.

    Returns the ``keep`` columns, the counts, log_perplexity (log10, for each word), rule_failed (too
    few words or too much repetition) and kept, which also asks for few symbols. Models and bands come
    from all documents of a language that pass these rules; a null language is one of its own. Each
    text is scored without what it added to the model. A null or empty text has no words and fails;
    long texts are counted whole. Every input row gives one row.
    A kept column named like a result gets ``input_`` before its name.
    """
    names = free_names([c for c in keep if c != text], (*_COUNTS, "log_perplexity", "rule_failed", "kept", text.lower()))
    own = {c: f"_column_{i}" for i, c in enumerate(names)}  # so that no column of theirs clashes with one of ours
    count = F.arrow_udf(_counted, f"struct<{','.join(f'{c}:long' for c in _COUNTS)}>")
    rows = docs.select(*kept_columns(own), F.col(f"`{lang}`").alias("_of"), F.col(f"`{text}`").alias("_text"), count(F.col(f"`{text}`")).alias("_counts"))
    n = F.col("_counts")
    failed = (n["n_words"] < LEAST_WORDS) | (100 * n["n_repeat_words"] > MOST_REPEATED * n["n_words"])
    passed = ~failed & (100 * n["n_symbols"] <= MOST_SYMBOLS * n["n_words"])
    scored = written(word_model.score_texts(rows, passed, "_text", "_of", [*own.values(), "_of", "_counts"]), "quality-scores")

    score = F.col("log_perplexity")
    spread = F.percentile_approx(score, F.array(F.lit(0.05), F.lit(0.5), F.lit(0.75)), 10_000)
    bands = scored.where(passed).groupBy(F.col("_of").alias("_band_of")).agg(spread.alias("_q"))
    # Copies of other documents are likely under the model, so the lower side is measured further out, where they show.
    q, room = F.col("_q"), F.lit(ALLOWANCE) / F.sqrt(F.greatest(n["n_words"], F.lit(1)))
    fits = score.between(q[1] - width * LOW_TAIL * (q[1] - q[0]) - room, q[1] + width * (q[2] - q[1]) + room)
    judged = scored.join(bands, F.col("_of").eqNullSafe(F.col("_band_of")), "left")
    return judged.select(*[F.col(own[c]).alias(new) for c, new in names.items()], "_counts.*", "log_perplexity",
                         failed.alias("rule_failed"), (passed & F.coalesce(fits, F.lit(False))).alias("kept"))
