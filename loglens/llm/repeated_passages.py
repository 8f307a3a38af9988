"""Removes passages that occur more than once, found by hashing every window of words.

Each run of ``window`` consecutive words gets a Rabin-Karp hash. Spark brings equal hashes of the
whole corpus together and counts them; windows that occur again, in any document, merge into the
longest spans they cover, and those words are removed from every document, first places included.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loglens.llm.columns import free_names, kept_columns
from loglens.llm.shards import answers_for, found_again, in_chunks, questions
from loglens.llm.textblocks import Words, blocks, covered, large_texts, window_hashes, windows_within

WINDOW = 35

_RESULT = "kept_text string, n_words long, n_removed long, removed array<struct<first_word: long, n_words: long>>"
_SPANS = pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int64())]))


def _windows(texts: pa.Array, window: int) -> list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of texts: its range, first words, window starts and their hashes."""
    out = []
    for first, end, data, bounds in blocks(texts):
        words = Words(data, bounds)
        starts = np.flatnonzero(windows_within(words.first, window))
        out.append((first, end, words.first, starts, window_hashes(words.hashes(), window)[starts]))
    return out


def _spans(removed: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], removed.view(np.int8), [0]])))
    return [{"first_word": a, "n_words": b - a} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]


def remove_repeated_passages(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",), window: int = WINDOW) -> DataFrame:
    """Remove every word in a window of words that also starts anywhere else.

    Returns the ``keep`` columns, kept_text (the words left, joined by single blanks), n_words,
    n_removed and the removed spans of words. One row for each input row, in no order; repeated
    rows are copies of each other. Null and empty texts have no words; texts shorter than a window
    stay whole.
    A kept column named like a result gets ``input_`` before its name.
    """
    names = free_names([c for c in keep if c != text], ("kept_text", "n_words", "n_removed", "removed", "_chunk", text.lower()))
    kept = list(names.values())
    chunks, bits = in_chunks(docs.select(*kept_columns(names), text), text)

    def ask(chunk: int, table: pa.Table) -> pa.Table:
        hashes = np.concatenate([np.zeros(0, np.uint64), *[b[4] for b in _windows(large_texts(table[text]), window)]])
        keys, times = np.unique(hashes, return_counts=True)
        return questions(chunk, bits, 0, keys, (times > 1).astype(np.uint8))

    def remove(table: pa.Table, answered: pa.Table) -> pa.Table:
        texts = large_texts(table[text])
        parts = _windows(texts, window)
        keys = np.unique(np.concatenate([np.zeros(0, np.uint64), *[b[4] for b in parts]]))
        repeated = keys[answers_for(answered, 0, np.uint8) == 1]
        left, counts, spans = [], [], []
        for first, end, word, starts, hashes in parts:
            at = np.minimum(np.searchsorted(repeated, hashes), max(0, len(repeated) - 1))
            again = starts[repeated[at] == hashes] if len(repeated) else starts[:0]
            gone = covered(again, window, int(word[-1]))
            for i, (a, b) in enumerate(zip(word.tolist(), word[1:].tolist())):
                words, out = texts[first + i].as_py().encode().split(), gone[a:b]
                removed = int(out.sum())
                left.append(b" ".join(compress(words, (~out).tolist()) if removed else words).decode())
                counts.append((b - a, removed))
                spans.append(_spans(out) if removed else [])
        counts = np.array(counts, np.int64).reshape(-1, 2)
        return pa.Table.from_arrays(
            [*[table[c] for c in kept], pa.array(left, pa.string()), pa.array(counts[:, 0]), pa.array(counts[:, 1]), pa.array(spans, _SPANS)],
            names=[*kept, "kept_text", "n_words", "n_removed", "removed"],
        )

    fields = "".join(f"`{new}` {docs.schema[c].dataType.simpleString()}, " for c, new in names.items())
    answered = found_again(chunks, ask)
    return chunks.groupBy("_chunk").cogroup(answered.groupBy("chunk")).applyInArrow(remove, fields + _RESULT)
