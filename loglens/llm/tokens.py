"""Token ids of whole text blocks, with each distinct word tokenised once.

The tokenizers used here drop white space and never join text across it, so a text's ids are the
ids of its words on end. Words are looked up by hash and only new ones reach the tokenizer, many
in one call.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from loglens.llm.textblocks import Words

TOKENIZER_FILE = "word_bpe_49k.json"
MOST_WORDS = 1_000_000  # cached words of one Python worker; beyond that the cache starts anew
ENCODED_TOGETHER = 4_000  # new words in one call; the tokenizer's own notes on a call take far more room than its ids
_BETWEEN = "<|endoftext|>"


def tokenizer_path(path: str | None = None) -> str:
    """The given file, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordTokenizer:
    """Ids of words, remembered by the word's hash in sorted arrays."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.between = self.tokenizer.token_to_id(_BETWEEN)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.start, self.count = np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.ids = np.zeros(1 << 18, np.uint32)
        self.used = 0

    def _encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words on end and how many each has, from one call with a special token between."""
        text = _BETWEEN.encode().join([*words, b""]).decode("utf-8")
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        cuts = np.flatnonzero(ids == self.between)
        return np.delete(ids, cuts), np.diff(cuts, prepend=-1) - 1

    def _learn(self, keys: np.ndarray, places: np.ndarray, words: list[bytes]) -> None:
        """Tokenise new words and enter them at their places in the sorted arrays."""
        odd = [i for i, w in enumerate(words) if b"<|" in w]  # may hold special tokens themselves
        plain = [b"" if b"<|" in w else w for w in words]
        parts = [self._encode(plain[i : i + ENCODED_TOGETHER]) for i in range(0, len(plain), ENCODED_TOGETHER)]
        ids, count = np.concatenate([ids for ids, _ in parts]), np.concatenate([count for _, count in parts])
        if odd:
            apart = [self.tokenizer.encode(words[i].decode("utf-8"), add_special_tokens=False).ids for i in odd]
            ids = np.insert(ids, np.repeat(np.cumsum(count)[odd], [len(x) for x in apart]), np.concatenate([np.array(x, np.uint32) for x in apart]))
            count[odd] = [len(x) for x in apart]
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), np.uint32)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.known = np.insert(self.known, places, keys)
        self.start = np.insert(self.start, places, self.used + np.cumsum(count) - count)
        self.count = np.insert(self.count, places, count)
        self.used += len(ids)

    def block(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block's words, and where each text's ids start (one more than texts)."""
        if not len(words.start):
            return np.zeros(0, np.uint32), np.zeros(len(words.bounds), np.int64)
        if len(self.known) > MOST_WORDS:
            self._forget()
        distinct, at, back = np.unique(words.hashes(), return_index=True, return_inverse=True)
        entry = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        if len(self.known):
            new = self.known[np.minimum(entry, len(self.known) - 1)] != distinct
        if new.any():
            raw = words.data.tobytes()
            self._learn(distinct[new], entry[new], [raw[a:b] for a, b in zip(words.start[at[new]].tolist(), words.end[at[new]].tolist())])
            entry = np.searchsorted(self.known, distinct)
        entry = entry[back]
        start, count = self.start[entry], self.count[entry]
        total = np.concatenate([[0], np.cumsum(count, dtype=np.int64)])
        take = np.repeat(start - total[:-1], count) + np.arange(total[-1])
        return self.ids[take], total[words.first]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer with its cache for each Python worker."""
    return WordTokenizer(path)
