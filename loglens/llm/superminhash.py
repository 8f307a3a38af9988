"""SuperMinHash signatures of many sets at once.

A plain MinHash draws independent values for every slot. Here each element ranks all slots with
one permutation and offers slot ``s`` its rank of ``s`` plus a random fraction, so the slots of one
element are spread evenly and the estimate of the Jaccard similarity varies less. Ranks are dealt
in rounds: once every slot of a set holds a value, later rounds cannot lower it and the set is
done, so a set costs about ``max(elements, slots * ln(slots))`` steps.

The permutations are the maps ``rank -> a * rank + b`` modulo a prime number of slots, with ``a``
and ``b`` taken from the element's hash: any two slots get every pair of distinct ranks equally
often, which is all the variance depends on.
"""

from __future__ import annotations

import math

import numpy as np

from loglens.llm.textblocks import mix

SLOTS = 421
SKETCH_BITS = 4
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def signatures(elements: np.ndarray, first: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """One row of ``slots`` values for each set; set ``i`` is ``elements[first[i]:first[i + 1]]``.

    ``slots`` must be prime. Sets without elements keep ``EMPTY`` in every slot.
    """
    sets = len(first) - 1
    table = np.full(sets * slots, EMPTY, np.uint64)
    row = np.repeat(np.arange(sets), np.diff(first)) * slots
    h = mix(elements ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    step = (h % np.uint64(slots - 1)).astype(np.int64) + 1
    slot = ((h >> np.uint64(32)) % np.uint64(slots)).astype(np.int64)
    rank = 0
    while len(row):
        value = (mix(h + np.uint64(rank)) >> np.uint64(32)) | np.uint64(rank << 32)
        np.minimum.at(table, row + slot, value)
        rank += 1
        if rank == slots:
            break
        if rank & (rank - 1) == 0 or rank % 8 == 0:
            open_sets = (table.reshape(sets, slots) == EMPTY).any(axis=1)
            going = open_sets[row // slots]
            row, h, step, slot = row[going], h[going], step[going], slot[going]
        slot = slot + step
        slot -= slots * (slot >= slots)
    return table.reshape(sets, slots)


def band_keys(table: np.ndarray, rows: int) -> np.ndarray:
    """One key for each band of ``rows`` slots; sets with equal slots in a band share its key."""
    bands = table.shape[1] // rows
    keys = np.empty((len(table), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(table), band + 1, np.uint64)
        for slot in range(band * rows, band * rows + rows):
            key = mix(key ^ table[:, slot])
        keys[:, band] = key
    return keys


def sketches(table: np.ndarray) -> np.ndarray:
    """``SKETCH_BITS`` bits of every slot: one row of 64-bit words for each set, one bit plane after another."""
    planes = [np.packbits((table >> np.uint64(bit) & np.uint64(1)).astype(bool), axis=1) for bit in range(SKETCH_BITS)]
    pad = -planes[0].shape[1] % 8
    return np.hstack([np.pad(p, ((0, 0), (0, pad))) for p in planes]).view(np.int64)


def most_different(similarity: float, slots: int = SLOTS) -> int:
    """How many slots may differ between the sketches of two sets that are this similar.

    Five standard deviations above the mean, so a pair is missed less than once in a million times.
    """
    share = (1 - similarity) * (1 - 0.5**SKETCH_BITS)
    return math.ceil(slots * share + 5 * math.sqrt(slots * share * (1 - share)))
