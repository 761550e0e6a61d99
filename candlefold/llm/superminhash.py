"""SuperMinHash signatures of sets of hashes, for many sets at a time.

Each element of a set visits the slots of the signature in a random order of its own.  Its
value in the slot that it visits at step j is j plus a random fraction, and a slot keeps the
lowest value of all elements.  Two sets agree in a slot with a probability of their Jaccard
similarity, and as the ranks of one element exclude each other, the share of equal slots varies
less than with independent hashes.  No step after the highest value kept so far can change a
signature, so that large sets are done after the first step.
"""

from __future__ import annotations

import numpy as np

_FRACTION_BITS = 25  # of a 32-bit value; the bits above hold the step


def _mixed(x: np.ndarray) -> np.ndarray:
    """Numbers that look random and depend on ``x`` (uint64) alone."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signatures(elements: np.ndarray, sizes: np.ndarray, slots: int) -> np.ndarray:
    """Signature of each set, one row of ``slots`` (at most 127) unsigned 32-bit values per set.

    ``elements`` (uint64) holds all sets in a row, each with distinct elements, and ``sizes`` their
    sizes.  An empty set has the highest value in every slot.
    """
    found = np.full((len(sizes), slots), np.iinfo(np.uint32).max, dtype=np.uint32)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = None  # the slots in the order in which each element visits them, as far as it is drawn
    for step in range(slots):
        drawn = _mixed(elements + np.uint64((step + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        pick = step + ((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(slots - step) >> np.uint64(32)).astype(np.int64)
        if order is None:
            slot = pick
        else:
            row = np.arange(len(elements))
            slot = order[row, pick]
            order[row, pick] = order[:, step]
            order[:, step] = slot
        value = (drawn >> np.uint64(64 - _FRACTION_BITS)).astype(np.uint32) | np.uint32(step << _FRACTION_BITS)
        np.minimum.at(found.reshape(-1), owner * slots + slot, value)

        unfinished = (found.max(axis=1) >> np.uint32(_FRACTION_BITS) > step)[owner]
        if not unfinished.any():
            break
        elements, owner = elements[unfinished], owner[unfinished]
        if order is None:
            order = np.tile(np.arange(slots, dtype=np.uint8), (len(elements), 1))
            order[np.arange(len(elements)), pick[unfinished]] = 0
            order[:, 0] = pick[unfinished]
        else:
            order = order[unfinished]
    return found


def band_values(found: np.ndarray, rows: int) -> np.ndarray:
    """One hash (int64) for every ``rows`` slots of each signature; bands of different places never share one by design."""
    bands = found.reshape(len(found), -1, rows).astype(np.uint64)
    value = np.arange(bands.shape[1], dtype=np.uint64)[None, :]
    for i in range(rows):
        value = _mixed(value * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i])
    return value.view(np.int64)
