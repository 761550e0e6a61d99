"""Distinct text pieces of a batch, so that tokenizers work once per piece and not once per occurrence.

Byte-level and word-level BPE tokenizers split a text before they merge, and never merge
across those splits.  Two places are always a split: before the last white-space character
of a run that a visible character follows, and between an ASCII letter and ASCII
punctuation.  Cutting there gives pieces whose ids, put in a row, are the ids of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _bytes_in(codes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(codes)] = True
    return table


_SPACE = _bytes_in(b" \t\n\r\x0b\x0c")
# No cut before these: white space, the first bytes of all white space beyond ASCII (U+0085 to
# U+3000), and "<", as tokenizers split off a special token before they look at white space.
_SPACE_OR_WIDE = _SPACE | _bytes_in([0xC2, 0xE1, 0xE2, 0xE3, ord("<")])
_LETTER = _bytes_in(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
# Without "|", "_", "[" and "]", which special tokens such as <|endoftext|> hold after letters.
_PUNCTUATION = _bytes_in(b"!\"#$%&'()*+,-./:;<=>?@\\^`{}~")


# All four in one table, so that each byte is looked up once.
_KINDS = (_SPACE * 1 + _SPACE_OR_WIDE * 2 + _LETTER * 4 + _PUNCTUATION * 8).astype(np.uint8)

_FOLDED = np.frombuffer(bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\r", b"   ")), dtype=np.uint8)
_KEEPS_CASE = _bytes_in([ord("<"), 0xCC, 0xCD])


class Pieces(NamedTuple):
    distinct: list[bytes]
    codes: np.ndarray  # index into distinct, for each piece of the batch in order
    first: np.ndarray  # for each text its first piece; one entry more than texts


def _folded(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """ASCII capitals as small letters, and line breaks and tabs as spaces.

    Pieces stay as they are if they hold "<", which may begin a special token, or a combining mark, as some marks
    become one character with a small letter but not with its capital.
    """
    folded = _FOLDED[data]
    marks = _KEEPS_CASE[data]
    if marks.any():
        sizes = np.diff(np.append(starts, len(data)))
        whole = np.repeat(np.logical_or.reduceat(marks, starts), sizes)
        folded[whole] = data[whole]
    return folded


def split_pieces(texts: pa.Array, fold: bool = False) -> Pieces:
    """Pieces of a batch of texts.  A null text has none, like an empty one.

    With ``fold``, pieces that differ only in ASCII case or in the kind of white space count as one.  This is for
    tokenizers that lower-case texts and take all white space alike.
    """
    raw = texts.cast(pa.binary())
    raw = pa.concat_arrays([raw.fill_null(b"")])
    offsets = np.frombuffer(raw.buffers()[1], dtype=np.int32)[raw.offset : raw.offset + len(raw) + 1]
    if len(raw) == 0 or offsets[-1] == offsets[0]:
        return Pieces([], np.zeros(0, dtype=np.int64), np.zeros(len(raw) + 1, dtype=np.int64))
    data = np.frombuffer(raw.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    kinds = _KINDS[data]
    here, after = kinds[:-1], kinds[1:]
    starts_piece = np.zeros(len(data), dtype=bool)
    starts_piece[:-1] = ((here & 1) > 0) & ((after & 2) == 0)
    starts_piece[offsets[1:] - 1] = False  # what comes after these belongs to another text
    starts_piece[1:] |= ((here & 4) > 0) & ((after & 8) > 0)
    starts_piece[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(starts_piece)
    if fold:
        data = _folded(data, starts)

    bounds = np.append(starts, len(data)).astype(np.int32)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))]
    encoded = pa.Array.from_buffers(pa.binary(), len(starts), buffers).dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    return Pieces(encoded.dictionary.to_pylist(), codes, np.searchsorted(starts, offsets))


def in_slices(texts: pa.Array, slice_bytes: int = 8 << 20) -> Iterator[pa.Array]:
    """Consecutive slices of about ``slice_bytes`` each, to bound the memory of one step.

    A text longer than that forms a slice of its own; texts are never cut.
    """
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(lengths, dtype=np.int64) // slice_bytes
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(texts)]
    for start, end in zip(cuts[:-1], cuts[1:]):
        if end > start:
            yield texts.slice(int(start), int(end - start))


class BoundedCache(dict):
    """A dictionary for values that can be worked out again; it starts anew when full."""

    def __init__(self, most: int = 800_000):
        super().__init__()
        self.most = most

    def make_room(self, coming: int) -> None:
        if len(self) + coming > self.most:
            self.clear()
