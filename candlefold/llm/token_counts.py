"""Token counts of a byte-level BPE tokenizer, without building the tokens.

All distinct pieces of a batch lie end to end in one numpy array of symbols.  In each
round every piece merges its pair of lowest rank, wherever it occurs in the piece, all
pieces at once.  Pieces without a pair to merge leave the array; what they still hold is
their number of tokens.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlefold.llm.pieces import BoundedCache, in_slices, split_pieces
from candlefold.llm.tables import read_documents

# The split pattern of byte-level BPE tokenizer files with "use_regex".
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NEVER = np.iinfo(np.int32).max


def _letters_of_bytes() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, all others for U+0100 onwards.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


class MergeTable:
    """Merges of a byte-level BPE tokenizer file as sorted arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as source:
            spec = json.load(source)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self.size = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.results = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self.symbol_of_byte = np.array([vocab[c] for c in _letters_of_bytes()], dtype=np.int64)
        special = [t["content"] for t in spec.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.pattern = regex.compile(SPLIT_PATTERN)

    def pair_ranks(self, symbols: np.ndarray) -> np.ndarray:
        """Rank of each symbol with its right neighbour; _NEVER if they don't merge."""
        keys = symbols[:-1] * self.size + symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NEVER)

    def count_pieces(self, pieces: list[bytes]) -> np.ndarray:
        """Number of tokens of each non-empty piece of the split pattern."""
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        counts = lengths.copy()
        symbols = self.symbol_of_byte[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        owners = np.repeat(np.arange(len(pieces)), lengths)
        while len(symbols) > 1:
            ranks = self.pair_ranks(symbols)
            ranks[owners[:-1] != owners[1:]] = _NEVER
            ranks = np.append(ranks, np.int32(_NEVER))
            starts = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
            sizes = np.diff(np.append(starts, len(owners)))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            merges = self._without_overlaps((ranks == lowest) & (ranks != _NEVER))
            symbols[merges] = self.results[ranks[merges]]
            stays = lowest != _NEVER
            stays[merges + 1] = False
            counts[owners[starts]] -= np.add.reduceat(np.isin(np.arange(len(ranks)), merges), starts)
            symbols, owners = symbols[stays], owners[stays]
        return counts

    @staticmethod
    def _without_overlaps(chosen: np.ndarray) -> np.ndarray:
        """In a row of neighbouring pairs ("aaaa"), only every other pair merges, from the left."""
        at = np.flatnonzero(chosen)
        if len(at) == 0:
            return at
        new_run = np.append(True, np.diff(at) > 1)
        run_start = at[new_run][np.cumsum(new_run) - 1]
        return at[(at - run_start) % 2 == 0]

    def split(self, text: str) -> tuple[int, list[bytes]]:
        """Special tokens in a text, and the pieces of the rest."""
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1, [p.encode() for part in parts for p in self.pattern.findall(part)]


@lru_cache(maxsize=4)
def load_merges(path: str) -> tuple[MergeTable, BoundedCache]:
    return MergeTable(path), BoundedCache(1_000_000)


def count_batch(texts: pa.Array, path: str) -> np.ndarray:
    """Number of tokens of each text."""
    merges, known = load_merges(path)
    pieces = split_pieces(texts)
    known.make_room(len(pieces.distinct))
    new = [p for p in pieces.distinct if p not in known]
    owners, parts, special = [], [], np.zeros(len(new), dtype=np.int64)
    for i, piece in enumerate(new):
        special[i], found = merges.split(piece.decode())
        parts += found
        owners += [i] * len(found)
    if new:
        counts = special + np.bincount(owners, merges.count_pieces(parts), len(new)).astype(np.int64)
        known.update(zip(new, counts.tolist()))
    per_piece = np.array([known[p] for p in pieces.distinct], dtype=np.int64)
    total = np.append(0, np.cumsum(per_piece[pieces.codes]))
    return total[pieces.first[1:]] - total[pieces.first[:-1]]


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Number of tokens of a text by a byte-level BPE tokenizer file; 0 for null and empty texts.

    The file's special tokens count as one where a text spells them out; none are added.
    """

    def count(texts: pa.Array) -> pa.Array:
        parts = [count_batch(part, tokenizer_file) for part in in_slices(texts)]
        return pa.array(np.concatenate(parts) if parts else [], pa.int64())

    return F.arrow_udf(count, "long")(text)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None, limit: int = 1024
) -> DataFrame:
    """Token count of every document and whether it exceeds a context of ``limit`` tokens.

    ``tokenizers`` is the folder of the tokenizer file, by default that of TOKENIZER_DIR.  One
    row per document row: doc_id, n_bytes (UTF-8), n_tokens, over_limit.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_documents(spark, data_dir)
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(text, path).alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)
