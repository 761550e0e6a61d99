"""Byte-level BPE by prefixes: encode, append, edit and decode.

For a BPE vocabulary, the encoding of every prefix of a byte string ends in one
certain token.  That token is the only one that, next to the last token of the
remaining shorter prefix, BPE would leave as it is.  An encoding therefore is a row of
last tokens, one per prefix: appending extends the row, and an edit changes it only
from the edit to the place where the old row fits again.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlefold.llm.pieces import BoundedCache, in_slices, split_pieces
from candlefold.llm.tables import read_documents

# The split pattern that belongs to the public rank files for 50k byte-level BPE.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class PrefixBpe:
    """Encoder for ``ranks``: token bytes to id, lower ids merged first, single bytes lowest."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        singles = [rank for token, rank in ranks.items() if len(token) == 1]
        if len(singles) != 256 or max(singles) != 255:
            raise ValueError("the ids 0 to 255 must be the single bytes")
        self._halves: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        self._apart: dict[tuple[int, int], bool] = BoundedCache(1_000_000)
        #: Tokens that merging can reach; a file may hold others, which only match a whole piece.
        self.reachable: dict[bytes, int] = {}
        for rank in sorted(self.bytes_of):
            self._add_token(rank)
        self.longest = max(map(len, self.reachable))

    def _add_token(self, rank: int) -> None:
        """Find the two lower tokens that BPE leaves of this one's bytes before it merges them."""
        token = self.bytes_of[rank]
        if len(token) == 1:
            self.reachable[token] = rank
        for cut in range(1, len(token)):
            left, right = self.reachable.get(token[:cut]), self.reachable.get(token[cut:])
            if left is not None and right is not None and self._stay_apart(left, right):
                self._halves[rank] = left, right
                self._merged[left, right] = rank
                self.reachable[token] = rank
                return

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE on the bytes of two tokens gives just these two tokens.

        Takes back the merges beside the border, latest first.  A merge across the border
        that would have come before the one taken back last joins the two.
        """
        before = float("inf")
        while True:
            if self._merged.get((left, right), before) < before:
                return False
            if left > right:
                if left not in self._halves:
                    return True
                before = left
                left = self._halves[left][1]
            else:  # of two equal merges the left one comes first, so the right one is undone first
                if right not in self._halves:
                    return True
                before = right + 0.5
                right = self._halves[right][0]

    def extend(self, data: bytes, last: list[int], upto: int) -> None:
        """Add to ``last`` the final token of each further prefix of ``data``, up to ``upto`` bytes.

        ``last[n]`` ends the encoding of the first n bytes.  This is the hot loop of the
        encoder, so it looks up shorter tokens first and keeps known neighbours in a cache.
        """
        tokens, apart, longest = self.reachable.get, self._apart, self.longest
        for end in range(len(last), upto + 1):
            for start in range(end - 1, max(-1, end - longest - 1), -1):
                token = tokens(data[start:end])
                if token is None:
                    continue
                if start:
                    pair = last[start], token
                    if pair not in apart:
                        apart.make_room(1)
                        apart[pair] = self._stay_apart(*pair)
                    if not apart[pair]:
                        continue
                last.append(token)
                break

    def encode_pieces(self, pieces: set[bytes]) -> dict[bytes, list[int]]:
        """Ids of each piece of the split pattern.

        In sorted order, a piece keeps the last tokens of the prefix it shares with the one before.
        """
        found, before, last = {}, b"", [-1]
        for data in sorted(pieces):
            whole = self.ranks.get(data)
            if whole is not None:
                found[data] = [whole]
                continue
            shared = 0
            for a, b in zip(before, data):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            self.extend(data, last, len(data))
            found[data], before = self.tokens_back(last), data
        return found

    def tokens_back(self, last: list[int]) -> list[int]:
        """The encoding that a row of last tokens holds, read from its end."""
        found, end = [], len(last) - 1
        while end:
            found.append(last[end])
            end -= self.lengths[last[end]]
        return found[::-1]

    def encode(self, text: str) -> list[int]:
        pieces = [piece.encode() for piece in _pattern().findall(text)]
        ids = self.encode_pieces(set(pieces))
        return [i for piece in pieces for i in ids[piece]]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


class PrefixEncoding:
    """A byte string with the last token of each of its prefixes."""

    def __init__(self, bpe: PrefixBpe, data: bytes = b""):
        self.bpe, self.data, self.last = bpe, b"", [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Lengthen the string; nothing before its old end is looked at again."""
        self.data += more
        self.bpe.extend(self.data, self.last, len(self.data))

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` for ``data[start:end]``; returns how many prefixes were worked out anew.

        Once as many last tokens in a row as the longest token has bytes are what they
        were, all later ones are too.
        """
        tail = self.last[end + 1 :]
        self.data = self.data[:start] + new + self.data[end:]
        del self.last[start + 1 :]
        edited, same = start + len(new), 0
        for at in range(start + 1, len(self.data) + 1):
            self.bpe.extend(self.data, self.last, at)
            if at > edited:
                same = same + 1 if tail[at - edited - 1] == self.last[at] else 0
                if same >= self.bpe.longest:
                    self.last.extend(tail[at - edited :])
                    return at - start
        return len(self.data) - start

    def ids(self) -> list[int]:
        return self.bpe.tokens_back(self.last)


@lru_cache(maxsize=1)
def _pattern():
    return regex.compile(SPLIT_PATTERN)


@lru_cache(maxsize=4)
def load_ranks(path: str) -> PrefixBpe:
    """Encoder for a rank file: a base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return PrefixBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


@lru_cache(maxsize=4)
def _piece_cache(path: str) -> BoundedCache:
    return BoundedCache()


def _digest_batch(texts: pa.Array, path: str) -> list[tuple[int, str, str]]:
    bpe, known = load_ranks(path), _piece_cache(path)
    pieces = split_pieces(texts)
    known.make_room(len(pieces.distinct))
    split = {p: [w.encode() for w in _pattern().findall(p.decode())] for p in pieces.distinct if p not in known}
    new = bpe.encode_pieces({word for words in split.values() for word in words})
    known.update((piece, tuple([i for word in words for i in new[word]])) for piece, words in split.items())
    found = [known[piece] for piece in pieces.distinct]
    ids = [len(f) for f in found]
    written = [" ".join(map(str, f)) for f in found]
    decoded = [bpe.decode(f) for f in found]
    codes, rows = pieces.codes.tolist(), []
    for start, end in zip(pieces.first[:-1].tolist(), pieces.first[1:].tolist()):
        mine = codes[start:end]
        text_ids = " ".join([written[c] for c in mine])
        text_bytes = b"".join([decoded[c] for c in mine])
        rows.append((
            sum([ids[c] for c in mine]),
            hashlib.sha256(text_ids.encode()).hexdigest(),
            hashlib.sha256(text_bytes).hexdigest(),
        ))
    return rows


def token_digests(text: Column, rank_file: str) -> Column:
    """Struct of n_tokens, ids_sha256 and decoded_sha256 for each text.

    The first digest is of the decimal ids joined by one space, the second of the bytes that
    the ids decode to.  A null text counts as empty: no ids, digests of nothing.
    """

    def digests(texts: pa.Array) -> pa.Array:
        rows = [row for part in in_slices(texts) for row in _digest_batch(part, rank_file)]
        counts, ids, decoded = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"],
        )

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return F.arrow_udf(digests, schema)(text)


def encode_and_decode(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document with the 50k byte-level ranks and decode the ids again.

    ``tokenizers`` is the folder of the rank file, by default that of TOKENIZER_DIR.  One
    row per document row, repeated ones included: doc_id, n_tokens, ids_sha256, decoded_sha256.
    """
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_documents(spark, data_dir)
    return docs.select("doc_id", token_digests(F.col("text"), ranks).alias("d")).select("doc_id", "d.*")
