"""Tokenizer operators against the libraries whose ids they must give."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlefold.llm import packing, prefix_bpe, token_counts
from candlefold.llm.pieces import BoundedCache, split_pieces

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, BYTES, WORDS = (os.path.join(FOLDER, f) for f in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of awkward parts: wide spaces, special tokens, combining marks, digits."""
    draw = random.Random(5)
    parts = ["a", "the", "é", "ß", "日本", "́", " ", "  ", "\n", "\n\n", " ", "　", "\x85", "\x1c", "\t", "'s", "'",
             "0", "1", "230", "٠", ",", "...", "|", "_", "!", "<|endoftext|>", "aaaa", "İ", "Σ", "X"]
    made = ["".join(draw.choice(parts) for _ in range(draw.randrange(30))) for _ in range(3000)]
    return [*made, "", None, " ", "a" * 3000, "aB" * 700]


def test_ids_and_decoded_bytes_equal_the_library(texts):
    bpe = prefix_bpe.load_ranks(RANKS)
    library = tiktoken.Encoding("own", pat_str=prefix_bpe.SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    for text, row in zip(texts, prefix_bpe._digest_batch(pa.array(texts), RANKS)):
        ids = library.encode_ordinary(text or "")
        written = " ".join(map(str, ids)).encode()
        assert row == (len(ids), hashlib.sha256(written).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())


def test_appends_and_edits_equal_a_new_encoding():
    bpe, draw = prefix_bpe.load_ranks(RANKS), random.Random(2)
    encoding = prefix_bpe.PrefixEncoding(bpe, b"information" * 40)
    encoding.append(b"ally")
    for _ in range(30):
        start = draw.randrange(len(encoding.data))
        encoding.replace(start, start + draw.randrange(4), draw.choice([b"", b"x", b"tion", b"aaa"]))
        assert encoding.last == prefix_bpe.PrefixEncoding(bpe, encoding.data).last
    assert encoding.replace(5, 6, b"q") < len(encoding.data)  # only the neighbourhood is worked out anew


def test_token_counts_equal_the_library(texts):
    library = Tokenizer.from_file(BYTES).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert token_counts.count_batch(pa.array(texts), BYTES).tolist() == [len(e) for e in library]


def test_packed_pieces_cover_every_id_once(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts[-400:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    library = Tokenizer.from_file(WORDS)
    ids = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], dtype="<u4") for i, t in rows}
    pieces = packing.pack(docs, WORDS, 64).withColumn("crc", F.crc32("ids")).orderBy("sequence_id", "offset").collect()
    place, seen = 0, dict.fromkeys(ids, 0)
    for p in pieces:
        assert p.sequence_id * 64 + p.offset == place  # no gap, and only the last sequence is short
        part = ids[p.doc_id][p.start : p.start + p.length]
        assert (p.start, p.doc_tokens, p.crc) == (seen[p.doc_id], len(ids[p.doc_id]), zlib.crc32(part.tobytes()))
        place, seen[p.doc_id] = place + p.length, p.start + p.length
    assert seen == {i: len(found) for i, found in ids.items()}


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(empty, WORDS).count() == 0
    assert empty.select(token_counts.token_count(F.col("text"), BYTES)).count() == 0


def test_words_are_tokenized_once_whatever_their_case():
    # Made up for this test: capitals must turn neither into a special token nor into another character.
    texts = pa.array(["Word word\tWORD\nword", None, "a <|ENDOFTEXT|> b <|endoftext|> <|EndOfText|>\tÉTÉ Été J\u030c H\u0331"])
    assert len(split_pieces(texts.slice(0, 1), fold=True).distinct) == 2  # with and without the space before it
    tokenizer, known = Tokenizer.from_file(WORDS), BoundedCache()
    ids, counts = packing.tokenize_batch(texts, tokenizer, known, 1)
    expected = [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for text in texts.to_pylist()]
    assert ids.tolist() == sum(expected, [])
    assert counts.tolist() == list(map(len, expected))
