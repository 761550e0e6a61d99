"""Pack token ids into fixed-length sequences: join all documents end to end and cut.

Each document has a place in one long row of ids.  A first pass tokenizes every partition,
and adds up its tokens; prefix sums over these totals say where each partition begins in
the row.  A second pass cuts the row into windows.  The pieces it returns are the boundary
records: which part of which document lies where in which sequence.
"""

from __future__ import annotations

import os
import threading
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlefold.llm.pieces import BoundedCache, in_slices, split_pieces
from candlefold.llm.tables import read_documents, stored


_KEPT_BYTES = 64  # longer pieces hardly ever come again
_IDLE_SECONDS = 3.0


class _TaskCache:
    """Ids of short pieces, shared by the tasks that a process runs one after another.

    The process outlives the tasks, so the cache is emptied when no task has used it for a few seconds.
    """

    def __init__(self):
        self.known = BoundedCache(400_000)
        self.timer = threading.Timer(0, self.known.clear)

    def __enter__(self) -> BoundedCache:
        self.timer.cancel()
        if self.timer.is_alive():
            self.timer.join()
        return self.known

    def __exit__(self, *error) -> None:
        self.timer = threading.Timer(_IDLE_SECONDS, self.known.clear)
        self.timer.daemon = True
        self.timer.start()


@lru_cache(maxsize=1)
def _load(path: str) -> tuple[Tokenizer, _TaskCache]:
    return Tokenizer.from_file(path), _TaskCache()


def _ignores_case(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer makes capitals small, and line breaks and tabs spaces, before it looks at a text."""
    text = "\t".join(ascii_uppercase) + "\n0\r0"
    return tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str(text) == " ".join(ascii_lowercase + "00")


def encode_pieces(tokenizer: Tokenizer, pieces: list[bytes], together: int = 1000) -> list[bytes]:
    """Ids of each piece as unsigned little-endian 32-bit integers.

    A call of the tokenizer costs more than a short piece, so many pieces go into one call, parted
    by the digit 0.  The tokenizer takes every digit by itself, so that its id marks the borders.
    Pieces that hold this digit are encoded one by one.
    """
    found = [b""] * len(pieces)
    plain = [i for i, piece in enumerate(pieces) if b"0" not in piece]
    border = tokenizer.encode("0", add_special_tokens=False).ids
    for at in range(0, len(plain), together):
        group = plain[at : at + together]
        text = " 0 ".join([pieces[i].decode() for i in group])
        ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
        borders = np.flatnonzero(ids == border[0])
        starts, ends = [0, *(4 * borders + 4).tolist()], [*(4 * borders).tolist(), 4 * len(ids)]
        packed = ids.tobytes()
        for i, start, end in zip(group, starts, ends, strict=True):
            found[i] = packed[start:end]
    alone = [i for i, piece in enumerate(pieces) if b"0" in piece]
    for i, encoded in zip(alone, tokenizer.encode_batch_fast([pieces[i].decode() for i in alone], add_special_tokens=False)):
        found[i] = np.array(encoded.ids, dtype="<u4").tobytes()
    return found


def tokenize_batch(texts: pa.Array, tokenizer: Tokenizer, known: BoundedCache, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, each text ended by ``end_id``, and the number of ids of each text.

    ``known`` keeps the ids of short pieces for later batches.
    """
    pieces = split_pieces(texts, fold=_ignores_case(tokenizer))
    known.make_room(len(pieces.distinct))
    new = [p for p in pieces.distinct if p not in known]
    known.update(zip(new, encode_pieces(tokenizer, new)))

    ids_of = [known[p] for p in pieces.distinct] + [np.array([end_id], dtype="<u4").tobytes()]
    flat = np.frombuffer(b"".join(ids_of), dtype="<u4")
    size = np.fromiter(map(len, ids_of), dtype=np.int64, count=len(ids_of)) // 4
    start = np.cumsum(size) - size
    codes = np.insert(pieces.codes, pieces.first[1:], len(pieces.distinct))
    sizes = size[codes]
    ends = np.cumsum(sizes)
    places = np.repeat(start[codes] - ends + sizes, sizes)
    places += np.arange(len(places))
    ids = flat[places]
    last_piece = pieces.first[1:] + np.arange(len(texts))
    for piece in [p for p in new if len(p) > _KEPT_BYTES]:
        del known[piece]
    return ids, np.diff(np.append(0, ends[last_piece]))


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Ids of every document and its place within its partition.

    Columns: the key, part (the partition), part_start (ids before the document there), n_ids and
    ids (unsigned little-endian 32-bit integers).  A null text counts as empty and has only ``end_id``.
    """
    narrow = docs.select(F.col(key), F.col(text).cast("string").alias("document text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        tokenizer, cache = _load(tokenizer_file)
        with cache as known:
            for batch in batches:
                done = 0
                for texts in in_slices(batch.column(1), 4 << 20):
                    ids, counts = tokenize_batch(texts, tokenizer, known, end_id)
                    ends = np.cumsum(counts)
                    bounds = pa.py_buffer(np.append(0, ends * 4).astype(np.int32))
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).slice(done, len(texts)),
                        pa.array(np.full(len(texts), part), pa.int32()),
                        pa.array(before + ends - counts, pa.int64()),
                        pa.array(counts, pa.int64()),
                        pa.Array.from_buffers(pa.binary(), len(texts), [None, bounds, pa.py_buffer(ids)]),
                    ], names=[key, "part", "part_start", "n_ids", "ids"])
                    done += len(texts)
                    before += int(ends[-1])

    kind = narrow.schema[0].dataType.simpleString()
    schema = f"`{key}` {kind}, part int, part_start long, n_ids long, ids binary"
    return narrow.mapInArrow(run, schema)


def cut_into_sequences(tokens: DataFrame, length: int, key: str = "doc_id") -> DataFrame:
    """Pieces of the documents of a stored ``tokenize`` table in sequences of ``length`` ids.

    One row per piece: the key, start (ids of the document before it), length, ids,
    doc_tokens, sequence_id and offset (place within the sequence).  Every sequence but the
    last one is full.
    """
    totals = tokens.groupBy("part").agg(F.sum("n_ids").alias("total"))
    # One row per partition of the token table, so one task can add them up and a broadcast is small.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    placed = tokens.join(F.broadcast(bases), "part").withColumn("at", F.col("base") + F.col("part_start"))

    first = F.expr(f"at div {length}")
    last = F.expr(f"(at + n_ids - 1) div {length}")

    def piece(sequence):
        start = F.greatest(sequence * length, F.col("at")) - F.col("at")
        size = F.least((sequence + 1) * length, F.col("at") + F.col("n_ids")) - F.col("at") - start
        return F.struct(
            start.alias("start"),
            size.alias("length"),
            F.substring("ids", (start * 4 + 1).cast("int"), (size * 4).cast("int")).alias("ids"),
            F.col("n_ids").alias("doc_tokens"),
            sequence.alias("sequence_id"),
            (F.col("at") + start - sequence * length).alias("offset"),
        )

    pieces = F.transform(F.sequence(first, last), piece)
    return placed.select(key, F.explode(pieces).alias("piece")).select(key, "piece.*")


def pack(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack all rows of ``docs`` (doc_id, text) into sequences; see ``cut_into_sequences``.

    Repeated rows are packed once each.  An empty table gives no pieces.
    """
    return cut_into_sequences(stored(tokenize(docs, tokenizer_file, end_id), "tokens"), length)


def packed_pieces(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Boundary records of packing ``docs`` for training, with a checksum in place of the ids."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(docs, path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the ``documents`` table into sequences of 2,048 ids, each document ended by id 1."""
    return packed_pieces(read_documents(spark, data_dir))
