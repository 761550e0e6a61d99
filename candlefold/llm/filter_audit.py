"""How filters interact: what each one removes after, before and without the others, in every order.

Four filters look at one text at a time.  The fifth removes repeats: texts equal to one with a smaller
key.  To find these without shuffling all texts, every partition counts its texts in a sparse sketch of
hashed counters.  The merged sketches tell which texts are certainly unique; only the others are
grouped by their full text.  Each document then is one mask of failed filters, and as every figure of the audit is a
sum over masks, counts per mask are all that the orders need.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlefold.llm.tables import read_documents, stored, unused_name
from candlefold.session import table_path

FILTERS = "ABCDE"
_MARKS = b"#$%&*|"
_CAPITALS = bytes(range(65, 91))
_CONTINUES = bytes(range(0x80, 0xC0))  # bytes that don't begin a character

_PLACES = 3  # counters of each text
_SEGMENT = 1 << 20  # counters that are merged and kept together


def failed_filters(text: bytes) -> int:
    """Bits 1, 2, 4 and 8 for texts that are short (under 200 words), repeat their words (under half of them
    distinct), have over 3 % capitals, or hold one of ``#$%&*|``."""
    words = text.split()
    characters = len(text.translate(None, _CONTINUES))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return (
        (len(words) < 200)
        | (100 * len(set(words)) < 50 * len(words)) << 1
        | (100 * capitals > 3 * characters) << 2
        | (len(text.translate(None, _MARKS)) < len(text)) << 3
    )


def _mask_column(text: Column) -> Column:
    def masks(texts: pa.Array) -> pa.Array:
        return pa.array([failed_filters(t.as_py() or b"") for t in texts.cast(pa.binary())], pa.int32())

    return F.arrow_udf(masks, "int")(text)


def _counters(hashes: np.ndarray, size: int) -> np.ndarray:
    """The ``_PLACES`` counters of each hash: one row per hash, numbers below ``size`` (a power of two)."""
    mixed, found = hashes.astype(np.uint64), []
    for _ in range(_PLACES):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        found.append((mixed >> np.uint64(20)) & np.uint64(size - 1))
    return np.stack(found, axis=1).astype(np.int64)


def repeat_sketch(hashes: DataFrame, most_counters: int = 1 << 31) -> tuple[np.ndarray, int]:
    """Counting Bloom filter over a column of hashes, reduced to one bit per counter: was it met twice?

    It has 8 to 16 counters per row, but ``most_counters`` at most, so that it takes no more than an eighth
    of that in bytes.  Beyond some 200 million rows it clears fewer texts, which costs time but no result.
    """
    column = hashes.columns[0]
    size = _SEGMENT
    while size < min(8 * hashes.count(), most_counters):
        size *= 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            values, times = np.unique(batch.column(0).to_numpy(), return_counts=True)
            once = _counters(values, size)
            # A second copy of a text adds to the same counters; more can't change what is asked.
            met = np.sort(np.concatenate([once, once[times > 1]]), axis=None)
            cuts = np.flatnonzero(np.diff(met // _SEGMENT)) + 1
            cells = [part.astype("<u4").tobytes() for part in np.split(met % _SEGMENT, cuts)]
            segments = met[np.append(0, cuts)] // _SEGMENT
            yield pa.RecordBatch.from_arrays([pa.array(segments), pa.array(cells, pa.binary())], names=["segment", "cells"])

    def merge(group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, segment = np.zeros(_SEGMENT, dtype=np.uint8), None
        for batch in group:
            segment = batch.column("segment").slice(0, 1)
            for cells in batch.column("cells"):
                met, times = np.unique(np.frombuffer(cells.as_py(), dtype="<u4"), return_counts=True)
                counts[met] = np.minimum(counts[met] + times, 2)
        yield pa.RecordBatch.from_arrays([segment, pa.array([np.packbits(counts > 1).tobytes()], pa.binary())], names=["segment", "bits"])

    partial = hashes.where(F.col(column).isNotNull()).mapInArrow(count, "segment long, cells binary")
    merged = partial.groupBy("segment").applyInArrow(merge, "segment long, bits binary")
    bits = np.zeros(size // 8, dtype=np.uint8)
    for segment, part in merged.toLocalIterator():
        bits[segment * _SEGMENT // 8 : (segment + 1) * _SEGMENT // 8] = np.frombuffer(part, dtype=np.uint8)
    return bits, size


def _maybe_repeated(hashed: Column, sketch: tuple[np.ndarray, int]) -> Column:
    """False only for texts that are certainly unique."""
    shared = SparkSession.active().sparkContext.broadcast(sketch)

    def test(hashes: pa.Array) -> pa.Array:
        bits, size = shared.value
        places = _counters(hashes.to_numpy(), size)
        return pa.array((bits[places >> 3] >> (7 - (places & 7)).astype(np.uint8) & 1).all(axis=1))

    return F.arrow_udf(test, "boolean")(hashed)


def filter_masks(docs: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """Key, part (null: empty) and mask of failed filters of each row: bit 1 for A to bit 16 for E.

    Null and empty texts are equal.  Of equal texts, all but those with the smallest key fail E; null keys
    come after all others.  Repeated rows have equal keys, so that none of them is a repeat of another.
    """
    words = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    named = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{part}`"), F.lit("")).alias("part"), words.alias("text"))
    hashed = F.xxhash64("text").alias("hash")
    marked = stored(named.select("key", "part", hashed, _mask_column(F.col("text")).alias("mask")), "filter-masks")
    sketch = repeat_sketch(marked.select("hash"))

    open_texts = named.select("key", "text", hashed).where(_maybe_repeated(F.col("hash"), sketch))
    first = open_texts.groupBy("text").agg(F.min("key").alias("first")).select(F.xxhash64("text").alias("of"), "first")
    doubtful = marked.withColumn("doubt", _maybe_repeated(F.col("hash"), sketch))
    # One row per text and its first key, so that equal hashes of different texts don't matter.
    judged = doubtful.where("doubt").join(first.distinct(), F.expr("hash = of AND key <=> first"), "left")
    repeats = judged.select("key", "part", F.when(F.col("of").isNull(), F.col("mask") + 16).otherwise(F.col("mask")).alias("mask"))
    return doubtful.where("NOT doubt").select("key", "part", "mask").unionByName(repeats)


def order_effects(counts: DataFrame) -> DataFrame:
    """Effect of every step of all 120 orders from counts (n, good, toxic) per part and mask.

    A step removes the documents that fail its filter and none before it.  ``shapley`` adds up what its filter
    removes over all orders: a document that fails k filters is removed by each of them in 120 / k orders.
    """
    orders = [("".join(order), step + 1, order[:step], order[step]) for order in permutations(FILTERS) for step in range(len(FILTERS))]
    bit = {name: 1 << i for i, name in enumerate(FILTERS)}
    # All orders as one literal of fixed size beside each count.
    steps = F.from_json(
        F.lit("[" + ",".join(f'{{"o":"{o}","s":{s},"before":{sum(bit[f] for f in before)},"own":{bit[own]}}}' for o, s, before, own in orders) + "]"),
        "array<struct<o: string, s: int, before: int, own: int>>",
    )
    each = counts.select("part", "mask", "n", "good", "toxic", F.explode(steps).alias("step")).select("*", "step.*")
    fails, earlier = F.expr("mask & own") != 0, F.expr("mask & before") != 0

    def total(condition: Column, amount: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(amount)).otherwise(0)).cast("long")

    share = F.lit(len(orders) // len(FILTERS)) / F.greatest(F.bit_count("mask"), F.lit(1))
    return each.groupBy("part", F.col("o").alias("filter_order"), F.col("s").alias("step")).agg(
        total(~fails & ~earlier).alias("kept"),
        total(fails & ~earlier).alias("removed"),
        total(fails & earlier).alias("redundant"),
        total(F.col("mask") == F.col("own")).alias("unique_fails"),
        total(fails & ~earlier, "good").alias("good_lost"),
        total(fails & ~earlier, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, F.col("n") * share.cast("long")).otherwise(0)).cast("long").alias("shapley"),
    )


def audit_filters(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang"
) -> DataFrame:
    """What each step of every order of the five filters removes, per part of ``docs``.

    ``labels`` has the key, quality and toxic; repeated labels count once.  Columns: part, filter_order, step, kept, removed,
    redundant (fails the filter but went earlier), unique_fails (fails no other), good_lost, toxic_lost and shapley.
    A part without documents has no rows.
    """
    marked = filter_masks(docs, key, text, part)
    name = unused_name(marked, "label_of")
    marks = labels.groupBy(F.col(f"`{key}`").alias(name)).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic")
    )
    counts = marked.join(marks, F.col("key") == F.col(name), "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")
    )
    return order_effects(stored(counts, "filter-counts"))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the filters over the ``documents`` table, per language."""
    return audit_filters(read_documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "labels")))
