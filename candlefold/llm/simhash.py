"""SimHash near-duplicates, linked by joining binary tries of fingerprints with themselves.

Two fingerprints that differ in few bits agree in at least one of a few bands.  For each
band, fingerprints are sorted with that band in front, which makes a binary trie below
every value of the band.  The join walks down pairs of trie nodes together, adds up the
bits in which they differ, and drops a pair as soon as it exceeds the allowed distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlefold.llm.components import connected_components
from candlefold.llm.tables import join_groups, read_documents, unused_name

_LEAF_PAIRS = 16  # node pairs of at most so many fingerprint pairs are compared at once
_STEP = 1 << 18  # node pairs that are held at a time
_BAND_ROWS = 1 << 17  # fingerprints of one band value that one task joins at once


def simhash(text: bytes, words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash over shingles of ``words`` words, as a signed integer.

    ASCII letters are lower-cased and words end at ASCII white space.  A bit is set if it is in
    over half the shingle hashes.  A shorter text is one shingle; a text without words gives 0.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    if len(parts) > words:
        shingles = map(b" ".join, zip(*(parts[i:] for i in range(words))))
    else:
        shingles = [b" ".join(parts)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, seed) for s in shingles), dtype="<u8")
    set_bits = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        octets = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = np.packbits(set_bits * 2 > len(hashes), bitorder="little")
    return int(majority.view("<i8")[0])


def simhash_column(text: Column, words: int = 3) -> Column:
    """SimHash of each text as a long; null and empty texts give 0."""

    def fingerprints(texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.binary())
        return pa.array((simhash(t.as_py() or b"", words) for t in raw), pa.int64(), size=len(raw))

    return F.arrow_udf(fingerprints, "long")(text)


class _Groups:
    """Groups of positions that links have joined; each position points towards its group's smallest."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.parent[a], self.parent[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(shorter := self.parent[self.parent], self.parent):
                self.parent = shorter


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each span, in a row."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def join_tries(tries: np.ndarray, keys: np.ndarray, distance: int) -> np.ndarray:
    """For each key the first position of its group, where close keys of one trie are linked.

    Both arrays are sorted by trie number, then key; keys are distinct within a trie.
    """
    groups = _Groups(len(keys))
    roots = np.flatnonzero(np.append(True, tries[1:] != tries[:-1]))
    ends = np.append(roots[1:], len(keys))
    # A node is a range of keys with a common prefix.  Columns: both nodes' ranges, next bit, differing bits.
    start = np.stack([roots, ends, roots, ends, np.full_like(roots, 63), np.zeros_like(roots)])
    waiting = [start[:, ends - roots > 1]]
    while waiting:
        pairs = waiting.pop()
        if pairs.shape[1] > _STEP:
            waiting += [pairs[:, _STEP:], pairs[:, :_STEP]]
            continue
        a, a_end, b, b_end, bit, differ = pairs
        small = ((a_end - a) * (b_end - b) <= _LEAF_PAIRS) | (bit < 0)
        _compare(keys, groups, *pairs[:4, small], distance)
        a, a_end, b, b_end, bit, differ = pairs[:, ~small]
        if len(a) == 0:
            continue
        a_cut, b_cut = _first_one(keys, a, a_end, bit), _first_one(keys, b, b_end, bit)
        below = np.concatenate([
            np.stack([a, a_cut, b, b_cut, bit - 1, differ]),
            np.stack([a_cut, a_end, b_cut, b_end, bit - 1, differ]),
            np.stack([a, a_cut, b_cut, b_end, bit - 1, differ + 1]),
            np.stack([a_cut, a_end, b, b_cut, bit - 1, differ + 1])[:, a != b],  # of a node with itself, once
        ], axis=1)
        lives = (below[0] < below[1]) & (below[2] < below[3]) & (below[5] <= distance)
        lives &= (below[0] != below[2]) | (below[1] - below[0] > 1)
        waiting.append(below[:, lives])
    return groups.parent


def _first_one(keys: np.ndarray, start: np.ndarray, end: np.ndarray, bit: np.ndarray) -> np.ndarray:
    """Where the keys of each range, equal above ``bit``, begin to have that bit set."""
    low, high, mask = start.copy(), end.copy(), np.uint64(1) << bit.astype(np.uint64)
    while (open_ := low < high).any():
        middle = (low + high) // 2
        one = (keys[np.minimum(middle, len(keys) - 1)] & mask) != 0
        high = np.where(open_ & one, middle, high)
        low = np.where(open_ & ~one, middle + 1, low)
    return low


def _compare(keys, groups: _Groups, a, a_end, b, b_end, distance: int) -> None:
    """Link the close keys of each pair of ranges."""
    inner, outer = b_end - b, a_end - a
    left = np.repeat(_spans(a, outer), np.repeat(inner, outer))
    right = _spans(np.repeat(b, outer), np.repeat(inner, outer))
    close = np.bitwise_count(keys[left] ^ keys[right]) <= distance
    groups.link(left[close], right[close])


def _rotated(fingerprint: Column, bits: int) -> Column:
    if bits == 0:
        return fingerprint
    return F.shiftleft(fingerprint, bits).bitwiseOR(F.shiftrightunsigned(fingerprint, 64 - bits))


def link_fingerprints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints with at most ``distance`` differing bits.

    ``fingerprints`` has one long column without repeated values.  Not every close pair
    gets a link of its own, but any two are connected by links.  A band value with very many
    fingerprints is dealt out to several tasks, each for two shares of them.
    """
    name, bands = fingerprints.columns[0], distance + 1
    bounds = [64 * i // bands for i in range(bands + 1)]
    keyed = fingerprints.select(F.explode(F.array(*[
        F.struct(
            F.lit(i).alias("band"),
            F.shiftrightunsigned(_rotated(F.col(name), low), 64 - (high - low)).alias("value"),
            _rotated(F.col(name), low).alias("key"),
        ) for i, (low, high) in enumerate(zip(bounds[:-1], bounds[1:]))
    ])).alias("k")).select("k.*")

    crowded = keyed.groupBy("band", "value").count().where(F.col("count") > _BAND_ROWS)
    crowded = crowded.select("band", "value", F.ceil(F.col("count") / _BAND_ROWS).cast("int").alias("shares"))
    share = F.pmod(F.xxhash64("key"), F.col("shares")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("shares") - 1), lambda j: F.struct(F.least(share, j), F.greatest(share, j)))
    no_share = F.array(F.struct(F.lit(0), F.lit(0)))
    dealt = keyed.join(crowded, ["band", "value"], "left").select(
        "band", "value", F.explode(F.when(F.col("shares").isNull(), no_share).otherwise(others)).alias("shares"), "key"
    )
    sorted_tries = dealt.repartition("band", "value", "shares").sortWithinPartitions("band", "value", "shares", "key")
    trie = F.xxhash64("band", "value", "shares")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_tries(batches):
            band, key = table.column("band").to_numpy(), table.column("key").to_numpy()
            numbers = np.cumsum(np.append(0, np.diff(table.column("trie").to_numpy()) != 0))
            # Spark sorts longs as signed numbers; within a trie the sign belongs to the common prefix or sorts here.
            order = np.lexsort((key.view(np.uint64), numbers))
            band, key = band[order], key[order].view(np.uint64)
            first = join_tries(numbers, key, distance)
            linked = np.flatnonzero(first != np.arange(len(first)))
            back = np.array(bounds, dtype=np.uint64)[band[linked]]
            ends = [_rotated_back(key[i], back).view(np.int64) for i in (linked, first[linked])]
            yield pa.RecordBatch.from_arrays([pa.array(e) for e in ends], names=["a", "b"])

    return sorted_tries.select("band", trie.alias("trie"), "key").mapInArrow(links, "a long, b long")


def _rotated_back(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return np.where(bits == 0, keys, (keys >> bits) | (keys << ((np.uint64(64) - bits) & np.uint64(63))))


def _whole_tries(batches: Iterator[pa.RecordBatch], rows: int = 1 << 16) -> Iterator[pa.Table]:
    """Tables of at least ``rows`` rows, cut only between tries."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            table = pa.Table.from_batches(held).combine_chunks()
            tries = table.column("trie").to_numpy()
            cut = int(np.flatnonzero(np.append(True, np.diff(tries) != 0))[-1])
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def near_duplicate_classes(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, distance: int = 3
) -> DataFrame:
    """One row per row of ``docs``: the key, fingerprint (long) and component_id.

    Texts whose fingerprints differ in at most ``distance`` bits are linked; component_id is
    the smallest key that links can reach, the row's own included.  Null and empty texts have
    fingerprint 0, which links like any other.  Null keys are passed over unless a
    component has no other.
    """
    marked = docs.select(F.col(key).alias("key"), simhash_column(F.col(text), words).alias("fingerprint")).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("key").alias("smallest"), F.count("*").alias("copies")).checkpoint()
    links = link_fingerprints(distinct.select("fingerprint"), distance)
    roots = connected_components(links)
    member = distinct.join(roots, distinct.fingerprint == roots.node).select("fingerprint", "root", "smallest")
    # The root is a member as well, though not among the nodes that are tied to it.
    root = distinct.join(roots.select("root").distinct(), distinct.fingerprint == F.col("root"))
    member = member.union(root.select("fingerprint", "root", "smallest"))
    lowest = member.groupBy("root").agg(F.min("smallest").alias("lowest"))
    linked = member.join(lowest, "root").select("fingerprint", "lowest")
    classes = distinct.join(linked, "fingerprint", "left")
    classes = classes.select("fingerprint", "copies", F.coalesce("lowest", "smallest").alias("component_id")).checkpoint()
    return join_groups(marked, classes, "fingerprint", "copies").select(F.col("key").alias(key), "fingerprint", "component_id")


def keep_one_of_each_class(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The row with the smallest key of each class of near-duplicates, with all its columns.

    Where different texts share a key, each is a document of its own.  Of rows that repeat both
    key and text, as in input delivered twice, any one stays.  A null key stays only where its class has no other key.
    """
    identity = unused_name(docs, "identity")
    keeper = unused_name(docs, "keeper")
    named = docs.withColumn(identity, F.struct(F.col(key).isNull(), F.col(key), F.xxhash64(text)))
    keepers = near_duplicate_classes(named, identity, text).select(F.col("component_id").alias(keeper)).distinct()
    return named.join(keepers, F.col(identity) == F.col(keeper), "left_semi").dropDuplicates([identity]).drop(identity)


def document_fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash and near-duplicate class of every document: doc_id, fingerprint (16 hex digits), component_id."""
    found = near_duplicate_classes(read_documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
