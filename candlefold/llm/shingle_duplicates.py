"""Near-duplicates by shared shingles: SuperMinHash signatures, bands, exact check, connected groups.

Documents with equal shingle sets form one class, and only classes are compared.  Classes that
agree in a band of their signatures share a bucket.  A class with many shingles that no other has can't
be close to any, and drops out.  In each bucket all others are compared with one leader first, which joins
large groups of near copies without looking at their pairs.  What then
is still apart is compared by signature, and pairs that look close enough by their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlefold.llm.components import connected_components
from candlefold.llm.superminhash import band_values, signatures
from candlefold.llm.tables import join_groups, read_documents, stored

_SLOTS, _BAND = 80, 4  # 20 bands; a pair at 85 % misses all of them once in 2.5 million times
_STEP = 1 << 18  # shingles whose signatures are worked out together
_TASK_SHINGLES = 1 << 22  # shingles of the classes in one share of a task


def shingle_hashes(text: bytes, words: int = 3) -> np.ndarray:
    """Sorted distinct hashes (uint64) of a text's runs of ``words`` words; a shorter text is one run, one without words has none.

    ASCII letters are lower-cased and words end at ASCII white space.
    """
    parts = text.lower().split()
    if len(parts) > words:
        runs = map(b" ".join, zip(*(parts[i:] for i in range(words))))
    else:
        runs = [b" ".join(parts)] if parts else []
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, runs), dtype="<u8"))


def _sketches(text: Column, words: int) -> Column:
    """Struct of a text's number of shingles, set_id (equal for equal sets), bands and tags (a byte of each slot)."""

    def sketch(texts: pa.Array) -> pa.Array:
        sizes, names, bands, tags, held = [], [], [], [], []

        def flush():
            if held:
                found = signatures(np.concatenate(held), np.array([len(h) for h in held]), _SLOTS)
                bands.extend(band_values(found, _BAND))
                tags.extend(row.tobytes() for row in found.astype(np.uint8))
                held.clear()

        waiting = 0
        for value in texts.cast(pa.binary()):
            hashes = shingle_hashes(value.as_py() or b"", words)
            sizes.append(len(hashes))
            names.append(xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None)
            held.append(hashes)
            waiting += len(hashes)
            if waiting > _STEP:
                flush()
                waiting = 0
        flush()
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(tags, pa.binary())],
            ["n_shingles", "set_id", "bands", "tags"],
        )

    return F.arrow_udf(sketch, "n_shingles long, set_id binary, bands array<long>, tags binary")(text)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose full sets share at least ``percent`` per cent of their union."""

    def close(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(left, right):
            a, b = a.values.to_numpy(), b.values.to_numpy()
            both = len(np.intersect1d(a, b, assume_unique=True))
            found.append(100 * both >= percent * (len(a) + len(b) - both))
        return pa.array(found, pa.bool_())

    both = pairs
    for side in "ab":
        both = both.join(sets.select(F.col("class").alias(side), F.col("hashes").alias(f"{side}_hashes")), side)
    sizes = F.size("a_hashes"), F.size("b_hashes")
    both = both.where(F.least(*sizes) * 100 >= F.greatest(*sizes) * percent)
    return both.where(F.arrow_udf(close, "boolean")("a_hashes", "b_hashes")).select("a", "b")


def _still_apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """Rows of the buckets whose classes aren't all connected yet, with root, the group that each class belongs to."""
    roots = connected_components(links)
    placed = members.join(roots, members["class"] == roots.node, "left").drop("node")
    placed = placed.withColumn("root", F.coalesce("root", "class"))
    apart = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    return placed.join(apart.select("bucket"), "bucket")


def _that_can_link(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``members`` with own, the shingles that no other of their classes has, less those with too many to be close to any."""
    open_sets = sets.join(members.select("class").distinct(), "class", "left_semi")
    shingles = open_sets.select("class", F.explode("hashes").alias("shingle"))
    single = shingles.groupBy("shingle").agg(F.count("*").alias("n"), F.min("class").alias("class")).where("n = 1")
    own = single.groupBy("class").agg(F.count("*").alias("own"))
    able = open_sets.select("class", F.size("hashes").alias("size")).join(own, "class", "left").fillna(0, ["own"])
    return members.join(able.where((F.col("size") - F.col("own")) * 100 >= F.col("size") * percent), "class")


def _with_leaders(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of each bucket's leader with the classes of other groups there.

    The leader has the fewest shingles of its own, like the text that others are edited copies of.
    """
    leaders = members.groupBy("bucket").agg(F.min(F.struct("own", F.xxhash64("class", "bucket"), "class", "root", "size")).alias("leader"))
    led = members.join(leaders, "bucket").where("root != leader.root")
    both = F.least(F.col("size") - F.col("own"), F.col("leader.size") - F.col("leader.own"))  # no more can lie in both
    led = led.where(both * 100 >= (F.col("size") + F.col("leader.size") - both) * percent)
    return led.select(F.least("class", "leader.class").alias("a"), F.greatest("class", "leader.class").alias("b")).distinct()


def _links_between_groups(members: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all close classes of different groups whose buckets hang together.

    Each task compares the classes of such buckets by signature and size, and those that look close by their full
    sets.  It passes over pairs that it has connected already, so that it returns fewer links than it has classes.
    Very many classes are dealt out to several tasks, each for two shares of them.
    """
    firsts = members.groupBy("bucket").agg(F.min("class").alias("first"))
    around = connected_components(members.join(firsts, "bucket").select("first", "class"))
    placed = members.select("class", "root", "size", "own").distinct().withColumnRenamed("root", "group")
    placed = placed.join(around, F.col("class") == F.col("node"), "left").withColumn("around", F.coalesce("root", "class"))
    crowd = placed.groupBy("around").agg(F.ceil(F.sum("size") / _TASK_SHINGLES).cast("int").alias("shares"))
    share = F.pmod(F.xxhash64("class"), F.col("shares")).cast("int")
    tasks = F.transform(F.sequence(F.lit(0), F.col("shares") - 1), lambda j: F.struct(F.least(share, j).alias("low"), F.greatest(share, j).alias("high")))
    rows = placed.join(crowd, "around").join(classes.select("class", "tags"), "class").join(sets, "class").select(
        F.explode(tasks).alias("t"), "around", "class", "group", F.col("size").cast("long").alias("size"),
        (F.col("size") - F.col("own")).alias("shared"), "tags", "hashes",
    )
    rows = rows.select(F.xxhash64("around", "t").alias("task"), "class", "group", "size", "shared", "tags", "hashes")
    # Equal slots follow a binomial distribution at most as wide as with independent hashes: six deviations below the mean.
    equal = percent / 100
    least = int(_SLOTS * equal - 6 * (_SLOTS * equal * (1 - equal)) ** 0.5)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            names, group, size, shared = (table.column(c).to_numpy().copy() for c in ("class", "group", "size", "shared"))
            tags = np.frombuffer(b"".join(table.column("tags").to_pylist()), dtype=np.uint8).reshape(-1, _SLOTS)
            hashes = np.concatenate([chunk.flatten().to_numpy() for chunk in table.column("hashes").chunks])
            ends = np.cumsum(size)
            links = []
            for i in range(len(names) - 1):
                both = np.minimum(shared[i + 1 :], shared[i])  # no more can lie in both
                fits = both * 100 >= (size[i + 1 :] + size[i] - both) * percent
                others = i + 1 + np.flatnonzero(fits & (group[i + 1 :] != group[i]))
                others = others[(tags[others] == tags[i]).sum(axis=1) >= least]
                mine = hashes[ends[i] - size[i] : ends[i]]
                for start in range(0, len(others), 256):
                    some = others[start : start + 256]
                    theirs = np.concatenate([hashes[ends[j] - size[j] : ends[j]] for j in some])
                    found = mine[np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)] == theirs
                    both = np.add.reduceat(found, np.cumsum(size[some]) - size[some], dtype=np.int64)
                    for j in some[both * 100 >= (size[some] + size[i] - both) * percent]:
                        if group[j] != group[i]:
                            links.append((names[i], names[j]))
                            group[group == group[j]] = group[i]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(side) for side in zip(*links)], names=["a", "b"])

    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(compare, "a long, b long")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one task number at a time, from batches that are sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        task = batch.column("task").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(task)) + 1), len(task)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if held and held[-1].column("task")[0].as_py() != task[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _full_sets(texts: DataFrame, classes: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """class and hashes of the classes in ``members``, worked out anew from one text (key, text) of each."""
    compared = classes.join(members.select("class").distinct(), "class", "left_semi")
    compared = compared.select("class", F.col("shown.key").alias("of"), F.col("shown.text_hash").alias("text_hash"))

    def hashes(texts: pa.Array) -> pa.Array:
        found = [np.sort(shingle_hashes(t.as_py() or b"", words).view(np.int64)) for t in texts.cast(pa.binary())]
        offsets = pa.array(np.append(0, np.cumsum([len(f) for f in found])).astype(np.int32))
        return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*found, np.zeros(0, dtype=np.int64)])))

    shown = texts.join(compared, F.col("key").eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("text_hash")))
    return shown.dropDuplicates(["class"]).select("class", F.arrow_udf(hashes, "array<long>")("text").alias("hashes"))


def shingle_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, percent: int = 85
) -> DataFrame:
    """One row per row of ``docs``: the key, n_shingles and component_id.

    Texts that share at least ``percent`` per cent of the union of their sets of shingles are linked;
    component_id is the smallest key that links can reach, the row's own included.  Texts without
    a word, null and empty ones included, have no shingle and are linked with nothing.  Null keys are
    passed over unless a group has no other.  Rows may repeat.
    """
    marked = stored(
        docs.select(F.col(f"`{key}`").alias("key"), F.xxhash64(f"`{text}`").alias("text_hash"), _sketches(F.col(f"`{text}`"), words).alias("s"))
        .select("key", "text_hash", "s.*"), "set-sketches",
    )
    worded = marked.where("set_id is not null")
    classes = stored(
        worded.groupBy("set_id").agg(
            F.min("key").alias("smallest"), F.count("*").alias("copies"), F.min(F.struct("key", "text_hash")).alias("shown"),
            F.first("bands").alias("bands"), F.first("tags").alias("tags"),
        ).withColumn("class", F.monotonically_increasing_id()), "shingle-classes",  # fixed from here on, as it is stored
    )
    bucketed = classes.select("class", F.explode(F.array_distinct("bands")).alias("bucket"))
    shared = bucketed.groupBy("bucket").count().where("count > 1").select("bucket")
    members = stored(bucketed.join(shared, "bucket"), "shared-buckets")
    sets = stored(_full_sets(docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")), classes, members, words), "shingle-sets")

    able = _that_can_link(members.withColumn("root", F.col("class")), sets, percent).drop("root").checkpoint()
    links = _confirmed(_with_leaders(able.withColumn("root", F.col("class")), percent), sets, percent).checkpoint()
    apart = _still_apart(able, links).checkpoint()
    found = _links_between_groups(apart, classes, sets, percent)
    roots = connected_components(links.union(found))

    placed = classes.join(roots, classes["class"] == roots.node, "left").select(
        "set_id", "smallest", "copies", F.coalesce("root", "class").alias("root")
    )
    lowest = placed.groupBy("root").agg(F.min("smallest").alias("component_id"))
    groups = stored(placed.join(lowest, "root").select("set_id", "copies", "component_id"), "shingle-groups")
    grouped = join_groups(worded.select("key", "n_shingles", "set_id"), groups, "set_id", "copies")
    alone = marked.where("set_id is null").select("key", "n_shingles", F.col("key").alias("component_id"))
    return grouped.select("key", "n_shingles", "component_id").unionByName(alone).withColumnRenamed("key", key)


def document_shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: doc_id, n_shingles, component_id, and kept for the first of each group."""
    found = shingle_duplicate_groups(read_documents(spark, data_dir))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
