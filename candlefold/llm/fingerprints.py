"""Document fingerprints: a Merkle tree over the sections, paragraphs and phrases of a text.

A paragraph is a line, a phrase a few words of it.  Phrases end after words with certain endings, so that
a word more or less in a line changes only the phrase around it.  A section is a run of
paragraphs; it ends after any paragraph whose hash says so, which keeps later sections the
same when an earlier one grows.  A node's hash covers those of its children.  Equal
roots mean equal texts; where roots differ, the branches that differ locate the edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlefold.llm.tables import read_documents

# White space before the first word counts as a phrase, so that the phrases hold the whole line.
# A phrase ends after punctuation, a digit or one of some letters, and after sixteen words at the latest.
_PHRASE = r"\s++|(?:\S++(?<![dmrvлмр\d\p{Punct}])\s*+){0,15}\S++\s*+"
_PARAGRAPHS_PER_SECTION = 8


def paragraph_nodes(text: Column) -> Column:
    """Array with a struct for each line of a text: its hash and the hashes of its phrases."""

    def node(line: Column) -> Column:
        phrases = F.transform(F.regexp_extract_all(line, F.lit(_PHRASE), F.lit(0)), lambda p: F.xxhash64(p))
        return F.struct(F.xxhash64(phrases).alias("hash"), phrases.alias("phrases"))

    return F.transform(F.split(text, "\n", -1), node)


def section_ends(paragraphs: Column) -> Column:
    """Number (from 1) of the last paragraph of each section."""

    def end(paragraph: Column, place: Column) -> Column:
        chosen = F.pmod(paragraph["hash"], F.lit(_PARAGRAPHS_PER_SECTION)) == 0
        return F.when(chosen | (place == F.size(paragraphs) - 1), place + 1)

    return F.filter(F.transform(paragraphs, end), lambda i: i.isNotNull())


def section_nodes(paragraphs: Column, ends: Column) -> Column:
    """Array with a struct for each section: its hash, first paragraph (from 1) and number of paragraphs."""
    before = F.concat(F.array(F.lit(0)), F.slice(ends, F.lit(1), F.size(ends) - 1))

    def node(start: Column, end: Column) -> Column:
        own = F.transform(F.slice(paragraphs, start + 1, end - start), lambda p: p["hash"])
        return F.struct(F.xxhash64(own).alias("hash"), (start + 1).alias("first"), (end - start).alias("paragraphs"))

    return F.zip_with(before, ends, node)


def _hex(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def with_tree(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with a struct column ``name``: root, sections and paragraphs of the text; null counts as empty."""
    # Each step is a column of its own: inside a lambda, an expression would be worked out per element.
    paragraphs, ends, sections = f"{name}_paragraphs", f"{name}_ends", f"{name}_sections"
    docs = docs.withColumn(paragraphs, paragraph_nodes(F.coalesce(F.col(text), F.lit(""))))
    docs = docs.withColumn(ends, section_ends(F.col(paragraphs)))
    docs = docs.withColumn(sections, section_nodes(F.col(paragraphs), F.col(ends)))
    root = F.xxhash64(F.transform(F.col(sections), lambda s: s["hash"]))
    tree = F.struct(root.alias("root"), F.col(sections).alias("sections"), F.col(paragraphs).alias("paragraphs"))
    return docs.withColumn(name, tree).drop(paragraphs, ends, sections)


def differing_paragraphs(tree: Column, other: Column) -> Column:
    """Numbers (from 1) of the paragraphs of ``tree`` that are not in ``other``.

    Goes down only into sections that ``other`` lacks; none if the roots are equal.
    """
    known_sections = F.transform(other["sections"], lambda s: s["hash"])
    known = F.transform(other["paragraphs"], lambda p: p["hash"])
    changed = F.filter(tree["sections"], lambda s: ~F.array_contains(known_sections, s["hash"]))
    numbers = F.flatten(F.transform(changed, lambda s: F.sequence(s["first"], s["first"] + s["paragraphs"] - 1)))
    lost = F.filter(numbers, lambda i: ~F.array_contains(known, F.element_at(tree["paragraphs"], i)["hash"]))
    return F.when(tree["root"] == other["root"], F.array().cast("array<int>")).otherwise(lost)


def leaves(tree: Column) -> Column:
    """Distinct phrase hashes of a tree."""
    return F.array_distinct(F.flatten(F.transform(tree["paragraphs"], lambda p: p["phrases"])))


def likeness(root: Column, phrases: Column, other_root: Column, other_phrases: Column) -> Column:
    """Share of phrases that two trees have in common, from 0 to 1; 1 for equal roots."""
    common = F.size(F.array_intersect(phrases, other_phrases))
    total = F.size(phrases) + F.size(other_phrases)
    return F.when(root == other_root, 1.0).when(total == 0, 0.0).otherwise(2.0 * common / total)


def _range_number(key: Column, bounds: list[float]) -> Column:
    """How many of the sorted ``bounds`` are at most ``key``, by two short searches in place of a long one."""
    if not bounds:
        return F.lit(0)
    width = round(len(bounds) ** 0.5)
    groups = [bounds[i : i + width] for i in range(0, len(bounds), width)]
    outer = F.size(F.filter(F.array(*[F.lit(g[0]) for g in groups]), lambda b: b <= key))
    group = F.element_at(F.array(*[F.array(*map(F.lit, g)) for g in groups]), F.greatest(outer, F.lit(1)))
    return F.when(outer == 0, 0).otherwise((outer - 1) * width + F.size(F.filter(group, lambda b: b <= key)))


def in_key_ranges(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` dealt out by ranges of a numeric key, each followed by the first row of the next one.

    Adds part (the range) and extra (true for a row that only follows; the first range follows
    the last).  Ranges hold about equally many rows.  Null keys belong to the first range.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    number = F.coalesce(F.col(key).cast("double"), F.lit(float("-inf")))
    steps = [i / ranges for i in range(1, ranges)]
    bounds = docs.select(number.alias("key")).approxQuantile("key", steps, 0.25 / ranges)
    placed = docs.withColumn("part", _range_number(number, sorted(set(bounds))))
    firsts = placed.groupBy("part").agg(F.min(F.struct(key))[key].alias("key")).orderBy("part").collect()
    before = {row["part"]: firsts[place - 1]["part"] for place, row in enumerate(firsts)}
    if not before:
        return placed.withColumn("extra", F.lit(False))
    follows = F.col(key).isin([row["key"] for row in firsts if row["key"] is not None])
    if firsts[0]["key"] is None:
        follows = F.col(key).isNull() | follows
    earlier = F.create_map(*[F.lit(number) for pair in before.items() for number in pair])
    extra = placed.where(follows).withColumn("part", F.element_at(earlier, F.col("part")))
    return placed.withColumn("extra", F.lit(False)).union(extra.withColumn("extra", F.lit(True))).repartition("part")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text (doc_id, text), and the same text with its second half replaced.

    The last half of its code points, rounded down, gives way to as many from the start of the next
    document by doc_id, or all of them if it has fewer; the last document is followed by the
    first.  Returns doc_id, n_chars, edited_sha256, fingerprint and edited_fingerprint (the hashes of
    the root and of the sections), near_edited and near_next (likeness to the edited text's tree
    and to the next document's).  A null text counts as empty.  Rows with equal doc_id
    follow each other in the order of their texts.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranged = with_tree(in_key_ranges(texts, "doc_id"), "text", "tree")
    ranged = ranged.select("doc_id", "text", "part", "extra", *_summary("tree", ""))
    order = Window.partitionBy("part").orderBy("extra", F.col("doc_id").asc_nulls_first(), "text")
    half = F.floor(F.length("text") / 2).cast("int")
    pairs = ranged.withColumn("next", F.lead(F.struct("text", "root", "phrases")).over(order)).where("not extra")
    kept = F.substring("text", F.lit(1), F.length("text") - half)
    edited = pairs.withColumn("edited", F.concat(kept, F.substring("next.text", F.lit(1), half)))
    edited = with_tree(edited, "edited", "tree").select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        "root", "phrases", "fingerprint", "next", *_summary("tree", "edited_"),
    )
    mine = F.col("root"), F.col("phrases")
    return edited.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(*mine, F.col("edited_root"), F.col("edited_phrases")).alias("near_edited"),
        likeness(*mine, F.col("next.root"), F.col("next.phrases")).alias("near_next"),
    )


def _summary(tree: str, prefix: str) -> list[Column]:
    column = F.col(tree)
    sections = F.array_join(F.transform(column["sections"], lambda s: _hex(s["hash"])), "")
    return [
        column["root"].alias(f"{prefix}root"), leaves(column).alias(f"{prefix}phrases"),
        F.concat(_hex(column["root"]), F.lit(":"), sections).alias(f"{prefix}fingerprint"),
    ]


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the ``documents`` table, compared with edited texts and next documents."""
    return compare_with_edits(read_documents(spark, data_dir))
