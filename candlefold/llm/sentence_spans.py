"""Remove passages that documents repeat, found as runs of consecutive sentences.

From every sentence on, the shortest run of several sentences with enough words is hashed.
Runs with equal hashes are joined over all documents.  All but the first of them, by
document key and place, mark the sentences they cover, and marked sentences are removed.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlefold.llm.tables import read_documents, stored, unused_name

# A sentence ends after closing marks or a line end and the white space behind them.
_SENTENCE = re.compile(r"[^.!?。！？\n]*[.!?。！？\n]+\s*|[^.!?。！？\n]+")
_WORD = re.compile(r"\s*\S+\s*")
_LONG_SENTENCE = 25  # words; longer sentences are cut
_REACH = 12  # words that decide on a cut together, and the most between two cuts
# A character that isn't the first of its word, in Thai to Burmese, Khmer, Japanese and Chinese: scripts without spaces.
_NEXT_CHARACTER = re.compile(
    r"(?<=\S)[\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
    r"\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
)
_SPANS = "array<struct<span: long, at: int, sentences: int>>"


def split_sentences(text: str) -> list[str]:
    """The sentences of a text; put in a row they are the text.

    Lists and other text without closing marks are cut where their words say so, so that a
    passage gets the same cuts wherever it begins.
    """
    parts = []
    for sentence in _SENTENCE.findall(text):
        if len(sentence.split()) <= _LONG_SENTENCE:
            parts.append(sentence)
        else:
            parts += _cut_by_words(_WORD.findall(sentence))
    return parts


def _cut_by_words(words: list[str]) -> list[str]:
    """Join words up to each one that has the lowest hash, and the last of equal ones, among some ``_REACH`` in a row."""
    hashes = [xxhash.xxh3_64_intdigest(word.strip().lower().encode()) for word in words]
    parts, start, lowest = [], 0, -1
    for end in range(_REACH, len(words) + 1):
        if lowest < end - _REACH:
            lowest = min(range(end - _REACH, end), key=lambda i: (hashes[i], -i))
        elif hashes[end - 1] <= hashes[lowest]:
            lowest = end - 1
        if lowest >= start:
            parts.append("".join(words[start : lowest + 1]))
            start = lowest + 1
    return parts + ["".join(words[start:])] * (start < len(words))


def _size(sentence: str) -> int:
    """Words of a sentence with single spaces; each character counts as one in scripts that are written without spaces."""
    return sentence.count(" ") + 1 + (0 if sentence.isascii() else len(_NEXT_CHARACTER.findall(sentence)))


def sentence_runs(text: str, sentences: int = 2, words: int = 30) -> list[tuple[int, int, int]]:
    """Hash, first sentence and number of sentences of the run that starts at each sentence.

    A run ends as soon as it has ``sentences`` sentences and ``words`` words.  Letter case and the kind
    of white space don't matter.  Sentences without a word start no run and don't count.  Characters
    count as words in scripts that are written without spaces.
    """
    parts = [" ".join(s.lower().split()) for s in split_sentences(text)]
    places = [i for i, part in enumerate(parts) if part]
    sizes = [_size(parts[i]) for i in places]
    runs, end, held = [], 0, 0
    for start, place in enumerate(places):
        while end < len(places) and (end - start < sentences or held < words):
            held += sizes[end]
            end += 1
        if end - start < sentences or held < words:
            break
        digest = xxhash.xxh3_64_intdigest("\n".join([parts[i] for i in places[start:end]]).encode())
        runs.append((digest - (1 << 63), place, places[end - 1] + 1 - place))
        held -= sizes[start]
    return runs


def _runs_column(text: Column, sentences: int, words: int) -> Column:
    def runs(texts: pa.Array) -> pa.Array:
        found = [sentence_runs(t.as_py() or "", sentences, words) for t in texts]
        offsets = pa.array([0, *_running(map(len, found))], pa.int32())
        flat = [run for each in found for run in each]
        columns = list(zip(*flat)) if flat else [(), (), ()]
        kinds = [pa.int64(), pa.int32(), pa.int32()]
        values = pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["span", "at", "sentences"]
        )
        return pa.ListArray.from_arrays(offsets, values)

    return F.arrow_udf(runs, _SPANS)(text)


def _running(sizes):
    total = 0
    for size in sizes:
        total += size
        yield total


def _without_marked(text: Column, marks: Column) -> Column:
    def cut(texts: pa.Array, marks: pa.Array) -> pa.Array:
        kept = []
        for text, runs in zip(texts, marks):
            covered = {i for run in runs.as_py() or () for i in range(run["at"], run["at"] + run["sentences"])}
            parts = split_sentences(text.as_py() or "") if covered else ()
            kept.append("".join([s for i, s in enumerate(parts) if i not in covered]) if covered else text.as_py())
        return pa.array(kept, pa.string())

    return F.arrow_udf(cut, "string")(text, marks)


def remove_repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", sentences: int = 2, words: int = 30
) -> DataFrame:
    """``docs`` with the same columns and rows, less the sentences of repeated passages.

    The first occurrence, by key and then by place, stays.  Repeats within a document count.
    Texts without repeats, null and empty ones stay as they are; a text that only repeats
    others becomes empty.  Repeats of fewer than ``words`` words stay, as short phrases recur by chance.
    Rows with equal key and text count as one document.  Null keys come first.
    """
    row, text_key = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text_key"
    whole = docs.select(row).withColumn(text_key, F.xxhash64(f"row.`{key}`", f"row.`{text}`"))
    runs = stored(
        whole.select(F.col(f"row.`{key}`").alias("key"), text_key, F.explode(_runs_column(F.col(f"row.`{text}`"), sentences, words)).alias("r"))
        .select("key", text_key, "r.*"),
        "sentence-runs",
    )
    place = F.struct("key", text_key, "at")
    repeated = runs.groupBy("span").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    # Stored, so that the join deals out both sides anew and can split a span that very many documents share.
    repeated = stored(repeated.select("span", "first"), "repeated-runs")
    later = runs.join(repeated, "span").where(~place.eqNullSafe(F.col("first")))
    marks = later.groupBy(text_key).agg(F.collect_set(F.struct("at", "sentences")).alias("marks"))
    marked = whole.join(marks, text_key, "left")
    cut = F.when(F.col("marks").isNull(), F.col(f"row.`{text}`")).otherwise(_without_marked(F.col(f"row.`{text}`"), F.col("marks")))
    return marked.withColumn("cut", cut).select(
        *[(F.col("cut") if c == text else F.col(f"row.`{c}`")).alias(c) for c in docs.columns]
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier documents hold: doc_id, text, n_removed (code points)."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    length = unused_name(docs, "before")
    kept = remove_repeated_passages(docs.withColumn(length, F.length("text")))
    return kept.select("doc_id", "text", (F.col(length) - F.length("text")).cast("long").alias("n_removed"))
