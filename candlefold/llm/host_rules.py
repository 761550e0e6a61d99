"""Quality rules that judge hosts by the failures of their documents.

Rules on counts of each text give failures.  A host's share of failing documents is shrunk
towards the share of all hosts by a beta prior fitted to the hosts, so that a host with
few documents isn't judged by chance.  The verdict on the host then counts for all its documents: on an
accepted host one failure is overlooked, and from any other even a clean document goes.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlefold.llm.tables import read_documents, stored, unused_name

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_letters"]


def _codes(characters: bytes) -> list[int]:
    return list(characters)


_SPACE, _SYMBOLS = _codes(b" \t\n\x0b\x0c\r"), _codes(b"#*$%&|<>")
_CAPITALS, _SMALL = _codes(bytes(range(65, 91))), _codes(bytes(range(97, 123)))


def text_counts(text: bytes) -> tuple[int, ...]:
    """The numbers in ``_COUNTS`` for one text in UTF-8; words end at ASCII white space."""
    octets = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    words = text.split()
    windows = list(zip(words, words[1:], words[2:]))
    found = Counter(windows)
    repeated, covered = 0, 0  # covered: words before this place are already counted
    if len(found) < len(windows):
        for at, window in enumerate(windows):
            if found[window] > 1:
                repeated += at + 3 - max(at, covered)
                covered = at + 3
    lines = [line for line in text.split(b"\n") if line.strip()]
    code_points = len(text) - int(octets[0x80:0xC0].sum())
    capitals = int(octets[_CAPITALS].sum())
    return (
        len(words), code_points - int(octets[_SPACE].sum()), int(octets[_SYMBOLS].sum()),
        len(lines) - len(set(lines)), repeated, len(lines), capitals, capitals + int(octets[_SMALL].sum()),
    )


def count_column(text: Column) -> Column:
    """Struct of the counts of each text; all are 0 for null and empty texts."""

    def counts(texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.binary())
        rows = np.array([text_counts(t.as_py() or b"") for t in raw], dtype=np.int64).reshape(-1, len(_COUNTS))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], _COUNTS)

    return F.arrow_udf(counts, ", ".join(f"{c} long" for c in _COUNTS))(text)


def base_failed(c: Column) -> Column:
    """Too short, or over half its words lie in three-word windows that occur again."""
    return (c["n_words"] < 50) | (c["n_repeat_words"] * 100 > c["n_words"] * 50)


def rule_failures(c: Column) -> Column:
    """How many of four further rules a text fails: symbols, repeated lines, capitals, length of words."""
    rules = [
        c["n_symbols"] * 10 > c["n_words"],
        c["n_dup_lines"] * 10 > c["n_lines"] * 3,
        c["n_capitals"] * 2 > c["n_letters"],
        (c["word_chars"] < c["n_words"] * 2) | (c["word_chars"] > c["n_words"] * 15),
    ]
    return sum((F.when(rule, 1).otherwise(0) for rule in rules), F.lit(0))


def host_records(judged: DataFrame) -> DataFrame:
    """Each host's shrunk share of failing documents: host and rate.

    ``judged`` has host and failed (boolean).  The prior has the mean and variance of the hosts' own
    shares; if they differ no more than chance allows, every host gets nearly the common share.
    """
    hosts = stored(
        judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("bad")), "hosts"
    )
    share = F.col("bad") / F.col("n")
    total, bad, count, squares = hosts.agg(
        F.sum("n"), F.sum("bad"), F.count("*"), F.sum(F.col("n") * share * share)
    ).first()
    if not total:
        return hosts.select("host", F.lit(0.0).alias("rate"))
    mean = bad / total
    by_chance = mean * (1 - mean) * count / total
    spread = max(squares / total - mean * mean - by_chance, 1e-6)
    strength = min(max(mean * (1 - mean) / spread - 1, 1.0), 1e4)
    return hosts.select("host", ((F.col("bad") + mean * strength) / (F.col("n") + strength)).alias("rate"))


def with_verdicts(counted: DataFrame, most_failing: float) -> DataFrame:
    """Add host_rate, host_accepted and kept to rows with host and counts.

    A host is accepted if its shrunk share of failing documents is at most ``most_failing``.  Its
    documents may then fail one rule.  Of other hosts no document is kept, whatever its own counts say.
    Documents that fail the base rules never are.
    """
    c = F.col("counts")
    judged = counted.select("host", (base_failed(c) | (rule_failures(c) > 0)).alias("failed"))
    records = stored(host_records(judged), "host-records").toDF("known", "host_rate")
    joined = counted.join(records, F.col("host").eqNullSafe(F.col("known"))).drop("known")
    accepted = F.col("host_rate") <= most_failing
    kept = ~base_failed(c) & accepted & (rule_failures(c) <= 1)
    return joined.withColumns({"host_accepted": accepted, "kept": kept})


def keep_good_documents(
    docs: DataFrame, text: str = "text", host: str = "source", most_failing: float = 0.5
) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns; see ``with_verdicts``.

    Documents without a host (null) are judged together as one host.  Repeated rows count each.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    counted = stored(
        docs.select(row, F.col(f"`{host}`").alias("host"), count_column(F.col(f"`{text}`")).alias("counts")), "counted-documents"
    )
    kept = with_verdicts(counted, most_failing).where("kept")
    return kept.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, data_dir: str, most_failing: float = 0.5) -> DataFrame:
    """Counts and verdict of every document.

    Columns: doc_id, the counts, base_failed, host_rate (shrunk share of failing documents
    of its source), host_accepted and kept.
    """
    docs = read_documents(spark, data_dir)
    counted = stored(
        docs.select("doc_id", F.col("source").alias("host"), count_column(F.col("text")).alias("counts")), "text-counts"
    )
    c = F.col("counts")
    return with_verdicts(counted, most_failing).select(
        "doc_id", *[c[name].alias(name) for name in _COUNTS[:5]], base_failed(c).alias("base_failed"),
        "host_rate", "host_accepted", "kept",
    )
