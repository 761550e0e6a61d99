"""Language identification in two steps: first the family, then the language within it.

Closely related languages share most of their letter sequences, so one classifier for all
would spend its weights on telling families apart.  Here a linear support vector machine
for each pair of families votes on the family, and one for each pair of languages of
that family votes on the language.

Votes only compare the learned languages, so a text in any other one has a winner as well.
The score therefore also tells how far the text's letter sequences are those of the winner.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlefold.llm.tables import read_documents, unused_name
from candlefold.llm.text_models import fold, sample_per_class, vector_column

# Families of languages by ISO 639-1 code.  A language that isn't listed is a family of its own.
FAMILIES = {
    "Germanic": ["en", "de", "nl", "sv", "da", "no", "is", "af"],
    "Romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "Slavic": ["ru", "pl", "cs", "uk", "bg", "sr", "hr", "sk", "sl"],
}
FEATURES = 1 << 12
UNKNOWN = "und"

# ASCII letters in lower case, all other ASCII characters as a space, bytes of other letters as they are.
_PLAIN = np.array([b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)], dtype=np.uint32)


def trigram_profile(text: str) -> np.ndarray:
    """Counts of hashed three-byte sequences of the lower-case text, scaled to length 1."""
    octets = _PLAIN[np.frombuffer(f" {text.lower()} ".encode(), dtype=np.uint8)]
    octets = octets[np.append(True, (octets[1:] != 0x20) | (octets[:-1] != 0x20))]
    if len(octets) < 3:
        return np.zeros(FEATURES)
    codes = (octets[:-2] << np.uint32(16)) | (octets[1:-1] << np.uint32(8)) | octets[2:]
    buckets = (codes * np.uint32(2654435761)) >> np.uint32(20)
    counts = np.bincount(buckets, minlength=FEATURES).astype(float)
    return counts / np.sqrt(np.dot(counts, counts))


def _sparse_profile(text: str) -> dict[int, float]:
    profile = trigram_profile(text)
    return {int(i): float(profile[i]) for i in np.flatnonzero(profile)}


class Duels(NamedTuple):
    """Linear classifiers for all pairs of some names; a positive margin speaks for the first."""

    names: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray
    biases: np.ndarray

    def winner(self, profile: np.ndarray) -> tuple[str, float]:
        """The name with the most support, and its mean support over its own duels (0 to 1)."""
        if len(self.names) == 1:
            return self.names[0], 1.0
        support = 1 / (1 + np.exp(-4 * (self.weights @ profile + self.biases)))
        total = np.zeros(len(self.names))
        for (first, second), share in zip(self.pairs, support):
            total[first] += share
            total[second] += 1 - share
        best = int(np.argmax(total))
        return self.names[best], float(total[best] / (len(self.names) - 1))


class LanguageModel(NamedTuple):
    families: Duels | None
    languages: dict[str, Duels]
    usage: dict[str, np.ndarray]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or self.families is None or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        profile = trigram_profile(text)
        family, sure = self.families.winner(profile)
        language, surer = self.languages[family].winner(profile)
        return language, sure * surer * self.likeness(profile, language)

    def likeness(self, profile: np.ndarray, language: str) -> float:
        """About 1 for texts like those the language was learned from, 0 if its sequences are no more usual there than by chance."""
        return float(np.clip(profile @ self.usage[language] / profile.sum(), 0, 1))


def _fit_usage(sample: DataFrame) -> dict[str, np.ndarray]:
    """For each language the log odds of all sequences against chance, scaled to a mean of 1 over its own texts."""
    usage = {}
    for lang, mean in sample.groupBy("lang").agg(Summarizer.mean(F.col("features"))).collect():
        shares = mean.toArray() / (mean.toArray().sum() or 1)
        odds = np.log(0.98 * shares * FEATURES + 0.02)  # a sequence that the sample lacks isn't impossible
        usage[lang] = odds / (shares @ odds or 1)
    return usage


def _fit_duels(sample: DataFrame, column: str, names: list[str]) -> Duels:
    pairs = list(combinations(range(len(names)), 2))
    weights, biases = np.zeros((len(pairs), FEATURES)), np.zeros(len(pairs))
    for i, (first, second) in enumerate(pairs):
        two = sample.where(F.col(column).isin(names[first], names[second]))
        two = two.select("features", (F.col(column) == names[first]).cast("double").alias("label"))
        fitted = LinearSVC(maxIter=40, regParam=1e-4, standardization=False).fit(two)
        weights[i], biases[i] = fitted.coefficients.toArray(), fitted.intercept
    return Duels(names, pairs, weights, biases)


def fit_language_model(
    labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
    per_language: int = 1000, families: dict[str, list[str]] | None = None,
) -> LanguageModel:
    """Learn from about ``per_language`` whole texts of each language; rows without one are left out."""
    family_of = {code: name for name, codes in (families or FAMILIES).items() for code in codes}
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = sample_per_class(rows.where("text is not null"), "key", "lang", per_language)
    sample = rows.select("lang", vector_column(F.col("text"), _sparse_profile, FEATURES).alias("features"))
    family = F.col("lang")
    for code, name in family_of.items():
        family = F.when(F.col("lang") == code, name).otherwise(family)
    # Few rows, which every step of the solver visits: few partitions save it from waiting for tasks.
    sample = sample.withColumn("family", family).repartition(4).persist()
    members: dict[str, list[str]] = {}
    for name, code in sorted(map(tuple, sample.select("family", "lang").distinct().collect())):
        members.setdefault(name, []).append(code)
    model = LanguageModel(None, {}, {})
    if members:
        model = LanguageModel(
            _fit_duels(sample, "family", sorted(members)),
            {name: _fit_duels(sample, "lang", codes) for name, codes in members.items()},
            _fit_usage(sample),
        )
    sample.unpersist()
    return model


def language_column(text: Column, model: LanguageModel) -> Column:
    """Struct of lang_pred and score; ``und`` and 0 for null texts and texts without a letter."""
    shared = SparkSession.active().sparkContext.broadcast(model)  # its size depends on the languages only

    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        names, scores = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"]
        )

    return F.arrow_udf(predict, "lang_pred string, score double")(text)


def _training_rows(docs: DataFrame) -> DataFrame:
    return docs.where(fold(F.col("doc_id"), 3) != 1)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out third.

    Columns: doc_id, held_out (CRC-32 of the id modulo 3 is 1), lang_pred and score.
    """
    docs = read_documents(spark, data_dir)
    model = fit_language_model(_training_rows(docs))
    return docs.select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), language_column(F.col("text"), model).alias("p")
    ).select("doc_id", "held_out", "p.*")


def keep_known_languages(docs: DataFrame, least_score: float = 0.25) -> DataFrame:
    """Rows of ``docs`` whose language can be told, with ``lang`` set to it; other columns stay.

    Texts without letters go, and so do those that are unlike the texts of every learned language.
    """
    model = fit_language_model(_training_rows(docs))
    found = unused_name(docs, "found")
    marked = docs.withColumn(found, language_column(F.col("text"), model))
    kept = marked.where((F.col(found)["lang_pred"] != UNKNOWN) & (F.col(found)["score"] >= least_score))
    return kept.select(*[
        (F.col(found)["lang_pred"] if c == "lang" else F.col(f"`{c}`")).alias(c) for c in docs.columns
    ])
