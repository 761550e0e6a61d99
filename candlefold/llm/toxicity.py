"""Toxicity scores that see through disguised spelling.

A disguised word is taken for a clean one sent through a noisy channel that swaps letters
for digits and signs, puts marks or spaces between letters and repeats letters.  The
readings of such a word form a lattice; Viterbi decoding finds the likeliest one under a
letter model counted over all documents.  A logistic model then scores the restored words.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlefold.llm.pieces import BoundedCache
from candlefold.llm.tables import read_documents
from candlefold.llm.text_models import fold, sample_per_class, vector_column
from candlefold.session import table_path

FEATURES = 1 << 16

# Letters that a digit or sign commonly stands for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}
# Costs of what the channel does, as negative natural logarithms of rough probabilities.
_SWAPPED, _INSERTED, _REPEATED = 1.0, 1.0, 1.0
_STRAY = 5.0  # a digit or sign inside a word that stands for nothing

_SPACED = re.compile(r"(?:(?<=\s)|^)[\w@$](?:\s[\w@$]){2,}(?!\w)")
# Marks around a word; at its end a single sign may stand for a letter, three or more are decoration.
_EDGES = re.compile(r"^[^\w@$!|+(€]+|[^\w\s]{3,}$|[^\w@$+€]+$")
_DISGUISED = re.compile(r"[^\W\d_][^\s]*[\d@$!|+(€*._\-][^\s]*|[\d@$!|+(€][^\s]*[^\W\d_]|([^\W\d_])\1\1")


class LetterModel:
    """Probabilities of a letter after two others; letters beyond a to z count as one."""

    SIZE = 28  # word border, a to z, any other letter

    def __init__(self, counts: np.ndarray):
        smooth = counts.reshape(self.SIZE, self.SIZE, self.SIZE) + 0.1
        self.cost = -np.log(smooth / smooth.sum(axis=2, keepdims=True))
        self.rows = self.cost.tolist()

    @staticmethod
    def code(letter: str) -> int:
        return ord(letter) - 96 if "a" <= letter <= "z" else 27

    def restore(self, word: str) -> str:
        """The likeliest reading of a disguised word."""
        best = {(0, 0): (0.0, None)}  # by the last two letter codes: cost and linked letters so far
        for run in re.finditer(r"(.)\1*", word, re.DOTALL):
            character, times = run.group(1), len(run.group())
            options = self._options(character, times)
            reached: dict[tuple[int, int], tuple[float, str]] = {}
            for (before, last), (cost, read) in best.items():
                for letters, extra in options:
                    state, total = (before, last), cost + extra
                    for letter in letters:
                        code = self.code(letter)
                        total += self.rows[state[0]][state[1]][code]
                        state = state[1], code
                    if state not in reached or total < reached[state][0]:
                        reached[state] = total, (read, letters)
            best = reached
        _, read = min(((cost + self.rows[a][b][0], read) for (a, b), (cost, read) in best.items()), key=lambda x: x[0])
        parts = []
        while read:
            read, letters = read
            parts.append(letters)
        return "".join(reversed(parts))

    @staticmethod
    def _options(character: str, times: int) -> list[tuple[str, float]]:
        """What a run of one character may stand for, and the cost of each reading."""
        if character.isalpha():
            return [(character * times, 0.0)] if times < 3 else [(character, _REPEATED), (character * 2, _REPEATED)]
        swapped = _SWAPPED + (_REPEATED if times > 2 else 0)
        readings = [(letter * n, swapped * n) for letter in LOOKALIKES.get(character, "") for n in (1, 2)[: min(times, 2)]]
        return readings + [("", _STRAY if readings or character.isdigit() else _INSERTED)]


def letter_counts(text: Column) -> Column:
    """Counts of letter triples over the words of each batch of texts, as one array in its first row."""

    def count(texts: pa.Array) -> pa.Array:
        total = np.zeros(LetterModel.SIZE**3, dtype=np.int64)
        for text in texts:
            codes = _LETTER_CODES[np.frombuffer((text.as_py() or "").lower().encode("utf-16-le"), dtype="<u2")]
            codes = np.concatenate([[0, 0], codes, [0]])
            first, second, third = codes[:-2], codes[1:-1], codes[2:]
            first = np.where(second == 0, 0, first)  # nothing before a word's border matters
            keys = (first * LetterModel.SIZE + second) * LetterModel.SIZE + third
            total += np.bincount(keys[(second != 0) | (third != 0)], minlength=len(total))
        rows = [total] + [None] * (len(texts) - 1)
        return pa.array(rows[: len(texts)], pa.list_(pa.int64()))

    return F.arrow_udf(count, "array<long>")(text)


def _codes_by_character() -> np.ndarray:
    return np.array([LetterModel.code(c) if (c := chr(i)).isalpha() else 0 for i in range(1 << 16)])


_LETTER_CODES = _codes_by_character()


def fit_letter_model(docs: DataFrame, text: str = "text") -> LetterModel:
    """Count letter triples over all texts; there are few enough kinds for one small row each."""
    counts = docs.select(letter_counts(F.col(text)).alias("counts")).where("counts is not null")
    summed = counts.select(F.posexplode("counts").alias("triple", "n")).where("n > 0").groupBy("triple").agg(F.sum("n"))
    total = np.zeros(LetterModel.SIZE**3)
    for triple, n in summed.collect():
        total[triple] = n
    return LetterModel(total)


def restored_words(text: str, letters: LetterModel, known: dict[str, str]) -> set[str]:
    """Distinct words of a text in lower case, with disguised ones restored.

    ``known`` keeps the readings of words seen before.
    """
    lower = text.lower()
    words = set(lower.split())
    for spaced in _SPACED.findall(lower):
        words.add("".join(spaced.split()))
    found = set()
    for word in words:
        reading = known.get(word)
        if reading is None:
            reading = _EDGES.sub("", word)
            if _DISGUISED.search(reading):
                reading = letters.restore(reading)
            known[word] = reading
        found.add(reading)
    found.discard("")
    return found


def word_features(word: str) -> list[int]:
    """Hashed features of a word: the word itself and its beginnings of four to seven letters."""
    parts = [word + "$", *(word[:n] for n in range(4, min(len(word), 8)))]
    return [zlib.crc32(part.encode()) % FEATURES for part in parts]


class ToxicityModel:
    """A letter model and the weights of word features, with what is known of words seen before."""

    def __init__(self, letters: LetterModel, weights: np.ndarray, bias: float):
        self.letters, self.weights, self.bias = letters, weights, bias
        self.readings, self.known = BoundedCache(500_000), BoundedCache(500_000)

    def score(self, text: str) -> float:
        """Log-odds of a text to be toxic."""
        self.readings.make_room(100_000)
        self.known.make_room(100_000)
        total = self.bias
        for word in restored_words(text, self.letters, self.readings):
            weight = self.known.get(word)
            if weight is None:
                weight = self.known[word] = float(self.weights[word_features(word)].sum())
            total += weight
        return total


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, per_label: int = 4000, regularization: float = 1e-3
) -> ToxicityModel:
    """Letter model of all ``docs`` and a logistic model of the texts that ``labels`` (doc_id, toxic) marks.

    The logistic model learns from about ``per_label`` whole texts of each label.
    """
    letters = fit_letter_model(docs)
    marked = labels.select("doc_id", "toxic").where("toxic in (0, 1)")
    chosen = sample_per_class(marked, "doc_id", "toxic", per_label)  # few rows, so a broadcast is small

    def features(text: str) -> dict[int, float]:
        counts: dict[int, float] = {}
        for word in restored_words(text, letters, {}):
            for feature in word_features(word):
                counts[feature] = counts.get(feature, 0.0) + 1.0
        return counts

    sample = docs.join(F.broadcast(chosen), "doc_id").select(
        F.col("toxic").cast("double").alias("label"), vector_column(F.col("text"), features, FEATURES).alias("features")
    ).repartition(8).persist()
    if sample.select("label").distinct().count() < 2:
        sample.unpersist()
        return ToxicityModel(letters, np.zeros(FEATURES), -1.0)
    fitted = LogisticRegression(maxIter=60, regParam=regularization, standardization=False).fit(sample)
    sample.unpersist()
    return ToxicityModel(letters, fitted.coefficients.toArray(), fitted.intercept)


def toxicity_column(text: Column, model: ToxicityModel) -> Column:
    """Probability of each text to be toxic; null texts count as empty."""
    shared = SparkSession.active().sparkContext.broadcast(model)  # of a fixed size

    def score(texts: pa.Array) -> pa.Array:
        scores = [shared.value.score(text.as_py() or "") for text in texts]
        return pa.array(1 / (1 + np.exp(-np.clip(scores, -500, 500))), pa.float64())

    return F.arrow_udf(score, "double")(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model that never saw the held-out fifth of the labels.

    Columns: doc_id, held_out (CRC-32 of the id modulo 5 is 0), score and predicted.
    """
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(fold(F.col("doc_id"), 5) != 0)
    model = fit_toxicity_model(docs, labels)
    scored = docs.select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), toxicity_column(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
