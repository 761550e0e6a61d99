"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept.  All stages but the last return the
columns of the documents table; the last one returns the pieces of the packed sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlefold.llm.host_rules import keep_good_documents
from candlefold.llm.language_id import keep_known_languages
from candlefold.llm.packing import packed_pieces
from candlefold.llm.sentence_spans import remove_repeated_passages
from candlefold.llm.simhash import keep_one_of_each_class
from candlefold.llm.tables import read_documents, stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return keep_good_documents(docs)


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, and set ``lang`` of the others."""
    return keep_known_languages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each_class(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds; ``n_chars`` follows the text."""
    kept = remove_repeated_passages(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens."""
    return packed_pieces(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("language", language),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is stored before the next stage reads it."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
