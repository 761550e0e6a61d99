"""Bounded training samples and sparse vectors for the text classifiers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column, folds: int) -> Column:
    """Number of the fold of a row: CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(key.cast("string")) % folds


def sample_per_class(rows: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """About ``most`` rows of each label, or all where there are fewer.

    Which rows are drawn depends only on their keys.  Rows without a label are left out.
    The labels themselves must be few, as their counts go to the driver.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    share = F.lit(0.0)
    for row in counts:
        share = F.when(F.col(label) == row[label], most / row["count"]).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000)


def vector_column(text: Column, features: Callable[[str], dict[int, float]], size: int) -> Column:
    """Sparse feature vector of each text, for training samples."""

    def vector(value):
        return SparseVector(size, features(value or ""))

    return F.udf(vector, VectorUDT())(text)
