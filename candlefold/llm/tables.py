"""Helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlefold.session import fresh_dir, table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of ``data_dir``: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor costs only unfinished tasks, and gives the
    optimizer the true size of the table for its choice of join.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name in any letter case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def join_groups(rows: DataFrame, groups: DataFrame, on: str, size: str, most: int = 10_000) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row and the number of rows of each value of ``on``.

    Groups that hold more than one in ``most`` of all rows are broadcast, so that none of them has
    to fit into one task; there can't be more than ``most`` of these.  The others are shuffled.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    crowded = F.broadcast(groups.where(F.col(size) * most > total).drop(size))
    others = rows.join(crowded.select(on), on, "left_anti").join(groups.where(F.col(size) * most <= total).drop(size), on)
    return rows.join(crowded, on).unionByName(others)
