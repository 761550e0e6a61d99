"""Named table stores in CSV, TSV or Parquet, read back with declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FORMATS = ("csv", "tsv", "parquet")


def _check(fmt: str) -> str:
    if fmt not in FORMATS:
        raise ValueError(f"unknown table format {fmt!r}; expected one of {FORMATS}")
    return fmt


def save_table(df: DataFrame, path: str, fmt: str) -> None:
    """Write ``df`` at ``path``.  CSV and TSV carry a header; NULL stays an unquoted empty field."""
    _check(fmt)
    if fmt == "parquet":
        df.write.mode("overwrite").parquet(path)
        return
    sep = "\t" if fmt == "tsv" else ","
    (df.write.mode("overwrite").option("header", True).option("sep", sep)
     .option("nullValue", "").option("emptyValue", '""').option("dateFormat", "yyyy-MM-dd")
     .csv(path))


def load_table(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Read a stored table back with its declared schema."""
    _check(fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    sep = "\t" if fmt == "tsv" else ","
    return (spark.read.schema(schema).option("header", True).option("sep", sep)
            .option("nullValue", "").option("emptyValue", "").option("dateFormat", "yyyy-MM-dd")
            .option("mode", "FAILFAST").csv(path))


def table_exists(spark: SparkSession, path: str) -> bool:
    from candlefold.session import path_exists
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")
