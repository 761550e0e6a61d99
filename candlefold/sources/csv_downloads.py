"""Merge CSV downloads whose headers differ in order and number of columns.

All files are read in one pass with numbered text columns.  The row that names the key columns is a
file's header; every other row takes its values by the position that this header gives them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MOST_COLUMNS = 64


def _plain(name: Column) -> Column:
    """A header field without byte order mark and outer white space, in lower case."""
    return F.lower(F.trim(F.regexp_replace(name, "^\\uFEFF", "")))


def _typed(value: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.StringType):
        return F.when(value != "", value)
    if isinstance(kind, T.DateType):
        return F.try_to_date(F.trim(value), "yyyy-MM-dd")
    return F.trim(value).try_cast(kind)


def read_csv_downloads(spark: SparkSession, folder: str, schema: T.StructType, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows of all files under ``folder`` in ``schema``, files that have no header).

    Columns are matched by name, and one that a file lacks is null for its rows; other columns are left out.
    Text stays as it is, line breaks and outer white space included, but empty text becomes null.  Values
    that don't fit their type become null as well.  A file is read by one task, since a quoted line
    break can't be told from the end of a row in its middle.
    """
    numbered = ", ".join(f"c{i} string" for i in range(_MOST_COLUMNS))
    raw = (
        spark.read.schema(numbered).option("recursiveFileLookup", True).option("multiLine", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder)
        .select(F.col("_metadata.file_path").alias("file"), F.array(*[f"c{i}" for i in range(_MOST_COLUMNS)]).alias("v"))
    )
    names = F.transform("v", _plain)
    is_header = F.lit(True)
    for column in key:
        is_header &= F.coalesce(F.array_contains(names, column.lower()), F.lit(False))
    headers = raw.where(is_header).groupBy("file").agg(F.min(names).alias("names"))

    def value(field: T.StructField) -> Column:
        place = F.array_position("names", field.name.lower()).cast("int")
        return _typed(F.when(place > 0, F.get("v", place - 1)), field.dataType).alias(field.name)

    rows = raw.where(~is_header).join(headers, "file").select(*map(value, schema.fields))
    listed = spark.createDataFrame([(name,) for name in raw.inputFiles()], "file string")  # names only, which Spark lists anyway
    place = lambda file: F.regexp_replace(file, "^file:/+", "/")  # local paths are written in two ways
    known = headers.select(place(F.col("file")).alias("known"))
    return rows, listed.join(known, place(F.col("file")) == F.col("known"), "left_anti")
