"""Streaming jobs over the quote tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlefold.session import fresh_dir, list_dirs, table_path
from candlefold.streaming.ingest import ingest_cn_shards, ingest_us_quotes

US_COLUMNS = ["stock_id", "date", "open", "high", "low", "close", "vol", "shares", "ret", "exchcd", "market_cap"]


def _files_of(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file name pattern that a table's stream reads: a table is one file, or a folder of files."""
    if f"{name}.parquet" in list_dirs(spark, data_dir):
        return table_path(data_dir, name), "*"
    return data_dir, f"{name}.parquet"


def us_quote_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the US quote file into a keyed clean quote table and return its rows."""
    path = fresh_dir(spark, "us_quotes_stream")
    source, glob = _files_of(spark, data_dir, "us_daily")
    table, _ = ingest_us_quotes(spark, source, path, glob=glob)
    return table.read().select(*US_COLUMNS)


def cn_shard_stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the China download rows into a keyed daily table where the earliest file's copy wins."""
    path = fresh_dir(spark, "cn_shards_stream")
    source, glob = _files_of(spark, data_dir, "cn_daily")
    table, _ = ingest_cn_shards(spark, source, path, glob=glob)
    return table.read()
