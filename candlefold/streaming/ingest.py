"""Streaming ingestion of vendor quote files into keyed tables.

    files in a folder --readStream (declared schema)--> foreachBatch
        -> clean / set aside bad rows -> KeyedFileTable log (idempotent per batch)

The stream runs with ``availableNow`` (process everything present, then stop)
or continuously with a processing-time trigger; either way the checkpoint
under the table folder lets a restarted query continue where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlefold.functions.parse import decimal_text
from candlefold.sources.tables import SCHEMAS, nan_to_null
from candlefold.streaming.keyed_table import KeyedFileTable


def _clean_us_rows(batch: DataFrame) -> DataFrame:
    """Row-level cleaning of US vendor quotes (the per-key dedupe happens when the table is read)."""
    close = F.when(F.abs("prc") != 0, F.abs("prc"))
    shares = F.abs("shrout")
    return nan_to_null(batch).select(
        F.col("permno").alias("stock_id"), "date",
        F.when(F.abs("openprc") != 0, F.abs("openprc")).alias("open"),
        F.when(F.abs("askhi") != 0, F.abs("askhi")).alias("high"),
        F.when(F.abs("bidlo") != 0, F.abs("bidlo")).alias("low"),
        close.alias("close"),
        F.abs(F.when((F.col("vol") != 0) & (F.col("vol") != -99), F.col("vol"))).alias("vol"),
        shares.alias("shares"), decimal_text("ret").alias("ret"), "exchcd",
        F.abs(close * shares).alias("market_cap"),
    ).where(F.col("ret").isNotNull() & F.col("date").isNotNull())


def us_quote_table(spark: SparkSession, path: str) -> KeyedFileTable:
    # repeats of a key are identical copies; the full-row order only makes the pick deterministic
    order = ["open", "high", "low", "close", "vol", "shares", "ret", "exchcd", "market_cap"]
    return KeyedFileTable(spark, path, ["stock_id", "date"], order)


def ingest_us_quotes(spark: SparkSession, source_dir: str, table_path: str, glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (and with available_now, finish) the US quote stream into the keyed table at table_path."""
    table = us_quote_table(spark, table_path)
    reader = spark.readStream.schema(SCHEMAS["us_daily"]).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(_clean_us_rows(batch), batch_id)

    writer = (stream.writeStream.foreachBatch(sink)
              .option("checkpointLocation", f"{table_path.rstrip('/')}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return table, query


def cn_shard_table(spark: SparkSession, path: str) -> KeyedFileTable:
    """Earliest download file (then line) wins for every (stkcd, trddt)."""
    return KeyedFileTable(spark, path, ["stkcd", "trddt"], ["src_file", "src_line"])


def ingest_cn_shards(spark: SparkSession, source_dir: str, table_path: str, glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    """Merge China download files as they arrive; rows with unreadable dates are set aside."""
    table = cn_shard_table(spark, table_path)
    reader = spark.readStream.schema(SCHEMAS["cn_daily"]).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = nan_to_null(batch)
        table.write_batch(rows.where(F.col("trddt").isNotNull()), batch_id)
        table.set_aside(rows.where(F.col("trddt").isNull()), batch_id)

    writer = (stream.writeStream.foreachBatch(sink)
              .option("checkpointLocation", f"{table_path.rstrip('/')}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return table, query
