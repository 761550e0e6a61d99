"""The wide model-signal file as a long, typed prediction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlefold.config import SIGNAL_MODELS
from candlefold.functions.parse import strip_text


def load_signals(raw: DataFrame, models=SIGNAL_MODELS, tasks: int | None = None) -> DataFrame:
    """Wide signals -> (market, model, ws, pw, stock_id, date, up_prob, market_cap).

    Dates are day first.  China ids that lost their leading zeros are padded
    back to six digits.  Each model column becomes one row; NULL probabilities
    are dropped.  When repaired keys collide, the row whose id needed no
    padding wins.  The wide rows are shuffled, to ``tasks`` tasks if given, and
    every model picks its row before they become long.
    """
    sid = strip_text("stockid")
    padded = F.when(F.col("market") == "cn", F.lpad(sid, 6, "0")).otherwise(sid)
    base = raw.select(
        F.col("market"),
        F.try_to_date(strip_text("date"), "dd/MM/yyyy").alias("date"),
        padded.alias("stock_id"),
        (padded != sid).alias("_pad"),
        sid.alias("_raw"),
        F.col("marketcap").alias("market_cap"),
        *models,
    )
    dated = base.where(F.col("date").isNotNull())
    if tasks:
        dated = dated.repartition(tasks, "market", "stock_id", "date")
    pick = F.struct(F.col("_pad"), -F.length("_raw"), F.col("_raw"))
    wide = dated.groupBy("market", "stock_id", "date").agg(*[
        F.min_by(F.struct(F.col(m).alias("up_prob"), "market_cap"), F.when(F.col(m).isNotNull(), pick)).alias(m) for m in models])
    best = wide.unpivot(["market", "stock_id", "date"], list(models), "model", "v").where("v is not null")
    ws_pw = F.regexp_extract("model", r"^cnn(\d+)d(\d+)p$", 1).cast("int")
    pw = F.regexp_extract("model", r"^cnn(\d+)d(\d+)p$", 2).cast("int")
    return best.select(
        "market", "model", ws_pw.alias("ws"), pw.alias("pw"), "stock_id", "date",
        F.col("v.up_prob").alias("up_prob"), F.col("v.market_cap").alias("market_cap"),
    )


def write_predictions(pred: DataFrame, path: str) -> None:
    """Store predictions partitioned by model and year; other models and years under ``path`` stay."""
    (pred.withColumn("year", F.year("date")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("model", "year").parquet(path))


def read_predictions(spark: SparkSession, path: str, years=None) -> DataFrame:
    """Union of the chosen years (all when None), without rows lacking a probability; ids stay text.

    A NULL market cap is kept: the prediction itself is still usable.
    """
    df = spark.read.parquet(path)
    if years is not None:
        df = df.where(F.col("year").isin(list(years)))
    return df.where(F.col("up_prob").isNotNull())


# Reference SQL (DuckDB) stating what load_signals returns for the model_signals table.
SIGNAL_TABLE_LOAD_SQL = """
WITH base AS (
  SELECT market, CAST(strptime(trim(date), '%d/%m/%Y') AS DATE) AS date, trim(stockid) AS sid,
         CASE WHEN market = 'cn' THEN lpad(trim(stockid), 6, '0') ELSE trim(stockid) END AS stock_id,
         marketcap AS market_cap, cnn5d5p, cnn5d20p, cnn5d60p, cnn20d5p, cnn20d20p, cnn20d60p,
         cnn60d5p, cnn60d20p, cnn60d60p
  FROM (SELECT DISTINCT * FROM model_signals)),
long AS (
  UNPIVOT base ON cnn5d5p, cnn5d20p, cnn5d60p, cnn20d5p, cnn20d20p, cnn20d60p, cnn60d5p, cnn60d20p, cnn60d60p
  INTO NAME model VALUE up_prob),
picked AS (
  SELECT *, row_number() OVER (PARTITION BY market, model, stock_id, date
                               ORDER BY stock_id <> sid, length(sid) DESC, sid) AS k
  FROM long WHERE up_prob IS NOT NULL)
SELECT market, model, CAST(regexp_extract(model, 'cnn(\\d+)d(\\d+)p', 1) AS INT) AS ws,
       CAST(regexp_extract(model, 'cnn(\\d+)d(\\d+)p', 2) AS INT) AS pw, stock_id, date, up_prob, market_cap
FROM picked WHERE k = 1
"""
