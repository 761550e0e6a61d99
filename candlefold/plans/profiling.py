"""Data profiling jobs: coverage, counts, calendars and return checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from candlefold.functions.quantiles import exact_quantiles
from candlefold.operators.clean import dropped_cn_quotes, dropped_us_quotes, first_copy_cn
from candlefold.plans import stages
from candlefold.plans.panel_jobs import (
    CN_FIRST_COPY_SQL,
    CN_PANEL_SQL,
    PERIOD_END_CALENDAR_SQL,
    US_PANEL_SQL,
    period_end_calendar,
)
from candlefold.session import fresh_dir, work_root
from candlefold.sources.tables import read_table

RETURN_COLUMNS = ["ret", "ret_week", "ret_month", "ret_quarter", "ret_5d", "ret_20d", "ret_60d",
                  "ret_65d", "ret_180d", "ret_250d", "ret_260d"]


def cn_download_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """What keeping the first copy of each China stock-day discards, per pair of download files.

    The kept copy comes first by file and line.  A copy differs when any value from opnprc to adjprcwd does.
    """
    values = ["opnprc", "hiprc", "loprc", "clsprc", "dnshrtrd", "dnvaltrd", "dretwd", "dsmvosd", "markettype", "adjprcwd"]
    rows = read_table(spark, data_dir, "cn_daily").where(F.col("trddt").isNotNull())
    copy = F.struct("src_file", "src_line", *values)
    kept = rows.groupBy("stkcd", "trddt").agg(F.min_by(copy, F.struct("src_file", "src_line")).alias("kept"))
    others = rows.join(kept, ["stkcd", "trddt"]).where(
        (F.col("src_file") != F.col("kept.src_file")) | (F.col("src_line") != F.col("kept.src_line")))
    same = F.lit(True)
    for name in values:
        same = same & F.col(name).eqNullSafe(F.col(f"kept.{name}"))
    return others.groupBy(F.col("kept.src_file").alias("kept_file"), F.col("src_file").alias("other_file")).agg(
        F.count("*").alias("n_copies"), F.count_if(~same).alias("n_differing"),
        F.count_if(~F.col("adjprcwd").eqNullSafe(F.col("kept.adjprcwd"))).alias("n_revised"))


def dropped_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw quotes that cleaning drops, counted per market, year and reason; with the panel they make up all delivered rows.

    The dropped rows are stored whole by market, with their reason and the number of equal copies dropped.
    """
    counts = []
    for market, dropped, stock, date in (("us", dropped_us_quotes, "permno", "date"), ("cn", dropped_cn_quotes, "stkcd", "trddt")):
        rows = dropped(read_table(spark, data_dir, f"{market}_daily"))
        if work_root(spark) is not None:
            path = fresh_dir(spark, f"dropped_{market}_quotes")
            rows.write.parquet(path)
            rows = spark.read.schema(rows.schema).parquet(path)
        counts.append(rows.groupBy(F.lit(market).alias("market"), F.year(date).alias("year"), "reason").agg(
            F.sum("copies").alias("n_rows"), F.countDistinct(stock).alias("n_stocks")))
    return counts[0].unionByName(counts[1])


def listing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last trading date and distinct trading days of every China stock."""
    first = first_copy_cn(read_table(spark, data_dir, "cn_daily"))
    return first.groupBy(F.col("stkcd").alias("stock_id")).agg(
        F.min("trddt").alias("first_date"), F.max("trddt").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"))


def delisting_status(spark: SparkSession, data_dir: str, days: int = 180) -> DataFrame:
    """China stocks counted as active or delisted by their last trade relative to the data's last date."""
    cov = listing_coverage(spark, data_dir)
    latest = cov.agg(F.max("last_date")).first()[0]
    tagged = cov.select(
        F.when(F.col("last_date") < F.date_sub(F.lit(latest), days), F.lit("delisted"))
        .otherwise(F.lit("active")).alias("status"))
    per = tagged.groupBy("status").agg(F.count(F.lit(1)).alias("n_stocks"))
    total = tagged.agg(F.lit("total").alias("status"), F.count(F.lit(1)).alias("n_stocks"))
    return per.unionByName(total)


def _year_counts(df: DataFrame, market: str, stage: str, id_col: str, date_col: str, approx: bool) -> DataFrame:
    def distinct(c):
        return F.approx_count_distinct(c, 0.01) if approx else F.count_distinct(c)

    name = "n_stocks_approx" if approx else "n_stocks"
    yearly = (df.where(F.col(date_col).isNotNull())
              .groupBy(F.year(date_col).alias("year"))
              .agg(F.count(F.lit(1)).alias("n_rows"), distinct(F.col(id_col)).alias(name)))
    total = df.agg(F.lit(None).cast("int").alias("year"), F.count(F.lit(1)).alias("n_rows"),
                   distinct(F.col(id_col)).alias(name))
    out = yearly.unionByName(total)
    return out.select(F.lit(market).alias("market"), F.lit(stage).alias("stage"), "year", "n_rows", name)


def _count_inputs(spark, data_dir):
    return [
        (read_table(spark, data_dir, "us_daily"), "us", "raw", "permno", "date"),
        (read_table(spark, data_dir, "cn_daily"), "cn", "raw", "stkcd", "trddt"),
        (stages.us_wide_panel(spark, data_dir), "us", "panel", "stock_id", "date"),
        (stages.cn_wide_panel(spark, data_dir), "cn", "panel", "stock_id", "date"),
    ]


def stocks_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and exact distinct stocks per year (and overall), raw files against cleaned panels."""
    parts = [_year_counts(df, m, s, i, d, False) for df, m, s, i, d in _count_inputs(spark, data_dir)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_stocks_per_year(spark: SparkSession, data_dir: str, exact_below: int = 150) -> DataFrame:
    """The same counts with HyperLogLog distinct estimates (1% relative error).

    Groups whose estimate is small are recounted exactly: their distinct ids
    are few, so the exact count is cheap, and small counts come out exact.
    """
    parts = []
    for df, m, s, i, d in _count_inputs(spark, data_dir):
        est = _year_counts(df, m, s, i, d, True)
        ids = df.select(F.col(i).alias("sid"), F.year(d).alias("year"))
        small = est.where(F.col("n_stocks_approx") < exact_below).select("year")
        yearly_small = (ids.where(F.col("year").isNotNull())
                        .join(F.broadcast(small.where(F.col("year").isNotNull())), "year", "left_semi")
                        .groupBy("year").agg(F.count_distinct("sid").alias("exact")))
        fixed = est.join(yearly_small, "year", "left")
        total_est = est.where(F.col("year").isNull()).select("n_stocks_approx").first()[0]
        exact_total = None
        if total_est < exact_below:
            exact_total = ids.agg(F.count_distinct("sid")).first()[0]
        parts.append(fixed.select(
            "market", "stage", "year", "n_rows",
            F.when(F.col("year").isNotNull() & F.col("exact").isNotNull(), F.col("exact"))
            .when(F.col("year").isNull() & F.lit(exact_total).isNotNull(), F.lit(exact_total).cast("long"))
            .otherwise(F.col("n_stocks_approx")).alias("n_stocks_approx")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def period_end_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of period-end dates by weekday (Monday = 0) per market and frequency."""
    cal = period_end_calendar(spark, data_dir)
    return cal.groupBy("market", "freq", F.weekday("date").alias("weekday")).agg(
        F.count(F.lit(1)).alias("n_dates"))


def return_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap between stored China returns and close-to-close changes: count, moments and quantiles."""
    panel = stages.cn_wide_panel(spark, data_dir)
    w = Window.partitionBy("stock_id").orderBy("date")
    prev = F.lag("close").over(w)
    gaps = panel.select(F.abs(F.col("ret") - (F.col("close") / prev - 1)).alias("gap"))
    gaps = gaps.where(F.col("gap").isNotNull())
    moments = gaps.agg(F.count(F.lit(1)).alias("n"), F.avg("gap").alias("mean"),
                       F.stddev_samp("gap").alias("std"), F.min("gap").alias("min"), F.max("gap").alias("max"))
    _, (q25, q50, q75) = exact_quantiles(gaps, "gap", [0.25, 0.5, 0.75])
    return moments.select(
        "n", "mean", "std", "min", F.lit(q25).cast("double").alias("q25"),
        F.lit(q50).cast("double").alias("median"), F.lit(q75).cast("double").alias("q75"), "max")


def return_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and exact-zero counts of every return column of the US panel, in one scan."""
    panel = stages.us_wide_panel(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in RETURN_COLUMNS:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__null"), F.count_if(F.col(c) == 0).alias(f"{c}__zero")]
    wide = panel.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("n_null"),
                     F.col(f"{c}__zero").alias("n_zero")) for c in RETURN_COLUMNS]
    return wide.select("n_rows", F.explode(F.array(*rows)).alias("r")).select(
        "r.column_name", "n_rows", "r.n_null", "r.n_zero")


# Reference SQL (DuckDB) stating what the profiling jobs return.

LISTING_COVERAGE_SQL = f"""
SELECT stkcd AS stock_id, min(trddt) AS first_date, max(trddt) AS last_date, count(*) AS n_days
FROM ({CN_FIRST_COPY_SQL}) GROUP BY stkcd
"""

DELISTING_STATUS_SQL = f"""
WITH cov AS ({LISTING_COVERAGE_SQL}),
tagged AS (
  SELECT CASE WHEN last_date < (SELECT max(last_date) FROM cov) - INTERVAL 180 DAY THEN 'delisted'
              ELSE 'active' END AS status FROM cov)
SELECT status, count(*) AS n_stocks FROM tagged GROUP BY status
UNION ALL
SELECT 'total', count(*) FROM tagged
"""

STOCKS_PER_YEAR_SQL = f"""
WITH src AS (
  SELECT 'us' AS market, 'raw' AS stage, permno AS sid, date FROM us_daily
  UNION ALL SELECT 'cn', 'raw', stkcd, trddt FROM cn_daily
  UNION ALL SELECT 'us', 'panel', stock_id, date FROM ({US_PANEL_SQL})
  UNION ALL SELECT 'cn', 'panel', stock_id, date FROM ({CN_PANEL_SQL}))
SELECT market, stage, CAST(year(date) AS INT) AS year, count(*) AS n_rows, count(DISTINCT sid) AS n_stocks
FROM src WHERE date IS NOT NULL GROUP BY market, stage, year(date)
UNION ALL
SELECT market, stage, CAST(NULL AS INT), count(*), count(DISTINCT sid) FROM src GROUP BY market, stage
"""

PERIOD_END_WEEKDAYS_SQL = f"""
SELECT market, freq, CAST(isodow(date) - 1 AS INT) AS weekday, count(*) AS n_dates
FROM ({PERIOD_END_CALENDAR_SQL}) GROUP BY market, freq, isodow(date)
"""

RETURN_COMPLETENESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {c} = 0) AS n_zero FROM ({US_PANEL_SQL})"
    for c in RETURN_COLUMNS)

RETURN_RECONCILIATION_SQL = f"""
WITH p AS (SELECT ret, close, lag(close) OVER (PARTITION BY stock_id ORDER BY date) AS prev FROM ({CN_PANEL_SQL})),
g AS (SELECT abs(ret - (close / prev - 1)) AS gap FROM p WHERE close IS NOT NULL AND prev IS NOT NULL)
SELECT count(*) AS n, avg(gap) AS mean, stddev_samp(gap) AS std, min(gap) AS min, quantile_cont(gap, 0.25) AS q25,
       quantile_cont(gap, 0.5) AS median, quantile_cont(gap, 0.75) AS q75, max(gap) AS max
FROM g
"""

DROPPED_QUOTES_SQL = """
WITH quotes AS (
  SELECT 'us' AS market, permno AS stock, date, trim(ret) AS ret,
         row_number() OVER (PARTITION BY permno, date ORDER BY TRY_CAST(trim(ret) AS DOUBLE) IS NULL) AS copy
  FROM us_daily
  UNION ALL
  SELECT 'cn', stkcd, trddt, trim(dretwd), row_number() OVER (PARTITION BY stkcd, trddt ORDER BY src_file, src_line)
  FROM cn_daily),
judged AS (
  SELECT *, CASE WHEN date IS NULL THEN 'no_date' WHEN copy > 1 THEN 'repeated'
                 WHEN market = 'us' AND ret IN ('A', 'B', 'C', '.') THEN 'return_code'
                 WHEN TRY_CAST(ret AS DOUBLE) IS NULL THEN 'no_return' END AS reason
  FROM quotes)
SELECT market, CAST(year(date) AS INT) AS year, reason, count(*) AS n_rows, count(DISTINCT stock) AS n_stocks
FROM judged WHERE reason IS NOT NULL GROUP BY ALL
"""
