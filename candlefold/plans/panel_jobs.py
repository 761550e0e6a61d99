"""Panel, calendar and period-return jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlefold.config import FREQS
from candlefold.operators import calendars, clean, returns
from candlefold.plans import stages
from candlefold.session import fresh_dir, list_dirs, work_root
from candlefold.sources.csv_downloads import read_csv_downloads
from candlefold.sources.tables import SCHEMAS, read_table

PERIOD_TABLE_COLUMNS = [
    "market", "freq", "stock_id", "date", "market_cap", "log_ret", "ret_5d", "ret_20d", "ret_60d",
    "ret_6_20d", "ret_6_60d", "period_ret", "next_period_ret",
]


def us_panel_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean US daily panel with log returns, EWMA variance, forward and period returns.

    The panel is stored partitioned by year in the session's work folder.
    """
    return stages.us_wide_panel(spark, data_dir).select(*stages.PANEL_COLUMNS)


def cn_panel_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean China daily panel from the merged download files, same columns as the US panel."""
    return stages.cn_wide_panel(spark, data_dir).select(*stages.PANEL_COLUMNS)


def merge_cn_downloads(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Merge all CSV downloads under ``folder`` into one table of China quotes, one row per stock and day.

    Of several copies the first by file name and line stays whole; rows without a readable date go.  Writes the
    table to ``target``/merged and the files that could not be read to ``target``/unreadable.
    """
    schema = SCHEMAS["cn_daily"]
    rows, unreadable = read_csv_downloads(spark, folder, schema, ["trddt", "stkcd"])
    unreadable.write.parquet(f"{target}/unreadable")
    clean.first_copy_cn(rows).select(*schema.names).write.parquet(f"{target}/merged")
    return spark.read.schema(schema).parquet(f"{target}/merged")


def period_end_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week, month and quarter period ends of both markets."""
    us = stages.us_calendar(spark, data_dir).withColumn("market", F.lit("us"))
    cn = stages.cn_calendar(spark, data_dir).withColumn("market", F.lit("cn"))
    return us.unionByName(cn).select("market", "freq", "date")


def all_period_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [stages.period_returns(spark, data_dir, m, f) for m in ("us", "cn") for f in FREQS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def period_return_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period-end rows with forward, range and next-period returns, per market and frequency.

    Stored as one table partitioned by market and freq.
    """
    rows = all_period_rows(spark, data_dir)
    if work_root(spark) is None:
        return rows
    out = fresh_dir(spark, "period_returns")
    rows.write.mode("overwrite").partitionBy("market", "freq").parquet(out)
    return spark.read.parquet(out).select(*PERIOD_TABLE_COLUMNS)


def resume_missing_years(spark: SparkSession, rows: DataFrame, target: str) -> list[tuple[str, str, int]]:
    """Write only the (market, freq, year) partitions of ``rows`` missing under ``target``.

    Existing partitions are left untouched (dynamic partition overwrite only
    replaces partitions present in the written data).  Returns the partitions
    written.  Rerunning after a stop writes whatever is still missing, and a
    run with nothing missing writes nothing.
    """
    have = set()
    for m in list_dirs(spark, target):
        if not m.startswith("market="):
            continue
        for f in list_dirs(spark, f"{target}/{m}"):
            if not f.startswith("freq="):
                continue
            for y in list_dirs(spark, f"{target}/{m}/{f}"):
                if y.startswith("year="):
                    have.add((m[7:], f[5:], int(y[5:])))
    keyed = rows.withColumn("year", F.year("date"))
    todo_keys = [tuple(r) for r in keyed.select("market", "freq", "year").distinct().collect()]
    missing = [k for k in todo_keys if (k[0], k[1], int(k[2])) not in have]
    if not missing:
        return []
    cond = None
    for m, f, y in missing:
        c = (F.col("market") == m) & (F.col("freq") == f) & (F.col("year") == y)
        cond = c if cond is None else (cond | c)
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        keyed.where(cond).write.mode("overwrite").partitionBy("market", "freq", "year").parquet(target)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)
    return [(m, f, int(y)) for m, f, y in missing]


def delayed_period_returns(spark: SparkSession, data_dir: str, freq: str = "week") -> DataFrame:
    """Period returns when trading starts d = 0..5 rows late, per stock and period end."""
    panel = stages.us_wide_panel(spark, data_dir)
    rows = panel.where(F.col(f"is_{freq}") & F.col(f"ret_{freq}").isNotNull())
    cols = [F.col(f"ret_{freq}").alias("d0")] + [
        F.col(f"ret_{freq}_d{d}").alias(f"d{d}") for d in range(1, stages.MAX_DELAY + 1)]
    wide = rows.select("stock_id", "date", *cols)
    long = wide.unpivot(["stock_id", "date"], [f"d{d}" for d in range(stages.MAX_DELAY + 1)], "delay", "ret")
    return long.select("stock_id", "date", F.substring("delay", 2, 1).cast("int").alias("delay"), "ret")


def panel_year_slice(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """One output year of the US panel with its two years of history; columns from the full panel.

    The year filter is a partition filter on the stored panel, so only three
    year folders are read.
    """
    panel = stages.us_wide_panel(spark, data_dir)
    return panel.where(F.col("year").between(year - 2, year)).select(
        "stock_id", "date", "close", "ret", "market_cap", "cum_log_ret", "ewma_vol", "ret_week", "ret_20d")


def backward_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """US prices back-adjusted from each stock's last close with total returns."""
    panel = stages.us_wide_panel(spark, data_dir).select("stock_id", "date", "open", "high", "low", "close", "ret")
    return returns.backward_adjust(panel)


DEFAULT_ANCHOR = "2019-01-02"


def every_fifth_day(spark: SparkSession, data_dir: str, anchor: str | None = None) -> DataFrame:
    """The anchor and every fifth distinct US panel date after it.

    An explicit anchor must be a panel date.  Without one, the sequence starts
    at the first panel date on or after 2019-01-02: the first session of a
    year often carries no usable return, so its rows leave the panel.
    """
    dates = stages.us_wide_panel(spark, data_dir).select("date")
    if anchor is None:
        return calendars.every_nth_date(dates, DEFAULT_ANCHOR, 5, first_on_or_after=True)
    return calendars.every_nth_date(dates, anchor, 5)


def calendar_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """US benchmark week ends against week ends derived from the panel's dates, both ways."""
    a = read_table(spark, data_dir, "us_index_periods").where(F.col("freq") == "week").select("date")
    panel_dates = stages.us_wide_panel(spark, data_dir).select("date")
    b = calendars.period_ends_from_dates(panel_dates).where(F.col("freq") == "week").select("date")
    return calendars.calendar_difference(a, b, 10)


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the panel and calendar jobs return.  Tests compare the Spark jobs with it.

US_CLEAN_ROWS_SQL = """
SELECT permno AS stock_id, date,
       NULLIF(abs(openprc), 0) AS open, NULLIF(abs(askhi), 0) AS high,
       NULLIF(abs(bidlo), 0) AS low, NULLIF(abs(prc), 0) AS close,
       CASE WHEN vol = 0 OR vol = -99 THEN NULL ELSE abs(vol) END AS vol,
       abs(shrout) AS shares, TRY_CAST(trim(ret) AS DOUBLE) AS ret, exchcd,
       abs(NULLIF(abs(prc), 0) * abs(shrout)) AS market_cap
FROM (SELECT DISTINCT * FROM us_daily)
WHERE TRY_CAST(trim(ret) AS DOUBLE) IS NOT NULL
"""

CN_FIRST_COPY_SQL = """
SELECT * EXCLUDE (k) FROM (
  SELECT *, row_number() OVER (PARTITION BY stkcd, trddt ORDER BY src_file, src_line) AS k
  FROM cn_daily WHERE trddt IS NOT NULL)
WHERE k = 1
"""

CN_CLEAN_ROWS_SQL = f"""
SELECT stkcd AS stock_id, trddt AS date,
       abs(NULLIF(opnprc * ratio, 0)) AS open, abs(NULLIF(hiprc * ratio, 0)) AS high,
       abs(NULLIF(loprc * ratio, 0)) AS low, abs(NULLIF(adjprcwd, 0)) AS close,
       CASE WHEN dnshrtrd = 0 OR dnshrtrd = -99 THEN NULL ELSE abs(dnshrtrd) END AS vol,
       dsmvosd / abs(NULLIF(adjprcwd, 0)) AS shares, TRY_CAST(trim(dretwd) AS DOUBLE) AS ret,
       markettype AS exchcd, dsmvosd AS market_cap
FROM (SELECT *, CASE WHEN clsprc <> 0 THEN adjprcwd / clsprc END AS ratio FROM ({CN_FIRST_COPY_SQL}))
WHERE TRY_CAST(trim(dretwd) AS DOUBLE) IS NOT NULL
"""

US_CALENDAR_SQL = "SELECT DISTINCT freq, date FROM us_index_periods"

CN_CALENDAR_SQL = """
SELECT freq, max(trddt) AS date FROM (
  SELECT 'week' AS freq, date_trunc('week', trddt) AS p, trddt FROM cn_daily WHERE trddt IS NOT NULL
  UNION ALL
  SELECT 'month', date_trunc('month', trddt), trddt FROM cn_daily WHERE trddt IS NOT NULL
  UNION ALL
  SELECT 'quarter', date_trunc('quarter', trddt), trddt FROM cn_daily WHERE trddt IS NOT NULL)
GROUP BY freq, p
"""

PERIOD_END_CALENDAR_SQL = f"""
SELECT 'us' AS market, freq, date FROM ({US_CALENDAR_SQL})
UNION ALL
SELECT 'cn', freq, date FROM ({CN_CALENDAR_SQL})
"""

_PANEL_FEATURES_SQL = """
WITH base AS ({rows}),
cal AS ({calendar}),
s1 AS (
  SELECT *, row_number() OVER w AS rn,
         CASE WHEN ret > -1 THEN ln(1 + ret) END AS log_ret,
         sum(CASE WHEN ret <= -1 THEN 1 ELSE 0 END) OVER (w ROWS UNBOUNDED PRECEDING) AS n_loss
  FROM base WINDOW w AS (PARTITION BY stock_id ORDER BY date)),
s2 AS (
  SELECT *,
         CASE WHEN n_loss = 0 THEN sum(log_ret) OVER (w ROWS UNBOUNDED PRECEDING) END AS cum_log_ret,
         CASE WHEN rn > 1 THEN power(0.95, rn - 2)
              * sum(ret * ret * power(0.95, -(rn - 1))) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              / ((1 - power(0.95, rn - 1)) / 0.05) END AS ewma_vol
  FROM s1 WINDOW w AS (PARTITION BY stock_id ORDER BY date)),
fwd AS (
  SELECT *,
    {forward}
  FROM s2 WINDOW w AS (PARTITION BY stock_id ORDER BY date)),
per AS (
  SELECT s2.stock_id, s2.date, cal.freq,
         lead(s2.cum_log_ret) OVER w AS c_next, lead(s2.n_loss) OVER w AS l_next, s2.cum_log_ret, s2.n_loss
  FROM s2 JOIN cal ON s2.date = cal.date
  WINDOW w AS (PARTITION BY s2.stock_id, cal.freq ORDER BY s2.date)),
per_ret AS (
  SELECT stock_id, date, freq,
         CASE WHEN l_next IS NULL THEN NULL WHEN l_next > n_loss THEN -1.0
              ELSE exp(c_next - cum_log_ret) - 1 END AS r
  FROM per)
SELECT fwd.stock_id, fwd.date, open, high, low, close, vol, shares, ret, exchcd, market_cap,
       log_ret, cum_log_ret, ewma_vol,
       (SELECT r FROM per_ret p WHERE p.stock_id = fwd.stock_id AND p.date = fwd.date AND p.freq = 'week') AS ret_week,
       (SELECT r FROM per_ret p WHERE p.stock_id = fwd.stock_id AND p.date = fwd.date AND p.freq = 'month') AS ret_month,
       (SELECT r FROM per_ret p WHERE p.stock_id = fwd.stock_id AND p.date = fwd.date AND p.freq = 'quarter')
         AS ret_quarter,
       ret_5d, ret_20d, ret_60d, ret_65d, ret_180d, ret_250d, ret_260d
FROM fwd
"""

_FORWARD_SQL = ",\n    ".join(
    f"CASE WHEN lead(n_loss, {h}) OVER w IS NULL THEN NULL WHEN lead(n_loss, {h}) OVER w > n_loss THEN -1.0 "
    f"ELSE exp(lead(cum_log_ret, {h}) OVER w - cum_log_ret) - 1 END AS ret_{h}d"
    for h in (5, 20, 60, 65, 180, 250, 260))

US_PANEL_SQL = _PANEL_FEATURES_SQL.format(rows=US_CLEAN_ROWS_SQL, calendar=US_CALENDAR_SQL, forward=_FORWARD_SQL)

CN_PANEL_SQL = _PANEL_FEATURES_SQL.format(rows=CN_CLEAN_ROWS_SQL, calendar=CN_CALENDAR_SQL, forward=_FORWARD_SQL)

EVERY_FIFTH_DAY_SQL = f"""
WITH d AS (SELECT date, row_number() OVER (ORDER BY date) AS pos FROM (SELECT DISTINCT date FROM ({US_PANEL_SQL}))),
a AS (SELECT min(pos) AS pos FROM d WHERE date >= DATE '{DEFAULT_ANCHOR}')
SELECT d.date FROM d, a WHERE d.pos >= a.pos AND (d.pos - a.pos) % 5 = 0
"""

_PERIOD_ROWS_SQL = """
SELECT '{market}' AS market, cal.freq, p.stock_id, p.date, p.market_cap, p.log_ret, p.ret_5d, p.ret_20d, p.ret_60d,
       p.ret_6_20d, p.ret_6_60d,
       CASE cal.freq WHEN 'week' THEN p.ret_week WHEN 'month' THEN p.ret_month ELSE p.ret_quarter END AS period_ret
FROM (SELECT *, exp(lead(cum_log_ret, 20) OVER w - lead(cum_log_ret, 5) OVER w) - 1 AS ret_6_20d,
             exp(lead(cum_log_ret, 60) OVER w - lead(cum_log_ret, 5) OVER w) - 1 AS ret_6_60d
      FROM ({panel}) WINDOW w AS (PARTITION BY stock_id ORDER BY date)) p
JOIN ({calendar}) cal ON p.date = cal.date
"""

PERIOD_RETURN_TABLES_SQL = f"""
WITH r AS (
  {_PERIOD_ROWS_SQL.format(market="us", panel=US_PANEL_SQL, calendar=US_CALENDAR_SQL)}
  UNION ALL
  {_PERIOD_ROWS_SQL.format(market="cn", panel=CN_PANEL_SQL, calendar=CN_CALENDAR_SQL)}),
n AS (SELECT *, lead(period_ret) OVER (PARTITION BY market, freq, stock_id ORDER BY date) AS next_period_ret FROM r)
SELECT * FROM n WHERE period_ret IS NOT NULL
"""

DELAYED_PERIOD_RETURNS_SQL = f"""
WITH p AS (SELECT *, row_number() OVER (PARTITION BY stock_id ORDER BY date) AS rn FROM ({US_PANEL_SQL})),
ends AS (
  SELECT p.stock_id, p.date, p.rn, lead(p.rn) OVER (PARTITION BY p.stock_id ORDER BY p.date) AS next_rn
  FROM p JOIN (SELECT date FROM us_index_periods WHERE freq = 'week') cal ON p.date = cal.date),
d AS (SELECT e.*, CAST(k.range AS INT) AS delay FROM ends e CROSS JOIN range(6) k WHERE e.next_rn IS NOT NULL)
SELECT d.stock_id, d.date, d.delay,
       CASE WHEN b.rn IS NULL THEN NULL WHEN b.n_loss > a.n_loss THEN -1.0
            ELSE exp(b.cum_log_ret - a.cum_log_ret) - 1 END AS ret
FROM d
LEFT JOIN (SELECT stock_id, rn, cum_log_ret,
                  sum(CASE WHEN ret <= -1 THEN 1 ELSE 0 END) OVER (PARTITION BY stock_id ORDER BY date) AS n_loss
           FROM p) a ON a.stock_id = d.stock_id AND a.rn = d.rn + d.delay
LEFT JOIN (SELECT stock_id, rn, cum_log_ret,
                  sum(CASE WHEN ret <= -1 THEN 1 ELSE 0 END) OVER (PARTITION BY stock_id ORDER BY date) AS n_loss
           FROM p) b ON b.stock_id = d.stock_id AND b.rn = d.next_rn + d.delay
"""

BACKWARD_ADJUSTED_PRICES_SQL = f"""
WITH p AS (
  SELECT stock_id, date, open, high, low, close,
         last_value(close) OVER (PARTITION BY stock_id ORDER BY date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_close,
         coalesce(sum(CASE WHEN ret <= -1 THEN 1 ELSE 0 END) OVER later, 0) AS losses_after,
         coalesce(sum(CASE WHEN ret > -1 THEN ln(1 + ret) END) OVER later, 0) AS log_after
  FROM ({US_PANEL_SQL})
  WINDOW later AS (PARTITION BY stock_id ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
a AS (SELECT *, CASE WHEN losses_after = 0 THEN last_close * exp(-log_after) END AS adj_close FROM p)
SELECT stock_id, date, open * (adj_close / NULLIF(close, 0)) AS adj_open, high * (adj_close / NULLIF(close, 0)) AS adj_high,
       low * (adj_close / NULLIF(close, 0)) AS adj_low, adj_close
FROM a
"""

CALENDAR_DIFF_SQL = f"""
WITH a AS (SELECT DISTINCT date FROM us_index_periods WHERE freq = 'week'),
b AS (SELECT max(date) AS date FROM ({US_PANEL_SQL}) GROUP BY date_trunc('week', date)),
d AS (
  SELECT 'only_benchmark' AS side, date FROM (SELECT date FROM a EXCEPT SELECT date FROM b)
  UNION ALL
  SELECT 'only_panel', date FROM (SELECT date FROM b EXCEPT SELECT date FROM a))
SELECT side, date FROM (SELECT *, row_number() OVER (PARTITION BY side ORDER BY date) AS k FROM d) WHERE k <= 10
"""
