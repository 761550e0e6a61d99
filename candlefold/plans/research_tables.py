"""Comparison tables: characteristic correlations, international results and table stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlefold.config import CHARACTERISTICS, PERIODS_PER_YEAR
from candlefold.functions.stats import add_rank_normalized
from candlefold.plans import stages
from candlefold.plans.backtests import mean_daily_ic
from candlefold.session import fresh_dir
from candlefold.sources.signals import SIGNAL_TABLE_LOAD_SQL
from candlefold.sources.store import FORMATS, load_table, save_table
from candlefold.sources.tables import SCHEMAS, read_table

YEAR_COLUMNS = [f"y{y}" for y in range(1993, 2026)]


def stock_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly characteristics, one row per (stock_id, date); repeated copies collapse."""
    chars = read_table(spark, data_dir, "stock_chars").withColumnRenamed("stockid", "stock_id")
    return chars.repartition(stages.signal_tasks(spark, data_dir), "stock_id", "date").dropDuplicates(["stock_id", "date"])


def rank_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each characteristic mapped per date to [-1, 1] by average rank; NULL and all-tied give 0."""
    chars = read_table(spark, data_dir, "stock_chars")
    return add_rank_normalized(chars, list(CHARACTERISTICS), ["date"]).select("stockid", "date", *CHARACTERISTICS)


def characteristic_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per-date Spearman correlation of each stored signal with each characteristic."""
    sig = stages.signals(spark, data_dir).where(F.col("market") == "us").select("model", "stock_id", "date", "up_prob")
    chars = stock_characteristics(spark, data_dir)
    long = chars.unpivot(["stock_id", "date"], list(CHARACTERISTICS), "characteristic", "value")
    rows = sig.join(long, ["stock_id", "date"], "inner")
    ic = mean_daily_ic(rows, ["model", "characteristic"], "up_prob", "value")
    return ic.select("model", "characteristic", "spearman", "n_dates")


def significance_flags(spark: SparkSession, data_dir: str, one_sided: bool = True) -> DataFrame:
    """Stars for correlation entries from t = value * sqrt(n)."""
    corr = characteristic_correlations(spark, data_dir)
    t = F.col("spearman") * F.sqrt(F.col("n_dates").cast("double"))
    if one_sided:
        stars = (F.when(F.col("t") > 2.33, "***").when(F.col("t") > 1.645, "**")
                 .when(F.col("t") > 1.28, "*").otherwise(""))
    else:
        a = F.abs(F.col("t"))
        stars = F.when(a > 2.575, "***").when(a > 1.96, "**").when(a > 1.645, "*").otherwise("")
    out = corr.withColumn("t", t).withColumn("stars", F.coalesce(stars, F.lit("")))
    label = F.when(F.col("spearman").isNotNull(),
                   F.concat(F.format_string("%.2f", F.col("spearman")), F.col("stars")))
    return out.select("model", "characteristic", "t", "stars", label.alias("label"))


def _year_mean(cols) -> tuple:
    vals = F.array(*[F.col(c) for c in cols])
    nonnull = F.filter(vals, lambda x: x.isNotNull())
    n = F.size(nonnull)
    total = F.aggregate(nonnull, F.lit(0.0), lambda acc, x: acc + x)
    return n, F.when(n > 0, total / n)


def market_stock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean yearly listed-stock count per country (truncated; 0 when unknown), largest first."""
    cc = read_table(spark, data_dir, "country_counts")
    n, mean = _year_mean(YEAR_COLUMNS)
    return cc.select("country", n.cast("long").alias("n_years"),
                     F.coalesce(mean.cast("long"), F.lit(0).cast("long")).alias("average")
                     ).orderBy(F.col("average").desc(), "country")


def transfer_gain(spark: SparkSession, data_dir: str, freq: str = "month") -> DataFrame:
    """Sharpe of re-trained and US-transferred models per market, their gain and market size, with averages."""
    k = PERIODS_PER_YEAR[freq]
    hl = read_table(spark, data_dir, "intl_hl_returns").where((F.col("freq") == freq) & F.col("ret").isNotNull())
    sr = hl.groupBy("country", "weighting", "model_kind").agg(
        F.avg("ret").alias("m"), F.stddev_samp("ret").alias("s"))
    sr = sr.withColumn("sr", F.try_divide(F.col("m") * k, F.when(F.col("s") != 0, F.col("s") * F.sqrt(F.lit(float(k))))))
    wide = sr.groupBy("country", "weighting").agg(
        F.max(F.when(F.col("model_kind") == "retrained", F.col("sr"))).alias("sr_retrained"),
        F.max(F.when(F.col("model_kind") == "transferred", F.col("sr"))).alias("sr_transferred"))
    n, mean = _year_mean([f"y{y}" for y in range(1993, 2001)])
    counts = read_table(spark, data_dir, "country_counts").select(
        "country", F.floor(mean).cast("double").alias("stock_count"))
    rows = wide.join(counts, "country", "left").select(
        "country", "weighting", "stock_count", "sr_retrained", "sr_transferred",
        (F.col("sr_transferred") - F.col("sr_retrained")).alias("gain"))
    cols = ["stock_count", "sr_retrained", "sr_transferred", "gain"]
    avg_all = rows.groupBy("weighting").agg(*[F.avg(c).alias(c) for c in cols]).withColumn("country", F.lit("average"))
    avg_ex = (rows.where(F.col("country") != "global").groupBy("weighting")
              .agg(*[F.avg(c).alias(c) for c in cols]).withColumn("country", F.lit("average_ex_global")))
    out = rows.unionByName(avg_all).unionByName(avg_ex)
    return out.select("country", "weighting", "stock_count", "sr_retrained", "sr_transferred", "gain")


def gain_vs_market_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of the transfer Sharpe gain against market stock count, per weighting."""
    tg = transfer_gain(spark, data_dir)
    pts = tg.where(~F.col("country").isin("global", "average", "average_ex_global")
                   & F.col("gain").isNotNull() & F.col("stock_count").isNotNull())
    return pts.groupBy("weighting").agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope("gain", "stock_count").alias("slope"),
        F.regr_intercept("gain", "stock_count").alias("intercept"))


def table_roundtrip(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the characteristic table in a format (csv, tsv, parquet) and read it back with declared types."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown table format {fmt!r}")
    chars = read_table(spark, data_dir, "stock_chars")
    path = fresh_dir(spark, f"stock_chars_{fmt}")
    save_table(chars, path, fmt)
    return load_table(spark, path, fmt, SCHEMAS["stock_chars"])


# Reference SQL (DuckDB) stating what market_stock_counts returns.
MARKET_STOCK_COUNTS_SQL = """
WITH long AS (UNPIVOT country_counts ON COLUMNS('^y[0-9]{4}$') INTO NAME year VALUE n)
SELECT c.country, count(l.n) AS n_years, coalesce(CAST(trunc(avg(l.n)) AS BIGINT), 0) AS average
FROM (SELECT DISTINCT country FROM country_counts) c LEFT JOIN long l ON c.country = l.country
GROUP BY c.country
"""


# Reference SQL (DuckDB) stating what the characteristic and international jobs return.

def _avg_rank_sql(col: str, part: str) -> str:
    return (f"CASE WHEN {col} IS NOT NULL THEN (rank() OVER (PARTITION BY {part} ORDER BY {col}) "
            f"+ count({col}) OVER (PARTITION BY {part} ORDER BY {col} RANGE BETWEEN UNBOUNDED PRECEDING "
            f"AND CURRENT ROW)) / 2.0 END")


RANK_NORMALIZE_SQL = (
    "WITH r AS (SELECT stockid, date, "
    + ", ".join(f"{_avg_rank_sql(c, 'date')} AS r_{c}" for c in CHARACTERISTICS)
    + " FROM stock_chars) SELECT stockid, date, "
    + ", ".join(
        f"coalesce(2 * (r_{c} - min(r_{c}) OVER (PARTITION BY date)) / NULLIF(max(r_{c}) OVER (PARTITION BY date) "
        f"- min(r_{c}) OVER (PARTITION BY date), 0) - 1, 0.0) AS {c}" for c in CHARACTERISTICS)
    + " FROM r"
)

CHARACTERISTIC_CORRELATIONS_SQL = f"""
WITH j AS (
  SELECT s.model, s.date, s.up_prob, c.* EXCLUDE (stockid, date)
  FROM ({SIGNAL_TABLE_LOAD_SQL}) s JOIN stock_chars c ON s.stock_id = c.stockid AND s.date = c.date
  WHERE s.market = 'us'),
l AS (UNPIVOT j ON {", ".join(CHARACTERISTICS)} INTO NAME characteristic VALUE v),
p AS (SELECT * FROM l WHERE v IS NOT NULL AND up_prob IS NOT NULL),
r AS (SELECT model, characteristic, date, {_avg_rank_sql("up_prob", "model, characteristic, date")} AS rx,
             {_avg_rank_sql("v", "model, characteristic, date")} AS ry FROM p),
d AS (SELECT model, characteristic, date,
             CASE WHEN stddev_samp(rx) > 0 AND stddev_samp(ry) > 0 THEN corr(rx, ry) END AS spearman
      FROM r GROUP BY model, characteristic, date)
SELECT model, characteristic, avg(spearman) AS spearman, count(spearman) AS n_dates FROM d GROUP BY model, characteristic
"""

SIGNIFICANCE_FLAGS_SQL = f"""
WITH c AS (SELECT *, spearman * sqrt(n_dates) AS t FROM ({CHARACTERISTIC_CORRELATIONS_SQL})),
s AS (SELECT *, CASE WHEN t > 2.33 THEN '***' WHEN t > 1.645 THEN '**' WHEN t > 1.28 THEN '*' ELSE '' END AS stars
      FROM c)
SELECT model, characteristic, t, stars, CASE WHEN spearman IS NOT NULL THEN printf('%.2f', spearman) || stars END AS label
FROM s
"""

TRANSFER_GAIN_SQL = f"""
WITH sr AS (
  SELECT country, weighting, model_kind,
         CASE WHEN stddev_samp(ret) <> 0 THEN avg(ret) * 12 / (stddev_samp(ret) * sqrt(12)) END AS sr
  FROM intl_hl_returns WHERE freq = 'month' AND ret IS NOT NULL GROUP BY country, weighting, model_kind),
w AS (
  SELECT country, weighting, max(CASE WHEN model_kind = 'retrained' THEN sr END) AS sr_retrained,
         max(CASE WHEN model_kind = 'transferred' THEN sr END) AS sr_transferred
  FROM sr GROUP BY country, weighting),
counts AS (
  SELECT country, CAST(trunc(avg(n)) AS DOUBLE) AS stock_count
  FROM (UNPIVOT (SELECT country, {", ".join(f"y{y}" for y in range(1993, 2001))} FROM country_counts)
        ON COLUMNS(* EXCLUDE (country)) INTO NAME year VALUE n)
  GROUP BY country),
rows AS (
  SELECT w.country, w.weighting, counts.stock_count, w.sr_retrained, w.sr_transferred,
         w.sr_transferred - w.sr_retrained AS gain
  FROM w LEFT JOIN counts ON w.country = counts.country AND w.country <> 'global')
SELECT * FROM rows
UNION ALL
SELECT 'average', weighting, avg(stock_count), avg(sr_retrained), avg(sr_transferred), avg(gain) FROM rows GROUP BY weighting
UNION ALL
SELECT 'average_ex_global', weighting, avg(stock_count), avg(sr_retrained), avg(sr_transferred), avg(gain)
FROM rows WHERE country <> 'global' GROUP BY weighting
"""

GAIN_VS_MARKET_SIZE_SQL = f"""
SELECT weighting, count(*) AS n, regr_slope(gain, stock_count) AS slope, regr_intercept(gain, stock_count) AS intercept
FROM ({TRANSFER_GAIN_SQL})
WHERE country NOT IN ('global', 'average', 'average_ex_global') AND gain IS NOT NULL AND stock_count IS NOT NULL
GROUP BY weighting
"""
