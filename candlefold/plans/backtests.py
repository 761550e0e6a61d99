"""Backtest jobs: bucket portfolios of stored signals against realised period returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from candlefold.config import PERIODS_PER_YEAR
from candlefold.functions.parse import percent_text
from candlefold.functions.stats import average_rank, guarded_corr
from candlefold.operators import portfolio as pf
from candlefold.plans import stages
from candlefold.plans.panel_jobs import (
    CN_CALENDAR_SQL,
    DELAYED_PERIOD_RETURNS_SQL,
    PERIOD_RETURN_TABLES_SQL,
    US_PANEL_SQL,
)
from candlefold.session import fresh_dir, work_root
from candlefold.sources.signals import SIGNAL_TABLE_LOAD_SQL
from candlefold.sources.tables import read_table

DEFAULT_MODEL = "cnn20d5p"


def backtest_rows(spark: SparkSession, data_dir: str, models=(DEFAULT_MODEL,), extra=(), delay: int = 0) -> DataFrame:
    """Signal rows with their period return and absolute cap; rows with a NULL input dropped.

    With ``delay``, the period return is that of a trade so many days after the signal (5 at most).
    """
    rows = stages.us_signal_returns(spark, data_dir, models=models, with_delays=delay > 0)
    if delay:
        rows = rows.withColumn("period_ret", F.col(f"ret_week_d{delay}"))
    rows = rows.where(F.col("up_prob").isNotNull() & F.col("period_ret").isNotNull()
                      & F.col("market_cap").isNotNull())
    return rows.select("model", "ws", "pw", "stock_id", "date", "up_prob", "period_ret",
                       F.abs("market_cap").alias("cap"), *extra)


def decile_returns(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL, cut: int = 10) -> DataFrame:
    """Per date, the ew and vw return of each signal bucket and of top minus bottom."""
    rows = backtest_rows(spark, data_dir, (model,))
    b = pf.assign_buckets(rows, (), "up_prob", cut)
    return pf.bucket_returns(b, (), "period_ret", cut).select("weighting", "date", "portfolio", "ret")


def store_backtest_table(df: DataFrame, path: str, cut: int, delay: int) -> DataFrame:
    """Write bucket returns or a summary partitioned by weighting, cut and delay; read that run's part back."""
    (df.withColumn("cut", F.lit(cut)).withColumn("delay", F.lit(delay))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("weighting", "cut", "delay").parquet(path))
    stored = df.sparkSession.read.parquet(path)
    return stored.where((F.col("cut") == cut) & (F.col("delay") == delay)).select(*df.columns)


def decile_portfolio_backtest(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL,
                              cut: int = 10, delay: int = 0) -> DataFrame:
    """Annualised return, volatility and Sharpe per bucket and long-short, with turnover.

    The bucketed rows feed both the per-date returns and the turnover, so with
    a work folder they are checkpointed once (a reliable checkpoint in the
    shared folder) instead of recomputing the join and the cross-sectional
    ranks for each output; the summary is computed from the stored returns.
    """
    rows = backtest_rows(spark, data_dir, (model,), delay=delay)
    cols = ["weighting", "portfolio", "ret", "std", "sr", "turnover"]
    if work_root(spark) is None:
        return pf.backtest(rows, (), "period_ret", cut, "week")[1].select(*cols)
    b = pf.assign_buckets(rows, (), "up_prob", cut).checkpoint(eager=True)
    out = fresh_dir(spark, "backtest")
    rets = pf.bucket_returns(b, (), "period_ret", cut).select("weighting", "date", "portfolio", "ret")
    stored = store_backtest_table(rets, f"{out}/returns", cut, delay)
    to = pf.turnover(b, (), "period_ret", cut, freq="week")
    summary = pf.performance_summary(stored, (), "week", cut, to).select(*cols)
    return store_backtest_table(summary, f"{out}/summary", cut, delay)


def rebalancing_trades(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL, cut: int = 10) -> DataFrame:
    """Old weight after drift, new weight and trade of every stock held long or short, per date and weighting."""
    bucketed = pf.assign_buckets(backtest_rows(spark, data_dir, (model,)), (), "up_prob", cut)
    return pf.trades(bucketed, (), "period_ret", cut).select(
        "weighting", "date", "stock_id", "prev_weight", "weight", "trade")


def daily_strategy_value(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL, cut: int = 10) -> DataFrame:
    """Value and drawdown of the weekly long-short strategy on every trading day, per weighting."""
    bucketed = pf.assign_buckets(backtest_rows(spark, data_dir, (model,)), (), "up_prob", cut)
    if work_root(spark) is not None:
        bucketed = bucketed.checkpoint()
    ends = stages.us_calendar(spark, data_dir).where("freq = 'week'").select("date").distinct()
    return pf.daily_value(bucketed, stages.us_wide_panel(spark, data_dir), ends, cut)


def transaction_cost_returns(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL,
                             cut: int = 10) -> DataFrame:
    """Bucket returns after charging fee = bid_ask / 2 (latest month end on or before the date)."""
    rows = backtest_rows(spark, data_dir, (model,))
    chars = read_table(spark, data_dir, "stock_chars").select(
        F.col("stockid").alias("stock_id"), "date", (F.col("bid_ask") / 2).alias("fee")).distinct()
    with_fee = asof_attach(rows, chars, "fee")
    b = pf.assign_buckets(with_fee.withColumn("fee", F.coalesce("fee", F.lit(0.0))), (), "up_prob", cut)
    return pf.bucket_returns(b, (), "period_ret", cut, fee="fee").select("weighting", "date", "portfolio", "ret")


def asof_attach(rows: DataFrame, facts: DataFrame, value: str) -> DataFrame:
    """Attach to each row the value of the latest fact row of its stock dated on or before it.

    An as-of join without a range join: both sides are unioned, ordered by
    (date, facts first) per stock, and a running last-non-null carries the
    latest fact forward.  The fact is carried as a struct so a NULL value on
    the latest fact row stays NULL instead of falling back to an older one.
    """
    cols = rows.columns
    left = rows.withColumn("_fact", F.lit(None).cast(f"struct<v:double>")).withColumn("_is_fact", F.lit(1))
    right_cols = {c: F.lit(None).cast(t) for c, t in rows.dtypes if c not in ("stock_id", "date")}
    right = (facts.select("stock_id", "date", F.struct(F.col(value).cast("double").alias("v")).alias("_fact"))
             .withColumns(right_cols).withColumn("_is_fact", F.lit(0)))
    both = left.unionByName(right)
    w = (Window.partitionBy("stock_id").orderBy("date", "_is_fact")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = both.withColumn("_last", F.last("_fact", ignorenulls=True).over(w))
    return carried.where(F.col("_is_fact") == 1).select(*cols, F.col("_last.v").alias(value))


def cumulative_portfolio_returns(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Running cumulative log and simple return of every bucket portfolio."""
    rets = decile_returns(spark, data_dir, model)
    return pf.cumulative_returns(rets, ["weighting", "portfolio"]).select(
        "weighting", "portfolio", "date", "cum_log_ret", "cum_ret")


def index_period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily percent-text index returns compounded between China period ends."""
    idx = read_table(spark, data_dir, "index_daily").distinct()
    daily = idx.select("index_code", "date", F.coalesce(percent_text("ret"), F.lit(0.0)).alias("r"))
    w = Window.partitionBy("index_code").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = daily.withColumn("cum", F.sum(F.log1p("r")).over(w))
    cal = F.broadcast(stages.cn_calendar(spark, data_dir))
    ends = cum.join(cal, "date", "inner")
    wf = Window.partitionBy("index_code", "freq").orderBy("date")
    out = ends.withColumn("period_ret", F.expm1(F.lead("cum").over(wf) - F.col("cum")))
    out = out.withColumn("next_period_ret", F.lead("period_ret").over(wf))
    return out.select("index_code", "freq", "date", "period_ret", "next_period_ret")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark return per market, frequency and period end (US equal-weighted; China all-share index)."""
    us = read_table(spark, data_dir, "us_index_periods").select(
        F.lit("us").alias("market"), "freq", "date", F.col("ewretx").alias("ret"))
    cn = index_period_returns(spark, data_dir).where(F.col("index_code") == "CSXALL").select(
        F.lit("cn").alias("market"), "freq", "date", F.col("period_ret").alias("ret"))
    return us.unionByName(cn)


def benchmark_curve_inputs(rets: DataFrame, bench: DataFrame) -> DataFrame:
    """Portfolio and benchmark returns on the dates both have (benchmark passed in as data)."""
    b = bench.where(F.col("ret").isNotNull()).select("date", F.col("ret").alias("bench"))
    joined = rets.join(F.broadcast(b), "date", "inner")
    series = joined.select("weighting", F.col("portfolio").alias("series"), "date", "ret")
    bser = joined.select("weighting", F.lit("benchmark").alias("series"), "date",
                         F.col("bench").alias("ret")).distinct()
    return series.unionByName(bser)


def benchmark_curves(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Cumulative log curves of the bucket portfolios beside the US weekly benchmark."""
    rets = decile_returns(spark, data_dir, model)
    bench = read_benchmark(spark, data_dir).where((F.col("market") == "us") & (F.col("freq") == "week"))
    both = benchmark_curve_inputs(rets, bench)
    return pf.cumulative_returns(both, ["weighting", "series"]).select(
        "weighting", "series", "date", "ret", "cum_log_ret")


def vol_adjusted_curves(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Curves of portfolios scaled to the benchmark's volatility over the common dates."""
    rets = decile_returns(spark, data_dir, model)
    bench = read_benchmark(spark, data_dir).where((F.col("market") == "us") & (F.col("freq") == "week"))
    both = benchmark_curve_inputs(rets, bench)
    sd = both.groupBy("weighting", "series").agg(F.stddev_samp("ret").alias("sd"))
    bsd = sd.where(F.col("series") == "benchmark").select("weighting", F.col("sd").alias("bsd"))
    scale = sd.join(bsd, "weighting").select(
        "weighting", "series",
        F.when(F.col("series") == "benchmark", F.lit(1.0))
        .otherwise(F.try_divide(F.col("bsd"), F.when(F.col("sd") != 0, F.col("sd")))).alias("k"))
    scaled = both.join(scale, ["weighting", "series"]).withColumn("scaled_ret", F.col("ret") * F.col("k"))
    return pf.cumulative_returns(scaled, ["weighting", "series"], "scaled_ret").select(
        "weighting", "series", "date", "scaled_ret", "cum_log_ret")


def extreme_bucket_ic(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL, cut: int = 10) -> DataFrame:
    """Mean per-date rank and linear correlation of signal with weighted contribution, top and bottom buckets."""
    rows = backtest_rows(spark, data_dir, (model,))
    b = pf.assign_buckets(rows, (), "up_prob", cut).where(~F.col("skipped") & F.col("bucket").isin(0, cut - 1))
    wb = Window.partitionBy("date", "bucket")
    w = b.withColumns({
        "ew": F.col("period_ret") / F.count(F.lit(1)).over(wb),
        "vw": F.col("cap") / F.sum("cap").over(wb) * F.col("period_ret"),
    })
    long = w.unpivot(["date", "stock_id", "up_prob"], ["ew", "vw"], "weighting", "contrib")
    return mean_daily_ic(long, ["weighting"], "up_prob", "contrib").select("weighting", "spearman", "pearson")


def mean_daily_ic(rows: DataFrame, group_cols, x: str, y: str) -> DataFrame:
    """Per group: mean over dates of the per-date Spearman and Pearson correlation of x and y.

    Rows with a NULL on either side are dropped before ranking.  A date with
    fewer than two rows or a constant side contributes NULL, which the mean
    skips; n_dates counts dates with a non-null Spearman value.
    """
    g = list(group_cols)
    pairs = rows.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    ranked = pairs.withColumn("_rx", average_rank(x, [*g, "date"])).withColumn("_ry", average_rank(y, [*g, "date"]))
    daily = ranked.groupBy(*g, "date").agg(
        guarded_corr("_rx", "_ry").alias("spearman"), guarded_corr(x, y).alias("pearson"))
    return daily.groupBy(*g).agg(
        F.avg("spearman").alias("spearman"), F.avg("pearson").alias("pearson"),
        F.count("spearman").alias("n_dates"))


def accuracy_by_decile(spark: SparkSession, data_dir: str, cut: int = 10) -> DataFrame:
    """Per model and bucket: hit rate of up_prob > 0.5 against period_ret > 0, mean and spread of the return."""
    rows = backtest_rows(spark, data_dir, None)
    b = pf.assign_buckets(rows, ["model"], "up_prob", cut).where(~F.col("skipped"))
    label = (F.col("period_ret") > 0).cast("int")
    pred = (F.col("up_prob") > 0.5).cast("int")
    return b.groupBy("model", "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.avg((label == pred).cast("double")).alias("hit_rate"),
        F.avg("period_ret").alias("mean_ret"), F.stddev_samp("period_ret").alias("std_ret"))


def horizon_backtest(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL, cut: int = 10) -> DataFrame:
    """The backtest summary repeated on delayed and day-range holding returns."""
    rows = stages.us_signal_returns(spark, data_dir, models=(model,), with_delays=True)
    rows = rows.where(F.col("up_prob").isNotNull() & F.col("period_ret").isNotNull()
                      & F.col("market_cap").isNotNull())
    hcols = {"delay_0": F.col("period_ret")}
    for d in range(1, stages.MAX_DELAY + 1):
        hcols[f"delay_{d}"] = F.col(f"ret_week_d{d}")
    for c in ("ret_5d", "ret_6_20d", "ret_6_60d"):
        hcols[c] = F.col(c)
    base = rows.select("stock_id", "date", "up_prob", F.abs("market_cap").alias("cap"),
                       *[v.alias(k) for k, v in hcols.items()])
    long = base.unpivot(["stock_id", "date", "up_prob", "cap"], list(hcols), "horizon", "hret")
    long = long.where(F.col("hret").isNotNull())
    _, summary = pf.backtest(long, ["horizon"], "hret", cut, "week")
    return summary.select("horizon", "weighting", "portfolio", "ret", "std", "sr", "turnover")


def large_cap_backtest(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL, k: int = 500,
                       cut: int = 10) -> DataFrame:
    """The backtest on the K largest stocks of each date (ties by stock_id)."""
    rows = backtest_rows(spark, data_dir, (model,))
    w = Window.partitionBy("date").orderBy(F.col("cap").desc(), F.col("stock_id"))
    top = rows.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= k).drop("_rk")
    _, summary = pf.backtest(top, (), "period_ret", cut, "week")
    return summary.select("weighting", "portfolio", "ret", "std", "sr", "turnover")


def delayed_decile_backtest(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Backtest summary for trading that starts 0 to 5 days late, on the same stocks for every delay.

    Only rows with all six returns count, so that delays differ by their returns alone.  Bucket returns
    and the summary are stored by delay; storing a delay again replaces that delay only.
    """
    freq, delays = "week", range(stages.MAX_DELAY + 1)
    late = {d: F.col(f"ret_{freq}_d{d}" if d else "period_ret") for d in delays}
    rows = stages.us_signal_returns(spark, data_dir, models=(model,), freq=freq, with_delays=True)
    rows = rows.select("stock_id", "date", "up_prob", F.abs("market_cap").alias("cap"),
                       *[c.alias(f"d{d}") for d, c in late.items()]).dropna()
    each = F.explode(F.array(*[F.struct(F.lit(d).alias("delay"), F.col(f"d{d}").alias("ret")) for d in delays]))
    long = rows.withColumn("late", each).select("stock_id", "date", "up_prob", "cap", "late.delay",
                                                F.col("late.ret").alias("period_ret"))
    returns, summary = pf.backtest(long, ["delay"], "period_ret", 10, freq)
    summary = summary.select("delay", "weighting", "portfolio", "ret", "std", "sr", "turnover")
    if work_root(spark) is None:
        return summary
    out = fresh_dir(spark, "delayed_backtest")
    store_by_delay(returns, f"{out}/returns")
    return store_by_delay(summary, f"{out}/summary").select(*summary.columns)


def store_by_delay(df: DataFrame, path: str) -> DataFrame:
    """Write the delays that ``df`` holds, keep all others under ``path``, and read the whole table."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delay").parquet(path)
    return df.sparkSession.read.parquet(path)


def cn_decile_backtest(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Weekly decile backtest of the China signal, with the China index as portfolio ``benchmark``."""
    signal = stages.signals(spark, data_dir).where((F.col("market") == "cn") & (F.col("model") == model))
    panel = stages.cn_wide_panel(spark, data_dir).where(F.col("is_week") & F.col("ret_week").isNotNull())
    realised = panel.select("stock_id", "date", F.abs("market_cap").alias("cap"), F.col("ret_week").alias("period_ret"))
    rows = signal.select("stock_id", "date", "up_prob").join(realised, ["stock_id", "date"]).dropna()
    returns, summary = pf.backtest(rows, (), "period_ret", 10, "week")
    returns = returns.select("weighting", "date", "portfolio", "ret")
    if work_root(spark) is not None:
        path = fresh_dir(spark, "cn_backtest")
        returns.write.partitionBy("weighting").parquet(f"{path}/returns")
        returns = spark.read.parquet(f"{path}/returns")
    dates = returns.groupBy("weighting").agg(F.countDistinct("date").alias("n_dates"))
    index = read_benchmark(spark, data_dir).where("market = 'cn' and freq = 'week' and ret is not null")
    held = returns.select("weighting", "date").distinct().join(index.select("date", "ret"), "date")
    held = held.withColumn("portfolio", F.lit("H-L"))  # a name that the summary leaves as it is
    bench = pf.performance_summary(held, (), "week", 10).join(
        held.groupBy("weighting").agg(F.count("*").alias("n_dates")), "weighting")
    columns = ["weighting", "portfolio", "ret", "std", "sr", "turnover", "n_dates"]
    bench = bench.withColumn("portfolio", F.lit("benchmark")).withColumn("turnover", F.lit(None).cast("double"))
    result = summary.join(dates, "weighting").select(*columns).unionByName(bench.select(*columns))
    if work_root(spark) is None:
        return result
    result.write.parquet(f"{path}/summary")
    return spark.read.parquet(f"{path}/summary")


def sharpe_grid(spark: SparkSession, data_dir: str, cut: int = 10) -> DataFrame:
    """Long-short Sharpe ratio of all nine stored models and both weightings, in one job."""
    rows = backtest_rows(spark, data_dir, None)
    b = pf.assign_buckets(rows, ["model", "ws", "pw"], "up_prob", cut)
    rets = pf.bucket_returns(b, ["model", "ws", "pw"], "period_ret", cut).where(F.col("portfolio") == "H-L")
    s = pf.performance_summary(rets, ["model", "ws", "pw"], "week", cut)
    return s.select("model", "ws", "pw", "weighting", F.col("sr").alias("hl_sr"))


def rank_against_strategies(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Percentile of the signal's ew long-short Sharpe among stored strategy returns."""
    k = PERIODS_PER_YEAR["week"]
    strat = read_table(spark, data_dir, "strategy_returns").distinct().where(F.col("ret").isNotNull())
    srs = strat.groupBy("strategy_id").agg(F.avg("ret").alias("m"), F.stddev_samp("ret").alias("s"),
                                          F.count(F.lit(1)).alias("n"))
    srs = srs.select(F.when((F.col("n") >= 2) & (F.col("s") != 0),
                            F.col("m") * k / (F.col("s") * F.sqrt(F.lit(float(k))))).alias("sr"))
    rows = backtest_rows(spark, data_dir, (model,))
    b = pf.assign_buckets(rows, (), "up_prob", 10)
    rets = pf.bucket_returns(b, (), "period_ret", 10).where(
        (F.col("portfolio") == "H-L") & (F.col("weighting") == "ew"))
    cand = pf.performance_summary(rets, (), "week", 10).select("sr").first()
    signal_sr = None if cand is None else cand["sr"]
    sr_lit = F.lit(signal_sr).cast("double")
    agg = srs.where(F.col("sr").isNotNull()).agg(
        F.count(F.lit(1)).alias("n_strategies"),
        F.count_if(F.col("sr") < sr_lit).alias("n_below"),
        F.count_if(F.col("sr") == sr_lit).alias("n_equal"))
    return agg.select(sr_lit.alias("signal_sr"), "n_strategies", "n_below", "n_equal",
                      F.try_divide(F.col("n_below") + F.col("n_equal") / 2.0,
                                   F.col("n_strategies").cast("double")).alias("percentile"))


# Reference SQL (DuckDB) stating what the weekly decile backtests of cnn20d5p return.

def _avg_rank_sql_text(col: str) -> str:
    return (f"(rank() OVER (PARTITION BY weighting, date ORDER BY {col}) + count({col}) OVER (PARTITION BY "
            f"weighting, date ORDER BY {col} RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 2.0")


_US_ROWS_SQL = f"""
SELECT s.stock_id, s.date, s.up_prob, p.ret_week AS period_ret, abs(p.market_cap) AS cap
FROM ({SIGNAL_TABLE_LOAD_SQL}) s JOIN ({US_PANEL_SQL}) p ON s.stock_id = p.stock_id AND s.date = p.date
WHERE s.market = 'us' AND s.model = '{DEFAULT_MODEL}'
  AND s.up_prob IS NOT NULL AND p.ret_week IS NOT NULL AND p.market_cap IS NOT NULL
"""


def _bucketed_sql(rows: str) -> str:
    """Bucket (0..9) and skipped flag of every row of ``rows`` (stock_id, date, up_prob, period_ret, cap, ...)."""
    return f"""
WITH rows AS ({rows}),
d AS (
  SELECT date, count(*) AS n, quantile_cont(up_prob, 0.1) = quantile_cont(up_prob, 0.9) AS skipped
  FROM rows GROUP BY date)
SELECT r.*, d.skipped,
       CASE WHEN d.n <= 1 THEN 0 ELSE CAST(greatest(0, floor(
         ((rank() OVER (PARTITION BY r.date ORDER BY r.up_prob) - 1) * 10 - 1) / (d.n - 1))) AS INT) END AS bucket
FROM rows r JOIN d ON r.date = d.date
"""


def _decile_returns_sql(bucketed: str, charged: bool = False) -> str:
    """ew and vw return per date and portfolio '0'..'9' and 'H-L'; with ``charged`` the fee column is charged."""
    r = ("period_ret + CASE bucket WHEN 9 THEN -2 * fee WHEN 0 THEN 2 * fee ELSE 0 END" if charged
         else "period_ret")
    return f"""
WITH b AS ({bucketed}),
agg AS (
  SELECT date, bucket, avg({r}) AS ew,
         CASE WHEN sum(cap) <> 0 THEN sum(cap * ({r})) / sum(cap) END AS vw
  FROM b WHERE NOT skipped GROUP BY date, bucket),
grid AS (SELECT date, range AS bucket FROM (SELECT DISTINCT date FROM b) CROSS JOIN range(10)),
long AS (
  SELECT 'ew' AS weighting, g.date, g.bucket, coalesce(a.ew, 0.0) AS ret
  FROM grid g LEFT JOIN agg a ON g.date = a.date AND g.bucket = a.bucket
  UNION ALL
  SELECT 'vw', g.date, g.bucket, coalesce(a.vw, 0.0)
  FROM grid g LEFT JOIN agg a ON g.date = a.date AND g.bucket = a.bucket)
SELECT weighting, date, CAST(bucket AS VARCHAR) AS portfolio, ret FROM long
UNION ALL
SELECT weighting, date, 'H-L',
       sum(CASE WHEN bucket = 9 THEN ret ELSE 0 END) - sum(CASE WHEN bucket = 0 THEN ret ELSE 0 END)
FROM long GROUP BY weighting, date
"""


def _backtest_summary_sql(bucketed: str) -> str:
    """Annualised ret, std and sr per weighting and named portfolio, with the monthly turnover."""
    return f"""
WITH b AS ({bucketed}),
rets AS ({_decile_returns_sql(bucketed)}),
summary AS (
  SELECT weighting,
         CASE portfolio WHEN '0' THEN 'Low' WHEN '9' THEN 'High' WHEN 'H-L' THEN 'H-L'
              ELSE CAST(CAST(portfolio AS INT) + 1 AS VARCHAR) END AS portfolio,
         avg(ret) * 52 AS ret, stddev_samp(ret) * sqrt(52) AS std
  FROM rets GROUP BY weighting, portfolio),
held AS (
  SELECT date, stock_id, period_ret AS r,
         CASE WHEN bucket = 9 THEN 1.0 ELSE -1.0 END / count(*) OVER (PARTITION BY date, bucket) AS ew,
         CASE WHEN bucket = 9 THEN 1.0 ELSE -1.0 END * cap / sum(cap) OVER (PARTITION BY date, bucket) AS vw
  FROM b WHERE NOT skipped AND bucket IN (0, 9)),
h AS (UNPIVOT held ON ew, vw INTO NAME weighting VALUE w),
nxt AS (SELECT date, lead(date) OVER (ORDER BY date) AS next_date FROM (SELECT DISTINCT date FROM b WHERE NOT skipped)),
wr AS (SELECT weighting, date, sum(w * r) AS wr FROM h GROUP BY weighting, date),
prev AS (
  SELECT h.weighting, n.next_date AS date, h.stock_id, h.w * (1 + h.r) / (1 + wr.wr) AS w_prev
  FROM h JOIN wr ON h.weighting = wr.weighting AND h.date = wr.date JOIN nxt n ON h.date = n.date
  WHERE n.next_date IS NOT NULL),
cur AS (SELECT weighting, date, stock_id, w FROM h WHERE date IN (SELECT next_date FROM nxt)),
t AS (
  SELECT weighting, 0.5 * sum(abs(coalesce(w, 0) - coalesce(w_prev, 0))) AS t
  FROM cur FULL OUTER JOIN prev USING (weighting, date, stock_id) GROUP BY weighting, date),
turn AS (
  SELECT w.weighting, 4 * coalesce((SELECT sum(t) FROM t WHERE t.weighting = w.weighting), 0)
         / ((SELECT count(DISTINCT date) FROM b) - 1) AS turnover
  FROM (VALUES ('ew'), ('vw')) w(weighting))
SELECT s.weighting, s.portfolio, s.ret, s.std, CASE WHEN s.std <> 0 THEN s.ret / s.std END AS sr, turn.turnover
FROM summary s JOIN turn ON s.weighting = turn.weighting
"""


_BUCKETED_SQL = _bucketed_sql(_US_ROWS_SQL)

DECILE_RETURNS_SQL = _decile_returns_sql(_BUCKETED_SQL)

DECILE_PORTFOLIO_BACKTEST_SQL = _backtest_summary_sql(_BUCKETED_SQL)

DAILY_STRATEGY_VALUE_SQL = f"""
WITH b AS ({_BUCKETED_SQL}),
panel AS (SELECT stock_id, date, ret FROM ({US_PANEL_SQL})),
ends AS (SELECT date AS start, lead(date) OVER (ORDER BY date) AS until
         FROM (SELECT DISTINCT date FROM us_index_periods WHERE freq = 'week')),
days AS (SELECT e.start, d.date FROM ends e JOIN (SELECT DISTINCT date FROM panel) d ON d.date > e.start AND d.date <= e.until
         WHERE e.start BETWEEN (SELECT min(date) FROM b) AND (SELECT max(date) FROM b)),
held AS (SELECT date AS start, stock_id, bucket, 1.0 / count(*) OVER w AS ew, cap / sum(cap) OVER w AS vw
         FROM b WHERE NOT skipped AND bucket IN (0, 9) WINDOW w AS (PARTITION BY date, bucket)),
worth AS (
  SELECT h.start, d.date, h.stock_id, h.bucket, h.ew, h.vw, coalesce(product(1 + p.ret), 1) AS g
  FROM held h JOIN days d ON h.start = d.start
  LEFT JOIN panel p ON p.stock_id = h.stock_id AND p.date > d.start AND p.date <= d.date
  GROUP BY ALL),
sides AS (
  SELECT weighting, date, sum(w * g) FILTER (bucket = 9) AS l, sum(w * g) FILTER (bucket = 0) AS s
  FROM (UNPIVOT worth ON ew, vw INTO NAME weighting VALUE w) GROUP BY weighting, date),
curve AS (
  SELECT k.weighting, d.start, d.date, coalesce(l, 1) AS long_value, coalesce(s, 1) AS short_value,
         1 + coalesce(l, 1) - coalesce(s, 1) AS factor
  FROM days d CROSS JOIN (VALUES ('ew'), ('vw')) k(weighting)
  LEFT JOIN sides ON sides.weighting = k.weighting AND sides.date = d.date),
closed AS (SELECT *, lead(start) OVER (PARTITION BY weighting ORDER BY date) <> start AS closes FROM curve),
v AS (
  SELECT *, factor * coalesce(product(CASE WHEN closes THEN factor ELSE 1 END) OVER (
    PARTITION BY weighting ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS value FROM closed)
SELECT weighting, date, long_value, short_value, value,
       value / greatest(1, max(value) OVER (PARTITION BY weighting ORDER BY date)) - 1 AS drawdown
FROM v
"""


def large_cap_backtest_sql(k: int = 500) -> str:
    """Reference SQL of large_cap_backtest keeping the k largest caps per date."""
    return _backtest_summary_sql(_bucketed_sql(f"""
SELECT * EXCLUDE (k) FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY cap DESC, stock_id) AS k FROM ({_US_ROWS_SQL}))
WHERE k <= {int(k)}
"""))


LARGE_CAP_BACKTEST_SQL = large_cap_backtest_sql(500)

TRANSACTION_COST_RETURNS_SQL = _decile_returns_sql(_bucketed_sql(f"""
SELECT r.*, coalesce(c.bid_ask / 2, 0.0) AS fee
FROM ({_US_ROWS_SQL}) r ASOF LEFT JOIN (SELECT DISTINCT stockid, date, bid_ask FROM stock_chars) c
  ON r.stock_id = c.stockid AND r.date >= c.date
"""), charged=True)

EXTREME_BUCKET_IC_SQL = f"""
WITH b AS (SELECT * FROM ({_BUCKETED_SQL}) WHERE NOT skipped AND bucket IN (0, 9)),
w AS (
  SELECT date, up_prob, 'ew' AS weighting, period_ret / count(*) OVER (PARTITION BY date, bucket) AS c FROM b
  UNION ALL
  SELECT date, up_prob, 'vw', cap * period_ret / sum(cap) OVER (PARTITION BY date, bucket) FROM b),
r AS (SELECT *, {_avg_rank_sql_text("up_prob")} AS rx, {_avg_rank_sql_text("c")} AS ry FROM w),
d AS (SELECT weighting, date,
             CASE WHEN stddev_samp(rx) > 0 AND stddev_samp(ry) > 0 THEN corr(rx, ry) END AS spearman,
             CASE WHEN stddev_samp(up_prob) > 0 AND stddev_samp(c) > 0 THEN corr(up_prob, c) END AS pearson
      FROM r GROUP BY weighting, date)
SELECT weighting, avg(spearman) AS spearman, avg(pearson) AS pearson FROM d GROUP BY weighting
"""

INDEX_PERIOD_RETURNS_SQL = f"""
WITH d AS (
  SELECT index_code, date,
         coalesce(TRY_CAST(regexp_replace(regexp_replace(ret, '\\s', '', 'g'), '%$', '') AS DOUBLE) / 100, 0) AS r
  FROM (SELECT DISTINCT * FROM index_daily)),
c AS (SELECT *, sum(ln(1 + r)) OVER (PARTITION BY index_code ORDER BY date ROWS UNBOUNDED PRECEDING) AS cum FROM d),
e AS (
  SELECT c.index_code, cal.freq, c.date,
         exp(lead(c.cum) OVER (PARTITION BY c.index_code, cal.freq ORDER BY c.date) - c.cum) - 1 AS period_ret
  FROM c JOIN ({CN_CALENDAR_SQL}) cal ON c.date = cal.date)
SELECT index_code, freq, date, period_ret,
       lead(period_ret) OVER (PARTITION BY index_code, freq ORDER BY date) AS next_period_ret
FROM e
"""

READ_BENCHMARK_SQL = f"""
SELECT 'us' AS market, freq, date, ewretx AS ret FROM (SELECT DISTINCT * FROM us_index_periods)
UNION ALL
SELECT 'cn', freq, date, period_ret FROM ({INDEX_PERIOD_RETURNS_SQL}) WHERE index_code = 'CSXALL'
"""

CUMULATIVE_PORTFOLIO_RETURNS_SQL = f"""
SELECT weighting, portfolio, date,
       CASE WHEN sum(CASE WHEN ret <= -1 THEN 1 ELSE 0 END) OVER w = 0
            THEN sum(CASE WHEN ret > -1 THEN ln(1 + ret) END) OVER w END AS cum_log_ret,
       exp(sum(ln(abs(1 + ret))) OVER w)
         * CASE WHEN sum(CASE WHEN 1 + ret < 0 THEN 1 ELSE 0 END) OVER w % 2 = 1 THEN -1 ELSE 1 END
         * CASE WHEN sum(CASE WHEN 1 + ret = 0 THEN 1 ELSE 0 END) OVER w > 0 THEN 0 ELSE 1 END - 1 AS cum_ret
FROM ({DECILE_RETURNS_SQL})
WINDOW w AS (PARTITION BY weighting, portfolio ORDER BY date ROWS UNBOUNDED PRECEDING)
"""

_BUCKETED_ALL_SQL = f"""
WITH rows AS (
  SELECT s.model, s.ws, s.pw, s.stock_id, s.date, s.up_prob, p.ret_week AS period_ret, abs(p.market_cap) AS cap
  FROM ({SIGNAL_TABLE_LOAD_SQL}) s JOIN ({US_PANEL_SQL}) p ON s.stock_id = p.stock_id AND s.date = p.date
  WHERE s.market = 'us' AND s.up_prob IS NOT NULL AND p.ret_week IS NOT NULL AND p.market_cap IS NOT NULL),
d AS (
  SELECT model, date, count(*) AS n, quantile_cont(up_prob, 0.1) = quantile_cont(up_prob, 0.9) AS skipped
  FROM rows GROUP BY model, date)
SELECT r.*, d.skipped,
       CASE WHEN d.n <= 1 THEN 0 ELSE CAST(greatest(0, floor(
         ((rank() OVER (PARTITION BY r.model, r.date ORDER BY r.up_prob) - 1) * 10 - 1) / (d.n - 1))) AS INT) END
         AS bucket
FROM rows r JOIN d ON r.model = d.model AND r.date = d.date
"""

ACCURACY_BY_DECILE_SQL = f"""
SELECT model, bucket, count(*) AS n,
       avg(CASE WHEN (period_ret > 0) = (up_prob > 0.5) THEN 1.0 ELSE 0.0 END) AS hit_rate,
       avg(period_ret) AS mean_ret, stddev_samp(period_ret) AS std_ret
FROM ({_BUCKETED_ALL_SQL}) WHERE NOT skipped GROUP BY model, bucket
"""

SHARPE_GRID_SQL = f"""
WITH b AS ({_BUCKETED_ALL_SQL}),
agg AS (
  SELECT model, date, bucket, avg(period_ret) AS ew,
         CASE WHEN sum(cap) <> 0 THEN sum(cap * period_ret) / sum(cap) END AS vw
  FROM b WHERE NOT skipped AND bucket IN (0, 9) GROUP BY model, date, bucket),
dates AS (SELECT DISTINCT model, ws, pw, date FROM b),
hl AS (
  SELECT d.model, d.ws, d.pw, d.date,
         coalesce(max(CASE WHEN a.bucket = 9 THEN a.ew END), 0) - coalesce(max(CASE WHEN a.bucket = 0 THEN a.ew END), 0)
           AS ew,
         coalesce(max(CASE WHEN a.bucket = 9 THEN a.vw END), 0) - coalesce(max(CASE WHEN a.bucket = 0 THEN a.vw END), 0)
           AS vw
  FROM dates d LEFT JOIN agg a ON d.model = a.model AND d.date = a.date GROUP BY d.model, d.ws, d.pw, d.date),
long AS (UNPIVOT hl ON ew, vw INTO NAME weighting VALUE ret)
SELECT model, CAST(ws AS INT) AS ws, CAST(pw AS INT) AS pw, weighting,
       CASE WHEN stddev_samp(ret) <> 0 THEN avg(ret) * 52 / (stddev_samp(ret) * sqrt(52)) END AS hl_sr
FROM long GROUP BY model, ws, pw, weighting
"""

RANK_AGAINST_STRATEGIES_SQL = f"""
WITH s AS (
  SELECT strategy_id,
         CASE WHEN count(*) >= 2 AND stddev_samp(ret) <> 0 THEN avg(ret) * 52 / (stddev_samp(ret) * sqrt(52)) END
           AS sr
  FROM (SELECT DISTINCT * FROM strategy_returns) WHERE ret IS NOT NULL GROUP BY strategy_id),
c AS (SELECT sr AS signal_sr FROM ({DECILE_PORTFOLIO_BACKTEST_SQL}) WHERE weighting = 'ew' AND portfolio = 'H-L')
SELECT c.signal_sr, count(s.sr) AS n_strategies, count(*) FILTER (WHERE s.sr < c.signal_sr) AS n_below,
       count(*) FILTER (WHERE s.sr = c.signal_sr) AS n_equal,
       (count(*) FILTER (WHERE s.sr < c.signal_sr) + count(*) FILTER (WHERE s.sr = c.signal_sr) / 2.0)
         / count(s.sr) AS percentile
FROM c, s GROUP BY c.signal_sr
"""

BENCHMARK_CURVES_SQL = f"""
WITH r AS ({DECILE_RETURNS_SQL}),
b AS (SELECT date, ret AS bench FROM ({READ_BENCHMARK_SQL}) WHERE market = 'us' AND freq = 'week' AND ret IS NOT NULL),
j AS (SELECT r.weighting, r.portfolio AS series, r.date, r.ret, b.bench FROM r JOIN b ON r.date = b.date),
s AS (SELECT weighting, series, date, ret FROM j UNION ALL SELECT DISTINCT weighting, 'benchmark', date, bench FROM j)
SELECT weighting, series, date, ret,
       CASE WHEN sum(CASE WHEN ret <= -1 THEN 1 ELSE 0 END) OVER w = 0
            THEN sum(CASE WHEN ret > -1 THEN ln(1 + ret) END) OVER w END AS cum_log_ret
FROM s WINDOW w AS (PARTITION BY weighting, series ORDER BY date ROWS UNBOUNDED PRECEDING)
"""

VOL_ADJUSTED_CURVES_SQL = f"""
WITH c AS ({BENCHMARK_CURVES_SQL}),
sd AS (SELECT weighting, series, stddev_samp(ret) AS sd FROM c GROUP BY weighting, series),
bsd AS (SELECT weighting, sd AS bsd FROM sd WHERE series = 'benchmark'),
s AS (
  SELECT c.weighting, c.series, c.date,
         CASE WHEN c.series = 'benchmark' THEN c.ret WHEN sd.sd <> 0 THEN c.ret * bsd.bsd / sd.sd END AS scaled_ret
  FROM c JOIN sd ON c.weighting = sd.weighting AND c.series = sd.series JOIN bsd ON c.weighting = bsd.weighting)
SELECT weighting, series, date, scaled_ret,
       CASE WHEN sum(CASE WHEN scaled_ret <= -1 THEN 1 ELSE 0 END) OVER w = 0
            THEN sum(CASE WHEN scaled_ret > -1 THEN ln(1 + scaled_ret) END) OVER w END AS cum_log_ret
FROM s WINDOW w AS (PARTITION BY weighting, series ORDER BY date ROWS UNBOUNDED PRECEDING)
"""

_HORIZON_BASE_SQL = f"""
SELECT s.stock_id, s.date, s.up_prob, abs(p.market_cap) AS cap, p.ret_5d, p.ret_6_20d, p.ret_6_60d
FROM ({SIGNAL_TABLE_LOAD_SQL}) s
JOIN (SELECT * FROM ({PERIOD_RETURN_TABLES_SQL}) WHERE market = 'us' AND freq = 'week') p
  ON s.stock_id = p.stock_id AND s.date = p.date
WHERE s.market = 'us' AND s.model = '{DEFAULT_MODEL}' AND s.up_prob IS NOT NULL AND p.market_cap IS NOT NULL
"""


def _horizon_rows_sql(horizon: str) -> str:
    if horizon.startswith("delay_"):
        d = int(horizon.split("_")[1])
        return (f"SELECT h.stock_id, h.date, h.up_prob, d.ret AS period_ret, h.cap FROM hb h "
                f"JOIN dl d ON h.stock_id = d.stock_id AND h.date = d.date AND d.delay = {d} WHERE d.ret IS NOT NULL")
    return f"SELECT stock_id, date, up_prob, {horizon} AS period_ret, cap FROM hb WHERE {horizon} IS NOT NULL"


HORIZON_BACKTEST_SQL = (
    f"WITH hb AS MATERIALIZED ({_HORIZON_BASE_SQL}), dl AS MATERIALIZED ({DELAYED_PERIOD_RETURNS_SQL})\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{h}' AS horizon, * FROM ({_backtest_summary_sql(_bucketed_sql(_horizon_rows_sql(h)))})"
        for h in [f"delay_{d}" for d in range(6)] + ["ret_5d", "ret_6_20d", "ret_6_60d"])
)
