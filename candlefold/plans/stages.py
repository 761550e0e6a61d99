"""Shared, materialised stages that most jobs start from.

    raw quotes --clean--> panel base --windows by stock--> wide panel (per market)
    wide panel + calendar -----------------------------> period return rows
    wide signal file --unpivot, repair ids-------------> long signal table

Each stage is written once per set of inputs under the session's checkpoint
folder (see candlefold.session.materialize) and read back, which cuts the
lineage of every downstream job and lets reruns skip finished stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlefold.config import FREQS
from candlefold.operators import calendars, clean, returns
from candlefold.operators.stock_arrays import PRICES, packed
from candlefold.session import input_fingerprint, materialize, table_path, total_bytes
from candlefold.sources.signals import load_signals
from candlefold.sources.tables import read_table

PANEL_COLUMNS = [
    "stock_id", "date", "open", "high", "low", "close", "vol", "shares", "ret", "exchcd",
    "market_cap", "log_ret", "cum_log_ret", "ewma_vol", "ret_week", "ret_month", "ret_quarter",
    "ret_5d", "ret_20d", "ret_60d", "ret_65d", "ret_180d", "ret_250d", "ret_260d",
]

MAX_DELAY = 5

# Quotes of so many stored bytes make one task of the panel's windows, which sort their rows several times in memory.
_WINDOW_TASK_BYTES = 4 << 20
# So many rows do as well: where values repeat, stored bytes say little about the rows that a task has to hold.
_TASK_ROWS = 200_000
_ROWS_MEMO: dict[str, int] = {}


def _fp(spark, data_dir, names):
    return input_fingerprint(spark, [table_path(data_dir, n) for n in names])


def derive_panel(base: DataFrame, calendar: DataFrame) -> DataFrame:
    """All per-stock time-series features of a cleaned panel, in one shuffle by stock.

    The calendar is broadcast: it is bounded by the number of calendar days.
    """
    flags = F.broadcast(calendars.calendar_flags(calendar))
    df = base.join(flags, "date", "left").fillna(False, subset=[f"is_{f}" for f in FREQS])
    df = returns.add_log_returns(df)
    df = returns.ewma_variance(df)
    df = returns.add_forward_returns(df)
    df = returns.add_range_returns(df)
    df = returns.add_period_returns(df, delays=MAX_DELAY)
    return df.withColumn("year", F.year("date"))


def stock_tasks(spark: SparkSession, data_dir: str, market: str) -> int:
    """So many tasks that the stocks in one of them don't fill more memory when the market's quotes grow."""
    return table_tasks(spark, data_dir, f"{market}_daily")


def table_tasks(spark: SparkSession, data_dir: str, name: str) -> int:
    """So many tasks that the share of a table in one of them doesn't grow with the table."""
    state = _fp(spark, data_dir, [name])
    if state not in _ROWS_MEMO:
        _ROWS_MEMO[state] = read_table(spark, data_dir, name).count()  # reads no column
    by_size = total_bytes(spark, table_path(data_dir, name)) // _WINDOW_TASK_BYTES
    return max(by_size, _ROWS_MEMO[state] // _TASK_ROWS, spark.sparkContext.defaultParallelism)


def _by_stock(spark: SparkSession, data_dir: str, name: str, base: DataFrame) -> DataFrame:
    """``base`` partitioned by stock, in tasks whose size doesn't grow with the table that it was cleaned from."""
    return base.repartition(stock_tasks(spark, data_dir, name.removesuffix("_daily")), "stock_id")


def us_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendars.us_calendar(read_table(spark, data_dir, "us_index_periods"))


def cn_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    fp = _fp(spark, data_dir, ["cn_daily"])
    return materialize(
        spark, "cn_calendar", fp,
        lambda: calendars.cn_calendar(read_table(spark, data_dir, "cn_daily")))


def market_calendar(spark: SparkSession, data_dir: str, market: str) -> DataFrame:
    return us_calendar(spark, data_dir) if market == "us" else cn_calendar(spark, data_dir)


def us_wide_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """US panel with every derived column, stored partitioned by year."""
    fp = _fp(spark, data_dir, ["us_daily", "us_index_periods"])

    def build():
        base = clean.clean_us_quotes(read_table(spark, data_dir, "us_daily"), stock_tasks(spark, data_dir, "us"))
        return derive_panel(_by_stock(spark, data_dir, "us_daily", base), us_calendar(spark, data_dir))

    return materialize(spark, "us_panel", fp, build, partition_by=["year"])


def cn_wide_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """China panel with every derived column, stored partitioned by year."""
    fp = _fp(spark, data_dir, ["cn_daily"])

    def build():
        base = clean.clean_cn_quotes(read_table(spark, data_dir, "cn_daily"), stock_tasks(spark, data_dir, "cn"))
        return derive_panel(_by_stock(spark, data_dir, "cn_daily", base), cn_calendar(spark, data_dir))

    return materialize(spark, "cn_panel", fp, build, partition_by=["year"])


def wide_panel(spark: SparkSession, data_dir: str, market: str) -> DataFrame:
    if market == "us":
        return us_wide_panel(spark, data_dir)
    if market == "cn":
        return cn_wide_panel(spark, data_dir)
    raise ValueError(f"unknown market {market!r}")


def panel_by_stock(spark: SparkSession, data_dir: str, market: str = "us") -> DataFrame:
    """The panel dealt out by stock, for jobs whose windows need no other order."""
    return _by_stock(spark, data_dir, f"{market}_daily", wide_panel(spark, data_dir, market))


def histories(spark: SparkSession, data_dir: str, market: str) -> DataFrame:
    """One row per stock: arrays of its days, prices, variance, market cap, calendar flags and period returns."""
    fp = _fp(spark, data_dir, ["us_daily", "us_index_periods"] if market == "us" else ["cn_daily"])
    columns = ["stock_id", "date", *PRICES, "ewma_vol", "market_cap", *[f"is_{f}" for f in FREQS], *[f"ret_{f}" for f in FREQS]]
    return materialize(spark, f"{market}_histories", fp, lambda: packed(
        wide_panel(spark, data_dir, market).where("stock_id is not null").select(*columns), stock_tasks(spark, data_dir, market)))


def period_rows(panel: DataFrame, market: str, freq: str) -> DataFrame:
    """Period-end rows of one market and frequency with forward and next-period returns."""
    return panel.where(F.col(f"is_{freq}") & F.col(f"ret_{freq}").isNotNull()).select(
        F.lit(market).alias("market"), F.lit(freq).alias("freq"), "stock_id", "date", "market_cap",
        "log_ret", "ret_5d", "ret_20d", "ret_60d", "ret_6_20d", "ret_6_60d",
        F.col(f"ret_{freq}").alias("period_ret"), F.col(f"next_ret_{freq}").alias("next_period_ret"),
    )


def period_returns(spark: SparkSession, data_dir: str, market: str = "us", freq: str = "week") -> DataFrame:
    return period_rows(wide_panel(spark, data_dir, market), market, freq)


def signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long signal table (market, model, ws, pw, stock_id, date, up_prob, market_cap)."""
    fp = _fp(spark, data_dir, ["model_signals"])
    return materialize(
        spark, "signals", fp,
        lambda: load_signals(read_table(spark, data_dir, "model_signals"), tasks=table_tasks(spark, data_dir, "model_signals")))


def signal_tasks(spark: SparkSession, data_dir: str) -> int:
    """Tasks for joins of US signals, returns and characteristics by stock and date."""
    return max(stock_tasks(spark, data_dir, "us"), table_tasks(spark, data_dir, "model_signals"))


def us_signal_returns(spark: SparkSession, data_dir: str, models=None, freq: str = "week",
                      with_delays: bool = False) -> DataFrame:
    """US signals inner-joined to their period returns on (stock_id, date).

    Both sides are large and keyed by (stock_id, date): a shuffle join on the
    full key, which spreads a single hot stock over many tasks.  Their number
    follows the quotes and signals, so that none of them grows with the tables.
    """
    sig = signals(spark, data_dir).where(F.col("market") == "us")
    if models is not None:
        sig = sig.where(F.col("model").isin(list(models)))
    panel = us_wide_panel(spark, data_dir)
    pr = panel.where(F.col(f"is_{freq}") & F.col(f"ret_{freq}").isNotNull())
    delays = [F.col(f"ret_{freq}_d{d}") for d in range(1, MAX_DELAY + 1)] if with_delays else []
    pr = pr.select("stock_id", "date", "market_cap", F.col(f"ret_{freq}").alias("period_ret"),
                   F.col(f"next_ret_{freq}").alias("next_period_ret"), "ret_5d", "ret_6_20d", "ret_6_60d",
                   *delays)
    tasks = signal_tasks(spark, data_dir)
    sig, pr = (side.repartition(tasks, "stock_id", "date") for side in (sig.drop("market_cap"), pr))
    return sig.join(pr, ["stock_id", "date"], "inner")
