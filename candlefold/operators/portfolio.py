"""Signal-sorted bucket portfolios: buckets, returns, turnover and summaries.

All cross-sectional work is partitioned by (group..., date): one shuffle puts
each rebalancing date's rows together, ranks them, and every later step
(bucket sums, weights) reuses that partitioning.  A date holds at most one row
per listed stock and model, so its partition is bounded by the universe size.
Group columns (model, horizon, ...) let one job run many backtests at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from candlefold.config import PERIODS_PER_YEAR, TURNOVER_TO_MONTHLY


def assign_buckets(rows: DataFrame, group_cols=(), signal: str = "up_prob", cut: int = 10) -> DataFrame:
    """Add bucket (0..cut-1) and skipped to every row.

    With n rows on a date and r the ascending rank of the signal (ties share
    the lowest rank), bucket = max(0, floor(((r - 1) * cut - 1) / (n - 1))).
    This puts [q0, q1] in bucket 0 and (qj, qj+1] in bucket j for linearly
    interpolated quantiles qj = j / cut and keeps ties together, so buckets may
    be empty (unlike ntile).  A date whose 10th and 90th percentiles are equal
    is skipped.
    """
    keys = [*group_cols, "date"]
    w_rank = Window.partitionBy(*keys).orderBy(F.col(signal))
    w_all = Window.partitionBy(*keys)
    r = F.rank().over(w_rank)
    n = F.count(F.lit(1)).over(w_all)
    q = F.percentile(F.col(signal), F.array(F.lit(0.1), F.lit(0.9))).over(w_all)
    out = rows.withColumn("_r", r).withColumn("_n", n).withColumn("_q", q)
    bucket = F.when(F.col("_n") <= 1, F.lit(0)).otherwise(
        F.greatest(F.lit(0), F.floor(((F.col("_r") - 1) * cut - 1) / (F.col("_n") - 1)).cast("int")))
    return (out.withColumn("bucket", bucket.cast("int"))
            .withColumn("skipped", F.col("_q")[0] == F.col("_q")[1])
            .drop("_r", "_n", "_q"))


def _with_weights(rows: DataFrame, group_cols, cap: str = "cap") -> DataFrame:
    wb = Window.partitionBy(*group_cols, "date", "bucket")
    return (rows.withColumn("w_ew", F.lit(1.0) / F.count(F.lit(1)).over(wb))
            .withColumn("w_vw", F.try_divide(F.col(cap), F.sum(cap).over(wb))))


def bucket_returns(bucketed: DataFrame, group_cols=(), ret: str = "period_ret", cut: int = 10,
                   cap: str = "cap", fee: str | None = None) -> DataFrame:
    """Long (group..., weighting, date, portfolio, ret) with portfolios '0'..'cut-1' and 'H-L'.

    ew weights are 1 / bucket count, vw weights cap / bucket cap.  Both
    weightings come from one grouped aggregate.  With ``fee``, the top bucket is
    charged and the bottom bucket credited 2 * weight * fee.  Every date and
    portfolio has a row; empty buckets and skipped dates return 0.
    """
    g = list(group_cols)
    top, bottom = cut - 1, 0
    r = F.col(ret)
    charge = F.lit(0.0)
    if fee is not None:
        sign = F.when(F.col("bucket") == top, F.lit(-2.0)).when(F.col("bucket") == bottom, F.lit(2.0)).otherwise(0.0)
        charge = sign * F.col(fee)
    agg = (bucketed.where(~F.col("skipped"))
           .groupBy(*g, "date", "bucket")
           .agg((F.sum(r + charge) / F.count(F.lit(1))).alias("ew"),
                F.try_divide(F.sum(F.col(cap) * (r + charge)), F.sum(cap)).alias("vw")))
    dates = bucketed.select(*g, "date").distinct()
    grid = dates.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(cut - 1))))
    full = grid.join(agg, [*g, "date", "bucket"], "left").fillna(0.0, subset=["ew", "vw"])
    long = full.unpivot([*g, "date", "bucket"], ["ew", "vw"], "weighting", "ret")
    per_bucket = long.select(*g, "weighting", "date", F.col("bucket").cast("string").alias("portfolio"), "ret")
    hl = long.groupBy(*g, "weighting", "date").agg(
        (F.sum(F.when(F.col("bucket") == top, F.col("ret")).otherwise(0.0))
         - F.sum(F.when(F.col("bucket") == bottom, F.col("ret")).otherwise(0.0))).alias("ret")
    ).select(*g, "weighting", "date", F.lit("H-L").alias("portfolio"), "ret")
    return per_bucket.unionByName(hl)


def trades(bucketed: DataFrame, group_cols=(), ret: str = "period_ret", cut: int = 10, cap: str = "cap") -> DataFrame:
    """Trades of the long-top / short-bottom portfolio on every unskipped date.

    One row per (group..., weighting, date) and stock held on that date or on the unskipped one before it:
    prev_weight, the old weight after both the stock and the portfolio moved with their returns,
        w_p * (1 + r_p) / (1 + sum_p w_p * r_p),
    weight, and trade, their difference.  Missing weights count as 0.  ``opening`` marks the first date.
    Every pair of dates is handled in parallel: holdings are re-keyed to the next unskipped date.
    """
    g = list(group_cols)
    live = bucketed.where(~F.col("skipped") & F.col("bucket").isin(0, cut - 1))
    held = _with_weights(live, g, cap)
    sign = F.when(F.col("bucket") == cut - 1, F.lit(1.0)).otherwise(F.lit(-1.0))
    held = held.select(*g, "date", "stock_id", F.col(ret).alias("r"),
                       (sign * F.col("w_ew")).alias("ew"), (sign * F.col("w_vw")).alias("vw"))
    h = held.unpivot([*g, "date", "stock_id", "r"], ["ew", "vw"], "weighting", "w")
    # unskipped dates and their neighbours (small: one row per date)
    w_date = Window.partitionBy(*g).orderBy("date")
    d = bucketed.where(~F.col("skipped")).select(*g, "date").distinct().withColumns({
        "next_date": F.lead("date").over(w_date), "opening": F.lag("date").over(w_date).isNull()})
    sums = h.groupBy(*g, "weighting", "date").agg(F.sum(F.col("w") * F.col("r")).alias("wr"))
    zero = F.lit(0.0)
    prev = (h.join(sums, [*g, "weighting", "date"]).join(d, [*g, "date"])
            .where(F.col("next_date").isNotNull())
            .select(*g, "weighting", F.col("next_date").alias("date"), "stock_id", zero.alias("weight"),
                    (F.col("w") * (1 + F.col("r")) / (1 + F.col("wr"))).alias("prev_weight")))
    now = h.select(*g, "weighting", "date", "stock_id", F.coalesce("w", zero).alias("weight"), zero.alias("prev_weight"))
    both = now.unionByName(prev).groupBy(*g, "weighting", "date", "stock_id").agg(
        F.sum(F.coalesce("prev_weight", zero)).alias("prev_weight"), F.sum("weight").alias("weight"))
    return (both.withColumn("trade", F.col("weight") - F.col("prev_weight"))
            .join(d.select(*g, "date", "opening"), [*g, "date"]))


def daily_value(bucketed: DataFrame, quotes: DataFrame, ends: DataFrame, cut: int = 10, cap: str = "cap") -> DataFrame:
    """Value of the long-top / short-bottom portfolio on every day of ``quotes`` between rebalancing dates.

    Weights set on a date are held until the next one of ``ends`` (column date).  ``quotes`` has stock_id, date and
    ret; a stock keeps its value on days without a quote.  A side is worth 1 when it is bought, and also while it is
    empty.  drawdown compares the value with the largest one so far, the starting 1 included.
    A stock's gain of the day is added where it has a quote, so no row is made for the days between.
    """
    first, last = bucketed.agg(F.min("date"), F.max("date")).first()
    spans = ends.select(F.col("date").alias("start"), F.lead("date").over(Window.orderBy("date")).alias("until"))
    spans = spans.where(F.col("start").between(F.lit(first), F.lit(last)) & F.col("until").isNotNull())
    days = spans.select("start", F.explode(F.sequence(F.date_add("start", 1), "until")).alias("date"))
    quoted = quotes.select("stock_id", "date", "ret").join(F.broadcast(days), "date")

    held = _with_weights(bucketed.where(~F.col("skipped") & F.col("bucket").isin(0, cut - 1)), (), cap)
    held = held.select("stock_id", F.col("date").alias("start"), (F.col("bucket") == cut - 1).alias("long"), "w_ew", "w_vw")
    since = Window.partitionBy("stock_id", "start").orderBy("date")
    moved = held.join(quoted, ["stock_id", "start"]).withColumn("worth", F.product(1 + F.col("ret")).over(since))
    moved = moved.withColumn("gain", F.col("worth") - F.lag("worth", 1, 1.0).over(since))
    sides = {"long": F.col("long"), "short": ~F.col("long")}
    gains = moved.groupBy("date").agg(*[
        F.sum(F.when(side, F.col(f"w_{w}") * F.col("gain"))).alias(f"{w}_{name}") for w in ("ew", "vw") for name, side in sides.items()])

    # From here on one row per day and weighting.
    each = F.array(*[F.struct(F.lit(w).alias("weighting"), *[F.coalesce(f"{w}_{name}", F.lit(0.0)).alias(name) for name in sides]) for w in ("ew", "vw")])
    curve = quoted.select("start", "date").distinct().join(gains, "date", "left").select("start", "date", F.inline(each))
    in_span = Window.partitionBy("weighting", "start").orderBy("date")
    curve = curve.select("weighting", "start", "date", *[(1 + F.sum(name).over(in_span)).alias(f"{name}_value") for name in sides])
    by_date = Window.partitionBy("weighting").orderBy("date")
    curve = curve.withColumn("factor", 1 + F.col("long_value") - F.col("short_value")).withColumn(
        "closing", F.when(F.lead("start").over(by_date) != F.col("start"), F.col("factor")).otherwise(1.0))
    opening = F.coalesce(F.product("closing").over(by_date.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    curve = curve.withColumn("value", opening * F.col("factor"))
    drawdown = F.col("value") / F.greatest(F.lit(1.0), F.max("value").over(by_date)) - 1
    return curve.select("weighting", "date", "long_value", "short_value", "value", drawdown.alias("drawdown"))


def turnover(bucketed: DataFrame, group_cols=(), ret: str = "period_ret", cut: int = 10,
             cap: str = "cap", freq: str = "week") -> DataFrame:
    """Monthly turnover of the long-top / short-bottom portfolio per (group..., weighting).

    T is half the sum of absolute ``trades`` of a date; the opening date has none.
    turnover = k * sum(T) / (dates - 1), with skipped dates counted.
    """
    g = list(group_cols)
    tot = (trades(bucketed, g, ret, cut, cap).where(~F.col("opening"))
           .groupBy(*g, "weighting").agg((0.5 * F.sum(F.abs("trade"))).alias("t_sum")))
    n_dates = bucketed.select(*g, "date").distinct().groupBy(*g).agg(F.count(F.lit(1)).alias("n_dates"))
    weightings = n_dates.withColumn("weighting", F.explode(F.array(F.lit("ew"), F.lit("vw"))))
    k = TURNOVER_TO_MONTHLY[freq]
    return (weightings.join(tot, [*g, "weighting"], "left")
            .select(*g, "weighting",
                    (F.lit(k) * F.coalesce("t_sum", F.lit(0.0))
                     / F.when(F.col("n_dates") > 1, F.col("n_dates") - 1)).alias("turnover")))


def portfolio_name(cut: int = 10):
    p = F.col("portfolio")
    return (F.when(p == "0", F.lit("Low")).when(p == str(cut - 1), F.lit("High"))
            .when(p == "H-L", F.lit("H-L")).otherwise((p.cast("int") + 1).cast("string")))


def performance_summary(returns_long: DataFrame, group_cols=(), freq: str = "week", cut: int = 10,
                        turnover_df: DataFrame | None = None) -> DataFrame:
    """Annualised mean, volatility and Sharpe ratio per (group..., weighting, portfolio)."""
    g = list(group_cols)
    k = PERIODS_PER_YEAR[freq]
    s = returns_long.groupBy(*g, "weighting", "portfolio").agg(
        (F.avg("ret") * k).alias("ret"), (F.stddev_samp("ret") * F.sqrt(F.lit(float(k)))).alias("std"))
    s = s.withColumn("sr", F.try_divide(F.col("ret"), F.when(F.col("std") != 0, F.col("std"))))
    s = s.withColumn("portfolio", portfolio_name(cut))
    if turnover_df is not None:
        s = s.join(turnover_df, [*g, "weighting"], "left")
    return s


def backtest(rows: DataFrame, group_cols=(), ret: str = "period_ret", cut: int = 10, freq: str = "week",
             signal: str = "up_prob"):
    """(bucket returns, summary with turnover) for rows with stock_id, date, signal, ret and cap."""
    b = assign_buckets(rows, group_cols, signal, cut)
    rets = bucket_returns(b, group_cols, ret, cut)
    to = turnover(b, group_cols, ret, cut, freq=freq)
    return rets, performance_summary(rets, group_cols, freq, cut, to)


def cumulative_returns(returns_long: DataFrame, keys, ret: str = "ret") -> DataFrame:
    """Running sum of ln(1 + r) and running product of (1 + r) - 1 per series, in date order.

    A return of -1 or below makes the log sum NULL from that date on; the
    product stays the plain product minus 1.
    """
    w = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r = F.col(ret)
    dead = F.sum((r <= -1).cast("int")).over(w)
    return returns_long.withColumns({
        "cum_log_ret": F.when(dead == 0, F.sum(F.log1p(r)).over(w)),
        "cum_ret": F.product(1 + r).over(w) - 1,
    })
