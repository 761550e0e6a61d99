"""Time-series return features of the (stock_id, date) panel.

Time is counted in rows: "h days ahead" is the stock's h-th later row,
whatever the calendar gap.  All features of one stock are computed with
window specs partitioned by stock_id, so the panel is shuffled once by stock
and every later window reuses that partitioning (extra specs only re-sort a
partition).  A stock's partition is bounded by its trading history, not by
the size of the input.

Total losses: a return of -1 (or below) ends the log-return sum.  From that
row on cum_log_ret is NULL, and a forward return whose span contains the loss
is exactly -1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from candlefold.config import EWMA_DECAY, FORWARD_HORIZONS, FREQS

# Exponent restart length of the EWMA running sum (see ewma_variance).
_EWMA_BLOCK = 1024


def by_stock(order_desc: bool = False):
    o = F.col("date").desc() if order_desc else F.col("date")
    return Window.partitionBy("stock_id").orderBy(o)


def _running():
    return by_stock().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def add_log_returns(df: DataFrame) -> DataFrame:
    """rn, log_ret, n_loss (running count of total losses) and cum_log_ret."""
    loss = (F.col("ret") <= -1).cast("int")
    return (
        df.withColumn("rn", F.row_number().over(by_stock()))
        .withColumn("log_ret", F.when(F.col("ret") > -1, F.log1p(F.col("ret"))))
        .withColumn("n_loss", F.sum(loss).over(_running()))
        .withColumn("cum_log_ret", F.when(F.col("n_loss") == 0, F.sum("log_ret").over(_running())))
    )


def ewma_variance(df: DataFrame, decay: float = EWMA_DECAY) -> DataFrame:
    """ewma_vol[t] = sum_k decay^k ret[t-1-k]^2 / sum_k decay^k over all earlier rows.

    Computed as a running sum of ret^2 * decay^(-j) whose exponent restarts
    every 1,024 rows (so it never overflows), plus the end values of all earlier
    blocks, carried in with their decay.  Needs ``rn``.
    """
    j = F.col("rn") - 1
    blk = F.floor(j / _EWMA_BLOCK)
    off = j - blk * _EWMA_BLOCK
    wb = Window.partitionBy("stock_id", "_blk").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # one value per earlier block, oldest first
    block_ends = F.collect_list(F.when(F.col("_off") == _EWMA_BLOCK - 1, F.coalesce("_a", F.lit(0.0)))).over(
        by_stock().rowsBetween(Window.unboundedPreceding, -1))
    d = F.lit(decay)
    end_weight, block_weight = decay ** (_EWMA_BLOCK - 1), decay ** _EWMA_BLOCK
    out = (
        df.withColumn("_blk", blk).withColumn("_off", off)
        .withColumn("_a", F.sum(F.col("ret") * F.col("ret") * F.pow(d, -F.col("_off"))).over(wb))
        .withColumn("_ends", block_ends)
        .withColumn("_e_prev", F.aggregate("_ends", F.lit(0.0), lambda e, a: e * block_weight + a * end_weight))
        .withColumn(
            "_v",
            F.pow(d, F.col("_off")) * F.col("_a")
            + F.pow(d, F.col("_off") + 1) * F.col("_e_prev"),
        )
    )
    weight_sum = (F.lit(1.0) - F.pow(d, F.col("rn") - 1)) / (F.lit(1.0) - d)
    out = out.withColumn(
        "ewma_vol", F.when(F.col("rn") > 1, F.lag("_v", 1).over(by_stock()) / weight_sum))
    return out.drop("_blk", "_off", "_a", "_ends", "_e_prev", "_v")


def span_return(cum_from: Column, cum_to: Column, loss_from: Column, loss_to: Column) -> Column:
    """Return between two rows from their cum_log_ret and running loss counts.

    NULL when the later row is missing; -1 when a total loss lies in between.
    """
    return (
        F.when(loss_to.isNull(), F.lit(None).cast("double"))
        .when(loss_to > loss_from, F.lit(-1.0))
        .otherwise(F.expm1(cum_to - cum_from))
    )


def add_forward_returns(df: DataFrame, horizons=FORWARD_HORIZONS) -> DataFrame:
    """ret_{h}d = return from this row to the stock's h-th later row."""
    w = by_stock()
    cols = {
        f"ret_{h}d": span_return(
            F.col("cum_log_ret"), F.lead("cum_log_ret", h).over(w),
            F.col("n_loss"), F.lead("n_loss", h).over(w))
        for h in horizons
    }
    return df.withColumns(cols)


def add_range_returns(df: DataFrame) -> DataFrame:
    """Return over days 6-20 and 6-60: exp(cum[t+20] - cum[t+5]) - 1 and likewise for 60."""
    w = by_stock()
    c5 = F.lead("cum_log_ret", 5).over(w)
    return df.withColumns({
        "ret_6_20d": F.expm1(F.lead("cum_log_ret", 20).over(w) - c5),
        "ret_6_60d": F.expm1(F.lead("cum_log_ret", 60).over(w) - c5),
    })


def add_period_returns(df: DataFrame, freqs=FREQS, delays: int = 0) -> DataFrame:
    """Period returns between a stock's consecutive period-end rows.

    Needs is_{freq} flags (from the broadcast calendar), cum_log_ret and n_loss.
    For each freq adds ret_{freq} on period-end rows (NULL elsewhere) and
    next_ret_{freq}, the period return of the next period-end row.  With
    delays > 0 also adds ret_{freq}_d{d}: the same span with both ends moved d
    rows later.  The "next period-end row" is found with a descending running
    frame (last non-null so far), which is linear per stock.
    """
    w = by_stock()
    wdesc = by_stock(order_desc=True).rowsBetween(Window.unboundedPreceding, -1)
    shifted = {}
    for d in range(1, delays + 1):
        shifted[f"_c{d}"] = F.lead("cum_log_ret", d).over(w)
        shifted[f"_l{d}"] = F.lead("n_loss", d).over(w)
    out = df.withColumns(shifted) if shifted else df

    def cum_at(d):
        return (F.col("cum_log_ret"), F.col("n_loss")) if d == 0 else (F.col(f"_c{d}"), F.col(f"_l{d}"))

    fields = [F.col("cum_log_ret").alias("c0"), F.col("n_loss").alias("l0")]
    for d in range(1, delays + 1):
        fields += [F.col(f"_c{d}").alias(f"c{d}"), F.col(f"_l{d}").alias(f"l{d}")]
    # one descending pass finds every frequency's next period-end row
    out = out.withColumns({
        f"_nx_{f}": F.last(F.when(F.col(f"is_{f}"), F.struct(*fields)), ignorenulls=True).over(wdesc)
        for f in freqs})
    cols = {}
    for f in freqs:
        flag, nx = F.col(f"is_{f}"), F.col(f"_nx_{f}")
        for d in range(0, delays + 1):
            c_here, l_here = cum_at(d)
            r = F.when(flag & nx.isNotNull(), span_return(c_here, nx[f"c{d}"], l_here, nx[f"l{d}"]))
            cols[f"ret_{f}" if d == 0 else f"ret_{f}_d{d}"] = r
    out = out.withColumns(cols)
    # next period return: period return of the next period-end row, again one pass for all frequencies
    out = out.withColumns({
        f"_nr_{f}": F.last(F.when(F.col(f"is_{f}"), F.struct(F.col(f"ret_{f}").alias("r"))), ignorenulls=True)
        .over(wdesc) for f in freqs})
    out = out.withColumns({f"next_ret_{f}": F.when(F.col(f"is_{f}"), F.col(f"_nr_{f}.r")) for f in freqs})
    out = out.drop(*[f"_nx_{f}" for f in freqs], *[f"_nr_{f}" for f in freqs])
    return out.drop(*shifted.keys())


def backward_adjust(panel: DataFrame) -> DataFrame:
    """Back-adjusted prices from each stock's last close using total returns.

    The last row keeps adj_close = close; going back adj_close[i] =
    adj_close[i+1] / (1 + ret[i+1]), i.e. last close * exp(-sum of later log
    returns).  Open, high and low scale by adj_close / close.  A total loss
    makes adj_close NULL on all earlier rows; a NULL close gives NULL factors.
    The later-row sums use a descending running frame, linear per stock.
    """
    after = by_stock(order_desc=True).rowsBetween(Window.unboundedPreceding, -1)
    upto = by_stock(order_desc=True).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    loss = (F.col("ret") <= -1).cast("int")
    losses_after = F.coalesce(F.sum(loss).over(after), F.lit(0))
    log_after = F.coalesce(F.sum(F.log1p(F.col("ret"))).over(after), F.lit(0.0))
    last_close = F.first("close").over(upto)
    adj_close = F.when(losses_after == 0, last_close * F.exp(-log_after))
    with_adj = panel.withColumn("adj_close", adj_close)
    factor = F.try_divide(F.col("adj_close"), F.when(F.col("close") != 0, F.col("close")))
    return with_adj.select(
        "stock_id", "date",
        (F.col("open") * factor).alias("adj_open"),
        (F.col("high") * factor).alias("adj_high"),
        (F.col("low") * factor).alias("adj_low"),
        "adj_close",
    )
