"""Cleaning of raw vendor quotes into panel rows.

Both markets end in the same row layout:
    stock_id, date, open, high, low, close, vol, shares, ret, exchcd, market_cap
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlefold.functions.parse import decimal_text, strip_text

PANEL_BASE_COLUMNS = [
    "stock_id", "date", "open", "high", "low", "close", "vol", "shares", "ret", "exchcd", "market_cap",
]

# Letters that stand in for a return in US quotes.
US_RETURN_CODES = ("A", "B", "C", ".")


def _zero_null(c):
    return F.when(c != 0, c)


def _volume(c):
    return F.abs(F.when((c != 0) & (c != -99), c))


def clean_us_quotes(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """US vendor rows -> panel base rows, one per (stock_id, date).

    Repeated (permno, date) rows are identical copies, so any copy may stand
    for the key.  Rows are typed and filtered first (returns that are letter
    codes or junk drop the row), so the shuffle carries only numbers and the
    dedupe runs as a hash aggregate.  With ``tasks`` the rows are dealt to so many
    tasks by stock and date, which spreads a heavily re-sent security over them;
    otherwise Spark's number of tasks applies, and copies collapse before the
    shuffle.  A close of -x is a bid/ask midpoint and counts as x.
    """
    close = _zero_null(F.abs(F.col("prc")))
    shares = F.abs(F.col("shrout"))
    typed = raw.select(
        F.col("permno").alias("stock_id"),
        F.col("date"),
        _zero_null(F.abs(F.col("openprc"))).alias("open"),
        _zero_null(F.abs(F.col("askhi"))).alias("high"),
        _zero_null(F.abs(F.col("bidlo"))).alias("low"),
        close.alias("close"),
        _volume(F.col("vol")).alias("vol"),
        shares.alias("shares"),
        decimal_text("ret").alias("ret"),
        F.col("exchcd"),
        F.abs(close * shares).alias("market_cap"),
    )
    known = typed.where(F.col("ret").isNotNull() & F.col("date").isNotNull())
    dealt = known.repartition(tasks, "stock_id", "date") if tasks else known
    return dealt.dropDuplicates(["stock_id", "date"])


def first_copy_cn(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """China rows with a readable date, keeping per (stkcd, trddt) the copy first in file order.

    File order is (src_file, src_line).  The winner is picked with a grouped
    ``min_by`` on that order, which combines partially on the map side, so a
    key repeated across many download files never gathers in one task.  With
    ``tasks`` the rows are first dealt to so many tasks by stock and date.
    """
    cols = [c for c in raw.columns if c not in ("stkcd", "trddt")]
    order = F.struct(F.col("src_file"), F.col("src_line"))
    dated = raw.where(F.col("trddt").isNotNull())
    picked = (
        (dated.repartition(tasks, "stkcd", "trddt") if tasks else dated)
        .groupBy("stkcd", "trddt")
        .agg(F.min_by(F.struct(*cols), order).alias("r"))
    )
    return picked.select("trddt", "stkcd", *[F.col(f"r.{c}").alias(c) for c in cols])


def clean_cn_quotes(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """China download rows -> panel base rows, one per (stock_id, date).

    Prices are put on the dividend-adjusted scale: close = adjusted close and
    open, high, low are multiplied by adjusted / raw close.  Market cap is the
    float market value, and shares are derived from it.
    """
    first = first_copy_cn(raw, tasks)
    ratio = F.try_divide(F.col("adjprcwd"), F.when(F.col("clsprc") != 0, F.col("clsprc")))
    close = _zero_null(F.abs(F.col("adjprcwd")))
    out = first.select(
        F.col("stkcd").alias("stock_id"),
        F.col("trddt").alias("date"),
        _zero_null(F.abs(F.col("opnprc") * ratio)).alias("open"),
        _zero_null(F.abs(F.col("hiprc") * ratio)).alias("high"),
        _zero_null(F.abs(F.col("loprc") * ratio)).alias("low"),
        close.alias("close"),
        _volume(F.col("dnshrtrd")).alias("vol"),
        F.try_divide(F.col("dsmvosd"), close).alias("shares"),
        decimal_text("dretwd").alias("ret"),
        F.col("markettype").alias("exchcd"),
        F.col("dsmvosd").alias("market_cap"),
    )
    return out.where(F.col("ret").isNotNull())


def dropped_quotes(raw: DataFrame, stock: str, date: str, ret: str, order: list[Column], codes=()) -> DataFrame:
    """Rows of ``raw`` that cleaning drops, each distinct one once, with ``reason`` and ``copies``, how often it was dropped.

    The first reason that applies counts: no_date, repeated (another row is the kept copy of its stock and day),
    return_code (one of ``codes`` in place of a return) or no_return.  ``order`` puts the copy that cleaning keeps
    first.  Equal rows are counted before they are shuffled, so that one sent very often never fills a task.
    """
    rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    place = F.struct(*order, *raw.columns)  # all columns, so that no two distinct rows tie
    kept = rows.groupBy(F.col(stock).alias("_stock"), F.col(date).alias("_date")).agg(F.min(place).alias("_kept"))
    rows = rows.join(kept, F.col(stock).eqNullSafe(F.col("_stock")) & (F.col(date) == F.col("_date")), "left")

    def dropped(reason, copies) -> Column:
        return F.struct(reason.alias("reason"), copies.cast("long").alias("copies"))

    n, one = F.col("copies"), F.lit(1)
    fault = F.when(strip_text(ret).isin(list(codes)), "return_code").when(decimal_text(ret).isNull(), "no_return")
    parts = F.when(F.col(date).isNull(), F.array(dropped(F.lit("no_date"), n))).when(
        place.eqNullSafe(F.col("_kept")), F.array(dropped(F.lit("repeated"), n - one), dropped(fault, one))
    ).otherwise(F.array(dropped(F.lit("repeated"), n)))
    return rows.select(*raw.columns, F.explode(parts).alias("_part")).select(*raw.columns, "_part.*").where(
        "reason is not null and copies > 0")


def dropped_us_quotes(raw: DataFrame) -> DataFrame:
    """What ``clean_us_quotes`` drops; it keeps a copy with a return where there is one."""
    return dropped_quotes(raw, "permno", "date", "ret", [decimal_text("ret").isNull().alias("_no_return")], US_RETURN_CODES)


def dropped_cn_quotes(raw: DataFrame) -> DataFrame:
    """What ``clean_cn_quotes`` drops; it keeps the copy that comes first in file order."""
    order = [F.col("src_file").alias("_file"), F.col("src_line").alias("_line")]
    return dropped_quotes(raw, "stkcd", "trddt", "dretwd", order)
