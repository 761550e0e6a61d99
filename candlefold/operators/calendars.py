"""Trading calendars: period-end dates per market and frequency.

A calendar has at most one row per calendar day and frequency, so its size is
bounded by the date span (about 2,000 rows per market for a decade of weeks,
months and quarters), independent of the number of stocks or quote rows.
That bound is what makes it safe to broadcast against the panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from candlefold.config import FREQS


def period_bucket(freq: str, date_col="date"):
    """Start of the Monday-Sunday week, calendar month or calendar quarter of a date."""
    d = F.col(date_col)
    if freq == "week":
        return F.date_trunc("week", d).cast("date")
    if freq == "month":
        return F.trunc(d, "month")
    if freq == "quarter":
        return F.trunc(d, "quarter")
    raise ValueError(f"unknown frequency {freq!r}")


def period_ends_from_dates(dates: DataFrame, date_col: str = "date") -> DataFrame:
    """Latest date of every week, month and quarter that holds at least one date.

    The input may be the full quote table: the grouping collapses it map-side
    to one row per distinct period before any shuffle.  The last, partial
    period counts too.
    """
    d = dates.select(F.col(date_col).alias("date")).where(F.col("date").isNotNull())
    parts = [
        d.groupBy(period_bucket(f).alias("p")).agg(F.max("date").alias("date"))
        .select(F.lit(f).alias("freq"), "date")
        for f in FREQS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def us_calendar(us_index_periods: DataFrame) -> DataFrame:
    """US period ends are the benchmark file's dates."""
    return us_index_periods.select("freq", "date").where(F.col("date").isNotNull()).distinct()


def cn_calendar(cn_daily_raw: DataFrame) -> DataFrame:
    """China period ends derived from every raw row with a readable date."""
    return period_ends_from_dates(cn_daily_raw, "trddt")


def calendar_flags(calendar: DataFrame) -> DataFrame:
    """One row per date with boolean is_week, is_month, is_quarter."""
    return calendar.groupBy("date").agg(
        *[F.max(F.when(F.col("freq") == f, True)).isNotNull().alias(f"is_{f}") for f in FREQS]
    )


def every_nth_date(dates: DataFrame, anchor, n: int = 5, first_on_or_after: bool = False) -> DataFrame:
    """The anchor and every n-th distinct date after it.

    With ``first_on_or_after`` the anchor is the first date on or after the
    given one; otherwise a date missing from the input raises ValueError.  The
    numbering runs over the small distinct-date table, not the panel.
    """
    d = dates.select("date").distinct()
    numbered = d.withColumn("pos", F.row_number().over(Window.orderBy("date")))
    target = F.lit(anchor).cast("date")
    hit = numbered.where(F.col("date") >= target) if first_on_or_after else numbered.where(F.col("date") == target)
    first = hit.agg(F.min("pos").alias("pos")).collect()[0]["pos"]
    if first is None:
        raise ValueError(f"anchor {anchor} is not a trading date")
    return numbered.where((F.col("pos") >= first) & (((F.col("pos") - first) % n) == 0)).select("date")


def calendar_difference(a: DataFrame, b: DataFrame, limit: int = 10) -> DataFrame:
    """Dates in a but not b ('only_benchmark') and in b but not a ('only_panel'), earliest first."""
    w = Window.partitionBy("side").orderBy("date")
    only_a = a.select("date").distinct().exceptAll(b.select("date").distinct()).withColumn(
        "side", F.lit("only_benchmark"))
    only_b = b.select("date").distinct().exceptAll(a.select("date").distinct()).withColumn(
        "side", F.lit("only_panel"))
    both = only_a.unionByName(only_b)
    return (both.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= limit)
            .select("side", "date"))
