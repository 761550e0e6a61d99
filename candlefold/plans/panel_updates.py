"""Keep a stored panel up to date as quotes are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlefold.operators.clean import PANEL_BASE_COLUMNS
from candlefold.plans.stages import derive_panel
from candlefold.sources.year_store import YearStore


def _per_year(panel: DataFrame) -> DataFrame:
    """Number and checksum of the rows of each year; equal rows in any order give equal values."""
    kinds = dict(panel.dtypes)
    # a hash skips nulls, so that they need a value of their own to keep their place
    columns = [F.coalesce(F.col(c), F.lit(float("nan"))) if kinds[c] == "double" else F.col(c) for c in sorted(panel.columns)]
    marks = [F.col(c).isNull() for c in sorted(panel.columns) if kinds[c] != "double"]
    return panel.groupBy("year").agg(F.count("*").alias("n"), F.sum(F.xxhash64(*columns, *marks).cast("decimal(38,0)")).alias("sum"))


def deliver_quotes(store: YearStore, quotes: DataFrame, calendar: DataFrame, tasks: int | None = None) -> list[int]:
    """Add cleaned ``quotes`` to the stored panel and return the years that were written.

    The panel afterwards equals one that is built from all quotes delivered so far; of several deliveries of
    one stock and day the latest counts.  New rows also change older ones of their stocks, such as returns that lacked
    later prices.  So the history of the delivered stocks is derived anew, compared with what is stored, and only
    the years with a difference are written.  Quotes that the panel holds already change nothing.

    Histories are derived in ``tasks`` tasks if given; Spark's own number doesn't always grow with the panel.
    """
    def derived(base: DataFrame) -> DataFrame:
        return derive_panel(base.repartition(tasks, "stock_id") if tasks else base, calendar)

    quotes = quotes.select(*PANEL_BASE_COLUMNS)
    if not store.folders():
        panel = derived(quotes)
        store.replace(panel, [])
        return sorted(store.folders())
    stored = store.read()
    # Only rows of the delivered days can be equal to a delivered one.  There are few days, and one id per stock.
    days = F.broadcast(quotes.select("date").distinct())
    news = quotes.subtract(stored.select(*PANEL_BASE_COLUMNS).join(days, "date", "left_semi").select(*PANEL_BASE_COLUMNS)).checkpoint()
    touched = F.broadcast(news.select("stock_id").distinct())
    old = stored.join(touched, "stock_id", "left_semi")
    kept = old.select(*PANEL_BASE_COLUMNS).join(news.select("stock_id", "date"), ["stock_id", "date"], "left_anti")
    fresh = derived(kept.unionByName(news)).select(*stored.columns).checkpoint()

    before, after = (_per_year(p).withColumnRenamed("n", f"n_{side}").withColumnRenamed("sum", f"sum_{side}")
                     for side, p in (("old", old), ("new", fresh)))
    same = F.col("n_old").eqNullSafe(F.col("n_new")) & F.col("sum_old").eqNullSafe(F.col("sum_new"))
    years = [row.year for row in before.join(after, "year", "full").where(~same).select("year").collect()]
    if years:
        others = stored.where(F.col("year").isin(years)).join(touched, "stock_id", "left_anti")
        store.replace(others.unionByName(fresh.where(F.col("year").isin(years))), years)
    return sorted(years)
