"""Quotes that cleaning drops: reference SQL, and all delivered rows accounted for."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from candlefold.operators import clean
from candlefold.plans import panel_jobs, profiling
from candlefold.sources.tables import read_table
from tests.reference import assert_matches


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_counts_match_sql_and_add_up_with_the_panels(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    dropped = profiling.dropped_quotes(spark, data_dir)
    assert_matches(dropped, profiling.DROPPED_QUOTES_SQL, data_dir, ["market", "year", "reason"])
    counts = {r.market: r.n for r in dropped.groupBy("market").agg(F.sum("n_rows").alias("n")).collect()}
    for market, panel in (("us", panel_jobs.us_panel_build), ("cn", panel_jobs.cn_panel_build)):
        assert counts[market] + panel(spark, data_dir).count() == read_table(spark, data_dir, f"{market}_daily").count()


def test_each_row_gets_its_first_reason(spark):
    day = dt.date(2024, 1, 5)  # quotes made up for this test
    rows = [("a", day, "0.1"), ("a", day, "0.1"), ("a", day, "0.1"), ("b", day, " C\t"), ("b", day, " C\t"), ("c", day, "c"),
            ("d", day, None), ("e", None, "0.1"), ("e", None, "0.1"), (None, day, "0.2"), (None, day, "0.2")]
    raw = spark.createDataFrame(rows, "permno string, date date, ret string")
    found = {(r.permno, r.reason): r.copies for r in clean.dropped_us_quotes(raw).collect()}
    assert found == {("a", "repeated"): 2, ("b", "repeated"): 1, ("b", "return_code"): 1, ("c", "no_return"): 1,
                     ("d", "no_return"): 1, ("e", "no_date"): 2, (None, "repeated"): 1}
