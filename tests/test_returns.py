import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlefold.operators import calendars, clean, returns
from candlefold.plans.stages import derive_panel


def _panel(spark, rets, stock="A", start=dt.date(2020, 1, 1)):
    rows = [(stock, start + dt.timedelta(days=i), float(r), 10.0) for i, r in enumerate(rets)]
    return spark.createDataFrame(rows, "stock_id string, date date, ret double, close double")


def _collect(df, col):
    return [r[col] for r in df.orderBy("stock_id", "date").collect()]


def test_ewma_matches_worked_case(spark):
    df = returns.ewma_variance(returns.add_log_returns(_panel(spark, [0.1, -0.1, 0.05, 0, 0.02])))
    got = _collect(df, "ewma_vol")
    assert got[0] is None
    assert got[1:] == pytest.approx([0.01, 0.01, 0.0073707274, 0.0053839415], abs=1e-10)


def test_ewma_matches_brute_force_across_blocks(spark):
    rng = np.random.default_rng(7)
    rets = rng.normal(0, 0.02, 2500)
    df = returns.ewma_variance(returns.add_log_returns(_panel(spark, rets)))
    got = np.array([v if v is not None else np.nan for v in _collect(df, "ewma_vol")])
    for t in (1, 2, 1023, 1024, 1025, 2048, 2049, 2499):
        k = np.arange(t)
        w = 0.95 ** k
        expect = np.sum(w * rets[t - 1 - k] ** 2) / np.sum(w)
        assert got[t] == pytest.approx(expect, rel=1e-9)


def test_ewma_keeps_the_whole_history(spark):
    rets = [0.5] + [0.0] * 3199
    got = _collect(returns.ewma_variance(returns.add_log_returns(_panel(spark, rets))), "ewma_vol")
    for t in (1024, 2049, 3100):
        assert got[t] == pytest.approx(0.25 * 0.95 ** (t - 1) * 0.05 / (1 - 0.95 ** t), rel=1e-9, abs=0)


def test_forward_returns_and_total_loss(spark):
    df = returns.add_forward_returns(returns.add_log_returns(_panel(spark, [0.1, -0.1, 0.05, 0, 0.02])), (2,))
    assert _collect(df, "ret_2d")[:3] == pytest.approx([-0.055, 0.05, 0.02])
    assert _collect(df, "ret_2d")[3:] == [None, None]
    dead = returns.add_forward_returns(returns.add_log_returns(_panel(spark, [0.1, 0.2, -1.0, 0.0])), (1, 2))
    one = _collect(dead, "ret_1d")
    assert one[0] == pytest.approx(0.2) and one[1] == -1.0 and one[2] is None
    assert _collect(dead, "ret_2d")[0] == -1.0
    assert _collect(dead, "cum_log_ret")[2] is None


def test_period_returns_skip_to_next_period_end(spark):
    base = _panel(spark, [0.0, 0.1, 0.1, 0.1, 0.1, 0.1])
    cal = spark.createDataFrame(
        [("week", dt.date(2020, 1, 2)), ("week", dt.date(2020, 1, 5)), ("month", dt.date(2020, 1, 6)),
         ("quarter", dt.date(2020, 1, 6))], "freq string, date date")
    wide = derive_panel(base.withColumn("open", F.lit(1.0)), cal)
    got = {r["date"].day: r for r in wide.collect()}
    assert got[2]["ret_week"] == pytest.approx(1.1 ** 3 - 1)
    assert got[5]["ret_week"] is None and got[3]["ret_week"] is None
    assert got[2]["next_ret_week"] is None


def test_clean_us_worked_case(spark):
    rows = [
        (dt.date(2020, 1, 2), "00012", 9.0, 11.0, -10.5, -99.0, 5.0, 0.0, " 0.01 ", 1.0),
        (dt.date(2020, 1, 3), "00012", 9.0, 11.0, 10.0, 100.0, 5.0, 10.0, "C", 1.0),
        (dt.date(2020, 1, 2), "00012", 9.0, 11.0, -10.5, -99.0, 5.0, 0.0, " 0.01 ", 1.0),
        (dt.date(2020, 1, 6), "00012", 9.0, 11.0, 10.0, 0.0, 5.0, 10.0, "1e-2", 1.0),
    ]
    schema = ("date date, permno string, bidlo double, askhi double, prc double, vol double, shrout double, "
              "openprc double, ret string, exchcd double")
    out = clean.clean_us_quotes(spark.createDataFrame(rows, schema)).orderBy("date").collect()
    assert len(out) == 2
    first = out[0]
    assert first["close"] == 10.5 and first["vol"] is None and first["open"] is None
    assert first["ret"] == pytest.approx(0.01) and first["market_cap"] == pytest.approx(52.5)
    assert first["stock_id"] == "00012"
    assert out[1]["ret"] == pytest.approx(0.01) and out[1]["vol"] is None


def test_clean_cn_adjusts_by_factor_and_keeps_first_copy(spark):
    schema = ("trddt date, stkcd string, opnprc double, hiprc double, loprc double, clsprc double, "
              "dnshrtrd double, dnvaltrd double, dretwd string, dsmvosd double, markettype double, "
              "adjprcwd double, src_file string, src_line long")
    rows = [
        (dt.date(2020, 1, 2), "000001", 9.0, 10.5, 8.5, 10.0, 100.0, 1.0, "0.01", 1000.0, 4.0, 20.0, "b.csv", 2),
        (dt.date(2020, 1, 2), "000001", 1.0, 1.0, 1.0, 1.0, 100.0, 1.0, "0.5", 1000.0, 4.0, 2.0, "a_rev.csv", 9),
        (dt.date(2020, 1, 2), "000001", 9.0, 10.5, 8.5, 10.0, 100.0, 1.0, "0.01", 1000.0, 4.0, 20.0, "a.csv", 5),
        (None, "000001", 9.0, 10.5, 8.5, 10.0, 100.0, 1.0, "0.01", 1000.0, 4.0, 20.0, "a.csv", 3),
    ]
    out = clean.clean_cn_quotes(spark.createDataFrame(rows, schema)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["open"], r["close"], r["high"]) == (18.0, 20.0, 21.0)
    assert r["market_cap"] == 1000.0 and r["shares"] == 50.0


def test_period_ends_include_partial_last_period(spark):
    dates = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (2, 3, 4, 8, 9, 31)] + [(None,)], "date date")
    cal = {(r["freq"], r["date"]) for r in calendars.period_ends_from_dates(dates).collect()}
    assert ("week", dt.date(2024, 1, 4)) in cal and ("week", dt.date(2024, 1, 9)) in cal
    assert ("month", dt.date(2024, 1, 31)) in cal and ("quarter", dt.date(2024, 1, 31)) in cal
    assert ("week", dt.date(2024, 1, 31)) in cal


def test_backward_adjust(spark):
    p = _panel(spark, [0.0, 0.1, -0.5]).withColumns({"open": F.col("close"), "high": F.col("close"),
                                                     "low": F.col("close")})
    out = _collect(returns.backward_adjust(p), "adj_close")
    assert out == pytest.approx([10.0 / 1.1 / 0.5, 10.0 / 0.5, 10.0])
