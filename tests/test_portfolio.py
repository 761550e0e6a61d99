import datetime as dt

import pytest
from pyspark.sql import functions as F

from candlefold.functions.stats import add_rank_normalized
from candlefold.operators import portfolio as pf
from candlefold.plans.signal_metrics import confusion_metrics

D1, D2 = dt.date(2020, 1, 3), dt.date(2020, 1, 10)


def test_buckets_keep_ties_together_and_may_be_empty(spark):
    probs = [0.1, 0.2, 0.2, 0.2, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95]
    rows = spark.createDataFrame([(f"s{i}", D1, p, 0.01, 1.0) for i, p in enumerate(probs)],
                                 "stock_id string, date date, up_prob double, period_ret double, cap double")
    got = [r["bucket"] for r in pf.assign_buckets(rows, (), "up_prob", 5).orderBy("up_prob", "stock_id").collect()]
    assert got == [0, 0, 0, 0, 2, 2, 3, 3, 4, 4]
    rets = {r["portfolio"]: r["ret"] for r in pf.bucket_returns(pf.assign_buckets(rows, (), "up_prob", 5), (), cut=5)
            .where(F.col("weighting") == "ew").collect()}
    assert rets["1"] == 0.0 and rets["0"] == pytest.approx(0.01)


def test_degenerate_date_returns_zero_but_counts(spark):
    rows = spark.createDataFrame([(f"s{i}", D1, 0.5, 0.02 * i, 1.0 + i) for i in range(12)],
                                 "stock_id string, date date, up_prob double, period_ret double, cap double")
    b = pf.assign_buckets(rows)
    rets = pf.bucket_returns(b).collect()
    assert len(rets) == 2 * 11 and all(r["ret"] == 0.0 for r in rets)


def test_turnover_worked_case(spark):
    # long A (+10%) short B (-10%), then long A short C; filler stocks fill the middle buckets
    rows = []
    for d, (top, bottom) in ((D1, ("A", "B")), (D2, ("A", "C"))):
        rows.append((top, d, 0.99, 0.1 if d == D1 else 0.0, 1.0))
        rows.append((bottom, d, 0.01, -0.1 if d == D1 else 0.0, 1.0))
        rows += [(f"m{i}", d, 0.2 + 0.05 * i, 0.0, 1.0) for i in range(8)]
    df = spark.createDataFrame(rows, "stock_id string, date date, up_prob double, period_ret double, cap double")
    to = {r["weighting"]: r["turnover"] for r in pf.turnover(pf.assign_buckets(df)).collect()}
    # one date pair: T = 0.916667; turnover = 4 * T / (2 - 1)
    assert to["ew"] == pytest.approx(4 * 0.9166666667, rel=1e-6)


def test_rank_normalize_worked_case(spark):
    vals = [10.0, 20.0, 20.0, 40.0, 40.0, None]
    df = spark.createDataFrame([(f"s{i}", D1, v) for i, v in enumerate(vals)], "stock_id string, date date, x double")
    out = [r["x"] for r in add_rank_normalized(df, ["x"], ["date"]).orderBy("stock_id").collect()]
    assert out == pytest.approx([-1, -1 / 7, -1 / 7, 1, 1, 0])


def test_confusion_worked_case(spark):
    df = spark.createDataFrame([(3, 4, 1, 2)], "tp long, tn long, fp long, fn long")
    r = confusion_metrics(df).first()
    assert (r["accuracy"], r["diff"]) == pytest.approx((0.7, -0.2))
    assert r["mcc"] == pytest.approx(0.408248, abs=1e-6)


def test_cumulative_returns(spark):
    df = spark.createDataFrame([("p", D1, 0.1), ("p", D2, -1.0), ("p", dt.date(2020, 1, 17), 0.5)],
                               "portfolio string, date date, ret double")
    out = pf.cumulative_returns(df, ["portfolio"]).orderBy("date").collect()
    assert out[0]["cum_ret"] == pytest.approx(0.1) and out[1]["cum_log_ret"] is None
    assert out[2]["cum_ret"] == pytest.approx(-1.0)
