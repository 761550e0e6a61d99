"""Regressions: fits worked out by hand, and the pooled tables against numpy on a frame that DuckDB builds."""

import math

import numpy as np
import pytest

from candlefold.config import CHARACTERISTICS
from candlefold.functions.stats import add_rank_normalized
from candlefold.operators import regression as rg
from candlefold.plans import regression_jobs
from candlefold.plans.panel_jobs import PERIOD_RETURN_TABLES_SQL
from candlefold.sources.signals import SIGNAL_TABLE_LOAD_SQL
from tests.reference import run_sql

XS = ["up_prob", *CHARACTERISTICS]


def test_least_squares_by_hand(spark):
    df = spark.createDataFrame([(0.0, 1.0), (1.0, 3.0), (2.0, 4.0), (3.0, 8.0)], "x double, y double")
    _, rows = rg.fit_ols(df, "y", ["x"])
    const, slope = rows
    assert const[0] == "const" and const[1:3] == pytest.approx((0.7, math.sqrt(0.63)))
    assert slope[0] == "x" and slope[1:4] == pytest.approx((2.2, math.sqrt(0.18), 2.2 / math.sqrt(0.18)))
    assert slope[5] == 4 and slope[6] == pytest.approx(1 - 1.8 / 26)


def test_logit_by_hand(spark):
    # One of four is positive at x = 0 and three of four at x = 1, so the fit gives just these shares.
    data = [(0.0, 1.0)] + [(0.0, 0.0)] * 3 + [(1.0, 1.0)] * 3 + [(1.0, 0.0)]
    _, (const, slope) = rg.fit_logit(spark.createDataFrame(data, "x double, y double"), "y", ["x"])
    assert const[1:3] == pytest.approx((-math.log(3), math.sqrt(4 / 3)))
    assert slope[1:3] == pytest.approx((2 * math.log(3), math.sqrt(8 / 3)))
    assert slope[6] == pytest.approx(1 - (math.log(0.25) + 3 * math.log(0.75)) / (4 * math.log(0.5)))


def test_baselines_and_scores_by_hand(spark):
    past = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 8.0)], "stock_id string, y double")
    later = spark.createDataFrame([("a", 2.0, 1.0), ("b", 5.0, 5.0), ("c", 4.0, 2.0)], "stock_id string, y double, pred double")
    based = rg.stock_mean_baseline(past, later, "y", min_rows=2)
    assert {r.stock_id: r.baseline for r in based.collect()} == {"a": 2.0, "b": 4.0, "c": 4.0}
    assert rg.r2_against(based, "y", "pred", "baseline").first()[:] == (3, 1 - 5 / 1)
    even = spark.createDataFrame([(1.0, 0.8, 0.5), (0.0, 1.0, 0.5)], "y double, p double, base double")
    loss = -(math.log(0.8) + math.log(1e-15)) / 2  # a certain but wrong forecast counts as 1 - 1e-15
    assert rg.mcfadden_against(even, "y", "p", "base").first()["r2"] == pytest.approx(1 - loss / math.log(2), rel=1e-2)


def test_ranks_share_ties_and_pass_over_nulls(spark):
    rows = [(1, 5.0, 1), (1, 7.0, 1), (1, 7.0, 1), (1, 9.0, 1), (1, None, 1), (2, 3.0, 4), (None, None, 2), (None, 4.0, 3)]
    df = spark.createDataFrame(rows, "day int, a double, b int")
    found = sorted(add_rank_normalized(df, ["a", "b"], ["day"]).collect(), key=lambda r: (r.day or 0, r.a))
    assert [(r.day, r.a) for r in found] == [(None, 0.0), (None, 0.0), (1, -1.0), (1, 0.0), (1, 0.0), (1, 0.0), (1, 1.0), (2, 0.0)]
    assert sorted(r.b for r in found if r.day is None) == [-1.0, 1.0]
    assert add_rank_normalized(df.limit(0), ["a"], ["day"]).count() == 0


@pytest.fixture(scope="module")
def frame(small_dir):
    """Complete rows with signal, return and characteristics, and all of them ranked per date."""
    rows = run_sql(f"""
        SELECT s.stock_id, s.date, s.up_prob, r.period_ret, {', '.join(f'c.{c}' for c in CHARACTERISTICS)}
        FROM ({SIGNAL_TABLE_LOAD_SQL}) s
        JOIN (SELECT * FROM ({PERIOD_RETURN_TABLES_SQL}) WHERE market = 'us' AND freq = 'week') r USING (stock_id, date)
        JOIN (SELECT DISTINCT * FROM stock_chars) c ON c.stockid = s.stock_id AND c.date = s.date
        WHERE s.market = 'us' AND s.model = 'cnn20d5p'""", small_dir).dropna()
    rows["y"], rows["up"] = rows["period_ret"], (rows["period_ret"] > 0).astype(float)
    for c in ["y", *XS]:
        ranks = rows.groupby("date")[c].rank()
        low, high = (ranks.groupby(rows["date"]).transform(f) for f in ("min", "max"))
        rows[c] = (2 * (ranks - low) / (high - low) - 1).fillna(0.0)
    assert len(rows) > 100
    return rows


def design(rows):
    return np.column_stack([np.ones(len(rows)), rows[XS].to_numpy()])


def test_pooled_ols_equals_numpy(spark, small_dir, frame):
    x, y = design(frame), frame["y"].to_numpy()
    want = np.linalg.lstsq(x, y, rcond=None)[0]
    left = y - x @ want
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * (left @ left) / (len(y) - len(want)))
    found = {r.term: r for r in regression_jobs.pooled_ols(spark, small_dir).collect()}
    assert [found[t].coef for t in ["const", *XS]] == pytest.approx(want, abs=1e-6)
    assert [found[t].se for t in ["const", *XS]] == pytest.approx(errors, rel=1e-6)
    assert found["const"].n == len(y)
    assert found["const"].r2 == pytest.approx(1 - left @ left / ((y - y.mean()) @ (y - y.mean())), abs=1e-6)


def test_pooled_logit_solves_its_score_equations(spark, small_dir, frame):
    found = {r.term: r.coef for r in regression_jobs.pooled_logit(spark, small_dir).collect()}
    x = design(frame)
    chance = 1 / (1 + np.exp(-x @ np.array([found[t] for t in ["const", *XS]])))
    assert x.T @ (frame["up"].to_numpy() - chance) == pytest.approx(np.zeros(x.shape[1]), abs=1e-4)


def test_out_of_sample_r2_equals_numpy(spark, small_dir, frame):
    years = frame["date"].dt.year
    past, later = frame[years.between(2019, 2023)], frame[years >= 2024]
    guess = design(later) @ np.linalg.lstsq(design(past), past["y"].to_numpy(), rcond=None)[0]
    stocks = past.groupby("stock_id")["y"].agg(["mean", "count"])
    means = stocks["mean"].where(stocks["count"] >= 36)
    bases = {"stock_mean": later["stock_id"].map(means).fillna(past["y"].mean()), "test_mean": later["y"].mean()}
    found = {r.baseline: r for r in regression_jobs.oos_r2(spark, small_dir).collect()}
    for name, base in bases.items():
        want = 1 - ((later["y"] - guess) ** 2).sum() / ((later["y"] - base) ** 2).sum()
        assert (found[name].n_oos, found[name].r2_oos) == (len(later), pytest.approx(want, abs=1e-6))
    rows = regression_jobs.stock_mean_baseline(spark, small_dir).toPandas()
    assert sorted(rows["baseline"]) == pytest.approx(sorted(bases["stock_mean"]), abs=1e-9)


@pytest.mark.parametrize("coef, p, text", [(0.123, 0.001, "0.12***"), (-1.0, 0.03, "-1.00**"), (2.0, 0.07, "2.00*"), (2.0, 0.5, "2.00"), (None, None, None)])
def test_stars(coef, p, text):
    assert regression_jobs.starred(coef, p) == text
