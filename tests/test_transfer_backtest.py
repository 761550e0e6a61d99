"""Backtests of models that were fitted in another market or on another time scale."""

import pytest

from candlefold.plans import model_jobs, panel_jobs, stages
from tests.reference import run_sql


def test_both_models_are_judged_on_the_same_rows_and_a_rerun_fits_nothing(spark, small_dir, monkeypatch):
    found = {(r.model_kind, r.weighting, r.portfolio): r for r in model_jobs.cn_transfer_backtest(spark, small_dir).collect()}
    assert len(found) == 2 * 2 * 11 and {k for k, _, _ in found} == {"transferred", "retrained"}
    scored = model_jobs.transfer_direct(spark, small_dir).withColumnRenamed("ending_date", "date")
    capped = stages.period_returns(spark, small_dir, "cn", "week").where("market_cap is not null")
    rows = scored.join(capped, ["stock_id", "date"])
    assert {(r.n_rows, r.n_dates) for r in found.values()} == {(rows.count(), rows.select("date").distinct().count())}
    for kind in ("transferred", "retrained"):
        for weighting in ("ew", "vw"):
            high, low, both = (found[kind, weighting, p] for p in ("High", "Low", "H-L"))
            assert both.ret == pytest.approx(high.ret - low.ret)
            assert both.std == 0 or both.sr == pytest.approx(both.ret / both.std)

    def no_fit(*args, **kwargs):
        raise AssertionError("members were fitted again")

    monkeypatch.setattr(model_jobs.models, "train_members", no_fit)
    again = {(r.model_kind, r.weighting, r.portfolio): r for r in model_jobs.cn_transfer_backtest(spark, small_dir).collect()}
    assert {k: r.ret for k, r in again.items()} == pytest.approx({k: r.ret for k, r in found.items()})


def test_longer_windows_are_all_backtested(spark, small_dir):
    found = model_jobs.timescale_transfer_backtest(spark, small_dir).collect()
    assert len(found) == 2 * 2 * 11
    for scale, freq in ((20, "month"), (60, "quarter")):
        known = run_sql(f"""
            WITH p AS (SELECT *, lag(close, {scale - scale // 5}) OVER w AS first_close, row_number() OVER w AS n
                       FROM ({panel_jobs.US_PANEL_SQL}) WINDOW w AS (PARTITION BY stock_id ORDER BY date))
            SELECT count(*) AS n_rows, count(DISTINCT date) AS n_dates FROM p
            WHERE date IN (SELECT date FROM us_index_periods WHERE freq = '{freq}') AND year(date) >= 2024
              AND n >= {scale} AND first_close <> 0 AND ret_{freq} IS NOT NULL AND market_cap IS NOT NULL""", small_dir)
        assert {(r.n_rows, r.n_dates) for r in found if r.scale == scale} == {tuple(known.iloc[0])}
