import os

import pytest

from candlefold.plans import backtests
from tests.reference import assert_matches


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_decile_returns_match_sql(spark, data_dir):
    n = assert_matches(backtests.decile_returns(spark, data_dir), backtests.DECILE_RETURNS_SQL, data_dir,
                       ["weighting", "date", "portfolio"])
    assert n > 0


def test_decile_backtest_matches_sql(spark, data_dir):
    assert_matches(backtests.decile_portfolio_backtest(spark, data_dir), backtests.DECILE_PORTFOLIO_BACKTEST_SQL,
                   data_dir, ["weighting", "portfolio"])


@pytest.mark.parametrize("name, key", [
    ("index_period_returns", ["index_code", "freq", "date"]),
    ("read_benchmark", ["market", "freq", "date"]),
    ("cumulative_portfolio_returns", ["weighting", "portfolio", "date"]),
])
def test_benchmark_tables_match_sql(spark, data_dir, name, key):
    job = getattr(backtests, name)
    assert_matches(job(spark, data_dir), getattr(backtests, f"{name.upper()}_SQL"), data_dir, key)


def test_market_stock_counts_match_sql(spark, data_dir):
    from candlefold.plans import research_tables
    assert_matches(research_tables.market_stock_counts(spark, data_dir), research_tables.MARKET_STOCK_COUNTS_SQL,
                   data_dir, ["country"])


@pytest.mark.parametrize("name, key", [
    ("accuracy_by_decile", ["model", "bucket"]),
    ("sharpe_grid", ["model", "weighting"]),
    ("rank_against_strategies", []),
])
def test_all_model_backtests_match_sql(spark, data_dir, name, key):
    job = getattr(backtests, name)
    assert_matches(job(spark, data_dir), getattr(backtests, f"{name.upper()}_SQL"), data_dir, key)


@pytest.mark.parametrize("name, key", [
    ("large_cap_backtest", ["weighting", "portfolio"]),
    ("transaction_cost_returns", ["weighting", "date", "portfolio"]),
    ("extreme_bucket_ic", ["weighting"]),
    ("benchmark_curves", ["weighting", "series", "date"]),
    ("vol_adjusted_curves", ["weighting", "series", "date"]),
    ("horizon_backtest", ["horizon", "weighting", "portfolio"]),
])
def test_backtest_variants_match_sql(spark, data_dir, name, key):
    job = getattr(backtests, name)
    assert_matches(job(spark, data_dir), getattr(backtests, f"{name.upper()}_SQL"), data_dir, key)


def test_daily_value_matches_sql(spark, data_dir):
    n = assert_matches(backtests.daily_strategy_value(spark, data_dir), backtests.DAILY_STRATEGY_VALUE_SQL, data_dir,
                       ["weighting", "date"])
    assert n > 0


def test_delay_changes_the_returns_of_the_backtest(spark, data_dir):
    late = backtests.horizon_backtest(spark, data_dir).where("horizon = 'delay_3'").drop("horizon")
    found = backtests.decile_portfolio_backtest(spark, data_dir, delay=3)
    rows = [{(r.weighting, r.portfolio): r.ret for r in df.collect()} for df in (found, late)]
    assert rows[0] == pytest.approx(rows[1])


def test_large_cap_filter_that_binds_matches_sql(spark, data_dir):
    assert_matches(backtests.large_cap_backtest(spark, data_dir, k=3), backtests.large_cap_backtest_sql(3), data_dir,
                   ["weighting", "portfolio"])
