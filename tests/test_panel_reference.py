import os

import pytest

from candlefold.plans import panel_jobs, profiling
from tests.reference import assert_matches


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_us_panel_matches_sql(spark, data_dir):
    n = assert_matches(panel_jobs.us_panel_build(spark, data_dir), panel_jobs.US_PANEL_SQL, data_dir,
                       ["stock_id", "date"])
    assert n > 0


def test_cn_panel_matches_sql(spark, data_dir):
    assert_matches(panel_jobs.cn_panel_build(spark, data_dir), panel_jobs.CN_PANEL_SQL, data_dir,
                   ["stock_id", "date"])


def test_period_end_calendar_matches_sql(spark, data_dir):
    assert_matches(panel_jobs.period_end_calendar(spark, data_dir), panel_jobs.PERIOD_END_CALENDAR_SQL, data_dir,
                   ["market", "freq", "date"])


def test_every_fifth_day_matches_sql(spark, data_dir):
    assert_matches(panel_jobs.every_fifth_day(spark, data_dir), panel_jobs.EVERY_FIFTH_DAY_SQL, data_dir, ["date"])


def test_every_fifth_day_rejects_a_missing_anchor(spark, data_dir):
    with pytest.raises(ValueError):
        panel_jobs.every_fifth_day(spark, data_dir, anchor="2019-01-05").collect()


@pytest.mark.parametrize("name, key", [
    ("listing_coverage", ["stock_id"]),
    ("delisting_status", ["status"]),
    ("stocks_per_year", ["market", "stage", "year"]),
    ("period_end_weekdays", ["market", "freq", "weekday"]),
    ("return_completeness", ["column_name"]),
    ("return_reconciliation", []),
])
def test_profiling_matches_sql(spark, data_dir, name, key):
    job = getattr(profiling, name)
    assert_matches(job(spark, data_dir), getattr(profiling, f"{name.upper()}_SQL"), data_dir, key)


@pytest.mark.parametrize("name, key", [
    ("period_return_tables", ["market", "freq", "stock_id", "date"]),
    ("delayed_period_returns", ["stock_id", "date", "delay"]),
    ("backward_adjusted_prices", ["stock_id", "date"]),
    ("calendar_diff", ["side", "date"]),
])
def test_period_tables_match_sql(spark, data_dir, name, key):
    job = getattr(panel_jobs, name)
    assert_matches(job(spark, data_dir), getattr(panel_jobs, f"{name.upper()}_SQL"), data_dir, key)
