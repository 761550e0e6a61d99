import os

import pytest

from candlefold.plans import research_tables
from tests.reference import assert_matches


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name, key", [
    ("rank_normalize", ["stockid", "date"]),
    ("characteristic_correlations", ["model", "characteristic"]),
    ("significance_flags", ["model", "characteristic"]),
    ("transfer_gain", ["country", "weighting"]),
    ("gain_vs_market_size", ["weighting"]),
])
def test_research_tables_match_sql(spark, data_dir, name, key):
    job = getattr(research_tables, name)
    assert_matches(job(spark, data_dir), getattr(research_tables, f"{name.upper()}_SQL"), data_dir, key)
