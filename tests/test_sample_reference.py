import os

import pytest

from candlefold.plans import chart_jobs
from tests.reference import assert_matches


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name, key", [
    ("sample_labels", ["stock_id", "date"]),
    ("training_target", ["stock_id", "date"]),
    ("valid_samples", ["stock_id", "date"]),
    ("purge_tail", ["stock_id", "date"]),
    ("subsample_frequency", ["stock_id", "date"]),
    ("tstat_filter", ["stock_id", "date"]),
    ("top_cap_universe", ["year", "stock_id"]),
    ("trailing_window_rejects", ["code"]),
    ("rebased_windows", ["stock_id", "anchor", "pos"]),
    ("chart_price_scale", ["stock_id", "anchor", "pos"]),
])
def test_sample_jobs_match_sql(spark, data_dir, name, key):
    job = getattr(chart_jobs, name)
    assert_matches(job(spark, data_dir), getattr(chart_jobs, f"{name.upper()}_SQL"), data_dir, key)
