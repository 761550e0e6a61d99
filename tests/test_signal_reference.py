import os

import pytest

from candlefold.plans import signal_metrics
from tests.reference import assert_matches


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_signal_table_matches_sql(spark, data_dir):
    n = assert_matches(signal_metrics.signal_table_load(spark, data_dir), signal_metrics.SIGNAL_TABLE_LOAD_SQL,
                       data_dir, ["market", "model", "stock_id", "date"])
    assert n > 0


@pytest.mark.parametrize("name", ["classification_metrics", "prediction_loss", "information_coefficient",
                                  "oos_prediction_metrics"])
def test_signal_metrics_match_sql(spark, data_dir, name):
    assert_matches(getattr(signal_metrics, name)(spark, data_dir), getattr(signal_metrics, f"{name.upper()}_SQL"),
                   data_dir, ["model"])


@pytest.mark.parametrize("name, key", [("yearly_accuracy", ["period", "year"]), ("ensemble_summary", ["member"])])
def test_signal_reports_match_sql(spark, data_dir, name, key):
    assert_matches(getattr(signal_metrics, name)(spark, data_dir), getattr(signal_metrics, f"{name.upper()}_SQL"),
                   data_dir, key)
