"""Jobs keep their tasks small and leave the arrays of samples where they were made."""

import datetime as dt
import time

from pyspark.sql import functions as F

from candlefold.config import SIGNAL_MODELS
from candlefold.operators import clean, series
from candlefold.plans import chart_jobs
from candlefold.sources.signals import load_signals

DAY = dt.date(2024, 1, 5)


def _tasks(df):
    return df.select(F.spark_partition_id().alias("task")).distinct().count()


def test_quotes_are_cleaned_in_as_many_tasks_as_asked_for(spark):
    quotes = spark.range(2000).select(
        F.date_add(F.lit(DAY), (F.col("id") % 500).cast("int")).alias("date"), (F.col("id") % 500 % 3).cast("string").alias("permno"),
        *[F.lit(1.0).alias(c) for c in ("bidlo", "askhi", "prc", "vol", "shrout", "openprc", "exchcd")], F.lit("0.01").alias("ret"))
    cleaned = clean.clean_us_quotes(quotes, 40)
    assert cleaned.count() == 500
    assert _tasks(cleaned) > 30


def test_signals_pick_their_row_by_model_before_they_become_long(spark):
    first, second = SIGNAL_MODELS[:2]
    schema = "date string, stockid string, market string, marketcap double, " + ", ".join(f"{m} double" for m in SIGNAL_MODELS)
    rest = [None] * (len(SIGNAL_MODELS) - 2)
    rows = [("05/01/2024", "12", "cn", 1.0, 0.1, 0.2, *rest), ("05/01/2024", "000012", "cn", 2.0, None, 0.3, *rest)]
    found = load_signals(spark.createDataFrame(rows * 2, schema), tasks=3)
    assert sorted((r.model, r.stock_id, r.up_prob, r.market_cap) for r in found.collect()) == sorted(
        [(first, "000012", 0.1, 1.0), (second, "000012", 0.3, 2.0)])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Expand") < plan.index("Aggregate")  # plans are written from the result down to the tables


def test_ranges_are_found_once_per_sample(spark):
    days = 400
    values = F.transform(F.sequence(F.lit(1), F.lit(days)), lambda day: day + F.col("id") % 7 + F.lit(0.5))
    samples = spark.range(0, 60, 1, 1).select(
        F.col("id").cast("string").alias("stock_id"), F.lit(DAY).alias("date"), F.array(*[values] * 6).alias("predictor")).localCheckpoint()
    began = time.perf_counter()
    scaled = series.minmax_series(samples).collect()
    assert time.perf_counter() - began < 10
    assert all(channel[0] == 0 and channel[-1] == 1 for row in scaled for channel in row.predictor)


def test_series_samples_are_labelled_without_a_join(spark, small_dir, monkeypatch):
    monkeypatch.setattr(chart_jobs, "work_root", lambda _: None)
    labelled = chart_jobs.market_series_samples(spark, small_dir)
    assert "Join" not in labelled._jdf.queryExecution().optimizedPlan().toString()
    panel = chart_jobs.sample_labels(spark, small_dir)
    assert labelled.count() > 0
    assert labelled.select(*panel.columns).exceptAll(panel).count() == 0
