"""Samples that models learn from: how they are made, split and passed over."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlefold.operators import samples
from candlefold.plans import model_jobs, stages


def test_samples_are_made_and_split_without_a_shuffle(spark, small_dir):
    rows, _ = model_jobs.sample_features(spark, small_dir)
    rows = model_jobs.with_splits(rows, stages.wide_panel(spark, small_dir, "us"))
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()


def test_the_lowest_hashes_train(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(61)]
    df = spark.createDataFrame([(s, d) for s in "abc" for d in [*days, dt.date(2024, 5, 1)]], "stock_id string, date date")
    assert "Exchange" not in samples.sample_split(df, 2)._jdf.queryExecution().executedPlan().toString()
    hashes = F.xxhash64(F.lit(7), F.col("member"), "stock_id", "date")
    for member in (0, 1):
        found = samples.sample_split(df, 2, seed=7).where(F.col("member") == member).select("split", hashes.alias("h")).collect()
        order = [r.split for r in sorted(found, key=lambda r: r.h) if r.split != "test"]
        assert order == ["train"] * 128 + ["validate"] * 55 and len(found) == 186
