"""Charts, network scores and exact linear models against plain loops on small made-up inputs."""

import datetime as dt
import math
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlefold.operators import charts, margin_models
from candlefold.operators.stock_arrays import PRICES, at_anchors, chart_images, lit_pixels, packed, return_runs


@pytest.fixture(scope="module")
def panel(spark):
    """Two stocks with missing prices, a total loss and rows out of order."""
    from candlefold.plans.stages import derive_panel

    draw, rows = random.Random(3), []
    for stock in ("A", "B"):
        close = 10.0
        for i in range(70):
            ret = -1.0 if (stock, i) == ("B", 50) else draw.uniform(-0.05, 0.05)
            close *= 1 + max(ret, -0.9)
            rows.append((stock, dt.date(2020, 1, 1) + dt.timedelta(days=i), None if i % 11 == 3 else close * 0.99, close * 1.03,
                         close * 0.97, None if i % 17 == 5 else close, None if i % 13 == 4 else 100.0 * i, ret))
    draw.shuffle(rows)
    base = spark.createDataFrame(rows, "stock_id string, date date, open double, high double, low double, close double, vol double, ret double")
    return derive_panel(base, spark.createDataFrame([("week", dt.date(2020, 2, 1))], "freq string, date date")).checkpoint()


@pytest.mark.parametrize("ws, average", [(5, None), (20, None), (20, 20)])
def test_images_light_the_pixels_of_the_windows(spark, panel, ws, average):
    width = charts.CHART_GEOMETRY[ws][1]
    found = at_anchors(panel.select("stock_id", "date", *PRICES), F.lit(True), *chart_images(ws, average))
    pixels = found.where("code IS NULL").select("stock_id", "date", F.explode(lit_pixels(F.col("image"))).alias("p"))
    positions = charts.chart_positions(panel, ws, F.lit(True), ma_lag=average)
    expected = charts.bar_pixels(positions, ws)
    if average:
        expected = expected.union(charts.ma_line_pixels(positions, ws)).distinct()
    expected = {(r.stock_id, r.anchor, r.row * width + r.col) for r in expected.collect()}
    assert {tuple(r) for r in pixels.collect()} == expected and expected
    codes = {(r.stock_id, r.date): r.code for r in found.collect()}
    assert len(codes) == 140 and codes["A", dt.date(2020, 1, 1)] == 1


@pytest.mark.parametrize("style, average", [("pixel", None), ("average", 20)])
def test_other_styles_light_their_own_pixels(spark, panel, style, average):
    found = at_anchors(panel.select("stock_id", "date", *PRICES), F.lit(True), *chart_images(20, average, style))
    pixels = found.where("code IS NULL").select("stock_id", "date", F.explode(lit_pixels(F.col("image"))).alias("p"))
    positions = charts.chart_positions(panel, 20, F.lit(True), ma_lag=average)
    expected = charts.ma_line_pixels(positions, 20) if average else charts.bar_pixels(positions, 20, style)
    expected = {(r.stock_id, r.anchor, r.row * 60 + r.col) for r in expected.collect()}
    assert {tuple(r) for r in pixels.collect()} == expected and expected


def test_runs_of_returns_cover_each_chart(spark, panel):
    found = at_anchors(panel.select("stock_id", "date", *PRICES), F.lit(True), *return_runs(5)).collect()
    charted = {(r.stock_id, r.anchor) for r in charts.chart_positions(panel, 5, F.lit(True)).select("stock_id", "anchor").collect()}
    assert {(r.stock_id, r.date) for r in found} == charted
    returns = {(r.stock_id, r.date): r.ret for r in panel.collect()}
    for row in found:
        days = [run.up for run in row.runs for _ in range(run.start, run.end + 1)]
        assert days == [returns[row.stock_id, row.date - dt.timedelta(days=4 - i)] >= 0 for i in range(5)]
        assert [run.segment for run in row.runs] == list(range(1, len(row.runs) + 1))


def test_histories_are_dealt_to_as_many_tasks_as_asked_for(spark, panel):
    """However few partitions the session gives a shuffle, so that a larger panel doesn't mean larger tasks."""
    rows = panel.select("stock_id", "date", *PRICES)
    assert at_anchors(rows, F.lit(True), *return_runs(5), 23).rdd.getNumPartitions() == 23
    assert packed(rows, 23).rdd.getNumPartitions() == 23


def test_exact_models_reach_the_smallest_objective(spark):
    draw = random.Random(1)
    points = [(draw.gauss(0, 1), draw.choice([-1.0, 1.0])) for _ in range(60)]
    points = [(x + 0.6 * sign, sign) for x, sign in points]
    samples = spark.createDataFrame([([x], sign) for x, sign in points], "x array<double>, sign double")
    settings = [("cross_entropy", 0.0), ("margin", 0.0), ("margin", 0.1)]
    for model in margin_models.fit_exactly(samples, settings, 1):
        def objective(w, b):
            losses = [sign * (w * x + b) for x, sign in points]
            losses = [math.log1p(math.exp(-t)) if model.loss == "cross_entropy" else max(0, 1 - t) / 2 for t in losses]
            return sum(losses) / len(points) + model.l2 / 2 * w * w

        assert model.objective == pytest.approx(objective(*model.weights), abs=1e-9)
        around = min(objective(w / 50, b / 50) for w in range(0, 200) for b in range(-100, 100))
        assert model.objective <= around + 1e-5
