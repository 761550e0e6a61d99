import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlefold.operators import charts, series
from candlefold.plans.stages import derive_panel


def _panel(spark, bars, start=dt.date(2020, 1, 6)):
    """Bars of (open, high, low, close, vol); returns are close-to-close so rebuilt prices equal closes."""
    rows, prev = [], None
    for i, (o, h, lo, c, v) in enumerate(bars):
        r = 0.0 if prev is None else c / prev - 1
        rows.append(("S", start + dt.timedelta(days=i), float(o), float(h), float(lo), float(c), float(v), r))
        prev = c
    base = spark.createDataFrame(rows, "stock_id string, date date, open double, high double, low double, "
                                       "close double, vol double, ret double")
    last = start + dt.timedelta(days=len(bars) - 1)
    cal = spark.createDataFrame([("week", last)], "freq string, date date")
    return derive_panel(base, cal)


def test_pixel_rounding_is_half_even(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,)], "v double")
    got = [r[0] for r in df.select(charts.pixel_y(F.col("v"), F.lit(0.0), F.lit(24.0), 25)).collect()]
    assert got == [0, 2, 2]


def test_five_day_bar_chart_worked_case(spark):
    bars = [(1.00, 1.02, 0.98, 1.00, 100), (1.01, 1.06, 1.00, 1.05, 200), (1.05, 1.07, 1.01, 1.02, 300),
            (1.02, 1.09, 1.01, 1.08, 400), (1.08, 1.12, 1.06, 1.10, 600)]
    panel = _panel(spark, bars)
    pos = charts.chart_positions(panel, 5, F.col("is_week"), ma_lag=None)
    ys = [(r["y_open"], r["y_high"], r["y_low"], r["y_close"], r["h_vol"]) for r in pos.orderBy("pos").collect()]
    assert ys == [(3, 7, 0, 3, 1), (5, 14, 3, 12, 2), (12, 15, 5, 7, 3), (7, 19, 5, 17, 4), (17, 24, 14, 21, 6)]
    px = charts.bar_pixels(pos, 5).collect()
    assert len(px) == 83
    assert len({(r["row"], r["col"]) for r in px}) == 83
    assert all(0 <= r["row"] < 32 and 0 <= r["col"] < 15 for r in px)
    sparse = {(r["row"], r["col"]) for r in charts.bar_pixels(pos, 5, "pixel").collect()}
    assert sparse <= {(r["row"], r["col"]) for r in px}
    img = charts.pack_images(charts.bar_pixels(pos, 5), 5).first()
    assert np.frombuffer(img["image"], dtype=np.uint8).sum() == 83 * 255


def _rising(n):
    return [(10 + i, 10.5 + i, 9.5 + i, 10 + i + 0.2 * (i % 3), 100.0 + i) for i in range(n)]


@pytest.mark.parametrize("n_rows,made", [(38, False), (39, True)])
def test_series_tensor_needs_full_warm_up(spark, n_rows, made):
    s = series.series_tensor(_panel(spark, _rising(n_rows)), 20, F.col("is_week")).collect()
    assert bool(s) == made
    if made:
        p = s[0]["predictor"]
        assert len(p) == 6 and all(len(c) == 20 for c in p)
        assert p[3][0] == pytest.approx(1.0)
        assert all(v is not None for v in p[4])


def test_chart_is_scale_invariant(spark):
    base = _rising(25)
    scaled = [(o * 3, h * 3, lo * 3, c * 3, v) for o, h, lo, c, v in base]
    a = charts.chart_positions(_panel(spark, base), 20, F.col("is_week"), ma_lag=None)
    b = charts.chart_positions(_panel(spark, scaled), 20, F.col("is_week"), ma_lag=None)
    cols = ["pos", "y_open", "y_high", "y_low", "y_close", "h_vol"]
    assert a.select(*cols).orderBy("pos").collect() == b.select(*cols).orderBy("pos").collect()


def _with_losses(spark, losses, n=100):
    """Quotes of one stock whose return is -1 at the given rows; trading goes on afterwards."""
    rows = [("S", dt.date(2020, 1, 6) + dt.timedelta(days=i), 9.0 + i % 4, 12.0 + i % 5, 8.0, 10.0 + i % 3, 5.0 + i,
             -1.0 if i in losses else (i % 7 - 3) / 100) for i in range(n)]
    base = spark.createDataFrame(rows, "stock_id string, date date, open double, high double, low double, "
                                       "close double, vol double, ret double")
    return rows, derive_panel(base, spark.createDataFrame([("week", rows[-1][1])], "freq string, date date"))


def _rebuilt(rows):
    """Closes of the loaded rows, built one by one from a first close of 1."""
    closes = [1.0]
    for row in rows[1:]:
        closes.append(closes[-1] * (1 + row[7]))
    return closes


@pytest.mark.parametrize("losses", [{45}, {45, 50}, {99}, {0}])
def test_windows_around_a_total_loss(spark, losses):
    rows, panel = _with_losses(spark, losses)
    found = {(r["anchor"], r["pos"]): r for r in charts.chart_positions(panel, 20, F.lit(True), ma_lag=20).collect()}
    expected = 0
    for end in range(19, len(rows)):
        loaded = rows[end - 39 : end + 1] if end >= 39 else rows[end - 19 : end + 1]
        closes, first = _rebuilt(loaded), len(loaded) - 20
        if closes[first] == 0:
            assert (rows[end][1], 0) not in found
            continue
        for pos in range(20):
            at, got = first + pos, found[rows[end][1], pos]
            expected += 1
            base = closes[first]
            assert got["r_close"] == pytest.approx(closes[at] / base)
            assert got["r_high"] == pytest.approx(loaded[at][3] * closes[at] / loaded[at][5] / base)
            assert got["r_prev_close"] == (pytest.approx(closes[at - 1] / base) if at else None)
            mean = sum(closes[at - 19 : at + 1]) / 20 / base if at >= 19 and len(loaded) == 40 else None
            assert got["r_ma"] == (None if mean is None else pytest.approx(mean, abs=1e-12))
            assert 0 <= got["y_low"] <= got["y_high"] <= 50
    assert len(found) == expected


def test_series_samples_around_a_total_loss(spark):
    rows, panel = _with_losses(spark, {45})
    found = {r["date"]: r["predictor"] for r in series.series_tensor(panel, 20, F.lit(True)).collect()}
    for end in range(38, len(rows)):
        closes = _rebuilt(rows[end - 38 : end + 1])
        if closes[19] == 0:
            assert rows[end][1] not in found
            continue
        sample = found.pop(rows[end][1])
        assert sample[3] == pytest.approx([c / closes[19] for c in closes[19:]])
        means = [sum(closes[i - 19 : i + 1]) / 20 / closes[19] for i in range(19, 39)]
        assert sample[4] == pytest.approx(means, abs=1e-12)
    assert not found
