"""6 x N numeric series samples and their scalings.

A sample holds, for the last N rows up to an anchor, the rebased open, high,
low, close, the N-day moving average of the rebuilt close, and raw volume.
They are cut out of each stock's history at the anchors only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlefold.config import IN_SAMPLE_YEARS, SERIES_CHANNELS
from candlefold.operators.stock_arrays import PRICES, at_anchors, at_packed_anchors, series_samples


def series_tensor(panel: DataFrame, n: int, anchors: Column, tasks: int | None = None, kept: list[Column] = ()) -> DataFrame:
    """(stock_id, date, predictor, window_size) at anchor rows with 2N - 1 loaded rows.

    Skips anchors whose first loaded close is NULL or 0, or whose rebuilt close
    at the first of the last N rows is 0 (a total loss in between).  After a
    loss within the last N rows, prices are 0.  The columns ``kept`` of the anchor
    row, and then its ``ret``, follow if there are any.
    """
    rows = panel.select("stock_id", "date", *PRICES, *kept, F.coalesce(anchors, F.lit(False)).alias("chosen"))
    found = at_anchors(rows, F.col("chosen"), *series_samples(n), tasks).withColumn("window_size", F.lit(n))
    sample = found.select("stock_id", "date", "predictor", "window_size", *[c for c in rows.columns if c not in ("stock_id", "date", "chosen", *PRICES)], "ret")
    return sample if kept else sample.drop("ret")


def packed_series(histories: DataFrame, n: int, anchors: Column, *kept: str) -> DataFrame:
    """The samples of ``series_tensor`` from packed histories, with the columns ``kept`` of their last day.

    ``anchors`` gives an array of flags.  Nothing is shuffled, however often the samples are made anew.
    """
    rows = histories.select("stock_id", "date", *PRICES, *kept, anchors.alias("is_anchor"))
    return at_packed_anchors(rows, *series_samples(n)).select("stock_id", "date", "predictor", *kept)


def minmax_series(series: DataFrame) -> DataFrame:
    """Price channels (first five) scaled jointly to [0, 1]; volume scaled alone; NULLs stay NULL."""
    p = F.col("predictor")
    prices = F.flatten(F.slice(p, 1, 5))
    vals = F.filter(prices, lambda x: x.isNotNull())
    lo, hi = F.array_min(vals), F.array_max(vals)
    vol = F.filter(p[5], lambda x: x.isNotNull())
    # columns of their own, so that they are found once per sample and not once per value
    series = series.withColumns({"_lo": lo, "_hi": hi, "_vol_lo": F.array_min(vol), "_vol_hi": F.array_max(vol)})

    def scale(arr, low, high):
        a, b = F.col(low), F.col(high)
        return F.transform(arr, lambda x: F.when(b != a, (x - a) / (b - a)))

    out = F.array(*[scale(p[i], "_lo", "_hi") for i in range(5)], scale(p[5], "_vol_lo", "_vol_hi"))
    return series.select("stock_id", "date", out.alias("predictor"))


def devol_series(series: DataFrame, ewma: DataFrame) -> DataFrame:
    """Step-to-step relative change of each channel over sqrt(ewma_vol) of the anchor; step 0 is 0."""
    j = series.join(ewma.select("stock_id", "date", "ewma_vol"), ["stock_id", "date"], "left")
    sd = F.when(F.col("ewma_vol") > 0, F.sqrt("ewma_vol"))

    def dev(arr):
        return F.transform(arr, lambda x, i: F.when(
            i == 0, F.lit(0.0)).otherwise(
            F.try_divide(F.try_divide(x, F.when(arr[i - 1] != 0, arr[i - 1])) - 1, sd)))

    p = F.col("predictor")
    return j.select("stock_id", "date", F.array(*[dev(p[i]) for i in range(6)]).alias("predictor"))


def channel_moments(series: DataFrame, years=IN_SAMPLE_YEARS) -> DataFrame:
    """Per-channel mean and population std of non-null values over samples dated in ``years``.

    One distributed aggregate over the exploded channel values (map-side combined).
    """
    lo, hi = years
    s = series.where(F.year("date").between(lo, hi))
    ex = s.select(F.posexplode("predictor").alias("ch", "arr")).select("ch", F.explode("arr").alias("v"))
    return ex.where(F.col("v").isNotNull()).groupBy("ch").agg(
        F.avg("v").alias("mean"), F.stddev_pop("v").alias("std"))


def standardize_series(series: DataFrame, moments: DataFrame, *kept: str) -> DataFrame:
    """z = (v - mean) / std per channel; NULL, infinite or undefined results become 0.

    The moments table has six rows and is broadcast as a literal array.  The columns ``kept`` stay.
    """
    rows = {r["ch"]: (r["mean"], r["std"]) for r in moments.collect()}
    p = F.col("predictor")
    chans = []
    for i in range(len(SERIES_CHANNELS)):
        m, s = rows.get(i, (None, None))
        mean = F.lit(m).cast("double")
        std = F.lit(s).cast("double")

        chans.append(F.transform(p[i], _zscore(mean, std)))
    return series.select("stock_id", "date", F.array(*chans).alias("predictor"), *kept)


def _zscore(mean: Column, std: Column):
    def z(x):
        v = F.try_divide(x - mean, F.when(std != 0, std))
        return F.when(v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), F.lit(0.0)).otherwise(v)
    return z


def lag_features(scaled: DataFrame, n: int = 5) -> DataFrame:
    """Named lag columns {channel}_lag_{i} (lag 1 = anchor day) without the oldest close."""
    p = F.col("predictor")
    cols = []
    for ci, ch in enumerate(SERIES_CHANNELS):
        for lag in range(1, n + 1):
            if ch == "close" and lag == n:
                continue
            cols.append(F.element_at(p[ci], n - lag + 1).alias(f"{ch}_lag_{lag}"))
    return scaled.select("stock_id", "date", *cols)


def flatten_features(series: DataFrame) -> DataFrame:
    """Predictor arrays flattened to one feature vector per sample (MLlib input)."""
    from pyspark.ml.functions import array_to_vector

    return series.withColumn("features", array_to_vector(F.flatten("predictor")))
