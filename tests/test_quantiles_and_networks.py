"""Exact quantiles against numpy, and the layers of a fitted network."""

import random

import numpy as np
import pytest

from candlefold.functions.quantiles import exact_quantiles, group_quantiles


def test_quantiles_with_many_equal_values(spark):
    draw = random.Random(3)
    rows = [(g, draw.choice([None, 0.5, 0.5, 0.5, draw.gauss(0, 1)])) for g in (1, 1, 2, 3) for _ in range(80)] + [(4, 2.0)] * 90
    df = spark.createDataFrame(rows, "g int, v double").repartition(5)
    for p in (0.0, 0.37, 0.5, 1.0):
        found = {r.g: (r.n, r.q) for r in group_quantiles(df, "v", ["g"], p).collect()}
        for g in (1, 2, 3, 4):
            known = [v for k, v in rows if k == g and v is not None]
            assert found[g] == (len(known), pytest.approx(np.quantile(known, p)))
    n, some = exact_quantiles(df, "v", [0.25, 0.5, 0.9])
    known = [v for _, v in rows if v is not None]
    assert n == len(known) and some == pytest.approx(list(np.quantile(known, [0.25, 0.5, 0.9])))
    assert exact_quantiles(df.where("v > 100"), "v", [0.5]) == (0, [None])
