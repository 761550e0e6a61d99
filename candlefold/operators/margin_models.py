"""Linear up/down models that minimise the cross-entropy or the margin loss exactly.

With t the score towards the right class, the losses are ln(1 + exp(-t)) and max(0, 1 - t) / 2.  Both are
limits of  height * width * ln(1 + exp((edge - t) / width)),  whose second derivatives exist: the
cross-entropy has width 1, and the margin loss a width that shrinks until it makes no difference.
Each Newton step takes one pass over the samples.  Tasks return their sums, executors add them up,
and the driver gets one row per model.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Task-side functions of this module travel with the task, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHAPES = {"cross_entropy": (1.0, 0.0), "margin": (0.5, 1.0)}  # height and edge
_NARROWEST = 1e-4


class Model(NamedTuple):
    loss: str
    l2: float
    weights: np.ndarray  # the bias is the last one
    objective: float


def loss_terms(loss: str, t: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The loss itself, its smooth form, and that one's first and second derivative by t."""
    height, edge = SHAPES[loss]
    z = (edge - t) / width
    smooth = height * width * np.logaddexp(0, z)
    share = 0.5 * (1 + np.tanh(z / 2))
    exact = smooth if loss == "cross_entropy" else height * np.maximum(edge - t, 0)
    return exact, smooth, -height * share, height * share * (1 - share) / width


def _sums(samples: DataFrame, trials: dict[int, tuple[str, float, np.ndarray]]) -> dict[int, np.ndarray]:
    """For each trial (loss, width, weights) the summed losses, gradient and curvature over x and sign of ``samples``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            if not len(batch):
                continue
            x = np.nan_to_num(batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1))
            x, sign = np.hstack([x, np.ones((len(x), 1))]), batch.column("sign").to_numpy()
            for name, (loss, width, weights) in trials.items():
                exact, smooth, slope, bend = loss_terms(loss, sign * (x @ weights), width)
                own = np.concatenate([[len(x), exact.sum(), smooth.sum()], x.T @ (slope * sign), ((x.T * bend) @ x).ravel()])
                total[name] = total.get(name, 0) + own
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array(map(list, total.values()), pa.list_(pa.float64()))], names=["trial", "sums"])

    def merge(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, first = 0, None
        for part in parts:
            first = first or part.column("trial").slice(0, 1)
            total = total + sum(np.array(s.values) for s in part.column("sums"))
        yield pa.RecordBatch.from_arrays([first, pa.array([total.tolist()], pa.list_(pa.float64()))], names=["trial", "sums"])

    schema = "trial int, sums array<double>"
    added = samples.mapInArrow(add, schema).groupBy("trial").applyInArrow(merge, schema)
    return {row.trial: np.array(row.sums) for row in added.collect()}


def fit_exactly(samples: DataFrame, settings: list[tuple[str, float]], features: int, tolerance: float = 1e-9) -> list[Model]:
    """Fit a model for each (loss, l2) to ``samples`` with x (array of ``features`` numbers) and sign (1 or -1).

    Minimises the mean loss plus l2 / 2 times the squared weights; the bias isn't penalised.  All models share
    the passes.  Null features count as 0.
    """
    size = features + 1
    states = [{"at": np.zeros(size), "value": np.inf, "step": np.zeros(size), "width": 1.0, "best": (np.inf, None), "done": False} for _ in settings]
    for _ in range(300):
        trials = {i: (settings[i][0], s["width"], s["at"] + s["step"]) for i, s in enumerate(states) if not s["done"]}
        if not trials:
            break
        for i, sums in _sums(samples, trials).items():
            s, (loss, l2), (n, exact, smooth) = states[i], settings[i], sums[:3]
            there = s["at"] + s["step"]
            ridge = np.append(np.full(features, l2), 0.0)
            penalty = 0.5 * (ridge * there * there).sum()
            s["best"] = min(s["best"], (exact / n + penalty, there), key=lambda b: b[0])
            if smooth / n + penalty > s["value"] + 1e-15:  # too far
                s["step"] = s["step"] / 4
                if np.abs(s["step"]).max() > 1e-12:
                    continue
                there = s["at"]
            slope = sums[3 : 3 + size] / n + ridge * there
            bend = sums[3 + size :].reshape(size, size) / n + np.diag(ridge)
            step = -np.linalg.solve(bend + np.eye(size) * (1e-10 * np.trace(bend) / size + 1e-14), slope)
            s.update(at=there, value=smooth / n + penalty, step=step)
            if -slope @ step < max(tolerance, 1e-3 * s["width"] * (loss == "margin")):
                if loss == "cross_entropy" or s["width"] <= _NARROWEST:
                    s["done"] = True
                else:  # the same place on the next, sharper form of the loss
                    s.update(width=s["width"] / 4, value=np.inf, step=np.zeros(size))
    return [Model(loss, l2, s["best"][1], float(s["best"][0])) for (loss, l2), s in zip(settings, states)]
