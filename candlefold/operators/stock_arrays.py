"""Charts and series samples drawn from a stock's whole history at once.

The panel is shuffled by stock once.  A task then holds one history at a time, as arrays, and cuts all
windows that end at an anchor out of it, for every calendar in the same pass.  A history is bounded by the
number of trading days, so that memory doesn't grow with the panel.

Prices in a window are rebuilt from total returns on the base of its first charted close.  From a total loss
on they are 0.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlefold.config import CHART_GEOMETRY

# Task-side functions of this module travel with the task, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PRICES = ("open", "high", "low", "close", "vol", "ret")


def _histories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one stock at a time, from batches sorted by stock_id."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        codes = batch.column("stock_id").dictionary_encode().indices.to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(np.diff(codes)) + 1), len(codes)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            part = batch.slice(start, end - start)
            if held and len(part) and held[-1].column("stock_id")[0] != part.column("stock_id")[0]:
                yield pa.Table.from_batches(held)
                held = []
            if len(part):
                held.append(part)
    if held:
        yield pa.Table.from_batches(held)


def _accepted(history: pa.Table, build: Callable, names: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of ``history`` whose windows ``build`` accepts, with the columns that it adds."""
    prices = {c: history.column(c).to_numpy() for c in PRICES}
    places, columns = build(prices, np.flatnonzero(history.column("is_anchor").to_numpy()))
    if len(places):
        own = history.drop_columns(["is_anchor"]).take(pa.array(places)).combine_chunks()
        kept = [column.combine_chunks() for column in own.columns]
        yield pa.RecordBatch.from_arrays([*kept, *columns], names=names)


def _by_stock(panel: DataFrame, tasks: int | None) -> DataFrame:
    """Whole histories by date, in so many tasks; Spark's own number doesn't always grow with the panel."""
    dealt = panel.repartition(tasks, "stock_id") if tasks else panel.repartition("stock_id")
    return dealt.sortWithinPartitions("stock_id", "date")


def at_anchors(panel: DataFrame, anchors: Column, build: Callable, added: T.StructType, tasks: int | None = None) -> DataFrame:
    """Rows of ``panel`` where ``anchors`` holds and ``build`` accepts their window, with the columns that it adds.

    ``build`` gets a stock's ``PRICES`` as float arrays, with nan for nulls, and the places of its anchors.  It returns the
    places that it accepts and one Arrow array for each column of ``added``.  The panel is dealt out to ``tasks`` tasks.
    """
    fields = T.StructType([*panel.schema.fields, *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for history in _histories(batches):
            yield from _accepted(history, build, fields.names)

    marked = panel.withColumn("is_anchor", anchors)
    return _by_stock(marked, tasks).mapInArrow(run, fields)


def packed(panel: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per stock: its rows by date, with every column but stock_id as an array.

    Once stored, windows can be cut out of it again and again without another shuffle.
    """
    others = [f for f in panel.schema.fields if f.name != "stock_id"]
    fields = T.StructType([panel.schema["stock_id"], *[T.StructField(f.name, T.ArrayType(f.dataType)) for f in others]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for history in _histories(batches):
            history = history.combine_chunks()
            ends = pa.array([0, len(history)], pa.int32())
            arrays = [pa.ListArray.from_arrays(ends, history.column(name).chunk(0)) for name in fields.names[1:]]
            yield pa.RecordBatch.from_arrays([history.column("stock_id").chunk(0).slice(0, 1), *arrays], names=fields.names)

    return _by_stock(panel.select(*fields.names), tasks).mapInArrow(run, fields)


def at_packed_anchors(histories: DataFrame, build: Callable, added: T.StructType) -> DataFrame:
    """``at_anchors`` over ``packed`` rows, whose array is_anchor marks the anchors."""
    own = [T.StructField(f.name, f.dataType.elementType) for f in histories.schema.fields if f.name not in ("stock_id", "is_anchor")]
    fields = T.StructType([histories.schema["stock_id"], *own, *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                columns = {name: batch.column(name).slice(i, 1) for name in batch.schema.names}
                stock = columns.pop("stock_id")
                arrays = {name: column.flatten() for name, column in columns.items()}
                days = len(arrays["is_anchor"])
                yield from _accepted(pa.table({"stock_id": stock.take(pa.array(np.zeros(days, dtype=np.int64))), **arrays}), build, fields.names)

    return histories.select("stock_id", *[f.name for f in own], "is_anchor").mapInArrow(run, fields)


def _rebuilt(prices: dict[str, np.ndarray], rows: np.ndarray, base: np.ndarray) -> dict[str, np.ndarray]:
    """Prices at ``rows`` (windows x days), rebuilt from returns on the close at ``base`` (one row per window)."""
    lost = prices["ret"] <= -1
    growth, losses = np.cumsum(np.log1p(np.where(lost, 0.0, prices["ret"]))), np.cumsum(lost)
    close = np.exp(growth[rows] - growth[base][:, None]) * (losses[rows] <= losses[base][:, None])
    raw = np.where(prices["close"] == 0, np.nan, prices["close"])
    return {"close": close} | {c: (prices[c] / raw)[rows] * close for c in ("open", "high", "low")}


def _heights(values: np.ndarray, low: np.ndarray, high: np.ndarray, height: int) -> np.ndarray:
    """Pixel heights, rounded to 9 decimals, then half to even; -1 where a value is missing."""
    found = np.rint(np.round((values - low) * (height - 1) / (high - low), 9))
    return np.where(np.isnan(found), -1, found).astype(np.int64)


def _averages(close: np.ndarray, lag: int) -> np.ndarray:
    return sliding_window_view(close, lag, axis=1).mean(axis=2)


def _draw_line(panel: np.ndarray, heights: np.ndarray) -> None:
    """Join the heights of neighbouring days from centre to centre; a day beside missing ones is a point.

    A line over dy levels has n = max(3, abs(dy)) steps; step i lies at 3i/n columns and i*abs(dy)/n levels, halves up.
    """
    chart, day = np.nonzero(heights >= 0)
    panel[chart, heights[chart, day], 3 * day + 1] = 255
    chart, day = np.nonzero((heights[:, :-1] >= 0) & (heights[:, 1:] >= 0))
    start = heights[chart, day]
    rise = heights[chart, day + 1] - start
    steps = np.maximum(3, np.abs(rise))
    for i in range(steps.max(initial=0) + 1):
        on = i <= steps
        n, up = steps[on], rise[on]
        level = start[on] + np.sign(up) * ((2 * np.abs(up) * i + n) // (2 * n))
        panel[chart[on], level, 3 * day[on] + 1 + (6 * i + n) // (2 * n)] = 255


def chart_images(ws: int, ma_lag: int | None = None, style: str = "bar") -> tuple[Callable, T.StructType]:
    """Bar charts of ``ws`` days with volume bars, for ``at_anchors``: code, image and n_lit.

    An image has one byte per pixel from the top row on, 255 where lit.  With ``ma_lag`` it shows the moving average
    of so many closes, where the stock has as many days before the window.  code is null for a chart, or tells why there is none:
    1 too few rows, 2 no first close, 3 a total loss before the window, 5 no range of prices.

    ``style`` is "bar", "pixel", which lights only the ends of price bars and the tops of volume bars, or "average", which
    shows the moving average alone.
    """
    height, width, price_h, vol_h = CHART_GEOMETRY[ws]
    warm = ma_lag or 0

    def draw(prices: dict[str, np.ndarray], ends: np.ndarray):
        code = np.where(ends < ws - 1, 1, 0)
        averaged = (ends >= ws + warm - 1) & bool(warm)
        start, first = np.maximum(ends - ws + 1, 0), np.maximum(ends - ws + 1 - warm * averaged, 0)
        close, losses = prices["close"][first], np.cumsum(prices["ret"] <= -1)
        code = np.where((code == 0) & (np.isnan(close) | (close == 0)), 2, code)
        code = np.where((code == 0) & (losses[start] > losses[first]), 3, code)

        images, order = [], []
        for with_average in (False, True):
            chosen = np.flatnonzero((code == 0) & (averaged == with_average))
            if not len(chosen):
                continue
            rows = ends[chosen][:, None] + np.arange(1 - ws - warm * with_average, 1)
            shown = _rebuilt(prices, rows, start[chosen])
            if with_average:
                shown["average"] = _averages(shown["close"], warm)
            shown = {c: v[:, -ws:] for c, v in shown.items()}
            every = np.stack(list(shown.values()))
            low, high = np.nanmin(every, axis=(0, 2)), np.nanmax(every, axis=(0, 2))
            code[chosen[low >= high]] = 5
            drawn = low < high
            low, high = low[drawn][:, None], high[drawn][:, None]
            heights = {c: _heights(v[drawn], low, high, price_h) for c, v in shown.items()}
            images.append(_draw(heights, prices["vol"][rows[drawn][:, -ws:]]))
            order.append(chosen[drawn])
        image = np.concatenate([np.zeros((0, height, width), dtype=np.uint8), *images])
        offsets = pa.py_buffer((np.arange(len(image) + 1) * height * width).astype(np.int32))
        packed = pa.Array.from_buffers(pa.binary(), len(image), [None, offsets, pa.py_buffer(np.ascontiguousarray(image))])
        lit = pa.array(np.count_nonzero(image, axis=(1, 2)), pa.int64())
        place = np.full(len(ends), -1)
        place[np.concatenate([np.zeros(0, dtype=np.int64), *order])] = np.arange(len(image))
        at = pa.array(place, mask=place < 0)
        return ends, [pa.array(code, pa.int32(), mask=code == 0), packed.take(at), lit.take(at)]

    def _draw(heights: dict[str, np.ndarray], volume: np.ndarray) -> np.ndarray:
        image = np.zeros((len(volume), height, width), dtype=np.uint8)
        panel, level = image[:, :price_h][:, ::-1], np.arange(price_h)[:, None]  # row 0 is the lowest price
        if "average" in heights:
            _draw_line(panel, heights["average"])
        if style == "average":
            return image
        top, bottom = heights["high"][:, None], heights["low"][:, None]
        if style == "bar":
            panel[:, :, 1::3][(bottom <= level) & (level <= top) & (bottom >= 0)] = 255
        else:
            panel[:, :, 1::3][((bottom == level) | (level == top)) & (bottom >= 0) & (top >= 0)] = 255
        for price, side in (("open", 0), ("open", 1), ("close", 2)):
            chart, day = np.nonzero(heights[price] >= 0)
            panel[chart, heights[price][chart, day], 3 * day + side] = 255
        most = np.nanmax(volume, axis=1, initial=0)[:, None]
        bars = np.rint(np.nan_to_num(volume * vol_h / np.where(most > 0, most, np.nan)))
        level = np.arange(vol_h)[:, None]
        shown = level < bars[:, None] if style == "bar" else level == bars[:, None] - 1
        image[:, height - vol_h :][:, ::-1][:, :, 1::3][shown] = 255
        return image

    return draw, T.StructType().add("code", "integer").add("image", "binary").add("n_lit", "long")


def return_runs(ws: int) -> tuple[Callable, T.StructType]:
    """Runs of days that all went up (or stayed) or all went down, in the windows of ``ws`` days that have a chart, for ``at_anchors``.

    runs has the number of each run, from 1, its first and last day, from 0, and whether it went up.  A missing return counts as up.
    """
    draw, _ = chart_images(ws, style="average")  # blank charts, to know where there are any

    def find(prices: dict[str, np.ndarray], ends: np.ndarray):
        ends = ends[draw(prices, ends)[1][0].is_null().to_numpy(zero_copy_only=False)] if len(ends) else ends
        if not len(ends):
            return ends, []
        up = ~(prices["ret"][ends[:, None] + np.arange(1 - ws, 1)] < 0)
        turns = np.pad(up[:, 1:] != up[:, :-1], ((0, 0), (1, 1)), constant_values=True)  # before each day and after the last
        chart, start = np.nonzero(turns[:, :-1])
        last = np.nonzero(turns[:, 1:])[1]
        numbers = np.cumsum(turns[:, :-1], axis=1)[chart, start]
        runs = pa.StructArray.from_arrays(
            [pa.array(numbers, pa.int64()), pa.array(start, pa.int32()), pa.array(last, pa.int32()), pa.array(up[chart, start])], ["segment", "start", "end", "up"])
        offsets = np.append(0, np.cumsum(turns[:, :-1].sum(axis=1)))
        return ends, [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs)]

    run = T.StructType().add("segment", "long").add("start", "integer").add("end", "integer").add("up", "boolean")
    return find, T.StructType().add("runs", T.ArrayType(run))


def lit_pixels(image: Column) -> Column:
    """Places of the lit pixels of a packed image, counted row by row."""

    def places(images: pa.Array) -> pa.Array:
        found = [np.flatnonzero(np.frombuffer(i.as_buffer(), dtype=np.uint8)).astype(np.int32) for i in images]
        offsets = pa.array(np.append(0, np.cumsum([len(f) for f in found])).astype(np.int32))
        return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*found, np.zeros(0, dtype=np.int32)])))

    return F.arrow_udf(places, "array<int>")(image)


def series_values(prices: dict[str, np.ndarray], ends: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of ``ends`` that have a sample of ``n`` days, and the samples (samples x channels x days), nan where null."""
    ends = ends[ends >= 2 * n - 2]
    first = prices["close"][ends - 2 * n + 2]
    losses = np.cumsum(prices["ret"] <= -1)
    ends = ends[~np.isnan(first) & (first != 0) & (losses[ends - n + 1] == losses[ends - 2 * n + 2])]
    if not len(ends):
        return ends, np.zeros((0, 6, n))
    rebuilt = _rebuilt(prices, ends[:, None] + np.arange(2 - 2 * n, 1), ends - n + 1)
    average = _averages(rebuilt["close"], n)
    channels = [*(rebuilt[c][:, -n:] for c in ("open", "high", "low", "close")), average, prices["vol"][ends[:, None] + np.arange(1 - n, 1)]]
    return ends, np.stack(channels, axis=1)


def series_samples(n: int) -> tuple[Callable, T.StructType]:
    """Samples of ``n`` days for ``at_anchors``: predictor, arrays of open, high, low, close, their ``n``-day average and volume."""

    def build(prices: dict[str, np.ndarray], ends: np.ndarray):
        ends, samples = series_values(prices, ends, n)
        if not len(ends):
            return ends, []
        values = samples.reshape(-1)
        inner = pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, n), pa.int32()), pa.array(values, from_pandas=True))
        return ends, [pa.ListArray.from_arrays(pa.array(np.arange(0, len(inner) + 1, 6), pa.int32()), inner)]

    return build, T.StructType([T.StructField("predictor", T.ArrayType(T.ArrayType(T.DoubleType())))])
