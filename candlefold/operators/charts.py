"""Chart rasterisation as a Spark job: window positions -> lit pixels -> packed images.

Geometry: day d of a window is three pixels wide with centre x = 3d + 1.
Price marks live in the upper panel (price height P), volume bars in the
lower panel (height V) below a one-pixel gap; y counts upward and the final
image row is height - 1 - y (height - 1 - (y + V + 1) for price marks).

Pixels are generated per (anchor, position) row as a small array, made
distinct inside that row (marks of one day never collide with another day's).
Pixel-row outputs explode those arrays; packed images instead aggregate the
arrays' flat indices per (stock_id, anchor).  Nothing is shuffled: the rows
stay in the stock partition they were generated in, and every grouping key
holds stock_id, which that partitioning already satisfies.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from candlefold.config import CHART_GEOMETRY
from candlefold.operators.windows import expand_to_positions, none_after_loss, window_frame


def _empty() -> Column:
    return F.array().cast("array<struct<row:int,col:int>>")


def pixel_y(v: Column, lo: Column, hi: Column, height: int) -> Column:
    """Integer pixel height: (v - lo) * (H - 1) / (hi - lo), rounded to 9 decimals then half to even."""
    return F.rint(F.round((v - lo) * F.lit(height - 1) / (hi - lo), 9)).cast("int")


def _px(row: Column, col: Column) -> Column:
    return F.struct(row.cast("int").alias("row"), col.cast("int").alias("col"))


def chart_positions(panel: DataFrame, ws: int, anchors: Column, ma_lag: int | None = None) -> DataFrame:
    """Window positions of valid charts at anchor rows, with pixel heights of the price panel.

    ``anchors`` is a boolean column over panel rows (e.g. period ends of a
    year).  Windows load ws rows (plus ma_lag warm-up when given).  Adds y_open,
    y_high, y_low, y_close, y_ma (NULL without MA), h_vol, and the rebased prices.
    """
    height, width, price_h, vol_h = CHART_GEOMETRY[ws]
    frame = window_frame(panel, ws, ma_lag)
    frame = frame.withColumn("prev_loss", F.lag("n_loss").over(Window.partitionBy("stock_id").orderBy("date")))
    ok = anchors & F.col("code").isNull()
    carry = {"a_lo": "win_lo_all", "a_hi": "win_hi_all", "a_vmax": "win_vmax", "a_has_ma": "has_ma",
             "a_loss": "fc_loss"}
    pos = expand_to_positions(frame, ws, ok, carry)
    counted_by = {"C": "n_loss", "a_open": "n_loss", "a_high": "n_loss", "a_low": "n_loss",
                  "prev_C": "prev_loss", "ma_row": "ma_row_loss"}
    pos = pos.withColumns({price: none_after_loss(F.col(price), F.col(n_loss), F.col("a_loss"))
                           for price, n_loss in counted_by.items()})
    lo, hi = F.col("a_lo"), F.col("a_hi")
    ma = F.when(F.col("a_has_ma"), F.col("ma_row"))
    h_vol = F.rint(F.try_divide(F.col("vol") * F.lit(vol_h), F.col("a_vmax"))).cast("int")
    return pos.withColumns({
        "y_open": pixel_y(F.col("a_open"), lo, hi, price_h),
        "y_high": pixel_y(F.col("a_high"), lo, hi, price_h),
        "y_low": pixel_y(F.col("a_low"), lo, hi, price_h),
        "y_close": pixel_y(F.col("C"), lo, hi, price_h),
        "y_ma": pixel_y(ma, lo, hi, price_h),
        "h_vol": h_vol,
        "r_open": F.col("a_open") / F.col("C_fc"),
        "r_high": F.col("a_high") / F.col("C_fc"),
        "r_low": F.col("a_low") / F.col("C_fc"),
        "r_close": F.col("C") / F.col("C_fc"),
        "r_ma": ma / F.col("C_fc"),
        "r_prev_close": F.when((F.col("pos") > 0) | F.col("a_has_ma"), F.col("prev_C") / F.col("C_fc")),
    })


def bar_marks(ws: int, chart_type: str = "bar") -> Column:
    """Distinct lit pixels (array of struct<row, col>) of one window position of a bar or pixel chart."""
    height, width, price_h, vol_h = CHART_GEOMETRY[ws]
    d = F.col("pos")
    x = 3 * d + 1

    def price_row(y):
        return F.lit(height - 1) - (y + F.lit(vol_h + 1))

    yl, yh, yo, yc, hv = (F.col(c) for c in ("y_low", "y_high", "y_open", "y_close", "h_vol"))
    col_ok = yl.isNotNull() & yh.isNotNull() & (yl <= yh)
    if chart_type == "bar":
        column = F.when(col_ok, F.transform(F.sequence(yl, yh), lambda y: _px(price_row(y), x)))
        volume = F.when(hv > 0, F.transform(F.sequence(F.lit(0), hv - 1),
                                            lambda y: _px(F.lit(height - 1) - y, x)))
    elif chart_type == "pixel":
        column = F.when(yl.isNotNull() & yh.isNotNull(), F.array(_px(price_row(yl), x), _px(price_row(yh), x)))
        volume = F.when(hv > 0, F.array(_px(F.lit(height - 1) - (hv - 1), x)))
    else:
        raise ValueError(f"unknown chart type {chart_type!r}")
    ticks = F.array(
        F.when(yo.isNotNull(), _px(price_row(yo), 3 * d)),
        F.when(yo.isNotNull(), _px(price_row(yo), x)),
        F.when(yc.isNotNull(), _px(price_row(yc), 3 * d + 2)),
    )
    return F.array_distinct(F.filter(
        F.concat(F.coalesce(column, _empty()), ticks, F.coalesce(volume, _empty())), lambda p: p.isNotNull()))


def bar_pixels(pos: DataFrame, ws: int, chart_type: str = "bar") -> DataFrame:
    """Lit pixels (stock_id, anchor, row, col) of 'bar' or 'pixel' charts with volume bars, no MA."""
    out = pos.select("stock_id", "anchor", F.explode(bar_marks(ws, chart_type)).alias("p"))
    return out.select("stock_id", "anchor", F.col("p.row").alias("row"), F.col("p.col").alias("col"))


def with_next_ma(pos: DataFrame) -> DataFrame:
    """Add y_next, the MA pixel height of the next position of the same window.

    The window spec is (stock_id, anchor), which the positions' partitioning
    by stock already satisfies: a sort within partitions, no shuffle.
    """
    w = Window.partitionBy("stock_id", "anchor").orderBy("pos")
    return pos.withColumn("y_next", F.lead("y_ma").over(w))


def ma_marks(ws: int) -> Column:
    """Lit pixels of the moving-average segment from this position's centre to the next one's.

    A segment from (x0, y0) to (x0 + 3, y1) with dy = y1 - y0 and n = max(3, |dy|)
    lights, for i = 0..n, x0 + (6i + n) div 2n and y0 + sign(dy) * ((2|dy|i + n) div 2n).
    Segments with a NULL end are skipped; the point itself is drawn if present.
    Needs y_ma and y_next (see with_next_ma).
    """
    height, width, price_h, vol_h = CHART_GEOMETRY[ws]
    y0, y1 = F.col("y_ma"), F.col("y_next")
    dy = y1 - y0
    n = F.greatest(F.lit(3), F.abs(dy))
    x0 = 3 * F.col("pos") + 1

    def price_row(y):
        return F.lit(height - 1) - (y + F.lit(vol_h + 1))

    line = F.when(y0.isNotNull() & y1.isNotNull(), F.transform(
        F.sequence(F.lit(0), n),
        lambda i: _px(price_row(y0 + F.signum(dy).cast("int") * F.floor((2 * F.abs(dy) * i + n) / (2 * n)).cast("int")),
                      x0 + F.floor((6 * i + n) / (2 * n)).cast("int"))))
    point = F.when(y0.isNotNull(), F.array(_px(price_row(y0), x0)))
    return F.array_distinct(F.concat(F.coalesce(line, _empty()), F.coalesce(point, _empty())))


def ma_line_pixels(pos: DataFrame, ws: int) -> DataFrame:
    """Lit pixels of the moving-average line drawn between consecutive day centres.

    Consecutive segments share an end point, so the pixels are made distinct
    per image; the grouping key holds stock_id, so this needs no shuffle.
    """
    seg = with_next_ma(pos)
    out = seg.select("stock_id", "anchor", F.explode(ma_marks(ws)).alias("p"))
    return out.select("stock_id", "anchor", F.col("p.row").alias("row"), F.col("p.col").alias("col")).distinct()


def image_index(pos: DataFrame, ws: int, chart_type: str = "bar", with_ma: bool = True,
                anchor_cols=()) -> DataFrame:
    """Per window position, the flat indices (row * width + col) of its lit pixels, MA segment included.

    One pass over the positions yields every mark of the image, so the window
    expansion is computed once and no pixel row is materialised.  The last
    position (pos = ws - 1) is the anchor row itself; ``anchor_cols`` (column
    expressions over panel rows, e.g. labels) are evaluated there and carried
    as the struct ``anchor_values``, so no join is needed to label an image.
    """
    width = CHART_GEOMETRY[ws][1]
    marks = bar_marks(ws, chart_type)
    if with_ma:
        pos = with_next_ma(pos)
        marks = F.concat(marks, ma_marks(ws))
    cols = [F.transform(marks, lambda p: p["row"] * width + p["col"]).alias("idx")]
    if anchor_cols:
        cols.append(F.when(F.col("pos") == ws - 1, F.struct(*anchor_cols)).alias("anchor_values"))
    return pos.select("stock_id", "anchor", *cols)


def centered_pixels(panel: DataFrame, anchors: Column, ws: int = 20) -> DataFrame:
    """Lit pixels of the centered chart: each day's prices relative to its own close.

    Per day: v / close - 1 for high, low, open and the previous close.  The
    window's range spans those values and 0.  High and low are points at the
    centre column, the open is a left tick, the previous close a three-pixel
    line, and volume bars as in bar charts mark only their top.
    """
    height, width, price_h, vol_h = CHART_GEOMETRY[ws]
    w = Window.partitionBy("stock_id").orderBy("date")
    # The previous close in today's terms, so that a split or dividend makes no jump.
    base = panel.withColumn("_prev", F.try_divide(F.col("close"), F.when(F.col("ret") > -1, 1 + F.col("ret"))))
    base = base.withColumn("_prev", F.when(F.lag("close").over(w).isNotNull(), F.col("_prev")))
    rel = {
        "c_high": F.col("high") / F.col("close") - 1,
        "c_low": F.col("low") / F.col("close") - 1,
        "c_open": F.col("open") / F.col("close") - 1,
        "c_prev": F.col("_prev") / F.col("close") - 1,
    }
    base = base.withColumns(rel)
    fr = w.rowsBetween(-(ws - 1), 0)
    lo = F.least(F.lit(0.0), F.min(F.least("c_high", "c_low", "c_open", "c_prev")).over(fr))
    hi = F.greatest(F.lit(0.0), F.max(F.greatest("c_high", "c_low", "c_open", "c_prev")).over(fr))
    base = base.withColumns({"win_lo_c": lo, "win_hi_c": hi, "win_vmax_c": F.max("vol").over(fr),
                             "n_rows_c": F.count(F.lit(1)).over(fr)})
    ok = anchors & (F.col("n_rows_c") == ws) & (F.col("win_hi_c") > F.col("win_lo_c"))
    base = base.withColumn("n_loss", F.lit(0)).withColumn("C", F.lit(1.0))
    pos = expand_to_positions(base, ws, ok, {"a_lo": "win_lo_c", "a_hi": "win_hi_c", "a_vmax": "win_vmax_c"})
    lo_c, hi_c = F.col("a_lo"), F.col("a_hi")
    d = F.col("pos")
    x = 3 * d + 1

    def row(v):
        return F.lit(height - 1) - (pixel_y(v, lo_c, hi_c, price_h) + F.lit(vol_h + 1))

    hv = F.rint(F.try_divide(F.col("vol") * F.lit(vol_h), F.col("a_vmax"))).cast("int")
    marks = F.array(
        F.when(F.col("c_high").isNotNull(), _px(row(F.col("c_high")), x)),
        F.when(F.col("c_low").isNotNull(), _px(row(F.col("c_low")), x)),
        F.when(F.col("c_open").isNotNull(), _px(row(F.col("c_open")), 3 * d)),
        F.when(F.col("c_prev").isNotNull(), _px(row(F.col("c_prev")), 3 * d)),
        F.when(F.col("c_prev").isNotNull(), _px(row(F.col("c_prev")), x)),
        F.when(F.col("c_prev").isNotNull(), _px(row(F.col("c_prev")), 3 * d + 2)),
        F.when(hv > 0, _px(F.lit(height - 1) - (hv - 1), x)),
    )
    allpx = F.array_distinct(F.filter(marks, lambda p: p.isNotNull()))
    out = pos.select("stock_id", "anchor", F.explode(allpx).alias("p"))
    return out.select("stock_id", "anchor", F.col("p.row").alias("row"), F.col("p.col").alias("col"))


@F.pandas_udf(T.BinaryType())
def _pack_image(idx: pd.Series, size: pd.Series) -> pd.Series:
    out = []
    for ix, n in zip(idx, size):
        img = np.zeros(int(n), dtype=np.uint8)
        if ix is not None and len(ix):
            img[np.asarray(ix, dtype=np.int64)] = 255
        out.append(img.tobytes())
    return pd.Series(out)


def pack_images(pixels: DataFrame, ws: int) -> DataFrame:
    """Dense row-major 8-bit images (0 or 255) per (stock_id, anchor) from lit pixel rows."""
    width = CHART_GEOMETRY[ws][1]
    idx = pixels.select("stock_id", "anchor", F.array(F.col("row") * width + F.col("col")).alias("idx"))
    return pack_index(idx, ws)


def pack_index(index_rows: DataFrame, ws: int) -> DataFrame:
    """Dense images per (stock_id, anchor) from rows holding arrays of flat pixel indices.

    The grouping key contains stock_id, so the rows' partitioning by stock
    already satisfies it and nothing is shuffled.  Indices are made distinct
    in the aggregate (n_lit counts each lit pixel once) and the dense bytes
    are written by an Arrow-batched pandas UDF.
    """
    height, width, _, _ = CHART_GEOMETRY[ws]
    aggs = [F.array_distinct(F.flatten(F.collect_list("idx"))).alias("idx")]
    carried = "anchor_values" in index_rows.columns
    if carried:
        aggs.append(F.first("anchor_values", ignorenulls=True).alias("anchor_values"))
    grouped = index_rows.groupBy("stock_id", "anchor").agg(*aggs)
    out = grouped.select(
        "stock_id", "anchor", F.size("idx").alias("n_lit"),
        _pack_image(F.col("idx"), F.lit(height * width)).alias("image"),
        F.lit(height).alias("height"), F.lit(width).alias("width"),
        *(["anchor_values.*"] if carried else []))
    return out
