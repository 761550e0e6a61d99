"""Trailing-window, chart-image and series-sample jobs on the US panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlefold.config import CHART_GEOMETRY, IN_SAMPLE_YEARS
from candlefold.operators import charts, samples, series
from candlefold.operators.stock_arrays import PRICES, at_anchors, chart_images, lit_pixels, return_runs
from candlefold.operators.windows import expand_to_positions, window_frame
from candlefold.plans import stages
from candlefold.plans.panel_jobs import US_PANEL_SQL
from candlefold.session import fresh_dir, work_root

DEFAULT_YEAR = 2024


def _panel(spark, data_dir, market="us"):
    return stages.wide_panel(spark, data_dir, market)


def _week_anchor(year: int | None) -> Column:
    c = F.col("is_week")
    return c & (F.year("date") == year) if year is not None else c


def trailing_window_rejects(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                            ws: int = 20, ma_lag: int = 20) -> DataFrame:
    """Count stock x week-end pairs of a year by the first rule that stops a chart (NULL = chart made).

    Pairs without a panel row on the week end (code 0) are counted, not
    materialised: stocks of the year times week ends of the year, minus the
    pairs that have a row.
    """
    panel = _panel(spark, data_dir)
    frame = window_frame(stages.panel_by_stock(spark, data_dir), ws, ma_lag)
    rows = frame.where(_week_anchor(year))
    coded = rows.groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    n_stocks = panel.where(F.col("year") == year).select("stock_id").distinct().count()
    n_ends = stages.us_calendar(spark, data_dir).where(
        (F.col("freq") == "week") & (F.year("date") == year)).count()
    n_rows = rows.count()
    missing = n_stocks * n_ends - n_rows
    zero = spark.range(1).select(F.lit(0).alias("code"), F.lit(missing).cast("long").alias("n"))
    out = coded.select(F.col("code").cast("int").alias("code"), "n")
    if missing > 0:
        out = out.unionByName(zero)
    return out


def rebased_windows(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """20-day chart windows rebased so the first charted close is 1, with MA20 and previous close."""
    pos = charts.chart_positions(stages.panel_by_stock(spark, data_dir), 20, _week_anchor(year), ma_lag=20)
    return pos.select("stock_id", "anchor", F.col("pos").cast("int").alias("pos"), "date",
                      F.col("r_open").alias("open"), F.col("r_high").alias("high"), F.col("r_low").alias("low"),
                      F.col("r_close").alias("close"), F.col("r_ma").alias("ma20"),
                      F.col("r_prev_close").alias("prev_close"), "vol")


def chart_price_scale(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Integer pixel heights (price panel of 51 rows) of each rebased window's prices and MA."""
    pos = charts.chart_positions(stages.panel_by_stock(spark, data_dir), 20, _week_anchor(year), ma_lag=20)
    return pos.select("stock_id", "anchor", F.col("pos").cast("int").alias("pos"), "y_open", "y_high", "y_low",
                      "y_close", F.col("y_ma").alias("y_ma20"))


def _week_charts(spark: SparkSession, data_dir: str, ws: int, year: int | None, ma_lag: int | None = None, style: str = "bar") -> DataFrame:
    """Charts at week ends: stock_id, date, image, n_lit."""
    panel = _panel(spark, data_dir).select("stock_id", "date", *PRICES, _week_anchor(year).alias("chosen"))
    drawn = at_anchors(panel, F.col("chosen"), *chart_images(ws, ma_lag, style), stages.stock_tasks(spark, data_dir, "us"))
    return drawn.where("code IS NULL").select("stock_id", "date", "image", "n_lit")


def _lit_pixels(images: DataFrame, ws: int) -> DataFrame:
    """A row per lit pixel: stock_id, anchor, row, col."""
    width = CHART_GEOMETRY[ws][1]
    lit = images.select("stock_id", F.col("date").alias("anchor"), F.explode(lit_pixels(F.col("image"))).alias("p"))
    return lit.select("stock_id", "anchor", F.expr(f"int(p div {width})").alias("row"), (F.col("p") % width).alias("col"))


def bar_chart_pixels(spark: SparkSession, data_dir: str, ws: int = 20, year: int = DEFAULT_YEAR) -> DataFrame:
    """Lit pixels of bar charts with volume bars and no moving average."""
    return _lit_pixels(_week_charts(spark, data_dir, ws, year), ws)


def pixel_chart_pixels(spark: SparkSession, data_dir: str, ws: int = 20, year: int = DEFAULT_YEAR) -> DataFrame:
    """Lit pixels of the sparse 'pixel' chart type."""
    return _lit_pixels(_week_charts(spark, data_dir, ws, year, style="pixel"), ws)


def centered_chart_pixels(spark: SparkSession, data_dir: str, ws: int = 20, year: int | None = None) -> DataFrame:
    """Lit pixels of the centered chart type (prices relative to each day's close)."""
    return charts.centered_pixels(stages.panel_by_stock(spark, data_dir), _week_anchor(year), ws)


def ma_overlay_pixels(spark: SparkSession, data_dir: str, ws: int = 20, year: int | None = None) -> DataFrame:
    """Lit pixels of the ws-day moving-average line over 20-day bar charts."""
    return _lit_pixels(_week_charts(spark, data_dir, ws, year, ws, "average"), ws)


def pattern_markers(spark: SparkSession, data_dir: str, ws: int = 20, year: int | None = None) -> DataFrame:
    """Vertical marker lines at the start and end of run segments in each chart.

    Segments are maximal runs of consecutive up (close >= previous close) or
    down days inside each window, derived from the data; each gets a line at
    the left edge of its first day and the right edge of its last day, from the
    image bottom up one price-panel height.
    """
    height, _, price_h, _ = CHART_GEOMETRY[ws]
    panel = _panel(spark, data_dir).select("stock_id", "date", *PRICES, _week_anchor(year).alias("chosen"))
    found = at_anchors(panel, F.col("chosen"), *return_runs(ws), stages.stock_tasks(spark, data_dir, "us"))
    lines = found.select("stock_id", F.col("date").alias("anchor"), F.explode("runs").alias("run")).select(
        "stock_id", "anchor", F.when(F.col("run.up"), "up_run").otherwise("down_run").alias("pattern"), "run.segment",
        F.explode(F.array(3 * F.col("run.start"), 3 * F.col("run.end") + 2)).alias("col"))
    rows = F.explode(F.sequence(F.lit(height - price_h), F.lit(height - 1))).alias("row")
    return lines.select("stock_id", "anchor", "pattern", "segment", rows, "col")


def lit_pixel_moments(spark: SparkSession, data_dir: str, ws: int = 20,
                      train_years=IN_SAMPLE_YEARS) -> DataFrame:
    """Mean and population std of pixel values (0 or 1) per anchor year, and over the training years."""
    height, width, _, _ = CHART_GEOMETRY[ws]
    per = _week_charts(spark, data_dir, ws, None).groupBy(F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_images"), F.sum("n_lit").alias("lit"))
    lo, hi = train_years
    train = per.where(F.col("year").between(lo, hi)).agg(
        F.lit(None).cast("int").alias("year"), F.sum("n_images").alias("n_images"), F.sum("lit").alias("lit"))
    both = per.select(F.col("year").cast("int"), "n_images", "lit").unionByName(train)
    mean = F.col("lit") / (F.lit(float(height * width)) * F.col("n_images"))
    return both.select("year", F.col("n_images").cast("long"), mean.alias("pixel_mean"),
                       F.sqrt(mean * (1 - mean)).alias("pixel_std"))


def resampled_window_bars(spark: SparkSession, data_dir: str, k: int = 4, ws: int = 20) -> DataFrame:
    """Every k daily rows of a 20-day window merged into one bar (first open, high, low, last close, sums)."""
    panel = stages.panel_by_stock(spark, data_dir).withColumn("C", F.lit(1.0))
    ok = F.col("is_week") & (F.col("rn") >= ws)
    pos = expand_to_positions(panel, ws, ok, {})
    g = pos.withColumn("bar", (F.col("pos") / k).cast("int"))
    out = g.groupBy("stock_id", "anchor", "bar").agg(
        F.min_by("open", "pos").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "pos").alias("close"), F.max_by("date", "pos").alias("date"),
        F.coalesce(F.sum("vol"), F.lit(0.0)).alias("vol"), (F.product(1 + F.col("ret")) - 1).alias("ret"))
    return out.select("stock_id", "anchor", "bar", "date", "open", "high", "low", "close", "vol", "ret")


def _both_markets(build, spark, data_dir, *args) -> DataFrame:
    us, cn = (build(spark, data_dir, *args, market).withColumn("market", F.lit(market)) for market in ("us", "cn"))
    return us.unionByName(cn)


def chart_sample_build(spark: SparkSession, data_dir: str, ws: int = 20, ma_lag: int | None = 20,
                       years=None) -> DataFrame:
    """Labelled bar-chart images of both markets at week ends, stored per year with reject counts."""
    return _both_markets(market_chart_samples, spark, data_dir, ws, ma_lag, years)


def market_chart_samples(spark: SparkSession, data_dir: str, ws: int = 20, ma_lag: int | None = 20,
                         years=None, market: str = "us") -> DataFrame:
    """Labelled bar-chart images (volume bars, MA line) of one market, stored per year with reject counts."""
    anchors = F.col("is_week") if years is None else (F.col("is_week") & F.year("date").isin(list(years)))
    height, width, _, _ = CHART_GEOMETRY[ws]
    panel = _panel(spark, data_dir, market).select(
        "stock_id", "date", *PRICES, anchors.alias("chosen"), *samples.label_inputs(anchors), "ret_week", "ret_month", "ret_quarter")
    windows = at_anchors(panel, F.col("chosen"), *chart_images(ws, ma_lag), stages.stock_tasks(spark, data_dir, market)).select(
        "stock_id", "date", *samples.label_columns(), "ret_week", "ret_month", "ret_quarter", "code", "image", "n_lit")
    windows = windows.withColumns({"height": F.lit(height), "width": F.lit(width), "window_size": F.lit(ws), "year": F.year("date")})
    if work_root(spark) is None:
        return windows.where("code IS NULL").drop("code")
    path = fresh_dir(spark, f"charts_{market}_{ws}")
    windows.write.option("compression", "zstd").partitionBy("year").parquet(f"{path}/windows")
    stored = spark.read.schema(windows.schema).parquet(f"{path}/windows")
    stored.groupBy("year", "code").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{path}/rejects")
    return stored.where("code IS NULL").drop("code")


def _series(spark, data_dir, n, anchors, market="us", kept=()):
    panel = _panel(spark, data_dir, market)
    return series.series_tensor(panel, n, anchors & F.col("ret_week").isNotNull(), stages.stock_tasks(spark, data_dir, market), kept)


def series_tensor(spark: SparkSession, data_dir: str, n: int = 20, year: int = DEFAULT_YEAR) -> DataFrame:
    """6 x N series samples at the year's week ends with a known weekly return."""
    return _series(spark, data_dir, n, _week_anchor(year))


def minmax_series(spark: SparkSession, data_dir: str, n: int = 20, year: int = DEFAULT_YEAR) -> DataFrame:
    """Series samples with price channels jointly and volume separately scaled to [0, 1]."""
    return series.minmax_series(_series(spark, data_dir, n, _week_anchor(year)))


def devol_series(spark: SparkSession, data_dir: str, n: int = 20, year: int = DEFAULT_YEAR) -> DataFrame:
    """Series samples as step-to-step relative changes over the anchor's volatility."""
    panel = _panel(spark, data_dir)
    return series.devol_series(_series(spark, data_dir, n, _week_anchor(year)), panel)


def standardized_series(spark: SparkSession, data_dir: str, n: int = 20, market: str = "us",
                        moments: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(z-scored series over all years, training moments).  Moments default to the market's 2019-2023 samples."""
    s = _series(spark, data_dir, n, F.col("is_week"), market)
    if moments is None:
        moments = series.channel_moments(s, IN_SAMPLE_YEARS)
    return series.standardize_series(s, moments), moments


def standardize_series(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Every series sample z-scored per channel with training-year moments."""
    return standardized_series(spark, data_dir, n)[0]


def lag_features(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Min-max scaled 5-day series flattened into 29 named lag columns (all week ends)."""
    s = _series(spark, data_dir, n, F.col("is_week"))
    return series.lag_features(series.minmax_series(s), n)


def series_sample_build(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Labelled 6 x N series samples of both markets at week ends, stored per year."""
    return _both_markets(market_series_samples, spark, data_dir, n)


def market_series_samples(spark: SparkSession, data_dir: str, n: int = 20, market: str = "us") -> DataFrame:
    """Labelled 6 x N series samples of one market at week ends, stored per year."""
    periods = ["ret_week", "ret_month", "ret_quarter"]
    s = _series(spark, data_dir, n, F.col("is_week"), market, [*samples.label_inputs(F.col("is_week")), *periods])
    out = s.where("stock_id is not null").select(
        "stock_id", "date", "predictor", "window_size", *samples.label_columns(), *periods, F.year("date").alias("year"))
    if work_root(spark) is None:
        return out
    path = fresh_dir(spark, f"series_{market}_{n}")
    out.write.mode("overwrite").partitionBy("year").parquet(path)
    return spark.read.parquet(path)


# ---- sample preparation -------------------------------------------------------------------------

def weekly_samples(spark: SparkSession, data_dir: str, market: str = "us") -> DataFrame:
    return _panel(spark, data_dir, market).where(F.col("is_week"))


def sample_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direction labels and variance- and volatility-scaled returns of weekly samples."""
    return samples.sample_labels(weekly_samples(spark, data_dir))


def training_target(spark: SparkSession, data_dir: str, pw: int = 5) -> DataFrame:
    """Class, raw and volatility-scaled target of weekly samples for horizon pw."""
    return samples.training_target(weekly_samples(spark, data_dir), pw).select(
        "stock_id", "date", "target_class", "target_raw", "target_voladj")


def _valid(spark, data_dir, pw=5, allow=None):
    return samples.valid_samples(samples.training_target(weekly_samples(spark, data_dir), pw), allow)


def valid_samples(spark: SparkSession, data_dir: str, allow=None) -> DataFrame:
    """Weekly samples with a known target and non-zero variance."""
    return _valid(spark, data_dir, 5, allow).select("stock_id", "date", "target_class", "ewma_vol")


def top_cap_universe(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Per year the n largest stocks on a well-covered June week end."""
    t = samples.training_target(weekly_samples(spark, data_dir), 5)
    weeks = stages.us_calendar(spark, data_dir).where(F.col("freq") == "week")
    return samples.top_cap_universe(t, n, period_ends=weeks)


def tstat_filter(spark: SparkSession, data_dir: str, p: float = 50.0) -> DataFrame:
    """Samples whose |return| / volatility is above the year's exact p-th percentile."""
    return samples.tstat_filter(_valid(spark, data_dir), p)


def approx_tstat_filter(spark: SparkSession, data_dir: str, p: float = 50.0) -> DataFrame:
    """The same filter with a sketch percentile for very large sample sets."""
    return samples.approx_tstat_filter(_valid(spark, data_dir), p)


def purge_tail(spark: SparkSession, data_dir: str, pw: int = 5) -> DataFrame:
    """In-sample samples without those of the last in-sample year whose labels reach the test period."""
    return samples.purge_tail(_valid(spark, data_dir), pw).select("stock_id", "date")


def subsample_frequency(spark: SparkSession, data_dir: str, keep: str = "quarterly") -> DataFrame:
    """Monthly samples thinned to quarter ends or December."""
    monthly = _panel(spark, data_dir).where(F.col("is_month") & F.col("ret_month").isNotNull())
    return samples.subsample_frequency(monthly, keep).select("stock_id", "date", "ret_month")


def sample_split(spark: SparkSession, data_dir: str, members: int = 5, seed: int = 42) -> DataFrame:
    """Train / validate / test assignment per ensemble member."""
    return samples.sample_split(_valid(spark, data_dir), members, seed)


def class_balance(spark: SparkSession, data_dir: str, members: int = 5, seed: int = 42) -> DataFrame:
    """Sample count and up share per member and split."""
    v = _valid(spark, data_dir)
    return samples.class_balance(samples.sample_split(v, members, seed), v)


# Reference SQL (DuckDB) stating what the sample-preparation jobs return.

_WEEK_ROWS_SQL = f"""
SELECT p.* FROM ({US_PANEL_SQL}) p JOIN (SELECT DISTINCT date FROM us_index_periods WHERE freq = 'week') c
  ON p.date = c.date
"""

SAMPLE_LABELS_SQL = "SELECT stock_id, date, ewma_vol, market_cap, " + ", ".join(
    f"CAST(CASE WHEN {r} > 0 THEN 1 WHEN {r} <= 0 THEN 0 ELSE 2 END AS TINYINT) AS {r}_label, "
    f"CASE WHEN {r} IS NULL THEN NULL WHEN ewma_vol IS NULL OR ewma_vol = 0 THEN 0.0 ELSE {r} / ewma_vol END "
    f"AS {r}_over_var, "
    f"CASE WHEN {r} IS NULL THEN NULL WHEN ewma_vol IS NULL OR ewma_vol = 0 THEN 0.0 ELSE {r} / sqrt(ewma_vol) END "
    f"AS {r}_over_vol"
    for r in ("ret", "ret_5d", "ret_20d", "ret_60d", "ret_65d", "ret_180d", "ret_250d", "ret_260d")
) + f" FROM ({_WEEK_ROWS_SQL})"

_TARGETS_SQL = f"""
SELECT stock_id, date, CAST(CASE WHEN ret_week > 0 THEN 1 ELSE 0 END AS TINYINT) AS target_class,
       ret_week AS target_raw, CASE WHEN ewma_vol <> 0 THEN ret_week / sqrt(ewma_vol) END AS target_voladj,
       ewma_vol, market_cap
FROM ({_WEEK_ROWS_SQL}) WHERE ret_week IS NOT NULL
"""

TRAINING_TARGET_SQL = f"SELECT stock_id, date, target_class, target_raw, target_voladj FROM ({_TARGETS_SQL})"

_VALID_SQL = f"SELECT * FROM ({_TARGETS_SQL}) WHERE ewma_vol IS NULL OR ewma_vol <> 0"

VALID_SAMPLES_SQL = f"SELECT stock_id, date, target_class, ewma_vol FROM ({_VALID_SQL})"

PURGE_TAIL_SQL = f"""
SELECT stock_id, date FROM ({_VALID_SQL})
WHERE year(date) BETWEEN 2019 AND 2023 AND (year(date) < 2023 OR date < DATE '2023-12-24')
"""

SUBSAMPLE_FREQUENCY_SQL = f"""
SELECT p.stock_id, p.date, p.ret_month
FROM ({US_PANEL_SQL}) p JOIN (SELECT DISTINCT date FROM us_index_periods WHERE freq = 'month') c ON p.date = c.date
WHERE p.ret_month IS NOT NULL AND month(p.date) IN (3, 6, 9, 12)
"""

TSTAT_FILTER_SQL = f"""
WITH s AS (SELECT stock_id, date, CASE WHEN ewma_vol <> 0 THEN abs(target_raw) / sqrt(ewma_vol) END AS score
           FROM ({_VALID_SQL})),
q AS (SELECT year(date) AS y, quantile_cont(score, 0.5) AS threshold FROM s WHERE score IS NOT NULL GROUP BY 1)
SELECT s.stock_id, s.date, s.score, q.threshold FROM s JOIN q ON year(s.date) = q.y WHERE s.score > q.threshold
"""

TOP_CAP_UNIVERSE_SQL = f"""
WITH t AS (SELECT *, CAST(year(date) AS INT) AS year FROM ({_TARGETS_SQL})),
per_year AS (SELECT year, count(DISTINCT stock_id) AS S FROM t GROUP BY year),
june AS (
  SELECT c.date, CAST(year(c.date) AS INT) AS year,
         (SELECT count(DISTINCT stock_id) FROM t WHERE t.date = c.date) AS cnt
  FROM (SELECT DISTINCT date FROM us_index_periods WHERE freq = 'week' AND month(date) = 6) c
  WHERE CAST(year(c.date) AS INT) IN (SELECT year FROM per_year)),
ordered AS (
  SELECT j.*, p.S, row_number() OVER (PARTITION BY j.year ORDER BY j.date) AS i,
         count(*) OVER (PARTITION BY j.year) AS k
  FROM june j JOIN per_year p ON j.year = p.year),
pick AS (
  SELECT year, date AS date_used FROM (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY
      CASE WHEN cnt > S / 2.0 THEN 0 ELSE 1 END,
      CASE WHEN cnt > S / 2.0 THEN CASE WHEN i = 1 THEN 0 ELSE k - i + 1 END ELSE 0 END,
      CASE WHEN cnt > S / 2.0 THEN 0 ELSE -cnt END, date) AS r
    FROM ordered) WHERE r = 1),
ranked AS (
  SELECT t.year, t.stock_id, p.date_used, t.market_cap,
         CAST(row_number() OVER (PARTITION BY t.year ORDER BY abs(t.market_cap) DESC NULLS LAST, t.stock_id) AS INT)
           AS cap_rank
  FROM t JOIN pick p ON t.year = p.year AND t.date = p.date_used)
SELECT * FROM ranked WHERE cap_rank <= 100
"""

# 20-day windows with a 20-day moving average at the 2024 week ends: the first rule that stops each chart.
TRAILING_WINDOW_REJECTS_SQL = f"""
WITH p AS (
  SELECT stock_id, date, open, high, low, close, vol,
         sum(CASE WHEN ret > -1 THEN ln(1 + ret) ELSE 0 END) OVER (w ROWS UNBOUNDED PRECEDING) AS cum,
         row_number() OVER w AS rn,
         sum(CASE WHEN ret <= -1 THEN 1 ELSE 0 END) OVER (w ROWS UNBOUNDED PRECEDING) AS nl
  FROM ({US_PANEL_SQL}) WINDOW w AS (PARTITION BY stock_id ORDER BY date)),
q AS (
  SELECT *,
         CASE WHEN rn >= 40 THEN lag(close, 39) OVER w ELSE lag(close, 19) OVER w END AS first_close,
         CASE WHEN rn >= 40 THEN lag(nl, 39) OVER w ELSE lag(nl, 19) OVER w END AS first_nl,
         lag(nl, 19) OVER w AS fc_nl, lag(cum, 19) OVER w AS fc_cum, lag(date, 19) OVER w AS fc_date
  FROM p WINDOW w AS (PARTITION BY stock_id ORDER BY date)),
anchors AS (
  SELECT q.* FROM q JOIN (SELECT DISTINCT date FROM us_index_periods WHERE freq = 'week' AND year(date) = 2024) c
    ON q.date = c.date),
charted AS (
  SELECT a.stock_id, a.date AS anchor, x.rn - a.rn + 19 AS pos,
         CASE WHEN x.nl > a.fc_nl THEN 0.0 ELSE exp(x.cum - a.fc_cum) END AS rc,
         x.open / NULLIF(x.close, 0) AS ro, x.high / NULLIF(x.close, 0) AS rh, x.low / NULLIF(x.close, 0) AS rl,
         a.rn >= 40 AS has_ma, x.rn AS xrn, x.date AS xdate, x.vol AS xvol
  FROM anchors a JOIN p x ON x.stock_id = a.stock_id AND x.rn BETWEEN a.rn - 38 AND a.rn
  WHERE a.rn >= 20),
vals AS (
  SELECT *, CASE WHEN has_ma THEN avg(rc) OVER (PARTITION BY stock_id, anchor ORDER BY xrn ROWS 19 PRECEDING) END
              AS ma
  FROM charted),
ext AS (
  SELECT stock_id, anchor,
         max(greatest(ro * rc, rh * rc, rl * rc, rc, CASE WHEN pos >= 0 THEN ma END)) AS hi,
         min(least(ro * rc, rh * rc, rl * rc, rc, CASE WHEN pos >= 0 THEN ma END)) AS lo
  FROM vals WHERE pos >= 0 GROUP BY stock_id, anchor),
coded AS (
  SELECT CASE WHEN a.rn < 20 THEN 1
              WHEN a.first_close IS NULL OR a.first_close = 0 THEN 2
              WHEN a.fc_nl > a.first_nl THEN 3
              WHEN e.lo IS NULL OR e.lo = e.hi THEN 5 END AS code
  FROM anchors a LEFT JOIN ext e ON a.stock_id = e.stock_id AND a.date = e.anchor)
SELECT CAST(code AS INT) AS code, count(*) AS n FROM coded GROUP BY code
UNION ALL
SELECT 0, (SELECT count(DISTINCT stock_id) FROM p WHERE year(date) = 2024)
          * (SELECT count(DISTINCT date) FROM us_index_periods WHERE freq = 'week' AND year(date) = 2024)
          - (SELECT count(*) FROM anchors)
"""

_REJECTS_PREFIX_SQL = TRAILING_WINDOW_REJECTS_SQL[:TRAILING_WINDOW_REJECTS_SQL.index("SELECT CAST(code AS INT)")]

REBASED_WINDOWS_SQL = _REJECTS_PREFIX_SQL.replace("coded AS (", "coded_rows AS (").replace(
    "SELECT CASE WHEN a.rn < 20", "SELECT a.stock_id, a.date AS anchor, CASE WHEN a.rn < 20") + """
, prev AS (
  SELECT *, CASE WHEN pos = 0 AND NOT has_ma THEN NULL
                 ELSE lag(rc) OVER (PARTITION BY stock_id, anchor ORDER BY xrn) END AS prev_close
  FROM vals)
SELECT v.stock_id, v.anchor, CAST(v.pos AS INT) AS pos, v.xdate AS date, v.ro * v.rc AS open, v.rh * v.rc AS high,
       v.rl * v.rc AS low, v.rc AS close, v.ma AS ma20, v.prev_close, v.xvol AS vol
FROM prev v JOIN coded_rows c ON v.stock_id = c.stock_id AND v.anchor = c.anchor
WHERE c.code IS NULL AND v.pos >= 0
"""


def _pixel_sql(col: str) -> str:
    return f"CAST(round_even(round((w.{col} - e.lo) * 50 / (e.hi - e.lo), 9), 0) AS INT)"


CHART_PRICE_SCALE_SQL = f"""
WITH w AS ({REBASED_WINDOWS_SQL}),
e AS (SELECT stock_id, anchor, min(least(open, high, low, close, ma20)) AS lo,
             max(greatest(open, high, low, close, ma20)) AS hi
      FROM w GROUP BY stock_id, anchor)
SELECT w.stock_id, w.anchor, w.pos, {_pixel_sql("open")} AS y_open, {_pixel_sql("high")} AS y_high,
       {_pixel_sql("low")} AS y_low, {_pixel_sql("close")} AS y_close, {_pixel_sql("ma20")} AS y_ma20
FROM w JOIN e ON w.stock_id = e.stock_id AND w.anchor = e.anchor
WHERE e.hi > e.lo
"""
