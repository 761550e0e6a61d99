"""Pooled regression tables: signals, characteristics, price lags and future returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlefold.config import CHARACTERISTICS, FIRST_TEST_YEAR, IN_SAMPLE_YEARS
from candlefold.functions.stats import add_rank_normalized
from candlefold.operators import regression as rg
from candlefold.operators import series as sr
from candlefold.plans import stages
from candlefold.plans.chart_jobs import _series
from candlefold.plans.research_tables import stock_characteristics

CHARS = list(CHARACTERISTICS)


def _split(df: DataFrame):
    lo, hi = IN_SAMPLE_YEARS
    y = F.year("date")
    return df.where(y.between(lo, hi)), df.where(y >= FIRST_TEST_YEAR)


def characteristic_frame(spark: SparkSession, data_dir: str, model: str = "cnn20d5p") -> DataFrame:
    """Signal, period return and characteristics on common (stock_id, date) rows; complete rows only."""
    sig = stages.us_signal_returns(spark, data_dir, models=(model,))
    chars = stock_characteristics(spark, data_dir)
    rows = sig.select("stock_id", "date", "up_prob", "period_ret").join(chars, ["stock_id", "date"], "inner")
    return rows.dropna(subset=["up_prob", "period_ret", *CHARS])


def ranked_frame(spark: SparkSession, data_dir: str, model: str = "cnn20d5p") -> DataFrame:
    """The characteristic frame with y and all regressors rank-normalised per date, stored for repeated passes."""
    f = characteristic_frame(spark, data_dir, model).withColumn("y", F.col("period_ret"))
    return add_rank_normalized(f, ["y", "up_prob", *CHARS], ["date"]).checkpoint()


def pooled_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of the rank-normalised period return on the signal and 13 characteristics."""
    f = ranked_frame(spark, data_dir)
    _, rows = rg.fit_ols(f, "y", ["up_prob", *CHARS])
    return rg.terms_frame(spark, rows)


def _logit_frame(spark, data_dir):
    f = characteristic_frame(spark, data_dir).withColumn("y", (F.col("period_ret") > 0).cast("double"))
    return add_rank_normalized(f, ["up_prob", *CHARS], ["date"]).checkpoint()


def pooled_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logit of return direction on the rank-normalised signal and characteristics."""
    _, rows = rg.fit_logit(_logit_frame(spark, data_dir), "y", ["up_prob", *CHARS])
    return rg.terms_frame(spark, rows).withColumnRenamed("t", "z").withColumnRenamed("r2", "mcfadden_r2")


def stock_mean_baseline(spark: SparkSession, data_dir: str, min_rows: int = 36) -> DataFrame:
    """Per test row: the stock's in-sample mean target, or the overall in-sample mean."""
    is_rows, oos = _split(ranked_frame(spark, data_dir))
    return rg.stock_mean_baseline(is_rows, oos, "y", min_rows).select("stock_id", "date", "y", "baseline")


def oos_r2(spark: SparkSession, data_dir: str, min_rows: int = 36) -> DataFrame:
    """Out-of-sample R-squared of the in-sample OLS against a stock-mean and a test-mean baseline."""
    xs = ["up_prob", *CHARS]
    is_rows, oos = _split(ranked_frame(spark, data_dir))
    model, _ = rg.fit_ols(is_rows, "y", xs)
    scored = rg.predict(model, oos, xs)
    sm = rg.stock_mean_baseline(is_rows, scored, "y", min_rows)
    test_mean = oos.agg(F.avg("y")).first()[0]
    a = rg.r2_against(sm, "y", "pred", "baseline").select(F.lit("stock_mean").alias("baseline"), "n_oos",
                                                          F.col("r2").alias("r2_oos"))
    b = rg.r2_against(scored.withColumn("tm", F.lit(test_mean).cast("double")), "y", "pred", "tm").select(
        F.lit("test_mean").alias("baseline"), "n_oos", F.col("r2").alias("r2_oos"))
    return a.unionByName(b)


def oos_mcfadden_r2(spark: SparkSession, data_dir: str, min_rows: int = 36) -> DataFrame:
    """Out-of-sample McFadden R-squared of the in-sample logit against stock-mean and in-sample-mean probabilities."""
    xs = ["up_prob", *CHARS]
    is_rows, oos = _split(_logit_frame(spark, data_dir))
    model, _ = rg.fit_logit(is_rows, "y", xs)
    scored = rg.predict(model, oos, xs)
    sm = rg.stock_mean_baseline(is_rows, scored, "y", min_rows)
    share = is_rows.agg(F.avg("y")).first()[0]
    a = rg.mcfadden_against(sm, "y", "pred", "baseline").select(F.lit("stock_mean").alias("baseline"), "n_oos", "r2")
    b = rg.mcfadden_against(scored.withColumn("im", F.lit(share).cast("double")), "y", "pred", "im").select(
        F.lit("is_mean").alias("baseline"), "n_oos", "r2")
    return a.unionByName(b)


def _fit(kind, df, y, xs):
    return rg.fit_ols(df, y, xs) if kind == "ols" else rg.fit_logit(df, y, xs)


def _oos_r2(kind, is_rows, oos, y, xs, min_rows):
    model, _ = _fit(kind, is_rows, y, xs)
    scored = rg.stock_mean_baseline(is_rows, rg.predict(model, oos, xs), y, min_rows)
    agg = (rg.r2_against if kind == "ols" else rg.mcfadden_against)(scored, y, "pred", "baseline")
    return agg.first()["r2"]


def _signal_fits(spark: SparkSession, data_dir: str) -> list[tuple]:
    """(ws, kind, term, coef, t, p, n, r2) of each 5-day-horizon signal on the ranked characteristics."""
    out = []
    for ws in (5, 20, 60):
        sig = stages.signals(spark, data_dir).where(
            (F.col("market") == "us") & (F.col("model") == f"cnn{ws}d5p")).select("stock_id", "date", "up_prob")
        f = sig.join(stock_characteristics(spark, data_dir), ["stock_id", "date"]).dropna(subset=["up_prob", *CHARS])
        f = f.withColumn("y_cls", (F.col("up_prob") > 0.5).cast("double")).withColumn("y_rank", F.col("up_prob"))
        f = add_rank_normalized(f, ["y_rank", *CHARS], ["date"]).checkpoint()
        for kind, y in (("ols", "y_rank"), ("logit", "y_cls")):
            _, rows = _fit(kind, f, y, CHARS)
            out += [(ws, kind, r[0], r[1], r[3], r[4], r[5], r[6]) for r in rows]
    return out


def signal_on_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each 5-day-horizon signal explained by the 13 rank-normalised characteristics (OLS and logit)."""
    schema = "ws int, kind string, term string, coef double, t double, p double, n long, r2 double"
    return spark.createDataFrame(_signal_fits(spark, data_dir), schema).drop("p")


def starred(coef: float | None, p: float | None) -> str | None:
    """A coefficient with two decimals and its stars: three below p = 0.01, two below 0.05, one below 0.1."""
    if coef is None:
        return None
    return f"{coef:.2f}" + "*" * (0 if p is None else sum(p < level for level in (0.01, 0.05, 0.1)))


def regression_star_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The signal-on-characteristics fits as text with significance stars, one column per window size."""
    cells: dict[tuple[str, str], dict[int, str | None]] = {}
    for ws, kind, term, coef, _, p, _, r2 in _signal_fits(spark, data_dir):
        if term == "const":
            cells.setdefault((kind, "r2"), {})[ws] = None if r2 is None else f"{100 * r2:.2f}"
        else:
            cells.setdefault((kind, term), {})[ws] = starred(coef, p)
    rows = [(kind, term, c.get(5), c.get(20), c.get(60)) for (kind, term), c in cells.items()]
    return spark.createDataFrame(rows, "kind string, term string, i5 string, i20 string, i60 string")


def return_on_signal(spark: SparkSession, data_dir: str, kind: str = "logit", min_rows: int = 36) -> DataFrame:
    """Future return on signal, characteristics and both: test-set coefficients and out-of-sample R-squared."""
    specs = {"uni": ["up_prob"], "chars": CHARS, "multi": ["up_prob", *CHARS]}
    out = []
    for ws in (5, 20, 60):
        f = characteristic_frame(spark, data_dir, f"cnn{ws}d5p").withColumn("y52", 52 * F.col("period_ret"))
        f = add_rank_normalized(f, ["up_prob", *CHARS], ["date"])
        if kind == "logit":
            f = f.withColumn("y", (F.col("y52") > 0).cast("double"))
        else:
            f = add_rank_normalized(f.withColumn("y", F.col("y52")), ["y"], ["date"])
        f = f.cache()
        is_rows, oos = _split(f)
        for spec, xs in specs.items():
            _, rows = _fit(kind, oos, "y", xs)
            r2 = _oos_r2(kind, is_rows, oos, "y", xs, min_rows)
            out += [(ws, kind, spec, r[0], r[1], r2) for r in rows]
        f.unpersist()
    schema = "ws int, kind string, spec string, term string, coef double, oos_r2 double"
    return spark.createDataFrame(out, schema)


LAG_COLS = [f"{c}_lag_{i}" for c in ("open", "high", "low", "close", "ma", "vol") for i in range(1, 6)
            if not (c == "close" and i == 5)]


def lag_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled 5-day lag features joined to the 5-day signal and weekly period returns; complete rows."""
    lags = sr.lag_features(sr.minmax_series(_series(spark, data_dir, 5, F.col("is_week"))), 5)
    sig = stages.us_signal_returns(spark, data_dir, models=("cnn5d5p",)).select(
        "stock_id", "date", "up_prob", "period_ret")
    return lags.join(sig, ["stock_id", "date"]).dropna(subset=["up_prob", "period_ret", *LAG_COLS])


def return_on_lags(spark: SparkSession, data_dir: str, min_rows: int = 144) -> DataFrame:
    """Future return on the signal, on raw scaled price lags and on both (OLS and logit)."""
    base = lag_frame(spark, data_dir).withColumn("y52", 52 * F.col("period_ret")).cache()
    specs = {"signal": ["up_prob"], "lags": LAG_COLS, "both": ["up_prob", *LAG_COLS]}
    out = []
    for kind in ("logit", "ols"):
        if kind == "logit":
            f = base.withColumn("y", (F.col("y52") > 0).cast("double"))
        else:
            f = add_rank_normalized(base.withColumn("y", F.col("y52")), ["y"], ["date"]).checkpoint()
        is_rows, oos = _split(f)
        for spec, xs in specs.items():
            _, rows = _fit(kind, oos, "y", xs)
            r2 = _oos_r2(kind, is_rows, oos, "y", xs, min_rows)
            out += [(kind, spec, r[0], r[1], r[3], r2) for r in rows]
    base.unpersist()
    schema = "kind string, spec string, term string, coef double, t double, oos_r2 double"
    return spark.createDataFrame(out, schema)


def signal_on_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5-day signal explained by rank-normalised price lags; in-sample fit statistics."""
    f = lag_frame(spark, data_dir)
    f = f.withColumn("y_cls", (F.col("up_prob") > 0.5).cast("double")).withColumn("y_rank", F.col("up_prob"))
    f = add_rank_normalized(f, ["y_rank", *LAG_COLS], ["date"]).cache()
    out = []
    for kind, y in (("ols", "y_rank"), ("logit", "y_cls")):
        _, rows = _fit(kind, f, y, LAG_COLS)
        out += [(kind, r[0], r[1], r[3], r[5], r[6]) for r in rows]
    f.unpersist()
    return spark.createDataFrame(out, "kind string, term string, coef double, t double, n long, r2 double")
