"""Model jobs: ensemble fitting and scoring, early stopping, regression targets, transfer and grids."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from candlefold.config import FIRST_TEST_YEAR, HORIZON_FREQ, IN_SAMPLE_YEARS
from candlefold.operators import convnet, margin_models, models, samples, series
from candlefold.operators import portfolio as pf
from candlefold.operators.stock_arrays import PRICES, packed
from candlefold.operators.windows import expand_to_positions
from candlefold.plans import stages
from candlefold.session import fresh_dir, input_fingerprint, materialize, path_exists, table_path, work_root

MEMBERS = 5
SEED = 42


def _panel(spark, data_dir, market="us"):
    return stages.wide_panel(spark, data_dir, market)


def _targets(panel: DataFrame, pw: int) -> DataFrame:
    return samples.training_target(panel.where(F.col(f"is_{HORIZON_FREQ[pw]}")), pw)


def sample_features(spark: SparkSession, data_dir: str, n: int = 20, pw: int = 5, market: str = "us",
                    moments: DataFrame | None = None, valid_only: bool = True):
    """(rows, moments): standardised N-day series of samples on the pw calendar with their targets.

    Without ``valid_only``, samples with zero variance stay: they can be scored, though not learned from.
    Rows: stock_id, date, x (flattened 6 x N z-scores), y (target class), targets, ret_val, market_cap.
    """
    ret = f"ret_{HORIZON_FREQ[pw]}"
    anchors = F.zip_with(f"is_{HORIZON_FREQ[pw]}", ret, lambda ends, r: ends & r.isNotNull())
    known = (ret, "ewma_vol", "market_cap")
    raw = series.packed_series(stages.histories(spark, data_dir, market), n, anchors, *known)
    if moments is None:
        found = series.channel_moments(raw, IN_SAMPLE_YEARS).collect()  # a row per channel
        moments = spark.createDataFrame(found, "ch int, mean double, std double")
    targets = samples.training_target(series.standardize_series(raw, moments, *known), pw, "predictor")
    if valid_only:
        targets = samples.valid_samples(targets)
    rows = targets.select(
        "stock_id", "date", F.flatten("predictor").alias("x"), F.col("target_class").cast("double").alias("y"),
        "target_raw", "target_voladj", F.coalesce(F.col("target_raw"), F.lit(0.0)).alias("ret_val"),
        F.coalesce(F.col("market_cap"), F.lit(0.0)).alias("market_cap"))
    return rows, moments


def with_splits(rows: DataFrame, panel: DataFrame, pw: int = 5, members: int = MEMBERS,
                seed: int = SEED) -> DataFrame:
    """Add split_0 .. split_{members-1} columns from the reproducible per-member split.

    The split is drawn over all valid samples of the panel, also those without features, so that a
    sample is on the same side for every model.
    """
    splits = samples.split_columns(samples.valid_samples(_targets(panel, pw)), members, seed)
    return rows.withColumns({f"split_{m}": split for m, split in enumerate(splits)})


def fit_series_models(spark: SparkSession, data_dir: str, settings: dict[str, tuple[int, int, DataFrame]], market: str = "us",
                      members: int = MEMBERS) -> dict:
    """Fit the members of each model, given by its window size, horizon and channel moments, in shared passes.

    The samples overlap, so they would fill many times the space of the prices.  Prices are stored instead, by stock,
    and every pass cuts the samples out of them.  learn_{pw} of a day tells which members train on its sample.
    """
    panel, learned = _panel(spark, data_dir, market), {}
    for pw in sorted({pw for _, pw, _ in settings.values()}):
        freq = HORIZON_FREQ[pw]
        splits = samples.split_columns(samples.valid_samples(_targets(panel, pw)), members, SEED)
        bits = [F.when(split == "train", 1 << m).otherwise(0) for m, split in enumerate(splits)]
        bits.append(F.when(F.col(f"ret_{freq}") > 0, 1 << members).otherwise(0))
        chosen = F.col(f"is_{freq}") & F.col(f"ret_{freq}").isNotNull() & ~F.col("ewma_vol").eqNullSafe(0)
        learned[f"learn_{pw}"] = F.when(chosen & (F.year("date") < FIRST_TEST_YEAR), sum(bits[1:], bits[0])).otherwise(-1)
    marked = panel.where("stock_id is not null").select("stock_id", "date", *PRICES, *[code.alias(name) for name, code in learned.items()])
    histories = packed(marked, stages.stock_tasks(spark, data_dir, market)).drop("date")
    if work_root(spark) is not None:
        path = fresh_dir(spark, "learning_histories")
        histories.write.parquet(path)
        histories = spark.read.parquet(path)
    sizes = {name: 6 * n for name, (n, _, _) in settings.items()}
    cut = {name: (n, f"learn_{pw}", [(r["ch"], r["mean"], r["std"]) for r in moments.collect()]) for name, (n, pw, moments) in settings.items()}
    return models.train_members(histories, members, blocks=models.series_blocks(cut, members), sizes=sizes)[0]


def _model_dir(spark, data_dir, name):
    root = work_root(spark)
    if root is None:
        return None
    fp = input_fingerprint(spark, [table_path(data_dir, t) for t in ("us_daily", "us_index_periods", "cn_daily")])
    return f"{root.rstrip('/')}/candlefold_models/{name}-{fp}"


def fit_or_load(spark: SparkSession, data_dir: str, name: str, n: int, pw: int, moments: DataFrame, market: str = "us") -> dict:
    """Fit the members of one configuration, or load them when this input was already fitted.

    Fitted members (weights, best pass, train and validation loss) are stored
    as a table in the session's work folder.
    """
    path = _model_dir(spark, data_dir, name)
    if path is not None and path_exists(spark, path + "/_SUCCESS"):
        return models.frame_to_fitted(spark.read.parquet(path))
    fitted = fit_series_models(spark, data_dir, {name: (n, pw, moments)}, market)
    if path is not None:
        models.fitted_to_frame(spark, fitted).write.mode("overwrite").parquet(path)
    return fitted


def _test(df):
    return df.where(F.year("date") >= FIRST_TEST_YEAR)


def ensemble_train_score(spark: SparkSession, data_dir: str, n: int = 20, pw: int = 5) -> DataFrame:
    """Fit five members on their own splits, score the test years, store mean up-probabilities by model and year.

    The predictions are stored by the state of the input, so that later jobs find them and fit nothing.
    """
    name = f"series{n}_pw{pw}"

    def build() -> DataFrame:
        rows, moments = sample_features(spark, data_dir, n, pw)
        fitted = fit_or_load(spark, data_dir, name, n, pw, moments)
        return _test(rows).select(
            F.lit(name).alias("model"), "stock_id", F.col("date").alias("ending_date"),
            models.ensemble_probability(rows, {name: fitted[name]}, name, MEMBERS).alias("up_prob"),
            "ret_val", "market_cap", F.year("date").alias("year"))

    state = input_fingerprint(spark, [table_path(data_dir, t) for t in ("us_daily", "us_index_periods")])
    stored = materialize(spark, f"predictions_{name}", state, build, partition_by=["model", "year"])
    return stored.select("model", "stock_id", "ending_date", "up_prob", "ret_val", "market_cap")


def ensemble_oos_backtest(spark: SparkSession, data_dir: str, cut: int = 10) -> DataFrame:
    """Weekly decile backtest of the stored test-year probabilities of ``ensemble_train_score``.

    n_rows and n_dates count what was backtested.  The bucket returns are stored by weighting and date.
    """
    signal = ensemble_train_score(spark, data_dir).select("stock_id", F.col("ending_date").alias("date"), "up_prob")
    returns = stages.period_returns(spark, data_dir, "us", "week").select("stock_id", "date", "period_ret", F.abs("market_cap").alias("cap"))
    rows = signal.join(returns, ["stock_id", "date"]).dropna(subset=["up_prob", "period_ret", "cap"])
    bucketed = pf.assign_buckets(rows, (), "up_prob", cut)
    if work_root(spark) is not None:
        bucketed = bucketed.checkpoint()
    returns = pf.bucket_returns(bucketed, (), "period_ret", cut)
    if work_root(spark) is not None:
        path = fresh_dir(spark, "ensemble_backtest")
        returns.write.partitionBy("weighting").parquet(path)
        returns = spark.read.schema(returns.schema).parquet(path)
    summary = pf.performance_summary(returns, (), "week", cut, pf.turnover(bucketed, (), "period_ret", cut))
    size = bucketed.agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("date").alias("n_dates")).first()
    return summary.select("weighting", "portfolio", "ret", "std", "sr", "turnover", F.lit(size.n_rows).cast("long").alias("n_rows"),
                          F.lit(size.n_dates).cast("long").alias("n_dates"))


def direction_loss_comparison(spark: SparkSession, data_dir: str, n: int = 20, penalties=(0.0, 0.01)) -> DataFrame:
    """Linear up/down models by cross-entropy and margin loss, with and without L2 penalty: objective and test accuracy."""
    rows, _ = sample_features(spark, data_dir, n)
    sign = F.when(F.col("y") == 1, 1.0).otherwise(-1.0).alias("sign")
    path = fresh_dir(spark, "direction_samples")
    rows.select("x", sign, (F.year("date") >= FIRST_TEST_YEAR).alias("test"), F.year("date").between(*IN_SAMPLE_YEARS).alias("training")).write.parquet(path)
    stored = spark.read.parquet(path)
    settings = [(loss, l2) for loss in margin_models.SHAPES for l2 in penalties]
    training = stored.where("training").select("x", "sign").persist()
    fitted = margin_models.fit_exactly(training, settings, 6 * n)
    n_train = training.count()
    training.unpersist()

    def score(weights) -> Column:
        terms = F.zip_with("x", F.array(*[F.lit(float(w)) for w in weights[:-1]]), lambda v, w: F.coalesce(v * w, F.lit(0.0)))
        return F.aggregate(terms, F.lit(float(weights[-1])), lambda total, term: total + term)

    right = [F.avg(((score(m.weights) > 0) == (F.col("sign") > 0)).cast("double")).alias(f"a{i}") for i, m in enumerate(fitted)]
    tested = stored.where("test").agg(F.count(F.lit(1)).alias("n"), *right).first()
    found = [(m.loss, float(m.l2), n_train, tested["n"], m.objective, tested[f"a{i}"]) for i, m in enumerate(fitted)]
    return spark.createDataFrame(found, "loss string, l2 double, n_train long, n_test long, objective double, accuracy double")


def best_epoch_selection(spark: SparkSession, data_dir: str, n: int = 20, pw: int = 5) -> DataFrame:
    """Per member: the pass with the lowest validation loss, passes run and that loss."""
    name = f"series{n}_pw{pw}"
    _, moments = sample_features(spark, data_dir, n, pw)
    fitted = fit_or_load(spark, data_dir, name, n, pw, moments)
    out = [(int(m), int(bp), int(pr), vl) for m, (w, b, bp, vl, tl, pr) in fitted[name].items()]
    return spark.createDataFrame(out, "member int, best_epoch int, epochs_run int, val_loss double")


def fit_return_model(spark: SparkSession, data_dir: str, n: int = 20, pw: int = 5) -> DataFrame:
    """Least-squares model of the raw and the volatility-scaled period return, scored on test samples."""
    from pyspark.ml.functions import array_to_vector

    rows, _ = sample_features(spark, data_dir, n, pw)
    rows = with_splits(rows, _panel(spark, data_dir), pw).withColumn("features", array_to_vector("x"))
    outs = []
    for kind, col in (("raw_ret", "target_raw"), ("vol_adjust_ret", "target_voladj")):
        data = rows.where(F.col(col).isNotNull())
        lr = LinearRegression(featuresCol="features", labelCol=col, solver="normal", regParam=0.0)
        model = lr.fit(data.where(F.col("split_0") == "train"))
        scored = model.transform(_test(data))
        outs.append(scored.select(F.lit(kind).alias("target_kind"), "stock_id", "date",
                                  F.col("prediction").alias("pred"), F.col(col).alias("target")))
    return outs[0].unionByName(outs[1])


def transfer_direct(spark: SparkSession, data_dir: str, n: int = 20, pw: int = 5) -> DataFrame:
    """Score China test samples with the US-fitted ensemble, standardised with the US training moments."""
    name = f"series{n}_pw{pw}"
    _, us_moments = sample_features(spark, data_dir, n, pw, "us")
    fitted = fit_or_load(spark, data_dir, name, n, pw, us_moments)
    cn_rows, _ = sample_features(spark, data_dir, n, pw, "cn", moments=us_moments, valid_only=False)
    cn_test = _test(cn_rows)
    return cn_test.select(
        "stock_id", F.col("date").alias("ending_date"),
        models.ensemble_probability(cn_test, {name: fitted[name]}, name, MEMBERS).alias("up_prob"),
        (F.col("target_raw") > 0).cast("tinyint").alias("label"), F.col("target_raw").alias("ret_val"))


def cn_transfer_backtest(spark: SparkSession, data_dir: str, n: int = 20, pw: int = 5, cut: int = 10) -> DataFrame:
    """Weekly decile backtests in China of the ensemble fitted on US samples and of one fitted on China's own.

    Both are judged on the same rows.  The China members are fitted once per state of the input; the predictions
    and the bucket returns of both models are stored.
    """
    name = f"cn_series{n}_pw{pw}"
    _, moments = sample_features(spark, data_dir, n, pw, "cn")
    fitted = fit_or_load(spark, data_dir, name, n, pw, moments, "cn")
    tested = _test(sample_features(spark, data_dir, n, pw, "cn", moments=moments, valid_only=False)[0])
    retrained = tested.select("stock_id", "date", models.ensemble_probability(tested, fitted, name, MEMBERS).alias("retrained"))
    transferred = transfer_direct(spark, data_dir, n, pw).select(
        "stock_id", F.col("ending_date").alias("date"), F.col("up_prob").alias("transferred"))
    returns = stages.period_returns(spark, data_dir, "cn", "week").where("market_cap is not null")
    rows = transferred.join(retrained, ["stock_id", "date"]).join(
        returns.select("stock_id", "date", "period_ret", F.abs("market_cap").alias("cap")), ["stock_id", "date"])
    rows = rows.unpivot(["stock_id", "date", "period_ret", "cap"], ["transferred", "retrained"], "model_kind", "up_prob")

    path = fresh_dir(spark, "cn_transfer")
    rows.write.partitionBy("model_kind").parquet(f"{path}/predictions")
    rows = spark.read.schema(rows.schema).parquet(f"{path}/predictions")
    bucketed = pf.assign_buckets(rows, ["model_kind"], "up_prob", cut).checkpoint()
    returns = pf.bucket_returns(bucketed, ["model_kind"], "period_ret", cut)
    returns.write.partitionBy("model_kind", "weighting").parquet(f"{path}/returns")
    returns = spark.read.schema(returns.schema).parquet(f"{path}/returns")
    turnover = pf.turnover(bucketed, ["model_kind"], "period_ret", cut)
    sizes = bucketed.groupBy("model_kind").agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("date").alias("n_dates"))
    return pf.performance_summary(returns, ["model_kind"], "week", cut, turnover).join(sizes, "model_kind").select(
        "model_kind", "weighting", "portfolio", "ret", "std", "sr", "turnover", "n_rows", "n_dates")


def score_conv_model(spark: SparkSession, data_dir: str, n: int = 20, seed: int = SEED) -> DataFrame:
    """Logits of a seeded 1-D convolutional network on every standardised N-day series sample."""
    rows, moments = sample_features(spark, data_dir, n, 5)
    panel = _panel(spark, data_dir)
    raw = series.series_tensor(panel, n, F.col("is_week"), stages.stock_tasks(spark, data_dir, "us"))
    z = series.standardize_series(raw, moments)
    model = convnet.conv1d_weights(seed, n_blocks=2, length=n)
    return convnet.score_series(z, model)


def transfer_refit_head(spark: SparkSession, data_dir: str, n: int = 20, pw: int = 5, units: int = 16,
                        seed: int = SEED) -> DataFrame:
    """Keep the hidden layer of a network fitted on US samples and refit only its linear head on China samples.

    up_prob_transferred is the probability of the US network as it is, up_prob that of the refitted head.
    """
    us, moments = sample_features(spark, data_dir, n, pw, "us")
    us = with_splits(us, _panel(spark, data_dir), pw, 1)
    hidden, us_head = models.fit_network(us.where("split_0 = 'train'"), units, seed)
    cn, _ = sample_features(spark, data_dir, n, pw, "cn", moments=moments)
    cn = with_splits(cn, _panel(spark, data_dir, "cn"), pw, 1).withColumn("x", models.hidden_features(hidden))
    cn_head, _ = models.train_members(cn.withColumn("grp", F.lit("head")), 1)
    test = _test(cn)
    return test.select(
        "stock_id", F.col("date").alias("ending_date"),
        models.ensemble_probability(test, {"head": [us_head]}, "head", 1).alias("up_prob_transferred"),
        models.ensemble_probability(test, cn_head, "head", 1).alias("up_prob"),
        (F.col("target_raw") > 0).cast("tinyint").alias("label"), F.col("target_raw").alias("ret_val"))


def merged_windows(panel: DataFrame, size: int, ends: Column, ret: str) -> DataFrame:
    """Windows of ``size`` daily rows up to the rows where ``ends`` holds, merged into five bars each.

    Rows: stock_id, date, predictor (as the 5-day samples have it, without moving average), ret_val (``ret`` at
    the window's end) and first_close, the close of the first bar.
    """
    pos = expand_to_positions(panel.withColumn("C", F.lit(1.0)), size, ends & (F.col("rn") >= size), {"a_ret": ret})
    bars = pos.withColumn("bar", (F.col("pos") / (size // 5)).cast("int")).groupBy("stock_id", "anchor", "bar").agg(
        F.min_by("open", "pos").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "pos").alias("close"), F.coalesce(F.sum("vol"), F.lit(0.0)).alias("vol"),
        (F.product(1 + F.col("ret")) - 1).alias("ret"), F.first("a_ret").alias("ret_val"))
    w = Window.partitionBy("stock_id", "anchor").orderBy("bar").rowsBetween(Window.unboundedPreceding, 0)
    c = F.product(F.when(F.col("bar") == 0, F.lit(1.0)).otherwise(1 + F.col("ret"))).over(w)
    ratio = F.try_divide(F.col("c"), F.when(F.col("close") != 0, F.col("close")))
    b = bars.withColumn("c", c).select(
        "stock_id", "anchor", "bar", "ret_val", "close",
        F.struct((F.col("open") * ratio).alias("o"), (F.col("high") * ratio).alias("h"),
                 (F.col("low") * ratio).alias("l"), F.col("c").alias("c"), F.col("vol").alias("v")).alias("s"))
    packed = b.groupBy("stock_id", "anchor").agg(
        F.array_sort(F.collect_list(F.struct("bar", "s"))).alias("bars"), F.first("ret_val").alias("ret_val"),
        F.min_by("close", "bar").alias("first_close"))
    arr = F.col("bars")
    predictor = F.array(
        F.transform(arr, lambda e: e["s"]["o"]), F.transform(arr, lambda e: e["s"]["h"]),
        F.transform(arr, lambda e: e["s"]["l"]), F.transform(arr, lambda e: e["s"]["c"]),
        F.transform(arr, lambda e: F.lit(None).cast("double")), F.transform(arr, lambda e: e["s"]["v"]))
    return packed.select("stock_id", F.col("anchor").alias("date"), predictor.alias("predictor"), "ret_val", "first_close")


def _scored_by_5_day_model(spark: SparkSession, data_dir: str, pw: int, windows: DataFrame) -> DataFrame:
    """stock_id, date and up_prob of samples with five bars, by the model of 5-day windows as it is."""
    name = f"series5_pw{pw}"
    _, moments = sample_features(spark, data_dir, 5, pw)
    fitted = fit_or_load(spark, data_dir, name, 5, pw, moments)
    x = series.standardize_series(windows, moments).withColumn("x", F.flatten("predictor"))
    return x.select("stock_id", "date", models.ensemble_probability(x, fitted, name, MEMBERS).alias("up_prob"))


def transfer_timescale(spark: SparkSession, data_dir: str, pw: int = 5) -> DataFrame:
    """Score 20-day windows merged into five bars with the 5-day model, unchanged."""
    ends = F.col("is_week") & (F.year("date") >= FIRST_TEST_YEAR)
    windows = merged_windows(stages.panel_by_stock(spark, data_dir), 20, ends, "ret_month")
    scored = _scored_by_5_day_model(spark, data_dir, pw, windows)
    return scored.join(windows.select("stock_id", "date", "ret_val"), ["stock_id", "date"]).select(
        "stock_id", F.col("date").alias("ending_date"), "up_prob", "ret_val")


def timescale_transfer_backtest(spark: SparkSession, data_dir: str, cut: int = 10) -> DataFrame:
    """Decile backtests of the 5-day model on 20-day windows (monthly) and 60-day windows (quarterly).

    Windows whose first bar has no close are left out.  The predictions of each scale are stored.
    """
    path, summaries = fresh_dir(spark, "timescale_transfer"), []
    for scale, freq in ((20, "month"), (60, "quarter")):
        ends = F.col(f"is_{freq}") & (F.year("date") >= FIRST_TEST_YEAR)
        windows = merged_windows(stages.panel_by_stock(spark, data_dir), scale, ends, f"ret_{freq}").where("first_close != 0")
        scored = _scored_by_5_day_model(spark, data_dir, 5, windows)
        scored.write.parquet(f"{path}/scale={scale}")
        scored = spark.read.schema(scored.schema).parquet(f"{path}/scale={scale}")
        returns = stages.period_returns(spark, data_dir, "us", freq).select(
            "stock_id", "date", "period_ret", F.abs("market_cap").alias("cap"))
        rows = scored.join(returns.dropna(), ["stock_id", "date"])
        bucketed = pf.assign_buckets(rows, (), "up_prob", cut).checkpoint()
        size = bucketed.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("date").alias("dates")).first()
        turnover = pf.turnover(bucketed, (), "period_ret", cut, freq=freq)
        summary = pf.performance_summary(pf.bucket_returns(bucketed, (), "period_ret", cut), (), freq, cut, turnover)
        summaries.append(summary.select(
            F.lit(scale).alias("scale"), "weighting", "portfolio", "ret", "std", "sr", "turnover",
            F.lit(size.rows).cast("long").alias("n_rows"), F.lit(size.dates).cast("long").alias("n_dates")))
    return summaries[0].unionByName(summaries[1])


def model_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, score and backtest every (ws, pw) pair; long-short Sharpe per weighting.

    All nine configurations and their members train in the same passes (one
    Spark aggregate per pass), then their test predictions are unioned under a
    model column, stored, and backtested together, grouped by model.
    """
    pairs = {f"series{ws}_pw{pw}": (ws, pw) for ws in (5, 20, 60) for pw in (5, 20, 60)}
    found = {name: sample_features(spark, data_dir, ws, pw) for name, (ws, pw) in pairs.items()}
    fitted = fit_series_models(spark, data_dir, {name: (*pairs[name], moments) for name, (_, moments) in found.items()})
    preds = None
    for name, (ws, pw) in pairs.items():
        tested = _test(found[name][0])
        scored = tested.select(F.lit(name).alias("model"), F.lit(ws).alias("ws"), F.lit(pw).alias("pw"), "stock_id", "date",
                               models.ensemble_probability(tested, fitted, name, MEMBERS).alias("up_prob"),
                               F.col("target_raw").alias("period_ret"), F.abs("market_cap").alias("cap"))
        preds = scored if preds is None else preds.unionByName(scored)
    if work_root(spark) is not None:
        path = fresh_dir(spark, "grid_predictions")
        preds.write.partitionBy("model").parquet(path)
        preds = spark.read.schema(preds.schema).parquet(path)
    n_test = preds.groupBy("model").agg(F.count(F.lit(1)).alias("n_test"))
    outs = []
    for pw in (5, 20, 60):
        freq = HORIZON_FREQ[pw]
        sub = preds.where(F.col("pw") == pw)
        b = pf.assign_buckets(sub, ["model", "ws", "pw"], "up_prob", 10)
        rets = pf.bucket_returns(b, ["model", "ws", "pw"], "period_ret", 10).where(F.col("portfolio") == "H-L")
        outs.append(pf.performance_summary(rets, ["model", "ws", "pw"], freq, 10))
    summ = outs[0].unionByName(outs[1]).unionByName(outs[2])
    return summ.join(n_test, "model").select("ws", "pw", "weighting", "n_test", F.col("sr").alias("hl_sharpe"))
