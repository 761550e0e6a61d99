"""Prediction metrics of stored signals against realised direction and returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlefold.config import FIRST_TEST_YEAR, IN_SAMPLE_YEARS
from candlefold.plans import stages
from candlefold.plans.backtests import mean_daily_ic
from candlefold.plans.panel_jobs import US_PANEL_SQL
from candlefold.session import fresh_dir, work_root
from candlefold.sources.signals import SIGNAL_TABLE_LOAD_SQL, read_predictions, write_predictions

EPS = 1e-15


def signal_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long typed prediction table with repaired ids and day-first dates.

    Stored partitioned by model and year; the result is read back from that store.
    """
    sig = stages.signals(spark, data_dir)
    if work_root(spark) is None:
        return sig
    out = fresh_dir(spark, "predictions")
    write_predictions(sig, out)
    return read_predictions(spark, out).select(
        "market", "model", "ws", "pw", "stock_id", "date", "up_prob", "market_cap")


def labelled_rows(spark: SparkSession, data_dir: str, models=None) -> DataFrame:
    """US signals inner-joined to weekly period returns, with label and prediction."""
    rows = stages.us_signal_returns(spark, data_dir, models=models).where(F.col("period_ret").isNotNull())
    return rows.withColumns({
        "label": (F.col("period_ret") > 0).cast("int"),
        "pred": (F.col("up_prob") > 0.5).cast("int"),
    })


def confusion_aggs() -> list[Column]:
    lab, pred = F.col("label"), F.col("pred")
    return [
        F.count_if((pred == 1) & (lab == 1)).alias("tp"),
        F.count_if((pred == 0) & (lab == 0)).alias("tn"),
        F.count_if((pred == 1) & (lab == 0)).alias("fp"),
        F.count_if((pred == 0) & (lab == 1)).alias("fn"),
    ]


def confusion_metrics(df: DataFrame) -> DataFrame:
    """Add n, accuracy, diff and mcc to a frame with tp, tn, fp, fn (doubles before multiplying)."""
    tp, tn, fp, fn = (F.col(c).cast("double") for c in ("tp", "tn", "fp", "fn"))
    n = tp + tn + fp + fn
    root = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    return df.withColumns({
        "n": (F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")).cast("long"),
        "accuracy": F.try_divide(tp + tn, n),
        "diff": F.try_divide((tp + fp) - (tn + fn), n),
        "mcc": F.try_divide(tp * tn - fp * fn, F.when(root != 0, root)),
    })


def loss_aggs() -> list[Column]:
    p = F.least(F.greatest(F.col("up_prob"), F.lit(EPS)), F.lit(1 - EPS))
    lab = F.col("label")
    ce = -(lab * F.log(p) + (1 - lab) * F.log(1 - p))
    d = F.log(p / (1 - p))
    s = F.when(lab == 1, d).otherwise(-d)
    return [
        F.avg(ce).alias("cross_entropy"),
        (F.avg(ce) / 2).alias("kl"),
        F.avg(F.greatest(F.lit(0.0), 1 - s) / 2).alias("margin"),
        F.avg((F.col("up_prob") - lab) ** 2).alias("mse"),
    ]


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: confusion counts, accuracy, predicted up-minus-down share and MCC."""
    rows = labelled_rows(spark, data_dir)
    out = confusion_metrics(rows.groupBy("model").agg(*confusion_aggs()))
    return out.select("model", "n", "tp", "tn", "fp", "fn", "accuracy", "diff", "mcc")


def prediction_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: mean cross-entropy, KL, margin and squared-error losses."""
    rows = labelled_rows(spark, data_dir)
    return rows.groupBy("model").agg(F.count(F.lit(1)).alias("n"), *loss_aggs())


def information_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: mean over dates of cross-sectional Spearman and Pearson of signal and period return."""
    rows = labelled_rows(spark, data_dir)
    return mean_daily_ic(rows, ["model"], "up_prob", "period_ret").select("model", "spearman", "pearson", "n_dates")


def ensemble_summary(spark: SparkSession, data_dir: str,
                     members=("cnn5d5p", "cnn20d5p", "cnn60d5p")) -> DataFrame:
    """Per-member loss, accuracy and MCC rounded half-even to 3 places, plus their plain mean."""
    rows = labelled_rows(spark, data_dir, models=members)
    m = confusion_metrics(rows.groupBy("model").agg(*confusion_aggs(), *loss_aggs()))
    per = m.select(F.col("model").alias("member"), F.bround("cross_entropy", 3).alias("loss"),
                   F.bround("accuracy", 3).alias("accuracy"), F.bround("mcc", 3).alias("mcc"))
    mean = per.agg(F.lit("mean").alias("member"), F.avg("loss").alias("loss"),
                   F.avg("accuracy").alias("accuracy"), F.avg("mcc").alias("mcc"))
    return per.unionByName(mean)


def oos_prediction_metrics(spark: SparkSession, data_dir: str, first_test_year: int = FIRST_TEST_YEAR) -> DataFrame:
    """Test-year report per model: classification, cross-entropy and correlation measures."""
    rows = labelled_rows(spark, data_dir).where(F.year("date") >= first_test_year)
    cls = confusion_metrics(rows.groupBy("model").agg(*confusion_aggs(), *loss_aggs()))
    ic = mean_daily_ic(rows, ["model"], "up_prob", "period_ret")
    return cls.join(ic, "model", "left").select(
        "model", "n", "accuracy", "diff", "mcc", "cross_entropy", "spearman", "pearson")


def yearly_accuracy(spark: SparkSession, data_dir: str, model: str = "cnn20d5p") -> DataFrame:
    """Per year: counts, up shares, mean probability and accuracies, plus in/out-of-sample means."""
    rows = labelled_rows(spark, data_dir, models=(model,)).withColumn("year", F.year("date"))
    hit = (F.col("pred") == F.col("label")).cast("double")
    y = rows.groupBy("year").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.avg(F.col("label").cast("double")).alias("true_up"),
        F.avg(F.col("pred").cast("double")).alias("pred_up"),
        F.avg("up_prob").alias("mean_prob"),
        F.avg(hit).alias("accuracy"),
        F.avg(F.when(F.col("pred") == 1, hit)).alias("acc_pred_up"),
        F.avg(F.when(F.col("pred") == 0, hit)).alias("acc_pred_down"),
    )
    cols = ["n", "true_up", "pred_up", "mean_prob", "accuracy", "acc_pred_up", "acc_pred_down"]
    yearly = y.select(F.lit("year").alias("period"), F.col("year").cast("int").alias("year"), *cols)
    lo, hi = IN_SAMPLE_YEARS
    period = (F.when(F.col("year").between(lo, hi), F.lit("in_sample"))
              .when(F.col("year") > hi, F.lit("out_of_sample")))
    means = (y.withColumn("period", period).where(F.col("period").isNotNull())
             .groupBy("period").agg(*[F.avg(c).alias(c) for c in cols])
             .select("period", F.lit(None).cast("int").alias("year"), *cols))
    return yearly.unionByName(means)


# Reference SQL (DuckDB) stating what the signal jobs return.

LABELLED_ROWS_SQL = f"""
SELECT s.model, s.stock_id, s.date, s.up_prob, p.ret_week AS period_ret,
       CASE WHEN p.ret_week > 0 THEN 1 ELSE 0 END AS label, CASE WHEN s.up_prob > 0.5 THEN 1 ELSE 0 END AS pred
FROM ({SIGNAL_TABLE_LOAD_SQL}) s
JOIN ({US_PANEL_SQL}) p ON s.stock_id = p.stock_id AND s.date = p.date
WHERE s.market = 'us' AND p.ret_week IS NOT NULL
"""

def _classification_sql(rows: str) -> str:
    return f"""
WITH c AS (
  SELECT model, count(*) FILTER (WHERE pred = 1 AND label = 1) AS tp, count(*) FILTER (WHERE pred = 0 AND label = 0) AS tn,
         count(*) FILTER (WHERE pred = 1 AND label = 0) AS fp, count(*) FILTER (WHERE pred = 0 AND label = 1) AS fn
  FROM ({rows}) GROUP BY model)
SELECT model, tp + tn + fp + fn AS n, tp, tn, fp, fn,
       (tp + tn) / (tp + tn + fp + fn) AS accuracy,
       ((tp + fp) - (tn + fn)) / (tp + tn + fp + fn) AS diff,
       CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) > 0
            THEN (CAST(tp AS DOUBLE) * tn - CAST(fp AS DOUBLE) * fn)
                 / sqrt(CAST(tp + fp AS DOUBLE) * (tp + fn) * (tn + fp) * (tn + fn)) END AS mcc
FROM c
"""


def _loss_sql(rows: str) -> str:
    return f"""
WITH r AS (
  SELECT model, label, up_prob, least(greatest(up_prob, 1e-15), 1 - 1e-15) AS p FROM ({rows}))
SELECT model, count(*) AS n,
       avg(-(label * ln(p) + (1 - label) * ln(1 - p))) AS cross_entropy,
       avg(-(label * ln(p) + (1 - label) * ln(1 - p))) / 2 AS kl,
       avg(greatest(0, 1 - CASE WHEN label = 1 THEN ln(p / (1 - p)) ELSE -ln(p / (1 - p)) END) / 2) AS margin,
       avg((up_prob - label) * (up_prob - label)) AS mse
FROM r GROUP BY model
"""


def _ic_sql(rows: str) -> str:
    return f"""
WITH r AS (
  SELECT model, date, up_prob, period_ret,
         (rank() OVER (PARTITION BY model, date ORDER BY up_prob)
          + count(*) OVER (PARTITION BY model, date ORDER BY up_prob RANGE UNBOUNDED PRECEDING)) / 2.0 AS rx,
         (rank() OVER (PARTITION BY model, date ORDER BY period_ret)
          + count(*) OVER (PARTITION BY model, date ORDER BY period_ret RANGE UNBOUNDED PRECEDING)) / 2.0 AS ry
  FROM ({rows})),
d AS (
  SELECT model, date,
         CASE WHEN stddev_samp(rx) > 0 AND stddev_samp(ry) > 0 THEN corr(rx, ry) END AS spearman,
         CASE WHEN stddev_samp(up_prob) > 0 AND stddev_samp(period_ret) > 0 THEN corr(up_prob, period_ret) END
           AS pearson
  FROM r GROUP BY model, date)
SELECT model, avg(spearman) AS spearman, avg(pearson) AS pearson, count(spearman) AS n_dates FROM d GROUP BY model
"""


CLASSIFICATION_METRICS_SQL = _classification_sql(LABELLED_ROWS_SQL)

PREDICTION_LOSS_SQL = _loss_sql(LABELLED_ROWS_SQL)

INFORMATION_COEFFICIENT_SQL = _ic_sql(LABELLED_ROWS_SQL)

_TEST_ROWS_SQL = f"SELECT * FROM ({LABELLED_ROWS_SQL}) WHERE year(date) >= {FIRST_TEST_YEAR}"

OOS_PREDICTION_METRICS_SQL = f"""
SELECT c.model, c.n, c.accuracy, c.diff, c.mcc, l.cross_entropy, i.spearman, i.pearson
FROM ({_classification_sql(_TEST_ROWS_SQL)}) c JOIN ({_loss_sql(_TEST_ROWS_SQL)}) l ON c.model = l.model
LEFT JOIN ({_ic_sql(_TEST_ROWS_SQL)}) i ON c.model = i.model
"""

YEARLY_ACCURACY_SQL = f"""
WITH y AS (
  SELECT 'year' AS period, CAST(year(date) AS INT) AS year, CAST(count(*) AS DOUBLE) AS n,
         avg(label) AS true_up, avg(pred) AS pred_up, avg(up_prob) AS mean_prob,
         avg(CASE WHEN pred = label THEN 1.0 ELSE 0.0 END) AS accuracy,
         avg(CASE WHEN pred = 1 THEN CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END END) AS acc_pred_up,
         avg(CASE WHEN pred = 0 THEN CASE WHEN label = 0 THEN 1.0 ELSE 0.0 END END) AS acc_pred_down
  FROM ({LABELLED_ROWS_SQL}) WHERE model = 'cnn20d5p' GROUP BY year(date))
SELECT * FROM y
UNION ALL
SELECT CASE WHEN year <= 2023 THEN 'in_sample' ELSE 'out_of_sample' END, CAST(NULL AS INT),
       avg(n), avg(true_up), avg(pred_up), avg(mean_prob), avg(accuracy), avg(acc_pred_up), avg(acc_pred_down)
FROM y WHERE year >= 2019 GROUP BY 1
"""

ENSEMBLE_SUMMARY_SQL = f"""
WITH c AS ({CLASSIFICATION_METRICS_SQL}), l AS ({PREDICTION_LOSS_SQL}),
m AS (
  SELECT c.model AS member, round_even(l.cross_entropy, 3) AS loss, round_even(c.accuracy, 3) AS accuracy,
         round_even(c.mcc, 3) AS mcc
  FROM c JOIN l ON c.model = l.model WHERE c.model IN ('cnn5d5p', 'cnn20d5p', 'cnn60d5p'))
SELECT * FROM m
UNION ALL
SELECT 'mean', avg(loss), avg(accuracy), avg(mcc) FROM m
"""
