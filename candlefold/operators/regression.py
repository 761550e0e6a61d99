"""Pooled regressions with MLlib: least squares and logit with inference, and out-of-sample R-squared.

Fits aggregate the normal equations (or IRLS steps) across the cluster; only
the coefficient vector and its summary reach the driver.  Predictions and
out-of-sample losses are computed back on the executors.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

EPS = 1e-15

TERM_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("coef", T.DoubleType()),
    T.StructField("se", T.DoubleType()), T.StructField("t", T.DoubleType()),
    T.StructField("p", T.DoubleType()), T.StructField("n", T.LongType()),
    T.StructField("r2", T.DoubleType()),
])


def _assemble(df: DataFrame, xs) -> DataFrame:
    return VectorAssembler(inputCols=list(xs), outputCol="features").transform(df)


def _f(v):
    return None if v is None else float(v)


def fit_ols(df: DataFrame, y: str, xs):
    """OLS with intercept via the normal equations; returns (model, rows of term statistics)."""
    data = _assemble(df.select(y, *xs), xs)
    lr = LinearRegression(featuresCol="features", labelCol=y, solver="normal", regParam=0.0,
                          elasticNetParam=0.0, fitIntercept=True, standardization=False)
    model = lr.fit(data)
    s = model.summary
    names = list(xs) + ["const"]
    coefs = list(model.coefficients) + [model.intercept]
    se, tv, pv = s.coefficientStandardErrors, s.tValues, s.pValues
    rows = [(n, _f(c), _f(a), _f(b), _f(p), int(s.numInstances), _f(s.r2))
            for n, c, a, b, p in zip(names, coefs, se, tv, pv)]
    rows = [rows[-1]] + rows[:-1]
    return model, rows


def fit_logit(df: DataFrame, y: str, xs, max_iter: int = 100):
    """Unpenalised logit with intercept by IRLS; rows carry z values in ``t`` and McFadden R-squared in ``r2``."""
    data = _assemble(df.select(F.col(y).cast("double").alias(y), *xs), xs)
    glr = GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="features", labelCol=y,
                                      regParam=0.0, maxIter=max_iter, tol=1e-10, fitIntercept=True)
    model = glr.fit(data)
    s = model.summary
    names = list(xs) + ["const"]
    coefs = list(model.coefficients) + [model.intercept]
    se, zv, pv = s.coefficientStandardErrors, s.tValues, s.pValues
    mcf = None
    if s.nullDeviance:
        mcf = 1.0 - s.deviance / s.nullDeviance
    rows = [(n, _f(c), _f(a), _f(b), _f(p), int(s.numInstances), _f(mcf))
            for n, c, a, b, p in zip(names, coefs, se, zv, pv)]
    rows = [rows[-1]] + rows[:-1]
    return model, rows


def terms_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, TERM_SCHEMA)


def predict(model, df: DataFrame, xs, out: str = "pred") -> DataFrame:
    """Model predictions (probabilities for the logit) as a column, computed on the executors."""
    scored = model.transform(_assemble(df, xs))
    return scored.withColumnRenamed("prediction", out).drop("features")


def stock_mean_baseline(is_rows: DataFrame, oos_rows: DataFrame, y: str, min_rows: int = 36) -> DataFrame:
    """Per out-of-sample row: its stock's in-sample mean y with at least min_rows rows, else the overall mean."""
    per = is_rows.groupBy("stock_id").agg(F.count(F.lit(1)).alias("_n"), F.avg(y).alias("_m"))
    overall = is_rows.agg(F.avg(y)).first()[0]
    j = oos_rows.join(per, "stock_id", "left")
    return j.withColumn("baseline", F.when(F.col("_n") >= min_rows, F.col("_m"))
                        .otherwise(F.lit(overall).cast("double"))).drop("_n", "_m")


def r2_against(df: DataFrame, y: str, pred: str, base: str) -> DataFrame:
    """n and 1 - SSE(pred) / SSE(base) (NULL when the baseline error is 0)."""
    sse = F.sum((F.col(y) - F.col(pred)) ** 2)
    ssb = F.sum((F.col(y) - F.col(base)) ** 2)
    return df.agg(F.count(F.lit(1)).alias("n_oos"), (1 - F.try_divide(sse, F.when(ssb != 0, ssb))).alias("r2"))


def logloss(y: str, p):
    q = F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS))
    return -(F.col(y) * F.log(q) + (1 - F.col(y)) * F.log(1 - q))


def mcfadden_against(df: DataFrame, y: str, prob: str, base: str) -> DataFrame:
    """n and 1 - mean log loss(prob) / mean log loss(base), probabilities clipped to [1e-15, 1 - 1e-15]."""
    return df.agg(F.count(F.lit(1)).alias("n_oos"),
                  (1 - F.avg(logloss(y, F.col(prob))) / F.avg(logloss(y, F.col(base)))).alias("r2"))
