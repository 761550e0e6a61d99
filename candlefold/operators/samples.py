"""Training-sample preparation: targets, filters, universes and splits.

Samples are panel rows on a period-end calendar, keyed by (stock_id, date).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from candlefold.config import FIRST_TEST_YEAR, HORIZON_FREQ, IN_SAMPLE_YEARS
from candlefold.functions.quantiles import group_quantiles

LABEL_RETURNS = ("ret", "ret_5d", "ret_20d", "ret_60d", "ret_65d", "ret_180d", "ret_250d", "ret_260d")


def sample_labels(samples: DataFrame) -> DataFrame:
    """Direction label (1 up, 0 down, 2 missing) and return over variance and over volatility per horizon."""
    return samples.select("stock_id", "date", *label_columns())


def label_inputs(anchors: Column) -> list[Column]:
    """The columns that label_columns needs beside ret, null on rows that are no anchors: these have no labels to carry."""
    return [F.when(anchors, F.col(c)).alias(c) for c in ("ewma_vol", "market_cap", *LABEL_RETURNS) if c != "ret"]


def label_columns() -> list:
    """ewma_vol, market_cap and the label columns of sample_labels, as expressions over panel rows."""
    v = F.col("ewma_vol")
    ok = v.isNotNull() & (v != 0)
    cols = []
    for r in LABEL_RETURNS:
        x = F.col(r)
        cols += [
            F.when(x > 0, 1).when(x <= 0, 0).otherwise(2).cast("tinyint").alias(f"{r}_label"),
            F.when(x.isNotNull(), F.when(ok, x / v).otherwise(0.0)).alias(f"{r}_over_var"),
            F.when(x.isNotNull(), F.when(ok, x / F.sqrt(v)).otherwise(0.0)).alias(f"{r}_over_vol"),
        ]
    return [F.col("ewma_vol"), F.col("market_cap"), *cols]


def training_target(samples: DataFrame, pw: int = 5, *kept: str) -> DataFrame:
    """Class, raw and volatility-scaled target from the sample's period return for horizon pw; the columns ``kept`` stay."""
    r = F.col(f"ret_{HORIZON_FREQ[pw]}")
    v = F.col("ewma_vol")
    return samples.where(r.isNotNull()).select(
        "stock_id", "date",
        F.when(r > 0, 1).otherwise(0).cast("tinyint").alias("target_class"),
        r.alias("target_raw"),
        F.when(v.isNotNull() & (v != 0), r / F.sqrt(v)).alias("target_voladj"),
        "ewma_vol", "market_cap", *kept,
    )


def valid_samples(targets: DataFrame, allow=None) -> DataFrame:
    """Known target and non-zero variance (NULL variance kept); optional exact-text stock allow-list."""
    out = targets.where(F.col("target_raw").isNotNull() & ~F.col("ewma_vol").eqNullSafe(0))
    if allow is not None:
        out = out.where(F.col("stock_id").isin(list(allow)))
    return out


def top_cap_universe(samples: DataFrame, n: int = 100, period_ends: DataFrame | None = None) -> DataFrame:
    """Per year the n largest stocks on a well-covered June period end.

    June period ends d1 < ... < dk are tried in the order d1, dk, dk-1, ..., d2;
    the first with more than half of the year's sampled stocks is used, else
    the best-covered one (earliest on ties).  ``period_ends`` (a date column)
    is the calendar to take the June dates from, so a period end without any
    sample keeps its place in that order; without it the sampled dates are
    used.  All steps before the final rank work on small (year, date) count
    tables.
    """
    s = samples.withColumn("year", F.year("date"))
    per_year = s.groupBy("year").agg(F.count_distinct("stock_id").alias("S"))
    june = (s.where(F.month("date") == 6).groupBy("year", "date").agg(F.count_distinct("stock_id").alias("c")))
    if period_ends is not None:
        ends = (period_ends.select("date").distinct().where(F.month("date") == 6)
                .withColumn("year", F.year("date")).join(per_year.select("year"), "year", "left_semi"))
        june = ends.join(june, ["year", "date"], "left").fillna(0, subset=["c"])
    wy = Window.partitionBy("year")
    i = F.row_number().over(wy.orderBy("date"))
    k = F.count(F.lit(1)).over(wy)
    june = june.withColumn("_i", i).withColumn("_k", k)
    june = june.withColumn("_ord", F.when(F.col("_i") == 1, 0).otherwise(F.col("_k") - F.col("_i") + 1))
    june = june.join(per_year, "year")
    qual = F.col("c") > F.col("S") / 2.0
    prio = F.struct((~qual).alias("nq"), F.when(qual, F.col("_ord")).otherwise(0).alias("o"),
                    F.when(qual, 0).otherwise(-F.col("c")).alias("mc"), F.col("date").alias("d"))
    chosen = june.groupBy("year").agg(F.min_by("date", prio).alias("date_used"))
    on_date = s.join(F.broadcast(chosen.withColumnRenamed("date_used", "date")), ["year", "date"])
    on_date = on_date.select("year", "stock_id", F.col("date").alias("date_used"), "market_cap")
    w = Window.partitionBy("year").orderBy(F.abs("market_cap").desc_nulls_last(), F.col("stock_id"))
    ranked = on_date.withColumn("cap_rank", F.row_number().over(w))
    return ranked.where(F.col("cap_rank") <= n).select(
        F.col("year").cast("int").alias("year"), "stock_id", "date_used", "market_cap", "cap_rank")


def tstat_score(df: DataFrame) -> DataFrame:
    v = F.col("ewma_vol")
    return df.withColumn("score", F.when(v.isNotNull() & (v != 0), F.abs(F.col("target_raw")) / F.sqrt(v)))


def tstat_filter(samples: DataFrame, p: float = 50.0) -> DataFrame:
    """Per year keep scores strictly above the exact p-th percentile (linear interpolation)."""
    s = tstat_score(samples).withColumn("year", F.year("date"))
    q = group_quantiles(s, "score", ["year"], p / 100.0).select("year", F.col("q").alias("threshold"))
    return (s.join(F.broadcast(q), "year").where(F.col("score") > F.col("threshold"))
            .select("stock_id", "date", "score", "threshold"))


def approx_tstat_filter(samples: DataFrame, p: float = 50.0, accuracy: int = 10000) -> DataFrame:
    """The yearly percentile filter with a streaming-sketch percentile (rank error below n / accuracy)."""
    s = tstat_score(samples).withColumn("year", F.year("date"))
    q = s.where(F.col("score").isNotNull()).groupBy("year").agg(
        F.percentile_approx("score", p / 100.0, accuracy).alias("threshold"))
    return (s.join(F.broadcast(q), "year").where(F.col("score") > F.col("threshold"))
            .select("stock_id", "date", "score"))


PURGE_CUTOFF = {5: (12, 24), 20: (12, 1), 60: (10, 1)}


def purge_tail(samples: DataFrame, pw: int = 5, in_sample=IN_SAMPLE_YEARS) -> DataFrame:
    """Drop last in-sample-year samples whose labels would run into the test period."""
    lo, hi = in_sample
    m, d = PURGE_CUTOFF.get(pw, (10, 1))
    y = F.year("date")
    keep = y.between(lo, hi - 1) | ((y == hi) & (F.col("date") < F.make_date(F.lit(hi), F.lit(m), F.lit(d))))
    return samples.where(keep)


def subsample_frequency(samples: DataFrame, keep: str = "quarterly") -> DataFrame:
    """Thin monthly samples to quarter ends (months 3, 6, 9, 12) or to December only."""
    months = {"quarterly": [3, 6, 9, 12], "annual": [12]}
    if keep not in months:
        raise ValueError(f"unknown subsample {keep!r}")
    return samples.where(F.month("date").isin(months[keep]))


def _draw(member: Column, seed: int) -> Column:
    """The key by which a member's training samples are drawn; no two samples share it."""
    return F.struct(F.xxhash64(F.lit(seed), member, F.col("stock_id"), F.col("date")).alias("h"), "stock_id", "date")


def split_columns(samples: DataFrame, members: int, seed: int = 42, train_share: float = 0.7,
                  first_test_year: int = FIRST_TEST_YEAR) -> list[Column]:
    """The split of each member of ``sample_split`` over ``samples``, as expressions over rows with stock_id and date.

    Only the last training sample of each member is looked up: first the range of hashes that it is in, then
    its place within that range, which holds one in 65,536 samples.
    """
    ins = samples.where(F.year("date") < first_test_year).select(
        F.explode(F.sequence(F.lit(0), F.lit(members - 1))).alias("member"), "stock_id", "date")
    drawn = ins.select("member", _draw(F.col("member"), seed).alias("_key")).withColumn("_range", F.shiftright("_key.h", 48))
    ranges = drawn.groupBy("member", "_range").agg(F.count(F.lit(1)).alias("_n"))
    ordered = Window.partitionBy("member").orderBy("_range")
    ranges = ranges.withColumn("_upto", F.sum("_n").over(ordered)).withColumn("_all", F.sum("_n").over(Window.partitionBy("member")))
    # Whole numbers up to the division: 0.7 * 90 is below 63 in floating point.
    n_train = F.floor(F.col("_all") * round(train_share * 1000) / 1000)
    holding = ranges.withColumn("_place", n_train - F.col("_upto") + F.col("_n")).where("_place between 1 and _n")
    placed = drawn.join(F.broadcast(holding.select("member", "_range", "_place")), ["member", "_range"]).withColumn(
        "_at", F.row_number().over(Window.partitionBy("member").orderBy("_key")))
    last = {r.member: r._key for r in placed.where("_at = _place").collect()}

    def split(member: int) -> Column:
        trained = F.lit(False)
        if member in last:
            h, stock, date = last[member]
            trained = _draw(F.lit(member), seed) <= F.struct(F.lit(h).cast("long").alias("h"), F.lit(stock).cast("string").alias("stock_id"), F.lit(date).cast("date").alias("date"))
        return F.when(F.year("date") >= first_test_year, "test").when(trained, "train").otherwise("validate")

    return [split(member) for member in range(members)]


def sample_split(samples: DataFrame, members: int = 5, seed: int = 42, train_share: float = 0.7,
                 first_test_year: int = FIRST_TEST_YEAR) -> DataFrame:
    """Test by year; per member exactly floor(0.7 n) of the n in-sample samples are 'train'.

    Which samples train is decided by a seeded 64-bit hash of (seed, member,
    stock_id, date): the floor(0.7 n) smallest hashes.  The hash ignores row
    order and partitioning.
    """
    splits = split_columns(samples, members, seed, train_share, first_test_year)
    return samples.where("date is not null").select("stock_id", "date", F.posexplode(F.array(*splits)).alias("member", "split"))


def class_balance(split: DataFrame, targets: DataFrame) -> DataFrame:
    """Sample count and up share per member and split (every split listed, NULL share when empty)."""
    j = split.join(targets.select("stock_id", "date", "target_class"), ["stock_id", "date"], "inner")
    agg = j.groupBy("member", "split").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("target_class").cast("double")).alias("up_share"))
    grid = (split.select("member").distinct()
            .withColumn("split", F.explode(F.array(F.lit("train"), F.lit("validate"), F.lit("test")))))
    return grid.join(agg, ["member", "split"], "left").select(
        "member", "split", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "up_share")
