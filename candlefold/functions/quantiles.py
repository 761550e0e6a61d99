"""Exact ranks and quantiles without gathering a group in one task.

Spark's exact ``percentile`` aggregate and an unpartitioned ``row_number``
both pull a whole group into one task.  Here rows are range-partitioned and
sorted across the cluster on (group, order); each row's rank inside its group
is its partition's offset (from a small table of per-partition counts, one
row per partition and group) plus its position in the partition.  The sorted
frame is checkpointed to the shared checkpoint folder first, so the ids that
the two passes see are identical even after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def global_rank(df: DataFrame, group_cols, order_cols, rank_col: str = "_rank") -> DataFrame:
    """Add the 0-based position of every row within its group in (order_cols) order."""
    g = list(group_cols)
    ranked = (df.orderBy(*g, *order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint())
    part = ranked.groupBy("_pid", *g).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    w = Window.partitionBy(*g).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    part = part.withColumn("_off", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    # one row per (partition, group): small, so broadcast back onto the rows
    joined = ranked.join(F.broadcast(part.select("_pid", *g, "_off", "_first")), ["_pid", *g], "inner") if g else \
        ranked.join(F.broadcast(part.select("_pid", "_off", "_first")), ["_pid"], "inner")
    return joined.withColumn(rank_col, F.col("_off") + F.col("_mid") - F.col("_first")).drop(
        "_pid", "_mid", "_off", "_first")


def value_positions(df: DataFrame, value: str, group_cols=()) -> DataFrame:
    """Distinct non-null values (``_v``) per group with the 0-based positions that each takes in sorted order.

    ``_first`` and ``_last`` are positions among all rows.  Equal values are counted before they are
    shuffled, so a column of one value makes one row.
    """
    g = list(group_cols)
    values = df.select(*g, F.col(value).alias("_v")).where("_v is not null")
    counted = values.groupBy(*g, "_v").agg(F.count(F.lit(1)).alias("_n"))
    placed = counted.orderBy(*g, "_v").withColumn("_pid", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*g).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_pid", *g).agg(F.sum("_n").alias("_sum")).select(
        "_pid", *g, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_pid", *g).orderBy("_v")
    found = placed.join(F.broadcast(parts), ["_pid", *g]).withColumn("_last", F.col("_before") + F.sum("_n").over(inside) - 1)
    return found.select(*g, "_v", (F.col("_last") - F.col("_n") + 1).alias("_first"), "_last")


def _value_at(position) -> Column:
    return F.max(F.when((F.col("_first") <= position) & (F.col("_last") >= position), F.col("_v")))


def group_quantiles(df: DataFrame, value: str, group_cols, p: float) -> DataFrame:
    """Per group: n and the p-quantile of non-null ``value`` with linear interpolation."""
    g = list(group_cols)
    placed = value_positions(df, value, g)
    h = (F.col("n") - 1) * F.lit(p)
    sizes = placed.groupBy(*g).agg((F.max("_last") + 1).alias("n")).withColumn("_h", h).withColumn("_lo", F.floor("_h"))
    found = placed.join(F.broadcast(sizes), g).groupBy(*g, "n", "_h", "_lo").agg(
        _value_at(F.col("_lo")).alias("_low"), _value_at(F.least(F.col("_lo") + 1, F.col("n") - 1)).alias("_high"))
    return found.select(*g, "n", (F.col("_low") + (F.col("_h") - F.col("_lo")) * (F.col("_high") - F.col("_low"))).alias("q"))


def exact_quantiles(df: DataFrame, col: str, probs) -> tuple[int, list[float | None]]:
    """(n, quantiles) of the non-null values of one column over the whole frame."""
    placed = value_positions(df, col)
    n = (placed.agg(F.max("_last")).first()[0] or 0) + 1 if not placed.isEmpty() else 0
    if n == 0:
        return 0, [None for _ in probs]
    places = [(n - 1) * p for p in probs]
    need = sorted({k for h in places for k in (int(h), min(int(h) + 1, n - 1))})
    at = dict(zip(need, placed.agg(*[_value_at(F.lit(k)).alias(f"v{k}") for k in need]).first()))
    return n, [at[int(h)] + (h - int(h)) * (at[min(int(h) + 1, n - 1)] - at[int(h)]) for h in places]
