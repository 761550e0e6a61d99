"""Statistical column expressions: average ranks, guarded correlations, rank normalisation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window


def average_rank(col: str, partition_cols) -> Column:
    """Average rank (ties share the mean of their positions) among non-null values; NULL for NULL.

    rank() gives the lowest position of a tie group and a RANGE-frame count
    up to the current value gives the highest; their mean is the average rank.
    Both use one window spec, so one sort serves them.
    """
    w = Window.partitionBy(*partition_cols).orderBy(F.col(col).asc_nulls_last())
    lo = F.rank().over(w)
    hi = F.count(F.col(col)).over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return F.when(F.col(col).isNotNull(), (lo + hi) / 2.0)


def _rank_normalized(values: pa.ChunkedArray) -> np.ndarray:
    """Average ranks of the non-null values, scaled to run from -1 to 1; 0 for nulls and where all values are equal."""
    low, high = (pc.rank(values, null_placement="at_end", tiebreaker=t).to_numpy() for t in ("min", "max"))
    known = values.is_valid().to_numpy()
    ranks = (low.astype(float) + high) / 2
    out = np.zeros(len(ranks))
    if known.any():
        first, last = ranks[known].min(), ranks[known].max()
        if last > first:
            out[known] = 2 * (ranks[known] - first) / (last - first) - 1
    return out


def add_rank_normalized(df: DataFrame, cols: list[str], partition_cols: list[str]) -> DataFrame:
    """Replace each column by its per-partition rank normalisation.

    value -> 2 * (r - min r) / (max r - min r) - 1 with r the average rank among
    the partition's non-null values.  NULL values and partitions whose non-null
    values are all equal give 0.  Only order matters, so any increasing
    transform of a column leaves the output unchanged.

    All columns of a partition are ranked together after one shuffle, so a partition must
    fit into a task: it is meant for the stocks of one date.
    """
    def rank_all(rows: pa.Table) -> pa.Table:
        for c in cols:
            rows = rows.set_column(rows.column_names.index(c), c, pa.array(_rank_normalized(rows.column(c))))
        return rows

    schema = T.StructType([T.StructField(f.name, T.DoubleType()) if f.name in cols else f for f in df.schema])
    return df.groupBy(*partition_cols).applyInArrow(rank_all, schema)


def guarded_corr(x: str | Column, y: str | Column) -> Column:
    """Sample Pearson correlation; NULL with fewer than two rows or a constant side."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    sx, sy = F.stddev_samp(xc), F.stddev_samp(yc)
    den = F.when((sx > 0) & (sy > 0), sx * sy)
    return F.try_divide(F.covar_samp(xc, yc), den)
