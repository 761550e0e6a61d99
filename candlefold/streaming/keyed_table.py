"""A keyed table fed by a stream of file batches, with an order-independent winner per key.

Each micro-batch is cleaned and written as its own folder ``log/batch=<id>``
with overwrite, so a batch replayed after a restart replaces its own earlier
attempt instead of adding to it (the file source's checkpoint already makes
sure no file is skipped or read twice).  Reading the table picks, per key,
the winning row under a total order (merge on read).  Because the winner
depends only on the rows, not on when they arrived, the result is the same for
any arrival order, batch size or restart point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlefold.session import list_dirs, path_exists


class KeyedFileTable:
    """Keyed table under ``path`` with winner order ``order`` (smallest wins)."""

    def __init__(self, spark: SparkSession, path: str, key: list[str], order: list[Column | str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.order = order

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/log/batch={batch_id}")

    def set_aside(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/rejected/batch={batch_id}")

    def _parts(self) -> list[str]:
        done = []
        for d in list_dirs(self.spark, f"{self.path}/log"):
            if path_exists(self.spark, f"{self.path}/log/{d}/_SUCCESS"):
                done.append(f"{self.path}/log/{d}")
        return done

    def read(self) -> DataFrame:
        """Current winners, one row per key (a grouped min_by, combined map-side)."""
        parts = self._parts()
        if not parts:
            raise FileNotFoundError(f"no committed batches under {self.path}")
        rows = self.spark.read.option("mergeSchema", "false").parquet(*parts)
        rows = rows.drop("batch") if "batch" in rows.columns else rows
        value_cols = [c for c in rows.columns if c not in self.key]
        order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in self.order])
        best = rows.groupBy(*self.key).agg(F.min_by(F.struct(*value_cols), order).alias("_v"))
        return best.select(*self.key, *[F.col(f"_v.{c}").alias(c) for c in value_cols]).select(*rows.columns)

    def rejected(self) -> DataFrame | None:
        if not list_dirs(self.spark, f"{self.path}/rejected"):
            return None
        return self.spark.read.parquet(f"{self.path}/rejected")
