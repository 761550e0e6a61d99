"""A stored table whose years are replaced one by one.

Every version is a small list of one folder per year.  A new version writes folders for the years
that it changes and takes over the others as they are.  Readers use the latest version whose
list is complete, so that a stopped run leaves the table as it was, and a rerun starts afresh.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from candlefold.session import list_dirs, path_exists


class YearStore:
    """Table with an integer column ``year`` under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _versions(self) -> list[int]:
        names = [name for name in list_dirs(self.spark, f"{self.path}/versions") if name.isdigit()]
        return sorted(int(name) for name in names if path_exists(self.spark, f"{self.path}/versions/{name}/_SUCCESS"))

    def folders(self) -> dict[int, str]:
        """Folder of each year in the latest version; empty before the first."""
        versions = self._versions()
        if not versions:
            return {}
        return {row.year: row.folder for row in self.spark.read.parquet(f"{self.path}/versions/{versions[-1]}").collect()}

    def read(self) -> DataFrame:
        folders = list(self.folders().values())
        if not folders:
            raise FileNotFoundError(f"no complete version under {self.path}")
        return self.spark.read.option("basePath", f"{self.path}/data").parquet(*folders).drop("run")

    def replace(self, rows: DataFrame, years: list[int]) -> None:
        """Write ``rows``, which hold all rows of ``years``, in place of what these years had."""
        run = f"{self.path}/data/run={uuid.uuid4().hex}"
        rows.write.partitionBy("year").parquet(run)
        written = {int(name[5:]): f"{run}/{name}" for name in list_dirs(self.spark, run) if name.startswith("year=")}
        folders = {year: folder for year, folder in self.folders().items() if year not in years} | written
        version = max(self._versions(), default=0) + 1
        table = self.spark.createDataFrame(sorted(folders.items()), "year int, folder string")
        table.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/versions/{version}")
