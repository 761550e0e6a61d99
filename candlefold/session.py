"""Session-level helpers: the shared work folder and stage materialisation.

Long chains (raw quotes -> panel -> period tables -> portfolios) are cut by
writing intermediate stages as Parquet under the folder that the cluster
names in ``spark.checkpoint.dir``.  A stage is keyed by a fingerprint of its
inputs, so a rerun on unchanged inputs reads the stored stage instead of
recomputing it, and a lost executor only costs the tasks of the current stage.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Raise this when the content of a stored stage changes, so that older ones are no longer read.
STAGE_VERSION = 2
_STAGE_MEMO: dict[str, str] = {}


def work_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session, or None when unset."""
    sc = spark.sparkContext
    root = None
    try:
        root = sc.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    return root or None


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _hadoop_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of path, length and modification time of every input file."""
    h = hashlib.sha1()
    for p in sorted(paths):
        fs, jpath = _hadoop_path(spark, p)
        h.update(p.encode())
        if fs.exists(jpath):
            summary = fs.getContentSummary(jpath)
            status = fs.getFileStatus(jpath)
            h.update(str(summary.getLength()).encode())
            h.update(str(status.getModificationTime()).encode())
    return h.hexdigest()[:16]


def total_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files of a folder."""
    fs, jpath = _hadoop_path(spark, path)
    return fs.getContentSummary(jpath).getLength()


def materialize(
    spark: SparkSession,
    name: str,
    fingerprint: str,
    build,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``build()`` once under the work folder and read it back.

    Without a work folder the lazy plan is returned unchanged.  Each attempt writes to a
    folder of its own and is only used once its ``_SUCCESS`` marker exists, so a stopped
    write is never read and nothing is overwritten.
    """
    root = work_root(spark)
    if root is None:
        return build()
    stage = f"{root.rstrip('/')}/candlefold_stages/v{STAGE_VERSION}/{name}-{fingerprint}"
    if stage not in _STAGE_MEMO:
        attempts = [f"{stage}/{attempt}" for attempt in sorted(list_dirs(spark, stage))]
        done = [path for path in attempts if path_exists(spark, path + "/_SUCCESS")]
        if not done:
            done = [f"{stage}/{uuid.uuid4().hex[:12]}"]
            writer = build().write
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(done[0])
        _STAGE_MEMO[stage] = done[0]
    return spark.read.parquet(_STAGE_MEMO[stage])


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work folder for one run's output."""
    root = work_root(spark)
    if root is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder for job outputs"
        )
    return f"{root.rstrip('/')}/candlefold_runs/{label}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")
