"""Streams over tables that are stored as a folder of files."""

from datetime import date

from candlefold.plans.stream_jobs import cn_shard_stream_merge, us_quote_stream_ingest
from candlefold.sources.tables import SCHEMAS


def _store(spark, path, name, rows):
    """Each row as a file of its own in the table's folder; columns that a row lacks are null."""
    schema = SCHEMAS[name]
    values = [tuple(row.get(c) for c in schema.names) for row in rows]
    spark.createDataFrame(values, schema).repartition(len(rows)).write.parquet(f"{path}/{name}.parquet")


def test_cn_stream_reads_every_file_of_a_folder(spark, tmp_path):
    rows = [{"trddt": date(2024, 1, 2), "stkcd": stock, "clsprc": price, "src_file": file, "src_line": 1}
            for stock, price, file in (("000001", 2.0, "b"), ("000001", 1.0, "a"), ("000002", 3.0, "b"))]
    _store(spark, tmp_path, "cn_daily", rows)
    found = cn_shard_stream_merge(spark, str(tmp_path))
    assert {(r.stkcd, r.clsprc) for r in found.collect()} == {("000001", 1.0), ("000002", 3.0)}


def test_us_stream_reads_every_file_of_a_folder(spark, tmp_path):
    rows = [{"date": date(2024, 1, day), "permno": "10001", "prc": -5.0, "ret": "0.1"} for day in (2, 3, 3)]
    _store(spark, tmp_path, "us_daily", rows)
    found = us_quote_stream_ingest(spark, str(tmp_path)).collect()
    assert {(r.date.day, r.close, r.ret) for r in found} == {(2, 5.0, 0.1), (3, 5.0, 0.1)} and len(found) == 2
