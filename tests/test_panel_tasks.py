"""The size of the tasks that derive the panel."""

from candlefold.plans import stages
from candlefold.plans.research_tables import stock_characteristics


def test_tasks_grow_in_number_and_not_in_size(spark, tmp_path, monkeypatch):
    rows = spark.range(5000).selectExpr("cast(id % 50 as string) as stock_id", "id")
    rows.coalesce(1).write.parquet(f"{tmp_path}/us_daily.parquet")
    monkeypatch.setattr(stages, "_WINDOW_TASK_BYTES", 500)
    parts = stages._by_stock(spark, str(tmp_path), "us_daily", rows).selectExpr("stock_id", "spark_partition_id() as part")
    assert parts.select("part").distinct().count() > 2 * spark.sparkContext.defaultParallelism
    assert parts.distinct().count() == 50


def test_rows_count_where_stored_bytes_say_little(spark, tmp_path, monkeypatch):
    spark.range(5000).selectExpr("'1' as permno").coalesce(1).write.parquet(f"{tmp_path}/us_daily.parquet")
    monkeypatch.setattr(stages, "_TASK_ROWS", 100)
    assert stages.stock_tasks(spark, str(tmp_path), "us") == 50


def test_signals_meet_their_returns_in_tasks_that_follow_the_tables(spark, small_dir, monkeypatch):
    monkeypatch.setattr(stages, "stock_tasks", lambda *_: 40)
    joined = stages.us_signal_returns(spark, small_dir)
    assert joined.selectExpr("spark_partition_id() as part").distinct().count() > 20


def test_characteristics_join_signals_in_the_same_tasks(spark, small_dir, monkeypatch):
    monkeypatch.setattr(stages, "stock_tasks", lambda *_: 40)
    assert stock_characteristics(spark, small_dir).selectExpr("spark_partition_id() as part").distinct().count() > 20
