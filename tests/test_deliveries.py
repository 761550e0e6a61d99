"""Deliveries of quotes, CSV downloads and trades on small made-up inputs."""

import datetime as dt
import os

import pytest

from candlefold.operators import portfolio as pf
from candlefold.plans.panel_jobs import merge_cn_downloads
from candlefold.plans.panel_updates import deliver_quotes
from candlefold.plans.stages import derive_panel
from candlefold.sources.year_store import YearStore

QUOTES = ("stock_id string, date date, open double, high double, low double, close double, vol double, "
          "shares double, ret double, exchcd double, market_cap double")


def test_deliveries_replace_only_years_that_change(spark, tmp_path):
    def quote(stock, day, ret=0.01):
        return (stock, day, 1.0, 1.2, 0.9, 1.1, 5.0, 7.0, ret, 1.0, None)

    days = [dt.date(2018, 1, 1) + dt.timedelta(days=i) for i in range(0, 1440, 2)]
    rows = [quote(s, d) for s in "AB" for d in days]
    early, late = ([r for r in rows if (r[1] < days[-20]) == first] for first in (True, False))
    calendar = spark.createDataFrame([("week", d) for d in days[::3]], "freq string, date date")
    table = lambda some: spark.createDataFrame(some, QUOTES)
    store = YearStore(spark, str(tmp_path / "panel"))
    assert deliver_quotes(store, table(early), calendar) == [2018, 2019, 2020, 2021]
    before = store.folders()
    assert deliver_quotes(store, table(late), calendar) == [2020, 2021]
    after = store.folders()
    assert [y for y in before if before[y] == after[y]] == [2018, 2019]
    full = derive_panel(table(rows), calendar)
    assert full.exceptAll(store.read().select(*full.columns)).count() == 0 and store.read().count() == len(rows)
    assert deliver_quotes(store, table(late), calendar) == [] and store.folders() == after
    # A run that stopped before its version was complete leaves the table as it was.
    os.makedirs(tmp_path / "panel" / "versions" / "9")
    assert store.folders() == after
    assert deliver_quotes(store, table([quote("A", days[-1], 0.5)]), calendar) != []


def test_histories_are_derived_in_as_many_tasks_as_asked_for(spark, tmp_path):
    rows = [(str(stock), dt.date(2020, 1, day), 1.0, 1.2, 0.9, 1.1, 5.0, 7.0, 0.01, 1.0, None) for stock in range(60) for day in (2, 3)]
    calendar = spark.createDataFrame([("week", dt.date(2020, 1, 3))], "freq string, date date")
    store = YearStore(spark, str(tmp_path / "panel"))
    deliver_quotes(store, spark.createDataFrame(rows, QUOTES), calendar, tasks=40)
    assert len(store.read().inputFiles()) > 20  # each task writes a file



def test_downloads_with_differing_headers(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "a.csv").write_text(
        'stkcd,trddt,clsprc,dretwd,src_file,src_line\n000001,2020-01-02,0.1," say ""hi"",\nthere ",a,2\n000001,n/a,1,x,a,3\n')
    (folder / "b.csv").write_text("src_line,src_file,DRETWD,clsprc,dnvaltrd,trddt,stkcd\n2,b,0.5,9,7,2020-01-02,000001\n3,b,,,1e-320,2020-01-03,000002\n")
    (folder / "empty.csv").write_text("")
    merged = merge_cn_downloads(spark, str(folder), str(tmp_path / "out"))
    found = {(r.stkcd, str(r.trddt)): (r.clsprc, r.dretwd, r.dnvaltrd, r.src_file) for r in merged.collect()}
    assert found == {("000001", "2020-01-02"): (0.1, ' say "hi",\nthere ', None, "a"), ("000002", "2020-01-03"): (None, None, 1e-320, "b")}
    unreadable = spark.read.parquet(str(tmp_path / "out" / "unreadable")).collect()
    assert [r.file.rsplit("/", 1)[-1] for r in unreadable] == ["empty.csv"]


def test_trades_follow_drifted_weights(spark):
    first, second = dt.date(2020, 1, 3), dt.date(2020, 1, 10)
    rows = [(first, "A", 9, 0.1), (first, "B", 0, -0.1), (second, "A", 9, 0.0), (second, "C", 0, 0.0)]
    bucketed = spark.createDataFrame([(*r, 1.0, False) for r in rows], "date date, stock_id string, bucket int, period_ret double, cap double, skipped boolean")
    found = {(r.date, r.stock_id): (r.prev_weight, r.weight) for r in pf.trades(bucketed).where("weighting = 'ew'").collect()}
    assert found[first, "A"] == (0.0, 1.0) and found[first, "B"] == (0.0, -1.0)
    assert found[second, "A"] == (pytest.approx(1.1 / 1.2), 1.0)
    assert found[second, "B"] == (pytest.approx(-0.9 / 1.2), 0.0) and found[second, "C"] == (0.0, -1.0)
    turnover = {r.weighting: r.turnover for r in pf.turnover(bucketed).collect()}
    assert turnover["ew"] == pytest.approx(4 * 0.916667, rel=1e-6)
