import datetime as dt

from candlefold.operators import calendars

D = dt.date


def _dates(spark, ds):
    return spark.createDataFrame([(d,) for d in ds], "date date")


def test_week_ends_from_dates_take_the_latest_date_of_each_week(spark):
    # Friday 2021-01-08 missing: that week ends on Thursday; the last, partial week counts
    ds = [D(2021, 1, 4), D(2021, 1, 5), D(2021, 1, 7), D(2021, 1, 11), D(2021, 1, 15), D(2021, 1, 18)]
    got = calendars.period_ends_from_dates(_dates(spark, ds)).where("freq = 'week'").orderBy("date").collect()
    assert [r["date"] for r in got] == [D(2021, 1, 7), D(2021, 1, 15), D(2021, 1, 18)]


def test_calendar_difference_both_ways_keeps_ten_earliest_per_side(spark):
    fridays = [D(2021, 1, 1) + dt.timedelta(days=7 * i) for i in range(30)]
    a = _dates(spark, fridays)
    b = _dates(spark, fridays[:5] + [d - dt.timedelta(days=1) for d in fridays[5:17]])
    got = calendars.calendar_difference(a, b, 10).collect()
    only_a = sorted(r["date"] for r in got if r["side"] == "only_benchmark")
    only_b = sorted(r["date"] for r in got if r["side"] == "only_panel")
    assert only_a == fridays[5:15]
    assert only_b == [d - dt.timedelta(days=1) for d in fridays[5:15]]


def test_every_nth_date_counts_distinct_dates_from_the_anchor(spark):
    ds = [D(2021, 1, 1) + dt.timedelta(days=i) for i in range(23)] * 2
    got = [r["date"] for r in calendars.every_nth_date(_dates(spark, ds), "2021-01-03", 5).orderBy("date").collect()]
    assert got == [D(2021, 1, 3), D(2021, 1, 8), D(2021, 1, 13), D(2021, 1, 18), D(2021, 1, 23)]
    after = calendars.every_nth_date(_dates(spark, ds[2:23]), "2021-01-01", 5, first_on_or_after=True)
    assert [r["date"] for r in after.orderBy("date").collect()][0] == D(2021, 1, 3)
