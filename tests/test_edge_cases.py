"""Checks that must fail on bad input, undefined statistics, NULL keys and tables kept as folders."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tablekit.functions import seconds_between
from tablekit.operators.aggregate import collect_values, fixed_grain_distinct, period_crosstab
from tablekit.operators.joins import period_lookup
from tablekit.operators.ordered import nth_in_group
from tablekit.operators.sets import tail_rows
from tablekit.plans.messages import message_stream_archive
from tablekit.plans.migration import run_migration
from tablekit.plans.players import value_fit
from tablekit.streaming import sync_archive


@pytest.fixture()
def feed(spark):
    rows = [(i, dt.datetime(2024, 10, 1 + i % 20), "btc news" if i % 3 else "other") for i in range(30)]
    return spark.createDataFrame(rows, "id long, date timestamp, message string")


def test_stream_reads_a_table_kept_as_a_folder(spark, feed, scratch_dir):
    feed.repartition(3).write.parquet(f"{scratch_dir}/feed_messages.parquet")
    feed.write.parquet(f"{scratch_dir}/other.parquet")
    archive, checkpoint = f"{scratch_dir}/archive", f"{scratch_dir}/checkpoint"
    want = sorted(r.id for r in feed.where("message = 'btc news'").collect())
    for _ in range(2):  # the second run finds nothing new
        found = message_stream_archive(spark, scratch_dir, archive_path=archive, checkpoint=checkpoint)
        assert sorted(r.id for r in found.collect()) == want


def test_archive_with_other_columns_is_refused(spark, feed, scratch_dir):
    path = f"{scratch_dir}/archive"
    spark.createDataFrame([(1, "x")], "ident long, note string").write.parquet(path)
    before = sorted(os.listdir(path))
    with pytest.raises(Exception, match="(?i)column"):
        sync_archive(feed, path)
    assert sorted(os.listdir(path)) == before


@pytest.mark.parametrize("duration", ["1:02:03", " 01:02:03 ", "01:60:00"])
def test_migration_refuses_other_durations(spark, scratch_dir, duration):
    schema = "id long, Channel string, Language string, CustomFields string, Duration string, PointsGained long"
    records = spark.createDataFrame([(1, "mail", "en", "a=b", duration, 3)], schema)
    rules = spark.createDataFrame([], "field string, old_value string, new_value string")
    with pytest.raises(Exception, match="Duration"):
        run_migration(records, rules, f"{scratch_dir}/out")
    assert not os.path.exists(f"{scratch_dir}/out")


@pytest.mark.parametrize("rows", [[(80, 5), (80, 9)], [(80, 5)]])
def test_fit_without_spread_is_null(spark, rows):
    for row in value_fit(spark.createDataFrame(rows, "overall int, value_eur long")).collect():
        assert (row.slope, row.intercept, row.r2, row.correlation, row.n) == (None, None, None, None, len(rows))


def test_fit_of_equal_values_is_flat(spark):
    row = value_fit(spark.createDataFrame([(70, 5), (80, 5)], "overall int, value_eur long")).where("target = 'value'").first()
    assert (row.slope, row.intercept, row.correlation) == (0.0, 5.0, None)


def test_seconds_do_not_depend_on_the_time_zone(spark):
    times = spark.sql("SELECT timestamp_ntz'2024-03-10 01:30:00' AS a, timestamp_ntz'2024-03-10 03:30:00.5' AS b")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", other)
            row = times.select(seconds_between("a", "b").alias("w"), seconds_between("a", "b", whole=False).alias("f")).first()
            assert (row.w, row.f) == (7200, 7200.5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_null_keys_and_repeats_are_kept(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 3), ("a", 3)], "k string, v int")
    assert sorted(map(str, nth_in_group(df, ["k"], ["v"], ["v"], -1).collect())) == ["Row(k='a', v=3)", "Row(k=None, v=2)"]
    assert {(r.k, r.n) for r in fixed_grain_distinct(df, ["k"], "v", "n").collect()} == {(None, 2), ("a", 1)}
    assert {r.k: r.v for r in collect_values(df, "k", "v").collect()} == {None: [1, 2], "a": [3, 3]}
    assert [r.v for r in tail_rows(df, ["v"], 2).collect()] == [3, 3]


def test_rates_of_the_month_and_quarters(spark):
    use = spark.createDataFrame([("EUR", dt.date(2023, 10, 5), 2.0), ("EUR", dt.date(2023, 7, 1), 3.0)], "cur string, day date, v double")
    rates = spark.createDataFrame([("EUR", dt.date(2023, 10, 1), 1.1)], "code string, month date, rate double")
    assert {r.day.month: r.rate for r in period_lookup(use, rates, "day", "cur", "code", "month").collect()} == {10: 1.1, 7: None}
    wide = period_crosstab(use, ["cur"], "day", "v", ["2023-Q3", "2023-Q4"], unit="quarter").first()
    assert (wide["2023_Q3"], wide["2023_Q4"]) == (3.0, 2.0)
