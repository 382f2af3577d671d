"""Small inputs built by the tests, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablekit.functions import age_by_anniversary, age_years, parse_decimal_text, seconds_between
from tablekit.operators.ordered import exact_quantiles, forward_fill, with_next, with_previous, with_row_no
from tablekit.operators.reshape import outline_paths, remap_substrings, remap_values, split_explode
from tablekit.plans import billing, chat, interventions, migration, shop, tickets, transactions
from tablekit.streaming import new_messages, stream_archive, sync_archive

TICKET_ROWS = [
    (1, "new", None, 10.0, "2024-04-15 06:00:00"), (1, "open", "new", 20.0, "2024-04-15 08:00:00"),
    (1, "pending", "open", 20.0, "2024-04-15 09:00:00"), (1, "solved", "pending", 20.0, "2024-04-15 12:00:00"),
    (2, "new", None, 11.0, "2024-04-15 10:00:00"), (2, "open", "new", 11.0, "2024-04-15T10:10:00"),
    (2, "solved", "open", 20.0, "2024-04-15 10:30:00"), (3, "open", "new", 20.0, "2024-04-15 01:00:00")]
TICKET_SCHEMA = ("TICKET_ID bigint, VALUE_STATUS string, VALUE_PREVIOUS_VALUE string, Updater_id double, "
                 "CREATED_AT string")


@pytest.fixture()
def ticket_log(spark):
    return tickets.type_log(spark.createDataFrame(TICKET_ROWS, TICKET_SCHEMA))


def test_lifecycle_adds_two_rows_and_is_idempotent(ticket_log):
    completed = tickets.complete_lifecycle(ticket_log)
    assert completed.count() == len(TICKET_ROWS) + 2
    assert tickets.complete_lifecycle(completed).count() == completed.count()


def test_ticket_times_and_daily_sla(ticket_log):
    completed = tickets.complete_lifecycle(ticket_log)
    times = {r.ticket_id: (r.total_minutes, r.waiting_minutes, r.first_reply_minutes)
             for r in tickets.ticket_times(completed).collect()}
    assert times == {1: (360, 180, 120), 2: (30, 30, None), 3: (24480, 720, 720)}
    sla = {r.solved_date: (r.avg_total_minutes, r.avg_waiting_minutes, r.avg_first_reply_minutes)
           for r in tickets.daily_sla(tickets.ticket_times_micros(completed)).collect()}
    assert sla == {dt.date(2024, 4, 15): (360, 180, 120), dt.date(2024, 5, 1): (24480, 720, 720)}


def test_backlog_hand_case(spark, ticket_log):
    completed = tickets.complete_lifecycle(ticket_log)
    offsets = [tickets._hhmm_micros(t) for t in ("00:00", "07:00")]
    rows = tickets.backlog(completed, tickets.daily_grid(spark, "2024-04-15", "2024-04-30", ["00:00", "07:00"]),
                           lambda ts: tickets._first_daily_point(ts, offsets)).orderBy("snapshot_at").collect()
    counts = [(r.open_tickets, r.new_tickets, r.total_tickets) for r in rows]
    assert len(counts) == 32
    assert counts[0] == (0, 1, 1) and counts[1] == (1, 1, 2)
    assert all(c == (1, 0, 1) for c in counts[2:])


def test_unparseable_created_at_fails_before_writing(spark):
    # A deliberately malformed time, made up for the test.
    raw = spark.createDataFrame([(1, "new", None, 1.0, "15/04/2024")], TICKET_SCHEMA)
    with pytest.raises(Exception):
        tickets.require_parseable(raw)


def _messages(spark, rows):
    return spark.createDataFrame(rows, "index bigint, order_id bigint, customer_id bigint, courier_id bigint, "
                                       "from_id bigint, order_stage string, message_sent_time timestamp_ntz")


def test_reply_delay_variants(spark):
    # Chat messages made up for the test: ids, stages and times are invented.
    t = lambda s: dt.datetime(2024, 2, 1, 10, 0, 0) + dt.timedelta(seconds=s)
    msgs = _messages(spark, [(0, 1, 7, 9, 7, "A", t(0)), (1, 1, 7, 9, 7, "A", t(20)), (2, 1, 7, 9, 9, "B", t(60)),
                             (3, 2, 7, 9, 9, "A", t(0))])
    orders = spark.createDataFrame([(1, "ABC")], "order_id bigint, city_code string")
    default = {r.order_id: r.first_response_seconds for r in chat.conversations(msgs, orders).collect()}
    adjacent = {r.order_id: r.first_response_seconds
                for r in chat.conversations(msgs, orders, adjacent=True).collect()}
    assert default == {1: 60, 2: None}
    assert adjacent == {1: 20.0, 2: None}
    assert [r.response_seconds for r in chat.response_times(msgs).collect()] == [60]


def test_chained_and_literal_rules(spark):
    df = spark.createDataFrame([("a",), ("b",), ("z",), (None,)], "v string")
    assert [r.v for r in remap_values(df, "v", [("a", "b"), ("b", "c")]).collect()] == ["c", "c", "z", None]
    text = spark.createDataFrame([("abc;a.c",)], "v string")
    assert remap_substrings(text, "v", [("a.c", "X")]).first().v == "abc;X"


def test_migration_rules_merge_and_totals(spark):
    # Records and rules made up for the test.
    records = spark.createDataFrame(
        [(1, "channel1", "en", "Area=account", "01:23:14", 57), (1, "channel1", "en_us", "Area=account", "00:13:04", 12),
         (1, "channel2", "es", "Area=finance;Premium=premium-user", "30:00:00", 30)],
        "id bigint, Channel string, Language string, CustomFields string, Duration string, PointsGained bigint")
    rules = spark.createDataFrame(
        [(1, "Channel", "channel1", "Channel1"), (2, "Language", "en", "en-US"), (3, "Language", "en_us", "en-US"),
         (4, "CustomFields", "Area=account", "area=Accounting"), (5, "CustomFields", "Premium=premium-user", "premium=VIP")],
        "rule_no int, field string, source string, target string")
    grouped = {(r.Channel, r.Language): (r.Duration, r.PointsGained, r.TotalPointsGained)
               for r in migration.group_records(migration.map_records(records, rules)).collect()}
    assert grouped[("Channel1", "en-US")] == ("01:36:18", 69, 99)
    assert grouped[("channel2", "es")] == ("30:00:00", 30, 99)
    bad = spark.createDataFrame([(1, "Colour", "a", "b")], "rule_no int, field string, source string, target string")
    with pytest.raises(Exception):
        migration.map_records(records, bad)


def test_exact_trim_threshold(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 21)] + [(None,)], "price double")
    assert exact_quantiles(df, "price", [0.95], method="lower").first().q0 == 19.0
    assert shop.trim(df.select(*[F.lit(None).cast("string").alias(c) for c in shop.CLEAN_COLUMNS if c != "price"],
                               "price"), exact=True).count() == 18


def test_price_text(spark):
    # Deliberately malformed price texts, made up for the test.
    df = spark.createDataFrame([("12.5",), (".73",), ("",), ("NaN",), ("n/a",), ("12,50",)], "p string")
    assert [r.v for r in df.select(parse_decimal_text("p").alias("v")).collect()] == [12.5, 0.73, None, None, None, None]


def test_leap_day_ages(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2022, 2, 28))], "b date, a date")
    row = df.select(age_years("b", "a").alias("x"), age_by_anniversary("b", "a").alias("y")).first()
    assert (row.x, row.y) == (21, 22)


def test_birth_dates_kept(spark):
    # Purchases with deliberately bad birth dates, made up for the test.
    raw = spark.createDataFrame(
        [(1, "2022-01-05", "b", "s", "F", dob, "X", 1, 1.0) for dob in ("bad", "1778-03-01", "2008-01-01", "2008-01-02")],
        "customer_id bigint, transaction_date string, brand_name string, sector string, gender string, "
        "date_of_birth string, country string, no_of_scans int, amount_spent double")
    kept = [r.date_of_birth for r in transactions.clean_purchases(raw).collect()]
    assert sorted(kept, key=str) == sorted([None, dt.date(2008, 1, 1)], key=str)


def test_outline_paths(spark):
    rows = [(0, "Interventions", None, None), (1, "A", None, None), (2, None, "A1", None), (3, None, None, "A1x"),
            (4, "B", "old", None), (5, "Outcomes", None, None)]
    outline = spark.createDataFrame(rows, "row_no long, l1 string, l2 string, l3 string")
    paths = [tuple(r) for r in outline_paths(outline, ["l1", "l2", "l3"], "row_no", "Interventions", "Outcomes")
             .orderBy("row_no").select("l1", "l2", "l3").collect()]
    assert paths == [("A", "A", "A"), ("A", "A1", "A1"), ("A", "A1", "A1x"), ("B", "B", "B")]


def test_list_items_keep_trailing_spaces(spark):
    df = spark.createDataFrame([("x, y ,x",), (None,)], "lst string")
    items = [r.item for r in split_explode(df, "lst", ",", "item").collect()]
    assert items == ["x", "y ", "x", None]


def test_fixed_grain_projects(spark):
    rows = interventions.intervention_rows(spark.createDataFrame(
        [("P1", "x, x"), ("P2", "x")], "project_name string, all_interventions string")
        .select("*", *[F.lit(1).alias(s) for s in interventions.SCORES]))
    paths = spark.createDataFrame([("T", "T", "x")], ", ".join(f"{c} string" for c in interventions.LEVELS))
    projects = spark.createDataFrame([("P1", "K", dt.date(2000, 1, 1), dt.date(2001, 1, 1)),
                                      ("P2", "L", dt.date(2000, 1, 1), dt.date(2001, 1, 1))],
                                     "project_name string, country string, start_date date, end_date date")
    row = interventions.frequency(rows, paths, projects, countries=["K"]).first()
    assert (row.occurrences, row.projects) == (2, 2)


def test_missing_rate_gives_null(spark):
    usage = spark.createDataFrame(
        [("DK", "DKK", "c", "n", "m", "mn", "ms", "p", dt.date(2023, 10, 5), 100.0),
         ("DK", "DKK", "c", "n", "m", "mn", "ms", "p", dt.date(2023, 12, 5), 100.0)],
        "api_country string, api_currency string, customer_id string, customer_name string, meter_category string, "
        "meter_name string, meter_sub_category string, publisher_name string, usage_date date, "
        "billing_pre_tax_total double")
    platforms = spark.createDataFrame([("C", "DK", "Azure")], "Customer string, Country string, Plataforma string")
    rates = spark.createDataFrame([("DKK", 1.5, dt.datetime(2023, 10, 1))],
                                  "CurrencyCode string, USDPerUnit double, Month timestamp_ntz")
    got = sorted((r.usage_date, r.amount_usd) for r in billing.convert(usage, platforms, rates).collect())
    assert got == [(dt.date(2023, 10, 5), 150.0), (dt.date(2023, 12, 5), None)]


def test_first_load_cutoff(spark):
    # A feed post made up for the test.
    now = dt.datetime(2024, 12, 31, tzinfo=dt.timezone.utc)
    feed = spark.createDataFrame([(7, now - dt.timedelta(days=40), "BTC up")],
                                 "id bigint, date timestamp, message string")
    assert new_messages(feed, "btc", 0, now).count() == 0
    assert new_messages(feed, "btc", 5, now).count() == 1


def test_sync_appends_only_new_ids(spark, scratch_dir):
    # Feed posts made up for the test.
    now = dt.datetime(2024, 12, 31, tzinfo=dt.timezone.utc)
    feed = spark.createDataFrame([(1, now, "btc a"), (2, now, "eth"), (3, now, "wBTC"), (3, now, "wBTC!")],
                                 "id bigint, date timestamp, message string")
    path = os.path.join(scratch_dir, "archive")
    first = sync_archive(feed, path, now=now)
    assert [(r.id, r.message) for r in first.collect()] == [(1, "btc a"), (3, "wBTC!")]
    assert sync_archive(feed, path, now=now).count() == 0
    assert spark.read.parquet(path).count() == 2


def test_stream_restart_has_no_duplicates_or_gaps(spark, scratch_dir):
    # Feed posts below are made up for the test.
    landing = os.path.join(scratch_dir, "landing")
    archive = os.path.join(scratch_dir, "archive")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    now = dt.datetime(2024, 12, 1)
    batch1 = spark.createDataFrame([(1, now, "BTC one"), (2, now, "none"), (3, now, "btc three")],
                                   "id bigint, date timestamp, message string")
    batch2 = spark.createDataFrame([(3, now, "btc three"), (4, now, "#BTC four"), (1, now, "btc one again")],
                                   "id bigint, date timestamp, message string")
    batch1.write.parquet(os.path.join(landing, "f1"))
    stream_archive(spark, landing + "/*", archive, checkpoint).awaitTermination()
    batch2.write.parquet(os.path.join(landing, "f2"))
    stream_archive(spark, landing + "/*", archive, checkpoint).awaitTermination()
    ids = sorted(r.id for r in spark.read.parquet(archive).collect())
    assert ids == [1, 3, 4]


def test_row_numbers_and_neighbours_with_a_hot_key(spark):
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 40).alias("k"),
        (F.col("id") * 7919 % 500).alias("t"), F.col("id").alias("v"))
    numbered = with_row_no(df, ["k", "t", "v"]).orderBy("row_no").collect()
    assert [r.row_no for r in numbered] == list(range(3000))
    w = Window.partitionBy("k").orderBy("t", "v")
    expected = sorted(tuple(r) for r in df.select("k", "t", "v", F.lag("v").over(w), F.lead("v").over(w)).collect())
    prev = with_previous(df, ["k"], ["t", "v"], ["v"])
    both = with_next(prev, ["k"], ["t", "v"], ["v"])
    assert sorted(tuple(r) for r in both.select("k", "t", "v", "prev_v", "next_v").collect()) == expected


def test_forward_fill_matches_window(spark):
    df = spark.range(0, 2000).select("id", F.when(F.col("id") % 7 == 0, F.col("id")).alias("x"))
    got = {r.id: r.x for r in forward_fill(df, ["x"], ["id"]).collect()}
    assert got[0] == 0 and got[6] == 0 and got[7] == 7 and got[1999] == 1995


def test_whole_second_difference(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 0, 900000), dt.datetime(2024, 1, 1, 0, 0, 1, 100000))],
                               "a timestamp_ntz, b timestamp_ntz")
    row = df.select(seconds_between("a", "b").alias("w"), seconds_between("a", "b", whole=False).alias("f")).first()
    assert row.w == 1 and abs(row.f - 0.2) < 1e-9


def test_month_end_window_keeps_only_midnight(spark):
    from tablekit.plans import machines
    # Readings and maintenance rows made up for the test.
    readings = spark.createDataFrame(
        [("M1", dt.datetime(2024, 3, 31, 0, 0), 1, 0, 1.0, 1.0, "A1"),
         ("M2", dt.datetime(2024, 3, 31, 8, 0), 1, 0, 1.0, 1.0, "A2"),
         ("M2", dt.datetime(2024, 3, 31, 9, 0), 1, 0, 1.0, 1.0, "A3")],
        "machine_id string, date timestamp_ntz, num_treatments long, num_warnings long, "
        "hours_of_operation double, sensor_data double, alarms string")
    maintenance = spark.createDataFrame(
        [("M1", dt.datetime(2024, 3, 10), "check", None), ("M2", dt.datetime(2024, 3, 11), "check", "x")],
        "machine_id string, date timestamp_ntz, maintenance_type string, notes string")
    rows = machines.alarm_maintenance(readings, maintenance).collect()
    assert [r.machine_id for r in rows] == ["M1"]


def test_customer_scores_read_totals_that_were_computed_once(spark):
    # Purchases made up for the test: a missing customer, dates and amounts, and a repeated row.
    day = dt.date(2024, 1, 1)
    rows = [(1, day, 1.5), (1, day, 1.5), (1, dt.date(2024, 1, 3), None), (2, day, 2.005), (2, None, 4.0),
            (3, None, None), (None, dt.date(2024, 1, 2), 0.1), (None, dt.date(2024, 1, 2), 0.2)]
    purchases = spark.createDataFrame(rows, "customer_id long, transaction_date date, amount_spent double").repartition(3)
    scored = transactions.customer_scores(purchases)
    assert {tuple(r) for r in scored.collect()} == {
        (1, dt.date(2024, 1, 3), 2, 3.0, 4, 4, 2), (2, day, 1, 6.01, 1, 2, 4),
        (3, None, 0, None, None, 1, None), (None, dt.date(2024, 1, 2), 1, 0.3, 2, 2, 1)}
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()
