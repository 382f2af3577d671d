"""Readers, writers, scalar functions and reshaping operators on small inputs."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import re

import pytest
from pyspark.sql import functions as F

from tablekit.functions import (array_has_any, capitalize, case_label, contains_text, date_parts, days_before,
                                format_seconds, parse_duration, parse_timestamp, scale_round, strip_leading,
                                time_grid, duration_seconds)
from tablekit.operators.quality import (CheckFailed, check_column_set, check_rules, check_schema,
                                        duplicate_count, null_counts, profile_columns, require)
from tablekit.operators.reshape import (apply_slicers, cast_columns, drop_columns_matching,
                                        filter_between_or_null, normalize_names, propagate_levels,
                                        trim_above_percentile)
from tablekit.sources.sinks import insert_select, publish_tables, replace_table, write_csv
from tablekit.sources.tables import list_tables, load_csv_typed, read_csv, read_csv_raw


def test_csv_with_byte_order_mark_and_crlf(spark, scratch_dir):
    # A rates file made up for the test.
    path = os.path.join(scratch_dir, "rates.csv")
    with open(path, "wb") as f:
        f.write(b"\xef\xbb\xbfCurrencyCode,USDPerUnit,Month\r\nEUR,.73,2023-10-01T00:00:00\r\nSEK,0.09,2023-10-01T00:00:00\r\n")
    df = read_csv(spark, path, "CurrencyCode string, USDPerUnit double, Month timestamp_ntz")
    assert [tuple(r) for r in df.collect()] == [("EUR", 0.73, dt.datetime(2023, 10, 1)),
                                                 ("SEK", 0.09, dt.datetime(2023, 10, 1))]
    raw = read_csv_raw(spark, path)
    assert raw.columns == ["CurrencyCode", "USDPerUnit", "Month"] and raw.first().USDPerUnit == ".73"


def test_typed_load_enforces_required_columns(spark, scratch_dir):
    # Purchases made up for the test, one with a missing required amount.
    path = os.path.join(scratch_dir, "p.csv")
    with open(path, "w") as f:
        f.write("customer_id,amount_spent\n1,2.5\n2,\n")
    with pytest.raises(CheckFailed):
        load_csv_typed(spark, path, "customer_id bigint, amount_spent double", ["amount_spent"])
    assert load_csv_typed(spark, path, "customer_id bigint, amount_spent double", ["customer_id"]).count() == 2


def test_replace_append_and_publish(spark, scratch_dir):
    first = replace_table(spark.createDataFrame([(1,)], "x int"), "replace_me")
    assert first.count() == 1
    second = replace_table(spark.createDataFrame([(2,), (3,)], "x int"), "replace_me")
    assert sorted(r.x for r in second.collect()) == [2, 3]
    insert_select("tablekit.replace_me", spark.createDataFrame([(4,)], "x int"))
    assert spark.table("tablekit.replace_me").count() == 3
    assert "replace_me" in {r.name for r in list_tables(spark, "tablekit").collect()}
    paths = publish_tables({"a": spark.range(3), "b": spark.range(5)}, os.path.join(scratch_dir, "set"))
    assert spark.read.parquet(paths["b"]).count() == 5


def test_csv_formats_durations_and_decimals(spark, scratch_dir):
    df = spark.createDataFrame([(5778, 1.5), (None, None)], "s long, v double").select(
        parse_duration(format_seconds("s")).alias("d"), "v")
    out = os.path.join(scratch_dir, "out")
    write_csv(df, out, decimals=6, single_file=True)
    lines = sorted(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.endswith(".csv"))[0].splitlines()
    assert lines[0] == "d,v" and sorted(lines[1:]) == [",", "01:36:18,1.500000"]


def test_scalar_functions(spark):
    df = spark.createDataFrame([("  peanut BUTTER", "2024-02-29 10:00:00", ["open", "hold"], 3)],
                               "t string, ts string, a array<string>, n int")
    row = df.select(
        capitalize(strip_leading("t")).alias("cap"), contains_text("t", F.lit("BUT")).alias("has"),
        parse_timestamp("ts", "yyyy-MM-dd HH:mm:ss").alias("at"), array_has_any("a", ["hold", "x"]).alias("any"),
        case_label("n", {1: "one", 3: "three"}, "many").alias("label"),
        scale_round(F.lit(1.005), 100.0, 0).alias("r"),
        *date_parts(F.to_date("ts"), "d_")).first()
    assert row.cap == "Peanut butter" and row.has and row.any and row.label == "three"
    assert row.at == dt.datetime(2024, 2, 29, 10) and (row.d_year, row.d_quarter, row.d_weekday) == (2024, 1, 5)
    grid = spark.range(1).select(F.explode(time_grid("2024-04-15", "2024-04-16", ["07:00", "00:00"])).alias("g"))
    assert [r.g.hour for r in grid.collect()] == [0, 7, 0, 7]
    cutoff = spark.range(1).select(days_before(F.lit(dt.datetime(2024, 12, 31)), 31).alias("c")).first().c
    assert cutoff.date() == dt.date(2024, 11, 30)
    secs = spark.range(1).select(duration_seconds(parse_duration(F.lit("1 days 27:00:01"))).alias("s")).first().s
    assert secs == 86400 + 27 * 3600 + 1


def test_bad_duration_and_timestamp_fail(spark):
    # Deliberately malformed texts, made up for the test.
    df = spark.createDataFrame([("1:2",)], "d string")
    with pytest.raises(Exception):
        df.select(parse_duration("d")).collect()
    with pytest.raises(Exception):
        df.select(parse_timestamp("d", "yyyy-MM-dd")).collect()


def test_reshape_operators(spark):
    df = spark.createDataFrame([(1, "a", 10.0, "x"), (2, None, None, "y"), (3, "b", 99.0, "z")],
                               "`Player Id` int, `Image Link` string, `Release Clause` double, `Best Position` string")
    kept = drop_columns_matching(df, ["image", "RELEASE"])
    assert kept.columns == ["Player Id", "Best Position"]
    assert normalize_names(kept).columns == ["Player_Id", "Best_Position"]
    typed = cast_columns(spark.createDataFrame([("1",), ("x",)], "v string"), {"v": "int"})
    assert [r.v for r in typed.collect()] == [1, None]
    sliced = apply_slicers(df, {"Image Link": ["a", None]})
    assert sorted(r["Player Id"] for r in sliced.collect()) == [1, 2]
    ranged = filter_between_or_null(df, "Release Clause", 0.0, 50.0)
    assert sorted(r["Player Id"] for r in ranged.collect()) == [1, 2]
    levels = propagate_levels(spark.createDataFrame([("A", "old", None)], "l1 string, l2 string, l3 string"),
                              ["l1", "l2", "l3"]).first()
    assert tuple(levels) == ("A", "A", "A")
    prices = spark.createDataFrame([(float(i),) for i in range(1, 101)], "p double")
    assert trim_above_percentile(prices, "p", 0.95, exact=True).count() == 94


def test_repeated_rows_are_found_without_shuffling_texts(spark):
    # Odd rows made up for the test; in each group, only rows equal in every column repeat.
    schema = "a string, b string, x double, y float, n int, t timestamp, l timestamp_ntz, d date, f boolean, m decimal(20,3), z binary, p struct<q:string,r:string>"
    hour = dt.datetime(2024, 10, 27, 1, 30)
    base = {"a": "ab", "b": "c", "x": 0.0, "y": 1.5, "n": 1, "t": hour, "l": hour, "d": hour.date(), "f": True,
            "m": decimal.Decimal("1.500"), "z": bytearray(b"\xff"), "p": ("u", None)}
    changes = [{}, {"x": -0.0}, {"a": "a", "b": "bc"}, {"a": "abc", "b": ""}, {"a": "abc", "b": None}, {"a": None, "b": "abc"},
               {"a": "", "b": "1,ab"}, {"x": None}, {"x": float("nan")}, {"x": float("nan")}, {"x": 5e-324}, {"y": None}, {"n": None},
               {"n": 11}, {"t": hour + dt.timedelta(microseconds=1)}, {"l": hour + dt.timedelta(microseconds=1)}, {"l": None}, {"d": None},
               {"f": False}, {"f": None}, {"m": decimal.Decimal("1.501")}, {"z": bytearray(b"\xfe")}, {"p": (None, "u")},
               dict.fromkeys(base), dict.fromkeys(base)]
    df = spark.createDataFrame([tuple((base | change).values()) for change in changes], schema)
    assert tuple(duplicate_count(df, "odd").first()) == ("odd", len(changes), 3)
    assert df.distinct().count() == len(changes) - 3
    assert tuple(duplicate_count(df.where("false")).first()) == (0, 0)
    texts = df.select("a", "b", "n")
    plan = duplicate_count(texts)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" in plan and not re.search(r"hashpartitioning\([^)]*\b[abn]#", plan)


def test_repeated_rows_in_texts_that_are_not_utf8(spark):
    # Latin-1 bytes in text columns, made up for the test.
    names = spark.createDataFrame([(b"caf\xe9",), (b"caf\xe8",), (b"caf\xe9",)], "raw binary").select(F.col("raw").cast("string").alias("odd.name"))
    assert duplicate_count(names).first().duplicates == 1


def test_hour_repeated_when_clocks_go_back_is_two_times(spark):
    times = spark.sql("SELECT timestamp_seconds(s) AS t FROM VALUES (1729989000), (1729992600), (1729992600) AS v(s)")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert times.select(F.count_distinct(F.col("t").cast("string")).alias("n")).first().n == 1
        assert duplicate_count(times).first().duplicates == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_quality_checks(spark):
    df = spark.createDataFrame([(1, None, float("nan")), (1, None, float("nan")), (2, "b", 1.0)],
                               "a int, b string, c double")
    assert {r.rule: r.violations for r in check_rules(df, {"b filled": F.col("b").isNotNull()}).collect()} == \
        {"b filled": 2}
    with pytest.raises(CheckFailed):
        require(df, {"b filled": F.col("b").isNotNull()})
    assert duplicate_count(df).first().duplicates == 1
    nulls = {r.column_name: r.nulls for r in null_counts(df).collect()}
    assert nulls == {"a": 0, "b": 2, "c": 0, "<total>": 2}
    profile = {r.column_name: (r.data_type, r.non_null, r.nans) for r in profile_columns(df).collect()}
    assert profile["c"] == ("double", 3, 2) and profile["b"] == ("string", 1, 0)
    check_schema(df, "a int, b string, c double")
    with pytest.raises(CheckFailed):
        check_schema(df, "a bigint, b string, c double")
    with pytest.raises(CheckFailed):
        check_column_set(df, ["a", "b"])
