"""Short operators of joins, aggregation, sets, functions and tables, each on a few rows
made up for the test: NULL keys, repeated rows and ties included."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tablekit.functions import minutes_between, to_day
from tablekit.operators import aggregate, joins, quality, reshape, sets
from tablekit.plans import messages
from tablekit.sources import sinks, tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def sales(spark):
    return spark.createDataFrame([("a", "x", 1, 1.0), ("a", "y", 2, None), ("a", "y", 2, 3.0), ("b", "x", 5, 4.0), (None, "x", 7, float("nan"))],
                                 "shop string, item string, n long, price double")


def test_joins(spark, sales):
    names = spark.createDataFrame([("a", "Anna"), ("c", "Carl"), (None, "nobody")], "code string, name string")
    found = joins.left_lookup_on(sales, names, "shop", "code")
    assert found.columns == ["shop", "item", "n", "price", "name"] and {(r.shop, r.name) for r in found.collect()} == {("a", "Anna"), ("b", None), (None, None)}
    base = spark.createDataFrame([("a",), ("b",)], "shop string")
    sums = [sales.groupBy("shop").agg(F.sum("n").alias("n")), sales.where("n > 4").groupBy("shop").agg(F.count("*").alias("many"))]
    assert rows(joins.join_many(base, sums, ["shop"])) == [("a", 5, None), ("b", 5, 1)]
    first = spark.createDataFrame([("a", "x"), ("b", "x")], "shop string, item string")
    assert rows(joins.join_other_party(sales.select("shop", "item"), first, "shop", "item")) == [("a", "y"), ("a", "y")]
    assert [(r.shop, r.total) for r in joins.with_group_total(sales, ["shop"], "n", "total").where("shop is not null").orderBy("shop").collect()] \
        == [("a", 5), ("a", 5), ("a", 5), ("b", 5)]
    ranked = sales.where("shop is not null").groupBy("shop").agg(F.count("*").alias("k")).orderBy(F.desc("k"))
    assert {r.shop for r in joins.rows_for_top_key(sales, ranked, "shop").collect()} == {"a"}
    regions = spark.createDataFrame([("a", "north"), ("a", "north"), ("a", "south"), ("b", "south")], "shop string, region string")
    assert rows(joins.relate(sales, regions, "shop", ["region"], [F.sum("n").alias("n")])) == [("north", 5), ("south", 10)]


def test_aggregates(sales):
    measures = {"dear": ("sum", F.col("n") > 1, F.col("n")), "xs": ("count", F.col("item") == "x", F.lit(1))}
    assert rows(aggregate.filtered_agg(sales, ["shop"], measures)) == [("a", 4, 1), ("b", 5, 1), (None, 7, 1)]
    assert rows(aggregate.value_at_extreme(sales, ["shop"], ["n", "item"], ["item"], largest=True)) == [("a", "y"), ("b", "x"), (None, "x")]
    assert rows(aggregate.value_at_extreme(sales, ["shop"], ["n"], ["item"])) == [("a", "x"), ("b", "x"), (None, "x")]
    assert rows(aggregate.collapse_rows(sales.drop("price"), ["shop", "item"])) == [("a", "x", 1), ("a", "y", 4), ("b", "x", 5)]
    assert rows(aggregate.toggled_measures(sales.where("n < 7"), ["item"], ["n", "price"], {"n": False})) == [("x", None, 2.5), ("y", None, 3.0)]


def test_sets_and_orders(spark, sales):
    a, b = sales.select("shop", "n"), sales.select(F.col("shop").alias("other"), "n")
    assert sets.union_all([a, b, a]).count() == 15 and sets.union_all([a, b]).columns == ["shop", "n"]
    assert rows(sets.union_distinct([a, b])) == [("a", 1), ("a", 2), ("b", 5), (None, 7)]
    both = sets.union_by_name([a.limit(1), b.limit(1)])
    assert both.columns == ["shop", "n", "other"] and {(r.shop is None, r.other is None) for r in both.collect()} == {(False, True), (True, False)}
    assert [r.n for r in sets.top_k(sales, [F.desc("n"), F.asc("item")], 2).collect()] == [7, 5]
    assert [tuple(r) for r in sets.sort_by_measure(sales, "shop", F.sum("n")).collect()] == [(None, 7), ("a", 5), ("b", 5)]
    assert [r.shop for r in sets.sort_by_measure(sales, "shop", F.sum("n"), descending=False).collect()] == ["a", "b", None]


def test_times_and_counts(spark, sales):
    times = spark.createDataFrame([(dt.datetime(2024, 3, 1, 23, 59, 30), dt.datetime(2024, 3, 2, 0, 1)), (None, None)], "a timestamp_ntz, b timestamp_ntz")
    assert [tuple(r) for r in times.select(to_day("a"), minutes_between("a", "b"), minutes_between("b", "a")).collect()] \
        == [(dt.date(2024, 3, 1), 1.5, -1.5), (None, None, None)]
    assert rows(quality.row_count(sales)) == [(5,)] and rows(quality.row_count(sales.where("false"))) == [(0,)]
    assert rows(quality.nan_counts(sales)) == [("price", 1)]
    quality.require_reconciled({"one": sales, "two": sales}, sales.union(sales))
    with pytest.raises(quality.CheckFailed):
        quality.require_reconciled({"one": sales, "two": sales}, sales)


def test_a_missing_marker_is_an_error(spark):
    outline = spark.createDataFrame([(1, "start"), (2, "x")], "row_no long, a string")
    with pytest.raises(Exception, match="end"):
        reshape.slice_between_markers(outline, "a", "row_no", "start", "end").collect()


def test_tables(spark, sales):
    name = f"made_{uuid.uuid4().hex}"
    sinks.ensure_database(spark, name)
    sales.write.saveAsTable(f"{name}.t")
    assert tables.read_table(spark, f"{name}.t").count() == 5
    sinks.ensure_database(spark, name, reset=True)
    assert tables.list_tables(spark, name).count() == 0
    sales.createOrReplaceTempView("made_up_sales")
    for limit in (3, 5):  # the second replaces the first
        made = sinks.create_table_as(spark, f"top_{name}", f"SELECT shop, n FROM made_up_sales WHERE n < {limit}")
    assert made.count() == tables.read_table(spark, f"tablekit.top_{name}").count() == 3


def test_restarted_stream_keeps_its_ids_in_rocksdb(spark, scratch_dir):
    def land(name, ids):
        spark.createDataFrame([(i, dt.datetime(2024, 1, 1), f"BTC {i}") for i in ids], "id long, date timestamp, message string") \
            .coalesce(1).write.mode("append").parquet(f"{scratch_dir}/feed_messages.parquet")

    def archived():
        df = messages.message_stream_archive(spark, scratch_dir, archive_path=f"{scratch_dir}/archive", checkpoint=f"{scratch_dir}/state")
        return sorted(r.id for r in df.collect())

    land("first", [1, 2, 2, 3])
    land("second", [3, 4])
    assert archived() == [1, 2, 3, 4]
    land("third", [4, 1, 9])
    assert archived() == [1, 2, 3, 4, 9]
    saved = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{scratch_dir}/state/state").select("path").collect()
    assert any(r.path.endswith(".changelog") for r in saved)
    assert "RocksDB" not in spark.conf.get("spark.sql.streaming.stateStore.providerClass", "")
