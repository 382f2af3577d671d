"""Approximate results checked against exact bounds at sf0.01."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tablekit.operators.ordered import exact_quantiles
from tablekit.plans import messages, shop
from tablekit.sources.tables import read_input


def _events(spark, data_dir):
    return shop.typed_events(read_input(spark, os.path.join(data_dir, "sf0.01"), "shop_events"))


def test_trim_threshold_within_rank_bounds(spark, data_dir):
    events = _events(spark, data_dir)
    lo, hi = exact_quantiles(events, "price", [0.949, 0.951], method="lower").select("q0", "q1").first()
    v = events.agg(F.percentile_approx("price", 0.95, shop.SKETCH_ACCURACY)).first()[0]
    assert lo <= v <= hi
    kept = shop.trim(events).count()
    assert events.where(F.col("price") < lo).count() <= kept <= events.where(F.col("price") < hi).count()


def test_brand_counts_within_bounds(spark, data_dir):
    events = _events(spark, data_dir)
    lo, hi = exact_quantiles(events, "price", [0.949, 0.951], method="lower").select("q0", "q1").first()
    low = {r.brand: r.n for r in events.where(F.col("price") < lo).groupBy("brand").agg(F.count("*").alias("n")).collect()}
    high = {r.brand: r.n for r in events.where(F.col("price") < hi).groupBy("brand").agg(F.count("*").alias("n")).collect()}
    for r in shop.brand_popularity(shop.trim(events)).collect():
        assert low.get(r.brand, 0) <= r.events <= high[r.brand]


def test_price_summary_ranks(spark, data_dir):
    events = _events(spark, data_dir)
    before = shop.price_summary(events, shop.trim(events)).where("stage = 'before'").first()
    prices = sorted(r.price for r in events.where(F.col("price").isNotNull()).select("price").collect())
    n = len(prices)
    assert before.n == n
    for name, p in (("p05", 0.05), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95)):
        value = before[name]
        ranks = [i for i, x in enumerate(prices) if x == value]
        target = max(int(-(-p * n // 1)) - 1, 0)
        assert min(abs(i - target) for i in ranks) <= 0.001 * n + 1


def test_stream_archive_matches_distinct_ids(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    archived = messages.message_stream_archive(spark, root)
    feed = read_input(spark, root, "feed_messages")
    want = {r.id for r in feed.where(F.lower("message").contains("btc")).select("id").distinct().collect()}
    got = [r.id for r in archived.select("id").collect()]
    assert len(got) == len(set(got)) and set(got) == want
