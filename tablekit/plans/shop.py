"""Storefront click stream: cleaning, price distribution and brand popularity.

Input ``shop_events`` arrives as CSV-like text: ``event_time`` is
``YYYY-MM-DD HH:MM:SS UTC`` and ``price`` is decimal text that may be empty,
``NaN``, ``n/a`` or written with a decimal comma (all read as missing).

Cleaning drops rows without a brand and then keeps prices strictly below the
95th percentile. The threshold stays inside the plan as a scalar subquery; the
approximate version uses a bounded-memory quantile sketch (relative rank error
1/10000), the exact version ranks the prices with distributed row numbers.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions import money, parse_decimal_text
from tablekit.operators.ordered import exact_quantiles, with_position
from tablekit.operators.quality import CheckFailed, check_rules, summary_percentiles
from tablekit.sources.sinks import publish_checked, replace_table
from tablekit.sources.tables import read_input

# Columns of the cleaned events; the trim quantile and the sketch accuracy.
CLEAN_COLUMNS = ("event_date", "event_type", "product_id", "category_id", "category_code", "brand",
                 "price", "user_id", "user_session")
TRIM_QUANTILE = 0.95
SKETCH_ACCURACY = 10000


def combine(months: Sequence[DataFrame]) -> DataFrame:
    """Stack monthly extracts by column name."""
    out = months[0]
    for m in months[1:]:
        out = out.unionByName(m)
    return out


def typed_events(raw: DataFrame) -> DataFrame:
    """Typed events with a brand: date from the start of ``event_time``, price
    as a number (NULL when the text is not one)."""
    typed = raw.select(
        F.to_date(F.substring("event_time", 1, 10)).alias("event_date"), "event_type", "product_id",
        "category_id", "category_code", "brand", parse_decimal_text("price").alias("price"),
        "user_id", "user_session")
    return typed.where(F.col("brand").isNotNull())


def approx_threshold(events: DataFrame, q: float = TRIM_QUANTILE):
    """Approximate quantile of the non-NULL prices, as a scalar subquery."""
    return events.agg(F.percentile_approx("price", q, SKETCH_ACCURACY)).scalar()


def exact_threshold(events: DataFrame, q: float = TRIM_QUANTILE):
    """Smallest price whose cumulative share is at least ``q``, as a scalar subquery."""
    return exact_quantiles(events, "price", [q], method="lower").select("q0").scalar()


def trim(events: DataFrame, exact: bool = False, q: float = TRIM_QUANTILE) -> DataFrame:
    """Rows with a price strictly below the ``q`` quantile (NULL prices go)."""
    threshold = exact_threshold(events, q) if exact else approx_threshold(events, q)
    return events.where(F.col("price") < threshold).select(*CLEAN_COLUMNS)


def price_summary(before: DataFrame, after: DataFrame) -> DataFrame:
    """n, mean, min, approximate 5/25/50/75/95 % and max, before and after the trim."""
    b = summary_percentiles(before, "price").select(F.lit("before").alias("stage"), "*")
    a = summary_percentiles(after, "price").select(F.lit("after").alias("stage"), "*")
    return b.unionByName(a)


def brand_popularity(cleaned: DataFrame) -> DataFrame:
    """Cleaned events per brand, most first, with a position rank."""
    counts = cleaned.groupBy("brand").agg(F.count(F.lit(1)).alias("events"))
    ranked = with_position(counts, [F.col("events").desc(), F.col("brand").asc()])
    return ranked.select(F.col("position").cast("int").alias("position"), "brand", "events")


def brand_funnel(events: DataFrame) -> DataFrame:
    """Per brand: views, carts, removals from cart, purchases, distinct buyers
    and purchases per view (NULL without views). One aggregation with partial
    aggregation, so a brand holding a large share of events is combined on
    every task before the shuffle."""
    kind = F.col("event_type")
    per_brand = events.groupBy("brand").agg(
        F.count_if(kind == F.lit("view")).alias("views"),
        F.count_if(kind == F.lit("cart")).alias("carts"),
        F.count_if(kind == F.lit("remove_from_cart")).alias("removals"),
        F.count_if(kind == F.lit("purchase")).alias("purchases"),
        F.count_distinct(F.when(kind == F.lit("purchase"), F.col("user_id"))).alias("buyers"))
    return per_brand.withColumn(
        "purchases_per_view", F.when(F.col("views") > 0, F.col("purchases") / F.col("views")))


# --- jobs -------------------------------------------------------------------------------------

def _events(spark: SparkSession, root: str) -> DataFrame:
    return typed_events(read_input(spark, root, "shop_events"))


def clean_events(spark: SparkSession, months: Sequence[DataFrame], exact: bool = False,
                 publish: str | None = None) -> DataFrame:
    """Combine monthly extracts, store them once and check that no row was lost or added,
    type, drop rows without brand, trim prices, check no brand is missing and optionally
    store the result as the table ``publish``."""
    combined = publish_checked(combine(months), "shop_events_combined", sum(m.count() for m in months))
    cleaned = trim(typed_events(combined), exact=exact)
    broken = [r for r in check_rules(cleaned, {"brand is not null": F.col("brand").isNotNull()}).collect()
              if r.violations]
    if broken:
        raise CheckFailed(f"NULL brand remains in {broken[0].violations} rows")
    return replace_table(cleaned, publish) if publish else cleaned


def load_months(spark: SparkSession, folder: str, publish: str = "shop_events_monthly",
                build: Callable[[DataFrame], DataFrame] = lambda events: events) -> DataFrame:
    """Load the monthly extracts in ``folder`` (a Parquet file or folder each) into the
    table ``publish`` and account for the rows of each: ``month``, ``file_rows``,
    ``no_brand`` and ``no_price`` (price text that is no decimal number).

    ``build`` makes the combined events from the rows of all extracts. Unless they are as
    many as the extracts hold, the load fails and the table stays as it was.
    """
    events = spark.read.parquet(f"{folder.rstrip('/')}/*")
    inside = re.escape(quote(folder.rstrip("/").rpartition("/")[2]))
    extract = F.regexp_extract("_metadata.file_path", f"/{inside}/([^/]+)", 1)
    accounts = events.groupBy(extract.alias("extract")).agg(
        F.to_date(F.concat(F.substring(F.min("event_time"), 1, 7), F.lit("-01"))).alias("month"),
        F.count(F.lit(1)).alias("file_rows"), F.count_if(F.col("brand").isNull()).alias("no_brand"),
        F.count_if(parse_decimal_text("price").isNull()).alias("no_price")).drop("extract")
    rows = accounts.collect()  # one for each extract
    publish_checked(build(events), publish, sum(r.file_rows for r in rows))
    return spark.createDataFrame(rows, accounts.schema)


def sessions(raw: DataFrame) -> DataFrame:
    """Every shopping session: its span, its events by type, what was spent, and whether a
    cart was filled without a purchase. Events without a session are left out."""
    at = F.substring("event_time", 1, 19).cast("timestamp_ntz")
    counts = {"views": "view", "carts": "cart", "purchases": "purchase"}
    price = F.when(F.col("event_type") == "purchase", money(parse_decimal_text("price")))
    return (raw.where(F.col("user_session").isNotNull()).groupBy("user_id", "user_session")
            .agg(F.min(at).alias("started_at"), F.max(at).alias("ended_at"), F.count(F.lit(1)).alias("events"),
                 *[F.count_if(F.col("event_type") == kind).alias(name) for name, kind in counts.items()],
                 F.coalesce(F.sum(price), F.lit(0)).cast("double").alias("purchase_value"))
            .withColumn("cart_abandoned", (F.col("carts") > 0) & (F.col("purchases") == 0)))


def shop_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Summary of every shopping session."""
    return sessions(read_input(spark, root, "shop_events"))


def shop_clean(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned events with the approximate threshold, stored as ``shop_events_clean``."""
    return clean_events(spark, [read_input(spark, root, "shop_events")], publish="shop_events_clean")


def shop_clean_exact(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned events with the exact threshold."""
    return trim(_events(spark, root), exact=True)


def shop_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Price distribution before and after the 95th-percentile trim."""
    events = _events(spark, root)
    return price_summary(events, trim(events))


def shop_brand_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per brand: views, carts, removals, purchases, buyers and purchases per view,
    over all events that name a brand."""
    return brand_funnel(_events(spark, root))


def shop_brand_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned events per brand, most first."""
    return brand_popularity(trim(_events(spark, root)))
