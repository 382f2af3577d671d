"""Customer purchases: revenue by sector, visits, countries, brands and ages.

Input ``purchases``: one row per transaction, dates as ``YYYY-MM-DD`` text.
``clean_purchases`` types it, reads birth dates leniently (bad text becomes
NULL) and drops implausible birth dates; the reports then aggregate it.

Amounts are summed as exact decimals and rounded half away from zero only at
the end, so results do not depend on how rows are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions import (age_by_anniversary, age_years, money, parse_date,
                                parse_date_or_null, round_half_up)
from tablekit.operators.ordered import held_rows, with_position, with_scores
from tablekit.operators.quality import describe_temporal as _describe_temporal
from tablekit.operators.quality import describe_text as _describe_text
from tablekit.operators.quality import require
from tablekit.sources.sinks import replace_table
from tablekit.sources.tables import read_input

RAW_TABLE = "purchases"
REQUIRED = ("customer_id", "transaction_date", "brand_name", "sector", "no_of_scans", "amount_spent")
# Plausible birth dates; others are removed when cleaning.
BIRTH_RANGE = ("1912-01-01", "2008-01-01")
DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}$"


def _lenient_date(c: str) -> Column:
    text = F.col(c)
    return F.when(text.rlike(DATE_SHAPE), parse_date_or_null(text))


def type_purchases(raw: DataFrame) -> DataFrame:
    """Declared types; the transaction date must parse (else the job fails),
    the birth date is NULL when empty or malformed. No row is removed."""
    return raw.select(
        F.col("customer_id").cast("long").alias("customer_id"),
        parse_date("transaction_date", what="transaction_date").alias("transaction_date"),
        "brand_name", "sector", "gender",
        _lenient_date("date_of_birth").alias("date_of_birth"),
        "country",
        F.col("no_of_scans").cast("int").alias("no_of_scans"),
        F.col("amount_spent").cast("double").alias("amount_spent"))


def clean_purchases(raw: DataFrame, birth_range: tuple[str, str] = BIRTH_RANGE) -> DataFrame:
    """Typed purchases whose birth date is NULL or inside ``birth_range``."""
    typed = type_purchases(raw)
    lo, hi = birth_range
    return typed.where(F.col("date_of_birth").isNull()
                       | F.col("date_of_birth").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))


def require_loadable(raw: DataFrame) -> None:
    """Required columns are filled and transaction dates parse; checked in one
    pass before anything is written."""
    rules = {f"{c} is not null": F.col(c).isNotNull() for c in REQUIRED}
    rules["transaction_date parses"] = (F.col("transaction_date").rlike(DATE_SHAPE)
                                        & parse_date_or_null("transaction_date").isNotNull())
    require(raw, rules)


def _mean(c: str) -> Column:
    return F.avg(money(c))


# --- reports ----------------------------------------------------------------------------

def avg_value(txn: DataFrame) -> DataFrame:
    """Mean amount per transaction, rounded half up to two places."""
    return txn.agg(round_half_up(_mean("amount_spent")).alias("avg_amount"))


def sector_revenue(txn: DataFrame) -> DataFrame:
    """Revenue per sector, rounded half up to two places."""
    return txn.groupBy("sector").agg(round_half_up(F.sum(money("amount_spent"))).alias("revenue"))


def avg_per_visit(txn: DataFrame) -> DataFrame:
    """A visit is one customer on one date; its spend is the sum of its rows."""
    visits = txn.groupBy("customer_id", "transaction_date").agg(F.sum(money("amount_spent")).alias("spend"))
    return visits.agg(round_half_up(F.avg("spend")).alias("avg_spend_per_visit"))


def top_sectors_per_visit(txn: DataFrame, k: int = 5) -> DataFrame:
    """Sectors by mean spend per (customer, date, sector), rounded, top ``k``."""
    visits = (txn.groupBy("customer_id", "transaction_date", "sector")
              .agg(F.sum(money("amount_spent")).alias("spend")))
    per_sector = visits.groupBy("sector").agg(round_half_up(F.avg("spend")).alias("avg_spend"))
    top = per_sector.orderBy(F.col("avg_spend").desc_nulls_last(), F.col("sector").asc_nulls_last()).limit(k)
    return (with_position(top, [F.col("avg_spend").desc_nulls_last(), F.col("sector").asc_nulls_last()],
                          "rank", bounded=True)
            .select(F.col("rank").cast("int").alias("rank"), "sector", "avg_spend"))


def top_country(txn: DataFrame) -> DataFrame:
    """The country (NULL competes as a value) with the largest total sales."""
    totals = txn.groupBy("country").agg(F.sum(money("amount_spent")).alias("total"))
    best = totals.orderBy(F.col("total").desc_nulls_last(), F.col("country").asc_nulls_last()).limit(1)
    return best.select("country", round_half_up("total").alias("total_sales"))


def top_ages(txn: DataFrame, k: int = 5) -> DataFrame:
    """Ages at purchase (completed years; NULL birth date is its own group) with
    the largest rounded mean amount, top ``k``."""
    per_age = (txn.groupBy(age_years("date_of_birth", "transaction_date").alias("age"))
               .agg(round_half_up(_mean("amount_spent")).alias("avg_spent")))
    order = [F.col("avg_spent").desc_nulls_last(), F.col("age").asc_nulls_last()]
    top = per_age.orderBy(*order).limit(k)
    return (with_position(top, order, "rank", bounded=True)
            .select(F.col("rank").cast("int").alias("rank"), "age", "avg_spent"))


def top_brand_per_sector(txn: DataFrame) -> DataFrame:
    """Per sector, the brand with the largest unrounded revenue (ties: brand name)."""
    per_brand = (txn.groupBy("sector", "brand_name")
                 .agg(F.sum(money("amount_spent")).alias("revenue")))
    best = per_brand.groupBy("sector").agg(F.min_by(
        F.struct("brand_name", "revenue"),
        F.struct((-F.col("revenue")).alias("neg"), F.col("brand_name").alias("b"))).alias("best"))
    return best.select("sector", F.col("best.brand_name").alias("brand_name"),
                       round_half_up("best.revenue").alias("revenue"))


def _in_range(txn: DataFrame, lo: str, hi: str) -> DataFrame:
    return txn.where(F.col("transaction_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))


def sector_avg(typed: DataFrame, lo: str = "2022-01-02", hi: str = "2022-12-31") -> DataFrame:
    """Mean amount per sector in a date range, highest first, on typed but unfiltered rows."""
    per_sector = _in_range(typed, lo, hi).groupBy("sector").agg(
        F.avg(money("amount_spent")).cast("double").alias("avg_amount"))
    order = [F.col("avg_amount").desc_nulls_last(), F.col("sector").asc_nulls_last()]
    return (with_position(per_sector, order, bounded=True)
            .select(F.col("position").cast("int").alias("position"), "sector", "avg_amount"))


def country_sales(typed: DataFrame, lo: str = "2022-01-02", hi: str = "2022-12-31") -> DataFrame:
    """Sales per known country in a date range, highest first, on typed but unfiltered rows."""
    per_country = (_in_range(typed, lo, hi).where(F.col("country").isNotNull())
                   .groupBy("country").agg(F.sum(money("amount_spent")).cast("double").alias("total_sales")))
    order = [F.col("total_sales").desc_nulls_last(), F.col("country").asc()]
    return (with_position(per_country, order, bounded=True)
            .select(F.col("position").cast("int").alias("position"), "country", "total_sales"))


def spend_by_age(txn: DataFrame, lo: str = "1942-11-24", hi: str = "2022-10-30") -> DataFrame:
    """Total amount per age (calendar-year difference, less one before the
    birthday) for customers born between ``lo`` and ``hi``."""
    born = txn.where(F.col("date_of_birth").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    return (born.groupBy(age_by_anniversary("date_of_birth", "transaction_date").alias("age"))
            .agg(F.sum(money("amount_spent")).cast("double").alias("total_amount")))


# --- jobs -------------------------------------------------------------------------------------

def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, RAW_TABLE)


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_purchases(_raw(spark, root))


def txn_load(spark: SparkSession, root: str) -> DataFrame:
    """Check, type and clean purchases; store them as the ``transactions`` table."""
    raw = _raw(spark, root)
    require_loadable(raw)
    return replace_table(clean_purchases(raw), "transactions")


def txn_avg_value(spark: SparkSession, root: str) -> DataFrame:
    """Mean amount spent per transaction."""
    return avg_value(_clean(spark, root))


def txn_sector_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Total revenue per sector."""
    return sector_revenue(_clean(spark, root))


def txn_avg_per_visit(spark: SparkSession, root: str) -> DataFrame:
    """Mean spend per visit (one customer on one date)."""
    return avg_per_visit(_clean(spark, root))


def txn_top_sectors_per_visit(spark: SparkSession, root: str) -> DataFrame:
    """Five sectors with the highest mean spend per visit within the sector."""
    return top_sectors_per_visit(_clean(spark, root))


def txn_top_country(spark: SparkSession, root: str) -> DataFrame:
    """Country with the highest total sales; a missing country competes as a value."""
    return top_country(_clean(spark, root))


def txn_top_ages(spark: SparkSession, root: str) -> DataFrame:
    """Five ages at purchase with the highest mean amount spent."""
    return top_ages(_clean(spark, root))


def txn_top_brand_per_sector(spark: SparkSession, root: str) -> DataFrame:
    """Highest-revenue brand in each sector."""
    return top_brand_per_sector(_clean(spark, root))


def txn_sector_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean amount per sector in 2022 from 2 January, on uncleaned rows."""
    return sector_avg(type_purchases(_raw(spark, root)))


def txn_country_sales(spark: SparkSession, root: str) -> DataFrame:
    """Total sales per known country in 2022 from 2 January, on uncleaned rows."""
    return country_sales(type_purchases(_raw(spark, root)))


def txn_spend_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Total amount per customer age at purchase, for births from 1942-11-24 to 2022-10-30."""
    return spend_by_age(_clean(spark, root))


def describe_temporal(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, minimum, quartiles and maximum of the purchase date columns."""
    return _describe_temporal(_clean(spark, root), ["transaction_date", "date_of_birth"])


def describe_text(spark: SparkSession, root: str) -> DataFrame:
    """Count, distinct values and most frequent value of each raw text column."""
    return _describe_text(_raw(spark, root))


def customer_scores(txn: DataFrame) -> DataFrame:
    """Per customer: latest purchase, visits (days with a purchase) and total spend, each
    scored from 1 to 5 by the share of customers with a smaller value."""
    days = txn.groupBy("customer_id", "transaction_date").agg(F.sum(money("amount_spent")).alias("spend"))
    customers = days.groupBy("customer_id").agg(
        F.max("transaction_date").alias("last_purchase"), F.count("transaction_date").alias("visits"),
        round_half_up(F.sum("spend")).alias("total_spent"))
    # Scoring reads the customers twice, to find where each score begins and to assign it.
    return with_scores(held_rows(customers), {"recency_score": "last_purchase", "visits_score": "visits", "spend_score": "total_spent"})


def txn_customer_scores(spark: SparkSession, root: str) -> DataFrame:
    """How recently, how often and how much every customer buys, scored from 1 to 5."""
    return customer_scores(clean_purchases(read_input(spark, root, RAW_TABLE)))
