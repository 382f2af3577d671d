"""Cloud billing: usage lines converted to US dollars and summed for reports.

Inputs: ``cloud_usage`` (billing lines of several country extracts, amounts in
local currency), ``cloud_platforms`` (platform per customer and country) and
``fx_rates`` (US dollars per unit of a currency, one rate per month).

``billing_usd`` attaches the platform by country and the rate of the usage
month (no carry-forward: a month without a rate gives a NULL dollar amount).
The dimension tables are joined without hints; adaptive execution broadcasts
them once their real size is known to be small. Reports take an optional
slicer selection applied to the converted rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions import money
from tablekit.operators.ordered import with_position
from tablekit.operators.reshape import apply_slicers
from tablekit.sources.sinks import replace_table
from tablekit.sources.tables import read_input

# Months shown side by side, and the dashboard's shared slicers.
MONTHS = ("2023-10", "2023-11", "2023-12")
SLICERS = ("api_country", "customer_name", "meter_category", "meter_name", "meter_sub_category",
           "plataforma", "publisher_name")
USAGE_COLUMNS = ("api_country", "api_currency", "customer_id", "customer_name", "meter_category",
                 "meter_name", "meter_sub_category", "publisher_name", "usage_date")


def convert(usage: DataFrame, platforms: DataFrame, rates: DataFrame) -> DataFrame:
    """One row per (usage line, platform row of its country); amounts in dollars."""
    plat = platforms.select(F.col("Country").alias("_country"), F.col("Plataforma").alias("plataforma"))
    rate = rates.select(F.col("CurrencyCode").alias("_currency"),
                        F.trunc(F.to_date("Month"), "month").alias("_month"),
                        F.col("USDPerUnit").alias("usd_per_unit"))
    lines = usage.select(*USAGE_COLUMNS, F.col("billing_pre_tax_total").alias("amount"),
                         F.trunc("usage_date", "month").alias("_usage_month"))
    joined = (lines.join(plat, F.col("api_country") == F.col("_country"), "left")
              .join(rate, (F.col("api_currency") == F.col("_currency"))
                    & (F.col("_usage_month") == F.col("_month")), "left"))
    return joined.select(*USAGE_COLUMNS, "amount", "plataforma", "usd_per_unit",
                         (F.col("amount") * F.col("usd_per_unit")).alias("amount_usd"))


def _dollars(c: Column | str = "amount_usd") -> Column:
    """Exact sum of an amount (decimals), returned as a double: the same total
    however the rows are split into tasks."""
    return F.sum(money(c)).cast("double")


def _month(c: str = "usage_date") -> Column:
    return F.trunc(c, "month")


def _month_columns(months: Sequence[str]) -> list[Column]:
    out = []
    for m in months:
        first = F.lit(f"{m}-01").cast("date")
        out.append(_dollars(F.when(_month() == first, F.col("amount_usd"))).alias(f"usd_{m.replace('-', '_')}"))
    return out


def by_category(billing: DataFrame) -> DataFrame:
    """Cost per category and month, with each category's rank by total cost.
    Totals come from the monthly sums, so the billing rows are read once."""
    per_month = billing.groupBy("meter_category", _month().alias("month")).agg(
        F.sum(money("amount_usd")).alias("_cost"))
    totals = per_month.groupBy("meter_category").agg(F.sum("_cost").alias("_total"))
    ranked = with_position(totals, [F.col("_total").desc_nulls_last(), F.col("meter_category").asc_nulls_last()],
                           "category_position", bounded=True) \
        .select(F.col("meter_category").alias("_category"), "category_position")
    return (per_month.join(ranked, F.col("meter_category").eqNullSafe(F.col("_category")))
            .select("meter_category", "month", F.col("_cost").cast("double").alias("cost_usd"),
                    F.col("category_position").cast("int").alias("category_position")))


def daily(billing: DataFrame) -> DataFrame:
    """Dollar cost per usage day."""
    return billing.groupBy("usage_date").agg(_dollars().alias("cost_usd"))


def customer_months(billing: DataFrame, months: Sequence[str] = MONTHS) -> DataFrame:
    """Dollar cost per customer and country, one column per month."""
    return billing.groupBy("customer_name", "api_country").agg(*_month_columns(months))


# Calendar units in which costs are compared, with their months.
PERIODS = {"month": 1, "quarter": 3, "year": 12}


def customer_changes(billing: DataFrame) -> DataFrame:
    """Dollar cost per customer, country and calendar month, quarter and year, and its change
    from the period directly before. Without usage in that period there is no change.

    Each sum is handed on to the period after its own and meets the sum there in one
    aggregation, so all units are compared in one pass and gaps are never bridged.
    """
    keys = ["customer_name", "api_country", "unit", "period_start"]
    costs = (billing.groupBy("customer_name", "api_country", _month().alias("month")).agg(F.sum(money("amount_usd")).alias("cost"))
             .select("customer_name", "api_country", "cost", F.explode(F.array(*[
                 F.struct(F.lit(unit).alias("unit"), F.trunc("month", unit).alias("period_start"), F.lit(months).alias("months"))
                 for unit, months in PERIODS.items()])).alias("x"))
             .groupBy("customer_name", "api_country", "x.unit", "x.period_start", "x.months").agg(F.sum("cost").alias("cost")))
    both = costs.select("customer_name", "api_country", "unit", F.explode(F.array(
        F.struct("period_start", F.lit(True).alias("own"), "cost"),
        F.struct(F.add_months("period_start", F.col("months")).alias("period_start"), F.lit(False).alias("own"), "cost"))).alias("x"))
    own = F.col("x.own")
    met = both.groupBy("customer_name", "api_country", "unit", "x.period_start").agg(
        F.bool_or(own).alias("used"), F.max(F.when(own, F.col("x.cost"))).alias("cost"),
        F.max(F.when(~own, F.col("x.cost"))).alias("previous"))
    return met.where("used").select(*keys, F.col("cost").cast("double").alias("cost_usd"), F.col("previous").cast("double").alias("previous_usd"),
                                    (F.col("cost") - F.col("previous")).cast("double").alias("change_usd"))


def product_detail(billing: DataFrame) -> DataFrame:
    """Dollar cost per category, subcategory, meter and month (NULL is a value)."""
    return (billing.groupBy("meter_category", "meter_sub_category", "meter_name", _month().alias("month"))
            .agg(_dollars().alias("cost_usd")))


def drill_rollup(billing: DataFrame) -> DataFrame:
    """Cost at every level of category > subcategory > meter, plus the total."""
    rolled = billing.rollup("meter_category", "meter_sub_category", "meter_name").agg(
        _dollars().alias("cost_usd"), F.grouping_id().alias("_gid"))
    level = (F.lit(3) - F.bit_count(F.col("_gid"))).cast("int")
    return rolled.select(level.alias("level"), "meter_category", "meter_sub_category", "meter_name", "cost_usd")


def day_by_month(billing: DataFrame, months: Sequence[str] = MONTHS) -> DataFrame:
    """Dollar cost per day of month, one column per month."""
    return billing.groupBy(F.dayofmonth("usage_date").alias("day_of_month")).agg(*_month_columns(months))


def day_over_day(billing: DataFrame) -> DataFrame:
    """Cost per usage day with the change from the previous day that has usage.
    The per-day table is bounded by the calendar, so one ordered window over it
    is cheap."""
    from pyspark.sql import Window
    days = daily(billing)
    w = Window.orderBy("usage_date")
    prev = F.lag("cost_usd").over(w)
    return days.select("usage_date", "cost_usd", prev.alias("previous_cost_usd"),
                       (F.col("cost_usd") - prev).alias("change_usd"),
                       F.when(prev != 0, (F.col("cost_usd") - prev) / prev).alias("change_ratio"))


def missing_rates(usage: DataFrame, rates: DataFrame) -> DataFrame:
    """Usage whose currency has no rate for its month, per currency and month."""
    rate_keys = rates.select(F.col("CurrencyCode").alias("api_currency"),
                             F.trunc(F.to_date("Month"), "month").alias("month")).distinct()
    lines = usage.select("api_currency", _month().alias("month"), "billing_pre_tax_total")
    return (lines.join(rate_keys, ["api_currency", "month"], "left_anti")
            .groupBy("api_currency", "month")
            .agg(F.count(F.lit(1)).alias("usage_rows"), _dollars("billing_pre_tax_total").alias("amount")))


def platform_key_check(platforms: DataFrame, usage: DataFrame) -> DataFrame:
    """Countries listed more than once in the platform table, with how many
    usage lines each would multiply."""
    repeated = (platforms.groupBy("Country").agg(F.count(F.lit(1)).alias("platform_rows"))
                .where(F.col("platform_rows") > 1))
    usage_rows = usage.groupBy("api_country").agg(F.count(F.lit(1)).alias("usage_rows"))
    return (repeated.join(usage_rows, repeated["Country"] == usage_rows["api_country"], "left")
            .select(F.col("Country").alias("country"), "platform_rows",
                    F.coalesce("usage_rows", F.lit(0)).cast("long").alias("usage_rows")))


# --- jobs -------------------------------------------------------------------------------

def _billing(spark: SparkSession, root: str,
             selections: Mapping[str, Sequence[object]] | None = None) -> DataFrame:
    converted = convert(read_input(spark, root, "cloud_usage"), read_input(spark, root, "cloud_platforms"),
                        read_input(spark, root, "fx_rates"))
    return apply_slicers(converted, selections)


def billing_usd(spark: SparkSession, root: str, publish: bool = True) -> DataFrame:
    """Converted billing lines, stored as the ``billing_usd`` table."""
    out = _billing(spark, root)
    return replace_table(out, "billing_usd") if publish else out


def billing_by_category(spark: SparkSession, root: str, selections=None) -> DataFrame:
    """Dollar cost per meter category and month, with each category's rank by total."""
    return by_category(_billing(spark, root, selections))


def billing_daily(spark: SparkSession, root: str, selections=None) -> DataFrame:
    """Dollar cost per usage day."""
    return daily(_billing(spark, root, selections))


def billing_customer_months(spark: SparkSession, root: str, selections=None) -> DataFrame:
    """Dollar cost per customer and country, months side by side."""
    return customer_months(_billing(spark, root, selections))


def billing_customer_changes(spark: SparkSession, root: str, selections=None) -> DataFrame:
    """Dollar cost per customer and country and its change from the previous month, quarter
    and year."""
    return customer_changes(_billing(spark, root, selections))


def billing_product_detail(spark: SparkSession, root: str, selections=None) -> DataFrame:
    """Dollar cost per category, subcategory and meter, by month."""
    return product_detail(_billing(spark, root, selections))


def billing_drill_rollup(spark: SparkSession, root: str, selections=None) -> DataFrame:
    """Dollar cost at every level of the meter hierarchy, with the total."""
    return drill_rollup(_billing(spark, root, selections))


def billing_day_by_month(spark: SparkSession, root: str, selections=None) -> DataFrame:
    """Dollar cost per day of month, months side by side."""
    return day_by_month(_billing(spark, root, selections))


def billing_day_over_day(spark: SparkSession, root: str, selections=None) -> DataFrame:
    """Dollar cost per usage day with the change from the previous day."""
    return day_over_day(_billing(spark, root, selections))


def billing_missing_rates(spark: SparkSession, root: str) -> DataFrame:
    """Usage lines that cannot be converted: no rate for their currency and month."""
    return missing_rates(read_input(spark, root, "cloud_usage"), read_input(spark, root, "fx_rates"))


def billing_platform_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Countries repeated in the platform table, with the usage lines they multiply."""
    return platform_key_check(read_input(spark, root, "cloud_platforms"), read_input(spark, root, "cloud_usage"))
