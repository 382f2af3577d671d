"""Retail sales dashboard: daily totals and averages under shared filters.

Sales carry ``sale_date, gender, age, quantity, amount``. The dashboard keeps
adults 18 to 64, dates in a range (or missing), and optional gender and weekday
selections (no selection means all).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.functions import money

# Dashboard defaults: sale dates (NULL also kept) and adult ages.
DATE_RANGE = ("2023-01-01", "2024-01-01")
AGE_RANGE = (18, 64)


def filter_sales(sales: DataFrame, genders: Sequence[str] | None = None,
                 weekdays: Sequence[int] | None = None,
                 date_range: tuple[str, str] = DATE_RANGE,
                 age_range: tuple[int, int] = AGE_RANGE) -> DataFrame:
    """Rows kept by the dashboard filters. ``weekdays`` use 1 = Sunday ... 7."""
    lo, hi = date_range
    cond = (F.col("age").between(*age_range)
            & (F.col("sale_date").isNull()
               | F.col("sale_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))))
    if genders is not None:
        cond = cond & F.col("gender").isin(*genders)
    if weekdays is not None:
        cond = cond & F.dayofweek("sale_date").isin(*weekdays)
    return sales.where(cond)


def daily(sales: DataFrame, **filters) -> DataFrame:
    """Quantity and amount per sale date under the dashboard filters."""
    return (filter_sales(sales, **filters).groupBy("sale_date")
            .agg(F.sum("quantity").cast("double").alias("quantity"),
                 F.sum(money("amount")).cast("double").alias("amount")))


def averages(sales: DataFrame, **filters) -> DataFrame:
    """Mean amount and mean quantity under the dashboard filters."""
    return (filter_sales(sales, **filters)
            .agg(F.avg("amount").alias("avg_amount"), F.avg("quantity").alias("avg_quantity")))
