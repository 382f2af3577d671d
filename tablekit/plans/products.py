"""Product ratings: means by product category and scatter data.

Products carry 0/1 category flags (a product can be in several categories),
``sugarpercent``, ``pricepercent`` (0-1) and ``winpercent`` (0-100). The flags
are turned into rows with ``unpivot`` so that every category's means come from
a single aggregation instead of one pass per flag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.functions import capitalize
from tablekit.operators.ordered import with_position

# The nine product category flags, in their original column order.
FLAGS = ("chocolate", "fruity", "caramel", "peanutyalmondy", "nougat", "crispedricewafer", "hard",
         "bar", "pluribus")


def category_means(products: DataFrame, flags: Sequence[str] = FLAGS) -> DataFrame:
    """Per flag with at least one flagged product: capitalised name, mean price
    percentile and mean win share (win percentage / 100)."""
    long = products.unpivot(["pricepercent", "winpercent"], list(flags), "flag", "is_set")
    return (long.where(F.col("is_set") == 1)
            .groupBy("flag")
            .agg(F.avg("pricepercent").alias("avg_price_percent"),
                 (F.avg("winpercent") / 100).alias("avg_win_share"))
            .select(capitalize("flag").alias("category"), "avg_price_percent", "avg_win_share"))


def category_ranking(means: DataFrame) -> DataFrame:
    """The two means in long form with the category's rank by price percentile."""
    ranked = with_position(means, [F.col("avg_price_percent").desc(), F.col("category").asc()],
                           bounded=True)
    return (ranked.unpivot(["category", "position"], ["avg_price_percent", "avg_win_share"], "measure", "value")
            .select("category", "measure", "value", F.col("position").cast("int").alias("position")))


def sugar_points(products: DataFrame) -> DataFrame:
    """Scatter data: per (sugar, win percentage), summed price percentile and product count."""
    return (products.groupBy("sugarpercent", "winpercent")
            .agg(F.sum("pricepercent").alias("total_price_percent"),
                 F.count(F.lit(1)).alias("products")))
