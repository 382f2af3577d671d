"""Table-level profiles across the subject tables: repeated rows, value counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.ordered import with_position
from tablekit.operators.quality import duplicate_count as _duplicate_count
from tablekit.sources.tables import read_input

# Subject tables checked for repeated rows.
DOMAIN_TABLES = ("shop_events", "machine_readings", "ticket_log", "chat_messages", "purchases",
                 "cloud_usage", "feed_messages")


def duplicate_counts(spark: SparkSession, root: str, tables: Sequence[str] = DOMAIN_TABLES) -> DataFrame:
    """Per table: rows, and rows that repeat an earlier row (all columns equal,
    NULL equal to NULL, NaN equal to NaN)."""
    out = None
    for name in tables:
        part = _duplicate_count(read_input(spark, root, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def value_counts(df: DataFrame, col: str, out: str = "events", bounded: bool = True) -> DataFrame:
    """Frequency of each non-NULL value, most frequent first, with a position."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(out))
    ranked = with_position(counts, [F.col(out).desc(), F.col(col).asc()], bounded=bounded)
    return ranked.select(col, out, F.col("position").cast("int").alias("position"))


def duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows and repeated rows of each subject table."""
    return duplicate_counts(spark, root)


def event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each shop event type, most frequent first."""
    return value_counts(read_input(spark, root, "shop_events"), "event_type")
