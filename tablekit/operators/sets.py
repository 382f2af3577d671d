"""Set operations and orderings of report rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by position."""
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; columns absent from a frame are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def union_distinct(frames: Sequence[DataFrame]) -> DataFrame:
    """SQL ``UNION``: bag union by position, then distinct rows."""
    return union_all(frames).distinct()


def except_members(df: DataFrame, col: str, excluded: DataFrame) -> DataFrame:
    """Distinct members of ``col`` minus those in ``excluded`` (NULL-safe)."""
    return df.select(col).subtract(excluded.select(col))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (each task keeps its own top ``k``;
    end the order with a unique key for a stable result)."""
    return df.orderBy(*order).limit(k)


def tail_rows(df: DataFrame, order: Sequence[str], k: int) -> DataFrame:
    """The last ``k`` rows in ascending order of the named columns, in that order."""
    return df.orderBy(*[F.col(c).desc() for c in order]).limit(k).orderBy(*order)


def sort_by_measure(df: DataFrame, dim: str, measure: Column, descending: bool = True) -> DataFrame:
    """Members of ``dim`` ordered by an aggregate, as ``(dim, value)``."""
    agg = df.groupBy(dim).agg(measure.alias("value"))
    order = F.col("value").desc_nulls_last() if descending else F.col("value").asc_nulls_last()
    return agg.orderBy(order, F.col(dim).asc_nulls_last())


def sort_by_list(df: DataFrame, col: str, members: Sequence[str]) -> DataFrame:
    """Order by a hand-written member list; members not listed come last."""
    pos = F.array_position(F.array(*[F.lit(m) for m in members]), F.col(col))
    return df.orderBy(F.when(pos > 0, pos).asc_nulls_last(), F.col(col).asc_nulls_last())
