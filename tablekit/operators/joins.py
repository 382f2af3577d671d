"""Joins with a rule beyond a plain equi-join.

Plain joins (``fact.join(dim, on, "left")``) are written directly. Broadcasts
are only hinted for tables bounded by a parameter (a snapshot grid); otherwise
adaptive execution decides from the real size at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.operators.ordered import SortKey, with_next


def left_lookup_on(fact: DataFrame, dim: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Left join on differently named keys; the right key is dropped. NULL keys
    never match."""
    return fact.join(dim, fact[left_on] == dim[right_on], "left").drop(dim[right_on])


def period_lookup(fact: DataFrame, rates: DataFrame, date: str, key: str, rate_key: str,
                  rate_month: str) -> DataFrame:
    """Left join on (month of ``date``, ``key``): the rate of exactly that month,
    no carry-forward."""
    r = (rates.withColumn("_tk_rate_month", F.trunc(F.to_date(rate_month), "month"))
         .withColumnRenamed(rate_key, "_tk_rate_key"))
    month = F.trunc(F.to_date(F.col(date)), "month")
    return (fact.join(r, (F.col(key) == F.col("_tk_rate_key")) & (month == F.col("_tk_rate_month")), "left")
            .drop("_tk_rate_month", "_tk_rate_key"))


def join_many(base: DataFrame, others: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """A chain of left joins that attach per-key aggregates to ``base``."""
    out = base
    for other in others:
        out = out.join(other, list(on), "left")
    return out


def join_other_party(rows: DataFrame, first: DataFrame, key: str, party: str) -> DataFrame:
    """Rows of each key not sent by the key's first party (``first`` has
    ``key`` and ``party``)."""
    f = first.select(F.col(key), F.col(party).alias("_tk_first_party"))
    return rows.join(f, key).where(F.col(party) != F.col("_tk_first_party")).drop("_tk_first_party")


def state_as_of(events: DataFrame, grid: DataFrame, key: Sequence[str], order: Sequence[SortKey],
                ts: str, state: str, grid_ts: str = "snapshot_at") -> DataFrame:
    """Each key's latest ``state`` at each grid time: every event is valid from
    its time until the key's next event, and is joined to the (broadcast) grid
    times inside that interval. Keys with no event yet are absent."""
    spans = with_next(events, key, order, [ts])
    cond = (F.col(grid_ts) >= F.col(ts)) & (F.col(f"next_{ts}").isNull() | (F.col(grid_ts) < F.col(f"next_{ts}")))
    return spans.join(F.broadcast(grid), cond, "inner").select(grid_ts, *key, state)


def with_group_total(df: DataFrame, key: Sequence[str], col: str, out: str) -> DataFrame:
    """Each row with its group's sum: a partial aggregate joined back, so a large
    group is summed across tasks."""
    totals = df.groupBy(*key).agg(F.sum(col).alias(out))
    return df.join(totals, list(key), "left")


def rows_for_top_key(df: DataFrame, ranked: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is the single top key of ``ranked`` (one row, broadcast)."""
    return df.join(F.broadcast(ranked.select(key).limit(1)), key, "left_semi")


def keys_missing_state(df: DataFrame, key: str, col: str, states: Sequence[str]) -> DataFrame:
    """Keys that never reach any of ``states``."""
    flags = df.groupBy(key).agg(F.bool_or(F.col(col).isin(*states)).alias("_tk_hit"))
    return flags.where(~F.coalesce(F.col("_tk_hit"), F.lit(False))).select(key)


def relate(fact: DataFrame, dim: DataFrame, key: str, group_by: Sequence[str],
           measures: Sequence[Column]) -> DataFrame:
    """Aggregate ``fact`` by columns of a related table without multiplying fact
    rows: the dimension is reduced to distinct (key, group columns) first."""
    d = dim.select(key, *group_by).distinct()
    return fact.join(d, key).groupBy(*group_by).agg(*measures)
