"""Aggregations beyond a single ``groupBy().agg()``.

All of them plan as partial plus final aggregates, so a frequent key is
combined on every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def two_level_agg(df: DataFrame, inner_keys: Sequence[str], outer_keys: Sequence[str], col: str,
                  out: str = "avg_of_sums") -> DataFrame:
    """Mean over outer groups of per-inner-group sums (e.g. mean spend per visit)."""
    inner = df.groupBy(*inner_keys).agg(F.sum(col).alias("_tk_sum"))
    return inner.groupBy(*outer_keys).agg(F.avg("_tk_sum").alias(out))


def filtered_agg(df: DataFrame, keys: Sequence[str], measures: Mapping[str, tuple[str, Column, Column]]) -> DataFrame:
    """Aggregates with their own predicate: ``{out: (fn, predicate, value)}``
    with ``fn`` one of sum, avg, min, max, count."""
    fns = {"sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max, "count": F.count}
    return df.groupBy(*keys).agg(*[fns[fn](F.when(pred, value)).alias(out)
                                   for out, (fn, pred, value) in measures.items()])


def value_at_extreme(df: DataFrame, key: Sequence[str], order: Sequence[str], cols: Sequence[str],
                     largest: bool = False) -> DataFrame:
    """Columns of the row holding the smallest (or largest) ``order`` per key;
    ties are broken by the later order columns."""
    pick = F.max_by if largest else F.min_by
    row = F.struct(*[F.col(c) for c in cols])
    return df.groupBy(*key).agg(pick(row, F.struct(*[F.col(c) for c in order])).alias("_tk_row")) \
        .select(*key, *[F.col(f"_tk_row.{c}").alias(c) for c in cols])


def collapse_rows(df: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Sum every non-dimension column per distinct dimension values (rows with a
    NULL dimension are dropped)."""
    kept = df.na.drop(subset=list(dims))
    return kept.groupBy(*dims).agg(*[F.sum(c).alias(c) for c in df.columns if c not in dims])


def mean_by_flags(df: DataFrame, flags: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Means of ``measures`` for each of several overlapping 0/1 categories,
    in one pass (the flags are unpivoted); empty categories are omitted."""
    long = df.unpivot(list(measures), list(flags), "flag", "_tk_on")
    return long.where(F.col("_tk_on") == 1).groupBy("flag").agg(*[F.avg(m).alias(m) for m in measures])


def fixed_grain_distinct(df: DataFrame, grain: Sequence[str], col: str, out: str) -> DataFrame:
    """Distinct count of ``col`` at a fixed grain, attached to every row,
    whatever later filters the report applies."""
    counts = df.groupBy(*grain).agg(F.count_distinct(col).alias(out))
    # NULL is a grain of its own, so the keys are matched NULL-safely.
    renamed = counts.select(*[F.col(g).alias(f"_tk_g{i}") for i, g in enumerate(grain)], out)
    same = [F.col(g).eqNullSafe(F.col(f"_tk_g{i}")) for i, g in enumerate(grain)]
    return df.join(renamed, same, "left").drop(*[f"_tk_g{i}" for i in range(len(grain))])


def toggled_measures(df: DataFrame, keys: Sequence[str], measures: Sequence[str],
                     enabled: Mapping[str, bool]) -> DataFrame:
    """Means of the measures whose switch is on; NULL for those switched off."""
    return df.groupBy(*keys).agg(*[(F.avg(m) if enabled.get(m, True) else F.lit(None).cast("double"))
                                   .alias(m) for m in measures])


def drill_rollup(df: DataFrame, levels: Sequence[str], measures: Sequence[Column]) -> DataFrame:
    """Measures at every level of a hierarchy: ``level`` 0 is the total, 1 the
    first level and so on; NULL inside a group is a value, told apart by level."""
    rolled = df.rollup(*levels).agg(*measures, F.grouping_id().alias("_tk_gid"))
    return rolled.select((F.lit(len(levels)) - F.bit_count("_tk_gid")).cast("int").alias("level"),
                         *[c for c in rolled.columns if c != "_tk_gid"])


def period_crosstab(df: DataFrame, rows: Sequence[str], date: str, measure: str,
                    periods: Sequence[str], unit: str = "month") -> DataFrame:
    """Sums with one column per period (``YYYY-MM`` for months, ``YYYY-Q1`` for
    quarters, ``YYYY`` for years); the period list is given, so no extra pass
    discovers it."""
    fmt = {"month": "yyyy-MM", "quarter": "yyyy-'Q'q", "year": "yyyy"}[unit]
    key = F.date_format(F.col(date), fmt)
    return df.groupBy(*rows).agg(*[F.sum(F.when(key == F.lit(p), F.col(measure))).alias(p.replace("-", "_"))
                                   for p in periods])


def collect_values(df: DataFrame, key: str, col: str) -> DataFrame:
    """All values per key, sorted and with repeats (NULLs left out). Meant for keys
    with few values; the array of one key is built in one task."""
    return df.groupBy(key).agg(F.sort_array(F.collect_list(col)).alias(col))
