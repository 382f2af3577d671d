"""Projections, filters and reshaping that take more than one Spark call.

Single calls (``select``, ``drop``, ``where``, ``isin``, ``na.drop``,
``unpivot``) are used directly by the analyses and need no wrapper here.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.functions import strip_leading
from tablekit.operators.ordered import forward_fill
from tablekit.operators.quality import CheckFailed


def drop_columns_matching(df: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Drop every column whose name contains one of the regular expressions,
    ignoring case."""
    regex = re.compile("|".join(f"(?:{p})" for p in patterns), re.IGNORECASE)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if not regex.search(c)])


def normalize_names(df: DataFrame) -> DataFrame:
    """Spaces in column names become underscores; case is kept."""
    return df.withColumnsRenamed({c: c.replace(" ", "_") for c in df.columns if " " in c})


def cast_columns(df: DataFrame, types: Mapping[str, str], lenient: bool = True) -> DataFrame:
    """Cast the named columns; ``lenient`` turns bad values into NULL instead of
    failing (``try_cast``)."""
    return df.withColumns({c: (F.col(f"`{c}`").try_cast(t) if lenient else F.col(f"`{c}`").cast(t))
                           for c, t in types.items()})


def filter_between_or_null(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Closed range that keeps NULL."""
    return df.where(F.col(col).isNull() | F.col(col).between(lo, hi))


def apply_slicers(df: DataFrame, selections: Mapping[str, Sequence[object]] | None) -> DataFrame:
    """One set of member selections shared by several reports. A column without a
    selection keeps all rows; ``None`` among the members selects NULL."""
    cond = F.lit(True)
    for col, members in (selections or {}).items():
        values = [m for m in members if m is not None]
        c = F.col(col).isin(*values) if values else F.lit(False)
        if any(m is None for m in members):
            c = c | F.col(col).isNull()
        cond = cond & c
    return df.where(cond)


def trim_above_percentile(df: DataFrame, col: str, p: float = 0.95, exact: bool = False) -> DataFrame:
    """Keep values strictly below the ``p`` quantile of ``col`` (NULL dropped);
    the threshold is a scalar subquery, approximate unless ``exact``."""
    from tablekit.operators.ordered import exact_quantiles
    if exact:
        threshold = exact_quantiles(df, col, [p], method="lower").select("q0").scalar()
    else:
        threshold = df.agg(F.percentile_approx(col, p, 10000)).scalar()
    return df.where(F.col(col) < threshold)


def slice_between_markers(df: DataFrame, col: str, start: str, end: str, order: str) -> DataFrame:
    """Rows strictly between the first ``start`` marker and the first ``end``
    marker of ``col`` in ``order``. A missing marker is an error."""
    bounds = df.agg(F.min(F.when(F.col(col) == F.lit(start), F.col(order))).alias("a"),
                    F.min(F.when(F.col(col) == F.lit(end), F.col(order))).alias("b")).first()
    if bounds.a is None or bounds.b is None:
        raise CheckFailed(f"marker {start!r} or {end!r} not found in {col}")
    return df.where((F.col(order) > F.lit(bounds.a)) & (F.col(order) < F.lit(bounds.b)))


def propagate_levels(df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """A non-NULL parent overwrites the levels to its right: level k becomes
    the first non-NULL of levels 1..k."""
    cols = {}
    for k in range(1, len(levels)):
        cols[levels[k]] = F.coalesce(*[F.col(levels[j]) for j in range(k + 1)])
    return df.withColumns(cols)


def outline_paths(outline: DataFrame, levels: Sequence[str], order: str,
                  start: str, end: str) -> DataFrame:
    """Indented outline to full paths: cut between the markers (in the first
    level), let a parent overwrite its row's lower levels, then fill each level
    down from the rows above."""
    cut = slice_between_markers(outline, levels[0], start, end, order)
    return forward_fill(propagate_levels(cut, levels), list(levels), [order])


def split_explode(df: DataFrame, col: str, sep: str, out: str, strip: bool = True) -> DataFrame:
    """One row per item of the separated list in ``col`` (kept). Repeated and
    empty items stay; a NULL list gives one row with NULL. Leading spaces are
    removed from each item when ``strip``."""
    items = df.select("*", F.explode_outer(F.split(F.col(col), re.escape(sep), -1)).alias(out))
    return items.withColumn(out, strip_leading(out)) if strip else items


def remap_values(df: DataFrame, col: str, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Ordered whole-value replacement (each rule sees the previous rule's
    output), compiled into one lookup; unmatched values pass through."""
    final = {}
    for s0 in {s for s, _ in rules}:
        v = s0
        for s, t in rules:
            if v == s:
                v = t
        final[s0] = v
    if not final:
        return df
    m = F.create_map(*[F.lit(x) for kv in sorted(final.items()) for x in kv])
    return df.withColumn(col, F.coalesce(F.element_at(m, F.col(col)), F.col(col)))


def remap_substrings(df: DataFrame, col: str, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Ordered literal replacement of every occurrence (no patterns)."""
    c: Column = F.col(col)
    for s, t in rules:
        c = F.replace(c, F.lit(s), F.lit(t))
    return df.withColumn(col, c)
