"""Player ratings: cleaning, elite players, positions and how value grows with rating."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.operators.quality import CheckFailed, duplicate_count
from tablekit.operators.reshape import drop_columns_matching
from tablekit.plans.profiling import value_counts

# Column-name fragments of dropped columns (image links, contracts, release clauses).
DROPPED_PATTERNS = ("image", "contract", "release")


def clean_players(players: DataFrame, patterns: Sequence[str] = DROPPED_PATTERNS) -> DataFrame:
    """Drop columns whose name contains a pattern (ignoring case), then rows
    equal in every remaining column."""
    return drop_columns_matching(players, patterns).dropDuplicates()


def require_no_duplicates(players: DataFrame) -> None:
    """Raise ``CheckFailed`` if any player row still repeats."""
    dupes = duplicate_count(players).first().duplicates
    if dupes:
        raise CheckFailed(f"{dupes} duplicate player rows remain")


def elite(players: DataFrame, above: int = 85) -> DataFrame:
    """Players rated strictly above ``above``."""
    return players.where(F.col("overall") > F.lit(above))


def positions(players: DataFrame) -> DataFrame:
    """Players per best position, most first, with a position rank."""
    return value_counts(players, "best_position", out="players")


def value_fit(players: DataFrame) -> DataFrame:
    """Least-squares line of value, and of log value (value > 0), on rating."""
    def fit(df: DataFrame, y, target: str) -> DataFrame:
        x = F.col("overall").cast("double")
        # All are NULL where a constant column or too few players leave them undefined.
        slope = F.try_divide(F.regr_sxy(y, x), F.regr_sxx(y, x))
        corr = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
        return df.agg(F.lit(target).alias("target"), slope.alias("slope"),
                      (F.regr_avgy(y, x) - slope * F.regr_avgx(y, x)).alias("intercept"),
                      (corr * corr).alias("r2"), corr.alias("correlation"),
                      F.regr_count(y, x).alias("n"))

    value = F.col("value_eur").cast("double")
    both = players.where(F.col("value_eur").isNotNull() & F.col("overall").isNotNull())
    positive = players.where((F.col("value_eur") > 0) & F.col("overall").isNotNull())
    return fit(both, value, "value").unionByName(fit(positive, F.ln(value), "log_value"))
