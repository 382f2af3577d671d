"""Project interventions: excerpts, a three-level taxonomy and outcome scores.

Inputs:

* excerpts: ``project_name, all_interventions`` (comma-separated list) and five
  outcome scores;
* an outline: ordered rows with three sparse level columns, holding the
  taxonomy between an ``Interventions`` and an ``Outcomes`` marker row;
* projects: ``project_name, country, start_date, end_date``.

Tables keep their own grain: an intervention counts once per excerpt row, and
the number of projects per intervention is fixed before any report filter
(year or country) is applied, so filters change occurrences but not it. The
taxonomy is matched by equality on its leaf level (a semi-join).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.functions import starts_with_space
from tablekit.operators.joins import relate
from tablekit.operators.quality import require
from tablekit.operators.reshape import outline_paths, split_explode
from tablekit.sources.sinks import publish_tables

# Taxonomy level columns, outcome score columns and the outline marker rows.
LEVELS = ("first_order_code", "second_order_code", "third_order_code")
SCORES = ("business_growth", "improved_access_to_digital_finance", "productivity_increased",
          "improved_effectiveness_and_efficiency", "improved_governance_and_institutional_capacity")
START_MARKER, END_MARKER = "Interventions", "Outcomes"


def intervention_rows(excerpts: DataFrame, check: bool = True) -> DataFrame:
    """One row per listed intervention, leading spaces removed (trailing kept).
    With ``check`` the job first verifies (one pass) that no intervention still
    starts with a space."""
    rows = split_explode(excerpts, "all_interventions", ",", "intervention")
    if check:
        require(rows.select("intervention"),
                {"no leading space": ~F.coalesce(starts_with_space(F.col("intervention")), F.lit(False))})
    return rows


def taxonomy(outline: DataFrame, order: str = "row_no") -> DataFrame:
    """Full three-level paths of the outline, one row per distinct path."""
    return outline_paths(outline, LEVELS, order, START_MARKER, END_MARKER).select(*LEVELS).distinct()


def _in_taxonomy(rows: DataFrame, paths: DataFrame) -> DataFrame:
    leaves = paths.select(F.col(LEVELS[2]).alias("intervention")).distinct()
    return rows.join(leaves, "intervention", "left_semi")


def frequency(rows: DataFrame, paths: DataFrame, projects: DataFrame,
              end_years: tuple[int, int] = (1977, 2024), start_years: tuple[int, int] = (1899, 2023),
              countries: Sequence[str] | None = None) -> DataFrame:
    """Per taxonomy path with at least one occurrence under the filters: the
    occurrences, and distinct projects per intervention at a fixed grain
    (ignoring the filters).

    A project has a row for each of its countries. Its occurrences count once if any of
    these rows passes the filters."""
    cond = (F.year("end_date").between(*end_years)
            & (F.col("start_date").isNull() | F.year("start_date").between(*start_years)))
    if countries is not None:
        cond = cond & F.col("country").isin(*countries)
    passing = projects.where(cond).select("project_name").distinct().withColumn("passes", F.lit(True))
    per_project = _in_taxonomy(rows, paths).groupBy("intervention", "project_name").agg(F.count(F.lit(1)).alias("n"))
    per_intervention = (per_project.join(passing, "project_name", "left").groupBy("intervention").agg(
        F.coalesce(F.sum(F.when(F.col("passes"), F.col("n"))), F.lit(0)).alias("occurrences"),
        F.count("project_name").alias("projects")))
    return (paths.join(per_intervention.where(F.col("occurrences") > 0),
                       paths[LEVELS[2]] == per_intervention["intervention"])
            .select(*LEVELS, "occurrences", "projects"))


def by_country(rows: DataFrame, paths: DataFrame, projects: DataFrame,
               start_years: tuple[int, int] = (1899, 2023)) -> DataFrame:
    """Occurrences of taxonomy interventions per known project country, with the start-year
    filter. A project in several countries counts in each of them, once."""
    kept = projects.where(F.col("country").isNotNull()
                          & (F.col("start_date").isNull() | F.year("start_date").between(*start_years)))
    per_project = _in_taxonomy(rows, paths).groupBy("project_name").agg(F.count(F.lit(1)).alias("n"))
    return relate(per_project, kept, "project_name", ["country"], [F.sum("n").alias("occurrences")])


def scores(rows: DataFrame, paths: DataFrame, enabled: Mapping[str, bool] | None = None) -> DataFrame:
    """Per taxonomy intervention: the mean of each outcome score whose switch is
    on (NULL when off)."""
    switches = {s: True for s in SCORES}
    switches.update(enabled or {})
    return _in_taxonomy(rows, paths).groupBy("intervention").agg(*[
        (F.avg(s) if switches[s] else F.lit(None).cast("double")).alias(f"avg_{s}") for s in SCORES])


def publish(excerpt_rows: DataFrame, paths: DataFrame, projects: DataFrame, root: str) -> DataFrame:
    """Write excerpts, taxonomy and projects together as one data set under
    ``root``; return each table's name, path and row count as read back."""
    written = publish_tables({"excerpts": excerpt_rows, "taxonomy": paths, "projects": projects}, root)
    spark = excerpt_rows.sparkSession
    out = None
    for name, path in written.items():
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(path).alias("path"), "rows")
        out = part if out is None else out.unionByName(part)
    return out
