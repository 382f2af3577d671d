"""Profiling and data-quality checks.

Each profile is computed in a single aggregate pass (partial aggregation on
every task, one small merge), and each check returns a report DataFrame or
raises with the rule that failed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DoubleType, FloatType, NumericType, StringType,
                               StructType, TimestampNTZType, TimestampType)

from tablekit.operators.ordered import exact_quantiles_by


class CheckFailed(ValueError):
    """A data-quality rule was broken; the message names the rules and counts."""


def check_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count the rows that break each rule (a rule is a predicate every row must
    satisfy; NULL counts as broken). One pass; returns ``(rule, violations)``."""
    if not rules:
        return df.sparkSession.createDataFrame([], "rule string, violations bigint")
    counts = df.agg(*[F.count_if(~F.coalesce(pred, F.lit(False))).alias(f"r{i}")
                      for i, pred in enumerate(rules.values())])
    pairs = [F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").cast("long").alias("violations"))
             for i, name in enumerate(rules)]
    return counts.select(F.explode(F.array(*pairs)).alias("x")).select("x.*")


def require(df: DataFrame, rules: Mapping[str, Column]) -> None:
    """Raise ``CheckFailed`` if any row breaks any rule."""
    broken = [(r.rule, r.violations) for r in check_rules(df, rules).collect() if r.violations]
    if broken:
        raise CheckFailed("; ".join(f"{rule}: {n} rows" for rule, n in broken))


def check_schema(df: DataFrame, expected: StructType | str) -> None:
    """Same column names, order and types (nullability ignored); values are not
    compared. Raises ``CheckFailed`` on a difference."""
    if isinstance(expected, str):
        expected = StructType.fromDDL(expected)
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    if got != want:
        raise CheckFailed(f"schema differs: got {got}, expected {want}")


def check_column_set(df: DataFrame, names: Sequence[str]) -> None:
    """Exactly these columns, in any order."""
    if sorted(df.columns) != sorted(names):
        raise CheckFailed(f"columns {sorted(df.columns)} differ from {sorted(names)}")


def row_count(df: DataFrame) -> DataFrame:
    """Number of rows as a one-row frame."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def reconcile_counts(parts: Mapping[str, DataFrame], whole: DataFrame) -> DataFrame:
    """Number of rows of each input and, as ``<output>``, of the output."""
    spark = whole.sparkSession
    counts = None
    for name, part in parts.items():
        c = part.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("part"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    total = whole.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("<output>").alias("part"), "rows")
    if counts is None:
        counts = spark.createDataFrame([], "part string, rows bigint")
    return counts.unionByName(total)


def require_reconciled(parts: Mapping[str, DataFrame], whole: DataFrame) -> None:
    """Raise ``CheckFailed`` unless the output has exactly the inputs' total rows."""
    rows = {r.part: r.rows for r in reconcile_counts(parts, whole).collect()}
    out = rows.pop("<output>")
    if out != sum(rows.values()):
        raise CheckFailed(f"output has {out} rows, inputs {sum(rows.values())}")


def _ddl_type(dtype) -> str:
    return dtype.simpleString()


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column, in table order: type as written in DDL, table rows, non-NULL,
    NULL and NaN counts (NaN counts as non-NULL). One aggregate pass."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count(F.col(f"`{f.name}`")).alias(f"nn{i}"))
        if isinstance(f.dataType, (DoubleType, FloatType)):
            aggs.append(F.count_if(F.isnan(F.col(f"`{f.name}`"))).alias(f"nan{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"nan{i}"))
    stats = df.agg(*aggs)
    rows = [F.struct(F.lit(i + 1).alias("ordinal"), F.lit(f.name).alias("column_name"),
                     F.lit(_ddl_type(f.dataType)).alias("data_type"),
                     F.col("_rows").alias("rows"), F.col(f"nn{i}").cast("long").alias("non_null"),
                     (F.col("_rows") - F.col(f"nn{i}")).cast("long").alias("nulls"),
                     F.col(f"nan{i}").cast("long").alias("nans"))
            for i, f in enumerate(fields)]
    return stats.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def null_counts(df: DataFrame) -> DataFrame:
    """Missing cells per column and in total, as ``(column_name, nulls)``."""
    cols = df.columns
    stats = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("long").alias("nulls"))
            for i, c in enumerate(cols)]
    rows.append(F.struct(F.lit("<total>").alias("column_name"),
                         sum((F.col(f"n{i}") for i in range(len(cols))), F.lit(0)).cast("long").alias("nulls")))
    return stats.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def nan_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """NaN (not NULL) per floating column, as ``(column_name, nans)``."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    stats = df.agg(*[F.count_if(F.isnan(F.col(c))).alias(f"n{i}") for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("long").alias("nans"))
            for i, c in enumerate(cols)]
    return stats.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def rows_with_nulls(df: DataFrame) -> DataFrame:
    """Rows with a NULL in any column, unchanged."""
    cond = F.lit(False)
    for c in df.columns:
        cond = cond | F.col(f"`{c}`").isNull()
    return df.where(cond)


def _row_digest(df: DataFrame) -> list[Column]:
    """Few bytes to group equal rows by, however wide ``df`` is: a digest of all texts,
    numbers and times. Columns of other types (nested, binary, collated text) follow as they are.

    The digest is the first half of the SHA-256 of a text that differs whenever the values
    do: numbers, times and the lengths of texts, none of which contains a comma, and then the
    texts. Among 10^12 different rows, two share a digest with a chance below 10^-14.
    """
    short, texts, others = [], [], []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.dataType == StringType():
            short.append(F.octet_length(c))
            texts.append(F.coalesce(c, F.lit("")))
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            short.append(c + F.lit(0.0))  # -0.0 equals 0.0
        elif isinstance(f.dataType, TimestampType):
            short.append(F.unix_micros(c))  # as text, an hour repeats when clocks go back
        elif isinstance(f.dataType, (NumericType, BooleanType, DateType, TimestampNTZType)):
            short.append(c)
        else:
            others.append(c)
    values = F.concat(F.concat_ws(",", *[F.coalesce(c.cast("string"), F.lit("")) for c in short]), F.lit(","), *texts)
    return [F.substring(F.unhex(F.sha2(values, 256)), 1, 16).alias("_tk_digest"), *others]


def duplicate_count(df: DataFrame, name: str | None = None) -> DataFrame:
    """Rows that repeat an earlier row: ``rows - distinct rows``. NULL equals NULL and NaN
    equals NaN. Rows are compared by digest, so that their texts are not shuffled."""
    distinct = df.groupBy(*_row_digest(df)).agg(F.count(F.lit(1)).alias("_tk_n")) \
        .agg(F.count(F.lit(1)).alias("d"), F.sum("_tk_n").alias("n"))
    out = distinct.select(F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("rows"),
                          (F.coalesce(F.col("n"), F.lit(0)) - F.col("d")).cast("long").alias("duplicates"))
    if name is not None:
        out = out.select(F.lit(name).alias("table_name"), "rows", "duplicates")
    return out


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: n, mean, sample standard deviation, min, exact
    linearly interpolated quartiles, max. NaN is treated as NULL. One aggregate
    pass for the moments and one ranking pass for the quartiles of all columns."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]

    def value(c: str) -> Column:
        v = F.col(f"`{c}`").cast("double")
        if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
            v = F.when(~F.isnan(v), v)
        return v

    return _describe(df, cols, value, lambda c: c)


def _describe(df: DataFrame, cols: Sequence[str], value, back, with_spread: bool = True) -> DataFrame:
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("ordinal"), F.lit(c).alias("column_name"), value(c).alias("v"))
        for i, c in enumerate(cols)])).alias("x")).select("x.*")
    moments = [F.count("v").alias("n"), F.min("v").alias("min"), F.max("v").alias("max")]
    if with_spread:
        moments += [F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev")]
    else:
        moments += [(F.sum(F.col("v").cast("decimal(38,0)")) / F.count("v")).alias("mean")]
    stats = long.groupBy("ordinal", "column_name").agg(*moments)
    qs = exact_quantiles_by(long.select("ordinal", "v"), "ordinal", "v", [0.25, 0.5, 0.75])
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)], "ordinal int, column_name string")
    joined = (names.join(stats, ["ordinal", "column_name"], "left").join(qs, "ordinal", "left")
              .orderBy("ordinal"))
    out = [F.col("column_name"), F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
           back(F.col("mean")).alias("mean")]
    if with_spread:
        out.append(F.col("stddev"))
    out += [back(F.col("min")).alias("min"), back(F.col("q0")).alias("q25"), back(F.col("q1")).alias("q50"),
            back(F.col("q2")).alias("q75"), back(F.col("max")).alias("max")]
    return joined.select(*out)


def _one_row_join(a: DataFrame, b: DataFrame) -> DataFrame:
    """Put two one-row frames side by side (an equi-join on a constant key)."""
    return (a.withColumn("_tk_one", F.lit(1))
            .join(F.broadcast(b.withColumn("_tk_one", F.lit(1))), "_tk_one", "left")
            .drop("_tk_one"))


def describe_temporal(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per date or timestamp column: n, mean, min, quartiles, max, all as naive
    timestamps (dates read as midnight). Statistics are taken on epoch
    microseconds and truncated back to the microsecond."""
    if cols is None:
        cols = [f.name for f in df.schema.fields
                if isinstance(f.dataType, (DateType, TimestampType, TimestampNTZType))]
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

    def value(c: str) -> Column:
        return F.timestamp_diff("MICROSECOND", epoch, F.col(f"`{c}`").cast("timestamp_ntz")).cast("double")

    def back(micros: Column) -> Column:
        return F.timestamp_add("MICROSECOND", F.floor(micros).cast("long"), epoch)

    return _describe(df, cols, value, back, with_spread=False)


def describe_text(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per text column: n, distinct values, the most frequent value (ties by the
    smallest value) and its frequency. Values are counted per (column, value)
    with partial aggregation, so a frequent value never lands in one task
    un-combined."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("ordinal"), F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value"))
        for i, c in enumerate(cols)])).alias("x")).select("x.*").where(F.col("value").isNotNull())
    per_value = long.groupBy("ordinal", "column_name", "value").agg(F.count(F.lit(1)).alias("freq"))
    stats = per_value.groupBy("ordinal", "column_name").agg(
        F.sum("freq").cast("long").alias("n"), F.count(F.lit(1)).cast("long").alias("distinct_values"),
        F.min(F.struct((-F.col("freq")).alias("neg"), F.col("value").alias("value"))).alias("top"))
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)],
                                            "ordinal int, column_name string")
    return (names.join(stats, ["ordinal", "column_name"], "left")
            .select("column_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
                    F.col("top.value").alias("top"), (-F.col("top.neg")).cast("long").alias("freq")))


def summary_percentiles(df: DataFrame, col: str, probs: Sequence[float] = (0.05, 0.25, 0.5, 0.75, 0.95),
                        accuracy: int = 10000) -> DataFrame:
    """n, mean, min, approximate percentiles (relative rank error 1/accuracy),
    max. Bounded memory per task."""
    names = [f"p{int(round(p * 100)):02d}" for p in probs]
    stats = df.agg(F.count(col).alias("n"), F.avg(col).alias("mean"), F.min(col).alias("min"),
                   F.percentile_approx(col, list(probs), accuracy).alias("_p"),
                   F.max(col).alias("max"))
    return stats.select(F.col("n").cast("long").alias("n"), "mean", "min",
                        *[F.col("_p")[i].alias(n) for i, n in enumerate(names)], "max")
