"""Record migration between two support tools: mapping rules, merging, export.

Records carry ``id, Channel, Language, CustomFields, Duration (HH:MM:SS),
PointsGained``. Mapping rules are a small ordered table
``(rule_no, field, source, target)``: each rule applies to the output of the
previous one, so ``a -> b`` then ``b -> c`` maps ``a`` to ``c``. ``CustomFields``
rules replace every literal occurrence of the source text; other fields replace
whole, exactly equal values.

The rule table is the only thing brought to the driver: it is compiled into one
projection (whole-value rules composed into a single lookup map, text rules
folded into chained literal replacements), so records are mapped in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions import duration_text_seconds, format_seconds
from tablekit.operators.ordered import held_rows
from tablekit.operators.quality import CheckFailed, check_schema, require
from tablekit.sources.sinks import write_csv

# Fields that rules may name; fields whose rules replace text inside values.
FIELDS = ("Channel", "Language", "CustomFields")
TEXT_RULE_FIELDS = ("CustomFields",)
GROUP_KEYS = ("id", "Channel", "Language", "CustomFields")
EXPECTED_SCHEMA = ("id bigint, Channel string, Language string, CustomFields string, Duration string, "
                   "PointsGained bigint, TotalPointsGained bigint")
ITEM_SEPARATOR = ";"
# Two or more digits of hours; how the written file tells NULL from an empty text.
DURATION_SHAPE = r"\A\d{2,}:[0-5]\d:[0-5]\d\z"
NULL_MARK = "\\N"


def _rule_list(rules: DataFrame) -> list[tuple[str, str, str]]:
    """The ordered rules; an unknown field is an error."""
    rows = rules.orderBy("rule_no").select("field", "source", "target").collect()
    unknown = sorted({r.field for r in rows if r.field not in FIELDS})
    if unknown:
        raise CheckFailed(f"rules name unknown fields: {unknown}")
    return [(r.field, r.source, r.target) for r in rows]


def _compose(pairs: Sequence[tuple[str, str]]) -> dict[str, str]:
    """Whole-value rules applied in order, as one lookup from first to last value."""
    final = {}
    for start in {s for s, _ in pairs}:
        v = start
        for s, t in pairs:
            if v == s:
                v = t
        final[start] = v
    return final


def compile_rules(rules: DataFrame) -> dict[str, Column]:
    """One column expression per field implementing the ordered rules."""
    rule_list = _rule_list(rules)
    exprs = {}
    for field in FIELDS:
        pairs = [(s, t) for f, s, t in rule_list if f == field]
        col = F.col(field)
        if not pairs:
            exprs[field] = col
        elif field in TEXT_RULE_FIELDS:
            for s, t in pairs:
                col = F.replace(col, F.lit(s), F.lit(t))
            exprs[field] = col
        else:
            lookup = _compose(pairs)
            m = F.create_map(*[F.lit(x) for kv in sorted(lookup.items()) for x in kv])
            exprs[field] = F.coalesce(F.element_at(m, col), col)
    return exprs


def map_records(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Mapped records; Duration normalised to ``HH:MM:SS`` (hours unbounded)."""
    exprs = compile_rules(rules)
    parsed = records.select(
        F.col("id").cast("long").alias("id"),
        *[exprs[f].alias(f) for f in FIELDS],
        duration_text_seconds("Duration").alias("_seconds"),
        F.col("PointsGained").cast("long").alias("PointsGained"))
    return parsed.select("id", *FIELDS, format_seconds("_seconds").alias("Duration"), "PointsGained")


def group_records(mapped: DataFrame) -> DataFrame:
    """Merge records that became equal: sum duration and points per (id and
    values); add each id's total points. Rows with a NULL key are dropped."""
    kept = mapped.where(F.col("id").isNotNull() & F.col("Channel").isNotNull()
                        & F.col("Language").isNotNull() & F.col("CustomFields").isNotNull())
    seconds = duration_text_seconds("Duration")
    grouped = kept.groupBy(*GROUP_KEYS).agg(F.sum(seconds).alias("_seconds"),
                                            F.sum("PointsGained").cast("long").alias("PointsGained"))
    totals = kept.groupBy("id").agg(F.sum("PointsGained").cast("long").alias("TotalPointsGained"))
    return (grouped.join(totals, "id")
            .select(*GROUP_KEYS, format_seconds("_seconds").alias("Duration"), "PointsGained",
                    "TotalPointsGained"))


def unmapped_values(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Source values no rule covers, with the number of records holding each.
    ``CustomFields`` is judged item by item (``key=value`` items split on ``;``)."""
    rule_list = _rule_list(rules)
    spark = records.sparkSession
    covered = spark.createDataFrame([(f, s) for f, s, _ in rule_list], "field string, value string")
    whole = records.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.array(F.col(f)).alias("values"))
        for f in FIELDS if f not in TEXT_RULE_FIELDS] + [
        F.struct(F.lit(f).alias("field"), F.array_distinct(F.split(F.col(f), ITEM_SEPARATOR, -1)).alias("values"))
        for f in TEXT_RULE_FIELDS])).alias("x")).select("x.field", F.explode("x.values").alias("value"))
    return (whole.where(F.col("value").isNotNull())
            .join(F.broadcast(covered.distinct()), ["field", "value"], "left_anti")
            .groupBy("field", "value").agg(F.count(F.lit(1)).alias("records")))


def run_migration(records: DataFrame, rules: DataFrame, out_path: str) -> DataFrame:
    """Check, map, merge, check the schema and write a header CSV to
    ``out_path``. Nothing is written if a check fails. Returns the rows written."""
    require(records.select("Duration"), {
        "Duration is HH:MM:SS": F.col("Duration").isNull()
        | F.col("Duration").rlike(DURATION_SHAPE)})
    result = group_records(map_records(records, rules))
    check_schema(result, EXPECTED_SCHEMA)
    write_csv(result, out_path, null=NULL_MARK)
    return _read_back(records.sparkSession, out_path)


def _read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EXPECTED_SCHEMA).option("header", True).option("nullValue", NULL_MARK).csv(path)


def sheet_rules(rows: DataFrame, sheet: str = "rules") -> DataFrame:
    """Ordered mapping rules from the rows of a sheet: field, old value and new value."""
    return rows.where(F.col("sheet") == sheet).select(
        F.col("row_no").alias("rule_no"), F.col("first_cell").alias("field"), F.col("second_cell").alias("source"),
        F.col("third_cell").alias("target"))


def migrate(records: DataFrame, rules: DataFrame, expected: DataFrame, out_path: str, aside_path: str) -> DataFrame:
    """Migrate ``records`` by ``rules`` to a header CSV at ``out_path``, and write those that
    cannot be read, unchanged, as Parquet to ``aside_path``. Returns the rows migrated.

    A record is set aside if a field that rules may name is NULL or its duration is neither
    NULL nor ``HH:MM:SS``. The others are merged by id and mapped values; missing durations
    and points count as zero. Nothing is written if a rule names an unknown field, if the
    result's columns differ from those of ``expected`` in name, order or type, or if the
    records and points migrated and set aside do not add up to the input.

    The records are read once, into the shared checkpoint folder, from where both outputs
    are made.
    """
    mapping = compile_rules(rules)
    readable = F.coalesce(F.col("Duration").rlike(DURATION_SHAPE), F.lit(True))
    for field in FIELDS:
        readable = readable & F.col(field).isNotNull()
    held = records.withColumn("_readable", readable).transform(held_rows)
    mapped = held.where("_readable").select(
        F.col("id").cast("long").alias("id"), *[mapping[f].alias(f) for f in FIELDS],
        F.coalesce(duration_text_seconds("Duration"), F.lit(0)).alias("_seconds"),
        F.coalesce(F.col("PointsGained").cast("long"), F.lit(0)).alias("PointsGained"))
    merged = mapped.groupBy(*GROUP_KEYS).agg(F.sum("_seconds").alias("_seconds"), F.sum("PointsGained").alias("PointsGained"),
                                             F.count(F.lit(1)).alias("_records"))
    totals = merged.groupBy(F.col("id").alias("_id")).agg(F.sum("PointsGained").alias("TotalPointsGained"))
    result = merged.join(totals, F.col("id").eqNullSafe(F.col("_id"))).select(
        *GROUP_KEYS, format_seconds("_seconds").alias("Duration"), "PointsGained", "TotalPointsGained", "_records")
    check_schema(result.drop("_records"), expected.schema)
    result = held_rows(result)
    aside = held.where(~F.col("_readable")).drop("_readable")
    _require_accounted(records, result, aside)
    aside.write.mode("overwrite").parquet(aside_path)
    write_csv(result.drop("_records"), out_path, null=NULL_MARK)
    return _read_back(records.sparkSession, out_path)


def _require_accounted(records: DataFrame, result: DataFrame, aside: DataFrame) -> None:
    """Every record, and its points, must be in exactly one of the two outputs."""
    def account(df: DataFrame, rows: Column) -> tuple[int, int]:
        return tuple(df.agg(F.coalesce(rows, F.lit(0)), F.coalesce(F.sum("PointsGained"), F.lit(0))).first())

    whole, left = account(records, F.count(F.lit(1))), account(aside, F.count(F.lit(1)))
    done = account(result, F.sum("_records"))
    if whole != (done[0] + left[0], done[1] + left[1]):
        raise CheckFailed(f"records and points: {whole} given, {done} migrated, {left} set aside")


def load_records(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV of records with durations as text."""
    return spark.read.schema("id bigint, Channel string, Language string, CustomFields string, "
                             "Duration string, PointsGained bigint").option("header", True).csv(path)
