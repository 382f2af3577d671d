"""Dialysis machine telemetry: treatments, operating hours, warnings, alarms.

Inputs: ``machine_readings`` (hourly readings per machine), ``machine_info``
(manufacturer, location and model per machine; some machines are missing, a few
are listed twice) and ``maintenance_log``. NaN in a floating reading is treated
as a missing value throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions import money, nan_to_null
from tablekit.operators.ordered import forward_fill, with_position, with_running_totals
from tablekit.operators.quality import describe_numeric, profile_columns
from tablekit.sources.tables import read_input

READING_COLUMNS = ("machine_id", "date", "num_treatments", "num_warnings", "hours_of_operation",
                   "sensor_data", "alarms")
DEFAULT_MACHINE = "DM-0000101"


def clean_readings(readings: DataFrame) -> DataFrame:
    """Readings with NaN turned into NULL in the floating columns."""
    return readings.select(
        "machine_id", "date", "num_treatments", "num_warnings",
        nan_to_null("hours_of_operation").alias("hours_of_operation"),
        nan_to_null("sensor_data").alias("sensor_data"), "alarms")


def detailed(readings: DataFrame, info: DataFrame) -> DataFrame:
    """Every reading with its machine's manufacturer, location and model (left
    join: a machine listed twice repeats its readings, an unknown one gets
    NULLs). The planner broadcasts the details when their size, checked at run
    time, is small."""
    details = info.select("machine_id", "manufacturer", "location", "model")
    return clean_readings(readings).join(details, "machine_id", "left") \
        .select(*READING_COLUMNS, "manufacturer", "location", "model")


def daily_treatments(readings: DataFrame) -> DataFrame:
    """Mean treatments per reading for each calendar day."""
    return (readings.groupBy(F.to_date("date").alias("day"))
            .agg(F.avg("num_treatments").alias("avg_treatments")))


def _per_machine_then_details(readings: DataFrame, info: DataFrame, keys: list[str], measure) -> DataFrame:
    """Sum ``measure`` per machine first (partial aggregation, so a busy machine
    is combined on every task), then attach the detail rows. A machine listed
    ``k`` times with the same ``keys`` contributes its sum ``k`` times, exactly
    as summing after a row-level left join would; machines without details get
    NULL keys."""
    sums = clean_readings(readings).groupBy("machine_id").agg(measure.alias("_sum"))
    details = info.groupBy("machine_id", *keys).agg(F.count(F.lit(1)).alias("_copies"))
    return (sums.join(details, "machine_id", "left")
            .select("machine_id", *keys, (F.col("_sum") * F.coalesce("_copies", F.lit(1))).alias("_total")))


def top_hours(readings: DataFrame, info: DataFrame, k: int = 5) -> DataFrame:
    """Machines (with manufacturer and location) by total operating hours."""
    joined = _per_machine_then_details(readings, info, ["manufacturer", "location"],
                                       F.sum(money("hours_of_operation")))
    totals = (joined.groupBy("machine_id", "manufacturer", "location")
              .agg(F.sum("_total").cast("double").alias("total_hours")))
    order = [F.col("total_hours").desc_nulls_last(), F.col("machine_id").asc_nulls_last(),
             F.col("manufacturer").asc_nulls_last(), F.col("location").asc_nulls_last()]
    top = totals.orderBy(*order).limit(k)
    return (with_position(top, order, "rank", bounded=True)
            .select(F.col("rank").cast("int").alias("rank"), "machine_id", "manufacturer",
                    "location", "total_hours"))


def alarm_maintenance(readings: DataFrame, maintenance: DataFrame,
                      lo: str = "2024-03-01 00:00:00", hi: str = "2024-03-31 00:00:00") -> DataFrame:
    """Maintenance rows, inside the window, of the machine with the most
    readings carrying an alarm in that window (ties: smallest id)."""
    lo_ts, hi_ts = F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz")
    top = (readings.where(F.col("date").between(lo_ts, hi_ts) & F.col("alarms").isNotNull())
           .groupBy("machine_id").agg(F.count(F.lit(1)).alias("alarms"))
           .orderBy(F.col("alarms").desc(), F.col("machine_id").asc()).limit(1)
           .select("machine_id"))
    return (maintenance.where(F.col("date").between(lo_ts, hi_ts))
            .join(F.broadcast(top), "machine_id", "left_semi")
            .select("machine_id", "date", "maintenance_type", "notes"))


def sensor_series(readings: DataFrame, machine: str = DEFAULT_MACHINE) -> DataFrame:
    """One machine's mean sensor value per timestamp (NaN as missing)."""
    return (clean_readings(readings).where(F.col("machine_id") == F.lit(machine))
            .groupBy("date").agg(F.avg("sensor_data").alias("sensor_value")))


def warnings_by_model(readings: DataFrame, info: DataFrame) -> DataFrame:
    """Total warnings per machine and model, largest first; groups with a NULL
    machine or model are left out. Readings are summed per machine before the
    details are attached."""
    joined = _per_machine_then_details(readings, info, ["model"], F.sum("num_warnings"))
    totals = (joined.where(F.col("machine_id").isNotNull() & F.col("model").isNotNull())
              .groupBy("machine_id", "model")
              .agg(F.coalesce(F.sum("_total"), F.lit(0)).cast("long").alias("total_warnings")))
    ranked = with_position(totals, [F.col("total_warnings").desc(), F.col("machine_id").asc(),
                                    F.col("model").asc()])
    return ranked.select(F.col("position").cast("int").alias("position"), "machine_id", "model",
                         "total_warnings")


def treatments(readings: DataFrame) -> DataFrame:
    """Total treatments per machine, 0 when all are missing."""
    return (readings.groupBy("machine_id")
            .agg(F.coalesce(F.sum("num_treatments"), F.lit(0)).cast("long").alias("total_treatments")))


def maintenance_effect(readings: DataFrame, maintenance: DataFrame, days: int = 7) -> DataFrame:
    """Per type of maintenance: readings, and those with an alarm, in the ``days`` before
    and the ``days`` from each maintenance on. A reading near several maintenances counts
    for each; repeated rows of both tables count.

    Readings are summed up along machine and time. The readings of an interval are then the
    difference of the totals at its ends, so each maintenance asks for three totals and is
    never joined with the readings around it.
    """
    counts = readings.groupBy("machine_id", "date").agg(F.count(F.lit(1)).alias("readings"), F.count("alarms").alias("alarms"))
    span = F.make_dt_interval(F.lit(days))
    ends = [(F.col("date") - span, 0, -1, 0), (F.col("date"), 1, 1, -1), (F.col("date") + span, 0, 0, 1)]
    signs = ("maintenances", "before", "after")
    asked = (maintenance.select("machine_id", "maintenance_type", F.explode(F.array(*[
        F.struct(at.alias("date"), *[F.lit(x).cast("long").alias(c) for c, x in zip(signs, values)]) for at, *values in ends])).alias("x"))
        .groupBy("machine_id", "maintenance_type", "x.date").agg(*[F.sum(f"x.{c}").alias(c) for c in signs]))
    # At equal times the question comes first, as a total holds only earlier readings.
    line = asked.withColumn("is_reading", F.lit(False)).unionByName(counts.withColumn("is_reading", F.lit(True)), allowMissingColumns=True)
    totals = with_running_totals(line, ["machine_id", "date", "is_reading", "maintenance_type"],
                                 {"readings_so_far": "readings", "alarms_so_far": "alarms"}).where(~F.col("is_reading"))
    found = totals.groupBy("maintenance_type").agg(F.sum("maintenances").alias("maintenances"), *[
        F.sum(F.col(side).cast("decimal(10,0)") * F.col(f"{what}_so_far").cast("decimal(20,0)")).cast("long").alias(f"{what}_{side}")
        for side in ("before", "after") for what in ("readings", "alarms")])

    def share(side: str):
        return (F.col(f"alarms_{side}") / F.nullif(F.col(f"readings_{side}"), F.lit(0))).alias(f"alarm_share_{side}")

    return found.select("maintenance_type", "maintenances", "readings_before", "alarms_before", share("before"),
                        "readings_after", "alarms_after", share("after"))


def daily_sensor(readings: DataFrame) -> DataFrame:
    """One row for every machine and calendar day from its first reading to its last: the
    number of readings and the mean sensor value, or that of the machine's nearest earlier
    day with one."""
    days = clean_readings(readings).groupBy("machine_id", F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("sensor_data").alias("sensor_value"))
    calendar = days.groupBy("machine_id").agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        "machine_id", F.explode(F.sequence("first", "last")).alias("day"))
    whole = calendar.join(days, ["machine_id", "day"], "left").select(
        "machine_id", "day", F.coalesce("readings", F.lit(0)).alias("readings"), "sensor_value")
    return forward_fill(whole, ["sensor_value"], ["day"], ["machine_id"])


def monthly_alarms(readings: DataFrame) -> DataFrame:
    """Per machine and month with readings: those with an alarm and the commonest alarm code
    (of equally common ones the first by name). Codes are counted before they are compared."""
    per_code = readings.groupBy("machine_id", F.trunc("date", "month").alias("month"), "alarms").agg(F.count("alarms").alias("n"))
    best = F.min(F.when(F.col("alarms").isNotNull(), F.struct(-F.col("n"), F.col("alarms").alias("code"))))
    return per_code.groupBy("machine_id", "month").agg(F.sum("n").alias("alarm_readings"), best["code"].alias("top_alarm"))


# --- jobs ---------------------------------------------------------------------------------

def _readings(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "machine_readings")


def _detail(spark: SparkSession, root: str) -> DataFrame:
    return detailed(_readings(spark, root), read_input(spark, root, "machine_info"))


def machine_readings_detailed(spark: SparkSession, root: str) -> DataFrame:
    """All readings with machine details attached (NaN as NULL)."""
    return _detail(spark, root)


def machine_daily_treatments(spark: SparkSession, root: str) -> DataFrame:
    """Mean treatments per reading for each day present."""
    return daily_treatments(_readings(spark, root))


def machine_top_hours(spark: SparkSession, root: str) -> DataFrame:
    """Five machines with the most operating hours, with manufacturer and location."""
    return top_hours(_readings(spark, root), read_input(spark, root, "machine_info"))


def machine_alarm_maintenance(spark: SparkSession, root: str) -> DataFrame:
    """March maintenance records of the machine with most alarm readings in March."""
    return alarm_maintenance(_readings(spark, root), read_input(spark, root, "maintenance_log"))


def machine_sensor_series(spark: SparkSession, root: str, machine: str = DEFAULT_MACHINE) -> DataFrame:
    """One machine's sensor value over time, equal timestamps averaged."""
    return sensor_series(_readings(spark, root), machine)


def machine_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Total warnings per machine and model, largest first."""
    return warnings_by_model(_readings(spark, root), read_input(spark, root, "machine_info"))


def machine_treatments(spark: SparkSession, root: str) -> DataFrame:
    """Total treatments per machine."""
    return treatments(_readings(spark, root))


def machine_readings_profile(spark: SparkSession, root: str) -> DataFrame:
    """n, mean, sample deviation, min, exact quartiles and max of each numeric
    reading column."""
    return describe_numeric(_readings(spark, root),
                            ["num_treatments", "num_warnings", "hours_of_operation", "sensor_data"])


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Shape and per-column type, non-null, null and NaN counts of the readings."""
    return profile_columns(_readings(spark, root))


def machine_maintenance_effect(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Share of readings with an alarm in the week before and the week after, per type of
    maintenance."""
    return maintenance_effect(_readings(spark, root), read_input(spark, root, "maintenance_log"), days)


def machine_daily_sensor(spark: SparkSession, root: str) -> DataFrame:
    """Gapless daily sensor value of every machine."""
    return daily_sensor(_readings(spark, root))


def machine_monthly_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Readings with an alarm and the most frequent alarm code, per machine and month."""
    return monthly_alarms(_readings(spark, root))
