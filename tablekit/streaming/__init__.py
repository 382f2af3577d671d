"""Incremental loads of an announcement feed into an append-only archive.

Two ways to keep an archive of keyword messages up to date:

* ``sync_archive``: a batch run that finds the archive's highest id and
  appends newer matching messages (an empty batch writes nothing).
* ``stream_archive``: a restartable Structured Streaming query over landed feed
  files. Ids already archived are remembered in the query's state store, so a
  re-landed or late row is never archived twice and nothing is skipped across
  stops and restarts (progress lives in the checkpoint folder).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tablekit.functions import contains_ignore_case
from tablekit.operators.quality import check_column_set

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
ARCHIVE_COLUMNS = ("id", "date", "message")
ARCHIVE_SCHEMA = StructType([StructField("id", LongType()), StructField("date", TimestampType()),
                             StructField("message", StringType())])


def high_water_mark(archive: DataFrame) -> Column:
    """Largest archived id, 0 for an empty archive (a scalar subquery)."""
    return archive.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()


def new_messages(feed: DataFrame, keyword: str, min_id, now, days: int = 31,
                 first_load: Column | bool | None = None) -> DataFrame:
    """Keyword matches (ignoring case; NULL text never matches) with an id above
    ``min_id``. Only on the first load (``min_id`` = 0) are messages older than
    ``now - days`` left out. One row per id: the version whose text sorts last."""
    min_id_col = min_id if isinstance(min_id, Column) else F.lit(min_id)
    now_col = now if isinstance(now, Column) else F.lit(now)
    cutoff = now_col - F.make_dt_interval(F.lit(days))
    first = (min_id_col == F.lit(0)) if first_load is None else F.lit(first_load)
    selected = feed.where(contains_ignore_case("message", keyword) & (F.col("id") > min_id_col)
                          & (~first | (F.col("date") >= cutoff)))
    return (selected.groupBy("id").agg(F.max_by(F.struct("date", "message"), F.col("message")).alias("v"))
            .select("id", F.col("v.date").alias("date"), F.col("v.message").alias("message")))


def sync_archive(feed: DataFrame, archive_path: str, keyword: str = "btc", now=None,
                 days: int = 31) -> DataFrame:
    """Append new keyword messages to the Parquet archive at ``archive_path``.

    The archive must have exactly the columns id, date and message. Returns the
    rows selected for appending, in id order. Nothing is written when none is
    selected. ``now`` defaults to the latest message date in the feed.
    """
    from tablekit.operators.ordered import ensure_checkpoint_dir

    spark = feed.sparkSession
    ensure_checkpoint_dir(spark)
    archive = _read_archive(spark, archive_path)
    check_column_set(archive, ARCHIVE_COLUMNS)
    if now is None:
        now = feed.agg(F.max("date")).scalar()
    batch = new_messages(feed, keyword, high_water_mark(archive), now, days)
    # Fix the batch before writing: the mark must not move while it is appended.
    batch = batch.checkpoint(eager=True)
    if batch.isEmpty():
        return batch.orderBy("id")
    batch.repartitionByRange("id").sortWithinPartitions("id") \
        .select(*ARCHIVE_COLUMNS).write.mode("append").parquet(archive_path)
    return batch.orderBy("id")


def _read_archive(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.parquet(path)  # with the columns it has, which the caller checks
    except Exception as err:
        if any(told in str(err) for told in ("PATH_NOT_FOUND", "does not exist", "UNABLE_TO_INFER_SCHEMA")):
            return spark.createDataFrame([], ARCHIVE_SCHEMA)
        raise


def stream_archive(spark: SparkSession, landing: str, archive_path: str, checkpoint: str,
                   keyword: str = "btc", file_glob: str | None = None,
                   schema: StructType = ARCHIVE_SCHEMA):
    """Start the archiving stream and return the ``StreamingQuery``.

    Files landing in ``landing`` are read once each (the checkpoint records
    which). Matching rows are de-duplicated by id against every id seen so far
    (state kept per id, partitioned across tasks, without a watermark so late
    rows still count) and appended to the Parquet archive, whose commit log
    makes each micro-batch land exactly once. Run with ``availableNow`` to
    process what has landed and stop.

    The ids seen are kept by RocksDB, outside the heap, and each batch saves only its changes
    to them. A checkpoint made with another store goes on with that one.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    rows = reader.load(landing).select(*ARCHIVE_COLUMNS)
    matches = rows.where(contains_ignore_case("message", keyword)).dropDuplicates(["id"])
    writer = (matches.writeStream.format("parquet").option("path", archive_path)
              .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True))
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    try:  # a query keeps the settings that hold when it starts
        for key, value in STATE_STORE.items():
            spark.conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def feed_checks(feed: DataFrame) -> DataFrame:
    """Feed problems as ``(check_name, violations)``, only checks that fail:
    repeated ids, ids seen with different texts, missing texts and ids whose
    date is earlier than the date of some smaller id."""
    from tablekit.operators.ordered import with_row_no, _PART
    from pyspark.sql import Window

    per_text = feed.groupBy("id", "message").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_text.groupBy("id").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("texts"))
    basic = per_id.agg(F.sum(F.col("rows") - 1).alias("repeated_id"),
                       F.count_if(F.col("texts") > 1).alias("edited_id"))
    nulls = feed.agg(F.count_if(F.col("message").isNull()).alias("null_message"))
    # Ids in order with the largest date of any smaller id: a running maximum over
    # balanced ranges, plus the maxima of earlier ranges.
    dates = feed.groupBy("id").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    numbered = with_row_no(dates, ["id"], name="_n", keep_range=True)
    within = numbered.select("*", F.max("hi").over(
        Window.partitionBy(_PART).orderBy("_n").rowsBetween(Window.unboundedPreceding, -1)).alias("_inner"))
    range_max = numbered.groupBy(_PART).agg(F.max("hi").alias("_rmax"))
    before = range_max.select(_PART, F.max("_rmax").over(
        Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)).alias("_outer"))
    prior = within.join(F.broadcast(before), _PART, "left")
    disorder = prior.agg(F.count_if(F.col("lo") < F.greatest(F.col("_inner"), F.col("_outer")))
                         .alias("id_date_disorder"))
    report = None
    for name, frame in (("repeated_id", basic), ("edited_id", basic), ("null_message", nulls),
                        ("id_date_disorder", disorder)):
        part = frame.select(F.lit(name).alias("check_name"),
                            F.coalesce(F.col(name), F.lit(0)).cast("long").alias("violations"))
        report = part if report is None else report.unionByName(part)
    return report.where(F.col("violations") > 0)
