"""Announcement feed: keyword archive (batch and streaming) and feed checks.

Input ``feed_messages``: posts as fetched (``id`` grows with time within a fetch,
``date`` is a UTC instant). Ids can be fetched twice, and a few come back with an
edited text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tablekit import session as tk_session
from tablekit.operators.ordered import ensure_checkpoint_dir
from tablekit.sources.tables import read_input, table_path
from tablekit.streaming import ARCHIVE_SCHEMA, feed_checks, stream_archive, sync_archive

DEFAULT_KEYWORD = "btc"


def _fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared output folder, owned by this run."""
    return f"{tk_session.output_dir(spark)}/{name}/run-{uuid.uuid4().hex}"


def message_archive_sync(spark: SparkSession, root: str, archive_path: str | None = None,
                         keyword: str = DEFAULT_KEYWORD, now=None, days: int = 31) -> DataFrame:
    """Append keyword messages newer than the archive's highest id; returns the
    appended rows in id order. Without ``archive_path`` a new, empty archive is
    started (a first load, limited to the last ``days`` before ``now``; ``now``
    defaults to the feed's latest date)."""
    ensure_checkpoint_dir(spark)
    path = archive_path or _fresh_folder(spark, "message_archive")
    return sync_archive(read_input(spark, root, "feed_messages"), path, keyword, now, days)


def message_feed_checks(spark: SparkSession, root: str) -> DataFrame:
    """Feed problems: repeated ids, edited repeats, missing text, date out of id order."""
    return feed_checks(read_input(spark, root, "feed_messages"))


def message_stream_archive(spark: SparkSession, root: str, keyword: str = DEFAULT_KEYWORD,
                           archive_path: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Run the archiving stream over the landed feed file(s) until everything
    landed is processed, then return the archive."""
    base = _fresh_folder(spark, "message_stream")
    table = table_path(root, "feed_messages")
    # A table stored as a folder is streamed itself. Spark does not stream a single
    # file, so for one its folder is streamed and the other files are left out.
    landed = spark.read.schema(ARCHIVE_SCHEMA).parquet(table).inputFiles()
    single = len(landed) == 1 and landed[0].endswith(table_path("", "feed_messages"))
    archive = archive_path or f"{base}/archive"
    query = stream_archive(spark, root if single else table, archive, checkpoint or f"{base}/checkpoint", keyword,
                           file_glob=table_path("", "feed_messages").lstrip("/") if single else None)
    query.awaitTermination()
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive)
