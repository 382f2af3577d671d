"""Landed-file bookkeeping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def landed_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Total bytes landed per entry of ``folder``: an entry is a file directly in
    it or a sub-folder of part files. Only paths and lengths are listed."""
    base = folder.rstrip("/").split("/")[-1]
    try:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
                 .load(folder).select("path", "length"))
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], "name string, found_bytes long")
    name = F.regexp_extract("path", "/" + base.replace(".", r"\.") + r"/([^/]+)", 1)
    return files.groupBy(name.alias("name")).agg(F.sum("length").cast("long").alias("found_bytes"))


def stale_files(spark: SparkSession, manifest: DataFrame, folder: str, force: bool = False) -> DataFrame:
    """Manifest entries (``name``, ``expected_bytes``) whose landed file (or
    folder of part files) under ``folder`` is missing or has another size, as
    ``(name, expected_bytes, found_bytes, reason)``: what to fetch again. File
    contents are never read. With ``force`` every entry is returned."""
    joined = manifest.join(landed_sizes(spark, folder), "name", "left")
    reason = (F.when(F.col("found_bytes").isNull(), F.lit("missing"))
              .when(F.col("found_bytes") != F.col("expected_bytes"), F.lit("size differs"))
              .otherwise(F.lit("forced") if force else F.lit(None)))
    return joined.select("name", "expected_bytes", "found_bytes", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())
