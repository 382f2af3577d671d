"""Session settings and shared storage locations.

Jobs never pick a machine-local folder on their own. Two settings name shared
storage the whole cluster can reach:

* ``spark.checkpoint.dir``: where lineage is cut with ``DataFrame.checkpoint``.
* ``tablekit.output.dir``: where jobs store the tables they publish. When unset,
  ``spark.sql.warehouse.dir`` is used, which is shared on a real cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "tablekit.output.dir"
DATABASE_KEY = "tablekit.database"
DEFAULT_DATABASE = "tablekit"


def build_session(app_name: str = "tablekit", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on.

    UTC session time zone (naive timestamps stay as written), adaptive query
    execution with partition coalescing and skew-join splitting, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
    return value


def output_dir(spark: SparkSession) -> str:
    """Folder under which published tables are written."""
    value = spark.conf.get(OUTPUT_DIR_KEY, None)
    if value:
        return value.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def database(spark: SparkSession) -> str:
    """Catalog namespace that holds published tables."""
    return spark.conf.get(DATABASE_KEY, DEFAULT_DATABASE)
