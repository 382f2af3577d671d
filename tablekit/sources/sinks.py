"""Writers: published tables, CSV, JDBC and multi-table data sets.

A published table is Parquet under the shared output folder
(``tablekit.session.output_dir``), registered in the catalog so that it can be
queried by name. Writes replace the earlier version.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DayTimeIntervalType, DoubleType, FloatType

from tablekit import session as tk_session
from tablekit.operators.quality import CheckFailed


def ensure_database(spark: SparkSession, name: str, reset: bool = False) -> str:
    """Create a namespace if absent; with ``reset`` drop and recreate it."""
    if reset:
        spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    return name


def replace_table(df: DataFrame, name: str, partition_by: Sequence[str] = (),
                  path: str | None = None) -> DataFrame:
    """Store ``df`` as the queryable table ``name``, replacing the old one.

    The table is external Parquet at ``path`` (default: ``<output dir>/<name>``)
    so that a later run in a new session can overwrite it. Returns a scan of the
    stored table.
    """
    spark = df.sparkSession
    db = ensure_database(spark, tk_session.database(spark))
    location = path or f"{tk_session.output_dir(spark)}/{db}/{name}"
    qualified = f"`{db}`.`{name}`"
    writer = df.write.mode("overwrite").format("parquet").option("path", location)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(qualified)
    return spark.table(qualified)


def publish_checked(df: DataFrame, name: str, rows: int) -> DataFrame:
    """Store ``df`` as the table ``name`` if it has exactly ``rows`` rows.

    The rows are written to a folder of their own and counted there. On a difference that
    folder is removed and the job fails, so the table keeps its earlier rows; otherwise the
    table moves to the new folder. Folders of earlier versions stay for their readers.
    """
    spark = df.sparkSession
    db = ensure_database(spark, tk_session.database(spark))
    location = f"{tk_session.output_dir(spark)}/{db}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(location)
    written = spark.read.schema(df.schema).parquet(location).count()
    if written != rows:
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        raise CheckFailed(f"{name} has {written} rows, its inputs {rows}")
    spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{name}`")
    spark.catalog.createTable(f"{db}.{name}", path=location, source="parquet", schema=df.schema)
    return spark.table(f"`{db}`.`{name}`")


def create_table_as(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Drop ``name`` if present, then materialise ``query`` into it."""
    return replace_table(spark.sql(query), name)


def insert_select(table: str, df: DataFrame) -> None:
    """Append ``df`` to an existing table, matching columns by position."""
    df.write.insertInto(table, overwrite=False)


def _csv_ready(df: DataFrame, decimals: int | None) -> DataFrame:
    """Columns the CSV writer cannot print as wanted are formatted first:
    durations as ``HH:MM:SS`` and, optionally, floats at fixed decimals."""
    from tablekit.functions import format_duration

    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, DayTimeIntervalType):
            c = format_duration(c)
        elif decimals is not None and isinstance(field.dataType, (DoubleType, FloatType)):
            c = F.when(c.isNotNull(), F.format_string(f"%.{decimals}f", c))
        cols.append(c.alias(field.name))
    return df.select(cols)


def write_csv(df: DataFrame, path: str, decimals: int | None = None,
              single_file: bool = False, null: str = "") -> None:
    """Header CSV without an index column, replacing ``path``. NULL is written as ``null``;
    give a mark of its own where empty texts must stay apart from it.

    ``single_file`` funnels the rows through one task; use it only for outputs
    whose size is bounded (reports, mapping tables).
    """
    out = _csv_ready(df, decimals)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).option("nullValue", null).csv(path)


def write_jdbc(df: DataFrame, url: str, table: str,
               properties: Mapping[str, str] | None = None) -> None:
    """Replace a table in an external database over JDBC."""
    df.write.jdbc(url, table, mode="overwrite", properties=dict(properties or {}))


def publish_tables(tables: Mapping[str, DataFrame], root: str,
                   partition_by: Mapping[str, Sequence[str]] | None = None) -> dict[str, str]:
    """Write several named tables as one data set: ``root/<name>`` each, Parquet.

    Returns the path of every table written.
    """
    paths = {}
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        writer = df.write.mode("overwrite")
        parts = (partition_by or {}).get(name)
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(path)
        paths[name] = path
    return paths
