"""Readers: Parquet, CSV and catalog tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    """Location of one raw table: ``root/name.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Scan one raw Parquet table under ``root``; optionally keep only ``columns``.

    Selecting early is not needed for pruning (Catalyst prunes anyway) but keeps
    the job's contract with its input visible.
    """
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_parquet(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Parquet scan of one or many paths (files, folders or globs)."""
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.parquet(*paths)


def read_csv(spark: SparkSession, paths: str | Iterable[str],
             schema: StructType | str | None = None, **options) -> DataFrame:
    """Header CSV. With ``schema`` the types are declared; without it they are
    inferred, which costs an extra pass over the files. A UTF-8 byte-order mark
    and CRLF line ends are handled by the CSV source."""
    reader = spark.read.option("header", True).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(paths if isinstance(paths, str) else list(paths))


def read_csv_raw(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Header CSV with every column kept as text and ``"`` as the escape."""
    return (spark.read.option("header", True).option("escape", '"')
            .csv(paths if isinstance(paths, str) else list(paths)))


def load_csv_typed(spark: SparkSession, path: str, ddl: str,
                   required: Sequence[str] = ()) -> DataFrame:
    """Load a header CSV by position into a declared schema.

    File sources do not enforce ``NOT NULL``; the ``required`` columns are checked
    in one aggregate pass and the load fails if any of them holds a NULL or a
    value that does not fit its declared type.
    """
    from tablekit.operators.quality import require

    df = (spark.read.option("header", True).option("mode", "PERMISSIVE")
          .schema(ddl).csv(path))
    if required:
        require(df, {f"{c} is not null": F.col(c).isNotNull() for c in required})
    return df


def list_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    """The catalog's tables as a DataFrame (name, namespace, type)."""
    rows = spark.catalog.listTables(database) if database else spark.catalog.listTables()
    return spark.createDataFrame(
        [(t.name, ".".join(t.namespace or []), t.tableType) for t in rows],
        "name string, namespace string, table_type string")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table by name."""
    return spark.table(name)
