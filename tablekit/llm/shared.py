"""Where operators keep results that later steps read again."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tablekit.operators.ordered import ensure_checkpoint_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """URI of a folder, not yet made, under the cluster's shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex}"


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later steps read the same rows however often they run, also after an
    executor is lost. Spark removes the files with the DataFrame where
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as compressed Parquet to the shared folder and read again; for
    wide rows, or where later steps need only some columns."""
    path = new_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``uri``, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


@contextmanager
def new_file(uri: str) -> Iterator[fs.FileSystem]:
    """A file to write from a task. It appears under its name once it is whole, so a
    repeated task replaces it and no reader meets half a file."""
    store, path = file_system(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    draft = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        yield out
    store.move(draft, path)
