"""Named analyses, one module per subject.

Each module has transformations of DataFrames and jobs of the form
``job(spark, root) -> DataFrame`` that read the raw Parquet tables under
``root``. ``reference_sql(name)`` returns independent DuckDB SQL that states what
a job returns, over views named after the raw tables; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``sql/<name>.sql`` beside this package."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of every reference SQL file shipped with the analyses."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
