"""Readers and writers: Parquet, CSV, catalog tables, JDBC, workbooks, landed files."""
