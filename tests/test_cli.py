"""The command-line runner."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tablekit.__main__ import _jobs, main
from tablekit.functions import serial_to_timestamp


def test_list_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "tickets.ticket_daily_sla" in listed and "billing.billing_usd" in listed
    assert not any(name.split(".")[1].startswith("_") for name in listed)
    assert set(listed) == set(_jobs())


def test_serial_dates(spark):
    df = spark.createDataFrame([("45000.5",), ("0",), (None,)], "s string")
    got = [r.t for r in df.select(serial_to_timestamp("s").alias("t")).collect()]
    assert got == [dt.datetime(2023, 3, 15, 12, 0), dt.datetime(1899, 12, 30), None]
    assert df.select(F.year(serial_to_timestamp("s"))).first()[0] == 2023


def test_run_a_job_to_csv(spark, data_dir, scratch_dir):
    import os
    out = os.path.join(scratch_dir, "sla")
    assert main(["tickets.ticket_counts", os.path.join(data_dir, "sf0.001"), "--out", out, "--format", "csv"]) == 0
    written = spark.read.option("header", True).csv(out).first()
    expected = spark.read.parquet(os.path.join(data_dir, "sf0.001", "ticket_log.parquet")).count()
    assert int(written.nb_records) == expected
    assert spark.range(1).count() == 1
