"""Operators on small inputs built by the tests, against brute-force answers."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

from pyspark.sql import functions as F

from tablekit.operators.aggregate import drill_rollup, mean_by_flags, period_crosstab, two_level_agg
from tablekit.operators.joins import keys_missing_state, state_as_of
from tablekit.operators.sets import except_members, sort_by_list
from tablekit.sources.files import stale_files
from tablekit.sources.workbooks import read_sheets


def _workbook(path, sheet_name, rows):
    """Write a minimal XLSX with inline strings (made up for the test)."""
    def cell(r, c, v):
        ref = f"{chr(65 + c)}{r + 1}"
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
    sheet = "".join(f'<row r="{i + 1}">' + "".join(cell(i, j, v) for j, v in enumerate(row)) + "</row>"
                    for i, row in enumerate(rows))
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rns}><sheets><sheet name="Other" sheetId="1" r:id="rId1"/>'
                   f'<sheet name="{sheet_name}" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData/></worksheet>")
        z.writestr("xl/worksheets/sheet2.xml", f"<worksheet {ns}><sheetData>{sheet}</sheetData></worksheet>")


def test_read_named_sheet_from_many_workbooks(spark, scratch_dir):
    _workbook(os.path.join(scratch_dir, "a.xlsx"), "Orders ", [["order_id", "city"], [1, "ABC"], [2, "XYZ"]])
    _workbook(os.path.join(scratch_dir, "b.xlsx"), "Orders ", [["order_id", "city"], [3, "ABC"]])
    df = read_sheets(spark, os.path.join(scratch_dir, "*.xlsx"), "Orders ", ["order_id", "city"])
    rows = sorted((os.path.basename(r.file), r.row_no, r.order_id, r.city) for r in df.collect())
    assert rows == [("a.xlsx", 0, "1", "ABC"), ("a.xlsx", 1, "2", "XYZ"), ("b.xlsx", 0, "3", "ABC")]


def test_stale_files(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "a.csv"), "w") as f:
        f.write("x\n1\n")
    manifest = spark.createDataFrame([("a.csv", 4), ("b.csv", 10), ("a2.csv", 1)], "name string, expected_bytes long")
    got = {r.name: r.reason for r in stale_files(spark, manifest, scratch_dir).collect()}
    assert got == {"b.csv": "missing", "a2.csv": "missing"}


def test_state_as_of_matches_brute_force(spark):
    ev = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, h), s) for h, s in [(1, "new"), (5, "open"), (9, "solved")]]
                               + [(2, dt.datetime(2024, 1, 1, 6), "new")], "k long, ts timestamp_ntz, st string")
    grid = spark.createDataFrame([(dt.datetime(2024, 1, 1, h),) for h in (0, 3, 5, 7, 12)], "snapshot_at timestamp_ntz")
    got = sorted((r.snapshot_at.hour, r.k, r.st) for r in state_as_of(ev, grid, ["k"], ["ts"], "ts", "st").collect())
    assert got == [(3, 1, "new"), (5, 1, "open"), (7, 1, "open"), (7, 2, "new"), (12, 1, "solved"), (12, 2, "new")]


def test_rollup_levels_and_crosstab(spark):
    df = spark.createDataFrame([("a", "x", 1.0, dt.date(2023, 10, 3)), ("a", None, 2.0, dt.date(2023, 11, 3)),
                                ("b", "y", 4.0, dt.date(2023, 11, 9))], "c string, s string, v double, d date")
    rolled = {(r.level, r.c, r.s): r.total for r in drill_rollup(df, ["c", "s"], [F.sum("v").alias("total")]).collect()}
    assert rolled[(0, None, None)] == 7.0 and rolled[(1, "a", None)] == 3.0 and rolled[(2, "a", None)] == 2.0
    wide = {r.c: (r["2023_10"], r["2023_11"]) for r in period_crosstab(df, ["c"], "d", "v", ["2023-10", "2023-11"]).collect()}
    assert wide == {"a": (1.0, 2.0), "b": (None, 4.0)}


def test_small_operators(spark):
    df = spark.createDataFrame([(1, "x", 1, 0, 2.0), (1, "y", 1, 1, 4.0), (2, "x", 0, 1, 6.0)],
                               "cust long, s string, f1 int, f2 int, v double")
    assert {r.flag: r.v for r in mean_by_flags(df, ["f1", "f2"], ["v"]).collect()} == {"f1": 3.0, "f2": 5.0}
    assert two_level_agg(df, ["cust"], [], "v").first().avg_of_sums == 6.0
    assert [r.s for r in sort_by_list(df, "s", ["y", "x"]).collect()] == ["y", "x", "x"]
    assert [r.cust for r in keys_missing_state(df, "cust", "s", ["y"]).collect()] == [2]
    assert sorted(r.s for r in except_members(df, "s", df.where("s = 'y'")).collect()) == ["x"]


def test_group_sequences(spark):
    from tablekit.operators.ordered import latest_per_key, nth_in_group, sequence_in_group, top_n_per_group
    df = spark.range(0, 600).select((F.col("id") % 3).alias("k"), F.col("id").alias("t"))
    seq = {(r.k, r.t): r.seq for r in sequence_in_group(df, ["k"], ["t"]).collect()}
    assert seq[(0, 0)] == 1 and seq[(0, 3)] == 2 and seq[(2, 599)] == 200
    assert sorted(tuple(r) for r in latest_per_key(df, ["k"], ["t"]).collect()) == [(0, 597), (1, 598), (2, 599)]
    top = top_n_per_group(df, ["k"], [F.col("t").desc()], n=2).select("k", "t").collect()
    assert sorted(tuple(r) for r in top) == [(0, 594), (0, 597), (1, 595), (1, 598), (2, 596), (2, 599)]
    assert sorted(tuple(r) for r in nth_in_group(df, ["k"], ["t"], ["t"], 2).collect()) == [(0, 3), (1, 4), (2, 5)]
    assert sorted(tuple(r) for r in nth_in_group(df, ["k"], ["t"], ["t"], -1).collect()) == [(0, 597), (1, 598), (2, 599)]


def test_grouped_quantiles_keep_a_null_group(spark):
    from tablekit.operators.ordered import exact_quantiles_by
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), (None, 10.0), (None, 20.0), (None, 40.0), ("b", None)],
                               "g string, v double")
    got = {r.g: (r.q0, r.q1) for r in exact_quantiles_by(df, "g", "v", [0.5, 0.25]).collect()}
    assert got == {"a": (2.0, 1.5), None: (20.0, 15.0)}


def test_ranges_stay_balanced_when_one_key_holds_a_third_of_rows(spark):
    from tablekit.operators.ordered import with_row_no
    n = 30_000
    df = spark.range(0, n).select(F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("ticket"),
                                  (F.col("id") * 7919 % 1000).alias("t"))
    numbered = with_row_no(df, ["ticket", "t"], partitions=12, keep_range=True)
    sizes = [r["count"] for r in numbered.groupBy("_tk_part").count().collect()]
    assert sum(sizes) == n and len(sizes) >= 10
    assert max(sizes) <= 2 * n / len(sizes)


def test_sequence_numbers_keep_a_null_key(spark):
    from tablekit.operators.ordered import sequence_in_group
    df = spark.createDataFrame([(None, 2), (None, 1), (5, 7)], "k int, t int")
    got = sorted((r.k is None, r.t, r.seq) for r in sequence_in_group(df, ["k"], ["t"]).collect())
    assert got == [(False, 7, 1), (True, 1, 1), (True, 2, 2)]
