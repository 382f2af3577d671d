"""Loads that must account for every row, on inputs made up for the tests."""

from __future__ import annotations

import datetime as dt
import zipfile

import pytest
from pyspark.sql import functions as F

from tablekit.functions import parse_timestamp_or_null
from tablekit.operators.quality import CheckFailed
from tablekit.plans import interventions, migration, shop, tickets
from tablekit.sources.workbooks import read_sheets

EVENTS = "event_time string, event_type string, brand string, price string"


def test_monthly_load_publishes_nothing_unless_all_rows_arrive(spark, scratch_dir):
    months = {"oct": [("2023-10-01 00:00:00 UTC", "view", "a", "1.5")] * 3 + [("2023-10-31 23:59:59 UTC", "view", None, "12,50")],
              "nov": [("2023-11-01 00:00:00 UTC", "cart", None, "")]}
    for name, rows in months.items():
        spark.createDataFrame(rows, EVENTS).repartition(2).write.parquet(f"{scratch_dir}/in/{name}")
    load = lambda build: sorted(map(tuple, shop.load_months(spark, f"{scratch_dir}/in", "monthly_test", build).collect()))
    assert load(lambda df: df) == [(dt.date(2023, 10, 1), 4, 1, 1), (dt.date(2023, 11, 1), 1, 1, 1)]
    assert spark.table("tablekit.monthly_test").count() == 5
    for wrong in (lambda df: df.where("event_type != 'cart'"), lambda df: df.distinct(), lambda df: df.union(df)):
        with pytest.raises(CheckFailed):
            load(wrong)
        assert spark.table("tablekit.monthly_test").count() == 5


RECORDS = "id long, Channel string, Language string, CustomFields string, Duration string, PointsGained long"
RULES = "rule_no long, field string, source string, target string"


@pytest.fixture()
def records(spark):
    rows = [(1, "a", "en", "x=1;x=1", "01:00:00", 5), (1, "b", "en", "y=1;x=1", "100:00:01", None), (1, "a", "en", "x=1;x=1", None, 7),
            (2, "", "", "", "00:00:59", 1), (3, None, "en", "x", "00:00:01", 2), (4, "a", "en", "x", "1:00:00", 3), (4, "a", "en", "x", "00:60:00", None)]
    return spark.createDataFrame(rows + rows[:1], RECORDS)


def test_migration_accounts_for_every_record(spark, records, scratch_dir):
    rules = spark.createDataFrame([(3, "Channel", "b", "c"), (1, "Channel", "a", "b"), (2, "CustomFields", "x=1", "y=1")], RULES)
    expected = spark.createDataFrame([], migration.EXPECTED_SCHEMA)
    paths = f"{scratch_dir}/out", f"{scratch_dir}/aside"
    found = sorted(map(tuple, migration.migrate(records, rules, expected, *paths).collect()))
    assert found == [(1, "c", "en", "y=1;y=1", "102:00:01", 17, 17), (2, "", "", "", "00:00:59", 1, 1)]
    aside = spark.read.parquet(paths[1])
    assert aside.columns == records.columns and sorted(r.id for r in aside.collect()) == [3, 4, 4]
    header = spark.read.text(paths[0]).first().value
    assert header == "id,Channel,Language,CustomFields,Duration,PointsGained,TotalPointsGained"


@pytest.mark.parametrize("field, schema", [("Colour", migration.EXPECTED_SCHEMA), ("Channel", migration.EXPECTED_SCHEMA.replace("id bigint", "id int")),
                                           ("Channel", "id bigint")])
def test_a_failed_migration_writes_nothing(spark, records, scratch_dir, field, schema):
    with pytest.raises(CheckFailed):
        migration.migrate(records, spark.createDataFrame([(1, field, "a", "b")], RULES), spark.createDataFrame([], schema),
                          f"{scratch_dir}/out", f"{scratch_dir}/aside")
    for name in ("out", "aside"):
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{scratch_dir}/{name}")
        assert not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def test_unaccounted_records_are_an_error(spark, records):
    result = records.select("PointsGained", F.lit(1).alias("_records"))
    migration._require_accounted(records, result, records.where("false"))
    for wrong in (result.where("PointsGained != 5"), result.withColumn("PointsGained", F.lit(1))):
        with pytest.raises(CheckFailed):
            migration._require_accounted(records, wrong, records.where("false"))


def test_written_migration_keeps_empty_texts(spark, records, scratch_dir):
    readable = records.where("id = 2")
    found = migration.run_migration(readable, spark.createDataFrame([], RULES), f"{scratch_dir}/out").collect()
    assert [tuple(r)[:4] for r in found] == [(2, "", "", "")]


def made_up_workbook(path, rows):
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    office = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{office}"><sheets><sheet name="S" sheetId="1" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                                 '<Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}"><si><t>Côte d\'Ivoire </t></si><si><r><t>two</t></r><r><t> runs</t></r><rPh><t>aid</t></rPh></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{rows}</sheetData></worksheet>')


def test_workbook_cells_take_the_types_of_the_schema(spark, scratch_dir):
    header = '<row r="1"><c r="A1" t="inlineStr"><is><t>name</t></is></c></row>'
    made_up_workbook(f"{scratch_dir}/a.xlsx", header + '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2"><v>45292</v></c><c r="C2"><v>45292.5</v></c>'
                     '<c r="D2"><v>7.0</v></c><c r="E2" t="b"><v>1</v></c></row><row r="3"><c r="A3" t="s"><v>1</v></c><c r="C3"><v>0</v></c></row>')
    made_up_workbook(f"{scratch_dir}/b.xlsx", header + '<row r="2"/>' + "".join(f'<row r="{i}"><c r="D{i}"><v>{i}</v></c></row>' for i in range(3, 3000)))
    df = read_sheets(spark, f"{scratch_dir}/*.xlsx", "S", "name string, day date, at timestamp_ntz, n long, yes boolean")
    rows = [tuple(r)[:5] for r in df.orderBy("file", "row_no").collect()]
    assert rows[:3] == [("Côte d'Ivoire ", dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 12), 7, True),
                        ("two runs", None, dt.datetime(1899, 12, 30), None, None), (None,) * 5]
    assert len(rows) == 2 + 1 + 2997 and rows[-1][3] == 2999
    assert read_sheets(spark, f"{scratch_dir}/*.xlsx", "other", ["a"]).count() == 0
    assert read_sheets(spark, f"{scratch_dir}/*.none", 0, ["a"]).count() == 0


def test_naive_times_do_not_depend_on_the_session_zone(spark):
    texts = ["2024-03-10 02:30:00", "2024-03-10T02:30:00", "2024-13-01 00:00:00", "2024-03-10 02:30", "x", None]
    log = spark.createDataFrame([(1, "new", None, 1.0, t) for t in texts[:2]], "TICKET_ID long, VALUE_STATUS string, "
                                "VALUE_PREVIOUS_VALUE string, Updater_id double, CREATED_AT string")
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for zone in ("America/New_York", "UTC"):  # 02:30 does not exist in New York on that day
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            text = lambda c: c.cast("string")
            assert [r[0] for r in tickets.type_log(log).select(text(F.col("created_at"))).collect()] == ["2024-03-10 02:30:00"] * 2
            found = df.select(text(parse_timestamp_or_null("t", ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss"]))).collect()
            assert [r[0] for r in found] == ["2024-03-10 02:30:00"] * 2 + [None] * 4
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_project_counts_in_each_of_its_countries(spark):
    rows = spark.createDataFrame([("p", "i"), ("p", "i"), ("q", "i"), ("none", "i"), ("p", "not in taxonomy")], "project_name string, intervention string")
    paths = spark.createDataFrame([("a", "b", "i")], ", ".join(f"{c} string" for c in interventions.LEVELS))
    day = dt.date(2020, 1, 1)
    projects = spark.createDataFrame([("p", "Kenya", day, day), ("p", "Ghana", day, day), ("p", "Ghana", day, day), ("q", "Kenya", day, day), ("q", None, day, day)],
                                     "project_name string, country string, start_date date, end_date date")
    assert {tuple(r) for r in interventions.by_country(rows, paths, projects).collect()} == {("Kenya", 3), ("Ghana", 2)}
    assert [tuple(r)[3:] for r in interventions.frequency(rows, paths, projects).collect()] == [(3, 3)]
    assert [tuple(r)[3:] for r in interventions.frequency(rows, paths, projects, countries=["Ghana"]).collect()] == [(2, 3)]
