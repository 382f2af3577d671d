"""Spreadsheet workbooks (XLSX) read on the executors.

Spark has no XLSX source, so this module brings one: the driver lists the files, and each
task opens its own and reads the sheet row by row with ``zipfile`` and ``xml.etree``. A task
holds the different texts of one workbook and never its rows, so neither the length of a
sheet nor the number of files takes more memory.
"""

from __future__ import annotations

import datetime as dt
import fnmatch
import re
import sys
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Callable, Iterator

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import (BooleanType, DataType, DateType, FractionalType, IntegralType, StructType, TimestampNTZType,
                               TimestampType)

# Ship this module's code with the tasks, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}
_MAIN = f"{{{_NS['m']}}}"
_DAY_ZERO = dt.datetime(1899, 12, 30)
_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _sheet_path(z: zipfile.ZipFile, sheet: str | int) -> str | None:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = book.findall("m:sheets/m:sheet", _NS)
    if isinstance(sheet, int):
        chosen = sheets[sheet] if sheet < len(sheets) else None
    else:
        chosen = next((s for s in sheets if s.get("name") == sheet), None)
    if chosen is None:
        return None
    rid = chosen.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall(f"{_REL_NS}Relationship") if r.get("Id") == rid)
    return target.lstrip("/") if target.startswith("/xl/") else f"xl/{target}"


def _elements(source, tag: str) -> Iterator[ET.Element]:
    """Elements of one name, each forgotten once the next is asked for."""
    parents: list[ET.Element] = []
    for event, element in ET.iterparse(source, events=("start", "end")):
        if event == "start":
            parents.append(element)
            continue
        parents.pop()
        if element.tag == tag:
            yield element
            if parents:
                parents[-1].clear()


def _text(element: ET.Element) -> str:
    """All text of a cell or shared string, without reading aids (phonetic runs)."""
    aids = {t for run in element.iter(f"{_MAIN}rPh") for t in run.iter(f"{_MAIN}t")}
    return "".join(t.text or "" for t in element.iter(f"{_MAIN}t") if t not in aids)


def sheet_rows(workbook, sheet: str | int) -> Iterator[list[str | None]]:
    """Cell values of one sheet of an open workbook, a row of text at a time; empty cells
    are None. A workbook without the sheet has no rows."""
    with zipfile.ZipFile(workbook) as z:
        path = _sheet_path(z, sheet)
        if path is None:
            return
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            with z.open("xl/sharedStrings.xml") as strings:
                shared = [_text(x) for x in _elements(strings, f"{_MAIN}si")]
        with z.open(path) as rows:
            for row in _elements(rows, f"{_MAIN}row"):
                values: dict[int, str | None] = {}
                for c in row.findall("m:c", _NS):
                    kind, v = c.get("t"), c.find("m:v", _NS)
                    if kind == "inlineStr":
                        value = _text(c)
                    elif v is None:
                        value = None
                    else:
                        value = shared[int(v.text)] if kind == "s" else v.text or ""
                    values[_column_index(c.get("r")) if c.get("r") else len(values)] = value
                yield [values.get(i) for i in range(max(values, default=-1) + 1)]


def _typed(kind: DataType) -> Callable[[str], object]:
    """How a cell's text becomes a value: dates are days since 1899-12-30 or ISO text."""
    def moment(text: str) -> dt.datetime:
        try:
            return _DAY_ZERO + dt.timedelta(microseconds=round(float(text) * 86_400_000_000))
        except ValueError:
            return dt.datetime.fromisoformat(text)

    if isinstance(kind, DateType):
        return lambda text: moment(text).date()
    if isinstance(kind, (TimestampType, TimestampNTZType)):
        return moment
    if isinstance(kind, IntegralType):
        return lambda text: int(text) if text.lstrip("+-").isdigit() else int(float(text))
    if isinstance(kind, FractionalType):
        return float
    if isinstance(kind, BooleanType):
        return lambda text: text.lower() in ("1", "true")
    return str


class _File(InputPartition):
    def __init__(self, path: str):
        self.path = path


class _Reader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self._schema, self._options = schema, options

    def partitions(self) -> list[InputPartition]:
        """A partition for each workbook that the pattern matches."""
        folder, _, pattern = self._options["path"].rpartition("/")
        store, inside = fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", folder))
        found = store.get_file_info(fs.FileSelector(inside))
        return [_File(x.path) for x in found if x.is_file and fnmatch.fnmatchcase(x.base_name, pattern)] or [_File("")]

    def read(self, partition: _File) -> Iterator[tuple]:
        if not partition.path:
            return
        store, _ = fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", self._options["path"].rpartition("/")[0]))
        sheet = self._options["sheet"]
        convert = [_typed(field.dataType) for field in self._schema.fields[:-2]]
        numeric = [convert_one is not str for convert_one in convert]
        with store.open_input_file(partition.path) as workbook:
            rows = sheet_rows(workbook, int(sheet) if self._options["by_position"] == "true" else sheet)
            if self._options["skip_header"] == "true":
                next(rows, None)
            for number, row in enumerate(rows):
                cells = row[:len(convert)] + [None] * (len(convert) - len(row))
                yield (*[None if text is None or (number_like and not text.strip()) else typed(text)
                         for text, typed, number_like in zip(cells, convert, numeric)], partition.path, number)


class WorkbookSource(DataSource):
    """The data source ``workbook``; use ``read_sheets``."""

    @classmethod
    def name(cls) -> str:
        return "workbook"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(schema, dict(self.options))


def read_sheets(spark: SparkSession, path_glob: str, sheet: str | int, columns: list[str] | str | StructType,
                header: bool = True) -> DataFrame:
    """One sheet (by name or position) of every workbook matching ``path_glob`` (a pattern
    for the file name only) as one table with ``file`` and ``row_no`` (0-based data row
    within its file).

    ``columns`` is a schema, by which the cells are typed in their order, or a list of names
    of text columns. An empty cell is NULL; a cell that does not fit its type fails the job.
    A workbook without the sheet adds no rows. The folder must be one that ``pyarrow.fs``
    can open.
    """
    if isinstance(columns, list):
        columns = ", ".join(f"`{c}` string" for c in columns)
    schema = StructType.fromDDL(columns) if isinstance(columns, str) else StructType(list(columns.fields))
    spark.dataSource.register(WorkbookSource)
    return (spark.read.format("workbook").schema(schema.add("file", "string").add("row_no", "long"))
            .option("sheet", str(sheet)).option("by_position", str(isinstance(sheet, int)).lower())
            .option("skip_header", str(header).lower()).load(path_glob))
