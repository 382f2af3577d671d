"""Column expressions used across the analyses.

Every function returns a ``Column`` built from Spark's built-in functions, so it
runs inside whole-stage code generation; none of them calls Python per row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- parsing -----------------------------------------------------------------

_FIELD = re.compile(r"'([^']*)'|(yyyy|MM|dd|HH|mm|ss)|([^A-Za-z'])")


def _with_format(text: Column, fmt: str) -> Column:
    """Text of exactly this format (fields ``yyyy MM dd HH mm ss``) to a naive timestamp."""
    shape, places = "", {}
    for field in _FIELD.finditer(fmt):
        if field[2]:
            places[field[2]] = f"${len(places) + 1}"
            shape += rf"(\d{{{len(field[2])}}})"
        else:
            shape += re.escape(field[1] or field[3] or "")
    if "".join(m[0] for m in _FIELD.finditer(fmt)) != fmt or "yyyy" not in places:
        raise ValueError(f"unsupported time format: {fmt}")
    year, month, day, hour, minute, second = (places.get(f, d) for f, d in zip(
        ("yyyy", "MM", "dd", "HH", "mm", "ss"), ("", "01", "01", "00", "00", "00")))
    iso = F.regexp_replace(text, rf"\A{shape}\z", f"{year}-{month}-{day} {hour}:{minute}:{second}")
    return F.when(text.rlike(rf"\A{shape}\z"), iso).try_cast("timestamp_ntz")


def parse_timestamp_or_null(c: ColumnOrName, formats: Sequence[str] | str | None = None) -> Column:
    """Text to a naive timestamp as written, whatever the session's time zone; text that
    matches none of ``formats`` (any ISO form if not given) is NULL."""
    if formats is None:
        return _col(c).try_cast("timestamp_ntz")
    return F.coalesce(*[_with_format(_col(c), f) for f in ([formats] if isinstance(formats, str) else formats)])


def parse_timestamp(c: ColumnOrName, formats: Sequence[str] | str | None = None,
                    what: str = "timestamp") -> Column:
    """Text to a naive timestamp; text that matches no format fails the job."""
    parsed = parse_timestamp_or_null(c, formats)
    return F.when(_col(c).isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"unparseable {what}: "), _col(c)))
                  ).otherwise(parsed)


def parse_date_or_null(c: ColumnOrName, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to a date; empty, malformed or impossible dates (2001-02-29) are NULL."""
    return F.try_to_timestamp(_col(c), F.lit(fmt)).cast("date")


def parse_date(c: ColumnOrName, fmt: str = "yyyy-MM-dd", what: str = "date") -> Column:
    """Text to a date; bad text fails the job."""
    parsed = parse_date_or_null(c, fmt)
    return F.when(_col(c).isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"unparseable {what}: "), _col(c)))
                  ).otherwise(parsed)


def parse_decimal_text(c: ColumnOrName) -> Column:
    """Decimal text (``12.5``, ``.73``, ``-3``) to double. Anything else, such as
    ``''``, ``NaN``, ``n/a`` or a decimal comma, is NULL."""
    text = F.trim(_col(c))
    ok = text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    return F.when(ok, text.cast("double"))


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL, so that averages and sums skip it."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


# --- dates and times ---------------------------------------------------------

def to_day(c: ColumnOrName) -> Column:
    """Drop the time of day."""
    return F.to_date(_col(c))


def date_parts(c: ColumnOrName, prefix: str = "") -> list[Column]:
    """Year, quarter, month, day of month and weekday (1 = Sunday) of a date."""
    col = _col(c)
    return [F.year(col).alias(f"{prefix}year"), F.quarter(col).alias(f"{prefix}quarter"),
            F.month(col).alias(f"{prefix}month"), F.dayofmonth(col).alias(f"{prefix}day"),
            F.dayofweek(col).alias(f"{prefix}weekday")]


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Fractional minutes from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(60_000_000.0)


def seconds_between(start: ColumnOrName, end: ColumnOrName, whole: bool = True) -> Column:
    """Seconds from ``start`` to ``end``.

    ``whole`` subtracts whole epoch seconds (the SQL habit: fractions of each
    time are dropped before subtracting); otherwise the fraction is kept.
    """
    # On naive times, so a clock change in the session's time zone adds nothing.
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    s, e = (F.timestamp_diff("MICROSECOND", epoch, _col(c).cast("timestamp_ntz")) for c in (start, end))
    if whole:
        return F.floor(e / F.lit(1_000_000.0)) - F.floor(s / F.lit(1_000_000.0))
    return (e - s) / F.lit(1_000_000.0)


def age_years(birth: ColumnOrName, at: ColumnOrName) -> Column:
    """Completed years from ``birth`` to ``at``; a 29 February birthday is reached
    on 1 March in common years."""
    b, a = _col(birth).cast("date"), _col(at).cast("date")
    years = F.year(a) - F.year(b)
    before = (F.month(a) < F.month(b)) | ((F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b)))
    return (years - before.cast("int")).cast("int")


def age_by_anniversary(birth: ColumnOrName, at: ColumnOrName) -> Column:
    """Difference of calendar years, less one if the birthday moved into that
    year (29 February becomes 28 February) falls after ``at``."""
    b, a = _col(birth).cast("date"), _col(at).cast("date")
    n = F.year(a) - F.year(b)
    anniversary = F.add_months(b, n * 12)
    return (n - (anniversary > a).cast("int")).cast("int")


def serial_to_timestamp(c: ColumnOrName) -> Column:
    """A spreadsheet serial date (days since 1899-12-30, fraction = time of day,
    as text or number) to a naive timestamp; 0 is 1899-12-30."""
    serial = _col(c).cast("double")
    micros = F.round(serial * F.lit(86_400_000_000.0)).cast("long")
    return F.timestamp_add("MICROSECOND", micros, F.lit("1899-12-30 00:00:00").cast("timestamp_ntz"))


def days_before(now: ColumnOrName, days: int) -> Column:
    """Look-back cutoff ``now - days``."""
    return _col(now) - F.make_dt_interval(F.lit(days))


DURATION_SHAPE = r"^(\d+ days? )?\d+:[0-5]\d:[0-5]\d(\.\d+)?$"


def duration_text_seconds(c: ColumnOrName, strict: bool = True) -> Column:
    """Whole seconds of ``HH:MM:SS`` text (hours unbounded) or ``N days HH:MM:SS``.

    One pattern test, then plain splits. With ``strict`` a non-NULL text of
    another shape fails the job; otherwise it gives NULL. Select the result as a
    column before using it twice, so that it is computed once per row.
    """
    text = F.trim(_col(c))
    ok = text.rlike(DURATION_SHAPE)
    words = F.split(text, " ")
    days = F.when(F.size(words) > 1, F.element_at(words, 1).cast("long")).otherwise(F.lit(0))
    hms = F.split(F.element_at(words, -1), ":")
    seconds = (days * 86400 + F.element_at(hms, 1).cast("long") * 3600
               + F.element_at(hms, 2).cast("long") * 60
               + F.floor(F.element_at(hms, 3).cast("double")).cast("long"))
    value = F.when(ok, seconds)
    if strict:
        return F.when(text.isNotNull() & ~ok,
                      F.raise_error(F.concat(F.lit("bad duration: "), text))).otherwise(value)
    return value


def parse_duration(c: ColumnOrName, strict: bool = True) -> Column:
    """``HH:MM:SS`` or ``N days HH:MM:SS`` text to a day-time interval."""
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), duration_text_seconds(c, strict))


def duration_seconds(c: ColumnOrName) -> Column:
    """Whole seconds of a day-time interval."""
    return F.floor(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"),
                                    F.lit("1970-01-01").cast("timestamp_ntz") + _col(c))
                   / F.lit(1_000_000)).cast("long")


def format_seconds(seconds: ColumnOrName, style: str = "hms") -> Column:
    """Whole seconds as ``HH:MM:SS`` (hours unbounded) or ``N days HH:MM:SS``."""
    s = _col(seconds).cast("long")
    if style == "days":
        text = F.format_string("%d days %02d:%02d:%02d", F.floor(s / 86400).cast("long"),
                               F.floor((s % 86400) / 3600).cast("long"),
                               F.floor((s % 3600) / 60).cast("long"), s % 60)
    else:
        text = F.format_string("%02d:%02d:%02d", F.floor(s / 3600).cast("long"),
                               F.floor((s % 3600) / 60).cast("long"), s % 60)
    return F.when(s.isNotNull(), text)


def format_duration(c: ColumnOrName, style: str = "hms") -> Column:
    """A day-time interval as text; see ``format_seconds``."""
    return format_seconds(duration_seconds(c), style)


# --- text --------------------------------------------------------------------

def strip_leading(c: ColumnOrName) -> Column:
    """Remove leading spaces only; trailing spaces stay."""
    return F.regexp_replace(_col(c), r"^ +", "")


def starts_with_space(c: ColumnOrName) -> Column:
    """Whether the text begins with a space."""
    return _col(c).startswith(" ")


def contains_text(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Whether ``b`` (as text) occurs in ``a`` (as text)."""
    return F.contains(_col(a).cast("string"), _col(b).cast("string"))


def capitalize(c: ColumnOrName) -> Column:
    """First character upper case, the rest lower case (``Peanutyalmondy``)."""
    col = _col(c)
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lower(F.substring(col, 2, 1 << 30)))


def contains_ignore_case(c: ColumnOrName, keyword: str) -> Column:
    """Case-insensitive substring test; NULL text never matches."""
    return F.coalesce(F.contains(F.lower(_col(c)), F.lit(keyword.lower())), F.lit(False))


# --- arithmetic and labels ---------------------------------------------------

def money(c: ColumnOrName, scale: int = 10) -> Column:
    """A floating amount as an exact decimal so that sums do not depend on the
    order in which partitions are added."""
    return _col(c).cast(f"decimal(38,{scale})")


def round_half_up(c: ColumnOrName, digits: int = 2) -> Column:
    """Round half away from zero and return a double. Exact for decimals."""
    return F.round(_col(c), digits).cast("double")


def scale_round(c: ColumnOrName, factor: float = 1.0, digits: int | None = None) -> Column:
    """Multiply by ``factor`` and optionally round half away from zero."""
    out = _col(c) * F.lit(factor)
    return F.round(out, digits) if digits is not None else out


def case_label(c: ColumnOrName, cases: Mapping[object, object], default=None) -> Column:
    """Simple CASE: ``cases`` maps values to labels; a NULL input takes ``default``."""
    col = _col(c)
    out = None
    for value, label in cases.items():
        out = (F.when(col == F.lit(value), F.lit(label)) if out is None
               else out.when(col == F.lit(value), F.lit(label)))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def array_has_any(arr: ColumnOrName, values: Iterable[object]) -> Column:
    """``x = ANY(array)`` for several ``x``: whether the array holds any value."""
    return F.arrays_overlap(_col(arr), F.array(*[F.lit(v) for v in values]))


def time_grid(start: str, end: str, offsets: Sequence[str]) -> Column:
    """Array of timestamps: every day from ``start`` to ``end`` (dates) at each
    time of day in ``offsets`` (``'HH:MM'``), sorted. Explode it to get rows."""
    days = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))
    hours = [F.make_dt_interval(F.lit(0), F.lit(int(o.split(":")[0])), F.lit(int(o.split(":")[1])))
             for o in offsets]
    return F.array_sort(F.flatten(F.transform(
        days, lambda d: F.array(*[d.cast("timestamp_ntz") + h for h in hours]))))
