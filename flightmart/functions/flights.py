"""Column expressions for on-time flight records.

Each function takes column names or Columns and returns a Column, so it runs
inside Spark's generated code on every executor; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Text the source files use for a missing value.
MISSING_TEXT = "NA"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: ColumnOrName) -> Column:
    """Source text with missing markers removed.

    'NA', '' and text made only of spaces become NULL; a trailing '.0' (left by
    files exported with floats) is dropped; any other text is kept byte for byte.
    The input is referenced only a few times so that nested uses stay small
    after Catalyst inlines them (for instance into a pushed-down filter).
    """
    c = _col(c)
    without_zero = F.when(c.endswith(".0"), c.substr(F.lit(1), F.length(c) - 2)).otherwise(c)
    return F.when(~((c == F.lit(MISSING_TEXT)) | (F.trim(c) == F.lit(""))), without_zero)


def parse_number(c: ColumnOrName, data_type: str = "double") -> Column:
    """Number from source text: cleaned as in :func:`clean_text`, NULL if unparseable."""
    return clean_text(c).try_cast(data_type)


def flight_date(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName) -> Column:
    """Date from three integers; NULL when any part is NULL or the day does not exist."""
    return F.try_make_timestamp_ntz(_col(year), _col(month), _col(day), F.lit(0), F.lit(0), F.lit(0)).cast("date")


def format_hhmm(c: ColumnOrName) -> Column:
    """Unpadded source clock text as 'hh:mm'.

    Three characters 'hmm' give '0h:mm', four characters 'hhmm' give 'hh:mm';
    any other length gives NULL.  No range check: '2400' gives '24:00'.
    The text is referenced only twice, so that it stays cheap where Catalyst inlines it.
    """
    c = _col(c)
    return F.when(F.length(c).isin(3, 4), F.overlay(F.lpad(c, 4, "0"), F.lit(":"), F.lit(3), F.lit(0)))


def clock_parts_valid(raw_clock: ColumnOrName) -> Column:
    """Whether unpadded clock text formats to a valid 'hh:mm' (hour < 24, minute < 60).

    Equal to ``valid_clock(format_hhmm(raw_clock))`` but written on the
    unformatted text, so the expression stays small when it is pushed down.
    NULL (not kept by a filter) when a part is not an integer.
    """
    c = _col(raw_clock)
    padded = F.lpad(c, 4, "0")
    return F.length(c).isin(3, 4) & (padded.substr(1, 2).try_cast("int") < 24) & (
        padded.substr(3, 2).try_cast("int") < 60)


def flight_month(date: ColumnOrName) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(date), "month")


def clock_hour(hh_mm: ColumnOrName) -> Column:
    """Hour part of 'hh:mm' text (before the first ':') as an integer; NULL when not an integer."""
    c = _col(hh_mm)
    return F.when(F.instr(c, ":") > 0, F.substring_index(c, ":", 1)).try_cast("int")


def clock_minute(hh_mm: ColumnOrName) -> Column:
    """Minute part of 'hh:mm' text (between the first and a second ':') as an integer; NULL when not."""
    c = _col(hh_mm)
    return F.when(F.instr(c, ":") > 0, F.substring_index(F.substring_index(c, ":", 2), ":", -1)).try_cast("int")


def valid_clock(hh_mm: ColumnOrName) -> Column:
    """True when 'hh:mm' text has an integer hour below 24 and minute below 60.

    NULL text, or a part that is not an integer, gives NULL (not kept by a
    filter).  The text is bound once through a one-element array, so when
    Catalyst inlines a derived clock column into a pushed-down filter the
    derivation is evaluated once, not once per part.
    """
    return F.exists(F.array(_col(hh_mm)), lambda c: (clock_hour(c) < 24) & (clock_minute(c) < 60))


def local_datetime(date: ColumnOrName, hh_mm: ColumnOrName) -> Column:
    """Zone-less timestamp of the date at the 'hh:mm' clock time; NULL if either is missing."""
    d, c = _col(date), _col(hh_mm)
    # Text without ':' has no minute, so the hour needs no check of its own.
    hour, minute = F.substring_index(c, ":", 1).try_cast("int"), F.get(F.split(c, ":"), F.lit(1)).try_cast("int")
    return F.try_make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), hour, minute, F.lit(0))


def delay_status(dep_delay: ColumnOrName, arr_delay: ColumnOrName) -> Column:
    """'ddad' when both delays are above 0, 'dd' departure only, 'ad' arrival only, else 'nd'.

    A NULL delay counts as not delayed.
    """
    dep = F.coalesce(_col(dep_delay) > 0, F.lit(False))
    arr = F.coalesce(_col(arr_delay) > 0, F.lit(False))
    return F.when(dep & arr, "ddad").when(dep, "dd").when(arr, "ad").otherwise("nd")


def airtime_minutes(dep_time: ColumnOrName, arr_time: ColumnOrName) -> Column:
    """Whole minutes from departure to arrival clock, plus 1440 when arrival is earlier.

    Works on zone-less timestamps by interval subtraction, so a daylight-saving
    change in the session zone never alters the result.
    """
    diff = (_col(arr_time) - _col(dep_time)).cast("interval minute").cast("long")
    return F.when(_col(arr_time) >= _col(dep_time), diff).otherwise(diff + 1440)


def round_to_long(c: ColumnOrName) -> Column:
    """Round half away from zero, then make a 64-bit integer (a bare cast would truncate)."""
    return F.round(_col(c)).cast("long")
