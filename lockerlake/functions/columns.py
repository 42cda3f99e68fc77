"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Calendar dates are derived from the instant itself rather than
from the session time zone, so a job gives the same dates whatever
``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp; NULL stays NULL."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def year_month(date: str | Column) -> Column:
    """Month key ``yyyyMM`` of a date, zero-padded; NULL stays NULL."""
    return F.date_format(col_of(date), "yyyyMM")


def _as_utc(value: _dt.datetime) -> _dt.datetime:
    if value.tzinfo is None:
        return value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def to_micros(value: _dt.datetime) -> int:
    """Microseconds since the epoch of an instant; naive values are taken as UTC."""
    delta = _as_utc(value) - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant(value: _dt.datetime | str) -> Column:
    """A timestamp literal that does not depend on the session or Python time zone.

    Strings are ISO-8601; a string or datetime without a zone is taken as UTC.
    """
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    return F.timestamp_micros(F.lit(to_micros(value)))


def end_of_day(day: _dt.date) -> _dt.datetime:
    """23:59:59 UTC of a day: the run instant used for a daily run of that day."""
    return _dt.datetime(day.year, day.month, day.day, 23, 59, 59, tzinfo=_dt.timezone.utc)


def run_clock(run_ts: _dt.datetime | str | None = None) -> Column:
    """The run instant: fixed when given, else the query's current timestamp."""
    return F.current_timestamp() if run_ts is None else instant(run_ts)


def source_file() -> Column:
    """Path of the file a row was read from (file sources only)."""
    return F.col("_metadata.file_path")


def landing_day_of_path(path: str | Column) -> Column:
    """Date named by the last ``YYYY/MM/DD`` segment of a path, or NULL.

    Folders above the landing root may carry dates of their own.
    """
    # Nearly always the file's own folders name the day, which is much cheaper to see than to search the path.
    own = F.substring(F.substring_index(col_of(path), "/", -4), 1, 11)
    searched = F.nullif(F.regexp_extract(col_of(path), r"^.*(?<!\d)(\d{4}/\d{2}/\d{2})/", 1), F.lit(""))
    found = F.when(own.rlike(r"^\d{4}/\d{2}/\d{2}/$"), own).otherwise(searched)
    return F.to_date(F.substring(found, 1, 10), "yyyy/MM/dd")


def all_not_null(*cols: str | Column) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & col_of(c).isNotNull()
    return cond
