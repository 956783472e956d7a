"""Time expressions: load times, the open end, label parsing and differences."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.spec import OPEN_END_TEXT

# Default load time used by the reports when none is given.
DEFAULT_AT = "2024-06-01 00:00:00"


def ts_literal(value: str | _dt.datetime | Column) -> Column:
    """A zoneless timestamp literal (``timestamp_ntz``).

    Strings are cast rather than passed as Python datetimes, because
    ``lit(datetime)`` yields a session-zoned timestamp.
    """
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def open_end() -> Column:
    """End time of a version that is still open."""
    return ts_literal(OPEN_END_TEXT)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds elapsed from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", start, end)


def exact_seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` as a double with microsecond precision."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1_000_000.0)


def batch_label_digits(path: Column) -> Column:
    """The 14-digit batch label that follows ``customer_`` in a file path.

    Files are named ``customer_<yyyyMMddHHmmss>[...].csv``; the label is
    compared as text, which orders fixed-width digits chronologically.  A path
    without a label gives the empty string, which sorts before every label.
    """
    return F.regexp_extract(path, r"customer_([0-9]{14})", 1)


def last_batch_label_digits(path: Column) -> Column:
    """The 14 digits right after the last ``customer_`` in a path, or ''."""
    tail = F.regexp_extract(path, r"^.*customer_(.*)$", 1)
    return F.regexp_extract(tail, r"^([0-9]{14})", 1)


def label_time(digits: Column) -> Column:
    """Read a ``yyyyMMddHHmmss`` label as a zoneless timestamp (NULL if invalid)."""
    return F.when(digits == "", F.lit(None)).otherwise(
        F.try_to_timestamp(digits, F.lit("yyyyMMddHHmmss"))
    ).cast("timestamp_ntz")


def batch_label(ts: Column) -> Column:
    """Format a batch time as its 14-digit file label."""
    return F.date_format(ts, "yyyyMMddHHmmss")
