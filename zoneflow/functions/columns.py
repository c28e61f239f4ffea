"""Scalar column expressions: type-aware null defaults, strict integer parsing, time helpers.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Silver null defaults by column type: text, 32-bit int, date, timestamp.
# Other types (bigint, double, boolean, decimal) keep their nulls.
STRING_DEFAULT = "NA"
INT_DEFAULT = -1
DATE_DEFAULT = _dt.date(1900, 1, 1)
TIMESTAMP_DEFAULT = _dt.datetime(1900, 1, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_EDGE_SPACE = r"^\s+|\s+$"


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces in headers are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def timestamp_literal(ts: _dt.datetime) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=_dt.timezone.utc)
    return F.lit(ts).cast(TimestampType())


def null_default(dtype: DataType) -> Column | None:
    """The literal that replaces null in a column of ``dtype``, or None to keep nulls.

    The literal always has the column's own type, so filling never changes a
    schema (a string default on a date column would turn it into text).
    """
    if isinstance(dtype, StringType):
        return F.lit(STRING_DEFAULT)
    if isinstance(dtype, IntegerType):
        return F.lit(INT_DEFAULT).cast(IntegerType())
    if isinstance(dtype, DateType):
        return F.lit(DATE_DEFAULT).cast(DateType())
    if isinstance(dtype, TimestampType):
        return timestamp_literal(TIMESTAMP_DEFAULT)
    if isinstance(dtype, TimestampNTZType):
        return F.lit(TIMESTAMP_DEFAULT.replace(tzinfo=None)).cast(TimestampNTZType())
    return None


def strict_integer(c: Column, target: str = "int") -> Column:
    """Read text as an integer: trimmed, an optional sign and digits, within range.

    Leading zeros are allowed ('07' is 7).  Anything else ('n/a', '', '7.5',
    out-of-range digits) becomes null instead of failing the job.
    """
    trimmed = F.regexp_replace(c.cast(StringType()), _EDGE_SPACE, "")
    return F.when(trimmed.rlike(_INTEGER_TEXT), trimmed.try_cast(target))


def is_strict_integer(c: Column, target: str = "int") -> Column:
    """True where :func:`strict_integer` yields a value."""
    return strict_integer(c, target).isNotNull()


def epoch_millis_to_timestamp(c: Column) -> Column:
    return F.timestamp_millis(c)


def utc_date_of_epoch_millis(c: Column) -> Column:
    """The UTC calendar date of an epoch-milliseconds value, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(c / F.lit(86_400_000)).cast("int"))
