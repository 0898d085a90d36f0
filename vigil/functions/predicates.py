"""Row predicates used by cleansing, profiling and reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Shape of a well-formed event time: "dddd-dd-dd dd:dd:dd" with ASCII digits and
# nothing after it.  Only the shape is tested, so hour 24 or month 13 pass.
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def datetime_shape_ok(column: Column | str) -> Column:
    """True when the text has the event-time shape; null text is false."""
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(c.rlike(DATETIME_PATTERN), F.lit(False))


def real_datetime_ok(column: Column | str) -> Column:
    """True when the text also names a real calendar date and time: a valid
    date, hour 0-23, minute and second 0-59.  Checked field by field, so the
    result does not depend on the session's time zone (no daylight-saving
    gaps)."""
    c = F.col(column) if isinstance(column, str) else column

    def part(start: int, upper: int) -> Column:
        return F.coalesce(F.substring(c, start, 2).try_cast("int") <= F.lit(upper), F.lit(False))

    date_ok = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd").isNotNull()
    return datetime_shape_ok(c) & date_ok & part(12, 23) & part(15, 59) & part(18, 59)


def _is_floating(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.DoubleType, T.FloatType))


def value_missing(field: T.StructField, empty_strings: bool = False) -> Column:
    """Null, NaN for a floating column, and optionally '' for a text column.

    The test is chosen by type: comparing a number with '' or asking
    ``isnan`` of text fails under ANSI mode.
    """
    c = F.col(field.name)
    cond = c.isNull()
    if _is_floating(field.dataType):
        cond = cond | F.isnan(c)
    elif empty_strings and isinstance(field.dataType, T.StringType):
        cond = cond | (c == F.lit(""))
    return cond


def any_missing(df: DataFrame, columns: list[str] | None = None) -> Column:
    """True when any of ``columns`` (default: all) is null, or NaN if floating."""
    names = set(columns) if columns is not None else None
    fields = [f for f in df.schema.fields if names is None or f.name in names]
    return reduce(lambda a, b: a | b, [value_missing(f) for f in fields], F.lit(False))
