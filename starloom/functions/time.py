"""Time decoding and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Origin of SAS date numbers: days are counted from this date.
SAS_EPOCH = "1960-01-01"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_ms_to_timestamp(col: str | Column) -> Column:
    """Epoch milliseconds to a timestamp that keeps the milliseconds."""
    return F.timestamp_millis(_c(col))


def epoch_ms_to_second(col: str | Column) -> Column:
    """Epoch milliseconds to a timestamp truncated to whole seconds."""
    return F.date_trunc("second", F.timestamp_millis(_c(col)))


def iso_weekday(col: str | Column) -> Column:
    """ISO day of week: Monday 1 to Sunday 7."""
    return (F.weekday(_c(col)) + 1).cast("int")


def monday_zero_weekday(col: str | Column) -> Column:
    """Day of week with Monday 0 to Sunday 6."""
    return F.weekday(_c(col)).cast("int")


def sunday_zero_weekday(col: str | Column) -> Column:
    """Day of week with Sunday 0 to Saturday 6."""
    return (F.dayofweek(_c(col)) - 1).cast("int")


def is_weekend(col: str | Column) -> Column:
    """True on Saturday and Sunday."""
    return F.weekday(_c(col)) >= 5


def date_key(col: str | Column) -> Column:
    """The date as a ``yyyymmdd`` integer (day of month, not day of year)."""
    c = _c(col)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def date_key_to_date(col: str | Column) -> Column:
    """Inverse of :func:`date_key`."""
    c = _c(col)
    return F.make_date(
        (c / 10000).cast("int"), ((c / 100).cast("int") % 100).cast("int"), (c % 100).cast("int")
    )


def calendar_parts(ts: str | Column) -> dict[str, Column]:
    """hour, day of month, ISO week, month, year and ISO weekday of a timestamp."""
    c = _c(ts)
    return {
        "hour": F.hour(c).cast("int"),
        "day": F.dayofmonth(c).cast("int"),
        "week": F.weekofyear(c).cast("int"),
        "month": F.month(c).cast("int"),
        "year": F.year(c).cast("int"),
        "weekday": iso_weekday(c),
    }


def sas_date(col: str | Column) -> Column:
    """Days since 1960-01-01 to a date; NULL for NULL, non-numbers or years outside 1-9999.

    The day count is cast through double and truncated, so '20566.0' and
    20566.7 both decode to 2016-04-22.
    """
    days = _c(col).cast("string").try_cast("double")
    ok = days.between(F.lit(-715_509.0), F.lit(2_936_549.999))
    return F.when(ok, F.date_add(F.lit(SAS_EPOCH).cast("date"), days.cast("long").cast("int")))
