"""Calendar and time-key expressions.

All of them read timestamps on their naive wall clock.  They are built from
``year``/``month``/``dayofmonth``/``hour`` and ``make_timestamp_ntz`` rather than
``date_format`` or ``date_trunc``, which pass through the session time zone and
move times that fall into a daylight-saving gap (02:30 on a spring-forward day).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _epoch() -> Column:
    return F.lit("1970-01-01").cast("date")

# Period-of-day labels and the hour at which each one ends (exclusive).
PERIODS_OF_DAY = (("dawn", 6), ("morning", 12), ("afternoon", 18), ("evening", 24))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_bucket(ts: str | Column) -> Column:
    """The timestamp truncated to its clock hour, still ``timestamp_ntz``."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.lit(0), F.lit(0))


def hour_index(ts: str | Column) -> Column:
    """Whole clock hours since 1970-01-01 00:00 on the naive clock (bigint)."""
    t = _col(ts)
    return (F.datediff(F.to_date(t), _epoch()).cast("long") * 24 + F.hour(t)).cast("long")


def day_index(day: str | Column) -> Column:
    """Days since 1970-01-01 for a date column."""
    return F.datediff(_col(day), _epoch())


def day_key(ts: str | Column) -> Column:
    """``yyyyMMdd`` text of the timestamp's calendar day."""
    t = _col(ts)
    return F.when(t.isNotNull(),
                  F.format_string("%04d%02d%02d", F.year(t), F.month(t), F.dayofmonth(t)))


def hour_key(ts: str | Column) -> Column:
    """``yyyy-MM-dd HH`` text of the timestamp's clock hour."""
    t = _col(ts)
    return F.when(t.isNotNull(),
                  F.format_string("%04d-%02d-%02d %02d", F.year(t), F.month(t),
                                  F.dayofmonth(t), F.hour(t)))


def parse_hour_key(key: str | Column) -> Column:
    """Inverse of :func:`hour_key`."""
    k = _col(key)
    return F.make_timestamp_ntz(
        F.substring(k, 1, 4).cast("int"), F.substring(k, 6, 2).cast("int"),
        F.substring(k, 9, 2).cast("int"), F.substring(k, 12, 2).cast("int"),
        F.lit(0), F.lit(0))


def weekday0(ts: str | Column) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(_col(ts))


def period_of_day(hour: str | Column) -> Column:
    """``dawn`` for hours 0-5, ``morning`` 6-11, ``afternoon`` 12-17, ``evening`` 18-23."""
    h = _col(hour)
    expr = None
    for label, end in PERIODS_OF_DAY:
        cond = (h >= 0) & (h < end) if expr is None else h < end
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def parse_day_month_year(text: str | Column) -> Column:
    """Date from ``d/M/yyyy`` text, leading zeros optional; NULL if unreadable."""
    return F.try_to_timestamp(_col(text), F.lit("d/M/yyyy")).cast("date")


DATETIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_datetime_text(text: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as ``timestamp_ntz``; empty or bad text gives NULL."""
    t = _col(text)
    return F.when(t.rlike(DATETIME_TEXT), t.try_cast("timestamp_ntz"))


def calendar_columns(ts: str | Column) -> dict[str, Column]:
    """The five calendar features derived from a pickup time."""
    t = _col(ts)
    return {
        "day_of_week": weekday0(t).cast("int"),
        "hour_of_day": F.hour(t).cast("int"),
        "period_of_day": period_of_day(F.hour(t)),
        "year_month_day": day_key(t),
        "year_month_day_hour": hour_key(t),
    }


def offset_keys(bucket: str | Column, hours: int) -> dict[str, Column]:
    """The hour bucket moved back by 1..``hours`` clock hours, as ``{name}_{i}`` columns."""
    b = _col(bucket)
    name = bucket if isinstance(bucket, str) else "bucket"
    return {f"{name}_{i}": F.timestamp_add("HOUR", F.lit(-i), b) for i in range(1, hours + 1)}
