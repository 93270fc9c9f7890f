"""Date keys and month arithmetic.

A date key is the integer ``yyyyMMdd`` of a day and a month key the integer
``yyyyMM``; facts carry date keys so that partition and row-group filters work
on plain integers.
"""

from __future__ import annotations

import calendar as _pycal
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(day: Column) -> Column:
    """yyyyMMdd of a date or timestamp column, as an int."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def day_of(date_key_col: str | Column) -> Column:
    """The day that a date key names, NULL if it names none."""
    key = F.col(date_key_col) if isinstance(date_key_col, str) else date_key_col
    text = F.lpad(key.cast("string"), 8, "0")
    return F.when(key.between(10101, 99991231), F.try_to_timestamp(text, F.lit("yyyyMMdd")).cast("date"))


def month_key(date_key_col: Column) -> Column:
    """yyyyMM of a date key."""
    return F.floor(date_key_col / F.lit(100)).cast("int")


def key_of(day: date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def add_months(moment: datetime, months: int) -> datetime:
    """Calendar month shift that clamps to the month's last day, keeping the time."""
    total = moment.year * 12 + (moment.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    day = min(moment.day, _pycal.monthrange(year, month)[1])
    return moment.replace(year=year, month=month, day=day)


def first_day_at_or_after(moment: datetime) -> date:
    """The first day whose midnight is not before ``moment``."""
    midnight = datetime(moment.year, moment.month, moment.day)
    return midnight.date() if midnight >= moment else (midnight + timedelta(days=1)).date()


def month_start(day: date | datetime, months: int = 0) -> date:
    """First day of the month ``months`` away from ``day``'s month."""
    total = day.year * 12 + (day.month - 1) + months
    year, month = divmod(total, 12)
    return date(year, month + 1, 1)
