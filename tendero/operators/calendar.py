"""Calendar dimension.

One row per day between two years with its key, parts, English names, quarter
label, weekend, month-end and year-end flags, ISO week and fixed public
holidays. It is generated set-based from ``spark.range``; its size is fixed by
the year span (4,018 rows for 2020-2030), so it is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.functions.dates import date_key
from tendero.sources.tables import lookup_table

# Fixed public holidays flagged in the calendar: (month, day, name).
FIXED_HOLIDAYS: tuple[tuple[int, int, str], ...] = (
    (1, 1, "Año Nuevo"),
    (5, 1, "Día del Trabajo"),
    (12, 6, "Independencia de Quito"),
    (12, 25, "Navidad"),
)

FIRST_YEAR = 2020
LAST_YEAR = 2030


def holiday_table(spark: SparkSession,
                  holidays: Sequence[tuple[int, int, str]] = FIXED_HOLIDAYS) -> DataFrame:
    """Holidays as a small lookup table keyed by (month, day), built JVM-side."""
    return lookup_table(spark, holidays, "month INT, day INT, holiday_name STRING")


def flag_holidays(calendar: DataFrame, holidays: DataFrame) -> DataFrame:
    """Set the holiday flag and name on the calendar days matching (month, day)."""
    flagged = calendar.drop("is_holiday", "holiday_name").join(
        F.broadcast(holidays), ["month", "day"], "left")
    return flagged.withColumn("is_holiday", F.col("holiday_name").isNotNull()).select(
        *[c for c in calendar.columns if c not in ("is_holiday", "holiday_name")],
        "is_holiday", "holiday_name")


def build_calendar(spark: SparkSession, start_year: int = FIRST_YEAR,
                   end_year: int = LAST_YEAR,
                   holidays: Sequence[tuple[int, int, str]] = FIXED_HOLIDAYS) -> DataFrame:
    """Every day from 1 January of ``start_year`` to 31 December of ``end_year``.

    Weekday numbers run from 1 = Sunday to 7 = Saturday. Fiscal columns stay
    NULL, as no fiscal calendar is defined.
    """
    first = date(start_year, 1, 1)
    days = (date(end_year, 12, 31) - first).days + 1
    d = F.col("date")
    base = spark.range(0, days, 1, 1).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("date"))
    calendar = base.select(
        date_key(d).alias("date_key"),
        d,
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.when(F.month(d) <= 6, 1).otherwise(2).alias("semester"),
        F.dayofweek(d).alias("weekday"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.concat(F.lit("T"), F.quarter(d).cast("string")).alias("quarter_label"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        (d == F.last_day(d)).alias("is_month_end"),
        ((F.month(d) == 12) & (F.dayofmonth(d) == 31)).alias("is_year_end"),
        F.weekofyear(d).alias("iso_week"),
        F.lit(None).cast("int").alias("fiscal_year"),
        F.lit(None).cast("int").alias("fiscal_quarter"),
        F.lit(None).cast("int").alias("fiscal_month"),
    )
    return flag_holidays(calendar, holiday_table(spark, holidays))


_SESSION_CALENDARS: dict[tuple[int, int, int, tuple], DataFrame] = {}


def session_calendar(spark: SparkSession, start_year: int = FIRST_YEAR,
                     end_year: int = LAST_YEAR,
                     holidays: Sequence[tuple[int, int, str]] = FIXED_HOLIDAYS) -> DataFrame:
    """The calendar built once per session and kept cached (a few hundred KB).

    Reports join it on every run; caching spares re-planning its generated
    columns each time.
    """
    key = (id(spark), start_year, end_year, tuple(holidays))
    cached = _SESSION_CALENDARS.get(key)
    if cached is None or cached.sparkSession is not spark:
        cached = build_calendar(spark, start_year, end_year, holidays).cache()
        _SESSION_CALENDARS[key] = cached
    return cached


def calendar_lines(facts: DataFrame, calendar: DataFrame, *columns: str) -> DataFrame:
    """Fact rows whose date key is a calendar day, with the named calendar columns.

    Rows dated outside the calendar drop out. The calendar side is broadcast:
    its size is fixed by its year span, not by the data.
    """
    wanted = ["date_key", *[c for c in columns if c != "date_key"]]
    return facts.join(F.broadcast(calendar.select(*wanted)), "date_key")
