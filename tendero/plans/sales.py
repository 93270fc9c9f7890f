"""Sales reports over time: months, quarters, weeks, days, holidays and years.

All of them read the sales fact joined to the calendar, so lines dated outside
the calendar drop out. The calendar is broadcast (fixed size), each report is
one partial/final aggregation around a single shuffle, and distinct ticket
counts are taken at the report's own grain.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero.functions import measures as M
from tendero.functions.dates import add_months, first_day_at_or_after, key_of
from tendero.operators.calendar import calendar_lines


def sales_by_month(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Tickets, units, sales, discounts, margin and mean line per calendar month."""
    lines = calendar_lines(facts, calendar, "year", "month", "month_name")
    return (lines.groupBy("year", "month", "month_name")
            .agg(M.tickets(), M.total("quantity", "units"), M.total("total", "sales"),
                 M.total("discount", "discounts"), M.total("margin", "margin"),
                 M.mean("total").alias("avg_line"))
            .orderBy("year", "month"))


def sales_by_quarter(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Tickets, units, sales, margin and margin % per calendar quarter."""
    lines = calendar_lines(facts, calendar, "year", "quarter", "quarter_label")
    return (lines.groupBy("year", "quarter", "quarter_label")
            .agg(M.tickets(), M.total("quantity", "units"), M.total("total", "sales"),
                 M.total("margin", "margin"))
            .withColumn("margin_pct", M.percent("margin", "sales"))
            .orderBy("year", "quarter"))


def sales_by_iso_week(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Tickets, units, sales and selling days per (calendar year, ISO week)."""
    lines = calendar_lines(facts, calendar, "year", "iso_week")
    return (lines.groupBy("year", "iso_week")
            .agg(M.tickets(), M.total("quantity", "units"), M.total("total", "sales"),
                 F.count_distinct("date_key").alias("days"))
            .orderBy("year", "iso_week"))


def holiday_sales(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales on each fixed holiday against the mean sales of the year's ordinary days.

    Ordinary days are first reduced to one row per day, so the per-year mean
    works on at most 366 rows a year; holiday tickets are counted on the few
    holiday lines only.
    """
    lines = calendar_lines(facts, calendar, "year", "is_holiday", "holiday_name")
    days = (lines.groupBy("year", "date_key", "is_holiday", "holiday_name")
            .agg(M.total("total", "sales")))
    ordinary = (days.where(~F.col("is_holiday"))
                .groupBy("year")
                .agg(F.try_divide(F.sum("sales").cast("double"),
                                  F.count("*").cast("double")).alias("ordinary_day_sales")))
    holidays = (lines.where(F.col("is_holiday"))
                .groupBy("year", "holiday_name")
                .agg(M.total("total", "sales"), M.tickets()))
    return (holidays.join(ordinary, "year", "left")
            .select("year", "holiday_name", "sales", "tickets", "ordinary_day_sales",
                    M.ratio("sales", "ordinary_day_sales").alias("ratio"))
            .orderBy("year", "holiday_name"))


def daily_kpis(facts: DataFrame, calendar: DataFrame, as_of: datetime) -> DataFrame:
    """Per-day KPIs from the first day whose midnight is at or after ``as_of`` - 1 month.

    The lower bound is turned into a date-key filter on the fact, so it reaches
    the Parquet scan, and into a month filter when the fact is partitioned by
    ``month_key`` (as the loader writes it), so older months are never listed;
    there is no upper bound.
    """
    first = key_of(first_day_at_or_after(add_months(as_of, -1)))
    recent = facts.where(F.col("date_key") >= F.lit(first))
    if "month_key" in facts.columns:
        recent = recent.where(F.col("month_key") >= F.lit(first // 100))
    lines = calendar_lines(recent, calendar, "date", "day_name")
    return (lines.groupBy("date", "day_name")
            .agg(M.tickets(), M.customers(), M.total("quantity", "units"),
                 M.total("total", "sales"), M.total("margin", "margin"))
            .select("date", "day_name", "tickets", "customers", "units", "sales",
                    M.ratio("sales", "tickets").alias("avg_ticket"),
                    M.ratio("units", "tickets").alias("units_per_ticket"),
                    M.percent("margin", "sales").alias("margin_pct"))
            .orderBy("date"))


def weekday_kpis(facts: DataFrame, calendar: DataFrame,
                 share_decimals: int | None = None) -> DataFrame:
    """Sales by day of week with each weekday's share of all distinct tickets.

    The share's denominator counts tickets over the whole fact, lines outside
    the calendar included; it is a scalar subquery, computed once.
    ``share_decimals`` rounds the share for display.
    """
    lines = calendar_lines(facts, calendar, "weekday", "day_name")
    all_tickets = facts.agg(F.count_distinct("ticket_id")).scalar()
    share = M.times_100_over("tickets", all_tickets)
    if share_decimals is not None:
        share = F.round(share, share_decimals)
    return (lines.groupBy("weekday", "day_name")
            .agg(M.tickets(), M.total("total", "sales"), M.mean("total").alias("avg_line"))
            .select("weekday", "day_name", "tickets", "sales", "avg_line",
                    M.ratio("sales", "tickets").alias("avg_ticket"),
                    share.alias("ticket_share"))
            .orderBy("weekday"))


def _with_previous(periods: DataFrame, order: list[str]) -> DataFrame:
    """Previous period's sales among periods that have lines (a gap is skipped).

    The window has no partition key, but it runs over period totals (one row
    per month or year), never over fact rows.
    """
    previous = F.lag("sales").over(Window.orderBy(*order))
    change = (F.col("sales") - F.col("previous_sales")).cast("decimal(28,2)")
    return periods.withColumn("previous_sales", previous).withColumn("change", change)


def month_over_month(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly sales with the previous month that has sales, change and change %."""
    lines = calendar_lines(facts, calendar, "year", "month")
    months = (lines.groupBy("year", "month")
              .agg(M.total("total", "sales"), M.tickets(), M.total("margin", "margin")))
    return (_with_previous(months, ["year", "month"])
            .select("year", "month", "sales", "tickets", "margin", "previous_sales",
                    "change", M.times_100_over("change", "previous_sales").alias("change_pct"))
            .orderBy(F.col("year").asc(), F.col("month").desc()))


def year_over_year(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Yearly sales, tickets, margin and customers with change against the prior year."""
    lines = calendar_lines(facts, calendar, "year")
    years = (lines.groupBy("year")
             .agg(M.total("total", "sales"), M.tickets(), M.total("margin", "margin"),
                  M.customers()))
    return (_with_previous(years, ["year"])
            .select("year", "sales", "tickets", "margin", "customers", "change",
                    M.times_100_over("change", "previous_sales").alias("change_pct"))
            .orderBy(F.col("year").desc()))


def purchase_frequency(facts: DataFrame, calendar: DataFrame,
                       by: tuple[str, ...] = ("year", "month")) -> DataFrame:
    """Tickets per distinct buying customer; anonymous lines add tickets only.

    ``by`` names the grouping: calendar columns (year, quarter, month, iso_week,
    ...) and fact columns such as store_key can be mixed.
    """
    from_calendar = [c for c in by if c in calendar.columns and c not in facts.columns]
    lines = calendar_lines(facts, calendar, *from_calendar)
    return (lines.groupBy(*by)
            .agg(M.tickets(), M.customers())
            .withColumn("frequency", M.ratio("tickets", "customers"))
            .orderBy(*by))


def _format_half_up(value, decimals: int):
    """Comma-grouped text of a decimal value rounded half up to ``decimals``."""
    return F.format_number(F.round(value, decimals), decimals)


def executive_summary(facts: DataFrame) -> DataFrame:
    """Seven headline figures over the whole fact as formatted text.

    One aggregation computes all seven, then ``unpivot`` turns the row into
    (metric, value) pairs. Means and percentages are computed in exact
    decimals so that rounding half up is exact.
    """
    totals = facts.agg(
        F.sum("total").alias("sales"), F.sum("margin").alias("margin"),
        F.count_distinct("ticket_id").alias("tickets"), F.sum("quantity").alias("units"),
        F.count_distinct("customer_key").alias("customers"),
        F.count("total").alias("lines"))
    avg_line = M.half_up("sales", "lines")
    margin_pct = M.half_up("margin", "sales", 100)
    text = totals.select(
        _format_half_up(F.col("sales"), 2).alias("sales"),
        _format_half_up(F.col("margin"), 2).alias("margin"),
        _format_half_up(F.col("tickets"), 0).alias("tickets"),
        _format_half_up(F.col("units"), 0).alias("units"),
        _format_half_up(F.col("customers"), 0).alias("customers"),
        _format_half_up(avg_line, 2).alias("avg_line"),
        F.concat(_format_half_up(margin_pct, 2), F.lit("%")).alias("margin_pct"))
    return text.unpivot([], text.columns, "metric", "value")


def ticket_size_distribution(facts: DataFrame) -> DataFrame:
    """Tickets by number of lines, with mean ticket value and share of all tickets.

    Tickets are aggregated first (shuffle on ticket id, so a large store does
    not skew it), then sizes; the share's total is taken over the few size rows.
    """
    per_ticket = (facts.where(F.col("ticket_id").isNotNull())
                  .groupBy("ticket_id")
                  .agg(F.count("*").alias("lines_per_ticket"), F.sum("total").alias("value")))
    sizes = (per_ticket.groupBy("lines_per_ticket")
             .agg(F.count("*").alias("tickets"), M.mean("value").alias("mean_value")))
    everything = F.sum("tickets").over(Window.partitionBy())
    return (sizes.withColumn("share", M.times_100_over(F.col("tickets"), everything))
            .orderBy("lines_per_ticket"))


def ticket_value_quantiles(facts: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate median, p90 and p99 ticket value per store.

    Ticket values are summed per (store, ticket), then each store's quantiles
    come from a mergeable sketch (``percentile_approx``), so a store holding a
    large share of the tickets is still aggregated map-side, never gathered in
    one task. Rank error is at most 1/``accuracy`` of the store's tickets.
    """
    per_ticket = (facts.where(F.col("ticket_id").isNotNull())
                  .groupBy("store_key", "ticket_id")
                  .agg(F.sum("total").cast("double").alias("value")))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (per_ticket.groupBy("store_key")
            .agg(F.count("*").alias("tickets"), q.alias("q"))
            .select("store_key", "tickets", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
            .orderBy("store_key"))


def approx_customers_by_month(facts: DataFrame, calendar: DataFrame, stores: DataFrame,
                              relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct buying customers per month and current store region.

    HyperLogLog++ sketches merge map-side, so the count needs no shuffle of
    customer keys; ``relative_error`` is the sketch's standard error.
    """
    current = stores.where(F.col("is_current")).select("store_key", "region")
    lines = calendar_lines(facts, calendar, "year", "month").join(current, "store_key")
    return (lines.groupBy("year", "month", "region")
            .agg(F.count("*").alias("lines"),
                 F.approx_count_distinct("customer_key", relative_error)
                 .cast("double").alias("customers_approx"))
            .orderBy("year", "month", "region"))


def sales_with_additions(facts: DataFrame, loaded: DataFrame, batch_id: str, calendar: DataFrame) -> DataFrame:
    """Monthly sales over given and loaded lines, with the lines and sales that one batch added."""
    lines = facts.withColumn("_added", F.lit(False)).unionByName(
        loaded.withColumn("_added", F.col("batch_id").eqNullSafe(F.lit(batch_id))))
    added = F.col("_added")
    return (calendar_lines(lines, calendar, "year", "month").groupBy("year", "month")
            .agg(F.count_distinct("ticket_id").alias("tickets"),
                 F.sum("quantity").cast("decimal(28,4)").alias("units"),
                 *(F.sum(column).cast("decimal(28,2)").alias(name) for column, name in
                   (("total", "sales"), ("discount", "discounts"), ("margin", "margin"))),
                 F.count_if(added).alias("added_lines"),
                 F.sum(F.when(added, F.col("total")).otherwise(0)).cast("decimal(28,2)").alias("added_sales"))
            .orderBy("year", "month"))


def repair_summary(before: DataFrame, repaired: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly lines and sales of a repaired fact, with the copies that the repair dropped and the lines it moved.

    ``repaired`` says in ``moved`` of which lines a key changed.
    """
    month = ("year", "month")
    former = calendar_lines(before, calendar, *month).groupBy(*month).agg(F.count("*").alias("former"))
    kept = calendar_lines(repaired, calendar, *month).groupBy(*month).agg(
        F.count("*").alias("lines"), F.sum("total").cast("decimal(28,2)").alias("sales"),
        F.count_if("moved").alias("moved_lines"))
    return (former.join(kept, list(month))
            .select(*month, "lines", "sales", (F.col("former") - F.col("lines")).alias("copies_removed"),
                    "moved_lines").orderBy(*month))


def month_totals(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly tickets, customers, units, sales and margin, with the month's key."""
    return (calendar_lines(facts, calendar, "year", "month").groupBy("year", "month")
            .agg(M.tickets(), M.customers(), F.sum("quantity").cast("decimal(28,4)").alias("units"),
                 F.sum("total").cast("decimal(28,2)").alias("sales"),
                 F.sum("margin").cast("decimal(28,2)").alias("margin"))
            .withColumn("month_key", F.col("year") * 100 + F.col("month")))
