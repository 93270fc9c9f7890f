"""Stored summaries of the sales fact that loads keep up to date.

Each summary lives in the warehouse and belongs to one state of the fact: a repair, which may
change any line, starts a new one. Loads after that only add lines, so bringing a summary up
to date costs what was added, not what the fact holds.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.jobs.loads import LOAD_AS_OF, incremental_sales_load, sales_batch_id
from tendero.operators.calendar import session_calendar
from tendero.plans.customers import customers_in_periods, daily_customer_sketches
from tendero.plans.sales import month_totals
from tendero.session import new_run_dir
from tendero.sources.tables import read_table
from tendero.sources.warehouse import Warehouse

MONTH_TOTALS = ("year INT, month INT, tickets BIGINT, customers BIGINT, units DECIMAL(28,4), sales DECIMAL(28,2), "
                "margin DECIMAL(28,2), month_key INT")
MONTH_LOADS = "loaded_lines BIGINT, month_key INT"
DAY_SKETCHES = "date DATE, sketch BINARY, part STRING"


def refresh_month_totals(wh: Warehouse, given: DataFrame, batch_id: str) -> DataFrame:
    """The stored monthly totals, after recomputing the months that loads have touched since.

    Beside the totals stands how many loaded lines each month had when it was computed. Months
    where the fact now holds another number are out of date, whichever load or stream added
    them. Those of ``batch_id`` are computed again in any case, as it may be a retry. The counts
    are written last, so a run that stops in between does its months again.
    """
    lines = wh.whole_fact(given)
    loaded = wh.loaded_partitions()
    counts = loaded.groupBy("month_key").agg(F.count("*").alias("loaded_lines"))
    if wh.has_summary("month_totals"):
        known = wh.read_summary("month_loads", MONTH_LOADS)
        stale = counts.join(known, ["month_key", "loaded_lines"], "left_anti").select("month_key").union(
            loaded.where(F.col("batch_id") == batch_id).select("month_key")).distinct()
        months = [F.col("date_key").between(r[0] * 100 + 1, r[0] * 100 + 31) for r in stale.collect()]
        lines = lines.where(reduce(lambda a, b: a | b, months, F.lit(False)))  # ranges reach the scan
    wh.write_summary("month_totals", month_totals(lines, session_calendar(wh.spark)), "month_key")
    wh.write_summary("month_loads", counts.select("loaded_lines", "month_key"), "month_key")
    return wh.read_summary("month_totals", MONTH_TOTALS)


def maintained_month_totals(spark: SparkSession, root: str, warehouse: str | None = None,
                            as_of: datetime = LOAD_AS_OF, batch_id: str | None = None) -> DataFrame:
    """Load pending till lines and bring the stored monthly totals up to date; ``refreshed`` marks the load's months."""
    wh = Warehouse(spark, warehouse or new_run_dir(spark, "maintained_month_totals"))
    batch = batch_id or sales_batch_id(as_of)
    given = read_table(spark, root, "ticket_facts")
    if not wh.has_summary("month_totals"):
        refresh_month_totals(wh, given, batch)
    incremental_sales_load(spark, root, wh.root, as_of, batch)
    totals = refresh_month_totals(wh, given, batch)
    touched = wh.loaded_partitions().where(F.col("batch_id") == batch).select("month_key").distinct()
    return (totals.join(touched.withColumn("_touched", F.lit(True)), "month_key", "left")
            .select("year", "month", "tickets", "customers", "units", "sales", "margin",
                    F.coalesce("_touched", F.lit(False)).alias("refreshed")).orderBy("year", "month"))


def refresh_customer_days(wh: Warehouse, given: DataFrame) -> DataFrame:
    """One sketch of the buying customers per day, after adding what was loaded since.

    Sketches merge, so a load adds sketches of its own lines' days and changes no stored one.
    """
    def store(lines: DataFrame, *part) -> None:
        sketches = daily_customer_sketches(lines.withColumn("part", F.concat(*part)), session_calendar(wh.spark), "part")
        wh.write_summary("customer_days", sketches.select("date", "sketch", "part"), "part")

    if not wh.has_summary("customer_days"):
        store(wh.base_facts(given), F.lit("given"))
    done = {r[0] for r in wh.read_summary("customer_days", DAY_SKETCHES).select("part").distinct().collect()}
    batches = [r[0] for r in wh.loaded_partitions().select("batch_id").distinct().collect()]
    new = [batch for batch in batches if f"load {batch}" not in done]
    if new:
        store(wh.loaded_facts().where(F.col("batch_id").isin(new)), F.lit("load "), "batch_id")
    return wh.read_summary("customer_days", DAY_SKETCHES).groupBy("date").agg(F.hll_union_agg("sketch").alias("sketch"))


def customers_in_any_period(spark: SparkSession, root: str, warehouse: str | None = None,
                            lengths: tuple[int, ...] = (7, 28, 364)) -> DataFrame:
    """Approximate buying customers in every period of the given lengths, from stored daily sketches."""
    wh = Warehouse(spark, warehouse or new_run_dir(spark, "customers_in_any_period"))
    return customers_in_periods(refresh_customer_days(wh, read_table(spark, root, "ticket_facts")), lengths)
