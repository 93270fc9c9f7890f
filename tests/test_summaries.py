"""Stored summaries: right after every load, and renewed only where a load touched them."""

import os
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from tendero.jobs import loads, summaries
from tendero.operators.calendar import session_calendar
from tendero.oracle import oracle_queries
from tendero.plans.customers import customers_in_periods, daily_customer_sketches
from tendero.plans.sales import month_totals
from tendero.sources.tables import read_table
from tendero.sources.warehouse import Warehouse

from .duck import diff_rows

IN_CALENDAR = "date_key BETWEEN 20200101 AND 20301231 AND try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL"


def _whole_fact(root, loaded=True):
    con = duckdb.connect()
    for name in ("pos_feed", "product_versions", "store_versions", "customer_versions", "employee_versions"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    con.execute(f"""CREATE TABLE ticket_facts AS SELECT *, false AS added FROM '{root}/ticket_facts.parquet'
                    UNION ALL BY NAME SELECT *, true AS added FROM ({oracle_queries()['incremental_sales_load']})""")
    return con


@pytest.mark.parametrize("tables", ["root", "odd_root"])
def test_month_totals_follow_every_load(spark, tables, request, scratch_dir):
    root = request.getfixturevalue(tables)
    expected = _whole_fact(root).execute(f"""
        SELECT date_key // 10000, date_key // 100 % 100, count(DISTINCT ticket_id), count(DISTINCT customer_key),
               sum(quantity), sum(total), sum(margin), bool_or(added)
        FROM ticket_facts WHERE {IN_CALENDAR} GROUP BY 1, 2""").fetchall()
    first = summaries.maintained_month_totals(spark, root, scratch_dir).collect()
    assert diff_rows(first, expected) == []
    folder = os.path.join(scratch_dir, "month_totals", "start")
    written = {m: os.listdir(os.path.join(folder, m)) for m in os.listdir(folder) if m.startswith("month_key")}
    untouched = {f"month_key={r.year * 100 + r.month}" for r in first if not r.refreshed}
    again = summaries.maintained_month_totals(spark, root, scratch_dir).collect()  # a retry
    assert diff_rows(again, expected) == []
    later = summaries.maintained_month_totals(spark, root, scratch_dir, batch_id="nothing new").collect()
    assert diff_rows(later, [(*row[:7], False) for row in expected]) == []
    assert untouched and all(os.listdir(os.path.join(folder, m)) == written[m] for m in untouched)


def test_month_totals_catch_up_with_other_loads_and_repairs(spark, small_root, scratch_dir):
    summaries.maintained_month_totals(spark, small_root, scratch_dir)
    wh = Warehouse(spark, scratch_dir)
    more = read_table(spark, small_root, "pos_feed").withColumns({
        "staging_id": F.col("staging_id") + 10**6, "sold_at": F.lit(datetime(2023, 5, 5)).cast("timestamp_ntz")})
    loads.load_sales(wh, more, loads.current_dimensions(spark, small_root), "unseen", loads.LOAD_AS_OF)
    given = read_table(spark, small_root, "ticket_facts")

    def lines(totals):
        return {(r.year, r.month): r.sales for r in totals.collect()}

    def anew():
        return month_totals(wh.whole_fact(given), session_calendar(spark))

    assert lines(summaries.refresh_month_totals(wh, given, "none")) == lines(anew())
    loads.repair_fact(spark, small_root, wh)
    assert lines(summaries.refresh_month_totals(wh, given, "none")) == lines(anew())


def _exact_customers(con, where="true"):
    return {(end, days): count for end, days, count in con.execute(f"""
        WITH bought AS (
          SELECT DISTINCT CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS day, customer_key
          FROM ticket_facts WHERE {IN_CALENDAR} AND customer_key IS NOT NULL AND {where}),
        ends AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS period_end FROM bought),
        asked AS (SELECT period_end, unnest([7, 28, 364]) AS days FROM ends)
        SELECT period_end, days, count(DISTINCT customer_key)
        FROM asked LEFT JOIN bought ON day BETWEEN period_end - CAST(days - 1 AS INTEGER) AND period_end
        GROUP BY ALL""").fetchall()}


@pytest.mark.parametrize("tables", ["root", "odd_root"])
def test_customers_of_any_period(spark, tables, request, scratch_dir):
    root = request.getfixturevalue(tables)
    con = _whole_fact(root)

    def check(exact):
        found = {(r.period_end, r.days): r.customers_approx
                 for r in summaries.customers_in_any_period(spark, root, scratch_dir).collect()}
        assert found.keys() == exact.keys()
        assert all(abs(found[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    check(_exact_customers(con, "NOT added"))
    loads.incremental_sales_load(spark, root, scratch_dir)
    check(_exact_customers(con))
    parts = os.listdir(os.path.join(scratch_dir, "customer_days", "start"))
    assert len([p for p in parts if p.startswith("part=")]) == 2


def test_periods_without_sales(spark):
    lines = spark.createDataFrame([(20240101, 1), (20240101, 2), (20240120, 2), (20240121, 3), (20240122, None)],
                                  "date_key int, customer_key long")
    days = daily_customer_sketches(lines, session_calendar(spark))
    found = {(r.period_end.day, r.days): r.customers_approx for r in customers_in_periods(days, [3, 30]).collect()}
    assert len(found) == 42 and found[3, 3] == found[1, 3] == found[20, 30] == 2 and found[21, 30] == 3
    assert found[4, 3] == found[19, 3] == 0 and found[20, 3] == 1 and found[21, 3] == 2
    assert customers_in_periods(days.limit(0), [3]).count() == 0
