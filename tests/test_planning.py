"""Demand forecasts, buying orders and their laws."""

from collections import defaultdict
from datetime import date

import duckdb
import pytest
from pyspark.sql import functions as F

from tendero.jobs import reports
from tendero.plans.demand import seasonal_demand
from tendero.plans.sequences import purchase_sequences
from tendero.sources.tables import read_table


@pytest.mark.parametrize("tables", ["root", "small_root", "odd_root"])
def test_expected_demand_beats_the_plain_mean(spark, tables, request):
    root = request.getfixturevalue(tables)
    rows = {r.demand_id: r for r in reports.seasonal_demand(spark, root).collect()}
    asked = duckdb.sql(f"""
        SELECT demand_id, units, mean FROM '{root}/weekly_demand.parquet' LEFT JOIN (
            SELECT product_id, store_id, avg(units) AS mean FROM '{root}/weekly_demand.parquet'
            WHERE week_start < DATE '2024-01-01' GROUP BY ALL) USING (product_id, store_id)
        WHERE week_start >= DATE '2024-01-01'""").fetchall()
    assert set(rows) == {i for i, *_ in asked}
    assert all(r.expected_units is not None and r.expected_units >= 0 for r in rows.values())
    known = [(rows[i].expected_units, units, mean) for i, units, mean in asked if units is not None and mean is not None]
    assert sum(abs(e - u) for e, u, _ in known) <= 0.7 * sum(abs(m - u) for _, u, m in known)


def test_forecast_uses_nothing_that_comes_later(spark, small_root):
    weekly = read_table(spark, small_root, "weekly_demand")
    later = F.col("week_start") >= date(2024, 1, 1)
    changed = weekly.withColumns({c: F.when(later, F.lit(7)).otherwise(F.col(c)) for c in ("units", "counted")})
    expected = [r.expected_units for r in seasonal_demand(weekly, date(2024, 1, 1)).collect()]
    assert [r.expected_units for r in seasonal_demand(changed, date(2024, 1, 1)).collect()] == pytest.approx(expected)
    only_later = seasonal_demand(weekly.where(later), date(2024, 1, 1))
    assert {r.expected_units for r in only_later.collect()} == {0.0}


def _followers(histories, pattern):
    count = 0
    for days in histories.values():
        last = None
        for category in pattern:
            last = min((d for d, c in days if c == category and (last is None or d > last)), default=None)
            if last is None:
                break
        count += last is not None
    return count


def test_buying_orders_equal_counting_each_pattern(spark):
    # Made-up histories: some categories on one day, some that come back, and one long routine.
    bought = {1: "ab c a", 2: "a b c a", 3: "a bc c a", 4: "b a", 5: "a a a a", 6: "c", 7: "ab ab ab ab", 8: "d a b"}
    rows = [(i, date(2024, 1, n + 1), c) for i, text in bought.items() for n, day in enumerate(text.split()) for c in day]
    histories = defaultdict(set)
    for i, day, category in rows:
        histories[i].add((day, category))
    wanted, level = {}, [("a",), ("b",), ("c",), ("d",)]
    while level:
        level = [(*p, c) for p in level for c in "abcd" if 4 * _followers(histories, (*p, c)) >= 8]
        wanted |= {p: _followers(histories, p) for p in level}
    table = spark.createDataFrame(rows * 2, "customer_id long, day date, category string")
    found = {tuple(r.pattern): r.customers for r in purchase_sequences(table.distinct(), one_in=4).collect()}
    assert found == wanted and max(map(len, found)) == 4
    assert purchase_sequences(table.limit(0)).count() == 0


def test_buying_orders_of_the_shop(spark, root):
    found = reports.purchase_sequences(spark, root).collect()
    assert found and all(len(r.pattern) >= 2 and r.support >= 0.2 for r in found)
    assert all(abs(r.support * found[0].customers - r.customers * found[0].support) < 1e-9 for r in found)


def test_each_length_of_buying_orders_is_one_pass(spark):
    # Made-up histories: in turn, one to five days with one or two categories each.
    rows = [(i, date(2024, 1, n + 1), "abcd"[(i * k + n * n) % 4]) for i in range(60) for n in range(1 + i % 5) for k in (1, 3)]
    histories = defaultdict(set)
    for i, day, category in rows:
        histories[i].add((day, category))
    table = spark.createDataFrame(rows, "customer_id long, day date, category string").distinct()
    spark.sparkContext.setJobGroup("buying orders", "")
    try:
        found = purchase_sequences(table, one_in=10)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("buying orders")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    found = {tuple(r.pattern): r.customers for r in found.collect()}
    assert found and all(n == _followers(histories, p) for p, n in found.items())
    assert len(jobs) <= 8 + 2 * max(map(len, found))
