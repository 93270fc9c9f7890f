"""Reports without reference SQL: formatting, approximations, forecast and the calendar."""

import math
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from tendero.functions.keys import assign_surrogate_keys
from tendero.jobs import loads, reports
from tendero.operators.calendar import build_calendar, session_calendar
from tendero.plans.budget import budget_forecast
from tendero.plans.sales import executive_summary
from tendero.schemas import TICKET_FACTS
from tendero.sources.tables import read_table
from tendero.sources.warehouse import LoadedTables

from .duck import diff_rows, duck_rows


def _facts(spark, rows):
    """Sale lines made up for the test: (ticket, customer, quantity, total, margin)."""
    full = [(i, 20240101, 1, customer, 1, 1, ticket, 1, Decimal(qty), Decimal("1.00"),
             Decimal("0.00"), Decimal("0.00"), Decimal(total), None, Decimal(margin), None,
             None, "POS") for i, (ticket, customer, qty, total, margin) in enumerate(rows)]
    return spark.createDataFrame(full, TICKET_FACTS)


def test_executive_summary_rounds_half_up_with_thousands(spark):
    facts = _facts(spark, [("T1", 7, "1.5000", "1000.00", "100.005"[:6]),
                           ("T1", 7, "1.0000", "234.50", "0.00"),
                           (None, None, "0.0000", "0.00", "0.00")])
    values = {r["metric"]: r["value"] for r in executive_summary(facts).collect()}
    assert values["sales"] == "1,234.50"
    assert values["units"] == "3"
    assert values["tickets"] == "1"
    assert values["customers"] == "1"
    assert values["avg_line"] == "411.50"
    assert values["margin"] == "100.00"
    assert values["margin_pct"] == "8.10%"


def test_ticket_value_quantiles_are_within_two_percent(spark, root):
    got = {r["store_key"]: r for r in reports.ticket_value_quantiles(spark, root).collect()}
    _, rows = duck_rows(root, """
        SELECT store_key, ticket_id, CAST(sum(total) AS DOUBLE) AS v FROM ticket_facts
        WHERE ticket_id IS NOT NULL GROUP BY 1, 2""")
    per_store = {}
    for store, _, value in rows:
        per_store.setdefault(store, []).append(value)
    for store, values in per_store.items():
        values.sort()
        assert got[store]["tickets"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = values[max(math.ceil(q * len(values)) - 1, 0)]
            assert abs(got[store][col] - exact) <= 0.02 * abs(exact) + 1e-9


def test_approx_customers_are_within_five_percent(spark, root):
    got = {(r["year"], r["month"], r["region"]): r
           for r in reports.approx_customers_by_month(spark, root).collect()}
    _, rows = duck_rows(root, """
        SELECT CAST(date_key // 10000 AS INT), CAST(date_key // 100 % 100 AS INT), s.region,
               count(*), count(DISTINCT f.customer_key)
        FROM ticket_facts f JOIN store_versions s ON s.store_key = f.store_key AND s.is_current
        WHERE date_key BETWEEN 20200101 AND 20301231
          AND try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL
        GROUP BY 1, 2, 3""")
    assert len(rows) == len(got)
    for year, month, region, lines, exact in rows:
        row = got[(year, month, region)]
        assert row["lines"] == lines
        assert abs(row["customers_approx"] - exact) <= 0.05 * exact


def test_budget_forecast_scales_last_year_by_growth(spark, root):
    forecast = reports.budget_forecast(spark, root)
    rows = forecast.collect()
    assert rows and all(r["budget_sales"] is not None for r in rows)
    assert len({r["budget_key"] for r in rows}) == len(rows)
    top = read_table(spark, root, "budget_plans").agg(F.max("budget_key")).first()[0]
    assert min(r["budget_key"] for r in rows) == top + 1
    years = {r["date_key"] // 10000 for r in rows}
    assert len(years) == 1
    target = years.pop()
    store, month_key = rows[0]["store_key"], rows[0]["date_key"] // 100
    _, sums = duck_rows(root, f"""
        SELECT date_key // 10000 AS y, date_key // 100 AS m, sum(total) FROM ticket_facts
        WHERE store_key = {store} AND date_key BETWEEN 20200101 AND 20301231
          AND try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL GROUP BY 1, 2""")
    by_year, by_month = {}, {}
    for y, m, s in sums:
        by_year[y] = by_year.get(y, 0) + s
        by_month[m] = s
    factor = by_year[target - 1] / by_year[target - 2] if by_year.get(target - 2) else 1
    base = by_month[month_key - 100]
    assert abs(float(rows[0]["budget_sales"]) - float(base * factor)) <= 0.01


def test_budget_forecast_ignores_an_unfinished_year(spark, small_root, scratch_dir):
    before = sorted(tuple(r) for r in reports.budget_forecast(spark, small_root).collect())
    loads.incremental_sales_load(spark, small_root, warehouse=scratch_dir)
    loaded = LoadedTables(spark, small_root, scratch_dir)
    assert loaded.table("ticket_facts").where("date_key >= 20250101").count() > 0
    assert before and all(row[1] // 10000 == 2025 for row in before)
    facts = read_table(spark, small_root, "ticket_facts").unionByName(
        loaded.warehouse.loaded_facts().where("date_key >= 20250101"))
    after = budget_forecast(facts, loaded.table("budget_plans"), loaded.table("store_versions"),
                            session_calendar(spark), 2025, reports.REPORT_AS_OF)
    assert sorted(tuple(r) for r in after.collect()) == before


def test_reports_include_what_a_warehouse_loaded(spark, small_root, scratch_dir):
    loaded = loads.incremental_sales_load(spark, small_root, warehouse=scratch_dir)
    added = loaded.where("date_key BETWEEN 20200101 AND 20301231").agg(F.sum("total")).first()[0]
    total = lambda root: sum(r.sales for r in reports.sales_by_month(spark, root).collect())
    assert total(LoadedTables(spark, small_root, scratch_dir)) == total(small_root) + added > added
    assert reports.pending_backlog(spark, LoadedTables(spark, small_root, scratch_dir)).count() == 0


def test_calendar_days_weeks_and_holidays(spark):
    days = {r["date"]: r for r in build_calendar(spark).collect()}
    assert len(days) == 4018
    assert days[date(2021, 1, 1)]["iso_week"] == 53
    assert days[date(2024, 12, 29)]["weekday"] == 1
    assert days[date(2024, 12, 29)]["day_name"] == "Sunday"
    assert days[date(2024, 2, 29)]["is_month_end"]
    assert days[date(2024, 12, 25)]["holiday_name"] == "Navidad"
    assert days[date(2030, 12, 31)]["date_key"] == 20301231
    assert sum(1 for r in days.values() if r["is_holiday"]) == 44


def test_surrogate_keys_are_dense_and_ordered_across_ranges(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("code"))
    keyed = assign_surrogate_keys(df, "key", ["code"], start=100, partitions=5).collect()
    pairs = sorted((r["code"], r["key"]) for r in keyed)
    assert [k for _, k in pairs] == list(range(101, 5101))
    adaptive = assign_surrogate_keys(df, "key", ["code"], start=spark.range(100, 101)).collect()
    assert [k for _, k in sorted((r["code"], r["key"]) for r in adaptive)] == list(range(101, 5101))
    assert assign_surrogate_keys(df.limit(0), "key", ["code"]).count() == 0


def test_customer_rfm_measures_and_scores(spark, root):
    rows = {r["customer_id"]: r for r in reports.customer_rfm(spark, root).collect()}
    _, exact = duck_rows(root, """
        SELECT c.customer_id, max(strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d'))::DATE,
               count(DISTINCT f.ticket_id), sum(f.total)
        FROM ticket_facts f JOIN customer_versions c ON c.customer_key = f.customer_key
        WHERE f.date_key BETWEEN 20200101 AND 20250115
          AND try_strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d') IS NOT NULL
        GROUP BY 1""")
    assert len(rows) == len(exact)
    for customer, last, tickets, sales in exact:
        row = rows[customer]
        assert (row["last_purchase"], row["frequency"], row["monetary"]) == (last, tickets, sales)
        assert row["recency_days"] == (date(2025, 1, 15) - last).days
    ordered = sorted(rows.values(), key=lambda r: float(r["monetary"]))
    assert all(a["m_score"] <= b["m_score"] for a, b in zip(ordered, ordered[1:]))
    assert {r["m_score"] for r in rows.values()} == {1, 2, 3, 4, 5}
    by_recency = sorted(rows.values(), key=lambda r: r["recency_days"])
    assert all(a["r_score"] >= b["r_score"] for a, b in zip(by_recency, by_recency[1:]))


def test_tables_and_business_views_answer_sql(spark, root):
    from tendero.operators.calendar import session_calendar
    from tendero.plans.consolidated import register_business_views
    from tendero.sources.tables import register_views

    names = register_views(spark, root, ["ticket_facts", "product_versions", "store_versions"])
    assert spark.sql("SELECT count(*) FROM ticket_facts").first()[0] > 0
    register_business_views(spark.table("ticket_facts"), session_calendar(spark),
                            spark.table("product_versions"), spark.table("store_versions"))
    monthly = spark.sql("SELECT year, month, sum(sales) AS s FROM main_kpis GROUP BY 1, 2")
    by_month = {(r["year"], r["month"]): r["s"] for r in monthly.collect()}
    daily = spark.sql("SELECT year, month, sum(sales) AS s FROM daily_consolidated GROUP BY 1, 2")
    assert by_month == {(r["year"], r["month"]): r["s"] for r in daily.collect()}
    assert "ticket_facts" in names


def test_all_versions_switch_keeps_every_line(spark, root):
    from tendero.plans.products import sales_by_category

    facts = read_table(spark, root, "ticket_facts")
    products = read_table(spark, root, "product_versions")
    every = sales_by_category(facts, products, current_only=False).drop("avg_line")
    recorded = reports.sales_by_category_all_versions(spark, root)
    assert diff_rows([tuple(r) for r in every.collect()],
                     [tuple(r) for r in recorded.collect()]) == []


def test_exact_turnover_keeps_fractions(spark, root):
    from tendero.plans.inventory import inventory_turnover

    stock = read_table(spark, root, "stock_snapshots")
    products = read_table(spark, root, "product_versions")
    whole = {r["sku"]: r for r in inventory_turnover(stock, products).collect()}
    exact = {r["sku"]: r for r in inventory_turnover(stock, products, exact=True).collect()}
    for sku, row in whole.items():
        assert int(exact[sku]["mean_stock"]) == row["mean_stock"]
        if row["mean_stock"] > 0:
            assert exact[sku]["turnover"] == row["units_sold"] / exact[sku]["mean_stock"]


def test_lookup_table_builds_literal_rows(spark):
    from tendero.sources.tables import lookup_table

    table = lookup_table(spark, [(1, "Costa"), (2, None)], "code INT, region STRING")
    assert [tuple(r) for r in table.orderBy("code").collect()] == [(1, "Costa"), (2, None)]
    assert table.schema.simpleString() == "struct<code:int,region:string>"


def test_purchase_frequency_by_store_and_year(spark, root):
    from tendero.operators.calendar import session_calendar
    from tendero.plans.sales import purchase_frequency

    facts = read_table(spark, root, "ticket_facts")
    rows = purchase_frequency(facts, session_calendar(spark), by=("store_key", "year")).collect()
    _, exact = duck_rows(root, """
        SELECT store_key, CAST(date_key // 10000 AS INT), count(DISTINCT ticket_id),
               count(DISTINCT customer_key)
        FROM ticket_facts WHERE date_key BETWEEN 20200101 AND 20301231
          AND try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL GROUP BY 1, 2""")
    got = {(r["store_key"], r["year"]): (r["tickets"], r["customers"]) for r in rows}
    assert got == {(s, y): (t, c) for s, y, t, c in exact}


def test_chain_budget_variance_adds_up_the_regions(spark, root):
    from tendero.operators.calendar import session_calendar
    from tendero.plans.budget import sales_vs_budget

    args = [read_table(spark, root, n) for n in ("ticket_facts", "budget_plans",
                                                 "store_versions")]
    regional = sales_vs_budget(*args, session_calendar(spark)).collect()
    chain = {(r["year"], r["month"]): r for r in
             sales_vs_budget(*args, session_calendar(spark), by_region=False).collect()}
    totals = {}
    for r in regional:
        totals[(r["year"], r["month"])] = totals.get((r["year"], r["month"]), 0) + r["actual"]
    assert set(totals) == set(chain)
    for key, actual in totals.items():
        assert chain[key]["actual"] == actual
        assert "region" not in chain[key].asDict()


def test_report_variants_round_and_regroup(spark, root):
    from tendero.operators.calendar import session_calendar
    from tendero.plans.products import top_products
    from tendero.plans.sales import weekday_kpis

    facts = read_table(spark, root, "ticket_facts")
    shares = [r["ticket_share"] for r in
              weekday_kpis(facts, session_calendar(spark), share_decimals=2).collect()]
    assert all(round(v, 2) == v for v in shares)
    ranked = top_products(facts, read_table(spark, root, "product_versions"), n=10,
                          keys=("name", "category"))
    assert ranked.columns[:2] == ["name", "category"] and ranked.count() == 10
    units = [r["units"] for r in ranked.collect()]
    assert units == sorted(units, reverse=True)
