"""Report jobs: read the tables under ``root`` and return one report each."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tendero.operators import identities, quality
from tendero.operators.calendar import session_calendar
from tendero.plans import (budget, consolidated, customers, demand, inventory, products, sales, sequences,
                           staging, stores)
from tendero.sources.tables import read_table

# Reporting cut-off of the shipped warehouse snapshot: its last till lines are
# from 15 January 2025 and the load that produced it ran at noon that day.
REPORT_AS_OF = datetime(2025, 1, 15, 12, 0, 0)


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ticket_facts")


def sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_by_month(_facts(spark, root), session_calendar(spark))


def sales_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_by_quarter(_facts(spark, root), session_calendar(spark))


def sales_by_iso_week(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_by_iso_week(_facts(spark, root), session_calendar(spark))


def holiday_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.holiday_sales(_facts(spark, root), session_calendar(spark))


def daily_kpis(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return sales.daily_kpis(_facts(spark, root), session_calendar(spark), as_of)


def weekday_kpis(spark: SparkSession, root: str) -> DataFrame:
    return sales.weekday_kpis(_facts(spark, root), session_calendar(spark))


def month_over_month(spark: SparkSession, root: str) -> DataFrame:
    return sales.month_over_month(_facts(spark, root), session_calendar(spark))


def year_over_year(spark: SparkSession, root: str) -> DataFrame:
    return sales.year_over_year(_facts(spark, root), session_calendar(spark))


def purchase_frequency(spark: SparkSession, root: str) -> DataFrame:
    return sales.purchase_frequency(_facts(spark, root), session_calendar(spark))


def executive_summary(spark: SparkSession, root: str) -> DataFrame:
    return sales.executive_summary(_facts(spark, root))


def ticket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return sales.ticket_size_distribution(_facts(spark, root))


def ticket_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sales.ticket_value_quantiles(_facts(spark, root))


def approx_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return sales.approx_customers_by_month(
        _facts(spark, root), session_calendar(spark), read_table(spark, root, "store_versions"))


# ---------------------------------------------------------------- products

def _products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_versions")


def sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    return products.sales_by_category(_facts(spark, root), _products(spark, root))


def sales_by_category_all_versions(spark: SparkSession, root: str) -> DataFrame:
    return products.sales_by_category_all_versions(_facts(spark, root), _products(spark, root))


def sales_by_sku_all_versions(spark: SparkSession, root: str) -> DataFrame:
    return products.sales_by_sku_all_versions(_facts(spark, root), _products(spark, root))


def top_products(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return products.top_products(_facts(spark, root), _products(spark, root), n)


def discount_by_category(spark: SparkSession, root: str) -> DataFrame:
    return products.discount_by_category(_facts(spark, root), _products(spark, root))


def bcg_matrix(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF,
               share_cut: float = 10, growth_cut: float = 10) -> DataFrame:
    return products.bcg_matrix(_facts(spark, root), _products(spark, root), as_of,
                               share_cut, growth_cut)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return products.products_bought_together(_facts(spark, root), _products(spark, root))


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    return products.product_price_history(_products(spark, root))


# ---------------------------------------------------------------- stores and staff

def _stores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "store_versions")


def sales_by_region(spark: SparkSession, root: str) -> DataFrame:
    return stores.sales_by_region(_facts(spark, root), _stores(spark, root))


def top_stores(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return stores.top_stores(_facts(spark, root), _stores(spark, root), n)


def employee_sales(spark: SparkSession, root: str) -> DataFrame:
    return stores.employee_sales(_facts(spark, root), read_table(spark, root,
                                                                  "employee_versions"))


# ---------------------------------------------------------------- customers

def _customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customer_versions")


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_segments(_facts(spark, root), _customers(spark, root))


def top_customers(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return customers.top_customers(_facts(spark, root), _customers(spark, root),
                                   session_calendar(spark), n)


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_cohorts(_facts(spark, root), _customers(spark, root),
                                      session_calendar(spark))


def customer_rfm(spark: SparkSession, root: str,
                 as_of: date = REPORT_AS_OF.date()) -> DataFrame:
    return customers.customer_rfm(_facts(spark, root), _customers(spark, root),
                                  session_calendar(spark), as_of)


def customer_segment_migration(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_segment_migration(_customers(spark, root))


# ---------------------------------------------------------------- business views

def daily_consolidated(spark: SparkSession, root: str) -> DataFrame:
    return consolidated.daily_consolidated(_facts(spark, root), session_calendar(spark),
                                           _products(spark, root), _stores(spark, root))


def main_kpis(spark: SparkSession, root: str) -> DataFrame:
    return consolidated.main_kpis(_facts(spark, root), session_calendar(spark),
                                  _products(spark, root), _stores(spark, root))


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    return consolidated.sales_cube(_facts(spark, root), session_calendar(spark),
                                   _products(spark, root), _stores(spark, root))


# ---------------------------------------------------------------- stock

# Last day of the shipped stock snapshots.
STOCK_AS_OF = date(2024, 12, 31)


def _stock(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stock_snapshots")


def inventory_turnover(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return inventory.inventory_turnover(_stock(spark, root), _products(spark, root), n)


def stock_by_store(spark: SparkSession, root: str) -> DataFrame:
    return inventory.stock_by_store(_stock(spark, root), _stores(spark, root),
                                    session_calendar(spark))


def inventory_value_by_category(spark: SparkSession, root: str) -> DataFrame:
    return inventory.inventory_value_by_category(_stock(spark, root), _products(spark, root),
                                                 session_calendar(spark))


def stockout_days(spark: SparkSession, root: str) -> DataFrame:
    return inventory.stockout_days(_stock(spark, root))


def stock_below_safety(spark: SparkSession, root: str) -> DataFrame:
    return inventory.stock_below_safety(_stock(spark, root))


def days_of_inventory(spark: SparkSession, root: str, as_of: date = STOCK_AS_OF) -> DataFrame:
    return inventory.days_of_inventory(_stock(spark, root), as_of)


def shrinkage_pct(spark: SparkSession, root: str) -> DataFrame:
    return inventory.shrinkage_pct(_stock(spark, root))


def stock_balance_check(spark: SparkSession, root: str) -> DataFrame:
    return inventory.stock_balance_check(_stock(spark, root))


# ---------------------------------------------------------------- budget

def _budgets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "budget_plans")


def sales_vs_budget(spark: SparkSession, root: str) -> DataFrame:
    return budget.sales_vs_budget(_facts(spark, root), _budgets(spark, root),
                                  _stores(spark, root), session_calendar(spark))


def budget_without_sales(spark: SparkSession, root: str) -> DataFrame:
    return budget.budget_without_sales(_budgets(spark, root), _facts(spark, root))


def budget_forecast(spark: SparkSession, root: str, year: int | None = None,
                    as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """The budget that the last complete year before ``as_of`` suggests for the next, or for ``year``."""
    return budget.budget_forecast(_facts(spark, root), _budgets(spark, root),
                                  _stores(spark, root), session_calendar(spark),
                                  year or as_of.year, as_of)


# ---------------------------------------------------------------- staging feeds

def _pos_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pos_feed")


def rejected_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    return staging.rejected_sales_summary(_pos_feed(spark, root))


def pending_backlog(spark: SparkSession, root: str) -> DataFrame:
    return staging.pending_backlog(_pos_feed(spark, root))


def sale_arrival_delays(spark: SparkSession, root: str) -> DataFrame:
    return staging.sale_arrival_delays(_pos_feed(spark, root))


def sales_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return staging.sales_by_hour(_pos_feed(spark, root))


def staged_product_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return staging.staged_product_conflicts(read_table(spark, root, "product_feed"))


# ---------------------------------------------------------------- checks

DIMENSIONS = ("product_versions", "customer_versions", "store_versions", "employee_versions")


def _dims(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in DIMENSIONS}


def check_dimension_constraints(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_dimension_constraints(_dims(spark, root))


def scd_history_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.scd_history_check(_dims(spark, root))


def duplicate_ticket_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_ticket_lines(_facts(spark, root))


def unmatched_fact_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.unmatched_fact_keys(_facts(spark, root), session_calendar(spark),
                                       _products(spark, root), _stores(spark, root),
                                       _customers(spark, root))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    tables = {**_dims(spark, root), "ticket_facts": _facts(spark, root),
              "calendar": session_calendar(spark)}
    return quality.table_row_counts(tables)


# ---------------------------------------------------------------- planning and customers

def stock_age_fifo(spark: SparkSession, root: str) -> DataFrame:
    """Age of the stock on hand per product and store, to find goods that lie too long."""
    return inventory.stock_age_fifo(read_table(spark, root, "stock_snapshots"), _products(spark, root),
                                    _stores(spark, root))


def customer_identities(spark: SparkSession, root: str) -> DataFrame:
    """The customer ids that belong to one person, so that each person counts once."""
    return identities.customer_identities(read_table(spark, root, "customer_contacts"))


def budget_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales targets per store that add up to its monthly budget."""
    return budget.budget_by_day(_budgets(spark, root), _facts(spark, root), _stores(spark, root))


def seasonal_demand(spark: SparkSession, root: str, start: date = date(2024, 1, 1)) -> DataFrame:
    """Expected weekly units per product and store from ``start`` on, for ordering ahead."""
    return demand.seasonal_demand(read_table(spark, root, "weekly_demand"), start)


def replenishment_orders(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries to stores that are short of a product, from other stores first."""
    return demand.replenishment_orders(read_table(spark, root, "weekly_demand"))


def purchase_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Orders in which at least a fifth of the customers come to buy categories."""
    return sequences.purchase_sequences(sequences.purchase_histories(
        _facts(spark, root), session_calendar(spark), _customers(spark, root), _products(spark, root)))
