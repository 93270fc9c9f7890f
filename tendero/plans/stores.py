"""Store and staff reports: regions, top stores and sales per employee.

Stores and staff are small fixed dimensions, broadcast by size. The flagship
store holds about a tenth of all lines; every aggregation here is partial
(map-side) before its shuffle, and distinct tickets are shuffled on
(group, ticket id), so that store does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.functions import measures as M
from tendero.functions.versions import versions


def sales_by_region(facts: DataFrame, stores: DataFrame,
                    current_only: bool = True) -> DataFrame:
    """Selling stores, tickets, units, sales, margin and mean line per current region."""
    current = versions(stores, current_only).select("store_key", "region")
    return (facts.join(current, "store_key")
            .groupBy("region")
            .agg(F.count_distinct("store_key").alias("stores"), M.tickets(),
                 M.total("quantity", "units"), M.total("total", "sales"),
                 M.total("margin", "margin"), M.mean("total").alias("avg_line"))
            .orderBy(F.col("sales").desc()))


def top_stores(facts: DataFrame, stores: DataFrame, n: int = 20,
               current_only: bool = True) -> DataFrame:
    """The ``n`` current stores with the highest sales, ties broken by the group key."""
    keys = ["store_code", "store_name", "city", "region", "store_type"]
    current = versions(stores, current_only).select("store_key", *keys)
    return (facts.join(current, "store_key")
            .groupBy(*keys)
            .agg(M.tickets(), M.total("quantity", "units"), M.total("total", "sales"),
                 M.total("margin", "margin"), M.mean("total").alias("avg_line"))
            .orderBy(F.col("sales").desc(), *[F.col(k).asc_nulls_first() for k in keys])
            .limit(n))


def employee_sales(facts: DataFrame, employees: DataFrame) -> DataFrame:
    """Tickets, lines, units and sales per employee and store, over all versions."""
    staff = employees.select("employee_key", "employee_id", "store_id")
    return (facts.join(staff, "employee_key")
            .groupBy("employee_id", "store_id")
            .agg(M.tickets(), F.count("*").alias("lines"),
                 M.total("quantity", "units"), M.total("total", "sales"))
            .orderBy("employee_id", "store_id"))
