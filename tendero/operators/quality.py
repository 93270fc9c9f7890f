"""Data checks on the dimensions and the sales fact.

Each check returns the violations as rows (empty when clean), so it can gate
a load, feed a dashboard or be diffed between runs. They are aggregations and
window scans over the tables, never collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DimensionRules:
    table_name: str
    key: str
    required: tuple[str, ...]
    max_lengths: tuple[tuple[str, int], ...]
    current_code: str | None


# Integrity rules of the four dimensions: required columns, maximum text
# lengths and the code that may have only one current row.
DIMENSION_RULES = (
    DimensionRules("product_versions", "product_key",
                   ("product_id", "sku", "name", "category", "valid_from"),
                   (("sku", 50), ("name", 200)), "sku"),
    DimensionRules("customer_versions", "customer_key",
                   ("customer_id", "full_name", "valid_from"),
                   (("full_name", 200),), None),
    DimensionRules("store_versions", "store_key",
                   ("store_id", "store_code", "store_name", "city", "province", "region",
                    "valid_from"),
                   (("store_code", 20),), "store_code"),
    DimensionRules("employee_versions", "employee_key",
                   ("employee_id", "employee_number", "full_name", "valid_from"),
                   (("full_name", 200),), None),
)

def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_constraints(dim: DataFrame, rules: DimensionRules) -> DataFrame:
    """Key, required-column, length and one-current-row violations of one dimension."""
    name = F.lit(rules.table_name)
    key_text = F.col(rules.key).cast("string")
    found = [dim.groupBy(key_text.alias("key_value")).agg(F.count("*").alias("rows"))
             .where(F.col("rows") > 1)
             .select(name.alias("table_name"), F.lit("duplicate_key").alias("rule"),
                     "key_value", "rows")]
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in rules.required])
    found.append(dim.where(missing).groupBy(key_text.alias("key_value"))
                 .agg(F.count("*").alias("rows"))
                 .select(name.alias("table_name"), F.lit("null_required").alias("rule"),
                         "key_value", "rows"))
    too_long = reduce(lambda a, b: a | b,
                      [F.char_length(c) > n for c, n in rules.max_lengths])
    found.append(dim.where(too_long).groupBy(key_text.alias("key_value"))
                 .agg(F.count("*").alias("rows"))
                 .select(name.alias("table_name"), F.lit("too_long").alias("rule"),
                         "key_value", "rows"))
    if rules.current_code:
        found.append(dim.where(F.col("is_current"))
                     .groupBy(F.col(rules.current_code).alias("key_value"))
                     .agg(F.count("*").alias("rows")).where(F.col("rows") > 1)
                     .select(name.alias("table_name"), F.lit("several_current").alias("rule"),
                             "key_value", "rows"))
    return _union(found)


def check_dimension_constraints(dims: dict[str, DataFrame]) -> DataFrame:
    """All violations across the four dimension snapshots, keyed by table name."""
    return _union([check_constraints(dims[r.table_name], r) for r in DIMENSION_RULES]
                  ).orderBy("table_name", "rule", "key_value")


# Business and surrogate keys whose version history is checked.
HISTORY_KEYS = (
    ("product_versions", "sku", "product_key"),
    ("store_versions", "store_code", "store_key"),
    ("customer_versions", "customer_id", "customer_key"),
    ("employee_versions", "employee_id", "employee_key"),
)


def history_violations(dim: DataFrame, table_name: str, business_key: str,
                       surrogate_key: str) -> DataFrame:
    """Broken type-2 rules per business key of one dimension.

    Versions are sorted by (valid_from, surrogate key) within each business
    key; each rule is a flag aggregated per key, then exploded to one row per
    broken rule.
    """
    order = Window.partitionBy(business_key).orderBy("valid_from", surrogate_key)
    rows = (dim.where(F.col(surrogate_key) != -1)
            .select(F.col(business_key).cast("string").alias("business_key"),
                    "valid_from", "valid_to", "is_current", "version",
                    F.lead("valid_from").over(order).alias("next_from"),
                    F.row_number().over(order).alias("position")))
    last = F.col("next_from").isNull()
    per_key = rows.groupBy("business_key").agg(
        F.count(F.when(F.col("is_current"), True)).alias("current_rows"),
        F.max(F.when(~last & F.col("valid_to").isNotNull()
                     & (F.date_add("valid_to", 1) != F.col("next_from")), 1)
              .otherwise(0)).alias("gap"),
        F.max(F.when((~last & F.col("valid_to").isNull())
                     | (last & F.col("valid_to").isNotNull() & F.col("is_current")), 1)
              .otherwise(0)).alias("open_not_last"),
        F.max(F.when(~F.col("version").eqNullSafe(F.col("position")), 1)
              .otherwise(0)).alias("bad_version"))
    broken = F.array(
        F.when(F.col("current_rows") == 0, F.lit("no_current")),
        F.when(F.col("current_rows") > 1, F.lit("several_current")),
        F.when(F.col("gap") == 1, F.lit("gap_or_overlap")),
        F.when(F.col("open_not_last") == 1, F.lit("open_not_last")),
        F.when(F.col("bad_version") == 1, F.lit("version_order")))
    return per_key.select(
        F.lit(table_name).alias("table_name"), "business_key",
        F.explode(F.filter(broken, lambda r: r.isNotNull())).alias("rule"))


def scd_history_check(dims: dict[str, DataFrame]) -> DataFrame:
    """Type-2 history violations of all four dimensions."""
    return _union([history_violations(dims[t], t, bk, sk) for t, bk, sk in HISTORY_KEYS]
                  ).orderBy("table_name", "business_key", "rule")


# Columns that differ between two loads of the same till line.
LOAD_COLUMNS = ("sales_key", "processed_at", "batch_id")


def duplicate_ticket_lines(facts: DataFrame) -> DataFrame:
    """Groups of fact rows equal in every column but their load identifiers.

    Grouping treats NULLs as equal; the shuffle is on the whole line, so no
    single key concentrates the work.
    """
    content = [c for c in facts.columns if c not in LOAD_COLUMNS]
    groups = facts.groupBy(*content).agg(
        F.count("*").alias("copies"), F.min("sales_key").alias("first_sales_key"))
    return (groups.where(F.col("copies") > 1)
            .select("first_sales_key", "ticket_id", "line_number", "date_key", "product_key",
                    "store_key", "copies",
                    (F.col("total") * (F.col("copies") - 1)).cast("decimal(28,2)")
                    .alias("extra_sales"))
            .orderBy("first_sales_key"))


def unmatched_fact_keys(facts: DataFrame, calendar: DataFrame, products: DataFrame,
                        stores: DataFrame, customers: DataFrame) -> DataFrame:
    """Sale lines that reports lose, one row per (sales_key, reason).

    The calendar is broadcast; products and stores join by broadcast while
    their measured size allows (they are small, fixed tables). For customers only
    the keys of closed versions are needed. The fact is read once.
    """
    days = calendar.select("date_key", F.lit(True).alias("_in_calendar"))
    product_state = products.select("product_key", F.col("is_current").alias("_product_cur"), F.lit(True).alias("_product"))
    store_state = stores.select("store_key", F.col("is_current").alias("_store_cur"), F.lit(True).alias("_store"))
    closed_customers = customers.where(~F.col("is_current")).select(
        "customer_key", F.lit(True).alias("_customer_closed")).distinct()
    lines = (facts.select("sales_key", "date_key", "product_key", "store_key", "customer_key")
             .join(F.broadcast(days), "date_key", "left")
             .join(product_state, "product_key", "left")
             .join(store_state, "store_key", "left")
             .join(closed_customers, "customer_key", "left"))
    reasons = F.array(
        F.when(F.col("_in_calendar").isNull(), F.lit("date_outside_calendar")),
        F.when((F.col("product_key") == -1) | F.col("_product").isNull(),
               F.lit("unknown_product")),
        F.when((F.col("store_key") == -1) | F.col("_store").isNull(),
               F.lit("unknown_store")),
        F.when(F.col("_product_cur") == F.lit(False), F.lit("closed_product")),
        F.when(F.col("_store_cur") == F.lit(False), F.lit("closed_store")),
        F.when(F.col("_customer_closed"), F.lit("closed_customer")))
    return lines.select("sales_key", F.explode(F.filter(reasons, lambda r: r.isNotNull()))
                        .alias("reason"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, repeated rows included."""
    return _union([df.agg(F.count("*").alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "row_count")
                   for name, df in tables.items()])
