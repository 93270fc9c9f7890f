"""Repair of a sales fact whose lines point at the wrong member versions or were loaded twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.functions.dates import day_of
from tendero.operators.quality import LOAD_COLUMNS
from tendero.operators.sales import left_lookup


def histories(versions: DataFrame, member: str) -> DataFrame:
    """Per surrogate key, the validity ranges and keys of all versions of its member."""
    key, source_id = f"{member}_key", f"{member}_id"
    ranges = versions.where(F.col("valid_from").isNotNull()).groupBy(source_id).agg(
        F.collect_set(F.struct("valid_from", "valid_to", F.col(key).alias("key"))).alias("history"))
    return versions.groupBy(key).agg(F.max(source_id).alias(source_id)).join(ranges, source_id).select(
        key, "history")


def repaired_facts(facts: DataFrame, products: DataFrame, stores: DataFrame, customers: DataFrame,
                   employees: DataFrame) -> DataFrame:
    """Every line with the keys valid on its date, and each resent line once; ``moved`` tells changed keys.

    A key stays when it is NULL or unknown, when the line has no real date, or when
    no version covers that date. Of lines then equal but for their load columns,
    the one with the smallest sales key stays. A second repair changes nothing.
    """
    keys = [f"{member}_key" for member in ("product", "store", "customer", "employee")]
    rows = facts.withColumn("_day", day_of("date_key")).withColumn("_keys", F.struct(*keys))
    for member, versions in (("product", products), ("store", stores), ("customer", customers),
                             ("employee", employees)):
        key = f"{member}_key"
        rows = left_lookup(rows, histories(versions, member), key, "history", "sales_key")
        valid = F.filter("history", lambda v: (v["valid_from"] <= F.col("_day")) & (
            v["valid_to"].isNull() | (v["valid_to"] >= F.col("_day"))))
        newest = F.array_max(F.transform(valid, lambda v: v["key"]))
        rows = rows.withColumn(key, F.coalesce(newest, F.col(key))).drop("history")
    rows = rows.withColumn("moved", ~F.struct(*keys).eqNullSafe(F.col("_keys")))
    content = [c for c in facts.columns if c not in LOAD_COLUMNS]
    kept = rows.groupBy(*content).agg(F.min(F.struct(*LOAD_COLUMNS, "moved")).alias("_load"))
    return kept.select("*", "_load.*").select(*facts.columns, "moved")
