"""Till-line intake: staging, validation, key lookup and line measures.

These are the steps of the sales load, each a DataFrame function so it can be
tested alone and composed by the batch and stream loaders. Nothing here
deduplicates: a line resent under a new staging id is judged and loaded again,
as the till sent it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.functions.dates import date_key

UNKNOWN_KEY = -1
COST_RATIO = 0.7


def stage_raw_sales(raw: DataFrame, as_of: datetime, batch_id: str) -> DataFrame:
    """Land raw till lines with all their columns, filling defaults only for NULLs.

    ``loaded_at`` defaults to ``as_of``, ``processed`` to false and ``batch_id``
    to the given batch. Every other value passes unchanged.
    """
    defaults = {
        "loaded_at": F.coalesce(F.col("loaded_at"), F.lit(as_of).cast("timestamp_ntz")),
        "processed": F.coalesce(F.col("processed"), F.lit(False)),
        "batch_id": F.coalesce(F.col("batch_id"), F.lit(batch_id)),
    }
    return raw.withColumns(defaults)


def pending(staged: DataFrame) -> DataFrame:
    """Rows waiting to be loaded: processed is false (NULL is not pending)."""
    return staged.where(F.col("processed") == F.lit(False))


def rejection_reason():
    """The first failing rule of a staged line, NULL when it can be loaded."""
    return (F.when(F.col("sold_at").isNull(), "missing_date")
            .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), "bad_quantity")
            .when(F.col("unit_price").isNull() | (F.col("unit_price") <= 0), "bad_price")
            .when(F.col("total").isNull(), "missing_total"))


def validate_sales(staged: DataFrame) -> DataFrame:
    """Pending lines with ``status`` ('valid' or 'rejected') and ``reason``."""
    reason = rejection_reason()
    return (pending(staged)
            .withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), "valid")
                        .otherwise("rejected")))


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) halves of a validated frame."""
    return (checked.where(F.col("status") == "valid"),
            checked.where(F.col("status") == "rejected"))


def current_key_by_id(versions: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """Current surrogate key per source id; the greatest wins when several are current."""
    return (versions.where(F.col("is_current") & F.col(id_col).isNotNull())
            .groupBy(id_col).agg(F.max(key_col).alias(key_col)))


def left_lookup(rows: DataFrame, keys: DataFrame, id_col: str, key_col: str,
                spread_by: str = "staging_id") -> DataFrame:
    """Left lookup of ``key_col`` by ``id_col`` that NULL ids cannot skew.

    The probe key is (id is NULL, id); a NULL id gets a salt from
    ``spread_by`` instead, so those rows never match and, in a sort-merge join,
    spread over all partitions rather than hashing to one. The input is scanned
    once.
    """
    is_null = F.col(id_col).isNull()
    salt = F.xxhash64(F.col(spread_by))
    probe = rows.withColumn("_probe", F.struct(
        is_null.alias("n"), F.when(is_null, salt).otherwise(F.col(id_col)).alias("v")))
    build = keys.select(F.struct(F.lit(False).alias("n"), F.col(id_col).alias("v"))
                        .alias("_probe"), key_col)
    return probe.join(build, "_probe", "left").drop("_probe")


def resolve_sales_keys(valid: DataFrame, products: DataFrame, stores: DataFrame,
                       customers: DataFrame, employees: DataFrame,
                       fallback_key: int = UNKNOWN_KEY) -> DataFrame:
    """Add the date key and the current product, store, customer and employee keys.

    An unmatched product or store gets ``fallback_key`` (the Unknown member);
    an unmatched customer or employee stays NULL. Closed versions never match.
    Products and customers are merged in, not broadcast: they grow with the business, and
    every load would send them through the driver again. Stores and employees are few, so
    Spark may broadcast them. Adaptive execution splits skewed partitions.
    """
    rows = valid.withColumn("date_key", date_key(F.col("sold_at")))
    for name, versions in (("product", products), ("store", stores), ("customer", customers),
                           ("employee", employees)):
        keys = current_key_by_id(versions, f"{name}_id", f"{name}_key")
        if name in ("product", "customer"):
            keys = keys.hint("merge")
        rows = left_lookup(rows, keys, f"{name}_id", f"{name}_key")
    return (rows.withColumn("product_key", F.coalesce("product_key", F.lit(fallback_key)))
            .withColumn("store_key", F.coalesce("store_key", F.lit(fallback_key))))


def derive_sales_measures(rows: DataFrame, cost_ratio: float = COST_RATIO) -> DataFrame:
    """Line cost and margin from price, quantity and a fixed cost ratio.

    cost = price x qty x ratio and margin = price x qty x (1 - ratio), each
    computed in exact decimals and rounded once to cents, half away from zero.
    Where a result does not fit its column, it stays NULL and the line loads.
    """
    ratio = F.lit(cost_ratio).cast("decimal(4,3)")
    gross = (F.col("unit_price") * F.col("quantity")).try_cast("decimal(31,6)")
    cost = F.round(gross * ratio, 2).try_cast("decimal(18,2)")
    margin = F.round(gross * (F.lit(1) - ratio).cast("decimal(4,3)"), 2).try_cast("decimal(18,2)")
    return rows.withColumn("cost", cost).withColumn("margin", margin)


def line_margin_pct(facts: DataFrame) -> DataFrame:
    """Margin as a percentage of the line total; 0 when the total is not positive."""
    pct = F.when(F.col("total") > 0,
                 F.try_divide(F.col("margin").cast("double"), F.col("total").cast("double"))
                 * F.lit(100.0)).otherwise(F.lit(0.0))
    return facts.select("sales_key", pct.alias("margin_pct"))


FACT_COLUMNS = (
    "sales_key", "date_key", "product_key", "customer_key", "store_key", "employee_key",
    "ticket_id", "line_number", "quantity", "unit_price", "discount", "tax", "total",
    "cost", "margin", "processed_at", "batch_id", "source",
)


def to_fact_rows(measured: DataFrame, batch_id: str | Column | None,
                 processed_at: datetime | None) -> DataFrame:
    """Shape resolved, measured lines as sales fact rows stamped with their batch.

    The staging id becomes the sales key, so a reload of the same line gets
    the same key and a retry can replace its own output.
    """
    stamped = measured.withColumns({
        "sales_key": F.col("staging_id"),
        "processed_at": F.lit(processed_at).cast("timestamp_ntz"),
        "batch_id": F.lit(batch_id).cast("string"),
    })
    return stamped.select(*FACT_COLUMNS)
