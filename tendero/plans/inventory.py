"""Stock reports over the daily product x store snapshots.

Closing stock does not add over time, so "latest" figures pick one snapshot
per product and store with ``max_by`` over a struct of (date, snapshot key),
a map-side aggregate rather than a sort. Runs of zero-stock days use the
gaps-and-islands trick (date minus row number is constant along a run), which
needs one sort per product-store pair and no self-join.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero.functions import measures as M
from tendero.functions.dates import day_of, key_of
from tendero.functions.versions import versions
from tendero.operators.calendar import calendar_lines

PAIR = ["product_key", "store_key"]


def _day(date_key_col: str = "date_key"):
    """The day a date key names; NULL for a key that is not a real date."""
    return F.try_to_date(F.col(date_key_col).cast("string"), "yyyyMMdd")


def latest_calendar_date(stock: DataFrame, calendar: DataFrame) -> DataFrame:
    """One-row table with the greatest snapshot date key that is a calendar day."""
    return calendar_lines(stock.select("date_key"), calendar).agg(
        F.max("date_key").alias("date_key"))


def _on_latest_date(stock: DataFrame, calendar: DataFrame) -> DataFrame:
    latest = latest_calendar_date(stock, calendar)
    return stock.join(F.broadcast(latest), "date_key")


def inventory_turnover(stock: DataFrame, products: DataFrame, n: int = 20,
                       exact: bool = False, current_only: bool = True) -> DataFrame:
    """The ``n`` current products with the highest turnover.

    Mean stock and turnover are truncated integers, as stock is counted in
    whole units; ``exact`` gives them as fractions instead.
    """
    keys = ["sku", "name", "category"]
    rows = stock.join(versions(products, current_only).select("product_key", *keys),
                      "product_key")
    grouped = rows.groupBy(*keys).agg(
        F.sum("sold").alias("units_sold"), F.sum("closing_stock").alias("stock_sum"),
        F.count("*").alias("snapshots"), F.sum("shrinkage").alias("shrinkage"))
    if exact:
        mean_stock = F.try_divide(F.col("stock_sum").cast("double"),
                                  F.col("snapshots").cast("double"))
        turnover = F.when(F.col("mean_stock") > 0, F.try_divide(
            F.col("units_sold").cast("double"), F.col("mean_stock"))).otherwise(0.0)
    else:
        mean_stock = F.expr("stock_sum div snapshots")
        turnover = F.when(F.col("mean_stock") > 0,
                          F.expr("units_sold div mean_stock")).otherwise(0).cast("bigint")
    return (grouped.withColumn("mean_stock", mean_stock)
            .withColumn("turnover", turnover)
            .select("sku", "name", "category", "units_sold", "mean_stock", "turnover",
                    "shrinkage")
            .orderBy(F.col("turnover").desc(), *[F.col(k).asc_nulls_first() for k in keys])
            .limit(n))


def stock_by_store(stock: DataFrame, stores: DataFrame, calendar: DataFrame) -> DataFrame:
    """Closing stock, value and products per current store on the latest snapshot date."""
    keys = ["store_code", "store_name", "city"]
    rows = _on_latest_date(stock, calendar).join(
        stores.where(F.col("is_current")).select("store_key", *keys), "store_key")
    return (rows.groupBy(*keys)
            .agg(F.sum("closing_stock").alias("stock"), F.sum("stock_value").alias("value"),
                 F.count_distinct("product_key").alias("products"))
            .orderBy(F.col("stock").desc()))


def inventory_value_by_category(stock: DataFrame, products: DataFrame,
                                calendar: DataFrame) -> DataFrame:
    """Stock and stock value per current category on the latest snapshot date."""
    rows = _on_latest_date(stock, calendar).join(
        products.where(F.col("is_current")).select("product_key", "category"), "product_key")
    return (rows.groupBy("category")
            .agg(F.sum("closing_stock").alias("stock"), F.sum("stock_value").alias("value"),
                 F.count_distinct("product_key").alias("products"),
                 F.count_distinct("store_key").alias("stores"))
            .orderBy(F.col("value").desc()))


def stockout_days(stock: DataFrame) -> DataFrame:
    """Snapshot days, zero-stock days and the longest run of consecutive zero days.

    Distinct zero days are numbered per pair; a run is a constant
    (day - number), and a missing day breaks the run because the date jumps.
    """
    days = stock.select(*PAIR, "date_key", "closing_stock")
    per_pair = days.groupBy(*PAIR).agg(
        F.count_distinct("date_key").alias("snapshot_days"),
        F.count_distinct(F.when(F.col("closing_stock") == 0, F.col("date_key")))
        .alias("zero_days"))
    zero = days.where(F.col("closing_stock") == 0).select(*PAIR, "date_key").distinct()
    numbered = zero.withColumn(
        "island", F.date_sub(_day(), F.row_number().over(
            Window.partitionBy(*PAIR).orderBy("date_key")).cast("int")))
    runs = (numbered.groupBy(*PAIR, "island").agg(F.count("*").alias("run"))
            .groupBy(*PAIR).agg(F.max("run").alias("longest_zero_run")))
    return (per_pair.join(runs, PAIR, "left")
            .select(*PAIR, "snapshot_days", "zero_days",
                    F.coalesce("longest_zero_run", F.lit(0)).cast("bigint")
                    .alias("longest_zero_run"))
            .orderBy(*PAIR))


def _latest_snapshot(stock: DataFrame, *columns: str) -> DataFrame:
    """Per pair, the named columns of the snapshot with the greatest (date, key)."""
    order = F.struct("date_key", "inventory_key")
    picked = stock.groupBy(*PAIR).agg(
        F.max_by(F.struct(*columns), order).alias("latest"))
    return picked.select(*PAIR, *[F.col("latest")[c].alias(c) for c in columns])


def stock_below_safety(stock: DataFrame) -> DataFrame:
    """Pairs whose latest snapshot is below safety stock, with the shortfall."""
    latest = _latest_snapshot(stock, "date_key", "closing_stock", "safety_stock")
    return (latest.where(F.col("closing_stock") < F.col("safety_stock"))
            .withColumn("shortfall", F.col("safety_stock") - F.col("closing_stock"))
            .orderBy(*PAIR))


def days_of_inventory(stock: DataFrame, as_of: date, window_days: int = 30) -> DataFrame:
    """Latest closing stock over mean daily units sold in the ``window_days`` up to ``as_of``."""
    upto = stock.where(F.col("date_key") <= key_of(as_of))
    start = key_of(as_of - timedelta(days=window_days - 1))
    latest = _latest_snapshot(upto, "closing_stock")
    sold = upto.groupBy(*PAIR).agg(
        F.coalesce(F.sum(F.when(F.col("date_key") >= start, F.col("sold"))),
                   F.lit(0)).cast("bigint").alias("sold"))
    return (latest.join(sold, PAIR)
            .select(*PAIR, F.col("closing_stock").alias("stock"), "sold",
                    F.try_divide(F.col("closing_stock").cast("double"),
                                 F.try_divide(F.col("sold").cast("double"),
                                              F.lit(float(window_days)))).alias("days"))
            .orderBy(*PAIR))


def shrinkage_pct(stock: DataFrame) -> DataFrame:
    """Shrinkage as a percentage of opening stock per store and month."""
    return (stock.groupBy("store_key", F.floor(F.col("date_key") / 100).cast("int")
                          .alias("month_key"))
            .agg(F.sum("shrinkage").alias("shrinkage"), F.sum("opening_stock").alias("opening"))
            .withColumn("shrinkage_pct", M.times_100_over("shrinkage", "opening"))
            .orderBy("store_key", "month_key"))


def stock_balance_check(stock: DataFrame) -> DataFrame:
    """Snapshots whose movements do not add up or whose opening breaks the chain.

    'unbalanced': closing differs from opening plus movements (NULL as 0).
    'chain_break': the pair's previous snapshot closed at another figure.
    'missing_day': that previous snapshot is more than one day earlier.
    """
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    expected = (z("opening_stock") + z("receipts") - z("issues") - z("sold") + z("returns")
                + z("adjustments") - z("shrinkage"))
    order = Window.partitionBy(*PAIR).orderBy("date_key", "inventory_key")
    rows = stock.select(
        "inventory_key", "opening_stock", "closing_stock", expected.alias("computed"),
        F.lag("closing_stock").over(order).alias("previous_closing"),
        F.lag("date_key").over(order).alias("previous_key"), _day().alias("day"))
    previous_day = _day("previous_key")
    checks = F.array(
        F.when(F.col("closing_stock").cast("bigint") != F.col("computed"),
               F.struct(F.lit("unbalanced").alias("rule"),
                        F.col("computed").alias("expected"))),
        F.when(F.col("previous_key").isNotNull()
               & (F.col("previous_closing") != F.col("opening_stock")),
               F.struct(F.lit("chain_break").alias("rule"),
                        F.col("previous_closing").cast("bigint").alias("expected"))),
        F.when(F.col("previous_key").isNotNull()
               & (F.datediff(F.col("day"), previous_day) > 1),
               F.struct(F.lit("missing_day").alias("rule"),
                        F.col("previous_closing").cast("bigint").alias("expected"))))
    broken = rows.select("inventory_key", F.explode(F.filter(checks, lambda c: c.isNotNull()))
                         .alias("c"))
    return broken.select("inventory_key", "c.rule", "c.expected").orderBy("inventory_key", "rule")


def stock_age_fifo(stock: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """When the stock on hand of each product and store arrived, if the oldest units leave first.

    What is left then came in last, so receipts count from the latest day backwards until they
    cover the stock. ``received_on`` is NULL for units that no receipt explains. Versions of a
    product or store count as one. Each pair is first brought to one row per day.
    """
    pair = ["product_id", "store_id"]
    received = F.greatest(F.coalesce("receipts", F.lit(0)), F.lit(0)).cast("bigint")
    days = (stock.withColumn("day", day_of("date_key")).where("day IS NOT NULL")
            .join(products.select("product_key", "product_id"), "product_key")
            .join(stores.select("store_key", "store_id"), "store_key")
            .groupBy(*pair, "day").agg(F.sum(received).alias("received"),
                                       F.max_by("closing_stock", "inventory_key").alias("closing")))
    backwards = Window.partitionBy(*pair).orderBy(F.desc("day"))
    so_far = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = days.select(
        *pair, "day", "received", F.first("closing").over(so_far).alias("on_hand"),
        F.first("day").over(so_far).alias("latest"), F.sum("received").over(so_far).alias("covered"),
        F.lead("day").over(backwards).isNull().alias("is_first_day"))
    missing = F.col("on_hand") - F.col("covered")  # above 0 while receipts do not suffice
    parts = F.array(
        F.struct(F.col("day").alias("received_on"),
                 F.least("received", missing + F.col("received")).alias("units")),
        F.struct(F.lit(None).cast("date").alias("received_on"),
                 F.when(F.col("is_first_day"), missing).alias("units")))
    return (placed.select(*pair, "latest", F.inline(parts)).where("units > 0")
            .select(*pair, "received_on", "units", F.datediff("latest", "received_on").alias("age_days"))
            .orderBy(*pair, F.col("received_on").asc_nulls_first()))
