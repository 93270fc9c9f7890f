"""Reports on the staging feeds: rejects, backlog, arrival delays, conflicts and hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.operators.sales import pending, rejection_reason, split_valid, validate_sales
from tendero.operators.scd import normalized_code

MICROS_PER_HOUR = 3_600_000_000.0


def rejected_sales_summary(staged: DataFrame) -> DataFrame:
    """Rejected pending till lines per staging batch and reason."""
    _, rejected = split_valid(validate_sales(staged))
    return (rejected.groupBy("batch_id", "reason")
            .agg(F.count("*").alias("rows"),
                 F.count_distinct("ticket_id").alias("tickets"),
                 F.sum("total").cast("decimal(28,2)").alias("lost_total"))
            .orderBy("batch_id", "reason"))


def pending_backlog(staged: DataFrame) -> DataFrame:
    """Size and age of the unprocessed backlog per staging batch and store."""
    return (pending(staged).groupBy("batch_id", "store_id")
            .agg(F.count("*").alias("rows"),
                 F.min("loaded_at").alias("oldest_loaded_at"),
                 F.max("loaded_at").alias("newest_loaded_at"),
                 F.min("sold_at").alias("oldest_sold_at"))
            .orderBy("batch_id", "store_id"))


def sale_arrival_delays(staged: DataFrame) -> DataFrame:
    """Lines, mean and longest delay between sale and load, per sale date."""
    delay = (F.timestamp_diff("MICROSECOND", F.col("sold_at"), F.col("loaded_at"))
             .cast("double") / F.lit(MICROS_PER_HOUR))
    rows = (staged.where(F.col("sold_at").isNotNull() & F.col("loaded_at").isNotNull())
            .select(F.to_date("sold_at").alias("sale_date"), delay.alias("delay")))
    return (rows.groupBy("sale_date")
            .agg(F.count("*").alias("lines"), F.avg("delay").alias("mean_delay_hours"),
                 F.max("delay").alias("max_delay_hours"),
                 F.count(F.when(F.col("delay") > 24, True)).alias("lines_over_24h"))
            .orderBy("sale_date"))


def staged_product_conflicts(feed: DataFrame) -> DataFrame:
    """Product keys staged several times with differing tracked values, and the winner."""
    rows = pending(feed).where(F.col("sku").isNotNull()).withColumn(
        "key", normalized_code("sku"))
    variant = F.struct("name", "sale_price", "category", "status")
    grouped = rows.groupBy("key").agg(
        F.count("*").alias("staged_rows"),
        F.count_distinct(variant).alias("variants"),
        F.max_by("staging_id", F.struct("updated_at", "staging_id")).alias("winner_staging_id"))
    return (grouped.where(F.col("variants") > 1)
            .select(F.col("key").alias("sku"), "staged_rows", "variants", "winner_staging_id")
            .orderBy("sku"))


def sales_by_hour(staged: DataFrame) -> DataFrame:
    """Lines, tickets and sales per store and hour of the day, for staffing.

    The sales fact keeps only the day, so the hour comes from the till's sale
    time in staging. Every till line that passes the load's validation rules
    counts, whether already loaded or still pending; resent copies count again,
    as in the fact.
    """
    valid = staged.where(rejection_reason().isNull())
    return (valid.groupBy("store_id", F.hour("sold_at").alias("hour"))
            .agg(F.count("*").alias("lines"), F.count_distinct("ticket_id").alias("tickets"),
                 F.sum("total").cast("decimal(28,2)").alias("sales"))
            .orderBy("store_id", "hour"))
