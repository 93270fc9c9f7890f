"""Customer reports: segments, top customers, cohorts and segment migration.

The customer dimension grows with the business, so it is not hinted for
broadcast: Catalyst and adaptive execution pick a broadcast only while its
measured size is under the threshold, else a sort-merge join. Anonymous lines
(NULL customer key) are filtered before the join so they never pile up in the
NULL-key partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendero.functions import measures as M
from tendero.functions.versions import versions
from tendero.operators.calendar import calendar_lines

SKETCH_BITS = 14  # a sketch of 2^14 registers counts within about 0.8 % (one standard error)


def customer_segments(facts: DataFrame, customers: DataFrame,
                      current_only: bool = True) -> DataFrame:
    """Buying customers, tickets, sales, mean line and sales per customer by segment."""
    current = versions(customers, current_only).select("customer_key", "segment")
    return (facts.where(F.col("customer_key").isNotNull())
            .join(current, "customer_key")
            .groupBy("segment")
            .agg(F.count_distinct("customer_key").alias("customers"), M.tickets(),
                 M.total("total", "sales"), M.mean("total").alias("avg_line"))
            .withColumn("sales_per_customer", M.ratio("sales", "customers"))
            .orderBy(F.col("sales").desc()))


def top_customers(facts: DataFrame, customers: DataFrame, calendar: DataFrame,
                  n: int = 20, current_only: bool = True) -> DataFrame:
    """The ``n`` current customers with the highest sales, with first and last purchase."""
    keys = ["customer_id", "full_name", "segment", "city"]
    current = versions(customers, current_only).select("customer_key", *keys)
    lines = calendar_lines(facts.where(F.col("customer_key").isNotNull()), calendar, "date")
    return (lines.join(current, "customer_key")
            .groupBy(*keys)
            .agg(M.tickets(), M.total("quantity", "units"), M.total("total", "sales"),
                 M.mean("total").alias("avg_line"),
                 F.min("date").alias("first_purchase"), F.max("date").alias("last_purchase"))
            .orderBy(F.col("sales").desc(), *[F.col(k).asc_nulls_first() for k in keys])
            .limit(n))


def customer_cohorts(facts: DataFrame, customers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Active customers and sales per (month of first purchase, month of activity).

    Lines are reduced to one row per (customer, month) before the cohort is
    found, so the window over a customer's months sees at most one row per
    month however many lines the customer has.
    """
    ids = customers.select("customer_key", "customer_id")
    lines = calendar_lines(facts.where(F.col("customer_key").isNotNull()), calendar,
                           "year", "month").join(ids, "customer_key")
    monthly = (lines.groupBy("customer_id",
                             (F.col("year") * 100 + F.col("month")).alias("activity_month"))
               .agg(F.sum("total").alias("sales")))
    cohort = F.min("activity_month").over(Window.partitionBy("customer_id"))
    return (monthly.withColumn("cohort_month", cohort)
            .groupBy("cohort_month", "activity_month")
            .agg(F.count("*").alias("customers"),
                 F.sum("sales").cast("decimal(28,2)").alias("sales"))
            .orderBy("cohort_month", "activity_month"))


def customer_segment_migration(customers: DataFrame) -> DataFrame:
    """Customers moving between segments from one version to the next, per year."""
    order = Window.partitionBy("customer_id").orderBy("valid_from", "customer_key")
    steps = customers.select(
        "customer_id", "segment", "valid_from",
        F.lag("segment").over(order).alias("from_segment"),
        F.row_number().over(order).alias("position"))
    moves = steps.where((F.col("position") > 1)
                        & ~F.col("from_segment").eqNullSafe(F.col("segment")))
    return (moves.groupBy(F.year("valid_from").alias("year"), "from_segment",
                          F.col("segment").alias("to_segment"))
            .agg(F.count("*").alias("moves"),
                 F.count_distinct("customer_id").alias("customers"))
            .orderBy("year", "from_segment", "to_segment"))


def _score(value: str, cuts: str, higher_is_better: bool = True):
    """1-5 by how many of the four quintile cut points ``value`` exceeds."""
    above = F.aggregate(F.col(cuts), F.lit(0),
                        lambda n, cut: n + F.when(F.col(value) > cut, 1).otherwise(0))
    return (above + 1) if higher_is_better else (F.lit(5) - above)


def customer_rfm(facts: DataFrame, customers: DataFrame, calendar: DataFrame,
                 as_of: date, accuracy: int = 10_000) -> DataFrame:
    """Recency, frequency and monetary value per customer, each scored 1 (low) to 5.

    Recency is the days from the last purchase to ``as_of`` (fewer is better),
    frequency the distinct tickets and monetary the sales. Score cut points are
    the approximate 20/40/60/80 % quantiles over all customers, taken from one
    mergeable sketch and read as a scalar subquery, so scoring needs no global
    sort of the customer base.
    """
    ids = customers.select("customer_key", "customer_id")
    lines = calendar_lines(facts.where(F.col("customer_key").isNotNull()), calendar,
                           "date").join(ids, "customer_key")
    per_customer = (lines.where(F.col("date") <= F.lit(as_of))
                    .groupBy("customer_id")
                    .agg(F.max("date").alias("last_purchase"), M.tickets().alias("frequency"),
                         F.sum("total").cast("decimal(28,2)").alias("monetary"))
                    .withColumn("recency_days",
                                F.datediff(F.lit(as_of), F.col("last_purchase")))
                    .withColumn("_monetary", F.col("monetary").cast("double")))
    levels = [0.2, 0.4, 0.6, 0.8]
    cuts = per_customer.agg(F.struct(
        F.percentile_approx("recency_days", levels, accuracy).alias("r"),
        F.percentile_approx("frequency", levels, accuracy).alias("f"),
        F.percentile_approx("_monetary", levels, accuracy).alias("m"))).scalar()
    scored = per_customer.withColumns(
        {"_r": cuts["r"], "_f": cuts["f"], "_m": cuts["m"]}).select(
        "customer_id", "last_purchase", "recency_days", "frequency", "monetary",
        _score("recency_days", "_r", higher_is_better=False).alias("r_score"),
        _score("frequency", "_f").alias("f_score"),
        _score("_monetary", "_m").alias("m_score"))
    return scored.withColumn(
        "rfm", F.concat_ws("", *[F.col(c).cast("string") for c in ("r_score", "f_score",
                                                                   "m_score")])
    ).orderBy("customer_id")


def daily_customer_sketches(facts: DataFrame, calendar: DataFrame, *by: str) -> DataFrame:
    """One mergeable sketch of the buying customers per day (and ``by``)."""
    return (calendar_lines(facts.where("customer_key IS NOT NULL"), calendar, "date").groupBy("date", *by)
            .agg(F.hll_sketch_agg("customer_key", F.lit(SKETCH_BITS)).alias("sketch")))


def customers_in_periods(days: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Approximate distinct customers of every period of the given lengths, from one ``sketch`` per ``date``.

    Periods end on each day from the first to the last. Days are cut into blocks as long as the
    period, which then covers the end of one block and the beginning of the next. Running unions
    from both ends of each block so answer any number of periods with two sketches each.
    """
    span = days.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    every = span.where("first IS NOT NULL").select("first", F.explode(F.sequence("first", "last")).alias("date"))
    placed = (every.join(days, "date", "left").withColumn("place", F.datediff("date", "first"))
              .withColumn("days", F.explode(F.array(*map(F.lit, lengths)))))
    block = Window.partitionBy("days", F.floor(F.col("place") / F.col("days")))

    def union(order: Column | str) -> Column:
        """Union of all sketches from the block's end up to here; NULL while there are none."""
        running = block.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.when(F.count("sketch").over(running) > 0, F.hll_union_agg("sketch").over(running))

    running = placed.select("days", "date", union("date").alias("upto"), union(F.desc("date")).alias("onward"))
    begins = running.select("days", F.expr("date_add(date, days - 1)").alias("date"), "onward")
    both = F.coalesce(F.hll_union("upto", "onward"), "upto", "onward")
    return (running.select("days", "date", "upto").join(begins, ["days", "date"], "left")
            .select(F.col("date").alias("period_end"), "days",
                    F.coalesce(F.hll_sketch_estimate(both), F.lit(0)).cast("double").alias("customers_approx"))
            .orderBy("period_end", "days"))
