"""Budget reports: sales against budget, budgets without sales, and a forecast.

Budgets are monthly per store at one of three levels: all products (product
and category NULL), category rows, or product rows. Facts are aggregated to
(store, month) before any fact-to-fact join, so a budget is counted once per
store-month however many lines were sold, and the join input is tiny.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero.functions import measures as M
from tendero.functions.dates import day_of
from tendero.functions.keys import assign_surrogate_keys
from tendero.operators.calendar import calendar_lines


def _month_key(date_key_col: str = "date_key"):
    return F.floor(F.col(date_key_col) / 100).cast("int")


def store_month_budget(budgets: DataFrame) -> DataFrame:
    """One budget per (store_key, month_key), choosing the broadest level present.

    All-products rows win over category rows, which win over product rows;
    within the chosen level the rows add up (a revised second row adds).
    """
    all_level = F.col("product_key").isNull() & F.col("category_key").isNull()
    category_level = F.col("product_key").isNull() & F.col("category_key").isNotNull()
    product_level = F.col("product_key").isNotNull()
    grouped = budgets.groupBy("store_key", _month_key().alias("month_key")).agg(
        F.sum(F.when(all_level, F.col("budget_sales"))).alias("all_sales"),
        F.count(F.when(all_level, True)).alias("all_rows"),
        F.sum(F.when(category_level, F.col("budget_sales"))).alias("category_sales"),
        F.count(F.when(category_level, True)).alias("category_rows"),
        F.sum(F.when(product_level, F.col("budget_sales"))).alias("product_sales"))
    chosen = (F.when(F.col("all_rows") > 0, F.col("all_sales"))
              .when(F.col("category_rows") > 0, F.col("category_sales"))
              .otherwise(F.col("product_sales")))
    return grouped.select("store_key", "month_key", chosen.alias("budget"))


def sales_vs_budget(facts: DataFrame, budgets: DataFrame, stores: DataFrame,
                    calendar: DataFrame, by_region: bool = True) -> DataFrame:
    """Actual sales against budget per month and current region, with variance.

    With ``by_region=False`` the comparison is per month for the whole chain
    (still over current stores), without the region column.
    """
    current = stores.where(F.col("is_current")).select("store_key", "region")
    region = ["region"] if by_region else []
    keys = ["year", "month", *region]
    actual = (calendar_lines(facts, calendar, "year", "month", "month_name")
              .join(current, "store_key")
              .groupBy("year", "month", "month_name", *region)
              .agg(F.sum("total").alias("actual")))
    budget = (store_month_budget(budgets).join(current, "store_key")
              .groupBy(F.floor(F.col("month_key") / 100).cast("int").alias("year"),
                       (F.col("month_key") % 100).cast("int").alias("month"), *region)
              .agg(F.sum("budget").cast("decimal(28,2)").alias("budget")))
    variance = (F.col("actual") - F.col("budget")).cast("decimal(28,2)")
    return (actual.join(budget, keys, "left")
            .withColumn("actual", F.col("actual").cast("decimal(28,2)"))
            .withColumn("variance", variance)
            .select("year", "month", "month_name", *region, "actual", "budget", "variance",
                    M.times_100_over("variance", "budget").alias("variance_pct"))
            .orderBy(*keys))


def budget_without_sales(budgets: DataFrame, facts: DataFrame) -> DataFrame:
    """Store-months with a budget but no sale line at all.

    The fact side is first reduced to its distinct (store, month) pairs, a
    map-side aggregate, and only those few rows meet the anti join.
    """
    selling = facts.select("store_key", _month_key().alias("month_key")).distinct()
    budgeted = budgets.groupBy("store_key", _month_key().alias("month_key")).agg(
        F.count("*").alias("budget_rows"),
        F.sum("budget_sales").alias("budget_sales"))
    return (budgeted.join(selling, ["store_key", "month_key"], "left_anti")
            .orderBy("store_key", "month_key"))


def budget_forecast(facts: DataFrame, budgets: DataFrame, stores: DataFrame,
                    calendar: DataFrame, year: int, created_at: datetime | None = None,
                    owner: str = "forecast", only_missing: bool = False) -> DataFrame:
    """Propose a monthly all-products budget per current store for ``year``.

    Each month's proposal is the store's sales in the same month of the year
    before, scaled by the store's growth over that year (no growth when the year
    before that had no sales). Quantity and margin budgets scale the same way.
    Sales of ``year`` itself play no part. Rows take the budget fact's columns
    and new budget keys above its maximum, in (store, month) order; with
    ``only_missing`` they are limited to store-months that have no budget yet.
    """
    current = stores.where(F.col("is_current")).select("store_key")
    last = F.col("year") == year - 1
    monthly = (calendar_lines(facts, calendar, "year", "month")
               .where(F.col("year").isin(year - 1, year - 2)).join(current, "store_key")
               .groupBy("store_key", "month")
               .agg(F.count(F.when(last, 1)).alias("lines"),
                    F.sum(F.when(last, F.col("total"))).alias("sales"),
                    F.sum(F.when(last, F.col("quantity"))).alias("units"),
                    F.sum(F.when(last, F.col("margin"))).alias("margin"),
                    F.sum(F.when(~last, F.col("total"))).alias("before")))
    store = Window.partitionBy("store_key")  # at most 12 rows
    growth = M.ratio(F.sum("sales").over(store), F.sum("before").over(store))
    scaled = lambda c, places: F.round(F.col(c).cast("double") * F.col("factor"), places).cast(
        f"decimal(18,{places})")
    proposal = (monthly.withColumn("factor", F.coalesce(growth, F.lit(1.0))).where("lines > 0").select(
        "store_key", (year * 10000 + F.col("month") * 100 + 1).cast("int").alias("date_key"),
        scaled("sales", 2).alias("budget_sales"), scaled("units", 4).alias("budget_quantity"),
        scaled("margin", 2).alias("budget_margin")))
    if only_missing:
        existing = budgets.select("store_key", _month_key().alias("month_key")).distinct()
        proposal = (proposal.withColumn("month_key", _month_key())
                    .join(existing, ["store_key", "month_key"], "left_anti").drop("month_key"))
    numbered = assign_surrogate_keys(proposal, "budget_key", ["store_key", "date_key"],
                                     start=budgets.agg(F.coalesce(F.max("budget_key"), F.lit(0))))
    stamp = F.lit(created_at).cast("timestamp_ntz")
    return numbered.select(
        "budget_key", "date_key", F.lit(None).cast("bigint").alias("product_key"),
        F.lit(None).cast("int").alias("category_key"), "store_key", "budget_sales",
        "budget_quantity", "budget_margin",
        F.lit(None).cast("decimal(18,2)").alias("operating_expenses"),
        stamp.alias("created_at"), stamp.alias("updated_at"), F.lit(owner).alias("owner"))


def store_month_budgets(budgets: DataFrame, stores: DataFrame) -> DataFrame:
    """One budget per store and month: its rows for all products, else those for categories, else the rest."""
    level = (F.when(F.col("product_key").isNull() & F.col("category_key").isNull(), 1)
             .when(F.col("product_key").isNull(), 2).otherwise(3))
    summed = (budgets.withColumn("month", F.trunc(day_of("date_key"), "month")).where("month IS NOT NULL")
              .join(stores.select("store_key", "store_id"), "store_key")
              .groupBy("store_id", "month", level.alias("level"))
              .agg(F.sum("budget_sales").cast("decimal(28,2)").alias("budget")))
    return summed.groupBy("store_id", "month").agg(F.min_by("budget", "level").alias("budget"))


def budget_by_day(budgets: DataFrame, facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Each store's monthly budget split over the days by what it sold on that weekday before the month.

    Shares are cut to whole cents, and the cents left go to the days with the largest part cut
    off, so the days add up to the month exactly. All sums are whole cents in decimals.
    """
    months = store_month_budgets(budgets, stores)
    sold = (facts.withColumn("day", day_of("date_key")).where("day IS NOT NULL")
            .join(stores.select("store_key", "store_id"), "store_key")
            .groupBy("store_id", F.trunc("day", "month").alias("month"), F.dayofweek("day").alias("weekday"))
            .agg(F.sum("total").cast("decimal(24,2)").alias("sold")))
    asked = months.select("store_id", "month", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday"), "budget")
    before = (Window.partitionBy("store_id", "weekday").orderBy(F.months_between("month", F.lit(date(1970, 1, 1))).cast("int"))
              .rangeBetween(Window.unboundedPreceding, -1))
    weights = (sold.unionByName(asked, allowMissingColumns=True)
               .withColumn("weight", F.greatest(F.coalesce(F.sum("sold").over(before) * 100, F.lit(0)), F.lit(0))
                           .cast("decimal(19,0)")).where("budget IS NOT NULL")
               .groupBy("store_id", "month").agg(
                   F.first("budget").alias("budget"), F.max("weight").alias("most"),
                   F.map_from_entries(F.collect_list(F.struct("weekday", "weight"))).alias("weights")))
    days = weights.select("store_id", "budget", "month", "most", "weights",
                          F.explode(F.sequence("month", F.last_day("month"))).alias("date"))
    weight = F.when(F.col("most") > 0, F.element_at("weights", F.dayofweek("date"))).otherwise(1).cast("decimal(19,0)")
    month = Window.partitionBy("store_id", "month")
    shared = (days.withColumn("weight", weight)
              .withColumn("all", F.sum("weight").over(month).cast("decimal(21,0)"))
              .withColumn("cents", (F.abs("budget") * 100).cast("decimal(17,0)"))
              .withColumn("part", F.col("cents") * F.col("weight"))
              .withColumn("whole", F.expr("part div all")).withColumn("cut", F.expr("part % all")))
    place = F.row_number().over(month.orderBy(F.desc("cut"), "date"))
    left = F.col("cents") - F.sum("whole").over(month)
    cents = F.col("whole") + F.when(place <= left, 1).otherwise(0)
    return shared.select("store_id", "date", (F.signum("budget").cast("int") * cents.cast("decimal(20,0)") * F.lit(Decimal("0.01")))
                         .cast("decimal(28,2)").alias("budget")).orderBy("store_id", "date")
