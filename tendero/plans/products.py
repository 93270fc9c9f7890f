"""Product reports: categories, top sellers, discounts, BCG matrix and price history.

Sale lines join the product dimension on its surrogate key. "Current" reports
keep only current versions, so a product's sales recorded against a closed
version drop out; the ``*_all_versions`` reports keep every version. The
product catalog is small and fixed, so Catalyst broadcasts it by size; the
fact is never shuffled for the join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero.functions import measures as M
from tendero.functions.dates import key_of, month_start
from tendero.functions.versions import versions
from tendero.session import checkpoint_dir


def sales_by_category(facts: DataFrame, products: DataFrame,
                      current_only: bool = True) -> DataFrame:
    """Products sold, units, sales, margin, margin % and mean line per current category."""
    lines = facts.join(versions(products, current_only)
                       .select("product_key", "category", "subcategory"),
                       "product_key")
    return (lines.groupBy("category", "subcategory")
            .agg(F.count_distinct("product_key").alias("products"),
                 M.total("quantity", "units"), M.total("total", "sales"),
                 M.total("margin", "margin"), M.mean("total").alias("avg_line"))
            .select("category", "subcategory", "products", "units", "sales", "margin",
                    M.percent("margin", "sales").alias("margin_pct"), "avg_line")
            .orderBy(F.col("sales").desc()))


def sales_by_category_all_versions(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per category as recorded on the version each line was loaded against."""
    lines = facts.join(products.select("product_key", "category", "subcategory"),
                       "product_key")
    return (lines.groupBy("category", "subcategory")
            .agg(F.count_distinct("product_key").alias("products"),
                 M.total("quantity", "units"), M.total("total", "sales"),
                 M.total("margin", "margin"))
            .withColumn("margin_pct", M.percent("margin", "sales"))
            .orderBy(F.col("sales").desc()))


def sales_by_sku_all_versions(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per SKU over every product version, so history survives a change."""
    lines = facts.join(products.select("product_key", "sku"), "product_key")
    return (lines.groupBy("sku")
            .agg(M.total("quantity", "units"), M.total("total", "sales"),
                 M.total("margin", "margin"),
                 F.count_distinct("product_key").alias("versions_sold"))
            .orderBy(F.col("sales").desc(), "sku"))


def top_products(facts: DataFrame, products: DataFrame, n: int = 20,
                 current_only: bool = True,
                 keys: tuple[str, ...] = ("sku", "name", "category", "brand")) -> DataFrame:
    """The ``n`` current products with the most units, ties broken by the group key.

    ``keys`` sets the grouping, for example ``("name", "category")`` to rank
    product names across SKUs.
    """
    keys = list(keys)
    lines = facts.join(versions(products, current_only).select("product_key", *keys),
                       "product_key")
    return (lines.groupBy(*keys)
            .agg(M.total("quantity", "units"), M.total("total", "sales"),
                 M.total("margin", "margin"), F.count_distinct("store_key").alias("stores"))
            .orderBy(F.col("units").desc(), *[F.col(k).asc_nulls_first() for k in keys])
            .limit(n))


def discount_by_category(facts: DataFrame, products: DataFrame,
                         current_only: bool = True) -> DataFrame:
    """Discounted lines, discount amount and discount share of gross sales per category."""
    lines = facts.join(versions(products, current_only).select("product_key", "category"),
                       "product_key")
    return (lines.groupBy("category")
            .agg(F.count("*").alias("lines"),
                 F.count(F.when(F.col("discount") > 0, True)).alias("discounted_lines"),
                 M.total("discount", "discounts"), M.total("total", "sales"))
            .withColumn("discount_pct",
                        M.times_100_over("discounts", F.col("sales") + F.col("discounts")))
            .orderBy("category"))


def bcg_matrix(facts: DataFrame, products: DataFrame, as_of: datetime,
               share_cut: float = 10, growth_cut: float = 10,
               current_only: bool = True) -> DataFrame:
    """Classify current products as star, cash cow, question mark or dog.

    Share is the product's all-time sales over the sales of all current
    products. Growth compares the window from the first day of the month three
    months before ``as_of`` (open-ended) with the three whole months before it.
    Both are computed in exact decimals; the class uses the unrounded values,
    and a product with no previous sales is a dog. The grand total is a
    scalar subquery over the per-product sums.
    """
    recent_from = key_of(month_start(as_of, -3))
    previous_from = key_of(month_start(as_of, -6))
    date_key = F.col("date_key")
    lines = facts.join(versions(products, current_only)
                       .select("product_key", "sku", "name", "category"), "product_key")
    per_product = (lines.groupBy("product_key", "sku", "name", "category")
                   .agg(F.sum("total").alias("sales"),
                        F.sum(F.when(date_key >= recent_from, F.col("total"))
                              .otherwise(0)).alias("recent"),
                        F.sum(F.when((date_key >= previous_from) & (date_key < recent_from),
                                     F.col("total")).otherwise(0)).alias("previous")))
    grand = per_product.agg(F.sum("sales")).scalar()
    classified = per_product.withColumn("grand", grand).withColumn(
        "change", F.col("recent") - F.col("previous"))
    # Products, not quotients: a quotient's last digit could lift it over a cut.
    at_least = lambda part, whole, cut: (F.col(part) * F.lit(100)
                                         >= F.lit(str(cut)).cast("decimal(9,4)") * F.col(whole))
    big, fast = at_least("sales", "grand", share_cut), at_least("change", "previous", growth_cut)
    bcg_class = (F.when(F.col("previous") <= 0, "PERRO")
                 .when(big & fast, "ESTRELLA").when(big, "VACA")
                 .when(fast, "INTERROGANTE").otherwise("PERRO"))
    return (classified.select(
        "product_key", "sku", "name", "category",
        F.col("sales").cast("decimal(28,2)").alias("sales"),
        M.half_up("sales", "grand", 100).cast("decimal(10,2)").alias("share_pct"),
        F.when(F.col("previous") > 0, M.half_up("change", "previous", 100))
        .otherwise(0).cast("decimal(10,2)").alias("growth_pct"),
        bcg_class.alias("bcg_class"))
        .orderBy(F.col("sales").desc(), "product_key"))


def product_price_history(products: DataFrame) -> DataFrame:
    """Each version's sale price against the previous version of the same SKU."""
    order = Window.partitionBy("sku").orderBy("valid_from", "product_key")
    previous = F.lag("sale_price").over(order)
    return (products.where(F.col("product_key") != -1)
            .select("product_key", "sku", "version", "valid_from", "sale_price",
                    previous.alias("previous_price"))
            .withColumn("change_pct",
                        M.times_100_over(F.col("sale_price") - F.col("previous_price"),
                                         "previous_price"))
            .orderBy("sku", "valid_from", "product_key"))


def products_bought_together(facts: DataFrame, products: DataFrame) -> DataFrame:
    """How often each pair of products shares a ticket, with confidence and lift.

    A product counts once per ticket, under its product id whatever its version.
    Tickets with the same products are counted before any pair is formed, so pairs
    grow with the different baskets and never with the copies of a popular one.
    """
    members = (products.where((F.col("product_key") != -1) & F.col("product_id").isNotNull())
               .select("product_key", "product_id").distinct())
    checkpoint_dir(facts.sparkSession)
    baskets = (facts.where(F.col("ticket_id").isNotNull()).select("ticket_id", "product_key")
               .join(members, "product_key")
               .groupBy("ticket_id").agg(F.array_sort(F.collect_set("product_id")).alias("basket"))
               .groupBy("basket").agg(F.count("*").alias("tickets")).checkpoint())
    singles = (baskets.select(F.explode("basket").alias("product"), "tickets")
               .groupBy("product").agg(F.sum("tickets").alias("n")))
    rest = F.expr("slice(basket, place + 2, size(basket))")
    pairs = (baskets.select("basket", "tickets", F.posexplode("basket").alias("place", "product_a"))
             .select("product_a", F.explode(rest).alias("product_b"), "tickets")
             .groupBy("product_a", "product_b").agg(F.sum("tickets").alias("together")))
    everything = baskets.agg(F.sum("tickets")).scalar()
    chance = F.col("tickets_a").cast("double") * F.col("tickets_b")
    return (pairs.join(singles.toDF("product_a", "tickets_a"), "product_a")
            .join(singles.toDF("product_b", "tickets_b"), "product_b")
            .select("product_a", "product_b", "together", "tickets_a", "tickets_b",
                    M.ratio("together", "tickets_a").alias("confidence_ab"),
                    M.ratio("together", "tickets_b").alias("confidence_ba"),
                    M.ratio(F.col("together").cast("double") * everything, chance).alias("lift")))
