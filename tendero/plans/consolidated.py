"""The two business views: daily consolidated sales and monthly main KPIs.

Both join the fact to the calendar, current products and current stores (all
small, broadcast by size) and aggregate once. They can also be registered as
temporary views with :func:`register_business_views` for ad hoc SQL.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tendero.functions import measures as M
from tendero.functions.versions import versions
from tendero.operators.calendar import calendar_lines


def _current_lines(facts: DataFrame, calendar: DataFrame, products: DataFrame,
                   stores: DataFrame, calendar_cols: list[str], product_cols: list[str],
                   store_cols: list[str], current_only: bool) -> DataFrame:
    lines = calendar_lines(facts, calendar, *calendar_cols)
    lines = lines.join(versions(products, current_only)
                       .select("product_key", *product_cols), "product_key")
    return lines.join(versions(stores, current_only).select("store_key", *store_cols),
                      "store_key")


def daily_consolidated(facts: DataFrame, calendar: DataFrame, products: DataFrame,
                       stores: DataFrame, current_only: bool = True) -> DataFrame:
    """Daily sales per current category, brand, region, city and store name."""
    keys = ["year", "month", "day", "date", "category", "brand", "region", "city",
            "store_name"]
    lines = _current_lines(facts, calendar, products, stores,
                           ["year", "month", "day", "date"], ["category", "brand"],
                           ["region", "city", "store_name"], current_only)
    return (lines.groupBy(*keys)
            .agg(M.tickets(), M.total("quantity", "units"), M.total("total", "sales"),
                 M.total("discount", "discounts"), M.total("tax", "taxes"),
                 M.total("margin", "margin"), M.mean("total").alias("avg_line")))


def main_kpis(facts: DataFrame, calendar: DataFrame, products: DataFrame,
              stores: DataFrame, current_only: bool = True) -> DataFrame:
    """Monthly KPIs per current region and category."""
    lines = _current_lines(facts, calendar, products, stores,
                           ["year", "month", "quarter"], ["category"], ["region"],
                           current_only)
    return (lines.groupBy("year", "month", "quarter", "region", "category")
            .agg(M.total("total", "sales"), M.total("quantity", "units"), M.tickets(),
                 M.customers(), M.total("margin", "margin"))
            .select("year", "month", "quarter", "region", "category", "sales", "units",
                    "tickets", "customers",
                    M.ratio("sales", "tickets").alias("avg_ticket"),
                    M.ratio("sales", "units").alias("price_per_unit"),
                    M.percent("margin", "sales").alias("margin_pct"), "margin"))


#: The hierarchies of the sales cube, from the coarser level to the finer.
CUBE = {"time": ("year", "month"), "place": ("region", "city"), "product": ("category", "subcategory")}
CUBE_COLUMNS = [c for levels in CUBE.values() for c in levels]
#: A cell of the cube is one number, in which each column has so many bits.
CUBE_BITS = {"year": 5, "month": 4, "region": 12, "city": 15, "category": 12, "subcategory": 15}
LINES_PER_TASK = 500_000


def _place(column: str) -> int:
    """Where the bits of a column begin in a cell's number."""
    return sum(CUBE_BITS[c] for c in CUBE_COLUMNS[CUBE_COLUMNS.index(column) + 1:])


#: Per combination of levels, the bits of a cell's number that tell its groups apart.
CUBE_LEVELS = {levels: sum((2 ** CUBE_BITS[c] - 1) << _place(c) for side, level in zip(CUBE.values(), levels)
                           for c in side[:("all", *side).index(level)])
               for levels in product(*[("all", *side) for side in CUBE.values()])}


def _numbered(members: DataFrame, side: str) -> DataFrame:
    """``members`` with their part of a cell's number, ``<side>_bits``.

    Values are numbered from 1 on, the finer ones within their coarser one. Only the
    different values of a hierarchy are brought together for it.
    """
    def bits(column: str, window: WindowSpec) -> Column:
        number = F.dense_rank().over(window).cast("bigint")
        too_many = F.raise_error(F.lit(f"the sales cube has no room for so many values of {column}"))
        return F.shiftleft(F.when(number < 2 ** CUBE_BITS[column], number).otherwise(too_many.cast("bigint")),
                           _place(column))

    coarse, fine = CUBE[side]
    number = bits(coarse, Window.orderBy(coarse)) + bits(fine, Window.partitionBy(coarse).orderBy(fine))
    numbers = members.select(coarse, fine).distinct().select(
        F.col(coarse).alias("_coarse"), F.col(fine).alias("_fine"), number.alias(f"{side}_bits"))
    same = F.col(coarse).eqNullSafe(F.col("_coarse")) & F.col(fine).eqNullSafe(F.col("_fine"))
    return members.join(F.broadcast(numbers), same).drop("_coarse", "_fine")


def _distinct_at_every_level(lines: DataFrame, tasks: int) -> DataFrame:
    """Distinct tickets and customers per ``group``, the bits of a cell's number that a level keeps.

    The cells of a ticket or customer are brought together and turned into the groups that
    they lie in, each once, so only numbers of groups are left to count.
    """
    no_ticket, no_customer = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    ids = F.array(F.struct(F.col("ticket_id"), no_customer.alias("customer_key")),
                  F.struct(no_ticket.alias("ticket_id"), F.col("customer_key")))
    cells = (lines.select("cell", F.inline(ids)).where("ticket_id IS NOT NULL OR customer_key IS NOT NULL")
             .repartition(tasks, "ticket_id", "customer_key", "cell").distinct()
             .repartition(tasks, "ticket_id", "customer_key").groupBy("ticket_id", "customer_key")
             .agg(F.collect_list("cell").alias("cells")))
    groups = F.flatten(F.transform("cells", lambda cell: F.array(
        *[cell.bitwiseAND(F.lit(bits).cast("bigint")) for bits in CUBE_LEVELS.values()])))
    return (cells.select("ticket_id", "customer_key", F.explode(F.array_distinct(groups)).alias("group"))
            .groupBy("group").agg(F.count("ticket_id").alias("tickets"), F.count("customer_key").alias("customers")))


def sales_cube(facts: DataFrame, calendar: DataFrame, products: DataFrame,
               stores: DataFrame) -> DataFrame:
    """Sales of current products and stores at all 27 levels of time, place and product.

    Sums are taken once at the finest level and added up from there. Distinct tickets and
    customers cannot be added; they are counted in tasks of about ``LINES_PER_TASK`` lines,
    so a task needs no more memory as sales grow.
    """
    lines = _current_lines(facts, _numbered(calendar, "time"), _numbered(versions(products), "product"),
                           _numbered(versions(stores), "place"), [*CUBE["time"], "time_bits"],
                           [*CUBE["product"], "product_bits"], [*CUBE["place"], "place_bits"], True)
    lines = lines.withColumn("cell", F.col("time_bits") + F.col("place_bits") + F.col("product_bits"))
    tasks = max(facts.sparkSession.sparkContext.defaultParallelism, facts.count() // LINES_PER_TASK + 1)

    sums = {"units": "decimal(28,4)", "sales": "decimal(28,2)", "margin": "decimal(28,2)"}
    finest = lines.groupBy("cell", *CUBE_COLUMNS).agg(
        M.total("quantity", "units"), M.total("total", "sales"), M.total("margin", "margin"))
    names = [f"{side}_level" for side in CUBE]
    levels = F.array(*[F.struct(*[F.lit(level).alias(name) for name, level in zip(names, levels)],
                                F.col("cell").bitwiseAND(F.lit(bits).cast("bigint")).alias("group"))
                       for levels, bits in CUBE_LEVELS.items()])
    groups = finest.select("*", F.inline(levels)).groupBy(*names, "group").agg(
        *[F.first(c).alias(c) for c in CUBE_COLUMNS], *[F.sum(c).cast(kind).alias(c) for c, kind in sums.items()])
    shown = [F.when(F.col(name).isin(*side[n:]), F.col(c)).alias(c)
             for name, side in zip(names, CUBE.values()) for n, c in enumerate(side)]
    return (groups.join(_distinct_at_every_level(lines, tasks), "group", "left")
            .select(*names, *shown, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("tickets", "customers")], *sums))


def register_business_views(facts: DataFrame, calendar: DataFrame, products: DataFrame,
                            stores: DataFrame) -> list[str]:
    """Expose both views to ``spark.sql`` as ``daily_consolidated`` and ``main_kpis``."""
    daily_consolidated(facts, calendar, products, stores).createOrReplaceTempView(
        "daily_consolidated")
    main_kpis(facts, calendar, products, stores).createOrReplaceTempView("main_kpis")
    return ["daily_consolidated", "main_kpis"]
