"""Weekly demand: what to expect per product and store, and how to restock stores that run short."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["product_id", "store_id"]
HALF_LIFE_WEEKS = 26  # after which a week counts half as much for a store's level
STEPS = 12
STEADY = 1.0  # pull of every season and offer effect towards none


def _week_features(weeks: pd.DataFrame) -> np.ndarray:
    """A constant, the offer, and one wave over the year."""
    angle = pd.to_datetime(weeks["week_start"]).dt.dayofyear.to_numpy() * (2 * np.pi / 365.25)
    return np.column_stack([np.ones(len(weeks)), weeks["offer"], np.sin(angle), np.cos(angle)])


def fit_seasons(weeks: pd.DataFrame) -> pd.DataFrame:
    """One product's demand relative to its usual level, for each of its weeks with and without an offer.

    A Poisson regression of the ``units`` of past weeks (NULL ones teach nothing) on season and
    offer, given the ``usual`` units of the stores that reported.
    """
    features = _week_features(weeks)
    past = weeks["units"].notna().to_numpy() & (weeks["usual"].to_numpy() > 0)
    known, units, usual = features[past], weeks["units"].to_numpy()[past].astype(float), weeks["usual"].to_numpy()[past]
    effect = np.zeros(features.shape[1])
    for _ in range(STEPS if past.any() else 0):
        level = usual * np.exp(np.clip(known @ effect, -5, 5))
        target = known @ effect + (units - level) / level
        weighted = known * level[:, None]
        effect = np.linalg.solve(weighted.T @ known + STEADY * np.eye(len(effect)), weighted.T @ target)
    return weeks[["product_id", "week_start", "offer"]].assign(factor=np.exp(np.clip(features @ effect, -5, 5)))


def seasonal_demand(weekly: DataFrame, start: date) -> DataFrame:
    """Expected units of every row from ``start`` on, learned from the weeks before it.

    Seasons and offers are learned per product, from its weekly sums over all stores, so a fit
    sees a few rows per week however many stores there are. A store's level is what it sold
    against the season, recent weeks first; one without past rows gets the mean of the product's
    stores, or of all. An offer that is not known counts as none.
    """
    rows = weekly.withColumn("offer", F.coalesce("on_offer", F.lit(False)).cast("double"))
    past = rows.where((F.col("week_start") < start) & F.col("units").isNotNull())
    future = rows.where(F.col("week_start") >= start)
    usual = past.groupBy(*PAIR).agg(F.avg("units").alias("usual"))
    week = ["product_id", "week_start", "offer"]
    weeks = (past.join(usual, PAIR).groupBy(*week).agg(F.sum("units").cast("double").alias("units"),
                                                       F.sum("usual").alias("usual"))
             .unionByName(future.select(*week, F.lit(None).cast("double").alias("units"), F.lit(0.0).alias("usual")).distinct()))
    factors = weeks.groupBy("product_id").applyInPandas(
        fit_seasons, "product_id BIGINT, week_start DATE, offer DOUBLE, factor DOUBLE")
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(start), "week_start") / (7.0 * HALF_LIFE_WEEKS))
    levels = past.join(factors, week).groupBy(*PAIR).agg(
        F.try_divide(F.sum(weight * F.col("units")), F.sum(weight * F.col("factor"))).alias("level"))
    of_product = levels.groupBy("product_id").agg(F.avg("level").alias("product_level"))
    level = F.coalesce("level", "product_level", levels.agg(F.avg("level")).scalar(), F.lit(0.0))
    return (future.join(factors, week).join(levels, PAIR, "left").join(of_product, "product_id", "left")
            .select("demand_id", *PAIR, "week_start", F.greatest(level * F.col("factor"), F.lit(0.0)).alias("expected_units"))
            .orderBy("demand_id"))


def replenishment_orders(weekly: DataFrame) -> DataFrame:
    """What each store that is short of a product gets, from which store or (NULL) from the supplier.

    Needs and offers of a product both stand in line by size. Laid end to end, each covers a
    range of units, and a store delivers what its range has in common with a need's. Going
    through all ends of ranges in order finds that without comparing every need with every offer.
    """
    latest = weekly.where("counted IS NOT NULL").groupBy(*PAIR).agg(
        F.max_by(F.struct("counted", "safety_stock", "max_stock"), F.struct("week_start", "demand_id")).alias("s"))
    short = F.when(F.col("s.counted") < F.col("s.safety_stock"), F.col("s.max_stock") - F.col("s.counted"))
    spare = F.when(F.col("s.counted") > F.col("s.max_stock"), F.col("s.counted") - F.col("s.max_stock"))
    sized = latest.select(*PAIR, F.inline(F.array(F.struct(F.lit(True).alias("needs"), short.alias("units")),
                                                  F.struct(F.lit(False).alias("needs"), spare.alias("units"))))).where("units > 0")
    line = Window.partitionBy("product_id", "needs").orderBy(F.desc("units"), "store_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = sized.withColumn("upto", F.sum("units").over(line))
    store = F.struct("store_id")
    starts = placed.select("product_id", (F.col("upto") - F.col("units")).alias("at"), F.when(F.col("needs"), store).alias("to"),
                           F.when(~F.col("needs"), store).alias("from"))
    totals = placed.groupBy("product_id").agg(*(
        F.coalesce(F.max(F.when(F.col("needs") == needs, F.col("upto"))), F.lit(0)).alias(name)
        for needs, name in ((True, "needed"), (False, "offered"))))
    supplier = totals.select("product_id", F.col("offered").alias("at"),
                             F.struct(F.lit(None).cast("bigint").alias("store_id")).alias("from"))
    marks = starts.unionByName(supplier, allowMissingColumns=True).groupBy("product_id", "at").agg(
        F.max("to").alias("to"), F.max("from").alias("from"))
    onward = Window.partitionBy("product_id").orderBy("at")
    parts = marks.select("product_id", "at", F.last("to", True).over(onward).alias("to"),
                         F.last("from", True).over(onward).alias("from"), F.lead("at").over(onward).alias("next"))
    units = F.least(F.coalesce("next", "needed"), "needed") - F.col("at")
    return (parts.join(totals, "product_id").select(
        "product_id", F.col("to.store_id").alias("to_store_id"), F.col("from.store_id").alias("from_store_id"),
        units.cast("bigint").alias("units")).where("units > 0").orderBy("product_id", "to_store_id", "from_store_id"))
