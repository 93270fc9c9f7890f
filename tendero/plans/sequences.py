"""Orders in which customers come to buy categories."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.operators.calendar import calendar_lines
from tendero.session import checkpoint_dir


def purchase_histories(facts: DataFrame, calendar: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per customer, day and category bought, over all versions of customers and products."""
    return (calendar_lines(facts.where("customer_key <> -1 AND product_key <> -1"), calendar, "date")
            .join(customers.select("customer_key", "customer_id"), "customer_key")
            .join(products.select("product_key", "category"), "product_key")
            .select("customer_id", F.col("date").alias("day"), "category").distinct())


def _next_visits(days: pa.ListArray, categories: pa.ListArray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each customer starts, and from each place the next later visit with each of ``n`` categories.

    A customer has one place before the first visit and one for each day; the last place of all
    stands for no such visit. Days are in order, categories are numbered from 1 on.
    """
    owner = np.repeat(np.arange(len(days)), days.value_lengths().to_numpy())
    day, category = days.flatten().to_numpy(), categories.flatten().to_numpy()
    first = np.diff(owner, prepend=-1) > 0
    place = np.cumsum(first | (np.diff(day, prepend=-1) != 0)) + owner  # each customer's start takes a place too
    starts, none = place[first] - 1, int(place[-1]) + 1
    end = np.repeat(np.append(starts[1:], none), np.diff(np.append(starts, none)))
    following = np.full((n + 1, none + 1), none)
    for c in range(1, n + 1):
        bought = np.append(place[category == c], none)
        found = bought[np.searchsorted(bought[:-1], np.arange(none), side="right")]
        following[c, :-1] = np.where(found < end, found, none)
    return starts, following


def _followers(histories: DataFrame, patterns: list[tuple[int, ...]], n: int) -> dict[tuple[int, ...], int]:
    """How many customers follow each of the sorted ``patterns`` of category numbers."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(patterns), np.int64)
        for batch in batches:
            if not len(batch):
                continue
            starts, following = _next_visits(batch.column("days"), batch.column("categories"), n)
            none, before, reached = following.shape[1] - 1, (), [starts]
            for i, pattern in enumerate(patterns):
                shared = next((k for k, (a, b) in enumerate(zip(before, pattern)) if a != b), len(before))
                del reached[shared + 1:]
                for c in pattern[shared:]:
                    places = following[c][reached[-1]]
                    reached.append(places[places < none])
                counts[i] += len(reached[-1])
                before = pattern
        yield pa.record_batch([pa.array(np.arange(len(patterns))), pa.array(counts)], names=["number", "customers"])

    totals = histories.mapInArrow(count, "number BIGINT, customers BIGINT").groupBy("number").agg(F.sum("customers"))
    return {patterns[number]: customers for number, customers in totals.collect()}


def purchase_sequences(histories: DataFrame, one_in: int = 5) -> DataFrame:
    """Patterns of two or more categories that at least one in ``one_in`` customers follow, each on a later day.

    Patterns grow by one category at a time, and each length takes one pass over the customers,
    who keep one row each. A pattern is counted only if enough customers follow it without its
    first and without its last category. Only patterns and their counts reach the driver.
    """
    spark = histories.sparkSession
    checkpoint_dir(spark)
    bought = F.sort_array(F.collect_set(F.struct("day", "category")))
    histories = histories.groupBy("customer_id").agg(bought.alias("bought")).checkpoint()
    everyone = histories.count()
    names = [r.category for r in histories.select(F.explode(F.array_distinct("bought.category")).alias("category"))
             .groupBy("category").count().where(F.col("count") * one_in >= everyone).orderBy("category").collect()]
    numbers = F.array(*map(F.lit, names)).cast("array<string>")
    histories = histories.select(
        F.transform("bought.day", F.unix_date).alias("days"),
        F.transform("bought.category", lambda c: F.array_position(numbers, c)).alias("categories"))

    found, level = [], {(c,) for c in range(1, len(names) + 1)}
    while longer := sorted((*p, c) for p in level for c in range(1, len(names) + 1) if (*p[1:], c) in level):
        counts = _followers(histories, longer, len(names))
        level = {p for p, customers in counts.items() if customers * one_in >= everyone}
        found += [([names[c - 1] for c in p], counts[p], counts[p] / everyone) for p in level]
    return spark.createDataFrame(found, "pattern ARRAY<STRING>, customers BIGINT, support DOUBLE").orderBy(
        F.desc("customers"), "pattern")
