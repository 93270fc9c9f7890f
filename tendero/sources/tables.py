"""Reading and exposing warehouse tables.

A table lives at ``<root>/<name>.parquet`` (one file or a folder of files) and
is always read with its fixed schema, so Parquet column pruning and filter
pushdown apply and nothing is inferred.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tendero.schemas import TABLES


@runtime_checkable
class TableSource(Protocol):
    """Something that serves tables by name, in place of a folder."""

    def table(self, name: str) -> DataFrame: ...


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str | TableSource, name: str) -> DataFrame:
    """Scan one warehouse table with its fixed schema."""
    if isinstance(root, TableSource):
        return root.table(name)
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]


def register_views(spark: SparkSession, root: str,
                   names: Iterable[str] = tuple(TABLES)) -> list[str]:
    """Expose tables as temporary views for ad hoc SQL; returns the view names."""
    registered = []
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
        registered.append(name)
    return registered


def lookup_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """A small literal table (code lists, mappings) built JVM-side from ``rows``.

    ``schema`` is DDL text such as ``"month INT, day INT, name STRING"``. The
    rows become literals in the plan, so no Python worker is started; keep it
    for lists of at most a few thousand entries and broadcast it when joining.
    """
    fields = StructType.fromDDL(schema).fields
    structs = [F.struct(*[F.lit(v).cast(field.dataType).alias(field.name) for field, v in
                          zip(fields, row)]) for row in rows]
    if not structs:
        return spark.createDataFrame([], schema)
    return spark.range(1).select(F.inline(F.array(*structs)))
