"""Bring every query to every shard of a table of vectors, with neither in one place.

Vectors are dealt into shards by their ids, and each query goes to each shard as a row. A task
gets its shard's vectors first, builds what it searches in, and then answers the queries as
they stream past. It holds one shard and a few queries, and nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = 256  # queries that are answered at a time


def _same_place(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], bool, pa.RecordBatch]]:
    """Runs of rows of one shard and vector length, and whether they are queries."""
    for batch in batches:
        keys = np.stack([batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64)
                         for name in ("shard", "length", "asks")])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), len(batch)]
        for first, last in zip(cuts, cuts[1:]):
            if first < last:
                shard, length, asks = keys[:, first].tolist()
                yield (shard, length), bool(asks), batch.slice(first, last - first)


def _vectors(rows: pa.RecordBatch, length: int) -> np.ndarray:
    return rows.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(rows), length)


def answers(rows: DataFrame, queries: DataFrame, shard_rows: int, build: Callable[[pa.Table, np.ndarray], object],
            answer: Callable[[object, np.ndarray, list[dict]], Iterator[tuple]], names: list[str]) -> DataFrame:
    """What ``answer`` finds for the queries in each shard, as columns ``names`` of whole numbers.

    ``rows`` and ``queries`` have ``vec_id`` and ``vector``, an array of whole numbers, and any other
    columns. ``build`` gets a shard's rows and vectors. Shards have about ``shard_rows`` vectors, fewer
    where some cores would stay idle. Vectors of different lengths never meet.
    """
    count = rows.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    shards = max(-(-count // shard_rows), min(cores, -(-count // 1024)), 1)
    length = F.size("vector").alias("length")
    stored = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), length,
                         F.lit(False).alias("asks"), "*")
    sent = queries.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), length,
                          F.lit(True).alias("asks"), "*")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, shard, parts = None, None, []
        for found, asks, piece in _same_place(batches):
            if found != place:
                place, shard, parts = found, None, []
            if not asks:
                parts.append((piece.drop_columns(["vector"]), _vectors(piece, place[1])))
                continue
            if parts:
                tables, vectors = zip(*parts)
                shard, parts = build(pa.Table.from_batches(tables), np.concatenate(vectors)), []
            for first in range(0, len(piece) if shard else 0, GROUP):
                group = piece.slice(first, GROUP)
                results = list(answer(shard, _vectors(group, place[1]), group.drop_columns(["vector"]).to_pylist()))
                yield pa.record_batch([pa.array(column, pa.int64()) for column in list(zip(*results)) or [[]] * len(names)],
                                      names=names)

    return (stored.unionByName(sent, allowMissingColumns=True).repartition(shards, "shard")
            .sortWithinPartitions("shard", "length", "asks")
            .mapInArrow(run, ", ".join(f"{name} BIGINT" for name in names)))
