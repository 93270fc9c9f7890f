"""Near-duplicate documents by SimHash, joined through segment bit counts.

A document's fingerprint holds, bit by bit, the majority of its word shingles'
64-bit hashes. Fingerprints are cut into 32 segments of two bits, and each is
mapped to its segments' bit counts. The Manhattan distance of two such vectors
never exceeds the fingerprints' bit distance, so a range join over the vectors
misses no link. The join runs on a grid: the 32 coordinates form groups, and of
``limit + 3`` groups at least three agree when the distance is ``limit`` or less,
so any link meets in the cell of some three groups. Partners are then verified by
exact bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero.functions.graph import connected
from tendero.llm.texts import byte_view, runs
from tendero.session import checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprints_of(texts: list[bytes], words: int = SHINGLE_WORDS) -> np.ndarray:
    """Each text's 64-bit fingerprint; wordless texts have fingerprint zero."""
    digest = partial(xxhash.xxh64_intdigest, seed=SEED)
    hashes, counts = [], []
    for text in texts:
        said = text.lower().split()
        shingles = zip(*(said[i:] for i in range(words))) if len(said) >= words else [said] if said else []
        found = [*map(digest, map(b" ".join, shingles))]
        hashes.append(np.array(found, "<u8"))
        counts.append(len(found))
    owner = np.repeat(np.arange(len(texts)), counts)
    octets = np.concatenate(hashes).view(np.uint8).reshape(-1, 8) if texts else np.zeros((0, 8), np.uint8)
    bits = np.empty((len(texts), 8, 8), np.int64)
    for place in range(8):
        seen = np.bincount(owner * 256 + octets[:, place], minlength=256 * len(texts))
        bits[:, place] = seen.reshape(-1, 256) @ _BITS
    majority = 2 * bits > np.array(counts, np.int64).reshape(-1, 1, 1)
    return np.packbits(majority, axis=2).reshape(-1, 8).copy().view("<u8").ravel()


def with_fingerprints(documents: DataFrame, words: int = SHINGLE_WORDS, text: str = "text",
                      column: str = "fingerprint") -> DataFrame:
    """The rows with their 64-bit fingerprint in ``column`` (replaced if it exists).

    Texts are lower-cased (A-Z) and split at white space. Fewer words than a shingle make one
    shingle; NULL and wordless texts get zero.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text)
            found = [fingerprints_of([(t or "").encode() for t in texts.slice(a, b - a).to_pylist()], words)
                     for a, b in runs(byte_view(texts)[1])]
            values = np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)
            yield batch.set_column(batch.schema.get_field_index(column), column, pa.array(values))

    wide = documents.withColumn(column, F.lit(None).cast("bigint"))
    return wide.mapInArrow(run, wide.schema)


def linked_fingerprints(fingerprints: DataFrame, limit: int = MAX_BITS, groups: int | None = None) -> DataFrame:
    """All pairs ``(a, b)``, a < b, of distinct values of ``fingerprint`` at most ``limit`` bits apart.

    A value has few possible partners however large a group of copies is, as copies share one.
    ``groups`` (``limit + 3`` by default, at most 32) sets how finely the grid divides them.
    """
    evens = F.lit(0x5555555555555555)
    low = F.col("fingerprint").bitwiseAND(evens)
    high = F.shiftrightunsigned("fingerprint", 1).bitwiseAND(evens)
    # A segment's count of 0, 1 or 2 is written as that many ones, which makes the Manhattan
    # distance of two vectors the bit distance of what is written.
    unary = low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    count = groups or limit + 3
    parts = [sum(3 << 2 * place for place in range(32) if place * count // 32 == part) for part in range(count)]
    masks = [sum(chosen) for chosen in combinations(parts, count - limit)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    vectors = fingerprints.select("fingerprint").distinct().select("fingerprint", unary.alias("vector"))
    cells = vectors.select("fingerprint", "vector", F.posexplode(F.array(*map(F.lit, signed))).alias("grid", "mask"))
    cells = cells.select("fingerprint", "vector", "grid", F.col("vector").bitwiseAND(F.col("mask")).alias("cell"))
    one, other = cells.alias("one"), cells.alias("other")
    near = lambda name: F.bit_count(F.col(f"one.{name}").bitwiseXOR(F.col(f"other.{name}"))) <= limit
    return one.join(other, (F.col("one.grid") == F.col("other.grid")) & (F.col("one.cell") == F.col("other.cell"))
                    & (F.col("one.fingerprint") < F.col("other.fingerprint")) & near("vector")
                    & near("fingerprint")).select(
        F.col("one.fingerprint").alias("a"), F.col("other.fingerprint").alias("b")).distinct()


def groups_of(fingerprinted: DataFrame, limit: int = MAX_BITS) -> DataFrame:
    """Per distinct ``fingerprint``: its group's label and the smallest ``doc_id`` in the group."""
    values = fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    labels = connected(linked_fingerprints(values, limit)).withColumnRenamed("node", "fingerprint")
    labelled = values.join(labels, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    return labelled.join(smallest, "component").select("fingerprint", "component", "component_id")


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, limit: int = MAX_BITS) -> DataFrame:
    """Per document: its fingerprint and ``component_id``, the smallest id it links to, step by step.

    Rows with a NULL id take part; a group without any id has a NULL ``component_id``.
    """
    checkpoint_dir(documents.sparkSession)
    found = with_fingerprints(documents.select("doc_id", "text"), words).drop("text").checkpoint()
    return found.join(groups_of(found, limit), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(documents: DataFrame, words: int = SHINGLE_WORDS, limit: int = MAX_BITS) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, all columns kept.

    NULL and wordless texts are duplicates of each other. Where several rows carry a group's smallest
    id, or none has an id, the row with the least hash of all its columns stays.
    """
    checkpoint_dir(documents.sparkSession)
    found = with_fingerprints(documents.select("doc_id", "text"), words).drop("text").checkpoint()
    groups = groups_of(found, limit).checkpoint()
    unclear = found.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1")
    if unclear.isEmpty():  # ids then tell rows apart, and texts need not be read for their fingerprints again
        copies = found.join(groups, "fingerprint").where("doc_id <> component_id").select("doc_id")
        return documents.join(copies, "doc_id", "left_anti").select(*documents.columns)
    marked = with_fingerprints(documents.select(F.struct("*").alias("row"), "doc_id", "text"), words).drop("text")
    kept = marked.join(groups, "fingerprint").where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    order = Window.partitionBy("component").orderBy(F.xxhash64("row"))
    return kept.withColumn("place", F.row_number().over(order)).where("place = 1").select("row.*")
