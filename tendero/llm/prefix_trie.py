"""The trie of all conversation prefixes, for sharing the work on common beginnings.

Conversations that begin with the same turns share nodes, so a model needs to read
each node's text once. Turns are named by a digest of role and text, and a
conversation becomes rows of ``COLUMNS`` positional turn columns. SQL's ROLLUP over
those aggregates the prefixes of every length together. A conversation that goes on
continues in a further row, whose ``prior`` column is the digest of all turns before:
the node where the row above ended.

Sums over a subtree come from a second ROLLUP, over conversations again, not over nodes:
each node is counted through its owner, the member with the smallest id. Whoever owns a
node owns its own nodes below it too, so one depth per conversation tells all it owns.

No text is shuffled, and no task holds a conversation or a node's members as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.session import checkpoint_dir

COLUMNS = 6
ROOT = b""
_TURNS = [f"t{n}" for n in range(1, COLUMNS + 1)]
_SIZES = [f"s{n}" for n in range(1, COLUMNS + 1)]
_ROWS = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("prior", pa.binary()), ("before", pa.int64()),
                   ("filled", pa.int64()), ("last", pa.bool_()), *((t, pa.binary()) for t in _TURNS),
                   *((s, pa.int64()) for s in _SIZES)])
_DDL = ("conv_id BIGINT, block BIGINT, prior BINARY, before BIGINT, filled BIGINT, last BOOLEAN, "
        + ", ".join(f"{t} BINARY" for t in _TURNS) + ", " + ", ".join(f"{s} BIGINT" for s in _SIZES))


def _digest(*parts: bytes) -> bytes:
    return hashlib.md5(b"".join(parts), usedforsecurity=False).digest()


def _lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deal turns, sorted by conversation and place, into rows of ``COLUMNS`` positions.

    ``s1`` and so on are the bytes of all text up to and with that turn, ``before`` those before the row.
    """
    done: list[tuple] = []
    current = None
    block, prior, before, total = 0, ROOT, 0, 0
    turns: list[bytes] = []
    sizes: list[int] = []

    def close(last: bool) -> None:
        gap = [None] * (COLUMNS - len(turns))
        done.append((current, block, prior, before, len(turns), last, *turns, *gap, *sizes, *gap))

    for batch in batches:
        for conv_id, turn, size in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "turn_id", "size"))):
            if conv_id != current:
                if current is not None:
                    close(True)
                current, block, prior, before, total, turns, sizes = conv_id, 0, ROOT, 0, 0, [], []
            if turn is None:  # says only that the conversation exists
                continue
            if len(turns) == COLUMNS:
                close(False)
                block, prior, before, turns, sizes = block + 1, _digest(prior, *turns), total, [], []
            total += size
            turns.append(turn)
            sizes.append(total)
        yield _rows(done)
        done = []
    if current is not None:
        close(True)
        yield _rows(done)


def _rows(found: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*found)) or [[]] * len(_ROWS)
    return pa.record_batch([pa.array(c, field.type) for c, field in zip(columns, _ROWS)], schema=_ROWS)


def conversation_rows(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Rows of positional turn columns from ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by ``turn``, NULL first, then by role and text. NULL roles and texts are
    empty. ``conversations`` may name conversations (``conv_id``) without any turn.
    """
    role, text = (F.coalesce(c, F.lit("")).cast("binary") for c in ("role", "text"))
    named = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint"), "turn", F.unhex(F.md5(F.concat(
            F.octet_length(role).cast("string").cast("binary"), F.lit(":").cast("binary"), role, text))).alias("turn_id"),
        F.octet_length(text).cast("bigint").alias("size"), F.lit(1).alias("real"), role.alias("role"))
    if conversations is not None:
        named = named.unionByName(conversations.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("bigint")).distinct(), allowMissingColumns=True)
    order = ("conv_id", F.col("real").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "turn_id")
    return named.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_lay_out, _DDL)


def _at_level(columns: list[str]) -> Column:
    return F.element_at(F.array(*columns), F.greatest("level", F.lit(1)))


def _key(turns: list[str]) -> str:
    """SQL for the digest of a node's turns, as ``_lay_out`` names the node where a row ends."""
    parts = ", ".join(f"coalesce({turn}, X'')" for turn in turns)
    return f"unhex(md5(concat(prior, {parts})))"


def _rollup(spark: SparkSession, rows: DataFrame, measures: str) -> DataFrame:
    """``measures`` of every prefix, with its ``key``, ``parent_key`` and ``depth``."""
    level = f"({COLUMNS} - bit_count(grouping_id()))"
    upper = [f"IF(level > {n}, {t}, X'')" for n, t in enumerate(_TURNS, 1)]
    grouped = spark.sql(f"""
        SELECT block, prior, {', '.join(_TURNS)}, CAST({level} AS INT) AS level, {measures}
        FROM {{rows}} GROUP BY block, prior, ROLLUP({', '.join(_TURNS)})""", rows=rows)
    # Beyond a conversation's end the columns are NULL and name no prefix; a further row's level 0 is the row above's end.
    named = F.when(F.col("level") == 0, F.col("block") == 0).otherwise(_at_level(_TURNS).isNotNull())
    return grouped.where(named).withColumns({
        "depth": F.col("block") * COLUMNS + F.col("level"),
        "key": F.expr(f"IF(level = 0, prior, {_key(_TURNS)})"),
        "parent_key": F.expr(f"CASE WHEN level > 1 THEN {_key(upper)} WHEN level = 1 THEN prior END"),
    }).drop("block", "prior", *_TURNS)


def prefix_trie(rows: DataFrame) -> DataFrame:
    """Every node of the trie of ``conversation_rows``, from the root without a turn downwards.

    ``key`` and ``parent_key`` are digests; ``conv_id`` is the smallest member and
    ``parent_conv_id`` the parent's. ``n_convs`` counts members, ``n_children`` children,
    ``n_leaves`` the childless nodes in the subtree, and ``saved_bytes`` the text in the subtree
    that members need not read again. There is no node without a conversation.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    nodes = _rollup(spark, rows, f"""
        min(conv_id) AS conv_id, max(IF(last, filled, {COLUMNS + 1})) AS reach, max(before) AS before,
        {', '.join(f'max({s}) AS {s}' for s in _SIZES)}""")
    upper = F.when(F.col("level") > 1, F.element_at(F.array(*_SIZES), F.greatest(F.col("level") - 1, F.lit(1)))) \
        .otherwise(F.col("before"))
    owned = nodes.select("conv_id", "depth", upper.alias("foreign"), (F.col("reach") <= F.col("level")).alias("leaf")) \
        .groupBy("conv_id").agg(F.min_by("foreign", "depth").alias("foreign"), F.max("leaf").cast("int").alias("leaf"))
    # What a conversation reads for others: the text above its first own node, or all if it owns none.
    totals = rows.where("last").select("conv_id", F.coalesce(*reversed(_SIZES), "before").alias("total"))
    known = rows.join(totals.join(owned, "conv_id", "left"), "conv_id").withColumns({
        "foreign": F.coalesce("foreign", "total"), "leaf": F.coalesce("leaf", F.lit(0))})
    saved = {f"saved_{size}": F.greatest(F.col("foreign") - F.coalesce(above, "total"), F.lit(0))
             for above, size in zip(["before", *_SIZES], _SIZES)}
    known = known.withColumns(saved)
    nodes = _rollup(spark, known, f"""
        min(conv_id) AS conv_id, count(*) AS n_convs, sum(leaf) AS n_leaves,
        {', '.join(f'sum({name}) AS {name}' for name in saved)}""") \
        .withColumn("saved_bytes", _at_level(list(saved))).drop(*saved, "level").checkpoint()
    children = nodes.where("parent_key IS NOT NULL").groupBy(F.col("parent_key").alias("key")).agg(
        F.count("*").alias("n_children"))
    parents = nodes.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(children, "key", "left").join(parents, "parent_key", "left").select(
        "key", "parent_key", "conv_id", "depth", "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_bytes")


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per key of the ids that follow it, comma-joined; rows come sorted."""
    current, state = None, hashlib.sha256()
    schema = pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())])
    for batch in batches:
        done = []
        for key, conv_id in zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()):
            if key == current:
                state.update(b",%d" % conv_id)
                continue
            if current is not None:
                done.append((current, state.hexdigest()))
            current, state = key, hashlib.sha256(b"%d" % conv_id)
        yield pa.record_batch([pa.array([r[n] for r in done], schema.types[n]) for n in (0, 1)], schema=schema)
    if current is not None:
        yield pa.record_batch([pa.array([current], pa.binary()), pa.array([state.hexdigest()])], schema=schema)


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie's nodes with a digest of the conversations that end at each."""
    checkpoint_dir(turns.sparkSession)
    rows = conversation_rows(turns, conversations).checkpoint()
    ends = rows.where("last").select("conv_id", F.expr(f"IF(filled = 0, prior, {_key(_TURNS)})").alias("key"))
    digests = ends.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(
        _digest_ids, "key BINARY, ends_sha256 STRING")
    return prefix_trie(rows).join(digests, "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
