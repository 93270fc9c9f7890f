"""Exact top-k vectors by inner product, searched best-first in M-trees.

Vectors are dealt by id into shards of a few thousand, and each shard becomes one
M-tree of paged nodes (see ``shards`` for how queries reach it): every node has a routing vector, a covering
radius and the distance to its parent's routing vector. Inner products become
distances by one more coordinate that gives all vectors of a tree the same length.
A search opens the most promising node first; the triangle inequality over the
stored distances rules out nodes and vectors whose own distance then need not be
computed. Ranges keep a margin for rounding, and scores are integer products.

A task sends its best ``k`` of each query, which Spark merges.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero.llm.shards import answers

SHARD_VECTORS = 8192
PAGE = 128
MARGIN = 1e-3
SCALE = 256


@dataclass
class Node:
    """A page: its entries' routing rows, radii and distances to this page's own routing row.

    ``children`` are pages, or None where the entries are the vectors themselves.
    """

    rows: np.ndarray
    radii: np.ndarray
    parent: np.ndarray
    children: list | None


@dataclass
class Tree:
    """All the vectors of a shard, in id order, with their added coordinate and the root page."""

    ids: np.ndarray
    vectors: np.ndarray
    points: np.ndarray
    length: float
    root: Node
    repeated: bool  # some id has several vectors


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - point) ** 2).sum(axis=1))


def _group(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Rows in groups of at most ``PAGE``, each around a routing row that comes first."""
    if len(rows) <= PAGE:
        return [rows]
    centres = rows[np.linspace(0, len(rows) - 1, min(PAGE, 2 * len(rows) // PAGE + 1)).astype(int)]
    squares = (points[centres] ** 2).sum(axis=1)
    nearest = (squares - 2 * points[rows] @ points[centres].T).argmin(axis=1)
    groups = []
    for number, centre in enumerate(centres):
        own = rows[nearest == number]
        own = own[np.argsort(_distances(points[own], points[centre]), kind="stable")]
        groups += [own[at:at + PAGE] for at in range(0, len(own), PAGE)]
    return groups


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> Tree:
    """Pages from the vectors upwards until one page holds all."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    exact = vectors.astype(np.float64)
    squares = (exact ** 2).sum(axis=1)
    length = squares.max(initial=0)
    points = np.column_stack([exact, np.sqrt(length - squares)])
    level = []
    for rows in _group(points, np.arange(len(ids))):
        parent = _distances(points[rows], points[rows[0]])
        level.append((rows[0], parent.max(), Node(rows, np.zeros(len(rows)), parent, None)))
    while len(level) > 1:
        places = {row: place for place, (row, _, _) in enumerate(level)}
        above = []
        for rows in _group(points, np.array([row for row, _, _ in level])):
            entries = [level[places[row]] for row in rows]
            radii = np.array([radius for _, radius, _ in entries])
            parent = _distances(points[rows], points[rows[0]])
            above.append((rows[0], (parent + radii).max(), Node(rows, radii, parent, [n for _, _, n in entries])))
        level = above
    return Tree(ids, vectors, points, length, level[0][2], bool((ids[1:] == ids[:-1]).any()))


def search(tree: Tree, query_id: int | None, query: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The ``k`` best ``(score, id)`` but the query's own id; equal scores by smaller id.

    An id with several vectors counts once, with its best score.
    """
    point = np.append(query.astype(np.float64), 0.0)
    own = (point ** 2).sum()
    slack = MARGIN * (1 + np.sqrt(own + tree.length))
    exact = own * tree.length < 2.0 ** 104  # products and their sums are then whole in doubles
    best: list[tuple[int, int]] = []
    reach = np.inf
    root = tree.root
    waiting = [(0.0, 0, root, _distances(tree.points[root.rows[:1]], point)[0])]
    number = 0
    while waiting:
        bound, _, node, to_parent = heapq.heappop(waiting)
        if bound > reach:
            break
        open_ = np.flatnonzero(np.abs(to_parent - node.parent) - node.radii <= reach)
        rows = node.rows[open_]
        if node.children is None:
            scores = tree.points[rows] @ point if exact else tree.vectors[rows] @ query
            if len(best) == k:
                rows, scores = rows[scores >= -best[-1][0]], scores[scores >= -best[-1][0]]
            top = np.lexsort((tree.ids[rows], -scores))
            if tree.repeated:
                top = top[np.sort(np.unique(tree.ids[rows[top]], return_index=True)[1])]
            best += [(-int(scores[t]), int(tree.ids[rows[t]])) for t in top[:k + 1] if tree.ids[rows[t]] != query_id]
            if tree.repeated:
                best = [(score, i) for i, score in dict((i, score) for score, i in sorted(best, reverse=True)).items()]
            best = heapq.nsmallest(k, best)
            if len(best) == k:
                reach = np.sqrt(max(0.0, own + tree.length + 2 * best[-1][0])) + slack
            continue
        distances = _distances(tree.points[rows], point)
        for place, distance in zip(open_, distances):
            bound = max(0.0, distance - node.radii[place])
            if bound <= reach:
                number += 1
                heapq.heappush(waiting, (bound, number, node.children[place], distance))
    return [(-score, i) for score, i in best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Per query (``vec_id``, ``vector``), the ``k`` other vectors with the highest inner products:
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Ties go to the smaller id. Only vectors as long as the query are compared. Scores must fit
    64 bits. Every id counts once, as query and as partner: where rows repeat an id, with the same
    vector or others, the best score between any two of their vectors is the pair's.
    """
    queries = queries.select("vec_id", "vector").distinct()

    def build(table: pa.Table, values: np.ndarray) -> Tree:
        return build_tree(table["vec_id"].to_numpy(), values)

    def answer(tree: Tree, asked: np.ndarray, rows: list[dict]) -> Iterator[tuple]:
        for row, query in zip(rows, asked):
            for score, vec_id in search(tree, row["vec_id"], query, k):
                yield row["vec_id"], vec_id, score

    found = answers(vectors.select("vec_id", "vector"), queries, SHARD_VECTORS, build, answer, ["query_id", "vec_id", "score"])
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """Embeddings as whole numbers, ``floor(256 * x)``; those with missing or non-finite parts go."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))


def nearest_embeddings(embeddings: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` best partners of each vector whose id is divisible by ``every``."""
    vectors = whole_vectors(embeddings)
    return nearest(vectors, vectors.where(F.col("vec_id") % every == 0), k)
