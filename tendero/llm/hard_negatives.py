"""Hard negatives by angular triangle filtering: close vectors of another label.

For each anchor its best partners of the same label are positives, and the best of
other labels that score nearly as high as a positive are its hard negatives.

Vectors are dealt into shards, and every anchor goes to every shard (see ``shards``). A shard
stores the angle of each vector to a few reference directions and keeps vectors with
close angles on one page. If an anchor is ``a`` from a direction and a vector ``b``,
the angle between the two lies between ``|a - b|`` and ``a + b``. That bounds the
cosine and, times the norms, the score of a whole page; a margin covers rounding. Only
pages whose range meets the wanted scores are scored, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero.llm.shards import answers
from tendero.session import checkpoint_dir

POSITIVES = NEGATIVES = 5
NEAR_PERCENT = 80  # of a positive's score, at least, for a hard negative
DIRECTIONS = 12
FITTED_ROWS = 1024  # vectors that reference directions are chosen from; any directions give right results
SHARD_ROWS = 16384
PAGE = 64
MARGIN = 1e-6
_FAR = -np.iinfo(np.int64).max


def reference_directions(rows: DataFrame) -> np.ndarray:
    """Unit vectors far from each other, among the ``FITTED_ROWS`` rows with the least hashed ids."""
    sample = [r["vector"] for r in rows.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id")
              .limit(FITTED_ROWS).collect()]
    size = max(map(len, sample), default=0)
    usable = [v for v in sample if len(v) == size and any(v)]
    if not usable:
        return np.zeros((0, size))
    points = np.array(usable, np.float64)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    chosen, closest = [0], points @ points[0]
    while len(chosen) < min(DIRECTIONS, len(points)):
        chosen.append(int(closest.argmin()))
        closest = np.maximum(closest, points @ points[chosen[-1]])
    return points[chosen]


def _angles(vectors: np.ndarray, norms: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angle of each vector to each direction; a zero vector is taken to be at a right angle."""
    return np.arccos(np.clip(vectors @ directions.T / np.maximum(norms, 1e-300)[:, None], -1, 1))


@dataclass
class Shard:
    """Vectors in pages of close angles, with each page's least and greatest angles and norm."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray
    norms: np.ndarray
    directions: np.ndarray


def build_shard(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, directions: np.ndarray) -> Shard:
    norms = np.linalg.norm(vectors.astype(np.float64), axis=1)
    if directions.shape[1] != vectors.shape[1]:
        directions = np.zeros((0, vectors.shape[1]))
    angles = _angles(vectors.astype(np.float64), norms, directions)
    order = np.lexsort((angles.min(axis=1), angles.argmin(axis=1))) if len(directions) else np.arange(len(ids))
    starts = np.arange(0, len(ids), PAGE)
    angles, norms = angles[order], norms[order]
    return Shard(ids[order], labels[order], vectors[order], starts, np.minimum.reduceat(angles, starts),
                 np.maximum.reduceat(angles, starts), np.maximum.reduceat(norms, starts), directions)


def page_bounds(shard: Shard, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible score of each anchor (row) with the vectors of each page (column)."""
    exact = anchors.astype(np.float64)
    norms = np.linalg.norm(exact, axis=1)
    near = np.zeros((len(anchors), len(shard.starts)))
    far = np.full(near.shape, np.pi)
    for number, angle in enumerate(_angles(exact, norms, shard.directions).T[:, :, None]):
        low, high = shard.low[:, number], shard.high[:, number]
        near = np.maximum(near, np.maximum(low - angle, angle - high))
        far = np.minimum(far, np.minimum(angle + high, 2 * np.pi - angle - low))
    reach = norms[:, None] * shard.norms
    slack = MARGIN * (reach + 1)
    best, worst = np.cos(near), np.cos(np.clip(far, 0, np.pi))
    # A page's vectors may be shorter than its longest: a bound with the wrong sign shrinks to zero.
    return np.minimum(worst, 0) * reach - slack, np.maximum(best, 0) * reach + slack


def score_pages(shard: Shard, anchors: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Whole-number scores of the anchors with the wanted pages' vectors; ``_FAR`` elsewhere."""
    scores = np.full((len(anchors), len(shard.ids)), _FAR)
    exact = float(np.abs(anchors).max(initial=0)) * float(np.abs(shard.vectors).max(initial=0)) \
        * anchors.shape[1] < 2.0 ** 53  # doubles then hold every sum as it is
    kind = np.float64 if exact else np.int64
    left, right = anchors.astype(kind), shard.vectors.astype(kind)
    for page, start in enumerate(shard.starts.tolist()):
        rows = np.flatnonzero(wanted[:, page])
        if len(rows):
            part = slice(start, start + PAGE)
            scores[rows, part] = left[rows] @ right[part].T
    return scores


def best_first(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores, ties by smaller id."""
    if len(scores) > most:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - most)[len(scores) - most])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:most]


def _positives(shard: Shard, vectors: np.ndarray, anchors: list[dict]) -> Iterator[tuple]:
    """The shard's best rows of each anchor's label. The most promising pages set what the others must reach."""
    _, most = page_bounds(shard, vectors)
    first = np.argsort(-most, axis=1)[:, :4]
    wanted = np.zeros(most.shape, bool)
    np.put_along_axis(wanted, first, True, axis=1)
    others = np.array([a["label"] for a in anchors])[:, None] != shard.labels
    others |= np.array([a["vec_id"] for a in anchors])[:, None] == shard.ids
    scores = score_pages(shard, vectors, wanted)
    scores[others] = _FAR
    reached = np.sort(scores, axis=1)[:, -POSITIVES] if len(shard.ids) >= POSITIVES else np.full(len(anchors), _FAR)
    scores = np.maximum(scores, score_pages(shard, vectors, ~wanted & (most >= reached[:, None])))
    scores[others] = _FAR
    for anchor, row in zip(anchors, scores):
        for at in best_first(row, shard.ids, POSITIVES):
            if row[at] != _FAR:
                yield anchor["vec_id"], shard.ids[at], row[at]


def _negatives(shard: Shard, vectors: np.ndarray, anchors: list[dict]) -> Iterator[tuple]:
    """The shard's best rows of other labels in the score window of each positive."""
    least, most = page_bounds(shard, vectors)
    highest = np.array([max(p["score"] for p in a["positives"]) for a in anchors])
    lowest = np.array([min(p["score"] for p in a["positives"]) for a in anchors]) * (NEAR_PERCENT / 100)
    scores = score_pages(shard, vectors, (most >= lowest[:, None]) & (least <= highest[:, None]))
    for anchor, row, low, high in zip(anchors, scores, lowest, highest):
        near = np.flatnonzero((row >= low - 1) & (row <= high) & (shard.labels != anchor["label"]))
        for positive in anchor["positives"]:
            score = positive["score"]
            inside = near[(100 * row[near] >= NEAR_PERCENT * score) & (row[near] <= score)]
            for at in inside[best_first(row[inside], shard.ids[inside], NEGATIVES)]:
                yield anchor["vec_id"], positive["vec_id"], score, shard.ids[at], row[at]


def _ranked(found: DataFrame, keys: list[str], score: str, vec_id: str, most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), vec_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Per anchor and positive, the best rows of other labels scoring 80 to 100 % of the positive.

    ``rows`` and ``anchors``, some of those rows, have ``vec_id``, ``label`` and ``vector``, all whole
    numbers. Scores are inner products, ties go to the smaller id, and only vectors of one length
    are compared. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores; an
    anchor without positives, or a positive without such rows, gives none.
    """
    directions = reference_directions(rows)

    def build(table: pa.Table, vectors: np.ndarray) -> Shard:
        return build_shard(table["vec_id"].to_numpy(), table["label"].to_numpy(), vectors, directions)

    found = answers(rows, anchors, SHARD_ROWS, build, _positives, ["anchor_id", "vec_id", "score"])
    best = _ranked(found, ["anchor_id"], "score", "vec_id", POSITIVES).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    found = answers(rows, anchors.join(best, "vec_id"), SHARD_ROWS, build, _negatives,
                    ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def whole_rows(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the embedding as whole numbers, ``floor(256 * x)``.

    Rows without an id or label, or with missing or non-finite parts, go. Of rows with one id the
    one with the least label, then the least vector, stays.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    known = embeddings.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(finite)
    return known.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("bigint").alias("label"),
                                                      whole.alias("vector"))).alias("row")).select("vec_id", "row.*")


def mine_embeddings(embeddings: DataFrame, every: int = 100) -> DataFrame:
    """Hard negatives of each embedding whose id is divisible by ``every``."""
    checkpoint_dir(embeddings.sparkSession)
    rows = whole_rows(embeddings).checkpoint()
    return hard_negatives(rows, rows.where(F.col("vec_id") % every == 0))
