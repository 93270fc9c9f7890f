"""Mined negatives against comparing each anchor with all rows, and the page bounds against true scores."""

import math
import random

import numpy as np

from tendero.llm import hard_negatives as mining


def expected(rows, every):
    """Every ``(anchor, positive, rank, negative, positive score, negative score)``."""
    whole = {}
    for i, label, vector in sorted((r for r in rows if None not in r), key=lambda r: (r[0], r[1]), reverse=True):
        if all(x is not None and math.isfinite(x) for x in vector):
            whole[i] = (label, [math.floor(256 * x) for x in vector])
    found = []
    for anchor, (label, vector) in whole.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (other, v) in whole.items()
                        if i != anchor and len(v) == len(vector))
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and -80 * minus <= -100 * s[0] <= -100 * minus][:5]
            found += [(anchor, positive, rank, i, -minus, -score) for rank, (score, i, _) in enumerate(near, 1)]
    return sorted(found)


def test_equals_comparing_all_rows(spark, monkeypatch):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(7)]
    rows = []
    for i in range(1200):  # close groups, each with some rows of another label
        group = rng.randrange(7)
        rows.append((i, group if rng.random() < 0.8 else rng.randrange(7),
                     [c * rng.choice((0.5, 1.0, 3.0)) + rng.gauss(0, 0.3) for c in centres[group]]))
    rows += [(i, 2, rows[40][2]) for i in range(1200, 1700)] + [rows[40], (40, 9, rows[41][2])]
    rows += [(1800, 1, None), (1820, None, rows[0][2]), (1840, 1, [math.nan] * 6), (1860, 1, [None] * 6),
             (1880, 1, [0.0] * 6), (1900, 3, []), (1920, 1, [1.0, 2.0]), (1921, 1, [2.0, 2.0]), (1922, 2, [1.9, 2.0]),
             (None, 1, rows[0][2])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    wanted = expected(rows, 20)
    assert len(wanted) > 500
    assert sorted(map(tuple, mining.mine_embeddings(table, 20).collect())) == wanted
    monkeypatch.setattr(mining, "SHARD_ROWS", 100)
    assert sorted(map(tuple, mining.mine_embeddings(table, 20).collect())) == wanted
    assert mining.mine_embeddings(table.limit(0)).count() == 0


def test_page_bounds_hold_and_rule_pages_out():
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(20, 16)) * 300
    vectors = (centres[rng.integers(0, 20, 3000)] + rng.normal(size=(3000, 16)) * 9).astype(np.int64)
    directions = centres[:8] / np.linalg.norm(centres[:8], axis=1, keepdims=True)
    shard = mining.build_shard(np.arange(3000), np.zeros(3000, int), vectors, directions)
    anchors = np.concatenate([vectors[:50], -vectors[:5], np.zeros((1, 16), int)])
    least, most = mining.page_bounds(shard, anchors)
    scores = anchors @ shard.vectors.T
    page = np.arange(3000) // mining.PAGE
    assert (scores >= least[:, page]).all() and (scores <= most[:, page]).all()
    near = 0.8 * (anchors ** 2).sum(axis=1)[:50, None]
    assert (most[:50] < near).mean() > 0.3
