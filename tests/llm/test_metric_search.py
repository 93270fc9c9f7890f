"""Top-k by M-tree search against comparing all pairs, with ties, copies and odd vectors."""

import math
import random

from tendero.llm import metric_search
from tendero.llm.metric_search import nearest, nearest_embeddings


def expected(rows, every, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for query, vector in whole.items():
        if query % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, other in whole.items()
                            if i != query and len(other) == len(vector))
            found += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(found)


def test_equals_all_pairs(spark, monkeypatch):
    rng = random.Random(11)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(9)]
    rows = [(i, [c + rng.gauss(0, 0.2) for c in rng.choice(centres)]) for i in range(1500)]
    rows += [(i, rows[3][1]) for i in range(1500, 2300)] + [(2301, [0.0] * 8), (2302, [])]
    rows += [(2400, None), (2401, [None] * 8), (2402, [math.nan] + [1.0] * 7), (2403, [math.inf] * 8),
             (2410, [1.0, 2.0]), (2411, [3.0, 2.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(map(tuple, nearest_embeddings(table, 10, 5).collect()))
    assert got == expected(rows, 10, 5)
    monkeypatch.setattr(metric_search, "SHARD_VECTORS", 500)
    assert sorted(map(tuple, nearest_embeddings(table, 10, 5).collect())) == got
    assert nearest_embeddings(table.limit(0)).count() == 0


def test_repeated_rows_count_once(spark, monkeypatch):
    rng = random.Random(12)
    rows = [(i, [rng.randint(-9, 9) for _ in range(4)]) for i in range(300)]
    rows += rows[:40] * 3 + [(i, [rng.randint(-9, 9) for _ in range(4)]) for i in range(20, 60)]
    best = {}
    for query, vector in rows:
        for i, other in rows:
            if query % 10 == 0 and i != query:
                score = sum(a * b for a, b in zip(vector, other))
                best.setdefault(query, {})[i] = max(score, best.get(query, {}).get(i, score))
    wanted = [(query, rank + 1, i, -score) for query, scores in sorted(best.items())
              for rank, (score, i) in enumerate(sorted((-s, i) for i, s in scores.items())[:5])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    for size in (metric_search.SHARD_VECTORS, 30):
        monkeypatch.setattr(metric_search, "SHARD_VECTORS", size)
        assert sorted(map(tuple, nearest(table, table.where("vec_id % 10 = 0"), 5).collect())) == wanted
