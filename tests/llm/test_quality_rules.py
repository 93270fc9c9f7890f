"""Counts against plain Python, the distance against its definition, and verdicts on made-up texts."""

import random
import re
from collections import Counter

import numpy as np

from tendero.llm.quality_rules import distances, judged

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_counts_and_verdicts(spark):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(4000)]

    def prose():
        common = rng.choices(vocabulary[:30], k=150)
        return " ".join(w for pair in zip(common, rng.choices(vocabulary, k=150)) for w in pair)

    good = [(i, prose(), "en") for i in range(400)]
    bad = [(1000 + i, t.upper(), "en") for i, t, _ in good[:10]]  # shouted
    bad += [(1100 + i, " ".join(w + "$%&" for w in t.split()), "en") for i, t, _ in good[:10]]
    odd = [(2000, None, "en"), (2001, "", None), (2002, "a b c " * 60_000, "en"), (2003, "é ü\n\n \té ü\né ü\r\n€#|", "xx"),
           (2004, "\n".join(["uno dos tres"] * 40), None), (2004, "\n".join(["uno dos tres"] * 40), None), (None, "x " * 70, "en")]
    rows = [(i, t, lang, "extra") for i, t, lang in good + bad + odd]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string")
    got = judged(table).collect()
    assert sorted((str(r[0]), *r[1:7]) for r in got) == sorted((str(i), *expected(t)) for i, t, *_ in rows)
    kept = {r.doc_id for r in got if r.kept}
    assert kept == {i for i, *_ in good}
    assert judged(table.limit(0)).count() == 0
    alone = judged(table.where("doc_id = 5").drop("lang")).first()
    assert alone.kept and alone.class_distance == alone.word_distance == 0


def test_distance():
    found = np.array([[1, 1, 0], [0, 0, 4], [0, 0, 0], [3, 1, 0]])
    far = distances(found, np.array([0.5, 0.5, 0.0]))
    p, q = np.array([0.75, 0.25]), np.array([0.5, 0.5])
    middle = (p + q) / 2
    by_definition = ((p * np.log2(p / middle)).sum() + (q * np.log2(q / middle)).sum()) / 2
    assert np.allclose(far, [0, 1, 1, by_definition ** 0.5])
