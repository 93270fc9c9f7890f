"""Benchmark passages found by suffix arrays against a word-by-word comparison."""

import random
import re

from tendero.llm.decontamination import contamination_report, find_passages, without_passages


def words_of(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def expected(text, items, window=10):
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        parts = words_of(passage)
        size = min(window, len(parts))
        for start in range(len(parts) - size + 1 if size else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == parts[start:start + size]:
                    hit.update(range(at, at + size))
                    found.add(str(item))
    return len(words), len(hit), ",".join(sorted(found))


def longest(text, items, window=10):
    """Each item's longest common stretch with the text, the first of equal ones, if it holds a window."""
    words, best = words_of(text), {}
    for item, passage in items:
        parts = words_of(passage)
        for at in range(len(words)):
            for start in range(len(parts)):
                size = 0
                while at + size < len(words) and start + size < len(parts) and words[at + size] == parts[start + size]:
                    size += 1
                if size >= min(window, len(parts)):
                    best[str(item)] = min(best.get(str(item), (0,)), (-size, at, start))
    return sorted((item, at, start, -size) for item, (size, at, start) in best.items())


def test_matches_a_plain_search(spark):
    rng = random.Random(3)
    make = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choice(["Ab", "é", "c1", "d"]) for _ in range(n))
    items = [(1, make(30)), (2, make(12)), (10, make(14)), (3, "d É c1"), (4, None), (5, "--"), (6, "zz"),
             (7, make(10))]
    texts = [make(rng.randint(0, 60)) for _ in range(60)]
    texts += [None, "", "zz", "x ZZ x", items[0][1], f"x {items[1][1]} {items[2][1]}", make(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0])], "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for size in (16 << 20, 250):
        rows = find_passages(docs, bench, block_bytes=size).collect()
        assert len(rows) == len(texts) + 1
        for row in rows:
            n_hit = sum(s.stop - s.start for s in row.found.hits)
            got = row.found.n_words, n_hit, ",".join(row.found["items"])
            assert got == expected(texts[row.doc_id], items), row.doc_id
            assert [tuple(m) for m in row.found.longest] == longest(texts[row.doc_id], items)


def test_clean_documents_keep_all_their_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, "one two", None), (2, "one two", None)],
                                 "doc_id long, text string, found string")
    bench = spark.createDataFrame([(1, "b")], "item_id long, text string")
    kept = without_passages(docs, bench)
    assert kept.columns == docs.columns
    assert [tuple(r) for r in kept.collect()] == [(2, "one two", None)] * 2
    assert without_passages(docs, bench.limit(0)).count() == 3
    assert contamination_report(docs.limit(0), bench).count() == 0
