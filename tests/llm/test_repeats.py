"""Repeated passages and byte strings against looking at every window."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc

from tendero.llm import repeats
from tendero.llm.passage_dedup import passage_report, without_repeated_passages
from tendero.llm.suffix_dedup import ByteStrings, string_report, without_repeated_strings


def expected(rows, split, window, same_document):
    """Removed positions per row, from a table of each window's earliest start."""
    first = {}
    for doc_id, text in rows:
        units = split(text)
        for at in range(len(units) - window + 1):
            key, place = tuple(units[at:at + window]), (doc_id, at if same_document else 0)
            first[key] = min(first.get(key, place), place)
    removed = []
    for doc_id, text in rows:
        units, gone = split(text), set()
        for at in range(len(units) - window + 1):
            if first[tuple(units[at:at + window])] < (doc_id, at if same_document else 0):
                gone.update(range(at, at + window))
        removed.append((doc_id, len(units), [u for i, u in enumerate(units) if i not in gone]))
    return removed


def made_up(rng, words):
    """Texts that share passages, copies and near copies, words repeated without end, and odd rows."""
    say = lambda n: [rng.choice(words) for _ in range(n)]
    shared = [say(rng.randint(15, 80)) for _ in range(12)]
    rows = []
    for doc_id in range(120):
        parts = []
        for _ in range(rng.randint(0, 4)):
            parts += say(rng.randint(0, 30)) + rng.choice(shared)[rng.randint(0, 9):]
        if rng.random() < 0.15:
            parts += [rng.choice(words)] * rng.randint(2, 90)
        rows.append((doc_id, rng.choice([" ", "\n ", "\t"]).join(parts)))
    for doc_id in range(120, 160):
        words_of = rng.choice(rows)[1].split(" ")
        if rng.random() < 0.6 and words_of:
            words_of[rng.randrange(len(words_of))] = "edit"
        rows.append((doc_id, " ".join(words_of)))
    rows += [(200, None), (201, ""), (202, " \n"), (5, "again " + rows[5][1]), (5, rows[5][1])]
    rng.shuffle(rows)
    return rows


def check(spark, remove, split, window, same_document, join):
    rng = random.Random(10)
    for words in (["a", "b"], [c * n for c in "abcdeé" for n in (1, 3, 6)]):
        rows = made_up(rng, words)
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
        found = sorted((r.doc_id, r.n_units, bytes(r.kept)) for r in remove(docs).collect())
        wanted = sorted((i, n, join(kept)) for i, n, kept in expected(rows, split, window, same_document))
        assert found == wanted


def test_passages_equal_a_full_comparison(spark):
    check(spark, without_repeated_passages, lambda t: (t or "").encode().split(), 20, True, b" ".join)


def test_strings_equal_a_full_comparison(spark):
    check(spark, without_repeated_strings, lambda t: (t or "").encode(), 50, False, bytes)


def test_crowded_keys_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SORTED_AT_ONCE", 30)
    test_passages_equal_a_full_comparison(spark)
    test_strings_equal_a_full_comparison(spark)


def test_windows_of_a_common_line_are_spread(monkeypatch):
    monkeypatch.setattr(repeats, "SORTED_AT_ONCE", 1000)
    rng, layout, tasks = random.Random(3), ByteStrings(), 16
    say = lambda: "".join(rng.choices("abcdefghijklmnop", k=60))
    line = say()[:40]
    docs = pa.table({"doc_id": range(2000), "text": [say() + line + say() for _ in range(2000)]})
    sent = pa.Table.from_batches(repeats._send_anchors(layout, tasks, 1)(docs.to_batches()))
    found = pa.Table.from_batches([batch for target in range(tasks) for batch in repeats._compare_covers(layout, 1)(
        sent.filter(pc.equal(sent["target"], target)).to_batches())])
    opened = repeats._fetch_units(layout, tasks)(docs, found.filter(pc.invert(found["settled"])))
    size = Counter()
    for row in opened.to_pylist():
        size[row["target"]] += int.from_bytes(row["page"][:8], "little")
    assert len(size) == tasks and max(size.values()) < 2 * sum(size.values()) / tasks


def test_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, home int")
    assert passage_report(none).count() == string_report(none).count() == 0
    long = "".join(random.Random(1).choices("abcdefgh ", k=300_000))
    docs = spark.createDataFrame([(2, long, 0), (None, long, 1), (1, "x", 2)], "doc_id long, text string, home int")
    assert {r.doc_id: r.n_removed for r in string_report(docs).collect()} == {1: 0, 2: 0, None: 300_000}


def test_long_windows(spark):
    # 400 equal bytes and more: an anchor then stands for more windows than a byte can count.
    rng = random.Random(1)
    text = "".join(rng.choices("abcdefgh", k=3000))
    docs = spark.createDataFrame([(1, text), (2, "x" + text), (3, text[:399] + "y")], "doc_id long, text string")
    for window in (270, 400):
        kept = {r.doc_id: bytes(r.kept).decode() for r in without_repeated_strings(docs, window).collect()}
        assert kept == {1: text, 2: "x", 3: text[:399] + "y" if window == 400 else "y"}
