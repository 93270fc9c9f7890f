"""SimHash groups against fingerprints and links computed pair by pair."""

import random

import xxhash

from tendero.llm.simhash import linked_fingerprints, near_duplicates, one_of_each


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = {i: i for i in prints}
    moved = True
    while moved:
        moved = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 3 and group[j] < group[i]:
                    group[i], moved = group[j], True
    return group


def test_groups_equal_a_pairwise_search(spark):
    rng = random.Random(6)
    texts = {}
    for group in range(12):
        words = [rng.choice("ABCdefghij") * rng.randint(1, 5) for _ in range(300)]
        for copy in range(6):
            said = list(words)
            for _ in range(copy // 2 * 2):
                said[rng.randrange(300)] = "é"
            texts[group * 10 + copy] = " ".join(said)
    texts |= {200: None, 201: "", 202: "One two", 203: "one\ttwo", 204: " \n", 205: "x " * 40_000}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    expected = plain_groups(prints)
    rows = near_duplicates(docs).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert len(set(expected.values())) < len(texts) - 12
    doubled = docs.union(docs).withColumn("row", docs.doc_id).withColumn("component", docs.text)
    single = one_of_each(docs.withColumn("component", docs.text))
    assert single.columns == ["doc_id", "text", "component"]
    assert sorted(r.doc_id for r in single.collect()) == sorted(set(expected.values()))
    kept = one_of_each(doubled)
    assert kept.columns == doubled.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_every_link_within_three_bits_is_found(spark):
    rng = random.Random(7)
    values = {rng.getrandbits(64) for _ in range(40)}
    for value in list(values):
        for _ in range(5):
            values.add(value ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    expected = {(a, b) for a in signed for b in signed
                if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    for groups in (None, 8):
        assert {tuple(r) for r in linked_fingerprints(table, groups=groups).collect()} == expected


def test_documents_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (None, "c d e f")], "doc_id long, text string")
    assert one_of_each(docs).count() == 2
    assert near_duplicates(docs).count() == 3
    assert one_of_each(docs.limit(0)).count() == near_duplicates(docs.limit(0)).count() == 0
