"""The quality network on made-up texts: held-out accuracy, odd rows and missing labels."""

import random

from tendero.llm.quality import good_documents, held_out, quality_report


def made_up(rng, good):
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 80))]
    return " ".join(words) if good else " ".join(w.upper() + "!!" for w in words)


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(4)
    texts = [(i, made_up(rng, i % 3 > 0), i % 3 > 0) for i in range(500)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in texts] + [(900, None), (901, ""), (902, "ab " * 50_000)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(g)) for i, _, g in texts] + [(None, 1), (3, None)],
                                   "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality_report(docs, labels).collect()}
    assert len(rows) == 503
    assert all(0 <= r.score <= 1 for r in rows.values())
    tested = [(rows[i].predicted, int(g)) for i, _, g in texts if rows[i].held_out]
    assert sum(p == g for p, g in tested) >= 0.95 * len(tested) > 0


def test_without_labels_every_document_stays(spark):
    docs = spark.createDataFrame([(1, "a", 0.5), (1, "a", 0.5), (None, None, None)],
                                 "doc_id long, text string, score double")
    none = spark.createDataFrame([], "doc_id long, quality int")
    kept = good_documents(docs, none)
    assert kept.columns == docs.columns and kept.count() == 3
    assert docs.where(held_out("doc_id")).count() <= 3
    assert quality_report(docs.limit(0), none).count() == 0
