"""The corpus pipeline on made-up documents, one for each stage to drop or change."""

import random

import pytest

import corpus_pipeline

KIND = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def corpus(spark, tmp_path):
    rng = random.Random(6)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(3000)]
    prose = lambda n=120: " ".join(rng.choices(words, k=n))
    texts = {i: prose() if i % 4 else " ".join(w.upper() + "!!" for w in prose().split()) for i in range(600)}
    labels = [(i, int(i % 4 > 0)) for i in texts]
    passage = prose(40)
    texts[1] = prose(3000)  # long enough that one other word hardly moves its fingerprint
    near = texts[1].split()
    near[60] = "changed"
    texts |= {1000: prose(), 1001: " ".join(near), 1002: f"{prose()} {passage} {prose()}",
              1003: f"{prose()} write to someone@example.org {prose()}", 1004: texts[2], 1005: None, 1006: ""}
    tables = {"documents": ([(i, t, "en", None, len(t or "")) for i, t in texts.items()], KIND),
              "labels": (labels, "doc_id long, quality int"),
              "benchmark": ([(1, passage)], "item_id long, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_each_stage_does_its_work_on_what_the_one_before_kept(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    docs = docs.union(docs.where("doc_id = 3"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, corpus).checkpoint()
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name != "encoding":
            assert ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema).replace("bigint", "long") == KIND
        if name == "personal_data":
            row = docs.where("doc_id = 1003").first()
            assert " [email] " in row.text and "example" not in row.text and row.n_chars == len(row.text)
    assert not {i for i in kept["quality"] if i < 600 and i % 4 == 0} and {1, 2, 3, 1000, 1001, 1002, 1003} <= kept["quality"]
    assert kept["quality"] - kept["near_duplicates"] - {1005, 1006} == {1001, 1004}
    assert kept["near_duplicates"] - kept["decontamination"] == {1002}
    assert kept["decontamination"] == kept["personal_data"] == kept["encoding"]
    assert docs.count() == len(kept["encoding"]) and docs.where("NOT round_trip").count() == 0


def test_whole_run_and_an_empty_table(spark, corpus):
    assert corpus_pipeline.run(spark, corpus).where("doc_id = 1003 AND n_tokens > 100").count() == 1
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, corpus)
    assert docs.count() == 0
