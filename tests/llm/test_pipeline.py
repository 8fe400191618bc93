"""The corpus pipeline, stage by stage, on small texts made up for the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, score double"


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(f"word{rng.randrange(3000)}" for _ in range(n))


LEAK = prose(100, 40)
TEXTS = {i: prose(i) for i in range(10)} | {
    10: prose(3), 11: prose(3).upper(), 12: f"{prose(12)} {LEAK} {prose(13)}",
    13: f"{prose(14)} mail ann.example@mail.example.com", 14: None, 15: "", 16: prose(16, 60_000)}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents, odd rows included, beside the tables that the stages read."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, None, "x", len(t or ""), "x", 0.0) for i, t in TEXTS.items()]
    rows += [rows[5], (None, prose(50), None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 2) for i in range(10)] + [(14, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, LEAK), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def ids(frame):
    return sorted((r.doc_id for r in frame.select("doc_id").collect()), key=lambda i: (i is None, i))


ALL = sorted([*TEXTS, 5]) + [None]


def test_one_document_of_each_group_stays(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, corpus)
    assert sorted(kept.columns) == sorted(docs.columns)
    assert ids(kept) == [i for i in ALL if i not in (10, 11, 15)]


def test_only_benchmark_leaks_go(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, corpus)
    assert sorted(kept.columns) == sorted(docs.columns)
    assert ids(kept) == [i for i in ALL if i != 12]


def test_personal_data_is_replaced_in_place(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    out = corpus_pipeline.replace_personal_data(spark, docs, corpus)
    assert out.columns == docs.columns and ids(out) == ALL
    texts = {r.doc_id: r for r in out.where("doc_id is not null").collect()}
    assert {i for i in TEXTS if texts[i].text != TEXTS[i]} == {13}
    assert texts[13].n_chars == len(texts[13].text)


def test_whole_pipeline(spark, corpus):
    out = corpus_pipeline.run(spark, corpus).collect()
    assert {r.doc_id for r in out}.isdisjoint({12}) and all(r.n_tokens >= 2 for r in out)


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES])
def test_no_documents(spark, corpus, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), corpus).count() == 0
