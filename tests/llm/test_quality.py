"""The quality classifier: held-out accuracy, odd rows, features of whole texts."""

import numpy as np
import pyarrow as pa

from bizregister.llm.jobs import document_quality
from bizregister.llm.quality import features, fit, quality_scores


def test_held_out_documents_are_classified(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 500
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.97


def test_features_of_a_batch_are_those_of_each_text():
    texts = ["one two  two", None, "", " ", "é|x\n|", "a" * 5000, "two"]
    found, begins = features(pa.array(texts))
    for i, text in enumerate(texts):
        alone, _ = features(pa.array([text], pa.string()))
        assert sorted(found[begins[i]:begins[i + 1]]) == sorted(alone)


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, "good words here", 5.0), (2, None, None), (None, "x", 1.0), (2, "", 0.0)],
                                 "doc_id long, text string, score double")
    no_labels = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, quality int")
    model = fit(docs, no_labels, "quality")
    assert not np.isnan(model.weights).any()
    assert sorted(r.score for r in quality_scores(docs, model).collect()) == [0.5] * 4
    assert quality_scores(docs.limit(0), model).count() == 0
