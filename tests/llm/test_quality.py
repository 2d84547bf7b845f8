"""The quality model on held-out documents, and on odd rows."""

import numpy as np
from pyspark.sql import functions as F

from ledgerlake.llm.quality import AdditiveModel, document_quality, fit_quality, score_quality


def test_held_out_accuracy(spark, sf_small):
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    got = document_quality(spark, sf_small).join(labels, "doc_id").where("held_out").collect()
    good, bad = ([r.score for r in got if r.quality == q] for q in (1, 0))
    assert len(good) > 20 and len(bad) > 3
    assert np.mean([a > b for a in good for b in bad]) > 0.97
    assert np.mean([s >= 0.3 for s in good]) > 0.97 and np.mean([s < 0.3 for s in bad]) > 0.7


def test_interactions_are_learned():
    random = np.random.default_rng(1)
    table = random.random((4000, 3))
    label = ((table[:, 0] > 0.5) ^ (table[:, 1] > 0.5)).astype(float)
    model = AdditiveModel(table[:3000], label[:3000])
    assert np.mean((model.score(table[3000:]) > 0.5) == label[3000:]) > 0.95


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n", "x"), (4, "word " * 30000, "x"), (4, "word", "x"), (None, "é", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Score string")
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    for some in (labels, labels.limit(0)):
        scores = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, some)).collect()}
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores.values())
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0), labels)).count() == 0
