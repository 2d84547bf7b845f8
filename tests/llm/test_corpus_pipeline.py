"""The corpus pipeline on the landed documents, and its stages on odd rows."""

import corpus_pipeline
from corpus_pipeline import COLUMNS, STAGES


def test_stages_keep_clean_documents_and_columns(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").cache()
    good = docs.join(spark.read.parquet(f"{sf_small}/labels.parquet").where("quality = 1"), "doc_id").select("doc_id")
    left = dict(STAGES)["quality"](spark, docs, sf_small)
    assert left.columns == list(COLUMNS)
    assert good.join(left, "doc_id", "left_anti").count() <= 0.02 * good.count() and left.count() < docs.count()
    result = corpus_pipeline.run(spark, sf_small)
    assert 0.5 * docs.count() < result.count() < docs.count()
    assert result.where("not decodes").count() == 0


def test_odd_rows(spark, sf_small):
    rows = [(1, None, "en", None, None), (2, "", None, "s", 0), (3, "a b", "en", "s", 3), (3, "a b", "en", "s", 3), (4, "word " * 200, "en", "s", 1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in STAGES:
        assert stage(spark, docs, sf_small).count() <= len(rows), name
        assert stage(spark, docs.limit(0), sf_small).count() == 0, name


def test_a_repeated_row_stays_once_with_its_text(spark, sf_small):
    """Made-up texts: one landed twice, one landed twice without an id, and two different ones under one id."""
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(1, text("a")), (1, text("a")), (None, text("b")), (None, text("b")), (None, text("c")), (5, text("d")), (5, text("e")), (7, text("f")), (6, text("f"))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    stages = dict(STAGES)
    left = stages["repeated_passages"](spark, stages["near_duplicates"](spark, docs, sf_small), sf_small)
    want = [(1, text("a")), (None, text("b")), (None, text("c")), (5, text("d")), (5, text("e")), (6, text("f"))]
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == sorted(want, key=str)
