"""Nearest neighbours against brute force: recall on the landed embeddings and on made-up vectors, and odd rows."""

import math

import numpy as np
import pytest

from ledgerlake.llm import vector_search
from ledgerlake.llm.vector_search import nearest_embeddings, nearest_vectors


def brute(vectors, query, k):
    own = dict(vectors)
    cosine = lambda a, b: float(np.dot(a, b) / math.sqrt(np.dot(a, a) * np.dot(b, b)))
    return sorted((-cosine(v, own[query]), i) for i, v in vectors if i != query)[:k]


def recall(got, vectors, queries, k=5):
    hits = 0
    for q in queries:
        least = -brute(vectors, q, k)[-1][0]
        hits += sum(r.score >= least - 1e-12 for r in got if r.query_id == q)
    return hits / (k * len(queries))


def test_recall_on_embeddings(spark, sf_small, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 300)
    vectors = [(r.vec_id, np.array(r.embedding, float)) for r in spark.read.parquet(f"{sf_small}/embeddings.parquet").collect()]
    got = nearest_embeddings(spark, sf_small).collect()
    queries = [i for i, _ in vectors if i % 50 == 0]
    assert len(got) == 5 * len(queries) and recall(got, vectors, queries) >= 0.95


def test_recall_in_a_large_shard(spark):
    random = np.random.default_rng(1)
    vectors = [(i, v) for i, v in enumerate(random.normal(size=(6000, 24)))]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in vectors], "vec_id long, embedding array<double>")
    assert recall(nearest_vectors(df, df.where("vec_id % 100 = 0")).collect(), vectors, range(0, 6000, 100)) >= 0.9


def test_ties_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0]) for i in range(100, 70, -1)] + [(1, [0.0, 1.0]), (1, [0.0, 1.0]), (2, None), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [nan, 1.0]),
                                                             (6, [inf, 1.0]), (7, [1.0]), (None, [1.0, 1.0]), (8, [1e-200, 1e-200])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, rank int")
    got = {}
    for r in nearest_vectors(df, df.where("vec_id in (1, 71, 72, 5)"), k=3).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert set(got) == {1, 71, 72} and got[71] == [72, 73, 74] and got[72] == [71, 73, 74] and len(got[1]) == 3
    two = df.where("vec_id in (1, 80)")
    assert [(r.query_id, r.vec_id, r.score) for r in nearest_vectors(two, two.where("vec_id = 80")).collect()] == [(80, 1, pytest.approx(0))]
    assert nearest_vectors(df.limit(0), df).count() == 0
