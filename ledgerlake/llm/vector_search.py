"""Approximate nearest neighbours by cosine, over a graph in each shard of the vectors.

Every shard holds a directed graph.  A new vector searches the graph greedily
and takes its neighbours from what the search met, nearest first, skipping any
that an already chosen neighbour is clearly nearer to; the rest stay as long
edges that make the graph navigable.  A query follows the best few candidates
through every shard's graph, and the shards' answers are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators.materialize import materialize

SHARD_ROWS = 8192
QUERY_ROWS = 2048
DEGREE = 32
BEAM = 64
RELAXED = 1.2
EXPANDED = 4
SEEDS = 64
BATCH = 512


class NeighbourGraph:
    """Graph over unit vectors; ``edges`` holds DEGREE neighbours a node, -1 where there are fewer."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        n = len(vectors)
        self.edges = np.full((n, DEGREE), -1, np.int32)
        self.starts = np.arange(min(SEEDS, n))  # the order of the vectors is arbitrary, so these are a sample
        self.link(self.starts, np.tile(self.starts, (len(self.starts), 1)))
        done = len(self.starts)
        while done < n:
            batch = np.arange(done, min(n, 2 * done, done + BATCH))
            near, _ = self.search(vectors[batch])
            self.link(batch, near)
            self.link_back(batch)
            done = batch[-1] + 1

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The BEAM best nodes met by a greedy search for each query, and their similarity."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)
        seen[:, -1] = True  # where -1 points
        beam = np.full((len(queries), BEAM), -1, np.int32)
        likeness = np.full((len(queries), BEAM), -np.inf, np.float32)
        fresh = np.zeros(beam.shape, bool)
        new = np.tile(self.starts.astype(np.int32), (len(queries), 1))
        while True:
            known = seen[rows, new]
            seen[rows, new] = True
            close = np.einsum("qnd,qd->qn", self.vectors[new], queries)
            close[known] = -np.inf
            everything = np.concatenate([likeness, close], 1)
            best = np.argpartition(-everything, BEAM - 1, axis=1)[:, :BEAM]
            likeness = everything[rows, best]
            beam = np.concatenate([beam, np.where(known, -1, new)], 1)[rows, best]
            fresh = np.concatenate([fresh, ~known], 1)[rows, best]
            open_likeness = np.where(fresh, likeness, -np.inf)
            following = np.argpartition(-open_likeness, EXPANDED, axis=1)[:, :EXPANDED]
            usable = np.isfinite(open_likeness[rows, following])
            if not usable.any():
                order = np.argsort(-likeness, axis=1, kind="stable")
                return beam[rows, order], likeness[rows, order]
            fresh[rows, following] = False
            new = np.where(usable[:, :, None], self.edges[beam[rows, following]], -1).reshape(len(queries), -1)
            new = np.sort(new, axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1

    def link(self, nodes: np.ndarray, candidates: np.ndarray) -> None:
        """Gives each node the diverse nearest of its candidates (-1 for none; repeats do no harm)."""
        others = self.vectors[candidates]
        far = 2 - 2 * np.einsum("nd,ncd->nc", self.vectors[nodes], others)
        far[(candidates < 0) | (candidates == nodes[:, None])] = np.inf
        between = 2 - 2 * np.einsum("nad,nbd->nab", others, others)
        rows = np.arange(len(nodes))
        chosen = np.full((len(nodes), DEGREE), -1, np.int32)
        for k in range(DEGREE):
            nearest = far.argmin(1)
            found = np.isfinite(far[rows, nearest])
            if not found.any():
                break
            chosen[found, k] = candidates[rows, nearest][found]
            far[RELAXED * between[rows, nearest] <= far] = np.inf
            far[rows, nearest] = np.inf
        self.edges[nodes] = chosen

    def link_back(self, nodes: np.ndarray) -> None:
        """Offers each node to its neighbours."""
        target, source = self.edges[nodes].ravel(), np.repeat(nodes, DEGREE)
        order = np.argsort(target, kind="stable")
        target, source = target[order], source[order]
        target, source = target[target >= 0], source[target >= 0]
        own, first, count = np.unique(target, return_index=True, return_counts=True)
        turn = np.arange(len(target)) - np.repeat(first, count)
        for begin in range(0, int(count.max(initial=0)), DEGREE):
            part = (turn >= begin) & (turn < begin + DEGREE)
            touched, number = np.unique(target[part], return_inverse=True)
            offered = np.full((len(touched), DEGREE), -1, np.int64)
            offered[number, turn[part] - begin] = source[part]
            self.link(touched, np.concatenate([self.edges[touched], offered], 1))


def as_matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), np.float64)


def unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(1, keepdims=True)
    scaled = vectors / largest
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (cosine) of the ``k`` nearest vectors found for each query.

    A vector never answers itself; ties go to the smaller id, and fewer than
    ``k`` candidates are all returned.  Vectors that are null, zero, of another
    length than most or not finite in every component take no part.  Repeated
    ids are one vector.  Other columns are not read.
    """
    def usable(df: DataFrame) -> DataFrame:
        sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
        return df.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")).where(
            F.col("id").isNotNull() & F.col("v").isNotNull() & sound).dropDuplicates(["id"])

    stored = materialize(usable(vectors))
    size = stored.agg(F.mode(F.size("v"), True)).first()[0]
    stored = stored.where(F.size("v") == F.lit(size))
    asked = materialize(usable(queries).where(F.size("v") == F.lit(size)))
    shards = max(1, math.ceil(stored.count() / SHARD_ROWS))
    parts = max(1, math.ceil(asked.count() / QUERY_ROWS))
    indexed = stored.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))

    def index(rows: pd.DataFrame) -> pd.DataFrame:
        """One row for each distinct vector of a shard: its ids (the smallest k + 1), neighbours and place."""
        rows = rows.sort_values("id")
        raw = as_matrix(rows["v"])
        _, first, number = np.unique(raw, axis=0, return_index=True, return_inverse=True)
        order = np.random.default_rng(5).permutation(len(first))
        members = rows["id"].groupby(number.reshape(-1)).apply(lambda x: x.to_numpy()[: k + 1])
        graph = NeighbourGraph(unit(raw[first[order]]).astype(np.float32))
        return pd.DataFrame({"shard": rows["shard"].iloc[0], "node": np.arange(len(order)), "ids": [members[i] for i in order],
                             "v": list(raw[first[order]]), "edges": list(graph.edges)})

    graphs = materialize(indexed.groupBy("shard").applyInPandas(index, "shard int, node int, ids array<long>, v array<double>, edges array<int>"))

    def search(nodes: pd.DataFrame, questions: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(nodes) and len(questions):
            nodes = nodes.sort_values("node")
            own, ids = unit(as_matrix(nodes["v"])), nodes["ids"].tolist()
            graph = NeighbourGraph.__new__(NeighbourGraph)
            graph.vectors, graph.edges = own.astype(np.float32), np.array(nodes["edges"].tolist(), np.int32)
            graph.starts = np.arange(min(SEEDS, len(own)))
            exact, names = unit(as_matrix(questions["v"])), questions["id"].to_numpy()
            for at in range(0, len(exact), BATCH):
                near, _ = graph.search(exact[at: at + BATCH].astype(np.float32))
                for q, name, row in zip(exact[at: at + BATCH], names[at: at + BATCH], near, strict=True):
                    row = row[row >= 0]
                    scores = (own[row] * q).sum(1)
                    best = sorted((-s, i) for s, node in zip(scores.tolist(), row.tolist(), strict=True) for i in ids[node] if i != name)[:k]
                    found += [(name, i, -s) for s, i in best]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    # each shard's graph meets the queries in parts of bounded size
    spread = graphs.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    questions = asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    answers = spread.groupBy("shard", "part").cogroup(questions.groupBy("shard", "part")).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest embeddings of every one whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
