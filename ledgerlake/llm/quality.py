"""Text quality by an additive model whose parts are lookup tables.

Each feature of a text, and some pairs of features, have a table of values over
their bins; a score is the sum of one value from each.  The tables are built by
boosting: features take turns, each adding the leaves of a shallow tree fitted
to what the others leave unexplained.  Pairs follow on what single features
leave.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.columns import add_columns, row_chunks, text_bytes, without
from ledgerlake.llm.repeated_words import Words
from ledgerlake.llm.rolling import WindowHash, mix

FOLDS = 5
PAIR_BINS = 8
FEATURES = ("bytes", "words", "word_bytes", "upper", "digits", "stops", "symbols", "beyond_ascii", "lines", "distinct", "echoes", "symbol_words", "bare_symbols")


class TextFeatures:
    """Numbers that describe whole texts, all rows of a column at once."""

    def __init__(self):
        self.letters = WindowHash(1)
        kind = np.zeros(256, np.uint8)
        kind[65:91], kind[48:58], kind[128:] = 1, 2, 3
        for c in b".,;:?'\"-()":
            kind[c] = 4
        for c in b"!#$%&*+/<=>@[\\]^_`{|}~":
            kind[c] = 5
        self.kind = kind

    def table(self, column: pa.Array) -> np.ndarray:
        data, offsets = text_bytes(column)
        parts = [self.rows(data, offsets[a: b + 1]) for a, b in row_chunks(offsets)]
        return np.concatenate(parts) if parts else np.zeros((0, len(FEATURES)))

    def rows(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        words = Words(data, offsets)
        size, n = np.diff(words.rows), np.diff(words.first)
        kind = self.kind[words.data]
        share = lambda mark, bounds, of: np.diff(np.concatenate([[0], np.cumsum(mark)])[bounds]) / np.maximum(of, 1)
        upper, digits, beyond, stops, symbols = (share(kind == k, words.rows, size) for k in (1, 2, 3, 4, 5))
        lines = share(words.data == 10, words.rows, size)
        hashed = words.hashes(self.letters)
        row = np.repeat(np.arange(len(n)), n)
        repeated = np.zeros(len(row), bool)
        repeated[1:] = (hashed[1:] == hashed[:-1]) & (row[1:] == row[:-1])
        own = distinct_rows(row, hashed)
        distinct = np.bincount(own, minlength=len(n)) / np.maximum(n, 1)
        last = kind[words.ends - 1] == 5 if len(row) else repeated
        bare = last & (words.ends - words.starts == 1)
        return np.stack([np.log1p(size), np.log1p(n), size / np.maximum(n, 1), upper, digits, stops, symbols, beyond, lines,
                         distinct, share(repeated, words.first, n), share(last, words.first, n), share(bare, words.first, n)], 1)


def distinct_rows(row: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """The row of each distinct pair of a row and a hash."""
    key = mix(hashed ^ mix(row.astype(np.uint64) + np.uint64(1)))
    return row[np.unique(key, return_index=True)[1]]


def leaves(gradient: np.ndarray, weight: np.ndarray, most: int, prior: float) -> np.ndarray:
    """Values of a tree of up to ``most`` leaves over ordered bins, grown by the best gain."""
    g, w = (np.concatenate([[0.0], np.cumsum(x)]) for x in (gradient, weight))
    gain = lambda a, b: (g[b] - g[a]) ** 2 / (w[b] - w[a] + prior)
    bounds = [0, len(gradient)]
    for _ in range(most - 1):
        found = []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a > 1:
                cut = np.arange(a + 1, b)
                gains = gain(a, cut) + gain(cut, b) - gain(a, b)
                found.append((gains.max(), int(cut[gains.argmax()])))
        if not found or max(found)[0] <= 0:
            break
        bounds = sorted([*bounds, max(found)[1]])
    values = [(g[b] - g[a]) / (w[b] - w[a] + prior) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return np.repeat(values, np.diff(bounds))


def quadrants(gradient: np.ndarray, weight: np.ndarray, prior: float) -> tuple[float, np.ndarray]:
    """Gain and values of the best cut of both axes of a square of bins."""
    g, w = (np.pad(x, ((1, 0), (1, 0))).cumsum(0).cumsum(1) for x in (gradient, weight))
    n = len(gradient)
    parts = [(t[1:n, 1:n], t[1:n, n:] - t[1:n, 1:n], t[n:, 1:n] - t[1:n, 1:n], t[n, n] - t[1:n, n:] - t[n:, 1:n] + t[1:n, 1:n]) for t in (g, w)]
    gains = sum(a ** 2 / (b + prior) for a, b in zip(*parts, strict=True)) - g[n, n] ** 2 / (w[n, n] + prior)
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    corner = [float(a[i, j] / (b[i, j] + prior)) for a, b in zip(*parts, strict=True)]
    out = np.empty((n, n))
    out[: i + 1, : j + 1], out[: i + 1, j + 1:], out[i + 1:, : j + 1], out[i + 1:, j + 1:] = corner
    return float(gains[i, j]), out


class AdditiveModel:
    """Log odds of label 1 as a sum of values looked up by feature bins and pairs of them."""

    def __init__(self, table: np.ndarray, label: np.ndarray, bins: int = 48, rounds: int = 150, rate: float = 0.15, pairs: int = 6, prior: float = 2.0):
        self.base = float(np.log((label.sum() + 1) / (len(label) - label.sum() + 1)))
        self.edges = [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) if len(table) else np.zeros(0) for x in table.T]
        self.coarse = [np.unique(np.quantile(x, np.linspace(0, 1, PAIR_BINS + 1)[1:-1])) if len(table) else np.zeros(0) for x in table.T]
        self.single = [np.zeros(len(e) + 1) for e in self.edges]
        self.double: dict[tuple[int, int], np.ndarray] = {}
        fine, coarse = self.binned(table, self.edges), self.binned(table, self.coarse)
        odds = np.full(len(label), self.base)

        def left() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-odds))
            return label - p, p * (1 - p)

        for _ in range(rounds if len(table) else 0):
            for k, own in enumerate(fine):
                g, w = (np.bincount(own, x, len(self.single[k])) for x in left())
                step = rate * leaves(g, w, 3, prior)
                self.single[k] += step
                odds += step[own]
        square = lambda at, x: np.bincount(at, x, PAIR_BINS ** 2).reshape(PAIR_BINS, PAIR_BINS)
        at = {(i, j): coarse[i] * PAIR_BINS + coarse[j] for i, j in combinations(range(table.shape[1]), 2)}
        g, w = left()
        chosen = sorted(at, key=lambda k: -quadrants(square(at[k], g), square(at[k], w), prior)[0])[:pairs] if len(table) else []
        self.double = {k: np.zeros((PAIR_BINS, PAIR_BINS)) for k in chosen}
        for _ in range(rounds // 3):
            for k in chosen:
                step = rate * quadrants(*(square(at[k], x) for x in left()), prior)[1]
                self.double[k] += step
                odds += step.ravel()[at[k]]

    @staticmethod
    def binned(table: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(e, x, side="right") for e, x in zip(edges, table.T, strict=True)]

    def score(self, table: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        odds = np.full(len(table), self.base)
        for values, own in zip(self.single, self.binned(table, self.edges), strict=True):
            odds += values[own]
        coarse = self.binned(table, self.coarse)
        for (i, j), values in self.double.items():
            odds += values[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-odds))


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "quality", most: int = 20_000) -> AdditiveModel:
    """A model of ``label`` (0 or 1; others are ignored), fitted to about ``most`` labelled texts at the most, chosen by a hash of their id."""
    labels = labels.where(F.col(label).isin(0, 1)).select(F.col(id_column).alias("_id"), F.col(label).cast("int").alias("_label"))
    share = min(1.0, most / max(1, labels.count()))
    few = labels.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    features = TextFeatures()
    rows = add_columns(
        docs.select(F.col(id_column).alias("_id"), text).join(F.broadcast(few), "_id"),
        [T.StructField("_features", T.ArrayType(T.DoubleType()))], [text], lambda c: [pa.array(features.table(c).tolist(), pa.list_(pa.float64()))], drop=(text, "_id"),
    ).orderBy("_label", "_features").collect()
    table = np.array([r._features for r in rows]).reshape(-1, len(FEATURES))
    return AdditiveModel(table, np.array([r._label for r in rows], float))


def score_quality(docs: DataFrame, model: AdditiveModel, text: str = "text") -> DataFrame:
    """``docs`` plus ``score``, the model's probability of label 1; null texts count as empty.  An input column ``score`` is replaced."""
    sent, features = docs.sparkSession.sparkContext.broadcast(model), TextFeatures()
    return add_columns(without(docs, ["score"]), [T.StructField("score", T.DoubleType())], [text], lambda c: [sent.value.score(features.table(c))])


def held_out(id_column: str = "doc_id"):
    """Whether a row is in the fold that no model learns from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % FOLDS == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside the held-out fold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    return score_quality(docs, fit_quality(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
