"""A count-min sketch of anchors, counted up to two, that tells which windows can repeat.

Every task sketches its own rows; the partial sketches are merged block by
block on the cluster, and one bit a counter (counted at least twice) is stored in
the shared folder.  Workers get these files as files, so no process but theirs
ever holds the sketch.  A counter never counts too little, so no repeated window
is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import parquet
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.materialize import store_columns

BLOCK_BITS = 16
LEAST_BITS = 20
FLUSH = 1 << 22


class CounterSets:
    """One bit set for each row of the sketch: the counters that reached two.  Read from ``files`` once a worker."""

    def __init__(self, files: list[str], bits: int, rows: int):
        self.files, self.shape, self.unpacked = files, (rows, 1 << (bits - 3)), None

    def rows(self) -> np.ndarray:
        if self.unpacked is None:
            width = 1 << (BLOCK_BITS - 3)
            sets = np.zeros((self.shape[0] * self.shape[1] // width, width), np.uint8)
            for file in self.files:
                for batch in parquet.ParquetFile(SparkFiles.get(file)).iter_batches(1024):
                    for block, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                        sets[block] = np.frombuffer(pa.decompress(packed.as_buffer(), width, "zstd"), np.uint8)
            self.unpacked = sets.reshape(self.shape)
        return self.unpacked


def counter_bits(docs: DataFrame, text: str, bytes_per_anchor: float, most: int = 32) -> int:
    """log2 of the counters in a row: about twelve for each anchor, 2**``most`` at the most (2**29 bytes a row in each worker).

    A corpus too large for that makes the sketch pass more windows; what is found stays the same.
    """
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return min(most, max(LEAST_BITS, math.ceil(math.log2(12 * total / bytes_per_anchor + 1))))


def cells(anchor: np.ndarray, bits: int, row: int) -> np.ndarray:
    """Counter of each anchor hash in one row of the sketch."""
    return (anchor >> np.uint64(64 - bits) if row else anchor & np.uint64((1 << bits) - 1)).astype(np.int64)


def repeated_anchors(docs: DataFrame, text: str, anchors_of: Callable[[pa.Array], Iterator[np.ndarray]],
                     bits: int, rows: int) -> Broadcast:
    """The ``CounterSets`` of all texts, for use in workers; its files stay with the Spark application.

    ``anchors_of`` yields the hash of every anchor occurrence of a text column;
    ``rows`` is 1 or 2.
    """

    def partial(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found = np.concatenate(parts)
        for row in range(rows):
            c = np.sort(cells(found, bits, row))
            c = c[np.concatenate([[True, True], c[2:] != c[:-2]])[: len(c)]]  # more than two count as two
            block = c >> BLOCK_BITS
            first = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
            inside = (c & ((1 << BLOCK_BITS) - 1)).astype(np.uint16)
            yield pa.RecordBatch.from_arrays(
                [pa.array((block[first] + (row << (bits - BLOCK_BITS))).astype(np.int32)),
                 pa.array([x.tobytes() for x in np.split(inside, first[1:])], pa.binary())], names=["block", "cells"])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for found in anchors_of(batch.column(0)):
                held.append(found)
                size += len(found)
                if size >= FLUSH:
                    yield from partial(held)
                    held, size = [], 0
        if size:
            yield from partial(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for block, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                once, twice = seen.setdefault(block, (np.zeros(1 << BLOCK_BITS, bool), np.zeros(1 << BLOCK_BITS, bool)))
                c = np.frombuffer(packed.as_buffer(), np.uint16)
                again = c[1:][c[1:] == c[:-1]]
                twice[again] = True
                twice[c[once[c]]] = True
                once[c] = True
        if seen:
            bits_set = [pa.compress(np.packbits(twice), "zstd", asbytes=True) for _, twice in seen.values()]
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.int32()), pa.array(bits_set, pa.binary())], names=["block", "cells"])

    schema = "block int, cells binary"
    merged = store_columns(docs.select(text).mapInArrow(sketch, schema).repartition("block").mapInArrow(merge, schema))
    context, files = docs.sparkSession.sparkContext, merged.inputFiles()
    for file in files:
        context.addFile(file)
    return context.broadcast(CounterSets([file.rpartition("/")[2] for file in files], bits, rows))


def can_repeat(anchor: np.ndarray, counters: CounterSets) -> np.ndarray:
    """Which anchor hashes every row of the sketch counts at least twice."""
    sets = counters.rows()
    bits = int(sets.shape[1]).bit_length() + 2
    out = np.ones(len(anchor), bool)
    for row in range(len(sets)):
        c = cells(anchor, bits, row)
        out &= (sets[row][c >> 3] >> (7 - (c & 7)).astype(np.uint8)) & 1 == 1
    return out
