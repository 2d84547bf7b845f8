"""Carrying input columns through Arrow functions, and reading text columns as byte arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

LAST_ID = 2**63 - 1
BATCH_ROWS = 1024  # rows whose results a worker holds at once
BATCH_BYTES, ROW_BYTES = 1 << 20, 64


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without columns whose names clash (in any letter case) with ``names``."""
    taken = {n.lower() for n in names}
    return df.drop(*[c for c in df.columns if c.lower() in taken])


def add_columns(df: DataFrame, fields: list[T.StructField], inputs: list[str],
                compute: Callable[..., list], drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` plus ``fields``, which ``compute(*input columns)`` returns for each Arrow batch.

    An input column that shares a name with a new one is replaced by it.
    ``drop`` names columns that only ``compute`` needs.
    """
    names = [f.name for f in fields]
    taken = {n.lower() for n in (*names, *drop)}
    kept = [f for f in df.schema.fields if f.name.lower() not in taken]
    kept_names = [f.name for f in kept]
    needed = list(dict.fromkeys([*kept_names, *inputs]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, BATCH_ROWS) for whole in batches for at in range(0, len(whole), BATCH_ROWS)):
            position = {n: i for i, n in enumerate(batch.schema.names)}
            new = compute(*[batch.column(position[n]) for n in inputs])
            arrays = [batch.column(position[n]) for n in kept_names] + [pa.array(x) if not isinstance(x, pa.Array) else x for x in new]
            yield pa.RecordBatch.from_arrays(arrays, names=[*kept_names, *names])

    return df.select(*[f"`{n}`" for n in needed]).mapInArrow(run, T.StructType([*kept, *fields]))


def in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about a megabyte from rows of values; texts and byte strings are what counts."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += ROW_BYTES + sum(len(v) for v in row if isinstance(v, (str, bytes)))
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held, strict=True), schema.types)), schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held, strict=True), schema.types)), schema=schema)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a string column as one byte array, and the len + 1 offsets into it; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32) if len(column) else np.zeros(1, np.int64)
    offsets = offsets[column.offset: column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2] if len(column) else None
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def row_chunks(offsets: np.ndarray, most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows of about ``most`` bytes; a longer row makes a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        yield first, last
        first = last
