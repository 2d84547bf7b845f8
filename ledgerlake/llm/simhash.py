"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most ``max_bits`` bits are linked.  A
fingerprint is cut into max_bits // 2 + 1 segments, so that one segment of two
linked fingerprints differs in one bit at the most.  Each segment is indexed
once for each of its bits, with that bit left out; equal index entries are
joined and the full distance is verified.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.columns import LAST_ID, add_columns, without
from ledgerlake.llm.components import smallest_reachable
from ledgerlake.operators.materialize import materialize

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
HASH_SEED = 42
PART = 1 << 15


def fingerprint(text: str, shingle: int) -> int:
    """Bits set in more than half of the hashes of the text's word shingles, as a signed number; 0 without words."""
    words = WORD.findall(text.encode().translate(LOWER))
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle, len(words)) - 1:].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest, n = xxhash.xxh64_intdigest, len(last)
    counts = np.zeros(64, np.int64)
    for i in range(0, n, PART):
        hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(first[i: i + PART], last[i: i + PART], strict=True)], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (``a``, ``b``) of the ``id`` of distinct fingerprints (``id``, ``f``) that differ in ``max_bits`` bits at the most."""
    segments = max_bits // 2 + 1
    bounds = [64 * i // segments for i in range(segments + 1)]
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    entries = [
        F.struct(F.lit(bit).cast("byte").alias("bit"), F.lit(signed(((1 << high) - (1 << low)) & ~(1 << bit))).alias("rest"), F.lit(bit == low).alias("first"))
        for low, high in zip(bounds[:-1], bounds[1:], strict=True) for bit in range(low, high)
    ]
    index = prints.select("id", "f", F.explode(F.array(*entries)).alias("e")).select(
        "e.bit", F.col("f").bitwiseAND(F.col("e.rest")).alias("part"), "id", "f", "e.first")
    other = index.select("bit", "part", F.col("id").alias("b"), F.col("f").alias("g"))
    differing = F.col("f").bitwiseXOR(F.col("g"))
    at_bit = F.expr("shiftright(f ^ g, bit) & 1") == 1
    # segments that agree in all bits meet under each of them and are taken under the first
    return index.withColumnRenamed("id", "a").join(other, ["bit", "part"]).where(
        (F.col("a") < F.col("b")) & (F.bit_count(differing) <= max_bits) & (at_bit | F.col("first"))).select("a", "b")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` without ``text``, plus ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id reachable over links.

    ASCII letters count as lower case.  A text of fewer than ``shingle`` words
    is one shingle; null, empty and blank texts have fingerprint zero, which
    links like any other.  Rows without an id take part as if their id came
    last.  Columns named like an output are replaced.
    """
    docs = without(docs, ["fingerprint", "component_id", "_f", "_key"])

    def prints(column: pa.Array) -> list:
        return [np.fromiter((fingerprint(t, shingle) if t else 0 for t in column.to_pylist()), np.int64, len(column))]

    printed = materialize(add_columns(docs, [T.StructField("_f", T.LongType())], [text], prints, drop=(text,)))
    printed = printed.withColumn("_key", F.coalesce(F.col(id_column).cast("long"), F.lit(LAST_ID)))
    distinct = materialize(printed.groupBy(F.col("_f").alias("f")).agg(F.min("_key").alias("id")))
    roots = smallest_reachable(linked_fingerprints(distinct, max_bits))
    classes = distinct.join(roots, F.col("id") == F.col("node"), "left").select(F.col("f").alias("_f"), F.coalesce("root", "id").alias("component_id"))
    return printed.join(classes, "_f").withColumn("fingerprint", F.lower(F.lpad(F.hex("_f"), 16, "0"))).drop("_f", "_key")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document: shingles of 3 words, links at 2 differing bits or fewer."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", "fingerprint", "component_id")
