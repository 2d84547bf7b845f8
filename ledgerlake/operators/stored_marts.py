"""Marts that reports share: built once for an input, and read from storage until the input changes."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.table_store import TableStore
from ledgerlake.session import shared_dir

RULES = "1"  # to be raised when a mart is computed differently: older copies are then built anew


def folder_store(spark: SparkSession, path: str, root: str | None = None) -> TableStore:
    """The store at ``root``, by default one of its own for each landed folder."""
    name = hashlib.sha256(path.rstrip("/").encode()).hexdigest()[:16]
    return TableStore(spark, root or f"{shared_dir(spark)}/warehouse/{name}")


def fingerprint(spark: SparkSession, path: str, tables: Sequence[str]) -> str:
    """Digest of the names, sizes and times of the files behind landed tables; their content is not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load([f"{path.rstrip('/')}/{t}.parquet" for t in tables])
    listed = sorted(map(str, files.select("path", "length", "modificationTime").collect()))
    return hashlib.sha256("\n".join([RULES, *listed]).encode()).hexdigest()


def stored_mart(spark: SparkSession, path: str, name: str, tables: Sequence[str], build: Callable[[], DataFrame]) -> DataFrame:
    """The stored mart ``name`` if it was built from ``tables`` as they are now, else what ``build`` gives, stored for the next report."""
    store, source = folder_store(spark, path), fingerprint(spark, path, tables)
    return store.read(f"mart_{name}") if store.source(f"mart_{name}") == source else store.publish(f"mart_{name}", build(), source=source)
