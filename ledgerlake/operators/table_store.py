"""Stored tables in versions that share what has not changed.

A table consists of parts, for example months.  ``<root>/<table>/<version>/``
holds the parts that a version wrote; a finished version adds a row to
``<root>/<table>/_versions`` that lists the folders of all its parts, older ones
included.  The newest version listed is in force.  Nothing that was written is
ever changed or deleted, so a publish that stops at any point leaves the table
as it was, and a job may read the table that it replaces.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_SCHEMA = "version string, columns string, source string, parts array<struct<part: string, folder: string, content: string>>"
WHOLE = "all"
NO_PART = "none"
MOST_APPENDED = 200


def content_digest(columns: list[str]) -> Column:
    """Aggregate over rows in any order: their number and two sums of row hashes."""
    def total(row_hash: Column) -> Column:
        # Sums of thirds of the bits fit a long for 2**41 rows, and cost far less than a sum of decimals.
        thirds = [F.shiftright(row_hash, 42), F.shiftright(row_hash, 21).bitwiseAND(F.lit(2**21 - 1)), row_hash.bitwiseAND(F.lit(2**21 - 1))]
        high, middle, low = [F.sum(third).cast("decimal(19,0)") for third in thirds]
        return (high * F.lit(2**42) + middle * F.lit(2**21) + low).cast("decimal(38,0)").cast("string")

    sums = [total(F.xxhash64(F.lit(seed), *columns)) for seed in (1, 2)]
    return F.concat_ws(":", F.count(F.lit(1)).cast("string"), *sums)


def columns_of(df: DataFrame) -> str:
    """Names and types as JSON; stored columns can hold nulls."""
    return T.StructType([T.StructField(f.name, f.dataType) for f in df.schema.fields]).json()


class TableStore:
    """Tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self, name: str) -> DataFrame | None:
        """The list of versions; None only if there is none.  A list that cannot be read is an error."""
        listed = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}/_versions")
        if not listed.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(listed):
            return None
        return self.spark.read.schema(VERSION_SCHEMA).option("mode", "FAILFAST").json(listed.toString())

    def _current(self, name: str) -> Row | None:
        versions = self._versions(name)
        return None if versions is None else versions.orderBy(F.col("version").desc()).first()

    def current_version(self, name: str) -> str | None:
        current = self._current(name)
        return current and current.version

    def source(self, name: str) -> str | None:
        """What the version in force was built from, as given to ``publish``."""
        current = self._current(name)
        return current and current.source

    def parts(self, name: str) -> list[str]:
        """Names of the parts in force."""
        current = self._current(name)
        return [p.part for p in current.parts] if current else []

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame | None:
        """The table in force, or only some of its parts; None if it was never published."""
        current = self._current(name)
        return current and self._read(name, current, None if parts is None else set(parts))

    def _read(self, name: str, version: Row, parts: set[str] | None = None) -> DataFrame:
        columns = T.StructType.fromJson(json.loads(version.columns))
        folders = [f"{self.root}/{name}/{p.folder}" for p in version.parts if parts is None or p.part in parts]
        return self.spark.read.schema(columns).parquet(*folders) if folders else self.spark.createDataFrame([], columns)

    def publish(self, name: str, df: DataFrame, part: str | Column | None = None, source: str | None = None) -> DataFrame:
        """Make ``df`` the whole table; with ``part`` only parts whose content differs are written.  Returns the stored table."""
        return self._publish(name, df, part, source, lambda old: False)

    def replace_parts(self, name: str, df: DataFrame, part: str | Column, emptied: Iterable[str] = ()) -> DataFrame:
        """Replace the parts that ``df`` has rows of, and drop those named in ``emptied`` that it has none of; other parts stay unread."""
        gone = set(emptied)
        return self._publish(name, df, part, None, lambda old: old not in gone)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows as a part of their own.  After 200 such parts the table is written anew as one."""
        current = self._current(name)
        if current and len(current.parts) >= MOST_APPENDED:
            return self.publish(name, self._read(name, current).unionByName(df))
        version = self._new_version()
        df.write.mode("error").parquet(f"{self.root}/{name}/{version}")
        added = Row(part=version, folder=version, content=None)
        return self._list(name, version, df, None, [*(current.parts if current else []), added])

    def unused_folders(self, name: str, keep: int = 2) -> list[str]:
        """Folders that none of the newest ``keep`` versions needs, to be deleted by whoever looks after the storage."""
        versions = sorted(self._versions(name).collect(), key=lambda v: v.version, reverse=True)
        needed = {p.folder for v in versions[:keep] for p in v.parts}
        return sorted(f"{self.root}/{name}/{folder}" for folder in {p.folder for v in versions for p in v.parts} - needed)

    @staticmethod
    def _new_version() -> str:
        return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]

    def _publish(self, name: str, df: DataFrame, part: str | Column | None, source: str | None, stays) -> DataFrame:
        version, current = self._new_version(), self._current(name)
        folder = f"{self.root}/{name}/{version}"
        if part is None:
            df.write.mode("error").parquet(folder)
            return self._list(name, version, df, source, [Row(part=WHOLE, folder=version, content=None)])
        value = F.coalesce((F.col(part) if isinstance(part, str) else part).cast("string"), F.lit(NO_PART))
        split = df.withColumn("_part", value)
        same_columns = current is not None and current.columns == columns_of(df)
        old = {p.part: p for p in current.parts} if current else {}
        new = {r[0]: r[1] for r in split.groupBy("_part").agg(content_digest(df.columns)).collect()}  # one row for each part
        unsafe = [p for p in new if not re.fullmatch(r"[\w.-]+", p, re.ASCII)]
        if unsafe:
            raise ValueError(f"parts are named by letters, digits, dots and dashes, not {unsafe[0]!r}")
        changed = [p for p, content in new.items() if not (same_columns and p in old and old[p].content == content)]
        if changed:
            split.where(F.col("_part").isin(changed)).hint("rebalance", F.col("_part")).write.mode("error").partitionBy("_part").parquet(folder)
        kept = [p for p in old.values() if p.part not in changed and (p.part in new or stays(p.part))]
        return self._list(name, version, df, source, [*kept, *(Row(part=p, folder=f"{version}/_part={p}", content=new[p]) for p in changed)])

    def _list(self, name: str, version: str, df: DataFrame, source: str | None, parts: list[Row]) -> DataFrame:
        entry = Row(version=version, columns=columns_of(df), source=source, parts=[tuple(p) for p in parts])
        listed = self.spark.createDataFrame([tuple(entry)], VERSION_SCHEMA)
        listed.coalesce(1).write.mode("append").json(f"{self.root}/{name}/_versions")
        return self._read(name, Row(version=version, columns=entry.columns, parts=parts))
