"""Cutting lineage: materialise an intermediate result in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and continue from the copy.

    Used where one expensive intermediate (for example parsed sheet rows) feeds
    several branches of a plan: it is computed once instead of once per branch,
    and a lost executor recovers from the stored copy instead of recomputing
    the whole lineage.  The folder is the session's ``spark.checkpoint.dir``.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_columns(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but as Parquet in the same folder: later reads skip the columns they do not use."""
    path = f"{shared_dir(df.sparkSession)}/stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Store ``df`` and count it; up to ``most_rows`` narrow rows go to every executor, more are joined by a shuffle."""
    stored = store_columns(df)
    return F.broadcast(stored) if stored.count() <= most_rows else stored
