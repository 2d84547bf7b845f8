"""Shards that each hold the sources in the same proportions as the whole corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.columns import without
from ledgerlake.llm.ordering import numbered
from ledgerlake.operators.materialize import materialize

ROW_OVERHEAD = 16
SMALL_SIDE_ROWS = 100_000


def interleaved_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", source: str = "source", seed: int = 7) -> DataFrame:
    """``docs`` plus ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Rows are shuffled within their source by a seeded hash of the id, and take
    their rank as a fraction of the source's size.  In the order of these
    fractions every stretch holds each source in proportion; it is cut into
    shards whose row counts differ by one at most.  Null is a source like any
    other; rows of equal ids and sources are interchangeable.  Every column of
    ``docs`` is moved twice, so leave large ones out.  Columns named like an
    output are replaced.
    """
    docs = without(docs, ["shard", "slot", "_turn", "_n", "_of", "_from", "_source", "_share", "_g"])
    mixed = docs.withColumn("_turn", F.xxhash64(F.lit(seed), F.col(id_column)))
    mixed = numbered(mixed, [source, "_turn", id_column], "_n")
    sources = materialize(mixed.groupBy(F.col(source).alias("_source")).agg(F.count(F.lit(1)).alias("_of"), F.min("_n").alias("_from")))
    few = sources.count() <= SMALL_SIDE_ROWS
    share = (F.col("_n") - F.col("_from") + 0.5) / F.col("_of")
    placed = (
        mixed.join(F.broadcast(sources) if few else sources, F.col(source).eqNullSafe(F.col("_source")))
        .withColumn("_share", share).drop("_of", "_from", "_source", "_n")
    )
    placed = numbered(placed, ["_share", "_turn", id_column], "_g")
    total = docs.count()
    shard = F.expr(f"_g * {shards} div {max(total, 1)}")
    start = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_g") - start).drop("_share", "_turn", "_g")


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in 40 shards of the same mixture of sources and near equal row counts."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return interleaved_shards(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")
