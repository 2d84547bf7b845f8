"""Cleansing of the transfer, return and benchmark-rate feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.text import alnum_code, normalize_text
from ledgerlake.operators.materialize import store_columns
from ledgerlake.operators.rows import delivery_date, latest_per_key
from ledgerlake.operators.table_store import TableStore
from ledgerlake.sources.bronze import Bronze

TRANSFER_COLUMNS = (
    "cod_xp", "cod_aai_origem", "cod_aai_destino", "data_solicitacao",
    "data_transferencia", "status", "data_carga",
)
COMPLETED = "concluido"


def file_of(raw: DataFrame) -> list[str]:
    """The delivery's file name, where rows carry it."""
    return [c for c in raw.columns if c == "source_file"]


def clean_transfers(raw: DataFrame) -> DataFrame:
    """Advisor codes reduced to letters and digits; status folded to plain lower case.

    ``'-'``, blank and NULL codes all become NULL ("no advisor"), and
    ``' Concluído '`` becomes ``'concluido'``.  Every input row is kept.
    """
    return raw.select(
        *file_of(raw),
        "cod_xp",
        alnum_code("cod_aai_origem").alias("cod_aai_origem"),
        alnum_code("cod_aai_destino").alias("cod_aai_destino"),
        "data_solicitacao",
        "data_transferencia",
        normalize_text("status").alias("status"),
        "data_carga",
    )


def clean_returns(raw: DataFrame) -> DataFrame:
    """Monthly return rows that carry a value, with the month label trimmed and lower-cased."""
    return raw.filter(F.col("portfolio_rentabilidade").isNotNull()).select(
        *file_of(raw), "conta_xp_cliente", "data_relatorio", "ano",
        F.lower(F.trim("mes")).alias("mes"),
        "mes_num", "portfolio_rentabilidade", "data_carga",
    )


def latest_rates(raw: DataFrame) -> DataFrame:
    """One rate per business date: the greatest load wins, then the greatest rate."""
    return latest_per_key(
        raw.select(*file_of(raw), "data_ref", "taxa_cdi", "data_carga"),
        ["data_ref"],
        [F.col("data_carga").desc(), F.col("taxa_cdi").desc()],
    )


def transfers_feed_clean(spark: SparkSession, path: str) -> DataFrame:
    """Transfer requests with normalised advisor codes and status."""
    return clean_transfers(Bronze(spark, path).transfer_requests)


def returns_feed_clean(spark: SparkSession, path: str) -> DataFrame:
    """Monthly return reports without empty values, month labels normalised."""
    return clean_returns(Bronze(spark, path).return_reports)


def rates_feed_load(spark: SparkSession, path: str) -> DataFrame:
    """Daily benchmark series, one value per date, latest load winning."""
    return latest_rates(Bronze(spark, path).cdi_daily)


def parsed_rate_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of landed benchmark-rate JSON (arrays of ``{"data": "dd/MM/yyyy", "valor": "0.050788"}``) with its file and position.

    A JSON array file is read whole by one task, so positions follow the file's
    order.  The rate is percent per day.  What cannot be read is NULL.
    """
    records = spark.read.schema("data string, valor string").option("multiLine", True).option("recursiveFileLookup", True).json(path)
    return records.select(
        "data", "valor", F.to_date(F.try_to_timestamp(F.trim("data"), F.lit("d/M/yyyy"))).alias("data_ref"),
        F.trim("valor").try_cast("decimal(18,8)").alias("taxa_cdi"),
        F.col("_metadata.file_path").alias("source_file"), F.monotonically_increasing_id().alias("_pos"))


def readable(records: DataFrame) -> DataFrame:
    return records.filter(F.col("data_ref").isNotNull() & F.col("taxa_cdi").isNotNull())


def read_rate_records(spark: SparkSession, path: str) -> DataFrame:
    """Readable rate records, one row per date: the last one wins, by file name and then position in the file."""
    name = F.substring_index("source_file", "/", -1)
    return latest_per_key(readable(parsed_rate_records(spark, path)), ["data_ref"], [name.desc(), F.col("_pos").desc()]).select("data_ref", "taxa_cdi")


def load_rate_files(store: TableStore, landing: str) -> DataFrame:
    """Add the dates that the stored series lacks, each from the earliest file that has it; returns the series.

    Files load in the order of the dates in their paths, and within a file the
    last record of a date counts.  A stored rate never changes, so loading a
    file again adds nothing.  Records that cannot be read are kept in the table
    ``rate_faults``.
    """
    records = store_columns(parsed_rate_records(store.spark, landing).withColumn("data_carga", delivery_date()))
    good = readable(records)
    store.publish("rate_faults", records.join(good, ["source_file", "_pos"], "left_anti").select("source_file", "data", "valor"))
    fresh = latest_per_key(good, ["data_ref"], [F.col("data_carga").asc_nulls_last(), F.col("source_file").asc(), F.col("_pos").desc()]).select(
        "data_ref", "taxa_cdi", "data_carga")
    stored = store.read("rate_series")
    if stored is not None:
        fresh = fresh.join(stored.select("data_ref"), "data_ref", "left_anti")
    fresh = store_columns(fresh)
    return stored if stored is not None and fresh.isEmpty() else store.append("rate_series", fresh)


def append_rate_records(stored: DataFrame | None, records: DataFrame, load_date) -> DataFrame:
    """Add only the dates the stored series lacks; stored dates are never rewritten."""
    stamped = records.withColumn("data_carga", F.lit(load_date).cast("date"))
    if stored is None:
        return stamped
    return stored.unionByName(stamped.join(stored.select("data_ref"), "data_ref", "left_anti")
                              .select(*stamped.columns))
