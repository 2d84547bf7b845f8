"""Sheets of feeds that nobody declared: kept as labelled text cells, whatever their headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.materialize import store_columns
from ledgerlake.operators.stored_marts import folder_store
from ledgerlake.operators.table_store import TableStore
from ledgerlake.sources.bronze import Bronze

POSITION = ("source_file", "row_no")
TABLES = ("effort_sheet_rows", "holdings_sheet_rows", "client_sheet_rows")
NO_VALUE = ("", "nan", "None")


def trimmed(cell: Column | str) -> Column:
    """A cell without white space of any kind at its ends; what then stands for no value is NULL."""
    text = F.regexp_replace(cell, r"(?U)^\s+|\s+$", "")
    return F.when(~text.isin(*NO_VALUE), text)


def labelled_cells(sheets: DataFrame) -> DataFrame:
    """Rows that hold any value, as ``cells``: values with their headers (the columns of ``sheets``), in the order of the headers.

    Nothing is converted, and a header that only some sheets have changes no
    row of the others.  ``feed`` is the file's name without its date.
    """
    headers = sorted(c for c in sheets.columns if c not in POSITION)
    cells = F.filter(F.array(*[F.struct(F.lit(h).alias("header"), trimmed(h).alias("value")) for h in headers]), lambda c: c["value"].isNotNull())
    feed = F.regexp_replace(F.regexp_replace("source_file", r"\.xlsx$", ""), r"_\d{4}-\d{2}-\d{2}$", "")
    return sheets.select(*POSITION, feed.alias("feed"), cells.alias("cells")).filter(F.size("cells") > 0)


def store_unknown_feeds(store: TableStore, rows: DataFrame) -> DataFrame:
    """Store labelled rows in a table for each feed, with the day of the load; returns the rows of these feeds as stored.

    A file that comes again replaces its rows.
    """
    rows = store_columns(rows.withColumn("data_carga", F.current_date()))
    stored = rows.limit(0)
    for (feed,) in sorted(rows.select("feed").distinct().collect()):  # one for each kind of workbook
        name = "unknown_" + "".join(c if c.isalnum() else "_" for c in feed)
        part = F.regexp_replace("source_file", "[^A-Za-z0-9_.-]", "_")
        stored = stored.unionByName(store.replace_parts(name, rows.filter(F.col("feed") == feed), part))
    return stored


def unknown_feeds_load(spark: SparkSession, path: str) -> DataFrame:
    """Load the effort, holdings and client sheets as if their feeds were unknown."""
    bronze, store = Bronze(spark, path), folder_store(spark, path, None)
    rows = [labelled_cells(bronze.table(name)) for name in TABLES]
    return store_unknown_feeds(store, rows[0].unionByName(rows[1]).unionByName(rows[2])).select("source_file", "row_no", "feed", "cells")
