"""Movement workbooks: raw sheet rows to typed movements.

Each delivery file (``captacao_yyyy-MM-dd.xlsx``) arrives as text rows with a
filter banner and two footer rows.  Early deliveries of a month are provisional,
so a later file replaces every earlier row of each month it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import month_start, parse_sheet_date
from ledgerlake.functions.numbers import parse_plain_decimal
from ledgerlake.functions.text import normalize_text, upper_code_or_null
from ledgerlake.operators.materialize import store_columns
from ledgerlake.operators.rows import BANNER_FLAG, delivery_date, drop_report_tail, mark_banner, strip_report_rows
from ledgerlake.operators.table_store import TableStore
from ledgerlake.sources.bronze import Bronze
from ledgerlake.sources.workbooks import sheet_columns

BANNER = "filtros aplicados:"
SHEET_CELLS = ("data", "assessor", "cod_do_cliente", "tipo_de_captacao", "aux", "captacao")
FOOTER_ROWS = 2
MOVEMENTS, QUARANTINE = "movements", "movement_quarantine"

# Display headers of the movement workbook and the columns they fill.
WORKBOOK_HEADERS = {
    "Data": "data",
    "Assessor": "assessor",
    "Cód do Cliente": "cod_do_cliente",
    "Tipo de Captação": "tipo_de_captacao",
    "Aux": "aux",
    "Captação": "captacao",
}

MOVEMENT_COLUMNS = (
    "source_file", "row_no", "data_ref", "cod_xp", "cod_aai",
    "tipo_de_captacao", "sinal_captacao", "valor_captacao",
)


def sheet_body(raw: DataFrame) -> DataFrame:
    """Sheet rows without the filter banner and the per-file footer."""
    return strip_report_rows(raw, SHEET_CELLS, BANNER, FOOTER_ROWS)


def parse_movements(body: DataFrame) -> DataFrame:
    """Typed movement columns plus the raw cells and a rejection reason.

    ``reason`` is NULL for a loadable row, else the first failing check:
    ``bad_date``, ``bad_account``, ``no_advisor``, ``bad_amount``.  A banner
    flag column, when present, is carried along.
    """
    sign = F.upper(F.trim("aux"))
    carried = [BANNER_FLAG] if BANNER_FLAG in body.columns else []
    parsed = body.select(
        *carried,
        "source_file",
        "row_no",
        parse_sheet_date("data").alias("data_ref"),
        F.trim("cod_do_cliente").try_cast("bigint").alias("cod_xp"),
        upper_code_or_null("assessor").alias("cod_aai"),
        normalize_text("tipo_de_captacao").alias("tipo_de_captacao"),
        F.when(sign == "C", 1).when(sign == "D", -1).otherwise(0).cast("int").alias("sinal_captacao"),
        parse_plain_decimal("captacao", 18, 2).alias("valor_captacao"),
        F.col("data").alias("raw_data"),
        F.col("captacao").alias("raw_captacao"),
    )
    reason = (
        F.when(F.col("data_ref").isNull(), "bad_date")
        .when(F.col("cod_xp").isNull(), "bad_account")
        .when(F.col("cod_aai").isNull(), "no_advisor")
        .when(F.col("valor_captacao").isNull(), "bad_amount")
    )
    return parsed.withColumn("reason", reason)


def parsed_sheet_body(raw: DataFrame, stored: bool = True, columns: tuple[str, ...] = ()) -> DataFrame:
    """Parsed movement rows of the sheet body (banner and footer removed).

    Every row is flagged and parsed in one pass over the cells; with
    ``stored`` that pass is materialised once, so the per-file footer
    statistics and the body are read from the stored copy instead of
    scanning and testing every cell again.  ``columns`` are those to keep, by
    default all.
    """
    parsed = parse_movements(mark_banner(raw, SHEET_CELLS, BANNER))
    if columns:
        parsed = parsed.select(BANNER_FLAG, *columns)
    if stored:
        parsed = store_columns(parsed)
    return drop_report_tail(parsed, FOOTER_ROWS)


def replace_months_by_latest_file(accepted: DataFrame, date_col: str = "data_ref", within: tuple[str, ...] = (), by_date: bool = False) -> DataFrame:
    """Apply files in name order, each replacing earlier rows of the months it covers.

    Equivalent to keeping, for every month, only the rows of the greatest file
    name that has accepted rows in that month.  The month table has one row per
    calendar month, a bound set by the calendar, so it is broadcast.  With
    ``within`` each month of each value of these columns is replaced by itself.
    With ``by_date`` files count in the order of the dates in their names, those
    without one first.
    """
    order = F.struct(delivery_date(), "source_file") if by_date else F.struct("source_file")
    with_month = accepted.withColumn("_month", month_start(date_col))
    latest = with_month.groupBy("_month", *within).agg(F.max(order)["source_file"].alias("_latest_file"))
    return (
        with_month.join(F.broadcast(latest), ["_month", *within])
        .filter(F.col("source_file") == F.col("_latest_file"))
        .drop("_month", "_latest_file")
    )


def load_movements(raw: DataFrame, stored: bool = True) -> DataFrame:
    """Typed movements after banner/footer removal, rejection and month replacement.

    With ``stored`` the parsed rows are written once to the shared folder: footer statistics and month replacement read them
    several times (to find each month's latest file, then to keep its rows).
    """
    body = parsed_sheet_body(raw, stored, (*MOVEMENT_COLUMNS, "reason"))
    accepted = body.filter(F.col("reason").isNull()).select(*MOVEMENT_COLUMNS)
    return replace_months_by_latest_file(accepted)


def delivery_month():
    """Month of a delivery, read from its file name."""
    return F.coalesce(F.date_format(delivery_date(), "yyyy-MM"), F.lit("none"))


def store_movements(store: TableStore, parsed: DataFrame) -> DataFrame:
    """Fold parsed sheet rows into the stored movements and the quarantine; returns the stored movements.

    A month holds the rows of its latest delivery, stored or new, so deliveries
    may come in any order and come again.  Only the months that the rows fall in
    are read and written.  Rejected rows are kept by the month of their delivery.
    """
    month = F.date_format("data_ref", "yyyy-MM")
    covered = store_columns(parsed.select(
        "source_file", delivery_month().alias("delivered"), F.when(F.col("reason").isNull(), month).alias("month")).distinct())
    files = covered.select("source_file").distinct()
    accepted = parsed.filter(F.col("reason").isNull()).select(*MOVEMENT_COLUMNS).withColumn("data_carga", delivery_date())
    rejected = parsed.filter(F.col("reason").isNotNull()).select("source_file", "row_no", "reason", "raw_data", "raw_captacao")
    delivered = [r[0] for r in covered.select("delivered").distinct().collect()]
    quarantine = store.read(QUARANTINE, delivered)
    if quarantine is not None:
        rejected = quarantine.join(files, "source_file", "left_anti").select(*rejected.columns).unionByName(rejected)
    store.replace_parts(QUARANTINE, rejected, delivery_month(), emptied=delivered)
    months = [r[0] for r in covered.select("month").dropna().distinct().collect()]
    stored = store.read(MOVEMENTS, months)
    if stored is not None:
        accepted = stored.join(files, "source_file", "left_anti").select(*accepted.columns).unionByName(accepted)
    return store.replace_parts(MOVEMENTS, store_columns(replace_months_by_latest_file(accepted)), month)


def rejected_movements(raw: DataFrame, stored: bool = True) -> DataFrame:
    """Sheet rows that cannot be loaded, with the reason and the original cells."""
    parsed = parsed_sheet_body(raw, stored)
    return parsed.filter(F.col("reason").isNotNull()).select(
        "source_file", "row_no", "reason", "raw_data", "raw_captacao"
    )


def unreadable_dates(raw: DataFrame, stored: bool = True) -> DataFrame:
    """Distinct date cells that do not parse, with row and file counts."""
    body = parsed_sheet_body(raw, stored)
    bad = body.filter(F.col("raw_data").isNotNull() & F.col("data_ref").isNull())
    return bad.groupBy(F.col("raw_data").alias("value")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("source_file").alias("files")
    )


def sheet_rows_from_workbooks(rows: DataFrame) -> DataFrame:
    """Movement sheet rows (as landed in ``flow_sheet_rows``) from routed workbook rows."""
    named = sheet_columns(rows, WORKBOOK_HEADERS)
    return named.select("source_file", "row_no", *WORKBOOK_HEADERS.values())


def flows_feed_load(spark: SparkSession, path: str) -> DataFrame:
    """Typed movement table: every month holds the rows of its latest delivery."""
    return load_movements(Bronze(spark, path).flow_sheet_rows)


def flows_rejected_rows(spark: SparkSession, path: str) -> DataFrame:
    """Quarantine list of movement rows that fail parsing, with the reason."""
    return rejected_movements(Bronze(spark, path).flow_sheet_rows)


def flow_bad_dates(spark: SparkSession, path: str) -> DataFrame:
    """Frequencies of movement date cells that cannot be read as dates."""
    return unreadable_dates(Bronze(spark, path).flow_sheet_rows)
