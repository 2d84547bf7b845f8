"""Row-selection operators: latest version per key and report banner/footer removal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.materialize import broadcast_if_small


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (e.g. ``[F.col('data_carga').desc()]``).

    Written as ``row_number() == 1`` so Spark plans a ``WindowGroupLimit``
    before the shuffle: each map task keeps only its best row per key, which
    bounds the shuffle even when one key holds a large share of the rows.
    The order must break every tie for the result to be deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def delivery_date(file_col: str = "source_file") -> Column:
    """Date of a delivery, read from its file name; NULL if the name has none."""
    return F.regexp_extract(file_col, r"\d{4}-\d{2}-\d{2}", 0).try_cast("date")


def contains_any(cells: Sequence[str], needle: str) -> Column:
    """True when any of the text cells contains ``needle`` (case-insensitive).

    A cell is lower-cased only when it holds the needle's rarest-looking
    character (its last one, e.g. the ``:`` of a banner), a cheap byte search
    that skips the copy for almost every cell.
    """
    needle = needle.lower()
    probe = needle[-1]
    hit = F.lit(False)
    for c in cells:
        cell = F.col(c)
        found = F.when(cell.contains(probe) | cell.contains(probe.upper()), F.lower(cell).contains(needle))
        hit = hit | F.coalesce(found, F.lit(False))
    return hit


BANNER_FLAG = "_banner"


def mark_banner(rows: DataFrame, cells: Sequence[str], banner: str) -> DataFrame:
    """Add a boolean ``_banner`` column: any of ``cells`` contains ``banner``."""
    return rows.withColumn(BANNER_FLAG, contains_any(cells, banner))


def drop_report_tail(marked: DataFrame, footer: int = 2, file_col: str = "source_file",
                     order_col: str = "row_no") -> DataFrame:
    """Drop banner-flagged rows, then the last ``footer`` remaining rows of each file.

    A file with ``footer`` rows or fewer keeps them all.  The tail of each file
    is found with a top-``footer`` window (planned as a partial
    ``WindowGroupLimit``, so a very large file ships only a few rows per task)
    and reduced to one threshold per file.  These statistics, one row per file,
    are stored and counted first; they are broadcast, so that the rows
    themselves stay where they are, unless there are over a million files.
    """
    body = marked.filter(~F.col(BANNER_FLAG))
    keys = body.select(file_col, order_col)
    w = Window.partitionBy(file_col).orderBy(F.col(order_col).desc())
    tail_start = (
        keys.withColumn("_pos", F.row_number().over(w))
        .filter(F.col("_pos") <= footer)
        .groupBy(file_col)
        .agg(F.min(order_col).alias("_footer_from"))
    )
    sizes = keys.groupBy(file_col).agg(F.count(F.lit(1)).alias("_rows"))
    stats = broadcast_if_small(sizes.join(tail_start, file_col, "left"))
    return (
        body.join(stats, file_col, "left")
        .filter((F.col("_rows") <= footer) | (F.col(order_col) < F.col("_footer_from")))
        .drop("_rows", "_footer_from", BANNER_FLAG)
    )


def strip_report_rows(rows: DataFrame, cells: Sequence[str], banner: str, footer: int = 2,
                      file_col: str = "source_file", order_col: str = "row_no") -> DataFrame:
    """Drop report decoration from sheet rows.

    Rows where any of ``cells`` contains ``banner`` are removed first; then, per
    file, the last ``footer`` remaining rows by ``order_col`` are removed unless
    the file has ``footer`` rows or fewer (see ``drop_report_tail``).
    """
    return drop_report_tail(mark_banner(rows, cells, banner), footer, file_col, order_col)
