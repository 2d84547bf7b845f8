"""Date parsing and calendar keys.

Sheets deliver dates as text in several day-first layouts.  Parsing keeps a
four-digit year pattern (``yyyy``) because a single ``y`` would read ``24`` as
the year 0024, and impossible dates such as ``31/02/2024`` become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first layouts accepted in movement and goal sheets, each optionally
# followed by a time of day.
DAY_FIRST_LAYOUTS = ("d/M/yyyy", "d-M-yyyy", "d.M.yyyy")
TIME_SUFFIXES = ("", " H:m:s", " H:m")

ISO_PREFIX = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([T ][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?)?$"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Shape of each layout, used to pick the one format worth trying for a cell.
_DAY = "[0-9]{1,2}"
_TIME_SHAPES = {"": "", " H:m:s": f" {_DAY}:{_DAY}:{_DAY}", " H:m": f" {_DAY}:{_DAY}"}


def _shape(layout: str, suffix: str) -> str:
    sep = "[" + layout[1] + "]"
    return f"^{_DAY}{sep}{_DAY}{sep}[0-9]{{4}}{_TIME_SHAPES[suffix]}$"


def parse_sheet_date(col: Column | str) -> Column:
    """Read a sheet cell as a date.

    Accepts ``d/M/yyyy``, ``d-M-yyyy`` and ``d.M.yyyy`` (each optionally with
    ``H:m:s`` or ``H:m``), then an ISO date or timestamp; anything else,
    including impossible dates, is NULL.  The cell's shape selects the single
    layout to try, so each cell costs at most one parse attempt.
    """
    text = F.trim(_col(col))
    parsed = None
    for suffix in TIME_SUFFIXES:
        for layout in DAY_FIRST_LAYOUTS:
            cond = text.rlike(_shape(layout, suffix))
            value = F.try_to_timestamp(text, F.lit(layout + suffix))
            parsed = F.when(cond, value) if parsed is None else parsed.when(cond, value)
    parsed = parsed.when(text.rlike(ISO_PREFIX), F.try_to_timestamp(text))
    return F.to_date(parsed)


def parse_day_first_or_iso(col: Column | str) -> Column:
    """Read ``dd/MM/yyyy`` or ``yyyy-MM-dd`` text; blank or unreadable is NULL."""
    text = F.trim(_col(col))
    return F.to_date(
        F.coalesce(
            F.try_to_timestamp(text, F.lit("d/M/yyyy")),
            F.when(text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_timestamp(text, F.lit("yyyy-M-d"))),
        )
    )


def month_start(col: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(col), "month").cast("date")


def month_index(col: Column | str) -> Column:
    """``year * 12 + month``: consecutive integers for consecutive calendar months."""
    c = _col(col)
    return F.year(c) * 12 + F.month(c)


def quarter_start(col: Column | str) -> Column:
    return F.trunc(_col(col), "quarter").cast("date")


def half_year_start(col: Column | str) -> Column:
    """First day of the calendar half-year (1 January or 1 July)."""
    c = _col(col)
    return F.make_date(F.year(c), F.when(F.month(c) <= 6, 1).otherwise(7), F.lit(1))


def year_start(col: Column | str) -> Column:
    return F.trunc(_col(col), "year").cast("date")
