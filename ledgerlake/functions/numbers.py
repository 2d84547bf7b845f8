"""Number parsing and rounding expressions for text amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed plain decimal once a comma has been read as the point.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_plain_decimal(col: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Trimmed text with a comma read as the decimal point, as ``decimal(p, s)``.

    The text must then be a plain signed decimal, so a thousands separator as in
    ``16.255,98`` yields NULL.  Values are rounded half up to ``scale`` places;
    values that do not fit the precision are NULL.
    """
    text = F.regexp_replace(F.trim(_col(col)), ",", ".")
    wide = F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("decimal(38,10)"))
    return F.round(wide, scale).try_cast(f"decimal({precision},{scale})")


def parse_amount(col: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Amount text as ``decimal(p, s)``, with or without thousands dots.

    Where there is a comma it is the decimal point and dots are dropped; else a
    dot is the decimal point.  Blank and unreadable cells are NULL.
    """
    text = _col(col)
    return parse_plain_decimal(F.when(text.contains(","), F.replace(text, F.lit("."), F.lit(""))).otherwise(text), precision, scale)


def parse_sheet_number(col: Column | str) -> Column:
    """Sheet number as a double: comma read as point; blank or unreadable is NULL."""
    text = F.regexp_replace(F.trim(_col(col)), ",", ".")
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def round_half_up(col: Column | str, scale: int, precision: int = 38) -> Column:
    """Round a decimal half up and type it as ``decimal(precision, scale)``."""
    return F.round(_col(col), scale).cast(f"decimal({precision},{scale})")


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, NULL when the denominator is 0 or NULL."""
    return F.try_divide(num, F.when(den != 0, den))
