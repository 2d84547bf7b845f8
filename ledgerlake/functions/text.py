"""Text cleansing expressions: trimming, accent folding and code normalisation."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Source and target strings for ``translate`` that fold Latin accents.

    Built from the Unicode NFKD decomposition of the Latin-1 Supplement and
    Latin Extended-A blocks: a letter whose decomposition is one ASCII letter
    followed by combining marks maps to that letter.  Letters that do not
    decompose that way (for example ``ß`` or ``ø``) are left unchanged.
    """
    src, dst = [], []
    for code in range(0x00C0, 0x0180):
        ch = chr(code)
        parts = unicodedata.normalize("NFKD", ch)
        base, marks = parts[0], parts[1:]
        if (
            base.isascii()
            and base.isalpha()
            and marks
            and all(unicodedata.combining(m) for m in marks)
        ):
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()


def fold_accents(col: Column | str) -> Column:
    """Replace accented Latin letters by their base letter."""
    return F.translate(_col(col), ACCENTED, UNACCENTED)


def normalize_text(col: Column | str) -> Column:
    """Lower-case, fold accents and trim: ``'  Transferência '`` -> ``'transferencia'``."""
    return F.trim(fold_accents(F.lower(_col(col))))


def blank_to_null(col: Column | str) -> Column:
    """Trim and turn the empty string into NULL."""
    trimmed = F.trim(_col(col))
    return F.when(trimmed != "", trimmed)


def upper_code(col: Column | str) -> Column:
    """Trimmed, upper-cased code; NULL stays NULL (the empty string stays empty)."""
    return F.upper(F.trim(_col(col)))


def upper_code_or_null(col: Column | str) -> Column:
    """Trimmed, upper-cased code with the empty string turned into NULL."""
    code = upper_code(col)
    return F.when(code != "", code)


def sheet_code(col: Column | str) -> Column:
    """Sheet identifier: trimmed, upper-cased, each run of spaces replaced by ``_``."""
    return F.regexp_replace(upper_code(col), " +", "_")


def alnum_code(col: Column | str) -> Column:
    """Keep only ASCII letters and digits, upper-cased; empty becomes NULL.

    A dash, blank or NULL therefore means "no advisor", and ``'a-100023 '``
    becomes ``'A100023'``.
    """
    code = F.upper(F.regexp_replace(_col(col), "[^A-Za-z0-9]", ""))
    return F.when(code != "", code)


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
