"""Threshold bands and classes used by the marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Custody bands: exclusive upper bounds in reais and their labels.
CUSTODY_BANDS = (
    (10000, "< 10K"),
    (50000, "10K-50K"),
    (100000, "50K-100K"),
    (500000, "100K-500K"),
    (1000000, "500K-1M"),
    (5000000, "1M-5M"),
    (10000000, "5M-10M"),
)
CUSTODY_TOP = "> 10M"
CUSTODY_NONE = "Sem patrimônio"

# Wallet-share bands (percent): exclusive upper bounds and labels.
SHARE_BANDS = (
    (10, "Muito baixo (<10%)"),
    (25, "Baixo (10-25%)"),
    (50, "Médio (25-50%)"),
    (75, "Alto (50-75%)"),
    (90, "Muito alto (75-90%)"),
)
SHARE_TOP = "Exclusivo (>90%)"
SHARE_NULL = "Não calculado"
SHARE_ZERO = "Zero"

# Age bands in whole years.
AGE_BANDS = (
    (18, "Menor de 18"),
    (26, "18-25"),
    (36, "26-35"),
    (46, "36-45"),
    (56, "46-55"),
    (66, "56-65"),
)
AGE_TOP = "Acima de 65"

# Net promoter classes of a 0-10 score: lower bounds, highest first.
NPS_CLASSES = ((9, "Promotor"), (7, "Neutro"), (0, "Detrator"))


def upper_bound_bands(value: Column, bands: Sequence[tuple[float, str]], top: str) -> Column:
    """Label of the first band whose exclusive upper bound exceeds ``value``."""
    expr = None
    for bound, label in bands:
        cond = value < F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(top)


def custody_band(value: Column) -> Column:
    return F.when(value.isNull() | (value == 0), CUSTODY_NONE).otherwise(
        upper_bound_bands(value, CUSTODY_BANDS, CUSTODY_TOP)
    )


def share_band(value: Column) -> Column:
    return (
        F.when(value.isNull(), SHARE_NULL)
        .when(value == 0, SHARE_ZERO)
        .otherwise(upper_bound_bands(value, SHARE_BANDS, SHARE_TOP))
    )


def age_band(age: Column) -> Column:
    return F.when(age.isNotNull(), upper_bound_bands(age, AGE_BANDS, AGE_TOP))


def nps_class(score: Column) -> Column:
    """'Promotor' from 9, 'Neutro' from 7, 'Detrator' from 0, else NULL."""
    expr = None
    for bound, label in NPS_CLASSES:
        cond = score >= bound
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr
