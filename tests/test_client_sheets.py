"""Feeds of client sheets on rows made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlake.functions.numbers import parse_amount

REGISTRY = "source_file string, row_no bigint, cod_xp string, nome_cliente string, cpf_cnpj string, patrimonio string, segmento string, suitability string, tipo_investidor string, cod_aai string"
CELLS = "source_file string, row_no bigint, cells array<string>"


def test_amounts_with_and_without_thousands_dots(spark):
    cells = ["1.234.567,89", "-16.255,98", "63393.10", "538", " 1,5 ", "-", "", None]
    got = [r[0] for r in spark.createDataFrame([(c,) for c in cells], "c string").select(parse_amount("c")).collect()]
    assert got == [Decimal("1234567.89"), Decimal("-16255.98"), Decimal("63393.10"), Decimal("538.00"), Decimal("1.50"), None, None, None]
