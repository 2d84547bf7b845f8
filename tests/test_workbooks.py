"""Workbook reading on hand-built .xlsx files (shared strings, numbers, gaps, empty sheets)."""

import datetime as dt
import os
import tracemalloc
import zipfile
from decimal import Decimal

import pyarrow as pa
import pytest

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOC = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def write_book(path, sheet_rows_xml, shared=None):
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{DOC}"><sheets>'
                      '<sheet name="Dados" sheetId="1" r:id="rId7"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}"><Relationship Id="rId7" '
                      f'Type="{DOC}/worksheet" Target="worksheets/dados.xml"/></Relationships>')
        book.writestr("xl/worksheets/dados.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{sheet_rows_xml}'
                      '</sheetData></worksheet>')
        if shared is not None:
            items = "".join(f"<si><t>{s}</t></si>" for s in shared)
            book.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{items}</sst>')


def test_rate_records_last_wins_and_only_new_dates_load(spark, scratch):
    import json

    from ledgerlake.sources.feeds import append_rate_records, read_rate_records

    with open(os.path.join(scratch, "cdi_2024-01-03.json"), "w") as fh:
        json.dump([{"data": "02/01/2024", "valor": "0.043739"}, {"data": "03/01/2024", "valor": "0.043739"},
                   {"data": "03/01/2024", "valor": "0.043800"}, {"data": "31/02/2024", "valor": "1"}], fh)
    with open(os.path.join(scratch, "cdi_2024-01-05.json"), "w") as fh:
        json.dump([{"data": "04/01/2024", "valor": "0.043739"}, {"data": "05/01/2024", "valor": "x"}], fh)
    records = read_rate_records(spark, scratch)
    got = sorted((r.data_ref, str(r.taxa_cdi)) for r in records.collect())
    assert got == [(dt.date(2024, 1, 2), "0.04373900"), (dt.date(2024, 1, 3), "0.04380000"),
                   (dt.date(2024, 1, 4), "0.04373900")]
    stored = spark.createDataFrame([(dt.date(2024, 1, 2), Decimal("0.05"), dt.date(2024, 1, 2))],
                                   "data_ref date, taxa_cdi decimal(18,8), data_carga date")
    series = {r.data_ref: r for r in append_rate_records(stored, records, dt.date(2024, 1, 6)).collect()}
    assert series[dt.date(2024, 1, 2)].taxa_cdi == Decimal("0.05")
    assert series[dt.date(2024, 1, 3)].data_carga == dt.date(2024, 1, 6) and len(series) == 3
