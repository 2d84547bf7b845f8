"""Cleansing expressions, the calendar and constraint checks on hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F
from ledgerlake.operators.quality import check_constraints
from ledgerlake.plans.calendar import build_calendar


def col_values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"c {dtype}")
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


def test_calendar_weeks_weekdays_and_day_types(spark):
    days = {r.data_ref: r for r in build_calendar(spark, dt.date(2023, 1, 1), dt.date(2025, 12, 31)).collect()}
    assert len(days) == 365 + 366 + 365
    assert days[dt.date(2023, 1, 1)].numero_da_semana == 1 and days[dt.date(2023, 1, 8)].numero_da_semana == 2
    assert days[dt.date(2025, 1, 4)].numero_da_semana == 1 and days[dt.date(2025, 1, 5)].numero_da_semana == 2
    assert days[dt.date(2025, 1, 6)].dia_da_semana_num == 1 and days[dt.date(2025, 1, 5)].dia_da_semana_num == 7
    assert days[dt.date(2025, 11, 15)].tipo_dia == "Feriado"
    assert days[dt.date(2025, 11, 16)].tipo_dia == "Domingo"
    assert days[dt.date(2024, 11, 15)].tipo_dia == "Útil"
    assert days[dt.date(2025, 2, 14)].trimestre == "Q1" and days[dt.date(2025, 2, 14)].ano_mes == "202502"


def test_constraints_match_brute_force(spark):
    rows = [(1, "a", 5), (1, "a", 7), (2, "b", -1), (3, "z", None)]
    df = spark.createDataFrame(rows, "id int, ref string, v int")
    refs = spark.createDataFrame([("a",), ("b",)], "ref string")
    found = sorted(tuple(r) for r in check_constraints(
        df, "t", ["id"], {"t_positive": F.col("v") >= 0}, [("ref", refs, "ref")]).collect())
    assert found == [("t_pk", "unique", "1", 2), ("t_positive", "check", "2", 1), ("t_ref_fk", "reference", "z", 1)]
