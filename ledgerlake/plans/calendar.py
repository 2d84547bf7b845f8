"""Calendar dimension: one row per day of the years the data covers.

Week numbers start on Sunday and on 1 January (week 1 holds 1 January), which
is not ISO ``weekofyear``; weekdays are numbered Monday = 1 .. Sunday = 7; a
holiday takes precedence over a weekend in the day type.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.bronze import Bronze

# National holidays of 2025 (date, name) used by the day type.
HOLIDAYS_2025 = (
    ("2025-01-01", "Confraternização Universal"),
    ("2025-03-03", "Carnaval"),
    ("2025-03-04", "Carnaval"),
    ("2025-04-18", "Sexta-feira Santa"),
    ("2025-04-21", "Tiradentes"),
    ("2025-05-01", "Dia do Trabalho"),
    ("2025-09-07", "Independência do Brasil"),
    ("2025-10-12", "Nossa Senhora Aparecida"),
    ("2025-11-02", "Finados"),
    ("2025-11-15", "Proclamação da República"),
    ("2025-12-25", "Natal"),
)
DAY_TYPES = ("Feriado", "Sábado", "Domingo", "Útil")


def build_calendar(spark: SparkSession, start, end, holidays=HOLIDAYS_2025) -> DataFrame:
    """Days from ``start`` to ``end`` (dates or date columns of a one-row frame) with calendar attributes."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("d"))
    return _attributes(days, spark, holidays)


def _attributes(days: DataFrame, spark: SparkSession, holidays) -> DataFrame:
    d = F.col("d")
    jan1_offset = F.dayofweek(F.make_date(F.year(d), F.lit(1), F.lit(1))) - 1
    week = F.floor((F.dayofyear(d) - 1 + jan1_offset) / 7) + 1
    weekday = F.dayofweek(d)
    holiday_rows = spark.createDataFrame(
        [(dt.date.fromisoformat(day), name) for day, name in holidays], "d date, observacoes string")
    joined = days.join(F.broadcast(holiday_rows), "d", "left")
    day_type = (F.when(F.col("observacoes").isNotNull(), DAY_TYPES[0])
                .when(weekday == 7, DAY_TYPES[1]).when(weekday == 1, DAY_TYPES[2]).otherwise(DAY_TYPES[3]))
    return joined.select(
        d.alias("data_ref"), F.dayofmonth(d).alias("dia"), F.month(d).alias("mes"), F.year(d).alias("ano"),
        F.date_format(d, "yyyyMM").alias("ano_mes"), F.date_format(d, "MMMM").alias("nome_mes"),
        F.concat(F.lit("Q"), F.quarter(d)).alias("trimestre"),
        week.cast("int").alias("numero_da_semana"),
        F.date_format(d, "EEEE").alias("dia_da_semana"),
        (F.when(weekday == 1, 7).otherwise(weekday - 1)).cast("int").alias("dia_da_semana_num"),
        day_type.alias("tipo_dia"), "observacoes",
    )


def calendar_for_span(spark: SparkSession, dates: DataFrame, col: str = "data_ref",
                      holidays=HOLIDAYS_2025) -> DataFrame:
    """Calendar of whole years from the first to the last date in ``dates[col]``."""
    span = dates.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).filter(F.col("lo").isNotNull())
    days = span.select(F.explode(F.sequence(
        F.make_date(F.year("lo"), F.lit(1), F.lit(1)), F.make_date(F.year("hi"), F.lit(12), F.lit(31)))).alias("d"))
    return _attributes(days, spark, holidays)


def calendar_dimension(spark: SparkSession, path: str) -> DataFrame:
    """Calendar of the years covered by the daily benchmark series."""
    return calendar_for_span(spark, Bronze(spark, path).cdi_daily)
