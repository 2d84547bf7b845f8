"""Advisor effort index: the monthly fact and the mart with period means and teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import half_year_start, quarter_start, year_start
from ledgerlake.operators.rows import latest_per_key
from ledgerlake.operators.temporal import people_by_code, person_names, team_at
from ledgerlake.sources.bronze import Bronze
from ledgerlake.sources.client_sheets import EFFORT_AMOUNTS, EFFORT_RATIOS, load_effort

INDEX = "iea_final"
COMPONENTS = [c for c in (*EFFORT_RATIOS, *EFFORT_AMOUNTS) if c != INDEX]


def build_effort_fact(effort: DataFrame) -> DataFrame:
    """One row per advisor and month, from the latest delivery that lists both, with means of the index over the last 3, 6 and 12 rows."""
    latest = latest_per_key(effort, ["cod_assessor", "month"], [F.col("source_file").desc(), F.col("row_no").desc()])
    recent = Window.partitionBy("cod_assessor").orderBy("month")
    means = [F.avg(F.col(INDEX).cast("double")).over(recent.rowsBetween(1 - n, 0)).alias(f"iea_{n}m") for n in (3, 6, 12)]
    return latest.select("month", "cod_assessor", INDEX, *means, *COMPONENTS)


def build_advisor_effort(fact: DataFrame, memberships: DataFrame) -> DataFrame:
    """The fact for advisors on the roster, with means since the start of the quarter, half-year and year and the team on the first of the month."""
    means = []
    for name, period in (("trimestre", quarter_start), ("semestre", half_year_start), ("ano", year_start)):
        to_date = Window.partitionBy("cod_assessor", period("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
        means.append(F.avg(F.col(INDEX).cast("double")).over(to_date).alias(f"iea_{name}"))
    known = fact.select("*", *means).join(people_by_code(memberships).withColumnRenamed("code", "cod_assessor"), "cod_assessor")
    teams = team_at(known.select("crm_id", F.col("month").alias("at")), memberships, extra=["nome_estrutura"]).withColumnRenamed("at", "month")
    return known.join(person_names(memberships), "crm_id").join(teams, ["crm_id", "month"], "left").select(
        "month", "cod_assessor", "crm_id", "nome_pessoa", "id_estrutura", "nome_estrutura", INDEX,
        "iea_3m", "iea_6m", "iea_12m", "iea_trimestre", "iea_semestre", "iea_ano", *COMPONENTS)


def effort_fact(spark: SparkSession, path: str) -> DataFrame:
    """Effort index and components per advisor and month."""
    return build_effort_fact(load_effort(Bronze(spark, path).effort_sheet_rows))


def advisor_effort(spark: SparkSession, path: str) -> DataFrame:
    """Monthly effort mart of the advisors on the roster."""
    return build_advisor_effort(effort_fact(spark, path), Bronze(spark, path).advisor_memberships)
