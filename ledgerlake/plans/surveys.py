"""Satisfaction surveys: the survey fact, the advisor NPS mart and survey reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.bands import nps_class
from ledgerlake.functions.dates import half_year_start, month_start, quarter_start, year_start
from ledgerlake.operators.rows import latest_per_key
from ledgerlake.operators.temporal import people_by_code
from ledgerlake.sources.bronze import Bronze

NOT_SENT = ("delivery_bounced", "not_sampled", "expired")
FUNNEL_STEPS = (
    ("delivery_bounced", 1), ("not_sampled", 2), ("expired", 3),
    ("delivered", 4), ("opened", 5), ("completed", 6),
)
OTHER_STEP = 7
DETRACTOR_MAX_SCORE = 6
MIN_COMMENT_CHARS = 10


def build_survey_fact(invites: DataFrame, answers: DataFrame) -> DataFrame:
    inv = latest_per_key(
        invites, ["survey_id"],
        [F.col("data_carga").desc(), F.col("survey_status").desc_nulls_last(),
         *[F.col(c).asc_nulls_last() for c in invites.columns if c not in ("survey_id", "data_carga", "survey_status")]],
    ).alias("i")
    ans = latest_per_key(
        answers, ["survey_id"],
        [F.col("data_carga").desc(), F.col("xp_aniversario_nps_assessor").desc_nulls_last(),
         *[F.col(c).asc_nulls_last() for c in answers.columns
           if c not in ("survey_id", "data_carga", "xp_aniversario_nps_assessor")]],
    ).alias("a")
    joined = inv.join(ans, F.col("i.survey_id") == F.col("a.survey_id"), "full")
    comment = F.trim("a.xp_aniversario_comentario_assessor")
    return joined.select(
        F.coalesce("a.survey_id", "i.survey_id").alias("survey_id"),
        F.upper(F.trim(F.coalesce("a.cod_assessor", "i.cod_assessor"))).alias("cod_assessor"),
        F.coalesce("a.customer_id", "i.customer_id").alias("customer_id"),
        F.col("i.data_entrega").alias("data_entrega"),
        F.coalesce("a.data_resposta", "i.data_resposta").alias("data_resposta"),
        F.lower(F.trim("i.survey_status")).alias("survey_status"),
        F.lower(F.trim("i.invitation_opened")).alias("convite_aberto"),
        F.col("a.xp_aniversario_nps_assessor").alias("nps_assessor"),
        F.col("a.xp_aniversario_nps_xp").alias("nps_xp"),
        nps_class(F.col("a.xp_aniversario_nps_assessor")).alias("classe_assessor"),
        nps_class(F.col("a.xp_aniversario_nps_xp")).alias("classe_xp"),
        F.lower(F.trim("a.xp_aniversario_recomendaria_assessor")).alias("recomendaria"),
        F.trim("a.xp_aniversario_razao_nps_assessor").alias("razao"),
        F.when(comment != "", comment).alias("comentario"),
    )


def observed_months(surveys: DataFrame) -> DataFrame:
    """Distinct months of any delivery or response date."""
    return surveys.select(F.explode(F.array(
        month_start("data_entrega"), month_start("data_resposta"))).alias("month")
    ).filter(F.col("month").isNotNull()).distinct()


def _mean_nps(window) -> F.Column:
    return F.avg("nps_mes").over(window)


def build_advisor_nps(surveys: DataFrame, memberships: DataFrame) -> DataFrame:
    """Every advisor x observed month with funnel counts, NPS and horizon means.

    The month spine is a calendar-bounded set (at most twelve per year),
    gathered into one array by a scalar subquery and exploded per advisor.
    """
    facts = surveys.filter(F.col("cod_assessor").isNotNull())
    months = observed_months(facts)
    month_list = months.agg(F.sort_array(F.collect_set("month"))).scalar()
    spine = facts.select("cod_assessor").distinct().select(
        "cod_assessor", F.explode(month_list).alias("month"))

    sent_rows = facts.filter(
        F.col("data_entrega").isNotNull() & ~F.col("survey_status").isin(*NOT_SENT)
    )
    sent = sent_rows.groupBy("cod_assessor", month_start("data_entrega").alias("month")).agg(
        F.countDistinct("survey_id").alias("sent"),
        F.countDistinct(F.when(F.col("convite_aberto") == "sim", F.col("survey_id"))).alias("opened"),
    )
    answered_rows = facts.filter(F.col("data_resposta").isNotNull()).withColumn(
        "month", month_start("data_resposta"))
    answered = answered_rows.groupBy("cod_assessor", "month").agg(
        F.countDistinct("survey_id").alias("answered"),
        F.countDistinct(F.when(F.col("classe_assessor") == "Promotor", F.col("survey_id"))).alias("promoters"),
        F.countDistinct(F.when(F.col("classe_assessor") == "Neutro", F.col("survey_id"))).alias("neutrals"),
        F.countDistinct(F.when(F.col("classe_assessor") == "Detrator", F.col("survey_id"))).alias("detractors"),
        F.countDistinct(F.when(F.col("recomendaria") == "sim", F.col("survey_id"))).alias("_recommend"),
    )
    reasons = answered_rows.filter(F.col("razao").isNotNull()).groupBy("cod_assessor", "month", "razao").agg(
        F.count(F.lit(1)).alias("_n"))
    top_reason = reasons.groupBy("cod_assessor", "month").agg(
        F.min_by("razao", F.struct((-F.col("_n")).alias("n"), F.col("razao"))).alias("top_reason"))

    rows = (spine.join(sent, ["cod_assessor", "month"], "left")
            .join(answered, ["cod_assessor", "month"], "left")
            .join(top_reason, ["cod_assessor", "month"], "left"))
    zero = F.lit(0).cast("bigint")
    c = {name: F.coalesce(F.col(name), zero) for name in
         ("sent", "opened", "answered", "promoters", "neutrals", "detractors", "_recommend")}
    classified = c["promoters"] + c["neutrals"] + c["detractors"]
    base = rows.select(
        "month", "cod_assessor",
        *[c[n].alias(n) for n in ("sent", "opened", "answered", "promoters", "neutrals", "detractors")],
        F.when(classified > 0, (c["promoters"] - c["detractors"]) / classified).alias("nps_mes"),
        F.when((c["answered"] > 0) & (c["sent"] > 0), c["answered"] / c["sent"]).alias("response_rate"),
        F.when(c["sent"] > 0, c["opened"] / c["sent"]).alias("open_rate"),
        F.when(c["answered"] > 0, c["_recommend"] / c["answered"]).alias("recommend_rate"),
        "top_reason",
    )
    out = base
    for n in (3, 6, 12):
        w = Window.partitionBy("cod_assessor").orderBy("month").rowsBetween(1 - n, Window.currentRow)
        out = out.withColumn(f"nps_{n}m", _mean_nps(w))
    for name, period in (("trimestre", quarter_start), ("semestre", half_year_start), ("ano", year_start)):
        w = (Window.partitionBy("cod_assessor", period("month")).orderBy("month")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        out = out.withColumn(f"nps_{name}", _mean_nps(w))

    teams = current_team_by_code(memberships)
    return out.join(teams, "cod_assessor", "left").select(
        "month", "cod_assessor", "sent", "opened", "answered", "promoters", "neutrals", "detractors",
        "nps_mes", "response_rate", "open_rate", "recommend_rate",
        "nps_3m", "nps_6m", "nps_12m", "nps_trimestre", "nps_semestre", "nps_ano",
        "top_reason", "nome_estrutura",
    )


def current_team_by_code(memberships: DataFrame) -> DataFrame:
    """Advisor code -> name of the person's open team (latest entry, then smallest id)."""
    people = people_by_code(memberships)
    open_spans = memberships.filter(F.col("data_saida").isNull())
    current = latest_per_key(
        open_spans, ["crm_id"], [F.col("data_entrada").desc(), F.col("id_estrutura").asc()]
    ).select("crm_id", "nome_estrutura")
    return people.join(current, "crm_id").select(F.col("code").alias("cod_assessor"), "nome_estrutura")


def funnel(surveys: DataFrame) -> DataFrame:
    total = surveys.agg(F.count(F.lit(1))).scalar()
    step = None
    for status, n in FUNNEL_STEPS:
        cond = F.col("survey_status") == status
        step = F.when(cond, n) if step is None else step.when(cond, n)
    agg = surveys.groupBy("survey_status").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("data_resposta").alias("answered"),
        F.avg(F.when(F.col("data_entrega").isNotNull() & F.col("data_resposta").isNotNull(),
                     F.datediff("data_resposta", "data_entrega"))).cast("double").alias("mean_delay_days"),
    )
    return agg.select(
        "survey_status", step.otherwise(OTHER_STEP).cast("int").alias("step"), "n",
        (F.col("n") / total).cast("double").alias("share"), "answered", "mean_delay_days",
    )


def detractors_with_comments(surveys: DataFrame) -> DataFrame:
    return surveys.filter(
        (F.col("nps_assessor") <= DETRACTOR_MAX_SCORE) & (F.length("comentario") > MIN_COMMENT_CHARS)
    ).select("survey_id", "cod_assessor", "data_resposta", "nps_assessor", "razao", "comentario")


# --- table-level jobs ---------------------------------------------------------

def _surveys(spark: SparkSession, path: str) -> DataFrame:
    b = Bronze(spark, path)
    return build_survey_fact(b.survey_invites, b.survey_answers)


def survey_fact(spark: SparkSession, path: str) -> DataFrame:
    """One row per survey joining its latest invitation and latest answer."""
    return _surveys(spark, path)


def advisor_nps(spark: SparkSession, path: str) -> DataFrame:
    """Monthly survey funnel and NPS per advisor with horizon means."""
    return build_advisor_nps(_surveys(spark, path), Bronze(spark, path).advisor_memberships)


def survey_funnel(spark: SparkSession, path: str) -> DataFrame:
    """Surveys by status in funnel order with shares and response delay."""
    return funnel(_surveys(spark, path))


def detractor_comments(spark: SparkSession, path: str) -> DataFrame:
    """Detractor answers that carry a substantive comment."""
    return detractors_with_comments(_surveys(spark, path))
