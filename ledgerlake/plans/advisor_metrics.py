"""Monthly results of advisors, and of teams with everyone below them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import month_start
from ledgerlake.functions.text import upper_code, upper_code_or_null
from ledgerlake.operators.materialize import store_columns
from ledgerlake.operators.temporal import people_by_code, team_at
from ledgerlake.plans.net_flow import NetFlowInputs
from ledgerlake.plans.org import ACTIVATED, LOW_BAND, OPENED, build_lifecycle_fact, flatten_teams
from ledgerlake.plans.returns import benchmark_comparison, build_client_returns, monthly_benchmark
from ledgerlake.plans.surveys import build_advisor_nps, build_survey_fact
from ledgerlake.plans.wealth import build_client_wealth_monthly
from ledgerlake.sources.feeds import latest_rates

ASSET_CLASSES = ("net_renda_fixa", "net_renda_variavel", "net_fundos", "net_previdencia", "net_fundos_imobiliarios")
MONEY, ASSETS = "decimal(22,2)", "decimal(26,4)"
# Columns of the panel in order, with the type of sums and counts, which are 0 without values; means are doubles or NULL.
PANEL = {
    "captacao_liquida": MONEY, "captacao_bruta": MONEY, "resgates": MONEY, "ticket_medio": None, "nps_assessor": None, "taxa_resposta_nps": None,
    "ativacoes_300k": "bigint", "habilitacoes": "bigint", "evasoes": "bigint", "patrimonio_custodia": ASSETS, "share_of_wallet": None,
    "rentab_acima_cdi": None, "receita_mes": ASSETS, "clientes_ativos": "bigint", "diversificacao": None,
}


def with_person_keys(memberships: DataFrame) -> DataFrame:
    """Memberships with people told apart by trimmed, upper-case ids."""
    return memberships.withColumn("crm_id", upper_code("crm_id"))


def mean(column: str | Column) -> Column:
    return F.avg((F.col(column) if isinstance(column, str) else column).cast("double"))


def build_advisor_metrics(inputs: NetFlowInputs) -> DataFrame:
    """One row per person with an advisor code and month of snapshots.

    Each source is first summed up by person and month; the sums, one narrow
    table each, are then added to the list of people and months.
    """
    b = inputs.bronze
    memberships = with_person_keys(b.advisor_memberships)
    people = people_by_code(memberships)

    def by_person(df: DataFrame, code: str, **measures: Column) -> DataFrame:
        rows = df.drop("crm_id").withColumn("_code", upper_code(code)).join(people, F.col("_code") == F.col("code"))
        return rows.groupBy("crm_id", "month").agg(*[expr.alias(name) for name, expr in measures.items()])

    snapshots = b.account_snapshots.distinct().withColumn("month", month_start("data_ref"))
    lifecycle = build_lifecycle_fact(b.account_events, memberships).withColumn("month", month_start("data_ref"))
    kind = F.trim(F.lower("tipo_movimentacao"))
    surveys = build_advisor_nps(build_survey_fact(b.survey_invites, b.survey_answers), memberships)
    against = benchmark_comparison(b.account_snapshots, build_client_returns(b.return_reports), monthly_benchmark(latest_rates(b.cdi_daily)))
    held = sum(F.when(F.col(c) > 0, 1).otherwise(0) for c in ASSET_CLASSES)
    sources = [
        by_person(inputs.advisor_mart, "cod_assessor", captacao_liquida=F.sum("net_total"), captacao_bruta=F.sum("gross_total"),
                  resgates=-F.sum("redeemed_total"), ticket_medio=mean("avg_inflow_ticket")),
        by_person(surveys, "cod_assessor", nps_assessor=mean("nps_mes") * 100, taxa_resposta_nps=mean("response_rate") * 100),
        lifecycle.groupBy("crm_id", "month").agg(
            F.count_if((kind == ACTIVATED) & (F.col("faixa_pl") != LOW_BAND)).alias("ativacoes_300k"),
            F.count_if(kind == OPENED).alias("habilitacoes"), F.count_if(kind == "evasao").alias("evasoes")),
        by_person(build_client_wealth_monthly(b.account_snapshots), "cod_aai", patrimonio_custodia=F.sum("custody"), share_of_wallet=mean("share_pct")),
        by_person(against, "cod_assessor", rentab_acima_cdi=mean("share_above") * 100),
        by_person(snapshots, "cod_aai", receita_mes=F.sum("receita_mes"), diversificacao=mean(held),
                  clientes_ativos=F.countDistinct(F.when(F.col("status_cliente"), F.trim("cod_xp")))),
    ]
    months = b.account_snapshots.select(F.collect_set(month_start("data_ref"))).scalar()
    panel = memberships.filter(upper_code_or_null("cod_aai").isNotNull()).select("crm_id").distinct().select("crm_id", F.explode(months).alias("month"))
    for source in sources:
        panel = panel.join(source, ["crm_id", "month"], "left")
    return panel.select("crm_id", "month", *[
        (F.coalesce(F.col(name), F.lit(0)).cast(kind) if kind else F.col(name)).alias(name) for name, kind in PANEL.items()])


def build_team_scoreboard(spark: SparkSession, metrics: DataFrame, memberships: DataFrame) -> DataFrame:
    """Monthly sums of every team over its own people and those of all teams below it.

    A person belongs to the team in force on the month's last day.  People and
    months are summed up by team first, then each team's sums are added to every
    team on its path.
    """
    memberships = with_person_keys(memberships)
    placed = metrics.withColumn("at", F.last_day("month"))
    members = placed.join(team_at(placed, memberships), ["crm_id", "at"]).filter(F.col("id_estrutura").isNotNull())
    sums = {"captacao_liquida": "decimal(26,2)", "patrimonio_custodia": "decimal(30,4)", "receita_mes": "decimal(30,4)", "ativacoes_300k": "bigint", "evasoes": "bigint"}
    own = members.groupBy("month", "id_estrutura").agg(F.count(F.lit(1)).alias("people"), *[F.sum(c).alias(c) for c in sums])
    teams = flatten_teams(spark, memberships)
    above = teams.select("id_estrutura", F.explode(F.split("path", ">").cast("array<bigint>")).alias("upper"))
    direct = F.when(F.col("upper") == F.col("id_estrutura"), F.col("people")).otherwise(0)
    totals = own.join(above, "id_estrutura").groupBy("month", F.col("upper")).agg(
        F.sum("people").alias("people"), F.sum(direct).alias("direct_people"), *[F.sum(c).cast(kind).alias(c) for c, kind in sums.items()])
    return totals.withColumnRenamed("upper", "id_estrutura").join(teams.select("id_estrutura", "nome_estrutura", "depth"), "id_estrutura").select(
        "month", "id_estrutura", "nome_estrutura", "depth", "people", "direct_people", *sums)


def advisor_monthly_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Monthly panel per advisor of flows, satisfaction, accounts, custody, returns and revenue."""
    return build_advisor_metrics(NetFlowInputs(spark, path))


def team_scoreboard(spark: SparkSession, path: str) -> DataFrame:
    """Monthly results of every team at every level of the hierarchy."""
    inputs = NetFlowInputs(spark, path)
    return build_team_scoreboard(spark, store_columns(build_advisor_metrics(inputs)), inputs.bronze.advisor_memberships)
