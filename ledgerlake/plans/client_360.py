"""One row per client, from all feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import month_start
from ledgerlake.operators.rows import latest_per_key
from ledgerlake.operators.stored_marts import folder_store
from ledgerlake.plans.net_flow import NetFlowInputs
from ledgerlake.plans.returns import build_client_returns, monthly_benchmark
from ledgerlake.plans.surveys import build_survey_fact
from ledgerlake.plans.wealth import build_client_dimension, build_client_wealth_monthly
from ledgerlake.sources.feeds import COMPLETED, clean_transfers, latest_rates


def build_client_360(inputs: NetFlowInputs) -> DataFrame:
    """Position, flows, returns, satisfaction and movements between advisors of every account of the client dimension.

    Each source is reduced to one row per account before it is joined, so a
    client appears once whatever repeats in the feeds.
    """
    b = inputs.bronze
    number = lambda column: F.trim(F.col(column).cast("string")).try_cast("bigint")
    clients = build_client_dimension(b.account_snapshots).select("cod_xp", "cod_aai", "segmento", "status_cliente", number("cod_xp").alias("account"))
    wealth = latest_per_key(build_client_wealth_monthly(b.account_snapshots).withColumn("account", number("cod_xp")),
                            ["account"], [F.col("month").desc(), F.col("cod_xp")]).select("account", "custody", "declared", "share_pct")
    last_month = b.account_snapshots.select(F.max(month_start("data_ref"))).scalar()
    flows = inputs.client_mart.groupBy(number("cod_xp").alias("account")).agg(
        F.sum(F.when(F.col("month").between(F.add_months(last_month, -11), last_month), F.col("net_total"))).alias("net_flow_12m"),
        F.max("last_inflow").alias("last_inflow"), F.max("last_redemption").alias("last_redemption"))
    benchmark = monthly_benchmark(latest_rates(b.cdi_daily)).select("month", "taxa_12m")
    returns = latest_per_key(build_client_returns(b.return_reports), ["conta_xp_cliente"], [F.col("month").desc()]).join(
        F.broadcast(benchmark), "month", "left").select(  # one row for each month
        F.col("conta_xp_cliente").alias("account"), F.col("ret_12m").alias("return_12m"), (F.col("ret_12m") - F.col("taxa_12m")).alias("excess_12m"))
    scored = build_survey_fact(b.survey_invites, b.survey_answers).filter(F.col("nps_assessor").isNotNull()).withColumn("account", number("customer_id"))
    surveys = latest_per_key(scored.filter(F.col("account").isNotNull()), ["account"], [F.col("data_resposta").desc_nulls_last(), F.col("survey_id").desc()]).select(
        "account", "nps_assessor", F.col("data_resposta").alias("nps_date"))
    moved = clean_transfers(b.transfer_requests).filter(F.col("status") == COMPLETED).drop("data_carga").distinct().groupBy(
        F.col("cod_xp").alias("account")).agg(F.count(F.lit(1)).alias("transfers"))
    churned = b.account_events.filter(F.lower(F.trim("tipo_movimentacao")) == "evasao").groupBy(number("cod_xp").alias("account")).agg(
        F.max("data_ref").alias("last_churn"))
    for source in (wealth, flows, returns, surveys, moved, churned):
        clients = clients.join(source, "account", "left")
    return clients.select(
        "cod_xp", "cod_aai", "segmento", "status_cliente", "custody", "declared", "share_pct",
        F.coalesce("net_flow_12m", F.lit(0)).cast("decimal(22,2)").alias("net_flow_12m"), "last_inflow", "last_redemption", "return_12m", "excess_12m",
        "nps_assessor", "nps_date", F.coalesce("transfers", F.lit(0)).cast("bigint").alias("transfers"), "last_churn")


def client_360(spark: SparkSession, path: str) -> DataFrame:
    """Refresh the stored client table and return it."""
    return folder_store(spark, path, None).publish("client_360", build_client_360(NetFlowInputs(spark, path)))
