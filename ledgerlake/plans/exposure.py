"""Reports on what clients hold: exposure to issuers, and assets at other institutions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import month_start
from ledgerlake.operators.materialize import store_columns
from ledgerlake.plans.wealth import latest_at
from ledgerlake.sources.bronze import Bronze
from ledgerlake.sources.client_sheets import load_consents, load_holdings, load_positions

ISSUER_LIMIT = 1_000_000
RECEIVED = "recebido"
OPPORTUNITY_BY = {"advisor": "cod_aai", "institution": "instituicao", "product": "produto", "client": "cod_xp"}


def build_issuer_concentration(holdings: DataFrame, limit: int = ISSUER_LIMIT) -> DataFrame:
    """Advisors whose clients together hold more than ``limit`` of one issuer, in the latest delivery of the latest date."""
    latest = latest_at(latest_at(holdings), "data_carga")
    return latest.filter(F.col("emissor").isNotNull()).groupBy("data_ref", "cod_aai", "emissor").agg(
        F.countDistinct("cod_xp").alias("clients"), F.sum("net").alias("exposure")).filter(F.col("exposure") > limit)


def build_external_opportunity(consents: DataFrame, positions: DataFrame, by: str) -> DataFrame:
    """What could be won from other institutions, by advisor, institution, product or client.

    ``potential`` sums, over the consents in force of the latest delivery, the assets
    elsewhere times the share of wealth that is not here yet; a share above 1
    counts as 1 and negative assets are left out.  ``external_assets`` sums the latest positions.
    Consents name no product, so products have no potential.
    """
    key = OPPORTUNITY_BY[by]
    held = latest_at(positions, "data_carga").select(F.col(key).cast("string").alias("value"), "cod_xp", "valor_liquido")
    if key in consents.columns:
        in_force = latest_at(consents, "data_carga").filter((F.col("status_termo") == RECEIVED) & (F.col("auc") >= 0))
        open_share = 1 - F.least("sow", F.lit(1).cast("decimal(18,6)"))
        held = held.unionByName(in_force.select(
            F.col(key).cast("string").alias("value"), "cod_xp", (F.col("auc") * open_share).cast("decimal(28,8)").alias("_potential")), allowMissingColumns=True)
    else:
        held = held.withColumn("_potential", F.lit(None).cast("decimal(28,8)"))
    return held.filter(F.col("value").isNotNull()).groupBy(F.lit(by).alias("dimension"), "value").agg(
        F.countDistinct("cod_xp").alias("clients"), F.round(F.sum("_potential"), 2).cast("decimal(28,2)").alias("potential"),
        F.sum("valor_liquido").cast("decimal(28,2)").alias("external_assets"))


def build_consent_adoption(consents: DataFrame) -> DataFrame:
    """New consents per month of consent, with a running total.  A consent counts once, however many deliveries list it."""
    once = consents.filter(F.col("data_permissao").isNotNull()).groupBy("cod_xp", "instituicao").agg(F.min("data_permissao").alias("since"))
    monthly = once.groupBy(month_start("since").alias("month")).agg(F.count(F.lit(1)).alias("new_consents"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # one row a month
    return monthly.withColumn("all_consents", F.sum("new_consents").over(so_far))


def issuer_concentration(spark: SparkSession, path: str) -> DataFrame:
    """Exposure of each advisor's clients to single issuers above one million."""
    return build_issuer_concentration(load_holdings(Bronze(spark, path).holdings_sheet_rows))


def external_opportunity(spark: SparkSession, path: str) -> DataFrame:
    """Opportunity by advisor, institution, product and client, and consents by month, in one table told apart by ``dimension``."""
    raw = Bronze(spark, path).client_sheet_rows
    consents, positions = store_columns(load_consents(raw)), store_columns(load_positions(raw))
    report = build_consent_adoption(consents).select(
        F.lit("month").alias("dimension"), F.col("month").cast("string").alias("value"), "new_consents", "all_consents")
    for by in OPPORTUNITY_BY:
        report = report.unionByName(build_external_opportunity(consents, positions, by), allowMissingColumns=True)
    return report.select("dimension", "value", "clients", "potential", "external_assets", "new_consents", "all_consents")
