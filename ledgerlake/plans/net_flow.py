"""Inflows, redemptions and the monthly net flow marts.

Silver: ``inflow_facts`` (credits plus completed transfers of new accounts and
office transfers, valued from snapshots) and ``redemption_facts`` (debits plus
completed outbound transfers valued at minus the last prior snapshot).

Gold: net flow per month and advisor (``advisor_net_flow``), attributed to the
person and team in force at the month's date label, and per month, account and
advisor (``client_net_flow``), with reports built on both.

Plan shape: inflows and redemptions are stacked once and aggregated first at
(month, advisor, account) -- a grain that spreads even a very large advisor
across tasks -- and then at (month, advisor), with partial aggregation before
each shuffle.  Transfers are valued by an as-of lookup restricted to the
accounts that have completed transfers.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import month_index, month_start
from ledgerlake.functions.numbers import round_half_up
from ledgerlake.operators.materialize import store_columns
from ledgerlake.operators.stored_marts import stored_mart
from ledgerlake.operators.temporal import asof_lookup, people_by_code, person_names, team_at
from ledgerlake.sources.bronze import Bronze
from ledgerlake.sources.feeds import COMPLETED, clean_transfers
from ledgerlake.sources.flows import load_movements

FACT_COLUMNS = ("data_ref", "cod_xp", "cod_aai", "kind", "value")
NEW_ACCOUNT_WINDOW_DAYS = 30
KIND_DIRECT = "direto"
KIND_NEW_ACCOUNT = "nova conta"
KIND_OFFICE_TRANSFER = "transferencia de escritorio"
KIND_TRANSFER_OUT = "transferencia"
UNKNOWN_ADVISOR = "Assessor não identificado"
NO_TEAM = "Sem estrutura"

MART_COLUMNS = (
    "month", "data_ref", "cod_assessor", "crm_id", "nome_assessor", "nome_estrutura",
    "gross_direct", "gross_transfer", "gross_total",
    "redeemed_direct", "redeemed_transfer", "redeemed_total",
    "net_direct", "net_transfer", "net_total",
    "avg_inflow_ticket", "avg_redemption_ticket",
    "clients_depositing", "clients_redeeming",
    "clients_only_depositing", "clients_only_redeeming", "clients_both",
)


def _money(col):
    return round_half_up(col, 2, 18)


def snapshot_positions(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows keyed by the account read as a number, for valuation."""
    return snapshots.select(
        F.trim("cod_xp").try_cast("bigint").alias("account"),
        "data_ref",
        F.upper(F.trim("cod_aai")).alias("advisor"),
        "net_em_m",
        "data_cadastro",
        "data_carga",
    ).filter(F.col("account").isNotNull())


def positions_of(accounts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Snapshots of the accounts in ``accounts.cod_xp``, one row per account, date and advisor.

    Of repeated snapshots the latest load counts, then the largest value, whatever the order of the rows.
    """
    wanted = accounts.select(F.col("cod_xp").alias("account")).distinct()
    return snapshot_positions(snapshots).join(wanted, "account", "left_semi").groupBy("account", "data_ref", "advisor").agg(
        F.max_by("net_em_m", F.struct("data_carga", "net_em_m")).alias("net_em_m"),
        F.min("data_cadastro").alias("data_cadastro"),
    )


def completed_transfers(transfers: DataFrame) -> DataFrame:
    clean = clean_transfers(transfers)
    return clean.filter((F.col("status") == COMPLETED) & F.col("data_transferencia").isNotNull())


def inflow_facts(movements: DataFrame, transfers: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Gross inflow rows: ``data_ref, cod_xp, cod_aai, kind, value``."""
    direct = movements.filter(
        (F.col("sinal_captacao") == 1) & (F.col("valor_captacao") > 0)
    ).select(
        "data_ref", "cod_xp", "cod_aai", F.lit(KIND_DIRECT).alias("kind"),
        F.col("valor_captacao").alias("value"),
    )

    done = completed_transfers(transfers)
    positions = positions_of(done, snapshots)
    # Per account: registration (earliest non-null) and the value of the earliest
    # snapshot, ties to the smallest advisor code.
    first_position = positions.groupBy("account").agg(
        F.min("data_cadastro").alias("registered"),
        F.min_by("net_em_m", F.struct("data_ref", "advisor")).alias("first_value"),
    )
    candidates = (
        done.join(first_position, done["cod_xp"] == first_position["account"], "inner")
        .filter(F.col("registered").isNotNull())
        .drop("account")
    )
    near_registration = F.abs(F.datediff("data_transferencia", "registered")) <= NEW_ACCOUNT_WINDOW_DAYS
    office = F.col("cod_aai_origem").isNull() & F.col("cod_aai_destino").isNotNull()
    new_accounts = candidates.filter(near_registration).select(
        F.col("data_transferencia").alias("data_ref"), "cod_xp",
        F.col("cod_aai_destino").alias("cod_aai"), F.lit(KIND_NEW_ACCOUNT).alias("kind"),
        F.col("first_value").alias("value"),
    )
    office_moves = candidates.filter(~near_registration & office)
    valued = asof_lookup(
        office_moves.select("cod_xp", "cod_aai_destino", "data_transferencia"),
        positions.select(F.col("account").alias("cod_xp"), "data_ref", "advisor", "net_em_m"),
        key="cod_xp", left_on="data_transferencia", right_on="data_ref",
        payload=["net_em_m"], tie_keys=["advisor"], direction="forward",
    )
    office_rows = valued.select(
        F.col("data_transferencia").alias("data_ref"), "cod_xp",
        F.col("cod_aai_destino").alias("cod_aai"), F.lit(KIND_OFFICE_TRANSFER).alias("kind"),
        F.col("asof_net_em_m").alias("value"),
    )
    stacked = direct.unionByName(new_accounts).unionByName(office_rows)
    return _finish_facts(stacked, positive=True)


def redemption_facts(movements: DataFrame, transfers: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Redemption rows (negative values): ``data_ref, cod_xp, cod_aai, kind, value``."""
    direct = movements.filter(F.col("sinal_captacao") == -1).select(
        "data_ref", "cod_xp", "cod_aai", F.lit(KIND_DIRECT).alias("kind"),
        (-F.abs("valor_captacao")).alias("value"),
    )
    leaving = completed_transfers(transfers).filter(
        F.col("cod_aai_origem").isNotNull() & F.col("cod_aai_destino").isNull()
    )
    positions = positions_of(leaving, snapshots)
    valued = asof_lookup(
        leaving.select("cod_xp", "cod_aai_origem", "data_transferencia"),
        positions.select(F.col("account").alias("cod_xp"), "data_ref", "advisor", "net_em_m"),
        key="cod_xp", left_on="data_transferencia", right_on="data_ref",
        payload=["net_em_m"], tie_keys=["advisor"], direction="backward",
    )
    out_rows = valued.select(
        F.col("data_transferencia").alias("data_ref"), "cod_xp",
        F.col("cod_aai_origem").alias("cod_aai"), F.lit(KIND_TRANSFER_OUT).alias("kind"),
        (-F.coalesce(F.col("asof_net_em_m"), F.lit(0))).alias("value"),
    )
    return _finish_facts(direct.unionByName(out_rows), positive=False)


def _finish_facts(stacked: DataFrame, positive: bool) -> DataFrame:
    value = _money(F.coalesce(F.col("value"), F.lit(0)))
    rows = stacked.select(
        "data_ref", F.col("cod_xp").cast("bigint").alias("cod_xp"),
        F.upper(F.col("cod_aai")).alias("cod_aai"), "kind", value.alias("value"),
    )
    sign_ok = F.col("value") > 0 if positive else F.col("value") < 0
    return rows.filter(F.col("cod_xp").isNotNull() & F.col("cod_aai").isNotNull() & sign_ok)


def stacked_flows(inflows: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Inflows and redemptions in one frame with a side flag and a direct/transfer split."""
    def side(df, is_inflow):
        direct = F.col("kind") == KIND_DIRECT
        return df.select(
            month_start("data_ref").alias("month"), "data_ref", "cod_xp",
            F.col("cod_aai").alias("cod_assessor"),
            F.lit(is_inflow).alias("is_inflow"),
            F.when(direct, F.col("value")).otherwise(F.lit(0)).alias("direct_value"),
            F.when(~direct, F.col("value")).otherwise(F.lit(0)).alias("transfer_value"),
            "value",
        )
    return side(inflows, True).unionByName(side(redemptions, False))


def client_month_flows(flows: DataFrame) -> DataFrame:
    """Per (month, account, advisor): gross and redeemed by kind, counts, last dates."""
    inflow = F.col("is_inflow")
    zero = F.lit(0).cast("decimal(18,2)")
    return flows.groupBy("month", "cod_xp", "cod_assessor").agg(
        F.sum(F.when(inflow, F.col("direct_value")).otherwise(zero)).alias("gross_direct"),
        F.sum(F.when(inflow, F.col("transfer_value")).otherwise(zero)).alias("gross_transfer"),
        F.sum(F.when(~inflow, F.col("direct_value")).otherwise(zero)).alias("redeemed_direct"),
        F.sum(F.when(~inflow, F.col("transfer_value")).otherwise(zero)).alias("redeemed_transfer"),
        F.count_if(inflow).alias("n_inflows"),
        F.count_if(~inflow).alias("n_redemptions"),
        F.max(F.when(inflow, F.col("data_ref"))).alias("last_inflow_in_month"),
        F.max(F.when(~inflow, F.col("data_ref"))).alias("last_redemption_in_month"),
        F.min("data_ref").alias("first_in_month"),
    )


def _with_totals(df: DataFrame) -> DataFrame:
    dec = "decimal(20,2)"
    return df.select(
        "*",
        (F.col("gross_direct") + F.col("gross_transfer")).cast(dec).alias("gross_total"),
        (F.col("redeemed_direct") + F.col("redeemed_transfer")).cast(dec).alias("redeemed_total"),
    ).select(
        *[c for c in df.columns if c not in ("gross_direct", "gross_transfer", "redeemed_direct", "redeemed_transfer")],
        F.col("gross_direct").cast(dec).alias("gross_direct"),
        F.col("gross_transfer").cast(dec).alias("gross_transfer"),
        "gross_total",
        F.col("redeemed_direct").cast(dec).alias("redeemed_direct"),
        F.col("redeemed_transfer").cast(dec).alias("redeemed_transfer"),
        "redeemed_total",
        (F.col("gross_direct") + F.col("redeemed_direct")).cast(dec).alias("net_direct"),
        (F.col("gross_transfer") + F.col("redeemed_transfer")).cast(dec).alias("net_transfer"),
        (F.col("gross_total") + F.col("redeemed_total")).cast(dec).alias("net_total"),
    )


def month_labels(client_months: DataFrame) -> DataFrame:
    """Date label of each month: its last inflow date, else its last redemption date.

    Rolled up from the per-client monthly aggregate (so the flows are read
    once); one row per calendar month, so the result is broadcast to the marts.
    """
    return client_months.groupBy("month").agg(
        F.coalesce(F.max("last_inflow_in_month"), F.max("last_redemption_in_month")).alias("data_ref")
    )


def advisor_month_flows(client_months: DataFrame) -> DataFrame:
    """Per (month, advisor) sums, ticket means and client behaviour counts."""
    deposited = F.col("n_inflows") > 0
    redeemed = F.col("n_redemptions") > 0
    agg = client_months.groupBy("month", "cod_assessor").agg(
        F.sum("gross_direct").alias("gross_direct"),
        F.sum("gross_transfer").alias("gross_transfer"),
        F.sum("redeemed_direct").alias("redeemed_direct"),
        F.sum("redeemed_transfer").alias("redeemed_transfer"),
        F.sum("n_inflows").alias("_n_in"),
        F.sum("n_redemptions").alias("_n_out"),
        F.count_if(deposited).alias("clients_depositing"),
        F.count_if(redeemed).alias("clients_redeeming"),
        F.count_if(deposited & ~redeemed).alias("clients_only_depositing"),
        F.count_if(redeemed & ~deposited).alias("clients_only_redeeming"),
        F.count_if(deposited & redeemed).alias("clients_both"),
    )
    out = _with_totals(agg)
    return out.withColumn("avg_inflow_ticket", ticket("gross_total", "_n_in")).withColumn(
        "avg_redemption_ticket", ticket("redeemed_total", "_n_out")
    ).drop("_n_in", "_n_out")


def ticket(total: str, n: str):
    """Mean value per operation, 0 when there is none."""
    return F.coalesce(
        round_half_up(F.try_divide(F.col(total), F.col(n).cast("decimal(20,0)")), 2, 20),
        F.lit(0).cast("decimal(20,2)"),
    )


def attribute_advisors(marts: DataFrame, labels: DataFrame, memberships: DataFrame) -> DataFrame:
    """Person, name and team of each (month, advisor) at the month's date label."""
    labelled = marts.join(F.broadcast(labels), "month")
    people = people_by_code(memberships)
    with_person = labelled.join(people, labelled["cod_assessor"] == people["code"], "left").drop("code")
    teams = team_at(
        with_person.select("crm_id", F.col("data_ref").alias("at")).filter(F.col("crm_id").isNotNull()),
        memberships, extra=["nome_estrutura"],
    )
    named = with_person.join(person_names(memberships), "crm_id", "left")
    attributed = named.join(
        teams, (named["crm_id"] == teams["crm_id"]) & (named["data_ref"] == teams["at"]), "left"
    ).drop(teams["crm_id"]).drop("at", "id_estrutura")
    return attributed.select(
        "month", "data_ref", "cod_assessor", "crm_id",
        F.coalesce(F.col("nome_pessoa"), F.lit(UNKNOWN_ADVISOR)).alias("nome_assessor"),
        F.coalesce(F.col("nome_estrutura"), F.lit(NO_TEAM)).alias("nome_estrutura"),
        *MART_COLUMNS[6:],
    )


def stored_client_months(inflows: DataFrame, redemptions: DataFrame) -> DataFrame:
    """``client_month_flows``, stored once: both marts read it in several branches."""
    return store_columns(client_month_flows(stacked_flows(inflows, redemptions)))


def build_advisor_net_flow(inflows: DataFrame, redemptions: DataFrame, memberships: DataFrame) -> DataFrame:
    return advisor_mart_of(stored_client_months(inflows, redemptions), memberships)


def advisor_mart_of(client_months: DataFrame, memberships: DataFrame) -> DataFrame:
    return attribute_advisors(advisor_month_flows(client_months), month_labels(client_months), memberships)


def build_client_net_flow(inflows: DataFrame, redemptions: DataFrame, snapshots: DataFrame) -> DataFrame:
    return client_mart_of(stored_client_months(inflows, redemptions), snapshots)


def client_mart_of(client_months: DataFrame, snapshots: DataFrame) -> DataFrame:
    per_client = _with_totals(client_months)
    lifetime = client_months.groupBy("cod_xp").agg(
        F.min("first_in_month").alias("first_activity"),
        F.max("last_inflow_in_month").alias("last_inflow"),
        F.max("last_redemption_in_month").alias("last_redemption"),
    )
    registered = snapshot_positions(snapshots).groupBy(F.col("account").alias("cod_xp")).agg(
        F.min("data_cadastro").alias("registered")
    )
    joined = per_client.join(lifetime, "cod_xp", "left").join(registered, "cod_xp", "left")
    return joined.select(
        "month", "cod_xp", "cod_assessor",
        "gross_direct", "gross_transfer", "gross_total",
        "redeemed_direct", "redeemed_transfer", "redeemed_total",
        "net_direct", "net_transfer", "net_total",
        "n_inflows", "n_redemptions", "first_activity", "last_inflow", "last_redemption",
        (month_index("month") - month_index("registered")).cast("int").alias("meses_desde_cadastro"),
    )


MART_TABLES = ("flow_sheet_rows", "transfer_requests", "account_snapshots", "advisor_memberships")


class NetFlowInputs:
    """Silver facts of one landed folder, built lazily."""

    def __init__(self, spark: SparkSession, path: str):
        self.bronze = Bronze(spark, path)

    @cached_property
    def movements(self) -> DataFrame:
        """Typed movements; the parsed rows behind them are stored once (see
        ``load_movements``), so inflows and redemptions both read that copy."""
        return load_movements(self.bronze.flow_sheet_rows)

    @cached_property
    def inflows(self) -> DataFrame:
        """Silver inflows, stored once: the marts and checks read them in several branches."""
        b = self.bronze
        return store_columns(inflow_facts(self.movements, b.transfer_requests, b.account_snapshots))

    @cached_property
    def redemptions(self) -> DataFrame:
        """Silver redemptions, stored once for the same reason."""
        b = self.bronze
        return store_columns(redemption_facts(self.movements, b.transfer_requests, b.account_snapshots))

    @property
    def advisor_mart(self) -> DataFrame:
        return build_advisor_net_flow(self.inflows, self.redemptions, self.bronze.advisor_memberships)

    @property
    def client_mart(self) -> DataFrame:
        return build_client_net_flow(self.inflows, self.redemptions, self.bronze.account_snapshots)


def report_mart(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The ``advisor_mart`` or ``client_mart`` that reports read: the stored one while the landed tables are unchanged."""
    return stored_mart(spark, path, name, MART_TABLES, lambda: getattr(NetFlowInputs(spark, path), name))


# --- reports over the marts -------------------------------------------------

def reconcile_net_flow(inflows: DataFrame, redemptions: DataFrame, mart: DataFrame) -> DataFrame:
    """Per month: silver totals against the mart, and the mart's own identities."""
    dec = "decimal(22,2)"
    source = stacked_flows(inflows, redemptions).groupBy("month").agg(
        F.sum(F.when(F.col("is_inflow"), F.col("value"))).alias("source_gross"),
        F.sum(F.when(~F.col("is_inflow"), F.col("value"))).alias("source_redeemed"),
    )
    clients_ok_row = (
        (F.col("clients_depositing") == F.col("clients_only_depositing") + F.col("clients_both"))
        & (F.col("clients_redeeming") == F.col("clients_only_redeeming") + F.col("clients_both"))
    )
    marted = mart.groupBy("month").agg(
        F.sum("gross_total").alias("mart_gross"),
        F.sum("redeemed_total").alias("mart_redeemed"),
        F.sum("net_total").alias("mart_net"),
        F.count(F.lit(1)).alias("mart_rows"),
        F.bool_and(clients_ok_row).alias("clients_ok"),
    )
    both = source.join(marted, "month", "full")
    zero = F.lit(0)
    sg = F.coalesce("source_gross", zero).cast(dec)
    sr = F.coalesce("source_redeemed", zero).cast(dec)
    mg = F.coalesce("mart_gross", zero).cast(dec)
    mr = F.coalesce("mart_redeemed", zero).cast(dec)
    mn = F.coalesce("mart_net", zero).cast(dec)
    return both.select(
        "month",
        sg.alias("source_gross"), sr.alias("source_redeemed"),
        mg.alias("mart_gross"), mr.alias("mart_redeemed"), mn.alias("mart_net"),
        F.coalesce("mart_rows", F.lit(0)).cast("bigint").alias("mart_rows"),
        (sg == mg).alias("gross_ok"),
        (sr == mr).alias("redeemed_ok"),
        (F.abs(mn - mg - mr) <= F.lit(0.01)).alias("net_ok"),
        F.coalesce("clients_ok", F.lit(True)).alias("clients_ok"),
    )


def flows_by_team(mart: DataFrame) -> DataFrame:
    dec = "decimal(22,2)"
    agg = mart.groupBy("month", "nome_estrutura").agg(
        F.sum("gross_total").cast(dec).alias("gross_total"),
        F.sum("redeemed_total").cast(dec).alias("redeemed_total"),
        F.sum("net_total").cast(dec).alias("net_total"),
        F.count(F.lit(1)).alias("advisors"),
    )
    return agg.withColumn(
        "avg_net_per_advisor",
        round_half_up(F.col("net_total") / F.col("advisors").cast("decimal(20,0)"), 2, 22),
    )


def rank_advisors_by_flow(mart: DataFrame) -> DataFrame:
    """Rank with gaps (1 + advisors strictly ahead) within each month.

    The window is partitioned by month, a grain of at most a few thousand
    advisors per partition.
    """
    w = Window.partitionBy("month").orderBy(F.col("net_total").desc())
    return mart.select(
        "month", "cod_assessor", "net_total",
        F.rank().over(w).cast("int").alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy("month")).alias("advisors"),
    )


def outflow_risk(mart: DataFrame, min_depositing: int = 5) -> DataFrame:
    agg = mart.groupBy(F.year("month").cast("int").alias("ano"), "cod_assessor").agg(
        F.sum("clients_depositing").alias("depositing"),
        F.sum("clients_only_redeeming").alias("only_redeeming"),
    )
    return agg.filter(F.col("depositing") > min_depositing).withColumn(
        "risk_pct",
        round_half_up(
            F.col("only_redeeming").cast("decimal(20,0)") / F.col("depositing").cast("decimal(20,0)") * 100, 2, 18
        ),
    )


def months_missing_from(mart: DataFrame) -> DataFrame:
    """Calendar months between the mart's first and last month that have no rows."""
    months = mart.select("month").distinct()
    span = months.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).filter(F.col("lo").isNotNull())
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return calendar.join(months, "month", "left_anti")


def negative_streaks(client_mart: DataFrame, run: int = 3) -> DataFrame:
    """Accounts whose net flow is negative on ``run`` consecutive active months."""
    monthly = client_mart.groupBy("cod_xp", "month").agg(F.sum("net_total").alias("net"))
    w = Window.partitionBy("cod_xp").orderBy("month")
    negative = F.col("net") < 0
    cond = negative
    for lag in range(1, run):
        cond = cond & (F.lag("net", lag).over(w) < 0)
    flagged = monthly.withColumn("_ends_run", cond)
    return flagged.filter(F.col("_ends_run")).groupBy("cod_xp").agg(F.min("month").alias("streak_end"))


def flow_breakdown_by_advisor(movements: DataFrame) -> DataFrame:
    dec = "decimal(22,2)"
    signed = movements.filter(F.col("sinal_captacao").isin(1, -1))
    agg = signed.groupBy("cod_aai", month_start("data_ref").alias("month")).agg(
        F.sum(F.when(F.col("sinal_captacao") == 1, F.col("valor_captacao")).otherwise(0)).alias("inflow"),
        F.sum(F.when(F.col("sinal_captacao") == -1, F.abs("valor_captacao")).otherwise(0)).alias("outflow"),
        F.count(F.lit(1)).alias("movements"),
    )
    return agg.select(
        "cod_aai", "month", F.col("inflow").cast(dec).alias("inflow"),
        F.col("outflow").cast(dec).alias("outflow"),
        (F.col("inflow") - F.col("outflow")).cast(dec).alias("net"), "movements",
    )


# --- table-level jobs ---------------------------------------------------------

def inflows_fact(spark: SparkSession, path: str) -> DataFrame:
    """Silver gross inflows from movements, transfers and snapshots."""
    return NetFlowInputs(spark, path).inflows


def redemptions_fact(spark: SparkSession, path: str) -> DataFrame:
    """Silver redemptions from movements, transfers and snapshots."""
    return NetFlowInputs(spark, path).redemptions


def advisor_net_flow(spark: SparkSession, path: str) -> DataFrame:
    """Gold net flow per month and advisor, attributed to person and team."""
    return NetFlowInputs(spark, path).advisor_mart.select(*MART_COLUMNS)


def client_net_flow(spark: SparkSession, path: str) -> DataFrame:
    """Gold net flow per month, account and advisor with lifetime activity dates."""
    return NetFlowInputs(spark, path).client_mart


def net_flow_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Monthly reconciliation of the advisor mart against the silver facts."""
    inputs = NetFlowInputs(spark, path)
    return reconcile_net_flow(inputs.inflows, inputs.redemptions, inputs.advisor_mart)


def flow_by_team(spark: SparkSession, path: str) -> DataFrame:
    """Monthly flow totals and mean net per advisor for each team."""
    return flows_by_team(report_mart(spark, path, "advisor_mart"))


def advisor_flow_rank(spark: SparkSession, path: str) -> DataFrame:
    """Advisors ranked by net flow within each month."""
    return rank_advisors_by_flow(report_mart(spark, path, "advisor_mart"))


def advisor_outflow_risk(spark: SparkSession, path: str) -> DataFrame:
    """Yearly share of redeem-only clients among depositing clients per advisor."""
    return outflow_risk(report_mart(spark, path, "advisor_mart"))


def months_without_flows(spark: SparkSession, path: str) -> DataFrame:
    """Gaps in the advisor mart's monthly coverage."""
    return months_missing_from(report_mart(spark, path, "advisor_mart"))


def negative_flow_streaks(spark: SparkSession, path: str) -> DataFrame:
    """Accounts with three consecutive active months of net outflow."""
    return negative_streaks(report_mart(spark, path, "client_mart"))


def flow_breakdown(spark: SparkSession, path: str) -> DataFrame:
    """Signed inflow/outflow of loaded movements per advisor and month."""
    return flow_breakdown_by_advisor(NetFlowInputs(spark, path).movements)
