"""Organisation: lifecycle events by person and team, activations, the team tree,
membership overlaps and transfer statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators.materialize import materialize
from ledgerlake.functions.dates import half_year_start, month_index, month_start, quarter_start, year_start
from ledgerlake.functions.text import normalize_text
from ledgerlake.operators.temporal import people_by_code, team_at
from ledgerlake.sources.bronze import Bronze
from ledgerlake.sources.feeds import COMPLETED, clean_transfers

OPENED = "habilitacao"
ACTIVATED = "ativacao"
LOW_BAND, HIGH_BAND = "ate 300k", "acima de 300k"
COUNT_COLUMNS = ("opened_ate_300k", "opened_acima_300k", "activated_ate_300k", "activated_acima_300k")
HORIZONS = ("3m", "6m", "12m", "qtd", "std", "ytd")


def build_lifecycle_fact(events: DataFrame, memberships: DataFrame) -> DataFrame:
    rows = events.distinct().select(
        "data_ref", "cod_xp", F.upper(F.trim("cod_aai")).alias("cod_aai"),
        normalize_text("faixa_pl").alias("faixa_pl"), "tipo_movimentacao",
    )
    people = people_by_code(memberships)
    known = rows.join(people, rows["cod_aai"] == people["code"]).drop("code")
    teams = team_at(known.select("crm_id", F.col("data_ref").alias("at")), memberships)
    attributed = known.join(
        teams, (known["crm_id"] == teams["crm_id"]) & (known["data_ref"] == teams["at"]), "left"
    ).drop(teams["crm_id"])
    return attributed.select(
        "data_ref", "cod_xp", "cod_aai", "crm_id", "id_estrutura", "faixa_pl", "tipo_movimentacao",
    )


def build_activations(lifecycle: DataFrame) -> DataFrame:
    """Monthly opened/activated counts per person and team with person-level horizons.

    Horizons are computed once per (person, month) over all teams -- trailing
    calendar months by a range frame on the month index, to-date periods by
    partitioning on the period -- and joined back to each team row.
    """
    kind = F.trim(F.lower("tipo_movimentacao"))
    band = F.col("faixa_pl")
    low, high = band == LOW_BAND, band.isNotNull() & (band != LOW_BAND)
    events = lifecycle.filter(kind.isin(OPENED, ACTIVATED)).select(
        month_start("data_ref").alias("month"), "crm_id", "id_estrutura",
        F.when((kind == OPENED) & low, 1).otherwise(0).alias("opened_ate_300k"),
        F.when((kind == OPENED) & high, 1).otherwise(0).alias("opened_acima_300k"),
        F.when((kind == ACTIVATED) & low, 1).otherwise(0).alias("activated_ate_300k"),
        F.when((kind == ACTIVATED) & high, 1).otherwise(0).alias("activated_acima_300k"),
    )
    team_months = events.groupBy("month", "crm_id", "id_estrutura").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS])
    person_months = team_months.groupBy("month", "crm_id").agg(
        *[F.sum(c).alias(c) for c in COUNT_COLUMNS]).withColumn("_mi", month_index("month"))
    horizons = person_months
    for c in COUNT_COLUMNS:
        for n in (3, 6, 12):
            w = Window.partitionBy("crm_id").orderBy("_mi").rangeBetween(1 - n, 0)
            horizons = horizons.withColumn(f"{c}_{n}m", F.sum(c).over(w).cast("bigint"))
        for suffix, period in (("qtd", quarter_start), ("std", half_year_start), ("ytd", year_start)):
            w = (Window.partitionBy("crm_id", period("month")).orderBy("month")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
            horizons = horizons.withColumn(f"{c}_{suffix}", F.sum(c).over(w).cast("bigint"))
    horizon_cols = [f"{c}_{h}" for c in COUNT_COLUMNS for h in HORIZONS]
    return team_months.join(horizons.select("month", "crm_id", *horizon_cols), ["month", "crm_id"]).select(
        "month", "crm_id", "id_estrutura", *COUNT_COLUMNS, *horizon_cols)


def flatten_teams(spark: SparkSession, memberships: DataFrame) -> DataFrame:
    """Root, depth and path of every team reachable from a root, however deep the tree is.

    A team's parent is its smallest non-null parent id; teams on a cycle, or
    below one, never connect to a root and are left out.

    Every team starts with a path of itself.  Each round joins a path to the
    path of the team above it, which doubles the length of all paths, until a
    round brings no further team to its root.
    """
    ids = memberships.select(F.col("id_estrutura").alias("node"))
    parents = memberships.select(F.col("estrutura_pai").alias("node"))
    nodes = ids.union(parents).filter(F.col("node").isNotNull()).distinct()
    edges = memberships.filter(F.col("id_estrutura").isNotNull()).groupBy(
        F.col("id_estrutura").alias("node")).agg(
        F.min("estrutura_pai").alias("above"), F.min("nome_estrutura").alias("nome_estrutura"))
    paths = materialize(nodes.join(edges, "node", "left").select(
        "node", "above", F.col("node").alias("root_id"), F.lit(0).alias("depth"), F.col("node").cast("string").alias("path"), "nome_estrutura"))
    complete, before = paths.filter("above IS NULL").count(), 0
    while complete > before:
        upper = paths.select(F.col("node").alias("above"), F.col("above").alias("_above"), F.col("root_id").alias("_root"),
                             F.col("depth").alias("_depth"), F.col("path").alias("_path"))
        longer = paths.filter("above IS NOT NULL").join(upper, "above").select(
            "node", F.col("_above").alias("above"), F.col("_root").alias("root_id"), (F.col("depth") + F.col("_depth") + 1).alias("depth"),
            F.concat("_path", F.lit(">"), "path").alias("path"), "nome_estrutura")
        paths = materialize(paths.filter("above IS NULL").unionByName(longer))
        complete, before = paths.filter("above IS NULL").count(), complete
    return paths.filter("above IS NULL").select(
        F.col("node").cast("bigint").alias("id_estrutura"), F.col("root_id").cast("bigint").alias("root_id"),
        F.col("depth").cast("int").alias("depth"), "path", "nome_estrutura",
    )


def overlapping_memberships(memberships: DataFrame) -> DataFrame:
    """Pairs of one person's distinct membership rows whose intervals share a day.

    Output-sensitive sweep instead of a self-join over all pairs: intervals are
    numbered by start within each person; a running count of starts at each
    interval's end gives the last interval that can overlap it, and only the
    positions in between are generated and looked up.
    """
    rows = memberships.distinct()
    order = [F.col("data_entrada").asc(), F.col("id_estrutura").asc_nulls_last(),
             F.col("data_saida").asc_nulls_last(), F.col("cod_aai").asc_nulls_last(),
             F.col("nome_pessoa").asc_nulls_last(), F.col("assessor_nivel").asc_nulls_last(),
             F.col("nome_estrutura").asc_nulls_last(), F.col("estrutura_pai").asc_nulls_last()]
    numbered = rows.withColumn("_pos", F.row_number().over(Window.partitionBy("crm_id").orderBy(*order)))
    starts = numbered.select("crm_id", F.col("data_entrada").alias("_d"), F.lit(0).alias("_kind"),
                             F.lit(None).cast("int").alias("_pos"))
    probes = numbered.select("crm_id", F.col("data_saida").alias("_d"), F.lit(1).alias("_kind"), "_pos")
    sweep = starts.unionByName(probes)
    w = (Window.partitionBy("crm_id").orderBy(F.col("_d").asc_nulls_last(), "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    reach = sweep.withColumn("_last", F.count_if(F.col("_kind") == 0).over(w)).filter(F.col("_kind") == 1)
    a = numbered.alias("a").join(reach.select("crm_id", "_pos", "_last").alias("r"), ["crm_id", "_pos"])
    candidates = a.select(
        "crm_id", F.col("_pos").alias("a_pos"),
        F.explode(F.sequence(F.col("_pos") + 1, F.greatest(F.col("_last").cast("int"), F.col("_pos") + 1)))
        .alias("b_pos"),
        F.col("id_estrutura").alias("a_estrutura"), F.col("data_entrada").alias("a_entrada"),
        F.col("data_saida").alias("a_saida"), F.col("_last"),
    ).filter(F.col("b_pos") <= F.col("_last"))
    b = numbered.select("crm_id", F.col("_pos").alias("b_pos"), F.col("id_estrutura").alias("b_estrutura"),
                        F.col("data_entrada").alias("b_entrada"), F.col("data_saida").alias("b_saida"))
    pairs = candidates.join(b, ["crm_id", "b_pos"])
    overlap = ((F.col("b_saida").isNull() | (F.col("a_entrada") <= F.col("b_saida")))
               & (F.col("a_saida").isNull() | (F.col("b_entrada") <= F.col("a_saida"))))
    return pairs.filter(overlap).select(
        "crm_id", "a_estrutura", "a_entrada", "a_saida", "b_estrutura", "b_entrada", "b_saida")


def transfer_counts(transfers: DataFrame) -> DataFrame:
    """Gains, losses, requests, approval rate and days to approve per advisor code.

    Each request is split into its origin and destination roles and counted in
    one aggregation keyed by advisor code.
    """
    rows = clean_transfers(transfers).distinct()
    done = F.col("status") == COMPLETED
    roles = rows.select(
        F.explode(F.array(
            F.struct(F.col("cod_aai_destino").alias("cod_aai"), F.lit(True).alias("incoming")),
            F.struct(F.col("cod_aai_origem").alias("cod_aai"), F.lit(False).alias("incoming")),
        )).alias("r"), done.alias("done"), "data_solicitacao", "data_transferencia",
    ).select("r.*", "done", "data_solicitacao", "data_transferencia").filter(F.col("cod_aai").isNotNull())
    gain = F.col("incoming") & F.col("done")
    agg = roles.groupBy("cod_aai").agg(
        F.count_if(F.col("incoming")).alias("requests"),
        F.count_if(gain).alias("gains"),
        F.count_if(~F.col("incoming") & F.col("done")).alias("losses"),
        F.avg(F.when(gain, F.datediff("data_transferencia", "data_solicitacao"))).cast("double").alias("avg_days"),
    )
    return agg.select(
        "cod_aai", "requests", "gains", "losses", (F.col("gains") - F.col("losses")).alias("net"),
        F.when(F.col("requests") > 0, F.col("gains") / F.col("requests")).alias("approval_rate"), "avg_days",
    )


def transfer_routes(transfers: DataFrame) -> DataFrame:
    """Clients with more than one completed transfer: the advisors they passed through, in order.

    A transfer counts once however often it was loaded.  ``went_back`` tells
    whether a client came to an advisor that an earlier transfer had left.
    """
    done = clean_transfers(transfers).filter((F.col("status") == COMPLETED) & F.col("cod_xp").isNotNull()).drop("data_carga", "status").distinct()
    order = F.struct("data_solicitacao", "data_transferencia", F.col("cod_aai_origem").alias("origin"), F.col("cod_aai_destino").alias("destination"))
    clients = done.groupBy("cod_xp").agg(
        F.count(F.lit(1)).alias("transfers"), F.min("data_solicitacao").alias("first_request"), F.max("data_solicitacao").alias("last_request"),
        F.sort_array(F.collect_list(order)).alias("steps")).filter(F.col("transfers") > 1)
    advisor = lambda step, side: F.coalesce(step[side], F.lit(""))
    route = F.transform("steps", lambda s: F.concat(advisor(s, "origin"), F.lit("->"), advisor(s, "destination")))
    left_before = lambda s, at: F.exists(F.slice("steps", 1, at), lambda earlier: F.coalesce(earlier["origin"] == s["destination"], F.lit(False)))
    return clients.select("cod_xp", "transfers", "first_request", "last_request", F.array_join(route, ", ").alias("route"),
                          F.exists(F.transform("steps", left_before), lambda again: again).alias("went_back"))


def activation_funnel(events: DataFrame) -> DataFrame:
    """Opened accounts by month and wealth band: how many become active, how fast, and how many leave.

    An account opens once, on its earliest opening day; activations and churns
    before that day do not count.
    """
    rows = events.select(F.trim("cod_xp").alias("account"), normalize_text("tipo_movimentacao").alias("kind"), normalize_text("faixa_pl").alias("faixa"), "data_ref")
    account = Window.partitionBy("account")
    opened = rows.withColumn("opening", F.min(F.when(F.col("kind") == OPENED, F.col("data_ref"))).over(account)).filter(
        F.col("data_ref") >= F.col("opening"))
    first = lambda kind: F.min(F.when(F.col("kind") == kind, F.col("data_ref")))
    has_high = F.max(F.when(F.col("data_ref") == F.col("opening"), F.col("faixa") != LOW_BAND))  # null without any band
    accounts = opened.groupBy("account", "opening").agg(F.when(has_high, HIGH_BAND).when(~has_high, LOW_BAND).alias("band"), first(ACTIVATED).alias("activation"), first("evasao").alias("churn"))
    days = F.datediff("activation", "opening")
    return accounts.groupBy(month_start("opening").alias("month"), "band").agg(
        F.count(F.lit(1)).alias("opened"), F.count_if(days <= 30).alias("activated_30d"), F.count_if(days <= 90).alias("activated_90d"),
        F.count("activation").alias("activated"), F.count("churn").alias("churned"), F.median(days).alias("median_days"))


# --- table-level jobs ---------------------------------------------------------

def client_transfer_routes(spark: SparkSession, path: str) -> DataFrame:
    """Clients who changed advisor more than once, with their route."""
    return transfer_routes(Bronze(spark, path).transfer_requests)


def account_activation_funnel(spark: SparkSession, path: str) -> DataFrame:
    """Opened, activated and lost accounts per opening month and wealth band."""
    return activation_funnel(Bronze(spark, path).account_events)


def lifecycle_fact(spark: SparkSession, path: str) -> DataFrame:
    """Lifecycle events attributed to the advisor's person and team on the event date."""
    b = Bronze(spark, path)
    return build_lifecycle_fact(b.account_events, b.advisor_memberships)


def advisor_activations(spark: SparkSession, path: str) -> DataFrame:
    """Monthly opened and activated accounts per person and team with horizons."""
    b = Bronze(spark, path)
    return build_activations(build_lifecycle_fact(b.account_events, b.advisor_memberships))


def team_hierarchy(spark: SparkSession, path: str) -> DataFrame:
    """The team tree flattened to root, depth and path."""
    return flatten_teams(spark, Bronze(spark, path).advisor_memberships)


def membership_overlaps(spark: SparkSession, path: str) -> DataFrame:
    """Overlapping team intervals of the same person."""
    return overlapping_memberships(Bronze(spark, path).advisor_memberships)


def transfer_statistics(spark: SparkSession, path: str) -> DataFrame:
    """Transfer gains, losses and approval statistics per advisor."""
    return transfer_counts(Bronze(spark, path).transfer_requests)
