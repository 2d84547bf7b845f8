"""Goal scorecards: realized values from stored formulas, attainment and the views on it.

Realized values come from the indicator catalog's formulas, ``AGG(metric)``
with ``AGG`` one of SUM, AVG, COUNT, MIN, MAX and LAST (the value at the
latest date of the month), evaluated with native
aggregates over person-month metrics taken from the marts (net flow, NPS,
activations, lifecycle, wealth, revenue, returns against the benchmark).  A
formula that does not parse or names an unknown metric flags its rows and the
run continues.  Only the small catalog of CARD codes reaches the driver (for
the pivot's column list).
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerlake.functions.dates import month_index, month_start
from ledgerlake.operators.materialize import materialize
from ledgerlake.operators.rows import latest_per_key
from ledgerlake.operators.stored_marts import stored_mart
from ledgerlake.operators.temporal import people_by_code
from ledgerlake.plans.advisor_metrics import ASSET_CLASSES
from ledgerlake.plans.goals import CARD, DEFAULT_AS_OF, GoalTables
from ledgerlake.plans.net_flow import MART_TABLES, NetFlowInputs
from ledgerlake.plans.org import build_activations, build_lifecycle_fact
from ledgerlake.plans.returns import benchmark_comparison, build_client_returns, monthly_benchmark
from ledgerlake.plans.surveys import build_advisor_nps, build_survey_fact
from ledgerlake.plans.wealth import build_client_wealth_monthly
from ledgerlake.sources.feeds import latest_rates

FORMULA = r"^\s*(?i)(SUM|AVG|COUNT|MIN|MAX|LAST)\s*\(\s*([A-Za-z_][A-Za-z0-9_]*)\s*\)\s*$"
# Attainment bands (percent): lower bounds and labels, highest first.
STATUS_BANDS = ((120, "exceeded"), (100, "met"), (80, "partial"))
BELOW = "below"
SCORE_CLASSES = ((120, "exceptional"), (100, "achieved"), (80, "partial"))
MIN_CARD_WEIGHT = 99
# Star rating of a weighted score: lower bounds for 5..1 stars.
STAR_BOUNDS = ((120, 5), (100, 4), (90, 3), (80, 2), (50, 1))
TREND_THRESHOLD = 5.0
ANOMALY_ERROR = (-100, 500)
ANOMALY_WARNING = (-50, 300)
# Measures that formulas may name.
METRICS = (
    "captacao_liquida", "captacao_bruta", "resgates", "nps_assessor", "taxa_resposta_nps", "patrimonio_custodia",
    "share_of_wallet", "receita_mes", "rentab_acima_cdi", "ativacoes_300k", "habilitacoes", "evasoes",
    "ticket_medio", "clientes_ativos", "diversificacao",
)
METRIC_TABLES = (*MART_TABLES, "account_events", "survey_invites", "survey_answers", "return_reports", "cdi_daily")
# Measures whose monthly value is itself a number of events.
COUNTED_METRICS = ("ativacoes_300k", "habilitacoes", "evasoes")
CARD_KEYS = ["crm_id", "indicator_code", "period_start"]


def _bands(value: Column, bands, otherwise) -> Column:
    expr = None
    for bound, label in bands:
        cond = value >= bound
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(value.isNotNull(), expr.otherwise(otherwise))


def books_by_day(snapshots: DataFrame, people: DataFrame) -> DataFrame:
    """Active clients and mean number of asset classes held, per person and day; a row that was delivered twice counts once.

    Rows are told apart by two hashes of all their cells, so that only the cells counted here are shuffled.
    """
    cells = [part for c in snapshots.columns for part in (F.col(c).isNull(), F.col(c))]
    held = sum(F.when(F.col(c) > 0, 1).otherwise(0) for c in ASSET_CLASSES)
    rows = snapshots.select(
        F.upper(F.trim("cod_aai")).alias("_aai"), F.col("data_ref").alias("at"), F.when(F.col("status_cliente"), F.trim("cod_xp")).alias("_active"),
        held.alias("_held"), F.xxhash64(*cells).alias("_h1"), F.xxhash64(F.lit(1), *cells).alias("_h2")).distinct()
    return rows.join(people, rows["_aai"] == people["code"]).groupBy("crm_id", "at").agg(
        F.countDistinct("_active").cast("double").alias("clientes_ativos"), F.avg("_held").alias("diversificacao"))


def person_month_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Long table ``(crm_id, month, metric, value, events)`` of the measures formulas may use.

    ``events`` is what ``COUNT`` adds up: the events behind a counted measure, else one a value.
    """
    g = GoalTables(spark, path)
    b = g.bronze
    people = people_by_code(b.advisor_memberships)

    def by_advisor(df: DataFrame, code: str, columns: dict[str, Column]) -> DataFrame:
        source = df.drop("crm_id") if "crm_id" in df.columns else df
        rows = source.join(people, source[code] == people["code"])
        return rows.select("crm_id", "month", F.explode(F.array(*[
            F.struct(F.lit(name).alias("metric"), expr.cast("double").alias("value"))
            for name, expr in columns.items()])).alias("m")).select("crm_id", "month", "m.*")

    mart = NetFlowInputs(spark, path).advisor_mart
    flows = by_advisor(mart, "cod_assessor", {
        "captacao_liquida": F.col("net_total"), "captacao_bruta": F.col("gross_total"),
        "resgates": F.abs("redeemed_total"), "ticket_medio": F.col("avg_inflow_ticket")})
    nps = by_advisor(build_advisor_nps(build_survey_fact(b.survey_invites, b.survey_answers), b.advisor_memberships)
                     .filter(F.col("nps_mes").isNotNull() | F.col("response_rate").isNotNull()),
                     "cod_assessor", {"nps_assessor": F.col("nps_mes") * 100,
                                      "taxa_resposta_nps": F.col("response_rate") * 100})
    wealth = build_client_wealth_monthly(b.account_snapshots)
    books = wealth.groupBy("cod_aai", "month").agg(
        F.sum("custody").alias("custody"), F.avg("share_pct").alias("share"))
    book = by_advisor(books, "cod_aai", {"patrimonio_custodia": F.col("custody"),
                                         "share_of_wallet": F.col("share")})
    revenue = b.account_snapshots.groupBy(F.upper(F.trim("cod_aai")).alias("cod_aai"),
                                          month_start("data_ref").alias("month")).agg(
        F.sum("receita_mes").alias("revenue"))
    revenue = by_advisor(revenue, "cod_aai", {"receita_mes": F.col("revenue")})
    clients = books_by_day(b.account_snapshots, people).unpivot(["crm_id", "at"], ["clientes_ativos", "diversificacao"], "metric", "value").select(
        "crm_id", month_start("at").alias("month"), "metric", "value", "at")
    vs_bench = benchmark_comparison(b.account_snapshots, build_client_returns(b.return_reports),
                                    monthly_benchmark(latest_rates(b.cdi_daily)))
    bench = by_advisor(vs_bench, "cod_assessor", {"rentab_acima_cdi": F.col("share_above") * 100})
    lifecycle = build_lifecycle_fact(b.account_events, b.advisor_memberships)
    acts = build_activations(lifecycle).groupBy("crm_id", "month").agg(
        F.sum("activated_acima_300k").alias("a"), F.sum(F.col("opened_ate_300k") + F.col("opened_acima_300k")).alias("o"))
    activity = acts.select("crm_id", "month", F.explode(F.array(
        F.struct(F.lit("ativacoes_300k").alias("metric"), F.col("a").cast("double").alias("value")),
        F.struct(F.lit("habilitacoes").alias("metric"), F.col("o").cast("double").alias("value")),
    )).alias("m")).select("crm_id", "month", "m.*")
    churn = lifecycle.filter(F.lower(F.trim("tipo_movimentacao")) == "evasao").groupBy(
        "crm_id", month_start("data_ref").alias("month")).agg(F.count(F.lit(1)).cast("double").alias("value")) \
        .select("crm_id", "month", F.lit("evasoes").alias("metric"), "value")
    measures = (flows.unionByName(nps).unionByName(book).unionByName(revenue).unionByName(bench)
                .unionByName(activity).unionByName(churn).unionByName(clients, allowMissingColumns=True))
    return with_events(measures)


def with_events(measures: DataFrame) -> DataFrame:
    """Adds what ``COUNT`` adds up, and the date ``at`` that ``LAST`` goes by: the month, unless a measure has dates of its own."""
    own = F.col("at") if "at" in measures.columns else F.lit(None)
    measures = measures.withColumn("at", F.coalesce(own, F.col("month")))
    one_each = F.when(F.col("value").isNotNull(), 1.0).otherwise(0.0)
    return measures.withColumn("events", F.when(F.col("metric").isin(*COUNTED_METRICS), F.col("value")).otherwise(one_each))


def card_keys(weights: DataFrame, targets: DataFrame) -> DataFrame:
    """Every (person, indicator, month) with an assignment in force or a target."""
    return weights.select(*CARD_KEYS).unionByName(targets.select(*CARD_KEYS)).distinct()


def evaluate_indicators(catalog: DataFrame, keys: DataFrame, metrics: DataFrame) -> DataFrame:
    """Realized value of every (person, indicator, month) in ``keys``, from each formula."""
    parsed = catalog.select(
        "indicator_code", "formula",
        F.upper(F.regexp_extract("formula", FORMULA, 1)).alias("_func"),
        F.lower(F.regexp_extract("formula", FORMULA, 2)).alias("_metric"))
    error = (F.when(F.coalesce("_func", F.lit("")) == "", "unsupported formula")
             .when(~F.col("_metric").isin(*METRICS), "unknown metric"))
    catalog_checked = parsed.withColumn("error", error)
    values = metrics.join(catalog_checked.filter(F.col("error").isNull()).select("indicator_code", "_metric", "_func"),
                          metrics["metric"] == F.col("_metric"))
    v = F.col("value")
    realized = values.groupBy("crm_id", "indicator_code", F.col("month").alias("period_start"), "_func").agg(
        F.sum(v).alias("_sum"), F.avg(v).alias("_avg"), F.sum("events").alias("_count"),
        F.min(v).alias("_min"), F.max(v).alias("_max"),
        F.max_by(v, "at").alias("_last"))
    func = F.col("_func")
    pick = (F.when(func == "SUM", F.col("_sum")).when(func == "AVG", F.col("_avg"))
            .when(func == "COUNT", F.col("_count")).when(func == "MIN", F.col("_min"))
            .when(func == "MAX", F.col("_max")).when(func == "LAST", F.col("_last")))
    realized = realized.select("crm_id", "indicator_code", "period_start", pick.alias("realized_value"))
    rows = keys.select(*CARD_KEYS).join(
        catalog_checked.select("indicator_code", "formula", "error"), "indicator_code", "left").join(
        realized, CARD_KEYS, "left")
    return rows.select("crm_id", "indicator_code", "period_start", "formula", "realized_value",
                       F.col("error").isNotNull().alias("has_error"), "error")


def weights_by_month(history: DataFrame) -> DataFrame:
    """Weight and team in force for each (person, indicator, month of its quarter)."""
    months = history.select("*", F.explode(F.sequence(
        F.make_date("ano", (F.col("trimestre") - 1) * 3 + 1, F.lit(1)),
        F.make_date("ano", F.col("trimestre") * 3, F.lit(1)),
        F.expr("INTERVAL 1 MONTH"))).alias("period_start"))
    in_force = months.filter((F.col("valid_from") <= F.last_day("period_start"))
                             & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("period_start"))))
    latest = latest_per_key(in_force, CARD_KEYS,
                            [F.col("valid_from").desc(), F.col("weight").desc_nulls_last()])
    return latest.select(*CARD_KEYS, "weight", "id_estrutura")


def score_attainment(realized: DataFrame, targets: DataFrame, weights: DataFrame, dimension: DataFrame) -> DataFrame:
    """Attainment of every realized row.  A row without a target has no attainment, one without an
    assignment in force no weight; its team is then the target's."""
    goal = targets.select(*CARD_KEYS, "valor_meta", F.col("id_estrutura").alias("_target_team"))
    rows = realized.join(goal, CARD_KEYS, "left").join(weights, CARD_KEYS, "left").join(
        dimension.select("indicator_code", "indicator_type", "is_inverted"), "indicator_code", "left").withColumn(
        "id_estrutura", F.coalesce("id_estrutura", "_target_team"))
    ratio = F.col("realized_value") / F.when(F.col("valor_meta") != 0, F.col("valor_meta").cast("double"))
    attainment = F.when(F.coalesce(F.col("is_inverted"), F.lit(False)), (F.lit(2.0) - ratio) * 100).otherwise(ratio * 100)
    is_card = F.coalesce(F.col("indicator_type") == CARD, F.lit(False))
    out = rows.withColumn("attainment", F.round(attainment, 4))
    return out.select(
        "crm_id", "indicator_code", "period_start", "indicator_type", "id_estrutura",
        F.col("valor_meta").cast("double").alias("target_value"), "realized_value", "attainment",
        F.col("weight").cast("double").alias("weight"),
        F.when(is_card, F.round(F.col("attainment") * F.col("weight") / 100, 4)).alias("weighted"),
        _bands(F.col("attainment"), STATUS_BANDS, BELOW).alias("status"),
        F.coalesce(F.col("is_inverted"), F.lit(False)).alias("is_inverted"), "has_error",
    )


def pivot_cards(cards: DataFrame, codes: list[str]) -> DataFrame:
    card_rows = cards.filter(F.col("indicator_type") == CARD)
    return card_rows.groupBy("crm_id", "period_start").pivot("indicator_code", codes).agg(
        F.first("realized_value").alias("realized"), F.first("target_value").alias("target"),
        F.first("attainment").alias("attainment"), F.first("weighted").alias("weighted"))


def total_scores(cards: DataFrame) -> DataFrame:
    """Weighted score of each person and month whose CARD weights reach 99.

    The percentile compares people with a score; without one it is NULL.
    """
    card = F.col("indicator_type") == CARD
    agg = cards.groupBy("crm_id", "period_start").agg(
        F.sum(F.when(card, F.col("weight"))).alias("card_weight"),
        F.sum(F.when(card, F.col("weighted"))).alias("_score"),
        F.count_if(F.col("status") == "exceeded").alias("n_exceeded"),
        F.count_if(F.col("status") == "met").alias("n_met"),
        F.count_if(F.col("status") == "partial").alias("n_partial"),
        F.count_if(F.col("status") == BELOW).alias("n_below"),
        F.avg("attainment").alias("mean_attainment"),
        F.stddev_samp("attainment").alias("spread_attainment"),
        F.max("id_estrutura").alias("id_estrutura"),
    )
    scored = agg.filter(F.col("card_weight") >= MIN_CARD_WEIGHT).withColumn("score", F.round("_score", 4)).drop("_score")
    w = Window.partitionBy("period_start", F.col("score").isNull()).orderBy("score")
    return scored.withColumn("score_class", _bands(F.col("score"), SCORE_CLASSES, BELOW)).withColumn(
        "percentile", F.when(F.col("score").isNotNull(), F.percent_rank().over(w)))


def _rank_labels(df: DataFrame, partition: list[str], metric: str, scope: str, scope_key: Column) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(F.col(metric).desc())
    n = F.count(F.lit(1)).over(Window.partitionBy(*partition))
    ranked = df.filter(F.col(metric).isNotNull()).select(
        "crm_id", "period_start", F.lit(scope).alias("scope"), scope_key.cast("string").alias("scope_key"),
        F.col(metric).alias("value"), F.rank().over(w).alias("rank"), n.alias("of"))
    label = (F.when(F.col("rank") <= 3, "top 3").when(F.col("rank") <= 10, "top 10")
             .when(F.col("rank") <= F.ceil(F.col("of") * 0.25), "Q1")
             .when(F.col("rank") <= F.ceil(F.col("of") * 0.5), "Q2")
             .when(F.col("rank") <= F.ceil(F.col("of") * 0.75), "Q3").otherwise("Q4"))
    return ranked.withColumn("position", F.concat_ws("/", "rank", "of")).withColumn("label", label)


def rank_people(cards: DataFrame, scores: DataFrame) -> DataFrame:
    overall = _rank_labels(scores, ["period_start"], "score", "overall", F.lit(None))
    team = _rank_labels(scores, ["period_start", "id_estrutura"], "score", "team", F.col("id_estrutura"))
    indicator = _rank_labels(cards, ["period_start", "indicator_code"], "attainment", "indicator",
                             F.col("indicator_code"))
    return overall.unionByName(team).unionByName(indicator)


def months_of_person(first: int, last: int = 0) -> WindowSpec:
    """The person's rows from ``first`` to ``last`` calendar months away; missing months are not skipped over."""
    return Window.partitionBy("crm_id").orderBy(month_index("period_start")).rangeBetween(first, last)


def dashboard_rows(scores: DataFrame, memberships: DataFrame, as_of: dt.date) -> DataFrame:
    joined_start = memberships.groupBy(F.upper(F.trim("crm_id")).alias("_p")).agg(F.min("data_entrada").alias("_since"))
    out = scores.withColumn("score_last_month", F.max("score").over(months_of_person(-1, -1))).withColumn(
        "score_last_year", F.max("score").over(months_of_person(-12, -12))).join(
        joined_start, F.upper(scores["crm_id"]) == joined_start["_p"], "left")
    stars = F.lit(0)
    for bound, n in reversed(STAR_BOUNDS):
        stars = F.when(F.col("score") >= bound, n).otherwise(stars)
    return out.select(
        "crm_id", "period_start", "id_estrutura", "score", "score_class", "score_last_month", "score_last_year",
        (F.floor(F.months_between("period_start", "_since"))).cast("int").alias("tenure_months"),
        (F.col("period_start") == F.lit(dt.date(as_of.year, as_of.month, 1))).alias("is_current_period"),
        F.when(F.col("score").isNotNull(), stars).alias("stars"),
    )


def trend_rows(scores: DataFrame) -> DataFrame:
    """Means over the last 3 and 12 calendar months, growth against the month and the year before, and rank."""
    def growth(months: int) -> Column:
        before = F.max("score").over(months_of_person(-months, -months))
        return F.when(before > 0, (F.col("score") / before - 1) * 100)

    out = scores.select(
        "crm_id", "period_start", "score",
        F.avg("score").over(months_of_person(-2)).alias("mean_3m"),
        F.avg("score").over(months_of_person(-11)).alias("mean_12m"),
        growth(1).alias("growth_mom"),
        growth(12).alias("growth_yoy"),
        F.rank().over(Window.partitionBy("crm_id").orderBy(F.col("score").desc_nulls_last())).alias("all_time_rank"),
    )
    trend = (F.when(F.col("growth_mom") > TREND_THRESHOLD, "up").when(F.col("growth_mom") < -TREND_THRESHOLD, "down")
             .when(F.col("growth_mom").isNotNull(), "stable"))
    return out.withColumn("trend", trend)


def assigned_people(feed: DataFrame, months: DataFrame, as_of: dt.date) -> DataFrame:
    """People of the typed assignment sheet in each of ``months`` that an assignment of theirs covers, whether or not it could be loaded."""
    until = F.least(F.coalesce("valid_to", F.lit(as_of)), F.lit(as_of))
    covered = feed.filter(F.col("valid_from") <= until).select(F.col("codigo_assessor_crm").alias("crm_id"), F.explode(F.sequence(
        month_start("valid_from"), month_start(until), F.expr("INTERVAL 1 MONTH"))).alias("period_start")).distinct()
    return covered.join(F.broadcast(months), "period_start", "left_semi")


def validate_cards(cards: DataFrame, expected: DataFrame) -> DataFrame:
    """Eight checks on scorecard rows, one finding per problem.

    ``expected`` lists the people who should have a card, by month.
    """
    null_s = F.lit(None).cast("string")

    def finding(df, check, severity, code, date, detail):
        return df.select(F.lit(check).alias("check"), "crm_id", code.alias("indicator_code"),
                         date.alias("period_start"), severity.alias("severity"), detail.cast("string").alias("detail"))

    person = F.upper(F.trim("crm_id"))
    carded = cards.select(person.alias("crm_id"), "period_start").distinct()
    absent = expected.select(person.alias("crm_id"), "period_start").distinct().join(carded, ["crm_id", "period_start"], "left_anti")
    missing = finding(absent, "missing_person", F.lit("ERROR"), null_s, F.col("period_start"), F.lit(None))
    card = cards.filter(F.col("indicator_type") == CARD)
    sums = card.groupBy("crm_id", "period_start").agg(F.sum("weight").alias("_w")).filter(F.abs(F.col("_w") - 100) > 0.01)
    weight_sum = finding(sums, "weight_sum", F.lit("ERROR"), null_s, F.col("period_start"), F.col("_w"))
    null_value = finding(card.filter(F.col("realized_value").isNull() & ~F.col("has_error")), "null_card_value", F.lit("WARNING"),
                         F.col("indicator_code"), F.col("period_start"), F.lit(None))
    no_target = finding(card.filter(F.col("target_value").isNull() | (F.col("target_value") == 0)), "missing_target",
                        F.lit("ERROR"), F.col("indicator_code"), F.col("period_start"), F.col("target_value"))
    a = F.col("attainment")
    anomaly_sev = (F.when((a < ANOMALY_ERROR[0]) | (a > ANOMALY_ERROR[1]), "ERROR")
                   .when((a < ANOMALY_WARNING[0]) | (a > ANOMALY_WARNING[1]), "WARNING"))
    anomaly = finding(cards.withColumn("_sev", anomaly_sev).filter(F.col("_sev").isNotNull()), "anomaly",
                      F.col("_sev"), F.col("indicator_code"), F.col("period_start"), a)
    formula = finding(cards.filter(F.col("has_error")), "formula_error", F.lit("ERROR"), F.col("indicator_code"),
                      F.col("period_start"), F.lit(None))
    wrong = finding(card.filter(F.abs(F.col("weighted") - F.col("attainment") * F.col("weight") / 100) > 0.01),
                    "wrong_weighted_value", F.lit("WARNING"), F.col("indicator_code"), F.col("period_start"),
                    F.col("weighted"))
    dups = finding(cards.groupBy("crm_id", "indicator_code", "period_start").agg(F.count(F.lit(1)).alias("_n"))
                   .filter(F.col("_n") > 1), "duplicate", F.lit("ERROR"), F.col("indicator_code"),
                   F.col("period_start"), F.col("_n"))
    return (missing.unionByName(weight_sum).unionByName(null_value).unionByName(no_target).unionByName(anomaly)
            .unionByName(formula).unionByName(wrong).unionByName(dups))


def rescale_weights(cards: DataFrame) -> DataFrame:
    """Fix for the weight-sum check: CARD weights scaled to total 100, weighted values recomputed."""
    card = F.col("indicator_type") == CARD
    total = F.sum(F.when(card, F.col("weight"))).over(Window.partitionBy("crm_id", "period_start"))
    scaled = F.when(card & (total > 0), F.col("weight") * 100 / total).otherwise(F.col("weight"))
    out = cards.withColumn("weight", scaled)
    return out.withColumn("weighted", F.when(card, F.round(F.col("attainment") * F.col("weight") / 100, 4)))


def managers(memberships: DataFrame, as_of: dt.date) -> DataFrame:
    """People who lead a team on ``as_of``: memberships in force without an advisor code."""
    day = F.lit(as_of)
    return memberships.filter(
        F.col("cod_aai").isNull() & (F.col("data_entrada") <= day)
        & (F.col("data_saida").isNull() | (F.col("data_saida") >= day))
    ).select(F.upper(F.trim("crm_id")).alias("manager"), "id_estrutura").distinct()


def visible_rows(cards: DataFrame, memberships: DataFrame, viewer: str | None, as_of: dt.date) -> DataFrame:
    """Rows a viewer may see: executives (``viewer=None``) see all, managers the rows of the teams
    they lead on ``as_of``, and everyone their own rows.  A filter, not access control."""
    if viewer is None:
        return cards
    me = F.lit(viewer.strip().upper())
    led = managers(memberships, as_of).filter(F.col("manager") == me).select("id_estrutura", F.lit(True).alias("_led"))
    seen = (F.upper(F.trim("crm_id")) == me) | F.col("_led").isNotNull()
    return cards.join(led, "id_estrutura", "left").filter(seen).select(*cards.columns)


class Scorecards:
    """Scorecard tables of one landed folder."""

    def __init__(self, spark: SparkSession, path: str, as_of: dt.date = DEFAULT_AS_OF):
        self.spark, self.path, self.as_of = spark, path, as_of
        self.goals = GoalTables(spark, path, as_of)

    @cached_property
    def metrics(self) -> DataFrame:
        """Person-month metrics: every scorecard view reads the stored ones while the landed tables are unchanged."""
        return stored_mart(self.spark, self.path, "person_metrics", METRIC_TABLES, lambda: person_month_metrics(self.spark, self.path))

    @cached_property
    def weights(self) -> DataFrame:
        return weights_by_month(self.goals.history)

    @cached_property
    def realized(self) -> DataFrame:
        return evaluate_indicators(self.goals.dimension, card_keys(self.weights, self.goals.targets), self.metrics)

    @cached_property
    def cards(self) -> DataFrame:
        """Scored rows, stored once: ranks, pivots and checks read them several times."""
        return materialize(score_attainment(self.realized, self.goals.targets, self.weights, self.goals.dimension))

    @cached_property
    def scores(self) -> DataFrame:
        return total_scores(self.cards)


def indicator_realized_values(spark: SparkSession, path: str) -> DataFrame:
    """Realized value per person, indicator and month from each stored formula."""
    return Scorecards(spark, path).realized


def scorecard_attainment(spark: SparkSession, path: str) -> DataFrame:
    """Attainment per person, indicator and month with weights and status bands."""
    return Scorecards(spark, path).cards


def scorecard_pivot(spark: SparkSession, path: str) -> DataFrame:
    """One row per person and month with columns per CARD indicator."""
    s = Scorecards(spark, path)
    codes = sorted(r[0] for r in s.goals.dimension.filter(F.col("indicator_type") == CARD)
                   .select("indicator_code").collect())
    return pivot_cards(s.cards, codes)


def weighted_score(spark: SparkSession, path: str) -> DataFrame:
    """Total weighted score per person and month where CARD weights reach 99."""
    return Scorecards(spark, path).scores


def scorecard_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Ranks overall, within team and per indicator with top/quartile labels."""
    s = Scorecards(spark, path)
    return rank_people(s.cards, s.scores)


def scorecard_dashboard(spark: SparkSession, path: str) -> DataFrame:
    """Scores with previous month and year, tenure, current-period flag and stars."""
    s = Scorecards(spark, path)
    return dashboard_rows(s.scores, s.goals.bronze.advisor_memberships, s.as_of)


def scorecard_trend(spark: SparkSession, path: str) -> DataFrame:
    """Per person moving means, growth, trend label and rank of each month."""
    return trend_rows(Scorecards(spark, path).scores)


def scorecard_validation(spark: SparkSession, path: str) -> DataFrame:
    """Eight data-quality checks on the scorecard rows."""
    s = Scorecards(spark, path)
    months = s.cards.select("period_start").distinct()
    return validate_cards(s.cards, assigned_people(s.goals.assignments_feed, months, s.as_of))


def scorecard_visibility(spark: SparkSession, path: str, viewer: str | None = None) -> DataFrame:
    """Scorecard rows one person may see; unless named, the team manager with the smallest id."""
    s = Scorecards(spark, path)
    memberships = s.goals.bronze.advisor_memberships
    if viewer is None:
        viewer = managers(memberships, s.as_of).agg(F.min("manager")).first()[0] or ""
    return visible_rows(s.cards, memberships, viewer, s.as_of)
