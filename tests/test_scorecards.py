"""Scorecard steps on small rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import scorecard

AS_OF = dt.date(2025, 12, 31)
JAN, FEB, MAR = (dt.date(2025, m, 1) for m in (1, 2, 3))
CARD_SCHEMA = ("crm_id string, indicator_code string, period_start date, indicator_type string, id_estrutura bigint, "
               "target_value double, realized_value double, attainment double, weight double, weighted double, "
               "status string, has_error boolean")


def card(person, month, attainment=100.0, weight=100.0, code="A", team=1, **other):
    row = dict(crm_id=person, indicator_code=code, period_start=month, indicator_type="CARD", id_estrutura=team,
               target_value=10.0, realized_value=10.0, attainment=attainment, weight=weight,
               weighted=None if attainment is None else attainment * weight / 100, status="met", has_error=False)
    row.update(other)
    return tuple(row.values())


def test_counts_add_up_events_and_metrics_without_rows_are_known(spark):
    catalog = spark.createDataFrame(
        [("LOST", "COUNT(evasoes)"), ("FLOW", "COUNT(captacao_bruta)"), ("NPS", "AVG(nps_assessor)"),
         ("ODD", "SUM(moon_phase)"), ("BAD", "MEDIAN(evasoes)"), ("END", "last(clientes_ativos)"), ("NONE", None)], "indicator_code string, formula string")
    metrics = scorecard.with_events(spark.createDataFrame(
        [("p", JAN, "evasoes", 12.0, None), ("p", JAN, "captacao_bruta", 500.0, None), ("p", JAN, "clientes_ativos", 7.0, dt.date(2025, 1, 31)),
         ("p", JAN, "clientes_ativos", 9.0, dt.date(2025, 1, 15))],
        "crm_id string, month date, metric string, value double, at date"))
    keys = catalog.selectExpr("'p' AS crm_id", "indicator_code", "DATE '2025-01-01' AS period_start")
    got = {r.indicator_code: (r.realized_value, r.error)
           for r in scorecard.evaluate_indicators(catalog, keys, metrics).collect()}
    assert got == {"LOST": (12.0, None), "FLOW": (1.0, None), "NPS": (None, None), "ODD": (None, "unknown metric"),
                   "BAD": (None, "unsupported formula"), "END": (7.0, None), "NONE": (None, "unsupported formula")}


def test_percentiles_compare_scored_people_only(spark):
    cards = spark.createDataFrame(
        [card("low", JAN, 50.0), card("high", JAN, 90.0), card("x", JAN, None), card("y", JAN, None),
         card("light", JAN, 100.0, weight=98.0)], CARD_SCHEMA)
    got = {r.crm_id: (r.score, r.percentile) for r in scorecard.total_scores(cards).collect()}
    assert got == {"low": (50.0, 0.0), "high": (90.0, 1.0), "x": (None, None), "y": (None, None)}


def test_previous_month_is_the_calendar_month(spark):
    last_year = dt.date(2024, 1, 1)
    scores = scorecard.total_scores(spark.createDataFrame(
        [card("p", last_year, 50.0), card("p", JAN, 100.0), card("p", FEB, 110.0)], CARD_SCHEMA))
    members = spark.createDataFrame([("p", dt.date(2024, 1, 1))], "crm_id string, data_entrada date")
    seen = {r.period_start: (r.score_last_month, r.score_last_year)
            for r in scorecard.dashboard_rows(scores, members, AS_OF).collect()}
    assert seen == {last_year: (None, None), JAN: (None, 50.0), FEB: (100.0, None)}
    trend = {r.period_start: r for r in scorecard.trend_rows(scores).collect()}
    assert trend[JAN].growth_mom is None and trend[JAN].growth_yoy == pytest.approx(100)
    assert trend[JAN].mean_3m == 100 and trend[FEB].mean_12m == 105
    assert trend[FEB].growth_mom == pytest.approx(10) and trend[FEB].trend == "up"


def test_cards_start_from_assignments_in_force(spark):
    history = spark.createDataFrame(
        [("p", "A", 2025, 1, FEB, None, 100, 7)],
        "crm_id string, indicator_code string, ano int, trimestre int, valid_from date, valid_to date, weight int, id_estrutura bigint")
    targets = spark.createDataFrame([("p", "A", FEB, 10.0, 7)],
                                    "crm_id string, indicator_code string, period_start date, valor_meta double, id_estrutura bigint")
    catalog = spark.createDataFrame([("A", "SUM(resgates)", "CARD", True)],
                                    "indicator_code string, formula string, indicator_type string, is_inverted boolean")
    metrics = scorecard.with_events(spark.createDataFrame(
        [("p", m, "resgates", 5.0) for m in (JAN, FEB, MAR)], "crm_id string, month date, metric string, value double"))
    weights = scorecard.weights_by_month(history)
    realized = scorecard.evaluate_indicators(catalog, scorecard.card_keys(weights, targets), metrics)
    cards = scorecard.score_attainment(realized, targets, weights, catalog)
    assert {r.period_start: (r.target_value, r.attainment, r.weighted) for r in cards.collect()} == {
        FEB: (10.0, 150.0, 150.0), MAR: (None, None, None)}
    assert {(r.check, r.period_start) for r in scorecard.validate_cards(cards, weights).collect()} == {("missing_target", MAR)}
    assert {(r.check, r.period_start) for r in scorecard.validate_cards(cards.where("period_start > '2025-02-01'"), weights).collect()} == {
        ("missing_person", FEB), ("missing_target", MAR)}


def test_checks_find_each_fault(spark):
    cards = spark.createDataFrame(
        [card("w", JAN, weight=60.0), card("n", JAN, None, realized_value=None), card("a", JAN, 400.0),
         card("b", JAN, -200.0), card("f", JAN, None, realized_value=None, has_error=True), card("v", JAN, weighted=7.0),
         card("d", JAN, weight=50.0), card("d", JAN, weight=50.0)], CARD_SCHEMA)
    found = scorecard.validate_cards(cards, cards.select("crm_id", "period_start"))
    assert {(r.crm_id, r.check, r.severity) for r in found.collect()} == {
        ("w", "weight_sum", "ERROR"), ("n", "null_card_value", "WARNING"), ("a", "anomaly", "WARNING"),
        ("b", "anomaly", "ERROR"), ("f", "formula_error", "ERROR"), ("v", "wrong_weighted_value", "WARNING"),
        ("d", "duplicate", "ERROR")}
    rescaled = scorecard.rescale_weights(cards.where("crm_id = 'w'")).first()
    assert (rescaled.weight, rescaled.weighted) == (100.0, 100.0)


def test_viewers_see_their_own_rows_and_the_teams_they_lead(spark):
    members = spark.createDataFrame(
        [("boss", None, 1, JAN, None), ("former", None, 1, JAN, FEB), ("p", "A1", 1, JAN, None), ("q", "A2", 2, JAN, None)],
        "crm_id string, cod_aai string, id_estrutura bigint, data_entrada date, data_saida date")
    cards = spark.createDataFrame([card("p", MAR), card("q", MAR, team=2), card("former", MAR, team=2)], CARD_SCHEMA)

    def seen(viewer):
        return sorted(r.crm_id for r in scorecard.visible_rows(cards, members, viewer, AS_OF).collect())

    assert seen(" Boss ") == ["p"] and seen("former") == ["former"] and seen("q") == ["q"] and seen("nobody") == []
    assert seen(None) == ["former", "p", "q"]


def test_ranks_carry_positions_and_labels(spark):
    cards = spark.createDataFrame([card(f"p{i:02}", JAN, float(i), team=i % 2) for i in range(20)], CARD_SCHEMA)
    ranks = scorecard.rank_people(cards, scorecard.total_scores(cards))
    overall = {r.crm_id: (r.position, r.label) for r in ranks.where("scope = 'overall'").collect()}
    assert overall["p19"] == ("1/20", "top 3") and overall["p10"] == ("10/20", "top 10") and overall["p00"] == ("20/20", "Q4")
    team = {r.crm_id: r.position for r in ranks.where("scope = 'team'").collect()}
    assert team["p19"] == "1/10" and team["p18"] == "1/10"


def test_every_scorecard_job_runs_over_landed_tables(spark, sf_tiny):
    cards = scorecard.scorecard_attainment(spark, sf_tiny)
    assert cards.count() == cards.select(*scorecard.CARD_KEYS).distinct().count() > 0
    visible = scorecard.scorecard_visibility(spark, sf_tiny)
    assert 0 <= visible.count() < cards.count()


def test_people_of_the_sheet_without_a_card_are_reported(spark):
    feed = spark.createDataFrame([("P ", dt.date(2025, 1, 10), dt.date(2025, 2, 1)), ("Q", dt.date(2025, 2, 1), None), ("R", None, None)],
                                 "codigo_assessor_crm string, valid_from date, valid_to date")
    cards = spark.createDataFrame([card("p", JAN), card("x", FEB), card("x", MAR)], CARD_SCHEMA)
    expected = scorecard.assigned_people(feed, cards.select("period_start").distinct(), AS_OF)
    found = scorecard.validate_cards(cards, expected).where("check = 'missing_person'")
    assert sorted((r.crm_id, r.period_start) for r in found.collect()) == [("P", FEB), ("Q", FEB), ("Q", MAR)]


def test_books_by_day_shuffle_only_counted_cells(spark):
    """Made-up snapshots: a row delivered twice counts once, rows that differ only in which cell is empty count both."""
    from ledgerlake.plans.scorecard import ASSET_CLASSES, books_by_day

    classes = [F.lit(1).alias(c) if i == 0 else F.col("held").alias(c) for i, c in enumerate(ASSET_CLASSES)]
    rows = [("a1", "1", 1, 5, None), ("a1", "1", 1, 5, None), ("a1", "1", 1, None, 5), ("a1", "2", 0, 5, None)]
    snapshots = spark.createDataFrame(rows, "cod_aai string, cod_xp string, held int, receita_mes int, receita_futuros int").select(
        "*", F.lit("2024-01-31").cast("date").alias("data_ref"), F.lit(True).alias("status_cliente"), *classes)
    people = spark.createDataFrame([("A1", "p")], "code string, crm_id string")
    books = books_by_day(snapshots, people)
    n = len(ASSET_CLASSES)
    assert [(r.clientes_ativos, r.diversificacao) for r in books.collect()] == [(2.0, (2 * n + 1) / 3)]
    exchanges = [line for line in books._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert exchanges and not any("receita_mes" in line for line in exchanges)
