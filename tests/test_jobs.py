"""Every table-level job runs over the odd tables and returns its declared columns."""

import datetime as dt
import glob
import os

import pytest

from ledgerlake.plans import  goals
from ledgerlake.plans.wealth import table_profile
from ledgerlake.sources.bronze import Bronze
from ledgerlake.sources.flows import flows_feed_load

GOAL_COLUMNS = {
    goals.indicators_feed: ["row_number", "indicator_code", "indicator_name", "category", "indicator_type", "unit",
                            "aggregation", "formula", "is_inverted", "is_active"],
    goals.assignments_feed: ["load_timestamp", "row_number", "codigo_assessor_crm", "indicator_code",
                             "indicator_type", "weight", "valid_from", "valid_to", "indicator_exists", "weight_sum",
                             "weight_sum_valid"],
    goals.targets_feed: ["load_timestamp", "row_number", "codigo_assessor_crm", "indicator_code", "period_start",
                         "period_end", "target_value", "stretch_value", "minimum_value", "target_year",
                         "is_inverted", "bounds_valid", "missing_months"],
    goals.indicators_dimension: ["indicator_code", "indicator_name", "category", "indicator_type", "unit",
                                 "aggregation", "formula", "is_inverted", "is_active", "created_at", "modified_at"],
    goals.assignments_history: ["crm_id", "indicator_code", "ano", "trimestre", "valid_from", "valid_to", "weight",
                                "id_estrutura", "is_current"],
    goals.targets_fact: ["crm_id", "indicator_code", "period_start", "periodo", "valor_meta", "valor_minimo",
                         "valor_superacao", "id_estrutura"],
    goals.current_assignments: ["crm_id", "indicator_type", "total_weight", "indicators", "is_valid"],
    goals.goal_load_status: ["load_timestamp", "row_number", "processing_status", "processing_notes"],
    goals.masked_assignments: ["row_number", "token", "indicator_code", "indicator_type", "weight", "valid_from",
                               "valid_to"],
    goals.goal_rows_validation: ["sheet", "load_timestamp", "row_number", "field", "problem", "value", "severity"],
    goals.goal_setup_validation: ["check", "crm_id", "indicator_code", "period_start", "severity", "detail"],
    goals.target_missing_months: ["codigo_assessor_crm", "indicator_code", "target_year", "missing_months",
                                  "n_missing"],
    goals.indicator_changes: ["indicator_code", "change"],
    goals.target_jumps: ["crm_id", "indicator_code", "period_start", "valor_meta", "previous", "change"],
    goals.target_seasonality: ["indicator_code", "mes", "n", "mean_target", "stddev_target"],
    goals.target_growth: ["crm_id", "indicator_code", "ano", "annual", "previous", "growth_pct"],
    goals.people_without_goals: ["crm_id", "nome_pessoa", "id_estrutura"],
}


@pytest.mark.parametrize("job", list(GOAL_COLUMNS), ids=lambda f: f.__name__)
def test_goal_jobs_on_odd_rows(spark, odd_dir, job):
    df = job(spark, odd_dir)
    assert df.columns == GOAL_COLUMNS[job]
    df.collect()


def test_goal_load_status_covers_every_sheet_row(spark, odd_dir):
    status = goals.goal_load_status(spark, odd_dir)
    assert status.count() == Bronze(spark, odd_dir).goal_assignments.count()
    notes = {r.processing_notes for r in status.filter("processing_status = 'ERROR'").collect()}
    assert notes <= {"unknown indicator", "inactive indicator", "unknown person", "bad valid_from", "bad weight",
                     "superseded"}


def test_targets_fact_keeps_whole_years_only(spark, sf_small):
    facts = goals.targets_fact(spark, sf_small)
    months = facts.groupBy("crm_id", "indicator_code", facts.period_start.substr(1, 4)).count()
    assert months.filter("count <> 12").count() == 0


def test_table_profile_counts(spark, odd_dir):
    prof = {r.column_name: r for r in table_profile(spark, odd_dir).collect()}
    snaps = Bronze(spark, odd_dir).account_snapshots
    assert prof["cod_xp"].rows == snaps.count()
    assert prof["profissao"].nulls == snaps.filter("profissao is null").count()
    assert prof["cod_xp"].distinct_values == snaps.select("cod_xp").distinct().count()


def test_as_of_default_is_fixed():
    assert goals.DEFAULT_AS_OF == dt.date(2025, 12, 31)
