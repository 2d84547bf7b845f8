"""The monthly close and the movement load on small rows made up for the tests."""

import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest
from test_plans import plan_text

from ledgerlake.operators.stored_marts import folder_store
from ledgerlake.operators.table_store import TableStore
from ledgerlake.plans import net_flow
from ledgerlake.sources.bronze import SCHEMAS, Bronze
from ledgerlake.sources.flows import load_movements, store_movements


def delivery(day, *amounts, month="2025-03"):
    """Rows of one workbook: the movements and its two footer rows."""
    cells = [(f"{month}-10", "A1", "7", "Ted", "C", str(a)) for a in amounts] + [("total",) + (None,) * 5] * 2
    return [(f"captacao_{day}.xlsx", i, *row) for i, row in enumerate(cells)]


def schema_of(name):
    return ", ".join(f"{c} {t}" for c, t in SCHEMAS[name])


def test_each_landed_folder_has_its_own_store(spark):
    assert folder_store(spark, "/a/", None).root == folder_store(spark, "/a", None).root
    assert folder_store(spark, "/a", None).root != folder_store(spark, "/b", None).root


def test_movement_rows_are_not_shuffled_by_file(spark, sf_tiny):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(load_movements(Bronze(spark, sf_tiny).flow_sheet_rows))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in text and "hashpartitioning(source_file" not in text


def test_repeated_snapshots_value_transfers_alike_in_any_order(spark):
    day, later = dt.date(2025, 1, 31), dt.date(2025, 2, 2)
    rows = [("7", "A1", day, 10, day), ("7", "A1", day, 30, later), ("7", "A1", day, 20, later), ("7", "B1", day, 99, later)]
    schema = "cod_xp string, cod_aai string, data_ref date, net_em_m int, data_carga date, data_cadastro date"
    transfer = spark.createDataFrame([(7, "A1", None, day, later, "Concluído", later)], schema_of("transfer_requests"))
    movements = spark.createDataFrame([], "data_ref date, cod_xp bigint, cod_aai string, sinal_captacao int, valor_captacao decimal(18,2)")
    for order in (rows, rows[::-1]):
        snapshots = spark.createDataFrame([(*r, None) for r in order], schema).repartition(3)
        assert [int(r.value) for r in net_flow.redemption_facts(movements, transfer, snapshots).collect()] == [-30]


def test_reports_read_the_stored_mart_until_the_input_changes(spark, sf_tiny, scratch):
    for name in net_flow.MART_TABLES:
        os.makedirs(f"{scratch}/{name}.parquet")
        shutil.copy(f"{sf_tiny}/{name}.parquet", f"{scratch}/{name}.parquet/part.parquet")
    first = sorted(map(str, net_flow.flow_by_team(spark, scratch).collect()))
    version = folder_store(spark, scratch).current_version("mart_advisor_mart")
    again = net_flow.flow_by_team(spark, scratch)
    assert "mart_advisor_mart" in again.inputFiles()[0] and not any("flow_sheet_rows" in f for f in again.inputFiles())
    assert sorted(map(str, again.collect())) == first
    assert net_flow.advisor_flow_rank(spark, scratch).count() and folder_store(spark, scratch).current_version("mart_advisor_mart") == version
    shutil.copy(f"{scratch}/flow_sheet_rows.parquet/part.parquet", f"{scratch}/flow_sheet_rows.parquet/more.parquet")
    net_flow.flow_by_team(spark, scratch).count()
    assert folder_store(spark, scratch).current_version("mart_advisor_mart") != version


def test_a_delivery_is_read_few_times(spark, scratch):
    # Made-up movements for the test; the count tells how often storing them reads them.
    kinds = ("source_file string, row_no bigint, data_ref date, cod_xp bigint, cod_aai string, tipo_de_captacao string, sinal_captacao int, "
             "valor_captacao decimal(18,2), raw_data string, raw_captacao string, reason string")
    rows = [("captacao_2024-02-01.xlsx", n, dt.date(2024, 1, 1 + n), n, "A1", "ted", 1, Decimal(n), "x", "y", None if n else "bad_date") for n in range(10)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    parsed = spark.createDataFrame(rows, kinds).mapInArrow(counted, kinds)
    assert store_movements(TableStore(spark, scratch), parsed).count() == 9
    assert read.value <= 5 * len(rows)
