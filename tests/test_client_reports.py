"""Restated movements, transfer routes, activation funnel, team results and loose feeds on rows made up for the tests."""

import datetime as dt
import hashlib
import json
import os
from decimal import Decimal

import pytest

from ledgerlake.operators.table_store import TableStore
from ledgerlake.plans.advisor_metrics import PANEL, build_team_scoreboard
from ledgerlake.plans.org import activation_funnel, transfer_routes
from ledgerlake.plans.restatements import compare_deliveries
from ledgerlake.plans.unknown_feeds import labelled_cells, store_unknown_feeds
from ledgerlake.sources.bronze import SCHEMAS
from ledgerlake.sources.feeds import load_rate_files


def table(spark, name, rows):
    columns = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c, _ in columns) for r in rows], ", ".join(f"{c} {t}" for c, t in columns))


def test_restated_movements(spark):
    def delivery(file, *moves):
        return [(file, i, dt.date(2025, 3, day), account, "A1", "ted", sign, Decimal(amount)) for i, (day, account, sign, amount) in enumerate(moves)]

    rows = delivery("f1", (3, 1, 1, "10"), (4, 2, -1, "-5"), (4, 3, 1, "7"), (9, 9, 0, "1"))
    rows += delivery("f2", (4, 3, 1, "7"), (3, 1, 1, "6"), (3, 1, 1, "6"), (4, 4, 1, "1"), (5, 5, 1, "2"))
    rows += delivery("f3", (5, 5, 1, "2"), (4, 4, 1, "1"), (3, 1, 1, "6"), (3, 1, 1, "6"), (4, 3, 1, "7"))  # the same in another order
    rows += [(f, i, dt.date(2025, 4, 1), *rest) for f, i, _, *rest in delivery("f3", (1, 1, 1, "3"))]  # a month with a single delivery
    movements = spark.createDataFrame(rows, "source_file string, row_no long, data_ref date, cod_xp long, cod_aai string, tipo_de_captacao string, "
                                            "sinal_captacao int, valor_captacao decimal(18,2)")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    march = lambda day: dt.date(2025, 3, day)
    assert sorted(map(tuple, compare_deliveries(movements).collect())) == [
        ("f2", march(3), 1, "A1", "update", Decimal("10.00"), Decimal("12.00"), digest("2025-03-03|A1|1|12.00|0.00|2")),
        ("f2", march(4), 2, "A1", "delete", Decimal("-5.00"), None, None),
        ("f2", march(4), 4, "A1", "insert", None, Decimal("1.00"), digest("2025-03-04|A1|4|1.00|0.00|1")),
    ]


def test_transfer_routes(spark):
    def move(client, day, origin, destination, load=1, status=" Concluído"):
        return {"cod_xp": client, "data_solicitacao": day and dt.date(2025, 1, day), "cod_aai_origem": origin, "cod_aai_destino": destination,
                "status": status, "data_carga": dt.date(2025, 2, load)}

    rows = [move(1, 5, "A2", "a-1"), move(1, 2, "A1", "A2"), move(1, 2, "A1", "A2", load=9), move(1, 9, "A1", "A3", status="Pendente"),
            move(2, 3, "-", "A1"), move(2, 4, "A1", None), move(3, 1, "A1", "A2"), move(None, 1, "A1", "A2"), move(None, 2, "A2", "A1")]
    assert sorted(map(tuple, transfer_routes(table(spark, "transfer_requests", rows)).collect())) == [
        (1, 2, dt.date(2025, 1, 2), dt.date(2025, 1, 5), "A1->A2, A2->A1", True),
        (2, 2, dt.date(2025, 1, 3), dt.date(2025, 1, 4), "->A1, A1->", False),
    ]


def test_activation_funnel(spark):
    def event(account, month, day, kind, band=None):
        return {"cod_xp": account, "data_ref": dt.date(2025, month, day), "tipo_movimentacao": kind, "faixa_pl": band}

    rows = [event("1 ", 1, 10, "habilitacao", "Até 300k"), event("1", 1, 5, "ativacao"), event("1", 2, 9, "Ativação"), event("1", 3, 1, "evasao", "x"),
            event("2", 1, 20, "habilitacao", "ATE 300K "), event("2", 3, 21, "ativacao"), event("3", 1, 1, "habilitacao", "Até 300k"),
            event("3", 1, 1, "habilitacao", "Acima de 300k"), event("4", 1, 1, "habilitacao"), event("5", 1, 1, "ativacao")] * 2
    got = {(r.month, r.band): tuple(r)[2:] for r in activation_funnel(table(spark, "account_events", rows)).collect()}
    january = dt.date(2025, 1, 1)
    assert got == {(january, "ate 300k"): (2, 1, 2, 2, 1, 45.0), (january, "acima de 300k"): (1, 0, 0, 0, 0, None), (january, None): (1, 0, 0, 0, 0, None)}


def test_a_team_includes_all_below_it(spark):
    member = lambda person, team, above, start=1, end=None: {
        "crm_id": person, "cod_aai": person, "id_estrutura": team, "nome_estrutura": f"t{team}", "estrutura_pai": above,
        "data_entrada": dt.date(2024, start, 1), "data_saida": end}
    members = [member("P1", 1, None), member("p2 ", 2, 1), member("P3", 3, 2), member("P4", 3, 2, end=dt.date(2024, 2, 1)), member("P4", 2, 1, start=6)]
    months = [dt.date(2024, 1, 1), dt.date(2024, 3, 1)]
    kinds = ", ".join(f"{name} {kind or 'double'}" for name, kind in PANEL.items())
    metrics = spark.createDataFrame([(p, m, *[Decimal(n) if (k or "").startswith("d") else n if k else 1.0 for k in PANEL.values()])
                                     for n, p in enumerate(("P1", "P2", "P3", "P4"), 1) for m in months], f"crm_id string, month date, {kinds}")
    board = build_team_scoreboard(spark, metrics, table(spark, "advisor_memberships", members)).collect()
    got = {(r.month.month, r.id_estrutura): (r.people, r.direct_people, int(r.captacao_liquida), r.evasoes, r.depth) for r in board}
    assert got == {(1, 1): (4, 1, 10, 10, 0), (1, 2): (3, 1, 9, 9, 1), (1, 3): (2, 2, 7, 7, 2),
                   (3, 1): (3, 1, 6, 6, 0), (3, 2): (2, 1, 5, 5, 1), (3, 3): (1, 1, 3, 3, 2)}


def test_unknown_feeds_keep_every_value(spark, scratch):
    rows = [("new_2025-01-01.xlsx", 1, "  0012 ", "nan"), ("new_2025-01-01.xlsx", 2, " ", None), ("other.xlsx", 1, "a  b", "\tNaN\n")]
    cells = labelled_cells(spark.createDataFrame(rows, "source_file string, row_no long, b string, a string"))
    want = [("new_2025-01-01.xlsx", 1, "new", [("b", "0012")]), ("other.xlsx", 1, "other", [("a", "NaN"), ("b", "a  b")])]
    assert sorted((*r[:3], [tuple(c) for c in r.cells]) for r in cells.collect()) == want
    store = TableStore(spark, scratch)
    for _ in range(2):
        stored = store_unknown_feeds(store, cells).collect()
        assert len(stored) == 2 and all(r.data_carga for r in stored)
    assert store.read("unknown_new").count() == 1


def test_rate_files_only_add_dates(spark, scratch):
    def land(day, *records):
        os.makedirs(f"{scratch}/in/data_carga={day}")
        with open(f"{scratch}/in/data_carga={day}/x.json", "w") as file:
            json.dump([{"data": d, "valor": v} for d, v in records], file)

    store = TableStore(spark, f"{scratch}/store")
    series = lambda: {r.data_ref.day: (str(r.taxa_cdi), r.data_carga.day) for r in load_rate_files(store, f"{scratch}/in").collect()}
    land("2025-01-05", ("02/01/2025", "0.01"), ("02/01/2025", "0.02000001"), ("31/02/2025", "1"), ("03/01/2025", "x"))
    assert series() == {2: ("0.02000001", 5)}
    land("2025-01-04", ("02/01/2025", "0.09"), ("03/01/2025", "0.03"))  # revises a stored date
    land("2025-01-06", ("03/01/2025", "0.04"))
    assert series() == series() == {2: ("0.02000001", 5), 3: ("0.03000000", 4)}
    assert sorted(r.valor for r in store.read("rate_faults").collect()) == ["1", "x"]
