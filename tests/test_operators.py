"""Operators on small hand-built rows, including odd ones, checked against brute force."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions.dates import parse_sheet_date
from ledgerlake.functions.numbers import parse_plain_decimal
from ledgerlake.functions.text import alnum_code, normalize_text
from ledgerlake.operators.rows import strip_report_rows
from ledgerlake.operators.temporal import asof_lookup
from ledgerlake.plans.org import build_activations, overlapping_memberships
from ledgerlake.plans.returns import build_client_returns
from ledgerlake.sources.flows import replace_months_by_latest_file

D = dt.date


def test_sheet_dates(spark):
    cells = ["01/02/2024", "1/2/2024", "31/02/2024", "01.01.2025", "1-2-2024", "01/01/2024 00:00:00",
             "1/1/2024 3:4", "2024-03-05", "2024-03-05T10:11:12", "", None, "Total", "12/31/2024", "01/02/24"]
    got = [r[0] for r in spark.createDataFrame([(c,) for c in cells], "c string")
           .select(parse_sheet_date("c")).collect()]
    assert got == [D(2024, 2, 1), D(2024, 2, 1), None, D(2025, 1, 1), D(2024, 2, 1), D(2024, 1, 1),
                   D(2024, 1, 1), D(2024, 3, 5), D(2024, 3, 5), None, None, None, None, None]


def test_plain_decimals(spark):
    cells = ["10,02", "100.69", "100", "-1000,03", "1.000,54", "", "—", None, " 7 ", "2,345", "-2,345", "1e5"]
    got = [r[0] for r in spark.createDataFrame([(c,) for c in cells], "c string")
           .select(parse_plain_decimal("c")).collect()]
    assert got == [Decimal("10.02"), Decimal("100.69"), Decimal("100.00"), Decimal("-1000.03"), None, None,
                   None, None, Decimal("7.00"), Decimal("2.35"), Decimal("-2.35"), None]


def test_codes_and_text(spark):
    rows = [("a-100023 ",), ("-",), ("",), (None,), (" A19999",)]
    got = [r[0] for r in spark.createDataFrame(rows, "c string").select(alnum_code("c")).collect()]
    assert got == ["A100023", None, None, None, "A19999"]
    rows = [("  Transferência de Custódia ",), ("PREVIDÊNCIA",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "c string").select(normalize_text("c")).collect()]
    assert got == ["transferencia de custodia", "previdencia", None]


def test_report_rows(spark):
    rows = [
        ("f1", 1, "Filtros aplicados: Data de 01/01/2024", None), ("f1", 2, "01/01/2024", "1"),
        ("f1", 3, "02/01/2024", "2"), ("f1", 4, "Total", "3"), ("f1", 5, "Posição gerada em 2024-01-03", None),
        ("f2", 1, "01/01/2024", "9"), ("f2", 2, "02/01/2024", "8"),
        ("f3", 7, "FILTROS APLICADOS: x", None),
    ]
    df = spark.createDataFrame(rows, "source_file string, row_no bigint, data string, captacao string")
    kept = sorted((r.source_file, r.row_no) for r in strip_report_rows(df, ["data", "captacao"],
                                                                        "filtros aplicados:").collect())
    assert kept == [("f1", 2), ("f1", 3), ("f2", 1), ("f2", 2)]


def test_month_replacement(spark):
    rows = [("a_2024-01-10", 1, D(2024, 1, 5)), ("a_2024-02-03", 1, D(2024, 1, 5)),
            ("a_2024-02-03", 2, D(2024, 2, 1)), ("a_2024-02-20", 1, D(2024, 2, 10)),
            ("a_2024-02-20", 2, D(2024, 2, 10))]
    df = spark.createDataFrame(rows, "source_file string, row_no bigint, data_ref date")
    kept = sorted((r.source_file, r.row_no) for r in replace_months_by_latest_file(df).collect())
    assert kept == [("a_2024-02-03", 1), ("a_2024-02-20", 1), ("a_2024-02-20", 2)]


def _brute_asof(left, right, direction):
    out = []
    for key, day in left:
        cands = [(d, adv, v) for k, d, adv, v in right if k == key and (d <= day if direction == "backward"
                                                                         else d >= day)]
        if not cands:
            out.append((key, day, None))
            continue
        best_day = max(c[0] for c in cands) if direction == "backward" else min(c[0] for c in cands)
        best = min((c for c in cands if c[0] == best_day), key=lambda c: c[1])
        out.append((key, day, best[2]))
    return sorted(out, key=str)


def test_asof_lookup_matches_brute_force(spark):
    rng = random.Random(7)
    right = [(rng.randint(1, 4), D(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 60)),
              rng.choice(["A1", "A2", "A3"]), rng.choice([None, 1.0, 2.0, 3.0])) for _ in range(60)]
    # One row per (key, date, advisor), so the tie-break decides every match.
    right = list({(k, d, adv): (k, d, adv, v) for k, d, adv, v in right}.values())
    left = [(rng.randint(1, 5), D(2024, 1, 1) + dt.timedelta(days=rng.randint(-5, 65))) for _ in range(40)]
    rdf = spark.createDataFrame(right, "k int, d date, adv string, v double")
    ldf = spark.createDataFrame(left, "k int, day date")
    for direction in ("backward", "forward"):
        got = asof_lookup(ldf, rdf, key="k", left_on="day", right_on="d", payload=["v"], tie_keys=["adv"],
                          direction=direction).collect()
        assert sorted(((r.k, r.day, r.asof_v) for r in got), key=str) == _brute_asof(left, right, direction)


def test_overlaps_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for person in ("P1", "P2", "P3"):
        for team in range(6):
            start = D(2023, 1, 1) + dt.timedelta(days=rng.randint(0, 300))
            end = None if rng.random() < 0.3 else start + dt.timedelta(days=rng.randint(0, 120))
            rows.append((person, "N", None, None, team, "T", None, start, end))
    rows.append(rows[0])
    df = spark.createDataFrame(rows, "crm_id string, nome_pessoa string, cod_aai string, assessor_nivel string, "
                                     "id_estrutura bigint, nome_estrutura string, estrutura_pai bigint, "
                                     "data_entrada date, data_saida date")
    got = sorted(tuple(r) for r in overlapping_memberships(df).collect())
    distinct = sorted(set(rows), key=lambda r: (r[0], r[7], r[4], r[8] or D(9999, 1, 1)))
    want = []
    for i, a in enumerate(distinct):
        for b in distinct[i + 1:]:
            if a[0] != b[0]:
                continue
            if (b[8] is None or a[7] <= b[8]) and (a[8] is None or b[7] <= a[8]):
                want.append((a[0], a[4], a[7], a[8], b[4], b[7], b[8]))
    assert got == sorted(want)


def test_quarter_to_date_counts_each_activation_once(spark):
    rows = [(D(2024, m, 10), "1", "A1", "P1", 5, "ate 300k", "ativacao") for m in (1, 2, 3)]
    lifecycle = spark.createDataFrame(rows, "data_ref date, cod_xp string, cod_aai string, crm_id string, "
                                            "id_estrutura bigint, faixa_pl string, tipo_movimentacao string")
    march = build_activations(lifecycle).filter(F.col("month") == D(2024, 3, 1)).collect()[0]
    assert march.activated_ate_300k_qtd == 3
    assert march.activated_ate_300k_3m == 3
    assert march.activated_acima_300k_qtd == 0


def test_total_loss_month_zeroes_windows(spark):
    rows = [(1, D(2024, 2, 1), 2024, "fev", 2, Decimal("-100"), D(2024, 3, 1)),
            (1, D(2024, 3, 1), 2024, "mar", 3, Decimal("5"), D(2024, 4, 1)),
            (1, D(2024, 2, 5), 2024, "jan", 1, Decimal("10"), D(2024, 2, 6)),
            (1, D(2024, 2, 9), 2024, "jan", 1, None, D(2024, 2, 9))]
    df = spark.createDataFrame(rows, "conta_xp_cliente bigint, data_relatorio date, ano int, mes string, "
                                     "mes_num int, portfolio_rentabilidade decimal(18,4), data_carga date")
    out = {r.month: r for r in build_client_returns(df).collect()}
    assert out[D(2024, 1, 1)].ret_mes == 0.1
    assert out[D(2024, 2, 1)].ret_3m == -1.0
    assert out[D(2024, 3, 1)].ret_trimestre == -1.0
    assert abs(out[D(2024, 3, 1)].ret_mes - 0.05) < 1e-12
