"""Reference SQL (DuckDB dialect) for the snapshot and wealth queries."""

from ledgerlake.plans.sql_common import half_up_ratio

from ledgerlake.sources.client_sheets_sql import POSITIONS_CTES, REGISTRY_CTES
from ledgerlake.plans.wealth import DIMENSION_TIE, MONTH_END_TIE, PROFILE_TIE


def _tie(cols) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)

SNAP_CTES = f"""
snaps AS (
    SELECT * REPLACE (trim(cod_xp) AS cod_xp, upper(trim(cod_aai)) AS cod_aai) FROM account_snapshots
),
dimension AS (
    SELECT l.cod_xp, l.cod_aai, nullif(trim(l.segmento), '') AS segmento,
        nullif(trim(l.profissao), '') AS profissao, nullif(trim(l.sexo), '') AS sexo,
        l.data_nascimento, l.status_cliente, s.data_cadastro, s.first_seen, s.last_seen
    FROM (
        SELECT *, row_number() OVER (PARTITION BY cod_xp ORDER BY data_ref DESC, data_carga DESC,
                                     cod_aai ASC NULLS LAST, {_tie(DIMENSION_TIE)}) AS rn
        FROM snaps
    ) l
    JOIN (SELECT cod_xp, min(data_cadastro) AS data_cadastro, min(data_ref) AS first_seen,
                 max(data_ref) AS last_seen FROM snaps GROUP BY 1) s ON l.cod_xp = s.cod_xp
    WHERE l.rn = 1
),
ends AS (
    SELECT * FROM (
        SELECT *, CAST(date_trunc('month', data_ref) AS DATE) AS month,
            row_number() OVER (PARTITION BY cod_xp, date_trunc('month', data_ref)
                               ORDER BY data_ref DESC, data_carga DESC, cod_aai ASC NULLS LAST,
                                        {_tie(MONTH_END_TIE)}) AS rn
        FROM snaps WHERE net_em_m IS NOT NULL
    ) WHERE rn = 1
),
ends_lagged AS (
    SELECT month, cod_xp, data_ref, cod_aai, net_em_m AS custody,
        CASE WHEN aplicacao_financeira_declarada > 0 THEN aplicacao_financeira_declarada END AS declared,
        lag(net_em_m, 1) OVER w AS b1, lag(net_em_m, 3) OVER w AS b3, lag(net_em_m, 12) OVER w AS b12
    FROM ends WINDOW w AS (PARTITION BY cod_xp ORDER BY month)
),
wealth0 AS (
    SELECT month, cod_xp, data_ref, cod_aai, custody, declared,
        CAST(CASE WHEN declared IS NOT NULL THEN greatest(declared - custody, 0) END AS DECIMAL(17,4)) AS potential,
        CAST(CASE WHEN declared IS NOT NULL THEN {half_up_ratio("custody * 100", "declared", 2)} END AS DECIMAL(18,2)) AS share_pct,
        CAST(CASE WHEN b1 > 0 THEN {half_up_ratio("(custody - b1) * 100", "b1", 2)} END AS DECIMAL(18,2)) AS growth_1m,
        CAST(CASE WHEN b3 > 0 THEN {half_up_ratio("(custody - b3) * 100", "b3", 2)} END AS DECIMAL(18,2)) AS growth_3m,
        CAST(CASE WHEN b12 > 0 THEN {half_up_ratio("(custody - b12) * 100", "b12", 2)} END AS DECIMAL(18,2)) AS growth_12m
    FROM ends_lagged
),
wealth AS (
    SELECT *,
        CASE WHEN custody IS NULL OR custody = 0 THEN 'Sem patrimônio'
             WHEN custody < 10000 THEN '< 10K' WHEN custody < 50000 THEN '10K-50K'
             WHEN custody < 100000 THEN '50K-100K' WHEN custody < 500000 THEN '100K-500K'
             WHEN custody < 1000000 THEN '500K-1M' WHEN custody < 5000000 THEN '1M-5M'
             WHEN custody < 10000000 THEN '5M-10M' ELSE '> 10M' END AS faixa_custodia,
        CASE WHEN share_pct IS NULL THEN 'Não calculado' WHEN share_pct = 0 THEN 'Zero'
             WHEN share_pct < 10 THEN 'Muito baixo (<10%)' WHEN share_pct < 25 THEN 'Baixo (10-25%)'
             WHEN share_pct < 50 THEN 'Médio (25-50%)' WHEN share_pct < 75 THEN 'Alto (50-75%)'
             WHEN share_pct < 90 THEN 'Muito alto (75-90%)' ELSE 'Exclusivo (>90%)' END AS faixa_share
    FROM wealth0
),
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY data_ref, cod_xp, cod_aai
                                     ORDER BY data_carga DESC, net_em_m DESC NULLS LAST,
                                              {_tie(PROFILE_TIE)}) AS rn
        FROM snaps
    ) WHERE rn = 1
),
cohort AS (
    SELECT cod_xp,
        CASE WHEN min(data_ref) = (SELECT min(data_ref) FROM snaps) THEN max(data_cadastro)
             ELSE min(data_ref) END AS base
    FROM snaps GROUP BY 1
),
profile AS (
    SELECT k.data_ref, k.cod_xp, k.cod_aai,
        CAST(CASE WHEN k.aplicacao_financeira_declarada > 0 AND k.net_em_m IS NOT NULL
             THEN least(1, CAST(k.net_em_m AS DECIMAL(38,18)) / k.aplicacao_financeira_declarada) END AS DECIMAL(18,6)) AS share_of_wallet,
        CASE WHEN k.data_nascimento IS NULL THEN NULL
             ELSE CASE WHEN age < 18 THEN 'Menor de 18' WHEN age <= 25 THEN '18-25'
                       WHEN age <= 35 THEN '26-35' WHEN age <= 45 THEN '36-45'
                       WHEN age <= 55 THEN '46-55' WHEN age <= 65 THEN '56-65' ELSE 'Acima de 65' END
        END AS faixa_etaria,
        strftime(c.base, '%Y%m') AS safra,
        CAST(ceil(datediff('day', c.base, k.data_ref) / 30.0) AS INTEGER) AS meses_cliente,
        k.status_cliente
    FROM (SELECT *, year(data_ref) - year(data_nascimento)
                 - CASE WHEN (month(data_ref), day(data_ref)) < (month(data_nascimento), day(data_nascimento))
                        THEN 1 ELSE 0 END AS age FROM kept) k
    LEFT JOIN cohort c ON k.cod_xp = c.cod_xp
)
"""

CLIENT_DIMENSION_SQL = "WITH " + SNAP_CTES + "SELECT * FROM dimension"

CLIENT_WEALTH_MONTHLY_SQL = "WITH " + SNAP_CTES + """
SELECT month, cod_xp, data_ref, cod_aai, custody, declared, potential, share_pct,
       growth_1m, growth_3m, growth_12m, faixa_custodia, faixa_share FROM wealth
"""

CLIENT_PROFILE_HISTORY_SQL = "WITH " + SNAP_CTES + """
SELECT data_ref, cod_xp, cod_aai, share_of_wallet, faixa_etaria, safra, meses_cliente FROM profile
"""

CLIENT_SEGMENTS_SQL = "WITH " + SNAP_CTES + f"""
SELECT d.segmento, w.faixa_custodia, count(*) AS clients,
    CAST(sum(w.custody) AS DECIMAL(26,4)) AS total_custody,
    CAST({half_up_ratio("sum(w.custody)", "count(*)", 4)} AS DECIMAL(26,4)) AS mean_custody
FROM wealth w LEFT JOIN dimension d ON w.cod_xp = d.cod_xp
WHERE w.month = (SELECT max(month) FROM wealth)
GROUP BY 1, 2
"""

COHORT_RETENTION_SQL = "WITH " + SNAP_CTES + """
SELECT safra, count(DISTINCT cod_xp) AS clients, avg(meses_cliente) AS mean_meses,
    count(*) FILTER (WHERE status_cliente) * 100.0 / count(*) AS pct_active
FROM profile WHERE data_ref = (SELECT max(data_ref) FROM profile)
GROUP BY 1
"""

TOP_CLIENTS_BY_ASSETS_SQL = """
WITH d AS (SELECT DISTINCT * FROM account_snapshots),
latest AS (
    SELECT * FROM d WHERE data_ref = (SELECT max(data_ref) FROM d)
      AND status_cliente AND net_em_m IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY net_em_m DESC, cod_xp, cod_aai) AS INTEGER) AS rank,
    cod_xp, cod_aai, net_em_m, aplicacao_financeira_declarada, receita_mes, segmento,
    CAST((year(data_ref) * 12 + month(data_ref)) - (year(data_cadastro) * 12 + month(data_cadastro)) AS INTEGER)
        AS meses_relacionamento
FROM latest
ORDER BY net_em_m DESC, cod_xp, cod_aai
LIMIT 100
"""

WALLET_OPPORTUNITIES_SQL = "WITH " + SNAP_CTES + """
SELECT CAST(row_number() OVER (ORDER BY potential DESC, cod_xp) AS INTEGER) AS rank,
    cod_xp, cod_aai, custody, declared, potential, share_pct
FROM wealth
WHERE month = (SELECT max(month) FROM wealth) AND share_pct < 30 AND potential > 1000000
ORDER BY potential DESC, cod_xp
LIMIT 50
"""

PRODUCT_BREADTH_SQL = """
WITH d AS (SELECT DISTINCT * FROM account_snapshots),
latest AS (SELECT * FROM d WHERE data_ref = (SELECT max(data_ref) FROM d) AND status_cliente)
SELECT cod_aai, count(DISTINCT cod_xp) AS clients,
    avg(CASE WHEN net_em_m > 0 THEN
        (CASE WHEN net_renda_fixa > 0 THEN 1 ELSE 0 END) + (CASE WHEN net_renda_variavel > 0 THEN 1 ELSE 0 END)
      + (CASE WHEN net_fundos > 0 THEN 1 ELSE 0 END) + (CASE WHEN net_previdencia > 0 THEN 1 ELSE 0 END)
      + (CASE WHEN net_fundos_imobiliarios > 0 THEN 1 ELSE 0 END) ELSE 0 END) AS mean_classes
FROM latest GROUP BY 1 HAVING count(DISTINCT cod_xp) >= 10
"""

BOOK_EVOLUTION_SQL = """
WITH d AS (SELECT DISTINCT * FROM account_snapshots),
b AS (SELECT max(data_ref) AS as_of FROM d)
SELECT cod_aai, data_ref,
    CAST(sum(net_em_m) AS DECIMAL(26,4)) AS net,
    CAST(sum(captacao_liquida_em_m) AS DECIMAL(26,4)) AS net_flow,
    CAST(sum(receita_mes) AS DECIMAL(26,4)) AS revenue,
    count(DISTINCT CASE WHEN status_cliente THEN cod_xp END) AS active_clients
FROM d, b
WHERE data_ref > CAST(b.as_of - INTERVAL 12 MONTH AS DATE) AND data_ref <= b.as_of
GROUP BY 1, 2
"""

ASSET_CLASS_SHARE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM account_snapshots),
latest AS (SELECT * FROM d WHERE data_ref = (SELECT max(data_ref) FROM d)),
a AS (
    SELECT cod_aai,
        CAST(sum(coalesce(net_renda_fixa, 0)) AS DECIMAL(26,4)) AS renda_fixa,
        CAST(sum(coalesce(net_renda_variavel, 0)) AS DECIMAL(26,4)) AS renda_variavel,
        CAST(sum(coalesce(net_fundos, 0)) AS DECIMAL(26,4)) AS fundos,
        CAST(sum(coalesce(net_previdencia, 0)) AS DECIMAL(26,4)) AS previdencia,
        CAST(sum(coalesce(net_fundos_imobiliarios, 0)) AS DECIMAL(26,4)) AS fundos_imobiliarios,
        CAST(sum(coalesce(net_em_m, 0)) AS DECIMAL(26,4)) AS custody
    FROM latest GROUP BY 1
),
b AS (SELECT *, renda_fixa + renda_variavel + fundos + previdencia + fundos_imobiliarios AS book,
             (SELECT sum(custody) FROM a) AS firm FROM a)
SELECT cod_aai, renda_fixa, renda_variavel, fundos, previdencia, fundos_imobiliarios, custody,
    CAST(CASE WHEN book <> 0 THEN {half_up_ratio("renda_fixa * 100", "book", 2)} END AS DECIMAL(9,2)) AS pct_renda_fixa,
    CAST(CASE WHEN book <> 0 THEN {half_up_ratio("renda_variavel * 100", "book", 2)} END AS DECIMAL(9,2)) AS pct_renda_variavel,
    CAST(CASE WHEN book <> 0 THEN {half_up_ratio("fundos * 100", "book", 2)} END AS DECIMAL(9,2)) AS pct_fundos,
    CAST(CASE WHEN book <> 0 THEN {half_up_ratio("previdencia * 100", "book", 2)} END AS DECIMAL(9,2)) AS pct_previdencia,
    CAST(CASE WHEN book <> 0 THEN {half_up_ratio("fundos_imobiliarios * 100", "book", 2)} END AS DECIMAL(9,2)) AS pct_fundos_imobiliarios,
    CAST(CASE WHEN firm <> 0 THEN {half_up_ratio("custody * 100", "firm", 2)} END AS DECIMAL(9,2)) AS pct_firm
FROM b
"""

SNAPSHOT_DUPLICATE_KEYS_SQL = """
SELECT data_ref, trim(cod_xp) AS cod_xp, count(*) AS n_rows,
    count(DISTINCT upper(trim(cod_aai))) AS n_advisors,
    count(*) - count(DISTINCT account_snapshots) AS exact_repeats
FROM account_snapshots GROUP BY 1, 2 HAVING count(*) > 1
"""


def _profile_sql() -> str:
    from ledgerlake.sources.bronze import SCHEMAS

    parts = []
    for name, dtype in SCHEMAS["account_snapshots"]:
        blanks = f"count(*) FILTER (WHERE trim({name}) = '')" if dtype == "string" else "0"
        parts.append(
            f"SELECT '{name}' AS column_name, count(*) AS rows, count(DISTINCT {name}) AS distinct_values, "
            f"count(*) - count({name}) AS nulls, CAST({blanks} AS BIGINT) AS blanks, "
            f"min(data_carga) AS min_load, max(data_carga) AS max_load FROM account_snapshots")
    return "\nUNION ALL\n".join(parts)


TABLE_PROFILE_SQL = _profile_sql()

WEALTH_FACT_SQL = f"""
WITH {POSITIONS_CTES},
{REGISTRY_CTES},
declared AS (
    SELECT cod_xp, nullif(patrimonio, 0) AS declared FROM registry
    QUALIFY row_number() OVER (PARTITION BY cod_xp ORDER BY source_file DESC, row_no DESC) = 1
),
external AS (
    SELECT cod_xp, sum(valor_bruto) AS external_assets FROM positions
    WHERE data_carga = (SELECT max(data_carga) FROM positions) GROUP BY 1
),
rows AS (SELECT data_ref, try_cast(trim(cod_xp) AS BIGINT) AS cod_xp, net_em_m AS custody FROM account_snapshots)
SELECT data_ref, cod_xp, custody, declared,
    CAST(CASE WHEN declared IS NOT NULL THEN {half_up_ratio("custody * 100", "declared", 2)} END AS DECIMAL(18,2)) AS share_pct, external_assets
FROM rows LEFT JOIN declared USING (cod_xp) LEFT JOIN external USING (cod_xp)
WHERE data_ref IS NOT NULL AND cod_xp IS NOT NULL
"""
