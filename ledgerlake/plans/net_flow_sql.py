"""Reference SQL (DuckDB dialect) for inflows, redemptions and the net flow marts."""

from ledgerlake.plans.sql_common import half_up_ratio
from ledgerlake.sources.flows_sql import SHEET_BODY_CTES

FACT_CTES = SHEET_BODY_CTES + """,
transfers AS (
    SELECT cod_xp,
        nullif(upper(regexp_replace(cod_aai_origem, '[^A-Za-z0-9]', '', 'g')), '') AS origem,
        nullif(upper(regexp_replace(cod_aai_destino, '[^A-Za-z0-9]', '', 'g')), '') AS destino,
        data_transferencia,
        trim(strip_accents(lower(status))) AS status
    FROM transfer_requests
),
done AS (
    SELECT * FROM transfers WHERE status = 'concluido' AND data_transferencia IS NOT NULL
),
positions AS (
    SELECT try_cast(trim(cod_xp) AS BIGINT) AS account, data_ref,
           upper(trim(cod_aai)) AS advisor, net_em_m,
           min(data_cadastro) OVER (PARTITION BY account, data_ref, advisor) AS data_cadastro
    FROM account_snapshots WHERE try_cast(trim(cod_xp) AS BIGINT) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account, data_ref, advisor
                               ORDER BY data_carga DESC NULLS LAST, net_em_m DESC NULLS LAST) = 1
),
account_first AS (
    SELECT account, min(data_cadastro) AS registered,
           arg_min(net_em_m, data_ref::VARCHAR || '|' || coalesce(advisor, '')) AS first_value
    FROM positions GROUP BY account
),
done_registered AS (
    SELECT d.*, a.registered, a.first_value
    FROM done d JOIN account_first a ON d.cod_xp = a.account
    WHERE a.registered IS NOT NULL
),
inflow_raw AS (
    SELECT data_ref, cod_xp, cod_aai, 'direto' AS kind, valor_captacao AS value
    FROM movements WHERE sinal_captacao = 1 AND valor_captacao > 0
    UNION ALL
    SELECT data_transferencia, cod_xp, destino, 'nova conta', first_value
    FROM done_registered WHERE abs(datediff('day', registered, data_transferencia)) <= 30
    UNION ALL
    SELECT d.data_transferencia, d.cod_xp, d.destino, 'transferencia de escritorio',
        (SELECT p.net_em_m FROM positions p
          WHERE p.account = d.cod_xp AND p.data_ref >= d.data_transferencia
          ORDER BY p.data_ref, p.advisor LIMIT 1)
    FROM done_registered d
    WHERE abs(datediff('day', d.registered, d.data_transferencia)) > 30
      AND d.origem IS NULL AND d.destino IS NOT NULL
),
inflows AS (
    SELECT data_ref, CAST(cod_xp AS BIGINT) AS cod_xp, upper(cod_aai) AS cod_aai, kind,
           CAST(round(coalesce(value, 0), 2) AS DECIMAL(18,2)) AS value
    FROM inflow_raw
    WHERE cod_xp IS NOT NULL AND cod_aai IS NOT NULL AND round(coalesce(value, 0), 2) > 0
),
redemption_raw AS (
    SELECT data_ref, cod_xp, cod_aai, 'direto' AS kind, -abs(valor_captacao) AS value
    FROM movements WHERE sinal_captacao = -1
    UNION ALL
    SELECT d.data_transferencia, d.cod_xp, d.origem, 'transferencia',
        -coalesce((SELECT p.net_em_m FROM positions p
          WHERE p.account = d.cod_xp AND p.data_ref <= d.data_transferencia
          ORDER BY p.data_ref DESC, p.advisor LIMIT 1), 0)
    FROM done d WHERE d.origem IS NOT NULL AND d.destino IS NULL
),
redemptions AS (
    SELECT data_ref, CAST(cod_xp AS BIGINT) AS cod_xp, upper(cod_aai) AS cod_aai, kind,
           CAST(round(coalesce(value, 0), 2) AS DECIMAL(18,2)) AS value
    FROM redemption_raw
    WHERE cod_xp IS NOT NULL AND cod_aai IS NOT NULL AND round(coalesce(value, 0), 2) < 0
),
flows AS (
    SELECT CAST(date_trunc('month', data_ref) AS DATE) AS month, data_ref, cod_xp,
           cod_aai AS cod_assessor, true AS is_inflow, kind, value FROM inflows
    UNION ALL
    SELECT CAST(date_trunc('month', data_ref) AS DATE), data_ref, cod_xp,
           cod_aai, false, kind, value FROM redemptions
),
client_months AS (
    SELECT month, cod_xp, cod_assessor,
        coalesce(sum(CASE WHEN is_inflow AND kind = 'direto' THEN value END), 0) AS gd,
        coalesce(sum(CASE WHEN is_inflow AND kind <> 'direto' THEN value END), 0) AS gt,
        coalesce(sum(CASE WHEN NOT is_inflow AND kind = 'direto' THEN value END), 0) AS rd,
        coalesce(sum(CASE WHEN NOT is_inflow AND kind <> 'direto' THEN value END), 0) AS rt,
        count(*) FILTER (WHERE is_inflow) AS n_inflows,
        count(*) FILTER (WHERE NOT is_inflow) AS n_redemptions
    FROM flows GROUP BY 1, 2, 3
),
labels AS (
    SELECT month, coalesce(max(data_ref) FILTER (WHERE is_inflow),
                           max(data_ref) FILTER (WHERE NOT is_inflow)) AS data_ref
    FROM flows GROUP BY month
),
people AS (
    SELECT upper(trim(cod_aai)) AS code, min(crm_id) AS crm_id
    FROM advisor_memberships WHERE nullif(upper(trim(cod_aai)), '') IS NOT NULL GROUP BY 1
),
names AS (
    SELECT crm_id, min(trim(nome_pessoa)) AS nome_pessoa FROM advisor_memberships GROUP BY 1
),
advisor_months AS (
    SELECT month, cod_assessor,
        sum(gd) AS gd, sum(gt) AS gt, sum(rd) AS rd, sum(rt) AS rt,
        sum(n_inflows) AS n_in, sum(n_redemptions) AS n_out,
        count(*) FILTER (WHERE n_inflows > 0) AS clients_depositing,
        count(*) FILTER (WHERE n_redemptions > 0) AS clients_redeeming,
        count(*) FILTER (WHERE n_inflows > 0 AND n_redemptions = 0) AS clients_only_depositing,
        count(*) FILTER (WHERE n_redemptions > 0 AND n_inflows = 0) AS clients_only_redeeming,
        count(*) FILTER (WHERE n_inflows > 0 AND n_redemptions > 0) AS clients_both
    FROM client_months GROUP BY 1, 2
),
advisor_mart AS (
    SELECT a.month, l.data_ref, a.cod_assessor, p.crm_id,
        coalesce(n.nome_pessoa, 'Assessor não identificado') AS nome_assessor,
        coalesce((SELECT m.nome_estrutura FROM advisor_memberships m
                   WHERE m.crm_id = p.crm_id AND m.data_entrada <= l.data_ref
                     AND (m.data_saida IS NULL OR l.data_ref <= m.data_saida)
                   ORDER BY m.data_entrada DESC, m.id_estrutura LIMIT 1), 'Sem estrutura') AS nome_estrutura,
        CAST(a.gd AS DECIMAL(20,2)) AS gross_direct,
        CAST(a.gt AS DECIMAL(20,2)) AS gross_transfer,
        CAST(a.gd + a.gt AS DECIMAL(20,2)) AS gross_total,
        CAST(a.rd AS DECIMAL(20,2)) AS redeemed_direct,
        CAST(a.rt AS DECIMAL(20,2)) AS redeemed_transfer,
        CAST(a.rd + a.rt AS DECIMAL(20,2)) AS redeemed_total,
        CAST(a.gd + a.rd AS DECIMAL(20,2)) AS net_direct,
        CAST(a.gt + a.rt AS DECIMAL(20,2)) AS net_transfer,
        CAST(a.gd + a.gt + a.rd + a.rt AS DECIMAL(20,2)) AS net_total,
        CAST(CASE WHEN a.n_in > 0 THEN """ + half_up_ratio("(a.gd + a.gt)", "a.n_in", 2) + """ ELSE 0 END AS DECIMAL(20,2)) AS avg_inflow_ticket,
        CAST(CASE WHEN a.n_out > 0 THEN """ + half_up_ratio("(a.rd + a.rt)", "a.n_out", 2) + """ ELSE 0 END AS DECIMAL(20,2)) AS avg_redemption_ticket,
        a.clients_depositing, a.clients_redeeming, a.clients_only_depositing,
        a.clients_only_redeeming, a.clients_both
    FROM advisor_months a
    JOIN labels l ON a.month = l.month
    LEFT JOIN people p ON a.cod_assessor = p.code
    LEFT JOIN names n ON p.crm_id = n.crm_id
)
"""

INFLOWS_FACT_SQL = "WITH " + FACT_CTES + "SELECT * FROM inflows"
REDEMPTIONS_FACT_SQL = "WITH " + FACT_CTES + "SELECT * FROM redemptions"
ADVISOR_NET_FLOW_SQL = "WITH " + FACT_CTES + "SELECT * FROM advisor_mart"

CLIENT_NET_FLOW_SQL = "WITH " + FACT_CTES + """,
lifetime AS (
    SELECT cod_xp, min(data_ref) AS first_activity,
        max(data_ref) FILTER (WHERE is_inflow) AS last_inflow,
        max(data_ref) FILTER (WHERE NOT is_inflow) AS last_redemption
    FROM flows GROUP BY 1
),
registered AS (
    SELECT account, min(data_cadastro) AS registered FROM positions GROUP BY 1
)
SELECT c.month, c.cod_xp, c.cod_assessor,
    CAST(gd AS DECIMAL(20,2)) AS gross_direct, CAST(gt AS DECIMAL(20,2)) AS gross_transfer,
    CAST(gd + gt AS DECIMAL(20,2)) AS gross_total,
    CAST(rd AS DECIMAL(20,2)) AS redeemed_direct, CAST(rt AS DECIMAL(20,2)) AS redeemed_transfer,
    CAST(rd + rt AS DECIMAL(20,2)) AS redeemed_total,
    CAST(gd + rd AS DECIMAL(20,2)) AS net_direct, CAST(gt + rt AS DECIMAL(20,2)) AS net_transfer,
    CAST(gd + gt + rd + rt AS DECIMAL(20,2)) AS net_total,
    n_inflows, n_redemptions, l.first_activity, l.last_inflow, l.last_redemption,
    CAST((year(c.month) * 12 + month(c.month)) - (year(r.registered) * 12 + month(r.registered)) AS INTEGER)
        AS meses_desde_cadastro
FROM client_months c
LEFT JOIN lifetime l ON c.cod_xp = l.cod_xp
LEFT JOIN registered r ON c.cod_xp = r.account
"""

NET_FLOW_RECONCILIATION_SQL = "WITH " + FACT_CTES + """,
src AS (
    SELECT month, sum(value) FILTER (WHERE is_inflow) AS sg, sum(value) FILTER (WHERE NOT is_inflow) AS sr
    FROM flows GROUP BY 1
),
mrt AS (
    SELECT month, sum(gross_total) AS mg, sum(redeemed_total) AS mr, sum(net_total) AS mn, count(*) AS rows_,
        bool_and(clients_depositing = clients_only_depositing + clients_both
                 AND clients_redeeming = clients_only_redeeming + clients_both) AS cok
    FROM advisor_mart GROUP BY 1
)
SELECT coalesce(s.month, m.month) AS month,
    CAST(coalesce(sg, 0) AS DECIMAL(22,2)) AS source_gross,
    CAST(coalesce(sr, 0) AS DECIMAL(22,2)) AS source_redeemed,
    CAST(coalesce(mg, 0) AS DECIMAL(22,2)) AS mart_gross,
    CAST(coalesce(mr, 0) AS DECIMAL(22,2)) AS mart_redeemed,
    CAST(coalesce(mn, 0) AS DECIMAL(22,2)) AS mart_net,
    CAST(coalesce(rows_, 0) AS BIGINT) AS mart_rows,
    coalesce(sg, 0) = coalesce(mg, 0) AS gross_ok,
    coalesce(sr, 0) = coalesce(mr, 0) AS redeemed_ok,
    abs(coalesce(mn, 0) - coalesce(mg, 0) - coalesce(mr, 0)) <= 0.01 AS net_ok,
    coalesce(cok, true) AS clients_ok
FROM src s FULL JOIN mrt m ON s.month = m.month
"""

FLOW_BY_TEAM_SQL = "WITH " + FACT_CTES + """
SELECT month, nome_estrutura,
    CAST(sum(gross_total) AS DECIMAL(22,2)) AS gross_total,
    CAST(sum(redeemed_total) AS DECIMAL(22,2)) AS redeemed_total,
    CAST(sum(net_total) AS DECIMAL(22,2)) AS net_total,
    count(*) AS advisors,
    CAST(""" + half_up_ratio("sum(net_total)", "count(*)", 2) + """ AS DECIMAL(22,2)) AS avg_net_per_advisor
FROM advisor_mart GROUP BY 1, 2
"""

ADVISOR_FLOW_RANK_SQL = "WITH " + FACT_CTES + """
SELECT month, cod_assessor, net_total,
    CAST(rank() OVER (PARTITION BY month ORDER BY net_total DESC) AS INTEGER) AS rank,
    count(*) OVER (PARTITION BY month) AS advisors
FROM advisor_mart
"""

ADVISOR_OUTFLOW_RISK_SQL = "WITH " + FACT_CTES + """
SELECT CAST(year(month) AS INTEGER) AS ano, cod_assessor,
    CAST(sum(clients_depositing) AS BIGINT) AS depositing,
    CAST(sum(clients_only_redeeming) AS BIGINT) AS only_redeeming,
    CAST(""" + half_up_ratio("sum(clients_only_redeeming) * 100", "sum(clients_depositing)", 2) + """ AS DECIMAL(18,2)) AS risk_pct
FROM advisor_mart GROUP BY 1, 2 HAVING sum(clients_depositing) > 5
"""

MONTHS_WITHOUT_FLOWS_SQL = "WITH " + FACT_CTES + """,
span AS (SELECT min(month) AS lo, max(month) AS hi FROM advisor_mart)
SELECT CAST(g.month AS DATE) AS month
FROM span, generate_series(span.lo, span.hi, INTERVAL 1 MONTH) AS g(month)
WHERE CAST(g.month AS DATE) NOT IN (SELECT month FROM advisor_mart)
"""

NEGATIVE_FLOW_STREAKS_SQL = "WITH " + FACT_CTES + """,
monthly AS (
    SELECT cod_xp, month, sum(gd + gt + rd + rt) AS net FROM client_months GROUP BY 1, 2
),
lagged AS (
    SELECT *, lag(net, 1) OVER (PARTITION BY cod_xp ORDER BY month) AS p1,
              lag(net, 2) OVER (PARTITION BY cod_xp ORDER BY month) AS p2
    FROM monthly
)
SELECT cod_xp, min(month) AS streak_end FROM lagged
WHERE net < 0 AND p1 < 0 AND p2 < 0 GROUP BY cod_xp
"""
