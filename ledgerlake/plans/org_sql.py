"""Reference SQL (DuckDB dialect) for lifecycle, activations, teams, overlaps and transfers."""

LIFECYCLE_CTES = """
people AS (
    SELECT upper(trim(cod_aai)) AS code, min(crm_id) AS crm_id
    FROM advisor_memberships WHERE nullif(upper(trim(cod_aai)), '') IS NOT NULL GROUP BY 1
),
events AS (
    SELECT DISTINCT * FROM account_events
),
lifecycle AS (
    SELECT e.data_ref, e.cod_xp, upper(trim(e.cod_aai)) AS cod_aai, p.crm_id,
        (SELECT m.id_estrutura FROM advisor_memberships m
          WHERE m.crm_id = p.crm_id AND m.data_entrada <= e.data_ref
            AND (m.data_saida IS NULL OR e.data_ref <= m.data_saida)
          ORDER BY m.data_entrada DESC, m.id_estrutura LIMIT 1) AS id_estrutura,
        trim(strip_accents(lower(e.faixa_pl))) AS faixa_pl, e.tipo_movimentacao
    FROM events e JOIN people p ON upper(trim(e.cod_aai)) = p.code
)
"""

LIFECYCLE_FACT_SQL = "WITH " + LIFECYCLE_CTES + "SELECT * FROM lifecycle"

_COUNTS = ("opened_ate_300k", "opened_acima_300k", "activated_ate_300k", "activated_acima_300k")


def _horizon_columns() -> str:
    cols = []
    for c in _COUNTS:
        for n in (3, 6, 12):
            cols.append(f"CAST(sum({c}) OVER (PARTITION BY crm_id ORDER BY mi RANGE BETWEEN {n - 1} PRECEDING "
                        f"AND CURRENT ROW) AS BIGINT) AS {c}_{n}m")
        cols.append(f"CAST(sum({c}) OVER (PARTITION BY crm_id, year(month), quarter(month) ORDER BY month) AS BIGINT) AS {c}_qtd")
        cols.append(f"CAST(sum({c}) OVER (PARTITION BY crm_id, year(month), month(month) <= 6 ORDER BY month) AS BIGINT) AS {c}_std")
        cols.append(f"CAST(sum({c}) OVER (PARTITION BY crm_id, year(month) ORDER BY month) AS BIGINT) AS {c}_ytd")
    return ",\n        ".join(cols)


def _horizon_names() -> str:
    return ", ".join(f"h.{c}_{s}" for c in _COUNTS for s in ("3m", "6m", "12m", "qtd", "std", "ytd"))


ADVISOR_ACTIVATIONS_SQL = "WITH " + LIFECYCLE_CTES + f""",
ev AS (
    SELECT CAST(date_trunc('month', data_ref) AS DATE) AS month, crm_id, id_estrutura,
        lower(trim(tipo_movimentacao)) AS kind, faixa_pl
    FROM lifecycle WHERE lower(trim(tipo_movimentacao)) IN ('habilitacao', 'ativacao')
),
team_months AS (
    SELECT month, crm_id, id_estrutura,
        CAST(count(*) FILTER (WHERE kind = 'habilitacao' AND faixa_pl = 'ate 300k') AS BIGINT) AS opened_ate_300k,
        CAST(count(*) FILTER (WHERE kind = 'habilitacao' AND faixa_pl <> 'ate 300k') AS BIGINT) AS opened_acima_300k,
        CAST(count(*) FILTER (WHERE kind = 'ativacao' AND faixa_pl = 'ate 300k') AS BIGINT) AS activated_ate_300k,
        CAST(count(*) FILTER (WHERE kind = 'ativacao' AND faixa_pl <> 'ate 300k') AS BIGINT) AS activated_acima_300k
    FROM ev GROUP BY 1, 2, 3
),
person_months AS (
    SELECT month, crm_id, year(month) * 12 + month(month) AS mi,
        sum(opened_ate_300k) AS opened_ate_300k, sum(opened_acima_300k) AS opened_acima_300k,
        sum(activated_ate_300k) AS activated_ate_300k, sum(activated_acima_300k) AS activated_acima_300k
    FROM team_months GROUP BY 1, 2
),
horizons AS (
    SELECT month, crm_id,
        {_horizon_columns()}
    FROM person_months
)
SELECT t.month, t.crm_id, t.id_estrutura, t.opened_ate_300k, t.opened_acima_300k,
    t.activated_ate_300k, t.activated_acima_300k, {_horizon_names()}
FROM team_months t JOIN horizons h ON t.month = h.month AND t.crm_id = h.crm_id
"""

TEAM_HIERARCHY_SQL = """
WITH RECURSIVE nodes AS (
    SELECT DISTINCT node FROM (
        SELECT id_estrutura AS node FROM advisor_memberships
        UNION ALL SELECT estrutura_pai FROM advisor_memberships
    ) WHERE node IS NOT NULL
),
edges AS (
    SELECT id_estrutura AS node, min(estrutura_pai) AS parent, min(nome_estrutura) AS nome_estrutura
    FROM advisor_memberships WHERE id_estrutura IS NOT NULL GROUP BY 1
),
graph AS (SELECT n.node, e.parent, e.nome_estrutura FROM nodes n LEFT JOIN edges e ON n.node = e.node),
walk(node, root_id, depth, path) AS (
    SELECT node, node, 0, CAST(node AS VARCHAR) FROM graph WHERE parent IS NULL
    UNION ALL
    SELECT g.node, w.root_id, w.depth + 1, w.path || '>' || CAST(g.node AS VARCHAR)
    FROM graph g JOIN walk w ON g.parent = w.node WHERE w.depth < 100
)
SELECT CAST(w.node AS BIGINT) AS id_estrutura, CAST(w.root_id AS BIGINT) AS root_id,
       CAST(w.depth AS INTEGER) AS depth, w.path, g.nome_estrutura
FROM walk w JOIN graph g ON w.node = g.node
"""

MEMBERSHIP_OVERLAPS_SQL = """
WITH d AS (
    SELECT *, row_number() OVER (PARTITION BY crm_id ORDER BY data_entrada, id_estrutura NULLS LAST,
        data_saida NULLS LAST, cod_aai NULLS LAST, nome_pessoa NULLS LAST, assessor_nivel NULLS LAST,
        nome_estrutura NULLS LAST, estrutura_pai NULLS LAST) AS pos
    FROM (SELECT DISTINCT * FROM advisor_memberships)
)
SELECT a.crm_id, a.id_estrutura AS a_estrutura, a.data_entrada AS a_entrada, a.data_saida AS a_saida,
       b.id_estrutura AS b_estrutura, b.data_entrada AS b_entrada, b.data_saida AS b_saida
FROM d a JOIN d b ON a.crm_id = b.crm_id AND a.pos < b.pos
WHERE (b.data_saida IS NULL OR a.data_entrada <= b.data_saida)
  AND (a.data_saida IS NULL OR b.data_entrada <= a.data_saida)
"""

TRANSFERS_CLEAN_CTE = """
clean AS (
    SELECT cod_xp,
        nullif(upper(regexp_replace(cod_aai_origem, '[^A-Za-z0-9]', '', 'g')), '') AS cod_aai_origem,
        nullif(upper(regexp_replace(cod_aai_destino, '[^A-Za-z0-9]', '', 'g')), '') AS cod_aai_destino,
        data_solicitacao, data_transferencia,
        trim(strip_accents(lower(status))) AS status, data_carga
    FROM transfer_requests
)
"""

TRANSFERS_FEED_CLEAN_SQL = "WITH " + TRANSFERS_CLEAN_CTE + "SELECT * FROM clean"

TRANSFER_STATISTICS_SQL = "WITH " + TRANSFERS_CLEAN_CTE + """,
d AS (SELECT DISTINCT * FROM clean),
roles AS (
    SELECT cod_aai_destino AS cod_aai, true AS incoming, status = 'concluido' AS done,
           data_solicitacao, data_transferencia FROM d
    UNION ALL
    SELECT cod_aai_origem, false, status = 'concluido', data_solicitacao, data_transferencia FROM d
)
SELECT cod_aai,
    count(*) FILTER (WHERE incoming) AS requests,
    count(*) FILTER (WHERE incoming AND done) AS gains,
    count(*) FILTER (WHERE NOT incoming AND done) AS losses,
    count(*) FILTER (WHERE incoming AND done) - count(*) FILTER (WHERE NOT incoming AND done) AS net,
    CASE WHEN count(*) FILTER (WHERE incoming) > 0
         THEN count(*) FILTER (WHERE incoming AND done) / count(*) FILTER (WHERE incoming) END AS approval_rate,
    avg(CASE WHEN incoming AND done THEN datediff('day', data_solicitacao, data_transferencia) END) AS avg_days
FROM roles WHERE cod_aai IS NOT NULL GROUP BY cod_aai
"""
