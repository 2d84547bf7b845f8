"""Reference SQL (DuckDB dialect) for the survey queries."""

SURVEY_CTES = """
inv AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY survey_id ORDER BY data_carga DESC, survey_status DESC NULLS LAST,
            cod_assessor NULLS LAST, customer_id NULLS LAST, data_entrega NULLS LAST, data_resposta NULLS LAST,
            invitation_opened_date NULLS LAST, survey_start_date NULLS LAST, invitation_opened NULLS LAST) AS rn
        FROM survey_invites
    ) WHERE rn = 1
),
ans AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY survey_id ORDER BY data_carga DESC,
            xp_aniversario_nps_assessor DESC NULLS LAST, customer_id NULLS LAST, cod_assessor NULLS LAST,
            data_resposta NULLS LAST, xp_aniversario_nps_xp NULLS LAST,
            xp_aniversario_recomendaria_assessor NULLS LAST, xp_aniversario_razao_nps_assessor NULLS LAST,
            xp_aniversario_comentario_assessor NULLS LAST) AS rn
        FROM survey_answers
    ) WHERE rn = 1
),
surveys AS (
    SELECT coalesce(a.survey_id, i.survey_id) AS survey_id,
        upper(trim(coalesce(a.cod_assessor, i.cod_assessor))) AS cod_assessor,
        coalesce(a.customer_id, i.customer_id) AS customer_id,
        i.data_entrega,
        coalesce(a.data_resposta, i.data_resposta) AS data_resposta,
        lower(trim(i.survey_status)) AS survey_status,
        lower(trim(i.invitation_opened)) AS convite_aberto,
        a.xp_aniversario_nps_assessor AS nps_assessor,
        a.xp_aniversario_nps_xp AS nps_xp,
        CASE WHEN a.xp_aniversario_nps_assessor >= 9 THEN 'Promotor' WHEN a.xp_aniversario_nps_assessor >= 7 THEN 'Neutro'
             WHEN a.xp_aniversario_nps_assessor >= 0 THEN 'Detrator' END AS classe_assessor,
        CASE WHEN a.xp_aniversario_nps_xp >= 9 THEN 'Promotor' WHEN a.xp_aniversario_nps_xp >= 7 THEN 'Neutro'
             WHEN a.xp_aniversario_nps_xp >= 0 THEN 'Detrator' END AS classe_xp,
        lower(trim(a.xp_aniversario_recomendaria_assessor)) AS recomendaria,
        trim(a.xp_aniversario_razao_nps_assessor) AS razao,
        nullif(trim(a.xp_aniversario_comentario_assessor), '') AS comentario
    FROM inv i FULL JOIN ans a ON i.survey_id = a.survey_id
)
"""

SURVEY_FACT_SQL = "WITH " + SURVEY_CTES + "SELECT * FROM surveys"

SURVEY_FUNNEL_SQL = "WITH " + SURVEY_CTES + """
SELECT survey_status,
    CAST(CASE survey_status WHEN 'delivery_bounced' THEN 1 WHEN 'not_sampled' THEN 2 WHEN 'expired' THEN 3
         WHEN 'delivered' THEN 4 WHEN 'opened' THEN 5 WHEN 'completed' THEN 6 ELSE 7 END AS INTEGER) AS step,
    count(*) AS n, count(*) / (SELECT count(*) FROM surveys) AS share,
    count(data_resposta) AS answered,
    avg(CASE WHEN data_entrega IS NOT NULL AND data_resposta IS NOT NULL
             THEN datediff('day', data_entrega, data_resposta) END) AS mean_delay_days
FROM surveys GROUP BY survey_status
"""

DETRACTOR_COMMENTS_SQL = "WITH " + SURVEY_CTES + """
SELECT survey_id, cod_assessor, data_resposta, nps_assessor, razao, comentario
FROM surveys WHERE nps_assessor <= 6 AND length(comentario) > 10
"""

ADVISOR_NPS_SQL = "WITH " + SURVEY_CTES + """,
facts AS (SELECT * FROM surveys WHERE cod_assessor IS NOT NULL),
months AS (
    SELECT DISTINCT m AS month FROM (
        SELECT CAST(date_trunc('month', data_entrega) AS DATE) AS m FROM facts
        UNION ALL SELECT CAST(date_trunc('month', data_resposta) AS DATE) FROM facts
    ) WHERE m IS NOT NULL
),
spine AS (SELECT a.cod_assessor, m.month FROM (SELECT DISTINCT cod_assessor FROM facts) a, months m),
sent AS (
    SELECT cod_assessor, CAST(date_trunc('month', data_entrega) AS DATE) AS month,
        count(DISTINCT survey_id) AS sent,
        count(DISTINCT CASE WHEN convite_aberto = 'sim' THEN survey_id END) AS opened
    FROM facts
    WHERE data_entrega IS NOT NULL AND survey_status NOT IN ('delivery_bounced', 'not_sampled', 'expired')
    GROUP BY 1, 2
),
answered AS (
    SELECT cod_assessor, CAST(date_trunc('month', data_resposta) AS DATE) AS month,
        count(DISTINCT survey_id) AS answered,
        count(DISTINCT CASE WHEN classe_assessor = 'Promotor' THEN survey_id END) AS promoters,
        count(DISTINCT CASE WHEN classe_assessor = 'Neutro' THEN survey_id END) AS neutrals,
        count(DISTINCT CASE WHEN classe_assessor = 'Detrator' THEN survey_id END) AS detractors,
        count(DISTINCT CASE WHEN recomendaria = 'sim' THEN survey_id END) AS rec
    FROM facts WHERE data_resposta IS NOT NULL GROUP BY 1, 2
),
reasons AS (
    SELECT cod_assessor, month, razao FROM (
        SELECT cod_assessor, CAST(date_trunc('month', data_resposta) AS DATE) AS month, razao,
            row_number() OVER (PARTITION BY cod_assessor, month
                               ORDER BY count(*) DESC, razao) AS rn
        FROM facts WHERE data_resposta IS NOT NULL AND razao IS NOT NULL GROUP BY 1, 2, 3
    ) WHERE rn = 1
),
base AS (
    SELECT s.month, s.cod_assessor,
        coalesce(se.sent, 0) AS sent, coalesce(se.opened, 0) AS opened,
        coalesce(an.answered, 0) AS answered, coalesce(an.promoters, 0) AS promoters,
        coalesce(an.neutrals, 0) AS neutrals, coalesce(an.detractors, 0) AS detractors,
        coalesce(an.rec, 0) AS rec, r.razao AS top_reason
    FROM spine s
    LEFT JOIN sent se ON s.cod_assessor = se.cod_assessor AND s.month = se.month
    LEFT JOIN answered an ON s.cod_assessor = an.cod_assessor AND s.month = an.month
    LEFT JOIN reasons r ON s.cod_assessor = r.cod_assessor AND s.month = r.month
),
rates AS (
    SELECT *,
        CASE WHEN promoters + neutrals + detractors > 0
             THEN (promoters - detractors) / (promoters + neutrals + detractors) END AS nps_mes,
        CASE WHEN answered > 0 AND sent > 0 THEN answered / sent END AS response_rate,
        CASE WHEN sent > 0 THEN opened / sent END AS open_rate,
        CASE WHEN answered > 0 THEN rec / answered END AS recommend_rate
    FROM base
),
people AS (
    SELECT upper(trim(cod_aai)) AS code, min(crm_id) AS crm_id
    FROM advisor_memberships WHERE nullif(upper(trim(cod_aai)), '') IS NOT NULL GROUP BY 1
),
current_team AS (
    SELECT p.code, (SELECT m.nome_estrutura FROM advisor_memberships m
                    WHERE m.crm_id = p.crm_id AND m.data_saida IS NULL
                    ORDER BY m.data_entrada DESC, m.id_estrutura LIMIT 1) AS nome_estrutura
    FROM people p
)
SELECT month, cod_assessor, sent, opened, answered, promoters, neutrals, detractors,
    nps_mes, response_rate, open_rate, recommend_rate,
    avg(nps_mes) OVER (PARTITION BY cod_assessor ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS nps_3m,
    avg(nps_mes) OVER (PARTITION BY cod_assessor ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS nps_6m,
    avg(nps_mes) OVER (PARTITION BY cod_assessor ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS nps_12m,
    avg(nps_mes) OVER (PARTITION BY cod_assessor, year(month), quarter(month) ORDER BY month) AS nps_trimestre,
    avg(nps_mes) OVER (PARTITION BY cod_assessor, year(month), month(month) <= 6 ORDER BY month) AS nps_semestre,
    avg(nps_mes) OVER (PARTITION BY cod_assessor, year(month) ORDER BY month) AS nps_ano,
    top_reason, t.nome_estrutura
FROM rates LEFT JOIN current_team t ON rates.cod_assessor = t.code
"""
