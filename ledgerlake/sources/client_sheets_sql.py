"""Reference SQL (DuckDB dialect) for the effort, holdings, external account and registry feeds and the reports on them."""

from ledgerlake.sources.client_sheets import EFFORT_AMOUNTS, EFFORT_RATIOS, HOLDINGS_CELLS


def amount(cell: str, scale: int = 2) -> str:
    text = f"trim(CASE WHEN contains({cell}, ',') THEN replace(replace({cell}, '.', ''), ',', '.') ELSE {cell} END)"
    return f"CAST(round(try_cast(nullif({text}, '') AS DECIMAL(38,10)), {scale}) AS DECIMAL(18,{scale}))"


def day(cell: str) -> str:
    return f"CAST(coalesce(try_strptime(trim({cell}), '%d/%m/%Y'), try_strptime(trim({cell}), '%Y-%m-%d')) AS DATE)"


def folded(cell: str) -> str:
    return f"nullif(trim(strip_accents(lower({cell}))), '')"


def month(cell: str) -> str:
    return f"CAST(try_strptime(replace(replace(trim({cell}), '-', ''), '/', '') || '01', '%Y%m%d') AS DATE)"


def body(name: str, table: str, files: str = "") -> str:
    """Rows of the files whose name starts with ``files``, without the two footer rows of each."""
    return f"""{name} AS (
    SELECT * FROM {table} WHERE starts_with(source_file, '{files}')
    QUALIFY count(*) OVER (PARTITION BY source_file) <= 2 OR row_number() OVER (PARTITION BY source_file ORDER BY row_no DESC) > 2
)"""


CODE = "nullif(upper(trim({})), '')"
ACCOUNT = "try_cast(nullif(regexp_extract({}, '[0-9]+'), '') AS BIGINT)"
DELIVERED = "CAST(regexp_extract(source_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS data_carga"

EFFORT_CTES = f"""{body("effort_body", "effort_sheet_rows")},
effort AS (
    SELECT * FROM (
        SELECT source_file, row_no, {month("ano_mes")} AS month, {CODE.format("cod_assessor")} AS cod_assessor,
            {", ".join(f"{amount(c, 8)} AS {c}" for c in EFFORT_RATIOS)}, {", ".join(f"{amount(c)} AS {c}" for c in EFFORT_AMOUNTS)}, {DELIVERED}
        FROM effort_body
    ) WHERE month IS NOT NULL AND cod_assessor IS NOT NULL
)"""
EFFORT_FEED_SQL = f"WITH {EFFORT_CTES} SELECT * FROM effort"

COMPONENTS = ", ".join(c for c in (*EFFORT_RATIOS, *EFFORT_AMOUNTS) if c != "iea_final")
EFFORT_FACT_CTES = f"""{EFFORT_CTES},
latest AS (SELECT * FROM effort QUALIFY row_number() OVER (PARTITION BY cod_assessor, month ORDER BY source_file DESC, row_no DESC) = 1),
fact AS (
    SELECT month, cod_assessor, iea_final,
        {", ".join(f"avg(CAST(iea_final AS DOUBLE)) OVER (PARTITION BY cod_assessor ORDER BY month ROWS {n - 1} PRECEDING) AS iea_{n}m" for n in (3, 6, 12))},
        {COMPONENTS}
    FROM latest
)"""
EFFORT_FACT_SQL = f"WITH {EFFORT_FACT_CTES} SELECT * FROM fact"

ADVISOR_EFFORT_SQL = f"""
WITH {EFFORT_FACT_CTES},
people AS (
    SELECT {CODE.format("cod_aai")} AS cod_assessor, min(crm_id) AS crm_id FROM advisor_memberships GROUP BY 1
),
names AS (SELECT crm_id, min(trim(nome_pessoa)) AS nome_pessoa FROM advisor_memberships GROUP BY 1),
months AS (SELECT DISTINCT crm_id, month FROM fact JOIN people USING (cod_assessor)),
teams AS (
    SELECT months.crm_id, month, id_estrutura, nome_estrutura FROM months JOIN advisor_memberships m
        ON m.crm_id = months.crm_id AND month >= data_entrada AND (data_saida IS NULL OR month <= data_saida)
    QUALIFY row_number() OVER (PARTITION BY months.crm_id, month ORDER BY data_entrada DESC, id_estrutura) = 1
)
SELECT month, cod_assessor, crm_id, nome_pessoa, id_estrutura, nome_estrutura, iea_final, iea_3m, iea_6m, iea_12m,
    {", ".join(f"(SELECT avg(CAST(o.iea_final AS DOUBLE)) FROM fact o WHERE o.cod_assessor = fact.cod_assessor AND o.month <= fact.month AND {same}) AS iea_{name}"
               for name, same in (("trimestre", "date_trunc('quarter', o.month) = date_trunc('quarter', fact.month)"),
                                  ("semestre", "year(o.month) = year(fact.month) AND (month(o.month) > 6) = (month(fact.month) > 6)"),
                                  ("ano", "year(o.month) = year(fact.month)")))},
    {COMPONENTS}
FROM fact JOIN people USING (cod_assessor) JOIN names USING (crm_id) LEFT JOIN teams USING (crm_id, month)
"""

HOLDINGS_CTES = f"""holdings AS (
    SELECT source_file, min(row_no) AS row_no, data_ref, cod_xp, cod_aai, produto, sub_produto, produto_em_garantia, cnpj_fundo, ativo, emissor,
        data_de_vencimento, quantidade, net, data_carga
    FROM (
        SELECT source_file, row_no, {day("data")} AS data_ref, {ACCOUNT.format("cliente")} AS cod_xp, {CODE.format("assessor")} AS cod_aai,
            {folded("produto")} AS produto, {folded("sub_produto")} AS sub_produto, {folded("produto_em_garantia")} AS produto_em_garantia,
            nullif(regexp_replace(upper(cnpj_fundo), '[^A-Z0-9]', '', 'g'), '') AS cnpj_fundo, {folded("ativo")} AS ativo, {folded("emissor")} AS emissor,
            {day("data_de_vencimento")} AS data_de_vencimento, {amount("quantidade", 4)} AS quantidade, {amount("net")} AS net, {DELIVERED}
        FROM holdings_sheet_rows WHERE coalesce({", ".join(HOLDINGS_CELLS)}) IS NOT NULL
    ) GROUP BY ALL
)"""
HOLDINGS_FEED_SQL = f"WITH {HOLDINGS_CTES} SELECT * FROM holdings"

ISSUER_CONCENTRATION_SQL = f"""
WITH {HOLDINGS_CTES},
latest AS (SELECT * FROM holdings WHERE data_ref = (SELECT max(data_ref) FROM holdings))
SELECT data_ref, cod_aai, emissor, count(DISTINCT cod_xp) AS clients, sum(net) AS exposure
FROM latest WHERE data_carga = (SELECT max(data_carga) FROM latest) AND emissor IS NOT NULL
GROUP BY ALL HAVING sum(net) > 1000000
"""

CONSENTS_CTES = f"""{body("consents_body", "client_sheet_rows", "oi_habilitacao_")},
consent_entries AS (
    SELECT source_file, min(row_no) AS row_no, month, data_permissao, cod_xp, cod_aai, tipo_pessoa, status_termo, instituicao, sow, auc, auc_atual,
        grupo_clientes, sugestao_estrategia, data_carga
    FROM (
        SELECT source_file, row_no, {month("ano_mes")} AS month, CAST(try_strptime(trim(data_permissao), '%Y%m%d') AS DATE) AS data_permissao,
            {ACCOUNT.format("cod_conta")} AS cod_xp, {CODE.format("cod_assessor")} AS cod_aai, {CODE.format("tipo_pessoa")} AS tipo_pessoa,
            {folded("status_termo")} AS status_termo, {folded("instituicao_bancaria")} AS instituicao, coalesce({amount("sow", 6)}, 0) AS sow,
            coalesce({amount("auc")}, 0) AS auc, coalesce({amount("auc_atual")}, 0) AS auc_atual, {folded("grupo_clientes")} AS grupo_clientes,
            {folded("sugestao_estrategia")} AS sugestao_estrategia, {DELIVERED}
        FROM consents_body WHERE trim(data_permissao) <> ''
    ) GROUP BY ALL
),
consents AS (SELECT e.* FROM consent_entries e JOIN (SELECT month, max(source_file) AS source_file FROM consent_entries GROUP BY 1) USING (month, source_file))"""

POSITIONS_CTES = f"""{body("positions_body", "client_sheet_rows", "oi_extrato_")},
positions AS (
    SELECT source_file, min(row_no) AS row_no, cod_xp, cod_aai, segmento, cod_matriz, instituicao, produto, sub_produto, ativo, valor_bruto, valor_liquido, data_carga
    FROM (
        SELECT source_file, row_no, {ACCOUNT.format("cod_conta")} AS cod_xp, {CODE.format("cod_assessor")} AS cod_aai, {folded("segmento")} AS segmento,
            {CODE.format("cod_matriz")} AS cod_matriz, {folded("instituicao_bancaria")} AS instituicao, {folded("produtos")} AS produto,
            {folded("sub_produtos")} AS sub_produto, {folded("ativo")} AS ativo, {amount("valor_bruto")} AS valor_bruto, {amount("valor_liquido")} AS valor_liquido, {DELIVERED}
        FROM positions_body
    ) GROUP BY ALL
)"""

EXTERNAL_ACCOUNTS_FEEDS_SQL = f"""
WITH {CONSENTS_CTES},
{POSITIONS_CTES}
SELECT *, 'consent' AS kind, NULL AS segmento, NULL AS cod_matriz, NULL AS produto, NULL AS sub_produto, NULL AS ativo, NULL AS valor_bruto, NULL AS valor_liquido
FROM consents
UNION ALL BY NAME SELECT *, 'position' AS kind FROM positions
"""


def opportunity(dimension: str, key: str) -> str:
    potential = f"""SELECT CAST({key} AS VARCHAR) AS value, cod_xp, NULL AS valor_liquido, auc * (1 - least(sow, 1)) AS potential FROM consents
        WHERE data_carga = (SELECT max(data_carga) FROM consents) AND status_termo = 'recebido' AND auc >= 0 UNION ALL""" if key != "produto" else ""
    return f"""SELECT '{dimension}' AS dimension, value, count(DISTINCT cod_xp) AS clients, CAST(round(sum(potential), 2) AS DECIMAL(28,2)) AS potential,
        sum(valor_liquido) AS external_assets, NULL AS new_consents, NULL AS all_consents
    FROM ({potential} SELECT CAST({key} AS VARCHAR) AS value, cod_xp, valor_liquido, CAST(NULL AS DECIMAL(28,8)) AS potential FROM positions
          WHERE data_carga = (SELECT max(data_carga) FROM positions))
    WHERE value IS NOT NULL GROUP BY value"""


EXTERNAL_OPPORTUNITY_SQL = f"""
WITH {CONSENTS_CTES},
{POSITIONS_CTES},
since AS (SELECT min(data_permissao) AS since FROM consents WHERE data_permissao IS NOT NULL GROUP BY cod_xp, instituicao)
{" UNION ALL ".join(opportunity(d, k) for d, k in (("advisor", "cod_aai"), ("institution", "instituicao"), ("product", "produto"), ("client", "cod_xp")))}
UNION ALL
SELECT 'month', CAST(CAST(date_trunc('month', since) AS DATE) AS VARCHAR), NULL, NULL, NULL, count(*), sum(count(*)) OVER (ORDER BY date_trunc('month', since))
FROM since GROUP BY date_trunc('month', since)
"""

REGISTRY_CTES = f"""registry AS (
    SELECT *, CASE length(cpf_cnpj) WHEN 11 THEN 'PF' WHEN 14 THEN 'PJ' END AS tipo_pessoa FROM (
        SELECT source_file, row_no, {ACCOUNT.format("cod_xp")} AS cod_xp, nullif(trim(nome_cliente), '') AS nome_cliente,
            nullif(regexp_replace(upper(cpf_cnpj), '[^A-Z0-9]', '', 'g'), '') AS cpf_cnpj,
            coalesce(CAST(try_cast(nullif(replace(regexp_replace(patrimonio, '[^0-9,-]', '', 'g'), ',', '.'), '') AS DECIMAL(18,2)) AS DECIMAL(18,2)), 0) AS patrimonio,
            {folded("segmento")} AS segmento, {folded("suitability")} AS suitability, {folded("tipo_investidor")} AS tipo_investidor, {CODE.format("cod_aai")} AS cod_aai, {DELIVERED}
        FROM client_sheet_rows WHERE starts_with(source_file, 'rpa_clientes_')
    ) WHERE cod_xp IS NOT NULL
)"""
CLIENT_REGISTRY_FEED_SQL = f"""
WITH {REGISTRY_CTES}
SELECT * FROM registry QUALIFY row_number() OVER (PARTITION BY cod_xp ORDER BY source_file, row_no DESC) = 1
"""
