"""Reference SQL (DuckDB dialect) for the movement feed, used to test the Spark jobs.

Each constant is a complete query over the landed tables registered as views
under their names.  The ``*_CTES`` fragments are shared by queries built on
the typed movements.
"""

SHEET_BODY_CTES = """
no_banner AS (
    SELECT * FROM flow_sheet_rows
    WHERE NOT (
        coalesce(lower(data) LIKE '%filtros aplicados:%', false)
        OR coalesce(lower(assessor) LIKE '%filtros aplicados:%', false)
        OR coalesce(lower(cod_do_cliente) LIKE '%filtros aplicados:%', false)
        OR coalesce(lower(tipo_de_captacao) LIKE '%filtros aplicados:%', false)
        OR coalesce(lower(aux) LIKE '%filtros aplicados:%', false)
        OR coalesce(lower(captacao) LIKE '%filtros aplicados:%', false)
    )
),
positioned AS (
    SELECT *,
        row_number() OVER (PARTITION BY source_file ORDER BY row_no DESC) AS pos_from_end,
        count(*) OVER (PARTITION BY source_file) AS file_rows
    FROM no_banner
),
sheet_body AS (
    SELECT source_file, row_no, data, assessor, cod_do_cliente, tipo_de_captacao, aux, captacao
    FROM positioned
    WHERE file_rows <= 2 OR pos_from_end > 2
),
parsed AS (
    SELECT
        source_file,
        row_no,
        CAST(coalesce(
            try_strptime(trim(data), '%d/%m/%Y'),
            try_strptime(trim(data), '%d-%m-%Y'),
            try_strptime(trim(data), '%d.%m.%Y'),
            try_strptime(trim(data), '%d/%m/%Y %H:%M:%S'),
            try_strptime(trim(data), '%d-%m-%Y %H:%M:%S'),
            try_strptime(trim(data), '%d.%m.%Y %H:%M:%S'),
            try_strptime(trim(data), '%d/%m/%Y %H:%M'),
            try_strptime(trim(data), '%d-%m-%Y %H:%M'),
            try_strptime(trim(data), '%d.%m.%Y %H:%M'),
            CASE WHEN regexp_matches(trim(data), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([T ].*)?$')
                 THEN try_cast(trim(data) AS TIMESTAMP) END
        ) AS DATE) AS data_ref,
        try_cast(trim(cod_do_cliente) AS BIGINT) AS cod_xp,
        nullif(upper(trim(assessor)), '') AS cod_aai,
        trim(strip_accents(lower(tipo_de_captacao))) AS tipo_de_captacao,
        CAST(CASE upper(trim(aux)) WHEN 'C' THEN 1 WHEN 'D' THEN -1 ELSE 0 END AS INTEGER) AS sinal_captacao,
        CASE WHEN regexp_matches(replace(trim(captacao), ',', '.'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
             THEN try_cast(round(CAST(replace(trim(captacao), ',', '.') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2))
        END AS valor_captacao,
        data AS raw_data,
        captacao AS raw_captacao
    FROM sheet_body
),
accepted AS (
    SELECT * FROM parsed
    WHERE data_ref IS NOT NULL AND cod_xp IS NOT NULL AND cod_aai IS NOT NULL
      AND valor_captacao IS NOT NULL
),
month_owner AS (
    SELECT date_trunc('month', data_ref) AS m, max(source_file) AS latest_file
    FROM accepted GROUP BY 1
),
movements AS (
    SELECT a.source_file, a.row_no, a.data_ref, a.cod_xp, a.cod_aai, a.tipo_de_captacao,
           a.sinal_captacao, a.valor_captacao
    FROM accepted a JOIN month_owner o
      ON date_trunc('month', a.data_ref) = o.m AND a.source_file = o.latest_file
)
"""

FLOWS_FEED_LOAD_SQL = "WITH " + SHEET_BODY_CTES + "SELECT * FROM movements"

FLOWS_REJECTED_ROWS_SQL = "WITH " + SHEET_BODY_CTES + """
SELECT source_file, row_no,
    CASE WHEN data_ref IS NULL THEN 'bad_date'
         WHEN cod_xp IS NULL THEN 'bad_account'
         WHEN cod_aai IS NULL THEN 'no_advisor'
         ELSE 'bad_amount' END AS reason,
    raw_data, raw_captacao
FROM parsed
WHERE data_ref IS NULL OR cod_xp IS NULL OR cod_aai IS NULL OR valor_captacao IS NULL
"""

FLOW_BAD_DATES_SQL = "WITH " + SHEET_BODY_CTES + """
SELECT raw_data AS value, count(*) AS n, count(DISTINCT source_file) AS files
FROM parsed
WHERE raw_data IS NOT NULL AND data_ref IS NULL
GROUP BY raw_data
"""

FLOW_BREAKDOWN_SQL = "WITH " + SHEET_BODY_CTES + """
SELECT cod_aai, CAST(date_trunc('month', data_ref) AS DATE) AS month,
    CAST(coalesce(sum(CASE WHEN sinal_captacao = 1 THEN valor_captacao END), 0) AS DECIMAL(22,2)) AS inflow,
    CAST(coalesce(sum(CASE WHEN sinal_captacao = -1 THEN abs(valor_captacao) END), 0) AS DECIMAL(22,2)) AS outflow,
    CAST(coalesce(sum(CASE WHEN sinal_captacao = 1 THEN valor_captacao END), 0)
       - coalesce(sum(CASE WHEN sinal_captacao = -1 THEN abs(valor_captacao) END), 0) AS DECIMAL(22,2)) AS net,
    count(*) AS movements
FROM movements
WHERE sinal_captacao IN (1, -1)
GROUP BY 1, 2
"""
