"""Reference SQL (DuckDB dialect) for the benchmark and client return queries."""

from ledgerlake.plans.sql_common import half_up_ratio

RATES_CTE = """
rates AS (
    SELECT data_ref, taxa_cdi, data_carga FROM (
        SELECT *, row_number() OVER (PARTITION BY data_ref ORDER BY data_carga DESC, taxa_cdi DESC) AS rn
        FROM cdi_daily
    ) WHERE rn = 1
),
bench_months AS (
    SELECT CAST(date_trunc('month', data_ref) AS DATE) AS month,
           product(1 + CAST(taxa_cdi AS DOUBLE) / 100) - 1 AS taxa_mes
    FROM rates GROUP BY 1
),
bench AS (
    SELECT month, taxa_mes,
        product(1 + taxa_mes) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - 1 AS taxa_3m,
        product(1 + taxa_mes) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - 1 AS taxa_6m,
        product(1 + taxa_mes) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - 1 AS taxa_12m,
        product(1 + taxa_mes) OVER (PARTITION BY year(month), quarter(month) ORDER BY month) - 1 AS taxa_trimestre,
        product(1 + taxa_mes) OVER (PARTITION BY year(month), month(month) <= 6 ORDER BY month) - 1 AS taxa_semestre,
        product(1 + taxa_mes) OVER (PARTITION BY year(month) ORDER BY month) - 1 AS taxa_ano
    FROM bench_months
),
client_months AS (
    SELECT conta_xp_cliente, make_date(ano, mes_num, 1) AS month,
           CAST(portfolio_rentabilidade AS DOUBLE) / 100 AS ret_mes
    FROM (
        SELECT *, row_number() OVER (PARTITION BY conta_xp_cliente, ano, mes_num
                                     ORDER BY data_relatorio DESC, data_carga DESC, portfolio_rentabilidade DESC) AS rn
        FROM return_reports WHERE portfolio_rentabilidade IS NOT NULL
    ) WHERE rn = 1
),
client_returns AS (
    SELECT conta_xp_cliente, month, ret_mes,
        product(1 + ret_mes) OVER (PARTITION BY conta_xp_cliente ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - 1 AS ret_3m,
        product(1 + ret_mes) OVER (PARTITION BY conta_xp_cliente ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - 1 AS ret_6m,
        product(1 + ret_mes) OVER (PARTITION BY conta_xp_cliente ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - 1 AS ret_12m,
        product(1 + ret_mes) OVER (PARTITION BY conta_xp_cliente, year(month), quarter(month) ORDER BY month) - 1 AS ret_trimestre,
        product(1 + ret_mes) OVER (PARTITION BY conta_xp_cliente, year(month), month(month) <= 6 ORDER BY month) - 1 AS ret_semestre,
        product(1 + ret_mes) OVER (PARTITION BY conta_xp_cliente, year(month) ORDER BY month) - 1 AS ret_ano
    FROM client_months
)
"""

RATES_FEED_LOAD_SQL = "WITH " + RATES_CTE + "SELECT * FROM rates"

BENCHMARK_FACT_SQL = "WITH " + RATES_CTE + """
SELECT r.data_ref, CAST(r.taxa_cdi AS DOUBLE) / 100 AS taxa_dia, b.taxa_mes, b.taxa_3m, b.taxa_6m, b.taxa_12m,
       b.taxa_trimestre, b.taxa_semestre, b.taxa_ano
FROM rates r JOIN bench b ON date_trunc('month', r.data_ref) = b.month
"""

CLIENT_RETURNS_FACT_SQL = "WITH " + RATES_CTE + "SELECT * FROM client_returns"

RATE_MONTHLY_SUMMARY_SQL = "WITH " + RATES_CTE + f""",
m AS (SELECT CAST(date_trunc('month', data_ref) AS DATE) AS month, count(*) AS days,
             {half_up_ratio("sum(taxa_cdi)", "count(*)", 12)} AS mean_dec FROM rates GROUP BY 1)
SELECT month, days, CAST(mean_dec AS DOUBLE) AS mean_rate,
       CAST(mean_dec - lag(mean_dec) OVER (ORDER BY month) AS DOUBLE) AS change FROM m
"""

RETURNS_FEED_CLEAN_SQL = """
SELECT conta_xp_cliente, data_relatorio, ano, lower(trim(mes)) AS mes, mes_num, portfolio_rentabilidade, data_carga
FROM return_reports WHERE portfolio_rentabilidade IS NOT NULL
"""

ADVISOR_VS_BENCHMARK_SQL = "WITH " + RATES_CTE + """,
eligible AS (
    SELECT DISTINCT CAST(date_trunc('month', data_ref) AS DATE) AS month,
        try_cast(trim(cod_xp) AS BIGINT) AS conta_xp_cliente, upper(trim(cod_aai)) AS cod_assessor
    FROM account_snapshots
    WHERE net_em_m >= 300000 AND data_nascimento IS NOT NULL AND data_ref >= DATE '2024-01-01'
      AND try_cast(trim(cod_xp) AS BIGINT) IS NOT NULL AND cod_aai IS NOT NULL
),
scored AS (
    SELECT e.month, e.cod_assessor, c.ret_mes AS r, b.taxa_mes AS b
    FROM eligible e
    JOIN client_returns c ON e.conta_xp_cliente = c.conta_xp_cliente AND e.month = c.month
    JOIN bench b ON e.month = b.month
)
SELECT month, cod_assessor, count(*) AS clients,
    count(*) FILTER (WHERE r > b) AS above_benchmark,
    count(*) FILTER (WHERE r >= 0.8 * b) AS at_80pct,
    count(*) FILTER (WHERE r >= 0.5 * b) AS at_50pct,
    count(*) FILTER (WHERE r > 0) AS above_zero,
    count(*) FILTER (WHERE r > b) / count(*) AS share_above
FROM scored GROUP BY 1, 2
"""
