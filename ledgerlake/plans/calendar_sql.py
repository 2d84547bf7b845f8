"""Reference SQL (DuckDB dialect) for the calendar dimension."""

from ledgerlake.plans.calendar import HOLIDAYS_2025

_HOLIDAYS = ", ".join(f"(DATE '{day}', '{name}')" for day, name in HOLIDAYS_2025)

CALENDAR_DIMENSION_SQL = f"""
WITH span AS (SELECT min(data_ref) AS lo, max(data_ref) AS hi FROM cdi_daily),
days AS (
    SELECT CAST(g.d AS DATE) AS d FROM span,
        generate_series(make_date(year(span.lo), 1, 1), make_date(year(span.hi), 12, 31), INTERVAL 1 DAY) AS g(d)
),
holidays(d, observacoes) AS (VALUES {_HOLIDAYS})
SELECT days.d AS data_ref, CAST(day(days.d) AS INTEGER) AS dia, CAST(month(days.d) AS INTEGER) AS mes,
    CAST(year(days.d) AS INTEGER) AS ano, strftime(days.d, '%Y%m') AS ano_mes, strftime(days.d, '%B') AS nome_mes,
    'Q' || quarter(days.d) AS trimestre,
    CAST((dayofyear(days.d) - 1 + dayofweek(make_date(year(days.d), 1, 1))) // 7 + 1 AS INTEGER) AS numero_da_semana,
    strftime(days.d, '%A') AS dia_da_semana,
    CAST(CASE WHEN dayofweek(days.d) = 0 THEN 7 ELSE dayofweek(days.d) END AS INTEGER) AS dia_da_semana_num,
    CASE WHEN h.observacoes IS NOT NULL THEN 'Feriado' WHEN dayofweek(days.d) = 6 THEN 'Sábado'
         WHEN dayofweek(days.d) = 0 THEN 'Domingo' ELSE 'Útil' END AS tipo_dia,
    h.observacoes
FROM days LEFT JOIN holidays h ON days.d = h.d
"""
