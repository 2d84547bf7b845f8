"""Reference SQL (DuckDB dialect) for the goal sheet queries (reference date 2025-12-31)."""

from ledgerlake.plans.sql_common import half_up_ratio

_TRUTHY = "('TRUE', '1', 'SIM', 'YES')"
_PLAIN = "'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'"


def _flag(col: str) -> str:
    return f"coalesce(upper(trim({col})) IN {_TRUTHY}, false)"


def _code(col: str) -> str:
    return f"regexp_replace(upper(trim({col})), ' +', '_', 'g')"


def _date(col: str) -> str:
    return (f"CAST(coalesce(try_strptime(trim({col}), '%d/%m/%Y'), CASE WHEN regexp_matches(trim({col}), "
            f"'^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') THEN try_strptime(trim({col}), '%Y-%m-%d') END) AS DATE)")


def _number(col: str) -> str:
    text = f"replace(trim({col}), ',', '.')"
    return f"CASE WHEN regexp_matches({text}, {_PLAIN}) THEN try_cast({text} AS DOUBLE) END"


def _dec4(col: str) -> str:
    text = f"replace(trim({col}), ',', '.')"
    return (f"CASE WHEN regexp_matches({text}, {_PLAIN}) THEN "
            f"try_cast(round(CAST({text} AS DECIMAL(38,10)), 4) AS DECIMAL(18,4)) END")


def _type(keywords) -> str:
    branches = " ".join(f"WHEN lower(notes) LIKE '%{w}%' THEN '{label}'" for w, label in keywords)
    return f"CASE {branches} ELSE upper(trim(indicator_type)) END"


_FEED_KEYWORDS = (("gatilho", "GATILHO"), ("card", "CARD"), ("kpi", "KPI"), ("ppi", "PPI"))
_DIM_KEYWORDS = (("card", "CARD"), ("gatilho", "GATILHO"), ("ppi", "PPI"), ("kpi", "KPI"))
_TRACKED = "indicator_name, category, indicator_type, unit, aggregation, formula, is_inverted, is_active"


def _team(person: str, day: str) -> str:
    return (f"coalesce((SELECT m.id_estrutura FROM advisor_memberships m WHERE m.crm_id = {person} "
            f"AND m.data_entrada <= {day} AND (m.data_saida IS NULL OR {day} <= m.data_saida) "
            f"ORDER BY m.data_entrada DESC, m.id_estrutura LIMIT 1), 1)")


GOAL_CTES = f"""
ind_clean AS (
    SELECT load_timestamp, row_number, {_code("indicator_code")} AS indicator_code,
        trim(indicator_name) AS indicator_name, upper(trim(category)) AS category,
        {_type(_FEED_KEYWORDS)} AS indicator_type, {_type(_DIM_KEYWORDS)} AS dim_type,
        upper(trim(unit)) AS unit, upper(trim(aggregation)) AS aggregation, formula,
        {_flag("is_inverted")} AS is_inverted, {_flag("is_active")} AS is_active
    FROM goal_indicators
    WHERE NOT (indicator_code IS NULL OR trim(indicator_code) = '')
      AND NOT (indicator_name IS NULL OR trim(indicator_name) = '')
),
ind_feed AS (
    SELECT row_number, indicator_code, indicator_name, category, indicator_type, unit, aggregation, formula,
        is_inverted, is_active
    FROM ind_clean WHERE load_timestamp = (SELECT max(load_timestamp) FROM goal_indicators)
),
dim_rows AS (
    SELECT load_timestamp, row_number, indicator_code, indicator_name, category,
        coalesce(dim_type, 'KPI') AS indicator_type, unit, coalesce(aggregation, 'SUM') AS aggregation,
        formula, is_inverted, is_active
    FROM ind_clean
    WHERE coalesce(aggregation <> 'LAST', true) AND coalesce(coalesce(dim_type, 'KPI') <> 'METRICA', true)
),
dim_versions AS (
    SELECT *, lag(v) OVER (PARTITION BY indicator_code ORDER BY load_timestamp) AS prev FROM (
        SELECT *, struct_pack(indicator_name, category, indicator_type, unit, aggregation, formula,
                              is_inverted, is_active) AS v,
            row_number() OVER (PARTITION BY indicator_code, load_timestamp ORDER BY row_number DESC) AS rn
        FROM dim_rows
    ) WHERE rn = 1
),
dimension AS (
    SELECT l.indicator_code, l.indicator_name, l.category, l.indicator_type, l.unit, l.aggregation, l.formula,
        l.is_inverted, l.is_active, s.created_at, s.modified_at
    FROM (SELECT *, row_number() OVER (PARTITION BY indicator_code ORDER BY load_timestamp DESC) AS latest
          FROM dim_versions) l
    JOIN (SELECT indicator_code, min(load_timestamp) AS created_at,
                 max(CASE WHEN prev IS NULL OR prev IS DISTINCT FROM v THEN load_timestamp END) AS modified_at
          FROM dim_versions GROUP BY indicator_code) s ON l.indicator_code = s.indicator_code
    WHERE l.latest = 1
),
asg0 AS (
    SELECT load_timestamp, row_number, upper(trim(codigo_assessor_crm)) AS codigo_assessor_crm,
        {_code("indicator_code")} AS indicator_code, {_code("indicator_type")} AS indicator_type,
        CASE WHEN coalesce({_code("indicator_type")} = 'CARD', false)
             THEN CASE WHEN trim(weight) = '' THEN 0.0 ELSE {_number("weight")} END ELSE 0.0 END AS weight,
        {_date("valid_from")} AS valid_from, {_date("valid_to")} AS valid_to
    FROM goal_assignments
),
asg AS (
    SELECT *, indicator_code IN (SELECT indicator_code FROM ind_feed) AS indicator_exists,
        sum(CASE WHEN indicator_type = 'CARD' THEN weight END)
            OVER (PARTITION BY codigo_assessor_crm, valid_from) AS weight_sum,
        count(*) FILTER (WHERE indicator_type = 'CARD')
            OVER (PARTITION BY codigo_assessor_crm, valid_from) AS cards
    FROM asg0
),
tgt0 AS (
    SELECT t.load_timestamp, t.row_number, upper(trim(t.codigo_assessor_crm)) AS codigo_assessor_crm,
        upper(trim(t.indicator_code)) AS indicator_code,
        CAST(date_trunc('month', {_date("t.period_start")}) AS DATE) AS period_start,
        last_day({_date("t.period_end")}) AS period_end,
        CASE WHEN t.target_value IS NULL OR trim(t.target_value) = '' THEN CAST(0 AS DECIMAL(18,4))
             ELSE {_dec4("t.target_value")} END AS target_value,
        {_dec4("t.stretch_value")} AS stretch_value, {_dec4("t.minimum_value")} AS minimum_value,
        t.target_year,
        coalesce((SELECT max(f.is_inverted) FROM ind_feed f WHERE f.indicator_code = upper(trim(t.indicator_code))),
                 false) AS is_inverted
    FROM goal_targets t
),
tgt_months AS (
    SELECT codigo_assessor_crm, indicator_code, target_year, list(DISTINCT month(period_start)) AS months
    FROM tgt0 WHERE period_start IS NOT NULL GROUP BY ALL
),
tgt AS (
    SELECT t.*,
        (CASE WHEN stretch_value IS NULL OR stretch_value = 0 THEN true
              WHEN is_inverted THEN stretch_value <= target_value ELSE stretch_value >= target_value END)
        AND (CASE WHEN minimum_value IS NULL OR minimum_value = 0 THEN true
              WHEN is_inverted THEN target_value <= minimum_value ELSE target_value >= minimum_value END)
            AS bounds_valid,
        CAST(coalesce(list_filter(range(1, 13), lambda x: NOT list_contains(m.months, x)), range(1, 13)) AS INTEGER[])
            AS missing_months
    FROM tgt0 t LEFT JOIN tgt_months m
      ON t.codigo_assessor_crm IS NOT DISTINCT FROM m.codigo_assessor_crm
     AND t.indicator_code IS NOT DISTINCT FROM m.indicator_code
     AND t.target_year IS NOT DISTINCT FROM m.target_year
),
people AS (SELECT upper(trim(crm_id)) AS person, min(crm_id) AS crm_id FROM advisor_memberships GROUP BY 1),
asg_checked AS (
    SELECT a.*, p.crm_id,
        CASE WHEN d.indicator_code IS NULL THEN 'unknown indicator' WHEN NOT d.is_active THEN 'inactive indicator'
             WHEN p.crm_id IS NULL THEN 'unknown person' WHEN a.valid_from IS NULL THEN 'bad valid_from'
             WHEN a.weight IS NULL THEN 'bad weight' END AS problem
    FROM asg a LEFT JOIN dimension d ON a.indicator_code = d.indicator_code
    LEFT JOIN people p ON a.codigo_assessor_crm = p.person
),
asg_quarters AS (
    SELECT *, year(q) AS ano, quarter(q) AS trimestre,
        row_number() OVER (PARTITION BY crm_id, indicator_code, year(q), quarter(q), valid_from
                           ORDER BY load_timestamp DESC, row_number DESC) AS win
    FROM (
        SELECT *, CAST(unnest(generate_series(CAST(date_trunc('quarter', valid_from) AS DATE),
                    CAST(date_trunc('quarter', coalesce(valid_to, DATE '2025-12-31')) AS DATE),
                    INTERVAL 3 MONTH)) AS DATE) AS q
        FROM asg_checked
        WHERE problem IS NULL
          AND date_trunc('quarter', coalesce(valid_to, DATE '2025-12-31')) >= date_trunc('quarter', valid_from)
    )
),
history AS (
    SELECT crm_id, indicator_code, CAST(ano AS INTEGER) AS ano, CAST(trimestre AS INTEGER) AS trimestre,
        valid_from, valid_to, CAST(round(CAST(weight AS DECIMAL(20,6)), 2) AS DECIMAL(5,2)) AS weight,
        CAST({_team("h.crm_id", "h.q")} AS BIGINT) AS id_estrutura,
        (valid_to IS NULL OR valid_to >= DATE '2025-12-31') AS is_current
    FROM asg_quarters h WHERE win = 1
),
tgt_checked AS (
    SELECT t.*, p.crm_id,
        coalesce(d.is_active, false) AND p.crm_id IS NOT NULL AND t.period_start IS NOT NULL
            AND coalesce(t.bounds_valid, false) AS ok
    FROM tgt t LEFT JOIN dimension d ON t.indicator_code = d.indicator_code
    LEFT JOIN people p ON t.codigo_assessor_crm = p.person
),
tgt_whole AS (
    SELECT codigo_assessor_crm, indicator_code, target_year FROM tgt_checked GROUP BY ALL
    HAVING bool_and(ok) AND count(DISTINCT CASE WHEN ok THEN month(period_start) END) = 12
),
targets AS (
    SELECT crm_id, indicator_code, period_start, strftime(period_start, '%Y-%m') AS periodo,
        target_value AS valor_meta, minimum_value AS valor_minimo, stretch_value AS valor_superacao,
        CAST({_team("x.crm_id", "x.period_start")} AS BIGINT) AS id_estrutura
    FROM (
        SELECT c.*, row_number() OVER (PARTITION BY c.crm_id, c.indicator_code, c.period_start
                                       ORDER BY c.load_timestamp DESC, c.row_number DESC) AS rn
        FROM tgt_checked c JOIN tgt_whole w
          ON c.codigo_assessor_crm IS NOT DISTINCT FROM w.codigo_assessor_crm
         AND c.indicator_code IS NOT DISTINCT FROM w.indicator_code
         AND c.target_year IS NOT DISTINCT FROM w.target_year
    ) x WHERE rn = 1
),
in_force AS (
    SELECT * FROM history
    WHERE ano = 2025 AND trimestre = 4 AND valid_from <= DATE '2025-12-31'
      AND (valid_to IS NULL OR valid_to >= DATE '2025-12-31')
)
"""

INDICATORS_FEED_SQL = "WITH " + GOAL_CTES + "SELECT * FROM ind_feed"

ASSIGNMENTS_FEED_SQL = "WITH " + GOAL_CTES + """
SELECT load_timestamp, row_number, codigo_assessor_crm, indicator_code, indicator_type, weight, valid_from, valid_to,
    indicator_exists, weight_sum,
    CASE WHEN cards = 0 THEN true ELSE abs(weight_sum - 100) <= 0.01 END AS weight_sum_valid
FROM asg
"""

TARGETS_FEED_SQL = "WITH " + GOAL_CTES + """
SELECT load_timestamp, row_number, codigo_assessor_crm, indicator_code, period_start, period_end, target_value,
    stretch_value, minimum_value, target_year, is_inverted, bounds_valid, missing_months
FROM tgt
"""

INDICATORS_DIMENSION_SQL = "WITH " + GOAL_CTES + f"""
SELECT indicator_code, {_TRACKED}, created_at, modified_at FROM dimension
"""

ASSIGNMENTS_HISTORY_SQL = "WITH " + GOAL_CTES + "SELECT * FROM history"

TARGETS_FACT_SQL = "WITH " + GOAL_CTES + "SELECT * FROM targets"

CURRENT_ASSIGNMENTS_SQL = "WITH " + GOAL_CTES + """
SELECT h.crm_id, d.indicator_type, CAST(sum(h.weight) AS DECIMAL(7,2)) AS total_weight,
    string_agg(h.indicator_code, ', ' ORDER BY h.weight DESC, h.indicator_code) AS indicators,
    CAST(sum(h.weight) AS DECIMAL(7,2)) = CASE WHEN d.indicator_type = 'CARD' THEN 100 ELSE 0 END AS is_valid
FROM in_force h JOIN dimension d ON h.indicator_code = d.indicator_code
GROUP BY h.crm_id, d.indicator_type
"""

PERSON_GOALS_SQL = "WITH " + GOAL_CTES + """,
w AS (SELECT crm_id, indicator_code, max({'since': valid_from, 'weight': weight}).weight AS weight FROM in_force GROUP BY crm_id, indicator_code)
SELECT t.crm_id, t.indicator_code, d.indicator_name, t.period_start, t.valor_meta, t.valor_minimo,
    t.valor_superacao, w.weight,
    CASE WHEN t.valor_meta = 0 THEN 'sem meta'
         WHEN coalesce(t.valor_minimo > t.valor_meta, false) OR coalesce(t.valor_meta > t.valor_superacao, false)
         THEN 'incoerente' ELSE 'ok' END AS status
FROM targets t LEFT JOIN dimension d ON t.indicator_code = d.indicator_code
LEFT JOIN w ON t.crm_id = w.crm_id AND t.indicator_code = w.indicator_code
"""

GOAL_LOAD_STATUS_SQL = "WITH " + GOAL_CTES + """,
won AS (SELECT DISTINCT load_timestamp, row_number FROM asg_quarters WHERE win = 1)
SELECT c.load_timestamp, c.row_number,
    CASE WHEN w.row_number IS NOT NULL THEN 'SUCCESS' ELSE 'ERROR' END AS processing_status,
    CASE WHEN w.row_number IS NOT NULL THEN NULL ELSE coalesce(c.problem, 'superseded') END AS processing_notes
FROM asg_checked c LEFT JOIN won w ON c.load_timestamp = w.load_timestamp AND c.row_number = w.row_number
"""

MASKED_ASSIGNMENTS_SQL = "WITH " + GOAL_CTES + """
SELECT row_number, 'ASSESSOR_' || lpad(CAST(row_number % 1000 AS VARCHAR), 3, '0') AS token,
    indicator_code, indicator_type, weight, valid_from, valid_to
FROM asg
"""

TARGET_MISSING_MONTHS_SQL = "WITH " + GOAL_CTES + """
SELECT codigo_assessor_crm, indicator_code, target_year,
    CAST(list_filter(range(1, 13), lambda x: NOT list_contains(months, x)) AS INTEGER[]) AS missing_months,
    CAST(len(list_filter(range(1, 13), lambda x: NOT list_contains(months, x))) AS INTEGER) AS n_missing
FROM tgt_months
WHERE len(list_filter(range(1, 13), lambda x: NOT list_contains(months, x))) > 0
"""

TARGET_QUALITY_REPORT_SQL = "WITH " + GOAL_CTES + """
SELECT period_start AS month, count(*) AS rows, count(DISTINCT codigo_assessor_crm) AS people,
    count(*) FILTER (WHERE target_value = 0) AS zero_targets,
    count(*) FILTER (WHERE period_end IS NULL) AS bad_dates,
    count(*) FILTER (WHERE NOT bounds_valid) AS bad_bounds,
    avg(target_value) AS mean_target, CAST(sum(target_value) AS DECIMAL(28,4)) AS sum_target,
    min(target_value) AS min_target, max(target_value) AS max_target,
    count(*) < 1000 OR count(*) > 5000 AS volume_alarm, count(DISTINCT codigo_assessor_crm) < 20 AS people_alarm
FROM tgt GROUP BY period_start
"""

INDICATOR_CHANGES_SQL = "WITH " + GOAL_CTES + f""",
loads AS (SELECT DISTINCT load_timestamp FROM ind_clean),
latest AS (SELECT max(load_timestamp) AS ts FROM loads),
previous AS (SELECT max(load_timestamp) AS ts FROM loads WHERE load_timestamp < (SELECT ts FROM latest)),
versions AS (
    SELECT load_timestamp, indicator_code, struct_pack({_TRACKED}) AS v FROM (
        SELECT *, row_number() OVER (PARTITION BY load_timestamp, indicator_code ORDER BY row_number DESC) AS rn
        FROM ind_clean
    ) WHERE rn = 1
),
n AS (SELECT * FROM versions WHERE load_timestamp = (SELECT ts FROM latest)),
o AS (SELECT * FROM versions WHERE load_timestamp = (SELECT ts FROM previous))
SELECT n.indicator_code, CASE WHEN o.indicator_code IS NULL THEN 'new' ELSE 'changed' END AS change
FROM n LEFT JOIN o ON n.indicator_code = o.indicator_code
WHERE o.indicator_code IS NULL OR n.v IS DISTINCT FROM o.v
"""

TARGET_JUMPS_SQL = "WITH " + GOAL_CTES + """
SELECT t.crm_id, t.indicator_code, t.period_start, t.valor_meta, p.valor_meta AS previous,
    round(CAST(t.valor_meta AS DOUBLE) / CAST(p.valor_meta AS DOUBLE) - 1, 6) AS change
FROM targets t JOIN targets p
  ON t.crm_id = p.crm_id AND t.indicator_code = p.indicator_code
 AND p.period_start = CAST(t.period_start - INTERVAL 1 MONTH AS DATE)
WHERE p.valor_meta <> 0 AND abs(round(CAST(t.valor_meta AS DOUBLE) / CAST(p.valor_meta AS DOUBLE) - 1, 6)) > 0.5
"""

TARGET_SEASONALITY_SQL = "WITH " + GOAL_CTES + """
SELECT indicator_code, CAST(month(period_start) AS INTEGER) AS mes, count(*) AS n,
    avg(CAST(valor_meta AS DOUBLE)) AS mean_target,
    CASE WHEN count(*) >= 2 THEN stddev_samp(CAST(valor_meta AS DOUBLE)) END AS stddev_target
FROM targets GROUP BY 1, 2
"""

TARGET_GROWTH_SQL = "WITH " + GOAL_CTES + f""",
annual AS (
    SELECT crm_id, indicator_code, CAST(year(period_start) AS INTEGER) AS ano,
        CAST(sum(valor_meta) AS DECIMAL(28,4)) AS annual
    FROM targets GROUP BY 1, 2, 3
)
SELECT a.crm_id, a.indicator_code, a.ano, a.annual, p.annual AS previous,
    CAST(CASE WHEN p.annual > 0 THEN {half_up_ratio("(a.annual - p.annual) * 100", "p.annual", 2)} END
         AS DECIMAL(18,2)) AS growth_pct
FROM annual a LEFT JOIN annual p
  ON a.crm_id = p.crm_id AND a.indicator_code = p.indicator_code AND p.ano = a.ano - 1
"""

PEOPLE_WITHOUT_GOALS_SQL = "WITH " + GOAL_CTES + """,
active AS (
    SELECT upper(trim(crm_id)) AS crm_id, trim(nome_pessoa) AS nome, id_estrutura, data_entrada
    FROM advisor_memberships
    WHERE cod_aai IS NOT NULL AND data_entrada <= DATE '2025-12-31'
      AND (data_saida IS NULL OR data_saida >= DATE '2025-12-31')
)
SELECT crm_id, min(nome) AS nome_pessoa, arg_min(id_estrutura, (-epoch(data_entrada), id_estrutura)) AS id_estrutura
FROM active
WHERE crm_id NOT IN (SELECT upper(crm_id) FROM in_force)
GROUP BY crm_id
"""


def _blank(col: str) -> str:
    return f"({col} IS NULL OR trim({col}) = '')"


def _in_list(values) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


def _rows_validation_sql() -> str:
    from ledgerlake.plans.goals import AGGREGATIONS, CATEGORIES, INDICATOR_TYPES, UNITS

    def required(col):
        return col, f"CASE WHEN {_blank(col)} THEN 'missing' END"

    def allowed(col, values):
        return col, f"CASE WHEN NOT {_blank(col)} AND upper(trim({col})) NOT IN {_in_list(values)} THEN 'not allowed' END"

    weight = _number("weight")
    checks = {
        "goal_indicators": [required("indicator_code"), required("indicator_name"), allowed("category", CATEGORIES),
                            allowed("unit", UNITS), allowed("aggregation", AGGREGATIONS),
                            allowed("indicator_type", INDICATOR_TYPES)],
        "goal_assignments": [required("codigo_assessor_crm"), required("indicator_code"), required("valid_from"),
                             ("weight", f"CASE WHEN NOT coalesce(upper(trim(indicator_type)) = 'CARD', false) THEN NULL "
                                        f"WHEN {_blank('weight')} THEN 'missing' "
                                        f"WHEN ({weight}) IS NULL OR ({weight}) <= 0 OR ({weight}) > 100 "
                                        f"THEN 'out of range' END")],
        "goal_targets": [required("codigo_assessor_crm"), required("indicator_code"), required("period_start"),
                         ("target_value", f"CASE WHEN NOT {_blank('target_value')} AND ({_number('target_value')}) "
                                          f"IS NULL THEN 'not allowed' END")],
    }
    parts = []
    for sheet, items in checks.items():
        for field, problem in items:
            parts.append(f"SELECT '{sheet}' AS sheet, load_timestamp, row_number, '{field}' AS field, "
                         f"{problem} AS problem, CAST({field} AS VARCHAR) AS value, 'ERROR' AS severity "
                         f"FROM {sheet} WHERE ({problem}) IS NOT NULL")
    return "\nUNION ALL\n".join(parts)


GOAL_ROWS_VALIDATION_SQL = _rows_validation_sql()

GOAL_SETUP_VALIDATION_SQL = "WITH " + GOAL_CTES + """,
cur AS (
    SELECT h.*, d.indicator_type FROM history h LEFT JOIN dimension d ON h.indicator_code = d.indicator_code
    WHERE h.ano = 2025 AND h.trimestre = 4 AND h.is_current
),
qm AS (SELECT * FROM targets WHERE period_start >= DATE '2025-10-01' AND period_start < DATE '2026-01-01'),
card AS (
    SELECT crm_id, CAST(sum(weight) AS DECIMAL(7,2)) AS s FROM cur WHERE indicator_type = 'CARD' GROUP BY crm_id
)
SELECT 'card_weight' AS "check", crm_id, CAST(NULL AS VARCHAR) AS indicator_code, CAST(NULL AS DATE) AS period_start,
    CASE WHEN s = 0 THEN 'CRITICO' WHEN abs(s - 100) <= 5 THEN 'PEQUENO' ELSE 'GRAVE' END AS severity,
    CAST(s AS VARCHAR) AS detail
FROM card WHERE s <> 100
UNION ALL
SELECT 'weighted_non_card', crm_id, indicator_code, NULL, 'PROBLEMA', CAST(max(weight) AS VARCHAR)
FROM cur WHERE indicator_type IN ('GATILHO', 'KPI') AND weight > 0 GROUP BY crm_id, indicator_code
UNION ALL
SELECT 'duplicate', crm_id, indicator_code, NULL, 'PROBLEMA', CAST(count(*) AS VARCHAR)
FROM cur GROUP BY crm_id, indicator_code HAVING count(*) > 1
UNION ALL
SELECT 'target_without_assignment', q.crm_id, q.indicator_code, q.period_start, 'PROBLEMA', CAST(q.valor_meta AS VARCHAR)
FROM qm q WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.crm_id = q.crm_id AND c.indicator_code = q.indicator_code)
UNION ALL
SELECT 'assignment_without_target', c.crm_id, c.indicator_code, NULL, 'PROBLEMA', CAST(max(c.weight) AS VARCHAR)
FROM cur c WHERE c.indicator_type = 'CARD'
  AND NOT EXISTS (SELECT 1 FROM qm q WHERE q.crm_id = c.crm_id AND q.indicator_code = c.indicator_code)
GROUP BY c.crm_id, c.indicator_code
UNION ALL
SELECT 'incoherent_bounds', crm_id, indicator_code, period_start, 'PROBLEMA',
    concat_ws('/', CAST(valor_minimo AS VARCHAR), CAST(valor_meta AS VARCHAR), CAST(valor_superacao AS VARCHAR))
FROM qm WHERE coalesce(valor_minimo > valor_meta, false) OR coalesce(valor_meta > valor_superacao, false)
"""
