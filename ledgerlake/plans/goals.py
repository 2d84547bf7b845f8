"""Goal sheets: indicator catalog, weight assignments and monthly targets.

Bronze: the three spreadsheets typed and validated (``indicators``,
``assignments``, ``targets`` feeds).  Silver: the indicator dimension (type-1
upsert over catalog loads), assignment history (one row per quarter, SCD-2
style ``is_current``) and the target fact (whole years only, upserted by
period).  Checks and reports sit on top.

The catalog is small (one row per indicator); assignment and target tables
grow with people x indicators x periods and are only ever joined on their keys.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import month_start, parse_day_first_or_iso
from ledgerlake.functions.numbers import PLAIN_DECIMAL, parse_sheet_number
from ledgerlake.functions.text import sheet_code, upper_code
from ledgerlake.operators.rows import latest_per_key
from ledgerlake.operators.temporal import team_at
from ledgerlake.sources.bronze import Bronze

DEFAULT_AS_OF = dt.date(2025, 12, 31)
TRUTHY = ("TRUE", "1", "SIM", "YES")
CARD = "CARD"
DEFAULT_TEAM = 1

# Allowed values of the indicator catalog columns.
CATEGORIES = ("FINANCEIRO", "QUALIDADE", "VOLUME", "COMPORTAMENTAL", "PROCESSO", "GATILHO")
UNITS = ("R$", "%", "QTD", "SCORE", "HORAS", "DIAS", "RATIO")
AGGREGATIONS = ("SUM", "AVG", "COUNT", "MAX", "MIN", "LAST", "CUSTOM")
INDICATOR_TYPES = ("CARD", "GATILHO", "KPI", "PPI", "METRICA")

# Keyword precedence for the type written in the notes: the bronze feed and the
# silver dimension use different orders.
FEED_TYPE_KEYWORDS = (("gatilho", "GATILHO"), ("card", "CARD"), ("kpi", "KPI"), ("ppi", "PPI"))
DIMENSION_TYPE_KEYWORDS = (("card", "CARD"), ("gatilho", "GATILHO"), ("ppi", "PPI"), ("kpi", "KPI"))
SILVER_REJECTED_AGGREGATION = "LAST"
SILVER_REJECTED_TYPE = "METRICA"
TRACKED = ("indicator_name", "category", "indicator_type", "unit", "aggregation", "formula",
           "is_inverted", "is_active")

VOLUME_RANGE = (1000, 5000)
MIN_PEOPLE = 20


def flag(col: str) -> Column:
    """Sheet flag: TRUE, 1, SIM or YES (any case, trimmed) is true; anything else false."""
    return F.coalesce(F.upper(F.trim(col)).isin(*TRUTHY), F.lit(False))


def type_from_notes(notes: Column, keywords, fallback: Column) -> Column:
    lowered = F.lower(notes)
    expr = None
    for word, label in keywords:
        cond = F.coalesce(lowered.contains(word), F.lit(False))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(fallback)


def _blank(col: Column) -> Column:
    return col.isNull() | (F.trim(col) == "")


def _no_bound(col: Column) -> Column:
    """A bound that is absent or zero is not checked."""
    return col.isNull() | (col == 0)


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Equi-join where NULL keys match NULL keys; the right key columns are dropped."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    out = left.join(right, cond, how)
    for k in keys:
        out = out.drop(right[k])
    return out


# --- bronze feeds ----------------------------------------------------------------

def clean_indicator_rows(raw: DataFrame, keywords=FEED_TYPE_KEYWORDS) -> DataFrame:
    """Typed catalog rows of every load; rows missing code or name are dropped."""
    kept = raw.filter(~_blank(F.col("indicator_code")) & ~_blank(F.col("indicator_name")))
    return kept.select(
        "load_timestamp", "row_number",
        sheet_code("indicator_code").alias("indicator_code"),
        F.trim("indicator_name").alias("indicator_name"),
        upper_code("category").alias("category"),
        type_from_notes(F.col("notes"), keywords, upper_code("indicator_type")).alias("indicator_type"),
        upper_code("unit").alias("unit"),
        upper_code("aggregation").alias("aggregation"),
        "formula",
        flag("is_inverted").alias("is_inverted"),
        flag("is_active").alias("is_active"),
    )


def latest_load(df: DataFrame, col: str = "load_timestamp") -> DataFrame:
    return df.filter(F.col(col) == df.agg(F.max(col)).scalar())


def build_indicators_feed(raw: DataFrame) -> DataFrame:
    return clean_indicator_rows(latest_load(raw)).drop("load_timestamp")


def build_assignments_feed(raw: DataFrame, indicators_feed: DataFrame) -> DataFrame:
    """Typed assignment rows with CARD weight-group checks and indicator existence."""
    itype = sheet_code("indicator_type")
    text = F.trim("weight")
    parsed = F.when(text == "", F.lit(0.0)).otherwise(parse_sheet_number("weight"))
    typed = raw.select(
        "load_timestamp", "row_number",
        upper_code("codigo_assessor_crm").alias("codigo_assessor_crm"),
        sheet_code("indicator_code").alias("indicator_code"),
        itype.alias("indicator_type"),
        F.when(F.coalesce(itype == CARD, F.lit(False)), parsed).otherwise(F.lit(0.0)).alias("weight"),
        parse_day_first_or_iso("valid_from").alias("valid_from"),
        parse_day_first_or_iso("valid_to").alias("valid_to"),
    )
    codes = indicators_feed.select(F.col("indicator_code").alias("_code")).distinct()
    known = typed.join(codes, typed["indicator_code"] == codes["_code"], "left").withColumn(
        "indicator_exists", F.col("_code").isNotNull()).drop("_code")
    sums = known.groupBy("codigo_assessor_crm", "valid_from").agg(
        F.sum(F.when(F.col("indicator_type") == CARD, F.col("weight"))).alias("weight_sum"),
        F.count_if(F.col("indicator_type") == CARD).alias("_cards"))
    joined = join_null_safe(known, sums, ["codigo_assessor_crm", "valid_from"])
    return joined.select(
        "load_timestamp", "row_number", "codigo_assessor_crm", "indicator_code", "indicator_type",
        "weight", "valid_from", "valid_to", "indicator_exists", "weight_sum",
        F.when(F.col("_cards") == 0, True).otherwise(F.abs(F.col("weight_sum") - 100) <= 0.01).alias("weight_sum_valid"),
    )


def _decimal4(col: str, blank_value=None) -> Column:
    text = F.regexp_replace(F.trim(col), ",", ".")
    value = F.when(text.rlike(PLAIN_DECIMAL), F.round(text.try_cast("decimal(38,10)"), 4).try_cast("decimal(18,4)"))
    if blank_value is not None:
        value = F.when(_blank(F.col(col)), F.lit(blank_value).cast("decimal(18,4)")).otherwise(value)
    return value


def build_targets_feed(raw: DataFrame, indicators_feed: DataFrame) -> DataFrame:
    """Typed monthly targets snapped to month bounds, bound checks and missing months."""
    start = parse_day_first_or_iso("period_start")
    end = parse_day_first_or_iso("period_end")
    typed = raw.select(
        "load_timestamp", "row_number",
        upper_code("codigo_assessor_crm").alias("codigo_assessor_crm"),
        upper_code("indicator_code").alias("indicator_code"),
        month_start(start).alias("period_start"),
        F.last_day(end).alias("period_end"),
        _decimal4("target_value", 0).alias("target_value"),
        _decimal4("stretch_value").alias("stretch_value"),
        _decimal4("minimum_value").alias("minimum_value"),
        "target_year",
    )
    inverted = indicators_feed.select(F.col("indicator_code").alias("_code"), F.col("is_inverted").alias("_inv"))
    inverted = inverted.groupBy("_code").agg(F.max("_inv").alias("_inv"))
    typed = typed.join(inverted, typed["indicator_code"] == inverted["_code"], "left").withColumn(
        "is_inverted", F.coalesce(F.col("_inv"), F.lit(False))).drop("_code", "_inv")
    t, s, m = F.col("target_value"), F.col("stretch_value"), F.col("minimum_value")
    inv = F.col("is_inverted")
    upper_ok = F.when(_no_bound(s), True).when(inv, s <= t).otherwise(s >= t)
    lower_ok = F.when(_no_bound(m), True).when(inv, t <= m).otherwise(t >= m)
    typed = typed.withColumn("bounds_valid", upper_ok & lower_ok)
    months = typed.filter(F.col("period_start").isNotNull()).groupBy(
        "codigo_assessor_crm", "indicator_code", "target_year").agg(
        F.collect_set(F.month("period_start")).alias("_months"))
    missing = months.select(
        "codigo_assessor_crm", "indicator_code", "target_year",
        F.array_sort(F.array_except(F.sequence(F.lit(1), F.lit(12)), "_months")).alias("missing_months"))
    joined = join_null_safe(typed, missing, ["codigo_assessor_crm", "indicator_code", "target_year"])
    return joined.select(
        "load_timestamp", "row_number", "codigo_assessor_crm", "indicator_code", "period_start", "period_end",
        "target_value", "stretch_value", "minimum_value", "target_year", "is_inverted", "bounds_valid",
        F.coalesce("missing_months", F.sequence(F.lit(1), F.lit(12))).alias("missing_months"),
    )


# --- silver ----------------------------------------------------------------------

def build_indicator_dimension(raw: DataFrame) -> DataFrame:
    """Type-1 dimension after applying every catalog load in time order.

    Per code: ``created_at`` is its first load, the values are those of its
    latest load, and ``modified_at`` is the latest load whose tracked values
    differ from the code's previous version (``created_at`` if they never did).
    """
    rows = clean_indicator_rows(raw, DIMENSION_TYPE_KEYWORDS)
    rows = rows.withColumn("indicator_type", F.coalesce("indicator_type", F.lit("KPI"))).filter(
        ~F.coalesce(F.col("aggregation") == SILVER_REJECTED_AGGREGATION, F.lit(False))
        & ~F.coalesce(F.col("indicator_type") == SILVER_REJECTED_TYPE, F.lit(False))
    ).withColumn("aggregation", F.coalesce("aggregation", F.lit("SUM")))
    per_load = latest_per_key(rows, ["indicator_code", "load_timestamp"], [F.col("row_number").desc()])
    values = F.struct(*[F.col(c) for c in TRACKED])
    w = Window.partitionBy("indicator_code").orderBy("load_timestamp")
    versions = per_load.withColumn("_values", values).withColumn(
        "_changed", F.lag("_values").over(w).isNull() | ~F.lag("_values").over(w).eqNullSafe(F.col("_values")))
    agg = versions.groupBy("indicator_code").agg(
        F.max_by("_values", "load_timestamp").alias("_v"),
        F.min("load_timestamp").alias("created_at"),
        F.max(F.when(F.col("_changed"), F.col("load_timestamp"))).alias("modified_at"),
    )
    return agg.select("indicator_code", *[F.col("_v." + c).alias(c) for c in TRACKED], "created_at", "modified_at")


def known_people(memberships: DataFrame) -> DataFrame:
    """Upper-cased person key -> person id as stored in the memberships."""
    return memberships.groupBy(F.upper(F.trim("crm_id")).alias("_person")).agg(F.min("crm_id").alias("crm_id"))


def team_or_default(keys: DataFrame, memberships: DataFrame, at: str) -> DataFrame:
    teams = team_at(keys.select("crm_id", F.col(at).alias("at")), memberships)
    return teams.select("crm_id", F.col("at").alias(at),
                        F.coalesce("id_estrutura", F.lit(DEFAULT_TEAM)).cast("bigint").alias("id_estrutura"))


def assignment_candidates(assignments: DataFrame, dimension: DataFrame, memberships: DataFrame) -> DataFrame:
    """Assignment rows with the first failing silver check (NULL when the row is usable)."""
    dim = dimension.select(F.col("indicator_code").alias("_code"), F.col("is_active").alias("_active"))
    people = known_people(memberships)
    rows = assignments.join(dim, assignments["indicator_code"] == dim["_code"], "left").join(
        people, assignments["codigo_assessor_crm"] == people["_person"], "left")
    problem = (F.when(F.col("_code").isNull(), "unknown indicator")
               .when(~F.col("_active"), "inactive indicator")
               .when(F.col("crm_id").isNull(), "unknown person")
               .when(F.col("valid_from").isNull(), "bad valid_from")
               .when(F.col("weight").isNull(), "bad weight"))
    return rows.withColumn("problem", problem).drop("_code", "_active", "_person")


def expand_quarters(rows: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per calendar quarter overlapping ``[valid_from, valid_to]``;
    an open end runs to 31 December of the ``as_of`` year."""
    end = F.coalesce(F.col("valid_to"), F.lit(dt.date(as_of.year, 12, 31)))
    first_q = F.trunc("valid_from", "quarter").cast("date")
    last_q = F.trunc(end, "quarter").cast("date")
    quarters = F.when(last_q >= first_q, F.sequence(first_q, last_q, F.expr("INTERVAL 3 MONTHS")))
    return rows.withColumn("_quarter", F.explode_outer(quarters)).filter(F.col("_quarter").isNotNull())


def assignment_versions(assignments: DataFrame, dimension: DataFrame, memberships: DataFrame,
                        as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Usable assignment rows expanded to quarters, with the winning row per key marked."""
    usable = assignment_candidates(assignments, dimension, memberships).filter(F.col("problem").isNull())
    quarters = expand_quarters(usable, as_of).withColumn("ano", F.year("_quarter").cast("int")).withColumn(
        "trimestre", F.quarter("_quarter").cast("int"))
    w = Window.partitionBy("crm_id", "indicator_code", "ano", "trimestre", "valid_from").orderBy(
        F.col("load_timestamp").desc(), F.col("row_number").desc())
    return quarters.withColumn("_wins", F.row_number().over(w) == 1)


def build_assignments_history(assignments: DataFrame, dimension: DataFrame, memberships: DataFrame,
                              as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    winners = assignment_versions(assignments, dimension, memberships, as_of).filter("_wins")
    teams = team_or_default(winners, memberships, "_quarter")
    joined = winners.join(teams, ["crm_id", "_quarter"], "left")
    return joined.select(
        "crm_id", "indicator_code", "ano", "trimestre", "valid_from", "valid_to",
        F.round(F.col("weight").cast("decimal(20,6)"), 2).try_cast("decimal(5,2)").alias("weight"),
        F.coalesce("id_estrutura", F.lit(DEFAULT_TEAM)).cast("bigint").alias("id_estrutura"),
        (F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(as_of))).alias("is_current"),
    )


def load_status(assignments_raw: DataFrame, assignments: DataFrame, dimension: DataFrame,
                memberships: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """SUCCESS or ERROR with the first failing check for every assignment sheet row."""
    checked = assignment_candidates(assignments, dimension, memberships)
    won = assignment_versions(assignments, dimension, memberships, as_of).filter("_wins").select(
        "load_timestamp", "row_number").distinct().withColumn("_won", F.lit(True))
    status = checked.join(won, ["load_timestamp", "row_number"], "left")
    ok = F.coalesce(F.col("_won"), F.lit(False))
    return status.select(
        "load_timestamp", "row_number",
        F.when(ok, "SUCCESS").otherwise("ERROR").alias("processing_status"),
        F.when(ok, F.lit(None).cast("string")).otherwise(F.coalesce("problem", F.lit("superseded")))
        .alias("processing_notes"),
    )


def build_targets_fact(targets: DataFrame, dimension: DataFrame, memberships: DataFrame) -> DataFrame:
    """Monthly targets of whole, valid years, latest load winning per period."""
    dim = dimension.select(F.col("indicator_code").alias("_code"), F.col("is_active").alias("_active"))
    people = known_people(memberships)
    rows = targets.join(dim, targets["indicator_code"] == dim["_code"], "left").join(
        people, targets["codigo_assessor_crm"] == people["_person"], "left")
    valid = (F.coalesce(F.col("_active"), F.lit(False)) & F.col("crm_id").isNotNull()
             & F.col("period_start").isNotNull() & F.coalesce(F.col("bounds_valid"), F.lit(False)))
    group = ["codigo_assessor_crm", "indicator_code", "target_year"]
    rows = rows.withColumn("_valid", valid)
    whole = rows.groupBy(*group).agg(
        F.bool_and("_valid").alias("_all_valid"),
        F.count_distinct(F.when(F.col("_valid"), F.month("period_start"))).alias("_months"),
    ).filter(F.col("_all_valid") & (F.col("_months") == 12)).drop("_all_valid", "_months")
    kept = join_null_safe(rows, whole, group, "inner")
    latest = latest_per_key(kept, ["crm_id", "indicator_code", "period_start"],
                            [F.col("load_timestamp").desc(), F.col("row_number").desc()])
    teams = team_or_default(latest, memberships, "period_start")
    joined = latest.join(teams, ["crm_id", "period_start"], "left")
    return joined.select(
        "crm_id", "indicator_code", "period_start", F.date_format("period_start", "yyyy-MM").alias("periodo"),
        F.col("target_value").alias("valor_meta"), F.col("minimum_value").alias("valor_minimo"),
        F.col("stretch_value").alias("valor_superacao"),
        F.coalesce("id_estrutura", F.lit(DEFAULT_TEAM)).cast("bigint").alias("id_estrutura"),
    )


class GoalTables:
    """Bronze feeds and silver goal tables of one landed folder."""

    def __init__(self, spark: SparkSession, path: str, as_of: dt.date = DEFAULT_AS_OF):
        self.bronze = Bronze(spark, path)
        self.as_of = as_of

    @cached_property
    def indicators_feed(self) -> DataFrame:
        return build_indicators_feed(self.bronze.goal_indicators)

    @cached_property
    def assignments_feed(self) -> DataFrame:
        return build_assignments_feed(self.bronze.goal_assignments, self.indicators_feed)

    @cached_property
    def targets_feed(self) -> DataFrame:
        return build_targets_feed(self.bronze.goal_targets, self.indicators_feed)

    @cached_property
    def dimension(self) -> DataFrame:
        return build_indicator_dimension(self.bronze.goal_indicators)

    @cached_property
    def history(self) -> DataFrame:
        return build_assignments_history(self.assignments_feed, self.dimension,
                                         self.bronze.advisor_memberships, self.as_of)

    @cached_property
    def targets(self) -> DataFrame:
        return build_targets_fact(self.targets_feed, self.dimension, self.bronze.advisor_memberships)


# --- checks and reports -------------------------------------------------------------

def in_force(history: DataFrame, as_of: dt.date) -> DataFrame:
    """History rows whose quarter and validity contain ``as_of``."""
    day = F.lit(as_of)
    return history.filter(
        (F.col("ano") == as_of.year) & (F.col("trimestre") == (as_of.month - 1) // 3 + 1)
        & (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") >= day)))


def weights_in_force(history: DataFrame, dimension: DataFrame, as_of: dt.date) -> DataFrame:
    rows = in_force(history, as_of).join(dimension.select("indicator_code", "indicator_type"), "indicator_code")
    agg = rows.groupBy("crm_id", "indicator_type").agg(
        F.sum("weight").cast("decimal(7,2)").alias("total_weight"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(
            (-F.col("weight")).alias("w"), F.col("indicator_code").alias("c")))), lambda x: x["c"]), ", "
        ).alias("indicators"),
    )
    target = F.when(F.col("indicator_type") == CARD, F.lit(100)).otherwise(F.lit(0))
    return agg.withColumn("is_valid", F.col("total_weight") == target)


def goals_of_person(targets: DataFrame, history: DataFrame, dimension: DataFrame, as_of: dt.date,
                    crm_id: str | None = None) -> DataFrame:
    """Targets with indicator names, weight in force and a coherence status.

    ``crm_id`` (case-insensitive) restricts the report to one person; without it
    every person is listed.
    """
    rows = targets if crm_id is None else targets.filter(F.upper("crm_id") == crm_id.strip().upper())
    weights = in_force(history, as_of).groupBy("crm_id", "indicator_code").agg(
        F.max(F.struct("valid_from", "weight"))["weight"].alias("weight"))
    names = dimension.select("indicator_code", "indicator_name")
    joined = rows.join(names, "indicator_code", "left").join(weights, ["crm_id", "indicator_code"], "left")
    meta, low, high = F.col("valor_meta"), F.col("valor_minimo"), F.col("valor_superacao")
    status = (F.when(meta == 0, "sem meta")
              .when(F.coalesce(low > meta, F.lit(False)) | F.coalesce(meta > high, F.lit(False)), "incoerente")
              .otherwise("ok"))
    return joined.select("crm_id", "indicator_code", "indicator_name", "period_start", "valor_meta",
                         "valor_minimo", "valor_superacao", "weight", status.alias("status"))


def mask_assignments(assignments: DataFrame) -> DataFrame:
    """Non-production copy: person codes replaced by a row-number token, audit columns dropped."""
    token = F.concat(F.lit("ASSESSOR_"), F.lpad(F.pmod("row_number", F.lit(1000)).cast("string"), 3, "0"))
    return assignments.select("row_number", token.alias("token"), "indicator_code", "indicator_type",
                              "weight", "valid_from", "valid_to")


def _findings(rows: DataFrame, sheet: str, checks: list[tuple[str, Column, Column]]) -> DataFrame:
    """Explode (field, failed?, problem, value) checks into one row per failure."""
    items = F.array(*[F.struct(F.lit(field).alias("field"), problem.alias("problem"), value.alias("value"))
                      for field, problem, value in checks])
    exploded = rows.select("load_timestamp", "row_number", F.explode(items).alias("f"))
    return exploded.filter(F.col("f.problem").isNotNull()).select(
        F.lit(sheet).alias("sheet"), "load_timestamp", "row_number",
        F.col("f.field").alias("field"), F.col("f.problem").alias("problem"),
        F.col("f.value").cast("string").alias("value"), F.lit("ERROR").alias("severity"))


def _required(col: str) -> tuple[str, Column, Column]:
    return col, F.when(_blank(F.col(col)), "missing"), F.col(col)


def _allowed(col: str, values) -> tuple[str, Column, Column]:
    v = upper_code(col)
    return col, F.when(~_blank(F.col(col)) & ~v.isin(*values), "not allowed"), F.col(col)


def row_findings(indicators: DataFrame, assignments: DataFrame, targets: DataFrame) -> DataFrame:
    ind = _findings(indicators, "goal_indicators", [
        _required("indicator_code"), _required("indicator_name"),
        _allowed("category", CATEGORIES), _allowed("unit", UNITS),
        _allowed("aggregation", AGGREGATIONS), _allowed("indicator_type", INDICATOR_TYPES),
    ])
    weight = parse_sheet_number("weight")
    is_card = F.coalesce(upper_code("indicator_type") == CARD, F.lit(False))
    weight_problem = (F.when(~is_card, None)
                      .when(_blank(F.col("weight")), "missing")
                      .when(weight.isNull() | (weight <= 0) | (weight > 100), "out of range"))
    asg = _findings(assignments, "goal_assignments", [
        _required("codigo_assessor_crm"), _required("indicator_code"), _required("valid_from"),
        ("weight", weight_problem, F.col("weight")),
    ])
    target_problem = F.when(~_blank(F.col("target_value")) & parse_sheet_number("target_value").isNull(),
                            "not allowed")
    tgt = _findings(targets, "goal_targets", [
        _required("codigo_assessor_crm"), _required("indicator_code"), _required("period_start"),
        ("target_value", target_problem, F.col("target_value")),
    ])
    return ind.unionByName(asg).unionByName(tgt)


def setup_findings(history: DataFrame, targets: DataFrame, dimension: DataFrame, ano: int, trimestre: int) -> DataFrame:
    """Findings on a quarter's goal setup, each once, even if several assignment rows cause it."""
    types = dimension.select("indicator_code", "indicator_type")
    current = history.filter((F.col("ano") == ano) & (F.col("trimestre") == trimestre) & F.col("is_current")) \
        .join(types, "indicator_code", "left")
    q_start = dt.date(ano, 3 * (trimestre - 1) + 1, 1)
    q_end = dt.date(ano + (trimestre == 4), (3 * trimestre) % 12 + 1, 1)
    months = targets.filter((F.col("period_start") >= F.lit(q_start)) & (F.col("period_start") < F.lit(q_end)))
    null_code, null_date = F.lit(None).cast("string"), F.lit(None).cast("date")

    card = current.filter(F.col("indicator_type") == CARD).groupBy("crm_id").agg(
        F.sum("weight").cast("decimal(7,2)").alias("_sum")).filter(F.col("_sum") != 100)
    severity = (F.when(F.col("_sum") == 0, "CRITICO").when(F.abs(F.col("_sum") - 100) <= 5, "PEQUENO")
                .otherwise("GRAVE"))
    card_weight = card.select(F.lit("card_weight").alias("check"), "crm_id", null_code.alias("indicator_code"),
                              null_date.alias("period_start"), severity.alias("severity"),
                              F.col("_sum").cast("string").alias("detail"))

    def problem(df, check, code, date, detail):
        return df.select(F.lit(check).alias("check"), "crm_id", code.alias("indicator_code"),
                         date.alias("period_start"), F.lit("PROBLEMA").alias("severity"),
                         detail.cast("string").alias("detail"))

    once = current.groupBy("crm_id", "indicator_code", "indicator_type").agg(F.max("weight").alias("weight"))
    weighted = problem(once.filter(F.col("indicator_type").isin("GATILHO", "KPI") & (F.col("weight") > 0)),
                       "weighted_non_card", F.col("indicator_code"), null_date, F.col("weight"))
    dups = current.groupBy("crm_id", "indicator_code").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    duplicate = problem(dups, "duplicate", F.col("indicator_code"), null_date, F.col("_n"))
    assigned = current.select("crm_id", "indicator_code").distinct()
    orphan_targets = problem(months.join(assigned, ["crm_id", "indicator_code"], "left_anti"),
                             "target_without_assignment", F.col("indicator_code"), F.col("period_start"),
                             F.col("valor_meta"))
    targeted = months.select("crm_id", "indicator_code").distinct()
    untargeted = problem(once.filter(F.col("indicator_type") == CARD).join(
        targeted, ["crm_id", "indicator_code"], "left_anti"),
        "assignment_without_target", F.col("indicator_code"), null_date, F.col("weight"))
    incoherent = problem(months.filter(F.coalesce(F.col("valor_minimo") > F.col("valor_meta"), F.lit(False))
                                       | F.coalesce(F.col("valor_meta") > F.col("valor_superacao"), F.lit(False))),
                         "incoherent_bounds", F.col("indicator_code"), F.col("period_start"),
                         F.concat_ws("/", "valor_minimo", "valor_meta", "valor_superacao"))
    return (card_weight.unionByName(weighted).unionByName(duplicate).unionByName(orphan_targets)
            .unionByName(untargeted).unionByName(incoherent))


def missing_target_months(targets_feed: DataFrame) -> DataFrame:
    months = targets_feed.filter(F.col("period_start").isNotNull()).groupBy(
        "codigo_assessor_crm", "indicator_code", "target_year").agg(
        F.collect_set(F.month("period_start")).alias("_m"))
    missing = months.select("codigo_assessor_crm", "indicator_code", "target_year",
                            F.array_sort(F.array_except(F.sequence(F.lit(1), F.lit(12)), "_m")).alias("missing_months"))
    return missing.withColumn("n_missing", F.size("missing_months")).filter(F.col("n_missing") > 0)


def target_quality(targets_feed: DataFrame) -> DataFrame:
    t = F.col("target_value")
    agg = targets_feed.groupBy(F.col("period_start").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("codigo_assessor_crm").alias("people"),
        F.count_if(t == 0).alias("zero_targets"),
        F.count_if(F.col("period_end").isNull()).alias("bad_dates"),
        F.count_if(~F.col("bounds_valid")).alias("bad_bounds"),
        F.avg(t).cast("double").alias("mean_target"),
        F.sum(t).cast("decimal(28,4)").alias("sum_target"),
        F.min(t).alias("min_target"),
        F.max(t).alias("max_target"),
    )
    return agg.withColumn("volume_alarm", (F.col("rows") < VOLUME_RANGE[0]) | (F.col("rows") > VOLUME_RANGE[1])) \
        .withColumn("people_alarm", F.col("people") < MIN_PEOPLE)


def catalog_changes(raw: DataFrame) -> DataFrame:
    """Codes new or changed in the latest catalog load against the load before it."""
    rows = clean_indicator_rows(raw)
    loads = rows.select("load_timestamp").distinct()
    latest_ts = loads.agg(F.max("load_timestamp")).scalar()
    previous_ts = loads.filter(F.col("load_timestamp") < latest_ts).agg(F.max("load_timestamp")).scalar()
    values = F.struct(*[F.col(c) for c in TRACKED])

    def version(ts):
        picked = latest_per_key(rows.filter(F.col("load_timestamp") == ts), ["indicator_code"],
                                [F.col("row_number").desc()])
        return picked.select("indicator_code", values.alias("_v"))

    new, old = version(latest_ts).alias("n"), version(previous_ts).alias("o")
    joined = new.join(old, F.col("n.indicator_code") == F.col("o.indicator_code"), "left")
    change = F.when(F.col("o.indicator_code").isNull(), "new").when(
        ~F.col("n._v").eqNullSafe(F.col("o._v")), "changed")
    return joined.select(F.col("n.indicator_code").alias("indicator_code"), change.alias("change")).filter(
        F.col("change").isNotNull())


def target_moves(targets: DataFrame, limit: float = 0.5) -> DataFrame:
    prev = targets.select("crm_id", "indicator_code", F.add_months("period_start", 1).alias("period_start"),
                          F.col("valor_meta").alias("previous")).filter(F.col("previous") != 0)
    joined = targets.join(prev, ["crm_id", "indicator_code", "period_start"])
    change = F.round(F.col("valor_meta").cast("double") / F.col("previous").cast("double") - 1, 6)
    return joined.select("crm_id", "indicator_code", "period_start", "valor_meta", "previous",
                         change.alias("change")).filter(F.abs("change") > limit)


def seasonality(targets: DataFrame) -> DataFrame:
    return targets.groupBy("indicator_code", F.month("period_start").cast("int").alias("mes")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("valor_meta").cast("double")).alias("mean_target"),
        F.stddev_samp(F.col("valor_meta").cast("double")).alias("stddev_target"),
    ).withColumn("stddev_target", F.when(F.col("n") >= 2, F.col("stddev_target")))


def annual_growth(targets: DataFrame) -> DataFrame:
    annual = targets.groupBy("crm_id", "indicator_code", F.year("period_start").cast("int").alias("ano")).agg(
        F.sum("valor_meta").cast("decimal(28,4)").alias("annual"))
    prev = annual.select("crm_id", "indicator_code", (F.col("ano") + 1).alias("ano"),
                         F.col("annual").alias("previous"))
    joined = annual.join(prev, ["crm_id", "indicator_code", "ano"], "left")
    growth = F.when(F.col("previous") > 0,
                    F.round((F.col("annual") / F.col("previous") - 1) * 100, 2).cast("decimal(18,2)"))
    return joined.select("crm_id", "indicator_code", "ano", "annual", "previous", growth.alias("growth_pct"))


def people_missing_goals(memberships: DataFrame, history: DataFrame, as_of: dt.date) -> DataFrame:
    day = F.lit(as_of)
    active = memberships.filter(F.col("cod_aai").isNotNull() & (F.col("data_entrada") <= day)
                                & (F.col("data_saida").isNull() | (F.col("data_saida") >= day)))
    active = active.withColumn("crm_id", F.upper(F.trim("crm_id")))
    team = latest_per_key(active, ["crm_id"], [F.col("data_entrada").desc(), F.col("id_estrutura").asc()]).select(
        "crm_id", "id_estrutura")
    names = active.groupBy("crm_id").agg(F.min(F.trim("nome_pessoa")).alias("nome_pessoa"))
    processed = in_force(history, as_of).select(F.upper("crm_id").alias("crm_id")).distinct()
    return names.join(processed, "crm_id", "left_anti").join(team, "crm_id").select(
        "crm_id", "nome_pessoa", "id_estrutura")


# --- table-level jobs ---------------------------------------------------------------

def indicators_feed(spark: SparkSession, path: str) -> DataFrame:
    """Validated, typed rows of the latest indicator catalog sheet."""
    return GoalTables(spark, path).indicators_feed


def assignments_feed(spark: SparkSession, path: str) -> DataFrame:
    """Typed goal weight assignments with weight-group and indicator checks."""
    return GoalTables(spark, path).assignments_feed


def targets_feed(spark: SparkSession, path: str) -> DataFrame:
    """Typed monthly targets with bound checks and missing months."""
    return GoalTables(spark, path).targets_feed


def indicators_dimension(spark: SparkSession, path: str) -> DataFrame:
    """Indicator dimension after upserting every catalog load in order."""
    return GoalTables(spark, path).dimension


def assignments_history(spark: SparkSession, path: str) -> DataFrame:
    """Valid assignments of known people and active indicators, one row per quarter."""
    return GoalTables(spark, path).history


def targets_fact(spark: SparkSession, path: str) -> DataFrame:
    """Valid monthly targets of whole years, latest load per period."""
    return GoalTables(spark, path).targets


def current_assignments(spark: SparkSession, path: str) -> DataFrame:
    """Weights in force per person and indicator type on the reference date."""
    g = GoalTables(spark, path)
    return weights_in_force(g.history, g.dimension, g.as_of)


def person_goals(spark: SparkSession, path: str, crm_id: str | None = None, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Targets of one person, or of everyone, with names, the weight in force on a date and a coherence status."""
    g = GoalTables(spark, path, as_of)
    return goals_of_person(g.targets, g.history, g.dimension, as_of, crm_id)


def goal_load_status(spark: SparkSession, path: str) -> DataFrame:
    """Whether each assignment sheet row reached the silver table, and why not."""
    g = GoalTables(spark, path)
    return load_status(g.bronze.goal_assignments, g.assignments_feed, g.dimension,
                       g.bronze.advisor_memberships, g.as_of)


def masked_assignments(spark: SparkSession, path: str) -> DataFrame:
    """Non-production copy of typed assignments with person codes tokenised."""
    return mask_assignments(GoalTables(spark, path).assignments_feed)


def goal_rows_validation(spark: SparkSession, path: str) -> DataFrame:
    """Row-level findings on the three goal sheets."""
    b = Bronze(spark, path)
    return row_findings(b.goal_indicators, b.goal_assignments, b.goal_targets)


def goal_setup_validation(spark: SparkSession, path: str) -> DataFrame:
    """Findings on the goal setup of the last quarter of 2025."""
    g = GoalTables(spark, path)
    return setup_findings(g.history, g.targets, g.dimension, 2025, 4)


def target_missing_months(spark: SparkSession, path: str) -> DataFrame:
    """Months without a target per person, indicator and year."""
    return missing_target_months(GoalTables(spark, path).targets_feed)


def target_quality_report(spark: SparkSession, path: str) -> DataFrame:
    """Volume, people, zero targets, bad dates and bounds per target month."""
    return target_quality(GoalTables(spark, path).targets_feed)


def indicator_changes(spark: SparkSession, path: str) -> DataFrame:
    """Indicator codes new or changed in the latest catalog load."""
    return catalog_changes(Bronze(spark, path).goal_indicators)


def target_jumps(spark: SparkSession, path: str) -> DataFrame:
    """Targets moving more than 50% from the previous month."""
    return target_moves(GoalTables(spark, path).targets)


def target_seasonality(spark: SparkSession, path: str) -> DataFrame:
    """Mean and spread of targets per indicator and calendar month."""
    return seasonality(GoalTables(spark, path).targets)


def target_growth(spark: SparkSession, path: str) -> DataFrame:
    """Annual target against the previous year per person and indicator."""
    return annual_growth(GoalTables(spark, path).targets)


def people_without_goals(spark: SparkSession, path: str) -> DataFrame:
    """Active advisors without a goal assignment in force on the reference date."""
    g = GoalTables(spark, path)
    return people_missing_goals(g.bronze.advisor_memberships, g.history, g.as_of)


def goal_constraints(dimension: DataFrame, history: DataFrame, targets: DataFrame) -> DataFrame:
    """Keys, ranges and references the silver goal tables must respect, as findings."""
    from ledgerlake.operators.quality import check_constraints

    allowed_aggregations = [a for a in AGGREGATIONS if a != SILVER_REJECTED_AGGREGATION]
    allowed_types = [t for t in INDICATOR_TYPES if t != SILVER_REJECTED_TYPE]
    dim = check_constraints(dimension, "dim_indicators", ["indicator_code"], {
        "dim_indicators_aggregation": F.col("aggregation").isin(*allowed_aggregations),
        "dim_indicators_type": F.col("indicator_type").isin(*allowed_types),
    })
    hist = check_constraints(history, "assignments", ["crm_id", "indicator_code", "ano", "trimestre", "valid_from"], {
        "assignments_weight_range": (F.col("weight") >= 0) & (F.col("weight") <= 100),
        "assignments_validity": F.col("valid_to") >= F.col("valid_from"),
        "assignments_quarter": F.col("trimestre").between(1, 4),
    }, [("indicator_code", dimension, "indicator_code")])
    tgt = check_constraints(targets, "targets", ["crm_id", "indicator_code", "period_start"], {
        "targets_non_negative": F.col("valor_meta") >= 0,
        "targets_bounds": (F.col("valor_minimo") <= F.col("valor_meta")) & (F.col("valor_meta") <= F.col("valor_superacao")),
    }, [("indicator_code", dimension, "indicator_code")])
    return dim.unionByName(hist).unionByName(tgt)


def silver_constraints(spark: SparkSession, path: str) -> DataFrame:
    """Constraint findings on the silver goal tables (keys, ranges, references)."""
    g = GoalTables(spark, path)
    return goal_constraints(g.dimension, g.history, g.targets)
