"""Account snapshots: client dimension, month-end wealth, profile history and reports.

Snapshots are dated account positions (custody, declared wealth, asset-class
balances).  Latest-row selections use ``row_number() == 1`` windows, which
Spark plans with a partial ``WindowGroupLimit`` before the shuffle; account
level aggregates are joined back on the account, both sides already
partitioned by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.bands import age_band, custody_band, share_band
from ledgerlake.functions.dates import month_index, month_start
from ledgerlake.functions.numbers import round_half_up
from ledgerlake.functions.text import blank_to_null
from ledgerlake.operators.rows import latest_per_key
from ledgerlake.sources.bronze import SCHEMAS, Bronze
from ledgerlake.sources.client_sheets import load_positions, registry_rows

CLASS_COLUMNS = (
    "net_renda_fixa", "net_renda_variavel", "net_fundos", "net_previdencia", "net_fundos_imobiliarios",
)
SNAPSHOT_COLUMNS = [name for name, _ in SCHEMAS["account_snapshots"]]


def _account(df: DataFrame) -> DataFrame:
    """Snapshot rows with the account trimmed and the advisor code trimmed and upper-cased."""
    return df.withColumn("cod_xp", F.trim("cod_xp")).withColumn("cod_aai", F.upper(F.trim("cod_aai")))


# Columns that break the remaining ties of each latest-row selection: exactly
# the columns its output reads, so equal-ranked rows give one answer and the
# scan still reads only what the job needs.
DIMENSION_TIE = ("segmento", "profissao", "sexo", "data_nascimento", "status_cliente")
MONTH_END_TIE = ("net_em_m", "aplicacao_financeira_declarada", "data_cadastro", "status_cliente")
PROFILE_TIE = ("aplicacao_financeira_declarada", "data_nascimento", "status_cliente")


def _tiebreak(cols) -> list:
    return [F.col(c).asc_nulls_last() for c in cols]


def latest_at(df: DataFrame, date_col: str = "data_ref") -> DataFrame:
    """Rows at the table's greatest date (the date is a scalar subquery)."""
    return df.filter(F.col(date_col) == df.agg(F.max(date_col)).scalar())


def build_client_dimension(snapshots: DataFrame) -> DataFrame:
    rows = _account(snapshots)
    latest = latest_per_key(
        rows, ["cod_xp"],
        [F.col("data_ref").desc(), F.col("data_carga").desc(), F.col("cod_aai").asc_nulls_last(),
         *_tiebreak(DIMENSION_TIE)],
    ).select(
        "cod_xp", "cod_aai",
        blank_to_null("segmento").alias("segmento"),
        blank_to_null("profissao").alias("profissao"),
        blank_to_null("sexo").alias("sexo"),
        "data_nascimento", "status_cliente",
    )
    spans = rows.groupBy("cod_xp").agg(
        F.min("data_cadastro").alias("data_cadastro"),
        F.min("data_ref").alias("first_seen"),
        F.max("data_ref").alias("last_seen"),
    )
    return latest.join(spans, "cod_xp").select(
        "cod_xp", "cod_aai", "segmento", "profissao", "sexo", "data_nascimento",
        "status_cliente", "data_cadastro", "first_seen", "last_seen",
    )


def month_end_positions(snapshots: DataFrame) -> DataFrame:
    """Each account's last usable row (non-null custody) of each month."""
    rows = _account(snapshots).filter(F.col("net_em_m").isNotNull()).withColumn("month", month_start("data_ref"))
    return latest_per_key(
        rows, ["cod_xp", "month"],
        [F.col("data_ref").desc(), F.col("data_carga").desc(), F.col("cod_aai").asc_nulls_last(),
         *_tiebreak(MONTH_END_TIE)],
    )


def _growth(custody, base):
    return F.when(base > 0, round_half_up((custody - base) * 100 / base, 2, 18))


def build_client_wealth_monthly(snapshots: DataFrame) -> DataFrame:
    ends = month_end_positions(snapshots)
    custody = F.col("net_em_m")
    declared = F.when(F.col("aplicacao_financeira_declarada") > 0, F.col("aplicacao_financeira_declarada"))
    w = Window.partitionBy("cod_xp").orderBy("month")
    base = ends.select(
        "month", "cod_xp", "data_ref", "cod_aai",
        custody.alias("custody"),
        declared.alias("declared"),
        F.lag(custody, 1).over(w).alias("_b1"),
        F.lag(custody, 3).over(w).alias("_b3"),
        F.lag(custody, 12).over(w).alias("_b12"),
    )
    c, d = F.col("custody"), F.col("declared")
    share = F.when(d.isNotNull(), round_half_up(c * 100 / d, 2, 18))
    return base.select(
        "month", "cod_xp", "data_ref", "cod_aai", "custody", "declared",
        F.when(d.isNotNull(), F.greatest(d - c, F.lit(0))).cast("decimal(17,4)").alias("potential"),
        share.alias("share_pct"),
        _growth(c, F.col("_b1")).alias("growth_1m"),
        _growth(c, F.col("_b3")).alias("growth_3m"),
        _growth(c, F.col("_b12")).alias("growth_12m"),
        custody_band(c).alias("faixa_custodia"),
        share_band(share).alias("faixa_share"),
    )


def build_wealth_fact(snapshots: DataFrame, registry: DataFrame, positions: DataFrame) -> DataFrame:
    """One row per snapshot with a date and a numeric account.

    Declared wealth is that of the account's latest registry row (0 is NULL); custody as a
    percentage of it is not capped.  External assets are those of the latest delivery of positions.
    """
    declared = latest_per_key(registry, ["cod_xp"], [F.col("source_file").desc(), F.col("row_no").desc()]).select(
        "cod_xp", F.when(F.col("patrimonio") != 0, F.col("patrimonio")).alias("declared"))
    external = latest_at(positions, "data_carga").groupBy("cod_xp").agg(F.sum("valor_bruto").cast("decimal(28,2)").alias("external_assets"))
    rows = snapshots.select("data_ref", F.trim("cod_xp").try_cast("bigint").alias("cod_xp"), F.col("net_em_m").alias("custody"))
    share = F.when(F.col("declared").isNotNull(), round_half_up(F.col("custody") * 100 / F.col("declared"), 2, 18))
    return rows.filter(F.col("data_ref").isNotNull() & F.col("cod_xp").isNotNull()).join(declared, "cod_xp", "left").join(
        external, "cod_xp", "left").select("data_ref", "cod_xp", "custody", "declared", share.alias("share_pct"), "external_assets")


def whole_years(start, end):
    """Completed years from ``start`` to ``end``."""
    before_birthday = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start))
    )
    return F.year(end) - F.year(start) - F.when(before_birthday, 1).otherwise(0)


def build_client_profile_history(snapshots: DataFrame) -> DataFrame:
    rows = _account(snapshots)
    kept = latest_per_key(
        rows, ["data_ref", "cod_xp", "cod_aai"],
        [F.col("data_carga").desc(), F.col("net_em_m").desc_nulls_last(), *_tiebreak(PROFILE_TIE)],
    )
    initial_load = rows.agg(F.min("data_ref")).scalar()
    accounts = rows.groupBy("cod_xp").agg(
        F.min("data_ref").alias("_first"), F.max("data_cadastro").alias("_registered")
    )
    cohort = accounts.select(
        "cod_xp",
        F.when(F.col("_first") == initial_load, F.col("_registered")).otherwise(F.col("_first")).alias("_base"),
    )
    net, declared = F.col("net_em_m"), F.col("aplicacao_financeira_declarada")
    share = F.when(
        declared.isNotNull() & (declared > 0) & net.isNotNull(),
        F.least(F.lit(1), net / declared),
    ).cast("decimal(18,6)")
    joined = kept.join(cohort, "cod_xp", "left")
    age = F.when(F.col("data_nascimento").isNotNull(), whole_years(F.col("data_nascimento"), F.col("data_ref")))
    return joined.select(
        "data_ref", "cod_xp", "cod_aai",
        share.alias("share_of_wallet"),
        age_band(age).alias("faixa_etaria"),
        F.date_format("_base", "yyyyMM").alias("safra"),
        F.ceil(F.datediff("data_ref", "_base") / F.lit(30)).cast("int").alias("meses_cliente"),
        "status_cliente",
    )


def segments_by_band(wealth: DataFrame, dimension: DataFrame) -> DataFrame:
    latest = latest_at(wealth, "month")
    joined = latest.join(dimension.select("cod_xp", "segmento"), "cod_xp", "left")
    agg = joined.groupBy("segmento", "faixa_custodia").agg(
        F.count(F.lit(1)).alias("clients"),
        F.sum("custody").cast("decimal(26,4)").alias("total_custody"),
    )
    return agg.withColumn(
        "mean_custody",
        round_half_up(F.col("total_custody") / F.col("clients").cast("decimal(20,0)"), 4, 26),
    )


def cohort_summary(profile: DataFrame) -> DataFrame:
    latest = latest_at(profile, "data_ref")
    return latest.groupBy("safra").agg(
        F.countDistinct("cod_xp").alias("clients"),
        F.avg("meses_cliente").cast("double").alias("mean_meses"),
        (F.count_if(F.col("status_cliente")) * 100.0 / F.count(F.lit(1))).cast("double").alias("pct_active"),
    )


def largest_accounts(snapshots: DataFrame, k: int = 100) -> DataFrame:
    """Top ``k`` active accounts by custody on the latest date (a top-k report)."""
    rows = latest_at(snapshots.distinct(), "data_ref").filter(
        F.col("status_cliente") & F.col("net_em_m").isNotNull()
    )
    order = [F.col("net_em_m").desc(), F.col("cod_xp").asc(), F.col("cod_aai").asc()]
    top = rows.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "cod_xp", "cod_aai", "net_em_m", "aplicacao_financeira_declarada", "receita_mes", "segmento",
        (month_index("data_ref") - month_index("data_cadastro")).cast("int").alias("meses_relacionamento"),
    )


def untapped_wealth(wealth: DataFrame, k: int = 50, max_share: float = 30, min_potential: float = 1000000) -> DataFrame:
    """Top ``k`` accounts by potential with a low wallet share (a top-k report)."""
    rows = latest_at(wealth, "month").filter(
        (F.col("share_pct") < max_share) & (F.col("potential") > min_potential)
    )
    order = [F.col("potential").desc(), F.col("cod_xp").asc()]
    top = rows.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "cod_xp", "cod_aai", "custody", "declared", "potential", "share_pct",
    )


def class_breadth(snapshots: DataFrame, min_clients: int = 10) -> DataFrame:
    rows = latest_at(snapshots.distinct(), "data_ref").filter(F.col("status_cliente"))
    held = sum(F.when(F.col(c) > 0, 1).otherwise(0) for c in CLASS_COLUMNS)
    classes = F.when(F.col("net_em_m") > 0, held).otherwise(0)
    agg = rows.groupBy("cod_aai").agg(
        F.countDistinct("cod_xp").alias("clients"),
        F.avg(classes).cast("double").alias("mean_classes"),
    )
    return agg.filter(F.col("clients") >= min_clients)


def advisor_book(snapshots: DataFrame, as_of=None) -> DataFrame:
    rows = snapshots.distinct()
    end = rows.agg(F.max("data_ref")).scalar() if as_of is None else F.lit(as_of).cast("date")
    window = rows.filter((F.col("data_ref") > F.add_months(end, -12)) & (F.col("data_ref") <= end))
    dec = "decimal(26,4)"
    return window.groupBy("cod_aai", "data_ref").agg(
        F.sum("net_em_m").cast(dec).alias("net"),
        F.sum("captacao_liquida_em_m").cast(dec).alias("net_flow"),
        F.sum("receita_mes").cast(dec).alias("revenue"),
        F.countDistinct(F.when(F.col("status_cliente"), F.col("cod_xp"))).alias("active_clients"),
    )


def class_shares(snapshots: DataFrame) -> DataFrame:
    rows = latest_at(snapshots.distinct(), "data_ref")
    dec = "decimal(26,4)"
    names = ("renda_fixa", "renda_variavel", "fundos", "previdencia", "fundos_imobiliarios")
    agg = rows.groupBy("cod_aai").agg(
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).cast(dec).alias(n) for c, n in zip(CLASS_COLUMNS, names)],
        F.sum(F.coalesce(F.col("net_em_m"), F.lit(0))).cast(dec).alias("custody"),
    )
    firm = agg.agg(F.sum("custody")).scalar()
    book = sum(F.col(n) for n in names)
    return agg.select(
        "cod_aai", *names, "custody",
        *[_percent(F.col(n), book).alias("pct_" + n) for n in names],
        _percent(F.col("custody"), firm).alias("pct_firm"),
    )


def _percent(num, den):
    return F.when(den != 0, round_half_up(num * 100 / den, 2, 9))


def duplicate_snapshot_keys(snapshots: DataFrame) -> DataFrame:
    """Keys (date, trimmed account) with several rows: counts, advisors, exact repeats.

    Whole rows are counted first (spread by every column), then rolled up to the
    key, so no key's rows are gathered in one task twice.
    """
    per_row = snapshots.groupBy(*SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy("data_ref", F.trim("cod_xp").alias("cod_xp")).agg(
        F.sum("_copies").alias("n_rows"),
        F.countDistinct(F.upper(F.trim("cod_aai"))).alias("n_advisors"),
        F.count(F.lit(1)).alias("_distinct_rows"),
    )
    return per_key.filter(F.col("n_rows") > 1).select(
        "data_ref", "cod_xp", "n_rows", "n_advisors",
        (F.col("n_rows") - F.col("_distinct_rows")).alias("exact_repeats"),
    )


def profile_columns(df: DataFrame, load_col: str = "data_carga") -> DataFrame:
    """Per column: row count, distinct non-null values, nulls and blanks, plus load range.

    Columns are unpivoted to (column, value-as-text); values are counted per
    (column, value) first so that a column's distinct set is spread across
    tasks, then rolled up per column.
    """
    text_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 F.lit(c in text_cols).alias("is_text"))
        for c in df.columns
    ])).alias("cell")).select("cell.*")
    per_value = cells.groupBy("column_name", "value", "is_text").agg(F.count(F.lit(1)).alias("_n"))
    per_column = per_value.groupBy("column_name").agg(
        F.count("value").alias("distinct_values"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("is_text") & (F.trim("value") == ""), F.col("_n")).otherwise(0)).alias("blanks"),
    )
    return per_column.select(
        "column_name",
        df.agg(F.count(F.lit(1))).scalar().alias("rows"),
        "distinct_values",
        F.col("nulls").cast("bigint").alias("nulls"), F.col("blanks").cast("bigint").alias("blanks"),
        df.agg(F.min(load_col)).scalar().alias("min_load"),
        df.agg(F.max(load_col)).scalar().alias("max_load"),
    )


# --- table-level jobs ---------------------------------------------------------

def client_dimension(spark: SparkSession, path: str) -> DataFrame:
    """Every account seen in snapshots with its latest demographics."""
    return build_client_dimension(Bronze(spark, path).account_snapshots)


def wealth_fact(spark: SparkSession, path: str) -> DataFrame:
    """Custody, declared wealth, uncapped wallet share and external assets of every snapshot."""
    bronze = Bronze(spark, path)
    return build_wealth_fact(bronze.account_snapshots, registry_rows(bronze.client_sheet_rows), load_positions(bronze.client_sheet_rows))


def client_wealth_monthly(spark: SparkSession, path: str) -> DataFrame:
    """Month-end custody, declared wealth, potential, growth and bands per account."""
    return build_client_wealth_monthly(Bronze(spark, path).account_snapshots)


def client_profile_history(spark: SparkSession, path: str) -> DataFrame:
    """Per snapshot: capped wallet share, age band, cohort and months as client."""
    return build_client_profile_history(Bronze(spark, path).account_snapshots).drop("status_cliente")


def client_segments(spark: SparkSession, path: str) -> DataFrame:
    """Clients and custody by segment and custody band in the latest month."""
    snaps = Bronze(spark, path).account_snapshots
    return segments_by_band(build_client_wealth_monthly(snaps), build_client_dimension(snaps))


def cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    """Clients, mean tenure and percent active per entry cohort on the latest date."""
    return cohort_summary(build_client_profile_history(Bronze(spark, path).account_snapshots))


def top_clients_by_assets(spark: SparkSession, path: str) -> DataFrame:
    """The 100 largest active accounts on the latest snapshot date."""
    return largest_accounts(Bronze(spark, path).account_snapshots)


def wallet_opportunities(spark: SparkSession, path: str) -> DataFrame:
    """The 50 accounts with the most untapped declared wealth."""
    return untapped_wealth(build_client_wealth_monthly(Bronze(spark, path).account_snapshots))


def product_breadth(spark: SparkSession, path: str) -> DataFrame:
    """Mean number of asset classes held per active client, per advisor."""
    return class_breadth(Bronze(spark, path).account_snapshots)


def book_evolution(spark: SparkSession, path: str) -> DataFrame:
    """Advisor book per snapshot date over the last twelve months."""
    return advisor_book(Bronze(spark, path).account_snapshots)


def asset_class_share(spark: SparkSession, path: str) -> DataFrame:
    """Asset-class mix of each advisor's book and its share of the firm."""
    return class_shares(Bronze(spark, path).account_snapshots)


def snapshot_duplicate_keys(spark: SparkSession, path: str) -> DataFrame:
    """Snapshot keys that occur more than once."""
    return duplicate_snapshot_keys(Bronze(spark, path).account_snapshots)


def table_profile(spark: SparkSession, path: str) -> DataFrame:
    """Column profile of the snapshot table."""
    return profile_columns(Bronze(spark, path).account_snapshots)
