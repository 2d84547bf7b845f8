"""Benchmark rate and client returns compounded over trailing and to-date horizons.

Six horizons recur: trailing 3, 6 and 12 rows (months present) and quarter-,
half-year- and year-to-date.  Compounding is ``product(1 + r) - 1`` with
Spark's ``product`` aggregate over window frames, so a -100% month zeroes
every window that contains it (a log-sum would fail on it).  The benchmark is
a month-grain series (a few hundred rows at most), so its windows are
unpartitioned; client windows are partitioned by account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import half_year_start, month_start, quarter_start, year_start
from ledgerlake.operators.rows import latest_per_key
from ledgerlake.sources.bronze import Bronze
from ledgerlake.sources.feeds import latest_rates

TRAILING = (3, 6, 12)
PERIODS = (("trimestre", quarter_start), ("semestre", half_year_start), ("ano", year_start))
INDIVIDUAL_MIN_CUSTODY = 300000
BENCHMARK_START = "2024-01-01"


def compounded(rate: Column, window) -> Column:
    return F.product(F.lit(1.0) + rate).over(window) - F.lit(1.0)


def with_horizons(df: DataFrame, rate: str, prefix: str, keys: list[str], order: str = "month") -> DataFrame:
    """Add trailing-row and period-to-date compounded columns named ``prefix + suffix``."""
    out = df
    r = F.col(rate)
    for n in TRAILING:
        w = Window.partitionBy(*keys).orderBy(order).rowsBetween(1 - n, Window.currentRow)
        out = out.withColumn(f"{prefix}{n}m", compounded(r, w))
    for name, period in PERIODS:
        w = (Window.partitionBy(*keys, period(order)).orderBy(order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        out = out.withColumn(f"{prefix}{name}", compounded(r, w))
    return out


def monthly_benchmark(rates: DataFrame) -> DataFrame:
    """Month rate (compounded daily rates) and its horizons, one row per month."""
    daily = rates.select("data_ref", (F.col("taxa_cdi").cast("double") / 100).alias("taxa_dia"))
    months = daily.groupBy(month_start("data_ref").alias("month")).agg(
        (F.product(F.lit(1.0) + F.col("taxa_dia")) - F.lit(1.0)).alias("taxa_mes")
    )
    return with_horizons(months, "taxa_mes", "taxa_", [])


def build_benchmark_fact(rates: DataFrame) -> DataFrame:
    daily = rates.select(
        "data_ref", (F.col("taxa_cdi").cast("double") / 100).alias("taxa_dia"),
        month_start("data_ref").alias("month"),
    )
    months = monthly_benchmark(rates)
    return daily.join(F.broadcast(months), "month").select(
        "data_ref", "taxa_dia", "taxa_mes", "taxa_3m", "taxa_6m", "taxa_12m",
        "taxa_trimestre", "taxa_semestre", "taxa_ano",
    )


def build_client_returns(returns: DataFrame) -> DataFrame:
    valued = returns.filter(F.col("portfolio_rentabilidade").isNotNull())
    latest = latest_per_key(
        valued, ["conta_xp_cliente", "ano", "mes_num"],
        [F.col("data_relatorio").desc(), F.col("data_carga").desc(), F.col("portfolio_rentabilidade").desc()],
    )
    monthly = latest.select(
        "conta_xp_cliente",
        F.make_date("ano", "mes_num", F.lit(1)).alias("month"),
        (F.col("portfolio_rentabilidade").cast("double") / 100).alias("ret_mes"),
    )
    out = with_horizons(monthly, "ret_mes", "ret_", ["conta_xp_cliente"])
    return out.select(
        "conta_xp_cliente", "month", "ret_mes", "ret_3m", "ret_6m", "ret_12m",
        "ret_trimestre", "ret_semestre", "ret_ano",
    )


def rate_summary(rates: DataFrame) -> DataFrame:
    """Exact decimal means, converted to double at the end, so results do not
    depend on summation order."""
    monthly = rates.groupBy(month_start("data_ref").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("taxa_cdi").alias("_mean"),
    )
    w = Window.orderBy("month")
    return monthly.select(
        "month", "days", F.col("_mean").cast("double").alias("mean_rate"),
        (F.col("_mean") - F.lag("_mean").over(w)).cast("double").alias("change"),
    )


def benchmark_comparison(snapshots: DataFrame, client_returns: DataFrame, benchmark_months: DataFrame,
                         start: str = BENCHMARK_START) -> DataFrame:
    """Wealthy individual clients per advisor and month against the benchmark.

    Every input is reduced to month grain before joining: eligible
    (month, account, advisor) triples, one return per account-month and one
    benchmark rate per month (broadcast), so no daily fan-out occurs.
    """
    eligible = snapshots.filter(
        (F.col("net_em_m") >= INDIVIDUAL_MIN_CUSTODY) & F.col("data_nascimento").isNotNull()
        & (F.col("data_ref") >= F.lit(start).cast("date"))
    ).select(
        month_start("data_ref").alias("month"),
        F.trim("cod_xp").try_cast("bigint").alias("conta_xp_cliente"),
        F.upper(F.trim("cod_aai")).alias("cod_assessor"),
    ).filter(F.col("conta_xp_cliente").isNotNull() & F.col("cod_assessor").isNotNull()).distinct()
    scored = eligible.join(client_returns.select("conta_xp_cliente", "month", "ret_mes"),
                           ["conta_xp_cliente", "month"]).join(
        F.broadcast(benchmark_months.select("month", "taxa_mes")), "month")
    r, b = F.col("ret_mes"), F.col("taxa_mes")
    agg = scored.groupBy("month", "cod_assessor").agg(
        F.count(F.lit(1)).alias("clients"),
        F.count_if(r > b).alias("above_benchmark"),
        F.count_if(r >= F.lit(0.8) * b).alias("at_80pct"),
        F.count_if(r >= F.lit(0.5) * b).alias("at_50pct"),
        F.count_if(r > 0).alias("above_zero"),
    )
    return agg.withColumn("share_above", F.col("above_benchmark") / F.col("clients"))


# --- table-level jobs ---------------------------------------------------------

def benchmark_fact(spark: SparkSession, path: str) -> DataFrame:
    """Daily benchmark with month rate and compounded horizons on every day."""
    return build_benchmark_fact(latest_rates(Bronze(spark, path).cdi_daily))


def client_returns_fact(spark: SparkSession, path: str) -> DataFrame:
    """Latest restated monthly return per account with compounded horizons."""
    return build_client_returns(Bronze(spark, path).return_reports)


def rate_monthly_summary(spark: SparkSession, path: str) -> DataFrame:
    """Monthly mean benchmark rate and its change on the previous month."""
    return rate_summary(latest_rates(Bronze(spark, path).cdi_daily))


def advisor_vs_benchmark(spark: SparkSession, path: str) -> DataFrame:
    """Per advisor and month: wealthy individual clients beating the benchmark."""
    b = Bronze(spark, path)
    return benchmark_comparison(
        b.account_snapshots, build_client_returns(b.return_reports), monthly_benchmark(latest_rates(b.cdi_daily))
    ).select("month", "cod_assessor", "clients", "above_benchmark", "at_80pct", "at_50pct",
             "above_zero", "share_above")
