"""What a later delivery of a month changes in the movements that an earlier one already reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.cleansing import row_digest
from ledgerlake.functions.dates import month_start
from ledgerlake.operators.materialize import broadcast_if_small, store_columns
from ledgerlake.sources.bronze import Bronze
from ledgerlake.sources.flows import MOVEMENT_COLUMNS, parsed_sheet_body

GROUP = ("data_ref", "cod_xp", "cod_aai")
TOTALS = ("credit", "debit", "movements")


def compare_deliveries(movements: DataFrame) -> DataFrame:
    """Accepted movements of all deliveries to what each delivery inserts, updates and deletes of the one before.

    A month's deliveries follow each other by file name.  Movements are summed
    by day, account and advisor, once for each delivery; each sum then counts as
    the later side of one comparison and as the earlier side of the next, and
    both sides meet in one aggregation.
    """
    money = lambda sign: F.sum(F.when(F.col("sinal_captacao") == sign, F.abs("valor_captacao")).otherwise(0)).cast("decimal(22,2)")
    sums = store_columns(
        movements.filter(F.col("sinal_captacao") != 0).groupBy(month_start("data_ref").alias("month"), "source_file", *GROUP)
        .agg(money(1).alias("credit"), money(-1).alias("debit"), F.count(F.lit(1)).alias("movements")))
    by_name = Window.partitionBy("month").orderBy("source_file")
    deliveries = broadcast_if_small(
        sums.groupBy("month", "source_file").agg(F.max("data_ref").alias("_until")).select(
            "month", "source_file", "_until", F.lead("source_file").over(by_name).alias("_next"), F.lag("_until").over(by_name).alias("_covered")))
    placed = sums.join(deliveries, ["month", "source_file"])
    later = placed.filter(F.col("data_ref") <= F.col("_covered")).withColumn("is_later", F.lit(True))
    earlier = placed.filter(F.col("_next").isNotNull()).withColumn("source_file", F.col("_next")).withColumn("is_later", F.lit(False))
    totals = F.struct(*TOTALS)
    pairs = later.unionByName(earlier).groupBy("source_file", *GROUP).agg(
        F.max(F.when(F.col("is_later"), totals)).alias("new"), F.max(F.when(~F.col("is_later"), totals)).alias("old"))
    action = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    net = lambda side: (F.col(f"{side}.credit") - F.col(f"{side}.debit")).cast("decimal(22,2)")
    changed = pairs.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        "source_file", *GROUP, action.alias("action"), net("old").alias("old_net"), net("new").alias("new_net"), "new.*")
    return changed.withColumn("digest", F.when(F.col("action") != "delete", row_digest(["data_ref", "cod_aai", "cod_xp", *TOTALS]))).drop(*TOTALS)


def restated_movements(spark: SparkSession, path: str) -> DataFrame:
    """Day, account and advisor totals that a later delivery of a month adds, changes or drops."""
    body = parsed_sheet_body(Bronze(spark, path).flow_sheet_rows)
    return compare_deliveries(body.filter(F.col("reason").isNull()).select(*MOVEMENT_COLUMNS))
