"""Health of the loads, from the audit rows that stored runs leave behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators.rows import latest_per_key
from ledgerlake.sources.bronze import Bronze

REPEATS = 3
REPEAT_DAYS = 90


def summarize_runs(audit: DataFrame) -> DataFrame:
    """Per day and job: runs, failures, mean and maximum seconds, and repeated errors.

    An error is repeated when the job failed with the same text at least three
    times in the 90 days up to that day.
    """
    failed = F.col("status") == "ERROR"
    day = F.col("run_at").cast("date").alias("day")
    runs = audit.groupBy(day, "job").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(failed).alias("failures"),
        F.avg("seconds").alias("mean_seconds"), F.max("seconds").alias("max_seconds"))
    recent = Window.partitionBy("job", "details").orderBy(F.unix_date("day")).rangeBetween(1 - REPEAT_DAYS, 0)
    repeated = audit.filter(failed).groupBy(day, "job", "details").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_recent", F.sum("_n").over(recent)).filter(F.col("_recent") >= REPEATS).groupBy("day", "job").agg(
        F.array_sort(F.collect_set("details")).alias("repeated_errors"))
    return runs.join(repeated, ["day", "job"], "left").withColumn(
        "repeated_errors", F.coalesce("repeated_errors", F.array().cast("array<string>")))


def logged_runs(log: DataFrame) -> DataFrame:
    """One audit row per run of a log that notes a run's start and, later, its end; a run without an end has no duration."""
    last = latest_per_key(log, ["run_id"], [F.col("logged_at").desc(), F.col("end_time").desc_nulls_last(), F.col("status"), F.col("error_message")])
    seconds = F.timestamp_diff("SECOND", F.col("start_time"), F.col("end_time")).cast("double")
    return last.select("run_id", "job", F.col("start_time").alias("run_at"), seconds.alias("seconds"), "status", F.col("error_message").alias("details"))


def run_monitoring(spark: SparkSession, path: str) -> DataFrame:
    """Daily health of every job in the landed run log."""
    return summarize_runs(logged_runs(Bronze(spark, path).job_runs))
