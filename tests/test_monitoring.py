"""Run monitoring on audit rows made up for the test."""

import datetime as dt

from ledgerlake.plans.monitoring import summarize_runs


def test_daily_counts_durations_and_repeated_errors(spark):
    rows = [("close", dt.datetime(2025, 1, 1, 5), 10.0, "SUCCESS", "ok"), ("close", dt.datetime(2025, 1, 1, 9), 30.0, "ERROR", "no disk"),
            ("close", dt.datetime(2025, 2, 1), 5.0, "ERROR", "no disk"), ("close", dt.datetime(2025, 3, 1), 5.0, "ERROR", "no disk"),
            ("close", dt.datetime(2025, 9, 1), 5.0, "ERROR", "no disk"), ("goals", dt.datetime(2025, 3, 1), 1.0, "ERROR", "no disk")]
    audit = spark.createDataFrame(rows, "job string, run_at timestamp_ntz, seconds double, status string, details string")
    got = {(r.job, r.day): tuple(r)[2:] for r in summarize_runs(audit).collect()}
    assert got == {
        ("close", dt.date(2025, 1, 1)): (2, 1, 20.0, 30.0, []),
        ("close", dt.date(2025, 2, 1)): (1, 1, 5.0, 5.0, []),
        ("close", dt.date(2025, 3, 1)): (1, 1, 5.0, 5.0, ["no disk"]),
        ("close", dt.date(2025, 9, 1)): (1, 1, 5.0, 5.0, []),
        ("goals", dt.date(2025, 3, 1)): (1, 1, 1.0, 1.0, []),
    }
    assert summarize_runs(audit.limit(0)).count() == 0
