"""Constraint checks a database would enforce, as findings over DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINDING_SCHEMA = ("constraint", "kind", "key", "rows")


def check_constraints(df: DataFrame, name: str, keys: Sequence[str] = (),
                      checks: dict[str, Column] | None = None,
                      references: Sequence[tuple[str, DataFrame, str]] = ()) -> DataFrame:
    """Findings for a table: duplicate keys, failed row checks and dangling references.

    * ``keys``: the primary key; each key value with several rows is one finding.
    * ``checks``: name -> boolean expression that must hold (NULL passes, as in SQL).
    * ``references``: (column, referenced table, referenced column); each value
      with no match (left anti join) is one finding.

    Columns: ``constraint``, ``kind`` (unique / check / reference), ``key``
    (the offending key or value as text) and ``rows`` (how many rows carry it).
    """
    parts = []
    if keys:
        key_text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])
        dups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
        parts.append(dups.select(F.lit(f"{name}_pk").alias("constraint"), F.lit("unique").alias("kind"),
                                 key_text.alias("key"), "rows"))
    for check, condition in (checks or {}).items():
        failed = df.filter(~F.coalesce(condition, F.lit(True)))
        key_cols = [F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys] or [F.lit("")]
        parts.append(failed.groupBy(F.concat_ws("|", *key_cols).alias("key")).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(check).alias("constraint"), F.lit("check").alias("kind"), "key", "rows"))
    for column, target, target_col in references:
        values = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
        dangling = values.join(target.select(F.col(target_col).alias(column)).distinct(), column, "left_anti")
        parts.append(dangling.select(F.lit(f"{name}_{column}_fk").alias("constraint"), F.lit("reference").alias("kind"),
                                     F.col(column).cast("string").alias("key"), "rows"))
    if not parts:
        return df.sparkSession.createDataFrame([], "constraint string, kind string, key string, rows bigint")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
