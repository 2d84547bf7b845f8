"""Point-in-time joins: as-of lookups and validity-interval attribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import upper_code_or_null
from ledgerlake.operators.rows import latest_per_key


def asof_lookup(left: DataFrame, right: DataFrame, *, key: str, left_on: str, right_on: str,
                payload: Sequence[str], tie_keys: Sequence[str] = (),
                direction: str = "backward", prefix: str = "asof_") -> DataFrame:
    """Attach to each left row the nearest right row of the same key.

    ``backward`` picks the latest right row with ``right_on <= left_on``;
    ``forward`` the earliest with ``right_on >= left_on``.  Right rows on the
    same date are ranked by ``tie_keys`` ascending (the smallest wins).  Left
    rows are all kept; the payload columns come back as ``prefix + name`` and
    are NULL without a match.  A NULL payload value on the nearest row stays
    NULL: the payload is carried as one struct, so it never falls through to a
    farther row.

    Plan: one union and one window partitioned by the key -- a single shuffle
    and sort, with no pair explosion between left and right rows.
    """
    if direction not in ("backward", "forward"):
        raise ValueError("direction must be 'backward' or 'forward'")
    left_cols = left.columns
    ties = [F.col(c).alias(f"_t{i}") for i, c in enumerate(tie_keys)]
    right_rows = right.select(
        F.col(key).alias("_k"),
        F.col(right_on).alias("_d"),
        F.lit(0).alias("_side"),
        F.struct(*[F.col(c) for c in payload]).alias("_payload"),
        *ties,
    )
    left_rows = left.select(
        F.col(key).alias("_k"),
        F.col(left_on).alias("_d"),
        F.lit(1).alias("_side"),
        F.struct(*[F.col(c) for c in left_cols]).alias("_left"),
    )
    stacked = left_rows.unionByName(right_rows, allowMissingColumns=True)
    tie_cols = [f"_t{i}" for i in range(len(tie_keys))]
    # Time runs towards the left rows from the side that is searched, so a running
    # frame does.  Same-date right rows come before the left row, the best tie last.
    dated = F.col("_d").asc() if direction == "backward" else F.col("_d").desc()
    order = [dated, F.col("_side")] + [F.col(c).desc_nulls_first() for c in tie_cols]
    w = Window.partitionBy("_k").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = F.last("_payload", ignorenulls=True).over(w)
    matched = stacked.withColumn("_found", found).filter(F.col("_left").isNotNull())
    return matched.select(
        *[F.col("_left." + c).alias(c) for c in left_cols],
        *[F.col("_found." + c).alias(prefix + c) for c in payload],
    )


def people_by_code(memberships: DataFrame) -> DataFrame:
    """Advisor code -> person: codes compared trimmed and upper-cased; a code
    shared by several people maps to the smallest ``crm_id``."""
    coded = memberships.select(
        upper_code_or_null("cod_aai").alias("code"), "crm_id"
    ).filter(F.col("code").isNotNull())
    return coded.groupBy("code").agg(F.min("crm_id").alias("crm_id"))


def person_names(memberships: DataFrame) -> DataFrame:
    """One trimmed name per person (the smallest when rows disagree)."""
    return memberships.groupBy("crm_id").agg(F.min(F.trim("nome_pessoa")).alias("nome_pessoa"))


def team_at(keys: DataFrame, memberships: DataFrame, *, person: str = "crm_id", at: str = "at",
            extra: Sequence[str] = ()) -> DataFrame:
    """Resolve the team of each distinct ``(person, at)`` pair.

    The membership whose inclusive ``[data_entrada, data_saida]`` contains
    ``at`` (NULL end = open) wins; among several, the latest ``data_entrada``
    then the smallest ``id_estrutura``.  Pairs without one get NULLs.

    Resolving at the distinct-pair grain keeps the interval join small (people
    x dates, not facts) and lets facts take the result by an equi-join.
    """
    pairs = keys.select(person, at).distinct()
    spans = memberships.select(
        F.col("crm_id").alias("_p"), "id_estrutura", "data_entrada", "data_saida", *extra
    )
    hit = pairs.join(
        spans,
        (pairs[person] == spans["_p"])
        & (spans["data_entrada"] <= pairs[at])
        & (spans["data_saida"].isNull() | (pairs[at] <= spans["data_saida"])),
        "left",
    )
    best = latest_per_key(
        hit, [person, at], [F.col("data_entrada").desc_nulls_last(), F.col("id_estrutura").asc_nulls_last()]
    )
    return best.select(person, at, "id_estrutura", *extra)
