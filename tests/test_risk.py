"""Redemption risk scored by held-out accuracy on later months."""

from pyspark.sql import functions as F

from ledgerlake.operators.materialize import materialize
from ledgerlake.plans import risk


def test_held_out_months_are_ranked_better_than_chance(spark, sf_small):
    scored = materialize(risk.score_accounts(spark, sf_small))
    assert risk.holdout_auc(scored) > 0.65
    rates = {r.risk_band: r.rate for r in scored.filter(F.col("is_holdout") & F.col("label").isNotNull())
             .groupBy("risk_band").agg(F.avg("label").alias("rate")).collect()}
    assert rates["alta"] > rates["baixa"]


def test_every_month_end_position_is_scored_once(spark, odd_dir):
    scored = risk.redemption_risk_scores(spark, odd_dir)
    assert scored.groupBy("cod_xp", "month").count().filter("count > 1").count() == 0
    assert scored.filter(F.col("risk_score").isNull() | (F.col("risk_score") < 0) | (F.col("risk_score") > 1)) \
        .count() == 0


def test_features_are_computed_once(spark):
    """Made-up accounts; the accumulator counts how often a feature row is computed."""
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    made_up = spark.range(240).select(
        F.col("id").alias("cod_xp"), F.add_months(F.lit("2023-01-01"), (F.col("id") % 12).cast("int")).alias("month"),
        *[(F.col("id") * (i + 3) % 7).cast("double").alias(name) for i, name in enumerate(risk.FEATURES)],
        (F.col("id") % 5 < 2).cast("double").alias("label"))
    assert risk.fit_and_score(made_up.mapInArrow(counted, made_up.schema)).count() == 240
    assert computed.value == 240
