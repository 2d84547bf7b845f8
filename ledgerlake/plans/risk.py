"""Redemption risk: each account's chance of redeeming or leaving in the next month.

One row per account and month-end position.  Features come from the account's
flows (this month and the trailing three calendar months), its month-end
position (custody, change on the previous month-end, wallet share, tenure)
and its latest survey answer up to the month's end.  The label is whether the
account has any redemption (direct or an outbound transfer) in the next
calendar month.

A logistic regression (Spark MLlib, trained on the executors) is fitted on
labelled months before a hold-out window -- the last ``holdout_months``
labelled months -- and scores every row; ``holdout_auc`` measures it on the
held-out months only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import month_index
from ledgerlake.operators.materialize import store_columns
from ledgerlake.operators.temporal import asof_lookup
from ledgerlake.plans.net_flow import NetFlowInputs, stacked_flows
from ledgerlake.plans.wealth import month_end_positions
from ledgerlake.sources.bronze import Bronze

FEATURES = (
    "net_flow", "inflows", "redemptions", "net_flow_3m", "redemption_months_3m",
    "custody_log", "custody_change", "share_of_wallet", "tenure_months", "is_active",
    "has_survey", "last_score", "is_detractor",
)
HOLDOUT_MONTHS = 6
# Risk bands of the next-month probability: lower bounds, highest first.
RISK_BANDS = ((0.5, "alta"), (0.2, "media"))
LOW_RISK = "baixa"


def account_month_features(flows: DataFrame, snapshots: DataFrame, answers: DataFrame) -> DataFrame:
    """Feature and label rows at (account, month) for accounts with a month-end position."""
    per_month = flows.groupBy("cod_xp", "month").agg(
        F.sum("value").alias("net_flow"),
        F.count_if(F.col("is_inflow")).alias("inflows"),
        F.count_if(~F.col("is_inflow")).alias("redemptions"),
    )
    ends = store_columns(month_end_positions(snapshots).select(
        F.col("cod_xp").try_cast("bigint").alias("cod_xp"), "month", "data_ref",
        F.col("net_em_m").cast("double").alias("custody"),
        F.col("aplicacao_financeira_declarada").cast("double").alias("declared"),
        "data_cadastro", "status_cliente",
    ).filter(F.col("cod_xp").isNotNull()))
    rows = ends.join(per_month, ["cod_xp", "month"], "left").fillna(0, ["net_flow", "inflows", "redemptions"])
    rows = rows.withColumn("_mi", month_index("month"))
    trailing = Window.partitionBy("cod_xp").orderBy("_mi").rangeBetween(-2, 0)
    by_row = Window.partitionBy("cod_xp").orderBy("_mi")
    previous = F.lag("custody").over(by_row)
    rows = rows.select(
        "*",
        F.sum("net_flow").over(trailing).alias("net_flow_3m"),
        F.sum(F.when(F.col("redemptions") > 0, 1).otherwise(0)).over(trailing).alias("redemption_months_3m"),
        F.when(previous > 0, F.col("custody") / previous - 1).otherwise(0.0).alias("custody_change"),
    )
    labels = per_month.select("cod_xp", (month_index("month") - 1).alias("_mi"),
                              (F.col("redemptions") > 0).alias("_redeems"))
    last_month = ends.agg(F.max(month_index("month"))).scalar()
    rows = rows.join(labels, ["cod_xp", "_mi"], "left").withColumn(
        "label", F.when(F.col("_mi") < last_month, F.coalesce(F.col("_redeems").cast("double"), F.lit(0.0))))

    scores = answers.select(
        F.trim("customer_id").try_cast("bigint").alias("cod_xp"), "data_resposta",
        F.col("xp_aniversario_nps_assessor").alias("score"), (-F.unix_date("data_carga")).alias("load_age"),
    ).filter(F.col("cod_xp").isNotNull() & F.col("data_resposta").isNotNull())
    with_score = asof_lookup(
        rows.withColumn("_month_end", F.last_day("month")), scores, key="cod_xp", left_on="_month_end",
        right_on="data_resposta", payload=["score"], tie_keys=["load_age"], direction="backward")  # of one day's answers the latest load
    s = F.col("asof_score")
    return with_score.select(
        "cod_xp", "month", "custody", "net_flow", "inflows", "redemptions", "net_flow_3m",
        "redemption_months_3m",
        F.log1p(F.greatest(F.coalesce("custody", F.lit(0.0)), F.lit(0.0))).alias("custody_log"),
        "custody_change",
        F.when(F.col("declared") > 0, F.least(F.col("custody") / F.col("declared"), F.lit(1.0)))
        .otherwise(0.0).alias("share_of_wallet"),
        F.coalesce(month_index("month") - month_index("data_cadastro"), F.lit(0)).cast("double").alias("tenure_months"),
        F.coalesce(F.col("status_cliente").cast("double"), F.lit(0.0)).alias("is_active"),
        s.isNotNull().cast("double").alias("has_survey"),
        F.coalesce(s, F.lit(0.0)).alias("last_score"),
        F.coalesce((s <= 6).cast("double"), F.lit(0.0)).alias("is_detractor"),
        "label",
    )


def holdout_start(features: DataFrame, months: int = HOLDOUT_MONTHS):
    """First month of the hold-out window: the last ``months`` labelled months."""
    labelled = features.filter(F.col("label").isNotNull())
    return F.add_months(labelled.agg(F.max("month")).scalar(), 1 - months)


def fit_and_score(features: DataFrame, months: int = HOLDOUT_MONTHS) -> DataFrame:
    """Fit on labelled months before the hold-out window; score every row.

    The features are stored first, for the hold-out window, the fit and the scores each read them.
    """
    features = store_columns(features)
    start = holdout_start(features, months)
    rows = features.fillna(0.0, list(FEATURES)).withColumn("is_holdout", F.col("month") >= start)
    train = rows.filter(F.col("label").isNotNull() & ~F.col("is_holdout"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    scored = model.transform(rows)
    probability = vector_to_array("probability")[1]
    band = F.when(probability >= RISK_BANDS[0][0], RISK_BANDS[0][1]).when(
        probability >= RISK_BANDS[1][0], RISK_BANDS[1][1]).otherwise(LOW_RISK)
    return scored.select(
        "cod_xp", "month", *FEATURES, "label", "is_holdout",
        probability.alias("risk_score"), band.alias("risk_band"), F.col("rawPrediction").alias("_raw"),
    )


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on the held-out labelled months."""
    held = scored.filter(F.col("is_holdout") & F.col("label").isNotNull())
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="_raw", labelCol="label", metricName="areaUnderROC")
    return evaluator.evaluate(held)


def score_accounts(spark: SparkSession, path: str) -> DataFrame:
    inputs = NetFlowInputs(spark, path)
    b = Bronze(spark, path)
    flows = stacked_flows(inputs.inflows, inputs.redemptions)
    return fit_and_score(account_month_features(flows, b.account_snapshots, b.survey_answers))


def redemption_risk_scores(spark: SparkSession, path: str) -> DataFrame:
    """Next-month redemption risk per account and month, with its features."""
    return score_accounts(spark, path).drop("_raw")
