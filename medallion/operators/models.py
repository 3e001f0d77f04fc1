"""Predictive models over the lake, trained and applied with Spark ML.

Features are built with DataFrame expressions and aggregations; training
and scoring run as distributed Spark ML jobs (logistic regression with
standardized features), so nothing is collected to the driver except the
fitted coefficients.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medallion.functions.columns import ntz_literal, q


def _logistic_model(numeric: list[str], categorical: list[str], label: str) -> Pipeline:
    stages = []
    encoded = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", handleInvalid="keep"))
        encoded.append(f"{c}_vec")
    stages.append(VectorAssembler(inputCols=numeric + encoded, outputCol="raw_features", handleInvalid="keep"))
    stages.append(StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True))
    stages.append(LogisticRegression(featuresCol="features", labelCol=label, regParam=0.01, elasticNetParam=0.0,
                                     maxIter=100, standardization=False))
    return Pipeline(stages=stages)


def _positive_probability() -> Column:
    return vector_to_array(F.col("probability"))[1]


def _fit_and_score(train: DataFrame, rows: DataFrame, numeric: list[str], categorical: list[str], label: str,
                   score: str) -> DataFrame:
    """Fit the model and score ``rows``; with only one class to learn from, every row gets the base rate."""
    classes = train.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label)).alias("pos")).first()
    n, pos = classes["n"] or 0, classes["pos"] or 0.0
    if n == 0 or pos == 0 or pos == n:
        return rows.withColumn(score, F.lit(float(pos) / n if n else 0.0))
    model = _logistic_model(numeric, categorical, label).fit(train)
    return model.transform(rows).withColumn(score, _positive_probability())


# --- claim fraud -------------------------------------------------------------------------------

CLAIM_NUMERIC = ["log_claimed", "report_lag_days", "late_report", "loss_month", "loss_weekday",
                 "report_hour", "report_weekday", "reported_weekend"]


def claim_features(claims: DataFrame) -> DataFrame:
    """Features known when a claim is reported: amount, peril, reporting lag and calendar."""
    lag = F.coalesce(q("report_lag_days"), F.lit(0)).cast("double")
    return claims.select(
        "claim_id", "fraud_flag",
        F.log1p(F.greatest(q("claimed_amount").cast("double"), F.lit(0.0))).alias("log_claimed"),
        lag.alias("report_lag_days"),
        (lag > 30).cast("double").alias("late_report"),
        F.month("loss_date").cast("double").alias("loss_month"),
        F.dayofweek("loss_date").cast("double").alias("loss_weekday"),
        F.hour("reported_at").cast("double").alias("report_hour"),
        F.dayofweek("reported_at").cast("double").alias("report_weekday"),
        F.dayofweek("reported_at").isin(1, 7).cast("double").alias("reported_weekend"),
        F.coalesce(q("peril"), F.lit("unknown")).alias("peril"))


def fraud_scores(claims: DataFrame, holdout_mod: int = 3) -> tuple[DataFrame, DataFrame]:
    """Fraud probability for every current claim, and the held-out labelled claims with their scores.

    Trains on investigated claims (non-NULL ``fraud_flag``) whose
    ``claim_id mod 10`` is at least ``holdout_mod``; the others are held out.
    """
    feats = claim_features(claims).withColumn("label", F.col("fraud_flag").cast("double"))
    labelled = feats.where(F.col("fraud_flag").isNotNull())
    train = labelled.where(F.pmod(q("claim_id"), F.lit(10)) >= holdout_mod)
    scored = _fit_and_score(train, feats, CLAIM_NUMERIC, ["peril"], "label", "fraud_score").select(
        "claim_id", "fraud_flag", "fraud_score")
    held = scored.where(F.col("fraud_flag").isNotNull() & (F.pmod(q("claim_id"), F.lit(10)) < holdout_mod))
    return scored.select("claim_id", "fraud_score"), held


# --- donor give-again --------------------------------------------------------------------------

DONOR_NUMERIC = ["gifts", "log_total", "days_since_last", "days_since_first", "gifts_30d", "gifts_90d",
                 "active_months", "recurring_share", "log_avg"]


def donor_features(gifts: DataFrame, as_of: datetime) -> DataFrame:
    """Giving history per donor record from gifts before ``as_of`` (one row per donor with any)."""
    cutoff = ntz_literal(as_of)
    day = F.lit(as_of.date())
    past = gifts.where(q("donor_record_id").isNotNull() & (q("gift_ts") < cutoff))
    age = F.datediff(day, F.to_date(q("gift_ts")))
    per_donor = past.groupBy("donor_record_id").agg(
        F.count(F.lit(1)).cast("double").alias("gifts"),
        F.sum(q("amount").cast("double")).alias("total"),
        F.min(age).cast("double").alias("days_since_last"),
        F.max(age).cast("double").alias("days_since_first"),
        F.count_if(age <= 30).cast("double").alias("gifts_30d"),
        F.count_if(age <= 90).cast("double").alias("gifts_90d"),
        F.count_distinct(F.trunc(F.to_date(q("gift_ts")), "month")).cast("double").alias("active_months"),
        F.avg(q("recurring").cast("double")).alias("recurring_share"))
    return per_donor.select(
        "donor_record_id", "gifts", "days_since_last", "days_since_first", "gifts_30d", "gifts_90d",
        "active_months", "recurring_share",
        (F.signum("total") * F.log1p(F.abs("total"))).alias("log_total"),
        (F.signum(F.col("total") / F.col("gifts")) * F.log1p(F.abs(F.col("total") / F.col("gifts")))).alias("log_avg"))


def give_again_scores(gifts: DataFrame, as_of: datetime, until: datetime,
                      holdout_mod: int = 3) -> tuple[DataFrame, DataFrame]:
    """Probability that each donor with earlier gifts gives in [as_of, until), with the observed label.

    Returns every donor's score and label, and the held-out donors
    (``donor_record_id mod 10 < holdout_mod``) for evaluation.
    """
    start = ntz_literal(as_of)
    end = ntz_literal(until)
    givers = (gifts.where(q("donor_record_id").isNotNull() & (q("gift_ts") >= start) & (q("gift_ts") < end))
              .select("donor_record_id").distinct().withColumn("gave", F.lit(True)))
    feats = donor_features(gifts, as_of).join(givers, "donor_record_id", "left").withColumn(
        "label", F.coalesce(F.col("gave"), F.lit(False)))
    feats = feats.withColumn("label_value", F.col("label").cast("double"))
    train = feats.where(F.pmod(q("donor_record_id"), F.lit(10)) >= holdout_mod)
    scored = _fit_and_score(train, feats, DONOR_NUMERIC, [], "label_value", "give_score").select(
        "donor_record_id", "give_score", "label")
    held = scored.where(F.pmod(q("donor_record_id"), F.lit(10)) < holdout_mod)
    return scored, held


def auc(scored: DataFrame, score: str, label: str) -> float | None:
    """Area under the ROC curve of ``score`` for boolean ``label``, computed by Spark ML.

    Returns None when one class is absent.
    """
    rows = scored.select(F.col(score).cast("double").alias("s"), F.col(label).cast("double").alias("y"))
    counts = rows.agg(F.sum("y").alias("p"), F.count(F.lit(1)).alias("n")).first()
    if not counts["p"] or counts["p"] == counts["n"]:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y", metricName="areaUnderROC")
    return evaluator.evaluate(rows)
