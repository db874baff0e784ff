"""Predict the probability that a user makes a repeat purchase.

To avoid leaking data from the prediction period, the model is trained on the preceding period: features are
computed as of its start, and labels come from the purchases made during it.
"""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import in_date_range, loaded_before
from tillhouse.learning.classifiers import fit_logistic
from tillhouse.operators.scratch import materialize

MODEL_NAME = "repeat_purchase"

_FEATURES = (
    "orders",
    "orders_last_month",
    "orders_last_quarter",
    "days_idle",
    "days_known",
)


def build_user_features(staged_df: DataFrame, as_of: datetime) -> DataFrame:
    """Build point-in-time user features. Ages use the load time, as not every row has a parseable purchase date."""
    age_days = F.col("age")
    return (
        staged_df.filter(loaded_before(as_of))
        .groupBy("user_id", "transaction_id")
        .agg(
            F.datediff(F.lit(as_of.date()), F.min("loaded_at").cast("date")).alias(
                "age"
            )
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("past_orders"),
            F.log(F.count("*")).alias("orders"),
            F.log1p(F.count_if(age_days <= 30)).alias("orders_last_month"),
            F.log1p(F.count_if(age_days <= 90)).alias("orders_last_quarter"),
            F.min(age_days).alias("days_idle"),
            F.log1p(F.max(age_days)).alias("days_known"),
        )
    )


def with_repeat_purchase_label(
    users_df: DataFrame, staged_df: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Add ``bought_again``: whether ``staged_df`` has a purchase by the user in ``[start, end)``."""
    purchases_df = staged_df.filter(
        in_date_range("purchase_date", start.date(), end.date())
    )
    buyers_df = (
        purchases_df.select("user_id")
        .distinct()
        .withColumn("bought_again", F.lit(True))
    )
    return users_df.join(buyers_df, "user_id", "left").fillna(False, "bought_again")


def fit_repeat_purchase_model(
    staged_df: DataFrame, start: datetime, end: datetime
) -> PipelineModel | None:
    """Fit a model to predict purchases in ``[start, end)``, using only rows loaded before ``start``."""
    history_df = staged_df.filter(loaded_before(start))
    train_start = start - (end - start)
    train_df = with_repeat_purchase_label(
        build_user_features(history_df, train_start), history_df, train_start, start
    )
    return fit_logistic(
        materialize(train_df.withColumn("label", F.col("bought_again").cast("int"))),
        _FEATURES,
    )


def score_users(features_df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the repeat purchase probability as ``score``, defaulting to 0.5 if there is no model."""
    if model is None:
        return features_df.withColumn("score", F.lit(0.5))
    probability = F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0))
    return model.transform(features_df).select(
        *features_df.columns, probability.alias("score")
    )


def area_under_roc(scored_df: DataFrame) -> float | None:
    """Return the ROC AUC of ``score`` against ``bought_again``, or None unless both classes are present."""
    if scored_df.select("bought_again").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    return evaluator.evaluate(
        scored_df.withColumn("label", F.col("bought_again").cast("int"))
    )
