"""Jobs that train a model on a directory of input tables, save it, and return its predictions."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.keys import surrogate_key
from tillhouse.learning import categories, repeat_buyers, segments
from tillhouse.learning.classifiers import save_model
from tillhouse.marts.customers import compute_rfm_metrics
from tillhouse.models.staging import read_staged
from tillhouse.models.users import user_metrics, user_profiles
from tillhouse.operators.scratch import materialize
from tillhouse.schedule import FOURTH_QUARTER, YEAR_END_RUN
from tillhouse.sources.warehouse import Warehouse


def learned_user_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = YEAR_END_RUN.date(),
) -> DataFrame:
    """Return each user's k-means segment (1 to 4 by ascending value) alongside the segment based on order count."""
    rfm_df = materialize(
        compute_rfm_metrics(
            user_profiles(user_metrics(read_staged(spark, data_dir))), today
        )
    )
    table = Warehouse(spark, output_dir).table(segments.SEGMENT_MODEL_TABLE)
    return segments.assign_segments(
        rfm_df, table.replace(segments.fit_segment_model(rfm_df))
    )


def repeat_purchase_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: datetime = FOURTH_QUARTER,
    end: datetime = YEAR_END_RUN,
) -> DataFrame:
    """Return the probability of a purchase before ``end``, and the actual outcome, for each user known at ``start``."""
    staged_df = read_staged(spark, data_dir)
    model = repeat_buyers.fit_repeat_purchase_model(staged_df, start, end)
    scored_df = repeat_buyers.score_users(
        repeat_buyers.build_user_features(staged_df, start), model
    )
    evaluation_df = materialize(
        repeat_buyers.with_repeat_purchase_label(
            scored_df, staged_df, start, end
        ).select(
            surrogate_key("user_id").alias("user_master_id"),
            "past_orders",
            "score",
            "bought_again",
        )
    )
    auc = repeat_buyers.area_under_roc(evaluation_df)
    save_model(
        Warehouse(spark, output_dir),
        repeat_buyers.MODEL_NAME,
        model,
        area_under_roc=auc,
    )
    return evaluation_df


def category_suggestions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest a category for every product. Intended for products that staging classifies as OTHER."""
    features_df = materialize(
        categories.build_product_features(read_staged(spark, data_dir))
    )
    model = categories.fit_category_model(features_df)
    predictions_df = categories.predict_categories(features_df, model)
    accuracy = categories.compute_holdout_accuracy(predictions_df)
    save_model(
        Warehouse(spark, output_dir),
        categories.MODEL_NAME,
        model,
        test_accuracy=accuracy,
    )
    return predictions_df
