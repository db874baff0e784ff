"""Tests that the ML models beat naive baselines on held-out data and have no target leakage."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import md5, get_sample_data_dir, values, write_inputs
from tillhouse.functions.dates import loaded_before
from tillhouse.learning import categories, queries, repeat_buyers, segments
from tillhouse.learning.classifiers import load_model
from tillhouse.models.staging import read_staged
from tillhouse.schedule import FOURTH_QUARTER, YEAR_END_RUN


def area_under_roc(scores, labels):
    scores, labels = np.array(scores), np.array(labels)
    negative_scores = np.sort(scores[~labels])
    negatives_below = (
        sum(
            np.searchsorted(negative_scores, scores[labels], side)
            for side in ("left", "right")
        )
        / 2
    )
    return negatives_below.mean() / len(negative_scores)


def test_segments_are_compact_ordered_by_value_and_reproducible_from_saved_model(
    spark, warehouse
):
    users = queries.learned_user_segments(
        spark, get_sample_data_dir("sf0.01"), warehouse.root
    )
    rows = np.array(
        values(
            users, "learned_segment", "recency_days", "total_orders", "lifetime_value"
        ),
        dtype=float,
    )
    labels, features = rows[:, 0].astype(int) - 1, np.log1p(rows[:, 1:].clip(0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= (features**2).sum() / 2
    )
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])

    loyal_users = users.filter("customer_segment = 'LOYAL'")
    saved_model = warehouse.table(segments.SEGMENT_MODEL_TABLE).read()
    assert values(
        segments.assign_segments(loyal_users.drop("learned_segment"), saved_model)
    ) == values(loyal_users)


def test_repeat_purchase_auc_beats_past_orders_baseline(spark, warehouse):
    scored = queries.repeat_purchase_scores(
        spark, get_sample_data_dir("sf0.01"), warehouse.root
    )
    past_orders, scores, labels = zip(
        *values(scored, "past_orders", "score", "bought_again")
    )
    auc = area_under_roc(scores, labels)
    assert auc >= max(0.7, area_under_roc(past_orders, labels))
    metrics = warehouse.table(f"models.{repeat_buyers.MODEL_NAME}").read()
    assert values(metrics) == [("area_under_roc", pytest.approx(auc))]

    history = read_staged(spark, get_sample_data_dir("sf0.01")).filter(
        loaded_before(FOURTH_QUARTER)
    )
    scores_by_user = dict(values(scored, "user_master_id", "score"))
    history_only_model = repeat_buyers.fit_repeat_purchase_model(
        history, FOURTH_QUARTER, YEAR_END_RUN
    )
    for model in (history_only_model, load_model(warehouse, repeat_buyers.MODEL_NAME)):
        rescored = repeat_buyers.score_users(
            repeat_buyers.build_user_features(history, FOURTH_QUARTER), model
        )
        assert {
            md5(user): score for user, score in values(rescored, "user_id", "score")
        } == pytest.approx(scores_by_user)


def test_suggestions_beat_majority_class_baseline_on_held_out_products(
    spark, warehouse
):
    suggestions = queries.category_suggestions(
        spark, get_sample_data_dir("sf0.01"), warehouse.root
    )
    held_out = values(
        suggestions.filter("role = 'test'"),
        "product_id",
        "known_category",
        "suggested_category",
    )
    assert all(md5(product)[0] in "012" for product, *_ in held_out)
    accuracy = sum(label == prediction for _, label, prediction in held_out) / len(
        held_out
    )
    assert (
        accuracy
        >= max(Counter(label for _, label, _ in held_out).values()) / len(held_out)
        + 0.2
    )
    metrics = warehouse.table(f"models.{categories.MODEL_NAME}").read()
    assert values(metrics) == [("test_accuracy", pytest.approx(accuracy))]
    assert load_model(warehouse, categories.MODEL_NAME) is not None


def test_held_out_categories_do_not_leak_into_features(spark, data_dirs):
    lines = read_staged(spark, data_dirs["sample"])
    is_held_out = F.md5("product_id").substr(1, 1).isin("0", "1", "2")
    relabelled = lines.withColumn(
        "category", F.when(is_held_out, "TOYS").otherwise(F.col("category"))
    )
    original_features, relabelled_features = (
        values(categories.build_product_features(df).drop("known_category", "role"))
        for df in (lines, relabelled)
    )
    assert relabelled_features == [pytest.approx(row) for row in original_features]


@pytest.mark.parametrize("data", ["awkward", "single line", "empty"])
def test_models_return_valid_predictions_on_edge_case_data(
    spark, data_dirs, tmp_path, data
):
    data_dir = data_dirs.get(data) or write_inputs(
        tmp_path, raw_ecommerce_data=[{"product_id": "p2"}]
    )
    assert set(
        values(queries.learned_user_segments(spark, data_dir), "learned_segment")
    ) <= {1, 2, 3, 4}
    assert all(
        0 <= score <= 1
        for score in values(queries.repeat_purchase_scores(spark, data_dir), "score")
    )
    suggestions = queries.category_suggestions(spark, data_dir)
    assert values(suggestions, "product_id") == sorted(
        set(values(read_staged(spark, data_dir), "product_id"))
    )
    training_categories = set(
        values(suggestions.filter("role = 'train'"), "known_category")
    )
    assert set(values(suggestions, "suggested_category")) <= (
        training_categories or {None}
    )
