"""Predict a product's category from its prices, its discounts and its buyers' other purchases."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import most_frequent
from tillhouse.learning.classifiers import fit_logistic
from tillhouse.models.staging import CATEGORY_CODES, OTHER_CATEGORY
from tillhouse.operators.joins import lookup
from tillhouse.operators.scratch import materialize

MODEL_NAME = "product_category"
TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

_CATEGORIES = list(CATEGORY_CODES.values())
_AFFINITY_FEATURES = [f"taste_{category.lower()}" for category in _CATEGORIES]
_PRICING_FEATURES = ("log_price", "discount", "full_price", "deep_discount")


def _build_pricing_features() -> dict[str, Column]:
    discount = F.col("discount_percentage").cast("double")
    return dict(
        zip(
            _PRICING_FEATURES,
            [
                F.log("price"),
                discount,
                (discount == 0).cast("int"),
                (discount >= 25).cast("int"),
            ],
        )
    )


def build_product_profiles(staged_df: DataFrame) -> DataFrame:
    """Return each product's mean pricing features, known category and split. Only training products get a ``label``.

    About 3/16 of labelled products are held out for testing by a hash of their ID, so the split is deterministic.
    """
    category_stats_df = staged_df.groupBy("product_id", "category").agg(
        F.count("*").alias("rows"),
        *[
            F.struct(F.sum(feature).alias("sum"), F.count(feature).alias("n")).alias(
                name
            )
            for name, feature in _build_pricing_features().items()
        ],
    )
    known_category = F.col("known_category")
    is_holdout = F.md5("product_id").substr(1, 1).isin("0", "1", "2")
    return (
        category_stats_df.groupBy("product_id")
        .agg(
            most_frequent(F.nullif("category", F.lit(OTHER_CATEGORY)), "rows").alias(
                "known_category"
            ),
            *[
                F.zeroifnull(
                    F.try_divide(F.sum(f"{name}.sum"), F.sum(f"{name}.n"))
                ).alias(name)
                for name in _PRICING_FEATURES
            ],
        )
        .withColumn(
            "role",
            F.when(known_category.isNull(), UNLABELLED)
            .when(is_holdout, TEST)
            .otherwise(TRAIN),
        )
        .withColumn(
            "label",
            F.when(
                F.col("role") == TRAIN,
                F.array_position(F.lit(_CATEGORIES), known_category) - 1,
            ),
        )
    )


def build_product_features(staged_df: DataFrame) -> DataFrame:
    """Extend ``build_product_profiles`` with the mean affinity of each product's buyers for every category.

    A buyer's affinity is a category's share of the training products that they bought. The current product
    is excluded (leave-one-out) to prevent label leakage.
    """
    products_df = materialize(build_product_profiles(staged_df))
    labelled_df = lookup(
        staged_df.select("product_id", "user_id"),
        products_df.select("product_id", "label"),
        ["product_id"],
    )
    user_products_df = materialize(labelled_df.distinct())
    label = F.col("label")
    user_counts_df = materialize(
        user_products_df.groupBy("user_id").agg(
            F.count(label).alias("labelled"),
            *[
                F.count_if(label == index).alias(name)
                for index, name in enumerate(_AFFINITY_FEATURES)
            ],
        )
    )
    other_product_count = F.col("labelled") - label.isNotNull().cast("int")
    # Additive smoothing: one pseudocount, spread evenly, gives buyers with no other purchases a uniform affinity.
    mean_affinities = [
        F.avg(
            (
                F.col(name)
                - label.eqNullSafe(index).cast("int")
                + 1 / len(_AFFINITY_FEATURES)
            )
            / (other_product_count + 1)
        ).alias(name)
        for index, name in enumerate(_AFFINITY_FEATURES)
    ]
    return products_df.join(
        lookup(user_products_df, user_counts_df, ["user_id"])
        .groupBy("product_id")
        .agg(*mean_affinities),
        "product_id",
    )


def fit_category_model(features_df: DataFrame) -> PipelineModel | None:
    """Fit the category classifier on the training split of the ``build_product_features`` output."""
    return fit_logistic(
        features_df.filter(F.col("role") == TRAIN),
        [*_PRICING_FEATURES, *_AFFINITY_FEATURES],
    )


def predict_categories(
    features_df: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Return each product's predicted and known category. The prediction is null if there is no model."""
    predictions_df = (
        model.transform(features_df)
        if model
        else features_df.withColumn("prediction", F.lit(None))
    )
    suggested_category = F.get(F.lit(_CATEGORIES), F.col("prediction").cast("int"))
    return predictions_df.select(
        "product_id",
        "known_category",
        "role",
        suggested_category.alias("suggested_category"),
    )


def compute_holdout_accuracy(predictions_df: DataFrame) -> float | None:
    """Return the fraction of test products whose predicted category matches their known category."""
    is_correct = F.col("suggested_category") == F.col("known_category")
    return (
        predictions_df.filter(F.col("role") == TEST)
        .agg(F.avg(is_correct.cast("int")))
        .first()[0]
    )
