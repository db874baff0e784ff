"""Train, save and load logistic regression models."""

import logging
from collections.abc import Sequence
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from tillhouse.operators.frames import literal_frame
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def fit_logistic(
    train_df: DataFrame, feature_columns: Sequence[str]
) -> PipelineModel | None:
    """Fit a logistic regression that predicts ``label``, a zero-based class index. Return None for empty input."""
    if train_df.isEmpty():
        return None
    assembler = VectorAssembler(inputCols=list(feature_columns), outputCol="features")
    return Pipeline(
        stages=[assembler, LogisticRegression(regParam=1e-3, maxIter=40, tol=1e-4)]
    ).fit(train_df)


def save_model(
    warehouse: Warehouse,
    name: str,
    model: PipelineModel | None,
    **metrics: float | None,
) -> None:
    """Save the model, then publish its metrics and path to the table ``models.<name>``."""
    table = warehouse.table(f"models.{name}")
    model_dir = None
    if model:
        model_dir = f"pipelines/{uuid4().hex}"
        model.save(f"{table.path}/{model_dir}")
    table.replace(
        literal_frame(
            warehouse.spark, list(metrics.items()), "metric string, value double"
        ),
        model=model_dir,
    )
    log.info("model %s: %s", name, metrics)


def load_model(warehouse: Warehouse, name: str) -> PipelineModel | None:
    """Load the latest model published by ``save_model``, or return None if there was no training data."""
    table = warehouse.table(f"models.{name}")
    model_dir = table.properties().get("model")
    return PipelineModel.load(f"{table.path}/{model_dir}") if model_dir else None
