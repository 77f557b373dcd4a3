"""Fitting a chain of ``pyspark.ml`` stages and applying it to the same table."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame


def fit_transform(docs: DataFrame, stages: list) -> tuple[PipelineModel, DataFrame]:
    """Fit ``stages`` in order on ``docs`` and return the fitted model with ``docs`` transformed.

    Estimators (IDF, Word2Vec, LogisticRegression, ...) are fitted by
    distributed passes over ``docs``; only their parameters reach the driver.
    The transform is lazy.
    """
    model = Pipeline(stages=stages).fit(docs)
    return model, model.transform(docs)
