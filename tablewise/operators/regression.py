"""Elastic-net linear regression on array<double> features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def fit_linear(train: DataFrame, features: str, label: str, *, max_iter: int, reg: float,
               l1_ratio: float, tol: float = 1e-6, standardize: bool = True) -> LinearRegressionModel:
    """Least squares with an intercept and an elastic-net penalty.

    With ``standardize`` the penalty applies to the coefficients of the
    standardised features, as the quality job requires.  The solver
    makes one distributed pass over the training rows per iteration.
    """
    data = train.select(array_to_vector(F.col(features)).alias("_x"), F.col(label).cast("double").alias("_y"))
    lr = LinearRegression(
        featuresCol="_x",
        labelCol="_y",
        maxIter=max_iter,
        regParam=reg,
        elasticNetParam=l1_ratio,
        tol=tol,
        standardization=standardize,
        fitIntercept=True,
    )
    return lr.fit(data)


def coefficient_rows(model: LinearRegressionModel, names: Sequence[str]) -> list[tuple[str, float]]:
    """``(term, coefficient)`` for every feature in order, then the intercept."""
    coefs = [float(c) for c in model.coefficients.toArray()]
    return [*zip(names, coefs), ("intercept", float(model.intercept))]


def coefficients_frame(spark: SparkSession, model: LinearRegressionModel, names: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(coefficient_rows(model, names), "term string, coefficient double")


def training_mse(model: LinearRegressionModel, train: DataFrame, features: str, label: str) -> float:
    """Mean squared error of the fitted model on its own training rows (one pass)."""
    coefs = [float(c) for c in model.coefficients.toArray()]
    pred = F.lit(float(model.intercept))
    for i, c in enumerate(coefs):
        pred = pred + F.col(features)[i] * F.lit(c)
    err = F.col(label).cast("double") - pred
    return train.agg(F.avg(err * err)).collect()[0][0]
