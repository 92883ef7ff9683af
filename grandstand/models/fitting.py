"""Regression fitting with a warning on non-convergence."""

import logging

from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame

_LOG = logging.getLogger(__name__)


def fit_regression(
    train_df: DataFrame, max_steps: int = 25, **params
) -> GeneralizedLinearRegressionModel:
    """Fit a generalized linear model with MLlib ``params``; warn if it hits the iteration limit."""
    model = GeneralizedLinearRegression(maxIter=max_steps, **params).fit(train_df)
    if model.summary.numIterations >= max_steps:
        _LOG.warning("the regression has not converged within %d steps", max_steps)
    return model
