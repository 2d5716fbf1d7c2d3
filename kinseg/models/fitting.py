"""Fit Spark ML models with a convergence check."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame

MAX_ITERATIONS = 1000


def fit_logistic_regression(
    examples: DataFrame, max_iterations: int = MAX_ITERATIONS, **params
) -> LogisticRegressionModel:
    """A model of ``label`` by ``features``. A fit that has not converged is an error, never a result."""
    model = LogisticRegression(maxIter=max_iterations, **params).fit(examples)
    if model.summary.totalIterations >= max_iterations:
        raise ArithmeticError(
            f"the logistic regression has not converged after {max_iterations} iterations"
        )
    return model
