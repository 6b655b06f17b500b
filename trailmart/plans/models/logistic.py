"""Logistic regression on a few non-negative, heavy-tailed features."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmart.sources.scratch import materialize

REGULARIZATION = 0.01


def fit_logistic_regression(
    training_data: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a boolean label on log-transformed features and return the predicted probability as a column expression.

    If the training data is empty or has only one class, return the Laplace-smoothed positive rate.
    """
    log_features = [F.log1p(name) for name in feature_cols]
    training_data = materialize(training_data.select(*feature_cols, label_col))
    total_count, positive_count = training_data.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if positive_count in (0, total_count):
        return F.lit((positive_count + 1) / (total_count + 2))
    vectors = training_data.select(
        array_to_vector(F.array(*log_features)).alias("features"),
        F.col(label_col).cast("double"),
    )
    model = LogisticRegression(labelCol=label_col, regParam=REGULARIZATION).fit(vectors)
    weights = model.coefficients.toArray().tolist()
    log_odds = model.intercept + sum(
        value * weight for value, weight in zip(log_features, weights)
    )
    return 1 / (1 + F.exp(-log_odds))
