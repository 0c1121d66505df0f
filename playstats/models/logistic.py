"""Logistic regression over a list of column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit

from playstats.scratch import materialized


def fit(
    df: DataFrame, features: Sequence[Column], label: Column
) -> LogisticRegressionModel:
    """Fit a logistic regression to a boolean label. Features must be non-null and roughly unit scale.

    One all-zero example per class acts as a prior, so that single-class or empty training data still gives
    a usable model. Features are not standardised: leave-one-out features leak the label through tiny
    differences, and regularisation must keep the model from amplifying them.
    """
    examples = df.select(
        array(*features).cast("array<double>").alias("features"),
        label.cast("double").alias("label"),
    )
    prior = df.sparkSession.range(2, numPartitions=1).select(
        lit([0.0] * len(features)), col("id").cast("double")
    )
    with materialized(examples.union(prior)) as training_df:
        estimator = LogisticRegression(
            regParam=0.01,
            maxIter=30,
            tol=1e-4,
            family="binomial",
            standardization=False,
        )
        return estimator.fit(
            training_df.withColumn("features", array_to_vector("features"))
        )


def predict_probability(
    model: LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """Return the model's positive-class probability as a native column expression."""
    margin = sum(
        (
            feature * float(weight)
            for feature, weight in zip(features, model.coefficients)
        ),
        model.intercept,
    )
    return 1 / (1 + exp(-margin))
