"""MLlib regressions that return the fitted model as a column expression, so scoring stays in whole-stage codegen."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

from hoopledger.sources.scratch import materialize_with_metrics

# Just enough regularization to keep the fit well defined on very small or collinear training sets.
_REG_PARAM = 1e-3


def fit_linear(
    training: DataFrame,
    features: Sequence[str],
    label: Column,
    weight: Column | float = 1.0,
) -> Column:
    """Predict ``label`` from non-null ``features`` by weighted least squares, or 0 if ``training`` is empty."""
    return _fit(
        LinearRegression(regParam=_REG_PARAM, weightCol="weight"),
        training,
        features,
        label,
        weight,
    )


def fit_logistic(training: DataFrame, features: Sequence[str], label: Column) -> Column:
    """Return the predicted probability that ``label`` is true, or 0.5 if ``training`` is empty.

    The model has no intercept, so negating all features gives the complementary probability.
    """
    estimator = LogisticRegression(
        family="binomial", fitIntercept=False, regParam=_REG_PARAM, tol=1e-5
    )
    return 1 / (1 + exp(-_fit(estimator, training, features, label)))


def _fit(
    estimator: Estimator,
    training: DataFrame,
    features: Sequence[str],
    label: Column,
    weight: Column | float = 1.0,
) -> Column:
    # Materialize the input: MLlib plans it several times and would rerun any upstream shuffle each time.
    label_and_weight = label.cast("double").alias("label"), lit(weight).alias("weight")
    materialized, metrics = materialize_with_metrics(
        training.select(*features, *label_and_weight)
    )
    if not metrics["rows"]:
        return lit(0.0)
    model = estimator.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            materialized
        )
    )
    terms = (
        col(name) * float(coefficient)
        for name, coefficient in zip(features, model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))
