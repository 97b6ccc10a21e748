"""Feature engineering helpers shared by the models, built on column expressions."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    greatest,
    lit,
    log1p,
    zeroifnull,
    zip_with,
)

from orderloom.functions.times import day_start_literal

# Models are trained on archived orders before this date and applied to the rest.
TRAINING_END = date(2024, 3, 1)


def received_before(day: date) -> Column:
    return col("received_at") < day_start_literal(day)


def feature_array(features: Iterable[Column]) -> Column:
    """Combine numeric and boolean columns into an array of doubles, replacing nulls with 0."""
    return array(*(zeroifnull(feature.cast("double")) for feature in features))


def with_feature_vector(df: DataFrame, features: Column) -> DataFrame:
    """Add a ``feature_array`` as the ``features`` vector column that MLlib expects."""
    return df.withColumn("features", array_to_vector(features))


def linear_score(
    features: Column, coefficients: Iterable[float], intercept: float
) -> Column:
    """Apply a linear model to a ``feature_array``.

    The last digits of the fitted parameters depend on task completion order, so they are rounded
    to keep scores reproducible.
    """
    weights = lit([round(float(weight), 6) for weight in coefficients])
    terms = zip_with(features, weights, lambda feature, weight: feature * weight)
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term) + round(
        intercept, 6
    )


def one_hot(value: Column, categories: Sequence) -> list[Column]:
    return [value == category for category in categories]


def log1p_amount(amount: Column) -> Column:
    """Return ``log(1 + amount)``, or 0 if the amount is negative or null."""
    return log1p(greatest(amount, lit(0)))
