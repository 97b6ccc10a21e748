"""Model shipping costs to validate charges and impute missing ones."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    regexp_extract,
    sort_array,
    transform,
    upper,
    zeroifnull,
)

from orderloom.operators.joins import lookup
from orderloom.plans.models.features import (
    TRAINING_END,
    feature_array,
    linear_score,
    log1p_amount,
    received_before,
    with_feature_vector,
)
from orderloom.session import materialize
from orderloom.sources.datasets import read_dataset

# The fitted cost is piecewise linear between these thresholds and logarithmic beyond them.
_UNIT_THRESHOLDS = (1, 2, 4, 8, 16, 32)
_WEIGHT_THRESHOLDS_KG = (1, 2, 4, 8, 16, 32, 64)


def add_parcel_features(archive: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``units``, ``grams`` (known weight), ``unweighed`` (units without one) and ``state``."""
    weights = products.filter(col("weight_grams") > 0)
    line_items = archive.select(
        "archive_id", explode("order_items.id").alias("item_id")
    )
    cart_totals = (
        lookup(line_items, weights.select("item_id", "weight_grams"), ["item_id"])
        .groupBy("archive_id")
        .agg(
            count("*").alias("units"),
            F.sum("weight_grams").alias("grams"),
            count_if(isnull("weight_grams")).alias("unweighed"),
        )
    )
    state = upper(regexp_extract("order_address", r"\b([A-Za-z]{2})\s++[0-9]{5}\b", 1))
    return archive.withColumn("state", state).join(cart_totals, "archive_id", "left")


def estimate_shipping(
    archive: DataFrame, products: DataFrame, training_end: date = TRAINING_END
) -> DataFrame:
    """Estimate shipping for orders from ``training_end`` onwards and orders with a null charge.

    Fits a ridge regression on earlier positive charges and clamps estimates to their range.
    """
    charge = col("cost_shipping")
    parcel_cols = [
        "archive_id",
        "received_at",
        charge,
        "units",
        "grams",
        "unweighed",
        "state",
    ]
    parcels = materialize(add_parcel_features(archive, products).select(*parcel_cols))
    training_df = parcels.filter(received_before(training_end) & (charge > 0))
    scoring_df = parcels.filter(~received_before(training_end) | charge.isNull())

    min_charge, max_charge = training_df.agg(F.min(charge), F.max(charge)).first()
    if min_charge == max_charge:
        estimate = lit(min_charge or 0.0)
    else:
        # Safe to collect: a state is two letters or empty, so there are at most 677 values.
        features = _build_features(
            training_df.agg(sort_array(collect_set("state"))).first()[0]
        )
        estimator = LinearRegression(
            labelCol="cost_shipping", solver="normal", regParam=0.01
        )
        model = estimator.fit(with_feature_vector(training_df, features))
        scoring_df = scoring_df.withColumn("features", features)
        prediction = linear_score(
            col("features"), model.coefficients.toArray(), model.intercept
        )
        estimate = F.round(
            least(greatest(prediction, lit(min_charge)), lit(max_charge)), 2
        )
    return scoring_df.select("archive_id", charge, estimate.alias("estimated_shipping"))


def shipping_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on charges before March 2024; estimate shipping for later orders and null charges."""
    return estimate_shipping(
        read_dataset(spark, data_dir, "order_archive"),
        read_dataset(spark, data_dir, "products"),
    )


def _build_features(states: list[str]) -> Column:
    units = zeroifnull("units")
    weight_kg = zeroifnull("grams") / 1000
    size_features = feature_array(
        [
            *(least(units, lit(threshold)) for threshold in _UNIT_THRESHOLDS),
            *(least(weight_kg, lit(threshold)) for threshold in _WEIGHT_THRESHOLDS_KG),
            col("unweighed") > 0,
            col("unweighed") > 1,
            log1p_amount(units),
            log1p_amount(weight_kg),
        ]
    )
    known_states = lit(states).cast("array<string>")
    state_one_hot = transform(
        known_states, lambda state: state.eqNullSafe(col("state")).cast("double")
    )
    return concat(size_features, state_one_hot)
