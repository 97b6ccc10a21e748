"""Score orders for chargeback risk."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    exp,
    isnull,
    lit,
    trim,
    upper,
)

from orderloom.functions.money import to_money
from orderloom.operators.enrich import total_costs
from orderloom.operators.ip_location import geolocate_ips
from orderloom.plans.models.features import (
    TRAINING_END,
    feature_array,
    linear_score,
    log1p_amount,
    one_hot,
    received_before,
    with_feature_vector,
)
from orderloom.session import materialize
from orderloom.sources.datasets import read_dataset


def build_order_features(archive: DataFrame, ip_blocks: DataFrame) -> DataFrame:
    """Build order ``features`` from network type, currency mismatch, night hours and order size."""
    units = array_size("order_items.price")
    return (
        geolocate_ips(total_costs(archive).withColumn("units", units), ip_blocks)
        .withColumn("features", _build_feature_array())
        .select("archive_id", "received_at", "charged_back", "features")
    )


def score_chargeback_risk(
    archive: DataFrame, ip_blocks: DataFrame, training_end: date = TRAINING_END
) -> DataFrame:
    """Fit a logistic regression on labelled orders before ``training_end`` and score later orders.

    If the training set lacks either class, every order is scored with the smoothed base rate.
    """
    order_features = materialize(build_order_features(archive, ip_blocks))
    training_df = order_features.filter(received_before(training_end)).dropna(
        subset="charged_back"
    )
    scoring_df = order_features.filter(~received_before(training_end))

    labelled_count, chargeback_count = training_df.agg(
        count("*"), count_if("charged_back")
    ).first()
    if chargeback_count in (0, labelled_count):
        risk = lit((chargeback_count + 0.5) / (labelled_count + 1))
    else:
        examples = with_feature_vector(training_df, col("features"))
        estimator = LogisticRegression(regParam=1e-3, tol=1e-4)
        model = estimator.fit(
            examples.withColumn("label", col("charged_back").cast("double"))
        )
        log_odds = linear_score(
            col("features"), model.coefficients.toArray(), model.intercept
        )
        risk = 1 / (1 + exp(-log_odds))
    return scoring_df.select("archive_id", risk.alias("risk"), "charged_back")


def chargeback_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the chargeback model on orders before March 2024 and score orders from then on."""
    return score_chargeback_risk(
        read_dataset(spark, data_dir, "order_archive"),
        read_dataset(spark, data_dir, "ip_blocks"),
    )


def _build_feature_array() -> Column:
    is_hosting_network = col("network_kind") == "hosting"
    is_foreign_currency = col("local_currency") != upper(trim("order_currency"))
    hour = F.hour("received_at")
    return feature_array(
        [
            *one_hot(col("network_kind"), ["home", "mobile", "hosting"]),
            is_foreign_currency,
            is_hosting_network & is_foreign_currency,
            *one_hot(hour, range(6)),
            log1p_amount(to_money("cost_total")),
            isnull("cost_total"),
            log1p_amount(col("units")),
        ]
    )
