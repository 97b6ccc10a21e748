"""Unsupervised anomaly scoring for orders.

Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012). Each feature is binned,
and a bin's surprisal is the log ratio of the feature's highest bin count to that bin's count.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    create_map,
    find_in_set,
    floor,
    greatest,
    hour,
    isnotnull,
    least,
    lit,
    log,
    log2,
    signum,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from orderloom.functions.times import epoch_seconds, parse_customer_time
from orderloom.operators.enrich import total_costs
from orderloom.operators.ip_location import geolocate_ips
from orderloom.schemas import PAYMENT_ROUTES
from orderloom.session import materialize
from orderloom.sources.datasets import read_dataset

# The features that contribute to each component of the score.
FEATURE_GROUPS = {
    "amounts": ("total", "shipping", "tax"),
    "cart": ("units", "repeats", "cheapest", "dearest"),
    "time": ("hour", "clock_lag"),
    "origin": ("network", "currency"),
}

# Bins are integers of at most this magnitude, so histograms stay small for any input.
_MISSING_BIN = 100


def bin_features(archive: DataFrame, ip_blocks: DataFrame) -> DataFrame:
    """Compute the binned features for each order."""
    received_at = col("received_at")
    currency = col("order_currency")
    prices = col("order_items.price")
    item_ids = col("order_items.id")
    lag_seconds = epoch_seconds(received_at) - epoch_seconds(
        parse_customer_time(col("customer_time"))
    )
    order_features = {
        "total": _signed_log_bin(col("cost_total")),
        "shipping": _signed_log_bin(col("cost_shipping")),
        "tax": _signed_log_bin(col("cost_tax")),
        "units": _signed_log_bin(array_size(item_ids)),
        "repeats": _signed_log_bin(
            array_size(item_ids) - array_size(array_distinct(item_ids))
        ),
        "cheapest": _signed_log_bin(array_min(prices)),
        "dearest": _signed_log_bin(array_max(prices)),
        "hour": hour(received_at),
        "clock_lag": _signed_log_bin(lag_seconds / 60),
    }
    origin_features = {
        "network": when(isnotnull("ip_number"), zeroifnull(_encode_network_kind())),
        "currency": when(~currency.isin(*PAYMENT_ROUTES), 2)
        .when(currency != col("local_currency"), 1)
        .when(currency.isNotNull(), 0),
    }
    geolocated = geolocate_ips(
        total_costs(archive).withColumns(order_features), ip_blocks
    )
    feature_cols = (
        col(name).cast("int") for name in (*order_features, *origin_features)
    )
    return (
        geolocated.withColumns(origin_features)
        .select("archive_id", *feature_cols)
        .fillna(_MISSING_BIN)
    )


def fit_surprisal_model(features: DataFrame) -> dict[str, dict[int, float]]:
    """Fit a model that maps each feature's observed bins to their surprisal."""
    max_count = F.max("count").over(Window.partitionBy("trait"))
    histograms = (
        features.drop("archive_id")
        .unpivot([], None, "trait", "bin")
        .groupBy("trait", "bin")
        .count()
        .select("trait", "bin", log(max_count / col("count")))
    )
    model: dict[str, dict[int, float]] = {
        name: {} for names in FEATURE_GROUPS.values() for name in names
    }
    for feature, bin_number, surprisal in histograms.collect():
        model[feature][bin_number] = surprisal
    return model


def score_anomalies(
    features: DataFrame, model: dict[str, dict[int, float]]
) -> DataFrame:
    """Compute each order's ``anomaly_score``, feature group scores and top contributing feature.

    Bins not seen during fitting get the feature's maximum surprisal plus 1.
    """

    def get_surprisal(feature: str) -> Column:
        bin_scores = sorted(model[feature].items())
        score_map = create_map(*(lit(value) for entry in bin_scores for value in entry))
        unseen_score = max(model[feature].values(), default=0.0) + 1
        return coalesce(
            try_element_at(score_map.cast("map<int,double>"), feature),
            lit(unseen_score),
        )

    group_scores = {
        group: sum(map(col, names)) for group, names in FEATURE_GROUPS.items()
    }
    feature_scores = (
        struct(col(name).alias("size"), lit(name).alias("name")) for name in model
    )
    return features.withColumns({name: get_surprisal(name) for name in model}).select(
        "archive_id",
        sum(group_scores.values()).alias("anomaly_score"),
        *(score.alias(f"{group}_score") for group, score in group_scores.items()),
        greatest(*feature_scores)["name"].alias("top_trait"),
    )


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each archived order for anomalies in its amounts, cart, time and origin."""
    archive = read_dataset(spark, data_dir, "order_archive")
    features = materialize(
        bin_features(archive, read_dataset(spark, data_dir, "ip_blocks"))
    )
    return score_anomalies(features, fit_surprisal_model(features))


def _signed_log_bin(value: Column) -> Column:
    """Bin a value on a signed log2 scale, so bin widths double away from zero."""
    return signum(value) * least(floor(log2(F.abs(value) + 1)), lit(_MISSING_BIN - 1))


def _encode_network_kind() -> Column:
    return find_in_set("network_kind", lit("home,mobile,hosting"))
