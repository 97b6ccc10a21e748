"""Test that models beat baselines on held-out data, avoid data leakage and handle edge cases."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, isnull, to_date, when

from orderloom.operators.enrich import decode
from orderloom.plans.models import anomalies
from orderloom.plans.models.chargebacks import (
    chargeback_risk_model,
    score_chargeback_risk,
)
from orderloom.plans.models.features import TRAINING_END, received_before
from orderloom.plans.models.forecast import forecast_demand, item_demand_forecast
from orderloom.plans.models.recommendations import (
    compute_item_neighbours,
    item_recommendations,
    recommend_items,
)
from orderloom.plans.models.segments import customer_segments, segment_customers
from orderloom.plans.models.shipping import estimate_shipping, shipping_cost_model
from orderloom.plans.stock.demand import count_weekly_demand, read_sold_units
from orderloom.sources.datasets import read_dataset
from tests.samples import archived, at, cart, make_dataset, collect_tuples

MARCH = datetime(2024, 3, 1)


@pytest.fixture(scope="module")
def archive(spark, medium_data):
    return read_dataset(spark, medium_data, "order_archive")


@pytest.fixture(scope="module")
def orders(archive):
    return archive.collect()


def test_charged_back_orders_get_higher_risk_scores(spark, medium_data):
    scored = chargeback_risk_model(spark, medium_data).collect()
    positive_scores = np.array([row.risk for row in scored if row.charged_back])
    negative_scores = np.array(
        [row.risk for row in scored if row.charged_back is False]
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.8


def test_all_held_out_orders_are_scored_without_label_leakage(spark, odd_data):
    archive = read_dataset(spark, odd_data, "order_archive")
    ip_blocks_df = read_dataset(spark, odd_data, "ip_blocks")
    is_training = received_before(TRAINING_END)
    label = when(is_training, col("charged_back")).otherwise(True)
    risks, relabelled_risks = (
        dict(
            collect_tuples(
                score_chargeback_risk(df, ip_blocks_df), "archive_id", "risk"
            )
        )
        for df in (archive, archive.withColumn("charged_back", label))
    )
    assert len(risks) == archive.filter(~is_training).count()
    assert all(0 <= risk <= 1 for risk in risks.values())
    assert risks == relabelled_risks


def test_shipping_estimates_beat_mean_baseline(spark, medium_data, orders):
    charged = [row for row in orders if (row.cost_shipping or 0) > 0]
    mean_cost = np.mean(
        [row.cost_shipping for row in charged if row.received_at < MARCH]
    )
    held_out = (
        shipping_cost_model(spark, medium_data).filter("cost_shipping > 0").collect()
    )
    error = sum(abs(row.estimated_shipping - row.cost_shipping) for row in held_out)
    assert error <= 0.65 * sum(abs(mean_cost - row.cost_shipping) for row in held_out)


def test_edge_case_orders_get_shipping_estimates(spark, odd_data):
    archive = read_dataset(spark, odd_data, "order_archive")
    expected_df = archive.filter(
        ~received_before(TRAINING_END) | isnull("cost_shipping")
    )
    estimates_df = shipping_cost_model(spark, odd_data)
    assert collect_tuples(estimates_df, "archive_id") == collect_tuples(
        expected_df, "archive_id"
    )
    assert all(0 <= row.estimated_shipping < math.inf for row in estimates_df.collect())


def test_models_return_defaults_without_training_data(spark):
    archive = make_dataset(
        spark, "order_archive", [archived(1), archived(2, customer_name="Omar Lind")]
    )
    risks_df = score_chargeback_risk(archive, make_dataset(spark, "ip_blocks", []))
    assert collect_tuples(risks_df, "risk") == [(0.5,), (0.5,)]
    estimates_df = estimate_shipping(archive, make_dataset(spark, "products", []))
    assert collect_tuples(estimates_df, "estimated_shipping") == [(0.0,), (0.0,)]
    assert collect_tuples(segment_customers(archive), "segment") == [(1,), (1,)]


def test_forecasts_beat_naive_baseline_without_data_leakage(spark, medium_data):
    units_df = read_sold_units(spark, medium_data)
    demand = Counter(
        {(item, week): n for item, week, n in count_weekly_demand(units_df).collect()}
    )
    first_week = date(2024, 6, 17)
    previous_week = date(2024, 6, 10)
    forecasts_df = item_demand_forecast(spark, medium_data)
    rows = forecasts_df.collect()
    assert len(rows) == 2 * len({item for item, week in demand if week < first_week})
    assert all(row.actual_units == demand[row.item_id, row.week_start] for row in rows)
    naive_error = sum(
        abs(demand[row.item_id, previous_week] - row.actual_units) for row in rows
    )
    assert (
        sum(abs(row.forecast_units - row.actual_units) for row in rows)
        <= 0.9 * naive_error
    )

    past_only_df = forecast_demand(
        units_df.filter(to_date("sold_at") < first_week), first_week
    )
    assert collect_tuples(past_only_df.drop("actual_units")) == collect_tuples(
        forecasts_df.drop("actual_units")
    )


def test_segments_are_compact_and_stable(spark, medium_data, orders):
    orders_by_customer = defaultdict(list)
    for row in orders:
        orders_by_customer[row.customer_name].append(row)
    last_day = max(row.received_at for row in orders).date()
    rows = customer_segments(spark, medium_data).collect()
    assert {row[0]: row[1:4] for row in rows} == {
        name: (
            len(customer_orders),
            sum(len(row.order_items or []) for row in customer_orders),
            (last_day - max(row.received_at for row in customer_orders).date()).days,
        )
        for name, customer_orders in orders_by_customer.items()
        if name
    }

    features = np.log1p([row[1:4] for row in rows])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.segment for row in rows]) - 1
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.98
    assert ((features - centroids[labels]) ** 2).sum() <= 0.3 * (features**2).sum()


def test_recommendations_beat_popularity_baseline(spark, medium_data, orders):
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    for row in orders:
        items = {item.id for item in row.order_items or [] if item} - {None}
        if row.customer_name and items:
            (train_items if row.received_at < MARCH else test_items)[
                row.customer_name
            ] |= items
    recommendations = defaultdict(dict)
    for name, rank, item in item_recommendations(spark, medium_data).collect():
        recommendations[name][item] = rank
    assert recommendations.keys() == train_items.keys()

    buyer_counts = Counter(item for items in train_items.values() for item in items)
    items_by_popularity = sorted(
        buyer_counts, key=lambda item: (-buyer_counts[item], item)
    )
    hits = baseline_hits = 0
    for name, item_ranks in recommendations.items():
        assert sorted(item_ranks.values()) == list(range(1, 11))
        assert item_ranks.keys() <= buyer_counts.keys() - train_items[name]
        best_sellers = [
            item for item in items_by_popularity if item not in train_items[name]
        ][:10]
        hits += not test_items[name].isdisjoint(item_ranks)
        baseline_hits += not test_items[name].isdisjoint(best_sellers)
    assert hits >= 1.1 * baseline_hits


def test_recommends_remaining_items_when_customer_bought_most_of_catalogue(spark):
    catalogue = [f"{number:02d}" for number in range(40)]
    rows = [
        archived(1, customer_name="Big Buyer", order_items=cart(*catalogue[:-3], None)),
        archived(2, customer_name="Small Buyer", order_items=cart(*catalogue[-3:])),
        archived(3, customer_name="", order_items=cart("unseen")),
    ]
    recommended = collect_tuples(
        recommend_items(make_dataset(spark, "order_archive", rows))
    )
    assert [item for name, _, item in recommended if name == "Big Buyer"] == catalogue[
        -3:
    ]
    assert len(recommended) == 13


def test_injected_anomalies_exceed_p99_of_their_component_score(
    spark, medium_data, archive, orders
):
    base_order = orders[100].asDict(recursive=True)
    overrides = {
        "amounts_score": {"cost_shipping": 1e300, "cost_tax": -70.0},
        "cart_score": {"order_items": cart(*["00001"] * 900)},
        "time_score": {"customer_time": "01/Jan/2999:00:00:00"},
        "origin_score": {"customer_ip": "junk", "order_currency": None},
    }
    rows = [
        {**base_order, **fields, "archive_id": -n}
        for n, fields in enumerate(overrides.values(), start=1)
    ]
    ip_blocks_df = read_dataset(spark, medium_data, "ip_blocks")
    features_df = anomalies.bin_features(
        archive.union(make_dataset(spark, "order_archive", rows)), ip_blocks_df
    )
    model = anomalies.fit_surprisal_model(features_df.filter("archive_id > 0"))
    scored = {
        row.archive_id: row
        for row in anomalies.score_anomalies(features_df, model).collect()
    }
    assert len(scored) == len(orders) + len(overrides)
    for n, column in enumerate(overrides, start=1):
        assert scored[-n][column] > np.quantile(
            [row[column] for row in scored.values()], 0.99
        )


def test_edge_case_orders_get_anomaly_scores(spark, odd_data):
    scored = anomalies.order_anomaly_scores(spark, odd_data).collect()
    assert len(scored) == read_dataset(spark, odd_data, "order_archive").count()
    assert all(0 <= row.anomaly_score < math.inf for row in scored)


def test_co_occurring_items_are_neighbours_regardless_of_sort_order(spark):
    carts = [cart("a", *(f"m{n}-{k}" for k in range(30)), "z") for n in range(20)]
    rows = [
        archived(archive_id, order_items=items)
        for archive_id, items in enumerate(carts)
    ]
    neighbours_df = compute_item_neighbours(make_dataset(spark, "order_archive", rows))
    assert collect_tuples(neighbours_df, "item_id", "neighbour") == [
        ("a", "z"),
        ("z", "a"),
    ]


def test_shipping_model_fits_heavy_items_and_all_states(spark):
    states = [first + second for first in "ABCDEFGHIJKL" for second in "ABCDEFGHIJ"]
    products = [{"item_id": f"{kg}kg", "weight_grams": 1000 * kg} for kg in (100, 900)]
    shipping_rates = {
        (state, item): base_rate + 20.0 * (state == "LJ")
        for state in states
        for item, base_rate in (("100kg", 10.0), ("900kg", 40.0))
    }
    rows = [
        archived(
            sign * index,
            at(days=sign * 200),
            order_address=f"1 Oak, Bend, {state} 97701",
            order_items=cart(item),
            cost_shipping=charge,
        )
        for sign in (-1, 1)
        for index, ((state, item), charge) in enumerate(shipping_rates.items(), 1)
    ]
    input_dfs = make_dataset(spark, "order_archive", rows), make_dataset(
        spark, "products", products
    )
    assert all(
        abs(row[1] - row[2]) < 1 for row in estimate_shipping(*input_dfs).collect()
    )
