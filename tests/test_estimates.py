"""Tests that sketch-based estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr, floor, sqrt, when

from orderloom.plans.payments.distribution import estimate_quantiles
from orderloom.plans.payments.payers import (
    approx_distinct_payers,
    estimate_payers,
    sketch_payers,
)
from orderloom.plans.stock.demand import (
    count_weekly_demand,
    estimate_hot_items,
    read_sold_units,
)
from orderloom.sources.datasets import read_dataset


def test_daily_rolling_and_cumulative_distinct_payer_estimates(spark, odd_data):
    payers = defaultdict(list)
    for row in read_dataset(spark, odd_data, "payment_history").collect():
        name = (row.customer_first_name, row.customer_last_name)
        if None not in name:
            payers[row.currency, row.written_at.date()].append(name)

    estimates = approx_distinct_payers(spark, odd_data).collect()
    assert {(row.currency, row.day): row.payments for row in estimates} == {
        key: len(names) for key, names in payers.items()
    }
    for row in estimates:
        for estimate, window_days in (
            (row.payers_day, 1),
            (row.payers_7d, 7),
            (row.payers_to_date, 9999),
        ):
            distinct_payers = {
                name
                for (currency, day), names in payers.items()
                if currency == row.currency and 0 <= (row.day - day).days < window_days
                for name in names
            }
            assert estimate == pytest.approx(len(distinct_payers), rel=0.05, abs=2)


def test_high_cardinality_payer_sketch_is_compact_and_accurate(spark):
    payments_df = spark.range(600_000).selectExpr(
        "string(id % 1000) AS customer_first_name",
        "string(id DIV 2000) AS customer_last_name",
        "'USD' AS currency",
        "TIMESTAMP_NTZ '2024-07-01' AS written_at",
    )
    sketches_df = sketch_payers(payments_df)
    assert len(sketches_df.first().payers) < 17_000
    assert estimate_payers(sketches_df).first().payers_7d == pytest.approx(
        300_000, rel=0.05
    )


def test_quantiles_are_observed_totals_within_rank_tolerance(spark, odd_data):
    history_df = read_dataset(spark, odd_data, "payment_history")
    generated_df = spark.range(100_000).selectExpr(
        "'EUR'", "TIMESTAMP_NTZ '2024-04-02'", "double(hash(id) % 50000) / 100"
    )
    payments_df = history_df.select("currency", "written_at", "cost_total").union(
        generated_df
    )
    totals_by_group = defaultdict(list)
    for currency, written_at, total in (
        payments_df.dropna().orderBy("cost_total").collect()
    ):
        for month in (written_at.date().replace(day=1), None):
            totals_by_group[currency, month].append(total)

    estimates = estimate_quantiles(payments_df).collect()
    assert len(estimates) == len(totals_by_group)
    for row in estimates:
        totals = totals_by_group[row.currency, row.month]
        rank_tolerance = 0.002 * len(totals) + 1
        assert row.payments == len(totals)
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            min_rank = bisect_left(totals, estimate) + 1
            max_rank = bisect_right(totals, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(totals)
                <= max_rank + rank_tolerance
            )


def test_hot_items_are_found_when_cardinality_exceeds_sketch_capacity(spark, odd_data):
    # Items 0 to 29 each account for roughly 0-1.5% of the week's units; every other item sells once.
    item_col = when(col("id") < 90_000, floor(sqrt("id") / 10)).otherwise(col("id"))
    generated_df = spark.range(400_000).select(
        expr("TIMESTAMP_NTZ '2025-01-01'"), item_col.cast("string")
    )
    units_df = (
        read_sold_units(spark, odd_data)
        .select("sold_at", "item_id")
        .union(generated_df)
    )
    exact_counts = {
        (week, item): sold
        for item, week, sold in count_weekly_demand(units_df).collect()
    }
    weekly_totals = Counter()
    for (week, _), sold in exact_counts.items():
        weekly_totals[week] += sold

    hot_items = {
        (row.week_start, row.item_id): row
        for row in estimate_hot_items(units_df).collect()
    }
    assert {
        key for key, sold in exact_counts.items() if sold * 100 >= weekly_totals[key[0]]
    } <= set(hot_items)
    for key, row in hot_items.items():
        assert row.week_units == weekly_totals[key[0]]
        assert exact_counts[key] >= 0.008 * row.week_units
        assert abs(row.estimated_units - exact_counts[key]) <= 0.002 * row.week_units
