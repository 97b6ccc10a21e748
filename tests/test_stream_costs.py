"""Test that micro-batch I/O scales with batch size rather than the amount of history."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from orderloom.sources.sinks import PaymentTables
from orderloom.sources.table import Table
from orderloom.streaming import (
    hourly_revenue,
    matching,
    payments,
    profiles,
    sellouts,
    sessions,
    stock_counts,
)
from orderloom.streaming.merging import Ledger, IncrementalAggregate
from tests.samples import (
    at,
    make_dataset,
    message,
    movement,
    payment,
    stock_message,
    collect_tuples,
)
from tests.test_streams import StreamHarness

ROWS_PER_HOUR = 30


def start_merge(rig):
    tables = PaymentTables(
        {"usd": rig.table(payments.KEYED_PAYMENT_SCHEMA)}, {"USD": "usd"}
    )
    return payments.start_payment_merge(
        rig.stream("order_messages"), tables, rig.settings
    )


def start_hours(rig):
    table = rig.table(hourly_revenue.HOURLY_REVENUE_SCHEMA)
    return hourly_revenue.start_hourly_revenue(
        rig.stream("order_messages"), table, rig.settings
    )


def start_sessions(rig):
    table = rig.table(sessions.SESSION_SCHEMA)
    return sessions.start_sessions(rig.stream("order_messages"), table, rig.settings)


def start_profiles(rig):
    table = rig.table(profiles.PROFILE_SCHEMA)
    shoppers = make_dataset(rig.spark, "shoppers", [])
    return profiles.start_profiles(
        rig.stream("order_messages"), shoppers, table, rig.settings
    )


def start_matching(rig):
    streams = rig.stream("stock_messages"), rig.stream("payment_history")
    return matching.start_matching(
        *streams, rig.table(matching.MATCH_SCHEMA), rig.settings
    )


def start_counts(rig):
    streams = rig.stream("stock_messages"), rig.stream("stock_movements")
    table = rig.table(stock_counts.STOCK_CHANGE_SCHEMA)
    return stock_counts.start_stock_counts(*streams, table, rig.settings)


def start_sellouts(rig):
    counts = make_dataset(
        rig.spark, "stock_movements", [movement(1, "hot", at(days=-9), "count", 3)]
    )
    table = rig.table(sellouts.SELLOUT_SCHEMA)
    return sellouts.start_sellout_alerts(
        rig.stream("stock_messages"), counts, table, rig.settings
    )


def send(rig, events):
    """Send an order, stock update and payment per (ID, hour) pair, each for a distinct shopper."""
    times = {event_id: at(days=20, hours=hour) for event_id, hour in events}
    rig.send("order_messages", *(message(n, time, n) for n, time in times.items()))
    rig.send(
        "stock_messages",
        *(stock_message(n, t, ["hot", f"i{n}"], n) for n, t in times.items()),
    )
    rig.send(
        "payment_history",
        *(payment(order_id=2 * n, written_at=t) for n, t in times.items()),
    )


def count_parquet_rows(folders):
    files = (file for folder in folders for file in Path(folder).rglob("*.parquet"))
    return sum(pq.read_metadata(file).num_rows for file in files)


def measure_batch_cost(spark, folder, monkeypatch, start_query, hours_of_history):
    folder.mkdir()
    rig = StreamHarness(spark, folder, monkeypatch)
    row_counts = Counter()
    send(
        rig,
        [
            (n, -4 - 4 * (n // ROWS_PER_HOUR))
            for n in range(hours_of_history * ROWS_PER_HOUR)
        ],
    )
    start_query(rig).awaitTermination()
    send(rig, [(-1, -4), *((-n, 0) for n in range(2, ROWS_PER_HOUR))])
    original_load = Table._load
    original_publish = Table._publish

    def counting_load(table, folders):
        row_counts["read"] += count_parquet_rows(folders)
        return original_load(table, folders)

    def counting_publish(table, staging, label):
        row_counts["written"] += count_parquet_rows([staging])
        original_publish(table, staging, label)

    with monkeypatch.context() as patch:
        patch.setattr(Table, "_load", counting_load)
        patch.setattr(Table, "_publish", counting_publish)
        start_query(rig).awaitTermination()
    return row_counts


@pytest.mark.parametrize(
    "start",
    [
        start_merge,
        start_hours,
        start_sessions,
        start_profiles,
        start_matching,
        start_counts,
        start_sellouts,
    ],
)
def test_batch_io_with_late_row_does_not_scale_with_history(
    spark, tmp_path, monkeypatch, start
):
    # History is loaded in one batch, so lower the row threshold for its hours to count as full.
    monkeypatch.setattr(
        "orderloom.streaming.merging._ROWS_OF_A_FULL_HOUR", ROWS_PER_HOUR
    )
    baseline_cost = measure_batch_cost(spark, tmp_path / "short", monkeypatch, start, 1)
    long_history_cost = measure_batch_cost(
        spark, tmp_path / "long", monkeypatch, start, 10
    )
    assert 0 < long_history_cost["read"] <= 1.3 * baseline_cost["read"]
    assert 0 < long_history_cost["written"] <= 1.3 * baseline_cost["written"]


def test_late_row_does_not_widen_ledger_file_time_range(spark, tmp_path):
    ledger = Ledger(
        Table(spark, str(tmp_path), "message_id bigint, publish_time timestamp_ntz")
    )
    rows = [
        message(0, at(days=-3)),
        *(message(message_id) for message_id in range(1, 20)),
    ]
    late_hour, current_hour = ledger.add(
        make_dataset(spark, "order_messages", rows), "first"
    ).hours
    assert [
        len(ledger.during([hour]).inputFiles())
        for hour in (late_hour, late_hour + 1, current_hour)
    ] == [1, 0, 1]


def test_ledger_deduplicates_against_compacted_files(spark, tmp_path):
    ledger = Ledger(
        Table(spark, str(tmp_path), "message_id bigint, publish_time timestamp_ntz")
    )
    for label, message_id in enumerate([1, 2, 1]):
        ledger.add_unseen(
            make_dataset(spark, "order_messages", [message(message_id)]), str(label)
        )
        ledger.merge_small_files()
    assert collect_tuples(ledger.table.read(), "message_id") == [(1,), (2,)]
    assert len(ledger.table.folders()) == 1


def test_incremental_aggregate_compacts_deltas(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint, n bigint", sole_writer=True)
    totals = IncrementalAggregate(
        table, lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )
    for batch_id in [*range(9), 7]:
        totals.add(spark.range(2).withColumn("n", lit(1)), f"batch-{batch_id}")
    assert collect_tuples(totals.read()) == [(0, 9), (1, 9)]
    assert len(table.folders()) == 2
