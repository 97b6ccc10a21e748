"""Test streaming queries batch by batch with late data, redeliveries, restarts and crashes."""

import base64
import json
from datetime import date, datetime, timezone
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderloom.operators.delivery import OrderRules, compute_sink_totals
from orderloom.schemas import PAYMENT_ROUTES
from orderloom.session import configured
from orderloom.sources.connectors import (
    FILE_BATCH_LIMIT,
    MessageSource,
    messages_from_kafka,
)
from orderloom.sources.datasets import SCHEMAS, dataset_path, read_dataset
from orderloom.sources.replay import replay_dataset
from orderloom.sources.sinks import OrderSinks, PaymentTables
from orderloom.sources.table import Table
from orderloom.sql import build_statement
from orderloom.streaming import (
    fanout,
    hourly_revenue,
    matching,
    payments,
    profiles,
    sellouts,
    sessions,
)
from orderloom.streaming.fanout import start_fanout, start_feeds
from orderloom.streaming.feed_health import REJECT_WINDOW_SCHEMA, start_reject_monitor
from orderloom.streaming.relay import open_configured_sinks, start_relay
from orderloom.streaming.runner import StreamSettings, start_foreach_batch
from orderloom.streaming.stock_counts import (
    STOCK_CHANGE_SCHEMA,
    current_stock_changes,
    start_stock_counts,
)
from tests.comparison import assert_same_rows, run_sql
from tests.samples import (
    at,
    make_dataset,
    message,
    movement,
    payload,
    payment,
    stock_message,
    collect_tuples,
)


class StreamHarness:
    """Provide file-based streaming sources, output tables and crash injection for tests."""

    def __init__(self, spark, folder, monkeypatch):
        self.spark = spark
        self.folder = folder
        self._monkeypatch = monkeypatch
        self.settings = StreamSettings(str(folder / "progress"))

    def stream(self, name):
        (self.folder / name).mkdir(exist_ok=True)
        return self.spark.readStream.schema(SCHEMAS[name]).parquet(
            str(self.folder / name)
        )

    def send(self, name, *rows):
        df = make_dataset(self.spark, name, list(rows)).coalesce(1)
        df.write.mode("append").parquet(str(self.folder / name))

    def table(self, schema, name="result"):
        return Table(self.spark, str(self.folder / name), schema)

    def run_with_crash(self, start_query, table, method="rewrite"):
        """Fail the query after writing ``table`` but before the checkpoint commit, then restart."""
        original_write = getattr(table, method)

        def write_and_crash(*args, **kwargs):
            original_write(*args, **kwargs)
            raise OSError("staged crash")

        with self._monkeypatch.context() as patch:
            patch.setattr(table, method, write_and_crash)
            with pytest.raises(StreamingQueryException, match="staged crash"):
                start_query().awaitTermination()
        start_query().awaitTermination()


@pytest.fixture
def rig(spark, tmp_path, monkeypatch):
    return StreamHarness(spark, tmp_path, monkeypatch)


@pytest.mark.parametrize("files", [1, 7])
def test_replay_delivers_all_rows_in_multiple_batches(spark, small_data, rig, files):
    source_df = read_dataset(spark, small_data, "stock_messages")
    source_df.repartition(files).write.parquet(
        str(rig.folder / "stock_messages.parquet")
    )
    batches = []
    stream = replay_dataset(spark, str(rig.folder), "stock_messages", batches=3)
    query = start_foreach_batch(
        stream, lambda df, _: batches.append(collect_tuples(df)), rig.settings
    )
    query.awaitTermination()
    assert len(batches) >= 3
    assert sorted(sum(batches, []), key=repr) == collect_tuples(source_df)


def test_late_order_diversion_is_independent_of_file_count(
    spark, medium_data, tmp_path
):
    messages = pq.read_table(dataset_path(medium_data, "order_messages"))
    (folder := tmp_path / "order_messages.parquet").mkdir()
    offsets = [0, 10, 900, 2000, 2001, len(messages)]
    for i in reversed(range(5)):
        pq.write_table(messages[offsets[i] : offsets[i + 1]], folder / f"{i}.parquet")
    actual = collect_tuples(
        hourly_revenue.stream_late_order_diversion(spark, str(tmp_path))
    )
    assert actual == collect_tuples(
        hourly_revenue.stream_late_order_diversion(spark, medium_data)
    )


def test_backlog_is_fully_consumed_with_default_batch_limit(spark, rig, monkeypatch):
    monkeypatch.setitem(FILE_BATCH_LIMIT, "maxBytesPerTrigger", "1")
    for message_id in range(3):
        rig.send("order_messages", message(message_id))
    source = MessageSource("parquet", {"path": str(rig.folder / "order_messages")})
    batch_sizes = []
    stream = source.read_stream(spark)
    start_foreach_batch(
        stream, lambda df, _: batch_sizes.append(df.count()), rig.settings
    ).awaitTermination()
    assert batch_sizes == [1, 1, 1]


def test_fanout_supports_anchored_addresses_and_per_item_stock_updates(spark, rig):
    sinks = OrderSinks.under(spark, str(rig.folder))
    apartment_order = message(1, order_address="1 Oak, Apt 4, Bend, OR 97701-1234")
    rig.send("order_messages", apartment_order, message(2, order_address=""))
    rules = OrderRules(anchored_addresses=True, stock_per_item=True)
    start_fanout(
        rig.stream("order_messages"), sinks, rig.settings, rules
    ).awaitTermination()
    assert collect_tuples(sinks.payments.read(), "order_address.*") == [
        (1, "Oak, Apt 4", "Bend", "OR", 97701)
    ]
    assert [
        json.loads(line) for (line,) in collect_tuples(sinks.stock_updates.read())
    ] == [
        {"order_id": 420, "item_list": [1]},
        {"order_id": 420, "item_list": [2]},
    ]
    assert collect_tuples(sinks.rejects.read(), "message_id", "reject_reason") == [
        (2, "bad_address")
    ]


def test_fanout_with_all_options_enabled(spark, tmp_path):
    rows = [
        message(1, order_currency="USA"),
        message(2, order_items=[], order_currency="JPY"),
    ]
    source_df = make_dataset(
        spark, "order_messages", [*rows, message(3, order_address=None)]
    )
    source_df.write.parquet(dataset_path(tmp_path, "order_messages"))
    records = fanout.streaming_fanout_spec(spark, str(tmp_path))
    assert collect_tuples(records, *records.columns[:3], *records.columns[-2:]) == [
        ("rejects", None, None, None, "bad_address"),
        ("stock_updates", 420, 1, None, None),
        ("stock_updates", 420, 2, None, None),
        (PAYMENT_ROUTES["USD"], 420, None, 27.5, None),
    ]


def test_mixed_format_feeds_share_sinks_and_checkpoint_independently(spark, rig):
    record = {
        "id": 7,
        "sent": "2024-07-01T09:00:00.000001+09:00",
        "data": base64.b64encode(b"\xff"),
    }
    for name, line in {
        "json": json.dumps(record, default=bytes.decode),
        "text": "{",
    }.items():
        (rig.folder / name).mkdir()
        (rig.folder / name / "feed").write_text(line)
    columns = {"message_id": "id", "publish_time": "sent", "value": "unbase64(data)"}
    schema = "id int, sent timestamp, data string"
    feeds = {
        "pushed": MessageSource(
            "json", {"path": str(rig.folder / "json")}, columns, schema
        ),
        "plain": MessageSource(
            "text", {"path": str(rig.folder / "text")}, load_day=date(2024, 7, 2)
        ),
    }
    sinks = OrderSinks.under(spark, str(rig.folder))
    for _ in range(2):
        for query in start_feeds(spark, feeds, sinks, rig.settings):
            query.awaitTermination()
    assert collect_tuples(sinks.rejects.read()) == [
        (7, at(microseconds=1), b"\xff", "bad_json"),
        (None, at(days=1), b"{", "bad_json"),
    ]


def test_payment_table_writes_reuse_cached_batch(spark, rig, written_plans):
    sinks = OrderSinks.under(spark, str(rig.folder))
    codes = ["USD", "EUR", "USD", "GBP", "EUR"]
    rig.send(
        "order_messages",
        *(message(n, order_currency=code) for n, code in enumerate(codes)),
    )
    start_fanout(rig.stream("order_messages"), sinks, rig.settings).awaitTermination()
    assert [table.read().count() for table in sinks.payments.tables.values()] == [
        2,
        2,
        1,
    ]
    assert sum("InMemoryTableScan" in plan for plan in written_plans) == 3


def test_payment_routing_handles_duplicates_and_nulls(spark, rig):
    routes = {"USD": "usd", "USA": "usd", "EUR": "eur"}
    tables = PaymentTables.under(spark, str(rig.folder), routes, keep_unrouted=True)
    sinks = OrderSinks.under(spark, str(rig.folder), tables)
    rig.send(
        "order_messages",
        *[message(1)] * 2,
        message(None, None, order_id=None, order_currency="USA"),
        message(2, order_currency=None),
        message(3, cost_tax=None, order_currency="EUR"),
        message(4, value=None),
    )
    start_fanout(rig.stream("order_messages"), sinks, rig.settings).awaitTermination()
    actual = collect_tuples(tables.read(), "table_name", "order_id")
    assert actual == [("unrouted", 420), ("usd", 420), ("usd", 420), ("usd", None)]
    assert collect_tuples(spark.read.parquet(tables.tables["eur"].path)) == []


def test_multi_feed_fanout_matches_union_of_individual_feeds(spark, odd_data):
    records = fanout.multi_feed_fanout(spark, odd_data)
    union_sql = " UNION ALL ".join(
        f"SELECT sink, records FROM ({build_statement(name)})"
        for name in ("streaming_fanout_restart", "checkout_replay")
    )
    totals = run_sql(
        f"SELECT sink, sum(records) FROM ({union_sql}) GROUP BY sink", odd_data
    )
    assert dict(collect_tuples(records.groupBy("sink").count())) == dict(
        zip(*totals.to_pydict().values())
    )
    expected_rejects = run_sql(
        build_statement("rejected_orders"), odd_data
    ).drop_columns("value")
    actual_rejects = records.dropna(subset="message_id").select(
        *expected_rejects.column_names
    )
    assert_same_rows(actual_rejects.toArrow().to_pylist(), expected_rejects.to_pylist())


def test_micro_batches_enable_aqe_for_skew_handling(rig):
    aqe_settings = []

    def record_aqe_setting(batch_df, label):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    rig.send("order_messages", message(1))
    start_foreach_batch(
        rig.stream("order_messages"), record_aqe_setting, rig.settings
    ).awaitTermination()
    assert aqe_settings == ["true"]


def test_new_checkpoint_appends_to_sinks_without_overwriting(spark, rig):
    sinks = OrderSinks.under(spark, str(rig.folder))
    rig.send("order_messages", message(1, order_currency="JPY"))
    for settings in (rig.settings, rig.settings, StreamSettings.for_one_run(spark)):
        start_fanout(rig.stream("order_messages"), sinks, settings).awaitTermination()
    assert collect_tuples(compute_sink_totals(sinks), "sink", "records") == [
        ("stock_updates", 2)
    ]


def test_rejected_lines_preserve_raw_bytes(spark, rig):
    # Synthetic payload that is deliberately invalid UTF-8.
    invalid_payload = payload().replace(b"Ines", b"In\xe9s")
    (rig.folder / "lines").mkdir()
    (rig.folder / "lines" / "orders.txt").write_bytes(
        payload() + b"\n" + invalid_payload + b"\n"
    )
    source = MessageSource("text", {"path": str(rig.folder / "lines")})
    sinks = OrderSinks.under(spark, str(rig.folder))
    start_fanout(source.read_stream(spark), sinks, rig.settings).awaitTermination()
    assert collect_tuples(sinks.rejects.read()) == [
        (None, None, invalid_payload, "bad_json")
    ]


def test_relay_stays_active_and_writes_to_catalog_tables(spark, rig):
    spark.sql(f"CREATE DATABASE relay_test LOCATION '{rig.folder}/warehouse'")
    config = {
        "source": {
            "format": "parquet",
            "options": {"path": str(rig.folder / "order_messages")},
        },
        "stock_updates": {
            "format": "text",
            "options": {"path": str(rig.folder / "topic")},
        },
        "payment_tables": {
            name: {"table": f"relay_test.{name}"} for name in ("usd", "unrouted")
        },
        "routes": {"USD": "usd"},
        "rejects": {"folder": str(rig.folder / "rejects")},
        "checkpoint": rig.settings.checkpoint,
        "interval": "50 milliseconds",
    }
    rig.send("order_messages", message(1))
    query = start_relay(spark, config)
    try:
        query.processAllAvailable()
        rig.send(
            "order_messages", message(2, order_currency="EUR"), message(3, value=None)
        )
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert dict(
        collect_tuples(
            compute_sink_totals(open_configured_sinks(spark, config)), "sink", "records"
        )
    ) == {
        "stock_updates": 2,
        "usd": 1,
        "unrouted": 1,
        "rejects": 1,
    }


def test_kafka_records_are_converted_to_messages(spark):
    noon = datetime(2024, 7, 1, 12, 0, 0, 123_000, timezone.utc)
    records = spark.createDataFrame(
        [(b"17", payload(), 0, 5, noon), (b"guest", None, 1, 5, noon)],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert sorted(collect_tuples(messages_from_kafka(records))) == [
            (5, noon.replace(tzinfo=None), 17, payload()),
            (2**48 + 5, noon.replace(tzinfo=None), None, None),
        ]


def test_payment_merge_deduplicates_across_checkpoints(spark, rig):
    routes = {"USD": PAYMENT_ROUTES["USD"]}
    tables = PaymentTables.under(
        spark, str(rig.folder), routes, payments.KEYED_PAYMENT_SCHEMA
    )
    runs = [
        ([message(1), message(1)], rig.settings),
        ([message(2, at(days=90)), message(1)], rig.settings),
        ([message(3)], StreamSettings.for_one_run(spark)),
    ]
    for batch, settings in runs:
        rig.send("order_messages", *batch)
        stream = rig.stream("order_messages")
        payments.start_payment_merge(stream, tables, settings).awaitTermination()
    assert collect_tuples(tables.read(), "message_id") == [(1,), (2,), (3,)]


def test_late_order_updates_hourly_revenue_exactly_once(rig):
    revenue_table = rig.table(hourly_revenue.HOURLY_REVENUE_SCHEMA)

    def start_query():
        stream = rig.stream("order_messages")
        return hourly_revenue.start_hourly_revenue(stream, revenue_table, rig.settings)

    rig.send("order_messages", message(1))
    start_query().awaitTermination()
    rig.send(
        "order_messages", message(1), message(2, at(hours=24)), message(3, at(hours=25))
    )
    rig.run_with_crash(start_query, revenue_table)
    assert collect_tuples(revenue_table.read()) == [
        ("USD", at(), 2, Decimal("55.00"), 1, 0),
        ("USD", at(hours=25), 1, Decimal("27.50"), 0, 1),
    ]


def test_finalized_hour_is_immutable(rig):
    revenue_table = rig.table(hourly_revenue.HOURLY_REVENUE_SCHEMA)
    diverted_table = rig.table(hourly_revenue.TIMESTAMPED_ORDER_SCHEMA, "diverted")

    def start_query():
        stream = rig.stream("order_messages")
        return hourly_revenue.start_hourly_finalization(
            stream, revenue_table, diverted_table, rig.settings
        )

    rig.send("order_messages", message(1), message(2, at(hours=2), customer_time=None))
    start_query().awaitTermination()
    on_time_order = message(4, at(hours=1), customer_time=None)
    rig.send(
        "order_messages", message(1), message(3), on_time_order, message(5, at(hours=3))
    )
    rig.run_with_crash(start_query, revenue_table)
    report = hourly_revenue.build_finalization_report(revenue_table, diverted_table)
    assert collect_tuples(
        report, "hour_start", "closed", "orders", "diverted_orders"
    ) == [
        (at(), True, 1, 2),
        (at(hours=1), True, 1, 0),
        (at(hours=2), False, 1, 0),
    ]
    assert collect_tuples(diverted_table.read(), "message_id") == [(3,), (5,)]


def test_booked_and_diverted_orders_reconcile_with_hourly_totals(spark, odd_data):
    report = hourly_revenue.stream_late_order_diversion(spark, odd_data).selectExpr(
        "order_currency",
        "hour_start",
        "orders + diverted_orders",
        "revenue + diverted_revenue",
    )
    expected = run_sql(build_statement("stream_hourly_revenue"), odd_data).to_pylist()
    assert sorted(collect_tuples(report)) == sorted(
        tuple(row.values())[:4] for row in expected
    )


def test_late_reject_updates_sliding_windows(rig):
    windows = rig.table(REJECT_WINDOW_SCHEMA)

    def start_query():
        return start_reject_monitor(rig.stream("order_messages"), windows, rig.settings)

    rig.send("order_messages", *[message(1)] * 8, *[message(2, value=None)] * 2)
    start_query().awaitTermination()
    assert collect_tuples(windows.read(), "rejects", "alert") == [(2, False)] * 4
    rig.send("order_messages", *[message(3, cost_tax=None)] * 2)
    rig.run_with_crash(start_query, windows)
    assert (
        collect_tuples(windows.read(), "rejects", "top_reason", "alert")
        == [(4, "bad_cost", True)] * 4
    )


def test_late_order_merges_sessions_across_midnight(rig):
    table = rig.table(sessions.SESSION_SCHEMA)

    def start_query():
        return sessions.start_sessions(
            rig.stream("order_messages"), table, rig.settings
        )

    rig.send(
        "order_messages", message(1, at(minutes=-30), 7), message(2, at(minutes=30), 7)
    )
    start_query().awaitTermination()
    assert table.read().count() == 2
    rig.send(
        "order_messages",
        message(3, at(), 7, order_address=""),
        message(2, at(minutes=30), 7),
    )
    rig.run_with_crash(start_query, table)
    assert collect_tuples(table.read().drop("bucket")) == [
        (7, at(minutes=-30), at(minutes=30), 3, 6, 2)
    ]


def test_out_of_order_message_does_not_overwrite_latest_profile_fields(spark, rig):
    table = rig.table(profiles.PROFILE_SCHEMA)
    account = {"shopper_id": 7, "postal_address": "12 Oak St Suite 5\nSalem, OR 07301"}
    shoppers = make_dataset(spark, "shoppers", [account])

    def start_query():
        stream = rig.stream("order_messages")
        return profiles.start_profiles(stream, shoppers, table, rig.settings)

    rig.send("order_messages", message(1, at(days=1), 7, customer_ip=None))
    start_query().awaitTermination()
    rig.send("order_messages", message(2, at(), 7, order_address=""))
    rig.run_with_crash(start_query, table, "append")
    profiles_df = profiles.current_profiles(table)
    actual = collect_tuples(
        profiles_df, "orders", "first_order_at", "customer_ip", "address_on_file"
    )
    assert actual == [(2, at(), None, True)]


def test_stock_counts_apply_each_change_exactly_once(rig):
    table = rig.table(STOCK_CHANGE_SCHEMA)

    def start_query():
        streams = rig.stream("stock_messages"), rig.stream("stock_movements")
        return start_stock_counts(*streams, table, rig.settings)

    rig.send("stock_messages", stock_message(1, at(), ["a", "a"]))
    start_query().awaitTermination()
    rig.send(
        "stock_messages",
        stock_message(1, at(), ["a", "a"]),
        stock_message(2, at(), ["b"]),
    )
    rig.send("stock_movements", movement(1, "a", at(days=1), "delivery", 5))
    rig.run_with_crash(start_query, table, "append")
    changes_df = current_stock_changes(table)
    assert collect_tuples(changes_df) == [
        ("a", 2, 5, 3, at(days=1)),
        ("b", 1, 0, -1, at()),
    ]


def test_late_sale_moves_sellout_alert_earlier(spark, rig):
    table = rig.table(sellouts.SELLOUT_SCHEMA)
    counts = make_dataset(
        spark, "stock_movements", [movement(1, "a", at(), "count", 4)]
    )

    def start_query():
        stream = rig.stream("stock_messages")
        return sellouts.start_sellout_alerts(stream, counts, table, rig.settings)

    for days in ([0, 1], [5, 6, 7, 8]):
        rig.send(
            "stock_messages", *(stock_message(day, at(days=day), ["a"]) for day in days)
        )
        start_query().awaitTermination()
    assert collect_tuples(sellouts.current_alerts(table)) == [
        ("a", 4, 7, at(days=7), 4)
    ]
    rig.send("stock_messages", stock_message(9, at(days=3), ["a", "a"]))
    rig.run_with_crash(start_query, table, "append")
    assert collect_tuples(sellouts.current_alerts(table)) == [
        ("a", 4, 5, at(days=5), 4)
    ]


def test_late_match_retracts_unmatched_row(rig):
    table = rig.table(matching.MATCH_SCHEMA)

    def start_query():
        streams = rig.stream("stock_messages"), rig.stream("payment_history")
        return matching.start_matching(*streams, table, rig.settings)

    rig.send("stock_messages", stock_message(1, at(minutes=-10), [], "00420"))
    rig.send("payment_history", payment(order_id=7, written_at=at(days=30)))
    start_query().awaitTermination()
    assert collect_tuples(table.read(), "status") == [
        ("no_payment",),
        ("no_stock_update",),
    ]
    rig.send("stock_messages", stock_message(2, at(days=30), [], 7))
    rig.send("payment_history", *(payment(written_at=at(minutes=n)) for n in (5, 5, 6)))
    rig.run_with_crash(start_query, table)
    assert collect_tuples(table.read(), "status", "order_id") == [
        ("matched", 420),
        ("matched", 420),
        ("matched", 7),
        ("no_stock_update", 420),
    ]
