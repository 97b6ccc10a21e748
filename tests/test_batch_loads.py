"""Tests for batch load jobs: the data they write and whether they are safe to rerun."""

import json
from dataclasses import replace
from datetime import date

import pytest

from orderloom.operators.delivery import OrderRules, compute_sink_totals
from orderloom.plans.customers.address_history import (
    ADDRESS_VERSION_SCHEMA,
    merge_orders,
)
from orderloom.plans.orders.backfill import backfill, summarise_sinks_by_day
from orderloom.plans.orders.loading import (
    load_payments,
    quarantine_rejects,
    rejected_orders,
)
from orderloom.plans.orders.publishing import assemble_orders, encode_order_messages
from orderloom.plans.orders.redrive import redrive, reject_redrive
from orderloom.plans.payments.history import (
    PAYMENT_HISTORY_SCHEMA,
    open_history_tables,
    import_history,
    read_history,
)
from orderloom.plans.payments.upkeep import compact, erase
from orderloom.schemas import TIMESTAMPED_PAYMENT_SCHEMA, PAYMENT_ROUTES
from orderloom.sources.sinks import OrderSinks, PaymentTables
from orderloom.sources.table import Table
from orderloom.streaming.payments import KEYED_PAYMENT_SCHEMA
from orderloom.streaming.recovery import FailingSink
from tests.samples import (
    archived,
    at,
    cart,
    make_dataset,
    message,
    payment,
    collect_tuples,
)

USD, EUR, GBP = PAYMENT_ROUTES.values()


@pytest.fixture
def root(tmp_path):
    return str(tmp_path)


def test_all_payment_tables_are_created_with_the_same_schema(spark, root):
    load_payments(
        make_dataset(spark, "order_messages", [message(1)]),
        PaymentTables.under(spark, root),
    )
    usd_df, eur_df, gbp_df = (
        spark.read.parquet(f"{root}/{name}") for name in (USD, EUR, GBP)
    )
    assert usd_df.schema == eur_df.schema == gbp_df.schema
    assert (usd_df.count(), eur_df.count(), gbp_df.count()) == (1, 0, 0)


def test_route_to_unknown_table_raises():
    with pytest.raises(ValueError, match="unknown tables"):
        PaymentTables({}, {"USD": "nowhere"})


def test_reloading_a_day_overwrites_only_that_day(spark, root):
    history_df = make_dataset(
        spark, "payment_history", [payment(written_at=at(days=1))]
    )
    import_history(history_df, open_history_tables(spark, root))
    initial_rows = [
        message(1),
        message(2, at(days=1)),
        message(3, at(days=1), cost_tax=None),
    ]
    backfill(
        make_dataset(spark, "order_messages", initial_rows),
        OrderSinks.under(spark, root),
        step_rows=1,
    )

    corrected_rows = [
        message(i, at(days=d), order_currency="EUR") for i, d in enumerate((0, 1, 1, 2))
    ]
    day = date(2024, 7, 2)
    backfill(
        make_dataset(spark, "order_messages", corrected_rows),
        OrderSinks.under(spark, root),
        day,
        day,
    )
    assert set(
        collect_tuples(
            summarise_sinks_by_day(spark, root), "sink", "origin", "day", "records"
        )
    ) == {
        (USD, "existing", day, 1),
        (USD, "backfill", date(2024, 7, 1), 1),
        ("stock_updates", "backfill", date(2024, 7, 1), 1),
        (EUR, "backfill", day, 2),
        ("stock_updates", "backfill", day, 2),
    }


def test_backfill_applies_configured_order_rules(spark, root):
    messages_df = make_dataset(
        spark, "order_messages", [message(1), message(2, order_address="")]
    )
    sinks = OrderSinks.under(spark, root)
    backfill(
        messages_df,
        sinks,
        rules=OrderRules(anchored_addresses=True, stock_per_item=True),
    )
    totals = collect_tuples(compute_sink_totals(sinks), "sink", "records")
    assert totals == [("rejects", 1), ("stock_updates", 2), (USD, 1)]


@pytest.fixture
def quarantined(spark, root):
    messages = [
        message(1),
        message(2, cost_tax="2.50", cost_shipping="005"),
        message(2, cost_tax="2.50", cost_shipping="005"),
        message(
            3,
            order_address="USNS Rivera,FPO AA 34001",
            order_currency="JPY",
            cost_tax=1e1,
        ),
        message(4, cost_tax="2.5", customer_name="Cher"),
        message(5, cost_tax="2.5", cost_shipping=None),
        message(6, order_address="12 Oak St"),
        message(7, order_items=cart("1", price="3")),
        *(
            message(8 + i, cost_tax=tax)
            for i, tax in enumerate(["-1", "1.", "1e2", "null", True])
        ),
    ]
    sinks = OrderSinks.under(spark, root)
    quarantine_rejects(make_dataset(spark, "order_messages", messages), sinks.rejects)
    return sinks


EXPECTED_AFTER_REDRIVE = [("rejects", 9), ("stock_updates", 2), (USD, 1)]


def test_redrive_delivers_recovered_messages_exactly_once(quarantined):
    null_fields = [None] * 5
    assert sorted(collect_tuples(redrive(quarantined))) == [
        (2, "bad_json", "recovered", "00420", "USD", "Salem", "07301", 27.5),
        (3, "bad_address", "recovered", "00420", "JPY", "FPO", "34001", 35.0),
        (4, "bad_json", "bad_name", *null_fields),
        (5, "bad_json", "bad_cost", *null_fields),
        (6, "bad_address", "bad_address", *null_fields),
        *(
            (message_id, "bad_json", "bad_json", *null_fields)
            for message_id in range(7, 13)
        ),
    ]
    assert redrive(quarantined).filter("outcome = 'recovered'").isEmpty()
    assert (
        collect_tuples(compute_sink_totals(quarantined), "sink", "records")
        == EXPECTED_AFTER_REDRIVE
    )


def test_interrupted_redrive_completes_on_retry(spark, root, quarantined):
    tables = quarantined.payments.tables
    failing_tables = PaymentTables(
        {**tables, USD: FailingSink(tables[USD], good_batches=0)}
    )
    with pytest.raises(OSError):
        redrive(replace(quarantined, payments=failing_tables))
    sinks = OrderSinks.under(spark, root)
    redrive(sinks)
    assert (
        collect_tuples(compute_sink_totals(sinks), "sink", "records")
        == EXPECTED_AFTER_REDRIVE
    )


def test_redrive_reports_each_stored_reject_once(spark, odd_data):
    rejects_df = (
        rejected_orders(spark, odd_data)
        .select("message_id", "reject_reason")
        .distinct()
    )
    assert collect_tuples(
        reject_redrive(spark, odd_data), "message_id", "first_reason"
    ) == collect_tuples(rejects_df)


def test_redrive_does_not_deduplicate_messages_with_null_ids(spark, root):
    sinks = OrderSinks.under(spark, root)
    messages_df = make_dataset(
        spark, "order_messages", [message(None, None, cost_tax="2.5")] * 2
    )
    quarantine_rejects(messages_df, sinks.rejects)
    redrive(sinks)
    assert collect_tuples(compute_sink_totals(sinks), "sink", "records") == [
        ("stock_updates", 2),
        (USD, 2),
    ]


@pytest.mark.parametrize(
    "imported_as",
    [PAYMENT_HISTORY_SCHEMA, TIMESTAMPED_PAYMENT_SCHEMA],
    ids=["kept", "dated"],
)
def test_compaction_is_idempotent(spark, root, imported_as):
    history = [payment(), payment(written_at=at(days=40)), payment(cost_total=1.0)]
    import_tables = PaymentTables.under(spark, root, schema=imported_as)
    import_history(make_dataset(spark, "payment_history", history), import_tables)
    tables = open_history_tables(spark, root)
    for _ in range(2):
        compact(tables)
        compacted_rows = collect_tuples(
            read_history(tables), "cost_total", "written_at", "copies"
        )
        assert compacted_rows == [(1.0, at(), 1), (27.5, at(), 2)]


def test_compaction_scans_history_once_and_does_not_deduplicate_erased_rows(
    spark, root, written_plans
):
    tables = open_history_tables(spark, root, {"USD": USD})
    base_row = payment(order_id=None, order_address=None, customer_first_name=None)
    states = [(None, None), (2, False), (1, True), (1, True), (3, True)]
    rows = [
        {**base_row, "copies": copies, "erased": erased} for copies, erased in states
    ]
    tables.tables[USD].append(
        spark.createDataFrame(rows, PAYMENT_HISTORY_SCHEMA), None, "history-2024-07"
    )
    compact(tables)
    compacted_rows = collect_tuples(read_history(tables), "copies", "erased")
    assert compacted_rows == [(1, True), (1, True), (3, False), (3, True)]
    assert written_plans[-1].count("FileScan") == 1


def test_compaction_merges_streamed_files_and_preserves_rows_and_labels(spark, root):
    tables = PaymentTables.under(spark, root, {"USD": USD})
    messages_df = make_dataset(spark, "order_messages", [message(1), message(1)])
    for label in ("first", "second"):
        load_payments(messages_df, tables, label)
    compact(open_history_tables(spark, root))
    load_payments(messages_df, tables, "second")
    assert tables.read().count() == 4
    assert len(tables.read().inputFiles()) == 1


@pytest.fixture
def requests(spark):
    shopper = {
        "shopper_id": 1,
        "customer_name": "INES varro",
        "erase_requested_at": at(),
    }
    return make_dataset(spark, "shoppers", [shopper])


def test_erasure_removes_pii_from_all_files(spark, tmp_path, root, requests):
    history = [
        payment(),
        payment(),
        payment(customer_first_name="Omar", written_at=at(days=40)),
    ]
    tables = open_history_tables(spark, root)
    import_history(make_dataset(spark, "payment_history", history), tables)
    assert erase(tables, requests) == []

    files = sorted(map(str, tmp_path.rglob("*.parquet")))
    rows_on_disk = collect_tuples(
        spark.read.parquet(*files), "customer_first_name", "cost_total", "erased"
    )
    assert rows_on_disk == [
        ("Omar", 27.5, False),
        (None, 27.5, True),
        (None, 27.5, True),
    ]
    erase(tables, requests)
    assert sorted(map(str, tmp_path.rglob("*.parquet"))) == files
    compact(tables)
    assert read_history(tables).count() == 3


def test_erasure_covers_streamed_rows_and_returns_superseded_paths(
    spark, root, requests
):
    load_payments(
        make_dataset(spark, "order_messages", [message(1)]),
        PaymentTables.under(spark, root),
    )
    superseded_paths = erase(open_history_tables(spark, root), requests)
    stored_df = PaymentTables.under(spark, root).read()
    assert collect_tuples(stored_df, "customer_first_name", "cost_total") == [
        (None, 27.5)
    ]
    assert collect_tuples(
        spark.read.parquet(*superseded_paths), "customer_first_name"
    ) == [("Ines",)]


def test_erasure_preserves_message_ids_in_keyed_tables(spark, root, requests):
    tables = PaymentTables.under(spark, root, schema=KEYED_PAYMENT_SCHEMA)
    tables.tables[USD].append(
        spark.createDataFrame([payment(message_id=5)], KEYED_PAYMENT_SCHEMA)
    )
    assert erase(tables, requests) == []
    assert collect_tuples(tables.read(), "message_id", "customer_ip") == [(5, None)]


@pytest.mark.parametrize(
    "batches",
    [
        pytest.param([[0, 1, 2], [3, 4], [3, 4], [5, 6, 7], range(8)], id="repeated"),
        pytest.param([[0, 1, 6], [7], [2, 3, 4, 5]], id="late"),
    ],
)
def test_incremental_address_merge_matches_full_rebuild(spark, root, batches):
    orders = [
        archived(i, at(days=i // 2), order_address=a) for i, a in enumerate("AABBBAAC")
    ]
    other_customer_orders = [
        archived(-i, customer_name="Omar Lind", order_address=str(i)) for i in (1, 2)
    ]
    history_table = Table(spark, root, ADDRESS_VERSION_SCHEMA)
    seen_orders = {}
    for indices in batches:
        batch = [orders[i] for i in indices] + (
            [] if seen_orders else other_customer_orders
        )
        seen_orders.update({row["archive_id"]: row for row in batch})
        archive_df = make_dataset(spark, "order_archive", list(seen_orders.values()))
        merge_orders(
            history_table, make_dataset(spark, "order_archive", batch), archive_df
        )
    assert collect_tuples(history_table.read().drop("customer_name", "last_order")) == [
        (1, "2", at(), at(), 1),
        (1, "A", at(), at(days=1), 2),
        (2, "1", at(), None, 1),
        (2, "B", at(days=1), at(days=2), 3),
        (3, "A", at(days=2), at(days=3), 2),
        (4, "C", at(days=3), None, 1),
    ]


def test_encoded_orders_round_trip(spark, odd_data):
    orders = [
        row.asDict(recursive=True) for row in assemble_orders(spark, odd_data).collect()
    ]
    encoded = dict(encode_order_messages(spark, odd_data).collect())
    assert not any("\n" in value or "\r" in value for value in encoded.values())
    assert {key: json.loads(value) for key, value in encoded.items()} == {
        order.pop("checkout_id"): order for order in orders
    }
