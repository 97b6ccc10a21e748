"""Test how often the payment merge scans a micro-batch and how it handles edge cases."""

import pytest
from pyspark.errors import StreamingQueryException

from orderloom.session import configured
from orderloom.sources.sinks import PaymentTables
from orderloom.streaming.payments import KEYED_PAYMENT_SCHEMA, start_payment_merge
from tests.samples import at, message, collect_tuples
from tests.test_streams import StreamHarness

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def rig(spark, tmp_path, monkeypatch):
    return StreamHarness(spark, tmp_path, monkeypatch)


def merge(rig, *batch):
    routes = {"USD": "usd", "USA": "usd", "EUR": "eur", "GBP": "gbp"}
    tables = PaymentTables.under(
        rig.spark, str(rig.folder), routes, KEYED_PAYMENT_SCHEMA
    )
    rig.send("order_messages", *batch)
    start_payment_merge(
        rig.stream("order_messages"), tables, rig.settings
    ).awaitTermination()
    return tables


def test_single_collect_finds_hourly_partitions_for_each_table(spark, rig, monkeypatch):
    df_class, collect_calls = type(spark.range(0)), []
    collect = df_class.collect
    monkeypatch.setattr(
        df_class, "collect", lambda df: collect_calls.append(df) or collect(df)
    )
    currencies = enumerate(["USD", "USA", "EUR", "JPY", None])
    tables = merge(
        rig, *(message(n, at(hours=n), order_currency=code) for n, code in currencies)
    )
    assert [len(table.partitions()) for table in tables.tables.values()] == [2, 1, 0]
    assert len(collect_calls) == 1


def test_only_routed_payments_require_a_timestamp(rig):
    tables = merge(
        rig, message(1, None, order_currency="JPY"), message(2, None, value=None)
    )
    assert collect_tuples(tables.read()) == []
    with pytest.raises(StreamingQueryException, match="Every row needs a value"):
        merge(rig, message(3, None))


@pytest.mark.parametrize(("threshold", "narrowed"), [("10m", True), ("-1", False)])
def test_stored_ids_are_semi_joined_only_when_batch_can_be_broadcast(
    spark, rig, written_plans, threshold, narrowed
):
    with configured(spark, {BROADCAST_THRESHOLD_KEY: threshold}):
        for ids in ([1, 1, None], [1, 2, 2, None, None]):
            tables = merge(rig, *map(message, ids))
    assert collect_tuples(tables.read(), "message_id") == [(1,), (2,), (None,), (None,)]
    assert ("LeftSemi" in written_plans[-1]) == narrowed
