"""Test that a batch replayed after a crash is processed only for sinks that have not written it."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from orderloom.sources.sinks import OrderSinks
from orderloom.streaming.fanout import start_fanout
from orderloom.streaming.recovery import FailingSink
from tests.samples import message, collect_tuples
from tests.test_streams import StreamHarness


@pytest.mark.parametrize("failing", ["rejects", "stock_updates"])
def test_replayed_batch_is_cached_and_fully_enriched_only_for_multiple_pending_sinks(
    spark, tmp_path, monkeypatch, written_plans, failing
):
    harness = StreamHarness(spark, tmp_path, monkeypatch)
    sinks = OrderSinks.under(spark, str(tmp_path))
    # Synthetic edge cases: duplicate deliveries and null or empty payloads.
    edge_cases = [message(1), message(None, None, value=None), message(2, value=b"")]
    harness.send(
        "order_messages", *edge_cases, *edge_cases, message(3, order_address=None)
    )
    faulty_sinks = replace(
        sinks, **{failing: FailingSink(getattr(sinks, failing), good_batches=0)}
    )
    with pytest.raises(StreamingQueryException, match="Sink outage"):
        start_fanout(
            harness.stream("order_messages"), faulty_sinks, harness.settings
        ).awaitTermination()
    written_plans.clear()
    start_fanout(
        harness.stream("order_messages"), sinks, harness.settings
    ).awaitTermination()

    rejects = collect_tuples(sinks.rejects.read(), "message_id", "reject_reason")
    assert rejects == [
        *[(2, "bad_json")] * 2,
        (3, "bad_address"),
        *[(None, "bad_json")] * 2,
    ]
    assert (
        len(collect_tuples(sinks.stock_updates.read()))
        == len(collect_tuples(sinks.payments.read()))
        == 2
    )
    for fragment in ("InMemoryTableScan", "order_street_name"):
        assert any(fragment in plan for plan in written_plans) == (
            failing == "stock_updates"
        )
