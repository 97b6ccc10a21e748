"""Run the order stream as a long-running service with a configurable source and sinks.

The configuration is a mapping, usually loaded from JSON::

    {
      "source": {"format": "kafka", "options": {"subscribe": "orders", ...}},
      "stock_updates": {"format": "kafka", "options": {"topic": "stock-updates", ...}},
      "payment_tables": {"usd_order_payment_history": {"table": "shop.usd_payments"}, ...},
      "rejects": {"folder": "hdfs:///shop/rejects"},
      "routes": {"USD": "usd_order_payment_history", ...},
      "rules": {"anchored_addresses": true, "stock_per_item": true},
      "checkpoint": "hdfs:///shop/progress",
      "interval": "10 seconds"
    }

Any sink may be a ``folder``, a catalog ``table``, or a connector ``format`` with ``options``.
``routes``, ``rules`` and ``interval`` are optional. The source also accepts the ``columns``,
``schema`` and ``load_day`` arguments of ``MessageSource``.
"""

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.delivery import OrderRules, compute_sink_totals
from orderloom.schemas import (
    OUTGOING_MESSAGE_SCHEMA,
    PAYMENT_SCHEMA,
    PAYMENT_ROUTES,
    REJECT_SCHEMA,
)
from orderloom.session import new_scratch_path
from orderloom.sources.connectors import CatalogSink, ConnectorSink, MessageSource
from orderloom.sources.replay import stream_path
from orderloom.sources.sinks import UNROUTED, OrderSinks, PaymentTables, Sink
from orderloom.sources.table import Table
from orderloom.streaming.fanout import start_fanout
from orderloom.streaming.runner import StreamSettings


def open_configured_sinks(spark: SparkSession, config: Mapping[str, Any]) -> OrderSinks:
    """Open the sinks defined in ``config``."""

    def create_sink(
        spec: Mapping[str, Any], schema: str, file_format: str = "parquet"
    ) -> Sink:
        if "folder" in spec:
            return Table(spark, spec["folder"], schema, file_format)
        if "table" in spec:
            return CatalogSink(spark, spec["table"], schema)
        if "format" in spec:
            return ConnectorSink(spark, spec["format"], schema, spec.get("options", {}))
        raise ValueError(
            f"A sink needs a folder, a table or a format, not {sorted(spec)}"
        )

    tables = {
        name: create_sink(
            spec,
            (
                f"{PAYMENT_SCHEMA}, order_currency string"
                if name == UNROUTED
                else PAYMENT_SCHEMA
            ),
        )
        for name, spec in config["payment_tables"].items()
    }
    return OrderSinks(
        stock_updates=create_sink(
            config["stock_updates"], OUTGOING_MESSAGE_SCHEMA, "text"
        ),
        payments=PaymentTables(tables, config.get("routes", PAYMENT_ROUTES)),
        rejects=create_sink(config["rejects"], REJECT_SCHEMA),
    )


def start_relay(spark: SparkSession, config: Mapping[str, Any]) -> StreamingQuery:
    """Start the order stream with the configured source and sinks. It runs until stopped."""
    source_config = dict(config["source"])
    if "load_day" in source_config:
        source_config["load_day"] = date.fromisoformat(source_config["load_day"])
    messages = MessageSource(source_config.pop("format"), **source_config).read_stream(
        spark
    )
    rules = OrderRules(**config.get("rules", {}))
    settings = StreamSettings(
        config["checkpoint"], config.get("interval", "10 seconds")
    )
    return start_fanout(messages, open_configured_sinks(spark, config), settings, rules)


def broker_order_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the relay with file connectors in place of the message broker and the data warehouse.

    The query is stopped once it has processed all stored messages. Returns control totals per
    sink.
    """
    root = new_scratch_path(spark, "relay")

    def build_file_sink_spec(name: str, file_format: str = "parquet") -> dict[str, Any]:
        return {"format": file_format, "options": {"path": f"{root}/{name}"}}

    source_options = {"path": stream_path(data_dir, "order_messages")}
    config = {
        "source": {"format": "parquet", "options": source_options},
        "stock_updates": build_file_sink_spec("stock_updates", "text"),
        "payment_tables": {
            name: build_file_sink_spec(name) for name in PAYMENT_ROUTES.values()
        },
        "rejects": build_file_sink_spec("rejects"),
        "checkpoint": f"{root}/progress",
        "interval": "100 milliseconds",
    }
    query = start_relay(spark, config)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return compute_sink_totals(open_configured_sinks(spark, config))
