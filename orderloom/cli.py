"""Order processing and order analytics on Spark."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from orderloom.jobs import find_jobs
from orderloom.operators.delivery import OrderRules
from orderloom.plans.orders.backfill import backfill
from orderloom.plans.orders.publishing import publish_orders, read_shop
from orderloom.plans.orders.redrive import redrive
from orderloom.plans.payments.history import open_history_tables, import_history
from orderloom.plans.payments.upkeep import compact, erase
from orderloom.schemas import OUTGOING_MESSAGE_SCHEMA, PAYMENT_ROUTES
from orderloom.session import build_session
from orderloom.sources.connectors import ConnectorSink, MessageSource
from orderloom.sources.datasets import read_dataset
from orderloom.sources.sinks import OrderSinks, PaymentTables, open_message_sink
from orderloom.sources.table import Table
from orderloom.streaming.fanout import start_fanout
from orderloom.streaming.relay import start_relay
from orderloom.streaming.runner import StreamSettings

# Exit code for an erasure that leaves superseded folders for the table owner to delete.
ERASURE_INCOMPLETE = 3


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    return args.command(args) or 0


def _list_jobs(args: argparse.Namespace) -> None:
    """List the jobs available to the run command."""
    for name, job in find_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    """Run a job on stored datasets, and show its result or write it as Parquet."""
    result = find_jobs()[args.job](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _stream(args: argparse.Namespace) -> None:
    """Stream orders from a message source to file-based sinks."""
    spark = build_session()
    messages = _build_source(args).read_stream(spark)
    sinks = _build_sinks(spark, args)
    settings = StreamSettings(args.checkpoint, args.interval)
    start_fanout(messages, sinks, settings, _build_rules(args)).awaitTermination()


def _run_stream(args: argparse.Namespace) -> None:
    """Stream orders continuously between the endpoints defined in a JSON config file."""
    start_relay(
        build_session(), json.loads(args.config.read_text("utf-8"))
    ).awaitTermination()


def _run_backfill(args: argparse.Namespace) -> None:
    """Load stored messages into the sinks, replacing any earlier backfill of the same days."""
    spark = build_session()
    messages = _build_source(args).read(spark)
    sinks = _build_sinks(spark, args)
    days = backfill(messages, sinks, args.first_day, args.last_day, _build_rules(args))
    print(f"Loaded {len(days)} day(s)")
    _report_superseded_folders(spark, args)


def _publish(args: argparse.Namespace) -> None:
    """Publish the relational order history to a message folder or through a connector."""
    spark = build_session()
    if args.format:
        destination = ConnectorSink(
            spark, args.format, OUTGOING_MESSAGE_SCHEMA, dict(args.option)
        )
    else:
        destination = open_message_sink(spark, args.output)
    publish_orders(**read_shop(spark, args.data), destination=destination)


def _run_redrive(args: argparse.Namespace) -> None:
    """Redrive quarantined orders that pass the relaxed validation rules."""
    spark = build_session()
    outcomes = redrive(_build_sinks(spark, args), args.stock_per_item)
    outcomes.groupBy("first_reason", "outcome").count().show()
    _report_superseded_folders(spark, args)


def _import_history(args: argparse.Namespace) -> None:
    """Run a one-time import of legacy payments into the payment tables."""
    spark = build_session()
    import_history(
        read_dataset(spark, args.data, "payment_history"),
        _build_payment_tables(spark, args),
    )


def _compact_tables(args: argparse.Namespace) -> None:
    """Deduplicate retried writes in the imported payments and compact the stream's small files."""
    spark = build_session()
    compact(_build_payment_tables(spark, args))
    _report_superseded_folders(spark, args)


def _erase_personal_data(args: argparse.Namespace) -> int:
    """Redact personal data in the payment tables for shoppers who requested erasure."""
    spark = build_session()
    superseded_folders = erase(
        _build_payment_tables(spark, args), read_dataset(spark, args.data, "shoppers")
    )
    if not superseded_folders:
        return 0
    _publish_folder_lists(_get_all_tables(spark, args))
    print(
        "To finish the erasure, remove these folders while no job is writing:",
        file=sys.stderr,
    )
    print("\n".join(superseded_folders))
    return ERASURE_INCOMPLETE


def _list_superseded_folders(args: argparse.Namespace) -> None:
    """List superseded sink folders, which are no longer read and can be deleted."""
    for table in _get_all_tables(build_session(), args):
        for folder in table.superseded():
            print(folder)


def _live(args: argparse.Namespace) -> None:
    """Write each sink's manifest of live folders for external readers and print its path."""
    for manifest_path in _publish_folder_lists(_get_all_tables(build_session(), args)):
        print(manifest_path)


def _report_superseded_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = _get_all_tables(spark, args)
    if superseded_folders := [
        folder for table in tables for folder in table.superseded()
    ]:
        _publish_folder_lists(tables)
        print(
            "Until these folders are removed, outside readers must go by _live:",
            file=sys.stderr,
        )
        print("\n".join(superseded_folders))


def _publish_folder_lists(tables: list[Table]) -> list[str]:
    tables_in_use = (table for table in tables if table.folders() or table.superseded())
    return [table.publish_folder_list() for table in tables_in_use]


def _get_all_tables(spark: SparkSession, args: argparse.Namespace) -> list[Table]:
    sinks = OrderSinks.under(spark, args.sinks, _build_payment_tables(spark, args))
    return [sinks.stock_updates, *sinks.payments.tables.values(), sinks.rejects]


def _build_source(args: argparse.Namespace) -> MessageSource:
    file_options = (
        {"path": args.messages, "recursiveFileLookup": "true"} if args.messages else {}
    )
    options = file_options | dict(args.option)
    return MessageSource(
        args.format, options, dict(args.column), args.schema, args.load_day
    )


def _build_rules(args: argparse.Namespace) -> OrderRules:
    return OrderRules(args.anchored_addresses, args.stock_per_item)


def _build_routes(args: argparse.Namespace) -> dict[str, str]:
    return {**PAYMENT_ROUTES, **dict(args.route)}


def _build_payment_tables(
    spark: SparkSession, args: argparse.Namespace
) -> PaymentTables:
    return open_history_tables(spark, args.sinks, _build_routes(args))


def _build_sinks(spark: SparkSession, args: argparse.Namespace) -> OrderSinks:
    tables = PaymentTables.under(
        spark, args.sinks, _build_routes(args), keep_unrouted=args.keep_unrouted
    )
    return OrderSinks.under(spark, args.sinks, tables)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    kv_kwargs = {"type": _parse_key_value, "action": "append", "default": []}

    data_parser = argparse.ArgumentParser(add_help=False)
    data_parser.add_argument("--data", required=True, help="folder of stored datasets")

    sink_parser = argparse.ArgumentParser(add_help=False)
    sink_parser.add_argument(
        "--sinks", required=True, help="folder that holds all sinks"
    )
    sink_parser.add_argument(
        "--route", metavar="CURRENCY=TABLE", help="a further route", **kv_kwargs
    )
    sink_parser.add_argument(
        "--keep-unrouted", action="store_true", help="store other currencies too"
    )
    sink_parser.add_argument(
        "--stock-per-item", action="store_true", help="one stock update per item"
    )

    source_parser = argparse.ArgumentParser(add_help=False)
    source_parser.add_argument(
        "--messages", help="folder of message files, for a file format"
    )
    source_parser.add_argument(
        "--format", default="parquet", help="any source format that Spark has"
    )
    source_parser.add_argument(
        "--schema", help="the feed's columns as DDL, if the format needs them"
    )
    source_parser.add_argument(
        "--column", metavar="NAME=SQL", help="a column mapping", **kv_kwargs
    )
    source_parser.add_argument(
        "--load-day", type=date.fromisoformat, help="the day of undated messages"
    )
    source_parser.add_argument(
        "--option", metavar="NAME=VALUE", help="a reader option", **kv_kwargs
    )
    source_parser.add_argument(
        "--anchored-addresses", action="store_true", help="keep units in streets"
    )

    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("jobs", _list_jobs)
    run_parser = add_command("run", _run, data_parser)
    run_parser.add_argument("job", choices=find_jobs(), metavar="job")
    run_parser.add_argument("--output", help="a new folder for the result")
    stream_parser = add_command("stream", _stream, source_parser, sink_parser)
    stream_parser.add_argument(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )
    stream_parser.add_argument(
        "--interval", help="such as '30 seconds'; without it, stop when caught up"
    )
    add_command("relay", _run_stream).add_argument("config", type=Path)
    backfill_parser = add_command("backfill", _run_backfill, source_parser, sink_parser)
    backfill_parser.add_argument("--first-day", type=date.fromisoformat)
    backfill_parser.add_argument("--last-day", type=date.fromisoformat)
    publish_parser = add_command("publish", _publish, data_parser)
    publish_parser.add_argument(
        "--option", metavar="NAME=VALUE", help="a connector option", **kv_kwargs
    )
    destination_group = publish_parser.add_mutually_exclusive_group(required=True)
    destination_group.add_argument("--output", help="a message folder")
    destination_group.add_argument("--format", help="a connector, such as kafka")
    add_command("redrive", _run_redrive, sink_parser)
    add_command("import-history", _import_history, data_parser, sink_parser)
    add_command("compact", _compact_tables, sink_parser)
    add_command("erase", _erase_personal_data, data_parser, sink_parser)
    add_command("superseded", _list_superseded_folders, sink_parser)
    add_command("live", _live, sink_parser)
    return parser
