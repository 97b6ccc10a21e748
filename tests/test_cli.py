"""End-to-end CLI tests, from argument parsing to output files."""

from pathlib import Path

import pytest

from orderloom.cli import ERASURE_INCOMPLETE, main
from orderloom.operators.delivery import compute_sink_totals
from orderloom.plans.orders.publishing import assemble_orders
from orderloom.sources.datasets import dataset_path, read_dataset
from orderloom.sources.replay import stream_dataset
from orderloom.sources.sinks import OrderSinks, PaymentTables
from orderloom.streaming.payments import KEYED_PAYMENT_SCHEMA, start_payment_merge
from orderloom.streaming.runner import StreamSettings
from tests.samples import at, make_dataset, message, payment, collect_tuples


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["jobs"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert "streaming_fanout" in descriptions
    assert all(description.endswith(".") for description in descriptions.values())
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in descriptions if f"`{name}`" not in jobs_doc] == []


def test_unknown_job_is_rejected(small_data):
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--data", small_data])


def test_run_writes_the_result(spark, small_data, tmp_path):
    output_dir = str(tmp_path / "totals")
    main(["run", "order_cost_total", "--data", small_data, "--output", output_dir])
    archive_df = read_dataset(spark, small_data, "order_archive")
    assert spark.read.parquet(output_dir).count() == archive_df.count()


def test_publish_then_stream(spark, small_data, tmp_path):
    feed_dir, sinks_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("feed", "sinks", "progress")
    )
    main(["publish", "--data", small_data, "--output", feed_dir])
    source_args = ["--messages", feed_dir, "--format", "text"]
    main(["stream", *source_args, "--sinks", sinks_dir, "--checkpoint", checkpoint_dir])
    record_counts = dict(
        collect_tuples(
            compute_sink_totals(OrderSinks.under(spark, sinks_dir)), "sink", "records"
        )
    )
    published_count = assemble_orders(spark, small_data).count()
    assert (
        record_counts["stock_updates"] + record_counts.get("rejects", 0)
        == published_count
    )


def test_erasing_backfilled_payments_prints_superseded_paths(
    spark, odd_data, tmp_path, capsys
):
    sink_args = ["--sinks", str(tmp_path)]
    messages_path = dataset_path(odd_data, "order_messages")
    main(
        [
            "backfill",
            "--messages",
            messages_path,
            "--last-day",
            "2024-07-02",
            *sink_args,
        ]
    )
    assert capsys.readouterr().out == "Loaded 2 day(s)\n"

    assert main(["erase", "--data", odd_data, *sink_args]) == ERASURE_INCOMPLETE
    erase_output = capsys.readouterr().out
    main(["superseded", *sink_args])
    assert erase_output and capsys.readouterr().out == erase_output


def test_publish_through_a_connector_then_backfill_twice(
    spark, small_data, tmp_path, capsys
):
    topic_dir = str(tmp_path / "topic")
    sinks_dir = tmp_path / "sinks"
    main(
        [
            "publish",
            "--data",
            small_data,
            "--format",
            "text",
            "--option",
            f"path={topic_dir}",
        ]
    )
    source_args = [
        "--messages",
        topic_dir,
        "--format",
        "text",
        "--load-day",
        "2024-07-15",
    ]
    for _ in range(2):
        main(["backfill", *source_args, "--sinks", str(sinks_dir)])
        summary, *superseded_paths = capsys.readouterr().out.splitlines()
    assert summary == "Loaded 1 day(s)" and any(
        "stock_updates" in path for path in superseded_paths
    )

    live_paths = (
        max((sinks_dir / "stock_updates" / "_live").glob("*.list"))
        .read_text()
        .splitlines()
    )
    reject_count = OrderSinks.under(spark, str(sinks_dir)).rejects.read().count()
    assert (
        spark.read.text(live_paths).count() + reject_count
        == assemble_orders(spark, small_data).count()
    )


def test_payment_tables_stay_consistent_across_import_merge_compact_and_erase(
    spark, tmp_path
):
    data_dir = str(tmp_path / "data")
    sinks_dir = str(tmp_path / "sinks")
    datasets = {
        "payment_history": [payment(), payment()],
        "order_messages": [message(1), message(2, customer_name="Omar Lind")],
        "shoppers": [
            {"shopper_id": 1, "customer_name": "Ines Varro", "erase_requested_at": at()}
        ],
    }
    for name, rows in datasets.items():
        make_dataset(spark, name, rows).write.parquet(dataset_path(data_dir, name))

    def run_merge():
        tables = PaymentTables.under(spark, sinks_dir, schema=KEYED_PAYMENT_SCHEMA)
        messages_df = stream_dataset(spark, data_dir, "order_messages")
        start_payment_merge(
            messages_df, tables, StreamSettings.for_one_run(spark)
        ).awaitTermination()
        return collect_tuples(tables.read(), "message_id", "customer_first_name")

    main(["import-history", "--data", data_dir, "--sinks", sinks_dir])
    assert run_merge() == [(1, "Ines"), (2, "Omar"), (None, "Ines"), (None, "Ines")]
    main(["compact", "--sinks", sinks_dir])
    main(["erase", "--data", data_dir, "--sinks", sinks_dir])
    main(["compact", "--sinks", sinks_dir])
    assert run_merge() == [(1, None), (2, "Omar"), (None, None)]
