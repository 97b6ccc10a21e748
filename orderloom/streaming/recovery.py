"""A failure recovery test: crash the order stream between two sink writes, then restart it.

Run it on a new cluster or file system before relying on the stream's exactly-once delivery there.
"""

from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.delivery import compute_sink_totals
from orderloom.session import new_scratch_path
from orderloom.sources.replay import replay_dataset
from orderloom.sources.sinks import OrderSinks, Sink
from orderloom.streaming.fanout import start_fanout
from orderloom.streaming.runner import StreamSettings


class FailingSink:
    """A sink wrapper that raises ``OSError`` after writing ``good_batches`` batches."""

    def __init__(self, sink: Sink, good_batches: int):
        self._sink = sink
        self._batches_left = good_batches
        self.failed = False

    def append(self, df: DataFrame, label: str | None = None) -> None:
        if self._batches_left == 0:
            self.failed = True
            raise OSError("Sink outage staged by the restart drill")
        self._batches_left -= 1
        self._sink.append(df, label)


def run_restart_scenario(
    messages: DataFrame, sinks: OrderSinks, checkpoint: str
) -> None:
    """Fail the second batch, restart and run to completion, then restart again with no new input.

    The failure is injected into the rejects sink, after that batch's stock updates are written.
    """
    settings = StreamSettings(checkpoint)
    failing_sink = FailingSink(sinks.rejects, good_batches=1)
    try:
        start_fanout(
            messages, replace(sinks, rejects=failing_sink), settings
        ).awaitTermination()
    except StreamingQueryException:
        if not failing_sink.failed:
            raise
    else:
        raise ValueError("The drill needs a stream of at least two batches")
    start_fanout(messages, sinks, settings).awaitTermination()
    start_fanout(messages, sinks, settings).awaitTermination()


def streaming_fanout_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the restart scenario on the stored messages and return control totals per sink."""
    sinks = OrderSinks.under(spark, new_scratch_path(spark, "restart-drill"))
    messages = replay_dataset(spark, data_dir, "order_messages")
    run_restart_scenario(messages, sinks, new_scratch_path(spark, "progress"))
    return compute_sink_totals(sinks)
