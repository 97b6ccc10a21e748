"""Helpers for starting streaming queries that write through ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderloom.session import scratch_scope, new_scratch_path
from orderloom.sources.table import Table


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint location and trigger for a streaming query.

    With an ``interval`` such as ``"30 seconds"`` the query runs until it is stopped. Without one
    it processes all available data and terminates.
    """

    checkpoint: str
    interval: str | None = None

    @classmethod
    def for_one_run(cls, spark: SparkSession) -> "StreamSettings":
        """Return settings with a fresh checkpoint and an ``availableNow`` trigger."""
        return cls(new_scratch_path(spark, "progress"))

    def state_table(self, name: str, template_df: DataFrame) -> Table:
        """Open a state table under the checkpoint directory, with the schema of ``template_df``."""
        schema = ", ".join(
            f"{column} {data_type}" for column, data_type in template_df.dtypes
        )
        path = f"{self.checkpoint}/tables/{name}"
        return Table(template_df.sparkSession, path, schema, sole_writer=True)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = stream.writeStream.option("checkpointLocation", self.checkpoint)
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer.trigger(availableNow=True)


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler(batch_df, label)`` for every micro-batch.

    The label is an idempotency key made of the checkpoint's query id and the batch id. A replayed
    batch gets the same label, and a query with a new checkpoint never reuses one.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if not query_id:
            raise RuntimeError(
                "The query id is not visible; leave PYSPARK_PIN_THREAD switched on"
            )
        with scratch_scope():
            batch_handler(batch_df, f"{query_id}.{batch_id}")

    return (
        settings.writer(stream)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )
