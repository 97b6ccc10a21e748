"""Message sources and external sinks backed by Spark data source connectors."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, shiftleft
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from orderloom.functions.times import day_start_literal, to_utc_ntz
from orderloom.sources.datasets import SCHEMAS

# Micro-batch size limits, used unless the options set one. Any backlog carries to later batches.
FILE_BATCH_LIMIT = {"maxBytesPerTrigger": str(16 << 30)}
KAFKA_BATCH_LIMIT = {"maxOffsetsPerTrigger": "50000000"}

_DELIVERY_SCHEMA = SCHEMAS["order_messages"]


@dataclass(frozen=True)
class MessageSource:
    """An order message source for any Spark connector, configured by format and ``options``.

    The output columns are ``message_id``, ``publish_time``, ``shopper_id`` and binary ``value``.
    ``columns`` maps each to a SQL expression over the source columns, for example
    ``{"value": "unbase64(data)"}``. Unmapped columns default to the source column of the same name,
    or null. ``kafka`` needs no mapping, and for ``parquet``, ``schema`` defaults to the stored
    message schema. If ``load_day`` is set, a null ``publish_time`` becomes the start of that day.
    """

    source_format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    columns: Mapping[str, str] = field(default_factory=dict)
    schema: str | None = None
    load_day: date | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.read)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        default_limit = (
            KAFKA_BATCH_LIMIT if self.source_format == "kafka" else FILE_BATCH_LIMIT
        )
        has_limit = any(name.lower().endswith("pertrigger") for name in self.options)
        return self._load(
            spark.readStream.options(**({} if has_limit else default_limit))
        )

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        if schema := self.schema or (
            self.source_format == "parquet" and _DELIVERY_SCHEMA
        ):
            reader = reader.schema(schema)
        df = reader.format(self.source_format).options(**self.options).load()
        if self.source_format == "kafka":
            df = messages_from_kafka(df)
        messages = _cast_to_delivery_schema(df, self.columns)
        if not self.load_day:
            return messages
        publish_time = coalesce("publish_time", day_start_literal(self.load_day))
        return messages.withColumn("publish_time", publish_time)


def messages_from_kafka(records: DataFrame) -> DataFrame:
    """Convert one topic's records to messages. The id packs the partition above a 48-bit offset."""
    return records.select(
        (shiftleft(col("partition").cast("bigint"), 48) + col("offset")).alias(
            "message_id"
        ),
        to_utc_ntz(col("timestamp")).alias("publish_time"),
        col("key").cast("string").try_cast("bigint").alias("shopper_id"),
        "value",
    )


@dataclass(frozen=True)
class ConnectorSink:
    """A topic or warehouse table accessed through a Spark connector, such as ``kafka``.

    Delivery is at least once: batch labels are not tracked, so a replayed batch is written again.
    Connectors used for payments must support nested columns.
    """

    spark: SparkSession
    sink_format: str
    schema: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        writer = _select_schema_columns(df, self.schema).write.options(**self.options)
        writer.save(format=self.sink_format, mode="append")

    def read(self) -> DataFrame:
        df = self.spark.read.options(**self.options).load(format=self.sink_format)
        return _select_schema_columns(df, self.schema)


@dataclass(frozen=True)
class CatalogSink:
    """A table in the session catalog, created on first write. Delivery is at least once."""

    spark: SparkSession
    name: str
    schema: str

    def append(self, df: DataFrame, label: str | None = None) -> None:
        _select_schema_columns(df, self.schema).write.saveAsTable(
            self.name, mode="append"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name)


def _cast_to_delivery_schema(
    df: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    types = {
        column.name: column.dataType for column in StructType.fromDDL(_DELIVERY_SCHEMA)
    }
    if unknown_columns := sorted(column_mapping.keys() - types.keys()):
        raise ValueError(f"Messages have no columns {unknown_columns}")
    df = df.withColumns(
        {name: expr(sql_expr) for name, sql_expr in column_mapping.items()}
    )
    if "value" not in df.columns:
        raise ValueError(f"Map one of the columns {df.columns} to value")
    exprs = {name: col(name) if name in df.columns else lit(None) for name in types}
    if ("publish_time", "timestamp") in df.dtypes:
        exprs["publish_time"] = to_utc_ntz(exprs["publish_time"])
    return df.select(*(exprs[name].cast(types[name]).alias(name) for name in types))


def _select_schema_columns(df: DataFrame, schema: str) -> DataFrame:
    return df.select(*StructType.fromDDL(schema).names)
