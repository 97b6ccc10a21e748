"""Streaming readers for stored datasets."""

import math
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from orderloom.operators.joins import lookup
from orderloom.session import new_scratch_path
from orderloom.sources.connectors import FILE_BATCH_LIMIT
from orderloom.sources.datasets import SCHEMAS, dataset_path, read_dataset
from orderloom.sources.filesystem import WITHOUT_SUCCESS_FILE, FileSystem

_ROWS_PER_FILE = 500_000


def stream_path(data_dir: str, name: str) -> str:
    """Return a dataset's path as a glob, which a file stream accepts even for a single file."""
    return dataset_path(data_dir, f"{{{name}}}")


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a whole dataset directly from its source files, in size-limited micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(**FILE_BATCH_LIMIT)
    return reader.parquet(stream_path(data_dir, name))


def replay_dataset(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batches: int = 3,
    batch_size: int = 50_000_000,
) -> DataFrame:
    """Replay a dataset in at least ``batches`` evenly sized batches of up to ``batch_size`` rows.

    Rows keep their stored order, by file name and row index. They are first copied to scratch
    storage so that batch boundaries depend only on that order, not on how the rows are distributed
    across the source files.
    """
    df = read_dataset(spark, data_dir, name)
    num_rows = max(df.count(), 1)
    batches = max(batches, math.ceil(num_rows / batch_size))
    files_per_batch = math.ceil(num_rows / batches / _ROWS_PER_FILE)
    num_files = batches * files_per_batch
    partition_id = expr(f"position * {num_files} div {num_rows}").cast("int")
    partitioned = (
        _with_row_index(df).repartitionById(num_files, partition_id).select(*df.columns)
    )
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(_write_ordered_files(partitioned))


def _with_row_index(df: DataFrame) -> DataFrame:
    """Add a zero-based global ``position``. The unpartitioned window has only one row per file."""
    with_metadata = df.select("*", "_metadata.file_path", "_metadata.row_index")
    offset = F.sum("count").over(Window.orderBy("file_path")) - col("count")
    offsets = (
        with_metadata.groupBy("file_path")
        .count()
        .select("file_path", offset.alias("earlier"))
    )
    position = col("earlier") + col("row_index")
    return lookup(with_metadata, offsets, ["file_path"]).withColumn(
        "position", position
    )


def _write_ordered_files(df: DataFrame) -> str:
    """Write one file per partition with increasing mtimes, since file streams order by mtime."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "replay")
    df.write.options(**WITHOUT_SUCCESS_FILE).parquet(path)
    fs = FileSystem(spark, path)
    now_millis = int(time.time() * 1000)
    fs.remove_at_exit(path)
    for name in fs.names(path):
        fs.set_modified(f"{path}/{name}", now_millis + 1000 * int(name.split("-")[1]))
    return path
