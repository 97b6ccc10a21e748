"""Tests that DataFrames that scale with the input are never broadcast, even if highly compressed."""

import pytest
from pyspark.sql.functions import col, count, format_string, lit

from orderloom.operators.graph import connected_components
from orderloom.plans.customers.spellings import find_preferred_spellings
from orderloom.session import configured
from orderloom.sources.table import Table
from orderloom.streaming.matching import MATCH_SCHEMA, start_matching
from orderloom.streaming.runner import StreamSettings
from tests.samples import START, archived, make_dataset, collect_tuples

# Synthetic addresses sharing a house number, too many and too dissimilar to be resolved
# by comparison with a block's top-ranked spellings alone.
STREETS = [f"1 {first * 6}{last * 6} Road" for first in "abcdefg" for last in "hijklm"]
MISSPELT_STREET = STREETS[-1].replace("Road", "Rood")


@pytest.fixture
def failing_broadcasts(spark):
    """Let Spark plan broadcasts as usual, but make each one fail."""
    with configured(spark, {"spark.sql.maxBroadcastTableSize": "1"}):
        yield


def test_spelling_matching_in_large_block_avoids_broadcast(spark, failing_broadcasts):
    rows = [
        archived(i, order_address=address)
        for i, address in enumerate([*STREETS, MISSPELT_STREET])
    ]
    variants_df = find_preferred_spellings(make_dataset(spark, "order_archive", rows))
    assert collect_tuples(variants_df) == [(MISSPELT_STREET, 1, STREETS[-1], 1)]


def test_connected_components_on_large_graph_avoids_broadcast(
    spark, failing_broadcasts
):
    edges_df = (
        spark.range(0, 120_000, 2).select("id", col("id") + 1).toDF("node", "other")
    )
    sizes_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(count("*").alias("nodes"))
    )
    assert collect_tuples(sizes_df.groupBy("nodes").count()) == [(2, 60_000)]


def test_matching_large_batches_avoids_broadcast(spark, failing_broadcasts, tmp_path):
    def make_stream(name, id_ranges, **columns):
        for id_range in id_ranges:
            batch_df = spark.range(*id_range, numPartitions=1).withColumns(columns)
            batch_df.write.parquet(str(tmp_path / name), mode="append")
        reader = spark.readStream.schema(batch_df.schema).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(str(tmp_path / name))

    id_col = col("id")
    timestamp_col = lit(START.isoformat()).cast("timestamp_ntz")
    updates_df = make_stream(
        "updates",
        [(0, 110_000), (100_000, 210_000)],
        message_id=id_col,
        publish_time=timestamp_col,
        value=format_string('{"order_id": "%d"}', id_col),
    )
    payments_df = make_stream(
        "payments",
        [(50_000, 160_000), (160_000, 270_000)],
        order_id=id_col,
        currency=lit("USD"),
        cost_total=lit(27.5),
        written_at=timestamp_col,
    )
    matches_table = Table(spark, str(tmp_path / "matches"), MATCH_SCHEMA)
    start_matching(
        updates_df, payments_df, matches_table, StreamSettings.for_one_run(spark)
    ).awaitTermination()
    assert collect_tuples(matches_table.read().groupBy("status").count()) == [
        ("matched", 160_000),
        ("no_payment", 50_000),
        ("no_stock_update", 60_000),
    ]
