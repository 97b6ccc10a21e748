"""Test that table writes are atomic and idempotent, and a run deletes only folders it created."""

from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from orderloom.sources.filesystem import FileSystem
from orderloom.sources.sinks import open_message_sink
from orderloom.sources.table import Table


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), "id bigint")


def reopen_table(table):
    return Table(table.spark, table.path, table.schema)


def parity():
    return col("id") % 2


def ids(df):
    return sorted(row.id for row in df.collect())


def test_new_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == [("id", "bigint")]
    assert ids(table.read()) == []


def test_written_files_match_declared_schema(spark, table):
    source_df = spark.range(2).select(
        col("id").cast("int"), lit("x").alias("undeclared")
    )
    table.append(source_df, partition=parity())
    table.append(source_df)
    for file in table.read().inputFiles():
        assert spark.read.parquet(unquote(file)).dtypes == [("id", "bigint")]


def test_labelled_append_is_idempotent(spark, table):
    table.append(spark.range(2), "load-1")
    reopen_table(table).append(spark.range(2), "load-1")
    table.append(spark.range(1), "1")
    assert ids(table.read()) == [0, 0, 1]
    assert ids(table.read(label="1")) == [0]


def test_labelled_rewrite_is_idempotent(spark, table):
    table.append(spark.range(2))
    for _ in range(2):
        table.rewrite(lambda df: df.withColumn("id", col("id") + 10), label="add-ten")
    assert ids(table.read()) == [10, 11]


def test_rewrite_can_empty_partition_without_affecting_others(spark, table):
    table.append(spark.range(4), partition=parity())
    table.rewrite(lambda df: df.limit(0), ["1"], partition=parity())
    assert table.partitions() == ["0"]
    assert (
        ids(reopen_table(table).read()) == ids(spark.read.parquet(table.path)) == [0, 2]
    )


def test_failed_rewrite_preserves_existing_rows(spark, table):
    table.append(spark.range(4))
    with pytest.raises(PySparkException):
        table.rewrite(lambda df: df.filter(assert_true(col("id") < 3).isNull()))
    assert ids(table.read()) == ids(spark.read.parquet(table.path)) == [0, 1, 2, 3]


def test_rewrite_rejects_overwriting_unread_partitions(spark, table):
    table.append(spark.range(2), partition=parity())
    with pytest.raises(ValueError, match="did not read"):
        table.rewrite(lambda _: spark.range(2), ["0"], partition=parity())
    assert ids(table.read()) == [0, 1]


def test_rewrite_preserves_concurrent_appends(spark, table):
    def filter_with_concurrent_append(df):
        reopen_table(table).append(spark.range(7, 8))
        return df.filter("id > 0")

    table.append(spark.range(2))
    table.rewrite(filter_with_concurrent_append)
    assert ids(table.read()) == [1, 7]


def test_superseded_folders_from_previous_run_are_listed_and_retained(spark, table):
    table.append(spark.range(2))
    reopened_table = reopen_table(table)
    reopened_table.rewrite(lambda df: df.filter("id > 0"))
    assert ids(reopened_table.read()) == [1]
    assert ids(spark.read.parquet(*reopened_table.superseded())) == [0, 1]


def test_orphaned_staging_folder_is_listed_but_not_read(spark, table):
    spark.range(2).write.parquet(f"{table.path}/_staging-killed/part=all")
    table.append(spark.range(1))
    assert ids(table.read()) == ids(spark.read.parquet(table.path)) == [0]
    assert table.unpublished() == [f"{table.path}/_staging-killed"]


@pytest.mark.parametrize("name", ["../up", "a/b", "*", "a=b"])
def test_append_rejects_unsafe_label_and_partition_names(spark, table, name):
    with pytest.raises(ValueError):
        table.append(spark.range(1), label=name)
    with pytest.raises(ValueError):
        table.append(spark.range(1), partition=name)


def test_message_sink_writes_text_lines_and_accepts_empty_input(spark, tmp_path):
    sink = open_message_sink(spark, str(tmp_path))
    lines_df = spark.range(2).select(col("id").cast("string").alias("value"))
    sink.append(lines_df.limit(0))
    assert sink.read().collect() == []
    sink.append(lines_df)
    written_text = "".join(file.read_text() for file in tmp_path.rglob("*.txt"))
    assert sorted(written_text.splitlines()) == ["0", "1"]


def test_append_does_not_list_previous_commits(spark, table, monkeypatch):
    table.append(spark.range(1), "first")
    listed_paths, list_names = [], FileSystem.names
    monkeypatch.setattr(
        FileSystem,
        "names",
        lambda *args: listed_paths.append(args[1]) or list_names(*args),
    )
    monkeypatch.delattr(FileSystem, "names_within")
    for label in ("first", "second"):
        reopen_table(table).append(spark.range(1), label)
    assert listed_paths and all("_staging-" in path for path in listed_paths)


def test_rewrite_rejects_dropping_stored_columns(spark, table):
    Table(spark, table.path, "id bigint, note string").append(
        spark.sql("SELECT 1 id, 'x' note")
    )
    with pytest.raises(ValueError, match="drop the stored columns"):
        table.rewrite(lambda df: df)
    table.with_stored_columns().rewrite(lambda df: df)
    assert table.with_stored_columns().read().collect() == [(1, "x")]


def test_rewrite_inspects_only_files_with_unknown_schema(spark, table, monkeypatch):
    table.append(spark.range(1))
    reopened_table = reopen_table(table).with_stored_columns()
    table_with_note = Table(spark, table.path, "id bigint, note string")
    table_with_note.append(spark.sql("SELECT 1 id, 'x' note"), "later")
    inspected_paths = []
    find_undeclared = reopened_table._undeclared
    monkeypatch.setattr(
        reopened_table,
        "_undeclared",
        lambda paths: inspected_paths.extend(paths) or find_undeclared(paths),
    )
    with pytest.raises(ValueError, match="drop the stored columns"):
        reopened_table.rewrite(lambda df: df)
    assert inspected_paths == [f"{table.path}/commit=later/part=all"]


def test_manifest_lists_active_folders_for_external_readers(spark, table):
    table.append(spark.range(2))
    reopen_table(table).rewrite(lambda df: df)
    active_folders = Path(table.publish_folder_list()).read_text().splitlines()
    assert ids(spark.read.parquet(*active_folders)) == [0, 1]


def test_multi_table_append_is_idempotent_per_table(spark, tmp_path):
    tables = [Table(spark, str(tmp_path / name), "id bigint") for name in "abc"]
    tables[1].append(spark.range(7, 8), "load")
    Table.append_each(tables, spark.range(4), parity(), "load")
    assert [ids(spark.read.parquet(target.path)) for target in tables] == [
        [0, 2],
        [7],
        [],
    ]
    assert tables[0].unpublished() == []
