"""File-based tables with atomic, idempotent writes.

Spark writes to a hidden staging directory, and a single rename commits the result::

    <table>/commit=<label>/part=<partition>/part-00000.parquet

A write whose label is already committed is skipped, so a replayed micro-batch adds no duplicates,
and the cost of an append is independent of the number of earlier commits. A rewrite records the
directories it replaces in a marker file inside its commit, so a failed rewrite leaves the old rows
readable. Like a streaming checkpoint, a table requires a file system with atomic renames.
"""

import re
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from orderloom.sources.filesystem import WITHOUT_SUCCESS_FILE, FileSystem

PARTITION_COLUMN = "part"
DEFAULT_PARTITION = "all"

_STAGING_PREFIX = "_staging-"
_COMMIT_PREFIX = "commit="
_REPLACES_MARKER = "_replaces"
_TARGET = "target"
_NAME_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")


class RunContext:
    """Tracks the directories created during one run. Only that run's tables update it."""

    def __init__(self):
        self._made: set[str] = set()


class Table:
    """A directory of Parquet or text files with a declared schema.

    A replaced directory is deleted only if this instance, or another in the same ``run``, created
    it. With ``sole_writer``, commits are listed once and then tracked in memory.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: str = "parquet",
        *,
        run: RunContext | None = None,
        sole_writer: bool = False,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.file_format = file_format
        self._row_type = StructType.fromDDL(schema)
        self.columns = self._row_type.fieldNames()
        self._files = FileSystem(spark, self.path)
        self._run = run or RunContext()
        self._sole_writer = sole_writer
        self._own_commits: set[str] = set()
        self._listed_commits: set[str] | None = None
        self._partition_of: dict[str, str] = {}
        self._replaced: set[str] = set()

    def partitions(self) -> list[str]:
        """List the partitions that contain files."""
        return sorted(set(self._live().values()))

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the active data directories, optionally filtered by partition."""
        selected = None if partitions is None else set(partitions)
        active = self._live().items()
        return sorted(
            folder for folder, name in active if selected is None or name in selected
        )

    def read(
        self,
        partitions: Collection[str] | None = None,
        *,
        label: str | None = None,
        with_partition: bool = False,
    ) -> DataFrame:
        """Return the current rows, optionally filtered by partition or commit label."""
        prefix = f"{self._commit(label)}/" if label else ""
        df = self._load(
            [path for path in self.folders(partitions) if path.startswith(prefix)]
        )
        return df if with_partition else df.drop(PARTITION_COLUMN)

    def has(self, label: str) -> bool:
        """Return whether the write named ``label`` has been committed."""
        return self._files.exists(self._commit(label))

    def with_stored_columns(self) -> "Table":
        """Reopen this table with its schema extended by any undeclared columns in its files."""
        folders = self.folders()
        schema = StructType([*self._row_type, *self._undeclared(folders)]).toDDL()
        extended_table = Table(
            self.spark, self.path, schema, self.file_format, run=self._run
        )
        # The merged schema covers these commits, so a rewrite can skip their schema check.
        extended_table._own_commits.update(
            folder.rsplit("/", 1)[0] for folder in folders
        )
        return extended_table

    def append(
        self,
        df: DataFrame,
        label: str | None = None,
        partition: Column | str = DEFAULT_PARTITION,
        order: Sequence[str] = (),
    ) -> None:
        """Append ``df`` to ``partition``, given as a fixed name or a per-row expression.

        Each file is sorted by ``order`` to enable data skipping for filters on those columns.
        """
        if label and self.has(label):
            return
        with self._staging() as staging_dir:
            self._write(df, partition, order, staging_dir)
            self._publish(staging_dir, label)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
        label: str | None = None,
        partition: Column | str = DEFAULT_PARTITION,
        order: Sequence[str] = (),
    ) -> None:
        """Overwrite ``partitions`` (default: all) with ``transform`` applied to their rows.

        ``transform`` receives the declared columns plus ``PARTITION_COLUMN``. Raises ``ValueError``
        if the files contain undeclared columns, which would be lost. Concurrent appends are
        preserved. Rewrites of the same partition must not run concurrently.
        """
        if label and self.has(label):
            return
        old_dirs = self.folders(partitions)
        unread = set(self._partition_of.values()) - {
            self._partition_of[path] for path in old_dirs
        }
        unchecked = [
            path for path in old_dirs if path.rsplit("/", 1)[0] not in self._own_commits
        ]
        if extra_columns := self._undeclared(unchecked).names:
            raise ValueError(f"Rewrite would drop the stored columns {extra_columns}")
        with self._staging() as staging_dir:
            written = self._write(
                transform(self._load(old_dirs)), partition, order, staging_dir
            )
            if conflicts := sorted(written & unread):
                raise ValueError(
                    f"Rewrite would replace partitions it did not read: {conflicts}"
                )
            relative_paths = (path.removeprefix(f"{self.path}/") for path in old_dirs)
            self._files.write_lines(f"{staging_dir}/{_REPLACES_MARKER}", relative_paths)
            self._publish(staging_dir, label)
        for folder in self._run._made.intersection(old_dirs):
            self._files.remove(folder)
            self._run._made.discard(folder)

    def superseded(self) -> list[str]:
        """List replaced directories from other runs, which are left for their owner to delete."""
        self._live()
        return sorted(filter(self._files.exists, self._replaced))

    def unpublished(self) -> list[str]:
        """List the staging directories of in-progress or killed writes."""
        names = self._files.names(self.path)
        return [
            f"{self.path}/{name}" for name in names if name.startswith(_STAGING_PREFIX)
        ]

    def publish_folder_list(self) -> str:
        """Write a new ``folders`` manifest to ``_live`` for external readers; return its path."""
        manifest_path = (
            f"{self.path}/_live/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}.list"
        )
        self._files.write_lines(manifest_path, self.folders())
        return manifest_path

    @staticmethod
    def append_each(
        tables: Sequence["Table"],
        df: DataFrame,
        target: Column,
        label: str | None = None,
        partition: Column | str = DEFAULT_PARTITION,
    ) -> None:
        """Append each row to the table at its zero-based ``target`` index, without caching.

        Tables with the same schema, format and file system share a single write, and each then
        commits its own subdirectory of the output.
        """
        write_groups: dict[tuple, dict[int, Table]] = {}
        for index, table in enumerate(tables):
            if not (label and table.has(label)):
                group_key = (
                    table._row_type.simpleString(),
                    table.file_format,
                    table._files.uri("/"),
                )
                write_groups.setdefault(group_key, {})[index] = table
        for group in write_groups.values():
            first_table = next(iter(group.values()))
            with first_table._staging() as staging_dir:
                writer = first_table._writer(
                    df.filter(target.isin(*group)), partition, (), target
                )
                writer.save(staging_dir)
                for index, table in group.items():
                    if table._files.exists(
                        output_dir := f"{staging_dir}/{_TARGET}={index}"
                    ):
                        table._files.make_folder(table.path)
                        table._publish(output_dir, label)
                    else:
                        table.append(df.limit(0), label, partition)

    def _commit(self, label: str) -> str:
        return f"{self.path}/{_COMMIT_PREFIX}{_validate_name(label)}"

    def _live(self) -> dict[str, str]:
        """Map active directories to partitions. Commits never gain files, so list each once."""
        if self._listed_commits is None:
            self._listed_commits = set()
            for commit, names in self._files.names_within(
                self.path, _COMMIT_PREFIX
            ).items():
                self._take_in(f"{self.path}/{commit}", names)
        elif not self._sole_writer:
            for name in self._files.names(self.path):
                commit = f"{self.path}/{name}"
                if (
                    name.startswith(_COMMIT_PREFIX)
                    and commit not in self._listed_commits
                ):
                    self._take_in(commit, self._files.names(commit))
        return self._partition_of

    def _take_in(self, commit: str, names: Collection[str]) -> None:
        self._listed_commits.add(commit)
        for partition in _parse_partition_names(names):
            if (
                folder := f"{commit}/{PARTITION_COLUMN}={partition}"
            ) not in self._replaced:
                self._partition_of[folder] = partition
        if _REPLACES_MARKER in names:
            for relative_path in self._files.read_lines(f"{commit}/{_REPLACES_MARKER}"):
                self._replaced.add(f"{self.path}/{relative_path}")
                self._partition_of.pop(f"{self.path}/{relative_path}", None)

    def _load(self, folders: list[str]) -> DataFrame:
        schema = f"{self.schema}, commit string, {PARTITION_COLUMN} string"
        if not folders:
            # limit(0) tells the optimizer that the DataFrame is empty.
            return self.spark.createDataFrame([], schema).drop("commit").limit(0)
        df = self.spark.read.load(folders, self.file_format, schema, basePath=self.path)
        return df.drop("commit")

    def _undeclared(self, folders: list[str]) -> StructType:
        if not folders or self.file_format != "parquet":
            return StructType()
        stored_df = self.spark.read.parquet(
            *folders, mergeSchema=True, recursiveFileLookup=True
        )
        return StructType(
            [field for field in stored_df.schema if field.name not in self.columns]
        )

    @contextmanager
    def _staging(self) -> Iterator[str]:
        staging_dir = f"{self.path}/{_STAGING_PREFIX}{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._files.remove(staging_dir)

    def _write(
        self,
        df: DataFrame,
        partition: Column | str,
        order: Sequence[str],
        staging_dir: str,
    ) -> set[str]:
        """Stage ``df`` and return its partitions. A fixed partition gets a file even if empty."""
        subdir = (
            f"/{PARTITION_COLUMN}={_validate_name(partition)}"
            if isinstance(partition, str)
            else ""
        )
        self._writer(df, partition, order).save(staging_dir + subdir)
        return _parse_partition_names(self._files.names(staging_dir))

    def _writer(
        self,
        df: DataFrame,
        partition: Column | str,
        order: Sequence[str],
        target: Column | None = None,
    ) -> DataFrameWriter:
        is_dynamic = not isinstance(partition, str)
        partition_by = {} if target is None else {_TARGET: target}
        if partition_by or is_dynamic:
            partition_by[PARTITION_COLUMN] = lit(partition).cast("string")
        output = df.select(
            *self.columns, *(col.alias(name) for name, col in partition_by.items())
        )
        output = output.to(
            StructType([*self._row_type, *output.schema[len(self.columns) :]])
        )
        if is_dynamic:
            # Rebalance to write one file per small partition and split large ones across tasks.
            output = output.hint("rebalance", *partition_by)
        if order:
            output = output.sortWithinPartitions(*partition_by, *order)
        writer = output.write.format(self.file_format).options(**WITHOUT_SUCCESS_FILE)
        return writer.partitionBy(*partition_by) if partition_by else writer

    def _publish(self, staging_dir: str, label: str | None) -> None:
        commit = self._commit(label or uuid.uuid4().hex)
        names = self._files.names(staging_dir)
        folders = [
            f"{commit}/{PARTITION_COLUMN}={name}"
            for name in _parse_partition_names(names)
        ]
        self._files.rename(staging_dir, commit)
        self._run._made.update(folders)
        self._own_commits.add(commit)
        if self._listed_commits is not None:
            self._take_in(commit, names)


def partition_sizes(df: DataFrame, partition: Column) -> dict:
    """Count rows per partition value (such as a day or bucket), sorted by that value."""
    row_counts = dict(df.groupBy(partition).count().collect())
    if None in row_counts:
        raise ValueError(f"Every row needs a value for {partition}")
    return dict(sorted(row_counts.items()))


def partition_values(df: DataFrame, partition: Column) -> list:
    """Return the sorted distinct values of a partition expression in ``df``."""
    return list(partition_sizes(df, partition))


def _parse_partition_names(names: Collection[str]) -> set[str]:
    prefix = f"{PARTITION_COLUMN}="
    return {
        _validate_name(name.removeprefix(prefix))
        for name in names
        if name.startswith(prefix)
    }


def _validate_name(name: str) -> str:
    if not _NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"Labels and partitions hold letters, digits, '_', '.' and '-': {name!r}"
        )
    return name
