"""Merge micro-batches into tables for streams that accept arbitrarily late data.

Without a watermark, Spark's state store could never evict a key. These jobs keep their state in
tables instead, partitioned so that each batch's I/O scales with the batch, not the full history.
"""

import uuid
from bisect import bisect
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    get,
    lit,
    pmod,
    substring_index,
    transform,
)
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.times import time_slot
from orderloom.operators.joins import hint_shuffle_if_large, union_by_name
from orderloom.session import cached
from orderloom.sources.table import (
    PARTITION_COLUMN,
    Table,
    partition_sizes,
    partition_values,
)
from orderloom.streaming.runner import StreamSettings, start_foreach_batch

HOUR = timedelta(hours=1)

_SPAN_PREFIX = "hours_"
# An hour with at least this fraction of its batch, or this many rows, gets its own partition.
_SPARSE_HOUR_FRACTION = 1 / 8
_ROWS_OF_A_FULL_HOUR = 50_000
_NUM_KEY_BUCKETS = 1024
_DELTAS_PER_MERGE = 8


@dataclass(frozen=True)
class LedgerBatch:
    """The ``rows`` that one batch appended to a ledger, and the sorted ``hours`` the batch covers.

    ``size`` is the batch's input row count, including rows that were already in the ledger.
    """

    rows: DataFrame
    hours: list[int]
    label: str
    size: int


@dataclass(frozen=True)
class Ledger:
    """A table of timestamped rows, partitioned by write and by hour since the Unix epoch.

    To avoid small files, sparse hours (such as those of late-arriving rows) share a partition
    named after their hour range. Partitions created by other writers are ignored.
    """

    table: Table
    time: Column | str = "publish_time"
    order: Sequence[str] = ()

    def add(self, df: DataFrame, label: str) -> LedgerBatch:
        """Append all rows. Replaying a ``label`` writes nothing and returns the same batch."""
        return self._append(df, partition_sizes(df, self._hour()), label)

    def add_unseen(
        self,
        messages: DataFrame,
        label: str,
        hourly_counts: dict[int, int] | None = None,
        prefilter: bool = True,
    ) -> LedgerBatch:
        """Deduplicate by ``message_id`` and append the messages not already in the ledger.

        Redelivered messages keep their timestamp, so only this batch's hours are scanned. Pass
        ``hourly_counts`` if the hourly ``partition_sizes`` of ``messages`` are already known. With
        ``prefilter``, stored ids are first semi-joined to the batch, at the cost of rereading it.
        """
        if hourly_counts is None:
            hourly_counts = partition_sizes(messages, self._hour())
        # Semi-joining the stored ids to the batch lets Spark broadcast a small batch, whereas an
        # anti-join against all stored ids would shuffle them. A large batch uses a shuffle join.
        existing_ids = self.during(hourly_counts).select("message_id")
        batch_size = sum(hourly_counts.values())
        if prefilter:
            batch_ids = hint_shuffle_if_large(
                messages.select("message_id").distinct(), batch_size
            )
            existing_ids = existing_ids.join(batch_ids, "message_id", "left_semi")
        existing_ids = hint_shuffle_if_large(
            existing_ids, batch_size if prefilter else None
        )
        new_messages = messages.dropDuplicates(["message_id"]).join(
            existing_ids, "message_id", "left_anti"
        )
        return self._append(new_messages, hourly_counts, label)

    def during(self, hours: Collection[int]) -> DataFrame:
        """Read the rows in ``hours`` with ``PARTITION_COLUMN``. May include intervening hours."""
        hours = sorted(hours)
        df = self._read(
            lambda first, last: bisect(hours, first - 1) < bisect(hours, last)
        )
        if hours and isinstance(self.time, str) and self.time in self.table.columns:
            return df.filter(
                col(self.time).between(
                    _hour_to_timestamp(hours[0]), _hour_to_timestamp(hours[-1] + 1)
                )
            )
        return df

    def since(self, hour: int) -> DataFrame:
        """Read rows from ``hour`` onward with ``PARTITION_COLUMN``. May include earlier rows."""
        return self._read(lambda _, last: last >= hour)

    def revise(
        self,
        stale_rows: DataFrame,
        drop_stale: Callable[[DataFrame], DataFrame],
        new_rows: DataFrame,
        label: str,
    ) -> None:
        """Atomically delete ``stale_rows`` and insert ``new_rows``.

        Only partitions containing a stale row are rewritten, by applying ``drop_stale`` to them.
        ``new_rows`` is read twice, so it should be materialized.
        """
        partitioned = new_rows.withColumn(
            PARTITION_COLUMN, self._place(partition_sizes(new_rows, self._hour()))
        )
        partition_col = col(PARTITION_COLUMN)
        affected_partitions = partition_values(stale_rows, partition_col)
        self.table.rewrite(
            lambda df: union_by_name([drop_stale(df), partitioned]),
            affected_partitions,
            label,
            partition_col,
            self.order,
        )

    def merge_small_files(self) -> None:
        """Compact partitions from different writes that cover the same hour range."""
        partitions_by_span: dict[str, list[str]] = {}
        for name in self._partitions():
            partitions_by_span.setdefault(name.rsplit("_", 1)[0], []).append(name)
        if to_compact := [
            name
            for names in partitions_by_span.values()
            if len(names) > 1
            for name in names
        ]:
            target_partition = concat(
                substring_index(PARTITION_COLUMN, "_", 3), lit(f"_{uuid.uuid4().hex}")
            )
            self.table.rewrite(
                lambda df: df, to_compact, partition=target_partition, order=self.order
            )

    def _partitions(self) -> list[str]:
        return [
            name for name in self.table.partitions() if name.startswith(_SPAN_PREFIX)
        ]

    def _hour(self) -> Column:
        return time_slot(
            col(self.time) if isinstance(self.time, str) else self.time, HOUR
        )

    def _append(
        self, df: DataFrame, hourly_counts: dict[int, int], label: str
    ) -> LedgerBatch:
        if hourly_counts:
            self.table.append(df, label, self._place(hourly_counts), self.order)
        return LedgerBatch(
            self.table.read(label=label),
            list(hourly_counts),
            label,
            sum(hourly_counts.values()),
        )

    def _place(self, hourly_counts: dict[int, int]) -> Column:
        """Build the expression that assigns each row a new partition, given row counts per hour."""
        spans = _group_hours_into_spans(hourly_counts)
        write_id = uuid.uuid4().hex[:12]
        names = lit(
            [f"{_SPAN_PREFIX}{first}_{last}_{write_id}" for first, last in spans]
        )
        span_ends = lit([last for _, last in spans]).cast("array<bigint>")
        earlier_ends = transform(
            array(self._hour()),
            lambda hour: F.filter(span_ends, lambda end: end < hour),
        )
        return get(names.cast("array<string>"), F.size(earlier_ends[0]))

    def _read(self, span_filter: Callable[[int, int], bool]) -> DataFrame:
        names = [
            name
            for name in self._partitions()
            if span_filter(*map(int, name.split("_")[1:3]))
        ]
        return self.table.read(names, with_partition=True)


@dataclass(frozen=True)
class IncrementalAggregate:
    """A per-key aggregate, stored as one delta per batch and merged on read.

    ``combine`` reduces rows to one per key and must be associative and commutative. Every eight
    deltas at one level are compacted into one at the next level, so write and read amplification
    are both logarithmic.
    """

    table: Table
    combine: Callable[[DataFrame], DataFrame]
    order: Sequence[str] = ()

    def add(self, changes: DataFrame, label: str) -> None:
        """Apply a batch's ``changes``. Idempotent per ``label``."""
        self.table.append(self.combine(changes), label, lit(f"0-{label}"), self.order)
        for level in count():
            deltas = [
                name for name in self.table.partitions() if name.startswith(f"{level}-")
            ]
            if len(deltas) < _DELTAS_PER_MERGE:
                return
            target_partition = lit(f"{level + 1}-{label}")
            self.table.rewrite(
                self.combine, deltas, partition=target_partition, order=self.order
            )

    def read(self) -> DataFrame:
        return self.combine(self.table.read())


def open_message_ledger(messages: DataFrame, settings: StreamSettings) -> Ledger:
    """Open the ledger that a stream uses to deduplicate ``messages``."""
    return Ledger(settings.state_table("messages", messages), order=["publish_time"])


def start_deduplicated(
    messages: DataFrame,
    batch_handler: Callable[[LedgerBatch], None],
    settings: StreamSettings,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's unseen messages to ``batch_handler``."""
    ledger = open_message_ledger(messages, settings)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            deduplicated = ledger.add_unseen(batch_df, label)
        if deduplicated.hours:
            batch_handler(deduplicated)

    return start_foreach_batch(messages, process_batch, settings)


def upsert(
    table: Table,
    changes: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    partition: Column,
    label: str,
) -> None:
    """Rewrite the affected partitions, merging their rows with ``changes`` using ``combine``.

    Intended for partitions of bounded size, such as a month of hourly rows. ``changes`` is read
    twice, so it should be materialized or cached.
    """
    affected_partitions = partition_values(changes, partition.cast("string"))
    table.rewrite(
        lambda existing: combine(union_by_name([existing, changes])),
        affected_partitions,
        label,
        partition,
    )


def key_bucket(key: str) -> Column:
    """Return the hash bucket of ``key``. Sorting by it enables data skipping for small batches."""
    return pmod(F.hash(key), lit(_NUM_KEY_BUCKETS)).alias("bucket")


def build_bucket_filter(df: DataFrame) -> Column:
    """Build a scan predicate that matches the ``bucket`` values present in ``df``."""
    buckets = partition_values(df, col("bucket"))
    return expr(f"bucket IN ({', '.join(map(str, buckets)) or 'NULL'})")


def _group_hours_into_spans(hourly_counts: dict[int, int]) -> list[list[int]]:
    """Return each partition's first and last hour, merging adjacent sparse hours up to a row cap."""
    dense_threshold = min(
        sum(hourly_counts.values()) * _SPARSE_HOUR_FRACTION, _ROWS_OF_A_FULL_HOUR
    )
    spans, remaining_capacity = [], 0
    for hour, row_count in hourly_counts.items():
        if row_count < min(dense_threshold, remaining_capacity):
            spans[-1][1] = hour
        else:
            spans.append([hour, hour])
            remaining_capacity = (
                _ROWS_OF_A_FULL_HOUR if row_count < dense_threshold else 0
            )
        remaining_capacity -= row_count
    return spans


def _hour_to_timestamp(hour: int) -> Column:
    return lit((datetime(1970, 1, 1) + hour * HOUR).isoformat()).cast("timestamp_ntz")
