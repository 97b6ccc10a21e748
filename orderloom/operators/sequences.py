"""Per-key running sums, lags and forward fills that stay parallel under heavy key skew.

A window partitioned by key sends all of a key's rows to one task. Instead, rows are range
partitioned by key and sort order into evenly sized chunks, windows run per key within each chunk,
and each chunk passes a carry value to the next. Only a chunk's last key can continue into the next
chunk, so there is one carry per shuffle partition at any data size, few enough to broadcast.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    last,
    max_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from orderloom.operators.joins import lookup
from orderloom.session import materialize

_CHUNK_COL = "_chunk"


@dataclass(frozen=True)
class Sequences:
    """Rows ordered within each key. Each operation adds columns named by its keyword arguments."""

    chunks: DataFrame
    # Rows for the last key in each chunk. Carry values depend only on these rows.
    tails: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Sequences":
        """Range partition ``df`` into chunks. ``order_by`` must have no ties within a key."""
        partitioned = df.repartitionByRange(*keys, *order_by)
        # Range boundaries come from a random sample, so materialize the chunks to keep them stable.
        chunks = materialize(partitioned.withColumn(_CHUNK_COL, spark_partition_id()))
        last_keys = chunks.groupBy(_CHUNK_COL).agg(
            F.max(struct(_CHUNK_COL, *keys)).alias("last")
        )
        tails = lookup(
            chunks,
            broadcast(last_keys.select("last.*")),
            [_CHUNK_COL, *keys],
            "left_semi",
        )
        return cls(chunks, tails, keys, order_by)

    @property
    def rows(self) -> DataFrame:
        return self.chunks.drop(_CHUNK_COL)

    def running_sum(self, **values: Column) -> "Sequences":
        """Add each value's cumulative sum per key through the current row, treating nulls as 0."""
        return self._scan(
            {name: zeroifnull(value) for name, value in values.items()},
            summarise=F.sum,
            accumulate=lambda summary, window: F.sum(summary).over(
                _cumulative_window(window)
            ),
            resume=lambda value, window, carry: (
                F.sum(value).over(_cumulative_window(window)) + zeroifnull(carry)
            ),
        )

    def last_known(self, **values: Column) -> "Sequences":
        """Forward fill with the last non-null value per key, including the current row."""

        def forward_fill(value: Column, window: WindowSpec) -> Column:
            return last(value, ignorenulls=True).over(_cumulative_window(window))

        return self._scan(
            values,
            summarise=lambda value: max_by(
                value, when(value.isNotNull(), self._position())
            ),
            accumulate=forward_fill,
            resume=lambda value, window, carry: coalesce(
                forward_fill(value, window), carry
            ),
        )

    def previous(self, **values: Column) -> "Sequences":
        """Lag each value by one row within its key. The first row of a key gets null."""
        return self._scan(
            {name: struct(value.alias("value")) for name, value in values.items()},
            summarise=lambda wrapped: max_by(wrapped, self._position()),
            accumulate=lambda summary, window: summary,
            resume=lambda wrapped, window, carry: coalesce(
                lag(wrapped).over(window), carry
            ).value,
        )

    def _position(self) -> Column:
        return struct(*self.order)

    def _scan(
        self,
        values: dict[str, Column],
        summarise: Callable[[Column], Column],
        accumulate: Callable[[Column, WindowSpec], Column],
        resume: Callable[[Column, WindowSpec, Column], Column],
    ) -> "Sequences":
        """Aggregate each chunk's last key, accumulate across chunks, and carry into the next."""
        chunk_keys = [_CHUNK_COL, *self.keys]
        cross_chunk_window = Window.partitionBy(*self.keys).orderBy(_CHUNK_COL)
        chunk_window = Window.partitionBy(*chunk_keys).orderBy(*self.order)
        carry_cols = {name: f"_carry_{name}" for name in values}
        carries = (
            self.tails.groupBy(*chunk_keys)
            .agg(*(summarise(value).alias(name) for name, value in values.items()))
            .withColumns(
                {
                    carry_cols[name]: accumulate(col(name), cross_chunk_window)
                    for name in values
                }
            )
            .withColumn(_CHUNK_COL, col(_CHUNK_COL) + 1)
            .drop(*values)
        )
        output_cols = {
            name: resume(values[name], chunk_window, col(carry_cols[name]))
            for name in values
        }

        def apply_carries(df: DataFrame) -> DataFrame:
            with_carry = lookup(df, broadcast(carries), chunk_keys)
            return with_carry.withColumns(output_cols).drop(*carry_cols.values())

        return replace(
            self, chunks=apply_carries(self.chunks), tails=apply_carries(self.tails)
        )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
