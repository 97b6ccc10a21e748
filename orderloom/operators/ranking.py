"""Top-N rows and exact percentiles per group, without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from orderloom.operators.joins import lookup
from orderloom.operators.sequences import Sequences


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark also applies the
    limit before the shuffle, so a skewed group shuffles only ``n`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def exact_percentiles(
    histogram: DataFrame, keys: Sequence[str], value_col: str, **percentiles: int
) -> DataFrame:
    """Compute exact nearest-rank percentiles of ``value_col`` for each group.

    The p-th percentile is the smallest value with at least p percent of the rows at or below it.
    ``histogram`` has one row per group and non-null value, with its frequency in ``count``.
    """
    sequences = Sequences.of(histogram, keys, [value_col])
    group_sizes = sequences.rows.groupBy(*keys).agg(F.sum("count").alias("size"))
    cumulative = lookup(
        sequences.running_sum(reached=col("count")).rows, group_sizes, keys
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("reached") * 100 >= col("size") * percent, col(value_col))
        )

    return cumulative.groupBy(*keys).agg(
        *(percentile(p).alias(name) for name, p in percentiles.items())
    )
