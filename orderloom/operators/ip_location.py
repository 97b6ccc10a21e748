"""Match IP addresses to their narrowest allocation block using only equi-joins.

Each block is decomposed into aligned hexadecimal prefixes, at most 30 per prefix length, and only
the narrowest block is kept for each prefix. An address has eight such prefixes, so it joins to at
most eight candidates regardless of block width, nesting or overlap.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
)

from orderloom.functions.ips import ipv4_number
from orderloom.operators.joins import lookup

_BASE = 16
_PREFIX_SPANS = [_BASE**host_digits for host_digits in range(8)]
_MAX_IPV4_ADDRESS = 2**32 - 1
_BLOCK_FIELDS = ("block_id", "country", "local_currency", "network_kind")


def geolocate_ips(df: DataFrame, ip_blocks: DataFrame) -> DataFrame:
    """Add ``ip_number`` and the matching block's id, country, local currency and network kind.

    Ties between equally narrow blocks are broken by lowest id. ``ip_number`` is null if
    ``customer_ip`` is not a valid IPv4 address, and the block fields are null if no block matches.
    """
    with_ip_number = df.withColumn("ip_number", ipv4_number(col("customer_ip")))
    ip_prefixes = (
        with_ip_number.select("ip_number")
        .distinct()
        .withColumn("span", _explode_prefix_spans())
        .withColumn("prefix", floor(col("ip_number") / col("span")))
    )
    ip_locations = (
        lookup(
            ip_prefixes, _best_block_per_prefix(ip_blocks), ["span", "prefix"], "inner"
        )
        .groupBy("ip_number")
        .agg(F.min("block").alias("block"))
        .select("ip_number", *(f"block.{name}" for name in _BLOCK_FIELDS))
    )
    return lookup(with_ip_number, ip_locations, ["ip_number"])


def _explode_prefix_spans() -> Column:
    return explode(lit(_PREFIX_SPANS).cast("array<bigint>"))


def _best_block_per_prefix(ip_blocks: DataFrame) -> DataFrame:
    start, end, span, prefix = map(col, ("start", "end", "span", "prefix"))
    width = col("last_ip").cast("decimal(20,0)") - col("first_ip")
    blocks = ip_blocks.select(
        struct(width.alias("width"), *_BLOCK_FIELDS).alias("block"),
        greatest("first_ip", lit(0)).alias("start"),
        (least("last_ip", lit(_MAX_IPV4_ADDRESS)) + 1).alias("end"),
    )

    # Only prefixes near a block's boundaries can have a parent prefix that extends outside it.
    first_prefix = ceil(start / span)
    last_prefix = floor(end / span) - 1
    boundary_prefixes = array_union(
        sequence(first_prefix, least(last_prefix, first_prefix + _BASE)),
        sequence(greatest(first_prefix, last_prefix - _BASE), last_prefix),
    )
    parent_start = (prefix - prefix % _BASE) * span
    is_parent_in_block = (parent_start >= start) & (parent_start + span * _BASE <= end)
    return (
        blocks.withColumn("span", _explode_prefix_spans())
        .filter(first_prefix <= last_prefix)
        .withColumn("prefix", explode(boundary_prefixes))
        .filter(~is_parent_in_block | (span == _PREFIX_SPANS[-1]))
        .groupBy("span", "prefix")
        .agg(F.min("block").alias("block"))
    )
