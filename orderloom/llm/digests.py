"""Compute digests of texts that are too large for one value and are stored as one row per part."""

import hashlib
from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom.llm.tasks import Batches, in_slices


def digest_parts(parts: DataFrame, key: str, text_cols: Sequence[str]) -> DataFrame:
    """Return one row per ``key``, with SHA-256 hex digests of ``text_cols`` and the rest summed.

    Values are hashed in ``part`` order; only the key may be null. Partial SHA-256 digests cannot be
    merged, so all parts of a key stream through one task, which holds a few in memory at a time.
    """
    schema = parts.drop("part").schema
    sum_cols = [name for name in schema.names if name not in (key, *text_cols)]

    def digest_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in in_slices(batches, text_cols[0])
            for row in batch.to_pylist()
        )
        for key_value, group in groupby(rows, itemgetter(key)):
            hashes, totals = {
                name: hashlib.sha256() for name in text_cols
            }, dict.fromkeys(sum_cols, 0)
            for part in group:
                for name in text_cols:
                    hashes[name].update(part[name].encode())
                for name in sum_cols:
                    totals[name] += part[name]
            row = {
                key: key_value,
                **totals,
                **{name: hashes[name].hexdigest() for name in text_cols},
            }
            yield pa.RecordBatch.from_pylist([row], to_arrow_schema(schema))

    return (
        parts.repartition(key)
        .sortWithinPartitions(key, "part")
        .mapInArrow(digest_partition, schema)
    )
