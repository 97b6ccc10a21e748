"""URL allow/block filtering by host and path rules, implemented as a sort-merge range join.

Reversing the host labels makes a rule a prefix of the keys it matches, and therefore a key range:
``example.org/es/`` becomes ``org.example#/es/``. Each URL has one key per parent domain. Keys and
rules are range-partitioned together, and a sweep in key order tracks the active, nested rules on a
stack. Neither side is broadcast, so both may be large.
"""

from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    isnull,
    least,
    length,
    lit,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring,
    when,
)

from orderloom.llm.columns import lower_ascii
from orderloom.llm.tasks import Batches
from orderloom.operators.joins import lookup, union_by_name
from orderloom.session import materialize

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Key delimiter, which cannot occur in a host or path.
_SEPARATOR = "#"
# Sorts after every valid UTF-8 byte, so it gives the upper bound of a prefix range.
_UPPER_BOUND_SENTINEL = b"\xff"
_SAMPLES_PER_RANGE = 100
_RANGE_BOUNDARY_BYTES = 512


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and the ``verdict`` for each ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest rule takes precedence; ties go to the longer
    host, then to ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` gets an empty host and path and matches no rule. Returns one
    row per input row, overwriting the four output columns if present. Rules without a host or a
    valid verdict are ignored, a null rule path matches every path, and rules are deduplicated.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    url = coalesce("url", lit(""))
    parsed = pages.drop("host", "path", "rule", "verdict").select(
        struct("*").alias("page"),
        lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    matches = _find_matching_rules(
        parsed.select("host", "path").distinct(), _canonicalize_rules(rules)
    )
    precedence = struct(length("rule"), "depth", "verdict", "rule")
    best_matches = matches.groupBy("host", "path").agg(
        F.max(precedence).alias("deciding")
    )
    verdict = coalesce("deciding.verdict", lit(default)).alias("verdict")
    joined = lookup(parsed, best_matches, ["host", "path"])
    return joined.select("page.*", "host", "path", "deciding.rule", verdict)


def _reversed_host_labels() -> Column:
    return reverse(split("host", r"\."))


def _build_sort_key(labels: Column, *columns: str) -> Column:
    return (
        concat_ws(_SEPARATOR, array_join(labels, "."), *columns)
        .cast("binary")
        .alias("key")
    )


def _canonicalize_rules(rules: DataFrame) -> DataFrame:
    """Return one row per ``key``, with the ``rule`` text, host ``depth`` and ``verdict``."""
    host = lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    rule = concat("host", "path")
    depth = size(_reversed_host_labels())
    return (
        rules.select(host.alias("host"), path.alias("path"), "verdict")
        .filter((col("host") != "") & ~rule.contains(_SEPARATOR))
        .filter(col("verdict").isin(*VERDICTS))
        .groupBy(
            _build_sort_key(_reversed_host_labels(), "path"),
            rule.alias("rule"),
            depth.alias("depth"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )


def _find_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the longest-prefix rule match for each URL and each of its parent domains."""
    max_depth = rules.agg(F.max("depth")).first()[0] or 1
    depths = explode(
        sequence(lit(1), least(size(_reversed_host_labels()), lit(max_depth)))
    )
    # Append the host to keep keys unique and avoid skewed range partitions.
    key = _build_sort_key(
        F.slice(_reversed_host_labels(), 1, col("kept")), "path", "host"
    )
    entries = materialize(
        union_by_name(
            [urls.withColumn("kept", depths).select(key, "host", "path"), rules]
        )
    )
    boundaries = _compute_range_boundaries(entries)

    @arrow_udf("int")
    def get_range_id(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, key) for key in keys.to_pylist()], pa.int32()
        )

    end_key = when(isnull("rule"), col("key")).otherwise(
        concat("key", lit(_UPPER_BOUND_SENTINEL))
    )
    return (
        entries.withColumn(
            "range", explode(sequence(get_range_id("key"), get_range_id(end_key)))
        )
        .repartitionById(len(boundaries) + 1, "range")
        .sortWithinPartitions("key", isnull("rule"))
        .mapInArrow(
            _sweep_prefix_matches,
            "host string, path string, rule string, depth long, verdict string",
        )
    )


def _compute_range_boundaries(entries: DataFrame) -> list[bytes]:
    """Sample boundary keys that split the entries into one balanced range per shuffle partition."""
    sample_size = (
        int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _SAMPLES_PER_RANGE
    )
    sample = entries.sample(min(sample_size / max(entries.count(), 1), 1.0), seed=0)
    keys = sample.select(substring("key", 1, _RANGE_BOUNDARY_BYTES)).collect()
    return sorted(bytes(key) for (key,) in keys)[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _sweep_prefix_matches(batches: Batches) -> Batches:
    active_rules: list[dict] = []
    for batch in batches:
        matches = []
        for entry in batch.to_pylist():
            while active_rules and not entry["key"].startswith(active_rules[-1]["key"]):
                active_rules.pop()
            if entry["rule"] is not None:
                active_rules.append(entry)
            elif active_rules:
                matches.append(
                    active_rules[-1] | {"host": entry["host"], "path": entry["path"]}
                )
        if matches:
            columns = ["host", "path", "rule", "depth", "verdict"]
            yield pa.RecordBatch.from_pylist(matches).select(columns)
