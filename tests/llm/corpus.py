"""Synthetic documents for the corpus tests, including edge cases."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Names that collide with the operators' internal temporary columns.
CONFLICTING_COLUMNS = [
    "key",
    "document",
    "removed",
    "kept",
    "row",
    "word",
    "score",
    "ids",
    "count",
    "a.b",
]


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (9004, "One"),
    (9005, "Two WORDS"),
    (9006, "İSTANBUL ΟΔΟΣ e\u0301 naïve 東京\u00a0😀 it's\x00 <|endoftext|> 12,5\x1c!"),
    (9007, generate_text(7, 90)),
    (9007, generate_text(7, 90)),
    (9008, generate_text(8, 90)),
    (9008, generate_text(9, 90)),
    (None, generate_text(10, 90)),
    (None, None),
    (-5, generate_text(11, 90)),
    (9009, generate_text(12, 450_000)),
]


def documents(spark, rows) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus one column per conflicting name."""
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)


def collect_filtered_documents(df: DataFrame) -> list[tuple]:
    """Collect ``doc_id`` and ``text`` from a filter's output, asserting other columns are intact."""
    assert df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    rows = df.collect()
    assert all(list(row[2:]) == CONFLICTING_COLUMNS for row in rows)
    return sort_rows(row[:2] for row in rows)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
