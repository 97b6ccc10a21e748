"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    isnotnull,
    length,
    lit,
    lower,
    octet_length,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)


def document_key() -> Column:
    """Build a document join key that works even if ``doc_id`` is null or duplicated."""
    # Match the nullability of a key read from Parquet to avoid a cast and an extra shuffle on join.
    text_hash = when(isnotnull("text"), xxhash64("text"))
    return struct("doc_id", text_hash.alias("text_hash")).alias("key")


def with_document_key(documents: DataFrame) -> DataFrame:
    """Return ``key`` and the original row, nested in ``document`` to avoid name collisions."""
    return documents.select(document_key(), struct("*").alias("document"))


def text_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(column, lit("")).cast("binary").alias("text")


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z, using the much faster ``lower`` when the text is pure ASCII."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return transform(array(value), lambda bound: body(bound))[0]
