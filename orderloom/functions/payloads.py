"""Strict JSON parsing and serialization for message payloads."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    from_json,
    get,
    lit,
    map_from_arrays,
    schema_of_variant,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}

# Maps the Spark type of a variant to its JSON type. All unlisted types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
    "VOID": "null",
}


def parse_json_object(payload: Column, schema_ddl: str) -> Column:
    """Parse a payload using ``schema_ddl``, a struct or map type in DDL.

    The result is null unless the payload is valid UTF-8 containing exactly one standard JSON object
    that matches the schema. ``from_json`` alone ignores anything after the first value, so the
    payload is wrapped in an array and followed by a sentinel object. The array and the sentinel use
    a key generated randomly for each plan, so a payload cannot close the envelope or forge them.

    The result is a single-row generator, so use one per ``select``, as a top-level column. This
    prevents Catalyst from duplicating the parse in every filter on a parsed field.
    """
    sentinel_key = f"_{secrets.token_hex(8)}"
    element_type = DataType.fromDDL(schema_ddl)
    is_struct = isinstance(element_type, StructType)
    if is_struct:
        element_type.add(sentinel_key, "boolean")
    envelope = from_json(
        concat(
            lit(f'{{"{sentinel_key}":['),
            _try_decode_utf8(payload),
            lit(f',{{"{sentinel_key}":true}}]}}'),
        ),
        StructType()
        .add(sentinel_key, ArrayType(element_type))
        .add("_corrupt", "string"),
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_envelope(parsed: Column) -> Column:
        body = get(parsed[sentinel_key], 0)
        sentinel = get(parsed[sentinel_key], 1)
        is_valid = parsed["_corrupt"].isNull() & sentinel[sentinel_key].isNotNull()
        return when(is_valid, body.dropFields(sentinel_key) if is_struct else body)

    return explode(transform(array(envelope), unwrap_envelope))


def to_json_object(*fields: Column | str) -> Column:
    """Serialize the fields as a single-line JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def json_type(variant: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, array, object or null."""
    type_map = map_from_arrays(lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values())))
    spark_type = coalesce(
        substring_index(schema_of_variant(variant), "<", 1), lit("VOID")
    )
    return coalesce(try_element_at(type_map, spark_type), lit("number"))


def _try_decode_utf8(payload: Column) -> Column:
    """Decode the payload to a string, or return null if it is not valid UTF-8.

    A split with limit 1 forces a decode/encode round trip, which changes only invalid bytes. On the
    JVM, this is many times faster than ``try_validate_utf8``.
    """
    text = payload.cast("string")
    return when(get(split(text, ",", 1), 0) == text, text)
