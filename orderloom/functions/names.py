"""Column expressions for parsing and normalizing customer names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

from orderloom.functions.text import fold_to_ascii, get_split_part
from orderloom.schemas import NAME_FIELDS

# Titles and suffixes, which do not help identify a person.
_HONORIFICS = [
    "mr",
    "mrs",
    "ms",
    "miss",
    "mx",
    "dr",
    "prof",
    "jr",
    "sr",
    "ii",
    "iii",
    "md",
    "phd",
]


def name_ok(name: Column) -> Column:
    """Return true if the name contains a space (U+0020) to split on. Never returns null."""
    return coalesce(name.contains(" "), lit(False))


def split_full_name(name: Column) -> dict[str, Column]:
    """Split a name on single spaces into first and last name; both null if it has no space.

    Only the first two parts are used, so ``Mary Ann Lee`` gives ``Mary`` and ``Ann``.
    """
    return {
        field: when(name_ok(name), get_split_part(name, " ", position))
        for position, field in enumerate(NAME_FIELDS, start=1)
    }


def normalize_name(name: Column) -> Column:
    """Lowercase a name, collapse repeated spaces and trim leading and trailing spaces."""
    return trim(regexp_replace(lower(name), " {2,}", " "))


def tokenize_name(name: Column) -> Column:
    """Return a name's distinct ASCII-folded tokens, without honorifics, symbols or whitespace."""
    tokens = regexp_extract_all(
        fold_to_ascii(name), lit(r"[\p{L}\p{N}][\p{L}\p{N}\p{M}'-]*"), 0
    )
    return array_except(tokens, lit(_HONORIFICS))
