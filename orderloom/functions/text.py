"""Column expressions for splitting and trimming strings and converting digit strings."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    greatest,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
    when,
)

# Matches any character except Unicode whitespace (separators and whitespace control characters).
_NON_WHITESPACE_PATTERN = r"[^\t-\r\x1c-\x1f\x85\p{Z}]"

# ASCII equivalents of lowercase letters with a stroke, which have no Unicode decomposition.
_STROKED_LETTER_MAP = {"đ": "d", "ł": "l", "ø": "o"}
_ACCENTED_LATIN = range(0xDF, 0x180)
_FULLWIDTH_DIGITS = range(0xFF10, 0xFF1A)


def get_split_part(text: Column, separator: str, position: int) -> Column:
    """Return the part at the 1-based ``position``. The part must exist but may be empty."""
    prefix = substring_index(text, separator, position)
    return prefix if position == 1 else substring_index(prefix, separator, -1)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only U+0020."""
    return regexp_extract(
        text, f"(?s){_NON_WHITESPACE_PATTERN}(?:.*{_NON_WHITESPACE_PATTERN})?", 0
    )


def is_digits(text: Column) -> Column:
    """Return true if the string is non-empty and contains only ASCII digits."""
    return text.rlike(r"\A[0-9]+\z")


def digits_to_long(text: Column) -> Column:
    """Parse ASCII digits as a long, returning null for other input or on 64-bit overflow."""
    return when(is_digits(text), text.try_cast("bigint"))


def zero_pad(digits: Column, width: int) -> Column:
    """Left-pad with zeros to at least ``width``, without truncating longer strings."""
    return lpad(digits, greatest(length(digits), lit(width)), "0")


def fold_to_ascii(text: Column) -> Column:
    """Lowercase text, strip diacritics from Latin letters and convert fullwidth digits to ASCII."""
    ascii_map = dict(_STROKED_LETTER_MAP)
    for character in map(chr, (*_ACCENTED_LATIN, *_FULLWIDTH_DIGITS)):
        base = unicodedata.normalize("NFKD", character)[0]
        if base.isascii() and not base.isupper():
            ascii_map[character] = base
    without_marks = regexp_replace(lower(text), r"\p{InCombiningDiacriticalMarks}", "")
    return translate(without_marks, "".join(ascii_map), "".join(ascii_map.values()))
