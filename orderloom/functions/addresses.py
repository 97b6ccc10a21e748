"""Two parsers that split a postal address into building number, street, city, state and ZIP.

The order stream uses the *positional* parser, so its output is what the payment tables store. The
*anchored* parser matches state and ZIP from the end and keeps any apartment or suite in the street.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring_index,
    when,
)

from orderloom.functions.text import get_split_part, strip, zero_pad
from orderloom.schemas import ADDRESS_FIELDS

_BUILDING_NUMBER_PATTERN = r"\A\p{N}++(?= |\z)"
_ANCHORED_ADDRESS_PATTERN = r"""(?sx) \A (?:
    \s*+ (?: ([0-9]++) \s++ )?      # building number
    ( (?: .* \S )? ) \s*+ ,         # street, with any unit
    \s*+ ( [^,]* [^,\s] )           # city
    (?: \s*+ , \s*+ | \s++ )
    ([A-Z]{2}) \s++                 # state
    ([0-9]{5}) (?: -[0-9]{4} )?     # ZIP, without its add-on
    \s*+
    | .*                            # an address that does not fit leaves all groups empty
) \z"""


def address_kind(address: Column) -> Column:
    """Classify an address for the positional parser as civilian, military, empty or invalid."""
    return (
        when(address.rlike(",[^,]*+,"), "civilian")
        .when(address.rlike(", [^ ]*+ [^ ]*+ "), "military")
        .when(address == "", "empty")
        .otherwise("invalid")
    )


def split_address_positional(address: Column) -> Column:
    """Split an address on its first three commas."""
    return split(address, ",", 4)


def parse_positional_parts(parts: Column, kind: Column) -> dict[str, Column]:
    """Parse the five address fields from ``split_address_positional`` and ``address_kind`` output.

    Missing fields are empty strings. All five are null for an invalid address.
    """
    candidates = zip(
        ADDRESS_FIELDS, _parse_civilian_parts(parts), _parse_military_parts(parts)
    )
    return {
        field: strip(
            when(kind == "civilian", civilian)
            .when(kind == "military", military)
            .when(kind == "empty", "")
        )
        for field, civilian, military in candidates
    }


def split_address_anchored(address: Column) -> Column:
    """Split an address into building number, city, state, ZIP and street with one regex match.

    The street comes last because it is the only field that can contain commas.
    """
    return split(
        regexp_replace(address, _ANCHORED_ADDRESS_PATTERN, "$1,$3,$4,$5,$2"), ",", 5
    )


def matches_anchored_pattern(parts: Column) -> Column:
    """Return true if ``split_address_anchored`` matched a trailing comma, city, state and ZIP."""
    return coalesce(get(parts, 1) != "", lit(False))


def parse_anchored_parts(parts: Column) -> dict[str, Column]:
    """Parse the five fields from ``split_address_anchored`` output; all null if unmatched."""
    return {
        field: when(matches_anchored_pattern(parts), get(parts, position))
        for field, position in zip(ADDRESS_FIELDS, (0, 4, 1, 2, 3))
    }


def to_single_line_address(postal_address: Column) -> Column:
    """Convert a multiline account address to the single-line format used in orders."""
    return replace(postal_address, lit("\n"), lit(", "))


def format_zip(zip_code: Column) -> Column:
    """Format an integer ZIP code as five digits, or return null if it is out of range."""
    return when(zip_code.between(0, 99999), zero_pad(zip_code.cast("string"), 5))


def _parse_civilian_parts(parts: Column) -> list[Column]:
    """Parse ``number street, city, ST 12345``. Anything after a third comma is ignored."""
    street_line, city, state_zip = (get(parts, position) for position in range(3))
    building_number = regexp_extract(street_line, _BUILDING_NUMBER_PATTERN, 0)
    street = regexp_replace(street_line, _BUILDING_NUMBER_PATTERN, "")

    # If the address starts with a comma, only the city is populated.
    state_zip = when(street_line == "", "").otherwise(state_zip)
    zip_code = substring_index(state_zip, " ", -1)
    # The state width is derived from the ZIP length. This works for " WI 06550" and misparses
    # other formats, but matches how all existing payments were written.
    state_width = (
        length(when(state_zip.endswith(" "), state_zip).otherwise(zip_code)) - 1
    )
    return [building_number, street, city, left(state_zip, state_width), zip_code]


def _parse_military_parts(parts: Column) -> list[Column]:
    """Parse ``unit, APO AE 12345``, which has no building number."""
    city_state_zip = [
        get_split_part(get(parts, 1), " ", position) for position in (2, 3, 4)
    ]
    return [lit(""), get(parts, 0), *city_state_zip]
