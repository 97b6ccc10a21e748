"""Column expressions for IPv4 addresses in dotted-decimal notation."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring_index, when

from orderloom.functions.text import get_split_part

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"


def is_ipv4(text: Column) -> Column:
    """Return true for exactly four dot-separated octets of 1-3 digits, each at most 255."""
    return text.rlike(rf"\A{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z")


def ipv4_number(text: Column) -> Column:
    """Convert an IPv4 address to an integer, or return null if it is invalid."""
    shifted_octets = (
        get_split_part(text, ".", n).try_cast("bigint") * 256 ** (4 - n)
        for n in (1, 2, 3, 4)
    )
    return when(is_ipv4(text), sum(shifted_octets))


def ipv4_network(text: Column) -> Column:
    """Return the /24 network address (last octet set to 0), or null if the input is invalid."""
    return when(is_ipv4(text), concat(substring_index(text, ".", 3), lit(".0")))
