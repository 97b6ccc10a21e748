"""Monetary expressions. Order amounts are doubles; aggregations use exact decimals.

Amounts keep 38-digit precision while being summed, compared and ranked, and are downcast once for
reporting. A value that overflows the reporting type becomes null, never 0, and its row is kept.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    bround,
    col,
    count,
    every,
    isnotnull,
    try_sum,
    when,
)

MONEY_TYPE = "decimal(38,2)"
REPORTED_MONEY_TYPE = "decimal(18,2)"


def order_total(shipping: Column, tax: Column, items: Column) -> Column:
    """Sum shipping, tax and item prices in cart order, rounded to cents. Null if any is null."""
    return bround(
        aggregate(items["price"], shipping + tax, lambda acc, price: acc + price), 2
    )


def to_money(amount: Column | str) -> Column:
    """Cast an amount to a decimal rounded to cents; null if it has more than 36 integer digits."""
    return _to_column(amount).try_cast(MONEY_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, rounding each to cents first.

    The result is independent of row order, and is null on overflow or if there are no amounts.
    """
    return when(count(to_money(amount)) == count(amount), try_sum(to_money(amount)))


def sum_subtotals(subtotal: Column | str) -> Column:
    """Sum the subtotals in a group, returning null if any subtotal is null."""
    return when(every(isnotnull(subtotal)), sum_money(subtotal))


def reported(amount: Column | str) -> Column:
    """Cast an amount to the reporting type; null if its magnitude is 10^16 or more."""
    return _to_column(amount).try_cast(REPORTED_MONEY_TYPE)


def _to_column(amount: Column | str) -> Column:
    return col(amount) if isinstance(amount, str) else amount
