"""Exact money arithmetic.

Amounts arrive as doubles, whose sum depends on the order of addition and therefore on
partitioning. Summing integer cents gives the same total on every run and every cluster.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitlens.functions.columns import ColumnOrName, as_column, coalesce_zero


def cents(amount: ColumnOrName) -> Column:
    """Convert a dollar amount to integer cents."""
    return F.rint(as_column(amount) * 100).cast("long")


def dollars(amount_in_cents: ColumnOrName) -> Column:
    """Convert integer cents to a dollar amount."""
    return as_column(amount_in_cents) / 100


def sum_cents(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``amount`` in cents over the rows matching ``where``; return null if none has an amount."""
    amount_in_cents = cents(amount)
    return F.sum(amount_in_cents if where is None else F.when(where, amount_in_cents))


def sum_dollars(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum dollar amounts exactly to the cent; return null if no row has an amount."""
    return dollars(sum_cents(amount, where))


def total_dollars(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum dollar amounts exactly to the cent; return 0 if no row has an amount."""
    return dollars(coalesce_zero(sum_cents(amount, where)))
