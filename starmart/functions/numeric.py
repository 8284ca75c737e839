"""Rounding and money arithmetic.

Money is summed as ``decimal(38,6)``: the total is then exact and does not depend on how rows
are split across tasks, which a double sum does.  Six places are kept because rebuilt sale
amounts are not rounded to cents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(28,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, scale: int = 2) -> Column:
    """Round a double to ``scale`` places, ties to even on the scaled value (1.015 -> 1.01)."""
    factor = float(10**scale)
    return F.rint(_col(c) * F.lit(factor)) / F.lit(factor)


def money(c: Column | str) -> Column:
    """A double amount as an exact decimal with six places."""
    return _col(c).cast(MONEY_TYPE)


def money_sum(c: Column | str, rounded: bool = False, empty_as_zero: bool = True) -> Column:
    """Exact sum of amounts, NULLs skipped, returned as double.

    ``empty_as_zero`` turns the sum of no values into 0; ``rounded`` rounds the exact total to
    cents, ties to even.
    """
    total = F.sum(money(c))
    if empty_as_zero:
        total = F.coalesce(total, F.lit(0).cast("decimal(38,6)"))
    if rounded:
        return F.bround(total, 2).cast("double")
    return total.cast("double")


def line_amount(quantity: Column | str, price: Column | str, discount: Column | str) -> Column:
    """quantity x price x (1 - discount), rounded half to even at two places."""
    return round_half_even(_col(quantity) * _col(price) * (F.lit(1.0) - _col(discount)))
