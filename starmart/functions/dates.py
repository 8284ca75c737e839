"""Calendar helpers on ``DateType`` columns and ``yyyyMMdd`` integer keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: Column | str) -> Column:
    """Integer ``yyyyMMdd`` key of a date."""
    return F.date_format(_col(c), "yyyyMMdd").cast("int")


def date_from_key(c: Column | str) -> Column:
    """Date of a ``yyyyMMdd`` key; a key that is not a real day gives NULL."""
    return F.try_to_date(_col(c).cast("string"), "yyyyMMdd")


def month_name(c: Column | str) -> Column:
    """Full English month name."""
    return F.date_format(_col(c), "MMMM")


def is_weekend(c: Column | str) -> Column:
    """True on Saturday and Sunday (``weekday`` numbers Monday 0)."""
    return F.weekday(_col(c)).isin(5, 6)
