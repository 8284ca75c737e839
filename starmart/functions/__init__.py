"""Column -> Column helpers, all built from Spark SQL expressions (no Python UDFs)."""

from starmart.functions.dates import (
    date_from_key,
    date_key,
    is_weekend,
    month_name,
)
from starmart.functions.numeric import line_amount, money, money_sum, round_half_even
from starmart.functions.randomness import uniform
from starmart.functions.text import strip_text, title_case

__all__ = [
    "date_from_key",
    "date_key",
    "is_weekend",
    "line_amount",
    "money",
    "money_sum",
    "month_name",
    "round_half_even",
    "strip_text",
    "title_case",
    "uniform",
]
