"""Column expressions shared by the operators: parsing, rounding and score bins."""

from segmint.functions.parsing import amount_text_valid, order_date_valid, parse_amount, parse_order_date
from segmint.functions.rounding import round2, round_ratio_half_even
from segmint.functions.scoring import quartile_bin

__all__ = [
    "amount_text_valid",
    "order_date_valid",
    "parse_amount",
    "parse_order_date",
    "quartile_bin",
    "round2",
    "round_ratio_half_even",
]
