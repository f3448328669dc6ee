"""Column expressions shared by the reports and quality checks."""

from profilelake.functions.expressions import (
    EXACT_DECIMAL,
    any_positive,
    exact_mean,
    exact_sum,
    message,
    money_text,
    ratio,
    round_half_up,
)

__all__ = [
    "EXACT_DECIMAL",
    "any_positive",
    "exact_mean",
    "exact_sum",
    "message",
    "money_text",
    "ratio",
    "round_half_up",
]
