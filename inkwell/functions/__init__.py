"""Column expressions shared by the reports and jobs."""

from inkwell.functions.dates import (
    birth_matches,
    date_lit,
    hour_start,
    in_period,
    month_start,
    on_or_after,
    period_bounds,
    to_date_value,
    to_year,
)
from inkwell.functions.money import amount, value_text, whole_units, zero_if_null

__all__ = [
    "amount", "birth_matches", "date_lit", "hour_start", "in_period", "month_start", "on_or_after",
    "period_bounds", "to_date_value", "to_year", "value_text", "whole_units", "zero_if_null",
]
