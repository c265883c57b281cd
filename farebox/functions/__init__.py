"""Column expressions shared by the operators."""

from farebox.functions.columns import (
    MONEY,
    date_lit,
    hour_start,
    money_total,
    ntz,
    pearson,
    percent_half_up,
    safe_ratio_percent,
    seconds_between,
    year_month,
)
from farebox.functions.projection import LambertConic

__all__ = [
    "MONEY",
    "LambertConic",
    "date_lit",
    "hour_start",
    "money_total",
    "ntz",
    "pearson",
    "percent_half_up",
    "safe_ratio_percent",
    "seconds_between",
    "year_month",
]
