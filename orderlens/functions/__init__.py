"""Column expressions shared by the reports (all built-in, JVM-side)."""

from orderlens.functions.columns import (
    city_key,
    days_between,
    month_before,
    month_label,
    month_start,
    round_money,
    strip_accents,
    trim_spaces_tabs,
)

__all__ = [
    "city_key",
    "days_between",
    "month_before",
    "month_label",
    "month_start",
    "round_money",
    "strip_accents",
    "trim_spaces_tabs",
]
