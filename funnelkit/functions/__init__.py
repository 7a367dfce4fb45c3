"""Column expressions shared by the operators: code cleaning, clock arithmetic,
orderings for "latest row" choices, and report rounding."""

from funnelkit.functions.columns import (
    clean_lower,
    clean_upper,
    blank_to_null,
    hour_boundaries,
    minute_boundaries,
    pct,
    round1,
    event_order_key,
    event_sequence_key,
    elapsed_seconds,
    as_of_literal,
    is_blank,
    truncate_to_hour,
)

__all__ = [
    "clean_lower",
    "clean_upper",
    "blank_to_null",
    "hour_boundaries",
    "minute_boundaries",
    "pct",
    "round1",
    "event_order_key",
    "event_sequence_key",
    "elapsed_seconds",
    "as_of_literal",
    "is_blank",
    "truncate_to_hour",
]
