"""Column builders shared by the operators: all are Spark SQL expressions."""

from cellgrid.functions.columns import (
    exact_long,
    interval_from_micros,
    norm3,
    normalize_text,
    parse_instant,
)

__all__ = ["exact_long", "interval_from_micros", "norm3", "normalize_text", "parse_instant"]
