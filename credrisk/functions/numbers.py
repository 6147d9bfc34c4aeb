"""Numeric text checks and missing-value handling."""

from pyspark.sql import Column, functions as F

# Optional sign, digits with an optional fraction (or a bare fraction), and an
# optional exponent: the textual forms of a finite decimal number.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
INTEGER_PATTERN = r"^[+-]?\d+$"


def present(value: Column) -> Column:
    """NULL for NaN, so that floating NaN counts as missing like NULL does."""
    return F.nanvl(value, F.lit(None).cast("double"))
