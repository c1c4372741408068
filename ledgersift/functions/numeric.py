"""Numeric expressions shared by features, models and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgersift.functions.expressions import long_expression, quoted

# Floating-point sums differ in their low-order bits between runs. Round to this many decimals
# before comparing, ranking or training so that equal amounts compare equal.
ROUNDING_DECIMALS = 6


def _round_sql(value_sql: str, decimals: int) -> str:
    """Build SQL that rounds a double half away from zero.

    Spark's ``round`` uses a slow decimal conversion, so it is only a fallback for values that are
    near a tie or very large.
    """
    scaled = f"{value_sql} * 1e{decimals}"
    can_use_rint = f"abs({scaled} - rint({scaled})) < 0.4 AND abs({scaled}) < 1e14"
    return f"IF({can_use_rint}, rint({scaled}) / 1e{decimals} + 0D, round({value_sql}, {decimals}))"


def stable(column: str) -> Column:
    """Cast to double and round to ``ROUNDING_DECIMALS`` to remove floating-point noise."""
    return long_expression(_round_sql(f"double({quoted(column)})", ROUNDING_DECIMALS))


def to_cents(column: str) -> Column:
    """Convert an amount to whole cents, rounding half away from zero.

    The result is a double: sums are exact up to ninety trillion euros, and extreme amounts cannot
    cause integer overflow.
    """
    return F.expr(f"rint({_round_sql(quoted(column), 2)} * 100)")


def positive_part(amount: Column | str) -> Column:
    """Return the amount if it is positive, otherwise 0."""
    return F.greatest(amount, F.lit(0.0))


def negative_part(amount: Column | str) -> Column:
    """Return the amount if it is negative, otherwise 0."""
    return F.least(amount, F.lit(0.0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability. Extreme margins saturate at exactly 0 or 1."""
    return 1.0 / (1.0 + F.exp(-margin))
