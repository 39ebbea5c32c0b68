"""Numeric expressions for parsing, summing and dividing amounts without double rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's cast, which also accepts "NaN", "Infinity" and Java suffixes as in "90d".
_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
_MONEY_LIMIT = 10**14
_WIDE_DECIMAL = "decimal(30,0)"


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a double, ignoring padding; null if invalid."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_money(text: Column) -> Column:
    """Parse an amount, rounding half-even to whole VND. Validate with :func:`is_in_money_range`."""
    approx = parse_number(text)
    # The double is already rounded, so use it only for values that round to 0 or are out of range.
    exact = F.bround(F.regexp_replace(text, r"\s", "").try_cast("decimal(38,23)")).cast(
        "double"
    )
    return F.when(F.abs(approx).between(0.25, _MONEY_LIMIT), exact).otherwise(
        F.rint(approx)
    )


def is_in_money_range(amount: Column) -> Column:
    """Check whether an integer amount fits the 14-digit precision of a stored money column."""
    return F.abs(amount) < _MONEY_LIMIT


def parse_truncated(text: Column) -> Column:
    """Parse a number as a bigint, truncating toward zero; 0 if the input is null or invalid."""
    return F.coalesce(
        text.try_cast("bigint"), parse_number(text).try_cast("bigint"), F.lit(0)
    )


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(amount: Column | str) -> Column:
    """Sum integer amounts as a bigint, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(_to_column(amount).cast("bigint")))


def sum_columns(*names: str) -> list[Column]:
    """Aggregate each column with :func:`total`, preserving its name."""
    return [total(name).alias(name) for name in names]


def ratio(
    dividend: Column | str,
    divisor: Column | str,
    scale: int,
    *,
    half_even: bool = False,
) -> Column:
    """Divide two integers, rounding once to ``scale`` decimal places; null if the divisor is 0.

    Ties round away from zero unless ``half_even`` is set. Returns a bigint if ``scale`` is 0 and a
    double otherwise. Uses integer division because double and decimal division both round the
    intermediate result.
    """
    numerator = _to_column(dividend).cast(_WIDE_DECIMAL) * 10**scale
    denominator = _to_column(divisor).cast(_WIDE_DECIMAL)
    doubled_denominator = F.nullif(F.abs(denominator) * 2, F.lit(0))
    biased_numerator = F.abs(numerator) * 2 + F.abs(denominator)
    quotient = F.call_function("div", biased_numerator, doubled_denominator)
    if half_even:
        quotient = F.when(
            biased_numerator % doubled_denominator == 0, quotient - quotient % 2
        ).otherwise(quotient)
    quotient = F.when((numerator < 0) == (denominator < 0), quotient).otherwise(
        -quotient
    )
    return quotient / 10**scale if scale else quotient


def percent(part_col: str, total_col: str) -> Column:
    """Compute the percentage of the total to one decimal place; null if the total is 0."""
    return ratio(F.col(part_col) * 100, total_col, 1)


def roas(revenue: str = "revenue", spend: str = "spend") -> Column:
    """Compute return on ad spend to two decimal places; null unless spend is positive."""
    return F.when(F.col(spend) > 0, ratio(revenue, spend, 2))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
