"""Parse numbers and monetary amounts from free-text answers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"(?:\d++\.\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_NUMBER_PATTERN = rf"\A\s*+[+-]?(?:{_DECIMAL_PATTERN}|\d++(?:[eE][+-]?\d++)?)\s*+\z"
# Amounts allow an uppercase E only after a decimal point: 1e5 and 1.5E3 are valid, 1E5 is not.
_AMOUNT_PATTERN = rf"\A\s*+[+-]?(?:{_DECIMAL_PATTERN}|\d++(?:e[+-]?\d++)?)\s*+\z"


def is_finite(number: Column) -> Column:
    """Return false for positive and negative infinity and for NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def is_valid_rate(rate: Column) -> Column:
    """Check that the exchange rate is positive and finite, so it is safe to divide by."""
    return (rate > 0) & is_finite(rate)


def extract_currency_code(column: str | Column) -> Column:
    """The first word of a currency answer such as ``EUR European Euro``; null if there is none."""
    return F.regexp_substr(column, F.lit(r"\S++"))


def parse_amount(column: str) -> Column:
    """Parse an amount as a double truncated toward zero; null if it is not a plain number or overflows."""
    number = F.col(column).try_cast("double")
    return F.when(
        F.col(column).rlike(_AMOUNT_PATTERN), F.nanvl(number - number % 1, F.lit(None))
    )


def convert_to_usd(amount: Column, rate: Column) -> Column:
    """Convert ``amount`` to USD at ``rate`` units per dollar, rounded to cents; null unless the result is finite."""
    usd_amount = F.try_divide(amount, rate)
    return F.when(is_valid_rate(rate) & is_finite(usd_amount), F.round(usd_amount, 2))


def parse_years(column: str) -> Column:
    """Parse a number, round to six decimals and truncate to an int; null for non-numeric text or overflow."""
    text = F.col(column)
    # Check the magnitude as a double first, because a decimal cast would expand an exponent such as 1e-999999999.
    magnitude = F.abs(text.try_cast("double"))
    years = F.when(magnitude < 0.5, 0).when(
        magnitude < 1e10, text.try_cast("decimal(18,6)").try_cast("int")
    )
    return F.when(text.rlike(_NUMBER_PATTERN), years)
