"""Column expressions for exact decimal amounts and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column types for a single quantity or price, a sum of quantities, and quantity times price.
AMOUNT_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(28,4)"
VALUE_TYPE = "decimal(38,8)"

# For intermediate values: Spark loses one digit of scale when it adds two decimals of precision 38.
RUNNING_VALUE_TYPE = "decimal(37,8)"

# Sign, ASCII digits, decimal point and exponent. The simple form (at most one exponent digit) is cast directly.
_NUMBER_PATTERN = (
    r"^ *([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))? *\z"
)
_SIMPLE_NUMBER_PATTERN = (
    r"^ *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9])? *\z"
)


def parse_amount(name: str) -> Column:
    """Parse a column as a decimal amount, rounding half away from zero. Returns null on invalid input or overflow."""
    text = f"string(`{name}`)"
    sign, integer_part, fraction, exponent = (
        f"regexp_extract({text}, r'{_NUMBER_PATTERN}', {group})"
        for group in (1, 2, 3, 4)
    )
    # Casting a large exponent directly would compute a huge power of ten. Normalizing to the form 0.123e4
    # lets us clamp the exponent to just beyond where the value rounds to 0 or overflows.
    digits = f"trim(LEADING '0' FROM {integer_part} || {fraction})"
    shift = f"coalesce(try_cast({exponent} AS DOUBLE), 0) + length({digits}) - length({fraction})"
    normalized = (
        f"{sign} || '0.' || {digits} || '0e' || int(least(greatest({shift}, -9), 20))"
    )
    fallback = f"if({text} RLIKE r'{_NUMBER_PATTERN}', {normalized}, NULL)"
    return F.expr(
        f"try_cast(if({text} RLIKE r'{_SIMPLE_NUMBER_PATTERN}', {text}, {fallback}) AS {AMOUNT_TYPE})"
    )


def parse_id(name: str) -> Column:
    """Parse a column as a 64-bit id without losing precision. Returns null on invalid input.

    A trailing ".0" is allowed, because tools that store ids as floats write one.
    """
    integer_part = rf"regexp_replace(`{name}`, r'\.0* *\z', '')"
    return F.expr(
        f"coalesce(try_cast(`{name}` AS BIGINT), try_cast({integer_part} AS BIGINT))"
    )


def zero_if_null(column: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(column, F.lit(0))


def sum_or_zero(column: Column | str, data_type: str = TOTAL_TYPE) -> Column:
    """Sum a column, returning 0 if the group has no non-null values."""
    return zero_if_null(F.sum(column)).cast(data_type)


def calculate_value(quantity: Column, unit_cost: Column | str) -> Column:
    """Multiply quantity by unit cost, exact to eight decimal places. A null cost is treated as 0."""
    return quantity.cast(AMOUNT_TYPE) * zero_if_null(unit_cost)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is not positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )


def normalize_number_string(column: Column) -> Column:
    """Format a numeric string without an exponent or trailing fractional zeros: 1.50E3 becomes 1500."""
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(column, r"^(-?)(\d+)\.?(\d*)[eE]?([+-]?\d*)$", group)
        for group in (1, 2, 3, 4)
    )
    shift = zero_if_null(F.nullif(exponent, F.lit("")).cast("int"))
    padding = F.repeat(F.lit("0"), F.abs(shift))
    digits = F.concat(padding, integer_part, fraction, padding)
    decimal_text = F.overlay(
        digits, F.lit("."), F.abs(shift) + F.length(integer_part) + shift + 1, F.lit(0)
    )
    trimmed = F.regexp_replace(decimal_text, r"^0+(?=\d)|\.?0*$", "")
    return F.regexp_replace(F.concat(sign, trimmed), "^-0$", "0")
