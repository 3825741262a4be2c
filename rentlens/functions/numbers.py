"""Numeric column expressions. Missing or invalid numbers yield null, never NaN or an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract, replace, try_divide, when

# Matches exactly one decimal number in ASCII digits, with optional surrounding whitespace.
_NUMBER_PATTERN = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def extract_number_text(cell: Column) -> Column:
    """Extract the numeric text from a cell such as ``" 1,667 "``, or ``""`` if it is not a number.

    A plain cast is too permissive, because Spark accepts ``1d``, ``2f`` and ``inf``.
    """
    return regexp_extract(replace(cell, lit(",")), _NUMBER_PATTERN, 1)


def parse_double(number_text: Column) -> Column:
    """Cast the output of ``extract_number_text`` to double, or null if empty or out of range."""
    return when(number_text != "", finite(number_text.cast("double")))


def parse_number(cell: Column) -> Column:
    """Parse a cell as a number, or null if invalid. In a hot path, compute ``extract_number_text``
    as a separate column instead, so Spark evaluates the regex once per row rather than three times.
    """
    return parse_double(extract_number_text(cell))


def truncate(value: Column) -> Column:
    """Truncate a double of any magnitude toward zero."""
    return value - value % 1


def growth_ratio(base: Column, current: Column) -> Column:
    """Return the change as a fraction of the base, or null if the base is zero."""
    return try_divide(current - base, base)


def round_half_away(value: Column, scale: int) -> Column:
    """Round half away from zero, absorbing float error: 2.15 - 2.1 (0.0499...) rounds to 0.1."""
    return F.round(F.round(value, 10), scale)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate to the weighted mean of non-null values with positive weights, or null if none."""
    valid_weight = when(value.isNotNull() & (weight > 0), weight.cast("double"))
    return F.sum(value * valid_weight) / F.sum(valid_weight)
