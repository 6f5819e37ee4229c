"""Finiteness checks, numeric parsing, and the rounding and formatting used in alerts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)"

# Keyed by base. Group 1 captures the leading digits that fit in 64 bits, which exceeds double
# precision; group 2 captures the remaining digits.
_RADIX_PATTERNS = {
    16: "0[xX]0*([0-9a-fA-F]{1,16}+)([0-9a-fA-F]*+)",
    8: "0[oO]0*([0-7]{1,21}+)([0-7]*+)",
    2: "0[bB]0*([01]{1,64}+)([01]*+)",
}

# Enough optional decimal places to format the smallest double without scientific notation.
_FULL_PRECISION_FORMAT = "0." + "#" * 340


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), value)


def parse_numeral(text: Column) -> Column:
    """Parse a decimal number or unsigned ``0x``, ``0o`` or ``0b`` integer as a double, else null.

    Surrounding whitespace is allowed. A plain cast would accept ``1d`` and ``NaN`` but reject
    ``0x1A``.
    """

    def extract_group(pattern: str, group: int) -> Column:
        return F.regexp_extract(text, rf"(?U)\A\s*+{pattern}\s*+\z", group)

    radix_values = (
        F.conv(extract_group(pattern, 1), base, 10).cast("double")
        * F.pow(base, F.length(extract_group(pattern, 2)))
        for base, pattern in _RADIX_PATTERNS.items()
    )
    return F.coalesce(
        extract_group(_DECIMAL_PATTERN, 1).try_cast("double"), *radix_values
    )


def round_to_tenths(value: Column) -> Column:
    """Round as ``floor(10 x + 0.5) / 10``. Ties round toward +inf: -2.25 gives -2.2, not -2.3."""
    scaled = value * 10 + 0.5
    nearest = F.rint(scaled)
    return F.when(nearest > scaled, nearest - 1).otherwise(nearest) / 10


def format_plain_decimal(value: Column) -> Column:
    """Format a number as its shortest plain decimal string: 33.0 as ``33`` and -0.0 as ``0``."""
    return F.call_function("format_number", value + 0.0, F.lit(_FULL_PRECISION_FORMAT))
