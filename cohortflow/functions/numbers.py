"""Validation, parsing and exact formatting of finite numbers."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal with an optional exponent. Spark's cast alone also accepts "NaN", "1d" and " 1".
NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"

# At or above this magnitude, adjacent doubles are more than 1e-6 apart, so the shortest decimal
# representation, which format_number uses, is no longer exact to six decimal places.
_COARSE_PRECISION_THRESHOLD = 2.0**33
_LARGEST_BIGINT = 2.0**63 - 1024
# Larger doubles are formatted using limbs (groups of decimal digits), enough to fit any double.
_DIGITS_PER_LIMB = 15
_NUM_LIMBS = 21


def is_finite(value: Column) -> Column:
    """Check whether a value is neither NaN nor infinite. Null input returns null.

    Spark sorts NaN above every number, so a range check works and can be pushed down to Parquet.
    """
    return value.between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, returning null for any other input."""
    value = text.try_cast("double")
    return F.when(text.rlike(rf"\A{NUMBER_PATTERN}\z") & is_finite(value), value)


def _format_large_double(magnitude: Column) -> Column:
    """Format a double >= 2**63 by decomposing it into a 64-bit integer times a power of 256."""
    base = F.lit(10**_DIGITS_PER_LIMB)
    exponent = F.ceil((F.log2(magnitude) - 62) / 8).cast("int")
    mantissa = (magnitude / F.pow(256.0, exponent)).cast("bigint")
    low_limbs = F.array(F.call_function("div", mantissa, base), mantissa % base)

    def multiply_by_256(limbs: Column, _: Column) -> Column:
        # The base is a multiple of 256, so carries never cascade.
        def multiply_limb(limb: Column, idx: Column) -> Column:
            carry = F.call_function(
                "div", F.coalesce(F.get(limbs, idx + 1), F.lit(0)) * 256, base
            )
            return limb * 256 % base + carry

        return F.transform(limbs, multiply_limb)

    limbs = F.concat(F.expr(f"array_repeat(0L, {_NUM_LIMBS - 2})"), low_limbs)
    limbs = F.aggregate(F.array_repeat(F.lit(0), exponent), limbs, multiply_by_256)
    padded = F.transform(
        limbs, lambda limb: F.lpad(limb.cast("string"), _DIGITS_PER_LIMB, "0")
    )
    return F.ltrim(F.array_join(padded, ""), F.lit("0"))


def six_decimals(value: Column) -> Column:
    """Format a finite double like C's ``%f``: its exact value to six decimals, ties to even."""
    pattern = F.lit("0.000000")
    magnitude = F.abs(value)
    fraction = F.call_function("format_number", magnitude % 1, pattern)
    medium_text = F.concat(
        value.try_cast("bigint").cast("string"), F.substring(fraction, 2, 7)
    )
    large_text = F.concat_ws(
        "", F.when(value < 0, "-"), _format_large_double(magnitude), F.lit(".000000")
    )
    return (
        F.when(
            magnitude.between(_COARSE_PRECISION_THRESHOLD, _LARGEST_BIGINT), medium_text
        )
        .when(magnitude.between(_LARGEST_BIGINT, sys.float_info.max), large_text)
        .otherwise(F.call_function("format_number", value, pattern))
    )
