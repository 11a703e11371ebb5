"""Coercion of numbers that arrive as text. Invalid input never raises: each rule has a fallback."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from myolake.functions.text import ascii_digits, strip_space, try_cast

# Plain ASCII decimal with optional sign, fraction and exponent, such as -12, 1.5, .5, 1e3.
ASCII_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Plain decimal without exponent: optional sign, digits, optional point with digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
UNSIGNED_DIGITS = r"^\+?[0-9]+$"
# An id header: optional sign, then digits of any script, single underscores between digits.
HEADER_INTEGER = r"^[+-]?\p{Nd}+(_\p{Nd}+)*$"

UINT32_MAX = 4294967295


def truncated_integer_or_zero(c: Column) -> Column:
    """ASCII decimal text truncated toward zero; anything else (null included) is 0.

    Fractions are cut from the text's own digits: a cast to a decimal would round a long one up.
    """
    text = strip_space(c)
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    whole = F.regexp_extract(text, r"^[+-]?([0-9]*)", 1)
    fraction = F.regexp_extract(text, r"\.([0-9]*)", 1)
    exponent = F.when(text.rlike("[eE]"), try_cast(F.regexp_extract(text, r"[eE](.*)$", 1), "int")).otherwise(0)
    digits = F.regexp_replace(F.concat(whole, fraction), "^0+", "")
    # Digits before the point once leading zeros are gone; more than 19 do not fit 64 bits.
    kept = F.length(digits) - F.length(fraction) + exponent.cast("bigint")
    shifted = F.when(kept.between(1, 19), F.rpad(digits, kept.cast("int"), F.lit("0")))
    value = F.when(text.rlike(r"^[+-]?[0-9]+$"), try_cast(text, "bigint")).when(
        text.rlike(ASCII_NUMBER), try_cast(F.concat(sign, shifted), "bigint")
    )
    return F.coalesce(value, F.lit(0).cast("bigint"))


def unsigned_32(c: Column) -> Column:
    """Optional ``+`` and ASCII digits up to 4294967295, else null."""
    text = strip_space(c)
    value = try_cast(F.regexp_replace(text, r"^\+", ""), "decimal(38,0)")
    return F.when(text.rlike(UNSIGNED_DIGITS) & (value <= F.lit(UINT32_MAX)), value.cast("bigint"))


def decimal_5_2(c: Column) -> Column:
    """Plain decimal text rounded half away from zero to two places; null if it is not such text
    or does not fit decimal(5,2)."""
    text = strip_space(c)
    return F.when(text.rlike(PLAIN_DECIMAL), try_cast(text, "decimal(5,2)"))


def header_user_id(c: Column) -> Column:
    """The user id a raw request header names, or null when the header is not eligible.

    Eligible: after trimming Unicode white space, an optional sign and decimal digits of any
    script, with single underscores allowed between digits, fitting 64 bits and not 0.
    """
    text = strip_space(c)
    digits = F.regexp_replace(ascii_digits(text), "_", "")
    value = try_cast(digits, "bigint")
    return F.when(text.rlike(HEADER_INTEGER) & (value != 0), value)
