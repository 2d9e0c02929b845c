"""Numeric column expressions: exact rounding, lenient parsing and primality."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number written as an optional sign, digits, and optionally a point and more digits.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_half_up(numerator: Column | str, denominator: Column | str, decimals: int = 2) -> Column:
    """numerator / denominator rounded half away from zero, computed exactly on integers.

    Rounding the floating-point ratio can land on the wrong side of a half (29/200 is stored as
    0.14499...), so the rounding is done in integer arithmetic: for scale s = 10^decimals,
    q = (2*s*|a| + |b|) div (2*|b|), signed, then divided by s. NULL when the denominator is 0.
    """
    a = _col(numerator).cast("bigint")
    b = _col(denominator).cast("bigint")
    scale = 10 ** decimals
    halves = (F.lit(2 * scale).cast("decimal(38,0)") * F.abs(a) + F.abs(b)).cast("decimal(38,0)")
    whole = F.nullif(F.lit(2) * F.abs(b), F.lit(0)).cast("decimal(38,0)")
    # A quotient of decimals is itself rounded, so only a multiple of the divisor may be divided.
    q = ((halves - halves % whole) / whole).cast("bigint")
    sign = F.when((a < 0) != (b < 0), F.lit(-1)).otherwise(F.lit(1))
    return (sign * q).cast("double") / F.lit(float(scale))


def mean_half_up(total: Column | str, count: Column | str) -> Column:
    """Mean of integers rounded half away from zero to a whole number, exactly; NULL for count 0."""
    return ratio_half_up(total, count, decimals=0)


def parse_truncated_int(text: Column | str) -> Column:
    """Lenient integer from text: trimmed of spaces, an optional sign, digits and an optional
    fraction, truncated toward zero; anything else (NULL, '', 'N/A', '1,200') is NULL."""
    t = F.trim(_col(text))
    whole = F.regexp_extract(t, r"^[+-]?[0-9]+", 0)
    return F.when(t.rlike(DECIMAL_TEXT), whole.try_cast("int")).otherwise(
        F.lit(None).cast("int"))


def parse_decimal(text: Column | str, trim: bool = False) -> Column:
    """A decimal number from text (optional sign, digits, optional fraction) as a double, else
    NULL. With ``trim``, surrounding spaces are allowed."""
    t = F.trim(_col(text)) if trim else _col(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double")).otherwise(
        F.lit(None).cast("double"))


def is_prime(value: Column | str) -> Column:
    """True when |value| truncated to an integer is prime; NULL for NULL input.

    Trial division by odd numbers up to the square root, as an array expression, so it runs in
    the JVM without a Python worker. Small and even numbers are settled before the array is
    built, which also keeps ``sequence`` away from empty ranges.
    """
    c = _col(value)
    n = F.abs(c.cast("double")).cast("bigint")
    limit = F.floor(F.sqrt(n.cast("double"))).cast("bigint")
    odd_divisors = F.sequence(F.lit(3).cast("bigint"), limit, F.lit(2).cast("bigint"))
    no_divisor = ~F.exists(odd_divisors, lambda d: F.pmod(n, d) == 0)
    return (F.when(c.isNull(), F.lit(None).cast("boolean"))
            .when(n < 2, F.lit(False))
            .when(n < 4, F.lit(True))
            .when(F.pmod(n, F.lit(2)) == 0, F.lit(False))
            .when(n < 9, F.lit(True))
            .otherwise(no_divisor))
