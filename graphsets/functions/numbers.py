"""Number validation, exact integer arithmetic on thresholds, and number-to-text.

Thresholds such as 0.8 are turned into exact fractions (4/5) so that bounds like
``ceil(size * t)`` are computed in integers: a whole-number product is never rounded
up by floating-point error (``25 * 0.28`` is ``7.000000000000001`` in doubles).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted as numbers in text input: an optionally signed run of digits for
# integers; digits with optional sign, fraction and exponent for decimals.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_integer_text(col: Column) -> Column:
    """True when the text is an integer that fits in a signed 64-bit value."""
    return col.rlike(INTEGER_PATTERN) & col.try_cast("bigint").isNotNull()


def is_decimal_text(col: Column) -> Column:
    """True when the text is a finite decimal number."""
    return col.rlike(DECIMAL_PATTERN) & col.try_cast("double").isNotNull()


def threshold_fraction(t: float) -> Fraction:
    """The exact fraction a decimal threshold stands for (0.8 -> 4/5).

    Raises ValueError unless 0 < t <= 1.
    """
    frac = Fraction(repr(float(t)))
    if not (0 < frac <= 1):
        raise ValueError(f"threshold must be in (0, 1], got {t!r}")
    return frac


def _exact(col: Column, frac: Fraction) -> Column:
    # Products of a 64-bit count and a fraction's parts can exceed 64 bits when the
    # fraction has many digits; decimal(38, 0) keeps them exact.
    if max(frac.numerator, frac.denominator) < 2 ** 20:
        return col.cast("bigint")
    return col.cast("decimal(38,0)")


def ceil_times(n: Column, frac: Fraction) -> Column:
    """``ceil(n * frac)`` for n >= 0, computed exactly in integers."""
    p, q = frac.numerator, frac.denominator
    num = _exact(n, frac) * F.lit(p) + F.lit(q - 1)
    # num - (num mod q) is a multiple of q, so the division is exact.
    return ((num - F.pmod(num, F.lit(q))) / F.lit(q)).cast("bigint")


def ratio_at_least(numer: Column, denom: Column, frac: Fraction) -> Column:
    """``numer / denom >= frac`` compared exactly, as ``numer * q >= p * denom``."""
    p, q = frac.numerator, frac.denominator
    return _exact(numer, frac) * F.lit(q) >= _exact(denom, frac) * F.lit(p)


def plain_decimal(col: Column) -> Column:
    """The shortest decimal text that reads back to the same double, without an
    exponent and with at least one digit after the point (2.5, 120.0, 0.0001).

    Spark prints doubles in the shortest round-trip form but switches to scientific
    notation outside [1e-3, 1e7); the exponent is expanded with string expressions,
    so no Python runs per row.
    """
    s = col.cast("string")
    neg = s.startswith("-")
    body = F.when(neg, s.substr(F.lit(2), F.length(s))).otherwise(s)
    mantissa = F.substring_index(body, "E", 1)
    exponent = F.substring_index(body, "E", -1).cast("int")
    # The mantissa has one digit before the point (d.ddd); keep its significant digits.
    digits = F.regexp_replace(mantissa, r"\.", "")
    digits = F.regexp_replace(digits, "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    n = F.length(digits)
    int_len = exponent + 1
    big = F.when(
        n > int_len,
        F.concat(digits.substr(F.lit(1), int_len), F.lit("."), digits.substr(int_len + 1, n)),
    ).otherwise(F.concat(F.rpad(digits, int_len, "0"), F.lit(".0")))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    expanded = F.when(exponent >= 0, big).otherwise(small)
    expanded = F.when(neg, F.concat(F.lit("-"), expanded)).otherwise(expanded)
    return F.when(s.contains("E") & ~s.contains("Infinity"), expanded).otherwise(s)
