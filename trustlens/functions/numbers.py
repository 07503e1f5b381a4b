"""Numeric column helpers that keep pandas' missing-value semantics under ANSI SQL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trustlens.functions.text import WS_CHARS, strip_whitespace

# A plain decimal numeral: optional sign, digits with optional fraction, or a
# bare fraction, optional exponent, outer white space allowed.
DECIMAL_PATTERN = (
    f"^[{WS_CHARS}]*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?[{WS_CHARS}]*$"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so averages and comparisons skip it."""
    x = _col(c).cast("double")
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def parse_decimal(c) -> Column:
    """Text read as a plain decimal number, else NULL ('$1', 'from 2', '' fail)."""
    s = _col(c).cast("string")
    return F.when(s.rlike(DECIMAL_PATTERN), strip_whitespace(s).try_cast("double")).otherwise(
        F.lit(None).cast("double")
    )


def clip(c, lower=None, upper=None) -> Column:
    """Clamp into [lower, upper]; NULL stays NULL (``least`` alone would not)."""
    x = _col(c)
    y = x
    if lower is not None:
        y = F.greatest(y, F.lit(lower))
    if upper is not None:
        y = F.least(y, F.lit(upper))
    return F.when(x.isNull(), F.lit(None)).otherwise(y)


def round_half_even(c, places: int = 3) -> Column:
    """Round the scaled value to the nearest integer, ties to even."""
    scale = 10.0**places
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)
