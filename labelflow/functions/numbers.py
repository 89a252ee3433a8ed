"""Number parsing for raw text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelflow.functions.text import java_trim

# A finite decimal: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  NaN, Infinity, hex and suffixes are out.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_finite(c) -> Column:
    """Parse a string as a finite double, or null.

    Surrounding characters up to U+0020 (spaces, tabs, CR) are ignored, as
    Java's ``Double.parseDouble`` ignores them; anything else that is not a
    plain decimal number, and any value that overflows to infinity, is null.
    """
    c = F.col(c) if isinstance(c, str) else c
    t = java_trim(c)
    parsed = t.try_cast("double")
    finite = F.abs(parsed) < F.lit(float("inf"))
    return F.when(t.rlike(DECIMAL_PATTERN) & finite, parsed).otherwise(F.lit(None).cast("double"))
