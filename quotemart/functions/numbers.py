"""Numeric casts that never fail the job on malformed provider values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemart.functions.text import col_of


NUMBER = r"^\s*(?:[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan))\s*$"


def to_double(c) -> Column:
    """Decimal text to DOUBLE: ``NaN`` stays NaN, malformed or empty text (also ``12d``) is NULL."""
    return F.when(col_of(c).cast("string").rlike(NUMBER), col_of(c).try_cast("double"))


def nan_to_null(c) -> Column:
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def is_number(c) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c)
