"""Text normalisation.

``trim`` removes spaces only (tabs and no-break spaces stay), and ``lower`` is
Unicode-aware, matching how keys and match text are normalised everywhere.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_key(c) -> Column:
    """Lower-cased, trimmed text used for keys and for matching."""
    return F.lower(F.trim(col_of(c)))


def clean_text(c) -> Column:
    """Trimmed text used for names, titles and domains."""
    return F.trim(col_of(c))


def non_empty(c) -> Column:
    """The value, or NULL when it is the empty string."""
    c = col_of(c)
    return F.when(c != "", c)


def sorted_distinct(c) -> Column:
    """Aggregate: the distinct non-NULL values sorted ascending."""
    return F.array_sort(F.collect_set(col_of(c)))
