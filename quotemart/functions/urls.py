"""URL parts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemart.functions.text import col_of

# Authority of a URL: after an optional scheme and '//', up to '/', '?', '#' or the end.
AUTHORITY_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)"


def url_authority(c) -> Column:
    """Host with user info and port, case kept; empty when there is no ``//``; NULL for NULL."""
    c = col_of(c)
    return F.regexp_extract(c, AUTHORITY_PATTERN, 1)
