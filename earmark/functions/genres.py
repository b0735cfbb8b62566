"""Parsing of the catalog's genre strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The catalog stores genres as a comma-separated list of single-quoted values: 'a', 'b'.
GENRE_SEPARATOR = ", "
OUTER_QUOTE_PATTERN = r"\A'|'\z"


def split_genres(text: Column | str) -> Column:
    """Split a genre string into an array, stripping surrounding spaces and quotes from each element.

    Order, duplicates and empty elements are preserved. Null input returns null.
    """
    return F.transform(F.split(text, GENRE_SEPARATOR), _unquote)


def _unquote(piece: Column) -> Column:
    return F.regexp_replace(F.trim(piece), OUTER_QUOTE_PATTERN, "")
