"""Text cleaning expressions, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of Unicode white space (Java's \s with UNICODE_CHARACTER_CLASS).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def ustrip(col: Column) -> Column:
    """Strip Unicode white space from both ends (``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def clean_text(col: Column) -> Column:
    """Delete every newline, strip Unicode white space and lower-case.

    Deleting rather than replacing a newline joins the words around it, which is how
    the extracted attributes have always been normalised.
    """
    return F.lower(ustrip(F.replace(col, F.lit("\n"), F.lit(""))))


def url_piece(url: Column, index: int) -> Column:
    """Piece ``index`` (0-based) of ``url`` split on '/', empty pieces kept; NULL if absent."""
    return F.get(F.split(url, "/", -1), index)
