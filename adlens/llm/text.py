"""Column helpers for text: words, lines, case folding and once-only values.

White space means the six ASCII characters space, tab, line feed, vertical
tab, form feed and carriage return.  Everything else belongs to words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE_PATTERN = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A column used several times inside a higher-order function is evaluated
    at every use; as a lambda variable it is evaluated once.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of ``text`` in order; a null or blank text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE_PATTERN), lambda w: w != "")


def lines(text: Column) -> Column:
    """``text`` split at line feeds; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def strip(text: Column) -> Column:
    """``text`` without white space at both ends."""
    return F.trim(text, F.lit(SPACE_CHARS))


def fold_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is.

    ``lower`` is much faster than ``translate`` and does the same to a purely
    ASCII text, so only other texts take the slow way.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower()))
