"""Text predicates, splitting and SQL text helpers.

Expressions that repeat over many columns are written as SQL text and turned
into one Column with ``F.expr``: the same Catalyst expression as composing
Column objects, but built with a single call instead of one per node.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that is not white space in the JVM's sense: ASCII white space,
# U+001C..U+001F, Unicode space separators except the no-break spaces, and the
# line and paragraph separators all count as white space.
NON_WHITESPACE = r"\P{javaWhitespace}"


def ident(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str) -> str:
    """A string quoted as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def not_blank_sql(expr: str) -> str:
    """SQL text: true when ``expr`` holds a non-white-space character; never NULL."""
    return f"coalesce(({expr}) rlike r'{NON_WHITESPACE}', false)"


def not_blank(c: Column | str) -> Column:
    """True when ``c`` holds at least one non-white-space character.

    NULL, the empty string and strings of only white space (tab and the
    ideographic space included) are blank.  Never returns NULL.
    """
    if isinstance(c, str):
        return F.expr(not_blank_sql(ident(c)))
    return F.coalesce(c.rlike(NON_WHITESPACE), F.lit(False))


def split_literal(c: Column | str, sep: str) -> Column:
    """Split at every occurrence of the literal ``sep``, keeping empty pieces."""
    col = F.col(c) if isinstance(c, str) else c
    return F.split(col, re.escape(sep), -1)


def split_literal_sql(expr: str, sep: str) -> str:
    """SQL text of :func:`split_literal`."""
    return f"split({expr}, {literal(re.escape(sep))}, -1)"
