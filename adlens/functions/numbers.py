"""Text-to-number conversion with the JVM's parsing rules.

Raw log fields are plain text.  A field is an int when it is an optional sign
followed by ASCII digits that fit in 32 bits, and a double when the JVM's
decimal parser accepts it: white space (any character up to U+0020) around it,
an optional exponent and an optional d/D/f/F suffix, or NaN / Infinity spelled
exactly so.  Anything else reads as 0, which is how the log has always been
typed.  Spark's own cast is more lenient (it trims, and accepts ``inf``), so
each parser is guarded by a pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import ident

INT_PATTERN = r"\A[+-]?[0-9]+\z"
DOUBLE_PATTERN = (
    r"\A[\x00-\x20]*[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?)"
    r"[\x00-\x20]*\z"
)
_DOUBLE_TRIM = r"\A[\x00-\x20]+|[fFdD]?[\x00-\x20]*\z"


def valid_int_sql(expr: str) -> str:
    """SQL text of :func:`valid_int`."""
    return f"coalesce(({expr}) rlike r'{INT_PATTERN}' AND try_cast({expr} AS INT) IS NOT NULL, false)"


def jvm_int_sql(expr: str) -> str:
    """SQL text of :func:`jvm_int`."""
    return f"coalesce(CASE WHEN ({expr}) rlike r'{INT_PATTERN}' THEN try_cast({expr} AS INT) END, 0)"


def valid_double_sql(expr: str) -> str:
    """SQL text of :func:`valid_double`."""
    return f"coalesce(({expr}) rlike r'{DOUBLE_PATTERN}', false)"


def jvm_double_sql(expr: str) -> str:
    """SQL text of :func:`jvm_double`."""
    core = f"regexp_replace({expr}, r'{_DOUBLE_TRIM}', '')"
    value = f"CASE WHEN endswith({core}, 'NaN') THEN double('NaN') ELSE try_cast({core} AS DOUBLE) END"
    return f"coalesce(CASE WHEN ({expr}) rlike r'{DOUBLE_PATTERN}' THEN {value} END, 0.0D)"



def valid_int(c: Column | str) -> Column:
    """True when the text is a 32-bit integer; never NULL."""
    if isinstance(c, str):
        return F.expr(valid_int_sql(ident(c)))
    return F.coalesce(c.rlike(INT_PATTERN) & c.try_cast("int").isNotNull(), F.lit(False))


def jvm_int(c: Column | str) -> Column:
    """The text as an int, or 0 when it is not a valid 32-bit integer."""
    if isinstance(c, str):
        return F.expr(jvm_int_sql(ident(c)))
    return F.coalesce(F.when(c.rlike(INT_PATTERN), c.try_cast("int")), F.lit(0))


def valid_double(c: Column | str) -> Column:
    """True when the text is a decimal number under the JVM's rules; never NULL."""
    if isinstance(c, str):
        return F.expr(valid_double_sql(ident(c)))
    return F.coalesce(c.rlike(DOUBLE_PATTERN), F.lit(False))


def jvm_double(c: Column | str) -> Column:
    """The text as a double, or 0.0 when it is not a valid decimal number."""
    if isinstance(c, str):
        return F.expr(jvm_double_sql(ident(c)))
    core = F.regexp_replace(c, _DOUBLE_TRIM, "")
    value = F.when(core.endswith("NaN"), F.lit(float("nan"))).otherwise(core.try_cast("double"))
    return F.coalesce(F.when(c.rlike(DOUBLE_PATTERN), value), F.lit(0.0))
