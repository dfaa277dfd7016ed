"""Geohash cells as built-in column expressions.

A geohash of precision ``p`` interleaves ``5p`` bits, longitude first: each
coordinate is quantised into ``2^bits`` equal steps over its range, the bits
are interleaved, and the result is read five bits at a time in the base-32
alphabet below.  Spark has no geohash function and a Python UDF would leave
code generation, so the digits are computed with shifts and masks.

The quantised coordinates are projected first and each digit is then built
from single bits of them, which keeps the expression tree linear in the
precision (an inline interleave would repeat the quantisation in every bit).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import ident

# The standard geohash base-32 alphabet (digits and letters without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _bits(precision: int) -> tuple[int, int]:
    total = 5 * precision
    return (total + 1) // 2, total // 2


def estimate_sql(expr: str, low: float, span: float, bits: int) -> str:
    """SQL text: the arithmetic cell index of ``expr`` among ``2^bits`` steps
    over [low, low+span]; may be one off next to a cell edge."""
    steps = 1 << bits
    return (f"least(greatest(CAST(floor((({expr}) - ({low!r}D)) / {span!r}D * {float(steps)!r}D)"
            f" AS BIGINT), 0L), {steps - 1}L)")


def correct_sql(expr: str, estimate: str, low: float, span: float, bits: int) -> str:
    """SQL text: ``estimate`` corrected by comparing ``expr`` with the cell's edges.

    ``expr - low`` is rounded, so the estimate can pick a neighbouring cell
    for a point on or within rounding distance of an edge.  Cell edges are
    exact binary fractions, so comparing against them gives the same cell as
    bisection for every double.
    """
    steps = 1 << bits
    width = span / steps
    lower = f"({low!r}D + {estimate} * {width!r}D)"
    upper = f"({low!r}D + ({estimate} + 1L) * {width!r}D)"
    return (f"least(greatest(CASE WHEN ({expr}) < {lower} THEN {estimate} - 1L "
            f"WHEN ({expr}) >= {upper} THEN {estimate} + 1L ELSE {estimate} END, 0L), {steps - 1}L)")


def digits_sql(x: str, y: str, precision: int) -> str:
    """SQL text: the geohash digits of the quantised coordinates ``x`` and ``y``."""
    lon_bits, lat_bits = _bits(precision)
    chars = []
    for k in range(precision):
        bits = []
        for j in range(5):
            s = 5 * k + j
            source, width = (x, lon_bits) if s % 2 == 0 else (y, lat_bits)
            bits.append(f"shiftleft(shiftright({source}, {width - 1 - s // 2}) & 1L, {4 - j})")
        chars.append(f"substring('{GEOHASH_ALPHABET}', CAST(({' | '.join(bits)}) AS INT) + 1, 1)")
    return "concat(" + ", ".join(chars) + ")"


def with_geohash(df: DataFrame, lon: str, lat: str, out: str = "geohash",
                 precision: int = 6, keep: Column | None = None) -> DataFrame:
    """Add ``out``, the geohash of (``lon``, ``lat``) in degrees.

    ``out`` is NULL when either coordinate is NULL, or where the optional
    condition ``keep`` does not hold.
    """
    lon_bits, lat_bits = _bits(precision)
    x, y = "__geohash_x", "__geohash_y"
    valid = F.col(lon).isNotNull() & F.col(lat).isNotNull()
    if keep is not None:
        valid = valid & F.coalesce(keep, F.lit(False))
    estimated = df.select(
        "*",
        F.when(valid, F.expr(estimate_sql(ident(lon), -180.0, 360.0, lon_bits))).alias(x),
        F.when(valid, F.expr(estimate_sql(ident(lat), -90.0, 180.0, lat_bits))).alias(y),
    )
    corrected = (estimated
                 .withColumn(x, F.expr(correct_sql(ident(lon), x, -180.0, 360.0, lon_bits)))
                 .withColumn(y, F.expr(correct_sql(ident(lat), y, -90.0, 180.0, lat_bits))))
    digits = F.expr(f"CASE WHEN {x} IS NOT NULL THEN {digits_sql(x, y, precision)} END")
    return corrected.withColumn(out, digits).drop(x, y)
