"""Evaluate expensive per-row expressions exactly once.

Catalyst pushes a filter below the projection it follows and substitutes the
projected expressions into the filter.  For cheap expressions that is a win;
for expensive ones (parsing a JSON document, regex-checked number parsing)
it means the work is done once in the filter and again in the projection.
Producing the values as the output of a one-row ``inline`` generator keeps
them as real attributes: later filters stay above the generator and read
the computed values, and the generator itself stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus ``columns``, each evaluated once per row."""
    values = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(values)))
