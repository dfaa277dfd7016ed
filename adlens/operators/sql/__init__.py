"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<query>.sql`` file reads the input tables by name (``ad_log``,
``app_dict_lines``, ...) and returns exactly the columns of the query of the
same name.  The test suite runs them in DuckDB over the same Parquet tables
and compares the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file of this folder."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
