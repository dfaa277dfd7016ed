"""Line dedup against a plain count over the same rows."""

from __future__ import annotations

from collections import Counter

import pytest

from adlens.llm.line_dedup import LineRuns, drop_common_lines
from adlens.plans.workspace import fresh_dir

SPACE = " \t\n\x0b\x0c\r"


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def expected(texts: list[str | None], min_docs: int) -> list[tuple[str, int, int]]:
    seen = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")} if k)
    out = []
    for t in texts:
        lines = (t or "").split("\n")
        kept = [x for x in lines if not (key(x) and seen[key(x)] >= min_docs)]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


# Made-up texts: nulls, empty lines, repeats, mixed case and non-ASCII letters.
TEXTS = ["Menu\nfirst  text\nÄrger", " menu \nsecond\n\nMENU", None, "", "\n\n", "menu\t", "ärger\nÄrger\nÄRGER",
         "x" * 50_000 + "\nmenu", "second\nthird", " menu", "menu\nsecond", "menu\nsecond"]


@pytest.mark.parametrize("min_docs", [2, 3, 6])
def test_equals_plain_count(spark, min_docs):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, dropped string")
    got = {r.row.doc_id: (r.kept_text, r.n_lines, r.n_dropped)
           for r in drop_common_lines(docs, min_docs=min_docs).collect()}
    assert got == dict(enumerate(expected(TEXTS, min_docs)))


def test_repeated_rows_and_null_ids_all_come_back(spark):
    docs = spark.createDataFrame([(1, "a\nb"), (1, "a\nb"), (None, "a"), (None, None)], "doc_id long, text string")
    got = sorted((r.row.doc_id or 0, r.kept_text) for r in drop_common_lines(docs, min_docs=2).collect())
    assert got == [(0, ""), (0, ""), (1, ""), (1, "")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drop_common_lines(docs).count() == 0


def test_runs_merge_by_level(spark):
    runs = LineRuns(spark, fresh_dir(spark, "test-runs"), min_docs=4, fanout=2)
    for batch in range(5):
        keys = [(1, 1), (2, batch)]
        runs.add(spark.createDataFrame(keys, "key long, key_check int"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert [tuple(r) for r in runs.common().collect()] == [(1, 1)]
