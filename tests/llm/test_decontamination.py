"""Benchmark decontamination against a direct search for every window."""

from __future__ import annotations

import random
import re

import pytest

from adlens.llm.decontamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(FOLD))


def expected(text: str | None, items: list[tuple], window: int):
    """Number of words, hit positions and items, by trying every place."""
    own, hit, sources = words(text), set(), set()
    for item, item_text in items:
        theirs = words(item_text)
        size = min(window, len(theirs))
        wanted = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in wanted:
                hit.update(range(i, i + size))
                sources.add(item)
    return len(own), hit, sorted(str(s) for s in sources if s is not None)


def check(spark, texts, items, **sizes):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_hit string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.row.doc_id: r for r in find_contamination(docs, benchmark, **sizes).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        n_words, hit, sources = expected(text, items, sizes.get("window", 10))
        r = found[i]
        assert (r.n_words, r.n_hit, r["items"]) == (n_words, len(hit), sources), (i, text)
        assert {p for s in r.spans for p in range(s.start, s.end)} == hit
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))


@pytest.mark.parametrize("sizes", [{}, {"window": 5, "gram": 2}, {"window": 3, "gram": 3}])
def test_equals_direct_search(spark, sizes):
    rng = random.Random(5)
    draw = lambda n, vocabulary: [rng.choice(vocabulary) for _ in range(n)]
    few, many = ["a", "b", "Éa"], [f"w{i}" for i in range(40)]
    # Made-up items: some short, one repeated, one without an id, null and wordless ones.
    items = [(i, " ".join(draw(rng.choice([1, 4, 9, 10, 11, 30]), rng.choice([few, many])))) for i in range(12)]
    items += [items[5], (50, items[4][1]), (None, " ".join(draw(12, many))), (60, None), (61, " .. "), (62, "")]
    texts = [None, "", "...", "A-b,ÉA;a", " ".join(draw(3000, few))]
    for _ in range(40):
        item = words(rng.choice(items)[1])
        cut = item[rng.randrange(3):len(item) - rng.randrange(3)]
        texts.append(" ".join(draw(rng.randrange(30), many)) + ". " + " ".join(cut).upper().replace("É", "é") + "\n"
                     + " ".join(draw(rng.randrange(30), few)))
    check(spark, texts + texts[10:14], items, **sizes)


def test_only_long_items(spark):
    item = " ".join(f"q{i}" for i in range(25))
    check(spark, [item, item[:40], "x " + item + " y " + item, item.replace("q12", "other")], [(7, item)])


def test_empty_tables(spark):
    none, docs = (spark.createDataFrame([], "item_id long, text string"),
                  spark.createDataFrame([(1, "a b")], "doc_id long, text string"))
    assert [tuple(r)[1:] for r in find_contamination(docs, none).collect()] == [(2, 0, [], [])]
    assert find_contamination(docs.limit(0), none).count() == 0
