"""SimHash near-dedup against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from adlens.llm import simhash
from adlens.llm.simhash import close_links, fingerprint, keep_one_of_each, near_duplicates, spanning_links


def plain_fingerprint(text: str | None, k: int = 3) -> int:
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups_of(fps: list[int], max_bits: int = 3) -> list[int]:
    """Smallest position in reach of each position, over all pairs."""
    group = list(range(len(fps)))
    for i in range(len(fps)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= max_bits and group[i] != group[j]:
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    return group


def made_texts() -> list[str | None]:
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgÄé") for _ in range(rng.randint(1, 9)))
    texts: list[str | None] = [None, "", " \t\n", "one", "ONE", "two words", "two  Words"]
    for _ in range(15):
        words = [word() for _ in range(300)]
        texts.append(" ".join(words))
        for _ in range(4):  # near copies: one more word changed each time
            words[rng.randrange(300)] = word()
            texts.append(" ".join(words))
    return texts


def test_fingerprint_equals_plain_majority():
    for text in made_texts()[:12]:
        assert fingerprint(text.encode() if text is not None else None) == plain_fingerprint(text)


def test_groups_equal_all_pairs(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fp int")
    got = {r.id: r.component for r in near_duplicates(docs).collect()}
    assert got == dict(enumerate(groups_of([plain_fingerprint(t) for t in texts])))
    kept = {r.doc_id for r in keep_one_of_each(docs).collect()}
    assert kept == set(got.values())


def test_large_buckets_are_cut_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART_SIZE", 8)
    rng = random.Random(2)
    fps = sorted({sum(1 << b for b in rng.sample(range(12), rng.randint(0, 9))) for _ in range(120)})
    rows = spark.createDataFrame([(f,) for f in fps], "fp long")
    links = [(fps.index(r.a), fps.index(r.b)) for r in close_links(rows, 1).collect()]
    group = list(range(len(fps)))
    for i, j in links:
        assert (fps[i] ^ fps[j]).bit_count() <= 1
        a, b = sorted((group[i], group[j]))
        group = [a if g == b else g for g in group]
    assert group == groups_of(fps, 1)


def test_a_dense_group_gives_one_link_each():
    fps = np.arange(256, dtype=np.uint64)
    reached, origin = spanning_links(fps, 3)
    assert len(reached) == 255 and (np.bitwise_count(reached ^ origin) <= 3).all()


def test_empty_table_and_null_ids(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([(None, "a b c"), (None, "x"), (7, "a b c")], "doc_id long, text string")
    assert sorted((r.id or 0, r.component or 0) for r in near_duplicates(docs).collect()) == [(0, 0), (0, 7), (7, 7)]
    assert keep_one_of_each(docs).count() == 3  # rows without an id are never taken for copies
