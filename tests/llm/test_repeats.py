"""Repeated-string removal against a count of every string."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from adlens.llm import repeats
from adlens.llm.repeats import anchors, drop_repeats, suffix_order

LENGTH = 60


def expected(texts: list[str | None]) -> list[tuple[bytes, int, int, int]]:
    bodies = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + LENGTH] for b in bodies for i in range(len(b) - LENGTH + 1))
    out = []
    for b in bodies:
        gone = [False] * len(b)
        for i in range(len(b) - LENGTH + 1):
            if seen[b[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = [True] * LENGTH
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(c for c, g in zip(b, gone) if not g), len(b), sum(gone), runs))
    return out


def made_texts(seed: int) -> list[str | None]:
    """Texts glued from shared passages of many lengths, with edits and copies."""
    rng = random.Random(seed)
    letters = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [letters(rng.randint(40, 220)) for _ in range(12)]
    texts: list[str | None] = [None, "", "short", "x" * 300, "ab" * 90 + letters(30)]
    for _ in range(40):
        parts = []
        for _ in range(rng.randint(1, 5)):
            passage = rng.choice(shared)
            cut = sorted(rng.sample(range(len(passage) + 1), 2))
            parts += [passage[cut[0]:cut[1]] if rng.random() < 0.5 else passage, letters(rng.randint(0, 50))]
        texts.append("".join(parts))
    return texts + [texts[8], texts[8]]


@pytest.mark.parametrize("part_size", [8192, 4])
def test_equals_count_of_all_strings(spark, monkeypatch, part_size):
    monkeypatch.setattr(repeats, "PART_SIZE", part_size)
    texts = made_texts(3)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, gram int")
    got = {r.id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in drop_repeats(docs, LENGTH).collect()}
    assert got == dict(enumerate(expected(texts)))


def test_repeated_rows_and_empty_table(spark):
    text = "".join(map(str, range(60)))
    docs = spark.createDataFrame([(None, text), (None, text), (1, None)], "doc_id long, text string")
    assert sorted((r.n_bytes, r.n_removed) for r in drop_repeats(docs, LENGTH).collect()) == [(0, 0), (110, 110), (110, 110)]
    assert drop_repeats(docs.where("false"), LENGTH).count() == 0


@pytest.mark.parametrize("shallow", [0, 3, 100])
def test_suffixes_come_in_byte_order(shallow):
    rng = random.Random(shallow)
    for size in (0, 1, 2, 200):
        strings = [b"ab" + bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 9))) for _ in range(size)]
        order = suffix_order(strings, shallow)
        assert sorted(order) == list(range(size)) and [strings[i] for i in order] == sorted(strings)


def test_long_texts_are_read_in_pieces():
    rng = random.Random(1)
    text = bytes(rng.choice(b"abcdef") for _ in range(5000))
    for whole, cut in zip(anchors(text, LENGTH), anchors(text, LENGTH, most=700)):
        assert whole.tolist() == cut.tolist()
