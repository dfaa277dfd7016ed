"""Language-model scores against plain counts, and on held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.llm import class_lm
from adlens.llm.class_lm import classify_words, cluster_seeds, encode_texts, exchange, frequent_words, score_texts


def made_texts() -> list[str | None]:
    """Two made-up languages; in each, short words alternate with rare long ones."""
    rng = random.Random(4)
    texts: list[str | None] = [None, "", "Unseen"]
    for i in range(120):
        short, letters = (["the", "of", "and"], "abcd") if i % 2 else (["der", "die", "und"], "wxyz")
        texts.append(" ".join(w for _ in range(30) for w in (
            rng.choice(short).title(), "".join(rng.choice(letters) for _ in range(rng.randint(3, 5))))))
    return texts


def test_base_score_counts_and_held_out_gain(spark):
    texts = made_texts() + [made_texts()[7]] * 2
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    got = {r.id: r for r in score_texts(docs, F.col("doc_id") % 5 == 2, words=8, endings=20, classes=6).collect()}
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    seen = Counter(w for i, ws in enumerate(tokens) if i % 5 != 2 for w in ws)
    n, v = seen.total(), len(seen)
    for i, ws in enumerate(tokens):
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(seen[w] > 0 for w in ws), n)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws))
        assert r.score < 0
    held = [r for i, r in got.items() if i % 5 == 2]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def word_classes(chunks, seeds, min_count: int) -> dict[str, tuple[int, int]]:
    """Training count and class of every word."""
    lists = {r.chunk: r.words.split(" ") for r in chunks.collect()}
    return {lists[r.chunk][r.start + i]: (int(n), int(kind))
            for r in classify_words(chunks, seeds, min_count).where("chunk IS NOT NULL").collect()
            for i, (n, kind) in enumerate(zip(np.frombuffer(r.counts, np.int64), r.classes))}


@pytest.mark.parametrize("chunk_tokens", [100, 10**6])
def test_score_equals_a_walk_over_the_words(spark, monkeypatch, chunk_tokens):
    """The class of every word is taken from the model; all counts and chances are worked out anew."""
    monkeypatch.setattr(class_lm, "BUCKET_WORDS", 150)
    monkeypatch.setattr(class_lm, "BLOCK_WORDS", 10)
    texts = made_texts()
    rows = [(i, i % 5 == 2, (t or "").encode()) for i, t in enumerate(texts)]
    chunks = encode_texts(spark.createDataFrame(rows, "id long, held_out boolean, text binary"), chunk_tokens)
    seeds = cluster_seeds(chunks, 8, 20, 6)
    learnt = word_classes(chunks, seeds, 3)
    tokens = [["", *(t or "").lower().split(), ""] for t in texts]
    seen = Counter(w for i, ws in enumerate(tokens) if i % 5 != 2 for w in ws[1:])
    assert {w: n for w, (n, _) in learnt.items() if n} == seen
    kind = lambda w: learnt[w][1]
    assert all(kind(w) == seeds.classes([w])[0] for w, (n, _) in learnt.items() if n < 3)

    pairs = Counter((kind(a), kind(b)) for i, ws in enumerate(tokens) if i % 5 != 2 for a, b in zip(ws, ws[1:]))
    size, once = Counter(), Counter()
    for w, n in seen.items():
        size[kind(w)] += n
        once[kind(w)] += n == 1
    before = Counter(a for a, _ in pairs.elements())
    into = lambda c: (sum(n for (_, b), n in pairs.items() if b == c) + 0.5) / (pairs.total() + 3)
    new = lambda c: min(0.99, max(0.001, once[c] / max(1, size[c]))) if c else 0
    within = lambda w: (1 - new(kind(w))) * seen[w] / size[kind(w)] if seen[w] else new(kind(w))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.id: r.score for r in score_texts(docs, F.col("doc_id") % 5 == 2, words=8, endings=20, classes=6,
                                              chunk_tokens=chunk_tokens).collect()}
    for i, ws in enumerate(tokens):
        chance = sum(math.log10((pairs[kind(a), kind(b)] + 6 * into(kind(b))) / (before[kind(a)] + 6) * within(b))
                     for a, b in zip(ws, ws[1:]))
        assert got[i] == pytest.approx(chance)


def test_more_text_means_more_clustered_words(spark):
    """Words that training holds often enough leave the class of their ending."""
    rng = random.Random(3)
    def moved(size: int) -> int:
        # Made-up words: "a" words are always followed by "b" words, whatever their ending.
        word = lambda kind: f"{kind}{rng.randrange(size):04}"
        rows = [(i, False, " ".join(word("ab"[j % 2]) for j in range(40)).encode()) for i in range(size)]
        chunks = encode_texts(spark.createDataFrame(rows, "id long, held_out boolean, text binary"))
        seeds = cluster_seeds(chunks, 20, 5, 4)
        return sum(kind != seeds.classes([w])[0] for w, (_, kind) in word_classes(chunks, seeds, 3).items())
    assert 0 < moved(60) < moved(300)


def test_repeated_rows_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a"), (2, None)], "doc_id long, text string")
    rows = score_texts(docs, F.lit(None).cast("boolean"), words=2, endings=2, classes=3).collect()
    assert sorted(r.n_tokens for r in rows) == [1, 2, 4, 4]
    assert len({round(r.score, 9) for r in rows if r.id == 1}) == 1 and all(r.n_known == r.n_tokens for r in rows)
    assert score_texts(docs.where("false"), F.lit(False)).count() == 0


@pytest.mark.parametrize("parts", [1, 7])
def test_frequent_words_are_counted_over_all_texts(spark, parts):
    texts = [" ".join(f"w{i}" for i in range(k, k + 100)) for k in range(0, 15_000, 100)]
    texts += [" ".join(f"W{i}" for i in range(5))] * 2 + ["w7", "w3"]
    rows = [(i, False, t.encode()) for i, t in enumerate(texts)] + [(-1, True, b"w9 w9 w9 w9")]
    docs = spark.createDataFrame(rows, "id long, held_out boolean, text binary").repartition(parts)
    assert frequent_words(encode_texts(docs, chunk_tokens=2000), 6) == ["w3", "w0", "w1", "w2", "w4", "w7"]


def test_frequent_words_of_uneven_chunks(spark):
    """Made-up texts in which some words are common in one chunk only."""
    rng = random.Random(1)
    texts = [" ".join([f"c{rng.randrange(30)}" for _ in range(60)] + [f"only{i // 5}"] * rng.randrange(30)) for i in range(60)]
    docs = spark.createDataFrame([(i, False, t.encode()) for i, t in enumerate(texts)], "id long, held_out boolean, text binary")
    seen = Counter(w for t in texts for w in t.split())
    wanted = sorted(seen, key=lambda w: (-seen[w], w))
    for count in (3, 12, 33):
        assert frequent_words(encode_texts(docs.coalesce(1), chunk_tokens=400), count) == wanted[:count]


def test_exchange_finds_the_classes_of_an_alternating_text():
    rng = np.random.default_rng(1)
    pairs = np.zeros((41, 41))
    pairs[np.ix_(range(1, 21), range(21, 41))] = rng.integers(1, 50, (20, 20))
    pairs[np.ix_(range(21, 41), range(1, 21))] = rng.integers(1, 50, (20, 20))
    of = exchange(pairs, 3)
    assert len(set(of[1:21])) == len(set(of[21:])) == 1 and of[1] != of[21]
