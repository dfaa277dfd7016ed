"""Mixing meets its targets and learns domains that it has not seen."""

from __future__ import annotations

import random

import pytest

from adlens.llm.mixing import fit_domains, mix, train, word_slots

WORDS = {"sport": ["goal", "match", "team"], "law": ["court", "judge", "appeal"]}


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up documents of two kinds, three quarters sport, half of them labelled."""
    rng = random.Random(3)
    rows, labels = [(9000, None, None), (9001, "", 1.0)], [(9000, "sport"), (None, "law"), (1, None)]
    for i in range(400):
        kind = "law" if i % 4 == 0 else "sport"
        noise = ["".join(rng.choice("abcdef") for _ in range(4)) for _ in range(rng.randint(5, 60))]
        rows.append((i, " ".join([*noise, *rng.choices(WORDS[kind], k=4)]), 0.0))
        if i % 8 < 4:
            labels.append((i, kind))
    return (spark.createDataFrame(rows, "doc_id long, text string, rate double"),
            spark.createDataFrame(labels, "doc_id long, domain string"))


def test_held_out_accuracy(tables):
    model = fit_domains(*tables)
    texts = [r for r in tables[0].collect() if r.doc_id < 400 and r.doc_id % 8 >= 4]
    right = sum(model.domains[model.probabilities(r.text).argmax()] == ("law" if r.doc_id % 4 == 0 else "sport") for r in texts)
    assert right > 0.9 * len(texts)


def test_rare_words_of_one_domain_are_learnt():
    """Each telling word is in under one of 100 made-up documents."""
    rng = random.Random(5)
    noise = lambda: " ".join(f"w{rng.randrange(300)}" for _ in range(40))
    texts = [(d, f"{noise()} rare{i % 20}" if d == "law" else noise())
             for i in range(2000) for d in ["law" if i % 10 == i // 200 else "sport"]]
    model = train([d for d, _ in texts], [word_slots(t) for _, t in texts])
    law = model.domains.index("law")
    words = {t.split()[-1] for d, t in texts if d == "law"}
    assert len(words) >= 10
    assert all(model.probabilities(f"{noise()} {w}")[law] > 0.5 for w in words)
    assert sum(model.probabilities(noise())[law] > 0.5 for _ in range(100)) == 0


@pytest.mark.parametrize("law", [0.1, 0.5, 0.75])
def test_expected_tokens_match_the_targets(tables, law):
    mixed, model = mix(*tables, {"law": law, "sport": 1 - law, "unknown": 5.0})
    rows = mixed.collect()
    assert len(rows) == 402 and all(r.rate >= 0 and abs(r.copies - r.rate) < 1 for r in rows)
    sums = [sum(r.rate * r.m.tokens * r.m.p[d] for r in rows) for d in range(2)]
    assert model.domains == ("law", "sport")
    assert sums[0] / sum(sums) == pytest.approx(law, abs=1e-3)
    assert sum(sums) == pytest.approx(sum(r.m.tokens for r in rows), rel=1e-3)


def test_no_labels_and_no_rows(spark, tables):
    docs, labels = tables
    mixed, model = mix(docs, labels.where("false"), {"law": 1.0})
    assert model.domains == ("",) and {r.copies for r in mixed.collect()} == {1}
    assert mix(docs.where("false"), labels, {"law": 1.0})[0].count() == 0
