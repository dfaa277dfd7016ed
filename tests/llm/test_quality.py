"""Quality rules against plain counts, and on made-up prose and junk."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from adlens.llm.quality import QualityRules, judge_quality, language_references, quality_rules

SPACE = re.compile("[\x20\x09-\x0d]+")


def counts(text: str | None) -> tuple:
    text = text or ""
    words = [w for w in SPACE.split(text) if w]
    lines = [x for x in text.split("\n") if SPACE.sub("", x)]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    held = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    failed = len(words) < 20 or 100 * len(held) > 30 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(held), failed)


def prose(rng: random.Random, n: int) -> str:
    """Made-up English: common words between random ones."""
    common = ["the", "of", "and", "to", "in", "a", "is", "that"]
    word = lambda: "".join(rng.choice("aeiounrstl") for _ in range(rng.randint(4, 9)))
    return " ".join(rng.choice(common) if rng.random() < 0.45 else word() + ("." if rng.random() < 0.1 else "") for _ in range(n))


def made_texts() -> list[str | None]:
    rng = random.Random(6)
    line = prose(rng, 12)
    eight = " ".join("abcdefgh")
    return [None, "", " \n\t", "é ü", eight, f"{eight} {eight}", "a " * 40, f"{line}\n \n{line}\n {line}\n{prose(rng, 90)}",
            "x" * 30_000, *(prose(rng, n) for n in (19, 20, 200, 400, 3000)), "It " * 9 + prose(rng, 60) + " tail" * 9]


def test_counts_equal_plain_python(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "en", 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, kept int")
    got = {r.row.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
           for r in judge_quality(docs, {}).collect()}
    assert got == {i: counts(t) for i, t in enumerate(texts)}


def test_prose_stays_and_junk_goes(spark):
    rng = random.Random(7)
    good = [prose(rng, rng.randint(80, 600)) for _ in range(60)]
    junk = [" ".join(w + "%%%" for w in good[0].split()), " | ".join(w for w in good[1].split() if len(w) > 4) * 3]
    rows = [(i, t, "en" if i % 7 else None) for i, t in enumerate(good + junk)]
    judged = quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert [r.row.doc_id for r in judged if not r.kept] == [60, 61]


# Made-up sentences of ordinary words in languages that have no reference.
OTHERS = {
    "it": "il gatto dorme sulla sedia mentre fuori piove e la nonna prepara una torta di mele per tutti i bambini",
    "pl": "kot śpi na krześle a na dworze pada deszcz i babcia piecze szarlotkę dla wszystkich dzieci z całej ulicy",
    "ru": "кот спит на стуле а на улице идёт дождь и бабушка печёт яблочный пирог для всех детей нашего двора",
}


@pytest.mark.parametrize("in_corpus", [False, True])
def test_prose_in_other_languages_stays(spark, in_corpus):
    rng = random.Random(9)
    rows = [(i, prose(rng, 300), "en") for i in range(40)]
    for lang, sentence in OTHERS.items():
        own = sentence.split()
        texts = [". ".join(" ".join(rng.sample(own, 10)) for _ in range(n // 10)) for n in (60, 120, 200, 400)]
        rows += [(100 + len(rows), t, label) for t in texts * (5 if in_corpus else 1) for label in (lang, None)]
    judged = quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert [r.row.lang for r in judged if not r.kept] == []


def test_word_limit_follows_the_length(spark):
    """Made-up texts: short ones without common words, long ones with too few of them."""
    rng = random.Random(8)
    good = [prose(rng, rng.choice([60, 120, 400, 800])) for _ in range(80)]
    rare = lambda n: [w for w in prose(rng, 4 * n).split() if len(w) > 4][:n]
    few = rare(800)
    few[::12] = ["the", "of", "and", "to"] * 16 + ["in"] * 3
    texts = [*good, " ".join(rare(60)), " ".join(rare(120)), " ".join(few), " ".join(rare(40))]
    judged = quality_rules(spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string"))
    assert sorted(r.row.doc_id for r in judged.collect() if not r.kept) == [80, 81, 82]


def test_empty_table_has_no_reference(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language_references(docs) == {} and quality_rules(docs).count() == 0


@pytest.mark.parametrize("limit", [0, 100])
def test_limits_are_parameters(spark, limit):
    docs = spark.createDataFrame([(1, "a " * 30, "en")], "doc_id long, text string, lang string")
    kept = quality_rules(docs, QualityRules(max_repeat_percent=limit)).first().kept
    assert kept == (limit == 100)
