"""Token counts by section against tokens laid over the text one by one."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest

from adlens.llm import attribution
from adlens.llm.attribution import _encoder, encode, section_tokens

RANKS = "$TOKENIZER_DIR/byte_bpe_50k.tiktoken"

# Made-up texts: null, empty, blank lines, accents and a character that takes several tokens.
TEXTS = [None, "", "\n", "one line", "two\n\n\nlines é ü\n", "漢字 🙂\n🙂🙂 end", "word " * 3000 + "\nlast"]


def expected(text: str) -> list[tuple[int, int, int]]:
    lines = text.split("\n")
    starts = [sum(len(x) + 1 for x in lines[:i]) for i in range(len(lines))]
    ends = [*starts[1:], len(text)]
    encoder, at, tokens = _encoder(os.path.expandvars(RANKS))[0], 0, Counter()
    body = text.encode()
    for i in encoder.encode_ordinary(text):
        tokens[body[:at].count(b"\n")] += 1
        at += len(encoder.decode_single_token_bytes(i))
    assert at == len(body)
    return [(s, e, tokens[i]) for i, (s, e) in enumerate(zip(starts, ends))]


def test_lines_equal_a_walk_over_the_tokens(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, tokens int")
    rows = sorted(tuple(r) for r in section_tokens(docs, RANKS).collect())
    for i, text in enumerate(TEXTS):
        own = [r for r in rows if r[0] == i]
        assert [r[1] for r in own] == list(range(len(own)))
        assert [(s, e, int(n)) for _, _, s, e, n in own] == expected(text or "")


@pytest.mark.parametrize("rule", ["first", "share"])
def test_given_sections_keep_the_total(spark, rule):
    text = "Überschrift und ein längerer Text mit 🙂 am Ende"
    spans = [(0, 5), (5, 20), (20, 99)]
    docs = spark.createDataFrame([(1, text, spans), (2, text, None), (3, None, [(0, 4)])],
                                 "doc_id long, text string, parts array<struct<start: int, end: int>>")
    rows = section_tokens(docs, RANKS, rule, sections_col="parts").collect()
    total = len(_encoder(os.path.expandvars(RANKS))[0].encode_ordinary(text))
    assert sum(r.tokens for r in rows if r.id == 1) == pytest.approx(total)
    assert [(r.start, r.end) for r in sorted(rows, key=lambda r: r.section) if r.id == 1] == [(0, 5), (5, 20), (20, len(text))]
    assert [r.tokens for r in rows if r.id == 3] == [0] and not [r for r in rows if r.id == 2]


def test_cut_out_blanks_give_the_same_tokens(monkeypatch):
    *encoders, _ = _encoder(os.path.expandvars(RANKS))
    monkeypatch.setattr(attribution, "LONG_BLANK", re.compile(attribution.LONG_BLANK.pattern.replace("10000", "2")))
    for blanks in ("  ", "   ", "\n\n", " \n\n ", "\n \n\n", "\u3000\xa0  ", "\r\n\r\n"):
        for text in (blanks, f"a{blanks}", f"{blanks}b", f"a{blanks}b{blanks}1{blanks}!x", f"a'{blanks}'s{blanks}\x1c{blanks}é"):
            assert encode(text, *encoders) == encoders[0].encode_ordinary(text)


def test_very_long_blank_runs(spark):
    n = 2_000_000
    docs = spark.createDataFrame([(0, "a" + " " * n + "b"), (1, "\n" * n)], "doc_id long, text string")
    rows = section_tokens(docs, RANKS, sections_col=None).groupBy("id").agg({"tokens": "sum", "end": "max"}).collect()
    found = {r.id: (r["max(end)"], r["sum(tokens)"]) for r in rows}
    assert found == {0: (n + 2, n + 1), 1: (n, n / 2)}


def test_empty_table_and_unknown_rule(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert section_tokens(docs, RANKS).count() == 0
    with pytest.raises(ValueError, match="unknown rule"):
        section_tokens(docs, RANKS, rule="last")
