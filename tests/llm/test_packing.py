"""Token pieces rebuild every text, and packed sequences have no gaps."""

from __future__ import annotations

import os
import struct
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adlens.llm.packing import best_fit, empty_bins, pack, token_pieces
from adlens.llm.word_bpe import WordIds

VOCABULARY = "$TOKENIZER_DIR/word_bpe_49k.json"


@pytest.fixture(scope="module")
def exact():
    return Tokenizer.from_file(os.path.expandvars(VOCABULARY))


@pytest.fixture(scope="module")
def fast():
    return WordIds(os.path.expandvars(VOCABULARY))


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(max_codepoint=0x17f), st.characters(codec="utf-8")), max_size=60))
def test_ids_equal_the_tokenizers(exact, fast, text):
    ids = list(struct.unpack(f"<{len(fast.encode(text.encode())) // 4}I", fast.encode(text.encode())))
    assert ids == exact.encode(text, add_special_tokens=False).ids


def test_special_tokens_and_marks(exact, fast):
    for text in ("a<|endoftext|>b", "It's Σας İstanbul x² ½ don'T", "aaaa" * 50, "e\u0301 é", "a\u00a0b\u2003c"):
        assert fast.encode(text.encode()) == np.array(exact.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


# Made-up texts: null, blank, exactly full, just over, and very long.
TEXTS = [None, " ", "one two three", "a " * 15, "a " * 16, "b c " * 500, "one two three"]


def test_pieces_and_sequences(spark, exact):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int")
    packed = pack(token_pieces(docs, VOCABULARY, capacity=16), shards=2, capacity=16).collect()
    texts, sequences = defaultdict(dict), defaultdict(list)
    for r in packed:
        assert len(r.ids) == 4 * r.length and 1 <= r.length <= 16 and r.start == 16 * r.piece
        texts[r.id][r.piece] = bytes(r.ids)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in enumerate(TEXTS):
        ids = exact.encode(t or "", add_special_tokens=False).ids + [0]
        assert b"".join(texts[i][p] for p in sorted(texts[i])) == np.array(ids, "<u4").tobytes()
    for held in sequences.values():
        assert [o for o, _ in sorted(held)] == np.cumsum([0, *[n for _, n in sorted(held)]])[:-1].tolist()
        assert sum(n for _, n in held) <= 16


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(token_pieces(docs, VOCABULARY), shards=1).count() == 0


def test_local_search_saves_bins_and_loses_nothing():
    rng, saved = np.random.default_rng(1), 0
    for _ in range(6):
        lengths = rng.integers(300, 1100, 300)
        first = best_fit(lengths, 2048)
        bins = empty_bins([list(b) for b in first], lengths, 2048)
        assert sorted(i for b in bins for i in b) == list(range(300))
        assert max(lengths[b].sum() for b in bins) <= 2048
        saved += len(first) - len(bins)
    assert saved > 0
