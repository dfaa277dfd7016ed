"""The prefix trie against one built from nested loops."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from adlens.llm.prefix_trie import Parentheses, end_digests, prefix_trie


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [p for p in members if p[:len(node)] == node]
        children = lambda p: sum(len(c) == len(p) + 1 and c[:len(p)] == p for c in members)
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        rows.append((min(convs), min(members[node[:-1]]) if node else None, len(node), len(convs), children(node),
                     sum(children(p) == 0 for p in below), saved, hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def trie(spark, rows, ids=None, **options):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    nodes, ends = prefix_trie(turns, ids, **options)
    digests = {bytes(r.node): r.sha256 for r in end_digests(ends).collect()}
    return sorted(((*list(r)[1:], digests.get(bytes(r.node), hashlib.sha256(b"").hexdigest())) for r in nodes.collect()), key=str)


@pytest.mark.parametrize("shard_turns", [7, 60, 10_000])
def test_equals_nested_loops(spark, shard_turns):
    rng = random.Random(shard_turns)
    # Made-up turns; a third of the conversations are the same one.
    openings = [[(rng.choice("ua"), "é" * rng.randrange(4)) for _ in range(6)] for _ in range(4)]
    made = {c: rng.choice(openings)[:rng.randrange(7)] + [("u", rng.choice(["x", "yy", ""]))] * rng.randrange(3) for c in range(120)}
    made |= {c: openings[0][:3] for c in range(200, 260)} | {300: [("u", "long")] * 90, 301: []}
    rows = [(c, d, *t, "clash") for c, turns in made.items() for d, t in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in made] + [(None,)], "conv_id long")
    assert trie(spark, rows, ids, shard_turns=shard_turns) == expected(made)


def test_nulls_repeats_and_order(spark):
    rows = [(1, 5, "b", "two", None), (1, None, None, None, None), (2, 0, "", "", None), (2, 1, "b", "two", None),
            (3, 0, "b", "two", None), (3, 0, "b", "two", None), (None, 0, "b", "two", None)]
    assert trie(spark, rows) == expected({1: [("", ""), ("b", "two")], 2: [("", ""), ("b", "two")], 3: [("b", "two")] * 2})


def test_empty_table(spark):
    assert trie(spark, []) == []


def test_find_close():
    rng = np.random.default_rng(2)
    opens, depth = [1], 1
    while len(opens) < 30_000:
        opens.append(int(depth == 1 or rng.random() < 0.52))
        depth += 2 * opens[-1] - 1
    opens += [0] * depth
    stack, partner = [], {}
    for i, o in enumerate(opens):
        if o:
            stack.append(i)
        else:
            partner[stack.pop()] = i
    at = np.flatnonzero(opens)
    assert Parentheses(np.array(opens)).find_close(at).tolist() == [partner[i] for i in at]
