"""Suffix-array dedup: remove long byte strings that occur more than once.

Sorting every suffix of a large corpus is out of reach, and not needed.  Any
string of ``length`` bytes has an *anchor*: the ``GRAM`` bytes inside it with the
smallest hash.  Two equal strings have the same anchor at the same place, so only
texts around equal anchors can match.

1. Anchors are counted by hash; those that occur once are dropped.
2. The *context* of an anchor reaches as far as any string that contains it.
   A context that occurs twice is repeated from end to end.
3. Other contexts are compared with those around the same anchor.  Their
   suffixes are put in order by *deep-shallow sorting*: multikey quicksort for
   the first bytes, then blind tries for groups that still agree.  Two suffixes
   that share ``r`` bytes, and whose texts also agree for ``l`` bytes before the
   anchor, repeat ``l + r`` bytes.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.llm.groups import group_bounds, meet_in_parts, whole_groups
from adlens.plans.workspace import materialize

GRAM = 50
#: Depth at which quicksort hands over to blind tries.
SHALLOW = 64
#: Most contexts of one anchor that are compared in one go.
PART_SIZE = 8192

_MIX, _STEP = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x9E3779B97F4A7C15)


def _sliding(values: np.ndarray, width: int, join) -> np.ndarray:
    """``join`` over each ``width`` values in a row; ``join(a, a) == a``."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = join(values[:-step], values[step:])
        done += step
    return values


def gram_hashes(text: np.ndarray, size: int = GRAM) -> np.ndarray:
    """A 64-bit hash of every ``size`` bytes in a row."""
    n = len(text) - size + 1
    part, width, out, done = (text.astype(np.uint64) + np.uint64(1)) * _STEP, 1, np.zeros(n, np.uint64), 0
    while done < size:
        if size & width:
            out = (out ^ part[done:done + n]) * _MIX
            out ^= out >> np.uint64(32)
            done += width
        if done < size:
            part = part[:-width] * _STEP + (part[width:] ^ (part[width:] >> np.uint64(29))) * _MIX
            width *= 2
    return out


def anchors(text: bytes, length: int, most: int = 1 << 22) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all ``length``-byte strings of ``text``.

    A text over ``most`` bytes is read in overlapping pieces, to bound memory.
    """
    if len(text) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    if len(text) > most + length:
        pieces = [(i, anchors(text[i:i + most + length - 1], length, most)) for i in range(0, len(text), most)]
        at, first = np.unique(np.concatenate([i + a for i, (a, _) in pieces]), return_index=True)
        return at, np.concatenate([h for _, (_, h) in pieces])[first]
    hashes, places = gram_hashes(np.frombuffer(text, np.uint8)), length - GRAM + 1
    least = _sliding(hashes, places, np.minimum)  # by start of the string
    # A gram is an anchor if it is the least of some string that holds it.
    ends = np.zeros(places - 1, np.uint64)
    at = np.flatnonzero(hashes == _sliding(np.concatenate([ends, least, ends]), places, np.maximum))
    return at, hashes[at]


def _context(text: bytes, at: int, length: int) -> tuple[bytes, bytes]:
    """What lies before and from ``at``, as far as strings with this anchor reach."""
    return text[max(0, at - (length - GRAM)):at], text[at:at + length]


def _context_hash(before: bytes, after: bytes) -> int:
    return xxhash.xxh3_64_intdigest(before + after, len(before))


def _agree(a: bytes, b: bytes) -> int:
    """How many first bytes two strings share."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (mid, high) if a[low:mid] == b[low:mid] else (low, mid)
    return low


def suffix_order(strings: list[bytes], shallow: int = SHALLOW) -> list[int]:
    """Positions of ``strings`` in byte order, by deep-shallow sorting.

    Multikey quicksort splits groups of strings byte by byte, from where they
    first differ down to depth ``shallow``; groups that still agree there are
    ordered by a blind trie.
    """
    out: list[int] = []
    start = _agree(min(strings), max(strings)) if strings else 0
    todo = [(start, list(range(len(strings))))]
    while todo:
        depth, group = todo.pop()
        if len(group) < 2:
            out += group
        elif depth >= shallow:
            out += trie_order(strings, group)
        else:
            byte = {i: strings[i][depth:depth + 1] for i in group}
            pivot = byte[group[len(group) // 2]]
            same = [i for i in group if byte[i] == pivot]
            todo.append((depth, [i for i in group if byte[i] > pivot]))
            todo.append((depth + 1 if pivot else shallow, same))
            todo.append((depth, [i for i in group if byte[i] < pivot]))
    return out


def trie_order(strings: list[bytes], group: list[int]) -> list[int]:
    """``group`` in byte order, by a blind trie.

    An inner node ``[depth, {byte: child}]`` knows only where its strings part.
    A new string follows its bytes down to any leaf, is compared once with that
    leaf's string, and is hung in where they part.  Equal strings share a leaf.
    """
    leaf = lambda i: [len(strings[i]), [i]]
    root = leaf(group[0])
    for i in group[1:]:
        s, node = strings[i], root
        while isinstance(node[1], dict):
            node = node[1].get(s[node[0]:node[0] + 1]) or next(iter(node[1].values()))
        other = strings[node[1][0]]
        shared = _agree(s, other)
        if shared == len(s) == len(other):
            node[1].append(i)
            continue
        node = root
        while isinstance(node[1], dict) and node[0] < shared:
            node = node[1][s[node[0]:node[0] + 1]]
        if isinstance(node[1], dict) and node[0] == shared:
            node[1][s[shared:shared + 1]] = leaf(i)
        else:  # part the way to this node
            node[:] = [shared, {other[shared:shared + 1]: list(node), s[shared:shared + 1]: leaf(i)}]
    out, path = [], [root]
    while path:
        held = path.pop()[1]
        if isinstance(held, list):
            out += held
        else:
            path += [held[byte] for byte in sorted(held, reverse=True)]
    return out


def repeated_reach(before: list[bytes], after: list[bytes], length: int) -> np.ndarray:
    """How far repeated strings reach before and after the anchor of each context.

    One row ``(before, after)`` per context, zeros if no ``length`` bytes over
    its anchor occur in another context of the list.

    Neighbours in suffix order are joined into groups, those that share most
    first.  A group keeps its contexts in the order of what lies before the
    anchor, so the best match of a new member there is next to it.  The smaller
    group always moves into the larger one, which keeps the work near linear.
    """
    reach = np.zeros((len(before), 2), np.int64)
    backward = [b[::-1] for b in before]
    order = suffix_order(after)
    shared = [_agree(after[i], after[j]) for i, j in zip(order, order[1:])]
    group = {i: [i] for i in order}
    for k in sorted(range(len(shared)), key=lambda k: -shared[k]):
        depth = shared[k]
        if depth < GRAM:
            break
        large, small = group[order[k]], group[order[k + 1]]
        if len(large) < len(small):
            large, small = small, large
        for i in small:
            at = bisect(large, backward[i], key=backward.__getitem__)
            for j in large[max(0, at - 1):at + 1]:
                both = _agree(backward[i], backward[j])
                if both + depth >= length:
                    for x in (i, j):
                        reach[x] = max(reach[x, 0], both), max(reach[x, 1], depth)
            large.insert(at, i)
            group[i] = large
    return reach


def _cut(text: bytes, spans: list[dict]) -> tuple[bytes, int, int]:
    """``text`` without ``spans``, how many bytes they cover and in how many runs."""
    kept, at, runs = [], 0, 0
    end = -1
    for start, stop in sorted((max(0, s["start"]), min(len(text), s["stop"])) for s in spans):
        if start > end:
            runs += 1
            kept.append(text[at:start])
        end = at = max(end, stop)
    kept.append(text[at:])
    rest = b"".join(kept)
    return rest, len(text) - len(rest), runs


def drop_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``[id, kept, n_bytes, n_removed, n_spans]`` for every row of ``docs``.

    Every byte inside a ``length``-byte string that also starts anywhere else
    is removed, judged on the texts as they come in.  ``kept`` holds the other
    bytes; a cut can split a character, so it is binary.  A null text counts as
    empty.  A repeated row repeats its whole text.  ``length`` must exceed
    :data:`GRAM`.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), text).alias("doc"), text.cast("binary").alias("text"))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column("text"):
                yield pa.RecordBatch.from_arrays([pa.array(anchors(value.as_py(), length)[1].view(np.int64))], ["gram"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 200):
                held = batch.slice(part, 200)
                found = []
                for doc, value in zip(held.column("doc").to_pylist(), held.column("text")):
                    body = value.as_py()
                    at, grams = anchors(body, length)
                    contexts = np.array([_context_hash(*_context(body, a, length)) for a in at.tolist()], np.uint64)
                    found.append((grams.view(np.int64), contexts.view(np.int64), np.full(len(at), doc), at.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["gram", "context", "doc", "at"])

    every = rows.select("doc", "text").mapInArrow(find, "gram long, context long, doc long, at int")
    repeated = rows.select("text").mapInArrow(grams, "gram long").groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram")
    # Staged tables on the small side let Spark split a join task that holds a very common key.
    hits = materialize(every.join(materialize(repeated, "repeated"), "gram"), "anchors")

    contexts = hits.groupBy("gram", "context").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "at")).alias("where"))
    contexts = materialize(contexts, "contexts")
    mixed = contexts.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    places = (contexts.join(mixed.select("gram"), "gram").groupBy("where.doc")
              .agg(F.collect_list(F.struct("gram", "context", "where.at")).alias("places")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body, wanted in zip(batch.column("text"), batch.column("places")):
                body, out = body.as_py(), []
                for p in wanted.as_py():
                    out.append((p["gram"], p["context"], *_context(body, p["at"], length)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                                                 ["gram", "context", "before", "after"])

    around = rows.select("doc", "text").join(places, "doc").select("text", "places").mapInArrow(
        read, "gram long, context long, before binary, after binary")
    group = ["gram", "part"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, group):
            context = table.column("context").to_numpy()
            before, after = table.column("before").to_pylist(), table.column("after").to_pylist()
            out = []
            for a, b in group_bounds(table, group):
                own = a + np.unique(context[a:b], return_index=True)[1]  # repeated rows are read more than once
                reach = repeated_reach([before[i] for i in own], [after[i] for i in own], length)
                use = reach[:, 1] > 0
                out.append((table.column("gram").to_numpy()[own][use], context[own][use], *reach[use].T))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["gram", "context", "before", "after"])

    around = materialize(around, "around")
    partial = (meet_in_parts(around, ["gram"], "context", PART_SIZE).repartition(*group).sortWithinPartitions(*group)
               .mapInArrow(compare, "gram long, context long, before long, after long"))
    whole = contexts.where("n > 1").select("gram", "context", F.lit(length - GRAM).cast("long").alias("before"),
                                           F.lit(length).cast("long").alias("after"))
    reach = whole.union(partial).groupBy("gram", "context").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    spans = (hits.join(materialize(reach, "reach"), ["gram", "context"]).groupBy("doc")
             .agg(F.collect_set(F.struct((F.col("at") - F.col("before")).alias("start"), (F.col("at") + F.col("after")).alias("stop"))).alias("spans")))
    schema = T.StructType([rows.schema["id"], *T.StructType.fromDDL("kept binary, n_bytes long, n_removed long, n_spans long")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                texts = batch.column("text").to_pylist()
                kept, removed, runs = zip(*[_cut(t, s or []) for t, s in zip(texts, batch.column("spans").to_pylist())])
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(kept, pa.binary()), pa.array([len(t) for t in texts]),
                                                  pa.array(removed), pa.array(runs)], schema.names)

    return rows.join(spans, "doc", "left").select("id", "text", "spans").mapInArrow(cut, schema)
